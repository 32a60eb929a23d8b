from collections import Counter

from pyspark.sql import functions as F

from lanecast.llm.sharding import assign_shards, write_shards


def sizes(rows):
    total = Counter()
    for r in rows:
        total[r.shard] += r.n_bytes
    return total


def test_only_overfull_buckets_split(documents):
    texts = ["x" * (i % 50) for i in range(2000)] + [None, "", "y" * 900]
    rows = assign_shards(documents(texts), 1000).collect()
    assert len(rows) == len(texts)
    total = sizes(rows)
    assert max(total.values()) <= 1000
    names = sorted(total)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # the bucket that a shard was split from did not fit
        assert sum(n for other, n in total.items() if other.startswith(name[:-1])) > 1000


def test_repeated_ids_and_large_texts(documents):
    rows = assign_shards(documents(["x" * 10] * 500 + ["z" * 5000], ids=[7] * 501), 1000).collect()
    total = sizes(rows)
    assert sum(n > 1000 for n in total.values()) == 1 and total.most_common(1)[0][1] == 5000
    assert {r.shard for r in assign_shards(documents(["a", "b"]), 1000).collect()} == {"all"}
    assert assign_shards(documents(["a"]).limit(0), 10).count() == 0


def test_rows_with_equal_hashes_are_kept(spark):
    docs = spark.range(300_000).selectExpr("CAST(NULL AS long) AS doc_id", "'x' AS text")
    found = assign_shards(docs, 1).groupBy("shard").count().agg(F.count("*"), F.max("count")).first()
    assert tuple(found) == (300_000, 1)


def test_written_shards_hold_every_row(spark, documents, tmp_path):
    docs = documents([f"text {i}" for i in range(300)])
    write_shards(docs, str(tmp_path / "shards"), 500)
    back = spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    assert sorted(back.collect()) == sorted(docs.collect())
