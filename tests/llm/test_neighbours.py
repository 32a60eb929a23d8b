import numpy as np
from pyspark.sql import functions as F

from lanecast.llm.neighbours import encode, estimate, nearest_neighbours, rotation


def brute(rows, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    for i, q in usable:
        if i % 5 == 0:
            scores = [(-(q @ v) / np.sqrt((q @ q) * (v @ v)), j) for j, v in usable if j != i]
            yield i, [(j, -s) for s, j in sorted(scores)[:k]]


def test_matches_brute_force_with_odd_vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, random.standard_normal(16).tolist()) for i in range(300)]
    rows += [(300, rows[7][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (305, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("part", F.lit("x"))
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 5 == 0, 4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = dict(brute(rows, 4))
    assert found.keys() == want.keys()
    hits = sum(len({j for j, _ in found[i]} & {j for j, _ in want[i]}) for i in want)
    assert hits >= 0.99 * 4 * len(want)
    assert all(abs(s - dict(want[i]).get(j, s)) < 1e-12 for i in found for j, s in found[i])


def test_few_or_no_candidates(spark):
    schema = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], schema)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(two, F.col("vec_id") == 0).collect()] == [(0, 1)]
    assert nearest_neighbours(two.limit(0), F.lit(True)).count() == 0


def test_each_vector_length_is_searched_on_its_own(spark):
    vectors = [[1.0, 0.0], [1.0, 1.0], [1.0, 0.0, 0.0], [0.0, 1.0], [1.0] * 4, [1.0, 2.0, 0.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 2 == 0).collect()
    assert {(r.query_id, r.rank, r.vec_id) for r in found} == {(0, 1, 1), (0, 2, 3), (2, 1, 5)}


def test_error_bound_holds():
    random = np.random.default_rng(2)
    unit = random.standard_normal((500, 64))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    turned_by = rotation(64)
    products, error = estimate(*encode(unit, turned_by), unit[:100] @ turned_by)
    assert (np.abs(products - unit[:100] @ unit.T) <= error + 1e-5).mean() > 0.999
