"""Shards of bounded size by extendible hashing.

Rows are placed by the leading bits of a hash. A directory starts with one bucket for all rows;
only a bucket over the byte limit is split on its next bit, so shards differ in how many bits
name them. Sizes are summed per prefix first, and the splits of sixteen bits at a time are then
read off those sums, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.common import shared_copy, whole_text

STEP = 16
WORD_BITS = 64


def _leaves(rows: DataFrame, least_bits: int, bits: int, max_bytes: int) -> DataFrame:
    """For each prefix of `bits` bits, the shortest prefix of it whose rows fit; prefixes that don't fit are left out."""
    cells = rows.groupBy("before", "cell").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n"))
    levels = cells.select("*", F.explode(F.sequence(F.lit(least_bits), F.lit(bits))).alias("shard_bits")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {bits} - shard_bits)")
    )
    fitting = (
        levels.groupBy("before", "shard_bits", "prefix")
        .agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        .where((F.col("bytes") <= max_bytes) | (F.col("n") == 1))
        .select("before", "shard_bits", "prefix")
    )
    return (
        levels.join(fitting, ["before", "shard_bits", "prefix"])
        .groupBy("before", "cell")
        .agg(F.min(F.struct("shard_bits", "prefix")).alias("leaf"))
        .select("before", "cell", "leaf.shard_bits", "leaf.prefix")
    )


def _place(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Add `shard` and `shard_bits` to stored rows that have `hash`, `row` and `n_bytes`.

    Where even the whole hash leaves a bucket too large, its rows are told apart by the bits of
    `row`. No two rows share those, so every row finds its place.
    """
    placed, rest = None, rows.withColumn("before", F.lit(""))
    for word in ("hash", "row"):
        for bits in range(STEP, WORD_BITS + 1, STEP):
            rest = rest.withColumn("cell", F.shiftrightunsigned(word, WORD_BITS - bits))
            least_bits = 0 if word == "hash" and bits == STEP else bits - STEP + 1
            leaves = _leaves(rest, least_bits, bits, max_bytes).checkpoint()
            found = rest.join(leaves, ["before", "cell"]).drop("cell")
            placed = found if placed is None else placed.union(found)
            rest = rest.join(leaves, ["before", "cell"], "left_anti").drop("cell")
            if rest.isEmpty():
                return _named(placed)
        rest = rest.withColumn("before", F.lpad(F.bin(word), WORD_BITS, "0"))
    return _named(placed)


def _named(placed: DataFrame) -> DataFrame:
    bits = F.when(F.col("shard_bits") == 0, "").otherwise(F.expr("lpad(bin(prefix), shard_bits, '0')"))
    name = F.concat("before", bits)
    return placed.select(
        *(c for c in placed.columns if c not in ("hash", "row", "before", "prefix", "shard_bits")),
        F.char_length(name).alias("shard_bits"),
        F.when(name == "", "all").otherwise(name).alias("shard"),
    )


def assign_shards(docs: DataFrame, max_bytes: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, `n_bytes` of the text in UTF-8, `shard_bits` and `shard`, the hash bits that name it.

    No shard exceeds `max_bytes`, except for one that holds a single, larger text. The upper half
    of the hash comes from the id, so ids stay together where they can; the lower half comes from
    the stored row, so a repeated or null id can be split as well. Null texts have 0 bytes. A
    table that fits as a whole is the shard `all`; an empty table has none.
    """
    narrow = docs.select(
        F.col(doc_id).alias("id"),
        F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
        F.monotonically_increasing_id().alias("row"),
    )
    return _place(_hashed(shared_copy(narrow, "sizes")), max_bytes).select(
        F.col("id").alias(doc_id), "n_bytes", "shard_bits", "shard"
    )


def _hashed(stored: DataFrame) -> DataFrame:
    upper = F.shiftleft(F.shiftright(F.xxhash64("id"), 32), 32)
    return stored.withColumn("hash", upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64("row"), 32)))


def write_shards(docs: DataFrame, path: str, max_bytes: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write `docs` as Parquet under `path`, one folder `shard=...` for each shard of at most `max_bytes` of text."""
    stored = shared_copy(docs.withColumn("__row", F.monotonically_increasing_id()), "unsharded")
    sizes = stored.select(
        F.col(doc_id).alias("id"),
        F.octet_length(whole_text(text)).cast("long").alias("n_bytes"),
        F.col("__row").alias("row"),
        F.col("__row").alias("stored_row"),
    )
    placed = _place(_hashed(sizes), max_bytes).select(F.col("stored_row").alias("__row"), "shard")
    rows = stored.drop("shard").join(placed, "__row").drop("__row")
    rows.repartition("shard").write.partitionBy("shard").parquet(path)
