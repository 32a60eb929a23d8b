"""Best-fit packing of token pieces into sequences of a fixed capacity.

The packing runs in bulk steps over documents and gaps sorted by size. A step takes all pieces
of one length, longest first, and moves them to the successor gap, the smallest one that still
holds them; pieces that want the same gap are dealt out by their rank, the gaps shrink, and the
next step follows. Pieces of equal length are interchangeable, and so are sequences with equal
gaps, so a step works on runs of them. There are at most `capacity` lengths, which bounds the
plan whatever the number of documents. Ranking the pieces and matching each to its place are
distributed.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_GROUP = 50_000


class Run(NamedTuple):
    """Pieces of one length, by rank, and the consecutive sequences that take them."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_runs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Best-fit decreasing over `counts` of pieces per length."""
    sizes: list[int] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    runs: list[Run] = []
    opened = 0

    def put(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = -(-left // (capacity // length))
                put(capacity, opened, new)
                opened += new
                continue
            gap = sizes[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = min(gap // length, left)
            used = min(count, left // each)
            runs.append(Run(length, rank, rank + used * each, first, each, capacity - gap))
            put(gap - each * length, first, used)
            put(gap, first + used, count - used)
            rank += used * each
            left -= used * each
    return runs


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add `sequence_id` and `offset` to every row of `pieces`, which has a `length` of 1 to `capacity`.

    Sequences hold at most `capacity` tokens and are filled without gaps from offset 0. Equal
    rows are separate pieces. An empty table stays empty. `pieces` is read twice; pass a stored
    table if it is costly to compute.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_runs(counts, capacity),
        "run_length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long",
    )
    groups = 16 + sum(counts.values()) // ROWS_PER_GROUP
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(key, "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        dealt.groupBy("length", "__group")
        .agg(F.count("*").alias("__n"))
        .select("length", "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy("length", "__group").orderBy(key, "start")
    rank = F.col("__before") + F.col("__nth") - F.col("first_rank")
    return (
        dealt.withColumn("__nth", F.row_number().over(within) - 1)
        .join(sizes, ["length", "__group"])
        .join(
            F.broadcast(plan),  # bounded by the capacity, not by the documents
            (F.col("length") == F.col("run_length"))
            & (F.col("__before") + F.col("__nth") >= F.col("first_rank"))
            & (F.col("__before") + F.col("__nth") < F.col("end_rank")),
        )
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(rank / F.col("per_sequence"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + (rank % F.col("per_sequence")) * F.col("length")).cast("long").alias("offset"),
        )
    )
