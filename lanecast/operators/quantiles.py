"""Exact quantiles with bounded memory per task.

Spark's exact `percentile` merges every distinct value of a group in one task,
so a large group (a whole column for a global median) must fit in one task.
This operator finds the same interpolated quantiles by narrowing a value
bracket around the wanted order statistics:

1. one pass counts the values of each series and finds their finite range;
2. while a bracket still holds many distinct values, one pass counts the
   values in equal-width buckets of the bracket (a table of series x buckets)
   and keeps only the bucket holding the two wanted order statistics; where
   they fall into two buckets, they are the last value of one and the first
   of the other;
3. a final pass ranks the few distinct values left in each bracket.

Infinite values are set aside by their number, so they never widen a bracket.

Every pass aggregates before it shuffles, and every window spans at most one
bracket's distinct values, so a hot series costs no more memory than a cold one.
Quantiles interpolate linearly between order statistics at q * (n - 1).

Whole columns, without groups, are packed into matrices once. All columns of a table share each pass over
them, and only the few values inside the last brackets become rows of their own.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.operators.blocks import kept_blocks, map_matrices

BUCKETS = 4096
MAX_CANDIDATES = 200_000
# Parts into which a pass over whole columns cuts each bracket.
COLUMN_PARTS = 1024
# Values of a whole column that are ranked one by one.
COLUMN_CANDIDATES = 1000


def exact_quantiles(
    values: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    max_candidates: int = MAX_CANDIDATES,
    buckets: int = BUCKETS,
) -> DataFrame:
    """`(keys..., prob, quantile)` for every series (distinct keys) with at least one non-null value.

    `values` holds one row per value; nulls are ignored and NaN must already be null.
    """
    if not keys:
        with kept_blocks(values, [F.col(value)]) as blocks:
            found = block_quantiles(blocks, [(0, p) for p in probs], min(max_candidates, COLUMN_CANDIDATES))
        rows = [F.struct(F.lit(float(p)).alias("prob"), F.lit(q).alias("quantile")) for p, q in zip(probs, found)]
        return values.sparkSession.range(1).select(F.inline(F.array(*rows))).where("quantile IS NOT NULL")
    position = F.col("_prob") * (F.col("_n") - 1)
    return _at_positions(values, keys, value, probs, position, max_candidates, buckets)


def exact_order_statistics(
    values: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    max_candidates: int = MAX_CANDIDATES,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Like `exact_quantiles`, but the smallest value with at least a share `prob` of all values at or below it."""
    # Rounded first: a product such as 0.1 * 30 may lie just above the whole number it stands for.
    position = F.greatest(F.ceil(F.round(F.col("_prob") * F.col("_n"), 6)) - 1, F.lit(0)).cast("double")
    return _at_positions(values, keys, value, probs, position, max_candidates, buckets)


def _at_positions(
    values: DataFrame, keys: list[str], value: str, probs: list[float], position: Column, max_candidates: int, buckets: int
) -> DataFrame:
    keys = list(keys)
    if not keys:
        values = values.withColumn("_all", F.lit(0))
        return _at_positions(values, ["_all"], value, probs, position, max_candidates, buckets).drop("_all")
    series = keys + ["_prob"]
    vals = values.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    spark = values.sparkSession
    probs_df = spark.createDataFrame([(float(p),) for p in probs], "_prob double")
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    inside = F.when((F.col("_v") > low) & (F.col("_v") < high), F.col("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(inside).alias("_min"), F.max(inside).alias("_max"),
        F.count_if(F.col("_v") == low).alias("_lowest"), F.count_if(F.col("_v") == high).alias("_highest"),
        F.approx_count_distinct(inside).alias("_distinct"),
    )
    # Positions of the two order statistics around the wanted one, 0-based, and what lies below the bracket.
    state = stats.crossJoin(F.broadcast(probs_df)).withColumn("_pos", position).withColumns(
        {"_k0": F.floor("_pos").cast("bigint"), "_k1": F.ceil("_pos").cast("bigint")}
    )
    first_high = F.col("_n") - F.col("_highest")
    touches_infinity = (F.col("_k0") < F.col("_lowest")) | (F.col("_k1") >= first_high)

    def bound(k: str, otherwise: Column) -> Column:
        value = F.when(F.col(k) < F.col("_lowest"), low).when(F.col(k) >= first_high, high)
        return F.when(touches_infinity, value.otherwise(otherwise)).otherwise(F.col("_min" if k == "_k0" else "_max"))

    # Next to an infinite order statistic, the other one is the last or first finite value.
    state = state.select(
        *series, bound("_k0", F.col("_max")).alias("_lo"), bound("_k1", F.col("_min")).alias("_hi"), "_distinct",
        "_pos", F.col("_lowest").alias("_below"), "_k0", "_k1", touches_infinity.alias("_found"),
    )
    state = _materialise(state)
    while not state.filter(_needs_narrowing(max_candidates)).isEmpty():
        state = _materialise(_narrow(vals, state, series, keys, buckets, max_candidates))
    return _select(vals, state, series, keys)


def _needs_narrowing(max_candidates: int):
    """A bracket of some width with many distinct values, whose ends aren't yet the order statistics themselves."""
    return ~F.col("_found") & (F.col("_distinct") > max_candidates) & (F.col("_hi") > F.col("_lo"))


def _materialise(df: DataFrame) -> DataFrame:
    """Per-series state, computed once and read back instead of recomputed every round.

    It has one row per group and probability. Read back from storage its size is
    known when joins are planned, so Spark broadcasts it only when it is small
    and joins by shuffle when there are very many groups.
    """
    from lanecast.session import output_dir

    path = output_dir(df.sparkSession, "quantile_state")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _narrow(vals: DataFrame, state: DataFrame, series, keys, buckets: int, max_candidates: int) -> DataFrame:
    """One bucket-count pass over the values inside wide brackets; returns the narrowed state."""
    wide = state.filter(_needs_narrowing(max_candidates))
    done = state.filter(~_needs_narrowing(max_candidates))
    # Divided before subtracting: the difference of two finite values may be infinite.
    width = F.col("_hi") / F.lit(buckets) - F.col("_lo") / F.lit(buckets)
    place = F.col("_v") / width - F.col("_lo") / width
    inside = vals.join(wide.select(*series, "_lo", "_hi"), keys).filter(
        (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    ).withColumn(
        "_b", F.greatest(F.least(F.floor(place), F.lit(buckets - 1)), F.lit(0)).cast("int")
    )
    counts = inside.groupBy(*series, "_b").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_blo"), F.max("_v").alias("_bhi"),
        F.approx_count_distinct("_v").alias("_bd"),
    )
    running = Window.partitionBy(*series).orderBy("_b")
    located = (
        counts.join(wide.select(*series, "_below", "_k0", "_k1"), series)
        .withColumn("_end", F.col("_below") + F.sum("_c").over(running.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_start", F.col("_end") - F.col("_c"))
        # Keep the buckets that hold position k0 or k1 (and any between them).
        .filter((F.col("_end") > F.col("_k0")) & (F.col("_start") <= F.col("_k1")))
    )
    apart = F.count(F.lit(1)) > 1
    narrowed = located.groupBy(*series).agg(
        F.when(apart, F.min("_bhi")).otherwise(F.min("_blo")).alias("_lo"),
        F.when(apart, F.max("_blo")).otherwise(F.max("_bhi")).alias("_hi"),
        F.sum("_bd").alias("_distinct"), F.min("_start").alias("_below"), apart.alias("_found"),
    )
    refreshed = wide.drop("_lo", "_hi", "_distinct", "_below", "_found").join(narrowed, series)
    cols = [*series, "_lo", "_hi", "_distinct", "_pos", "_below", "_k0", "_k1", "_found"]
    return done.select(*cols).unionByName(refreshed.select(*cols))


def _select(vals: DataFrame, state: DataFrame, series, keys) -> DataFrame:
    """Ranks the distinct values inside each final bracket and interpolates the two order statistics."""
    bounds = state.filter(~F.col("_found")).select(*series, "_lo", "_hi", "_below", "_pos", "_k0", "_k1")
    inside = vals.join(bounds, keys).filter((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    distinct = inside.groupBy(*series, "_v", "_below", "_pos", "_k0", "_k1").agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(*series).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = distinct.withColumn("_end", F.col("_below") + F.sum("_c").over(running)).withColumn(
        "_start", F.col("_end") - F.col("_c")
    )
    picked = ranked.groupBy(*series).agg(
        _value_at("_k0").alias("_x0"), _value_at("_k1").alias("_x1"), F.first("_pos").alias("_pos")
    )
    found = state.filter("_found").select(*series, F.col("_lo").alias("_x0"), F.col("_hi").alias("_x1"), "_pos")
    picked = picked.unionByName(found)
    frac = F.col("_pos") - F.floor("_pos")
    between = F.col("_x0") + frac * (F.col("_x1") - F.col("_x0"))
    # At an exact position or between equals the order statistic itself is the answer (also when it is infinite).
    value = F.when((frac == 0) | (F.col("_x0") == F.col("_x1")), F.col("_x0")).otherwise(between)
    return picked.select(*keys, F.col("_prob").alias("prob"), value.alias("quantile"))


def _value_at(position: str):
    """The distinct value whose run of ranks covers the 0-based position."""
    holds = (F.col("_start") <= F.col(position)) & (F.col("_end") > F.col(position))
    return F.min(F.when(holds, F.col("_v")))


@dataclass
class _Bracket:
    """The smallest and largest value of a part of a column; `below` values are smaller, `inside` are in it.

    It holds the order statistics at positions `first` and `last`, counted over the whole column.
    """

    column: int
    low: float = float("-inf")
    high: float = float("inf")
    below: int = 0
    inside: int = 0
    first: int = 0
    last: int = 0


def column_quantiles(df: DataFrame, wanted: list[tuple[Column, float]]) -> list[float | None]:
    """The exact quantile of each (column, prob) over all rows, or None for a column without values."""
    with kept_blocks(df, [c for c, _ in wanted]) as blocks:
        return block_quantiles(blocks, [(i, p) for i, (_, p) in enumerate(wanted)])


def block_quantiles(
    blocks: DataFrame, wanted: list[tuple[int, float]], max_candidates: int = COLUMN_CANDIDATES
) -> list[float | None]:
    """The exact quantile of each (column number, prob) of packed columns; missing values are ignored.

    A pass leaves a thousandth of the different numbers that a bracket has room for, so there are few passes
    whatever the values and their number.
    """
    wide = {i: _Bracket(column) for i, (column, _) in enumerate(wanted)}
    narrow: dict[int, _Bracket] = {}
    positions: dict[int, float] = {}
    ends: dict[int, tuple[float, float]] = {}
    while wide:
        counted = _counted(blocks, sorted({(b.column, b.low, b.high) for b in wide.values()}))
        following = {}
        for i, b in wide.items():
            n, lows, highs = counted[b.column, b.low, b.high]
            if not len(n):
                continue
            upto = b.below + np.cumsum(n)
            if i not in positions:
                positions[i] = wanted[i][1] * (int(upto[-1]) - 1)
                b.first, b.last = math.floor(positions[i]), math.ceil(positions[i])
            at, to = np.searchsorted(upto, [b.first, b.last], side="right")
            if at != to:  # the last value of one part and the first of the next
                ends[i] = float(highs[at]), float(lows[to])
            elif lows[at] == highs[at]:
                ends[i] = float(lows[at]), float(lows[at])
            else:
                inside = int(n[at])
                part = _Bracket(b.column, float(lows[at]), float(highs[at]), int(upto[at]) - inside, inside, b.first, b.last)
                (narrow if inside <= max_candidates else following)[i] = part
        wide = following
    ends |= _ranked(blocks, narrow)
    out: list[float | None] = [None] * len(wanted)
    for i, (x0, x1) in ends.items():
        share = positions[i] - math.floor(positions[i])
        out[i] = x0 if share == 0 or x0 == x1 else x0 + share * (x1 - x0)
    return out


def _place(value: float) -> int:
    """The number of doubles between zero and the value, negative below zero."""
    (bits,) = struct.unpack("<q", struct.pack("<d", value))
    return bits if bits >= 0 else -(bits & 0x7FFFFFFFFFFFFFFF)


def _cuts(low: float, high: float) -> np.ndarray:
    """Numbers that cut a bracket into parts with room for equally many different doubles."""
    start, end = _place(low), _place(high) + 1
    places = np.array([start + (end - start) * i // COLUMN_PARTS for i in range(1, COLUMN_PARTS)], np.int64)
    return np.copysign(np.abs(places).view(np.float64), places)


def _counted(
    blocks: DataFrame, spans: list[tuple[int, float, float]]
) -> dict[tuple[int, float, float], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each (column, low, high): count, smallest and largest value of its parts that have values, in order."""
    cuts = [_cuts(low, high) for _, low, high in spans]

    def count(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        shape = len(spans), COLUMN_PARTS
        n, lows, highs = np.zeros(shape, np.int64), np.full(shape, np.inf), np.full(shape, -np.inf)
        for matrix in matrices:
            for i, (column, low, high) in enumerate(spans):
                x = matrix[column]
                x = np.sort(x[(x >= low) & (x <= high)])
                starts = np.concatenate([[0], np.searchsorted(x, cuts[i]), [len(x)]])
                sizes = np.diff(starts)
                some = np.flatnonzero(sizes)
                n[i] += sizes
                lows[i, some] = np.minimum(lows[i, some], x[starts[some]])
                highs[i, some] = np.maximum(highs[i, some], x[starts[some + 1] - 1])
        span, part = np.nonzero(n)
        columns = [pa.array(x) for x in (span, part, n[span, part], lows[span, part], highs[span, part])]
        yield pa.RecordBatch.from_arrays(columns, names=["span", "part", "n", "low", "high"])

    parts = map_matrices(blocks, count, "span long, part long, n long, low double, high double")
    found = parts.groupBy("span", "part").agg(F.sum("n"), F.min("low"), F.max("high")).toArrow()
    span, part, *values = (c.to_numpy() for c in found.columns)
    order = np.lexsort([part, span])
    at = np.searchsorted(span[order], range(len(spans) + 1))
    return {key: tuple(v[order[at[i] : at[i + 1]]] for v in values) for i, key in enumerate(spans)}


def _ranked(blocks: DataFrame, brackets: dict[int, _Bracket]) -> dict[int, tuple[float, float]]:
    """The two order statistics of each bracket, from the few values inside it."""
    if not brackets:
        return {}

    spans = [(i, b.column, b.low, b.high) for i, b in brackets.items()]

    def pick(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for matrix in matrices:
            for i, column, low, high in spans:
                x = matrix[column]
                x = x[(x >= low) & (x <= high)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), i)), pa.array(x)], names=["bracket", "value"])

    picked = map_matrices(blocks, pick, "bracket long, value double").toArrow()
    bracket, value = (c.to_numpy() for c in picked.columns)
    found = {}
    for i, b in brackets.items():
        inside = np.sort(value[bracket == i])
        found[i] = float(inside[b.first - b.below]), float(inside[b.last - b.below])
    return found


def exact_medians(df: DataFrame, columns: dict, keys: list[str] | None = None) -> DataFrame:
    """Exact medians of several measures, one row per group: `(keys..., <name>...)`.

    `columns` maps an output name to a column expression over `df` (NaN already null).
    """
    keys = list(keys or [])
    if not keys:
        found = column_quantiles(df, [(c, 0.5) for c in columns.values()])
        row = df.sparkSession.range(1).select(*[F.lit(q).cast("double").alias(n) for n, q in zip(columns, found)])
        return row if any(q is not None for q in found) else row.limit(0)
    long = df.select(
        *keys, F.explode(F.array(*[F.struct(F.lit(n).alias("_median_of"), c.cast("double").alias("_x")) for n, c in columns.items()])).alias("_s")
    ).select(*keys, "_s._median_of", "_s._x")
    q = exact_quantiles(long, keys + ["_median_of"], "_x", [0.5])
    return q.groupBy(*keys).pivot("_median_of", list(columns)).agg(F.first("quantile"))

