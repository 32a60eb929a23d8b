"""Exact removal of long byte strings that occur more than once, by hashes of anchors and byte ranges.

A suffix array would sort a suffix for every byte of the corpus. Here only some suffixes are
sampled, and buckets of equal prefixes are refined only as far as the question needs:

1. Among the 100-byte grams of each 400-byte window the one with the least hash is its anchor.
   Equal windows have equal anchors, so a window whose anchor's gram is alone in its bucket
   occurs once. That settles most of a corpus.
2. Windows next to each other that share an anchor form a range. Ranges are bucketed by the hash
   of all bytes they cover. A range that is not alone repeats as a whole.
3. What is left are ranges at the edges of a repeat. If the bytes common to all windows of such a
   range occur elsewhere, its single windows are bucketed, together with one range of every kind
   that has the same common bytes and has been settled before.

Buckets are hashes that Spark aggregates, so a passage in a third of all documents costs a row a
task, not a task. Texts that are equal as a whole take part once, with their number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.common import shared_copy, whole_text

GRAM = 100
RANGE = 32
SLICE = 1 << 19
POSITION_BITS = 20
MULTIPLIER = 0x9E3779B97F4A7C15
SPAN = "array<struct<start:long,end:long>>"


class Powers:
    """Powers of the hash's multiplier and its inverse, and a random number for each byte value."""

    def __init__(self, n: int):
        random = np.random.default_rng(20)
        self.byte = random.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        inverse = pow(MULTIPLIER, -1, 1 << 64)
        self.up, self.down = np.full(n, MULTIPLIER, np.uint64), np.full(n, inverse, np.uint64)
        for powers in (self.up, self.down):
            powers[0] = 1
            np.cumprod(powers, dtype=np.uint64, out=powers)


_powers: list[Powers] = []


class Hashed:
    """Bytes whose every substring has a hash in constant time."""

    def __init__(self, data: np.ndarray):
        if not _powers:
            _powers.append(Powers(2 * SLICE))
        self.powers = _powers[0]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.powers.byte[data] * self.powers.up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.powers.down[start]
        h ^= h >> np.uint64(30)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(27)
        h *= np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


class Slice(NamedTuple):
    """Part of a text with its windows: `anchor` has the anchor's position for each window start."""

    start: int
    hashed: Hashed
    anchor: np.ndarray
    length: int


def _slices(data: np.ndarray, length: int) -> Iterator[Slice]:
    """The windows of a text in parts of bounded size."""
    for start in range(0, len(data) - length + 1, SLICE):
        part = data[start : start + SLICE + length - 1]
        hashed = Hashed(part)
        at = np.arange(len(part) - GRAM + 1)
        mask = np.uint64((1 << POSITION_BITS) - 1)
        # The position in the low bits makes the leftmost of equal grams the least.
        least = (hashed.of(at, at + GRAM) & ~mask) | at.astype(np.uint64)
        grams, span = length - GRAM + 1, 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < grams:
            rest = grams - span
            least = np.minimum(least[:-rest], least[rest:])
        yield Slice(start, hashed, (least & mask).astype(np.int64), length)


def _anchor_grams(part: Slice) -> np.ndarray:
    first = np.flatnonzero(np.diff(part.anchor, prepend=-1))
    return part.hashed.of(part.anchor[first], part.anchor[first] + GRAM).view(np.int64)


class Ranges(NamedTuple):
    """Neighbouring windows with a common anchor: first and last start, and the hashes of their bytes."""

    first: np.ndarray
    last: np.ndarray
    common: np.ndarray
    whole: np.ndarray


def _ranges(part: Slice, alone: np.ndarray) -> Ranges:
    """The slice's ranges, except those whose anchor gram is among `alone`."""
    start = np.arange(len(part.anchor))
    block = (part.anchor - start) // RANGE
    first = np.flatnonzero(np.diff(part.anchor, prepend=-1) | np.diff(block, prepend=-1))
    last = np.append(first[1:], len(start)) - 1
    anchor, block = part.anchor[first], block[first]
    repeats = ~np.isin(part.hashed.of(anchor, anchor + GRAM).view(np.int64), alone)
    first, last, anchor, block = first[repeats], last[repeats], anchor[repeats], block[repeats]
    from_ = anchor - block * RANGE
    common = part.hashed.of(from_, from_ + part.length - RANGE + 1)
    whole = part.hashed.of(first, last + part.length)
    return Ranges(first, last, common.view(np.int64), whole.view(np.int64))


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8)


def _list(value: pa.Scalar) -> np.ndarray:
    return np.empty(0, np.int64) if value.values is None else value.values.to_numpy(zero_copy_only=False)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {name: batch.column(i)[row] for i, name in enumerate(batch.schema.names)}


def _batches(found: Iterator[tuple], names: list[str], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Tuples of equally long columns, gathered into batches."""
    held, size = [], 0
    for columns in found:
        held.append(columns)
        size += len(columns[0])
        if size >= rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names=names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*held)], names=names)


def repeated_spans(docs: DataFrame, length: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the id, `n_bytes`, the `spans` of bytes to remove, and `kept_sha256` of the other bytes.

    A byte goes if a string of `length` bytes that covers it also starts anywhere else in the
    table, overlaps and the same text included. Strings are judged on the texts as given (UTF-8)
    and never cross rows. Spans are maximal, in order, end exclusive. A null or empty text has no
    spans; repeated rows are copies of each other, so all of them lose everything if they are
    long enough. `length` is from 200 to 524,288.
    """
    if not 2 * GRAM <= length <= SLICE:
        raise ValueError(f"length must be from {2 * GRAM} to {SLICE}")
    content = whole_text(text)
    rows = docs.select(
        F.col(doc_id).alias("id"),
        content.alias("text"),
        F.xxhash64(content).alias("key"),
        F.crc32(content).alias("check"),
    )

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for row in _texts(batches):
                for part in _slices(_bytes(row["text"]), length):
                    grams = _anchor_grams(part)
                    yield np.full(len(grams), row["key"].as_py()), grams

        return _batches(found(), ["key", "gram"])

    long_rows = rows.where(F.octet_length("text") >= length)
    single_grams = (
        long_rows.select("key", "text")
        .mapInArrow(anchors, "key long, gram long")
        .groupBy("gram")
        .agg(F.count("*").alias("n"), F.min("key").alias("key"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("gram").alias("alone"))
    )
    texts = long_rows.groupBy("key", "check").agg(F.first("text").alias("text"), F.count("*").alias("copies"))

    def with_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                any(len(_ranges(p, _list(alone)).first) for p in _slices(_bytes(value), length))
                for value, alone in zip(batch.column("text"), batch.column("alone"))
            ]
            yield batch.filter(pa.array(keep, pa.bool_()))

    candidates = texts.join(single_grams, "key", "left")
    candidates = shared_copy(candidates.mapInArrow(with_repeats, candidates.schema), "repeating-texts")

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for row in _texts(batches):
                for part in _slices(_bytes(row["text"]), length):
                    r = _ranges(part, _list(row["alone"]))
                    n = len(r.first)
                    yield np.full(n, row["key"].as_py()), r.common, r.whole, np.full(n, row["copies"].as_py())

        return _batches(found(), ["key", "common", "whole", "copies"])

    kinds = shared_copy(
        candidates.mapInArrow(ranges, "key long, common long, whole long, copies long")
        .groupBy("whole")
        .agg(F.sum("copies").alias("n"), F.min("key").alias("key"), F.min("common").alias("common")),
        "range-kinds",
    )
    unsettled = (
        kinds.groupBy("common")
        .agg(F.sum("n").alias("all"), F.min("n").alias("least"))
        .where("all > 1 AND least = 1")
        .select("common", F.lit(True).alias("asked"))
    )
    single = F.col("n") == 1
    asked = kinds.join(unsettled, "common", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
    lists = shared_copy(
        asked.where(single | F.col("asked"))
        .groupBy("key")
        .agg(
            F.collect_list(F.when(single & ~F.col("asked"), F.col("whole"))).alias("closed"),
            F.collect_list(F.when(single & F.col("asked"), F.col("whole"))).alias("open"),
            F.collect_list(F.when(~single, F.col("whole"))).alias("settled"),
        ),
        "range-lists",
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for row in _texts(batches):
                told = set()
                for part in _slices(_bytes(row["text"]), length):
                    r = _ranges(part, _list(row["alone"]))
                    for name, weight in (("open", 1), ("settled", 2)):
                        chosen = np.flatnonzero(np.isin(r.whole, _list(row[name])))
                        if weight == 2:  # one range of each kind
                            chosen = [i for i in chosen if not (r.whole[i] in told or told.add(r.whole[i]))]
                        at = _starts(r.first[chosen], r.last[chosen])
                        hashes = part.hashed.of(at, at + length).view(np.int64)
                        yield np.full(len(at), row["key"].as_py()), hashes, np.full(len(at), weight)

        return _batches(found(), ["key", "hash", "weight"])

    single_windows = (
        candidates.join(lists.where(F.size("open") + F.size("settled") > 0), "key")
        .mapInArrow(windows, "key long, hash long, weight long")
        .groupBy("hash")
        .agg(F.sum("weight").alias("n"), F.min("key").alias("key"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("hash").alias("once"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, digests = [], []
            for row in _texts(iter([batch])):
                data = _bytes(row["text"])
                found = _covered(data, length, *(_list(row[x]) for x in ("alone", "closed", "open", "once")))
                edges = np.flatnonzero(np.diff(found.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                spans.append([{"start": s, "end": e} for s, e in edges.tolist()])
                digests.append(hashlib.sha256(data[~found].tobytes()).hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("check"), pa.array(spans, kind), pa.array(digests, pa.string())],
                names=["key", "check", "spans", "kept"],
            )

    removed = (
        candidates.join(lists.select("key", "closed", "open"), "key", "left")
        .join(single_windows, "key", "left")
        .mapInArrow(remove, f"key long, check long, spans {SPAN}, kept string")
    )
    narrow = rows.select(
        "id", "key", "check", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")
    )
    return narrow.join(removed, ["key", "check"], "left").select(
        F.col("id").alias(doc_id),
        "n_bytes",
        F.coalesce("spans", F.array().cast(SPAN)).alias("spans"),
        F.coalesce("kept", "sha").alias("kept_sha256"),
    )


def _starts(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All window starts from each `first` to its `last`."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _covered(
    data: np.ndarray, length: int, alone: np.ndarray, closed: np.ndarray, open_: np.ndarray, once: np.ndarray
) -> np.ndarray:
    """Which bytes lie in a repeated window. `closed` ranges have none, in `open_` ones all but those in `once` are."""
    change = np.zeros(len(data) + 1, np.int64)
    for part in _slices(data, length):
        r = _ranges(part, alone)
        asked = np.isin(r.whole, open_)
        whole = ~asked & ~np.isin(r.whole, closed)
        at = _starts(r.first[asked], r.last[asked])
        at = at[~np.isin(part.hashed.of(at, at + length).view(np.int64), once)]
        np.add.at(change, part.start + np.concatenate([r.first[whole], at]), 1)
        np.add.at(change, part.start + length + np.concatenate([r.last[whole], at]), -1)
    return np.cumsum(change[:-1]) > 0
