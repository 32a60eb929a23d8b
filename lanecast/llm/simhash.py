"""Near-duplicate texts by 64-bit SimHash fingerprints and Golay-code keys.

Fingerprints that differ in at most four bits must meet under a common key. The 64 bits are cut
into three segments. Four errors leave either one segment unchanged and another with at most two
errors, or two segments with exactly one error each. The first case is keyed by one exact segment
and the Golay indices near another. In the second case the parity of both segments flips, so the
even side is keyed by its own index and the odd side by its neighbours' indices. That makes some
sixty keys a fingerprint instead of the 635,000 fingerprints within four bits.

Fingerprints that share a key are compared exactly. A key with more than `MEMBERS` fingerprints
is not compared pair by pair: its members are linked through the words halfway between them,
which is just as exact and grows in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.llm.common import shared_copy, whole_text
from lanecast.llm.components import connected_components
from lanecast.llm.golay import index, near_indices

SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MEMBERS = 2048
HASH_BLOCK = 1 << 16
ANY_ROLE = 2


def fingerprint(text: str, shingle_words: int = 4) -> int:
    """Majority bits of the hashes of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes both concern ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    n = len(words) - last
    counts = np.zeros(64, np.int64)
    for _ in range(0, n, HASH_BLOCK):
        block = np.array([digest(joined[s:e], SEED) for s, e in _take(spans, HASH_BLOCK)], "<u8")
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _take(items: Iterator, n: int) -> Iterator:
    for _, item in zip(range(n), items):
        yield item


def fingerprints(docs: DataFrame, doc_id: str, text: str, shingle_words: int) -> DataFrame:
    """`id` and `fingerprint` (the 64 bits as a signed long) of every row; null texts count as empty."""
    rows = docs.select(F.col(doc_id).alias("id"), whole_text(text).alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return rows.mapInArrow(compute, schema)


def _outer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All combinations of each row's left and right 12-bit indices; -1 where either is missing."""
    both = (left[:, :, None] << 12) | right[:, None, :]
    both[(left[:, :, None] < 0) | (right[:, None, :] < 0)] = -1
    return both.reshape(len(left), -1)


def _keys(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of fingerprints, as (row, key, role). Under a key with roles, only unequal roles can match."""
    parts = [((words >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    own = [index(p)[:, None] for p in parts]
    near = [near_indices(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
    odd = [(np.bitwise_count(p) & 1).astype(np.int64) for p in parts]
    table = 0
    for i in range(3):
        for j in range(3):
            if i != j:
                table += 1
                keys = np.where(near[j] < 0, -1, (parts[i][:, None] << 12) | near[j])
                row, column = np.nonzero(keys >= 0)
                yield row, keys[row, column] | table << 40, np.full(len(row), ANY_ROLE)
    for i, j in combinations(range(3), 2):
        table += 1
        sides = [
            np.where(odd[k][:, None] == 1, near[k], np.pad(own[k], ((0, 0), (0, near[k].shape[1] - 1)), constant_values=-1))
            for k in (i, j)
        ]
        keys = _outer(*sides)
        row, column = np.nonzero(keys >= 0)
        yield row, keys[row, column] | (odd[i] ^ odd[j])[row] << 24 | table << 40, odd[i][row]


def _emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 2048):
            words = batch.column(0).slice(low, 2048).to_numpy().astype(np.int64).view(np.uint64)
            for row, key, role in _keys(words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(role.astype(np.int8)), pa.array(words[row].view(np.int64))],
                    names=["key", "role", "word"],
                )


def _emit_halfway(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Every word within `radius` bits of each fingerprint."""
    flips = [0] + [sum(1 << b for b in bits) for k in range(1, radius + 1) for bits in combinations(range(64), k)]
    flips = np.array(flips, np.uint64)
    for batch in batches:
        for low in range(0, batch.num_rows, 64):
            words = batch.column(0).slice(low, 64).to_numpy().astype(np.int64).view(np.uint64)
            keys = (words[:, None] ^ flips[None, :]).ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.repeat(words, len(flips)).view(np.int64))],
                names=["key", "word"],
            )


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the trees of linked positions, each under its smallest position."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def _groups(key: np.ndarray, role: np.ndarray, word: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of each key; return links that join exactly those the close pairs join."""
    root = np.arange(len(key))
    at, lag = np.arange(len(key) - 1), 1
    while True:
        at = at[at + lag < len(key)]
        at = at[key[at + lag] == key[at]]
        if not len(at):
            break
        can = (role[at] == ANY_ROLE) | (role[at] != role[at + lag])
        close = can & (np.bitwise_count(word[at] ^ word[at + lag]) <= max_bits)
        root = _roots(root, at[close], at[close] + lag)
        lag += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return word[linked], word[root[linked]]


def _links(batches: Iterator[pa.RecordBatch], max_bits: int, members: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by key. Members of an overfull key come out with a null partner."""

    def out(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        left = pa.array(a.view(np.int64))
        right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([left, right], names=["a", "b"])

    held = [np.empty(0, np.int64), np.empty(0, np.int8), np.empty(0, np.uint64)]
    overfull = None
    for batch in batches:
        new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
        if overfull is not None:
            same = new[0] == overfull
            yield out(new[2][same])
            new = [x[~same] for x in new]
            if not len(new[0]):
                continue
            overfull = None
        key, role, word = (np.concatenate(x) for x in zip(held, new))
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        large = np.repeat(size > members, size)
        yield out(word[large])
        done = first[-1]
        small = ~large
        small[done:] = False
        # Keys with one member only can't link.
        small &= np.repeat(size > 1, size)
        if small.any():
            yield out(*_groups(key[small], role[small], word[small], max_bits))
        if size[-1] > members:
            overfull, done = key[-1], len(key)
        held = [key[done:], role[done:], word[done:]]
    if len(held[0]) > 1:
        yield out(*_groups(*held, max_bits))


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link neighbours among rows sorted by key."""
    last_key, last_word = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        key = np.concatenate([last_key, batch.column(0).to_numpy()])
        word = np.concatenate([last_word, batch.column(1).to_numpy()])
        same = np.flatnonzero((key[1:] == key[:-1]) & (word[1:] != word[:-1]))
        yield pa.RecordBatch.from_arrays([pa.array(word[same + 1]), pa.array(word[same])], names=["a", "b"])
        last_key, last_word = key[-1:], word[-1:]


def fingerprint_links(words: DataFrame, max_bits: int = 4, members: int = MEMBERS) -> DataFrame:
    """Links that connect exactly the distinct fingerprints connected by pairs at most `max_bits` apart."""
    if max_bits not in (2, 4):
        raise ValueError("max_bits must be 2 or 4")
    found = shared_copy(
        words.mapInArrow(_emit_keys, "key long, role byte, word long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(lambda x: _links(x, max_bits, members), "a long, b long")
        .distinct(),
        "fingerprint-links",
    )
    halfway = (
        found.where("b IS NULL")
        .select("a")
        .mapInArrow(lambda x: _emit_halfway(x, max_bits // 2), "key long, word long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_chain, "a long, b long")
    )
    return found.where("b IS NOT NULL").union(halfway)


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
    members: int = MEMBERS,
) -> DataFrame:
    """Per row of `docs`: its id, `fingerprint` (16 hex digits) and `component_id`.

    Texts are linked if their fingerprints differ in at most `max_bits` bits (2 or 4);
    `component_id` is the smallest id that links can reach. Null and empty texts have
    fingerprint zero and are linked like any other. Rows with a null id get their component's
    smallest id, null if it has none. Repeated rows come back as often as they went in.
    """
    rows = shared_copy(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    words = rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(words.select("fingerprint"), max_bits, members))
    rooted = words.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = rooted.join(smallest, "root").select(F.col("fingerprint").alias("__word"), "component_id")
    return rows.join(component, F.col("fingerprint") == F.col("__word")).select(
        F.col("id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
