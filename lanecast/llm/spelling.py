"""Groups words of a corpus with their spelling variants, one edit apart.

A word is a point that counts its letters. One edit moves a point little: an inserted letter raises
one count, a replaced one raises one and lowers another. For every word length a k-d tree over the
points therefore finds all neighbours by looking only into boxes that such a move can reach; letter
order is compared for those few. The upper levels of the trees deal the words out to tasks, the
lower ones are built inside a task. Neighbours of different length are found from the longer one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.common import shared_copy, whole_text

RUN = re.compile("[a-zÀ-ÿ]+")
NOT_A_RUN = re.compile("[^A-Za-zÀ-ÿ]")
SLICE_CHARS = 1 << 20
#: Words counted in a task before it passes its counts on.
COUNTED_WORDS = 500_000
#: Letters a to z have a count each, which others share.
LETTERS = 32
#: One word in so many, by hash, shapes the upper levels of the trees.
SAMPLED = 64
#: Sampled words in a box that becomes a task; about SAMPLED times as many words meet there.
BOX_SAMPLE = 128
#: If the vocabulary is so large that more words than this would be sampled, fewer are, and boxes hold more.
MOST_SAMPLED = 1_000_000
LEAF = 48
#: Letters of word pairs that are compared at once.
COMPARED = 1 << 20
#: How far the letter counts of a neighbour as long, or one letter shorter, may be raised and lowered.
MOVES = {0: (1, 1), -1: (0, 1)}


def _slices(text: str) -> Iterator[str]:
    """A long text in parts that end between words."""
    start = 0
    while len(text) - start > SLICE_CHARS:
        end = NOT_A_RUN.search(text, start + SLICE_CHARS)
        if end is None:
            break
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def word_counts(docs: DataFrame, misspelt: int = 0) -> DataFrame:
    """`word` and how often it occurs, `n`, in a table of two columns, id and text.

    Words are runs of a-z and U+00C0 to U+00FF after A-Z have been lower-cased. With `misspelt`,
    every so-manieth word of a document, by a checksum of id and word, lacks a letter.
    """

    def found(name: object, text: str) -> Iterator[tuple[str, int]]:
        words: Counter[str] = Counter()
        for part in _slices(text):
            words.update(RUN.findall(part.encode().lower().decode()))
        for word, n in words.items():
            if misspelt and (h := zlib.crc32(f"{name}:{word}".encode())) % misspelt == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            yield word, n

    def batch_of(counts: Counter[str]) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for name, text in zip(batch.column(0), batch.column(1)):
                name = name.as_py()
                for word, n in found("" if name is None else name, text.as_py()):
                    counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield batch_of(counts)
                    counts.clear()
        yield batch_of(counts)

    return docs.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter, up to 255 times."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    letter = (codes % LETTERS).astype(np.int64)
    rows = np.repeat(np.arange(len(words)), lengths)
    counts = np.bincount(rows * LETTERS + letter, minlength=len(words) * LETTERS)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, LETTERS)


class Node(NamedTuple):
    """Points whose count of `letter` is at most `limit` are in `low`, the others in `high`. A leaf has a number."""

    letter: int
    limit: int
    low: Node | None
    high: Node | None
    leaf: int
    parts: int


def build(points: np.ndarray, rows: np.ndarray, most: int, leaves: list[np.ndarray]) -> Node:
    """A tree whose leaves hold at most `most` points each, or points that don't differ; `leaves` gets their rows."""
    if len(rows) > most:
        own = points[rows]
        middle = np.sort(own, axis=0)[(len(rows) - 1) // 2]
        for limits in (middle, own.min(axis=0)):  # a limit at the median, or else above the least count
            low = own <= limits
            uneven = np.abs(low.sum(axis=0) - len(rows) / 2)
            letter = int(uneven.argmin())
            if uneven[letter] < len(rows) / 2:
                below = low[:, letter]
                halves = (build(points, rows[x], most, leaves) for x in (below, ~below))
                return Node(letter, int(limits[letter]), *halves, -1, 0)
    leaves.append(rows)
    return Node(0, 0, None, None, len(leaves) - 1, -(-len(rows) // most))


def reach(node: Node, points: np.ndarray, up: int, down: int) -> Iterator[tuple[Node, np.ndarray]]:
    """For each leaf the points that `up` raised and `down` lowered counts can bring into its box."""
    least, most = np.zeros(LETTERS, np.int64), np.full(LETTERS, 255)
    used = np.zeros((2, len(points)), np.int64)  # raised and lowered counts that a box needs so far
    open_nodes = [(node, np.arange(len(points)), used, least, most)]
    while open_nodes:
        node, rows, used, least, most = open_nodes.pop()
        if not len(rows):
            continue
        if node.leaf >= 0:
            yield node, rows
            continue
        x, count = node.letter, points[rows, node.letter].astype(np.int64)
        lowered, raised = used.copy(), used.copy()
        lowered[1] += np.maximum(count - node.limit, 0) - np.maximum(count - most[x], 0)
        raised[0] += np.maximum(node.limit + 1 - count, 0) - np.maximum(least[x] - count, 0)
        bounds = np.arange(LETTERS) == x
        lower_most, higher_least = np.where(bounds, node.limit, most), np.where(bounds, node.limit + 1, least)
        for side, needs, box in ((node.low, lowered, (least, lower_most)), (node.high, raised, (higher_least, most))):
            near = (needs[0] <= up) & (needs[1] <= down)
            open_nodes.append((side, rows[near], needs[:, near], *box))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words differ by one edit. Letters are along the first axis; `a` has as many as `b` or one more."""
    n = len(b)
    count = np.uint8 if n < 256 else np.int64
    if len(a) == n:
        return (a != b).sum(axis=0, dtype=count) == 1
    same_start = np.logical_and.accumulate(a[:n] == b, axis=0).sum(axis=0, dtype=np.int64)
    same_end = np.logical_and.accumulate((a[1:] == b)[::-1], axis=0).sum(axis=0, dtype=np.int64)
    return same_start + same_end >= n


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as columns of letters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).T
    return np.ascontiguousarray(codes.astype(np.uint8) if codes.size and codes.max() < 256 else codes)


def near_words(asked: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of `asked` and of `words` that are one edit apart. The former are all as long as the latter, or one longer."""
    points, a, b = letter_counts(words), _letters(asked), _letters(words)
    leaves: list[np.ndarray] = []
    tree = build(points, np.arange(len(words)), LEAF, leaves)
    for node, rows in reach(tree, letter_counts(asked), *MOVES[len(b) - len(a)]):
        inside = leaves[node.leaf]
        step = max(1, COMPARED // (len(inside) * len(b)))
        for low in range(0, len(rows), step):
            part = rows[low : low + step]
            i, j = np.nonzero(one_edit_apart(a[:, part, None], b[:, None, inside]))
            yield part[i], inside[j]


def _trees(words: DataFrame) -> dict[int, Node]:
    """The upper levels of the tree of every word length, from a sample."""
    fraction = max(SAMPLED, -(-words.count() // MOST_SAMPLED))
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(fraction)) == 0).select("word").toPandas()["word"]
    by_length = defaultdict(list)
    for word in sample:
        by_length[len(word)].append(word)
    return {n: build(letter_counts(x), np.arange(len(x)), BOX_SAMPLE, []) for n, x in by_length.items()}


ALONE = Node(0, 0, None, None, 0, 1)
DEALT = ["length", "box", "part", "word", "n", "move"]


def _dealt(words: DataFrame) -> DataFrame:
    """Every word once for its own box (`move` is null) and once for each other box where neighbours may be.

    Neighbours of one length would find each other twice, so a word asks only in boxes after its own.
    """
    shared = words.sparkSession.sparkContext.broadcast(_trees(words))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            texts = np.array(batch.column(0).to_pylist(), object)
            lengths = np.fromiter(map(len, texts), np.int64, len(texts))
            hashes = np.fromiter((zlib.crc32(x.encode()) for x in texts), np.int64, len(texts))
            box, own_part = np.zeros((2, len(texts)), np.int64)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                points = letter_counts(list(texts[rows]))
                for move, (up, down) in [(None, (0, 0)), *MOVES.items()]:
                    to = length + (move or 0)
                    for node, found in reach(trees.get(to, ALONE), points, up, down):
                        found = rows[found]
                        if move is None:
                            box[found], own_part[found] = node.leaf, hashes[found] % node.parts
                        for part in range(node.parts):  # words that no box parts are dealt to several tasks
                            if move is None:
                                sent = found[own_part[found] == part]
                            elif move == 0:
                                before = (box[found] == node.leaf) & (own_part[found] < part)
                                sent = found[(box[found] < node.leaf) | before]
                            else:
                                sent = found
                            place = [pa.array(np.full(len(sent), x, np.int32)) for x in (to, node.leaf, part)]
                            dealt = [batch.column(i).take(pa.array(sent)) for i in (0, 1)]
                            moves = pa.array([move] * len(sent), pa.int32())
                            yield pa.RecordBatch.from_arrays([*place, *dealt, moves], names=DEALT)

    return words.mapInArrow(deal, "length int, box int, part int, word string, n long, move int")


def _meet(group: pa.Table) -> pa.Table:
    """For each word here: how many neighbours it meets, and the most frequent of them."""
    move = group.column("move").to_numpy(zero_copy_only=False).astype(float)
    words, n = group.column("word").to_pylist(), group.column("n").to_numpy()
    own = np.flatnonzero(np.isnan(move))
    inside = [words[i] for i in own]
    pairs = [np.empty((2, 0), np.int64)]
    for asking in (own, *(np.flatnonzero(move == x) for x in MOVES)):
        if len(asking) and len(own):
            for i, j in near_words([words[x] for x in asking], inside):
                pairs.append(np.stack([asking[i], own[j]])[:, (asking[i] < own[j]) | (asking is not own)])
    found = np.concatenate(pairs, axis=1)
    word, other = np.concatenate([found, found[::-1]], axis=1)
    alphabetic = np.empty(len(words), np.int64)
    alphabetic[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((alphabetic[other], -n[other], word))
    met, first, n_near = np.unique(word[order], return_index=True, return_counts=True)
    best = other[order][first]
    columns = [pa.array([words[i] for i in met], pa.string()), pa.array(n_near, pa.int64())]
    columns += [pa.array(n[best], pa.int64()), pa.array([words[i] for i in best], pa.string())]
    return pa.table(columns, names=["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """Map each `word` with a `form` to the end of its chain. Every step doubles how far a word has come."""
    at = shared_copy(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = shared_copy(at.join(further, "root", "left"), "forms")
        at = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return at


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_n: int = 3, more: int = 2) -> DataFrame:
    """Groups the words of a table of `word` and `n`, one row per word.

    Returns the words with enough letters and occurrences, with `n`, the number `n_near` of words
    one inserted, deleted or replaced letter away, `form` with `form_n`, the most frequent of
    those (ties: the first in code-point order) if it is at least `more` times as frequent, and
    `root`, where the chain of forms ends; a word without a form is its own root. Null words are
    left out. An empty table gives an empty result.
    """
    words = counts.select("word", F.col("n").cast("long").alias("n"))
    words = shared_copy(words.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_n)), "words")
    boxes = _dealt(words).groupBy("length", "box", "part")
    met = boxes.applyInArrow(_meet, "word string, n_near long, form_n long, form string")
    least_form = F.struct((-F.col("form_n")).alias("less"), "form")
    near = met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(least_form).alias("best"))
    near = near.select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")
    has_form = F.col("form_n") >= more * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word",
        F.when(has_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    )
    joined = shared_copy(joined, "variants")
    rooted = joined.join(_roots(joined.where("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def corpus_words(docs: DataFrame, misspelt: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The word counts of whole texts. Null texts have no words, and a null id counts as an empty one."""
    return word_counts(docs.select(F.col(doc_id), whole_text(text)), misspelt)
