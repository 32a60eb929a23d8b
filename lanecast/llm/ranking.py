"""Ranked lexical search: the best documents for each of many queries, by BM25 in whole numbers.

One pass over the texts keeps, for each document, its length and the counts of words that some
query holds. In a block of documents every such word is then a bitmap. Laying the bitmaps of a
query's words over each other gives each document a mask of the words it has. Documents with the
same mask have the same highest possible score, so masks are tried from the highest down, until no
untried mask can reach a place among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.llm.common import shared_copy, whole_text
from lanecast.llm.words import word_slices

#: Queries are searched in turns of at most about so many, so that what each task holds of them is bounded.
ITEMS_A_TURN = 2000
BLOCK_DOCS = 4096
#: Documents of a mask are scored in groups of at least so many.
SCORED_AT_ONCE = 64
#: The best of each task meet in so many parts per query, before the best of those meet in one.
MEETINGS = 32
COUNTS = "n_words long, terms array<int>, times array<long>"


class Query(NamedTuple):
    """One item: its distinct words as columns of the vocabulary, in ascending order, and how often it has each."""

    number: int
    terms: np.ndarray
    repeats: np.ndarray


class Totals(NamedTuple):
    """Documents with a word, words in all, and per vocabulary word its weight."""

    documents: int
    words: int
    weights: np.ndarray


def _queries(items: list[tuple[int, str | None]]) -> tuple[list[Query], dict[bytes, int]]:
    vocabulary: dict[bytes, int] = {}
    queries = []
    for number, text in items:
        counts = Counter(vocabulary.setdefault(w, len(vocabulary)) for words in word_slices(text) for w in words)
        if counts:
            terms = np.array(sorted(counts))
            queries.append(Query(number, terms, np.array([counts[t] for t in terms])))
    return queries, vocabulary


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Replace the last column, a text, by the text's length in words and its counts of vocabulary words."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)  # words of at most about ITEMS_A_TURN queries
    schema = T.StructType(docs.schema.fields[:-1] + T._parse_datatype_string(COUNTS).fields)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            lengths, terms, times = [], [], []
            for value in batch.column(batch.num_columns - 1):
                n, found = 0, Counter()
                for words in word_slices(value.as_py()):
                    n += len(words)
                    counts = Counter(words)
                    for w in counts.keys() & vocabulary.keys():
                        found[vocabulary[w]] += counts[w]
                lengths.append(n)
                terms.append(sorted(found))
                times.append([found[t] for t in terms[-1]])
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32()))]
            columns.append(pa.array(times, pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=schema.names)

    return docs.mapInArrow(count, schema)


def _totals(counted: DataFrame, n_terms: int) -> Totals:
    n, words = counted.where("n_words > 0").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    having = np.zeros(n_terms, np.int64)
    per_term = counted.select(F.explode("terms").alias("term")).groupBy("term").count()
    for row in per_term.collect():  # one row per vocabulary word at most
        having[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * d + 1))) for d in having.tolist()]
    return Totals(n, words, np.array(weights, np.int64))


def _share(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A word's part of the score before its weight; it grows with the word's count and falls with the length."""
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Block:
    """The term counts of some documents, with a bitmap over the documents for every vocabulary word."""

    def __init__(self, ids: np.ndarray, n_words: np.ndarray, terms: pa.Array, times: pa.Array, totals: Totals):
        self.ids, self.totals, n_terms = ids, totals, len(totals.weights)
        self.length = 25 + 75 * n_words * totals.documents // max(totals.words, 1)
        documents = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
        flat, self.times = terms.flatten().to_numpy(), times.flatten().to_numpy()
        self.keys = documents * n_terms + flat  # ascending
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, flat, _share(self.times, self.length[documents]))
        self.bitmaps = np.zeros((n_terms, -(-len(ids) // 8)), np.uint8)
        np.bitwise_or.at(self.bitmaps, (flat, documents >> 3), (128 >> (documents & 7)).astype(np.uint8))

    def masks(self, query: Query) -> tuple[np.ndarray, np.ndarray]:
        """The distinct masks of the query's words as rows of bits, and each document's place among them."""
        bits = np.unpackbits(self.bitmaps[query.terms], axis=1, count=len(self.ids))
        packed = np.packbits(bits, axis=0)
        whole = np.zeros((-(-len(packed) // 8) * 8, len(self.ids)), np.uint8)
        whole[: len(packed)] = packed
        words = np.ascontiguousarray(whole.T).view(np.uint64)
        place = np.zeros(len(self.ids), np.int64)
        for column in words.T:  # 64 words of the query at a time
            seen, part = np.unique(column, return_inverse=True)
            _, first, place = np.unique(place * len(seen) + part, return_index=True, return_inverse=True)
        return bits[:, first].T, place

    def scores(self, query: Query, documents: np.ndarray) -> np.ndarray:
        wanted = documents[:, None] * len(self.totals.weights) + query.terms
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        times = np.where(self.keys[at] == wanted, self.times[at], 0)
        weights = self.totals.weights[query.terms] * query.repeats
        return (weights * _share(times, self.length[documents, None])).sum(axis=1)

    def best(self, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents among the k best here that score `least` or more."""
        masks, place = self.masks(query)
        gains = self.totals.weights[query.terms] * query.repeats * self.most[query.terms]
        highest = masks @ gains
        order = np.argsort(-highest, kind="stable")
        by_mask = np.argsort(np.argsort(order)[place], kind="stable")  # documents, those of the best masks first
        ends = np.cumsum(np.bincount(place, minlength=len(masks))[order])
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start = 0
        for end, limit in zip(ends, np.append(highest[order][1:], 0)):
            if end - start >= SCORED_AT_ONCE or end == len(place) or limit < least:
                documents = by_mask[start:end]
                found = self.scores(query, documents)
                keep = found >= max(least, 1)
                ids, scores = top(np.append(ids, self.ids[documents[keep]]), np.append(scores, found[keep]), k)
                start = end
                if len(scores) == k:
                    least = max(least, int(scores[-1]))
            if limit < max(least, 1):
                break
        return ids, scores


def top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(counted: DataFrame, queries: list[Query], totals: Totals, k: int) -> DataFrame:
    shared = counted.sparkSession.sparkContext.broadcast((queries, totals))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, totals = shared.value
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        found = [nothing] * len(queries)
        for batch in batches:
            for low in range(0, batch.num_rows, BLOCK_DOCS):
                ids, n_words, terms, times = batch.slice(low, BLOCK_DOCS).columns
                block = Block(ids.to_numpy(), n_words.to_numpy(), terms, times, totals)
                for i, query in enumerate(queries):
                    ids, scores = found[i]
                    least = int(scores[-1]) if len(scores) == k else 1
                    more_ids, more_scores = block.best(query, k, least)
                    found[i] = top(np.append(ids, more_ids), np.append(scores, more_scores), k)
        numbers = np.repeat([q.number for q in queries], [len(ids) for ids, _ in found]).astype(np.int64)
        columns = [numbers, *(np.concatenate(x) for x in zip(nothing, *found))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["number", "doc_id", "score"])

    return counted.mapInArrow(search, "number long, doc_id long, score long")


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Each item's `k` highest-scoring documents: `item_id`, `rank` (from 1), `doc_id` and `score`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Only
    scores above 0 count; equal ones go to the smaller id. Null and empty texts have no words, so
    they neither find nor are found. Documents without an id are not found, but count in the
    statistics. Repeated documents take a place each; repeated items are answered once, and items
    that share an id but not a text are answered each. An empty table gives an empty result.
    """
    numbered = shared_copy(
        items.select(F.col(item_id).alias("item"), whole_text(text).alias("text"))
        .distinct()
        .withColumn("number", F.monotonically_increasing_id()),
        "queries",
    )
    turns = 1 + numbered.count() // ITEMS_A_TURN
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), whole_text(text))
    found = None
    for turn in range(turns):
        asked = numbered.where(F.pmod(F.xxhash64("number"), F.lit(turns)) == turn).select("number", "text").collect()
        queries, vocabulary = _queries([tuple(x) for x in asked])
        counted = shared_copy(_term_counts(texts, vocabulary), "term-counts")
        totals = _totals(counted, len(vocabulary))
        best = _search(counted.where("doc_id IS NOT NULL AND size(terms) > 0"), queries, totals, k)
        found = best if found is None else found.union(best)
    highest = [F.desc("score"), F.col("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(MEETINGS))
    first = Window.partitionBy("number", part).orderBy(*highest)
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    last = Window.partitionBy("number").orderBy(*highest)
    ranked = found.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
    return ranked.join(numbered.drop("text"), "number").select(F.col("item").alias(item_id), "rank", "doc_id", "score")
