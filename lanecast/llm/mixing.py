"""Mixing documents so that the expected tokens of each domain meet given shares.

A classifier learned from a labelled table gives each document a posterior over the domains
instead of one label. Nonnegative rates per document are then fitted by least squares, so that the
rates' expected token totals match the targets while each rate stays as close to one as it can.
Token ids serve twice: they are counted for the totals, and they are what the classifier looks at.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanecast.llm.common import shared_copy
from lanecast.llm.tokens import text_encoder

#: Token ids share so many features; ids of larger vocabularies wrap around.
TOKEN_FEATURES = 1 << 16
FEATURES = TOKEN_FEATURES + 3 * 11
#: 1 for the bytes of capital letters, 2 for those of punctuation, 0 for others.
BYTE_KINDS = bytes(1 if chr(x) in string.ascii_uppercase else 2 if chr(x) in string.punctuation else 0 for x in range(256))
#: The classifier learns from at most so many labelled documents, taken in the order of a hash of their ids.
TRAINING_ROWS = 20_000
#: Every task of a training step sends a full gradient to the driver, so there are few.
TRAINING_TASKS = 12
#: Weight of a rate's distance from one against the distance of the totals from their targets.
CLOSENESS = 5e-3
MOST_STEPS = 40


def text_features(text: str, ids: np.ndarray) -> np.ndarray:
    """The features a text has, in ascending order: its tokens, and how repetitive, loud and symbol-laden it is."""
    tokens = np.sort(ids.astype(np.uint16), kind="stable")  # sixteen bits: TOKEN_FEATURES
    tokens = np.append(tokens[:-1][tokens[1:] != tokens[:-1]], tokens[-1:])
    kinds = text.encode().translate(BYTE_KINDS)
    shares = [(len(tokens), len(ids)), (kinds.count(1), len(kinds)), (kinds.count(2), len(ids))]
    shape = [TOKEN_FEATURES + 11 * i + min(10 * part // max(whole, 1), 10) for i, (part, whole) in enumerate(shares)]
    return np.concatenate([tokens, shape])


def _training_rows(texts: DataFrame, tokenizer: str) -> DataFrame:
    """`features` and `label` of rows with `text` and `label`."""

    def vector(text):
        found = text_features(text or "", np.frombuffer(text_encoder(tokenizer).ids(text or ""), "<u4"))
        return Vectors.sparse(FEATURES, found, np.ones(len(found)))

    return texts.select(F.udf(vector, VectorUDT())("text").alias("features"), "label")


def _scored(
    docs: DataFrame, keep: Sequence[str], text: str, tokenizer: str, weights: np.ndarray | None, intercepts: np.ndarray
) -> DataFrame:
    """The `keep` columns, named by their place, with `n_tokens` and `posterior` (null without weights)."""
    sent = [*keep, *([] if text in keep else [text])]
    rows = docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(sent)))
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("posterior", T.ArrayType(T.DoubleType()))]
    schema = T.StructType(rows.schema.fields[: len(keep)] + added)
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # features x domains

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, learned = text_encoder(tokenizer), shared.value
        for batch in batches:
            n_tokens, posteriors = [], []
            for value in batch.column(sent.index(text)):
                value = value.as_py() or ""
                ids = np.frombuffer(encoder.ids(value), "<u4")
                n_tokens.append(len(ids))
                if learned is None:
                    posteriors.append(None)
                    continue
                margins = learned.take(text_features(value, ids), axis=0).sum(axis=0) + intercepts
                likely = np.exp(margins - margins.max())
                posteriors.append(likely / likely.sum())
            columns = [pa.array(n_tokens, pa.int64()), pa.array(posteriors, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(keep)] + columns, names=schema.names)

    return rows.mapInArrow(score, schema)


def fit_rates(rows: DataFrame, targets: list[float]) -> np.ndarray:
    """Coefficients c with which max(0, 1 - c.posterior) is every row's rate.

    `rows` has `n_tokens` and `posterior`. Each step sums, over all rows, the totals under the
    current rates and their curvature, goes down the gradient scaled by it, and projects rates
    below zero back to zero. It ends when the totals are balanced.
    """
    k = len(targets)
    p = [F.coalesce(F.get("posterior", F.lit(i)), F.lit(0.0)) for i in range(k)]
    n_tokens = F.sum("n_tokens").alias("all")
    goal, at, step, last = np.array(targets) / sum(targets), np.zeros(k), np.zeros(k), np.inf
    for _ in range(MOST_STEPS):
        rate = rate_of(at)
        sums = [F.sum(F.col("n_tokens") * p[i] * rate) for i in range(k)]
        curvature = [F.sum(F.when(rate > 0, F.col("n_tokens") * p[i] * p[j])) for i in range(k) for j in range(k)]
        total, *found = rows.agg(n_tokens, *sums, *curvature).first()
        if not total:
            return at
        found = np.array([x or 0.0 for x in found]) / total
        gradient = CLOSENESS * at - (found[:k] - goal)
        size = np.abs(gradient).max()
        if size < 1e-7:
            break
        if size > last:  # too far: halve the step
            step /= 2
            at = at - step
            continue
        last = size
        step = -np.linalg.solve(CLOSENESS * np.eye(k) + found[k:].reshape(k, k), gradient)
        at = at + step
    return at


def rate_of(coefficients: np.ndarray, posterior: str = "posterior") -> Column:
    rate = F.lit(1.0)
    for i, c in enumerate(coefficients):
        rate = rate - F.lit(float(c)) * F.coalesce(F.get(posterior, F.lit(i)), F.lit(0.0))
    return F.greatest(rate, F.lit(0.0))


def mix(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    tokenizer: str,
    doc_id: str = "doc_id",
    text: str = "text",
    result: str = "mix",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of `docs`, or its `keep` columns, with a struct column `result` (which replaces one of that name).

    `labelled` has the id column and `domain`, one of the keys of `targets`; other domains and
    nulls are not learned from. The fields are `n_tokens`, `posterior` (in the order of `targets`)
    and `rate`, how often the document should be seen. The targets are shares of the tokens that
    the file `tokenizer` makes of the texts. Null and empty texts are judged by their
    lack of tokens; repeated rows count each. Without any labelled document all rates are 1 and
    posteriors are null.
    """
    domains = list(targets)
    keep = [c for c in keep or docs.columns if c != result]
    known = (
        labelled.select(F.col(doc_id).alias("__id"), F.array_position(F.lit(domains), F.col("domain")).alias("__at"))
        .where("__at > 0 AND __id IS NOT NULL")
        .groupBy("__id")
        .agg((F.min("__at") - 1).cast("double").alias("label"))
        .orderBy(F.xxhash64("__id"))
        .limit(TRAINING_ROWS)
    )
    sample = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text"))
    sample = sample.join(F.broadcast(known), "__id")  # at most TRAINING_ROWS rows
    sample = shared_copy(_training_rows(sample, tokenizer), "labelled-features")
    weights, intercepts = None, np.zeros(0)
    if not sample.isEmpty():
        model = LogisticRegression(maxIter=40, regParam=1e-3, standardization=False, family="multinomial").fit(
            sample.coalesce(TRAINING_TASKS)
        )
        weights = np.ascontiguousarray(model.coefficientMatrix.toArray().T)
        intercepts = np.minimum(model.interceptVector.toArray(), 1e6)  # infinite where all labels are the same
    scored = shared_copy(_scored(docs, keep, text, tokenizer, weights, intercepts), "scored")
    rate = F.lit(1.0) if weights is None else rate_of(fit_rates(scored, list(targets.values())))
    verdict = F.struct("n_tokens", "posterior", rate.alias("rate"))
    return scored.select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(keep)), verdict.alias(result))


def times_seen(rate: Column, *key: str) -> Column:
    """How often one pass over the data holds a document: its rate, rounded up or down by a hash of `key`.

    The part after the point is the chance of rounding up, so expected totals are those of the rates.
    """
    chance = F.pmod(F.xxhash64(F.lit("times seen"), *key), F.lit(1 << 32)) / F.lit(1 << 32)
    return F.floor(rate + chance).cast("int")
