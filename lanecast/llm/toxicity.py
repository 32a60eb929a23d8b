"""Toxicity scores of whole texts by a small convolutional network over hashed words.

Words are hashed to embeddings, to which the embedding of a word's beginning is added, so that other
endings of a known insult are recognised; filters over one, two and three words in a row each report their
strongest response anywhere in the text, so one insult in a very long document counts as much as
in a short one. All labelled texts are learned from: in each round every task trains the network in
numpy on its own share of them, and the next round starts from the mean of these networks. What a score
must reach to be called toxic is then calibrated for each language.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm.common import shared_copy, whole_text
from lanecast.llm.words import word_slices

BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
#: Words that are looked at together; a longer text is looked at in overlapping stretches.
STRETCH = 1 << 17
KNOWN_WORDS = 500_000
STEM_BYTES = 4
ROWS_AT_ONCE = 256
#: Up to so many labels are sent to every executor: about 100 MB.
SENT_LABELS = 5_000_000
LABELLED_COLUMNS = ["label", "order", "language", "words"]


class Training(NamedTuple):
    #: About so many labelled texts are learned from in one task.
    rows_per_task: int = 12_000
    dimension: int = 12
    filters: int = 8
    #: How often one task goes through its texts if it has all of them.
    epochs: int = 16
    #: Several tasks average their networks so many times, and go through their texts so often in between.
    rounds: int = 4
    epochs_per_round: int = 1
    #: Few texts are gone through more often, until they have made so many steps.
    least_steps: int = 300
    batch: int = 64
    rate: float = 0.003
    #: Words in fewer training texts all share one embedding: they say nothing about other texts.
    least_texts: int = 3
    #: Part of the words hidden in each training step.
    hidden: float = 0.4
    #: One in so many labelled texts is kept back from training, to set thresholds.
    held_back: int = 4
    #: A language gets a threshold of its own if so many toxic texts of it were kept back.
    least_for_language: int = 20
    seed: int = 11


class WordNumbers(dict):
    """Remembers the two embedding rows of every word seen, its own and its beginning's, as one number.

    Rows 0 and 1 are for padding and for what is rare.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN_WORDS:
            self.clear()
        own, stem = (2 + zlib.crc32(x) % (BUCKETS - 2) for x in (word, b"^" + word[:STEM_BYTES]))
        number = own << 32 | stem
        if len(word) <= 64:
            self[word] = number
        return number

    def of(self, text: str | None) -> np.ndarray:
        """A row for each word."""
        parts = [np.array([self[w] for w in words], np.int64) for words in word_slices(text)]
        return np.concatenate([np.empty(0, np.int64), *parts]).view(np.int32).reshape(-1, 2)


class Network(NamedTuple):
    """Embeddings, then one weight matrix and offset per filter width, then the output layer."""

    embeddings: np.ndarray
    kernels: tuple[np.ndarray, ...]
    offsets: tuple[np.ndarray, ...]
    output: np.ndarray
    bias: np.ndarray

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, *[self.embeddings, *self.kernels, *self.offsets, self.output, self.bias])
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Network:
        with np.load(io.BytesIO(data)) as file:
            embeddings, *layers, output, bias = file.values()
        n = len(WIDTHS)
        return cls(embeddings, tuple(layers[:n]), tuple(layers[n:]), output, bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each followed by padding as long as a window; and where each starts."""
    gap = np.zeros((max(WIDTHS) + 1, 2), np.int32)
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts[:-1]])
    return np.concatenate([x for t in texts for x in (t, gap)]), starts


class Scorer:
    """Applies a network. Every word's share in each filter is worked out once, so a window is a sum of rows."""

    def __init__(self, network: Network):
        self.network = network
        d = network.embeddings.shape[1]
        self.shares = [
            [(network.embeddings @ kernel[i * d : (i + 1) * d]).astype(np.float32) for i in range(width)]
            for width, kernel in zip(WIDTHS, network.kernels)
        ]

    def strongest(self, texts: list[np.ndarray], n_windows: list[int]) -> np.ndarray:
        """The strongest response per filter to each text's first so many windows, before the offset."""
        ids, starts = _padded(texts)
        limits = np.stack([starts, starts + n_windows], axis=1).ravel()
        found = []
        for width, shares in zip(WIDTHS, self.shares):
            n = len(ids) - width + 1
            response = shares[0][ids[:n, 0]]
            response += shares[0][ids[:n, 1]]
            for i in range(1, width):
                for part in (0, 1):
                    response += shares[i][ids[i : n + i, part]]
            found.append(np.maximum.reduceat(response, limits)[::2])
        return np.concatenate(found, axis=1)

    def outputs(self, texts: list[np.ndarray]) -> np.ndarray:
        """The output layer's values, whatever the number and length of the texts, in bounded memory."""
        # A text's last window starts after its last word, so that a text without words has one too.
        pieces = [
            (i, t[at : at + STRETCH + max(WIDTHS)], min(STRETCH, len(t) + 1 - at))
            for i, t in enumerate(texts)
            for at in range(0, len(t) + 1, STRETCH)
        ]
        best = np.full((len(texts), sum(len(x) for x in self.network.offsets)), -np.inf, np.float32)
        start = size = 0
        for end, (_, piece, _) in enumerate(pieces, 1):
            size += len(piece)
            if size >= STRETCH or end == len(pieces):
                rows, parts, n_windows = zip(*pieces[start:end])
                np.maximum.at(best, list(rows), self.strongest(list(parts), list(n_windows)))
                start, size = end, 0
        active = np.maximum(best + np.concatenate(self.network.offsets), 0)
        return active.astype(np.float64) @ self.network.output + self.network.bias


class _Adam:
    """Step sizes that follow each weight's own gradients."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = [np.zeros_like(w) for w in weights]
        self.square = [np.zeros_like(w) for w in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for w, g, mean, square in zip(self.weights, gradients, self.mean, self.square):
            mean += 0.1 * (g - mean)
            square += 0.001 * (g * g - square)
            w -= rate * mean / (np.sqrt(square) + 1e-8)


def first_network(how: Training) -> Network:
    random = np.random.default_rng(how.seed)
    d, f = how.dimension, how.filters
    embeddings = 0.1 * random.standard_normal((BUCKETS, d))
    embeddings[0] = 0
    kernels = tuple(random.standard_normal((w * d, f)) / np.sqrt(w * d) for w in WIDTHS)
    return Network(embeddings, kernels, tuple(np.zeros(f) for _ in WIDTHS), np.full(f * len(WIDTHS), 0.1), np.zeros(1))


def texts_with(texts: list[np.ndarray]) -> np.ndarray:
    """In how many of the texts each embedding row occurs."""
    return np.bincount(np.concatenate([np.empty(0, np.int64), *[np.unique(t) for t in texts]]), minlength=BUCKETS)


def _strongest_windows(
    texts: list[np.ndarray], embeddings: np.ndarray, kernels: list[np.ndarray], hide: Callable[[np.ndarray], np.ndarray]
) -> list[np.ndarray]:
    """Per filter width, the words of the window to which each filter responds most: text x filter x width x 2.

    Long texts are looked at in overlapping stretches, and few stretches at once.
    """
    pieces = [
        (i, t[at : at + STRETCH + max(WIDTHS)], min(STRETCH, len(t) + 1 - at))
        for i, t in enumerate(texts)
        for at in range(0, len(t) + 1, STRETCH)
    ]
    filters = [kernel.shape[1] for kernel in kernels]
    best = [np.full((len(texts), f), -np.inf) for f in filters]
    windows = [np.zeros((len(texts), f, width, 2), np.int64) for f, width in zip(filters, WIDTHS)]
    d = embeddings.shape[1]
    start = size = 0
    for end, (_, piece, _) in enumerate(pieces, 1):
        size += len(piece)
        if size < STRETCH and end < len(pieces):
            continue
        ids, starts = _padded([piece for _, piece, _ in pieces[start:end]])
        ids = hide(ids)
        vectors = embeddings[ids].sum(axis=1)
        for k, (width, kernel) in enumerate(zip(WIDTHS, kernels)):
            n = len(ids) - width + 1
            response = sum(vectors[i : n + i] @ kernel[i * d : (i + 1) * d] for i in range(width))
            for (text, _, n_windows), low in zip(pieces[start:end], starts):
                at = low + response[low : low + n_windows].argmax(axis=0)
                found = response[at, np.arange(filters[k])]
                better = found > best[k][text]
                best[k][text, better] = found[better]
                windows[k][text, better] = ids[at[better, None] + np.arange(width)]
        start, size = end, 0
    return windows


def train(
    network: Network, texts: list[np.ndarray], labels: np.ndarray, share: float, seen: np.ndarray, epochs: int, how: Training
) -> Network:
    """Improve a network by gradient steps on batches in which both classes weigh the same.

    `share` of all labelled texts are toxic. `seen` says in how many of them each embedding row occurs:
    rows of fewer than `least_texts` are replaced by the shared rare word.
    """
    random = np.random.default_rng(how.seed)
    used, compact = np.unique(np.append(known_rows(seen, how), [0, 1]), return_inverse=True)
    texts = [compact[t] for t in texts]
    embeddings = network.embeddings[used].astype(float)
    kernels, offsets = [k.copy() for k in network.kernels], [o.copy() for o in network.offsets]
    output, bias = network.output.copy(), network.bias.copy()
    adam = _Adam([embeddings, *kernels, *offsets, output, bias], how.rate)
    d, f = how.dimension, how.filters
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))

    def hide(ids: np.ndarray) -> np.ndarray:
        return np.where(random.random((len(ids), 1)) < how.hidden, np.minimum(ids, 1), ids)

    for _ in range(epochs):
        order = random.permutation(len(texts))
        for low in range(0, len(order), how.batch):
            rows = order[low : low + how.batch]
            windows = _strongest_windows([texts[i] for i in rows], embeddings, kernels, hide)
            inputs = [embeddings[w].sum(axis=3).reshape(len(rows), f, -1) for w in windows]
            responses = [np.einsum("bfk,kf->bf", x, kernel) + o for x, kernel, o in zip(inputs, kernels, offsets)]
            active = np.maximum(np.concatenate(responses, axis=1), 0)
            error = (_sigmoid(active @ output + bias) - labels[rows]) * weight[rows] / len(rows)
            back = np.outer(error, output) * (active > 0)
            change = np.zeros_like(embeddings)
            kernel_changes = []
            for k, (width, kernel, window) in enumerate(zip(WIDTHS, kernels, windows)):
                part = back[:, k * f : (k + 1) * f]
                kernel_changes.append(np.einsum("bf,bfk->kf", part, inputs[k]))
                pull = (part[:, :, None] * kernel.T[None]).reshape(*part.shape, width, 1, d)
                np.add.at(change, window, pull)
            change[0] = 0
            offset_changes = [back[:, k * f : (k + 1) * f].sum(axis=0) for k in range(len(WIDTHS))]
            adam.step([change, *kernel_changes, *offset_changes, active.T @ error, np.array([error.sum()])])
    whole = network.embeddings.astype(float)
    whole[used] = embeddings
    return Network(whole, tuple(kernels), tuple(offsets), output, bias)


def known_rows(seen: np.ndarray, how: Training) -> np.ndarray:
    """The embedding row that stands for each one: itself, or that of rare words."""
    rows = np.where(seen >= how.least_texts, np.arange(BUCKETS), 1)
    rows[0] = 0
    return rows


def weighted_parts(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """A network as one row of numbers whose sums over all tasks give the mean network.

    An embedding counts by the texts that have it, so that tasks without a word don't hold back what others learned.
    """
    seen = texts_with(texts)
    seen[:2] = len(texts)
    rest = np.concatenate([x.ravel() for x in (*network.kernels, *network.offsets, network.output, network.bias)])
    return np.concatenate([seen, (network.embeddings * seen[:, None]).ravel(), [len(texts)], rest * len(texts)])


def mean_network(sums: np.ndarray, before: Network) -> Network:
    """The mean of the networks added up by `weighted_parts`; embeddings that no text has stay as they were."""
    seen, sums = sums[:BUCKETS, None], sums[BUCKETS:]
    size = before.embeddings.size
    embeddings = np.where(seen > 0, sums[:size].reshape(before.embeddings.shape) / np.maximum(seen, 1), before.embeddings)
    rest, shapes = sums[size + 1 :] / sums[size], [*before.kernels, *before.offsets, before.output, before.bias]
    *layers, output, bias = (
        x.reshape(old.shape) for x, old in zip(np.split(rest, np.cumsum([x.size for x in shapes])[:-1]), shapes)
    )
    return Network(embeddings, tuple(layers[: len(WIDTHS)]), tuple(layers[len(WIDTHS) :]), output, bias)


class Calibration(NamedTuple):
    """Turns a network's output into a probability, and says from where on a language's texts count as toxic."""

    slope: float
    shift: float
    threshold: float
    by_language: dict[str | None, float]


def fit_probability(outputs: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through weighted labels; a weak prior keeps the slope near one."""
    at, prior = np.array([1.0, 0.0]), np.diag([1.0, 0.01])
    x = np.stack([outputs, np.ones_like(outputs)], axis=1)
    for _ in range(50):
        p = _sigmoid(x @ at)
        gradient = x.T @ (weights * (p - labels)) + prior @ (at - [1, 0])
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + prior, gradient)
        at = at - step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def best_threshold(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The threshold with the highest F1 score; between equals, the one nearest to a half."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum((labels * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + hits[-1])
    below = np.append(scores[1:], 0)
    f1[scores == below] = -1
    best = np.flatnonzero(f1 >= f1.max() - 1e-12)
    middle = (scores + below)[best] / 2
    return float(middle[np.abs(middle - 0.5).argmin()])


def calibrate(
    outputs: np.ndarray, labels: np.ndarray, languages: list[str | None], counts: np.ndarray, how: Training
) -> Calibration:
    """`counts`: how many texts have this output, label and language."""
    slope, shift = fit_probability(outputs, labels, counts)
    scores = _sigmoid(slope * outputs + shift)
    threshold = best_threshold(scores, labels, counts)
    by_language = {}
    for language in set(languages):
        own = np.array([x == language for x in languages])
        if (labels * counts)[own].sum() >= how.least_for_language:
            by_language[language] = best_threshold(scores[own], labels[own], counts[own])
    return Calibration(slope, shift, threshold, by_language)


def _labelled_texts(rows: DataFrame, labelled: DataFrame, how: Training) -> DataFrame:
    """Word numbers of all labelled texts, dealt out by a hash of their ids to as many tasks as they need."""
    known = (
        labelled.select(F.col(labelled.columns[0]).alias("__id"), F.col(labelled.columns[1]).cast("int").alias("label"))
        .where("__id IS NOT NULL AND label IN (0, 1)")
        .groupBy("__id")
        .agg(F.max("label").alias("label"))
    )
    known = shared_copy(known, "labels")
    n_known = known.count()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            found = pa.array([numbers.of(x.as_py()).astype(np.uint16).tobytes() for x in batch.column(3)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], found], names=LABELLED_COLUMNS)

    # Labels take a few bytes each, texts thousands: the texts are shuffled only if the labels are too many to send round.
    texts = rows.join(F.broadcast(known) if n_known <= SENT_LABELS else known, "__id").select(
        "label", F.xxhash64("__id").alias("order"), F.col("__language").alias("language"), "__text"
    )
    numbered = texts.mapInArrow(number, "label int, order long, language string, words binary")
    tasks = 1 + n_known // how.rows_per_task
    return numbered.repartition(tasks, "order").sortWithinPartitions("order", "words")


def _word_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint16).reshape(-1, 2) for x in column]


def _summed(texts: DataFrame, numbers_of: Callable[[pa.Table], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of a row of numbers that each works out from its texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch for batch in batches if batch.num_rows]
        if own:
            found = np.asarray(numbers_of(pa.Table.from_batches(own)), np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["numbers"])

    return texts.mapInArrow(work, "numbers binary").rdd.map(
        lambda row: np.frombuffer(row[0], np.float32)
    ).treeReduce(np.add)


def learn_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    how: Training = Training(),
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> tuple[bytes, Calibration] | None:
    """A network and its thresholds, or None unless `docs` has texts of both classes.

    `labelled` has an id and a label, 1 for toxic and 0 for other texts; null labels and ids are
    left out, and an id with both labels is toxic. Every other labelled text is trained on or, one in
    `held_back`, used to set the thresholds.
    """
    rows = docs.select(
        F.col(doc_id).alias("__id"), F.col(language).cast("string").alias("__language"), whole_text(text).alias("__text")
    )
    texts = _labelled_texts(rows, labelled, how).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        back = F.pmod("order", F.lit(how.held_back)) == how.held_back - 1
        counts = {(r.back, r.label): r["count"] for r in texts.groupBy(back.alias("back"), "label").count().collect()}
        if len({label for _, label in counts}) < 2:
            return None
        learned, kept_back = texts.where(~back), texts.where(back)
        if len(counts) < 4:  # too few texts for both classes on both sides
            learned = kept_back = texts
            counts = {(False, x): counts.get((False, x), 0) + counts.get((True, x), 0) for x in (0, 1)}
        network = _trained(learned, counts[False, 0], counts[False, 1], how)
        return network.to_bytes(), _calibrated(kept_back, network, how)
    finally:
        texts.unpersist()


def _trained(texts: DataFrame, n_other: int, n_toxic: int, how: Training) -> Network:
    """Rounds of training in all tasks at once, each from the mean network of the last one."""
    share, n_tasks = n_toxic / (n_toxic + n_other), texts.rdd.getNumPartitions()
    steps = -(-(n_toxic + n_other) // how.batch)
    rounds, epochs = (how.rounds, how.epochs_per_round) if n_tasks > 1 else (1, max(how.epochs, -(-how.least_steps // steps)))
    context = texts.sparkSession.sparkContext
    seen = _summed(texts, lambda table: texts_with(_word_rows(table.column("words"))))
    network = first_network(how)
    for _ in range(rounds):
        shared = context.broadcast((network, seen))  # a few megabytes, whatever the corpus

        def improve(table: pa.Table) -> np.ndarray:
            before, seen_everywhere = shared.value
            words, labels = _word_rows(table.column("words")), table.column("label").to_numpy().astype(float)
            return weighted_parts(train(before, words, labels, share, seen_everywhere, epochs, how), words)

        network = mean_network(_summed(texts, improve), network)
    return network._replace(embeddings=network.embeddings[known_rows(seen, how)].astype(np.float32))


def _calibrated(texts: DataFrame, network: Network, how: Training) -> Calibration:
    """Thresholds from the network's outputs for all texts kept back, counted by hundredths."""
    shared = texts.sparkSession.sparkContext.broadcast(network)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            found = np.round(scorer.outputs(_word_rows(batch.column("words"))), 2) if batch.num_rows else []
            columns = [batch.column("language"), batch.column("label"), pa.array(found, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "label", "output"])

    rows = texts.mapInArrow(outputs, "language string, label int, output double").groupBy("language", "label", "output")
    languages, labels, found, counts = zip(*rows.count().orderBy("output", "label", "language").collect())
    return calibrate(np.array(found), np.array(labels, float), list(languages), np.array(counts, float), how)


def toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    how: Training = Training(),
    keep: tuple[str, ...] = ("doc_id",),
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Per row of `docs`: the `keep` columns, `score` (0 to 1) and `toxic`, by the threshold of the text's language.

    The score depends on the text alone. Null and empty texts are scored as texts without words;
    repeated rows are scored alike; an empty table gives an empty result. Languages with few toxic
    labelled texts, and null, share one threshold. Unless both classes are among the labelled
    documents there is nothing to learn, and every score is 0.
    """
    learned = learn_toxicity(docs, labelled, how, doc_id, text, language)
    rows = docs.select(*keep, F.col(language).cast("string").alias("__language"), whole_text(text).alias("__text"))
    if learned is None:
        return rows.select(*keep, F.lit(0.0).alias("score"), F.lit(False).alias("toxic"))
    shared = docs.sparkSession.sparkContext.broadcast(learned[0])  # a few megabytes, whatever the corpus
    calibration = learned[1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, numbers = Scorer(Network.from_bytes(shared.value)), WordNumbers()
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(low, ROWS_AT_ONCE)
                outputs = scorer.outputs([numbers.of(x.as_py()) for x in part.column(part.num_columns - 1)])
                scores = _sigmoid(calibration.slope * outputs + calibration.shift)
                languages = part.column(part.num_columns - 2).to_pylist()
                limits = np.array([calibration.by_language.get(x, calibration.threshold) for x in languages])
                columns = [*part.columns[:-2], pa.array(scores, pa.float64()), pa.array(scores >= limits)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, "score", "toxic"])

    schema = rows.select(*keep, F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("toxic"))
    return rows.mapInArrow(score, schema.schema)
