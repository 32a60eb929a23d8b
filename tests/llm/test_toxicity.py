"""Held-out accuracy on made-up texts, and agreement of the fast scorer with a plain one."""

import numpy as np
import pytest

from lanecast.llm import toxicity as module
from lanecast.llm.toxicity import Network, Scorer, Training, WordNumbers, best_threshold, fit_probability, toxicity

INSULTS = ["grumph", "snarfer", "blotz"]  # made up for the test
SCHEMA = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="module")
def texts():
    """Rows of id, text and label; insults are inflected, so many forms in the second half are new."""
    random = np.random.default_rng(8)
    rows = []
    for i in range(800):
        words = [f"w{x}" for x in random.zipf(1.3, random.integers(5, 60)) % 3000]
        if i % 4 == 0:
            at = random.integers(0, len(words))
            words.insert(at, random.choice(INSULTS) + (f"en{i}" if i % 8 else ""))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_held_out_texts_are_told_apart(spark, texts):
    odd = [(1000, None), (1001, ""), (1002, "%%%"), (1003, "w1 " * 300_000 + "grumph"), (1004, "w1 " * 300_000)]
    docs = spark.createDataFrame(
        [(i, t, ["aa", "bb", None][i % 3], 0.5) for i, t, _ in texts] + [(i, t, "cc", None) for i, t in odd], SCHEMA
    )
    labelled = spark.createDataFrame([(i, y) for i, _, y in texts[:400]] + [(5, None), (None, 1), (9999, 1)], "i long, y int")
    rows = toxicity(docs.union(docs.where("doc_id = 3")), labelled, Training(least_for_language=5)).collect()
    assert len(rows) == len(texts) + len(odd) + 1
    found = {r.doc_id: r for r in rows}
    held_out = [(found[i].score, y) for i, _, y in texts[400:]]
    assert np.mean([(s >= 0.5) == y for s, y in held_out]) > 0.97
    assert np.mean([found[i].toxic == y for i, _, y in texts[400:]]) > 0.97
    assert found[1000].score == found[1001].score == found[1002].score < 0.5
    assert found[1003].score > 0.5 > found[1004].score  # one word at the end of a very long text
    assert toxicity(docs.limit(0), labelled).count() == 0


def test_every_labelled_text_is_learned_from(spark, texts):
    """An insult, made up for the test, in a few long texts among many short ones, learned by several tasks."""
    long = [(2000 + i, f"{'w1 ' * 11_000}{'quibbard' if i % 2 else ''}", i % 2) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "aa", 0.5) for i, t, _ in texts + long] + [(3000, "w5 quibbard w7", "aa", 0.5)], SCHEMA)
    labelled = spark.createDataFrame([(i, y) for i, _, y in texts[:400] + long], "i long, y int")
    found = {r.doc_id: r.score for r in toxicity(docs, labelled, Training(rows_per_task=150, rounds=8, epochs_per_round=12)).collect()}
    assert found[3000] > 0.5
    assert np.mean([(found[i] >= 0.5) == y for i, _, y in texts[400:]]) > 0.95


def test_one_class_teaches_nothing(spark, texts):
    docs = spark.createDataFrame([(i, t, "aa", 0.5) for i, t, _ in texts[:9]], SCHEMA)
    labelled = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    assert {(r.score, r.toxic) for r in toxicity(docs, labelled).collect()} == {(0.0, False)}


def test_stretches_and_batches_do_not_change_outputs(texts, monkeypatch):
    random = np.random.default_rng(2)
    d, f, widths = 3, 4, module.WIDTHS
    network = Network(
        random.standard_normal((module.BUCKETS, d)).astype(np.float32),
        tuple(random.standard_normal((w * d, f)) for w in widths),
        tuple(random.standard_normal(f) for _ in widths),
        random.standard_normal(f * len(widths)),
        np.array([0.3]),
    )
    network.embeddings[0] = 0
    again = Network.from_bytes(network.to_bytes())
    numbers = WordNumbers()
    ids = [numbers.of(t) for _, t, _ in texts[:60]] + [numbers.of("")]

    def plain(words):
        vectors = np.concatenate([network.embeddings[words].sum(axis=1), np.zeros((max(widths), d))])
        best = []
        for width, kernel, offset in zip(widths, network.kernels, network.offsets):
            windows = [vectors[i : i + width].ravel() @ kernel for i in range(len(words) + 1)]
            best += list(np.maximum(np.max(windows, axis=0) + offset, 0))
        return np.array(best) @ network.output + network.bias[0]

    whole = Scorer(again).outputs(ids)
    monkeypatch.setattr(module, "STRETCH", 7)
    assert np.allclose(whole, [plain(x) for x in ids], atol=1e-3)
    assert np.allclose(Scorer(again).outputs(ids), whole, atol=1e-3)


def test_calibration():
    random = np.random.default_rng(3)
    outputs = random.normal(0, 3, 20_000)
    labels = (random.random(len(outputs)) < 1 / (1 + np.exp(-(2 * outputs - 1)))).astype(float)
    assert np.allclose(fit_probability(outputs, labels, np.ones(len(labels))), (2, -1), atol=0.15)
    assert best_threshold(np.array([0.1, 0.4, 0.4, 0.9]), np.array([0, 0, 1, 1.0]), np.ones(4)) == pytest.approx(0.25)
