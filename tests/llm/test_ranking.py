"""Comparison with a plain scorer that looks at every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from lanecast.llm import ranking
from lanecast.llm.ranking import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    having = Counter(w for _, c in counts for w in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            length = 25 + 75 * sum(c.values()) * n // max(total, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1)))
                * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                for w in words(text)
                if w in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        for rank, (score, i) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, i, -score


@pytest.mark.parametrize("turn", [2000, 7])
def test_ranks_equal_a_plain_search(spark, monkeypatch, turn):
    monkeypatch.setattr(ranking, "ITEMS_A_TURN", turn)
    random = np.random.default_rng(5)
    vocabulary = [f"W{x}é" if x % 7 == 0 else f"w{x}" for x in range(300)]

    def text(n):
        return " ".join(vocabulary[x] for x in random.zipf(1.4, n) % 300)

    docs = [(i, text(random.integers(1, 80))) for i in range(700)]
    docs += [(800, None), (801, ""), (802, "- !"), (None, "w1 w5 w9"), (803, "w5 " * 5000), *docs[3:6], (804, docs[9][1])]
    items = [(i, text(random.integers(1, 30))) for i in range(20)]
    items += [(30, None), (31, "?"), (32, "w5 w5 w5 w9"), (33, "notfound"), (34, " ".join(vocabulary[:150])), (35, "W5\x1cw6")]
    schema = "doc_id long, text string, score string"
    table = spark.createDataFrame([(*x, "s") for x in docs], schema).repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id int, text string")
    found = rank_documents(table, asked, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(docs, items, 10))
    assert rank_documents(table.limit(0), asked).count() == 0
    assert rank_documents(table, asked.limit(0)).count() == 0
