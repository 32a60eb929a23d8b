"""Comparison with a plain search that compares all pairs of words."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lanecast.llm import spelling
from lanecast.llm.spelling import corpus_words, spelling_variants


def edits(word, letters):
    """All words one edit away that use the given letters."""
    for i in range(len(word) + 1):
        for x in letters:
            yield word[:i] + x + word[i:]
            if i < len(word) and x != word[i]:
                yield word[:i] + x + word[i + 1 :]
        if i < len(word):
            yield word[:i] + word[i + 1 :]


def expected(counts, least_letters, least_n):
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_n}
    letters = set("".join(counts))
    near = {w: {x for x in edits(w, letters) if x in counts} for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * n else None
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        yield w, form[w], root, n, len(near[w]), counts.get(form[w])


def key(row):
    return row[0]


@pytest.mark.parametrize("sampled, box", [(64, 128), (1, 30), (2, 3)])
def test_variants_equal_all_pairs(spark, monkeypatch, sampled, box):
    monkeypatch.setattr(spelling, "SAMPLED", sampled)
    monkeypatch.setattr(spelling, "BOX_SAMPLE", box)
    random = np.random.default_rng(1)
    words = {"".join(random.choice(list("abcdéÿ"), random.integers(3, 9))) for _ in range(1500)}
    words |= {"".join(random.permutation(list("abcdeabc"))) for _ in range(300)}  # equal letter counts
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "hello", "hallo", "a-b c", "A1234", "A12345"}
    counts = {w: int(random.zipf(1.5) % 5000) for w in sorted(words)}
    table = spark.createDataFrame([(n, w, "x") for w, n in counts.items()] + [(9, None, "x")], "n int, word string, form string")
    found = spelling_variants(table)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(counts, 5, 3), key=key)
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_texts(documents, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_CHARS", 40)
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 3)
    texts = [None, "", "ÀÉ Straße×x 1a2B", "word " * 50, "x" * 90 + " The the THE", *(f"w{c} some words" for c in "abc")]
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 3 == 0 else run] += 1
    assert {r.word: r.n for r in corpus_words(documents(texts), 3).collect()} == counts
