"""Brute-force comparisons of the operators that read whole document texts."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from lanecast.llm.components import connected_components
from lanecast.llm.golay import index, near_indices
from lanecast.llm.packing import pack, plan_runs
from lanecast.llm.quality import QualityLimits, quality_rules
from lanecast.llm.repeats import repeated_spans
from lanecast.llm.simhash import fingerprint, fingerprint_links, near_duplicates
from lanecast.llm.tokens import TextEncoder, token_counts, token_pieces

WORDS = "one two three Four five, six seven eight nine ten é ß don't 42 <|endoftext|> #tag".split()


def prose(random, n):
    return " ".join(random.choice(WORDS, n)) if n else ""


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd ones, exact and near copies, repeated lines."""
    random = np.random.default_rng(4)
    texts = [None, "", " \n\t ", "one", "one two three", "a\x1cb\x0bc d́ e", "x" * 3000]
    texts += [prose(random, n) for n in random.integers(1, 400, 60)]
    texts += texts[10:14] + [t + " seven" for t in texts[20:24]]
    texts += ["\n".join([prose(random, 12)] * 4 + [prose(random, 30)]) for _ in range(6)]
    return texts


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(documents, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        encode = SentencePieceProcessor(model_file=path).encode
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)

        def encode(text):
            return library.encode(text, add_special_tokens=False).ids

    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(documents(texts), path).collect()}
    assert found == {i: (len((t or "").encode()), len(encode(t or ""))) for i, t in enumerate(texts)}


def test_long_texts_and_a_full_cache_change_nothing(texts, monkeypatch):
    monkeypatch.setattr("lanecast.llm.tokens.KNOWN_CHARS", 900)
    monkeypatch.setattr("lanecast.llm.tokens.SLICE_CHARS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, usual = TextEncoder(path, known_pieces=5), TextEncoder(path)
    monkeypatch.undo()
    for text in filter(None, texts):
        assert small.ids(text) == usual.ids(text)


def test_pieces_with_separators_keep_their_tokens():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, library = TextEncoder(path), Tokenizer.from_file(path)
    # Made-up pieces: separators alone, doubled and inside words, unknown characters, joining marks.
    for text in ["a § b", "§", "§§ ¶ x§y ~|~", "\U0010ffff § \u0301a \u2063 b", "x\u00a0y \u3000 z\x0b\x85w", "<s> </s> § [UNK]"]:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(documents(texts + texts[:9]), path, 64, 1).checkpoint()
    rows = pack(pieces, 64).collect()
    assert Counter((r.doc_id, r.piece, bytes(r.ids)) for r in rows) == Counter(
        (r.doc_id, r.piece, bytes(r.ids)) for r in pieces.collect()
    )
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 64
    least = -(-sum(r.length for r in rows) // 64)
    assert len(sequences) <= 11 * least / 9 + 1  # what best-fit decreasing guarantees
    ids = TextEncoder(path).ids(texts[6]) + b"\1\0\0\0"
    whole = b"".join(bytes(r.ids) for r in sorted(rows, key=lambda r: r.piece) if r.doc_id == 6)
    assert zlib.crc32(ids) == zlib.crc32(whole)
    assert pack(pieces.limit(0), 64).count() == 0


def test_plan_is_best_fit_decreasing():
    random = np.random.default_rng(1)
    for _ in range(50):
        lengths = random.integers(1, 30, random.integers(1, 80)).tolist()
        gaps = []
        for length in sorted(lengths, reverse=True):
            fitting = [g for g in gaps if g >= length]
            if fitting:
                gaps.remove(min(fitting))
            gaps.append((min(fitting) if fitting else 30) - length)
        runs = plan_runs(Counter(lengths), 30)
        ends = [r.first_sequence + (r.end_rank - r.first_rank) // r.per_sequence for r in runs]
        assert max(ends) == len(gaps)


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures(documents, texts):
    for r in quality_rules(documents(texts + texts[:9])).collect():
        text, q = (texts + texts[:9])[r.doc_id] or "", r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == measures(text)
        failed = q.n_words < 20 or 100 * q.n_repeat_words > 30 * q.n_words
        assert (q.base_failed, q.kept, q.text) == (failed, not failed, text)
    assert quality_rules(documents(texts).limit(0)).count() == 0


def test_boilerplate_goes_but_copies_stay(spark):
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(40)]
    footer = "All rights reserved   by the example company"
    rows = [(i, f"{t}\n{footer.upper()}", "h") for i, t in enumerate(own)]
    copied = own[0].replace("w0", "v") + "\na line that every copy has in common with others"
    rows += [(100 + i, copied, "h") for i in range(40)]
    rows += [(200, "\n".join([footer] + [f"{w} {w}a {w}b" for w in "klmnop"]), "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = quality_rules(docs, QualityLimits(line_documents=5)).where("quality.kept")
    found = {r.doc_id: r.quality for r in kept.collect()}
    assert set(found) == {*range(40), *range(100, 140)}
    assert found[3].text == own[3] and found[3].n_removed_lines == 1
    assert found[100].n_removed_lines == 0


def test_copies_hide_no_boilerplate(spark):
    def line(name, n=10):
        return " ".join(f"{name}w{j}" for j in range(n))

    notice, template = line("notice"), "\n".join(line(f"menu{i}") for i in range(7))
    copied = "\n".join(line(f"copied{i}") for i in range(20))
    rows = [(i, f"{line(f'own{i}', 190)}\n{notice}", "mixed") for i in range(30)]
    rows += [(100 + i, f"{copied}\n{notice}", "mixed") for i in range(30)]
    rows += [(200 + i, f"{template}\n{line(f'page{i}', 30)}", "template") for i in range(30)]
    near = [copied.replace(line(f"copied{i % 20}"), line(f"edit{i}")) for i in range(60)]
    rows += [(300 + i, text, "near copies") for i, text in enumerate(near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.quality.text for r in quality_rules(docs).where("quality.kept").collect()}
    assert found == {i: text.removesuffix(f"\n{notice}") for i, text, host in rows if host != "template"}


def test_golay_neighbours_share_an_index():
    random = np.random.default_rng(5)
    words = random.integers(0, 1 << 23, 3000)
    assert (np.bincount(index(np.arange(1 << 23))) == 1 << 11).all()  # the code is perfect
    for bits in (1, 2):
        other = words.copy()
        for _ in range(bits):
            other ^= 1 << random.integers(0, 23, len(words))
        for a, b in zip(near_indices(words, 23), near_indices(other, 23)):
            assert set(a[a >= 0]) & set(b[b >= 0])
            assert (a >= 0).sum() <= 6


def groups(pairs):
    found = {}
    for item, group in pairs:
        found.setdefault(group, set()).add(item)
    return sorted(map(sorted, found.values()))


def linked(words):
    """Components of words at most four bits apart, by comparing all pairs."""
    root = np.arange(len(words))
    near = [np.flatnonzero(np.bitwise_count(words ^ w) <= 4) for w in words]
    while True:
        least = np.array([root[x].min() for x in near])
        if (least == root).all():
            return root
        root = least


@pytest.mark.parametrize("members", [2048, 2])
def test_fingerprint_links_lose_no_pair(spark, members):
    random = np.random.default_rng(3)
    words = random.integers(0, 1 << 63, 150, np.uint64)
    clouds = [words]
    for _ in range(6):
        near = words.copy()
        for _ in range(random.integers(1, 5)):
            near ^= np.uint64(1) << random.integers(0, 64, len(words)).astype(np.uint64)
        clouds.append(near)
    words = np.unique(np.concatenate(clouds))
    signed = words.view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "word long")
    root = {r.node: r.root for r in connected_components(fingerprint_links(table, members=members)).collect()}
    assert groups((x, root.get(x, x)) for x in signed) == groups(zip(signed, linked(words)))


def test_near_duplicates(documents, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    words = [plain(t or "") for t in texts]
    assert [fingerprint(t or "") for t in texts] == words
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(texts)).collect()}
    root = linked(np.array(words, np.uint64))
    assert found == {i: (f"{w:016x}", int(root[i])) for i, w in enumerate(words)}
    assert near_duplicates(documents(texts).limit(0)).count() == 0


def removed(texts, length):
    starts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        yield [tuple(x) for x in edges.tolist()], hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("length", [200, 231])
def test_repeated_spans(documents, length):
    random = np.random.default_rng(6)
    source = "".join(random.choice(list("abc"), 2500))
    texts = [None, "", "é" * 700]
    for _ in range(80):
        text = ""
        for kind in random.integers(0, 3, random.integers(0, 6)):
            start, n = random.integers(0, 2000), random.integers(1, 500)
            text += ["".join(random.choice(list("defghijk"), n)), source[start : start + n], "ab" * n][kind]
        texts.append(text)
    texts += texts[5:8]
    want = dict(enumerate(removed([(t or "").encode() for t in texts], length)))
    rows = repeated_spans(documents(texts), length).collect()
    assert {r.doc_id: ([(s.start, s.end) for s in r.spans], r.kept_sha256) for r in rows} == want
    assert repeated_spans(documents(texts).limit(0), length).count() == 0
