"""Mixing, quotation links and the whole pipeline on small tables that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanecast.llm.mixing import mix, times_seen
from lanecast.llm.queries import word_tokenizer
from lanecast.llm.quotations import link_quotations
from lanecast.llm.tokens import token_counts

TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}


def sample_texts(n):
    """Made-up prose in three domains that differ in a few words."""
    random = np.random.default_rng(8)
    words = np.array([a + b + c for a in "bdfgklm" for b in "aeiou" for c in "nrst"])
    marks = {"good": "careful", "poor": "filler", "toxic": "insult"}
    for i in range(n):
        domain = list(marks)[min(i % 6 // 2, 2)]
        text = random.choice(words, random.integers(40, 200))
        text[random.integers(0, 40, 3)] = marks[domain]
        yield i, " ".join(text), domain


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, t, "en", "host", len(t), d) for i, t, d in sample_texts(360)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, domain string"
    ).checkpoint()


def test_held_out_documents_get_rates_that_meet_the_targets(corpus):
    known = corpus.where("doc_id % 2 = 0").select("doc_id", "domain")
    rows = mix(corpus, known, TARGETS, word_tokenizer()).where("doc_id % 2 = 1").collect()
    best = [list(TARGETS)[int(np.argmax(r.mix.posterior))] for r in rows]
    assert np.mean([a == r.domain for a, r in zip(best, rows)]) > 0.9
    every = mix(corpus, known, TARGETS, word_tokenizer()).select("mix.*").collect()
    tokens = np.array([r.n_tokens * r.rate for r in every])
    shares = tokens @ np.array([r.posterior for r in every]) / sum(r.n_tokens for r in every)
    assert np.abs(shares - list(TARGETS.values())).max() < 0.05
    assert min(r.rate for r in every) >= 0


def test_targets_are_shares_of_tokens(corpus):
    # Symbols are no words, but many tokens.
    symbols = F.when(F.col("domain") == "poor", F.repeat(F.lit(" $ % & #"), 60)).otherwise("")
    docs = corpus.withColumn("text", F.concat("text", symbols))
    mixed = mix(docs, docs.select("doc_id", "domain"), TARGETS, word_tokenizer())
    rows = token_counts(mixed, word_tokenizer(), ("domain", "mix")).collect()
    total = sum(r.n_tokens for r in rows)
    assert abs(sum(r.n_tokens * r.mix.rate for r in rows if r.domain == "poor") / total - 0.1) < 0.03


def test_mixing_without_labels_or_rows(corpus):
    nobody = corpus.select("doc_id", "domain").limit(0)
    rows = mix(corpus, nobody, TARGETS, word_tokenizer()).select("mix.*").collect()
    assert {(r.posterior, r.rate) for r in rows} == {(None, 1.0)} and min(r.n_tokens for r in rows) > 0
    assert mix(corpus.limit(0), corpus, TARGETS, word_tokenizer()).count() == 0


def test_mixing_odd_rows(spark, corpus):
    # Null, empty and repeated rows, columns named like the operator's own, and labels of one domain only.
    extra = [(900, None, 7), (901, "", 7), (901, "", 7), (None, "??? " * 5000, None)]
    docs = corpus.selectExpr("doc_id", "text", "1 AS c0").union(spark.createDataFrame(extra, "doc_id long, text string, c0 int"))
    docs = docs.withColumns({"n_tokens": F.lit("x"), "mix": F.lit("old")})
    for known in (corpus, corpus.where("domain = 'poor'")):
        mixed = mix(docs, known.select("doc_id", "domain"), TARGETS, word_tokenizer())
        assert sorted(mixed.columns) == sorted(docs.columns)
        rows = mixed.where("doc_id IS NULL OR doc_id >= 900").collect()
        assert sorted(r.mix.n_tokens > 0 for r in rows) == [False, False, False, True]
        assert {(r.n_tokens, r.c0) for r in rows} == {("x", 7), ("x", None)}
        assert all(abs(sum(r.mix.posterior) - 1) < 1e-9 and r.mix.rate >= 0 for r in rows)


def test_rounded_rates_keep_expected_totals(spark):
    rows = spark.range(20000).withColumn("rate", F.expr("element_at(array(0D, 0.3D, 1D, 2.6D), int(id % 4) + 1)"))
    seen = rows.groupBy("rate").agg(F.avg(times_seen(F.col("rate"), "id")).alias("mean")).collect()
    assert all(abs(r["mean"] - r.rate) < 0.03 for r in seen)
    assert {r["mean"] for r in seen if r.rate in (0.0, 1.0)} == {0.0, 1.0}


def test_pipeline_mixture_meets_the_shares(spark, corpus, tmp_path):
    # Three quarters of the documents are poor, so most of them have to go and good ones repeat.
    docs = corpus.where("domain = 'poor' OR (domain = 'good' AND doc_id % 6 = 0 AND doc_id % 18 != 0)").checkpoint()
    labels = docs.selectExpr("doc_id", "int(domain = 'good') AS quality", "0 AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    mixed = corpus_pipeline.mix_domains(spark, docs.drop("domain"), str(tmp_path))
    n_words = F.sum(F.size(F.split("text", " "))).alias("n")
    found = mixed.join(docs.select("doc_id", "domain"), "doc_id").groupBy("domain").agg(n_words).collect()
    words = {r.domain: r.n for r in found}
    assert 0.03 < words["poor"] / sum(words.values()) < 0.14
    assert abs(sum(words.values()) / docs.agg(n_words).first().n - 1) < 0.15


# Made-up messages: (id, mailbox, sent, text).
MESSAGES = [
    (1, "a", 1, "Shall we ship the load on Monday?\nThe dock opens at six."),
    (2, "a", 2, "Monday works.\n> Shall we ship the load on Monday?\n> The dock opens at six."),
    (3, "a", 3, "Great.\n\n> monday  works.\n>> Shall we ship the load on Monday?\n> > The dock opens at six."),
    (4, "a", 4, "No truck then.\n> Monday works."),
    (5, "a", 5, "See below\n> something nobody here ever wrote"),
    (6, "b", 6, "Other mailbox\n> Monday works."),
    (7, "a", 0, "Too early\n> Monday works."),
    (8, "a", 9, None),
    (8, "a", 9, None),
    (None, "a", 9, "no id\n> Monday works."),
]


def test_quotations_build_reply_trees(spark):
    table = spark.createDataFrame(MESSAGES, "message_id long, mailbox string, sent long, text string")
    rows = link_quotations(table.withColumn("key", F.lit(1)))
    found = {r.message_id: (r.parent_id, r.conversation_id, r.reply_depth, r.text) for r in rows.collect()}
    assert found == {
        1: (None, 1, 0, MESSAGES[0][3]),
        2: (1, 1, 1, "Monday works."),
        3: (2, 1, 2, "Great."),
        4: (2, 1, 2, "No truck then."),
        5: (None, 5, 0, "See below"),
        6: (None, 6, 0, "Other mailbox"),
        7: (None, 7, 0, "Too early"),
        8: (None, 8, 0, ""),
        None: (None, None, 0, "no id"),
    }
    assert link_quotations(table.limit(0)).count() == 0


def test_repeated_messages_keep_conversations_apart(spark):
    # Made-up threads: the same short answer, then a reply that quotes it with what it answered.
    rows = []
    for i, topic in enumerate(["the dock", "the truck", "the invoice"]):
        first, answer = f"What about {topic}?", "ok, thanks"
        rows += [(10 * i, "m", i, first), (10 * i + 1, "m", 10 + i, f"{answer}\n> {first}\n>> older {i}")]
        rows += [(10 * i + 2, "m", 20 + i, f"Bye {i}\n> {answer}\n>> {first}")]
    rows += [(90, "m", 30, "Same here"), (91, "m", 31, "Same here"), (92, "m", 32, "Me too\n> Same here")]
    rows += [(93, "m", 33, "Same here")]
    table = spark.createDataFrame(rows, "message_id long, mailbox string, sent long, text string")
    found = {r.message_id: r.parent_id for r in link_quotations(table).collect()}
    assert found == {0: None, 1: 0, 2: 1, 10: None, 11: 10, 12: 11, 20: None, 21: 20, 22: 21} | {
        90: None, 91: None, 92: 91, 93: None
    }


def test_long_threads_keep_their_order(spark):
    texts = [f"message number {i} says something of its own" for i in range(70)]
    rows = [(i, "m", i, t + (f"\n> {texts[i - 1]}" if i else "")) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "message_id long, mailbox string, sent long, text string")
    found = link_quotations(table).collect()
    assert {(r.message_id, r.conversation_id, r.reply_depth) for r in found} == {(i, 0, i) for i in range(70)}


def test_pipeline_keeps_one_clean_copy_of_each_document(spark, corpus, tmp_path):
    mail = " write to jo@example.com"  # made up
    extra = [(500, corpus.where("doc_id = 0").first().text), (501, "short"), (502, None), (500, "short")]
    docs = corpus.drop("domain").withColumn("text", F.concat("text", F.lit(mail)))
    extra = spark.createDataFrame(extra, "doc_id long, text string").selectExpr(
        "doc_id", f"text || '{mail}' AS text", "'en' AS lang", "'host' AS source", "1L AS n_chars"
    )
    docs.union(extra).write.parquet(str(tmp_path / "documents.parquet"))
    labels = corpus.selectExpr("doc_id", "int(domain != 'poor') AS quality", "int(domain = 'toxic') AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    stage_rows = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_rows = corpus_pipeline.shared_copy(stage(spark, stage_rows, str(tmp_path)), "stage")
        assert stage_rows.columns == docs.columns, name
    kept = {r.doc_id: r for r in stage_rows.collect()}
    clean = {r.doc_id for r in corpus.where("domain = 'good'").collect()}
    assert clean <= kept.keys() and not kept.keys() & {500, 501, 502}
    assert not kept.keys() & {r.doc_id for r in corpus.where("domain = 'toxic'").collect()}
    assert all(r.text.endswith("<email>") and r.n_chars == len(r.text) for r in kept.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == kept.keys()
