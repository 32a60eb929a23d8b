"""Corpus jobs of `(spark, folder)`: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.common import read_corpus
from lanecast.llm.mixing import mix
from lanecast.llm.neighbours import nearest_neighbours
from lanecast.llm.packing import pack
from lanecast.llm.personal import personal_data
from lanecast.llm.quality import quality_rules
from lanecast.llm.ranking import rank_documents
from lanecast.llm.repeats import repeated_spans
from lanecast.llm.sharding import assign_shards
from lanecast.llm.simhash import near_duplicates
from lanecast.llm.spelling import corpus_words, spelling_variants
from lanecast.llm.tokens import token_counts, token_pieces
from lanecast.llm.toxicity import toxicity

SEQUENCE_TOKENS = 4096
LONG_TEXT_TOKENS = 2048
END_ID = 1
SHINGLE_WORDS = 4
REPEATED_BYTES = 400
SHARD_BYTES = 64 << 20
#: Shares of all tokens in the mixture.
DOMAIN_SHARES = {"good": 0.92, "poor": 0.08, "toxic": 0.0}
PATTERN_KINDS = ("email", "ip", "card", "phone")
FINGERPRINT_BITS = 4
#: Every so-manieth word of a document is misspelt, so that the corpus has variants to find.
MISSPELT = 97


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, flagging those over 2,048 tokens."""
    counts = token_counts(read_corpus(spark, folder), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_TEXT_TOKENS)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_corpus(spark, folder), word_tokenizer(), SEQUENCE_TOKENS, END_ID)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return pack(digests, SEQUENCE_TOKENS)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    judged = quality_rules(read_corpus(spark, folder))
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *(f"quality.{x}" for x in fields), "quality.n_removed_lines")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(read_corpus(spark, folder), SHINGLE_WORDS, FINGERPRINT_BITS)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    found = repeated_spans(read_corpus(spark, folder), REPEATED_BYTES)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        "kept_sha256",
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a checksum of the personal data in every document."""
    found = personal_data(read_corpus(spark, folder))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    base = F.filter("spans", lambda x: x["kind"].isin(*PATTERN_KINDS))
    return found.select(
        "doc_id",
        *(count(kind) for kind in PATTERN_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(read_corpus(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, no shard holding more than 64 MiB of text."""
    return assign_shards(read_corpus(spark, folder), SHARD_BYTES)


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain that a row of the label table stands for; null where it says too little."""
    domain = (
        F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    )
    return labels.select("doc_id", domain.alias("domain"))


def weigh_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is good, poor or toxic, and the rate at which a mixture should use it."""
    labelled = labelled_domains(read_corpus(spark, folder, "labels"))
    mixed = mix(read_corpus(spark, folder), labelled, DOMAIN_SHARES, word_tokenizer(), keep=["doc_id"])
    posteriors = [F.get("mix.posterior", F.lit(i)).alias(f"p_{name}") for i, name in enumerate(DOMAIN_SHARES)]
    return mixed.select("doc_id", "mix.n_tokens", *posteriors, "mix.rate")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic. One in five, chosen by a checksum of its id, is never learned from."""

    def held_out() -> Column:
        return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0

    labelled = read_corpus(spark, folder, "labels").where(~held_out()).select("doc_id", "toxic")
    scored = toxicity(read_corpus(spark, folder), labelled)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic"
    )


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"), 10)


def group_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Words of at least five letters that occur three times or more, each with the spelling it is a variant of."""
    return spelling_variants(corpus_words(read_corpus(spark, folder), MISSPELT))
