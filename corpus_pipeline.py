"""From raw documents to training sequences, in five stages that each write what they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.common import read_corpus, shared_copy
from lanecast.llm.mixing import mix, times_seen
from lanecast.llm.packing import pack
from lanecast.llm.personal import without_personal_data
from lanecast.llm.quality import quality_rules
from lanecast.llm.queries import (
    DOMAIN_SHARES,
    END_ID,
    FINGERPRINT_BITS,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
    labelled_domains,
    word_tokenizer,
)
from lanecast.llm.simhash import near_duplicates
from lanecast.llm.tokens import token_pieces


def _counted(docs: DataFrame) -> DataFrame:
    """`docs` with `n_chars`, if it has that column, brought up to date."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the rest."""
    judged = quality_rules(docs, result="__quality").where("__quality.kept").withColumn("text", F.col("__quality.text"))
    return _counted(judged.select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    groups = near_duplicates(docs, SHINGLE_WORDS, FINGERPRINT_BITS)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _counted(without_personal_data(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that the domains have the wanted shares of the text."""
    labelled = labelled_domains(read_corpus(spark, folder, "labels"))
    mixed = mix(docs, labelled, DOMAIN_SHARES, word_tokenizer(), result="__mix")
    copies = F.array_repeat(F.lit(0), times_seen(F.col("__mix.rate"), "doc_id", "text"))
    return mixed.select(*docs.columns, F.explode(copies).alias("__copy")).drop("__copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document piece with its place in a training sequence."""
    pieces = token_pieces(docs, word_tokenizer(), SEQUENCE_TOKENS, END_ID)
    return pack(shared_copy(pieces, "token-pieces"), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; each starts from the files of the one before."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = shared_copy(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
