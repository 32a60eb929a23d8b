"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.session import checkpoint_dir

WORD_SPACE = "\\x20\\x09-\\x0D"


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def shared_copy(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and read it back.

    Later jobs then start from files that outlive any executor, and the text or
    hashing work behind `df` runs once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, a missing one counting as empty."""
    return F.coalesce(F.col(column), F.lit(""))
