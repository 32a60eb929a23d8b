"""Writers for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headed CSV, overwriting, that `read_csv` reads back unchanged: quotes are doubled and outer spaces kept.

    `single_file` is for small reports only; it funnels rows into one task.
    """
    writer = (df.coalesce(1) if single_file else df).write.mode("overwrite").option("header", True).option("escape", '"')
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
