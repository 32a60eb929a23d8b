"""Numeric columns of a table as matrices, packed once and kept while several passes read them.

A row of many numbers costs Spark more to store and to read back than to compute with. Packed by the
thousand, numbers take one pass over the table, and every later pass is a few numpy calls per matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CODEC = "lz4"


def packed(df: DataFrame, columns: list[Column]) -> DataFrame:
    """One row per few thousand rows of `df`: their number, and the columns as doubles, missing ones as NaN."""
    # One array is sent to Python several times faster than many columns.
    numbers = df.select(F.array(*[c.cast("double") for c in columns]).alias("numbers"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                matrix = values.reshape(batch.num_rows, -1).T + 0.0  # no negative zeros
                data = pa.compress(matrix.tobytes(), codec=_CODEC, asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([data], pa.binary())], ["size", "numbers"])

    return numbers.mapInArrow(pack, "size long, numbers binary")


@contextmanager
def kept_blocks(df: DataFrame, columns: list[Column]) -> Iterator[DataFrame]:
    """The packed columns, stored while they are in use."""
    blocks = packed(df, columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def map_matrices(
    blocks: DataFrame, work: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """What `work` makes of the packed matrices of each task. They have one row of numbers per column.

    `work` is sent to the executors as it is, so it may use numpy and pyarrow but nothing of this package.
    """

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for size, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                with pa.CompressedInputStream(pa.BufferReader(data.as_buffer()), _CODEC) as stream:
                    yield np.frombuffer(stream.read(), np.float64).reshape(-1, size)

    return blocks.mapInArrow(lambda batches: work(unpacked(batches)), schema)
