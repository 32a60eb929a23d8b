"""Streams give the batch result for any file split, across stops, restarts and a replayed batch."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from reference import sf_dir
from lanecast.operators.models import fit_price_model
from lanecast.sources.ingest import split_ingest
from lanecast.sources.tables import read_table, table_path
from lanecast.streaming import jobs


def _chunks(table_file: str, parts: int):
    table = pq.read_table(table_file)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _drop_last_commit(checkpoint: str) -> None:
    """Forgets that the last batch finished, so the next start runs it again with the same id."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="lanecast-stream-test-")


def _feed(source, chunks, upto, start=0):
    for i in range(start, upto):
        pq.write_table(chunks[i], os.path.join(source, f"part-{i:03d}.parquet"))


def test_stream_ingest_equals_batch_ingest(spark, workdir):
    folder = sf_dir("sf0.01")
    chunks = _chunks(table_path(folder, "loads"), 5)
    source, out, ck = (os.path.join(workdir, x) for x in ("in", "out", "ck"))
    os.makedirs(source)
    _feed(source, chunks, 2)
    jobs.stream_ingest(spark, source, out, ck, files_per_batch=1)
    _feed(source, chunks, 5, start=2)
    jobs.stream_ingest(spark, source, out, ck, files_per_batch=2)
    _drop_last_commit(ck)
    jobs.stream_ingest(spark, source, out, ck, files_per_batch=2)
    typed, quarantine = jobs.read_ingested(spark, out)
    good, bad = split_ingest(read_table(spark, folder, "loads"))
    assert _rows(typed) == _rows(good)
    assert _rows(quarantine) == _rows(bad)
