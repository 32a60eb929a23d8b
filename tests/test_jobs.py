"""Job-level behaviour: the command line, the written audit report, and strict modes that stop on violations."""

import pytest

from reference import sf_dir
from lanecast.__main__ import main
from lanecast.operators.checks import RuleViolation
from lanecast.plans import audit, preparation
from lanecast.sources.ingest import QUARANTINE_REASONS, split_ingest
from lanecast.sources.tables import read_table


def test_command_line_strict_check_fails_on_a_dirty_submission(spark):
    assert main(["validate_submission", sf_dir("sf0.001"), "--show", "0", "--strict"]) == 1


def test_audit_report_has_every_section(spark, tmp_path):
    report = audit.data_quality_audit(spark, sf_dir("sf0.001"), str(tmp_path))
    sections = {r.section for r in report.select("section").distinct().collect()}
    expected = audit.audit_sections(spark, sf_dir("sf0.001"))
    assert sections == set(expected)
    for section in ("table_shape", "date_coverage", "id_alignment"):
        table = spark.read.parquet(str(tmp_path / section))
        assert table.columns == expected[section].columns
        assert sorted(table.collect(), key=repr) == sorted(expected[section].collect(), key=repr)
    assert report.filter("section = 'table_shape' AND dataset = 'loads' AND metric = 'rows'").count() == 1


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_ingest_report_counts_every_row(spark, size):
    found = {r.measure: r.rows for r in preparation.ingest_report(spark, sf_dir(size)).collect()}
    good, bad = split_ingest(read_table(spark, sf_dir(size), "loads"))
    failed = {r.reason: r["count"] for r in bad.groupBy("reason").count().collect()}
    assert found == {"read": good.count() + bad.count(), "kept": good.count()} | {
        reason: failed.get(reason, 0) for reason in QUARANTINE_REASONS
    }
