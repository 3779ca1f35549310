"""Side effects of the workflow jobs: run records, notices, reports, rejected lists."""

import os
import time

import pytest
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.plans import curation, loads
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned
from tests.conftest import data_root
from tests.fixtures import provider_frame

SMALL = os.path.join(data_root(), "sf0.001")


def test_load_and_audit_outcomes(spark):
    root = run_dir(spark, "workflow-test")
    ok = loads.load_and_audit_job(spark, provider_frame(spark), f"{root}/processed", f"{root}/notices").first()
    assert tuple(ok) == ("SUCCEEDED", None, 6, 6, 0)
    again = loads.load_and_audit_job(spark, provider_frame(spark), f"{root}/processed", f"{root}/notices").first()
    assert tuple(again) == ("FAILED", "audit", 6, 12, 6)
    broken = provider_frame(spark).drop(S.PAYMENT)
    failed = loads.load_and_audit_job(spark, broken, f"{root}/processed2", f"{root}/notices").first()
    assert tuple(failed) == ("FAILED", "load", None, None, None)
    notices = spark.read.json(f"{root}/notices").orderBy("published_at").select("outcome").collect()
    assert [n.outcome for n in notices] == ["SUCCEEDED", "FAILED", "FAILED"]


def test_no_job_of_a_run_starts_after_its_deadline(spark):
    def work():
        time.sleep(2)
        return spark.range(10).count()

    with pytest.raises(Exception, match="cancel"):
        loads._bounded(spark, "late-run", 0.5, work)
    assert spark.range(10).count() == 10


def test_curation_reads_by_catalog_name_and_records_the_run(spark):
    table = curation.register_raw(spark, SMALL, "curation_test_db", "raw_rows")
    assert table == "`curation_test_db`.`raw_rows`"
    path = run_dir(spark, "curate-test")
    curated = curation.curate_job(spark, "curation_test_db", "raw_rows", path, job_name="nightly-curation")
    raw_count = spark.read.parquet(os.path.join(SMALL, "provider_rows.parquet")).count()
    assert curated.count() == raw_count == read_partitioned(spark, path).count()
    runs = spark.read.json(f"{path}/_job_runs").collect()
    assert [(r.job_name, r.status) for r in runs] == [("nightly-curation", "SUCCEEDED")]


def test_clean_reports_and_export(spark):
    root = run_dir(spark, "clean-test")
    cleaned = curation.clean_providers_job(spark, provider_frame(spark), f"{root}/export", f"{root}/reports")
    nulls = {r.column_name: r.null_count for r in spark.read.json(f"{root}/reports/null_counts").collect()}
    assert nulls[S.LAST_ORG_NAME] == 1 and nulls[S.PAYMENT] == 1 and nulls["bene_cc_ph_diabetes_v2_pct"] == 2
    described = {r.column_name: r for r in spark.read.json(f"{root}/reports/describe").collect()}
    assert described[S.SERVICES].max == 30.5
    outliers = spark.read.json(f"{root}/reports/outliers").first()
    assert outliers.flagged == 1 and round(outliers.threshold, 4) == 1033737.0095
    exported = spark.read.option("header", True).csv(f"{root}/export")
    assert exported.columns == S.CURATED_COLUMNS and exported.count() == cleaned.count() == 6


def test_validation_keeps_rejects_apart_and_loads_passed_files(spark):
    from claimscope.operators.arrivals import parse_arrival_events

    root = run_dir(spark, "validate-test")
    raw = spark.read.parquet(os.path.join(SMALL, "provider_rows.parquet"))
    events = spark.read.parquet(os.path.join(SMALL, "landing_events.parquet"))
    verdicts = loads.validate_and_load_job(spark, raw, parse_arrival_events(events), root)
    kept_apart = spark.read.parquet(f"{root}/rejected")
    assert kept_apart.count() == verdicts.where(F.col("status_code") == 400).count() > 0
    assert kept_apart.where(F.col("message").isNull()).count() == 0
    loaded = read_partitioned(spark, f"{root}/processed").count()
    left_out = spark.read.parquet(f"{root}/left_out").agg(F.sum("rows_left_out")).first()[0] or 0
    assert loaded > 0 and loaded + left_out == raw.count()
