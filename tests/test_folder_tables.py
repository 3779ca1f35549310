"""Tables stored as folders, wide landed files and odd notifications; all rows are made up for the tests."""

import datetime as dt

import pytest

from claimscope import schema as S
from claimscope.operators.arrivals import parse_arrival_events
from claimscope.plans import loads, reports
from claimscope.sources import landed_csv as L
from claimscope.sources.tables import register_raw_table
from claimscope.streaming import arrivals, totals
from tests.fixtures import PROVIDERS, provider_frame

TIME = dt.datetime(2024, 5, 1)


def event(i, body):
    return (f"id{i}", TIME, body)


def body(time="2024-05-01T10:00:00Z", size="5"):
    return f'{{"Records":[{{"eventTime":"{time}","s3":{{"bucket":{{"name":"b"}},"object":{{"key":"a.csv","size":{size}}}}}}}]}}'


def write_events(spark, bodies, folder, parts=2):
    rows = [event(i, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, S.LANDING_EVENTS_SCHEMA).repartition(parts).write.parquet(f"{folder}/landing_events.parquet")


def test_streams_read_all_parts_of_a_folder(spark, tmp_path):
    provider_frame(spark).repartition(3).write.parquet(f"{tmp_path}/provider_rows.parquet")
    assert sum(r.row_count for r in totals.stream_state_totals(spark, str(tmp_path)).collect()) == len(PROVIDERS)
    # A far event time must not close the hours of other records.
    write_events(spark, [body("2031-01-01T00:00:00Z"), body(), body("2024-05-01T11:00:00Z")], tmp_path)
    assert sum(r.records for r in arrivals.stream_hourly_verdicts(spark, str(tmp_path)).collect()) == 3
    assert [r.records for r in arrivals.stream_validate_arrivals(spark, str(tmp_path)).collect()] == [3]


def test_streams_of_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], S.RAW_SCHEMA).write.parquet(f"{tmp_path}/provider_rows.parquet")
    write_events(spark, [], tmp_path)
    for job in (totals.stream_state_totals, arrivals.stream_validate_arrivals, arrivals.stream_hourly_verdicts):
        assert job(spark, str(tmp_path)).count() == 0


def test_reports_and_audits_follow_the_raw_table(spark, tmp_path):
    path = f"{tmp_path}/provider_rows.parquet"
    provider_frame(spark).write.parquet(path)
    count = lambda: sum(r.total_provider for r in reports.top_states_by_cost(spark, str(tmp_path)).collect())
    before, audited = count(), loads.load_audit(spark, str(tmp_path)).first().loaded_rows
    provider_frame(spark).write.mode("append").parquet(path)
    assert count() == 2 * before
    assert loads.load_audit(spark, str(tmp_path)).first().loaded_rows == 2 * audited


def test_a_failing_audit_gives_one_outcome_and_one_notice(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise RuntimeError("audit broke")

    monkeypatch.setattr(loads, "audit_load", fail)
    row = loads.load_and_audit_job(spark, provider_frame(spark), f"{tmp_path}/processed", f"{tmp_path}/notices").first()
    assert (row.run_status, row.failed_stage) == (loads.FAILED, "audit")
    assert spark.read.json(f"{tmp_path}/notices").count() == 1


@pytest.mark.parametrize("text", [body() + " x", body().replace('"', "'"), body()[:-1], "", None])
def test_bodies_that_are_no_json_give_no_record(spark, text):
    rows = parse_arrival_events(spark.createDataFrame([event(1, text)], S.LANDING_EVENTS_SCHEMA)).collect()
    assert [(r.record_index, r.object_key) for r in rows] == [(None, None)]


@pytest.mark.parametrize("size,expected", [("7", 7), ('"7"', 7), ('"-5"', None), ('"12\\n"', None), ("1.5", None)])
def test_announced_sizes(spark, size, expected):
    assert parse_arrival_events(spark.createDataFrame([event(1, body(size=size))], S.LANDING_EVENTS_SCHEMA)).first().size_bytes == expected


def test_needed_columns_after_many_others(spark, tmp_path):
    names = [f"extra{i}" for i in range(130)] + list(S.CSV_HEADER_NAMES)
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(["1"] * len(names)) + "\n")
    rows = L.read_provider_csv(spark, str(tmp_path)).collect()
    assert len(rows) == 1 and rows[0][S.NPI] == 1


def test_registering_leaves_other_tables_alone(spark, tmp_path):
    provider_frame(spark).write.parquet(f"{tmp_path}/rows")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS kept_tables LOCATION '{tmp_path}/db'")
    spark.range(3).write.saveAsTable("kept_tables.theirs")
    with pytest.raises(ValueError):
        register_raw_table(spark, f"{tmp_path}/rows", "kept_tables", "theirs")
    assert spark.table("kept_tables.theirs").count() == 3
    for _ in range(2):
        register_raw_table(spark, f"{tmp_path}/rows", "kept_tables", "ours")
    assert spark.table("kept_tables.ours").count() == len(PROVIDERS)
