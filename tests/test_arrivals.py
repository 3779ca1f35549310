"""Arrival checks on hand-written notifications.

Bucket names, keys and ids are made up for the tests.
"""

import datetime as dt
import json

from claimscope import schema as S
from claimscope.operators import arrivals as A


def _body(*records):
    return json.dumps({"Records": [{"eventTime": "2024-05-01T10:15:00.000Z", "s3": {"bucket": {"name": "landing"}, "object": r}} for r in records]})


def _events(spark, bodies):
    t = dt.datetime(2024, 5, 1, 12, 0)
    return spark.createDataFrame([(f"e{i}", t, b) for i, b in enumerate(bodies)], S.LANDING_EVENTS_SCHEMA)


def test_verdicts_first_failure_wins(spark):
    cases = [
        ({"key": "raw/a.csv", "size": 10}, 200, "Validation passed for raw/a.csv"),
        ({"key": "raw/a.csv", "size": 0}, 400, "Empty file: raw/a.csv"),
        ({"key": "raw/a.json", "size": 0}, 400, "Invalid file type: raw/a.json"),
        ({"key": "raw/a.CSV", "size": 10}, 400, "Invalid file type: raw/a.CSV"),
        ({"key": "raw/a.csv.gz", "size": 10}, 400, "Invalid file type: raw/a.csv.gz"),
        ({"key": "raw/a+b.csv", "size": 10}, 200, "Validation passed for raw/a+b.csv"),
        ({"key": None, "size": 10}, 400, "Malformed event"),
        ({"key": "raw/b.csv", "size": "12"}, 200, "Validation passed for raw/b.csv"),
        ({"key": "raw/c.csv"}, 400, "Malformed event"),
    ]
    verdicts = A.validate_files(A.parse_arrival_events(_events(spark, [_body(c[0]) for c in cases]))).collect()
    got = {r.event_id: (r.status_code, r.message) for r in verdicts}
    assert got == {f"e{i}": (c[1], c[2]) for i, c in enumerate(cases)}


def test_every_record_of_a_body_is_checked(spark):
    body = _body({"key": "raw/a.csv", "size": 1}, {"key": "raw/b.txt", "size": 1}, {"key": "raw/c.csv", "size": 0})
    rows = A.validate_files(A.parse_arrival_events(_events(spark, [body]))).orderBy("record_index").collect()
    assert [(r.record_index, r.status_code) for r in rows] == [(0, 200), (1, 400), (2, 400)]


def test_malformed_bodies_give_one_empty_record(spark):
    bodies = [None, "{not json", '{"Records": []}', '{"Event": "TestEvent"}', '{"Records":[{"s3":{"bucket":{"name":"landing"}']
    rows = A.parse_arrival_events(_events(spark, bodies)).collect()
    assert len(rows) == len(bodies)
    assert all(r.record_index is None and r.object_key is None and r.size_bytes is None for r in rows)


def test_header_check_finds_missing_and_extra(spark):
    header = ",".join(S.CSV_HEADER_NAMES[1:] + ['"Extra, Col"', "Rndrng_NPI_x"])
    files = spark.createDataFrame(
        [
            ("raw/a.csv", "landing", 10, dt.datetime(2024, 1, 1), (header + "\r\n1,2\r\n").encode()),
            ("raw/b.csv", "landing", 10, dt.datetime(2024, 1, 1), (",".join(S.CSV_HEADER_NAMES) + "\n").encode()),
            ("raw/c.CSV", "landing", 10, dt.datetime(2024, 1, 1), b"x"),
            ("raw/d.csv", "landing", 0, dt.datetime(2024, 1, 1), b""),
        ],
        "object_key string, bucket string, size_bytes long, last_modified timestamp, content binary",
    )
    got = {r.object_key: (r.missing_columns, r.extra_columns, r.header_ok) for r in A.check_csv_headers(files).collect()}
    assert got == {
        "raw/a.csv": (["Rndrng_NPI"], ["Extra, Col", "Rndrng_NPI_x"], False),
        "raw/b.csv": ([], [], True),
    }


def test_dedupe_keeps_first_delivery(spark):
    t0, t1 = dt.datetime(2024, 1, 1, 0, 0), dt.datetime(2024, 1, 2, 0, 0)
    events = spark.createDataFrame([("a", t1, "x"), ("a", t0, "x"), ("a", t0, "x"), ("b", t1, None)], S.LANDING_EVENTS_SCHEMA)
    got = {r.event_id: (r.first_received_at, r.deliveries, r.body) for r in A.dedupe_arrival_events(events).collect()}
    assert got == {"a": (t0, 3, "x"), "b": (t1, 1, None)}


def test_header_check_matches_python_csv_on_landed_objects(spark):
    import csv
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), "odd", "landing_files.parquet")
    files = spark.read.parquet(path)
    expected = {}
    for row in files.collect():
        if not row.object_key.endswith(".csv") or row.size_bytes == 0:
            continue
        line = bytes(row.content).decode("utf-8", errors="replace").split("\n", 1)[0]
        line = line[:-1] if line.endswith("\r") else line
        header = next(csv.reader([line]))
        missing = [n for n in S.CSV_HEADER_NAMES if n not in header]
        extra = [h for h in header if h not in S.CSV_HEADER_NAMES]
        expected[row.object_key] = (missing, extra, not missing)
    got = {r.object_key: (r.missing_columns, r.extra_columns, r.header_ok) for r in A.check_csv_headers(files).collect()}
    assert got == expected
