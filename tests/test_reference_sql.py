"""Every job with reference SQL gives the same rows as that SQL run in DuckDB."""

import os

import pytest

from claimscope.plans import (
     loads,
)
from claimscope.streaming import arrivals as stream_arrivals
from claimscope.streaming import ingest, streams_sql, totals
from tests.compare import assert_same_rows, duckdb_rows, duckdb_with_tables, spark_rows
from tests.conftest import data_root

DATASETS = [d for d in os.environ.get("CLAIMSCOPE_TEST_SETS", "sf0.001,odd").split(",") if d]


STREAM_CASES = {
    "stream_state_totals": (totals.stream_state_totals, streams_sql.STREAM_STATE_TOTALS_SQL),
    "stream_validate_arrivals": (stream_arrivals.stream_validate_arrivals, streams_sql.STREAM_VALIDATE_ARRIVALS_SQL),
    "stream_hourly_verdicts": (stream_arrivals.stream_hourly_verdicts, streams_sql.STREAM_HOURLY_VERDICTS_SQL),
    "stream_ingest_validated": (ingest.stream_ingest_validated, streams_sql.STREAM_INGEST_VALIDATED_SQL),
}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_reference_sql(spark, name, dataset):
    data_dir = os.path.join(data_root(), dataset)
    job, sql = STREAM_CASES[name]
    con = duckdb_with_tables(data_dir)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(con, sql))
