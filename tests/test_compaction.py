"""Compaction of a partitioned table written in several appends, from rows made up for the tests."""

import pytest

from claimscope import schema as S
from claimscope.operators.cleaning import curate
from claimscope.session import run_dir
from claimscope.sources import compaction
from claimscope.sources.processed import read_partitioned, write_partitioned
from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import provider_frame

STATES = ["CA", "01", "a b/c:d%", None, ""]


@pytest.fixture
def table(spark):
    path = run_dir(spark, "compaction-test")
    for load in range(3):
        rows = [(load * 1000 + i, f"Name {i}", "Cardiology", s, 1.0 * i, 2.0, None) for i in range(200) for s in STATES]
        write_partitioned(curate(provider_frame(spark, rows)), path)
    write_partitioned(curate(provider_frame(spark, [(7, "once", "Podiatry", "TX", 1.0, 2.0, None)])), path)
    return path


def test_small_partitions_become_one_file_with_the_same_rows(spark, table):
    rows = spark_rows(read_partitioned(spark, table))
    got = {r[S.STATE]: tuple(r)[1:] for r in compaction.compact_partitions(spark, table).collect()}
    assert {state: (n, after) for state, (n, _, after) in got.items()} == {
        "CA": (600, 1), "01": (600, 1), "a b/c:d%": (600, 1), None: (1200, 1), "TX": (1, 1),
    }
    assert got["CA"][1] >= 3 and got["TX"][1] == 1
    assert_same_rows(spark_rows(read_partitioned(spark, table)), rows)
    files = set(read_partitioned(spark, table).inputFiles())
    assert all(r.files_before == r.files_after for r in compaction.compact_partitions(spark, table).collect())
    assert set(read_partitioned(spark, table).inputFiles()) == files


def test_large_partitions_keep_several_files(spark, table):
    rows = spark_rows(read_partitioned(spark, table))
    target = 6000
    compaction.compact_partitions(spark, table, target)
    for found in compaction.partition_files(spark, table).collect():
        assert found["files"] <= max(1, -(-found["bytes"] // target))
    assert_same_rows(spark_rows(read_partitioned(spark, table)), rows)


def test_stopped_between_the_renames_loses_and_doubles_nothing(spark, table, monkeypatch):
    rows = spark_rows(read_partitioned(spark, table))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "_bring_in", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_partitions(spark, table)
    late = curate(provider_frame(spark, [(-1, "late", "Podiatry", s, 1.0, 2.0, None) for s in STATES]))
    write_partitioned(late, table)
    compaction.finish_interrupted(spark, table)
    assert read_partitioned(spark, table).count() == len(rows) + len(STATES)
    compaction.compact_partitions(spark, table)
    assert_same_rows(spark_rows(read_partitioned(spark, table).where(f"{S.NPI} <> -1")), rows)


def test_missing_folder_and_stream_output(spark, table):
    assert compaction.compact_partitions(spark, run_dir(spark, "compaction-none")).count() == 0
    spark.range(1).write.parquet(f"{table}/_spark_metadata")
    with pytest.raises(ValueError, match="stream"):
        compaction.compact_partitions(spark, table)
