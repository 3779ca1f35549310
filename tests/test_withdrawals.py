"""Withdrawal of source files from the stored provider table, on small rows made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.cleaning import curate
from claimscope.operators.providers import latest_per_npi
from claimscope.plans.withdrawals import withdraw
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned, write_partitioned
from tests.fixtures import provider_frame


def _from_file(spark, key, day, rows):
    frame = provider_frame(spark, [(npi, "Adams", "Cardiology", state, payment, 2.0, None) for npi, state, payment in rows])
    return frame.withColumn(S.SOURCE_KEY, F.lit(key)).withColumn("announced_at", F.lit(dt.datetime(2024, 1, day)))


def _files(path):
    """The table's data files with the time each was written."""
    found = (os.path.join(folder, name) for folder, _, names in os.walk(path.removeprefix("file:")) for name in names)
    return {file: os.path.getmtime(file) for file in found if file.endswith(".parquet")}


def test_withdrawn_rows_give_way_to_earlier_ones(spark):
    timed = (
        _from_file(spark, "good.csv", 1, [(1, "CA", 1.0), (2, "CA", 2.0), (3, "", 3.0), (4, "TX", 4.0), (5, "NY", 5.0)])
        .unionByName(_from_file(spark, "bad.txt", 2, [(1, "W A", 10.0), (2, "CA", 20.0), (3, None, 3.0), (6, "W A", 60.0), (7, "CA", 70.0)]))
        .unionByName(_from_file(spark, "later.csv", 3, [(2, "CA", 200.0)]))
    )
    path = run_dir(spark, "withdrawal-test")
    write_partitioned(curate(latest_per_npi(timed)), path)
    before = _files(path)
    bad = f"{S.SOURCE_KEY} = 'bad.txt'"
    changes = withdraw(spark, path, timed, bad, run_dir(spark, "changes-test"))
    assert {(r[S.NPI], r["change"]) for r in changes.collect()} == {(1, "set back"), (6, "removed"), (7, "removed")}
    wanted = {(1, "CA", 1.0), (2, "CA", 200.0), (3, None, 3.0), (4, "TX", 4.0), (5, "NY", 5.0)}
    rows = lambda: [(r[S.NPI], r[S.STATE], r[S.PAYMENT]) for r in read_partitioned(spark, path).collect()]
    assert sorted(rows()) == sorted(wanted)

    after = _files(path)
    untouched = {file for file in before if "=TX" in file or "=NY" in file or "DEFAULT" in file}
    assert len(untouched) == 3 and all(after.get(file) == before[file] for file in untouched)

    again = withdraw(spark, path, timed, bad, run_dir(spark, "changes-test"))
    assert again.isEmpty() and _files(path) == after
