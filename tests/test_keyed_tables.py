"""Latest row per provider, merges, partition reloads and exports, on small rows made up for the tests."""

import datetime as dt
import re

from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.cleaning import clean, curate
from claimscope.operators.merge import possible_matches, upsert
from claimscope.operators.providers import duplicate_npi_report, latest_per_npi, newest_rows, versions_in_time, with_announced_at
from claimscope.session import run_dir
from claimscope.sources.export import export_csv, read_export
from claimscope.sources.processed import read_partitioned, replace_partitions
from tests.fixtures import PROVIDERS, provider_frame


def _provider(npi, payment, state="CA", name="Adams"):
    return (npi, name, "Cardiology", state, payment, 20.0, 25.0)


def test_latest_row_comes_from_the_file_announced_last(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = provider_frame(spark, [_provider(1, 900.0), _provider(2, 5.0)]).withColumn(S.SOURCE_KEY, F.lit("z.csv"))
    new = provider_frame(spark, [_provider(1, 100.0), _provider(1, None)]).withColumn(S.SOURCE_KEY, F.lit("a.csv"))
    never = provider_frame(spark, [_provider(1, 999.0), _provider(3, 7.0)]).withColumn(S.SOURCE_KEY, F.lit("zz.csv"))
    times = spark.createDataFrame([("z.csv", early), ("a.csv", late)], "source_key string, announced_at timestamp")
    raw = old.unionByName(new).unionByName(never)
    got = latest_per_npi(with_announced_at(raw, times), raw.columns)
    assert got.columns == raw.columns
    assert {(r[S.NPI], r[S.SOURCE_KEY], r[S.PAYMENT]) for r in got.collect()} == {
        (1, "a.csv", 100.0), (2, "z.csv", 5.0), (3, "zz.csv", 7.0),
    }


def test_newest_rows_are_the_latest_ones_and_shuffled_once(spark):
    late = dt.datetime(2024, 2, 1)
    nan, name = float("nan"), F.when(F.col(S.PAYMENT) > 6, F.col("rndrng_prvdr_first_name"))
    raw = (
        provider_frame(spark, [_provider(1, 900.0), _provider(2, 5.0), _provider(2, 5.0, name="Baker"), _provider(0, 3.0), _provider(4, nan), _provider(4, None)])
        .withColumn(S.SOURCE_KEY, F.lit("a.csv"))
        .unionByName(provider_frame(spark, [_provider(1, 999.0), _provider(2, 7.0), _provider(0, 4.0)]).withColumn(S.SOURCE_KEY, F.lit(None).cast("string")))
        .withColumn("rndrng_prvdr_first_name", name)
        .withColumn(S.NPI, F.nullif(F.col(S.NPI), F.lit(0)))
    )
    times = spark.createDataFrame([("a.csv", late)], "source_key string, announced_at timestamp")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        got = newest_rows(raw, with_announced_at(raw.select(S.NPI, S.SOURCE_KEY), times))
        rows = sorted(map(str, got.select(raw.columns).collect()))
        plan = got._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert rows == sorted(map(str, latest_per_npi(with_announced_at(raw, times), raw.columns).collect())) and len(rows) == 4
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.split("== Final Plan ==")[-1].split("== Initial Plan ==")[0])
    assert sum("max#" in columns and "_file#" in columns or "rndrng_prvdr_city" in columns for columns in shuffled) == 1


def test_versions_are_compared_without_a_second_copy_of_their_columns(spark):
    rows = provider_frame(spark, [_provider(1, 5.0)]).withColumn("announced_at", F.timestamp_seconds(S.NPI))
    got = versions_in_time(rows)
    plan = got._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert [re.sub(r"#\d+L?", "", columns) for columns in shuffled] == [f"{S.NPI}, announced_at, _row"]
    assert [(r["version"], r[S.PAYMENT], r["is_current"]) for r in got.collect()] == [(1, 5.0, True)]


def test_upsert_replaces_adds_keeps_and_repeats_without_effect(spark):
    table = spark.createDataFrame([(1, "old"), (2, None), (None, "no key")], "id int, v string")
    batch = spark.createDataFrame([(None, 1), ("new", 3)], "v string, id int")
    once = upsert(table, batch, "id")
    want = {(1, None), (2, None), (None, "no key"), (3, "new")}
    assert once.columns == ["id", "v"] and once.count() == 4
    assert set(map(tuple, once.collect())) == want
    assert sorted(map(str, upsert(once, batch, "id").collect())) == sorted(map(str, once.collect()))


def test_possible_matches_are_sieved_where_the_rows_are(spark):
    rows = spark.range(10_000).select(F.nullif("id", F.lit(0)).alias("id"), (F.col("id") * 2).alias("v"))
    ids = spark.createDataFrame([(7,), (7,), (None,), (9_000,), (20_000,)], "id long")
    got = possible_matches(rows, ids, "id")
    found = {r["id"] for r in got.collect()}
    assert found >= {7, 9_000} and got.count() < 100 and got.columns == ["id", "v"]
    plan = got._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert shuffled and not any(re.search(r"\bv#", columns) for columns in shuffled)


def test_repeated_and_restated_rows_are_told_apart(spark):
    raw = provider_frame(spark, [_provider(1, 5.0), _provider(1, 5.0), _provider(1, 6.0), _provider(2, 5.0)])
    assert [tuple(r) for r in duplicate_npi_report(raw).collect()] == [(1, 3, 2, 1)]


def test_reload_replaces_its_partitions_and_leaves_others(spark):
    path = run_dir(spark, "reload-test")
    replace_partitions(curate(provider_frame(spark, [_provider(1, 5.0, "CA"), _provider(2, 6.0, "TX")])), path)
    again = curate(provider_frame(spark, [_provider(3, 7.0, "CA")]))
    for _ in range(2):
        replace_partitions(again, path)
    assert {(r[S.NPI], r[S.STATE]) for r in read_partitioned(spark, path).collect()} == {(3, "CA"), (2, "TX")}


def test_export_reads_back_exactly(spark):
    odd = ["\\N", "", " edge ", 'a "quoted", name', "two\nlines", "null", "back\\slash"]
    rows = clean(provider_frame(spark, PROVIDERS + [_provider(100 + i, 1.0, name=text) for i, text in enumerate(odd)]))
    path = run_dir(spark, "export-test")
    export_csv(rows, path)
    back = read_export(spark, path, S.CLEANED_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


def test_newest_rows_leave_columns_behind_that_decide_nothing(spark):
    names = [("Adams", "Podiatry", 7.0), ("Baker", "Cardiology", 7.0), ("Chen", "Urology", 5.0)]
    raw = provider_frame(spark, [(1, name, specialty, "CA", payment, 2.0, 1.0) for name, specialty, payment in names])
    times = raw.select(S.NPI, S.SOURCE_KEY, F.lit(dt.datetime(2024, 2, 1)).alias("announced_at"))
    everything = newest_rows(raw, times)
    for wanted, left_behind in (([S.PAYMENT], S.LAST_ORG_NAME), ([S.SPECIALTY, S.PAYMENT], S.SERVICES)):
        some = newest_rows(raw, times, columns=wanted)
        assert left_behind not in some.columns
        assert some.select(wanted).collect() == everything.select(wanted).collect()
    assert everything.first()[S.SPECIALTY] == "Cardiology"
