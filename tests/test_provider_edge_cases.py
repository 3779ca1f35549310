"""Hand-written provider rows: ties at the half cent, null keys, zero fills, flags."""

from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators import summaries as M
from claimscope.operators.audit import load_audit
from claimscope.operators.cleaning import clean, curate, fill_nulls_all, select_columns
from claimscope.session import run_dir
from claimscope.sources.processed import read_partitioned, write_partitioned
from tests.fixtures import provider_frame


def test_curate_keeps_rows_and_fills(spark):
    out = {r[S.NPI]: r for r in curate(provider_frame(spark)).collect()}
    assert len(out) == 6
    assert (out[1][S.SERVICES], out[1]["bene_cc_ph_diabetes_v2_pct"], out[1][S.OUTLIER_FLAG]) == (10, 25.0, False)
    assert (out[2][S.SERVICES], out[2]["bene_cc_ph_diabetes_v2_pct"], out[2][S.OUTLIER_FLAG]) == (20, 0.0, True)
    assert out[3][S.OUTLIER_FLAG] is False and out[4][S.SERVICES] is None
    assert out[6][S.SERVICES] == 0


def test_top_specialties_by_cost_in_order(spark):
    summary = M.cost_summary(curate(provider_frame(spark)), [S.SPECIALTY], count_name="provider_count")
    got = [tuple(r) for r in M.top_by(summary, "avg_payment", S.SPECIALTY).collect()]
    assert got == [
        ("Cardiology", 3, 1033737.01, 2067474.01),
        ("Podiatry", 2, 100.01, 200.01),
        (None, 1, 50.0, 50.0),
    ]


def test_top_states_by_cost_in_order(spark):
    summary = M.cost_summary(curate(provider_frame(spark)), [S.STATE], count_name="total_provider")
    got = [tuple(r) for r in M.top_by(summary, "total_payment", S.STATE).collect()]
    assert got == [("CA", 2, 1033737.01, 2067474.01), (None, 1, 100.01, 100.01), ("TX", 2, 100.0, 100.0), ("NY", 1, 50.0, 50.0)]


def test_zero_filled_mean_ranking(spark):
    filled = fill_nulls_all(select_columns(provider_frame(spark)))
    got = [(r[0], round(r[1], 4)) for r in M.top_by(M.group_mean(filled), "mean_payment", S.SPECIALTY).collect()]
    assert got == [("Cardiology", 689158.0033), ("Podiatry", 100.005), ("0", 50.0)]


def test_percentile_flag_after_zero_fill(spark):
    cleaned = {r[S.NPI]: r[S.OUTLIER_FLAG] for r in clean(provider_frame(spark)).collect()}
    assert [k for k, v in cleaned.items() if v] == [2]


def test_group_without_payments_has_null_average(spark):
    rows = [(1, "A", "Empty", "CA", None, 1.0, 1.0), (2, "B", "Empty", "CA", float("nan"), 1.0, 1.0)]
    got = M.cost_summary(curate(provider_frame(spark, rows)), [S.SPECIALTY]).first()
    assert (got["row_count"], got["avg_payment"], got["total_payment"]) == (2, None, None)


def test_tie_at_rank_ten_goes_to_the_name(spark):
    rows = [(i, "N", f"S{i:02d}", "CA", 100.0 if i >= 9 else 200.0 - i, 1.0, 1.0) for i in range(12)]
    summary = M.cost_summary(curate(provider_frame(spark, rows)), [S.SPECIALTY])
    top = [r[S.SPECIALTY] for r in M.top_by(summary, "avg_payment", S.SPECIALTY).collect()]
    assert top[-1] == "S09" and len(top) == 10


def test_services_beyond_32_bits_become_null(spark):
    rows = [(1, "A", "X", "CA", 1.0, 3e9, 1.0)]
    assert curate(provider_frame(spark, rows)).first()[S.SERVICES] is None
    assert clean(provider_frame(spark, rows)).first()[S.SERVICES] == 3_000_000_000


def test_load_audit_reports_a_double_append(spark):
    raw = provider_frame(spark)
    path = run_dir(spark, "audit-test")
    write_partitioned(curate(raw), path)
    once = load_audit(raw, read_partitioned(spark, path)).first()
    assert tuple(once) == (6, 6, 0, "SUCCEEDED")
    write_partitioned(curate(raw), path)
    twice = load_audit(raw, read_partitioned(spark, path)).first()
    assert tuple(twice) == (6, 12, 6, "FAILED")


def test_partition_round_trip_keeps_text_states(spark):
    rows = [(1, "A", "X", "01", 1.0, 1.0, 1.0), (2, "B", "X", "", 2.0, 1.0, 1.0), (3, "C", "X", " tx", 3.0, 1.0, 1.0)]
    path = run_dir(spark, "roundtrip-test")
    write_partitioned(curate(provider_frame(spark, rows)), path)
    back = {r[S.NPI]: r[S.STATE] for r in read_partitioned(spark, path).collect()}
    assert back == {1: "01", 2: None, 3: " tx"}


def test_empty_folder_reads_as_empty_table(spark):
    df = read_partitioned(spark, run_dir(spark, "never-written"))
    assert df.count() == 0 and df.columns == S.CURATED_COLUMNS


def test_empty_table_reports(spark):
    empty = provider_frame(spark, [])
    assert M.cost_summary(curate(empty), [S.SPECIALTY]).count() == 0
    assert curate(empty).agg(F.count(F.lit(1))).first()[0] == 0
