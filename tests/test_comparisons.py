"""Cost comparisons, provider history and label spelling, on small rows made up for the tests."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.cleaning import curate
from claimscope.operators.comparisons import cost_index, cost_per_beneficiary, payment_concentration, risk_adjusted_cost
from claimscope.operators.labels import one_spelling
from claimscope.operators.providers import provider_versions
from claimscope.operators.yearly import cost_change, lasting_outliers
from claimscope.plans.comparisons import risk_adjusted_provider_cost
from claimscope.plans.loads import latest_provider_per_npi, provider_history, upsert_providers
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root
from tests.fixtures import provider_frame

COSTS = f"{S.NPI} long, {S.SPECIALTY} string, {S.STATE} string, {S.PAYMENT} double, {S.BENEFICIARIES} long, " + ", ".join(
    f"{c} double" for c in S.CONDITION_COLUMNS
)


def _fitted_with_one_column_per_specialty(rows):
    """Expected cost of each provider by plain least squares."""
    kept = [r for r in rows if r[3] is not None and r[3] == r[3] and (r[4] or 0) > 0]
    specialties = sorted({str(r[1]) for r in kept})
    design = np.array([[float(str(r[1]) == s) for s in specialties] + list(r[5:9]) for r in kept])
    cost = np.array([r[3] / r[4] for r in kept])
    root = np.sqrt([r[4] for r in kept])
    found = np.linalg.lstsq(design * root[:, None], cost * root, rcond=None)[0]
    return {r[0]: (c, e) for r, c, e in zip(kept, cost, design @ found)}


def _check_expected_costs(result, rows):
    want = _fitted_with_one_column_per_specialty(rows)
    got = {r[S.NPI]: r for r in result.collect()}
    assert got.keys() == want.keys()
    for npi, (cost, expected) in want.items():
        assert got[npi]["cost"] == pytest.approx(cost, rel=1e-12)
        assert got[npi]["expected_cost"] == pytest.approx(expected, abs=1e-6)
        if expected >= 0.02:
            assert got[npi]["cost_ratio"] == pytest.approx(cost / expected, rel=1e-4)


def test_expected_costs_match_plain_least_squares(spark):
    draw = np.random.default_rng(5)
    rows = [
        (i, [None, "A", "B"][i % 3], "CA", float(draw.lognormal(8, 2)), int(draw.integers(11, 900)), *map(float, draw.uniform(0, 75, 4)))
        for i in range(90)
    ]
    rows += [
        (100, "alone", "TX", 5000.0, 50, 1.0, 2.0, 3.0, 4.0),
        (101, "A", "TX", None, 50, 1.0, 2.0, 3.0, 4.0),
        (102, "A", "TX", float("nan"), 50, 1.0, 2.0, 3.0, 4.0),
        (103, "A", "TX", 10.0, None, 1.0, 2.0, 3.0, 4.0),
        (104, "A", "TX", 10.0, 0, 1.0, 2.0, 3.0, 4.0),
        (105, "B", "TX", -900.0, 20, 0.0, 0.0, 0.0, 0.0),
    ]
    result = risk_adjusted_cost(spark.createDataFrame(rows, COSTS))
    _check_expected_costs(result, rows)
    alone = result.where(F.col(S.NPI) == 100).first()
    assert alone["expected_cost"] == pytest.approx(100.0) and alone["cost_ratio"] == pytest.approx(1.0)


def test_expected_costs_with_dependent_conditions_or_too_few_rows(spark):
    same = [(i, "A", "CA", 100.0 * i, 10 + i, float(i), 2.0 * i, 0.0, 7.0) for i in range(1, 9)]
    _check_expected_costs(risk_adjusted_cost(spark.createDataFrame(same, COSTS)), same)
    _check_expected_costs(risk_adjusted_cost(spark.createDataFrame(same[:1], COSTS)), same[:1])
    assert risk_adjusted_cost(spark.createDataFrame([], COSTS)).count() == 0


def test_expected_costs_of_the_stored_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    latest = curate(latest_provider_per_npi(spark, data_dir))
    rows = latest.select(S.NPI, S.SPECIALTY, S.STATE, S.PAYMENT, S.BENEFICIARIES, *S.CONDITION_COLUMNS).collect()
    _check_expected_costs(risk_adjusted_provider_cost(spark, data_dir), [tuple(r) for r in rows])


def test_cost_per_beneficiary_takes_rows_with_both_values(spark):
    none = (0.0,) * 4
    rows = [
        (1, "A", "CA", 10.005, 3, *none), (2, "A", "CA", None, 50, *none), (3, "A", "CA", 7.0, None, *none),
        (4, "A", None, float("nan"), 11, *none), (5, "A", "ca", 5.0, 0, *none),
    ]
    got = {tuple(r) for r in cost_per_beneficiary(spark.createDataFrame(rows, COSTS)).collect()}
    assert got == {("CA", 3, 10.01, 3, 3.34), (None, 1, None, None, None), ("ca", 1, 5.0, 0, None)}


def test_cost_index_compares_with_rates_of_all_states(spark):
    none = (0.0,) * 4
    rows = [
        (1, "A", "CA", 300.0, 10, *none), (2, "A", "TX", 100.0, 10, *none), (3, None, "TX", 50.0, 5, *none),
        (4, "A", "NY", None, 10, *none), (5, "free", "NY", 0.0, 10, *none),
    ]
    got = {tuple(r) for r in cost_index(spark.createDataFrame(rows, COSTS)).collect()}
    assert got == {("CA", 10, 300.0, 200.0, 1.5), ("TX", 15, 150.0, 250.0, 0.6), ("NY", 10, 0.0, 0.0, None)}


def test_versions_follow_announcements_and_skip_rows_without_change(spark):
    def rows(payment, day):
        at = F.lit(None if day is None else dt.datetime(2024, 1, day)).cast("timestamp")
        return provider_frame(spark, [(1, "Adams", "Cardiology", "CA", payment, 2.0, None)]).withColumn("announced_at", at)

    raw = rows(5.0, None)
    for payment, day in [(5.0, 2), (None, 3), (None, 4), (5.0, 5), (4.0, 5), (5.0, 5)]:
        raw = raw.unionByName(rows(payment, day))
    got = provider_versions(raw).orderBy("version").select("version", F.day("valid_from"), F.day("valid_to"), "is_current", S.PAYMENT)
    assert [tuple(r) for r in got.collect()] == [(1, None, 3, False, 5.0), (2, 3, 5, False, None), (3, 5, None, True, 5.0)]


def test_current_versions_equal_the_merged_table(spark):
    data_dir = os.path.join(data_root(), "odd")
    current = provider_history(spark, data_dir).where("is_current").select(*S.CURATED_COLUMNS)
    assert_same_rows(spark_rows(current), spark_rows(upsert_providers(spark, data_dir)))


def test_labels_take_their_commonest_spelling(spark):
    typed = ["Eye  Care", " eye care", "eye care ", "EYE CARE", "b", "B", "é", "É", "e", "XX", " ", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(typed)], "id int, label string")
    once = one_spelling(rows, "label")
    got = [r["label"] for r in once.orderBy("id").collect()]
    assert got == ["eye care"] * 4 + ["B", "B", "É", "É", "e", "XX", None, None, None]
    assert [r["label"] for r in one_spelling(once, "label").orderBy("id").collect()] == got


def test_concentration_of_equal_and_single_payments(spark):
    paid = {"even": [5.0] * 40, "one": [0.0] * 19 + [80.0], "none": [0.0, 0.0], None: [1.0, 3.0]}
    rows = [(kind, x) for kind, xs in paid.items() for x in xs] + [("even", None), ("even", float("nan")), ("even", -4.0)]
    found = payment_concentration(spark.createDataFrame(rows, f"{S.SPECIALTY} string, {S.PAYMENT} double")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {
        "even": (40, 200.0, pytest.approx(1 / 40), pytest.approx(4 / 40), 0.0),
        "one": (20, 80.0, 1.0, 1.0, pytest.approx(0.95)),
        "none": (2, 0.0, None, None, None),
        None: (2, 4.0, 0.75, 0.75, pytest.approx(0.25)),
    }


def _plan_without_automatic_broadcasts(spark, build):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        return build()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)


def test_rows_of_a_label_never_meet_in_one_task(spark):
    rows = spark.createDataFrame([(1, "Eye", "CA", 5.0, 2, 1.0, 2.0, 3.0, 4.0), (2, "eye", "CA", 7.0, 2, 4.0, 3.0, 2.0, 1.0)], COSTS)
    for build in (lambda: one_spelling(rows, S.SPECIALTY), lambda: risk_adjusted_cost(rows)):
        plan = _plan_without_automatic_broadcasts(spark, build)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


YEARS = f"{S.NPI} long, service_year long, {S.SPECIALTY} string, {S.PAYMENT} double, {S.BENEFICIARIES} long"


def test_a_missing_year_ends_a_run_of_outliers(spark):
    rows = [(npi, year, "a", 1.0, 20) for npi in range(100, 300) for year in range(2018, 2024)]
    flagged = {1: [2018, 2019, 2021, 2022, 2023], 2: [2019]}
    rows += [(npi, year, "a", 1e6, 20) for npi, years in flagged.items() for year in years] + [(2, 2020, "a", None, 20)]
    found = lasting_outliers(spark.createDataFrame(rows, YEARS)).orderBy(S.NPI).collect()
    assert [tuple(r) for r in found] == [(1, 5, 5, 3, 2023), (2, 2, 1, 1, 2019)]


def test_parts_of_a_yearly_change(spark):
    rows = [
        (1, 2022, "Cardiology", 100.0, 10), (1, 2023, "CARDIOLOGY ", 300.0, 20), (2, 2022, "Cardiology", 50.0, 10),
        (3, 2023, "Cardiology", 70.0, 10), (4, 2023, "Cardiology", 9.0, 0), (5, 2023, None, 8.0, 4), (6, 2021, "Old", 5.0, 11),
    ]
    found = cost_change(spark.createDataFrame(rows, YEARS), 2022, 2023).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == {
        (2022, "Old"): (0.0, 5.0, 0.0, 5.0, 0.0, 0.0),
        (2022, "Cardiology"): (150.0, 0.0, 150.0, 0.0, 0.0, 0.0),
        (2023, "Cardiology"): (370.0, 150.0, 70.0, 50.0, 125.0, 75.0),
        (2023, None): (8.0, 0.0, 8.0, 0.0, 0.0, 0.0),
    }


def test_each_row_is_sent_once_for_a_yearly_change(spark):
    rows = [(npi, year, "a", 1.0, 20) for npi in range(50) for year in (2021, 2022, 2023)]
    plan = _plan_without_automatic_broadcasts(spark, lambda: cost_change(spark.createDataFrame(rows, YEARS), 2022, 2023))
    # Rows are only doubled after the years of a provider have met.
    below_first_exchange = plan[plan.rindex(f"hashpartitioning({S.NPI}") :]
    assert "Generate" not in below_first_exchange
