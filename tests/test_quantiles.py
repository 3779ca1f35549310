"""Exact quantiles agree with NumPy's linear interpolation, whatever the spread of values."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimscope.operators.pieces import PIECE, ordered_pieces
from claimscope.operators.quantiles import approx_quantiles, exact_quantiles


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    n = 20000
    groups = np.where(rng.random(n) < 0.4, "hot", rng.choice(["a", "b", "c"], n)).astype(object)
    groups[rng.random(n) < 0.05] = None
    values = np.round(rng.lognormal(8, 2, n), 2)
    values[rng.random(n) < 0.1] = 0.0
    pdf = pd.DataFrame({"g": groups, "v": values})
    return pdf, spark.createDataFrame(pdf).repartition(5)


QS = [0.25, 0.5, 0.99, 0.0, 1.0]


def test_exact_quantiles_match_numpy(skewed):
    pdf, df = skewed
    res = exact_quantiles(df, "v", QS, ["g"]).collect()
    assert len(res) == 5 * 5
    for row in res:
        sub = pdf[pdf.g.isna()].v if row.g is None else pdf[pdf.g == row.g].v
        assert row.n == len(sub)
        assert row.value == pytest.approx(float(np.percentile(sub, row.q * 100)), rel=1e-12)


@pytest.fixture
def many_pieces(spark):
    """Keeps adaptive execution from merging small pieces."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_across_pieces_with_half_the_values_equal(spark, many_pieces):
    values = [0.0] * 5000 + [float(i % 3000) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    qs = [0.0, 0.1, 0.49, 0.5, 0.50005, 0.75, 0.99, 1.0]
    got = {r.q: (r.n, r.value) for r in exact_quantiles(df, "v", qs).collect()}
    assert got == {q: (10000, pytest.approx(float(np.percentile(values, q * 100)), rel=1e-12)) for q in qs}


def test_groups_of_every_size(spark):
    rng = np.random.default_rng(2)
    sizes = [*range(1, 40), 9_999, 10_001, 25_000]
    values = {n: np.round(rng.lognormal(8, 2, n), 2) for n in sizes}
    pdf = pd.DataFrame({"g": np.repeat(sizes, sizes), "v": np.concatenate(list(values.values()))})
    found = exact_quantiles(spark.createDataFrame(pdf), "v", QS, ["g"]).collect()
    assert len(found) == len(sizes) * len(QS)
    assert all(row.value == pytest.approx(float(np.percentile(values[row.g], row.q * 100)), rel=1e-12) for row in found)


def test_pieces_hold_even_shares_and_are_deleted(spark, many_pieces):
    counts = spark.range(80000).groupBy((F.col("id") % 20000).alias("v")).count()
    with ordered_pieces(counts, "v") as pieces:
        sizes = [r["count"] for r in pieces.groupBy(PIECE).count().collect()]
        folder = pieces.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
        assert len(sizes) == 8 and max(sizes) < 2 * 20000 / 8
        assert os.path.exists(folder)
    assert not os.path.exists(folder)


def test_single_value_and_empty_input(spark):
    one = spark.createDataFrame([(1.5,)], "v double")
    assert [r.value for r in exact_quantiles(one, "v", [0.99]).collect()] == [1.5]
    assert exact_quantiles(one.where(F.lit(False)), "v", [0.99]).count() == 0


def test_approx_quantile_within_rank_error(skewed):
    pdf, df = skewed
    est = approx_quantiles(df, "v", {"p99": 0.99}, rank_error=0.001).first()["p99"]
    values = np.sort(pdf.v.to_numpy())
    below = np.searchsorted(values, est, side="left") / len(values)
    at_most = np.searchsorted(values, est, side="right") / len(values)
    assert est in set(values)
    assert below <= 0.991 and at_most >= 0.989


def test_values_of_a_group_never_meet_in_one_task(spark, skewed):
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = exact_quantiles(skewed[1], "v", QS, ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
