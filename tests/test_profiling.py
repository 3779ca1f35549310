"""Profiles agree with pandas on seeded random data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimscope.operators import profiling as P
from claimscope.operators import summaries as M


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(21)
    n = 5000
    pdf = pd.DataFrame(
        {
            "pay": np.round(rng.lognormal(9, 1.5, n), 2),
            "benes": rng.integers(11, 900, n).astype(float),
            "srvcs": np.round(rng.gamma(2.0, 300.0, n), 1),
            "kind": rng.choice(["a", "b", "c"], n).astype(object),
        }
    )
    pdf.loc[rng.random(n) < 0.05, "pay"] = np.nan
    pdf.loc[rng.random(n) < 0.03, "kind"] = None
    sdf = spark.createDataFrame(pdf)
    return pdf, sdf


def test_describe_gives_a_row_per_column_of_an_empty_table(frame):
    rows = P.describe_numeric(frame[1].limit(0), ["pay", "benes"]).collect()
    assert {(r.column_name, r.n, r["mean"], r.p50) for r in rows} == {("pay", 0, None, None), ("benes", 0, None, None)}


def test_describe_matches_pandas(frame):
    pdf, sdf = frame
    filled = pdf[["pay", "benes", "srvcs"]].fillna(0)
    expected = filled.describe()
    got = {r.column_name: r for r in P.describe_numeric(sdf.fillna(0.0), ["pay", "benes", "srvcs"]).collect()}
    for col in ["pay", "benes", "srvcs"]:
        row, want = got[col], expected[col]
        assert row.n == want["count"]
        for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"), ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
            assert row[ours] == pytest.approx(want[theirs], rel=1e-9)


def test_null_counts_match_pandas(frame):
    pdf, sdf = frame
    got = {r.column_name: r.null_count for r in P.null_counts(sdf).collect()}
    assert got == {c: int(pdf[c].isnull().sum()) for c in pdf.columns}
    assert [r.column_name for r in P.null_counts(sdf).collect()] == list(pdf.columns)


def test_group_mean_matches_pandas(frame):
    pdf, sdf = frame
    filled = sdf.select(F.coalesce("kind", F.lit("0")).alias("kind"), F.coalesce(F.nanvl("pay", F.lit(None)), F.lit(0.0)).alias("pay"))
    got = {r.kind: r.mean_payment for r in M.group_mean(filled, "kind", "pay").collect()}
    want = pdf.assign(kind=pdf.kind.fillna("0"), pay=pdf.pay.fillna(0)).groupby("kind").pay.mean()
    assert got.keys() == set(want.index)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-12)
