"""Approximate reports stay within their stated error on the workload's tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators.cleaning import curate
from claimscope.plans import reports
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


def _rank_ok(values: np.ndarray, v: float, q: float, e: float) -> bool:
    values = np.sort(values)
    below = np.searchsorted(values, v, side="left") / len(values)
    at_most = np.searchsorted(values, v, side="right") / len(values)
    return v in set(values.tolist()) and below <= q + e and at_most >= q - e


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_providers_within_five_percent(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    raw = spark.read.parquet(os.path.join(data_dir, "provider_rows.parquet"))
    exact = {r[0]: r[1] for r in raw.groupBy(S.STATE).agg(F.count_distinct(S.NPI)).collect()}
    for row in reports.approx_distinct_providers(spark, data_dir).collect():
        truth = exact[row[S.STATE]]
        assert abs(row.approx_providers - truth) <= max(0.05 * truth, 2)
        assert row.approx_providers <= row.row_count


@pytest.mark.parametrize("dataset", DATASETS)
def test_payment_quantile_within_rank_error(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    pay = spark.read.parquet(os.path.join(data_dir, "provider_rows.parquet")).select(S.PAYMENT).toPandas()[S.PAYMENT]
    values = pay.fillna(0.0).to_numpy()
    row = reports.approx_payment_quantile(spark, data_dir).first()
    assert _rank_ok(values, row.value, 0.99, 0.001)


@pytest.mark.parametrize("dataset", DATASETS)
def test_specialty_quantiles_within_rank_error(spark, dataset):
    data_dir = os.path.join(data_root(), dataset)
    cur = curate(spark.read.parquet(os.path.join(data_dir, "provider_rows.parquet"))).select(S.SPECIALTY, S.PAYMENT).toPandas()
    for row in reports.approx_specialty_quantiles(spark, data_dir).collect():
        group = cur[cur[S.SPECIALTY].isna()] if row[S.SPECIALTY] is None else cur[cur[S.SPECIALTY] == row[S.SPECIALTY]]
        values = group[S.PAYMENT].dropna().to_numpy()
        assert row.n == len(values)
        if len(values) == 0:
            assert row.p50 is None and row.p99 is None
            continue
        assert _rank_ok(values, row.p50, 0.5, 0.01) and _rank_ok(values, row.p99, 0.99, 0.01)
        assert row.p50 <= row.p99
