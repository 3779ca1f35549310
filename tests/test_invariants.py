"""Invariants of the jobs and the shape of their physical plans."""

import os

from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators import summaries as M
from claimscope.operators.cleaning import clean, curate
from claimscope.plans import reports
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_root


def _raw(spark, dataset="odd"):
    return spark.read.parquet(os.path.join(data_root(), dataset, "provider_rows.parquet"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_and_cleaning_keep_every_row(spark):
    raw = _raw(spark)
    n = raw.count()
    assert curate(raw).count() == n and clean(raw).count() == n


def test_curation_is_idempotent(spark):
    once = curate(_raw(spark))
    assert_same_rows(spark_rows(curate(once)), spark_rows(once))


def test_group_counts_add_up(spark):
    summary = M.cost_summary(curate(_raw(spark)), [S.SPECIALTY, S.STATE])
    assert summary.agg(F.sum("row_count")).first()[0] == _raw(spark).count()


def test_money_does_not_depend_on_partitioning(spark):
    raw = _raw(spark)
    a = M.cost_summary(curate(raw.repartition(1)), [S.STATE])
    b = M.cost_summary(curate(raw.repartition(13, S.NPI).sortWithinPartitions(F.rand(5))), [S.STATE])
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_report_reads_two_columns_with_one_shuffle(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    summary = M.cost_summary(_raw(spark, "sf0.001"), [S.SPECIALTY], count_name="provider_count")
    plan = _plan(M.top_by(summary, "avg_payment", S.SPECIALTY))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<rndrng_prvdr_type:string,tot_mdcr_pymt_amt:double>" in plan
    assert reports.top_specialties_by_cost(spark, data_dir).count() <= 10


def test_curation_has_no_shuffle_and_no_python(spark):
    plan = _plan(curate(_raw(spark, "sf0.001")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_top_k_per_group_matches_a_full_sort_and_cuts_before_the_shuffle(spark):
    import numpy as np
    import pandas as pd

    from claimscope.operators.summaries import top_k_per_group

    rng = np.random.default_rng(4)
    n = 20000
    pdf = pd.DataFrame(
        {
            "g": np.where(rng.random(n) < 0.5, "hot", rng.choice(["a", "b"], n)),
            "id": np.arange(n),
            "v": rng.integers(0, 500, n).astype(float),
        }
    )
    df = spark.createDataFrame(pdf)
    got = top_k_per_group(df, "g", [F.col("v").desc(), F.col("id").asc()], 5)
    assert _plan(got).count("WindowGroupLimit") >= 2
    got = sorted((r.g, r["rank"], r.id) for r in got.collect())
    want = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True]).groupby("g").head(5)
    want = sorted((g, i + 1, idv) for g, grp in want.groupby("g") for i, idv in enumerate(grp.id))
    assert got == want


def test_row_numbers_by_range_partitions_match_a_window(spark):
    from pyspark.sql import Window

    from claimscope.operators.summaries import with_positions

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("v")).repartition(6)
    order = [F.col("v").desc(), F.col("k").asc()]
    spread = with_positions(df, order, "n")
    window = df.withColumn("n", F.row_number().over(Window.orderBy(*order)))
    assert sorted(map(tuple, spread.select("k", "v", "n").collect())) == sorted(map(tuple, window.select("k", "v", "n").collect()))
