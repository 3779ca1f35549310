"""Cost reports over the provider table: summaries, rankings, outliers, quantiles.

Each job takes a Spark session and the folder holding the workload's tables
and returns a DataFrame; nothing is collected except single threshold values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import format_currency, nan_to_null, nan_to_zero
from claimscope.operators import quantiles as Q
from claimscope.operators import summaries as M
from claimscope.operators.cleaning import curate, fill_nulls_all, select_columns
from claimscope.operators.cleaning import flag_fixed_threshold as flag_above
from claimscope.operators.cleaning import flag_percentile as flag_above_quantile
from claimscope.plans.common import curated, processed_table, provider_rows


def top_specialties_by_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` specialties with the highest rounded average payment per row.

    Reads the processed table. Nulls in the average sort last; ties go to the
    specialty name. A null payment counts in ``provider_count`` but not in the
    average or the total.
    """
    summary = M.cost_summary(processed_table(spark, data_dir), [S.SPECIALTY], count_name="provider_count")
    return M.top_by(summary, "avg_payment", S.SPECIALTY, k)


def top_states_by_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` states with the highest rounded total payment, from the partitioned table.

    State comes from folder names, so a null and an empty state are one group.
    """
    summary = M.cost_summary(processed_table(spark, data_dir), [S.STATE], count_name="total_provider")
    return M.top_by(summary, "total_payment", S.STATE, k)


def group_cost_summary(spark: SparkSession, data_dir: str, key: str = S.SPECIALTY) -> DataFrame:
    """Row count, rounded average and rounded total payment for every value of ``key``."""
    return M.cost_summary(curated(spark, data_dir), [key])


def specialty_state_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, rounded average and total payment for every specialty and state pair."""
    return M.cost_summary(curated(spark, data_dir), [S.SPECIALTY, S.STATE])


def state_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-threshold outliers per state and their share of the state's rows."""
    return M.outlier_summary(curated(spark, data_dir), S.STATE)


def specialty_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-threshold outliers per specialty and their share of the specialty's rows."""
    return M.outlier_summary(curated(spark, data_dir), S.SPECIALTY)


def condition_profile_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the four zero-filled condition percentages per specialty."""
    return M.condition_profile(curated(spark, data_dir), S.SPECIALTY)


def _zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 needed columns with every missing value filled, before any flag."""
    return fill_nulls_all(select_columns(provider_rows(spark, data_dir)))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean zero-filled payment for every specialty (null specialty is ``'0'``)."""
    return M.group_mean(_zero_filled(spark, data_dir), S.SPECIALTY)


def top_specialties_by_mean(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` specialties with the highest unrounded zero-filled mean payment.

    Zeros enter the mean, so this ranking can differ from the one by rounded
    average, which skips missing payments.
    """
    return M.top_by(group_mean(spark, data_dir), "mean_payment", S.SPECIALTY, k)


def top_specialties_formatted(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The zero-filled mean ranking with each mean written as dollar text."""
    top = top_specialties_by_mean(spark, data_dir, k)
    return top.select(S.SPECIALTY, format_currency("mean_payment").alias("mean_payment"))


def compare_specialty_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each specialty's rank by rounded average against its rank by zero-filled mean.

    Rows without a specialty are left out of both rankings. One aggregation
    gives both measures; the rankings run over one row per specialty.
    """
    raw = provider_rows(spark, data_dir).where(F.col(S.SPECIALTY).isNotNull())
    mean = F.avg(nan_to_zero(S.PAYMENT)).alias("mean_payment")
    by_avg = M.rank_by(M.cost_summary(raw, [S.SPECIALTY], also=[mean]), "avg_payment", S.SPECIALTY, "avg_rank")
    ranked = M.rank_by(by_avg, "mean_payment", S.SPECIALTY, "mean_rank")
    return ranked.select(
        S.SPECIALTY, "avg_rank", "mean_rank", (F.col("mean_rank") - F.col("avg_rank")).alias("rank_change")
    )


def _filled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return provider_rows(spark, data_dir).select(nan_to_zero(S.PAYMENT).alias(S.PAYMENT))


def exact_quantile(spark: SparkSession, data_dir: str, column: str = S.PAYMENT, q: float = 0.99) -> DataFrame:
    """Exact ``q`` quantile of a zero-filled column, interpolated between ranks; null when empty."""
    values = provider_rows(spark, data_dir).select(nan_to_zero(column).alias("v"))
    value = Q.exact_quantile_value(values, "v", q)
    return spark.createDataFrame([(column, float(q), value)], "column_name string, q double, value double")


def approx_payment_quantile(spark: SparkSession, data_dir: str, q: float = 0.99, rank_error: float = 0.001) -> DataFrame:
    """The ``q`` quantile of zero-filled payment within ``rank_error``, from a sketch."""
    est = Q.approx_quantiles(_filled_payments(spark, data_dir), S.PAYMENT, {"value": q}, rank_error=rank_error)
    return est.select(F.lit(S.PAYMENT).alias("column_name"), F.lit(float(q)).alias("q"), "value")


def approx_specialty_quantiles(spark: SparkSession, data_dir: str, rank_error: float = 0.01) -> DataFrame:
    """Median and 99th percentile payment per specialty within ``rank_error``."""
    return Q.approx_quantiles(
        curated(spark, data_dir), S.PAYMENT, {"p50": 0.5, "p99": 0.99}, [S.SPECIALTY], rank_error
    )


def approx_distinct_providers(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct provider ids per state, from a HyperLogLog sketch.

    ``lg_k`` = 14 keeps the standard error near 0.8%, so estimates stay well
    inside a few percent; small states are counted almost exactly. Sketches
    merge map-side, so a state holding most rows costs one sketch per task.
    The estimate is capped at the exact row count.
    """
    agg = provider_rows(spark, data_dir).groupBy(S.STATE).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(S.NPI, lg_k)).alias("_est"),
    )
    return agg.select(S.STATE, "row_count", F.least("_est", "row_count").alias("approx_providers"))


def specialty_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 99th percentile of payment per specialty.

    Groups whose payments are all missing appear with n = 0 and null quantiles.
    """
    table = processed_table(spark, data_dir).select(S.SPECIALTY, S.PAYMENT)
    qs = Q.quantile_columns(table, S.PAYMENT, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}, [S.SPECIALTY])
    counts = table.groupBy(S.SPECIALTY).agg(F.count(S.PAYMENT).alias("n"))
    joined = counts.join(qs, counts[S.SPECIALTY].eqNullSafe(qs[S.SPECIALTY]), "left")
    return joined.select(counts[S.SPECIALTY], "n", "p25", "p50", "p75", "p99")


def specialty_percentile_flags(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Flag rows above the exact ``q`` quantile of their own specialty's payments.

    Zero-filled rows; the per-specialty thresholds (one row per specialty) are
    joined back on the specialty.
    """
    rows = _zero_filled(spark, data_dir).select(S.NPI, S.SPECIALTY, S.PAYMENT)
    limits = Q.exact_quantiles(rows, S.PAYMENT, [q], [S.SPECIALTY]).select(
        S.SPECIALTY, F.col("value").alias("specialty_p99")
    )
    joined = rows.join(limits, S.SPECIALTY, "left")
    return joined.select(
        S.NPI,
        S.SPECIALTY,
        S.PAYMENT,
        "specialty_p99",
        F.coalesce(F.col(S.PAYMENT) > F.col("specialty_p99"), F.lit(False)).alias("is_specialty_outlier"),
    )


def flag_percentile(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    """Each row's zero-filled payment, the table's exact ``q`` quantile and the flag above it."""
    rows = provider_rows(spark, data_dir).select(S.NPI, nan_to_zero(S.PAYMENT).alias(S.PAYMENT))
    return flag_above_quantile(rows, q, threshold_col="threshold").select(S.NPI, S.PAYMENT, "threshold", S.OUTLIER_FLAG)


def flag_fixed_threshold(spark: SparkSession, data_dir: str, threshold: float = S.DEFAULT_OUTLIER_THRESHOLD) -> DataFrame:
    """Each row's payment (NaN shown as null) and whether it is above the fixed threshold."""
    rows = provider_rows(spark, data_dir).select(S.NPI, nan_to_null(S.PAYMENT).alias(S.PAYMENT))
    return flag_above(rows, threshold)


def compare_outlier_thresholds(
    spark: SparkSession, data_dir: str, fixed: float = S.DEFAULT_OUTLIER_THRESHOLD, q: float = 0.99
) -> DataFrame:
    """The frozen threshold against the current exact quantile, with rows above either or both."""
    values = _filled_payments(spark, data_dir)
    p99 = Q.exact_quantile_value(values, S.PAYMENT, q)
    pay = F.col(S.PAYMENT)
    above_p99 = F.coalesce(pay > F.lit(p99).cast("double"), F.lit(False))
    above_fixed = pay > F.lit(float(fixed))
    return values.agg(
        F.lit(float(fixed)).alias("fixed_threshold"),
        F.lit(p99).cast("double").alias("p99"),
        F.count_if(above_fixed).alias("flagged_fixed"),
        F.count_if(above_p99).alias("flagged_p99"),
        F.count_if(above_fixed & above_p99).alias("flagged_both"),
    )


def outlier_count(spark: SparkSession, data_dir: str, fixed: float = S.DEFAULT_OUTLIER_THRESHOLD, q: float = 0.99) -> DataFrame:
    """Rows flagged by the fixed threshold (as curation flags) and by the exact quantile (as cleaning does).

    Both flags are counted in one pass over the raw rows once the quantile is known.
    """
    rows = provider_rows(spark, data_dir).select(S.PAYMENT)
    p99 = Q.exact_quantile_value(rows.select(nan_to_zero(S.PAYMENT).alias("v")), "v", q)
    above_fixed = F.coalesce(nan_to_null(S.PAYMENT) > F.lit(float(fixed)), F.lit(False))
    above_p99 = F.coalesce(nan_to_zero(S.PAYMENT) > F.lit(p99).cast("double"), F.lit(False))
    return rows.agg(
        F.count_if(above_fixed).alias("fixed_outliers"),
        F.count_if(above_p99).alias("percentile_outliers"),
    )


def cost_efficiency_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment per beneficiary and per service, and allowed-to-submitted ratio, per specialty.

    Reads the curated rows (services as whole numbers, NaN as null).
    """
    return M.cost_intensity(curated(spark, data_dir), S.SPECIALTY)


def state_specialty_outlier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each state, the specialties holding its high-cost outliers, share and rank."""
    return M.outlier_concentration(curated(spark, data_dir), S.STATE, S.SPECIALTY)


def entity_type_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, rounded average and total payment for individuals and for organizations."""
    rows = provider_rows(spark, data_dir).select("rndrng_prvdr_ent_cd", S.PAYMENT)
    return M.cost_summary(rows, ["rndrng_prvdr_ent_cd"])


def top_providers_by_specialty(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` rows with the highest payment in each specialty, with their rank.

    Curated rows; ties go to the lower provider id, then the source order of
    the remaining columns. Rows without a payment are not ranked.
    """
    rows = provider_rows(spark, data_dir).select(
        S.SPECIALTY, S.NPI, nan_to_null(S.PAYMENT).alias(S.PAYMENT), S.SOURCE_KEY, S.STATE
    ).where(F.col(S.PAYMENT).isNotNull())
    order = [
        F.col(S.PAYMENT).desc(),
        F.col(S.NPI).asc(),
        F.col(S.SOURCE_KEY).asc(),
        F.col(S.STATE).asc_nulls_first(),
    ]
    top = M.top_k_per_group(rows, S.SPECIALTY, order, k)
    return top.select(S.SPECIALTY, F.col("rank").cast("int").alias("rank"), S.NPI, S.PAYMENT, S.STATE)
