"""Grouped cost summaries, outlier shares and top-k rankings.

All summaries are one hash aggregation: partial aggregates are combined
map-side, so a skewed key (one state holding a large share of rows) costs one
small partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import average_cents, cents, cents_to_dollars
from claimscope.operators.pieces import PIECE, ordered_pieces


def cost_summary(
    df: DataFrame,
    keys: Sequence[str] = (S.SPECIALTY,),
    measure: str = S.PAYMENT,
    count_name: str = "row_count",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Row count, rounded average and rounded total of ``measure`` per key, then the aggregates in ``also``.

    The count includes rows with a null measure; the average and total skip
    them. Each value is rounded to the cent first and the cents are summed
    exactly, so the result does not depend on row order. Null keys form one
    group; a group without values has a null average and total.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(cents(measure)).alias("_cent_sum"),
        F.count(cents(measure)).alias("_cent_n"),
        *also,
    )
    return agg.withColumns(
        {
            "avg_payment": cents_to_dollars(average_cents("_cent_sum", "_cent_n")),
            "total_payment": cents_to_dollars("_cent_sum"),
        }
    ).select(*keys, count_name, "avg_payment", "total_payment", *agg.columns[len(keys) + 3 :])


def running_totals(df: DataFrame, keys: Sequence[str] = (S.STATE,), measure: str = S.PAYMENT) -> DataFrame:
    """Row count and exact rounded total of ``measure`` per key."""
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(cents(measure)).alias("_cent_sum"),
    )
    return agg.select(*keys, "row_count", cents_to_dollars("_cent_sum").alias("total_payment"))


def group_mean(df: DataFrame, key: str = S.SPECIALTY, measure: str = S.PAYMENT, name: str = "mean_payment") -> DataFrame:
    """Unrounded arithmetic mean of ``measure`` per key."""
    return df.groupBy(key).agg(F.avg(measure).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows in the given order.

    Planned as a per-partition top-k followed by one merge of k rows per task,
    never a full sort of the input.
    """
    return df.orderBy(*order).limit(k)


def top_by(df: DataFrame, measure: str, key: str, k: int = 10) -> DataFrame:
    """Top ``k`` groups by ``measure`` descending (nulls last), ties by key ascending (nulls last)."""
    return top_k(df, [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()], k)


def outlier_summary(df: DataFrame, key: str, flag: str = S.OUTLIER_FLAG) -> DataFrame:
    """Rows, flagged rows and the flagged share per key."""
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(flag)).alias("outliers"),
    )
    return agg.withColumn("outlier_share", F.col("outliers") / F.col("row_count"))


def condition_profile(df: DataFrame, key: str = S.SPECIALTY) -> DataFrame:
    """Row count and mean of each chronic-condition percentage per key.

    Expects the curated table, whose missing percentages already read as 0.
    """
    names = ["avg_diabetes_pct", "avg_hypertension_pct", "avg_hf_nonihd_pct", "avg_ckd_pct"]
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.avg(c).alias(n) for c, n in zip(S.CONDITION_COLUMNS, names)],
    )


def with_positions(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (which should be total).

    A row's number is its place in its ordered piece plus the rows of earlier
    pieces, so no task sorts more than one piece.
    """
    with ordered_pieces(df, *order) as pieces:
        earlier = Window.orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
        starts = pieces.groupBy(PIECE).agg(F.count(F.lit(1)).alias("_size")).select(
            PIECE, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
        )
        place = F.row_number().over(Window.partitionBy(PIECE).orderBy(*order))
        numbered = pieces.withColumn(name, place).join(starts, PIECE)
        return numbered.withColumn(name, F.col(name) + F.col("_start")).drop(PIECE, "_start").checkpoint(eager=True)


def rank_by(df: DataFrame, measure: str, key: str, name: str) -> DataFrame:
    """``df``, one row per group, with each group's 1-based position by ``measure`` descending, ties by key."""
    order = [F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last()]
    return with_positions(df, order, name).withColumn(name, F.col(name).cast("int"))


def cost_intensity(df: DataFrame, key: str = S.SPECIALTY) -> DataFrame:
    """Payment per beneficiary, per service, and the allowed-to-submitted ratio per key.

    Ratios of sums over rows where both parts are known, so large providers
    weigh in proportion to their volume. Null when the denominator is zero or
    missing.
    """
    both_benes = F.col(S.PAYMENT).isNotNull() & F.col(S.BENEFICIARIES).isNotNull()
    both_srvcs = F.col(S.PAYMENT).isNotNull() & F.col(S.SERVICES).isNotNull()
    both_charges = F.col(S.ALLOWED).isNotNull() & F.col(S.CHARGES).isNotNull()
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(both_benes, F.col(S.PAYMENT))).alias("_pay_b"),
        F.sum(F.when(both_benes, F.col(S.BENEFICIARIES))).alias("_benes"),
        F.sum(F.when(both_srvcs, F.col(S.PAYMENT))).alias("_pay_s"),
        F.sum(F.when(both_srvcs, F.col(S.SERVICES))).alias("_srvcs"),
        F.sum(F.when(both_charges, F.col(S.ALLOWED))).alias("_allowed"),
        F.sum(F.when(both_charges, F.col(S.CHARGES))).alias("_charges"),
    )

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return agg.select(
        key,
        "row_count",
        ratio("_pay_b", "_benes").alias("payment_per_beneficiary"),
        ratio("_pay_s", "_srvcs").alias("payment_per_service"),
        ratio("_allowed", "_charges").alias("allowed_to_submitted"),
    )


def outlier_concentration(df: DataFrame, outer: str = S.STATE, inner: str = S.SPECIALTY, flag: str = S.OUTLIER_FLAG) -> DataFrame:
    """For each ``outer`` value, each ``inner`` value's share of its flagged rows, with its rank.

    One aggregation per pair, then a window over the pair counts of one outer
    value (never over provider rows). Pairs without flagged rows are left out.
    """
    pairs = df.where(F.col(flag)).groupBy(outer, inner).agg(F.count(F.lit(1)).alias("outliers"))
    per_outer = Window.partitionBy(outer)
    ranked = Window.partitionBy(outer).orderBy(F.col("outliers").desc(), F.col(inner).asc_nulls_last())
    return pairs.select(
        outer,
        inner,
        "outliers",
        (F.col("outliers") / F.sum("outliers").over(per_outer)).alias("outlier_share"),
        F.row_number().over(ranked).cast("int").alias("rank_in_state"),
    )


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based ``rank``.

    Spark keeps only each task's first ``k`` rows of a group before it shuffles
    (for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``), so a
    group holding most rows sends few of them. The order must be total (end
    with a unique column) for a stable result.
    """
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)
