"""Cost comparisons that allow for size, specialty mix and patients' conditions.

All of them expect one row per provider.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import average_cents, cents, cents_to_dollars, nan_to_null
from claimscope.operators.pieces import PIECE, ordered_pieces

#: Expected costs below this many dollars give no ratio.
LEAST_EXPECTED_COST = 0.01


def cost_per_beneficiary(providers: DataFrame, key: str = S.STATE) -> DataFrame:
    """Providers, total payment, total beneficiaries and their ratio for every value of ``key``.

    Both totals take only providers that have both values, so that the ratio
    compares like with like. Payments are rounded to the cent and summed
    exactly. Without such providers all three are null; without beneficiaries
    the ratio is.
    """
    both = cents(S.PAYMENT).isNotNull() & F.col(S.BENEFICIARIES).isNotNull()
    totals = providers.groupBy(key).agg(
        F.count("*").alias("providers"),
        F.sum(F.when(both, cents(S.PAYMENT))).alias("_cents"),
        F.sum(F.when(both, F.col(S.BENEFICIARIES))).alias("total_beneficiaries"),
    )
    return totals.select(
        key,
        "providers",
        cents_to_dollars("_cents").alias("total_payment"),
        "total_beneficiaries",
        cents_to_dollars(average_cents("_cents", "total_beneficiaries")).alias("payment_per_beneficiary"),
    )


def _with_costs(providers: DataFrame) -> DataFrame:
    """Providers that have a payment and beneficiaries."""
    return providers.where(nan_to_null(S.PAYMENT).isNotNull() & (F.col(S.BENEFICIARIES) > 0))


def cost_index(providers: DataFrame, key: str = S.STATE, mix: str = S.SPECIALTY) -> DataFrame:
    """Payments of every value of ``key`` against those expected at the overall rates of its ``mix``.

    A specialty's rate is its payment per beneficiary over the whole table.
    An index above 1 means that the same beneficiaries, seen by the same
    specialties, cost more here than elsewhere; null when nothing is expected.
    Providers are aggregated once, to a row per state and specialty; the rates
    come from those rows.
    """
    pairs = _with_costs(providers).groupBy(key, mix).agg(
        F.sum(S.PAYMENT).alias("_payment"), F.sum(S.BENEFICIARIES).alias("_beneficiaries")
    )
    everywhere = Window.partitionBy(mix)
    rate = F.sum("_payment").over(everywhere) / F.sum("_beneficiaries").over(everywhere)
    totals = pairs.withColumn("_expected", F.col("_beneficiaries") * rate).groupBy(key).agg(
        F.sum("_beneficiaries").alias("beneficiaries"),
        F.sum("_payment").alias("actual_payment"),
        F.sum("_expected").alias("expected_payment"),
    )
    index = F.when(F.col("expected_payment") != 0, F.col("actual_payment") / F.col("expected_payment"))
    return totals.withColumn("cost_index", index)


def _coefficients(deviations: DataFrame, factors: list[str], outcome: str, weight: str) -> list[float]:
    """Weighted least-squares coefficients of ``factors`` for ``outcome``, all given as deviations from their means.

    Spark sums the products; what reaches this process is one row, whatever the table's size.
    """
    columns = [*factors, outcome]
    products = [
        F.coalesce(F.sum(F.col(weight) * F.col(a) * F.col(b)), F.lit(0.0)) for i, a in enumerate(columns) for b in columns[i:]
    ]
    moments = np.zeros((len(columns), len(columns)))
    moments[np.triu_indices(len(columns))] = deviations.agg(*products).first()
    within = np.triu(moments[:-1, :-1]) + np.triu(moments[:-1, :-1], 1).T
    # Factors are brought to one scale, so that the cut-off for dependent ones treats them alike.
    scale = np.sqrt(np.diag(within))
    scale[scale == 0] = 1.0
    solved = np.linalg.lstsq(within / np.outer(scale, scale), moments[:-1, -1] / scale, rcond=1e-13)[0]
    return [float(c) for c in solved / scale]


def risk_adjusted_cost(providers: DataFrame) -> DataFrame:
    """Each provider's payment per beneficiary against what its specialty and its patients' conditions suggest.

    Expects curated rows; those without a payment or beneficiaries are left
    out. The expected cost is a constant of the specialty plus the four
    condition percentages, each times a coefficient that all specialties
    share, fitted by least squares with beneficiaries as weights. Fitting
    deviations from each specialty's means gives the same coefficients as one
    constant per specialty would, without a column for each. The ratio is null
    where the expected cost is below ``LEAST_EXPECTED_COST``.
    """
    factors = S.CONDITION_COLUMNS
    rows = _with_costs(providers).select(
        S.NPI, S.SPECIALTY, S.BENEFICIARIES, *factors, (F.col(S.PAYMENT) / F.col(S.BENEFICIARIES)).alias("cost")
    )
    weight = F.col(S.BENEFICIARIES)
    means = rows.groupBy(F.col(S.SPECIALTY).alias("_specialty")).agg(
        *[(F.sum(weight * F.col(c)) / F.sum(weight)).alias(f"_mean_{c}") for c in (*factors, "cost")]
    )
    # A specialty has one short row here; joined in any other way, all its providers would meet in one task.
    joined = rows.join(F.broadcast(means), F.col(S.SPECIALTY).eqNullSafe(F.col("_specialty")))
    deviations = joined.withColumns({f"_off_{c}": F.col(c) - F.col(f"_mean_{c}") for c in (*factors, "cost")})
    offsets = [f"_off_{c}" for c in factors]
    expected = F.col("_mean_cost")
    for coefficient, offset in zip(_coefficients(deviations, offsets, "_off_cost", S.BENEFICIARIES), offsets):
        expected = expected + F.lit(coefficient) * F.col(offset)
    ratio = F.when(F.col("expected_cost") >= LEAST_EXPECTED_COST, F.col("cost") / F.col("expected_cost"))
    return deviations.withColumn("expected_cost", expected).select(
        S.NPI, S.SPECIALTY, "cost", "expected_cost", ratio.alias("cost_ratio")
    )


def payment_concentration(providers: DataFrame, key: str = S.SPECIALTY) -> DataFrame:
    """Providers, total payment, the shares of the top 1% and 10%, and the Gini coefficient for every value of ``key``.

    Takes providers with a payment of 0 or more. The top are rounded up to
    whole providers. Shares and coefficient are null where nothing was paid.

    Equal payments are counted first. A payment's rank comes from its place in
    an ordered piece and the counts of earlier pieces, so a group of any size is
    ranked by many tasks.
    """
    payments = providers.where(nan_to_null(S.PAYMENT) >= 0).groupBy(key, F.col(S.PAYMENT).alias("_x")).agg(F.count("*").alias("_c"))
    with ordered_pieces(payments, key, "_x") as pieces:
        group = Window.partitionBy(key)
        earlier = group.orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
        starts = pieces.groupBy(key, PIECE).agg(F.sum("_c").alias("_size")).select(
            F.col(key).alias("_key"), F.col(PIECE).alias("_at"), F.sum("_size").over(group).alias("_n"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")
        )
        within = Window.partitionBy(PIECE, key).orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
        ranked = (
            pieces.withColumn("_before", F.coalesce(F.sum("_c").over(within), F.lit(0)))
            .join(starts, (F.col(PIECE) == F.col("_at")) & F.col(key).eqNullSafe(F.col("_key")))
            .withColumn("_before", F.col("_before") + F.col("_start"))
        )

        def of_top(parts: int):
            first = F.col("_n") - F.ceil(F.col("_n") / parts)
            return F.sum(F.col("_x") * F.greatest(F.lit(0), F.least(F.col("_c"), F.col("_before") + F.col("_c") - first)))

        sums = ranked.groupBy(key).agg(
            F.max("_n").alias("providers"),
            F.sum(F.col("_x") * F.col("_c")).alias("total_payment"),
            of_top(100).alias("_top_1"),
            of_top(10).alias("_top_10"),
            F.sum(F.col("_x") * F.col("_c") * (2 * F.col("_before") + F.col("_c") - F.col("_n"))).alias("_spread"),
        )
        share = lambda part: F.when(F.col("total_payment") > 0, part / F.col("total_payment"))
        return sums.select(
            key, "providers", "total_payment", share(F.col("_top_1")).alias("top_1pct_share"), share(F.col("_top_10")).alias("top_10pct_share"),
            share(F.col("_spread") / F.col("providers")).alias("gini"),
        ).checkpoint()
