"""Comparisons of providers across service years.

All of them expect one row per provider and service year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import nan_to_null, nan_to_zero
from claimscope.operators.labels import one_spelling
from claimscope.operators.quantiles import exact_quantiles

YEAR = "service_year"


def lasting_outliers(providers: DataFrame, q: float = 0.99) -> DataFrame:
    """How often and how long each provider was a high-cost outlier, for those that ever were.

    A provider is flagged in a year if its payment, null and NaN taken as 0, is
    strictly above that year's exact ``q`` quantile. ``longest_run`` counts
    calendar years in a row; a year without a row for the provider ends a run.
    """
    paid = providers.select(S.NPI, YEAR, nan_to_zero(S.PAYMENT).alias("_paid"))
    limits = exact_quantiles(paid, "_paid", [q], [YEAR]).select(F.col(YEAR).alias("_year"), F.col("value").alias("_limit"))
    flagged = paid.join(F.broadcast(limits), F.col(YEAR) == F.col("_year")).withColumn(
        "_flagged_year", F.when(F.col("_paid") > F.col("_limit"), F.col(YEAR))
    )
    per_provider = flagged.groupBy(S.NPI).agg(F.count("*").alias("years_present"), F.array_sort(F.collect_set("_flagged_year")).alias("_years"))
    # In a run of years, year minus place is the same.
    starts = F.transform("_years", lambda year, place: year - place)
    runs = F.transform(F.array_distinct(starts), lambda start: F.size(F.filter(starts, lambda s: s == start)))
    return per_provider.where(F.size("_years") > 0).select(
        S.NPI,
        "years_present",
        F.size("_years").cast("long").alias("years_flagged"),
        F.array_max(runs).cast("long").alias("longest_run"),
        F.array_max("_years").alias("last_flagged"),
    )


def cost_change(providers: DataFrame, first_year: int, last_year: int, key: str = S.SPECIALTY) -> DataFrame:
    """What moved each group's payment from one year to the next, for every year from ``first_year`` to ``last_year``.

    Providers in the group in both years changed it by their number of
    patients (``volume_change``, at the mean of both years' cost per patient)
    and by their cost per patient (``rate_change``, at the mean of both
    numbers); the others by joining or leaving. The parts add up to the whole
    change. Only rows with a payment and with patients count, and the group's
    labels get one spelling first. All years of a provider in a group meet in
    one row, with two columns for each year.
    """
    costed = providers.where(nan_to_null(S.PAYMENT).isNotNull() & (F.col(S.BENEFICIARIES) > 0))
    seen = one_spelling(costed, key).where(F.col(YEAR).between(first_year - 1, last_year))
    by_year = [
        F.sum(F.when(F.col(YEAR) == year, F.col(column))).alias(f"{side}_{year}")
        for year in range(first_year - 1, last_year + 1)
        for side, column in (("p", S.PAYMENT), ("b", S.BENEFICIARIES))
    ]
    pairs = [
        F.struct(F.lit(year).cast("long").alias("year"), *(F.col(f"{side}_{year - 1 + now}").alias(f"{side}{now}") for side in "pb" for now in (0, 1)))
        for year in range(first_year, last_year + 1)
    ]
    met = seen.groupBy(S.NPI, key).agg(*by_year).select(key, F.inline(F.array(*pairs))).where("p0 IS NOT NULL OR p1 IS NOT NULL")
    p0, p1, b0, b1 = (F.col(c) for c in ("p0", "p1", "b0", "b1"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0.0))
    return met.groupBy(F.col("year").alias(YEAR), key).agg(
        total(p1).alias("total_payment"),
        total(p0).alias("previous_payment"),
        total(F.when(p0.isNull(), p1)).alias("joined_payment"),
        total(F.when(p1.isNull(), p0)).alias("left_payment"),
        total((b1 - b0) * (p0 / b0 + p1 / b1) / 2).alias("volume_change"),
        total((p1 / b1 - p0 / b0) * (b0 + b1) / 2).alias("rate_change"),
    )
