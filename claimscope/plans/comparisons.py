"""Cost comparisons between states, providers and service years, each provider counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.operators import comparisons as K
from claimscope.operators import trends, yearly
from claimscope.operators.cleaning import curate
from claimscope.plans.loads import latest_provider_per_npi, provider_history
from claimscope.session import run_dir
from claimscope.sources.tables import read_table

#: Service year of the raw provider table.
CURRENT_YEAR = 2023


def state_cost_per_beneficiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment per beneficiary for every state, from the latest row of each provider."""
    return K.cost_per_beneficiary(latest_provider_per_npi(spark, data_dir))


def state_cost_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's payments against what its beneficiaries would cost at all-state specialty rates."""
    return K.cost_index(latest_provider_per_npi(spark, data_dir))


def risk_adjusted_provider_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each provider's cost per beneficiary against that expected from specialty and patients' conditions.

    The fit reads the latest rows several times, so what it needs of them is written once first.
    """
    path = run_dir(spark, "latest-providers")
    latest = curate(latest_provider_per_npi(spark, data_dir)).select(S.NPI, S.SPECIALTY, S.PAYMENT, S.BENEFICIARIES, *S.CONDITION_COLUMNS)
    latest.write.parquet(path)
    return K.risk_adjusted_cost(spark.read.schema(latest.schema).parquet(path))


def payment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each specialty's payments go to few providers."""
    return K.payment_concentration(latest_provider_per_npi(spark, data_dir))


def provider_years(spark: SparkSession, data_dir: str, measures: Sequence[str]) -> DataFrame:
    """The ``measures`` of every provider by service year: earlier years as delivered, repeats once, and the latest rows.

    They are written once, as the comparisons read them several times. Earlier
    rows of one provider and year are copies, so the measures alone tell repeats.
    """
    columns = [S.NPI, yearly.YEAR, *measures]
    earlier = read_table(spark, data_dir, "provider_years").where(F.col(yearly.YEAR) < CURRENT_YEAR).select(columns).distinct()
    latest = latest_provider_per_npi(spark, data_dir, [S.NPI, *measures]).withColumn(yearly.YEAR, F.lit(CURRENT_YEAR).cast("long")).select(columns)
    path = run_dir(spark, "provider-years")
    both = earlier.unionByName(latest)
    both.write.parquet(path)
    return spark.read.schema(both.schema).parquet(path)


def lasting_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers that were high-cost outliers in any service year, with how often and how long."""
    return yearly.lasting_outliers(provider_years(spark, data_dir, [S.PAYMENT]))


def yearly_cost_change(spark: SparkSession, data_dir: str, first_year: int = CURRENT_YEAR - 1, last_year: int = CURRENT_YEAR) -> DataFrame:
    """Each specialty's change in payment from year to year, by what caused it."""
    years = provider_years(spark, data_dir, [S.SPECIALTY, S.PAYMENT, S.BENEFICIARIES])
    return yearly.cost_change(years, first_year, last_year)


def specialty_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each specialty's payments at every month's end; the providers restated in each month are listed beside them."""
    root = run_dir(spark, "cost-trend")
    standing = trends.standing_versions(provider_history(spark, data_dir))
    standing.write.parquet(f"{root}/standing")
    stored = spark.read.schema(standing.schema).parquet(f"{root}/standing")
    trends.restatements(stored).write.parquet(f"{root}/restatements")
    return trends.specialty_trend(stored)
