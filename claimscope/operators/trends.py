"""Payment per specialty as it stood at each month's end, and what restated records moved.

A provider has at most one version standing at a month's end, and the next one
takes its place, so a month is described by the versions that begin to stand in
it: each adds its payment to its specialty and takes its forerunner's away. No
version is repeated for the months it lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimscope import schema as S
from claimscope.functions import cents, cents_to_dollars


def _month(time: str) -> Column:
    """First day of the month in UTC, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")), "month")


def standing_versions(history: DataFrame) -> DataFrame:
    """(id, month, specialty, cents, before) of the versions that stood at some month's end, from that month on.

    ``before`` holds specialty and cents of the provider's version at the
    previous month's end, null if there was none. ``month`` is null for
    versions that stood from the start.
    """
    lasted = F.col("valid_from").isNull() | F.col("valid_to").isNull() | (_month("valid_from") < _month("valid_to"))
    in_time = Window.partitionBy(S.NPI).orderBy("version")
    return history.where(lasted).select(
        S.NPI,
        _month("valid_from").alias("month"),
        S.SPECIALTY,
        cents(S.PAYMENT).alias("cents"),
        F.lag(F.struct(S.SPECIALTY, cents(S.PAYMENT).alias("cents"))).over(in_time).alias("before"),
    )


def restatements(standing: DataFrame) -> DataFrame:
    """Every provider restated in a month, with specialty and payment at the previous month's end and at this one's."""
    return standing.where("before is not null").select(
        "month",
        S.NPI,
        F.col(f"before.{S.SPECIALTY}").alias("old_specialty"),
        F.col(S.SPECIALTY).alias("new_specialty"),
        cents_to_dollars("before.cents").alias("old_payment"),
        cents_to_dollars("cents").alias("new_payment"),
    )


def specialty_trend(standing: DataFrame) -> DataFrame:
    """Providers and payments of every specialty at each month's end, with the parts that are new or restated.

    Months run without gaps from the first announcement to the last. The total
    at the previous end, the new payment and the restated change add up to the
    total. Without any announcement there are no rows.
    """
    first, last = standing.agg(F.min("month"), F.max("month")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    start = F.add_months(first, -1)
    restated, zero = F.col("before").isNotNull(), F.lit(0).cast("decimal(38,0)")
    now, then = F.coalesce("cents", zero), F.coalesce("before.cents", zero)
    moved = ~F.col(S.SPECIALTY).eqNullSafe(F.col(f"before.{S.SPECIALTY}"))

    def part(specialty: str, sign: int, value: Column, is_known: Column, new: Column, change: Column, counts: Column) -> Column:
        return F.struct(
            F.col(specialty).alias("specialty"), F.lit(sign).alias("providers"), (is_known.cast("int") * sign).alias("known"),
            value.alias("total"), new.alias("new"), counts.cast("int").alias("restated"), change.alias("change"),
        )

    minus = F.negative(then)
    gained = part(
        S.SPECIALTY, 1, now, F.col("cents").isNotNull(), F.when(F.col("month").isNotNull() & ~restated, now).otherwise(zero),
        F.when(restated, now).otherwise(zero), restated,
    )
    lost = part(f"before.{S.SPECIALTY}", -1, minus, F.col("before.cents").isNotNull(), zero, minus, moved)
    parts = F.when(restated, F.array(gained, lost)).otherwise(F.array(gained))
    measures = ["providers", "known", "total", "new", "restated", "change"]
    sums = (
        standing.select(F.coalesce("month", start).alias("month"), F.inline(parts))
        .groupBy("month", "specialty").agg(*(F.sum(c).alias(c) for c in measures))
    )

    months = F.explode(F.sequence(start, last, F.expr("interval 1 month")))
    grid = sums.select(F.col("specialty").alias("of")).distinct().select("of", months.alias("at"))
    filled = grid.join(sums, F.col("of").eqNullSafe(F.col("specialty")) & (F.col("at") == F.col("month")), "left")
    in_time = Window.partitionBy("of").orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = filled.select("at", "of", "new", "restated", "change", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in measures[:3]))
    dollars = lambda c: cents_to_dollars(F.coalesce(c, zero))
    return (
        running.withColumn("previous", F.lag("providers").over(in_time))
        .where((F.col("at") >= first) & ((F.col("providers") > 0) | (F.col("previous") > 0)))
        .select(
            F.col("at").alias("month"),
            F.col("of").alias(S.SPECIALTY),
            "providers",
            F.when(F.col("known") > 0, cents_to_dollars("total")).alias("total_payment"),
            dollars("new").alias("new_payment"),
            F.coalesce("restated", F.lit(0)).cast("long").alias("restated_providers"),
            dollars("change").alias("restated_change"),
        )
    )
