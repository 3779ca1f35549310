"""Exact and approximate quantiles that scale with the data.

Exact quantiles interpolate linearly between ranks, as pandas and
``percentile`` do: sort the n values, h = (n-1)q, and take
x[floor h] + (h - floor h)(x[ceil h] - x[floor h]).

A first pass makes a small mergeable sketch, which tells between which two values
each quantile must lie. A second pass counts the values within these brackets
one by one and all others together. So two scans find any quantile, and only
counts of the few values near it are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch's ranks are off by at most one in so many rows.
SKETCH_ACCURACY = 10_000
# Half the width of a bracket, in units of that error.
BRACKET_MARGIN = 3


def exact_quantiles(df: DataFrame, value: str, qs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of ``value`` for each group, one row per group and q.

    Null and NaN values are left out; groups without values give no row.
    Columns: the group columns, ``q``, ``n`` (values counted) and ``value``.
    """
    groups = list(group_cols)
    values = df.select(*groups, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    margin = BRACKET_MARGIN / SKETCH_ACCURACY
    ends = [min(1.0, max(0.0, q + side)) for q in qs for side in (-margin, margin)]
    sketch = F.percentile_approx("_v", ends, SKETCH_ACCURACY)
    brackets = values.groupBy(*groups).agg(F.count("*").alias("n"), sketch.alias("_ends"))
    brackets = brackets.select(*[F.col(c).alias(f"_g_{c}") for c in groups], "n", "_ends")
    same = F.lit(True)
    for c in groups:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    pairs = [(F.col("_ends")[i], F.col("_ends")[i + 1]) for i in range(0, len(ends), 2)]
    # In small groups a bracket may be narrower than one rank, so all their values count one by one.
    inside = F.col("n") <= SKETCH_ACCURACY
    for low, high in pairs:
        inside = inside | F.col("_v").between(low, high)
    # A value outside all brackets only matters as one above the nearest bracket below it.
    below = F.array_max(F.array(*(F.when(F.col("_v") > high, high) for _, high in pairs)))
    # A group has one short row here. Joined in any other way, all its values would meet in one task.
    counted = (
        values.join(F.broadcast(brackets), same)
        .groupBy(*groups, "n", F.when(inside, F.col("_v")).otherwise(below).alias("_v"), (~inside).alias("_between"))
        .agg(F.count("*").alias("_n"))
    )
    through = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_v", "_between"))
    around = [
        F.struct(F.lit(float(q)).alias("q"), h.alias("h"), side(h).cast("long").alias("k"))
        for q in qs
        for h in [(F.col("n") - 1) * F.lit(float(q))]
        for side in (F.floor, F.ceil)
    ]
    ranked = counted.withColumn("_end", through)
    hit = F.filter(F.array(*around), lambda r: (r.k < F.col("_end")) & (r.k >= F.col("_end") - F.col("_n")))
    exact = F.when(F.col("_between"), F.raise_error(F.lit("a quantile lies outside the bracket of its sketch"))).otherwise(F.col("_v"))
    picked = ranked.select(*groups, "n", "_v", "_between", F.explode(hit).alias("_r")).withColumn("_v", exact)
    both = picked.groupBy(*groups, "n", "_r.q", "_r.h").agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    part = F.col("h") - F.floor("h")
    return both.select(*groups, "q", "n", (F.col("_lo") + part * (F.col("_hi") - F.col("_lo"))).alias("value"))


def exact_quantile_value(df: DataFrame, value: str, q: float) -> float | None:
    """One exact quantile as a Python number, for use as a literal threshold."""
    rows = exact_quantiles(df, value, [q]).select("value").collect()
    return rows[0]["value"] if rows else None


def quantile_columns(
    df: DataFrame,
    value: str,
    named_qs: dict[str, float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Exact quantiles pivoted into one column per name, one row per group with values."""
    qs = list(named_qs.values())
    long = exact_quantiles(df, value, qs, group_cols)
    return long.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("q") == F.lit(float(q)), F.col("value"))).alias(name) for name, q in named_qs.items()]
    )


def accuracy_for_rank_error(rank_error: float) -> int:
    """Sketch accuracy for ``percentile_approx`` that keeps well inside a rank error.

    The sketch's relative rank error is 1/accuracy; a factor of ten leaves room
    for merging partial sketches.
    """
    return max(10_000, int(round(10.0 / rank_error)))


def approx_quantiles(
    df: DataFrame,
    value: str,
    named_qs: dict[str, float],
    group_cols: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles from a mergeable sketch, one row per group.

    Each result is an input value whose rank is within ``rank_error`` of the
    requested one. Sketches combine map-side, so only one small sketch per
    group and task is shuffled, however skewed the groups are.
    """
    qs = list(named_qs.values())
    acc = accuracy_for_rank_error(rank_error)
    est = F.percentile_approx(F.col(value), [float(q) for q in qs], acc)
    agg = df.groupBy(*group_cols).agg(F.count(F.col(value)).alias("n"), est.alias("_est"))
    return agg.select(
        *group_cols,
        "n",
        *[F.col("_est")[i].alias(name) for i, name in enumerate(named_qs)],
    )
