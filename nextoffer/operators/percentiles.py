"""Exact and approximate percentiles, and percentile-based banding."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    isnan,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from nextoffer.functions.numeric import bucketize, integer_divide
from nextoffer.operators.joins import lookup_join
from nextoffer.operators.ordering import (
    with_window_measures,
    sum_following,
    sum_preceding,
)
from nextoffer.session import checkpoint

QUARTILES = (25, 50, 75)


def compute_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles (0-100) per group as ``percentile, cut, n``.

    Nulls and NaN are ignored; ``weight`` names a frequency column. Spark's built-in exact
    percentile collects a group's distinct values in a single task. This ranks them in parallel
    and selects the two values on either side of each percentile position.
    """
    if not percentiles or not all(0 <= p <= 100 for p in percentiles):
        raise ValueError("give at least one percentile, each from 0 to 100")
    group_cols = list(by) or ["_all"]
    histogram = (
        df.filter(col(value_col).isNotNull() & ~isnan(value_col))
        .withColumn("_all", lit(0))
        .groupBy(*group_cols, col(value_col).cast("double").alias("_value"))
        .agg(F.sum(weight or lit(1)).alias("_count"))
    )
    count = col("_count")
    count_below = col("below")
    target = col("_target")
    ranked = with_window_measures(
        histogram,
        group_cols,
        ["_value"],
        below=sum_preceding(count),
        above=sum_following(count),
    )

    def contains_index(index: Column) -> Column:
        return (count_below <= index) & (index < count_below + count)

    scaled_position = target["numerator"] * (col("n") - 1)
    index = integer_divide(scaled_position, target["denominator"])
    fraction = scaled_position % target["denominator"] / target["denominator"]
    low, high = F.min("_value"), F.max("_value")
    return (
        ranked.withColumn("n", count_below + count + col("above"))
        .withColumn(
            "_target", explode(array(*map(_target, dict.fromkeys(percentiles))))
        )
        .filter(contains_index(index) | contains_index(index + 1))
        .groupBy(*by, target["percentile"].alias("percentile"))
        .agg(
            least(low + (high - low) * F.max(fraction), high).alias("cut"),
            F.max("n").alias("n"),
        )
    )


def compute_approx_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per group with a single-pass sketch, as ``percentile, cut, n``.

    Cut points are values from the data, with a relative rank error of 1 / ``accuracy``.
    """
    cut_points = percentile_approx(value_col, [p / 100 for p in percentiles], accuracy)
    return (
        df.groupBy(*by)
        .agg(cut_points.alias("cuts"), F.count(value_col).alias("n"))
        .select(*by, posexplode("cuts").alias("percentile", "cut"), "n")
        .withColumn("percentile", get(lit(list(percentiles)), "percentile"))
    )


def with_band(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[float] = QUARTILES,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``band`` by bucketing each row at its group's percentiles. Reads ``df`` twice."""
    group_cut_points = (
        compute_percentiles(df, value_col, percentiles, by, weight)
        .groupBy(*by)
        .agg(collect_list("cut").alias("_cuts"))
    )
    if by:
        df = lookup_join(
            df, checkpoint(group_cut_points), by, "left", facts_stored=True
        )
    else:
        df = df.withColumn(
            "_cuts", lit(group_cut_points.first()["_cuts"]).cast("array<double>")
        )
    cut_points = [get("_cuts", i) for i in range(len(set(percentiles)))]
    return df.withColumn("band", bucketize(col(value_col), cut_points)).drop("_cuts")


def _target(percentile: float) -> Column:
    quantile = Fraction(percentile).limit_denominator(10_000) / 100
    return struct(
        lit(percentile).alias("percentile"),
        lit(quantile.numerator).alias("numerator"),
        lit(quantile.denominator).alias("denominator"),
    )
