"""Customer counts per product and per lookup key."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    trunc,
)

from nextoffer.session import checkpoint


def estimate_distinct_buyers(records: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Count records and estimate distinct customers per product by month, year and ``all``.

    HyperLogLog sketches are built once at monthly grain and merged for longer periods. The default
    precision has a standard error of about 0.8%.
    """
    year = format_string("%04d", F.year("month"))
    periods = array(format_string("%s-%02d", year, month("month")), year, lit("all"))
    return (
        records.dropna(subset=["customer_id", "item", "installed_at"])
        .groupBy("item", trunc("installed_at", "month").alias("month"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg("customer_id", precision_bits).alias("sketch"),
        )
        .withColumn("period", explode(periods))
        .groupBy("item", "period")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )


def find_frequent_history_keys(histories: DataFrame, min_share: float) -> DataFrame:
    """Return the lookup keys shared by at least ``min_share`` of the ``total`` customers.

    Counts are exact, since a sketch would save very little once histories are built.
    """
    counts = checkpoint(
        histories.groupBy("history_key").agg(count("*").alias("customers"))
    )
    threshold = Fraction(str(min_share))
    return counts.withColumn("total", counts.agg(F.sum("customers")).scalar()).filter(
        col("customers") * threshold.denominator >= col("total") * threshold.numerator
    )
