"""Exact Kendall rank correlation without materializing row pairs."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    sqrt,
    struct,
    try_divide,
)

from nextoffer.functions.numeric import exact_product
from nextoffer.operators.ordering import (
    with_window_measures,
    sum_following,
    sum_preceding,
)
from nextoffer.session import checkpoint


def kendall_tau(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute tau-b for each pair of integer ``columns``, skipping rows with a null in any of them.

    Returns ``first_column, second_column, tau, n``; tau is null if either column is constant.
    """
    columns = sorted(columns)
    pairs = list(combinations(columns, 2))
    counts = checkpoint(
        df.dropna(subset=columns).groupBy(*columns).agg(count("*").alias("_n"))
    )

    untied_counts = _count_untied_pairs(counts, columns)
    net_concordance = dict(
        _concordant_minus_discordant(counts, pairs, columns).collect()
    )
    results = [
        struct(
            lit(first).alias("first_column"),
            lit(second).alias("second_column"),
            try_divide(
                lit(float(net_concordance.get(index, 0))),
                sqrt(lit(float(untied_counts[first] * untied_counts[second]))),
            ).alias("tau"),
        )
        for index, (first, second) in enumerate(pairs)
    ]
    return counts.agg(coalesce(F.sum("_n"), lit(0)).alias("n")).select(
        inline(array(*results)), "n"
    )


def _count_untied_pairs(counts: DataFrame, columns: list[str]) -> dict[str, int]:
    group_size = col("size")
    column_totals = (
        counts.unpivot("_n", columns, "column", "value")
        .groupBy("column", "value")
        .agg(F.sum("_n").alias("size"))
        .groupBy("column")
        .agg(F.sum(group_size), F.sum(exact_product(group_size, group_size)))
        .collect()
    )
    return dict.fromkeys(columns, 0) | {
        column: (total**2 - int(sum_squares)) // 2
        for column, total, sum_squares in column_totals
    }


def _concordant_minus_discordant(
    counts: DataFrame, pairs: list[tuple[str, str]], columns: list[str]
) -> DataFrame:
    """Return each column pair's index and its count of concordant minus discordant row pairs.

    Two distinct x values have exactly one most significant differing bit. Among rows that share
    all higher bits, those with that bit set have the larger x, so cumulative sums ordered by y
    count the smaller-x rows with a lower and a higher y. The cost is the number of distinct (x, y)
    values times the bit length of x.
    """
    bounds = counts.agg(
        *[struct(F.min(name), F.max(name)).alias(name) for name in columns]
    ).first()
    minima = {name: bounds[name][0] or 0 for name in columns}
    bit_lengths = {
        name: ((bounds[name][1] or 0) - minima[name]).bit_length() for name in columns
    }

    def build_pair_struct(index: int, pair: tuple[str, str]) -> Column:
        x, y = sorted(pair, key=bit_lengths.get)
        return struct(
            lit(index).alias("pair"),
            lit(max(bit_lengths[x] - 1, 0)).alias("top_digit"),
            (col(x).cast("long") - minima[x]).alias("x"),
            col(y).cast("long").alias("y"),
        )

    high_bits = call_function("shiftright", col("x"), col("digit"))
    is_larger = high_bits.bitwiseAND(1)
    counts_by_bit = (
        counts.select(
            "_n",
            inline(array(*[build_pair_struct(*entry) for entry in enumerate(pairs)])),
        )
        .groupBy("pair", "top_digit", "x", "y")
        .agg(F.sum("_n").alias("n"))
        .withColumn("digit", explode(sequence(lit(0), "top_digit")))
        .groupBy("pair", "digit", shiftright(high_bits, 1).alias("agreed"), "y")
        .agg(
            F.sum(col("n") * (1 - is_larger)).alias("smaller"),
            F.sum(col("n") * is_larger).alias("larger"),
        )
    )
    cumulative_counts = with_window_measures(
        counts_by_bit,
        ["pair", "digit", "agreed"],
        ["y"],
        below=sum_preceding(col("smaller")),
        above=sum_following(col("smaller")),
    )
    return cumulative_counts.groupBy("pair").agg(
        F.sum(exact_product(col("larger"), col("below") - col("above")))
    )
