"""Order-dependent operations that stay parallel on skewed data.

A standard window sends each group to a single task. Here a global sort splits the table into
similarly sized chunks, so a large group spans several. Windows run within each chunk, and per-chunk
summary rows propagate totals and adjacent values across chunk boundaries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    spark_partition_id,
    struct,
    zeroifnull,
)

from nextoffer.operators.joins import lookup_join
from nextoffer.session import checkpoint

_SMALL_LIMIT = 64
_TOP_SALTS = 256
# This many chunks produce at most 512 summary rows, which is not worth a Spark job to check the size.
_FEW_CHUNKS = 256
# Per the Spark docs, monotonically_increasing_id is the partition ID followed by a 33-bit row number.
_ROW_ID_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in column ``name``.

    Spark also applies the limit before the shuffle, so a hot key sends only ``limit`` rows per
    task. For larger limits, the group is salted and each salt bucket is limited first.
    """

    def limit_per_key(rows: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return rows.withColumn(name, row_number).filter(col(name) <= limit)

    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit > min(_SMALL_LIMIT, pushdown_threshold):
        salted = df.withColumn("_salt", spark_partition_id() % _TOP_SALTS)
        df = limit_per_key(salted, *group_cols, "_salt").drop("_salt", name)
    return limit_per_key(df, *group_cols)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order``. Null keys compare equal."""
    return top_n_per_group(df, keys, [desc(name) for name in order], 1, "_place").drop(
        "_place"
    )


def explode_ranked(
    df: DataFrame, items: Column | str, rank: str, name: str
) -> DataFrame:
    """Explode an array into column ``name``, with each element's 1-based position in ``rank``."""
    # For a non-outer explode, Catalyst adds a non-empty filter that evaluates the array twice more.
    rows = df.select("*", posexplode_outer(items).alias(rank, name))
    return rows.filter(col(rank).isNotNull()).withColumn(rank, col(rank) + 1)


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Sort the table and add a global 1-based row number. The result stays sorted."""
    chunks = _sort_into_chunks(df, order)
    sizes = dict(chunks.groupBy("_chunk").count().collect())
    preceding_sizes = (sizes.get(chunk, 0) for chunk in range(max(sizes, default=0)))
    offsets = from_json(
        lit(str(list(accumulate(preceding_sizes, initial=1)))), "array<bigint>"
    )
    return chunks.withColumn(name, get(offsets, "_chunk") + col("_row")).drop(
        "_chunk", "_row"
    )


class WindowMeasure(NamedTuple):
    """A window function that can be computed per chunk and merged across a group's chunks.

    ``over`` is applied to both rows and chunk summaries, so it must exclude the current row.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise_chunk: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the group's preceding rows."""
    return WindowMeasure(
        value, _sum_over(Window.unboundedPreceding, -1), F.sum, _add_null_safe
    )


def sum_following(value: Column) -> WindowMeasure:
    """Return a measure that sums ``value`` over the group's following rows."""
    total = _sum_over(Window.unboundedPreceding, Window.unboundedFollowing)
    running_total = _sum_over(Window.unboundedPreceding, Window.currentRow)
    return WindowMeasure(
        value,
        lambda v, window: total(v, window) - running_total(v, window),
        F.sum,
        _add_null_safe,
    )


def count_preceding() -> WindowMeasure:
    """Return a measure that counts the group's preceding rows."""
    return sum_preceding(lit(1))


def previous_value(value: Column) -> WindowMeasure:
    """Return a measure for ``value`` in the group's previous row (lag)."""
    return _adjacent_row_measure(value, lag, max_by)


def following(value: Column) -> WindowMeasure:
    """Return a measure for ``value`` in the group's next row (lead)."""
    return _adjacent_row_measure(value, lead, min_by)


def with_window_measures(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, equivalent to a window over ``group_cols`` sorted by ``order``."""
    chunks = _sort_into_chunks(df, [*group_cols, *order])
    chunk_count = max(chunks.rdd.getNumPartitions(), 1)
    chunk_window = Window.partitionBy(*group_cols, "_chunk").orderBy("_row")
    # Hash partitioning could send several chunks of a hot key to the same task.
    local = chunks.repartitionById(chunk_count, "_chunk").withColumns(
        {name: m.over(m.value, chunk_window) for name, m in measures.items()}
    )
    combined_cols = [
        m.combine(col(name), col(f"_{name}")).alias(name)
        for name, m in measures.items()
    ]
    local, chunks = (
        rows.withColumn("_group", struct(*group_cols)) for rows in (local, chunks)
    )
    offsets = _compute_chunk_offsets(chunks, chunk_count, measures)
    joined = _join_summaries(local, offsets, ["_group", "_chunk"], "left", chunk_count)
    return joined.select(*df.columns, *combined_cols)


def _compute_chunk_offsets(
    chunks: DataFrame, chunk_count: int, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """For each chunk of a multi-chunk group, compute the other chunks' contribution to each measure.

    Such a group contains the first row of at least one chunk, so the result has at most two rows
    per chunk.
    """
    boundary_groups = chunks.filter(col("_row") == 0).select("_group")
    group_window = Window.partitionBy("_group").orderBy("_chunk")
    offset_cols = [
        m.over(col(name), group_window).alias(f"_{name}")
        for name, m in measures.items()
    ]
    return (
        _join_summaries(chunks, boundary_groups, ["_group"], "left_semi", chunk_count)
        .groupBy("_group", "_chunk")
        .agg(*[m.summarise_chunk(m.value).alias(name) for name, m in measures.items()])
        .select("_group", "_chunk", *offset_cols)
    )


def _join_summaries(
    rows: DataFrame, summaries: DataFrame, on: list[str], how: str, chunk_count: int
) -> DataFrame:
    """Join summaries (at most two rows per chunk), skipping the size check when chunks are few."""
    if chunk_count <= _FEW_CHUNKS:
        return rows.join(broadcast(summaries), on, how)
    return lookup_join(
        rows, checkpoint(summaries.dropDuplicates(on)), on, how, facts_stored=True
    )


def _sort_into_chunks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort, add chunk IDs and row indexes, and checkpoint, as a rerun could move chunk boundaries."""
    row_index = monotonically_increasing_id() % 2**_ROW_ID_BITS
    position_cols = {"_chunk": spark_partition_id(), "_row": row_index}
    return checkpoint(df.orderBy(*order).withColumns(position_cols))


def _sum_over(start: int, end: int) -> Callable[[Column, WindowSpec], Column]:
    return lambda value, window: F.sum(value).over(window.rowsBetween(start, end))


def _add_null_safe(local: Column, carried: Column) -> Column:
    return zeroifnull(local) + zeroifnull(carried)


def _adjacent_row_measure(
    value: Column, shift_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowMeasure(
        struct(value.alias("value")),
        lambda v, window: shift_fn(v).over(window),
        lambda v: boundary_agg(v, "_row"),
        lambda local, carried: coalesce(local, carried)["value"],
    )
