"""Joins for skewed keys, such as a one-product history or a reseller's ID."""

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from nextoffer.session import checkpoint

BROADCAST_LIMIT_SETTING = "spark.nextoffer.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_HOT_KEYS_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32
_FIRST_ROWS = 2_000
_SAMPLE_PER_SALT = 100
_SHELF_PRODUCTS = 1_000


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether ``table`` fits in ``max_bytes`` uncompressed (default: the session's limit).

    Spark's own estimate uses file size, which greatly underestimates repetitive product lists.
    This check scans the table, so pass one that is stored or checkpointed.
    """
    max_bytes = _get_broadcast_limit(table) if max_bytes is None else max_bytes
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    sample_bytes = [size for (size,) in table.select(row_bytes).take(_FIRST_ROWS)]
    if len(sample_bytes) < _FIRST_ROWS:
        return sum(sample_bytes) <= max_bytes
    # File-backed tables are cheap to count, so reject on an estimate. Accepting needs a full scan.
    if (
        table.inputFiles()
        and table.count() * sum(sample_bytes) / _FIRST_ROWS > max_bytes
    ):
        return False
    return table.agg(F.sum(row_bytes)).first()[0] <= max_bytes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    facts_stored: bool = False,
) -> DataFrame:
    """Join possibly skewed ``facts`` to a stored or checkpointed ``lookup`` with few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled, with hot keys salted
    across several tasks; if ``facts`` is small, the lookup table is first filtered to its keys.
    ``how`` is inner, left, left_semi or left_anti. A shuffle join reads the facts several times,
    so it checkpoints them unless ``facts_stored`` indicates that they are cheap to reread.
    """
    on = list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), on, how)

    facts = facts if facts_stored else checkpoint(facts)
    keys, row_count = facts.select(*on), facts.count()
    if row_count * _ROW_OVERHEAD_BYTES <= _get_broadcast_limit(
        lookup
    ) and fits_broadcast(keys.distinct()):
        lookup = lookup.join(broadcast(keys.distinct()), on, "left_semi")
    return _salted_join(facts, lookup, on, how, _find_hot_keys(keys, max(row_count, 1)))


def cross_join_products(
    rows: DataFrame,
    products: DataFrame,
    sparse: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Cross join ``rows`` with a stored table of ``item`` values to produce a dense result.

    The catalogue is joined in hash buckets of bounded size, so it need not fit in one task.

    ``sparse`` is a stored table keyed by ``on`` and ``item``, whose single value column is added
    with left join semantics. It is joined before the cross join to avoid shuffling the dense result.
    """
    num_buckets = max(math.ceil(products.count() / _SHELF_PRODUCTS), 1)
    replicated = rows.withColumn(
        "_shelf", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    bucketed_products = products.withColumn(
        "_shelf", pmod(F.hash("item"), lit(num_buckets))
    )
    if sparse is None:
        return lookup_join(
            replicated, bucketed_products, ["_shelf"], facts_stored=True
        ).drop("_shelf")

    (value_col,) = sparse.drop(*on, "item").columns
    slot = row_number().over(Window.partitionBy("_shelf").orderBy("item"))
    bucketed_products = checkpoint(bucketed_products.withColumn("_slot", slot))
    slot_arrays = _collect_slot_arrays(
        sparse, bucketed_products.select("item", "_shelf", "_slot"), on, value_col
    )
    replicated = lookup_join(
        replicated, slot_arrays, [*on, "_shelf"], "left", facts_stored=True
    )
    return (
        lookup_join(replicated, bucketed_products, ["_shelf"])
        .withColumn(value_col, try_element_at("_values", "_slot"))
        .drop("_shelf", "_slot", "_values")
    )


def _collect_slot_arrays(
    sparse: DataFrame, slots: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Collect column ``name`` into a slot-indexed array per key and bucket, with nulls in gaps."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = entry["_slot"] - zeroifnull(get("_entries", index - 1)["_slot"]) - 1
        return concat(array_repeat(lit(None), gap), array(entry[name]))

    return checkpoint(
        lookup_join(sparse, slots, ["item"], facts_stored=True)
        .groupBy(*on, "_shelf")
        .agg(sort_array(collect_list(struct("_slot", name))).alias("_entries"))
        .select(
            *on, "_shelf", flatten(transform("_entries", pad_entry)).alias("_values")
        )
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def _find_hot_keys(keys: DataFrame, row_count: int) -> DataFrame:
    """Find keys that exceed a quarter of an average partition, and the salt count for each.

    There can be only about four such keys per shuffle partition. They are estimated from a sample,
    and the least skewed stay unsalted if the list is too large to broadcast. Both approximations
    affect partition balance, but never the join result.
    """
    num_buckets = 4 * int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(row_count, num_buckets * _SAMPLE_PER_SALT)
    hot_keys = checkpoint(
        keys.sample(sample_size / row_count, seed=0)
        .groupBy(struct(*keys.columns).alias("_hot"))
        .agg(ceil(F.count("*") / math.ceil(sample_size / num_buckets)).alias("_salts"))
        .filter(col("_salts") > 1)
    )
    candidates = (hot_keys.filter(col("_salts") > 2**exponent) for exponent in count())
    return next(
        subset for subset in candidates if fits_broadcast(subset, _HOT_KEYS_BYTES)
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_hot", struct(*on)).join(
            broadcast(hot_keys), "_hot", "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot", "_salts")

    # Unlike a random salt, a hash-based salt is deterministic across task retries.
    hashable_cols = [name for name, dtype in facts.dtypes if "map<" not in dtype]
    row_hash = xxhash64(spark_partition_id(), *hashable_cols)
    num_salts = coalesce("_salts", lit(1))
    salted_facts = add_salt(
        facts, when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )
