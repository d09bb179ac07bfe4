"""The wide recommendation matrix: a string ``history_key`` and one ``rec_<n>`` column per rank.

Keys are unique, and every job joins on the key string alone.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    exists,
    explode,
    get,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
)

from nextoffer.functions.lists import array_to_columns
from nextoffer.operators.joins import lookup_join
from nextoffer.operators.ordering import explode_ranked
from nextoffer.operators.transitions import split_prefix_next
from nextoffer.rules import DEFAULT_RULES, EMPTY_SLOT, Rules
from nextoffer.session import checkpoint


def validate_scoring_matrix(table: DataFrame) -> DataFrame:
    """Select the key and rank columns, raising ``ValueError`` if this is not a scoring matrix."""
    if "level" in table.columns:
        raise ValueError(
            "a table of all levels repeats keys; score with the matrix saved beside it"
        )
    if "history_key" not in table.columns or not get_rank_columns(table):
        raise ValueError(
            f"a matrix needs history_key and rec_1 onwards, but has {table.columns}"
        )
    return table.select("history_key", *get_rank_columns(table))


def get_rank_columns(matrix: DataFrame) -> list[str]:
    """Return the matrix's ``rec_<n>`` column names in rank order."""
    names = [name for name in matrix.columns if re.fullmatch(r"rec_[0-9]+", name)]
    return sorted(names, key=_parse_rank_number)


def non_null_recs(matrix: DataFrame) -> Column:
    """Return an array of each row's non-null products in rank order."""
    return array_compact(_rank_array(matrix))


def matrix_to_lists(matrix: DataFrame, distinct: bool = False) -> DataFrame:
    """Return each key's non-null products as ``recs``; ``distinct`` keeps first occurrences."""
    recs = array_distinct(non_null_recs(matrix)) if distinct else non_null_recs(matrix)
    return validate_scoring_matrix(matrix).select("history_key", recs.alias("recs"))


def expand_rank_columns(rec_lists: DataFrame, width: int) -> DataFrame:
    """Replace ``recs`` with ``width`` rank columns, padded with nulls."""
    return rec_lists.select("*", *array_to_columns(col("recs"), "rec", width)).drop(
        "recs"
    )


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot to one row per key and distinct product, with a gapless rank and source column."""
    ranks = lit([_parse_rank_number(name) for name in get_rank_columns(matrix)]).cast(
        "array<int>"
    )
    distinct_recs = array_distinct(array_compact("cells"))
    first_position = array_position("cells", col("item")).cast("int")
    source_column = element_at(ranks, first_position).alias("source_column")
    return (
        validate_scoring_matrix(matrix)
        .select("history_key", _rank_array(matrix).alias("cells"))
        .withColumn("recs", distinct_recs)
        .transform(explode_ranked, "recs", "rank", "item")
        .select("history_key", "rank", "item", source_column)
    )


def matrix_issues(matrix: DataFrame) -> DataFrame:
    """Return keys whose recommendation list is empty, has gaps or contains duplicates."""
    rec_count = F.size("filled")
    return (
        validate_scoring_matrix(matrix)
        .select("history_key", _rank_array(matrix).alias("cells"))
        .withColumn("filled", array_compact("cells"))
        .select(
            "history_key",
            (rec_count == 0).alias("is_empty"),
            exists(F.slice("cells", 1, rec_count), isnull).alias("has_hole"),
            (F.size(array_distinct("filled")) < rec_count).alias("has_repeat"),
        )
        .filter("is_empty OR has_hole OR has_repeat")
    )


def matrix_drift(old: DataFrame, new: DataFrame, top_k: int = 5) -> DataFrame:
    """Compare two versions by key: change type, top products, top-k overlap and mean rank shift."""
    before, after = col("before"), col("after")
    common_items = array_intersect(before, after)
    total_shift = aggregate(
        common_items,
        lit(0).cast("long"),
        lambda acc, item: acc
        + F.abs(array_position(before, item) - array_position(after, item)),
    )
    overlap = array_intersect(F.slice(before, 1, top_k), F.slice(after, 1, top_k))
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before == after, "same")
        .otherwise("changed")
    )
    return (
        matrix_to_lists(old, distinct=True)
        .withColumnRenamed("recs", "before")
        .join(
            matrix_to_lists(new, distinct=True).withColumnRenamed("recs", "after"),
            "history_key",
            "full",
        )
        .select(
            "history_key",
            change_type.alias("change"),
            get(before, 0).alias("old_top"),
            get(after, 0).alias("new_top"),
            coalesce(array_size(overlap), lit(0)).alias("top_overlap"),
            try_divide(total_shift, array_size(common_items)).alias("mean_shift"),
        )
    )


def find_key_collisions(histories: DataFrame) -> DataFrame:
    """Find distinct prefixes that concatenate to the same key and would share recommendations."""
    key_window = Window.partitionBy("history_key")
    return (
        histories.groupBy("history_key", "prefix")
        .agg(count("*").alias("customers"))
        .withColumns(
            {
                "key_customers": F.sum("customers").over(key_window),
                "prefixes": count("*").over(key_window),
            }
        )
        .filter(col("prefixes") > 1)
    )


def matrix_coverage(
    histories: DataFrame, matrix: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count customers covered by the matrix and by a retrained model, per prefix length."""
    history_counts = checkpoint(
        histories.groupBy("items", "prefix", "history_key").count()
    )
    transitions = split_prefix_next(history_counts, rules).filter(
        col("next_item").isNotNull()
    )
    trained_prefixes = transitions.select(
        "prefix", lit(True).alias("trained")
    ).distinct()
    stored_keys = validate_scoring_matrix(matrix).select(
        "history_key", lit(True).alias("stored")
    )

    def count_customers_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    return (
        history_counts.groupBy("prefix")
        .agg(F.sum("count").alias("n"))
        .join(trained_prefixes, "prefix", "left")
        .withColumn("history_key", array_join("prefix", ""))
        .join(stored_keys, "history_key", "left")
        .groupBy(F.size("prefix").alias("prefix_length"))
        .agg(
            F.sum("n").alias("customers"),
            count("*").alias("prefixes"),
            count_customers_where(col("stored")).alias("in_stored"),
            count_customers_where(col("trained")).alias("in_trained"),
            count_customers_where(isnull("stored") & isnull("trained")).alias(
                "in_neither"
            ),
        )
    )


def decode_keys(matrix: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse string keys back into products, using the matrix's products as the vocabulary.

    ``outcome`` is unique, ambiguous or unknown; ``prefix`` holds the parse when it is unique.
    Tokens are found by joining on the key's substrings of each distinct token length, so the cost
    does not grow with the vocabulary size.
    """
    matrix = validate_scoring_matrix(matrix)
    vocabulary = checkpoint(
        matrix.select(
            explode(array_append(_rank_array(matrix), EMPTY_SLOT)).alias("word")
        )
        .filter(col("word") != "")
        .distinct()
    )
    key = col("history_key")
    start = col("start")
    size = col("size")
    token_lengths = vocabulary.agg(collect_set(length("word"))).first()[0]
    substrings = (
        matrix.select(key, explode(lit(token_lengths).cast("array<int>")).alias("size"))
        .filter(size <= length(key))
        .withColumn("start", explode(sequence(lit(0), length(key) - size)))
        .select(key, start, substr(key, start + 1, size).alias("word"))
    )
    matches = sort_array(collect_list(struct(start, "word")))
    parses = (
        lookup_join(substrings, vocabulary, ["word"], "left_semi", facts_stored=True)
        .groupBy(key)
        .agg(_build_key_parses(matches, length(key), rules.key_slots).alias("readings"))
    )

    num_parses = F.size("readings")
    outcome = (
        when(num_parses == 1, "unique")
        .when(num_parses > 1, "ambiguous")
        .otherwise("unknown")
    )
    prefix = transform(
        get("readings", 0), lambda token: when(token != EMPTY_SLOT, token)
    )
    return (
        matrix.select(key)
        .join(parses, "history_key", "left")
        .select(
            key, outcome.alias("outcome"), when(num_parses == 1, prefix).alias("prefix")
        )
    )


def _build_key_parses(matches: Column, key_length: Column, max_tokens: int) -> Column:
    """Combine token matches from left to right into complete parses of the key.

    Extending only the two shortest parses at each offset is enough to detect ambiguity, and keeps
    the cost polynomial however ambiguous the key is.
    """

    def make_parse(tokens: Column, end: Column) -> Column:
        return struct(
            F.size(tokens).alias("size"), end.alias("end"), tokens.alias("words")
        )

    def extend_parses(acc: Column, match: Column) -> Column:
        candidates = F.filter(
            acc, lambda p: (p.end == match.start) & (p.size < max_tokens)
        )
        extended = transform(
            F.slice(sort_array(candidates), 1, 2),
            lambda p: make_parse(
                array_append(p.words, match.word), p.end + length(match.word)
            ),
        )
        return concat(F.filter(acc, lambda p: p.end >= match.start), extended)

    initial = array(make_parse(array(), lit(0))).cast(
        "array<struct<size: int, end: int, words: array<string>>>"
    )
    parses = aggregate(matches, initial, extend_parses)
    return F.filter(parses, lambda p: (p.end == key_length) & (p.size > 0))["words"]


def _rank_array(matrix: DataFrame) -> Column:
    return array(*get_rank_columns(matrix)).cast("array<string>")


def _parse_rank_number(column: str) -> int:
    return int(column.removeprefix("rec_"))
