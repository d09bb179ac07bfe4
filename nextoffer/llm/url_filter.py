"""URL filtering with allow and block rules, using Bloom filter cascades to avoid a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_json,
    transform,
    translate,
    when,
)

from nextoffer.llm.bloom import build_cascade
from nextoffer.llm.tables import sanitize_utf8
from nextoffer.operators.joins import lookup_join
from nextoffer.session import stored

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` per ``page_id, url`` row, keeping duplicates.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is
    ASCII-lowercased. The path extends from there to the next ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``.

    A row of ``rules`` (``host, path, verdict``) matches its host and all subdomains when its path
    is a prefix of the URL's path; a null path matches any path. The longest rule takes precedence,
    with ties broken by the longer host, then block over allow. If no rule matches, the verdict is
    ``default``. Rules without a host or a known verdict are ignored, as are extra columns. Empty
    input produces empty output.

    The cascades are exact for these pages, which are therefore scanned twice but never shuffled.
    If a cascade would exceed ``max_bytes`` (tens of millions of rules by default), this falls back
    to a join with the same result.
    """
    spark = pages.sparkSession
    rules = stored(_rule_keys(rules), "url-rules")
    keys = _candidate_keys(rules)
    url = coalesce(sanitize_utf8("url"), lit(""))
    urls = pages.select(
        "page_id",
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )

    rule_cascade = build_cascade(
        rules, urls.select(explode(keys).alias("key")), max_bytes
    )
    block_cascade = rule_cascade and build_cascade(
        rules.filter("blocks"), rules, max_bytes
    )
    if block_cascade is None:
        classified = _join_rules(urls, keys, rules)
    else:
        rule = _most_specific(rule_cascade.listed_among(spark, keys))
        is_blocked = array_contains(block_cascade.listed_among(spark, keys), rule)
        classified = urls.withColumns({"rule": rule, "blocks": is_blocked})
    verdict = (
        when(col("rule").isNull(), default).when(col("blocks"), BLOCK).otherwise(ALLOW)
    )
    return classified.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _rule_keys(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(sanitize_utf8("host"))
    path = coalesce(sanitize_utf8("path"), lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return (
        rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            concat(host, path).alias("key"),
            _count_host_labels(host).alias("labels"),
            length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a lookup key from a ``host`` suffix and a ``path`` prefix for each rule shape.

    A shape is a host label count and a path length, so even a large rule set has few shapes.
    """
    shapes = rules.agg(to_json(collect_set(struct("labels", "path_length")))).first()[0]
    shapes = from_json(lit(shapes), "array<struct<labels: int, path_length: int>>")
    host, path = col("host"), col("path")

    def build_key(shape: Column) -> Column:
        domain = call_function("substring_index", host, lit("."), -shape["labels"])
        return concat(domain, left(path, shape["path_length"]))

    # A shape larger than the URL yields its whole host or path, which is still a valid key.
    return array_distinct(transform(shapes, build_key))


def _specificity(key: Column) -> Column:
    host_length = length(substring_index(key, "/", 1))
    return struct(
        length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _most_specific(keys: Column) -> Column:
    return array_max(transform(keys, _specificity))["key"]


def _join_rules(urls: DataFrame, keys: Column, rules: DataFrame) -> DataFrame:
    candidates = urls.select("host", "path", explode(keys).alias("key"))
    matches = lookup_join(candidates, rules, ["key"], facts_stored=True).groupBy(
        "host", "path"
    )
    best_rule = max_by(
        struct(col("key").alias("rule"), "blocks"), _specificity(col("key"))
    )
    verdicts = stored(
        matches.agg(best_rule.alias("best")).select("host", "path", "best.*"),
        "url-verdicts",
    )
    return lookup_join(urls, verdicts, ["host", "path"], "left", facts_stored=True)
