import re

import pytest
from pyspark.sql.functions import array, col, explode

from nextoffer.llm.bloom import build_cascade
from nextoffer.llm.queries import URL_RULES
from nextoffer.llm.url_filter import judge_urls
from tests.llm.support import (
    generate_random_texts,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan

RULES = [
    *URL_RULES,
    *[
        ("A.ORG", None, "block"),
        ("net", "/es/", "allow"),
        ("a.net", "/", "allow"),
        ("net", "/en", "block"),
    ],
]
IGNORED_RULES = [
    (None, "/", "block"),
    ("", "", "block"),
    ("org", "/", None),
    ("co", "m/", "block"),
]


def tables(spark, urls, rules):
    pages_df = create_df(spark, list(enumerate(urls)), "page_id long, url string")
    return with_conflicting_columns(pages_df), create_df(
        spark, rules, "host string, path string, verdict string"
    )


def brute_force_url_filter(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in ((d.lower(), p or "", v) for d, p, v in RULES)
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["cascade", "join"])
def test_verdicts_match_brute_force(spark, max_bytes):
    hosts = generate_random_texts(
        ["www.", "a.", "Example.", "com", "net", "org", "É", ":80"], 3000, 3
    )
    paths = generate_random_texts(
        ["/", "/en", "/es/", "/EN/", "?", "#", "/en/"], 3000, 2, seed=1
    )
    urls = [
        None,
        "",
        "example.com/en/",
        "x?://a.com/ ://b",
        "http://" + "a." * 50_000 + "com/" * 50_000,
    ]
    urls += [
        "http://www.example.com/en/",
        *(f"https://{h}{p}" for h, p in zip(hosts, paths)),
    ]
    pages_df, rules_df = tables(spark, urls, RULES + IGNORED_RULES)
    verdicts_df = judge_urls(pages_df.union(pages_df), rules_df, max_bytes=max_bytes)
    assert_rows_equal(
        verdicts_df, [brute_force_url_filter(*page) for page in enumerate(urls)] * 2
    )
    assert ("Join" in get_physical_plan(verdicts_df)) == (max_bytes == 0)


def test_bloom_cascade_is_exact_on_its_universe_despite_false_positives(spark):
    universe_df = spark.range(5_000).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(
        universe_df.filter("key LIKE '%00'"), universe_df, 2**20, bits_per_key=3
    )
    matched_df = universe_df.select(explode(cascade.listed_among(spark, array("key"))))
    assert len(cascade.levels) >= 3
    assert_rows_equal(matched_df, [(str(i),) for i in range(100, 5_000, 100)])


def test_handles_empty_rules_and_empty_pages(spark):
    verdicts_df = judge_urls(*tables(spark, ["http://a.com/"], []), default="block")
    assert_rows_equal(verdicts_df, [(0, "a.com", "/", None, "block")])
    assert judge_urls(*tables(spark, [], RULES)).collect() == []
