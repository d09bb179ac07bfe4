"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import math
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col, get, lit, size

from nextoffer.llm import randomness
from nextoffer.llm.secret_scan import (
    CUTOFFS,
    choose_cutoff,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import documents, generate_random_texts
from tests.support import assert_rows_equal, collect_as_dict, create_df

PLAIN_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
WORDS = "get set user name account server client handler request response factory index".split()


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(rng, encoding, length):
    return "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))


def generate_identifier(rng):
    return rng.choice(WORDS) + "".join(map(str.title, rng.choices(WORDS, k=5))) + "2"


def test_rule_spans_match_reference_regexes(spark):
    keywords = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "password=",
        "secret: '",
    ]
    fragments = [
        *keywords,
        *"==:  \"'.\n\x01🙂",
        "AKIA",
        "QRSTUVWX",
        "0123456789ab",
        "cafe1",
        "abcdef012345",
    ]
    texts = [None, "", "token=a token=token=abcdef", f"AKIA{'Q' * 15} AKIA{'Q' * 16}"]
    texts += generate_random_texts(fragments, 1500, 20)
    spans_by_doc = collect_as_dict(
        find_secrets(documents(spark, texts)), "doc_id", "spans"
    )
    rule_spans = [
        [span[:3] for span in spans_by_doc[i] if span.p_value is None]
        for i in range(len(texts))
    ]
    assert rule_spans == [plain_spans(text) for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(PLAIN_RULES)


def test_distinguishes_keys_from_identifiers_and_patterns(spark):
    rng = random.Random(1)
    keys = [
        key(rng, e, n)
        for e in randomness.ENCODINGS
        for n in (22, 32, 64)
        for _ in range(15)
    ]
    non_secrets = [generate_identifier(rng) for _ in range(800)]
    non_secrets += [
        "0123456789ABCDEF" * 2,
        "ab12" * 5,
        "docs/2024/annual-report-2024",
        "incomprehensibilities",
    ]
    result_df = find_secrets(
        documents(spark, [f"see {token}." for token in keys + non_secrets])
    )
    flagged_ids = {row.doc_id for row in result_df.collect() if row.spans}
    assert sum(i < len(keys) for i in flagged_ids) >= 0.95 * len(keys)
    assert sum(i >= len(keys) for i in flagged_ids) <= 0.05 * len(flagged_ids)
    assert max(flagged_ids) < len(keys) + 800


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(spark):
    rng = random.Random(4)
    texts = [
        f"é token = '{key(rng, 'hex', 40)}' and {key(rng, 'base62', 40)}!",
        "clean",
        None,
    ]
    expected = documents(spark, ["é [ASSIGN]' and [RANDOM]!", "clean", None]).collect()
    assert_rows_equal(redact_secrets(documents(spark, texts)), expected)


def test_random_tokens_have_uniform_p_values(spark):
    rng = random.Random(2)
    tokens_df = create_df(
        spark, [(key(rng, "base62", 40),) for _ in range(2000)], "token string"
    )
    results = (
        tokens_df.select(randomness.run_randomness_tests(col("token")).alias("r"))
        .select("r.*")
        .toPandas()
    )
    assert set(results.encoding) == {"base62"}
    for alpha in (0.05, 0.2, 0.5, 0.8):
        assert (results.p_value < alpha).mean() == pytest.approx(alpha, abs=0.03)


def test_randomness_p_values_match_hand_computed_values(spark):
    token = lit("00003333")
    alphabet = lit("0123")
    values = lit([0, 0, 0, 0, 3, 3, 3, 3])
    p_value_cols = [
        randomness.symbol_uniformity_p_value(token, alphabet),
        randomness.runs_p_value(values, lit(4)),
        randomness.serial_correlation_p_value(values, lit(4)),
    ]
    # Chi-squared is 8 with 3 degrees of freedom; 1 of 7 adjacent pairs crosses the alphabet midpoint.
    z_scores = [5 / math.sqrt(7), 5 * 1.5**2 / 1.25 / math.sqrt(7)]
    expected = [0.046, *(2 * NormalDist().cdf(-z) for z in z_scores)]
    assert spark.range(1).select(*p_value_cols).first() == pytest.approx(
        expected, abs=0.001
    )


def test_cutoff_increases_with_excess_low_p_values():
    bin_edges = [*CUTOFFS, 1]
    uniform_counts = {
        low: round(1000 * (high - low)) for low, high in zip(bin_edges, bin_edges[1:])
    }
    skewed_counts = uniform_counts | {
        cutoff: uniform_counts[cutoff] + 500 for cutoff in CUTOFFS[:3]
    }
    assert (
        choose_cutoff(uniform_counts, 0.05)
        == choose_cutoff({0.01: 1}, 0.05)
        == CUTOFFS[0]
    )
    assert choose_cutoff(skewed_counts, 0.05) == CUTOFFS[3]


def test_duplicate_documents_do_not_change_spans(spark):
    rng = random.Random(5)
    texts = [f"see {key(rng, 'base62', 40)}." for _ in range(200)]
    baseline = collect_as_dict(find_secrets(documents(spark, texts)), "doc_id", "spans")
    borderline_id = next(
        i
        for i in sorted(baseline)
        if baseline[i] and 0.1 <= baseline[i][0].p_value < CUTOFFS[-1]
    )
    duplicates = [texts[borderline_id]] * 50 + [
        f"{texts[borderline_id]} Copy {i}." for i in range(50)
    ]
    actual = collect_as_dict(
        find_secrets(documents(spark, texts + duplicates)), "doc_id", "spans"
    )
    assert actual == baseline | dict.fromkeys(range(200, 300), baseline[borderline_id])


def test_handles_long_texts_duplicate_rows_and_empty_input(spark):
    blob = key(random.Random(3), "base64", 200_000)
    texts = [
        f"{'z' * 300_000} {blob}",
        "token=abcdef " * 5_000,
        (2, "none"),
        (2, "none"),
    ]
    result_df = find_secrets(documents(spark, texts))
    last_span = get("spans", size("spans") - 1)
    assert_rows_equal(
        result_df.select("doc_id", size("spans"), last_span["kind"], last_span["end"]),
        [
            (0, 1, "random", 500_001),
            (1, 5_000, "assign", 64_999),
            *[(2, 0, None, None)] * 2,
        ],
    )
    assert find_secrets(documents(spark, [])).collect() == []
