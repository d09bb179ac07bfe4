"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from nextoffer.llm import fitting
from nextoffer.llm.pii import find_pii, redact_pii, train_span_model
from nextoffer.llm.pii_examples import generate_synthetic_annotations
from tests.llm.support import documents, generate_random_texts
from tests.support import (
    assert_rows_equal,
    collect_as_dict,
    create_df,
    get_physical_plan,
)


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(card_digits):
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * n, 10)) for n in card_digits[-2::-2])
    ) % 10 == 0


PLAIN_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(digits(m)) <= 19 and is_luhn_valid(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_annotations(spark))


def test_rule_spans_match_reference_regexes(spark, model):
    fragments = [
        *"@@...--+  ()_\n\x01🙂é07",
        "ab",
        "a@b.c",
        "255",
        "256",
        "0001",
        "1.2.3",
        "+1 ",
        "555",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *generate_random_texts([*fragments, "4111 1111 1111 1111", "٣"], 1500, 25),
    ]
    spans_by_doc = collect_as_dict(
        find_pii(documents(spark, texts), model), "doc_id", "spans"
    )
    rule_spans = [
        [span[:3] for span in spans_by_doc[i] if span.chance is None]
        for i in range(len(texts))
    ]
    assert rule_spans == [plain_spans(text) for text in texts]
    assert {span[0] for spans in rule_spans for span in spans} == set(PLAIN_RULES)


def test_model_detects_spans_missed_by_rules_on_held_out_data(spark, model):
    held_out = generate_synthetic_annotations(spark, 600, seed=1).collect()
    predictions = find_pii(
        documents(spark, [row.text for row in held_out]), model
    ).collect()
    expected = {(i, *span) for i, row in enumerate(held_out) for span in row.spans}
    rule_spans, model_spans = (
        {
            (row.doc_id, *s[:3])
            for row in predictions
            for s in row.spans
            if (s.chance is None) == is_rule_based
        }
        for is_rule_based in (True, False)
    )
    assert len(model_spans & expected) >= 0.96 * len(model_spans)
    assert len(rule_spans & expected) < 0.4 * len(expected) and len(
        (rule_spans | model_spans) & expected
    ) >= 0.95 * len(expected)


def test_redaction_uses_format_and_context(spark, model):
    expected_redactions = {
        "🙂 Mail jo.e@example.org, or call (415) 555-0132.": "🙂 Mail [EMAIL], or call [PHONE].",
        "\ufeffsam [at] example [dot] org\ufeff": "\ufeff[EMAIL]\ufeff",
        "Pay 4111111111111111 5500005555555559 now": "Pay [CARD] [CARD] now",
        "seen 10.0.0.7 4111111111111111 +1 (415) 555-0132": "seen [IP] [CARD] [PHONE]",
        "Her SSN is 219-09-9999.": "Her SSN is [NATIONAL_ID].",
    }
    clean_texts = [
        "Order 415-555-0132 left on 2021-03-14 at 10:30:00.",
        "About 8 500 000 in 1999.",
        "",
        None,
    ]
    docs_df = documents(spark, [*expected_redactions, *clean_texts])
    expected = documents(spark, [*expected_redactions.values(), *clean_texts]).collect()
    result_df = redact_pii(docs_df.union(docs_df), model)
    assert_rows_equal(result_df, expected * 2)
    assert not re.search(
        "Exchange|Python|Pandas|MapInArrow", get_physical_plan(result_df)
    )


def test_long_texts_are_scanned_without_truncation(spark, model):
    prefixes = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 50_000,
        "x@" + "a." * 100_000,
        "1.2.3.4, " * 5_000,
    ]
    docs_df = documents(spark, [f"{prefix} and a@example.org" for prefix in prefixes])
    texts = collect_as_dict(redact_pii(docs_df, model), "doc_id", "text")
    assert all(text.endswith(" and [EMAIL]") for text in texts.values())
    assert texts[4] == "[IP], " * 5_000 + " and [EMAIL]"


def test_falls_back_to_rules_without_annotations(spark):
    untrained_model = train_span_model(generate_synthetic_annotations(spark, 0))
    result_df = find_pii(documents(spark, ["a@b.c (415) 555-0132"]), untrained_model)
    assert result_df.first().spans == [("email", 0, 5, None)]
    assert redact_pii(documents(spark, []), untrained_model).collect() == []


def test_boosted_trees_learn_feature_interaction_and_margins_match_in_spark(spark):
    features = np.random.default_rng(0).integers(6, size=(300, 3))
    labels = (features[:, 0] > 1) != (features[:, 2] > 3)
    forest = fitting.fit_boosted_trees(features, labels, trees=30, depth=3)
    margins = fitting.forest_margins(forest, features)
    assert ((margins > 0) == labels).all()
    features_df = create_df(
        spark, list(enumerate(features.tolist())), "id int, features array<int>"
    )
    margins_df = features_df.select(
        "id", fitting.forest_margin_column(forest, col("features"))
    )
    assert_rows_equal(margins_df, list(enumerate(margins.tolist())))
