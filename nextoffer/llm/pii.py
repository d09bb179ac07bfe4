"""PII detection using strict rules plus high-recall candidates classified by boosted trees.

Detection and redaction are row-level Spark SQL expressions, with no Python UDFs or shuffles.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    concat,
    exists,
    exp,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from nextoffer.llm import fitting
from nextoffer.llm.spans import (
    Pattern,
    find_matches,
    let,
    drop_nested_spans,
    placeholder,
    replace_spans,
    sort_spans,
    with_text,
)
from nextoffer.llm.tables import bounded_sample, select_id_and_text, sanitize_utf8
from nextoffer.session import checkpoint

RULE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_KINDS, "national_id", "iban")

_DIGITS = "[0-9][0-9]"
# The possessive quantifiers and leading lookbehinds do not change what matches. They keep matching
# linear and prevent stack overflows on long runs of characters.
RULES = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Pattern("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", r"\.[0-9]"),
    Pattern("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]"),
    Pattern("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+"),
)

_EMAIL_LOCAL_PART = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_AT = r"[\[({](?i:at)[\])}]"
_DOT = r"(?: ?[\[({](?i:dot|\.)[\])}] ?|\.)"
# These patterns are tuned for recall and may overlap; the model filters out false positives.
CANDIDATE_PATTERNS = (
    Pattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} ?@ ?{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{0,8}}+",
        "@",
    ),
    Pattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} ?{_AT} ?{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL}){{0,8}}+",
        _AT,
    ),
    Pattern(
        "email",
        rf"{_EMAIL_LOCAL_PART} at {_DOMAIN_LABEL}(?: dot {_DOMAIN_LABEL}){{1,8}}+",
        " dot ",
    ),
    Pattern("ip", r"(?<!\d)\d{1,3}+(?:(?:\[\.\]|\.)\d{1,3}+){3}(?!\d)", r"[.\]][0-9]"),
    Pattern(
        "ip",
        r"(?<![\w:])\p{XDigit}{0,4}+(?::\p{XDigit}{0,4}+){2,7}+(?<![^:]:)(?!\w)",
        ":",
    ),
    Pattern("card", r"(?<!\d)\d{12,19}+(?!\d)", _DIGITS),
    Pattern("card", r"(?<!\d)\d{4}([ .-])\d{4,6}+(?:\1\d{4,5}+){1,2}(?!\d)", _DIGITS),
    Pattern("phone", r"(?<!\d)[+(]{0,2}\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)", _DIGITS),
    Pattern(
        "phone",
        r"(?<!\d)(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        _DIGITS,
    ),
    Pattern(
        "national_id", r"(?<!\d)\d{3}(?:-\d\d-\d{4}|\.\d{3}\.\d{3}-\d\d)(?!\d)", _DIGITS
    ),
    Pattern(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        "[A-Z][0-9]",
    ),
)
# Every pattern needs one of these characters (or " dot "), so a cheap check skips most prose.
_PREFILTER_PATTERN = r"[0-9@:\[({]"

# Context keywords that indicate PII, and those that indicate a non-personal number or address.
_PERSONAL_CUES = (
    "call|phone|tel|mobile|cell|fax|whatsapp|contact|reach|mail|write|card|carte|karte|tarjeta|"
    "visa|amex|paid|ssn|social|cpf|iban|account|ip|login|client|host"
)
_NON_PERSONAL_CUES = (
    "order|invoice|tracking|ticket|serial|isbn|sku|part|ref|version|release|build|section|page|"
    "total|price|population|timestamp|date|time|mac"
)
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_VALUE_MATCH_PATTERNS = (
    r"^[+(]",
    r"^0",
    r"^[3-6]",
    r"::",
    r"^(?:\d{4}[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-]\d{4})(?!\d)",
    r"^(?:(?:19|20)\d\d[ ./-]?)+$",
    r"^[1-9]\d{0,2}(?:[ .]\d{3})+$",
    r"(?:[.\])}] ?| dot )\p{L}{2,6}$",
)
_VALUE_COUNT_PATTERNS = (
    r"\d",
    r"\p{L}",
    " ",
    r"\.",
    "-",
    "/",
    ":",
    r"\(",
    r"\)",
    r"\d+",
)
_LEFT_CONTEXT_PATTERNS = (
    rf"(?i)\b(?:{_PERSONAL_CUES})\b\D*$",
    rf"(?i)\b(?:{_NON_PERSONAL_CUES})\b\D*$",
    r"[\p{L}#/=_$€£]\z",
    r"\d[.,:/-]\z",
    r"[\d)] \z",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^\p{L}",
    r"^[.,:/-]\d",
    r"^ \d",
    r"^ ?(?:[€£]|(?:km|kg|ms|USD|EUR|bytes)\b)",
)
_MAX_FEATURE_VALUE = 63


@dataclass(frozen=True)
class SpanModel:
    """A boosted tree ensemble with Platt scaling parameters and per-kind probability thresholds."""

    forest: list[fitting.Split | float]
    slope: float
    intercept: float
    thresholds: dict[str, float]


def train_span_model(
    train_df: DataFrame,
    precision: float = 0.98,
    sample_rows: int = 50_000,
    num_trees: int = 40,
    max_depth: int = 4,
) -> SpanModel:
    """Train a candidate classifier from ``text`` and ground-truth ``spans`` (``kind, start, end``).

    Uses at most ``sample_rows`` candidates. Those from a quarter of the texts are held out to
    calibrate probabilities and select the lowest threshold per kind that reaches ``precision``.
    A kind that never reaches it, for example on empty input, relies on the strict rules alone.
    """

    def is_exact_match(candidate: Column, span: Column) -> Column:
        return struct(*_span_fields(span)) == struct(*_span_fields(candidate))

    def build_example(candidate: Column) -> Column:
        label = exists("spans", lambda span: is_exact_match(candidate, span))
        return struct(
            xxhash64("text_hash", candidate["pattern"], candidate["start"]).alias(
                "key"
            ),
            (pmod("text_hash", lit(4)) == 0).alias("held_out"),
            candidate["kind"].alias("kind"),
            _extract_features(candidate).alias("features"),
            coalesce(label, lit(False)).alias("label"),
        )

    texts = train_df.select(
        sanitize_utf8(), "spans", xxhash64("text").alias("text_hash")
    )
    examples = texts.select(
        inline(transform(_match_patterns(CANDIDATE_PATTERNS), build_example))
    )
    rows = bounded_sample(checkpoint(examples), "key", sample_rows).collect()
    if not rows:
        return SpanModel([], 0.0, 0.0, {})
    _, held_out, kinds, features, labels = map(np.array, zip(*rows))

    forest = fitting.fit_boosted_trees(
        features[~held_out], labels[~held_out], num_trees, max_depth
    )
    margins = fitting.forest_margins(forest, features[held_out])
    kinds, labels = kinds[held_out], labels[held_out]
    slope, intercept = fitting.fit_calibration(margins[:, None], labels).tolist()
    probs = fitting.sigmoid(slope * margins + intercept)
    thresholds = {
        k: _select_threshold(probs[kinds == k], labels[kinds == k], precision)
        for k in KINDS
    }
    return SpanModel(
        forest, slope, intercept, {k: t for k, t in thresholds.items() if t is not None}
    )


def find_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return ``doc_id, spans`` for every row, including duplicates.

    Each span has ``kind, start, end``, with offsets in code points, and ``chance``, the predicted
    probability, which is null for strict rule matches. The rules take the leftmost non-overlapping
    matches per kind: email addresses, IPv4 addresses, 13 to 19 digits that pass the Luhn check,
    and a plus sign followed by 9 to 15 digits. Rule matches are always kept. An accepted candidate
    is added unless it is nested in another span. Spans are sorted by kind, in ``KINDS`` order, and
    then by position. Null or empty texts have no spans.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    return select_id_and_text(docs).select(
        "doc_id", _detect_spans(model).alias("spans")
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each row's PII spans with placeholders like ``[EMAIL]`` and recompute ``n_chars``."""
    redacted = replace_spans(sanitize_utf8(), _detect_spans(model), placeholder)
    return docs.select(with_text(struct("*"), redacted, docs.columns))


def _detect_spans(model: SpanModel) -> Column:
    def to_span(match: Column, probability: Column) -> Column:
        return struct(*_span_fields(match), probability.cast("double").alias("chance"))

    thresholds = array(
        *(lit(model.thresholds.get(kind)).cast("double") for kind in KINDS)
    )

    def get_kind_index(span: Column) -> Column:
        return array_position(lit(list(KINDS)), span["kind"]).cast("int") - 1

    rule_spans = transform(
        F.filter(_match_patterns(RULES), _passes_rule), lambda m: to_span(m, lit(None))
    )
    scored = transform(
        _match_patterns(CANDIDATE_PATTERNS),
        lambda m: to_span(m, _predict_probability(model, _extract_features(m))),
    )
    accepted = F.filter(scored, lambda s: s["chance"] >= thresholds[get_kind_index(s)])
    spans = drop_nested_spans(
        concat(rule_spans, accepted), keep=lambda s: s["chance"].isNull()
    )
    sorted_spans = sort_spans(
        spans, lambda s: [get_kind_index(s), s["start"], s["end"]]
    )
    text = sanitize_utf8()
    return when(
        text.rlike(_PREFILTER_PATTERN) | text.contains(" dot "), sorted_spans
    ).otherwise(array())


def _match_patterns(patterns: tuple[Pattern, ...]) -> Column:
    return find_matches(sanitize_utf8(), patterns)


def _span_fields(span: Column) -> list[Column]:
    return [
        span["kind"].alias("kind"),
        *(span[field].cast("int").alias(field) for field in ("start", "end")),
    ]


def _passes_rule(match: Column) -> Column:
    kind = match["kind"]
    digits = _extract_digits(match["value"])
    return (
        when(kind == "ip", _is_ipv4(match["value"]))
        .when(kind == "card", length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return F.ascii(when(index % 2 == 1, doubled).otherwise(digit)) - ord("0")

    luhn_values = transform(split(reverse(digits), ""), to_luhn_value)
    return aggregate(luhn_values, lit(0), lambda total, value: total + value) % 10 == 0


def _extract_features(candidate: Column) -> Column:
    """Encode a candidate's format and context as a vector of small non-negative integers."""
    value = candidate["value"]
    features = [
        candidate["pattern"],
        length(value),
        length(regexp_extract(value, r"\d+", 0)),
        length(regexp_extract(value, r"\d+$", 0)),
        _passes_luhn(_extract_digits(value)),
        _is_ipv4(translate(value, "[]", "")),
        *(regexp_count(value, lit(regex)) for regex in _VALUE_COUNT_PATTERNS),
        *(value.rlike(regex) for regex in _VALUE_MATCH_PATTERNS),
        *(candidate["before"].rlike(regex) for regex in _LEFT_CONTEXT_PATTERNS),
        *(candidate["after"].rlike(regex) for regex in _RIGHT_CONTEXT_PATTERNS),
    ]
    feature_vector = array(*(feature.cast("int") for feature in features))
    return transform(feature_vector, lambda x: least(x, lit(_MAX_FEATURE_VALUE)))


def _predict_probability(model: SpanModel, features: Column) -> Column:
    margin = let(
        features, lambda vector: fitting.forest_margin_column(model.forest, vector)
    )
    return 1 / (1 + exp(-(model.slope * margin + model.intercept)))


def _select_threshold(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    """Return the decision threshold for the target precision, or None if it is unreachable.

    It lies midway between the lowest acceptable true positive score and the next lower score.
    """
    neg_scores, score_indices = np.unique(-probs, return_inverse=True)
    tp = np.bincount(score_indices, labels)
    total = np.bincount(score_indices)
    eligible = np.flatnonzero(
        (tp.cumsum() >= precision * total.cumsum()) & (2 * tp >= total)
    )
    if not len(eligible):
        return None
    return float(-np.append(neg_scores, 0)[eligible[-1] : eligible[-1] + 2].mean())
