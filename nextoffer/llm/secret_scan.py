"""Secret detection in text, using rules for known formats and randomness tests for other tokens.

Implemented entirely in Spark SQL. Detection reads the texts once and never shuffles them.
"""

import json
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    floor,
    from_json,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    struct,
    transform,
    xxhash64,
)

from nextoffer.llm.randomness import run_randomness_tests
from nextoffer.llm.spans import (
    Pattern,
    find_matches,
    let,
    drop_nested_spans,
    placeholder,
    sort_spans,
)
from nextoffer.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    replace_document_spans,
)
from nextoffer.session import stored

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")
RULES = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]++""",
        "[:=]",
    ),
    Pattern("access", "AKIA[A-Z0-9]{16,}+", "AKIA"),
    Pattern("hex", "[0-9a-f]{24,}+", "[0-9a-f]{24}"),
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
# Candidates are runs of 16 or more encoding symbols that mix letters and digits, or have a
# lowercase letter followed by an uppercase one. Plain words and plain numbers are excluded.
_SYMBOL = "[A-Za-z0-9+/_-]"
_MIXED = "[0-9][+/_-]*+[A-Za-z]|[A-Za-z][+/_-]*+[0-9]|[a-z][A-Z]"
CANDIDATE_PATTERN = Pattern(
    "random",
    f"(?<!{_SYMBOL})(?={_SYMBOL}{{16}})(?={_SYMBOL}*?(?:{_MIXED})){_SYMBOL}++",
    _MIXED,
)
# Candidate p-value cutoffs. Tokens at or above the highest are always treated as random.
CUTOFFS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id, spans`` for every row, including duplicates.

    Each span has ``kind, start, end``, with offsets in code points, and a ``p_value`` if it came
    from the randomness tests. Each rule takes its leftmost non-overlapping matches: a full
    assignment of six or more characters to a name like ``password``, a cloud access key, or 24 or
    more hexadecimal digits. Rule-based spans are always kept. A ``random`` token is added if it
    meets the cutoff for its encoding and length and is not nested in a rule-based span. Spans are
    sorted by start, then kind. Null or empty text has no spans.

    Cutoffs are computed from the distinct candidates in the corpus, so duplicated texts or passages
    do not affect the spans; see ``choose_cutoff``.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    text = col("text")
    rule_spans = transform(
        F.filter(find_matches(text, RULES), _passes_rule), _make_rule_span
    )
    scored_spans = transform(find_matches(text, [CANDIDATE_PATTERN]), _make_scored_span)
    scanned = select_id_and_text(docs).select(
        "doc_id", rule_spans.alias("known"), scored_spans.alias("tested")
    )
    scanned = stored(scanned, "secret-candidates")

    cutoffs = _choose_stratum_cutoffs(
        scanned.select(inline("tested")), false_discovery_rate
    )
    cutoffs = from_json(lit(json.dumps(cutoffs)), "map<string, double>")
    random_spans = F.filter(
        "tested", lambda span: span["p_value"] >= cutoffs[span["stratum"]]
    )
    random_spans = transform(
        random_spans, lambda span: span.dropFields("stratum", "digest")
    )
    secret_spans = drop_nested_spans(
        concat("known", random_spans), keep=lambda span: span["p_value"].isNull()
    )
    sorted_spans = sort_spans(
        secret_spans,
        lambda s: [s["start"], array_position(lit(list(KINDS)), s["kind"])],
    )
    return scanned.select("doc_id", sorted_spans.alias("spans"))


def redact_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Deduplicate documents by ID and replace each secret with a placeholder like ``[HEX]``."""
    docs = deduplicate_by_id(docs, "doc_id")
    return replace_document_spans(
        docs, find_secrets(docs, false_discovery_rate), placeholder
    )


def choose_cutoff(counts: dict[float, int], false_discovery_rate: float) -> float:
    """Return the lowest p-value cutoff that meets the target false discovery rate.

    ``counts`` is a histogram of distinct tokens, with ``CUTOFFS`` as the lower bin edges. Random
    tokens have uniform p-values, so their total is estimated from the highest bin, as in
    Storey (2002); any excess closer to 0 counts as false discoveries. A sampling error margin is
    added to the estimate so that noise does not determine the cutoff for small strata.
    """
    top_bin_count = counts.get(CUTOFFS[-1], 0)
    estimated_random_count = (
        top_bin_count + 2 * math.sqrt(top_bin_count * CUTOFFS[-1]) + 1
    ) / (1 - CUTOFFS[-1])
    for cutoff in CUTOFFS:
        reported_count = sum(
            count for bin_edge, count in counts.items() if bin_edge >= cutoff
        )
        if (
            reported_count - estimated_random_count * (1 - cutoff)
            <= false_discovery_rate * reported_count
        ):
            return cutoff
    return CUTOFFS[-1]


def _choose_stratum_cutoffs(
    candidates: DataFrame, false_discovery_rate: float
) -> dict[str, float]:
    """Choose a cutoff per stratum from a collected histogram of at most a few thousand rows."""
    bin_edge = array_max(
        F.filter(lit(list(CUTOFFS)), lambda cutoff: cutoff <= col("p_value"))
    )
    # Deduplicate tokens: repeats share a p-value and would skew the histogram like non-random text.
    tokens = (
        candidates.select("stratum", bin_edge.alias("level"), "digest")
        .dropna()
        .distinct()
    )
    histogram = tokens.groupBy("stratum", "level").count()
    counts_by_stratum = defaultdict(dict)
    for stratum, cutoff, count in histogram.collect():
        counts_by_stratum[stratum][cutoff] = count
    return {
        name: choose_cutoff(counts, false_discovery_rate)
        for name, counts in counts_by_stratum.items()
    }


def _passes_rule(match: Column) -> Column:
    assigned_value = regexp_extract(match["value"], r"""[:=] *+["']?(.*)""", 1)
    return (match["kind"] != "assign") | (
        length(assigned_value) >= _MIN_ASSIGNED_VALUE_LENGTH
    )


def _make_span(match: Column, p_value: Column) -> Column:
    fields = (match[name].alias(name) for name in ("kind", "start", "end"))
    return struct(*fields, p_value.alias("p_value"))


def _make_rule_span(match: Column) -> Column:
    return _make_span(match, lit(None).cast("double"))


def _make_scored_span(match: Column) -> Column:
    # Statistical power grows with token length, so stratify by length (two buckets per doubling).
    length_bucket = floor(2 * log2(match["end"] - match["start"]))
    return let(
        run_randomness_tests(match["value"]),
        lambda result: (
            _make_span(match, result["p_value"])
            .withField(
                "stratum",
                concat(result["encoding"], lit("/"), length_bucket.cast("string")),
            )
            .withField("digest", xxhash64(match["value"]))
        ),
    )
