"""Small synthetic corpora and pure-Python reference implementations for operator tests."""

import random
import string

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id group label row spans count score key keys high low weight page block host path rule lines "
    "digest bands known tiles copies warc_type _salt _hot"
).split()
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df):
    """Add columns with conflicting names, which must not break an operator or leak into it."""
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def documents(spark, texts, langs=None):
    """Create a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (doc_id, text, langs and langs[i], None, text and len(text) or 0)
        for i, (doc_id, text) in enumerate(pairs)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(create_df(spark, rows, schema))


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def generate_random_texts(fragments, texts, max_fragments, seed=0):
    """Generate ``texts`` strings, each concatenating 1 to ``max_fragments`` random fragments."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(texts)
    ]


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def find_connected_components(ids, edges):
    """Map each ID to its component by propagating the minimum label until convergence."""
    labels, changed = {i: i for i in ids}, True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
