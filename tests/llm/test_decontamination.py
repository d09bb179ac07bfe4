import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextoffer.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_passages,
)
from nextoffer.llm.fm_index import FMIndex
from tests.llm.support import (
    documents,
    generate_random_texts,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXT_FRAGMENTS = ["a ", "A,", "b ", "é ", "É-", "🙂1\n", "c_"]


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )


def brute_force_contamination(doc_id, text, items, ngram_size):
    matches = list(WORD_PATTERN.finditer(lower_ascii(text)))
    words = [match[0] for match in matches]
    occurrences = set()
    item_ids = set()
    for item_id, item in items:
        item_words = WORD_PATTERN.findall(lower_ascii(item))
        size = min(ngram_size, len(item_words))
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        hits = {
            (i, i + size) for i in range(len(words)) if words[i : i + size] in ngrams
        }
        occurrences |= hits
        item_ids |= {str(item_id)} if hits and item_id is not None else set()
    merged = []
    for start, end in sorted(occurrences):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    spans = [(matches[start].start(), matches[end - 1].end()) for start, end in merged]
    return (
        doc_id,
        len(words),
        sum(end - start for start, end in merged),
        sorted(item_ids),
        spans,
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 5), max_size=200),
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(suffix, pattern):
    sequence = [1, 2, 3, 4, 5, *suffix, *suffix]
    index = FMIndex(np.array(sequence))
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 999, "block_bytes": 600}], ids=["whole", "cut"]
)
def test_find_contamination_matches_brute_force(spark, sizes):
    items = list(enumerate(generate_random_texts(TEXT_FRAGMENTS, 12, 9, seed=3)))
    items += [
        (20, None),
        (21, "?!"),
        (None, "z"),
        (9, "b b b b b"),
        items[0],
        (100, items[1][1]),
    ]
    texts = [
        None,
        "",
        "...",
        "z y Z",
        "b b",
        "b b b",
        *generate_random_texts(TEXT_FRAGMENTS, 150, 40),
    ]
    result = find_contamination(
        documents(spark, texts), create_benchmark_df(spark, items), 5, **sizes
    )
    assert sorted(result.collect()) == [
        brute_force_contamination(i, text, items, 5) for i, text in enumerate(texts)
    ]


def test_searches_long_repetitive_text_without_truncation(spark):
    benchmark = create_benchmark_df(spark, [(1, "a " * 9 + "end"), (2, "b " * 12)])
    docs = documents(spark, ["a " * 200_000 + "end", "b " * 50_000])
    expected = [
        (0, 200_001, 10, ["1"], [(399_982, 400_003)]),
        (1, 50_000, 50_000, ["2"], [(0, 99_999)]),
    ]
    assert sorted(find_contamination(docs, benchmark).collect()) == expected


def test_removes_contaminated_documents_or_passages_and_keeps_clean_rows(
    spark, nothing_broadcast
):
    benchmark = create_benchmark_df(spark, [(1, "one two three")])
    docs = documents(
        spark,
        ["🙂 One, two; three! Rest", "one two", None, (1, "one two"), (None, "x")],
    )
    assert_rows_equal(drop_contaminated(docs, benchmark), docs.collect()[1:3])
    expected = documents(spark, ["🙂  ! Rest", "one two", None]).collect()
    assert_rows_equal(remove_passages(docs, benchmark), expected)


def test_handles_empty_inputs(spark):
    docs = documents(spark, ["a b"])
    benchmark = create_benchmark_df(spark, [(1, "a")])
    assert_rows_equal(
        find_contamination(docs, create_benchmark_df(spark, [])), [(0, 2, 0, [], [])]
    )
    assert_rows_equal(
        find_contamination(documents(spark, [None]), benchmark), [(0, 0, 0, [], [])]
    )
    assert find_contamination(documents(spark, []), benchmark).collect() == []
