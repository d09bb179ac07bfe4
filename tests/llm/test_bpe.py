import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from nextoffer.llm import bpe
from nextoffer.llm.queries import VOCABULARY_FILE
from tests.llm.support import documents, generate_random_texts
from tests.support import assert_rows_equal, collect_as_dict, create_df


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(VOCABULARY_FILE)


def assert_matches_tiktoken(spark, vocabulary, texts):
    reference = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    rows = sorted(
        bpe.encode(documents(spark, texts), vocabulary, decode_again=True).collect()
    )
    texts = [text or "" for text in texts]
    assert [row.token_ids for row in rows] == [
        reference.encode_ordinary(text) for text in texts
    ]
    assert [row.decoded for row in rows] == [text.encode() for text in texts]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    fragments = [
        *"  \n\t\r\x00\x1c\x85\xa0\u2003\ufeff'’.é漢🙂٣½",
        "'s",
        "'LL",
        "the",
        "aa",
        "123",
        "e\u0301",
    ]
    texts = [
        None,
        "",
        "<|endoftext|>",
        "same",
        "same",
        *generate_random_texts(fragments, 600, 30),
    ]
    assert_matches_tiktoken(spark, vocabulary, texts)


def test_long_texts_and_words_match_tiktoken(spark, vocabulary):
    limit = bpe.MAX_SQL_WORD_LENGTH
    letters = "".join(random.Random(1).choices("etaoin漢", k=20_000))
    texts = [
        "a" * limit,
        "a" * (limit + 1),
        "=" * 20_001,
        letters,
        "many small words " * 150_000,
    ]
    assert_matches_tiktoken(spark, vocabulary, texts)


def test_ties_merge_leftmost_pair_with_shuffled_ranks(spark):
    rng = random.Random(2)
    subwords = sorted(
        {"".join(rng.choices("ab", k=rng.randint(2, 5))) for _ in range(60)}
    )
    rng.shuffle(subwords)
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *(subword.encode() for subword in subwords),
    ]
    vocab = bpe.Vocabulary({token: rank for rank, token in enumerate(tokens)})
    assert_matches_tiktoken(
        spark,
        vocab,
        [*generate_random_texts("aab", 300, 30), *generate_random_texts("aab", 5, 900)],
    )


def test_decodes_valid_ids_and_returns_null_for_unknown_ids(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    ff_id = vocabulary.ranks[b"\xff"]
    sequences = [[a_id, ff_id, a_id], [], None, [a_id, -1], [a_id, None]]
    encoded = create_df(
        spark, list(enumerate(sequences)), "doc_id long, token_ids array<long>"
    )
    decoded = collect_as_dict(bpe.decode(encoded, vocabulary), "doc_id", "decoded")
    assert decoded == {0: b"a\xffa", 1: b"", 2: b"", 3: None, 4: None}


def test_handles_invalid_utf8_duplicate_rows_and_empty_input(spark, vocabulary):
    # Synthetic test data with deliberately invalid UTF-8.
    docs = documents(spark, [(1, ""), (1, "")]).withColumn(
        "text", lit(b"a\xff").cast("string")
    )
    decoded = bpe.encode(docs, vocabulary, decode_again=True).select(
        "doc_id", "decoded"
    )
    assert_rows_equal(decoded, [(1, "a\ufffd".encode())] * 2)
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
