import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nextoffer.llm import language, queries
from nextoffer.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.support import documents, generate_random_words
from tests.support import assert_rows_equal, collect_as_dict


def count_ngrams(text):
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        " ".join(generate_random_words(rng, 200, alphabet))
        for alphabet in ("abcde", "жзийк")
    ]
    return train_language_model(
        documents(spark, [*texts, None, "ab"], ["aa", "zz", "yy", None])
    )


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    labelled = [("Aba céb", "x"), ("ba ba", "x"), ("céc 🙂b", "y")]
    counts = {lang: Counter() for _, lang in labelled}
    for text, lang in labelled:
        counts[lang] += count_ngrams(text)
    vocabulary = counts["x"] | counts["y"]

    def compute_joint(text, lang, prior):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        known_ngrams = {
            ngram: n for ngram, n in count_ngrams(text).items() if ngram in vocabulary
        }
        log_likelihood = sum(
            n * math.log((counts[lang][ngram] + 0.1) / total)
            for ngram, n in known_ngrams.items()
        )
        return prior * math.exp(log_likelihood / 4)

    texts, expected = ["b", "CÉ", "ab 🙂", "q"], []
    for doc_id, text in enumerate(texts):
        probs = {
            "x": compute_joint(text, "x", 2 / 3),
            "y": compute_joint(text, "y", 1 / 3),
        }
        best = max(probs, key=probs.get)
        # The log-likelihood matrix is stored in single precision.
        expected.append(
            (doc_id, best, pytest.approx(probs[best] / sum(probs.values()), 1e-6))
        )
    model = train_language_model(documents(spark, *map(list, zip(*labelled))))
    assert (
        sorted(identify_languages(documents(spark, texts), model).collect()) == expected
    )


def test_accuracy_on_held_out_documents(spark, data_root):
    predicted = queries.language_id(spark, f"{data_root}/sf0.01").filter(
        "held_out AND score > 0"
    )
    labels = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    matches = (
        predicted.join(labels, "doc_id")
        .select(col("lang") == col("lang_pred"))
        .collect()
    )
    assert len(matches) > 200 and sum(correct for (correct,) in matches) >= 0.99 * len(
        matches
    )


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    texts = [
        None,
        "",
        "12 %",
        "abc " * 50_000 + "жзий " * 150_000,
        (4, "abe"),
        (4, "abe"),
        (None, "ж"),
    ]
    predictions = identify_languages(documents(spark, texts), model)
    assert model.languages == ["aa", "zz"]
    assert_rows_equal(
        predictions.select("doc_id", "lang_pred", F.round("score")),
        [
            *[(i, "und", 0.0) for i in range(3)],
            (3, "zz", 1.0),
            *[(4, "aa", 1.0)] * 2,
            (None, "zz", 1.0),
        ],
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    duplicate_docs = documents(spark, ["same", "same"], ["b", "a"])
    predictions = identify_languages(
        duplicate_docs, train_language_model(duplicate_docs)
    )
    assert_rows_equal(predictions, [(0, "a", 0.5), (1, "a", 0.5)])


def test_filtering_keeps_rows_unchanged(spark, model):
    docs = documents(spark, ["abc cab", "7", None, "q"])
    assert_rows_equal(
        filter_by_language_score(docs, model, min_score=0.9), docs.take(1)
    )
    assert set(
        collect_as_dict(
            filter_by_language_score(docs, model, min_score=0), "doc_id", "text"
        )
    ) == {0, 3}


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    docs = documents(spark, ["text", "7"])
    empty_model = train_language_model(docs)
    assert_rows_equal(
        identify_languages(docs, empty_model), [(0, "und", 0.0), (1, "und", 0.0)]
    )
    assert_rows_equal(filter_by_language_score(docs, empty_model), docs.take(1))
    assert identify_languages(documents(spark, []), model).collect() == []


def test_model_size_is_bounded_with_many_languages(spark):
    letters = [chr(0x4E00 + offset) for offset in range(300)]
    docs = documents(spark, [letter * 9 for letter in letters], letters)
    model = train_language_model(docs)
    assert model.log_likelihoods.size <= language.MODEL_CELLS
    assert collect_as_dict(
        identify_languages(docs, model), "doc_id", "lang_pred"
    ) == dict(enumerate(letters))
