import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size

from nextoffer.llm import minhash, tiles
from nextoffer.llm.batches import split_words
from nextoffer.llm.minhash import drop_near_duplicates, near_duplicates
from nextoffer.llm.tiles import find_components, find_components_within_groups
from tests.llm.support import (
    documents,
    lower_ascii,
    generate_random_words,
    find_connected_components,
)
from tests.support import assert_rows_equal, create_df


def brute_force_deduplicate(texts, shingle_size):
    def get_shingles(text):
        words = re.findall(r"[^ \t-\r]+", lower_ascii(text))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        return {tuple(words[start : start + shingle_size]) for start in starts}

    shingles = dict(enumerate(map(get_shingles, texts)))
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return [(i, len(shingles[i]), components[i], components[i] == i) for i in shingles]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for replacement in generate_random_words(rng, num_edits):
        words[rng.randrange(len(words))] = replacement
    return words


def generate_near_threshold_corpus(max_edits):
    rng, texts = random.Random(5), []
    for cluster_size in (2, 3, 5, 8, 70):
        original = generate_random_words(rng, 100)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(cluster_size)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], max_edits // 2))
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


EDGE_CASE_TEXTS = [
    *[
        None,
        None,
        "",
        "",
        " \n",
        "one",
        "ONE\t",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a b a b",
        "b a b",
    ],
    *["p q r s t u", "p q r s t", "v w x y z", "v w x y"],
]


def test_bigram_deduplication_matches_brute_force_on_edge_cases_and_long_texts(spark):
    long_doc = generate_random_words(random.Random(1), 150_000)
    shared_prefix_doc = long_doc[:100_000] + generate_random_words(
        random.Random(2), 50_000
    )
    texts = [
        *generate_near_threshold_corpus(7),
        *EDGE_CASE_TEXTS,
        *map(" ".join, (long_doc, long_doc[9:], shared_prefix_doc)),
    ]
    assert_rows_equal(
        near_duplicates(documents(spark, texts), 2), brute_force_deduplicate(texts, 2)
    )


def test_splitting_groups_into_blocks_preserves_matches(
    spark, monkeypatch, nothing_broadcast
):
    monkeypatch.setattr(minhash, "_BLOCK_SKETCHES", 4)
    monkeypatch.setattr(minhash, "_BLOCK_TEXTS", 4)
    texts = generate_near_threshold_corpus(3) + EDGE_CASE_TEXTS
    assert_rows_equal(
        near_duplicates(documents(spark, texts)), brute_force_deduplicate(texts, 5)
    )


def generate_templated_docs(rng, template, suffix_lengths):
    return [template + generate_random_words(rng, length) for length in suffix_lengths]


@pytest.fixture
def shipped_texts(monkeypatch):
    """Record the number of texts sent to tiles in each comparison, with a block size of about 8."""
    counts, original_map_tiles = [], tiles.map_tiles

    def map_tiles_spy(tiled_df, *args):
        if "text" in tiled_df.columns:
            counts.append(tiled_df.select(explode("tiles")).count())
        return original_map_tiles(tiled_df, *args)

    monkeypatch.setattr(minhash, "_BLOCK_TEXTS", 8)
    monkeypatch.setattr(tiles, "map_tiles", map_tiles_spy)
    return counts


def test_deduplicates_templated_pages_without_all_pairs_comparison(
    spark, shipped_texts
):
    rng = random.Random(6)
    pages = generate_templated_docs(
        rng, generate_random_words(rng, 100), rng.choices(range(14, 30), k=400)
    )
    pages += [apply_random_edits(rng, page, rng.randint(1, 3)) for page in pages[:30]]
    texts = [" ".join(page) for page in pages]
    expected = brute_force_deduplicate(texts, 5)
    assert 15 < sum(not is_kept for *_, is_kept in expected) < 30
    assert_rows_equal(near_duplicates(documents(spark, texts)), expected)
    assert sum(shipped_texts) < 6 * len(texts)


def test_template_only_page_connects_templated_pages_in_one_pass(spark, shipped_texts):
    rng = random.Random(7)
    pages = generate_templated_docs(
        rng, generate_random_words(rng, 100), [*[20] * 200, 0]
    )
    texts = [" ".join(page) for page in pages]
    assert_rows_equal(
        near_duplicates(documents(spark, texts)), brute_force_deduplicate(texts, 5)
    )
    assert len(shipped_texts) == 1


def test_every_similar_pair_shares_a_prefix_shingle(spark, nothing_broadcast):
    rng = random.Random(8)
    sets = [set(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(250)]
    texts_df = documents(spark, [" ".join(words) for words in sets]).select(
        "doc_id", "text"
    )
    groups = [set() for _ in sets]
    for group, doc_id in minhash._group_by_prefix_shingles(
        spark.range(len(sets)), texts_df, 1, 80
    ).collect():
        groups[doc_id].add(group)
    pairs = combinations(range(len(sets)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 500 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = documents(
        spark, [(7, "a b"), (7, "a b"), (9, "A  b"), (3, None), (None, "no id")]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), [docs_df.collect()[i] for i in (0, 3)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.97])
def test_odd_sketches_estimate_high_similarities(similarity):
    overlap = round(600 * 2 * similarity / (1 + similarity))
    texts = [
        " ".join(f"w{pair}-{i}" for i in range(start, start + 600))
        for pair in range(200)
        for start in (0, 600 - overlap)
    ]
    samples = minhash._minhash_samples(split_words(pa.array(texts), b" "), 1)
    sketches = minhash._odd_sketches(samples)
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = 1 + minhash.SKETCH_BITS / 4 / minhash.SAMPLES * np.log(
        1 - 2 * hamming_distances / minhash.SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.007)
    assert (
        estimates.std() < 1.4 * (similarity * (1 - similarity) / minhash.SAMPLES) ** 0.5
    )
    assert hamming_distances.max() <= minhash.max_hamming_distance(similarity)


def test_large_group_is_merged_without_comparing_all_block_pairs(spark):
    assignment_counts = []

    def attach_spy(tiled_df):
        assignment_counts.append(tiled_df.agg(F.sum(size("tiles"))).first()[0])
        return tiled_df

    members_df = spark.range(3000).select(
        lit(0).alias("group"), "id", lit(1).alias("weight")
    )
    result_df = find_components_within_groups(
        members_df, attach_spy, lambda _: lambda a, b: a < b, block_weight=100
    )
    assert_rows_equal(result_df, [(i, 0) for i in range(1, 3000)])
    assert sum(assignment_counts) < 2 * 3000


@pytest.mark.parametrize("partitions", ["8", "1"], ids=["in passes", "in one step"])
def test_finds_connected_components_of_long_chains(
    spark, configure, many_partitions, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    ids = random.Random(3).sample(range(-50, 50), 24)
    edges = [
        (max(pair), min(pair)) for i, pair in enumerate(zip(ids, ids[1:])) if i != 9
    ]
    expected = [
        (i, root)
        for i, root in find_connected_components(ids, edges).items()
        if i != root
    ]
    assert_rows_equal(
        find_components(create_df(spark, edges * 2, "high long, low long")), expected
    )


def test_no_single_task_receives_all_edges(
    spark, configure, many_partitions, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    original_contract = tiles._contract
    tasks_with_all_edges = spark.sparkContext.accumulator(0)

    def contract_spy(batches):
        batches = list(batches)
        tasks_with_all_edges.add(int(sum(map(len, batches)) == 399))
        return original_contract(iter(batches))

    monkeypatch.setattr(tiles, "_contract", contract_spy)
    edges_df = spark.range(1, 400).selectExpr("id AS high", "id DIV 20 AS low")
    assert_rows_equal(find_components(edges_df), [(i, 0) for i in range(1, 400)])
    assert tasks_with_all_edges.value == 0
