"""Detect benchmark contamination in training documents using one FM-index per document shard."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_sort,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from nextoffer.llm.batches import (
    ROW_BYTES,
    TokenizedTexts,
    distinct,
    concat_text_bytes,
    list_array,
    owners,
    concat_ranges,
    split_words,
    iter_text_chunks,
    word_windows,
)
from nextoffer.llm.fm_index import FMIndex
from nextoffer.llm.spans import merge_spans
from nextoffer.llm.tables import (
    select_id_and_text,
    deduplicate_by_id,
    sanitize_utf8,
    replace_document_spans,
    exclude_documents,
)
from nextoffer.session import stored

# Words are runs of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DOCUMENT_END, _FIRST_WORD_SYMBOL = 1, 2
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_HITS_SCHEMA = f"doc_id long, n_words long, item_ids array<string>, word_spans {_SPANS_SCHEMA}, spans {_SPANS_SCHEMA}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Match benchmark n-grams and return ``doc_id, n_words, n_hit, item_ids, spans`` per document.

    Searches for every n-gram of ``ngram_size`` words from each ``benchmark`` row (``item_id,
    text``). Shorter items are matched in full, and items with no words are skipped. Matching
    ignores ASCII case and punctuation. ``n_hit`` counts the words covered by any match, ``spans``
    holds the merged matches as code point offsets, and ``item_ids`` lists the distinct matched
    items in lexicographic order. Items with a null id produce matches but are not listed.

    Null text has no words. Rows are deduplicated by ``doc_id``, and null ids are dropped. Texts
    are never shuffled: each task indexes ``shard_bytes`` of text at a time. The benchmark is sized
    and broadcast in blocks of about ``block_bytes``, with one pass over the documents per block.
    Texts are never truncated, extra columns are ignored, and empty input yields empty output.
    """
    texts = deduplicate_by_id(select_id_and_text(docs), "doc_id")
    items = (
        benchmark.select(sanitize_utf8("item_id"), sanitize_utf8())
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = math.ceil(total_bytes / block_bytes)

    if n_blocks <= 1:
        hits = _search(texts, items, ngram_size, shard_bytes)
    else:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_hits = [
            stored(
                _search(texts, items.filter(block_id == i), ngram_size, shard_bytes),
                "hits",
            )
            for i in range(n_blocks)
        ]
        hits = _merge_hits(reduce(DataFrame.union, block_hits))
    n_hit = aggregate(
        "word_spans", lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return hits.select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Deduplicate documents by id and return those with no benchmark match, unchanged."""
    docs = deduplicate_by_id(docs, "doc_id")
    return exclude_documents(
        docs, find_contamination(docs, benchmark, ngram_size).filter("n_hit > 0")
    )


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Deduplicate documents by id and replace each matched benchmark passage with a space."""
    docs = deduplicate_by_id(docs, "doc_id")
    hits = find_contamination(docs, benchmark, ngram_size)
    return replace_document_spans(docs, hits, lambda _: lit(" "))


def _merge_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("doc_id", "n_words").agg(
        array_sort(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
        merge_spans(flatten(collect_list("word_spans"))).alias("word_spans"),
        merge_spans(flatten(collect_list("spans"))).alias("spans"),
    )


def _search(
    texts: DataFrame, items: DataFrame, ngram_size: int, shard_bytes: int
) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _PhraseIndex(broadcast_items.value, ngram_size)
        for shard in iter_text_chunks(batches, shard_bytes):
            yield _search_shard(shard, phrases)

    return texts.mapInArrow(search_partition, _HITS_SCHEMA)


class _PhraseIndex:
    """N-grams of a benchmark block. ``items`` indexes the sorted ``item_ids`` (-1 for null ids)."""

    def __init__(self, block: pa.Table, ngram_size: int):
        self.words = split_words(block["text"].combine_chunks(), _SEPARATORS)
        rows, self.starts, self.lengths = word_windows(self.words, ngram_size)
        self.item_ids = block["item_id"].unique().drop_null().sort()
        self.items = (
            pc.index_in(block["item_id"], self.item_ids).fill_null(-1).to_numpy()[rows]
        )

    def symbols_in(self, shard: TokenizedTexts) -> np.ndarray:
        """Map the block's words to the shard's FM-index symbols, or 0 if out of vocabulary."""
        codes = pc.index_in(self.words.vocabulary, shard.vocabulary).fill_null(
            -_FIRST_WORD_SYMBOL
        )
        return codes.to_numpy()[self.words.codes] + _FIRST_WORD_SYMBOL


def _search_shard(shard: pa.RecordBatch, phrases: _PhraseIndex) -> pa.RecordBatch:
    words = split_words(shard["text"], _SEPARATORS)
    index = FMIndex(
        np.insert(words.codes + _FIRST_WORD_SYMBOL, words.offsets[1:], _DOCUMENT_END)
    )
    first_rows, counts = index.search(
        phrases.symbols_in(words), phrases.starts, phrases.lengths
    )

    # Deduplicate phrases by first row and length so that each is located only once.
    matched = np.flatnonzero(counts)
    dedup_keys = first_rows[matched] << 32 | phrases.lengths[matched]
    _, unique_idx, inverse_idx = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    unique_idx = matched[unique_idx]
    phrase_ids = owners(counts[unique_idx])
    positions = index.locate(concat_ranges(first_rows[unique_idx], counts[unique_idx]))

    doc_starts = words.offsets + np.arange(len(words.offsets))
    doc_idx = np.searchsorted(doc_starts, positions, "right") - 1
    match_starts = positions - doc_idx
    word_spans, spans = _removal_spans(
        shard["text"],
        words,
        match_starts,
        match_starts + phrases.lengths[unique_idx][phrase_ids],
    )
    hit_docs, items = _match_documents_to_items(
        phrase_ids, doc_idx, inverse_idx, phrases.items[matched]
    )
    item_offsets = np.searchsorted(hit_docs, np.arange(len(shard) + 1))
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"],
            "n_words": np.diff(words.offsets),
            "item_ids": list_array(item_offsets, phrases.item_ids.take(items)),
            "word_spans": word_spans,
            "spans": spans,
        }
    )


def _match_documents_to_items(
    phrase_ids: np.ndarray,
    doc_idx: np.ndarray,
    item_phrase_ids: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Join documents to benchmark items on phrase id and return the sorted, distinct pairs."""
    phrase_ids, doc_idx = _distinct_pairs(phrase_ids, doc_idx)
    item_phrase_ids, items = _distinct_pairs(
        item_phrase_ids[items >= 0], items[items >= 0]
    )
    starts = np.searchsorted(item_phrase_ids, phrase_ids)
    counts = np.searchsorted(item_phrase_ids, phrase_ids, "right") - starts
    return _distinct_pairs(
        np.repeat(doc_idx, counts), items[concat_ranges(starts, counts)]
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct(first.astype(np.int64) << 32 | second), 2**32)


def _removal_spans(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Merge overlapping word ranges and return them per text as word and code point offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    offsets = np.searchsorted(starts, words.offsets)
    doc_idx = owners(np.diff(offsets))

    data, text_starts = concat_text_bytes(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [words.starts[starts], words.ends[ends - 1], text_starts[doc_idx]]
    )
    char_offsets = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    def build_span_lists(bounds: np.ndarray) -> pa.Array:
        spans = pa.StructArray.from_arrays(
            list(bounds.astype(np.int32)), ["start", "end"]
        )
        return list_array(offsets, spans)

    word_bounds = np.stack([starts, ends]) - words.offsets[doc_idx]
    return build_span_lists(word_bounds), build_span_lists(
        char_offsets[:2] - char_offsets[2]
    )
