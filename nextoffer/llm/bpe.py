"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark task."""

import base64
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nextoffer.llm.batches import (
    concat_text_bytes,
    list_array,
    owners,
    chunk_ranges,
    concat_ranges,
    iter_text_chunks,
)
from nextoffer.llm.tables import select_id_and_text

# Pre-tokenizer: contractions; letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The recursive CTE runs one iteration per merge, so its cost is quadratic in word length.
MAX_SQL_WORD_LENGTH = 256
_CHUNK_BYTES = 512 * 1024
_QUERY_ROWS = 100_000
_CACHE_BYTES = 8 * 2**20

# Each row holds one token of a word and the next token. Merging a pair drops its left row, writes
# the merged token to its right row, and updates the previous row. A word is finished when it has
# no mergeable pair.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE state(word, pos, token, following, finished) AS (
    SELECT word, pos, token, following, false FROM letters
    UNION ALL (
        WITH best AS (
            SELECT word, min(merged::BIGINT << 16 | pos) AS choice
            FROM state LEFT JOIN merges ON token = head AND following = tail
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 16)::INT AS merged, (choice & 65535)::INT AS place FROM best
        )
        SELECT word,
               CASE WHEN pos > place THEN pos - 1 ELSE pos END,
               CASE WHEN pos = place + 1 THEN merged ELSE token END,
               CASE WHEN pos = place - 1 THEN merged ELSE following END,
               place IS NULL
        FROM state JOIN chosen USING (word)
        WHERE pos IS DISTINCT FROM place
    )
)
SELECT word, token FROM state WHERE finished ORDER BY word, pos
"""

JOIN_PIECES_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY pos)) AS bytes, count(*) AS known
FROM tokens JOIN pieces USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    def tables(self) -> tuple[pa.Table, pa.Table]:
        """Return the piece table and the merge table of all token pairs that form another token."""
        ranks = self.ranks
        merges = [
            (ranks[piece[:split_at]], ranks[piece[split_at:]], rank)
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ranks and piece[split_at:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        pieces = {
            "token": pa.array(ranks.values(), pa.int32()),
            "piece": pa.array(list(ranks)),
        }
        return pa.table(pieces), pa.table(list(columns), ["head", "tail", "merged"])


def load_vocabulary(name: str, directory: str | None = None) -> Vocabulary:
    """Load a file of base64 tokens and ranks from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name), "rb"
    ) as vocab_file:
        entries = [line.split() for line in vocab_file if line.strip()]
    return Vocabulary({base64.b64decode(piece): int(rank) for piece, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize each row, including duplicates, and return ``doc_id, token_ids``.

    A word in the vocabulary becomes a single token. For other words, the leftmost lowest-ranked
    pair is merged until no merge applies. There are no special tokens. ``decode_again`` adds the
    same ``decoded`` column as ``decode`` without a second round trip to Python. No shuffle occurs.

    Null text yields no tokens. Texts are never truncated, extra columns are ignored, and empty
    input yields empty output.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(vocabulary.tables())
    pattern = vocabulary.pattern

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(*broadcast_tables.value) as database:
            encoder = _Encoder(database, *broadcast_tables.value, pattern)
            for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
                columns = {
                    "doc_id": chunk["doc_id"],
                    "token_ids": encoder.encode(chunk["text"]),
                }
                if decode_again:
                    columns["decoded"] = _decode(database, columns["token_ids"])
                yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + ", decoded binary" * decode_again
    return select_id_and_text(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` to bytes and return ``doc_id, decoded``.

    A null list is treated as empty. A list containing a null or unknown id decodes to null.
    """
    broadcast_tables = encoded.sparkSession.sparkContext.broadcast(vocabulary.tables())

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(*broadcast_tables.value) as database:
            for batch in batches:
                decoded = _decode(database, batch["token_ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = encoded.select(
        col("doc_id").cast("long"), col("token_ids").cast("array<int>")
    )
    return ids.mapInArrow(decode_partition, "doc_id long, decoded binary")


def _connect(pieces: pa.Table, merges: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open a single-threaded, in-memory database for one task, with disk spilling disabled."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.execute("SET enable_progress_bar = false")
    database.from_arrow(pieces).select("token, hex(piece) AS hex").create("pieces")
    database.from_arrow(merges).create("merges")
    return database


def _decode(database: duckdb.DuckDBPyConnection, token_ids: pa.ListArray) -> pa.Array:
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    decoded = [None if length else b"" for length in lengths]
    for start, stop in chunk_ranges(lengths, _QUERY_ROWS):
        tokens = token_ids[start:stop].flatten()
        text_ids = (owners(lengths[start:stop]) + start).astype(np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        database.register(
            "tokens", pa.table({"text": text_ids, "pos": positions, "token": tokens})
        )
        for text_id, data, n_matched in database.execute(JOIN_PIECES_SQL).fetchall():
            if n_matched == lengths[text_id]:
                decoded[text_id] = data
    return pa.array(decoded, pa.binary())


class _Encoder:
    """Per-partition BPE encoder that caches the tokens of each word until the cache is full."""

    def __init__(
        self,
        database: duckdb.DuckDBPyConnection,
        pieces: pa.Table,
        merges: pa.Table,
        pattern: str,
    ):
        self._database = database
        self._merges = merges
        self._pattern = regex.compile(pattern)
        self._merge_lookup = None
        tokens = pieces["token"].to_numpy()
        self._words = pieces["piece"].combine_chunks()
        self._tokens = list_array(np.arange(len(tokens) + 1), tokens)
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_tokens = tokens[pc.index_in(single_bytes, self._words).to_numpy()]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        splits = [
            self._pattern.findall(text or "", concurrent=False)
            for text in texts.to_pylist()
        ]
        words = pa.array(splits, pa.list_(pa.string()))
        dict_encoded = words.values.cast(pa.binary()).dictionary_encode()
        tokens = self._tokens_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return list_array(
            tokens.offsets.to_numpy()[words.offsets.to_numpy()], tokens.values
        )

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        # Arrow builds a hash table of the second argument on every call, so pass the smaller there.
        matches = pc.index_in(self._words, words)
        indices = np.full(len(words), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_cache_miss = indices < 0
        new_words = words.filter(is_cache_miss)
        indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        tokens = pa.concat_arrays([self._tokens, self._contract(new_words)])
        if self._words.nbytes + self._tokens.nbytes < _CACHE_BYTES:
            self._words, self._tokens = (
                pa.concat_arrays([self._words, new_words]),
                tokens,
            )
        return tokens.take(indices)

    def _contract(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        is_too_long = lengths > MAX_SQL_WORD_LENGTH
        short_idx = np.flatnonzero(~is_too_long)
        long_idx = np.flatnonzero(is_too_long)
        chunks = [
            self._contract_in_sql(words.take(short_idx[start:stop]))
            for start, stop in chunk_ranges(lengths[short_idx], _QUERY_ROWS)
        ]
        heap_tokens = [
            self._contract_with_heap(word) for word in words.take(long_idx).to_pylist()
        ]
        chunks.append(pa.array(heap_tokens, pa.list_(pa.int32())))
        return pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([short_idx, long_idx]))
        )

    def _contract_in_sql(self, words: pa.Array) -> pa.ListArray:
        data, offsets = concat_text_bytes(words)
        lengths = np.diff(offsets)
        tokens = self._byte_tokens[data]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        columns = {
            "word": owners(lengths).astype(np.int32),
            "pos": concat_ranges(np.zeros_like(lengths), lengths).astype(np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        self._database.register("letters", pa.table(columns))
        result = self._database.execute(CONTRACT_PAIRS_SQL).fetchnumpy()
        token_offsets = np.searchsorted(result["word"], np.arange(len(words) + 1))
        return list_array(token_offsets, result["token"])

    def _contract_with_heap(self, word: bytes) -> list[int]:
        """Apply the same merges as the SQL query in O(n log n), for words too long for the CTE."""
        if self._merge_lookup is None:
            heads, tails, merged = (
                column.to_pylist() for column in self._merges.columns
            )
            self._merge_lookup = dict(zip(zip(heads, tails), merged))
        merges = self._merge_lookup
        tokens = [
            None,
            *self._byte_tokens[np.frombuffer(word, np.uint8)].tolist(),
            None,
        ]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))

        def get_rank(pos: int) -> int | None:
            return merges.get((tokens[pos], tokens[next_pos[pos]]))

        heap = [
            (get_rank(pos), pos)
            for pos in range(len(word))
            if get_rank(pos) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = rank, None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for changed_pos in (prev_pos[pos], pos):
                if get_rank(changed_pos) is not None:
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [token for token in tokens if token is not None]
