"""Find near-duplicate embeddings: retrieve by learned binary codes, then verify by exact cosine."""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from nextoffer.llm.batches import (
    binary_to_matrix,
    matrix_to_binary,
    list_array,
    run_start_mask,
)
from nextoffer.llm.quantisation import Quantiser, fit_quantiser, table_keys
from nextoffer.llm.tables import bounded_sample, deduplicate_by_id
from nextoffer.llm.tiles import (
    find_components,
    map_tiles,
    non_core_pair_tiles,
    union_components,
)
from nextoffer.operators.joins import lookup_join
from nextoffer.session import stored

_BUCKET_VECTORS = 128
_BLOCK_VECTORS = 1024
_FEWEST_BITS = 4
_SAMPLED_PER_CROWD = 8
_NO_CROWD = -1
_ROUNDING_MARGIN = 1e-9
_SHORTLISTED = "id long, code binary, crowd long, table int, tile long, side byte"
_FOUND = "high long, low long, links long"
_QUERY_BLOCK_BYTES = 16 * 2**20


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    cosine: float = 0.95,
    recall: float = 0.995,
    sample_rows: int = 8_192,
) -> DataFrame:
    """Group near-duplicate ``vec_id, embedding`` rows into connected components.

    Returns ``vec_id, n_links, component_id, kept`` per vector. ``component_id`` is the smallest id
    in the component, and that vector is marked ``kept``.

    Candidates are vectors whose binary codes share a substring and are close in Hamming distance;
    only these are fetched. A pair gets an edge if its double-precision cosine similarity is at
    least ``cosine``. The codes are learned from up to ``sample_rows`` vectors, and every row is
    indexed. Substring length grows with the row count to keep buckets small, and the number of
    hash tables is chosen to reach the target ``recall`` for pairs exactly at the threshold.

    If the sample contains a dense cluster (the ``crowd`` column), all vectors within half the
    threshold angle of its centroid match each other by the triangle inequality. Their edges are
    counted in linear time, without pairwise comparison. Other large buckets are compared by block.

    Vectors that are null, empty, zero, or contain a null or non-finite value have no edges, and
    vectors of different dimensions never match. Identical vectors are searched once. Rows are
    deduplicated by ``vec_id``, and null ids are dropped. Extra columns are ignored, and empty
    input yields empty output.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    rows = _prepare_vectors(embeddings)
    by_embedding = rows.filter(_is_valid_vector()).groupBy("embedding")
    unique_vectors = by_embedding.agg(
        F.min("vec_id").alias("id"), count("*").alias("copies")
    )
    unique_vectors = stored(unique_vectors, "vectors")
    quantiser, centroids = _fit_index_params(
        unique_vectors, cosine, recall, sample_rows
    )
    indexed = stored(
        _build_index(unique_vectors, quantiser, centroids, cosine), "codes"
    )

    keys_of = partial(table_keys, tables=quantiser.tables, bits=quantiser.bits)
    filter_fn = partial(_filter_candidates, keys_of=keys_of, radius=quantiser.radius)
    candidates = stored(
        map_tiles(_assign_tiles(indexed), filter_fn, _SHORTLISTED), "shortlisted"
    )
    fetched = lookup_join(unique_vectors, candidates, ["id"], facts_stored=True)
    fetched = fetched.withColumn("tiles", array(struct("tile", "side"))).drop(
        "tile", "side"
    )
    reranked = map_tiles(
        fetched, partial(_rerank, keys_of=keys_of, cosine=cosine), _FOUND
    )
    edges = stored(reranked.union(_intra_cluster_edges(indexed)), "found")
    degrees = edges.groupBy("high").agg(F.sum("links").alias("links"))
    nodes = stored(
        degrees.join(find_components(edges.drop("links")), "high", "left"), "linked"
    )

    duplicates = unique_vectors.filter(col("copies") > 1)
    rows = lookup_join(
        rows, duplicates, ["embedding"], "left", facts_stored=True
    ).select(
        "vec_id",
        coalesce("id", "vec_id").alias("high"),
        (col("copies") - 1).alias("equals"),
    )
    component_id = coalesce("low", "high")
    return lookup_join(rows, nodes, ["high"], "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull("equals")).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame, result: DataFrame, cosine: float = 0.95, every: int = 50
) -> float:
    """Return the edge recall of ``result`` for query vectors whose id is divisible by ``every``.

    The ground truth is computed by brute force against all rows, one broadcast block of queries at
    a time. Returns 1 if the queries have no true edges.
    """
    rows = _prepare_vectors(embeddings).filter(_is_valid_vector())
    is_query = col("vec_id") % every == 0
    query_bytes = (
        rows.filter(is_query).agg(F.sum(size("embedding") * 8)).first()[0] or 0
    )
    n_blocks = math.ceil(query_bytes / _QUERY_BLOCK_BYTES)
    n_true_edges = sum(
        _count_edges(
            rows.filter(is_query & (pmod(xxhash64("vec_id"), n_blocks) == block)),
            rows,
            cosine,
        )
        for block in range(n_blocks)
    )
    n_found_edges = result.filter(is_query).agg(F.sum("n_links")).first()[0]
    return n_found_edges / n_true_edges if n_true_edges else 1.0


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    is_float32 = (
        getattr(embeddings.schema["embedding"].dataType, "elementType", None)
        == FloatType()
    )
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    return deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), embedding), "vec_id"
    )


def _is_valid_vector() -> Column:
    # Spark orders NaN above infinity, and a null element makes the first predicate null.
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return is_finite & exists("embedding", lambda value: value != 0)


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize valid vectors of the same dimension in double precision, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _normalize_by_dimension(
    vectors: pa.ListArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}
    return {
        dim: (rows, _l2_normalize(vectors.take(rows)))
        for dim, rows in rows_by_dim.items()
    }


def _fit_index_params(
    unique_vectors: DataFrame, cosine: float, recall: float, sample_rows: int
) -> tuple[Quantiser, list[np.ndarray]]:
    """Fit the quantiser and cluster centroids on sampled vectors of the most common dimension."""
    sample = (
        bounded_sample(unique_vectors, "id", sample_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    samples_by_dim = [
        unit_vecs for _, unit_vecs in _normalize_by_dimension(sample).values()
    ]
    sample = max(samples_by_dim, key=len, default=np.ones((1, 1)))
    bits = max(_FEWEST_BITS, (unique_vectors.count() // _BUCKET_VECTORS).bit_length())
    return fit_quantiser(sample, bits, cosine, recall), _find_cluster_centroids(
        sample, cosine
    )


def _build_index(
    unique_vectors: DataFrame,
    quantiser: Quantiser,
    centroids: list[np.ndarray],
    cosine: float,
) -> DataFrame:
    """Replace each vector with its ``length``, ``code``, hash ``keys`` and cluster (``crowd``)."""
    broadcast_params = unique_vectors.sparkSession.sparkContext.broadcast(
        (vars(quantiser), centroids)
    )
    half_angle_cos = math.sqrt((1 + cosine) / 2) + _ROUNDING_MARGIN
    n_words = math.ceil(quantiser.projection.shape[1] / 64)

    @arrow_udf("code binary, keys array<long>, crowd long")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        quantiser = Quantiser(**broadcast_params.value[0])
        centroids = broadcast_params.value[1]
        codes = np.zeros((len(vectors), n_words), np.uint64)
        clusters = np.full(len(vectors), _NO_CROWD)
        for dim, (rows, unit_vecs) in _normalize_by_dimension(vectors).items():
            codes[rows] = quantiser.codes(unit_vecs)
            for i, centroid in enumerate(
                centroids if dim == len(quantiser.centre) else ()
            ):
                clusters[
                    rows[
                        (unit_vecs @ centroid >= half_angle_cos)
                        & (clusters[rows] == _NO_CROWD)
                    ]
                ] = i
        keys = table_keys(codes, quantiser.tables, quantiser.bits)
        keys = list_array(np.arange(len(vectors) + 1) * quantiser.tables, keys.ravel())
        fields = [matrix_to_binary(codes), keys, pa.array(clusters)]
        return pa.StructArray.from_arrays(fields, ["code", "keys", "crowd"])

    encoded = unique_vectors.withColumns(
        {"length": size("embedding"), "coded": encode_vectors("embedding")}
    )
    return encoded.select("id", "copies", "length", "coded.*")


def _find_cluster_centroids(unit_vecs: np.ndarray, cosine: float) -> list[np.ndarray]:
    """Return the normalized centroids of the sample's dense clusters, largest cluster first."""
    chunks = np.array_split(unit_vecs, len(unit_vecs) // 256 + 1)
    n_neighbours = np.concatenate(
        [(chunk @ unit_vecs.T >= cosine).sum(axis=1) for chunk in chunks]
    )
    centroids = []
    while n_neighbours.max() >= _SAMPLED_PER_CROWD:
        in_cluster = (
            unit_vecs @ unit_vecs[n_neighbours.argmax()] >= cosine - _ROUNDING_MARGIN
        )
        mean = unit_vecs[in_cluster].mean(axis=0)
        centroids.append(mean / np.linalg.norm(mean))
        n_neighbours[in_cluster] = 0
    return centroids


def _intra_cluster_edges(indexed: DataFrame) -> DataFrame:
    members = indexed.filter(col("crowd") != _NO_CROWD).select("id", "copies", "crowd")
    clusters = members.groupBy("crowd").agg(
        F.min("id").alias("low"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer clusters than sampled rows.
    joined = members.join(broadcast(clusters), "crowd")
    return joined.select("id", "low", col("size") - col("copies"))


def _assign_tiles(indexed: DataFrame) -> DataFrame:
    """Emit each code once per hash table with its tiles, splitting large buckets into blocks.

    A bucket's largest cluster is its ``core``, whose blocks need not be compared with each other.
    """
    entries = indexed.select("*", posexplode("keys").alias("table", "key"))
    entries = entries.withColumn("group", xxhash64("table", "key", "length"))
    cluster_size = when(col("crowd") != _NO_CROWD, col("count"))
    core_size = zeroifnull(F.max(cluster_size))
    bucket_size = F.sum("count")
    large_buckets = (
        entries.groupBy("group", "crowd")
        .count()
        .groupBy("group")
        .agg(
            bucket_size.alias("size"),
            max_by("crowd", cluster_size).alias("core"),
            ceil(core_size / _BLOCK_VECTORS).alias("core_blocks"),
            ceil((bucket_size - core_size) / _BLOCK_VECTORS).alias("stray_blocks"),
        )
        .filter(col("size") > _BLOCK_VECTORS)
    )
    entries = lookup_join(
        entries, stored(large_buckets, "buckets"), ["group"], "left", facts_stored=True
    )
    block_counts = (coalesce("stray_blocks", lit(1)), zeroifnull("core_blocks"))
    tiles = non_core_pair_tiles(col("crowd") == col("core"), *block_counts)
    return entries.select("id", "code", "crowd", "table", tiles.alias("tiles"))


def _close_pairs(
    rows: pa.RecordBatch, keys_of: Callable, are_close: Callable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each tile, yield the row index pairs set in the left-by-right mask from ``are_close``.

    A pair is emitted only for the first hash table it collides in. Intra-cluster pairs are skipped.
    """
    sides, tables, clusters = (
        rows[name].to_numpy() for name in ("side", "table", "crowd")
    )
    keys = keys_of(binary_to_matrix(rows["code"], np.uint64))
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(rows["tile"].to_numpy())), len(rows)]
    ):
        left = start + np.flatnonzero(sides[start:stop] <= 0)
        right = start + np.flatnonzero(sides[start:stop] >= 0)
        if not len(left) or not len(right):
            continue
        first, second = np.nonzero(are_close(left, right) & (left[:, None] < right))
        first, second = left[first], right[second]
        is_new = (clusters[first] != clusters[second]) | (clusters[first] == _NO_CROWD)
        first, second = first[is_new], second[is_new]
        for prev_table in range(tables[start]):
            is_new = keys[first, prev_table] != keys[second, prev_table]
            first, second = first[is_new], second[is_new]
        yield first, second


def _filter_candidates(
    rows: pa.RecordBatch, keys_of: Callable, radius: int
) -> pa.RecordBatch:
    """Return the rows that have another code within the Hamming ``radius`` in their tile."""
    words = binary_to_matrix(rows["code"], np.uint64).T

    def are_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        distances = np.zeros((len(left), len(right)), np.uint16)
        for word in words:
            distances += np.bitwise_count(word[left, None] ^ word[right])
        return distances <= radius

    is_candidate = np.zeros(len(rows), bool)
    for first, second in _close_pairs(rows, keys_of, are_close):
        is_candidate[first] = is_candidate[second] = True
    return rows.filter(is_candidate)


def _rerank(rows: pa.RecordBatch, keys_of: Callable, cosine: float) -> pa.RecordBatch:
    """Return each matched vector's degree and its component's smallest id within these tiles."""
    vectors = rows["embedding"]
    copies = rows["copies"].to_numpy()
    ids, nodes = np.unique(rows["id"].to_numpy(), return_inverse=True)
    roots = np.arange(len(ids))
    degrees = np.zeros(len(ids), np.int64)

    def are_close(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unit_vecs = _l2_normalize(vectors[left[0] : right[-1] + 1])
        return unit_vecs[left - left[0]] @ unit_vecs[right - left[0]].T >= cosine

    for first, second in _close_pairs(rows, keys_of, are_close):
        np.add.at(degrees, nodes[first], copies[second])
        np.add.at(degrees, nodes[second], copies[first])
        roots = union_components(roots, nodes[first], nodes[second])

    matched = degrees > 0
    return pa.record_batch(
        {"high": ids[matched], "low": ids[roots[matched]], "links": degrees[matched]}
    )


def _count_edges(queries: DataFrame, rows: DataFrame, cosine: float) -> int:
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(queries.toArrow())

    def count_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids = broadcast_queries.value["vec_id"].to_numpy()
        queries_by_dim = _normalize_by_dimension(
            broadcast_queries.value["embedding"].combine_chunks()
        )
        total = 0
        for batch in batches:
            for dim, (row_idx, unit_vecs) in _normalize_by_dimension(
                batch["embedding"]
            ).items():
                ids = batch["vec_id"].to_numpy()[row_idx]
                for i, query in zip(*queries_by_dim.get(dim, ((), ()))):
                    total += np.count_nonzero(
                        (unit_vecs @ query >= cosine) & (ids != query_ids[i])
                    )
        yield pa.record_batch({"links": pa.array([total], pa.int64())})

    return (
        rows.mapInArrow(count_partition_edges, "links long")
        .agg(F.sum("links"))
        .first()[0]
        or 0
    )
