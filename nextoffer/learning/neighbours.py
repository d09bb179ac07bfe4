"""Exact k-nearest-neighbour search in low dimensions, without a cross join.

A k-d tree built on a sample partitions the space into balanced cells of bounded size. Each query
searches its home cell, then only the other cells within its k-th neighbour distance. Candidates
found there are replicated to the home cell and ranked locally, so neighbour lists are never
shuffled. The sample affects load balancing only, never the result.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nextoffer.functions.lists import collect_ordered
from nextoffer.learning import kdtree
from nextoffer.learning.scaling import Scaler
from nextoffer.operators.features import FEATURES
from nextoffer.operators.joins import lookup_join
from nextoffer.operators.ordering import explode_ranked, top_n_per_group
from nextoffer.session import checkpoint

# Pickle the kdtree module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

_SAMPLE_PER_CELL = 32
_MAX_CELLS = 32_768
_CELL_SIZES = (4_000, 20_000)
_VISITORS_AT_ONCE = 20_000


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    cell_size: int | None = None,
    carry: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest points as ``id, point_id, distance, place``.

    Both inputs need a long ``id`` and an array ``vector``, should have no duplicate vectors, and
    are scanned several times. The ``carry`` columns of ``points`` are passed through to the result.
    The number of tree cells is capped. If they would exceed ``cell_size``, each is salted into
    buckets that are treated as separate cells.

    ``weight`` names a column with each point's multiplicity (at least 1). Multiplicities count
    towards ``k``, so a query may return fewer than ``k`` rows.
    """
    tree, salt_buckets = _partition_into_cells(points, cell_size)
    required_cols = [
        name for name in points.columns if name in {"id", "vector", *carry, weight}
    ]
    points = checkpoint(
        _assign_cells(points.select(*required_cols), tree, salt_buckets)
    )
    queries = _with_search_radius(
        _assign_cells(queries.select("id", "vector"), tree, salt_buckets), points, k
    )
    replicas = _replicate_points(
        _replicate_queries(queries, tree, salt_buckets), points, k
    )

    def rank_neighbours(
        cell_queries: pa.Table, cell_points: pa.Table
    ) -> pa.Table | None:
        if not len(cell_points):
            return None
        radii = cell_queries["radius"].to_numpy()
        indices, distances = kdtree.query_knn(
            *map(kdtree.vectors_of, (cell_points, cell_queries)), k, radii
        )
        order = np.lexsort((indices, distances))
        indices, distances = (
            np.take_along_axis(a, order, axis=1) for a in (indices, distances)
        )
        valid = np.isfinite(distances)
        if weight:
            weights = cell_points[weight].to_numpy()[indices]
            valid &= weights.cumsum(axis=1) - weights < k
        query_indices, ranks = np.nonzero(valid)
        neighbours = cell_points.select(["id", *carry]).take(indices[valid])
        columns = [
            cell_queries["id"].take(query_indices),
            neighbours["id"],
            distances[valid],
            ranks + 1,
        ]
        return pa.table([*columns, *neighbours.columns[1:]], names=schema.names)

    base_schema = StructType.fromDDL(
        "id long, point_id long, distance double, place int"
    )
    schema = StructType([*base_schema, *(points.schema[name] for name in carry)])
    return _search_per_cell(
        queries, points.unionByName(replicas), rank_neighbours, schema
    )


def find_similar_customers(customers: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` nearest other customers for each customer, using the scaled features.

    Customers are deduplicated by features before the search. Keeping ``k + 1`` per group as
    candidates is enough, since all members are the same distance from any query.
    """
    customers = checkpoint(customers.select("customer_id", *FEATURES))
    profiles = checkpoint(
        top_n_per_group(customers, FEATURES, [asc("customer_id")], k + 1)
        .groupBy(*FEATURES)
        .agg(
            F.min("customer_id").alias("id"),
            collect_list("customer_id").alias("members"),
        )
        .withColumn("vector", Scaler.fit(customers).vector())
    )
    sorted_neighbours = collect_ordered(struct("distance", "neighbour_id"))
    profile_neighbours = (
        find_nearest_neighbours(profiles, profiles, k + 1, carry=["members"])
        .withColumn("neighbour_id", explode("members"))
        .groupBy("id")
        .agg(F.slice(sorted_neighbours, 1, k + 1).alias("nearby"))
        .join(profiles.select("id", *FEATURES), "id")
    )
    excluding_self = F.filter(
        "nearby", lambda entry: entry.neighbour_id != col("customer_id")
    )
    return (
        lookup_join(
            customers, checkpoint(profile_neighbours), FEATURES, facts_stored=True
        )
        .transform(explode_ranked, F.slice(excluding_self, 1, k), "place", "entry")
        .select("customer_id", "place", "entry.neighbour_id", "entry.distance")
    )


def _partition_into_cells(
    points: DataFrame, cell_size: int | None
) -> tuple[kdtree.Node, int]:
    num_points = max(points.count(), 1)
    points_per_core = num_points // points.sparkSession.sparkContext.defaultParallelism
    cell_size = cell_size or int(np.clip(points_per_core, *_CELL_SIZES))
    num_cells = min(math.ceil(num_points / cell_size), _MAX_CELLS)
    fraction = min(num_cells * _SAMPLE_PER_CELL / num_points, 1.0)
    sample = [
        row.vector for row in points.select("vector").sample(fraction, seed=0).collect()
    ]
    tree, _ = kdtree.build_tree(np.array(sample), math.ceil(len(sample) / num_cells))
    return tree, math.ceil(num_points / num_cells / cell_size)


def _assign_cells(
    vectors: DataFrame, tree: kdtree.Node, salt_buckets: int
) -> DataFrame:
    """Add a ``cell`` column with the salted ID of the cell containing each vector."""

    def add_cell_ids(batches):
        for batch in filter(len, batches):
            cell_ids = batch["cell"].to_numpy().copy()
            for leaf, indices in kdtree.group_by_enclosing_node(
                tree, kdtree.vectors_of(batch)
            ):
                cell_ids[indices] += leaf.start * salt_buckets
            yield batch.drop_columns("cell").append_column("cell", pa.array(cell_ids))

    salted = vectors.withColumn("cell", pmod(xxhash64("id"), lit(salt_buckets)))
    return salted.mapInArrow(add_cell_ids, salted.schema)


def _with_search_radius(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Add ``radius``: the distance to the k-th nearest point in the home cell, or inf if none."""

    def add_radius(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        radii = np.full(len(cell_queries), np.inf)
        if len(cell_points) >= k:
            _, distances = kdtree.query_knn(
                *map(kdtree.vectors_of, (cell_points, cell_queries)), k
            )
            radii = distances.max(axis=1)
        return cell_queries.append_column("radius", pa.array(radii))

    schema = StructType([*queries.schema]).add("radius", "double")
    return checkpoint(_search_per_cell(queries, points, add_radius, schema))


def _replicate_queries(
    queries: DataFrame, tree: kdtree.Node, salt_buckets: int
) -> DataFrame:
    """Replicate each query to every ``cell`` within its radius, excluding its ``home`` cell."""

    def replicate(batches):
        for batch in filter(len, batches):
            home_cells = batch["home"].to_numpy()
            radii = batch["radius"].to_numpy()
            for leaf, indices in kdtree.find_leaves_within_radius(
                tree, kdtree.vectors_of(batch), radii
            ):
                for cell in range(
                    leaf.start * salt_buckets, (leaf.start + 1) * salt_buckets
                ):
                    replicas = batch.take(indices[home_cells[indices] != cell])
                    yield replicas.append_column("cell", pa.repeat(cell, len(replicas)))

    home_queries = queries.select("vector", "radius", col("cell").alias("home"))
    return home_queries.mapInArrow(
        replicate, StructType([*home_queries.schema]).add("cell", "long")
    )


def _replicate_points(
    replicated_queries: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    """Replicate each point to every other ``cell`` where it is a candidate for some query."""

    def find_candidates(
        cell_queries: pa.Table, cell_points: pa.Table
    ) -> pa.Table | None:
        if not len(cell_points):
            return None
        home_cells = cell_queries["home"].to_numpy()
        radii = cell_queries["radius"].to_numpy()
        point_vectors, query_vectors = map(
            kdtree.vectors_of, (cell_points, cell_queries)
        )
        candidate_keys = []
        for start in range(0, len(cell_queries), _VISITORS_AT_ONCE):
            chunk = slice(start, start + _VISITORS_AT_ONCE)
            indices, distances = kdtree.query_knn(
                point_vectors, query_vectors[chunk], k, radii[chunk]
            )
            pair_keys = home_cells[chunk, None] * len(cell_points) + indices
            candidate_keys.append(np.unique(pair_keys[np.isfinite(distances)]))
        target_cells, indices = np.divmod(
            np.unique(np.concatenate(candidate_keys)), len(cell_points)
        )
        return (
            cell_points.drop_columns("cell")
            .take(indices)
            .append_column("cell", pa.array(target_cells))
        )

    return _search_per_cell(replicated_queries, points, find_candidates, points.schema)


def _search_per_cell(
    queries: DataFrame,
    points: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table | None],
    schema: StructType,
) -> DataFrame:
    """Cogroup by cell and apply ``search_fn`` to cells that have queries, sorting points by id."""
    arrow_schema = to_arrow_schema(schema)

    def search_cell(cell_queries: pa.Table, cell_points: pa.Table) -> pa.Table:
        result = (
            search_fn(cell_queries, cell_points.sort_by("id"))
            if len(cell_queries)
            else None
        )
        return (
            arrow_schema.empty_table() if result is None else result.cast(arrow_schema)
        )

    return (
        queries.groupBy("cell")
        .cogroup(points.groupBy("cell"))
        .applyInArrow(search_cell, schema)
    )
