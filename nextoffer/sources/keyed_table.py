"""A Parquet table that supports upserts and deletes through versioned, idempotent commits.

Each commit writes only its changed rows to a separate folder and becomes visible once Spark marks
that folder complete. An interrupted commit leaves the previous version readable, and a replayed
commit is skipped. Concurrent writers are not supported.

Rows are sorted by a hash of their lookup columns. Small lookups push their key hashes down to the
scan, which uses Parquet page statistics to skip the rest of the table.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, xxhash64
from pyspark.sql.types import StructType

from nextoffer.operators.joins import lookup_join
from nextoffer.sources.storage import (
    OutputFolder,
    is_write_complete,
    list_folder,
    get_size_bytes,
)

# Folder types: a single commit's rows, all changes since the last snapshot, and the full table.
_CHANGES = "changes"
_ROLLUP = "rollup"
_SNAPSHOT = "snapshot"
_SNAPSHOT_CHANGE_RATIO = 0.25
_PAGE_ROWS = 1_000
_MAX_PUSHDOWN_KEYS = 500
# Spark pushes a longer IN list down as a single range, which defeats data skipping.
_KEYS_PER_IN_LIST = 10


class KeyedTable:
    """A merge-on-read table that is unique on ``keys``, using null-safe equality.

    ``lookup`` lists the key columns used for lookups and defaults to all of them. Changes are
    compacted after ``compact_after`` commits to limit read amplification. The full table is
    rewritten only once they reach a quarter of its size. Older folders are retained, so earlier
    versions stay readable until the storage layer expires them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        lookup: Sequence[str] | None = None,
        compact_after: int = 16,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.lookup = list(lookup or keys)
        self._folder = OutputFolder(spark, path)
        self._compact_after = compact_after
        self._schemas: dict[str, StructType] = {}

    def version(self, as_of: int | None = None) -> int:
        """Return the latest committed version (up to ``as_of`` if given), or -1 if none exists."""
        return next((version for version, _ in self._newest_first(as_of)), -1)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is already committed."""
        return version <= self.version()

    def commit(self, version: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless ``version`` is already committed.

        Rows with ``deleted`` set to true delete their key instead. New columns extend the table
        schema, and columns missing from ``df`` are null in the upserted rows.
        """
        if self.has(version):
            return
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(False))
        df = df.withColumns(
            {"version": lit(version).cast("long"), "bucket": self._bucket()}
        )
        folders = self._needed()
        if not folders:
            self._write(version, _SNAPSHOT, df)
            return
        schema_df = self._scan(folders[:1]).limit(0)
        self._write(
            version, _CHANGES, schema_df.unionByName(df, allowMissingColumns=True)
        )
        if len(folders) >= self._compact_after:
            self._compact(version)

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of``, or at the latest version by default.

        ``matching`` is a materialized DataFrame of distinct lookup keys. Rows are filtered to
        those keys first, so a small lookup never shuffles the rest of the table.
        """
        folders = self._needed(as_of)
        if not folders:
            raise FileNotFoundError(f"nothing is committed in {self._folder.root}")
        df = self._latest(folders, matching).filter(~col("deleted"))
        return df.drop("deleted", "version", "bucket")

    def changes(self, version: int) -> DataFrame:
        """Return the rows committed in ``version``, with their ``deleted`` flag."""
        name = min(
            name for folder_version, name in self._newest_first(version, version)
        )
        return self._scan([name]).drop("version", "bucket")

    def _latest(
        self, folders: list[str], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key in ``folders``, including tombstones."""
        bucket_filter = lit(True) if matching is None else self._in_buckets_of(matching)
        df = self._scan(folders).filter(bucket_filter)
        if matching is not None:
            join_key = struct(*self.lookup).alias("_value")
            df = df.select("*", join_key)
            lookup_keys_df = matching.select(join_key)
            df = lookup_join(
                df, lookup_keys_df, ["_value"], "left_semi", facts_stored=True
            )
        if change_folders := folders[:-1]:
            df = self._without_replaced(
                df, self._scan(change_folders).filter(bucket_filter)
            )
        return df.drop("_value")

    def _without_replaced(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Drop superseded rows from ``df``. Only its subset ``changes_df`` can supersede a row."""
        key = struct(*self.keys)
        version = col("version")
        change_keys_df = changes_df.select(key.alias("_key"), version.alias("_later"))
        if _is_broadcastable(change_keys_df):
            is_superseded = (key == col("_key")) & (version < col("_later"))
            return df.join(change_keys_df, is_superseded, "left_anti")
        # Use a window: a non-broadcast join would also shuffle the rows, and rescan the changes.
        max_version = F.max("version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", max_version)
            .filter(version == col("_newest"))
            .drop("_newest")
        )

    def _bucket(self) -> Column:
        return xxhash64(*(col(name).cast("string") for name in self.lookup))

    def _in_buckets_of(self, matching: DataFrame) -> Column:
        """Build a pushdown filter on the lookup keys' buckets; with too many keys, keep all rows."""
        buckets = [
            f"{b}L"
            for (b,) in matching.select(self._bucket()).take(_MAX_PUSHDOWN_KEYS + 1)
        ]
        if len(buckets) > _MAX_PUSHDOWN_KEYS:
            return lit(True)
        offsets = range(0, len(buckets), _KEYS_PER_IN_LIST)
        in_clauses = [
            f"bucket IN ({', '.join(buckets[i : i + _KEYS_PER_IN_LIST])})"
            for i in offsets
        ]
        return expr(" OR ".join(in_clauses) or "false")

    def _compact(self, version: int) -> None:
        folders = self._needed(version)
        *change_sizes, snapshot_size = (
            get_size_bytes(self.spark, self._folder.path(name)) for name in folders
        )
        if sum(change_sizes) < _SNAPSHOT_CHANGE_RATIO * snapshot_size:
            self._write(version, _ROLLUP, self._latest(folders[:-1]))
        else:
            self._write(
                version, _SNAPSHOT, self._latest(folders).filter(~col("deleted"))
            )

    def _needed(self, as_of: int | None = None) -> list[str]:
        """List the folders needed to read a version, newest first, ending with a snapshot."""
        folders = []
        for _, name in self._newest_first(as_of):
            if name.endswith(_SNAPSHOT):
                return [*folders, name]
            if not (folders and folders[-1].endswith(_ROLLUP)):
                folders.append(name)
        return folders

    def _newest_first(
        self, max_version: int | None = None, min_version: int = 0
    ) -> Iterator[tuple[int, str]]:
        for name in reversed(list_folder(self.spark, self._folder.root)):
            version_str, _, folder_type = name.partition("-")
            if folder_type not in (_CHANGES, _ROLLUP, _SNAPSHOT):
                continue
            version = int(version_str)
            in_range = min_version <= version and (
                max_version is None or version <= max_version
            )
            if in_range and is_write_complete(self.spark, self._folder.path(name)):
                yield version, name

    def _scan(self, folders: list[str]) -> DataFrame:
        latest = folders[0]
        if latest not in self._schemas:
            self._schemas[latest] = self.spark.read.parquet(
                self._folder.path(latest)
            ).schema
        return self.spark.read.schema(self._schemas[latest]).parquet(
            *map(self._folder.path, folders)
        )

    def _write(self, version: int, folder_type: str, df: DataFrame) -> None:
        name = f"{version:010d}-{folder_type}"
        if folder_type != _CHANGES:
            # Co-locate each key's rows in one file, while letting Spark split skewed keys.
            df = df.hint("rebalance", "bucket")
        writer = df.sortWithinPartitions("bucket").write
        self._folder.publish(
            name, writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet
        )
        self._schemas[name] = df.schema.toNullable()


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast threshold, without a scan."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
