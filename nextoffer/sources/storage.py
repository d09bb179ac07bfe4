"""Read and write job outputs on any Hadoop-compatible file system."""

import json
import logging
import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

log = logging.getLogger(__name__)

# Escape embedded quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return _exists(spark, f"{path}/_SUCCESS")


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    if not _exists(spark, path):
        return []
    file_system, folder = _get_fs_and_path(spark, path)
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(folder))


def get_path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the paths that Spark's readers skip, relative to ``folder``.

    These are files and folders whose names start with a dot or an underscore. Spark's own
    ``_SUCCESS`` markers and checksum files are excluded.
    """
    hidden_paths = []
    for depth in count():
        parent_glob = folder + "/*" * depth
        if not _glob(spark, f"{parent_glob}/*"):
            return sorted(hidden_paths)
        for entry in _glob(spark, f"{parent_glob}/[._]*"):
            *parent_parts, name = (
                entry.getPath().toUri().getPath().split("/")[-depth - 1 :]
            )
            is_partition = name.startswith("_") and "=" in name
            if not (is_partition or name == "_SUCCESS" or name.endswith(".crc")):
                hidden_paths.append("/".join([*parent_parts, name]))


def observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to ``df`` that its next action computes without an extra pass."""
    observation = Observation()
    return (
        df.observe(observation, *(m.alias(name) for name, m in metrics.items())),
        observation,
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder, in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def compute_fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the metadata of all files under ``path`` to detect changes without opening them."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


class OutputFolder:
    """The root folder for a job's output tables and reports.

    A rerun leaves one complete output under each name. The previous output, complete or partial,
    stays in place until its replacement is fully written and then moves to ``_replaced``. Nothing
    is deleted; cleanup of ``_replaced`` and ``_staging`` is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a path that does not exist yet, and publish it as ``name``."""
        if _exists(self.spark, self.path(name)):
            staging_path = self._unused_path("_staging")
            write_fn(staging_path)
            self._swap_in(staging_path, name)
        else:
            write_fn(self.path(name))
        return self.path(name)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        self.publish(name, df.write.partitionBy(*partition_by).parquet)
        return self.read_like(name, df)

    def write_days(
        self, name: str, df: DataFrame, day_col: str, days: Iterable[date]
    ) -> DataFrame:
        """Overwrite the partitions for ``days``, including those with no rows in ``df``.

        Returns the whole table, which is partitioned by the date column ``day_col``.
        """
        staging_path = self._unused_path("_staging")
        df.write.partitionBy(day_col).parquet(staging_path)
        _make_folder(self.spark, self.path(name))
        for day in set(days):
            self._swap_in(f"{staging_path}/{day_col}={day}", f"{name}/{day_col}={day}")
        return self.read_like(name, df)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as UTF-8 CSV part files with a header, and read them back."""
        path = self.publish(name, df.write.options(**_CSV_OPTIONS).csv)
        # An unused null marker lets the reader distinguish quoted empty strings from nulls.
        return self.spark.read.csv(
            path, df.schema, multiLine=True, nullValue="\0", **_CSV_OPTIONS
        )

    def read_like(self, name: str, df: DataFrame) -> DataFrame:
        """Read the table ``name`` with the schema of ``df``, even if the table is empty."""
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .to(df.schema.toNullable())
        )

    def report(self, name: str, metrics: dict) -> None:
        """Log ``metrics`` and write them to ``<name>.json``."""
        text = json.dumps(metrics, ensure_ascii=False, default=str)
        log.info("%s: %s", name, text)
        _write_text(self.spark, self.path(f"{name}.json"), text)

    def report_once(self, name: str, metrics: dict) -> None:
        """Like ``report``, but write the file atomically. The report must not already exist."""
        staging_path = self._unused_path("_staging")
        _write_text(self.spark, staging_path, json.dumps(metrics, ensure_ascii=False))
        _move_if_exists(self.spark, staging_path, self.path(f"{name}.json"))
        log.info("%s: %s", name, metrics)

    def has_report(self, name: str) -> bool:
        """Return whether the report ``name`` exists."""
        return _exists(self.spark, self.path(f"{name}.json"))

    def read_report(self, name: str) -> dict:
        """Read and parse the JSON report ``name``."""
        return json.loads(_read_text(self.spark, self.path(f"{name}.json")))

    def run_once(
        self, name: str, inputs: object, write_fn: Callable[[], object]
    ) -> None:
        """Call ``write_fn`` unless it has already produced ``name`` from the same ``inputs``.

        The marker file is stored inside the output, so replacing the output invalidates it.
        """
        marker_path = f"{self.path(name)}/_INPUTS"
        if _exists(self.spark, marker_path) and _read_text(
            self.spark, marker_path
        ) == repr(inputs):
            log.info("%s is up to date", self.path(name))
            return
        write_fn()
        _write_text(self.spark, marker_path, repr(inputs))

    def _swap_in(self, staging_path: str, name: str) -> None:
        _move_if_exists(
            self.spark, self.path(name), f"{self._unused_path('_replaced')}/{name}"
        )
        _move_if_exists(self.spark, staging_path, self.path(name))

    def _unused_path(self, subfolder: str) -> str:
        return self.path(f"{subfolder}/{date.today()}-{uuid.uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return file_system.globStatus(hadoop_path) or ()


def _make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def _move_if_exists(spark: SparkSession, source: str, target: str) -> None:
    if not _exists(spark, source):
        return
    _make_folder(spark, posixpath.dirname(target))
    file_system, source_path = _get_fs_and_path(spark, source)
    if not file_system.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode(errors="replace")
    finally:
        stream.close()
