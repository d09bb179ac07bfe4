"""Unpack, parse and audit export files archived as a ``file_name, line_no, raw_line`` table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, size

from nextoffer.functions.numeric import integer_divide
from nextoffer.operators.joins import lookup_join
from nextoffer.operators.ordering import with_window_measures, count_preceding
from nextoffer.session import checkpoint
from nextoffer.sources.export_format import (
    DEFAULT_FORMAT,
    ACCEPTED_SHAPES,
    REJECTED_SHAPES,
    ExportFormat,
    is_accepted,
    parse_lines,
)


def unpack_archive(
    archive_df: DataFrame,
    folder: str,
    lines_per_volume: int = 250_000,
    line_end: str = "\n",
) -> str:
    """Restore the archived files byte for byte into a new ``folder`` for reloading.

    Large files are split into volumes of ``lines_per_volume`` lines to parallelize the write. Only
    those files need a distributed sort, which numbers their lines despite gaps in ``line_no``.
    """
    volumes_df = archive_df.withColumn("volume", lit(0))
    large_files_df = (
        archive_df.groupBy("file_name").count().filter(col("count") > lines_per_volume)
    )
    if not large_files_df.isEmpty():
        large_files_df = checkpoint(large_files_df)
        small_df, large_df = (
            lookup_join(
                volumes_df, large_files_df, ["file_name"], how, facts_stored=True
            )
            for how in ("left_anti", "left_semi")
        )
        large_df = with_window_measures(
            large_df, ["file_name"], ["line_no"], earlier=count_preceding()
        )
        large_df = large_df.withColumn(
            "volume", integer_divide(col("earlier"), lit(lines_per_volume))
        )
        volumes_df = small_df.unionByName(large_df.drop("earlier"))
    (
        volumes_df.repartition("file_name", "volume")
        .sortWithinPartitions("file_name", "volume", "line_no")
        .select(col("raw_line").cast("string"), "file_name", "volume")
        .write.partitionBy("file_name", "volume")
        .text(folder, lineSep=line_end)
    )
    return folder


def parse_archive_records(
    archive_df: DataFrame, layout: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse accepted records directly from the archive, without unpacking the files."""
    headers_df = checkpoint(
        archive_df.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    )
    lines_df = lookup_join(archive_df, headers_df, ["file_name"], facts_stored=True)
    body_df = lines_df.filter(col("line_no") > col("header_no"))
    return (
        parse_lines(body_df, layout)
        .filter(is_accepted())
        .select("file_name", "line_no", *layout.names)
    )


def audit_archive(
    archive_df: DataFrame, layout: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Count each file's non-header lines by ``shape``, plus accepted lines with malformed values."""
    shape = col("shape")
    metric_conditions = {
        "lines": lit(True),
        "empty_lines": shape == "empty",
        **{name: shape == name for name in REJECTED_SHAPES + ACCEPTED_SHAPES},
        "bad_values": is_accepted() & (size("unreadable") > 0),
    }
    # Count all lines and subtract the first to avoid a separate pass to find the headers.
    return (
        parse_lines(archive_df, layout)
        .withColumns(
            {
                name: condition.cast("int")
                for name, condition in metric_conditions.items()
            }
        )
        .groupBy("file_name")
        .agg(
            *[
                (F.sum(name) - min_by(name, "line_no")).alias(name)
                for name in metric_conditions
            ]
        )
    )
