"""Read export files recursively in parallel splits while preserving line order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from nextoffer.operators.joins import lookup_join
from nextoffer.session import checkpoint, stored
from nextoffer.sources.export_format import (
    DEFAULT_FORMAT,
    ExportFormat,
    parse_header_names,
    is_accepted,
    is_rejected,
    parse_lines,
)
from nextoffer.sources.storage import get_path_depth

LINE_ORDER = ("file_name", "volume", "block", "seq")

_FILE_COLUMNS = ("path", "file_name", "volume", "header_seq", "header")
_VOLUME_PATH_PATTERN = r"file_name=([^/]+)/volume=([0-9]+)/[^/]+\z"


def scan_files(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    layout: ExportFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read each ``raw_line`` under ``folder``, with its file ``path`` and ``block`` offset.

    A trailing carriage return is stripped. Every file that Spark does not hide is treated as an
    export file; see ``storage.hidden_files``. Multi-volume files are stored under
    ``file_name=<name>/volume=<n>/``, and only volume 0 has a header.
    """
    text = col("value")
    raw = col("value").cast("binary")
    line = when(
        text.endswith("\r"), substring(raw, 1, octet_length(raw) - 1)
    ).otherwise(raw)
    return reader.text(
        folder, lineSep=layout.line_end, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        line.alias("raw_line"),
    )


class Export:
    """Lines scanned from ``folder``, parsed once and exposed as records and rejected lines.

    ``file_name`` is the path relative to the folder. Records contain the typed fields and an
    ``unreadable`` array of malformed field names, or only ``columns`` if given.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        folder: str,
        layout: ExportFormat = DEFAULT_FORMAT,
        columns: Sequence[str] | None = None,
    ):
        self.folder = folder
        self._layout = layout
        self._columns = columns or [*layout.names, "unreadable"]
        self._depth = get_path_depth(raw_df.sparkSession, folder)

        raw_line = col("raw_line")
        in_first_block = col("block") == 0
        lines_df = raw_df.withColumn("seq", monotonically_increasing_id())
        if layout.by_header:
            # Parsing depends on the headers, so read them in a separate pass.
            first_blocks_df = lines_df.filter(in_first_block).withColumn(
                "opening", raw_line
            )
            headers_df = checkpoint(
                _with_file_headers(self._describe_files(first_blocks_df))
            )
            lines_df = lookup_join(
                lines_df, headers_df.select("path", "header"), ["path"]
            )
        # Headers can only be identified after the scan, so retain the raw candidate lines.
        header_candidate = when(in_first_block & _may_be_header(raw_line), raw_line)
        lines_df = parse_lines(lines_df.withColumn("opening", header_candidate), layout)
        lines_df = lines_df.select(
            "path", "block", "seq", "opening", "shape", "line", *self._columns
        )
        # The ID only increments when evaluated, so a block's accepted lines get consecutive IDs.
        ordinal = when(is_accepted(), monotonically_increasing_id())
        self._lines = stored(lines_df.withColumn("ordinal", ordinal), "export-lines")

        if layout.by_header:
            # The headers are already parsed, and the per-block count also finds their positions.
            header_names = when(_may_be_header(col("first_line")), col("header"))
            self._blocks = self._describe_blocks(
                headers_df.withColumn("header", header_names)
            )
            self._files = self._blocks.filter(in_first_block).select(*_FILE_COLUMNS)
        else:
            self._blocks = None
            self._files = checkpoint(
                self._describe_files(self._lines).select(*_FILE_COLUMNS)
            )

    def files(self) -> DataFrame:
        """Return the ``file_name`` of each file or volume that was read."""
        return self._files.select("file_name")

    def records(self) -> DataFrame:
        """Return accepted records, with the ``LINE_ORDER`` columns for sorting in source order."""
        return self._after_header(is_accepted()).select(*LINE_ORDER, *self._columns)

    def numbered_records(self) -> DataFrame:
        """Return accepted records with their ``file_name`` and a 1-based ``record_no`` per file.

        Lines were numbered within each block during the scan, so only block counts are shuffled.
        """
        accepted_df = self._lines.filter(is_accepted())
        join_keys = ["path", "block"]
        blocks_df = (
            self._describe_blocks(self._files) if self._blocks is None else self._blocks
        )
        blocks_df = blocks_df.drop("volume", "header")
        record_no = (col("ordinal") + col("shift")).alias("record_no")
        return (
            lookup_join(accepted_df, blocks_df, join_keys, facts_stored=True)
            .filter(~_is_header())
            .select("file_name", record_no, *self._columns)
        )

    def rejected(self) -> DataFrame:
        """Return rejected non-empty lines with their file name and rejection ``reason``."""
        reason = col("shape").alias("reason")
        return self._after_header(is_rejected()).select("file_name", reason, "line")

    def header_differences(self) -> DataFrame:
        """Return files whose header has ``missing``, ``unknown`` or ``moved`` columns."""
        expected = lit(self._layout.names)
        header = coalesce("header", array())
        moved = F.filter(
            expected, lambda name, i: ~array_position(header, name).isin(0, i + 1)
        )
        return (
            self._files.filter(col("header_seq").isNotNull())
            .select(
                "file_name",
                array_except(expected, header).alias("missing"),
                array_except(header, expected).alias("unknown"),
                moved.alias("moved"),
            )
            .filter(size(concat("missing", "unknown", "moved")) > 0)
        )

    def _after_header(self, predicate: Column) -> DataFrame:
        files_df = self._files.drop("header")
        lines_df = lookup_join(
            self._lines.filter(predicate), files_df, ["path"], facts_stored=True
        )
        return lines_df.filter(~_is_header())

    def _describe_blocks(self, files_df: DataFrame) -> DataFrame:
        """Return each block's file, header position and ``ordinal``-to-``record_no`` offset."""
        is_file_start = (col("volume") == 0) & (col("block") == 0)
        accepted_header_count = when(
            col("first_kept") == col("header_seq"), 1
        ).otherwise(0)
        file_window = Window.partitionBy("file_name").orderBy("volume", "block")
        running_count = F.sum(col("size") - accepted_header_count).over(file_window)
        return checkpoint(
            self._lines.groupBy("path", "block")
            .agg(
                count_if(is_accepted()).alias("size"),
                F.min("seq").alias("first"),
                F.min(when(is_accepted(), col("seq"))).alias("first_kept"),
                F.max("ordinal").alias("last"),
            )
            .join(files_df, "path")
            .withColumn("header_seq", when(is_file_start, col("first")))
            .select(
                *_FILE_COLUMNS, "block", (running_count - col("last")).alias("shift")
            )
        )

    def _describe_files(self, lines_df: DataFrame) -> DataFrame:
        """Return each path's file name, volume, first line, header position and header names."""
        rel_path = regexp_extract(
            "path", rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self._depth}}}/(.+)", 1
        )
        rel_path = when(rel_path != "", rel_path).otherwise(
            substring_index("path", "/", -1)
        )
        volume = regexp_extract(rel_path, _VOLUME_PATH_PATTERN, 2).try_cast("long")
        partition_value = _unescape(
            _unescape(regexp_extract(rel_path, _VOLUME_PATH_PATTERN, 1))
        )
        file_name = concat(
            _unescape(regexp_replace(rel_path, _VOLUME_PATH_PATTERN, "")),
            partition_value,
        )
        first_block_seq = when(col("block") == 0, col("seq"))
        first_line = min_by("opening", first_block_seq)
        header = parse_header_names(first_line, self._layout)
        has_header = coalesce(volume, lit(0)) == 0
        return lines_df.groupBy("path").agg(
            file_name.alias("file_name"),
            coalesce(volume, lit(0)).alias("volume"),
            first_line.alias("first_line"),
            when(has_header, F.min(first_block_seq)).alias("header_seq"),
            when(has_header, header).alias("header"),
        )


def read_export(
    spark: SparkSession,
    folder: str,
    layout: ExportFormat = DEFAULT_FORMAT,
    columns: Sequence[str] | None = None,
) -> Export:
    """Read all export files in ``folder`` and its subfolders."""
    return Export(scan_files(spark.read, folder, layout), folder, layout, columns)


def _with_file_headers(files_df: DataFrame) -> DataFrame:
    """Propagate the header from each file's first volume to its remaining volumes."""
    header = F.max("header").over(Window.partitionBy("file_name"))
    missing_header_error = raise_error(
        concat(lit("no first volume to read the header of "), "file_name")
    )
    return files_df.withColumn("header", coalesce(header, missing_header_error))


def _may_be_header(raw_line: Column) -> Column:
    return ~substring(raw_line, 1, 1).between(lit(b"0"), lit(b"9"))


def _is_header() -> Column:
    return col("seq").eqNullSafe(col("header_seq"))


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
