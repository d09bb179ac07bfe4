"""Define the delimited export format and parse its lines into typed fields.

Spark's CSV reader cannot drop lines with extra fields while padding those with too few, and it is
lenient with malformed quotes. Lines are instead read as text, then validated and split with column
expressions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    decode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    TimestampNTZType,
)

from nextoffer.functions.parsing import is_malformed, parse_id, parse_price, parse_time

# Record schema, in file order.
RECORD_FIELDS = (
    StructField("customer_id", LongType()),
    StructField("subscription_id", LongType()),
    StructField("item", StringType()),
    StructField("status", StringType()),
    StructField("price", DoubleType()),
    StructField("billing_period", StringType()),
    StructField("installed_at", TimestampNTZType()),
    StructField("service_ref", StringType()),
    StructField("deactivated_at", TimestampNTZType()),
    StructField("ended_at", TimestampNTZType()),
    StructField("reactivated_at", TimestampNTZType()),
    StructField("first_service_at", TimestampNTZType()),
)

# Maps alternative header names to canonical field names.
HEADER_ALIASES = {"monthly_price": "price"}

# Field values parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN", "nan", "null")

REJECTED_SHAPES = ("bad_quotes", "too_long")
ACCEPTED_SHAPES = ("too_short", "complete")


@dataclass(frozen=True)
class ExportFormat:
    """Export file format options. ``time_pattern`` defaults to ISO dates with an optional time.

    Fields are mapped by position, or by each file's header names if ``by_header`` is set. In that
    mode, unknown columns are ignored, missing fields are null, and the header determines the
    expected field count.
    """

    fields: tuple[StructField, ...] = RECORD_FIELDS
    separator: str = ";"
    encoding: str = "ISO-8859-1"
    line_end: str = "\n"
    null_tokens: tuple[str, ...] = NULL_TOKENS
    time_pattern: str | None = None
    by_header: bool = False

    @classmethod
    def with_columns(cls, columns: Sequence[str], **options) -> "ExportFormat":
        """Build a format from column names in file order. Unknown columns are typed as strings."""
        fields_by_name = {field.name: field for field in RECORD_FIELDS}
        fields = (
            fields_by_name.get(name, StructField(name, StringType()))
            for name in columns
        )
        return cls(tuple(fields), **options)

    @property
    def names(self) -> list[str]:
        """The field names in file order."""
        return [field.name for field in self.fields]


DEFAULT_FORMAT = ExportFormat()


def parse_lines(
    lines_df: DataFrame, layout: ExportFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse ``raw_line`` bytes into typed fields and a parse status (``shape``).

    ``unreadable`` lists the names of malformed fields. Short lines are padded with nulls. Only
    rejected lines retain their text, in ``line``. ``layout.by_header`` requires a ``header`` column
    containing the field names.
    """
    field_count, expected_count, positions = (
        array_size("fields"),
        len(layout.fields),
        range(len(layout.fields)),
    )
    if layout.by_header:
        expected_count = size("header")
        positions = [
            array_position("header", name).cast("int") - 1 for name in layout.names
        ]
    shape = (
        when(col("line") == "", "empty")
        .when(field_count.isNull(), "bad_quotes")
        .when(field_count > expected_count, "too_long")
        .when(field_count < expected_count, "too_short")
        .otherwise("complete")
    )
    fields = transform(
        split_fields(col("line"), layout.separator),
        lambda text: when(~text.isin(*layout.null_tokens), text),
    )
    raw_values = {
        name: get("fields", index) for index, name in zip(positions, layout.names)
    }
    typed_values = {
        field.name: _cast_field(raw_values[field.name], field, layout)
        for field in layout.fields
    }
    malformed_names = [
        when(is_malformed(raw_values[name], col(name)), name) for name in raw_values
    ]
    return (
        lines_df.withColumn("line", decode("raw_line", layout.encoding))
        .withColumn("fields", fields)
        .withColumns({"shape": shape, **typed_values})
        .withColumn("unreadable", array_compact(array(*malformed_names)))
        .withColumn("line", when(is_rejected(), col("line")))
        .drop("raw_line", "fields")
    )


def parse_header_names(raw_line: Column, layout: ExportFormat) -> Column:
    """Return a header's field names, or an empty array if it is null or has malformed quotes."""
    names = split_fields(decode(raw_line, layout.encoding), layout.separator)
    aliases = [pair for pair in HEADER_ALIASES.items() if pair[0] not in layout.names]

    def resolve_alias(name: Column) -> Column:
        return coalesce(
            *(when(name == alias, canonical) for alias, canonical in aliases), name
        )

    return coalesce(transform(names, resolve_alias), array())


def is_accepted() -> Column:
    """Return a predicate for parsed lines that are accepted as records."""
    return col("shape").isin(*ACCEPTED_SHAPES)


def is_rejected() -> Column:
    """Return a predicate for rejected lines. Empty lines are neither accepted nor rejected."""
    return col("shape").isin(*REJECTED_SHAPES)


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into unquoted fields; return null unless each is quote-free or fully quoted."""
    sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
    field_pattern = f'(?:"(?:[^"]++|"")*+"|[^"{sep}]*+)'
    raw_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_pattern}){sep}")
    )

    def unquote(text: Column) -> Column:
        unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.startswith('"'), unquoted).otherwise(text)

    return when(~line.contains('"'), split(line, sep)).when(
        line.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"),
        transform(raw_fields, unquote),
    )


def _cast_field(text: Column, field: StructField, layout: ExportFormat) -> Column:
    match field.dataType:
        case StringType():
            return text
        case LongType():
            return parse_id(text)
        case DoubleType():
            return parse_price(text)
        case TimestampNTZType():
            return parse_time(text, layout.time_pattern)
    return text.try_cast(field.dataType)
