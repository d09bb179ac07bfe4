"""Detect likely spelling variants of a label that exact-match cleaning treats as distinct."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    pandas_udf,
    regexp_replace,
    struct,
    trim,
)

from nextoffer.operators.joins import lookup_join
from nextoffer.session import checkpoint

LABEL_FIELDS = ("item", "status", "billing_period")


def label_spellings(
    records: DataFrame, fields: Sequence[str] = LABEL_FIELDS
) -> DataFrame:
    """Find the values of each field that differ only in case, accents or spacing.

    ``usual`` is the most frequent spelling, with ties broken by ascending code point order.
    """
    spellings = checkpoint(
        records.unpivot([], list(fields), "field", "spelling")
        .dropna()
        .groupBy("field", "spelling")
        .agg(count("*").alias("records"))
        .withColumn("folded", normalize_label(col("spelling")))
    )
    variant_groups = (
        spellings.groupBy("field", "folded")
        .agg(
            min_by("spelling", struct(-col("records"), "spelling")).alias("usual"),
            F.sum("records").alias("group_records"),
            count("*").alias("spellings"),
        )
        .where(col("spellings") > 1)
    )
    variants = lookup_join(
        spellings, checkpoint(variant_groups), ["field", "folded"], facts_stored=True
    )
    return variants.select(
        "field", "spelling", "folded", "usual", "records", "group_records"
    )


def normalize_label(label: Column) -> Column:
    """Normalize a non-null label: strip accents, lowercase, trim and collapse repeated spaces.

    Spark has no Unicode decomposition, so this uses a pandas UDF. Apply it to distinct labels
    rather than to every record.
    """

    @pandas_udf("string")
    def strip_accents_and_lowercase(labels: pd.Series) -> pd.Series:
        decomposed = labels.str.normalize("NFD")
        combining_marks = [
            char
            for char in set("".join(decomposed))
            if unicodedata.category(char) == "Mn"
        ]
        return decomposed.str.translate(
            dict.fromkeys(map(ord, combining_marks))
        ).str.lower()

    return regexp_replace(trim(strip_accents_and_lowercase(label)), " +", " ")
