"""Jobs that produce a model by training on an export or importing a wide matrix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    max_by,
    row_number,
    size,
    sort_array,
)

from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.histories import build_histories
from nextoffer.operators.matrix import (
    matrix_issues,
    unpivot_matrix,
    expand_rank_columns,
)
from nextoffer.operators.ranking import Ranking, train_model
from nextoffer.operators.transitions import count_transitions, aggregate_by_text_key
from nextoffer.rules import DEFAULT_RULES, Rules
from nextoffer.sources.models import load_model, save_model
from nextoffer.sources.storage import OutputFolder


def train(
    records: DataFrame,
    folder: str,
    levels: Sequence[int] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Train the given levels (all by default) on an export, save the model and load it back."""
    histories = build_histories(clean_subscriptions(records, rules), rules)
    save_model(train_model(histories, rules, levels), folder)
    return load_model(records.sparkSession, folder)


def train_wide_matrix(
    records: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the scoring ``matrix``, and write and return all levels' rankings as ``matrix_levels``.

    Text keys that occur at multiple levels are written to ``shared_keys``.
    """
    output = OutputFolder(records.sparkSession, folder)
    histories = build_histories(clean_subscriptions(records, rules), rules)
    levels = output.write("matrix_levels", build_wide_ranking(histories, rules))
    output.write("matrix", select_serving_rows(levels))
    levels_by_key = levels.groupBy("history_key").agg(
        sort_array(collect_list("level")).alias("levels"),
        max_by("level", "serves").alias("serving_level"),
    )
    output.write("shared_keys", levels_by_key.filter(size("levels") > 1))
    return levels


def build_wide_ranking(histories: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per level and text key, with enough rank columns for the longest list.

    When levels share a text key, ``serves`` flags the one with the highest transition count; ties
    go to the lowest level.
    """
    ranking = Ranking(
        aggregate_by_text_key(count_transitions(histories, rules)), key="history_key"
    )
    level_rank = row_number().over(
        Window.partitionBy("history_key").orderBy(desc("n_key"), "level")
    )
    rec_lists = ranking.orderings().select(
        "level", "history_key", (level_rank == 1).alias("serves"), "recs"
    )
    return expand_rank_columns(rec_lists, max(ranking.width(), 1))


def select_serving_rows(levels: DataFrame) -> DataFrame:
    """Extract the scoring matrix from the output of ``build_wide_ranking``."""
    return levels.filter("serves").drop("level", "serves")


def import_matrix(matrix: DataFrame, folder: str) -> DataFrame:
    """Unpivot a wide matrix into ``ranks`` and write its data quality issues to ``matrix_issues``."""
    output = OutputFolder(matrix.sparkSession, folder)
    output.write("matrix_issues", matrix_issues(matrix))
    return output.write("ranks", unpivot_matrix(matrix))
