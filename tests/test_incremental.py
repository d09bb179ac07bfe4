import pytest
from pyspark.sql.functions import assert_true, col, lit

from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.histories import build_histories
from nextoffer.operators.transitions import count_transitions
from nextoffer.plans.incremental import (
    Recommendations,
    TransitionCounts,
    records_from_export,
    records_from_updates,
    merge_matrix,
    merge_updates,
)
from nextoffer.sources.keyed_table import KeyedTable
from nextoffer.streaming.feeds import split_into_batches
from tests.support import (
    assert_rows_equal,
    collect_as_dict,
    day,
    create_export_df,
    create_df,
    create_matrix_df,
    get_physical_plan,
    make_purchase_records,
    record,
    measure_rows_read,
    update,
    create_updates_df,
)

ROW_SCHEMA = "key long, value string, deleted boolean"


def test_commits_upsert_delete_and_compact(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    commits = [
        [(1, "a", False), (2, "b", False), (None, "c", False)],
        [(1, None, True), (None, "d", False)],
        [(1, "e", False), (2, None, True)],
        [(3, "f", False), (None, None, True)],
    ]
    for version, rows in enumerate(commits):
        table.commit(version, create_df(spark, rows, ROW_SCHEMA))
    table.commit(3, create_df(spark, [(9, "replayed", False)], ROW_SCHEMA))

    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert_rows_equal(reopened.read(), [(1, "e"), (3, "f")])
    assert_rows_equal(reopened.read(as_of=1), [(2, "b"), (None, "d")])
    assert_rows_equal(
        reopened.read(2, matching=create_df(spark, [(None,), (2,)], "key long")),
        [(None, "d")],
    )
    assert_rows_equal(reopened.changes(2), commits[2])
    scanned_dirs = {path.split("/")[-2] for path in reopened.read().inputFiles()}
    assert scanned_dirs == {"0000000002-snapshot", "0000000003-changes"}


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.commit(0, spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.commit(
            1, spark.range(9).filter(assert_true(col("id") < 8, "lost").isNull())
        )
    assert table.version() == 0
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.commit(1, spark.range(3))
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_late_updates_do_not_overwrite_newer_records(spark, tmp_path):
    export = create_export_df(
        spark,
        [record(1, subscription_id, "old") for subscription_id in (1, 2, 3, None)],
    )
    first_batch = [
        update(9, 1, 1, "new"),
        update(8, 1, 2, "WR"),
        update(7, 1, 3, "x", status="Suspenso"),
    ]
    late_batch = [
        update(1, 1, 1, "late"),
        update(2, 1, 2, "late"),
        update(0, 1, None, "no id"),
        first_batch[0],
    ]
    merged = merge_updates(
        export,
        [create_updates_df(spark, batch) for batch in (first_batch, late_batch)],
        str(tmp_path),
    )
    assert collect_as_dict(merged, "subscription_id", "item") == {
        1: "new",
        3: "old",
        None: "no id",
    }


def test_transition_counts_track_reassigned_subscriptions_and_ignore_duplicates(
    spark, tmp_path, nothing_broadcast
):
    records = make_purchase_records({1: "abcdefghijkl", 2: "ab", 3: "ab"})
    changes = [update(1, 2, 1000, "a", day(0)), update(2, 4, 5, "z")]
    counts = TransitionCounts(spark, str(tmp_path))
    counts.apply(0, records_from_export(create_export_df(spark, records)))
    counts.apply(1, records_from_updates(create_updates_df(spark, changes)))
    counts.apply(2, records_from_updates(create_updates_df(spark, changes)))

    recomputed = build_histories(
        clean_subscriptions(create_export_df(spark, records + changes))
    )
    assert_rows_equal(counts.read(), count_transitions(recomputed).collect())
    assert_rows_equal(
        counts.moved(1).filter("level = 2"),
        [(2, ["a"], "b", 3, 1), (2, ["a"], "a", 0, 1), (2, ["b"], "c", 0, 1)],
    )
    assert counts.moved(2).isEmpty()


def test_rescoring_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    recommendations = Recommendations(
        create_matrix_df(spark, {"a": "xy", "ab": [None, "z"]}), str(tmp_path)
    )
    recommendations.apply(
        0,
        records_from_export(
            create_export_df(spark, make_purchase_records({1: "a", 2: "a", 3: "a"}))
        ),
    )
    changes = [
        update(1, 1, 7, "b", day(9)),
        update(2, 4, 2000, "a"),
        update(3, 3, 3000, "a"),
    ]
    for version in (1, 1, 2):
        recommendations.apply(
            version, records_from_updates(create_updates_df(spark, changes))
        )

    assert_rows_equal(
        recommendations.actions(1),
        [
            (1, "update", "a", "ab", "z"),
            (2, "delete", "a", None, None),
            (4, "insert", None, "a", "x"),
        ],
    )
    assert recommendations.actions(2).isEmpty()
    assert_rows_equal(
        recommendations.read(),
        [(1, "ab", ["z"]), (3, "a", ["x", "y"]), (4, "a", ["x", "y"])],
    )


def test_merge_updates_resumes_from_extended_feed_or_new_batches_without_data_loss(
    spark, tmp_path
):
    records = [record(1, 1, "old")]
    feed = [
        update(i, i, i % 6, f"item {i}", delivered_at=day(700 + i)) for i in range(8)
    ]
    export = create_export_df(spark, records)

    def make_batches(num_updates):
        return split_into_batches(
            create_updates_df(spark, feed[:num_updates]), "delivered_at", 2
        )

    def assert_matches_full_recompute(merged, num_updates):
        recomputed = clean_subscriptions(
            create_export_df(spark, records + feed[:num_updates])
        )
        assert collect_as_dict(merged, "subscription_id", "item") == collect_as_dict(
            recomputed, "subscription_id", "item"
        )

    merge_updates(export, make_batches(3)[:1], str(tmp_path))
    assert_matches_full_recompute(
        merge_updates(export, make_batches(6), str(tmp_path)), 6
    )
    assert_matches_full_recompute(
        merge_updates(export, [create_updates_df(spark, feed[6:])], str(tmp_path)), 8
    )


def test_small_commits_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.commit(0, spark.range(20_000))
    for version in (1, 2, 3):
        table.commit(
            version,
            create_df(
                spark, [(version, True), (-version, False)], "id long, deleted boolean"
            ),
        )
    assert_rows_equal(table.read().filter("id < 5"), [(-3,), (-2,), (-1,), (0,), (4,)])
    scanned_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_dirs == {"0000000000-snapshot", "0000000003-rollup"}


def test_small_batch_avoids_full_table_scan(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "2")
    num_rows, id_col = 400_000, col("id")
    export = spark.range(num_rows).select(
        id_col.alias("source_order"),
        id_col.alias("subscription_id"),
        (id_col % (num_rows // 2)).alias("customer_id"),
        *(
            lit(value).alias(name)
            for name, value in record(0, 0, "a").items()
            if "_" not in name
        ),
        lit("1").alias("monthly_price"),
        lit(None).cast("timestamp_ntz").alias("installed_at"),
    )
    counts = TransitionCounts(spark, str(tmp_path))
    counts.apply(0, records_from_export(export))

    batch = records_from_updates(
        create_updates_df(spark, [update(1, 7, num_rows, "b")])
    )
    assert 0 < measure_rows_read(spark, lambda: counts.apply(1, batch)) < num_rows / 50
    assert_rows_equal(
        counts.read().filter("level = 2"),
        [(2, ["a"], "a", num_rows // 2 - 1), (2, ["b"], "a", 1)],
    )


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_changes_are_broadcast_or_read_once(spark, tmp_path, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    commits = [
        [
            (1, "a", False),
            (2, "b", False),
            (None, "c", False),
            (4, "d", False),
            (4, "d", False),
        ],
        [(1, None, True), (None, "e", False)],
        [],
        [(1, "f", False), (2, None, True), (3, None, True)],
    ]
    for version, rows in enumerate(commits):
        table.commit(version, create_df(spark, rows, ROW_SCHEMA))

    assert_rows_equal(table.read(), [(1, "f"), (None, "e"), (4, "d"), (4, "d")])
    assert_rows_equal(
        table.read(1, matching=create_df(spark, [(None,), (1,)], "key long")),
        [(None, "e")],
    )
    if threshold == "-1":
        assert measure_rows_read(spark, table.read().collect) == sum(map(len, commits))
    else:
        assert "Exchange hashpartitioning" not in get_physical_plan(table.read())


def test_batch_does_not_read_stored_recommendations_or_rescore_price_only_changes(
    spark, tmp_path, monkeypatch
):
    recommendations = Recommendations(
        create_matrix_df(spark, {"a": "x", "b": "y"}), str(tmp_path)
    )
    records = [record(1, 1, "a"), record(2, 2, "a"), record(3, None, None, None)]
    recommendations.apply(0, records_from_export(create_export_df(spark, records)))
    price_updates = [
        update(1, 1, 1, "a", monthly_price="20"),
        update(2, 3, None, None, None, monthly_price="20"),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(
            recommendations.table,
            "read",
            lambda *_, **__: pytest.fail("lists were read"),
        )
        recommendations.apply(
            1,
            records_from_updates(
                create_updates_df(spark, [*price_updates, update(3, 2, 2, "b")])
            ),
        )

    assert_rows_equal(recommendations.purchases.affected_customers(1), [(2,)])
    assert_rows_equal(recommendations.read(), [(1, "a", ["x"]), (2, "b", ["y"])])
    prices = collect_as_dict(
        recommendations.purchases.subscriptions.cleaned(), "subscription_id", "price"
    )
    assert prices == {1: 20, 2: 10, None: 20}


def test_rescoring_handles_nulls_duplicates_and_unmatched_histories(
    spark, tmp_path, nothing_broadcast
):
    recommendations = Recommendations(
        create_matrix_df(spark, {"a": "x", "": "y", "e": []}), str(tmp_path)
    )
    records = make_purchase_records({1: "a", 2: "a", 3: "a", 4: "q", 5: "a", 6: "q"})
    records += [record(None, 70, "a"), record(8, None, "a")]
    recommendations.apply(0, records_from_export(create_export_df(spark, records)))
    changes = [
        update(1, None, 1000, "a"),
        update(2, 2, 2000, None),
        update(3, 3, 3000, "q"),
        update(4, 4, 4000, "r"),
        update(5, 5, 5000, "a", None),
        update(6, 6, 6000, "e"),
        update(7, 7, 70, "a"),
        update(8, 8, None, "WR"),
    ]
    recommendations.apply(
        1, records_from_updates(create_updates_df(spark, changes * 2))
    )
    recommendations.apply(2, records_from_updates(create_updates_df(spark, [])))

    assert_rows_equal(
        recommendations.actions(0),
        [(c, "insert", None, "a", "x") for c in (1, 2, 3, 5, 8)],
    )
    assert_rows_equal(
        recommendations.actions(1),
        [
            *[(customer_id, "delete", "a", None, None) for customer_id in (1, 3, 8)],
            (2, "update", "a", "", "y"),
            (6, "insert", None, "e", None),
            (7, "insert", None, "a", "x"),
        ],
    )
    assert_rows_equal(
        recommendations.read(),
        [(2, "", ["y"]), (5, "a", ["x"]), (6, "e", []), (7, "a", ["x"])],
    )


def test_merge_matrix_upserts_entire_rows(spark, tmp_path):
    merge_matrix(
        create_matrix_df(spark, {"a": "xy", "b": "xy"}, width=2), 0, str(tmp_path)
    )
    new_matrix = create_matrix_df(spark, {"a": "z", "c": "xyz"})
    expected = [
        ("a", "replaced", "z", None, None),
        ("b", "kept", "x", "y", None),
        ("c", "inserted", "x", "y", "z"),
    ]
    assert_rows_equal(merge_matrix(new_matrix, 1, str(tmp_path)), expected)
    assert_rows_equal(merge_matrix(new_matrix, 1, str(tmp_path)), expected)

    merged = merge_matrix(
        create_matrix_df(spark, {"b": "q"}, width=1), 2, str(tmp_path)
    )
    assert collect_as_dict(merged, "history_key", "rec_3") == {
        "a": None,
        "b": None,
        "c": "z",
    }
