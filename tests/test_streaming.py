"""Test that each streaming job produces the same result after a mid-batch failure and restart."""

import shutil
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from nextoffer.plans.incremental import Recommendations, TransitionCounts
from nextoffer.streaming import feeds
from nextoffer.streaming import updates as streams
from nextoffer.streaming.exports import ExportLoader
from tests.support import (
    EXPORT_SCHEMA,
    UPDATE_SCHEMA,
    assert_rows_equal,
    day,
    create_export_df,
    create_df,
    create_matrix_df,
    make_purchase_records,
    record,
    update,
    write_export_file,
)


def create_stream(spark, base_dir, batches, schema=UPDATE_SCHEMA):
    for rows in batches:
        create_df(spark, rows, schema).coalesce(1).write.parquet(
            str(base_dir / "feed"), mode="append"
        )
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    return reader.parquet(str(base_dir / "feed"))


def run_with_restart(create_job, start_query, version, committed):
    """Fail a job just before or after it commits ``version``, then restart it and run to completion."""
    job = create_job()
    original_commit = job.table.commit

    def failing_commit(commit_version, df):
        if committed or commit_version != version:
            original_commit(commit_version, df)
        if commit_version == version:
            raise InterruptedError("stopped by the test")

    job.table.commit = failing_commit
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query(job).awaitTermination()

    job = create_job()
    start_query(job).awaitTermination()
    return job.read()


@pytest.mark.parametrize("committed", [False, True])
def test_subscription_state_reflects_highest_numbered_update(
    spark, tmp_path, committed
):
    batches = [
        [update(5, 1, 1, "a"), update(6, 1, None, "ignored")],
        [
            update(9, 2, 1, "b", status="Cancelado", monthly_price="-"),
            update(8, 3, 2, "c"),
        ],
        [update(7, 1, 1, "late"), update(8, 3, 2, "c")],
    ]
    stream = create_stream(spark, tmp_path, batches)
    states_df = run_with_restart(
        lambda: streams.SubscriptionStates(spark, str(tmp_path)),
        lambda job: job.start(stream),
        version=1,
        committed=committed,
    )
    expected = [(1, 9, 2, "b", "inativo", None), (2, 8, 3, "c", "ativo", 10.0)]
    assert_rows_equal(states_df.drop("changed_at"), expected)


def test_daily_activity_deduplicates_and_counts_by_event_date(spark, tmp_path):
    on_time = update(1, 1, 1, "a", delivered_at=day(701))
    late = update(
        2, 1, 1, "a", delivered_at=day(701) + timedelta(seconds=1), status=None
    )
    old = update(3, 1, 1, "a", changed_at=day(1), monthly_price="0")
    batches = [[on_time, on_time], [late], [old, late, on_time, update(4, 1, 1, None)]]
    stream = create_stream(spark, tmp_path, batches)
    counts_df = run_with_restart(
        lambda: streams.DailyActivity(spark, str(tmp_path)),
        lambda job: job.start(stream),
        version=1,
        committed=True,
    )
    assert_rows_equal(
        counts_df,
        [(day(700).date(), "a", 2, 1, 1, 1), (date(2016, 1, 1), "a", 1, 0, 0, 1)],
    )


def test_offer_hits_use_earliest_purchase_despite_late_arrival(spark, tmp_path):
    export_df = create_export_df(spark, make_purchase_records({1: "a", 2: "b"}))
    batches = [
        [
            update(5, 1, 7, "x"),
            update(1, 1, 1000, "known subscription"),
            update(2, 9, 8, "x"),
        ],
        [
            update(4, 1, 9, "PABX Virtual "),
            update(6, 2, 10, "x"),
            update(3, 2, 11, None),
        ],
    ]
    stream = create_stream(spark, tmp_path, batches)
    matrix_df = create_matrix_df(spark, {"a": ["x", "x", "PABX Virtual"]})
    hits_df = run_with_restart(
        lambda: streams.OfferHits(export_df, matrix_df, str(tmp_path)),
        lambda job: job.start(stream),
        version=0,
        committed=True,
    )
    assert_rows_equal(
        hits_df.drop("changed_at"), [(1, 4, "PABX Virtual", 2), (2, 6, "x", None)]
    )


def test_recommendations_recover_from_partially_applied_batch(spark, tmp_path):
    export_df = create_export_df(
        spark, make_purchase_records({1: "abcdefghijkl", 2: "a"})
    )
    batches = [
        [update(2, 1, 1000, "WR")],
        [update(1, 1, 1000, "late"), update(3, 2, 1001, "b")],
    ]
    stream = create_stream(spark, tmp_path, batches)
    matrix_df = create_matrix_df(spark, {"a": "x", "cdefghijkl": "y"})
    recommendations_df = run_with_restart(
        lambda: Recommendations(matrix_df, str(tmp_path)),
        lambda job: streams.start_rescoring_stream(job, export_df, stream),
        version=2,
        committed=False,
    )
    assert_rows_equal(recommendations_df, [(1, "cdefghijkl", ["y"])])


def test_transition_counts_are_retracted_for_superseded_records(spark, tmp_path):
    batches = [
        [
            record(1, 1, "a", day(1), source_order=5),
            record(1, 2, "b", day(2), source_order=6),
        ],
        [
            record(1, 1, "c", day(3), source_order=7),
            record(1, 2, "older", source_order=1),
        ],
    ]
    stream = create_stream(spark, tmp_path, batches, EXPORT_SCHEMA)
    counts_df = run_with_restart(
        lambda: TransitionCounts(spark, str(tmp_path)),
        lambda job: streams.start_transition_count_stream(job, stream),
        version=1,
        committed=True,
    )
    assert_rows_equal(counts_df, [(2, ["b"], "c", 1)])


def test_each_file_is_loaded_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    write_export_file(
        input_dir / "a.csv", ["1;1;x;Em ativação;1;;2017-03-09", '"', "2;2;x;;0"]
    )
    write_export_file(
        input_dir / "file_name=b.csv" / "volume=0" / "part", ["3;3;x;Ativo;1"]
    )
    (input_dir / "file_name=b.csv" / "volume=1").mkdir()
    (input_dir / "file_name=b.csv" / "volume=1" / "part").write_text("4;4;x;Ativo\n")
    totals_df = run_with_restart(
        lambda: ExportLoader(spark, str(output_dir)),
        lambda job: job.start(str(input_dir), files_per_batch=1),
        version=1,
        committed=False,
    )
    assert_rows_equal(
        totals_df,
        [
            ("a.csv", "ativo", 1, 1, datetime(2017, 3, 9)),
            ("a.csv", "inativo", 1, 0, None),
            ("b.csv", "ativo", 2, 1, None),
        ],
    )
    loaded_df = spark.read.parquet(str(output_dir / "records"))
    assert sorted(row.customer_id for row in loaded_df.collect()) == [1, 2, 3, 4]
    assert spark.read.parquet(str(output_dir / "rejected_lines")).count() == 1


def test_checkpoint_reset_fails_instead_of_skipping_batches(spark, tmp_path):
    stream = create_stream(spark, tmp_path, [[update(1, 1, 1, "a")]])
    streams.SubscriptionStates(spark, str(tmp_path / "job")).start(
        stream
    ).awaitTermination()
    shutil.copytree(
        tmp_path / "job", tmp_path / "reset", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(StreamingQueryException, match="belongs to another stream"):
        streams.SubscriptionStates(spark, str(tmp_path / "reset")).start(
            stream
        ).awaitTermination()


def test_split_into_batches_preserves_rows_and_arrival_order(spark):
    timestamps = [day(1) + timedelta(milliseconds=700 * i) for i in range(100)]
    feed_df = create_df(
        spark, [(ts,) for ts in reversed(timestamps)], "at timestamp_ntz"
    )
    batches = feeds.split_into_batches(feed_df, "at", 3)
    batch_timestamps = [
        sorted(row.at for row in batch_df.collect()) for batch_df in batches
    ]
    assert len(batch_timestamps) == 3 and sum(batch_timestamps, []) == timestamps
    assert feeds.split_into_batches(feed_df.limit(0), "at", 3) == []


def test_replayed_stream_emits_each_row_once_across_batches(spark, tmp_path):
    stream = feeds.replay_as_stream(spark.range(100), 3, str(tmp_path / "feed"))
    batches = []
    query = feeds.start(
        stream, lambda batch_df, _: batches.append(batch_df.collect()), str(tmp_path)
    )
    query.awaitTermination()
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))
