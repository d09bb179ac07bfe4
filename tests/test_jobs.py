import csv
from datetime import date, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from nextoffer import cli
from nextoffer.operators.cleaning import clean_subscriptions
from nextoffer.operators.histories import build_histories
from nextoffer.operators.scoring import recommend
from nextoffer.plans import (
    modelling_tables,
    preparation,
    recommendation,
    release,
    training,
)
from nextoffer.plans.incremental import Recommendations, records_from_export
from nextoffer.session import get_shared_folder, scale_shuffle_partitions
from nextoffer.sources.matrices import MatrixFormat, Releases, load_matrix
from nextoffer.sources.models import load_model
from nextoffer.sources.storage import OutputFolder
from tests.support import (
    assert_rows_equal,
    collect_as_dict,
    create_export_df,
    create_df,
    create_matrix_df,
    get_physical_plan,
    make_purchase_records,
    record,
    report,
    update,
    create_updates_df,
    write_export_file,
)

HISTORIES = {1: "ab", 2: "ab", 3: "acb", 4: "a", 5: "c"}


def read_csv_rows(directory):
    part_files = sorted(directory.glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ]


def list_part_files(directory):
    return set(directory.rglob("part-*"))


def stored(df, path):
    df.write.parquet(str(path), mode="overwrite")
    return str(path)


def stop(*args):
    raise InterruptedError


def test_overwrite_replaces_output_only_on_success_and_keeps_backup(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    original_df = output.write("table", spark.range(1))
    with pytest.raises(Exception, match="lost"):
        output.write(
            "table", spark.range(9).filter("assert_true(id < 8, 'lost') IS NULL")
        )
    assert_rows_equal(original_df, [(0,)])

    assert_rows_equal(output.write("table", spark.range(5, 6)), [(5,)])
    (backup_path,) = tmp_path.glob("_replaced/*/table")
    assert_rows_equal(spark.read.parquet(str(backup_path)), [(0,)])


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        "#a",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\t",
        "null",
    ]
    rows = [(value, index, value) for index, value in enumerate(values)]
    df = create_df(spark, rows, "first string, number long, last string")
    assert_rows_equal(OutputFolder(spark, str(tmp_path)).write_csv("texts", df), rows)


def test_recommend_from_files_overwrites_dated_csv_and_preserves_values(
    spark, tmp_path
):
    lines = ["1;1;Domínio;Ativo;1;;2017-03-01", "2;2;;Ativo;1", "3;3;Domínio;Ativo;1"]
    write_export_file(tmp_path / "in" / "1.csv", lines)
    write_export_file(tmp_path / "in" / "2.csv", ["3;3;Unlisted;Ativo;1;;2017-03-09"])
    recs_by_key = {"Domínio": [" Anúncios ", None, 'a, "b"'], "": ["", "x"]}
    paths = [
        str(tmp_path / "in"),
        stored(create_matrix_df(spark, recs_by_key), tmp_path / "matrix"),
    ]
    csv_dir = tmp_path / "out" / "recommendations_2017_3_9"
    csv_dir.mkdir(parents=True)
    (csv_dir / "part-left-by-a-stopped-run.csv").write_text("rec_1\nstale\n")
    (tmp_path / "out" / "notes.txt").write_text("not the job's")

    result = recommendation.recommend_from_files(spark, *paths, str(tmp_path / "out"))

    assert_rows_equal(
        result,
        [
            (" Anúncios ", None, 'a, "b"', "Domínio", 1, "2017_3_9"),
            ("", "x", None, "", 2, "2017_3_9"),
        ],
    )
    assert sorted(tuple(row.values()) for row in read_csv_rows(csv_dir)) == [
        ("", "x", "", "", "2"),
        (" Anúncios ", "", 'a, "b"', "Domínio", "1"),
    ]
    assert report(csv_dir.parent, "export_report") == {
        "name": csv_dir.name,
        "rows": 2,
        "columns": 5,
    }
    assert (tmp_path / "out" / "notes.txt").exists()


def test_run_resumes_after_interruption_and_recomputes_when_export_changes(
    spark, tmp_path, monkeypatch
):
    export_path = stored(
        create_export_df(spark, make_purchase_records(HISTORIES)), tmp_path / "export"
    )
    output_dir = tmp_path / "out"

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(recommendation, "_publish", stop)
        recommendation.train_and_recommend(spark, export_path, str(output_dir))
    completed_files = list_part_files(output_dir)

    resumed = recommendation.train_and_recommend(spark, export_path, str(output_dir))
    assert completed_files and completed_files < list_part_files(output_dir)
    assert_rows_equal(resumed, [(4, "a", ["b", "c"], "2016_1_3")])
    assert read_csv_rows(output_dir / "recommendations_2016_1_3") == [
        {"rec_1": "b", "rec_2": "c", "history_key": "a", "customer_id": "4"}
    ]

    with monkeypatch.context() as patch:
        patch.setattr(recommendation, "score_customers", stop)
        assert "Join" not in get_physical_plan(
            recommendation.train_and_recommend(spark, export_path, str(output_dir))
        )

    stored(
        create_export_df(spark, make_purchase_records({1: "az", 4: "a"})), export_path
    )
    recomputed = recommendation.train_and_recommend(spark, export_path, str(output_dir))
    assert_rows_equal(recomputed, [(4, "a", ["z"], "2016_1_2")])


def test_load_model_filters_by_level_and_rejects_incomplete_output(spark, tmp_path):
    export = create_export_df(spark, make_purchase_records(HISTORIES))
    output_dir = str(tmp_path)
    # Simulate a corrupt part file left by an interrupted run.
    (tmp_path / "model" / "level=9").mkdir(parents=True)
    (tmp_path / "model" / "level=9" / "part-unfinished.parquet").write_text("cut off")
    with pytest.raises(FileNotFoundError):
        load_model(spark, output_dir)

    assert_rows_equal(
        training.train(export, output_dir),
        [(2, ["a"], ["b", "c"]), (3, ["a", "c"], ["b"])],
    )
    assert_rows_equal(
        load_model(spark, output_dir, levels=[3]), [(3, ["a", "c"], ["b"])]
    )
    assert_rows_equal(training.train(export, output_dir, levels=[5]), [])


def test_wide_matrix_merges_identical_history_keys_and_pads_with_nulls(spark, tmp_path):
    histories = {1: ["AB", "C", "x"], 2: ["A", "BC", "x"], 3: [None, "C"]}
    wide_matrix = training.train_wide_matrix(
        create_export_df(spark, make_purchase_records(histories)), str(tmp_path)
    )
    expected = [(2, key, True, "C", "BC") for key in ("AB", "A", "fim")]
    assert_rows_equal(wide_matrix, [*expected, (3, "ABC", True, "x", None)])


def test_key_collisions_across_levels_resolve_consistently_in_all_jobs(spark, tmp_path):
    histories = {
        1: ["ab", "x"],
        2: "aby",
        3: "aby",
        4: "ab",
        5: ["ab"],
        6: ["cd", "x"],
        7: "cdy",
    }
    export = create_export_df(spark, make_purchase_records(histories))
    output_dir = str(tmp_path)
    per_level_matrix = training.train_wide_matrix(export, output_dir)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/shared_keys"),
        [("ab", [2, 3], 3), ("cd", [2, 3], 2)],
    )

    matrix = load_matrix(spark, f"{output_dir}/matrix")
    expected_recs = {4: ["y"], 5: ["y"]}
    incremental_recs = Recommendations(matrix, output_dir)
    incremental_recs.apply(0, records_from_export(export))
    scores = recommendation.store_scores(
        build_histories(clean_subscriptions(export)), matrix, output_dir
    )
    assert collect_as_dict(recommend(export, matrix), "customer_id", "rec_1") == {
        4: "y",
        5: "y",
    }
    assert (
        collect_as_dict(scores.filter("matched"), "customer_id", "recs")
        == expected_recs
    )
    assert (
        collect_as_dict(incremental_recs.read(), "customer_id", "recs") == expected_recs
    )
    assert_rows_equal(
        training.import_matrix(matrix, output_dir).filter("history_key = 'ab'"),
        [("ab", 1, "y", 1)],
    )
    with pytest.raises(ValueError, match="all levels"):
        recommend(export, per_level_matrix)


def test_load_matrix_requires_matching_format_for_custom_column_names(spark, tmp_path):
    path = stored(
        create_df(spark, [("a", "y", "x")], "chave string, top2 string, top1 string"),
        tmp_path,
    )
    assert_rows_equal(
        load_matrix(spark, path, MatrixFormat("chave", "top")), [("a", "x", "y")]
    )
    for matrix_format in (MatrixFormat(key="chave"), MatrixFormat(rank_prefix="top")):
        with pytest.raises(ValueError, match="a matrix needs"):
            load_matrix(spark, path, matrix_format)


def test_release_is_resumable_idempotent_and_supports_rollback(
    spark, tmp_path, monkeypatch
):
    export_path = stored(
        create_export_df(spark, make_purchase_records({1: "ab", 2: "a", 3: "z"})),
        tmp_path / "export",
    )
    new_purchases = [update(1, 2, 7, "b"), update(2, 2, 8, "x"), update(3, 3, 9, "x")]
    updates_path = stored(create_updates_df(spark, new_purchases), tmp_path / "updates")
    candidates = {"live": {"a": "x", "z": []}, "older": {"a": "xxb"}}
    matrix_paths = {
        name: stored(create_matrix_df(spark, rows), tmp_path / name)
        for name, rows in candidates.items()
    }
    releases_dir = tmp_path / "releases"

    def promote():
        return release.promote_best_matrix(
            spark, export_path, updates_path, matrix_paths, str(releases_dir)
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Releases, "make_current", stop)
        promote()
    assert_rows_equal(
        promote(),
        [
            ("live", 2, 1, 0, 0, 0.0, False),
            ("trained", 2, 1, 1, 1, 0.5, True),
            ("older", 2, 1, 0, 1, 0.25, False),
        ],
    )
    assert_rows_equal(load_matrix(spark, str(releases_dir)), [("a", "b")])

    (current_release,) = Releases(spark, str(releases_dir)).history()
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["make-current", str(releases_dir), current_release.replace("trained", "live")]
    )
    files_before_rerun = set(releases_dir.rglob("*"))
    promote()
    assert set(releases_dir.rglob("*")) == files_before_rerun
    assert collect_as_dict(
        load_matrix(spark, str(releases_dir)), "history_key", "rec_1"
    ) == {"a": "x", "z": None}


def test_import_matrix_reports_empty_lists_gaps_and_duplicates(spark, tmp_path):
    recs_by_key = {"fine": "ab", "empty": [], "hole": ["a", None, "b"], "repeat": "aab"}
    ranks = training.import_matrix(create_matrix_df(spark, recs_by_key), str(tmp_path))
    second_rank_rows = [("fine", 2, "b", 2), ("hole", 2, "b", 3), ("repeat", 2, "b", 3)]
    assert_rows_equal(
        ranks,
        second_rank_rows + [(key, 1, "a", 1) for key in ("fine", "hole", "repeat")],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "matrix_issues")),
        [("empty", 1, 0, 0), ("hole", 0, 1, 0), ("repeat", 0, 0, 1)],
    )


def test_cleaning_quarantines_unparseable_prices(spark, tmp_path):
    prices = ["1,00", "isento", None, ""]
    records = [record(i, i, "a", monthly_price=price) for i, price in enumerate(prices)]
    assert (
        preparation.store_clean(create_export_df(spark, records), str(tmp_path)).count()
        == 1
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "unreadable_prices"))
    assert collect_as_dict(quarantined_df, "source_order", "monthly_price") == {
        1: "isento",
        3: "",
    }


def test_history_and_scoring_jobs_write_summary_reports(spark, tmp_path):
    cleaned = clean_subscriptions(
        create_export_df(spark, make_purchase_records(HISTORIES))
    )
    histories = preparation.store_histories(cleaned, str(tmp_path))
    matrix = create_matrix_df(spark, {"ab": "xx", "c": []})
    scores = recommendation.store_scores(histories, matrix, str(tmp_path))
    expected = {1: ["x", "x"], 2: ["x", "x"], 3: None, 4: None, 5: []}
    assert collect_as_dict(scores, "customer_id", "recs") == expected
    assert report(tmp_path, "as_of") == {
        "as_of": "2016-01-03 00:00:00",
        "stamp": "2016_1_3",
    }
    assert report(tmp_path, "score_report") == {"matched": 3, "unmatched": 2}


def test_wide_histories_are_sorted_across_part_files(spark, tmp_path, many_partitions):
    records = make_purchase_records(
        {customer_id: str(customer_id * 37 % 101) for customer_id in range(100)}
    )
    histories = build_histories(clean_subscriptions(create_export_df(spark, records)))
    preparation.store_wide_histories(histories, str(tmp_path))
    part_files = sorted(tmp_path.glob("wide_histories/*.parquet"))
    row_numbers = [
        n for path in part_files for n in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(part_files) > 1 and row_numbers == list(range(1, 101))


def test_load_audience_returns_only_requested_product(spark, tmp_path):
    long_name = "é/" * 200
    after_a = ["", "", "", long_name]
    after_b = [long_name, long_name, long_name, ""]
    histories = [["a", item] for item in after_a] + [["b", item] for item in after_b]
    records = make_purchase_records(dict(enumerate([*histories, "a", "a", "a", "b"])))
    cleaned = clean_subscriptions(create_export_df(spark, records))
    recommendation.store_audiences(cleaned, str(tmp_path), size=2, min_customers=3)

    empty_name_audience = recommendation.load_audience(spark, str(tmp_path), "")
    assert_rows_equal(empty_name_audience, [("", 1, 8, 3.0), ("", 2, 9, 3.0)])
    long_name_audience = recommendation.load_audience(spark, str(tmp_path), long_name)
    assert_rows_equal(long_name_audience, [(long_name, 1, 11, 3.0)])


def test_long_product_names_with_common_prefix_get_separate_audience_partitions(
    spark, tmp_path
):
    item_1, item_2 = "x" * 300 + "1", "x" * 300 + "2"
    histories = [
        ["a", item_1],
        ["a", item_1],
        ["a", item_2],
        ["b", item_2],
        ["b", item_2],
        ["b", item_1],
    ]
    cleaned = clean_subscriptions(
        create_export_df(
            spark, make_purchase_records(dict(enumerate([*histories, *"ab"])))
        )
    )
    recommendation.store_audiences(cleaned, str(tmp_path), min_customers=2)
    assert len(list(tmp_path.glob("audiences/campaign=*"))) == 2


def test_booking_count_columns_handle_case_collisions_and_special_characters(
    spark, tmp_path
):
    purchases = [
        (1, "Site", 1),
        (1, "Site", 2),
        (2, "SITE", 2),
        (2, "late", 3),
        (None, "a.`b`", 1),
    ]
    records = [
        record(c, i, item, datetime(2017, m, 1))
        for i, (c, item, m) in enumerate(purchases)
    ]
    cleaned = clean_subscriptions(create_export_df(spark, records))
    wide_df, long_df = modelling_tables.store_booking_counts(
        cleaned, str(tmp_path), date(2017, 1, 1), 2
    )
    assert wide_df.columns == [
        "customer_id",
        "bought_SITE",
        "bought_Site_",
        "bought_a.`b`",
    ]
    assert_rows_equal(wide_df, [(1, 0, 2, 0), (2, 1, 0, 0)])
    assert collect_as_dict(long_df.filter("customer_id = 1"), "item", "bought") == {
        "Site": 2,
        "SITE": 0,
        "a.`b`": 0,
    }


def test_cli_booking_counts_accepts_custom_window(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    export_path = stored(
        create_export_df(spark, make_purchase_records({1: "abb"})), tmp_path / "export"
    )
    cli.main(
        [
            "booking-counts",
            export_path,
            str(tmp_path),
            "--cutoff",
            "2016-01-02",
            "--months",
            "1",
        ]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "booking_counts")), [(1, 2)])


def test_backfill_overwrites_only_requested_cutoffs(spark, tmp_path):
    january, february, march = (date(2017, month, 1) for month in (1, 2, 3))

    def backfill(item, month, cutoffs):
        export = create_export_df(spark, [record(1, 1, item, datetime(2017, month, 5))])
        cleaned = clean_subscriptions(export)
        return modelling_tables.backfill_booking_counts(
            cleaned, str(tmp_path), cutoffs, 6
        )

    backfill("old", 3, [january, february, march])
    result = backfill("new", 2, [february, march])
    assert_rows_equal(result, [(january, 1, "old", 1), (february, 1, "new", 1)])


def test_cli_trains_matrix_and_scores_export_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    histories = {1: ["ab", "x"], 2: ["a", "b", "y"]}
    export_path = stored(
        create_export_df(spark, make_purchase_records(histories)), tmp_path / "export"
    )
    write_export_file(
        tmp_path / "in" / "1.csv", ["7;1;ab;Ativo;1", "8;2;a;Ativo;1", "8;3;b;Ativo;1"]
    )

    cli.main(["train-matrix", export_path, str(tmp_path)])
    cli.main(
        ["recommend", str(tmp_path / "in"), str(tmp_path / "matrix"), str(tmp_path)]
    )

    rows = read_csv_rows(tmp_path / "recommendations_undated")
    assert sorted((row["customer_id"], row["rec_1"], row["rec_2"]) for row in rows) == [
        ("7", "b", "x"),
        ("8", "b", "x"),
    ]


def test_settings_file_overrides_rules_and_export_format(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    (tmp_path / "settings.toml").write_text("""
        rules.excluded_items = ["Legacy"]
        format.time_pattern = "dd/MM/yyyy"
        format.columns = [
            "region", "item", "customer_id", "subscription_id", "status", "price", "installed_at"
        ]
        """)
    write_export_file(
        tmp_path / "in" / "1.csv",
        ["S;WR;7;1;Ativo;1;09/03/2017", "S;Legacy;7;2;Ativo;1"],
    )
    paths = [
        str(tmp_path / "in"),
        stored(create_matrix_df(spark, {"WR": "x"}, 1), tmp_path / "matrix"),
    ]

    cli.main(
        [
            "--settings",
            str(tmp_path / "settings.toml"),
            "recommend",
            *paths,
            str(tmp_path),
        ]
    )

    expected = [{"rec_1": "x", "history_key": "WR", "customer_id": "7"}]
    assert read_csv_rows(tmp_path / "recommendations_2017_3_9") == expected


@pytest.mark.parametrize(("input_bytes", "partitions"), [(1000, "8"), (2**40, "8192")])
def test_shuffle_partitions_scale_with_input_size_and_never_decrease(
    spark, configure, input_bytes, partitions
):
    configure("spark.sql.shuffle.partitions", "8")
    scale_shuffle_partitions(spark, input_bytes)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
