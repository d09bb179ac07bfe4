"""Pipeline tests on a synthetic corpus with injected duplicates, benchmark leaks and PII."""

import hashlib
import json
import random

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from tests.llm.support import documents, generate_random_words
from tests.support import collect_as_dict, create_df


def write_test_data(spark, data_dir, docs_df, benchmark_text):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_df(spark, [(1, benchmark_text)], "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    clean, duplicated, leaked, filler = (
        " ".join(generate_random_words(rng, 120)) for _ in range(4)
    )
    long_text = " ".join(generate_random_words(rng, 30_000))
    texts = [
        clean,
        duplicated,
        f"{duplicated} more",
        f"{leaked[:100]} {filler}",
        "write to jo@example.org",
        long_text,
    ]
    docs_df = documents(
        spark, [*texts, None, "", "404", (0, clean)], ["en", None, *["en"] * 8]
    )
    outputs = {}
    original_stored = corpus_pipeline.stored
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda df, name: outputs.setdefault(name, original_stored(df, name)),
    )

    tokens_df = corpus_pipeline.run_pipeline(
        spark, write_test_data(spark, tmp_path, docs_df, leaked)
    )

    *filtered_dfs, _ = outputs.values()
    assert all(stage_df.columns == docs_df.columns for stage_df in filtered_dfs)
    ids_by_stage = [
        sorted(row.doc_id for row in stage_df.collect()) for stage_df in filtered_dfs
    ]
    assert ids_by_stage == [
        [0, 0, 1, 2, 3, 4, 5],
        [0, 1, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 4, 5],
    ]
    expected_texts = {0: clean, 1: duplicated, 4: "write to [EMAIL]", 5: long_text}
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in expected_texts.items()
    }
    assert collect_as_dict(tokens_df, "doc_id", "decoded_sha256") == digests


def test_resume_reruns_only_incomplete_and_stale_stages(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    clean, leaked, newly_leaked = (
        " ".join(generate_random_words(rng, 40)) for _ in range(3)
    )
    docs_df = documents(spark, [clean, clean, leaked, newly_leaked, None], ["en"] * 5)
    data_dir = write_test_data(spark, tmp_path, docs_df, leaked)
    output_dir = tmp_path / "output"
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    started_stages = []
    failing_stages = {"decontamination"}

    def instrument_stage(name, stage):
        def run(spark, docs, sf_dir):
            started_stages.append(name)
            if name in failing_stages:
                return docs.withColumn("text", raise_error("stopped").cast("string"))
            return stage(spark, docs, sf_dir)

        return name, run

    def run_resumable():
        started_stages.clear()
        corpus_pipeline.main([data_dir, str(output_dir), "--resumable"])
        tokens_df = spark.read.parquet(str(output_dir / stage_names[-1]))
        return started_stages, sorted(row.doc_id for row in tokens_df.collect())

    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*s) for s in corpus_pipeline.STAGES],
    )
    with pytest.raises(Exception, match="stopped"):
        run_resumable()
    failing_stages.clear()
    assert run_resumable() == (stage_names[2:], [0, 3])
    assert run_resumable() == ([], [0, 3])

    new_benchmark_df = create_df(
        spark, [(2, newly_leaked)], "item_id long, text string"
    )
    new_benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet", mode="append")
    assert run_resumable() == (stage_names[2:], [0])
    funnel = json.loads((output_dir / "funnel.json").read_text())
    assert funnel == dict(zip(["documents", *stage_names], [5, 4, 3, 1, 1, 1]))


def test_cli_writes_empty_output_for_empty_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    data_dir = write_test_data(spark, tmp_path, documents(spark, []), None)
    corpus_pipeline.main([data_dir, f"{data_dir}/tokens"])
    assert spark.read.parquet(f"{data_dir}/tokens").collect() == []
