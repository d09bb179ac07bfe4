"""Five-stage pipeline from raw documents to training tokens. Each stage is written as Parquet.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns, including
extra ones. Empty input gives empty output; see the operators' docstrings for other edge cases.
"""

import argparse
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from nextoffer.llm import bpe, decontamination, language, minhash, pii
from nextoffer.llm.pii_examples import generate_synthetic_annotations
from nextoffer.llm.queries import VOCABULARY_FILE
from nextoffer.llm.tables import read_table
from nextoffer.session import build_session, scale_shuffle_partitions, stored
from nextoffer.sources.storage import OutputFolder, compute_fingerprint, get_size_bytes
from nextoffer.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no language learned from ``lang``.

    Documents with a null ``lang`` are scored like any other, and duplicate rows are preserved.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% similarity on five-word shingles.

    Texts without words never count as duplicates. Keeps one row per id and drops null ids.
    """
    return minhash.drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item.

    Null and empty texts are retained. Keeps one row per id and drops null ids.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return pii.redact_pii(
        docs, pii.train_span_model(generate_synthetic_annotations(spark))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids, decoded_sha256`` per row; null text has no tokens."""
    return bpe.encode(
        docs, bpe.load_vocabulary(VOCABULARY_FILE), decode_again=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable_pipeline(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Like ``run_pipeline``, but save each stage to ``folder``, with row counts in ``funnel.json``.

    A rerun skips completed stages up to the first whose input has changed. A new benchmark
    therefore reruns only the last three stages, and a new vocabulary only the last.
    """
    output = OutputFolder(spark, folder)
    fingerprints_by_stage = {
        "language_id": compute_fingerprint(spark, table_path(data_dir, "documents")),
        "decontamination": compute_fingerprint(
            spark, table_path(data_dir, "benchmark")
        ),
        "byte_pair_encoding": zlib.crc32(
            repr(bpe.load_vocabulary(VOCABULARY_FILE)).encode()
        ),
    }
    docs = read_table(spark, data_dir, "documents")
    inputs = []
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        inputs.append((name, fingerprints_by_stage.get(name)))
        output.run_once(
            name, inputs, lambda: output.write(name, stage(spark, docs, data_dir))
        )
        docs = spark.read.parquet(output.path(name))
        row_counts[name] = docs.count()
    output.report("funnel", row_counts)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the stages on a data folder and write the token ids to a new folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output")
    parser.add_argument(
        "--resumable",
        action="store_true",
        help="keep a table per stage in the output folder, and skip those that are up to date",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    scale_shuffle_partitions(
        spark, get_size_bytes(spark, table_path(args.data_dir, "documents"))
    )
    if args.resumable:
        run_resumable_pipeline(spark, args.data_dir, args.output)
    else:
        run_pipeline(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
