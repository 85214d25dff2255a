"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory. All stages except the
last preserve their input columns, including any extra ones. Every stage processes the full text of each document
and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from starweir.llm.byte_bpe import encode_texts
from starweir.llm.corpus import read_documents, read_table, resolve_tokenizer_path
from starweir.llm.decontamination import Decontaminator
from starweir.llm.jaccard_join import JaccardJoin
from starweir.llm.quality_rules import drop_rejected
from starweir.llm.queries import BYTE_BPE_RANK_FILE
from starweir.llm.secret_scan import redact_secrets, train_on_corpus
from starweir.session import create_scratch_folder
from starweir.sources.files import Folder

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the fixed or calibrated quality rules, including rows with null or empty text.

    Each row is evaluated on its own text, so duplicate rows are either all kept or all dropped.
    """
    return drop_rejected(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact duplicates, near duplicates and repeated rows.

    Rows with a null id are kept, as are distinct documents that contain no words.
    """
    _configure_arrow_batch_size(spark)
    return JaccardJoin(docs).drop_duplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark, since the text around a question often leaks its answer.

    Rows with null or empty text are kept. Document ids are ignored.
    """
    _configure_arrow_batch_size(spark)
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`. No rows are dropped, and null text stays null."""
    _configure_arrow_batch_size(spark)
    return redact_secrets(docs, train_on_corpus(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, byte-level BPE token `ids`, token count, and SHA-256 hash of the decoded text.

    Null or empty text produces no tokens.
    """
    _configure_arrow_batch_size(spark)
    encoded = encode_texts(
        docs, resolve_tokenizer_path(BYTE_BPE_RANK_FILE), decode_again=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, checkpointing each stage's output as Parquet.

    Output is written to `target`, which defaults to a scratch folder. Rerunning with the same target resumes after
    the last completed stage.
    """
    output_dir = Folder(
        spark, target or create_scratch_folder(spark, "corpus-pipeline")
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not output_dir.contains(name):
            temp_name = f"_draft-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(output_dir / temp_name)
            output_dir.rename(temp_name, name)
        docs = spark.read.parquet(output_dir / name)
    return docs


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since each task holds several batches in memory."""
    spark.conf.set(ARROW_BATCH_BYTES, spark.conf.get(ARROW_BATCH_BYTES, "4m"))
