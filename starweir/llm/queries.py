"""Queries that run each operator on a folder of corpus tables and summarize its output in a few columns per row.

The digests allow two runs or implementations to be compared without comparing the full texts and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    first,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from starweir.llm.byte_bpe import encode_texts
from starweir.llm.chat import expand_conversations, parse_turns, trainable_text
from starweir.llm.corpus import (
    is_held_out,
    read_documents,
    read_table,
    text_or_empty,
    resolve_tokenizer_path,
)
from starweir.llm.decontamination import Decontaminator
from starweir.llm.jaccard_join import JaccardJoin
from starweir.llm.quality_ranking import rank_documents
from starweir.llm.quality_rules import evaluate_documents
from starweir.llm.scoring import score_documents
from starweir.llm.secret_scan import (
    SECRET_PATTERNS,
    TAGGED_KIND,
    find_secrets,
    train_on_corpus,
)
from starweir.llm.sharding import assign_shards, with_shard
from starweir.llm.token_files import read_token_files, write_token_files
from starweir.session import create_scratch_folder

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 1
BYTE_BPE_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHARDS = 8
RANKING_FOLDS, SCORING_FOLDS = 3, 5


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's span counts by kind, a digest of its full regex matches, and all `kind:start:end` spans."""
    documents = read_documents(spark, folder)
    findings = find_secrets(documents, train_on_corpus(documents), whole_matches=True)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != TAGGED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TAGGED_KIND),
    )


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the corpus through Simple-8b token files and return each document's offset, length and checksum."""
    documents = read_table(spark, folder, "documents")
    output_dir = create_scratch_folder(spark, "token-files")
    write_token_files(
        documents,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
        by_words=True,
    )
    reloaded = read_token_files(spark, output_dir, as_bytes=True)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and the digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, folder),
        resolve_tokenizer_path(BYTE_BPE_RANK_FILE),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component's minimum id at 75% similarity."""
    return JaccardJoin(read_documents(spark, folder)).classes()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Bradley-Terry quality score, trained without the labels of the held-out third."""
    held_out = is_held_out(RANKING_FOLDS)
    ranked = rank_documents(
        read_documents(spark, folder),
        read_table(spark, folder, "labels").filter(~held_out),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return ranked.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "strength",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a summary of the matched items."""
    report = Decontaminator(read_table(spark, folder, "benchmark")).report(
        read_documents(spark, folder)
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among eight shards, and its shard after a ninth is added."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return with_shard(assign_shards(metadata, SHARDS), SHARDS + 1, name="grown_shard")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained without the held-out fifth of the corpus."""
    held_out = is_held_out(SCORING_FOLDS)
    scores = score_documents(read_documents(spark, folder), ~held_out)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )
    return scores.select("doc_id", held_out.alias("held_out"), *metric_cols)


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, parse them back, and hash each conversation's turns and targets."""
    parsed = expand_conversations(turns, keep_unanswered=True).select(
        "conv_id",
        when(col("is_last"), parse_turns(col("text"))).alias("turns"),
        struct("n_turns", trainable_text().alias("text")).alias("target"),
        length("text").alias("chars"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        first("turns", ignorenulls=True).alias("turns"),
        sort_array(collect_list("target")).alias("targets"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    target_text = array_join("targets.text", "")
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(target_text).cast("long").alias("loss_chars"),
        sha2(target_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("targets").cast("long").alias("n_examples"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it passes the fixed rules and its language's certified cutoffs."""
    evaluated = evaluate_documents(
        read_documents(spark, folder), read_table(spark, folder, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)
