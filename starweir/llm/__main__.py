"""CLI for corpus preparation: `python -m starweir.llm COMMAND --help` describes each job.

Every command reads a Parquet table and writes to a folder that must not already contain output. Commands that
filter or rewrite documents preserve all input columns, so they can be chained.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starweir.llm import (
    byte_bpe,
    chat,
    quality_ranking,
    quality_rules,
    scoring,
    secret_scan,
    sharding,
    token_files,
)
from starweir.llm.decontamination import WINDOW_WORDS, Decontaminator
from starweir.llm.jaccard_join import SHINGLE_WORDS, SIMILARITY_PERCENT, JaccardJoin
from starweir.llm.quality_rules import RiskPolicy
from starweir.session import build_session

ARGUMENTS = {
    "source": {"help": "Parquet table of documents, or of chat turns"},
    "target": {"help": "folder for the result"},
    "labels": {
        "help": "Parquet table of doc_id and quality, which is 1 for a good document and 0 for a bad one"
    },
    "benchmark": {"help": "Parquet table of item_id and text"},
    "vocabulary": {"help": "the tokenizer's file"},
    "shards": {"type": int, "help": "number of shards"},
    "--stratum": {
        "default": RiskPolicy.stratum,
        "help": "column within whose values the limit holds",
    },
    "--limit": {
        "type": float,
        "default": RiskPolicy.max_false_rejection,
        "help": "share of good texts at risk",
    },
    "--drop-share": {
        "type": float,
        "help": "quantile that scores 0.5 (default: the one that fits the labels best)",
    },
    "--shingle-words": {
        "type": int,
        "default": SHINGLE_WORDS,
        "help": "words per shingle",
    },
    "--percent": {
        "type": int,
        "default": SIMILARITY_PERCENT,
        "help": "Jaccard similarity from which texts link",
    },
    "--window-words": {
        "type": int,
        "default": WINDOW_WORDS,
        "help": "words in a row that count as a quotation",
    },
    "--cut": {
        "action": "store_true",
        "help": "cut the passages out instead of dropping their documents",
    },
    "--train-where": {
        "default": "true",
        "help": "SQL condition for the documents to learn from",
    },
    "--end-id": {
        "type": int,
        "required": True,
        "help": "id that follows every document",
    },
    "--by-words": {
        "action": "store_true",
        "help": "encode each distinct word once, if the tokenizer allows it",
    },
}


def filter_quality(documents: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that fail quality rules, using thresholds calibrated on the labels."""
    return quality_rules.drop_rejected(
        documents, _read_parquet(args.labels), RiskPolicy(args.stratum, args.limit)
    )


def rank_quality(documents: DataFrame, args: Namespace) -> DataFrame:
    """Score every document with a classifier trained on the labels."""
    return quality_ranking.rank_documents(
        documents, _read_parquet(args.labels), args.drop_share
    )


def deduplicate(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return JaccardJoin(documents, args.shingle_words, args.percent).drop_duplicates()


def decontaminate(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove documents or passages that overlap with a benchmark."""
    decontaminator = Decontaminator(_read_parquet(args.benchmark), args.window_words)
    return (
        decontaminator.cut_passages(documents)
        if args.cut
        else decontaminator.drop_documents(documents)
    )


def redact(documents: DataFrame, _: Namespace) -> DataFrame:
    """Replace every detected secret with a placeholder."""
    return secret_scan.redact_secrets(documents, secret_scan.train_on_corpus(documents))


def score(documents: DataFrame, args: Namespace) -> DataFrame:
    """Compute each document's code length under a language model trained on the corpus."""
    return scoring.score_documents(documents, expr(args.train_where))


def encode(documents: DataFrame, args: Namespace) -> DataFrame:
    """Encode each document as byte-level BPE token ids, using a rank file."""
    return byte_bpe.encode_texts(documents, args.vocabulary)


def pack(documents: DataFrame, args: Namespace) -> None:
    """Tokenize documents using a file from the tokenizers library, and write the ids as Simple-8b files."""
    token_files.write_token_files(
        documents, args.target, args.vocabulary, args.end_id, by_words=args.by_words
    )


def shard(documents: DataFrame, args: Namespace) -> None:
    """Write the documents as shards. More shards can be added later with little data movement."""
    sharding.write_shards(documents, args.target, args.shards)


def expand_chats(turns: DataFrame, _: Namespace) -> DataFrame:
    """Create one training example per assistant reply."""
    return chat.expand_conversations(turns)


# Maps each command to the arguments it takes between the source and the target.
COMMANDS = {
    filter_quality: ("labels", "--stratum", "--limit"),
    rank_quality: ("labels", "--drop-share"),
    deduplicate: ("--shingle-words", "--percent"),
    decontaminate: ("benchmark", "--window-words", "--cut"),
    redact: (),
    score: ("--train-where",),
    encode: ("vocabulary",),
    pack: ("vocabulary", "--end-id", "--by-words"),
    shard: ("shards",),
    expand_chats: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(
        prog="python -m starweir.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in ("source", *arguments, "target"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    if (result := args.command(_read_parquet(args.source), args)) is not None:
        result.write.parquet(args.target)


def _read_parquet(path: str) -> DataFrame:
    return (
        SparkSession.getActiveSession() or build_session("starweir corpus")
    ).read.parquet(path)


if __name__ == "__main__":
    main()
