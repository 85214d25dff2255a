"""Smoke tests for every corpus CLI command on small tables. The credential and chat turns are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starweir.llm.__main__ import main
from starweir.llm.corpus import resolve_tokenizer_path
from starweir.llm.queries import BYTE_BPE_RANK_FILE, WORD_TOKENIZER
from starweir.llm.token_files import read_token_files
from tests.llm.samples import generate_text

TABLES = {
    "documents": {
        "doc_id": [1, 2, 3],
        "text": [generate_text(1, 60), generate_text(1, 60), "token=abc123def"],
        "site": ["a"] * 3,
    },
    "labels": {"doc_id": [1, 3], "quality": [1, 0]},
    "benchmark": {"item_id": [1], "text": [generate_text(1, 12)]},
    "turns": {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["user", "assistant"],
        "text": ["Hi", "Hello"],
    },
}


@pytest.mark.parametrize(
    ("command", "condition", "rows"),
    [
        ("filter-quality documents labels target --stratum site", "true", 2),
        ("rank-quality documents labels target", "score >= 0.5", 2),
        ("deduplicate documents target --percent 100", "true", 2),
        ("decontaminate documents benchmark target", "true", 1),
        ("decontaminate documents benchmark target --cut", "text LIKE '[removed]%'", 2),
        ("redact documents target", "text = 'token=[REDACTED]'", 1),
        ("score documents target --train-where doc_id=1", "n_known = n_tokens", 2),
        ("encode documents ranks target", "size(ids) > 0", 3),
        (
            "pack documents tokenizer target --end-id 7 --by-words",
            "element_at(ids, -1) = 7",
            3,
        ),
        ("shard documents 2 target", "shard < 2", 3),
        ("expand-chats turns target", "loss_end - loss_start = 5", 1),
    ],
)
def test_command_writes_expected_rows(spark, tmp_path, command, condition, rows):
    paths = {name: str(tmp_path / name) for name in (*TABLES, "target")}
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), paths[name])
    paths |= {
        "ranks": resolve_tokenizer_path(BYTE_BPE_RANK_FILE),
        "tokenizer": resolve_tokenizer_path(WORD_TOKENIZER),
    }
    main([paths.get(arg, arg) for arg in command.split()])
    output_path = paths["target"]
    result_df = (
        read_token_files(spark, output_path)
        if command.startswith("pack")
        else spark.read.parquet(output_path)
    )
    assert result_df.filter(condition).count() == rows
