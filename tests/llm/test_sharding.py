from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from starweir.llm import queries, queries_sql
from starweir.llm.sharding import (
    assign_shards,
    jump_hash,
    get_rows_to_reshard,
    write_shards,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def expected_shard(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    keys = np.append(
        np.random.default_rng(0).integers(-(2**63), 2**63, 2000), [0, 1, -1]
    )
    assert jump_hash(keys, shards).tolist() == [
        expected_shard(key, shards) for key in keys.tolist()
    ]


def test_resharding_moves_proportional_share_of_rows_to_new_shards_only(spark):
    moved_counts = collect_rows(
        get_rows_to_reshard(spark.range(50_000), 8, 10, key="id")
        .groupBy("new_shard")
        .count()
    )
    assert dict(moved_counts) == pytest.approx({8: 5000, 9: 5000}, rel=0.05)


def test_slots_are_contiguous_with_skewed_keys(spark, configure):
    configure(MANY_PARTITIONS_CONF)
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id"
    )
    sharded_rows = collect_rows(assign_shards(skewed_df, 3))
    assert_contiguous_slots([row[1:] for row in sharded_rows])
    assert (
        len(sharded_rows) == 6000
        and len({shard for key, shard, _ in sharded_rows if key is None}) == 1
    )


def test_assign_shards_preserves_edge_case_columns_and_handles_empty_input(
    odd_documents, no_documents
):
    sharded_df = assign_shards(odd_documents, 3)
    assert sharded_df.columns == odd_documents.columns
    assert_same_rows(
        sharded_df.select("doc_id", "text", "place", "task"),
        [(*row, "extra", "extra") for row in EDGE_CASE_ROWS],
    )
    assert_contiguous_slots(collect_rows(sharded_df.select("shard", "slot")))
    assert collect_rows(assign_shards(no_documents, 3)) == []


def test_shards_are_written_in_slot_order_regardless_of_input_partitioning(
    spark, tmp_path, configure
):
    expected = collect_rows(
        assign_shards(spark.range(500), 3, key="id").orderBy("shard", "slot")
    )
    configure(MANY_PARTITIONS_CONF)
    write_shards(spark.range(500).repartition(7), str(tmp_path / "shards"), 3, key="id")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        (key, int(file.parent.name[-1]))
        for file in files
        for key in pq.read_table(file)["id"].to_pylist()
    ]
    assert written_rows == [row[:2] for row in expected]


def test_sample_corpus_matches_sql_and_has_valid_shard_assignments(
    spark, sample_extract
):
    shards = queries.document_shards(spark, sample_extract).toArrow()
    assert_matches_sql(
        shards.select(["doc_id", "size", "law"]),
        sample_extract,
        queries_sql.DOCUMENT_SIZES,
    )
    assert_contiguous_slots(collect_rows(shards.select(["shard", "slot"])))
    transitions = set(collect_rows(shards.select(["shard", "grown_shard"])))
    assert transitions == {
        (shard, new_shard) for shard in range(8) for new_shard in (shard, 8)
    }
