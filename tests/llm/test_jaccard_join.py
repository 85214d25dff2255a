from __future__ import annotations

from collections import Counter
from random import Random

from starweir.llm import corpus, queries, queries_sql
from starweir.llm.components import connected_components
from starweir.llm.jaccard_join import JaccardJoin
from tests.building import df_from_tuples
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["new"], [f"typo{rng.randrange(99)}"]]
        )
    return " ".join(words)


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate chains of edited copies near the similarity threshold, plus short texts dominated by a shared passage."""
    rng, texts = Random(seed), []
    for cluster_id in range(12):
        variants = [generate_text(100 * seed + cluster_id, rng.choice([30, 60, 150]))]
        for _ in range(rng.choice([1, 5, 50])):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randrange(4))
            )
        texts += variants
    texts += [
        f"{generate_text(7, 50)} {generate_text(1000 + n, rng.randrange(1, 25))}"
        for n in range(60)
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def expected_classes(
    rows: list[tuple], edges: list[tuple], shingle_words: int = 5
) -> list[tuple]:
    sizes = dict(
        sorted(
            (doc_id, len(brute_force.shingles(text, shingle_words)))
            for doc_id, text in rows
            if doc_id is not None
        )
    )
    return [
        (doc_id, sizes[doc_id], component_id)
        for doc_id, component_id in brute_force.components(sizes, edges).items()
    ]


def test_sample_corpus_matches_sql(spark, sample_extract):
    clusters_df = queries.near_duplicate_classes(spark, sample_extract)
    assert_matches_sql(clusters_df, sample_extract, queries_sql.NEAR_DUPLICATE_CLASSES)


def test_clusters_pairs_and_link_counts_match_brute_force(spark):
    rows = generate_near_duplicates(seed=1)
    edges = brute_force.jaccard_pairs(rows)
    join = JaccardJoin(make_documents_df(spark, rows), group_tokens=4000)
    assert_same_rows(join.classes(), expected_classes(rows, edges))
    duplicate_ids = {
        larger_id
        for _, larger_id, intersection_size, union_size in edges
        if intersection_size == union_size
    }
    assert_same_rows(
        join.pairs(), [edge for edge in edges if not duplicate_ids & set(edge[:2])]
    )
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    assert_same_rows(
        join.link_counts(), [(doc_id, degrees[doc_id]) for doc_id, _ in rows]
    )


def test_custom_threshold_with_minimal_groups_and_broadcast_disabled(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", -1)
    rows = generate_near_duplicates(seed=2)
    join = JaccardJoin(
        make_documents_df(spark, rows), shingle_words=3, percent=88, group_tokens=1
    )
    assert_same_rows(
        join.classes(),
        expected_classes(rows, brute_force.jaccard_pairs(rows, 3, 88), 3),
    )


def test_handles_edge_cases_and_similarity_equal_to_threshold(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(map(" ".join, (words, words[:79], words[26:])), start=50),
        (53, generate_text(4, 70)),
    ]
    documents_df = make_documents_df(spark, rows, clashing=True)
    join = JaccardJoin(documents_df)
    expected = expected_classes(rows, brute_force.jaccard_pairs(rows))
    assert {
        (51, 75, 50),
        (52, 74, 52),
        (53, 66, 40),
        (3, 0, 3),
        (5, 0, 5),
        (2**63 - 1, 1, 10),
    } < set(expected)
    assert_same_rows(join.classes(), expected)
    deduplicated_df = join.drop_duplicates()
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(None,), (None,), *{(component_id,) for *_, component_id in expected}],
    )


def test_empty_input_returns_no_clusters(no_documents):
    assert collect_rows(JaccardJoin(no_documents).classes()) == []


def test_large_cluster_is_connected_without_probing_every_group(spark, monkeypatch):
    rng = Random(0)
    probe_counts = []
    original_open = JaccardJoin._open

    def open_spy(join, candidates, spanning):
        probe_counts.append(candidates.select("doc_id", "group").distinct().count())
        return original_open(join, candidates, spanning)

    monkeypatch.setattr(JaccardJoin, "_open", open_spy)
    rows = [
        (doc_id, apply_random_edits(rng, generate_text(0, 200), 2))
        for doc_id in range(3000)
    ]
    clusters_df = JaccardJoin(
        make_documents_df(spark, rows), group_tokens=12_000
    ).classes()
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(probe_counts) < 3 * len(rows)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    rng = Random(0)
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(199, n) for n in range(100, 199)]
        + [(7, 7), (1, 0), (1, 0)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(110)]
    expected = brute_force.components(
        {node for edge in edges for node in edge}, edges
    ).items()
    for max_edges_per_task in (40, 1000):
        assert_same_rows(
            connected_components(
                df_from_tuples(spark, edges, "a long, b long"), max_edges_per_task
            ),
            expected,
        )
