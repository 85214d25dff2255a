from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from starweir.operators.asof import asof_join
from starweir.operators.constraints import check_constraints
from starweir.operators.hierarchy import ancestors, subtree_totals
from starweir.operators.merge import merge_counts, upsert_changed, upsert_overwrite
from tests.building import df_from_tuples
from tests.comparing import assert_same_rows, collect_rows

few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
values = st.none() | st.sampled_from(["a", "A", "a "])
keyed_rows = st.dictionaries(st.integers(0, 9), st.tuples(values, values), min_size=3)


@few_examples_settings
@given(stored=keyed_rows, batch=keyed_rows)
def test_upsert_changed_detects_changes_and_is_idempotent(spark, stored, batch):
    def make_df(rows):
        return df_from_tuples(
            spark,
            [(key, *rest) for key, rest in rows.items()],
            "key long, text string, author string",
        )

    expected = {key: ("retained", *row) for key, row in stored.items()}
    for key, row in batch.items():
        if key not in stored:
            expected[key] = ("inserted", *row)
        else:
            expected[key] = (
                ("unchanged", *stored[key])
                if stored[key][0] == row[0]
                else ("updated", *row)
            )
    merged_df = upsert_changed(make_df(stored), make_df(batch), ["key"], ["text"])
    assert_same_rows(merged_df, [(key, *row) for key, row in expected.items()])

    rerun_df = upsert_changed(
        merged_df.drop("action"), make_df(batch), ["key"], ["text"]
    )
    assert collect_rows(merge_counts(rerun_df)) == [(len(batch), 0, 0)]


@few_examples_settings
@given(
    stored=st.dictionaries(st.integers(0, 5), values),
    batch=st.lists(st.tuples(st.integers(0, 5), values)),
)
def test_upsert_overwrite_keeps_last_row_per_key(spark, stored, batch):
    target_df = df_from_tuples(spark, list(stored.items()), "key long, text string")
    batch_df = df_from_tuples(
        spark,
        [(*row, pos) for pos, row in enumerate(batch)],
        "key long, text string, pos int",
    )
    assert_same_rows(
        upsert_overwrite(target_df, batch_df, ["key"], ["pos"]),
        (stored | dict(batch)).items(),
    )


def test_constraint_violations(spark):
    df = df_from_tuples(
        spark, [(1, "a"), (2, "a"), (2, None), (None, "a")], "id long, title string"
    )
    assert_same_rows(
        check_constraints(df, ["id"], ["title"]),
        [(2, "repeated key", 2), (2, "null title", 1), (None, "null id", 1)],
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row(spark, forward):
    rng = Random(0)
    key_days = [(key, day) for key in (None, 1, 2, 3) for day in (None, *range(20))]
    left = rng.sample(key_days, 60)
    right = [(*pair, rng.choice([None, 1, 2])) for pair in rng.sample(key_days, 25)]

    def find_nearest(key, day):
        key_matches = [
            row for row in right if None not in (key, day, row[1]) and row[0] == key
        ]
        candidates = [
            row for row in key_matches if (row[1] >= day if forward else row[1] <= day)
        ]
        return (
            min(candidates, key=lambda row: abs(row[1] - day))[2]
            if candidates
            else None
        )

    dfs = df_from_tuples(spark, left, "key long, day int"), df_from_tuples(
        spark, right, "key long, day int, value int"
    )
    assert_same_rows(
        asof_join(*dfs, ["key"], "day", forward=forward),
        [(*row, find_nearest(*row)) for row in left],
    )


def build_irregular_hierarchy() -> dict[int, int | None]:
    rng = Random(2)
    parents = {0: None, 1: 1, 2: 999_999, **{n: rng.randrange(n) for n in range(3, 60)}}
    parents |= {n: rng.randrange(100, 160) for n in range(100, 160)}
    for start, cycle_length, tail_length in (
        (200, 2, 0),
        (300, 3, 20),
        (400, 8, 1),
        (500, 37, 2),
    ):
        cycle = rng.sample(range(start, start + cycle_length), cycle_length)
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
        parents |= {n: n + 1 for n in range(start - tail_length, start)}
    return parents


HIERARCHIES = {
    "tangled": build_irregular_hierarchy(),
    "deep": {n: n - 1 for n in range(130)},
    "ring": {n: (n + 1) % 9 for n in range(9)},
    "flat": {1: None, 2: 2},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_hierarchy_operators_match_reference_traversal(spark, shape):
    parents = HIERARCHIES[shape]
    expected_ancestors = []
    expected_totals = Counter()
    for node in parents:
        path = [node]
        while (ancestor := parents[path[-1]]) in parents and ancestor not in path:
            expected_ancestors.append(
                (
                    node,
                    ancestor,
                    len(path),
                    parents[ancestor] == ancestor or parents[ancestor] not in parents,
                )
            )
            path.append(ancestor)
        expected_totals.update(dict.fromkeys(path, node + 1))

    rows = [(node, parent, node + 1) for node, parent in parents.items()]
    nodes_df = df_from_tuples(spark, rows, "node long, parent long, weight long")
    assert_same_rows(ancestors(nodes_df), expected_ancestors)
    assert_same_rows(
        subtree_totals(nodes_df, {"total": "weight"}),
        [(*row, expected_totals[row[0]]) for row in rows],
    )
