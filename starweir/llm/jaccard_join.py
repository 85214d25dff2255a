"""An exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Prefilter each document against the union of all others. Most have too little overlap to match anything.
2. Deduplicate the remaining sets and partition them into groups of bounded size, keeping similar sets together.
   Each group stores the union of its tokens, and these unions form the token-group matrix.
3. Use each set's rarest tokens, its *probes*, to find candidate groups. Common passages are never among the
   probes of a document with enough unique text, so they trigger no comparisons.
4. Query the candidate groups with the set. Its overlap with a group's union is an upper bound on its overlap with
   each member, so exact intersections are computed only if that bound reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from starweir.llm.arrays import binary_array
from starweir.llm.components import connected_components, local_connected_components
from starweir.llm.corpus import (
    broadcast_if_small,
    join_with_prefilter,
    prepare_join_lookup,
    save,
    save_with_count,
    save_with_metrics,
)
from starweir.llm.shingles import compute_overlap_profiles, build_shingle_sets
from starweir.llm.tasks import select_id_and_text, map_slices, iter_with_memory_release
from starweir.llm.token_groups import TokenGroup, TokenSets
from starweir.operators.layout import unique_column_name

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
GROUP_TOKENS = 1 << 17
# Fixed overhead in tokens added to each set's size, so that groups of tiny sets are bounded too.
_TOKENS_PER_SET = 1 << 10
_ROWS_PER_BATCH = 64


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `percent` (inclusive).

    The constructor reads the documents and saves the matrix to the shared folder. Whole texts are compared, with
    A-Z lowercased. A text shorter than a shingle counts as one shingle, and null or blank texts match nothing.
    Rows with the same id form one document, which can match on any of its texts. Rows with a null id are excluded.
    Other columns are ignored, and an empty input produces empty results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        group_tokens: int = GROUP_TOKENS,
    ):
        if not 0 < percent <= 100:
            raise ValueError("The similarity must be above 0 and at most 100 percent.")
        self._documents = documents
        self._percent = percent
        self._group_tokens = group_tokens
        texts = select_id_and_text(documents).filter(col("doc_id").isNotNull())
        is_candidate = 100 * col("shared") >= percent * col("smallest")
        self._profiles, metrics = save_with_metrics(
            compute_overlap_profiles(texts, shingle_words),
            "sharing",
            may_link=count_if(is_candidate),
            repeated_ids=count_if(col("rows") > 1),
        )
        self._repeated_ids = metrics["repeated_ids"]
        anchors = self._profiles.filter(is_candidate).select("doc_id", "anchor")
        candidate_texts = join_with_prefilter(
            texts, anchors, metrics["may_link"], "doc_id"
        )
        self._all_sets = save(_token_sets(candidate_texts, shingle_words), "sets")
        distinct_sets = self._all_sets.groupBy("fingerprint").agg(
            *(F.min(name).alias(name) for name in ("doc_id", "anchor", "size")),
            first("tokens").alias("tokens"),
        )
        self._sets, self._set_count = save_with_count(distinct_sets, "distinct-sets")
        self._groups = save(
            _build_groups(self._packs(self._sets, "anchor"), percent), "groups"
        )
        self._probes = save(_find_rarest_tokens(self._groups, percent), "rarest-tokens")

    def classes(self) -> DataFrame:
        """Return one row per document: `doc_id`, `n_shingles` and `component_id` (its component's smallest id)."""
        joined = self._profiles.join(
            prepare_join_lookup(self._components(), "components"), "doc_id", "left"
        )
        component_id = coalesce("component", "doc_id").alias("component_id")
        return joined.select("doc_id", col("largest").alias("n_shingles"), component_id)

    def drop_duplicates(self) -> DataFrame:
        """Keep one row with the smallest id per component. All columns and rows with a null id are preserved."""
        ids_to_drop = prepare_join_lookup(
            self._components().filter("doc_id != component").select("doc_id"),
            "duplicates",
        )
        retained = self._documents.join(
            ids_to_drop, self._documents["doc_id"] == ids_to_drop["doc_id"], "anti"
        )
        if not self._repeated_ids:
            return retained
        repeated_ids = broadcast_if_small(
            self._profiles.filter("rows > 1").select("doc_id"), self._repeated_ids
        )
        same_id = retained["doc_id"] == repeated_ids["doc_id"]
        rank_col = unique_column_name(retained, "copy")
        row_num = row_number().over(
            Window.partitionBy("doc_id").orderBy(desc_nulls_last("text"))
        )
        deduped = (
            retained.join(repeated_ids, same_id, "semi")
            .withColumn(rank_col, row_num)
            .filter(col(rank_col) == 1)
        )
        return retained.join(repeated_ids, same_id, "anti").union(
            deduped.drop(rank_col)
        )

    def membership(self) -> DataFrame:
        """Map each candidate document's `doc_id` to `original_id`, the smallest id with an identical shingle set."""
        originals = broadcast_if_small(
            self._sets.selectExpr("fingerprint", "doc_id AS original_id"),
            self._set_count,
        )
        return self._all_sets.join(originals, "fingerprint").select(
            "doc_id", "original_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: `left_id` < `right_id`, with `intersection` and `union` sizes.

        Combined with `membership`, this gives the full join result. Unlike `classes`, its cost is quadratic in the
        size of a near-duplicate cluster.
        """
        entries = prepare_join_lookup(
            self._probes.groupBy("token", "group").agg(*_probe_bounds()), "entries"
        )
        probe_matches = (
            self._probes.drop("group")
            .join(entries, "token")
            .filter(_within_probe_bounds())
        )
        members = self._groups.select(
            "group", inline(arrays_zip("doc_ids", "sizes"))
        ).toDF("group", "doc_id", "size")
        edges = self._open(
            probe_matches.select(members.columns).union(members), spanning=False
        )
        id_cols = [
            least("doc_id", "other_id").alias("left_id"),
            greatest("doc_id", "other_id").alias("right_id"),
        ]
        return edges.select(*id_cols, "intersection", "union").distinct()

    def link_counts(self) -> DataFrame:
        """Return one row per document: `doc_id` and `n_links`, the number of other documents it matches."""
        members = save(self.membership().distinct(), "membership")
        copy_counts = prepare_join_lookup(
            members.groupBy("original_id").agg(count("*").alias("n_links")), "copies"
        )
        pairs = save(self.pairs().select("left_id", "right_id"), "pairs")
        symmetric_pairs = pairs.union(pairs.select("right_id", "left_id")).toDF(
            "linked_id", "original_id"
        )
        match_counts = symmetric_pairs.join(copy_counts, "original_id").select(
            "linked_id", "n_links"
        )
        counts = copy_counts.selectExpr("original_id", "n_links - 1 AS n_links").union(
            match_counts
        )
        totals = prepare_join_lookup(
            counts.groupBy("original_id").agg(F.sum("n_links").alias("n_links")),
            "link-counts",
        )
        member_counts = members.join(totals, "original_id").select("doc_id", "n_links")
        all_counts = member_counts.union(self._profiles.select("doc_id", lit(0)))
        return all_counts.groupBy("doc_id").agg(F.max("n_links").alias("n_links"))

    def _components(self) -> DataFrame:
        """Return `doc_id` and `component` for each matched document, without comparing all pairs in a large cluster.

        The first pass checks just two groups per set, which connects nearly all of a cluster in linear time.
        The second pass checks every remaining group that could connect the set to a different component.
        """
        intra_group_edges = self._groups.select(
            inline(arrays_zip("linked_ids", "root_ids"))
        )
        initial_edges = intra_group_edges.union(
            self._open(self._likeliest_candidates(), spanning=True)
        )
        components = prepare_join_lookup(
            connected_components(initial_edges).toDF("doc_id", "component"), "reached"
        )
        extra_edges = self._open(self._candidates_beyond(components), spanning=True)
        return connected_components(
            components.union(extra_edges).union(self.membership())
        ).toDF("doc_id", "component")

    def _likeliest_candidates(self) -> DataFrame:
        """For each set's most frequent probe, return the groups of the two easiest-to-match sets with that probe."""
        best_groups = array_distinct(
            array(max_by("group", "largest_partner"), min_by("group", "size"))
        )
        tokens = prepare_join_lookup(
            self._probes.groupBy("token").agg(
                best_groups.alias("hubs"), *_probe_bounds()
            ),
            "hubs",
        )
        matches = self._probes.join(tokens, "token").filter(_within_probe_bounds())
        candidates = matches.groupBy("doc_id", "size", "group").agg(
            min_by("hubs", "largest_partner").alias("hubs")
        )
        return candidates.select(
            "doc_id", "size", explode(array_remove("hubs", col("group"))).alias("group")
        )

    def _candidates_beyond(self, components: DataFrame) -> DataFrame:
        """Return all candidate groups in which a set could match a member of another component.

        An edge only needs to be found from one endpoint, so for each token the component with the most probes
        issues no queries.
        """
        probes = self._probes.join(components, "doc_id", "left")
        probes = probes.withColumn("component", coalesce("component", "doc_id"))
        by_component = probes.groupBy("token", "component").agg(
            count("*").alias("probes"),
            F.min("size").alias("size"),
            F.max("largest_partner").alias("largest_partner"),
        )
        tokens = by_component.groupBy("token").agg(
            count("*").alias("components"),
            max_by("component", "probes").alias("main"),
            *_probe_bounds(),
        )
        shared_tokens = prepare_join_lookup(
            tokens.filter("components > 1"), "contested-tokens"
        )
        probes = save(
            probes.join(shared_tokens, "token").filter(_within_probe_bounds()),
            "contested-probes",
        )
        only_component = when(
            F.min("component") == F.max("component"), F.min("component")
        ).alias("only_component")
        entries = prepare_join_lookup(
            probes.groupBy("token", "group").agg(only_component, *_probe_bounds()),
            "entries",
        )
        query_probes = probes.filter("component != main").selectExpr(
            "doc_id",
            "token",
            "size",
            "largest_partner",
            "component",
            "group AS own_group",
        )
        matches = query_probes.join(entries, "token").filter(_within_probe_bounds())
        return matches.filter(
            "group != own_group AND component IS DISTINCT FROM only_component"
        )

    def _open(self, candidates: DataFrame, spanning: bool) -> DataFrame:
        """Verify sets against their candidate groups. Return all edges, or just a spanning subset if `spanning`."""
        candidates = prepare_join_lookup(
            candidates.select("doc_id", "size", "group").distinct(), "candidates"
        )
        queries = self._packs(self._sets.join(candidates, ["doc_id", "size"]), "group")
        candidate_groups = self._groups.drop("linked_ids", "root_ids").join(
            candidates, "group", "semi"
        )
        percent = self._percent
        names = ["doc_id", "other_id", *([] if spanning else ["intersection", "union"])]

        def query_group(row: pa.StructScalar) -> dict[str, np.ndarray]:
            edges = (
                TokenGroup.from_row(row)
                .links(TokenSets.from_arrow(row["sets"].values), percent)
                .T
            )
            return dict(
                zip(
                    names,
                    (
                        local_connected_components(edges[0], edges[1])
                        if spanning
                        else edges
                    ),
                )
            )

        schema = ", ".join(f"{name} long" for name in names)
        return _flat_map_rows(
            queries.join(candidate_groups, "group"), query_group, schema
        )

    def _packs(self, sets: DataFrame, key: str) -> DataFrame:
        """Collect sets by key, salting skewed keys to keep each part near the target group size."""
        n_parts = ceil(F.sum(col("size") + _TOKENS_PER_SET) / self._group_tokens)
        skewed = prepare_join_lookup(
            sets.groupBy(key).agg(n_parts.alias("parts")).filter("parts > 1"),
            "heavy-keys",
        )
        salt = pmod(xxhash64("fingerprint"), coalesce("parts", lit(1)))
        set_list = collect_list(struct("doc_id", "tokens"))
        return (
            sets.join(skewed, key, "left")
            .groupBy(key, salt.alias("part"))
            .agg(set_list.alias("sets"))
        )


def _probe_bounds() -> list[Column]:
    """Return aggregate expressions for the size bounds on sets that a token's probes could match."""
    return [
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("greatest_partner"),
    ]


def _within_probe_bounds() -> Column:
    """Return a predicate for whether a probe could match any probe summarized by the joined `_probe_bounds`."""
    return (col("least_size") <= col("largest_partner")) & (
        col("size") <= col("greatest_partner")
    )


def _token_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, offsets = build_shingle_sets(batch["text"], width)
        sets = binary_array(8 * offsets, tokens.astype("<i8", copy=False)).cast(
            pa.binary()
        )
        fingerprints = pa.array(
            [xxhash.xxh3_128_digest(row.as_buffer()) for row in sets], pa.binary()
        )
        columns = [
            batch["doc_id"],
            batch["anchor"],
            pa.array(np.diff(offsets)),
            fingerprints,
            sets,
        ]
        return pa.record_batch(
            columns, ["doc_id", "anchor", "size", "fingerprint", "tokens"]
        )

    return map_slices(
        texts,
        shingle_batch,
        "doc_id long, anchor long, size long, fingerprint binary, tokens binary",
    )


def _build_groups(grouped_sets: DataFrame, percent: int) -> DataFrame:
    """Build each group and map its matched members to the smallest id in their component within the group."""

    def build_group(row: pa.StructScalar) -> dict[str, list]:
        members = TokenSets.from_arrow(row["sets"].values)
        group = TokenGroup.of(members)
        linked_ids, root_ids = local_connected_components(
            *group.links(members, percent).T[:2]
        )
        columns = {
            "group": row["group"].as_py(),
            **vars(group),
            "linked_ids": linked_ids,
            "root_ids": root_ids,
        }
        return {name: [value] for name, value in columns.items()}

    schema = (
        f"group long, {TokenGroup.SCHEMA}, linked_ids array<long>, root_ids array<long>"
    )
    return _flat_map_rows(
        grouped_sets.select(xxhash64("anchor", "part").alias("group"), "sets"),
        build_group,
        schema,
    )


def _find_rarest_tokens(groups: DataFrame, percent: int) -> DataFrame:
    """Apply `TokenGroup.rarest_tokens` to every group. A token's `spread` is the number of groups containing it."""
    matrix = groups.select("group", explode("union").alias("token"))
    freqs = save_with_count(
        matrix.groupBy("token").agg(count("*").alias("spread")).filter("spread > 1"),
        "spreads",
    )
    freq_list = collect_list(struct("token", "spread")).alias("spreads")
    freqs_by_group = (
        join_with_prefilter(matrix, *freqs, "token").groupBy("group").agg(freq_list)
    )

    def select_probes(row: pa.StructScalar) -> dict[str, np.ndarray]:
        tokens, group_counts = (
            column.to_numpy() for column in row["spreads"].values.flatten()
        )
        columns = TokenGroup.from_row(row).rarest_tokens(tokens, group_counts, percent)
        return {
            **columns,
            "group": np.full(len(columns["token"]), row["group"].as_py()),
        }

    schema = "doc_id long, token long, size long, largest_partner long, group long"
    return _flat_map_rows(groups.join(freqs_by_group, "group"), select_probes, schema)


def _flat_map_rows(
    rows: DataFrame, func: Callable[[pa.StructScalar], dict], schema: str
) -> DataFrame:
    """Flat-map rows that each hold a whole group. `func` returns its output rows as a dict of columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH).to_struct_array()
                yield pa.concat_batches([pa.record_batch(func(row)) for row in chunk])

    return rows.mapInArrow(map_batches, schema)
