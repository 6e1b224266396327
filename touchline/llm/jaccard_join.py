"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

This is a prefix-filter join that uses relations between sets to skip work (Wang, Qin, Lin, Zhang and Chang 2017):

- Index-level skipping. Each shingle's posting list is split into blocks by set size, and each block is sorted by the
  shingle's position in the set. A probe reads the block headers, then only positions that can give enough overlap.
- Answer-level skipping. Highly similar sets are grouped around a pivot and stored as differences from it. Each group
  (the `family` column) probes the index once. Overlaps are computed only for pivots; member overlaps are derived from
  the pivot overlaps and the differences.

Before the join, identical sets are deduplicated, and sets with too many unique shingles to match anything are pruned.
None of these steps drops a matching pair. Shingles and sets are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from touchline.functions.sql import to_columns
from touchline.llm.batches import TEXT_BYTES, to_list_array, apply_text_udf
from touchline.llm.components import find_connected_components
from touchline.llm.corpus import ROW_KEY, unwrap_rows, workspace, wrap_rows
from touchline.llm.set_differences import (
    compute_overlaps_from_pivots,
    compute_spanning_forest,
)
from touchline.llm.shingles import build_shingle_sets
from touchline.llm.singletons import Columns, find_unique_occurrences
from touchline.llm.sparse_join import SparseTable
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize, materialize_with_metrics

# Members are compared in chunks, limited approximately by the number of sets and of shingles in their differences.
_CHUNK_SETS = 256
_CHUNK_SHINGLES = 1 << 16

# The initial screening samples enough shingles to prune a set if this fraction of its shingles is unique to it.
_SCREENING_NOVELTY_THRESHOLD = Fraction(3, 5)


class SimilarPairs(NamedTuple):
    """The full join result, stored per distinct shingle set rather than per document.

    Attributes:
        members: `doc_id`, `set_id` and `n_shingles` for every input row.
        links: One row per pair of distinct similar sets: `set_id`, `other_set_id`, `overlap` and `similarity`.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Find all document pairs whose sets of `words`-word shingles have a Jaccard similarity of at least `threshold`.

    A group of n near-duplicates yields O(n^2) pairs. `cluster_by_similarity` finds the group without listing them.
    """
    join = _JaccardJoin(words, threshold)
    with workspace(docs.sparkSession) as keep:
        rows, groups = join.families(docs)
        edges = join.member_links(groups, join.party_pairs(groups), spanning=False)
        return SimilarPairs(
            keep(rows.selectExpr("doc_id", "set_id", "size AS n_shingles")), keep(edges)
        )


def cluster_by_similarity(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id` and `n_shingles`, with the `component_id` and `component_size` of its cluster.

    A cluster is a connected component of the similarity graph, identified by its smallest `doc_id`. A null id is used
    only if the cluster has no other. A text that is null or has no words has no shingles and forms a singleton
    cluster. Rows that share an id are treated as separate documents. Other columns are ignored.
    """
    with workspace(docs.sparkSession) as keep:
        rows = _assign_clusters(docs, _JaccardJoin(words, threshold))
        return keep(
            rows.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "first.doc_id AS component_id",
                "component_size",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_similarity` cluster, with all its columns unchanged."""
    with workspace(docs.sparkSession) as keep:
        near_duplicates = _assign_clusters(docs, _JaccardJoin(words, threshold)).filter(
            "component_size > 1"
        )
        decisions = near_duplicates.groupBy("row_key").agg(
            *to_columns(stays="max(row_key = first.row_key)", copies="count(*)")
        )
        decisions = materialize(decisions.filter("NOT stays OR copies > 1"))
        affected_keys = SparseTable(decisions.select("row_key"), "row_key", keep=keep)
        retained_keys = SparseTable(
            decisions.filter("stays").select("row_key"), "row_key", keep=keep
        )
    rows = wrap_rows(docs, ROW_KEY)
    deduplicated = retained_keys.joined_to(rows, "semi").dropDuplicates(["row_key"])
    return unwrap_rows(affected_keys.joined_to(rows, "anti").unionByName(deduplicated))


def _assign_clusters(docs: DataFrame, join: _JaccardJoin) -> DataFrame:
    """Return each row with its cluster's representative row (`first`) and `component_size`."""
    rows, groups = join.families(docs)
    pairs = join.party_pairs(groups)
    # If two pivots match, all members that match those pivots are already connected and need no pairwise comparison.
    connected_sql = f"attached AND other_attached AND {join.linked('overlap', 'pivot_size', 'other_pivot_size')}"
    edges = (
        groups.members.filter("attached")
        .select("set_id", "pivot")
        .union(pairs.filter(connected_sql).select("pivot", "other_pivot"))
        .union(
            join.member_links(
                groups, pairs.filter(f"NOT ({connected_sql})"), spanning=True
            )
        )
    )
    roots = find_connected_components(edges.toDF("source", "target")).toDF(
        "set_id", "root"
    )

    sort_key = "struct(doc_id IS NULL AS unnamed, doc_id, row_key)"
    rows_with_root = lookup(
        rows.filter("size > 0"), roots, "set_id", "left"
    ).withColumn("root", coalesce("root", "set_id"))
    clusters = rows_with_root.groupBy("root").agg(
        *to_columns(first=f"min({sort_key})", component_size="count(*)")
    )
    empty_docs = rows.filter("size = 0").selectExpr(
        "*", f"{sort_key} AS first", "1L AS component_size"
    )
    return lookup(rows_with_root, clusters, "root").drop("root").unionByName(empty_docs)


class _CandidateGroups(NamedTuple):
    """The shingle sets that may have a match, grouped by pivot.

    Attributes:
        sets: `set_id` and `shingles`.
        members: Each set's `size`, `prefix` and `pivot`, its `missing` and `extra` shingles relative to the pivot, and
            whether it matches the pivot (`attached`). A group has up to three subgroups (`party`): members that match
            the pivot, others that could match a set of their own size, and those that can only match a smaller set.
    """

    sets: DataFrame
    members: DataFrame


class _JaccardJoin:
    """The stages of the similarity join. All threshold comparisons use integer arithmetic."""

    def __init__(self, words: int, threshold: float):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Expected at least one word per shingle and a threshold above 0 and up to 1."
            )
        self._words = words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._over, self._under = self._threshold.as_integer_ratio()

    def linked(self, overlap: str, size: str, other_size: str) -> str:
        return f"{self._over + self._under}L * ({overlap}) >= {self._over}L * ({size} + {other_size})"

    @property
    def _slack(self) -> str:
        """SQL for the maximum number of a set's shingles that can be missing from a matching set."""
        return f"({self._under - self._over}L * size div {self._under})"

    def _reach(self, position: str) -> str:
        """Return SQL for the maximum size of a matching set, given that the first shared shingle is at `position`."""
        return f"({self._over + self._under}L * (size - ({position})) div {self._over} - size)"

    def families(self, docs: DataFrame) -> tuple[DataFrame, _CandidateGroups]:
        """Return the `row_key`, `doc_id`, `set_id` and `size` of every row, and the candidate groups of their sets."""
        words = self._words

        def summarise_sets(texts: pa.Array) -> pa.Array:
            sets = build_shingle_sets(texts, words)
            return pa.StructArray.from_arrays(
                [sets.ids, sets.sizes], ["set_id", "size"]
            )

        summarised = docs.select(
            expr(ROW_KEY),
            "doc_id",
            apply_text_udf(summarise_sets, "set_id long, size long").alias("set"),
        )
        rows, metrics = materialize_with_metrics(
            summarised.select("row_key", "doc_id", "set.*"),
            "coalesce(sum(size), 0) AS shingles",
        )
        candidates = SparseTable(
            self._screened(docs, rows, metrics["shingles"]), "row_key"
        )
        texts = (
            candidates.joined_to(docs.selectExpr(ROW_KEY, "text"))
            .select("set_id", "text")
            .distinct()
        )
        shingles = apply_text_udf(
            lambda texts: to_list_array(*build_shingle_sets(texts, words)),
            "array<long>",
        )
        sets = materialize(texts.select("set_id", shingles.alias("shingles")))
        return rows, _CandidateGroups(
            sets, materialize(self._members(sets, materialize(self._prefixes(sets))))
        )

    def _screened(
        self, docs: DataFrame, rows: DataFrame, shingle_count: int
    ) -> DataFrame:
        """Return one `row_key` per `set_id`, pruning sets that provably have too many unique shingles to match.

        The lower bound on unique shingles comes from counting a fixed part of the hash range across all documents.
        """
        words = self._words
        sample_fraction = min((1 - self._threshold) / _SCREENING_NOVELTY_THRESHOLD, 1)
        max_hash = np.uint64(int(sample_fraction * (2**64 - 1)))

        def sample_shingles(batch: pa.RecordBatch) -> Columns:
            sets = build_shingle_sets(batch["text"], words)
            in_sample = sets.shingles <= max_hash
            return {
                "hash": sets.shingles[in_sample].byteswap(),
                "set_id": np.repeat(sets.ids, sets.sizes)[in_sample],
            }

        def count_per_set(unique_shingles: Columns) -> Columns:
            return dict(
                zip(
                    ("set_id", "private"),
                    np.unique(unique_shingles["set_id"], return_counts=True),
                )
            )

        texts = docs.selectExpr(f"{TEXT_BYTES} AS text")
        expected_count = int(sample_fraction * shingle_count)
        unique_counts = find_unique_occurrences(
            texts,
            sample_shingles,
            {"set_id": "long"},
            expected_count,
            count_per_set,
            "set_id long, private long",
        )
        return (
            rows.unionByName(unique_counts, allowMissingColumns=True)
            .groupBy("set_id")
            .agg(
                *to_columns(
                    row_key="min(row_key)",
                    size="max(size)",
                    private="coalesce(sum(private), 0)",
                )
            )
            .filter(f"size > 0 AND private <= {self._slack}")
            .select("set_id", "row_key")
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's group key (`family`) and `prefix`: its rarest shingles after the unique (`private`) ones.

        Similar sets always share a prefix shingle. The group key is the minimum hash among shingles about as frequent
        as the last prefix shingle, which excludes both set-specific edits and common boilerplate.
        """
        postings = sets.selectExpr(
            "set_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg(*to_columns(holders="count(*)"))
            .filter("holders > 1")
        )
        ranked = (
            lookup(postings, shared_shingles, "shingle")
            .groupBy("set_id", "size")
            .agg(
                *to_columns(
                    ranked="sort_array(collect_list(struct(holders, shingle)))",
                    private="size - count(*)",
                )
            )
            .filter(f"private <= {self._slack}")
            .withColumn(
                "prefix", expr(f"slice(ranked, 1, int({self._slack} - private) + 1)")
            )
            .withColumn("typical", expr("element_at(prefix, -1).holders"))
        )
        return ranked.selectExpr(
            "set_id",
            "size",
            "private",
            "prefix.shingle AS prefix",
            "array_min(filter(ranked, one -> one.holders BETWEEN typical div 2 AND typical * 2).shingle) AS family",
            "1 - size(filter(ranked, one -> one.holders >= typical div 2)) / size AS oddness",
        )

    def _members(self, sets: DataFrame, prefixes: DataFrame) -> DataFrame:
        pivots = prefixes.groupBy("family").agg(
            *to_columns(pivot="min(struct(oddness, set_id)).set_id")
        )
        pivots = pivots.join(sets.toDF("pivot", "pivot_shingles"), "pivot")
        differences = lookup(
            prefixes.join(sets, "set_id"), pivots, "family"
        ).selectExpr(
            "set_id",
            "size",
            "private",
            "prefix",
            "pivot",
            "bigint(size(pivot_shingles)) AS pivot_size",
            "array_except(pivot_shingles, shingles) AS missing",
            "array_except(shingles, pivot_shingles) AS extra",
        )
        matches_pivot = expr(self.linked("size - size(extra)", "size", "pivot_size"))
        subgroup_id = expr(
            f"xxhash64(pivot, attached, attached OR {self._reach('private')} >= size)"
        )
        return differences.withColumn("attached", matches_pivot).withColumn(
            "party", subgroup_id
        )

    def party_pairs(self, groups: _CandidateGroups) -> DataFrame:
        """Return the subgroup pairs, including self-pairs, that may contain a match, with their pivots' `overlap`."""
        load_sql = f"sum(greatest({1 / _CHUNK_SETS}D, (size(missing) + size(extra)) / {_CHUNK_SHINGLES}))"
        subgroups = groups.members.groupBy(
            "party", "pivot", "pivot_size", "attached"
        ).agg(
            *to_columns(
                least_size="min(size)",
                most_extra="max(size(extra))",
                chunks=f"ceil({load_sql})",
            )
        )
        subgroups = lookup(subgroups, groups.sets.toDF("pivot", "shingles"), "pivot")
        pairs = lookup(
            lookup(self._probe(groups.members), subgroups, "party"),
            _with_other_prefix(subgroups),
            "other_party",
        )
        pairs_with_overlap = pairs.withColumn(
            "overlap", expr("size(array_intersect(shingles, other_shingles))")
        )
        can_match_sql = self.linked(
            "overlap + most_extra + other_most_extra", "least_size", "other_least_size"
        )
        return materialize(
            pairs_with_overlap.drop("shingles", "other_shingles")
        ).filter(can_match_sql)

    def _probe(self, members: DataFrame) -> DataFrame:
        """Return the subgroup pairs that share a prefix shingle at positions where the threshold can still be met.

        The smaller set of a matching pair is the indexed side, so a position is indexed only if it allows a match
        with a set of the same size.
        """
        postings = members.selectExpr(
            "party", "size", "private", "posexplode(prefix) AS (rank, shingle)"
        )
        entries = materialize(
            postings.withColumn("reach", expr(self._reach("private + rank")))
            .groupBy("shingle", "party")
            .agg(
                *to_columns(
                    probe_size="min(size)",
                    probe_reach="max(least(reach, size))",
                    size="min(size) FILTER (WHERE reach >= size)",
                    reach="max(reach) FILTER (WHERE reach >= size)",
                )
            )
        )
        index = entries.filter("size IS NOT NULL").selectExpr(
            "shingle", "size", "reach", "party AS found"
        )
        # Within a block, earlier positions allow larger matching sets (`reach`). Headers list the bounds in that order.
        headers = index.groupBy("shingle", "size").agg(
            *to_columns(reaches="sort_array(collect_set(reach), false)")
        )
        probes = entries.select("shingle", "party", "probe_size", "probe_reach")
        matched_blocks = lookup(
            probes,
            headers,
            "shingle",
            provided="size <= probe_reach AND reaches[0] >= probe_size",
        )
        probe_keys = matched_blocks.withColumn(
            "reach", expr("explode(filter(reaches, reach -> reach >= probe_size))")
        )
        hits = lookup(
            probe_keys.select("shingle", "size", "reach", "party"),
            index,
            ["shingle", "size", "reach"],
        )
        return hits.selectExpr(
            "least(party, found) AS party", "greatest(party, found) AS other_party"
        ).distinct()

    def member_links(
        self, groups: _CandidateGroups, pairs: DataFrame, spanning: bool
    ) -> DataFrame:
        """Return the similarity edges between members of paired subgroups, derived from the overlap of their pivots.

        Args:
            spanning: If true, return only the id pairs of each tile's spanning forest, which preserves connectivity.
        """
        paired_subgroups = pairs.selectExpr(
            "stack(2, party, chunks, other_party, other_chunks) AS (party, chunks)"
        ).distinct()
        member_chunks = (
            lookup(groups.members, paired_subgroups, "party")
            .groupBy("party", "pivot", expr("pmod(set_id, chunks) AS chunk"))
            .agg(
                *to_columns(
                    members="collect_list(struct(set_id, size, missing, extra))"
                )
            )
        )
        chunks = materialize(
            lookup(
                member_chunks, groups.sets.toDF("pivot", "pivot_shingles"), "pivot"
            ).drop("pivot")
        )
        # Both join keys include the chunk, so a large subgroup's work is spread across many tasks.
        tiles = lookup(
            pairs.selectExpr("*", "explode(sequence(0L, chunks - 1)) AS chunk"),
            chunks,
            ["party", "chunk"],
        )
        other_chunk_sql = "explode(sequence(IF(party = other_party, chunk, 0L), other_chunks - 1)) AS other_chunk"
        tiles = lookup(
            tiles.selectExpr("*", other_chunk_sql),
            _with_other_prefix(chunks),
            ["other_party", "other_chunk"],
        )

        threshold = self._threshold

        def compute_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in batch.to_struct_array():
                    edges = _find_tile_edges(tile, threshold)
                    if edges.num_rows:
                        yield compute_spanning_forest(edges) if spanning else edges

        schema = "set_id long, other_set_id long" + (
            "" if spanning else ", overlap long, similarity double"
        )
        return tiles.mapInArrow(compute_edges, schema)


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{column}" for column in rows.columns))


def _find_tile_edges(tile: pa.StructScalar, threshold: Fraction) -> pa.RecordBatch:
    """Return the similarity edges between two chunks of members, or within a single chunk."""
    members = tile["members"].values
    other_members = tile["other_members"].values
    pivots = [
        tile[name].values.to_numpy()
        for name in ("pivot_shingles", "other_pivot_shingles")
    ]
    overlaps = compute_overlaps_from_pivots(
        tile["overlap"].as_py(), *pivots, members, other_members
    )
    union_sizes = (
        np.add.outer(
            members.field("size").to_numpy(), other_members.field("size").to_numpy()
        )
        - overlaps
    )
    is_match = threshold.denominator * overlaps >= threshold.numerator * union_sizes
    ids = members.field("set_id").to_numpy()
    other_ids = other_members.field("set_id").to_numpy()
    if (tile["party"], tile["chunk"]) == (tile["other_party"], tile["other_chunk"]):
        is_match &= np.less.outer(ids, other_ids)
    row, column = np.nonzero(is_match)
    return pa.record_batch(
        {
            "set_id": np.minimum(ids[row], other_ids[column]),
            "other_set_id": np.maximum(ids[row], other_ids[column]),
            "overlap": overlaps[is_match],
            "similarity": overlaps[is_match] / union_sizes[is_match],
        }
    )
