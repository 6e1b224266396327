"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

Each line is normalised and fingerprinted with a 64-bit SimHash, which is split into blocks. Two hashes within a small
Hamming distance must match on at least one block, so equi-joins on the blocks generate candidate pairs (Manku et al.
2007; see `hamming`). Candidates are verified by edit distance, and only the first occurrence in each connected
component is kept.

Most shuffles carry only hashes. A line's text is shuffled only if it belongs to a candidate pair to be verified.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    expr,
    flatten,
    get,
    greatest,
    length,
    log2,
    lower,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from touchline.functions.sql import to_columns
from touchline.llm.components import find_connected_components
from touchline.llm.corpus import (
    ROW_KEY,
    materialise_side_table_with_stats,
    materialise_side_table,
    unwrap_rows,
    workspace,
    wrap_rows,
)
from touchline.llm.edit_distance import within_edits, words_align
from touchline.llm.hamming import find_hamming_pairs
from touchline.llm.simhash import NARROW_COUNTERS, WIDE_COUNTERS, compute_simhashes
from touchline.llm.spans import let
from touchline.llm.sparse_join import SparseTable
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize, materialize_with_metrics

_SPLIT_LINES_EXPR = r"split(text, '\n')"

_LINE_STRUCT_EXPR = "struct(line_id, simhash, length) AS line"

# Any character that is neither a Unicode letter nor a mark is a word separator.
_WORD_SEPARATOR_PATTERN = r"[\P{L}&&\P{M}]+"

_SMALL_LINE_COUNT = 32

# Sample one in this many lines to detect hot buckets. This only saves comparisons, so a missed bucket loses no match.
_LINES_PER_PROBE = 8


@dataclass(frozen=True)
class LineSimilarity:
    """Thresholds for treating two normalised lines as duplicates. All conditions must hold.

    SimHash ignores word order, and longer lines are more likely to contain the same words by chance. Lines must
    therefore also share 10% of their word shingles, whose size grows with the logarithm of the line length.

    Attributes:
        min_chars: Minimum length of both lines. Shorter lines are duplicates only if their raw text is identical.
        blocks, sure_bits: The SimHashes must match on `blocks - sure_bits` of the `blocks` blocks, which is guaranteed
            at a Hamming distance of at most `sure_bits`. The defaults cover every pair within `max_bits`.
        max_bits: Maximum Hamming distance between the SimHashes. Search cost rises steeply with this value.
        min_similarity: Minimum edit similarity, defined as 1 - edit distance / length of the longer line.
    """

    min_chars: int = 10
    blocks: int = 11
    sure_bits: int = 10
    max_bits: int = 10
    min_similarity: float = 0.85

    def __post_init__(self):
        if (
            not 0 <= self.sure_bits < self.blocks <= 64
            or self.max_bits < self.sure_bits
        ):
            raise ValueError(
                "Expected 0 <= sure_bits < blocks <= 64 and sure_bits <= max_bits."
            )

    @property
    def key_masks(self) -> list[int]:
        """The bitmask for each combination of blocks, as a signed 64-bit integer."""
        boundaries = [64 * block // self.blocks for block in range(self.blocks + 1)]
        block_masks = [
            2**end - 2**start for start, end in itertools.pairwise(boundaries)
        ]
        masks = map(
            sum, itertools.combinations(block_masks, self.blocks - self.sure_bits)
        )
        return [mask - 2**64 if mask >= 2**63 else mask for mask in masks]


# Bucket keys of 25 or 26 bits. Many lines share one only if they are near-duplicates.
_COARSE_BUCKET_MASKS = LineSimilarity(blocks=5, sure_bits=3).key_masks

# Bucket keys of 10 or 11 bits, so that even a cluster's outliers share a bucket with some of its representatives.
_FALLBACK_BUCKET_MASKS = LineSimilarity(blocks=6, sure_bits=5).key_masks


def remove_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (the original line count) and `n_removed_lines`.

    Text is split on line feeds. Lines are normalised to lowercase, letter-only words separated by single spaces, so
    case, numbers and punctuation are ignored. The first occurrence in the document with the smallest `doc_id` (nulls
    last) is kept. Retained lines keep their original text and order.

    A line with fewer than `min_chars` characters after normalisation is compared by its raw text. If the raw text is
    also that short, such as a reply in a dialogue, the first document containing it keeps all its occurrences. Blank
    lines are always kept.

    Null text stays null; null and empty texts have zero lines. Rows with the same id and text are treated as one
    document and get the same result. Other columns pass through unless they collide with an output column name.
    Lines are never truncated for comparison, and empty input produces empty output.
    """
    with workspace(docs.sparkSession) as persist_result:
        occurrences = _extract_line_occurrences(docs, similarity.min_chars)
        lines = _deduplicate_lines(docs, occurrences.filter("NOT verbatim"))
        components = _cluster_similar_lines(docs, lines, similarity)
        removals = materialise_side_table(
            _find_lines_to_remove(occurrences, lines, components),
            "3 + size(removed)",
            persist_result,
        )

    rows = lookup(wrap_rows(docs, ROW_KEY), removals, "row_key", "left").selectExpr(
        "row", "row.text AS text", "removed"
    )
    retained_lines_sql = _select_lines_sql(
        "array_except(sequence(0, size(lines) - 1), removed)"
    )
    line_count_sql = r"octet_length(text) - octet_length(replace(text, '\n')) + 1"
    return unwrap_rows(
        rows,
        text=expr(
            rf"IF(removed IS NULL, text, array_join({retained_lines_sql}, '\n'))"
        ),
        n_lines=expr(f"bigint(IF(text <> '', {line_count_sql}, 0))"),
        n_removed_lines=expr("bigint(coalesce(array_size(removed), 0))"),
    )


def _select_lines_sql(indices_sql: str) -> str:
    """Build SQL that selects lines of `text` by index. Binding the split to `lines` avoids repeating it per line."""
    return f"transform(array({_SPLIT_LINES_EXPR}), lines -> transform({indices_sql}, number -> lines[number]))[0]"


def _normalise_lines(lines: DataFrame) -> DataFrame:
    """Tokenise each `line` into `words` and replace it with its normalised form."""
    tokenised = lines.withColumn("words", split(lower("line"), _WORD_SEPARATOR_PATTERN))
    return tokenised.withColumn("line", expr("trim(concat_ws(' ', words))"))


def _extract_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position of each non-blank line, with the `line_id`, `length` and `simhash` of its normalised form.

    `verbatim` flags lines whose normalised form is too short, so their id is hashed from the raw text. `brief` flags
    those whose raw text is also too short.
    """
    lines = docs.selectExpr(ROW_KEY, "doc_id", "text").selectExpr(
        "row_key", "doc_id", f"posexplode({_SPLIT_LINES_EXPR}) AS (number, line)"
    )
    lines = lines.filter(col("line").rlike(r"(?U)\S")).withColumn(
        "written", col("line")
    )
    normalised = _normalise_lines(lines).withColumn("length", length("line"))
    occurrences = normalised.withColumn(
        "verbatim", col("length") < max(min_chars, 1)
    ).select(
        *to_columns("row_key", "doc_id", "number", "length", "verbatim", "words"),
        *to_columns(
            line_id="xxhash64(IF(verbatim, written, line))",
            brief=f"verbatim AND length(written) < {min_chars}",
        ),
    )
    return materialize(compute_simhashes(occurrences, NARROW_COUNTERS))


def _deduplicate_lines(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per normalised line, with its occurrence count (`copies`) and the position of one occurrence."""
    lines, overflow_metrics = materialize_with_metrics(
        occurrences.groupBy("line_id").agg(
            *to_columns(
                copies="count(*)",
                length="max(length)",
                simhash="max(simhash)",
                row_key="min(row_key)",
                number="min_by(number, row_key)",
            )
        ),
        "min(IF(simhash IS NULL, length, NULL)) AS shortest",
    )
    if overflow_metrics["shortest"] is None:
        return lines
    # Recompute the SimHash with wide counters for lines with thousands of words or from heavily duplicated rows.
    overflowed_lines = lines.filter("simhash IS NULL").drop("simhash")
    candidate_docs = docs.filter(
        f"octet_length(text) >= {overflow_metrics['shortest']}"
    )
    recomputed_hashes = compute_simhashes(
        _read_lines(candidate_docs, overflowed_lines).select("line_id", "words"),
        WIDE_COUNTERS,
    )
    return lines.filter("simhash IS NOT NULL").unionByName(
        materialize(overflowed_lines.join(recomputed_hashes, "line_id"))
    )


def _read_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Read the `line_id`, normalised text and `words` of the given distinct lines from their source documents."""
    line_numbers = lines.groupBy("row_key").agg(
        *to_columns(numbers="collect_list(number)")
    )
    source_docs = SparseTable(line_numbers, "row_key", "3 + size(numbers)").joined_to(
        docs.selectExpr(ROW_KEY, "text")
    )
    raw_lines = source_docs.selectExpr(
        f"explode({_select_lines_sql('numbers')}) AS line"
    ).distinct()
    return _normalise_lines(raw_lines).withColumn("line_id", xxhash64("line"))


def _cluster_similar_lines(
    docs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Find connected components of similar lines, avoiding all-pairs comparison within large clusters.

    The first pass joins each line to the representative of each of its buckets and compares it with two of them: the
    one with the smallest id and the nearest. This connects large clusters at a constant cost per line. The second
    pass compares all candidate pairs not already in the same cluster, so no edge between components is missed.
    """

    def build_edges(pairs: DataFrame) -> DataFrame:
        ids_sql = "line.line_id, other.line_id"
        columns = to_columns(
            source=f"greatest({ids_sql})",
            target=f"least({ids_sql})",
            allowance=_max_edit_distance_sql(similarity),
        )
        candidates = materialize(pairs.select(*columns).distinct())
        endpoint_ids = candidates.selectExpr(
            "explode(array(source, target)) AS line_id"
        ).distinct()
        candidate_lines = SparseTable(endpoint_ids, "line_id").joined_to(lines, "semi")
        return _find_spanning_edges(
            candidates,
            materialize(_read_lines(docs, candidate_lines).select("line_id", "line")),
        )

    # Similar lines fall into the same or adjacent length bands.
    band_width = 1e-6 - math.log(max(similarity.min_similarity, 1e-12))
    banded = lines.selectExpr(
        "line_id", "simhash", "length", f"floor(ln(length) / {band_width}D) AS band"
    )
    clustered = banded.withColumn("crowd", expr("0L"))
    components = lines.selectExpr("line_id AS node", "0L AS root").limit(0)

    representatives, stats = materialise_side_table_with_stats(
        _select_hot_bucket_representatives(lines), "4", materialize
    )
    if stats["rows"]:
        nearest_sql = "min_by(other, struct(bit_count(line.simhash ^ other.simhash), other.line_id))"
        bucketed = lines.selectExpr(
            "line_id",
            "simhash",
            "length",
            _explode_buckets_sql([*_COARSE_BUCKET_MASKS, *_FALLBACK_BUCKET_MASKS]),
        )
        matches = (
            bucketed.join(representatives, "bucket")
            .selectExpr(_LINE_STRUCT_EXPR, "other")
            .filter(_is_candidate_pair_sql(similarity))
            .groupBy("line")
        )
        matches = matches.agg(*to_columns(others=f"array(min(other), {nearest_sql})"))
        components = find_connected_components(
            build_edges(matches.selectExpr("line", "explode(others) AS other"))
        )
        cluster_ids = components.selectExpr(
            "explode(array(node, root)) AS line_id", "root AS crowd"
        ).distinct()
        clustered = materialize(
            lookup(banded, cluster_ids, "line_id", "left").fillna(0, ["crowd"])
        )

    return find_connected_components(
        build_edges(_find_candidate_pairs(clustered, similarity)).union(components)
    )


def _explode_buckets_sql(masks: list[int]) -> str:
    """Build SQL that explodes a `simhash` into one row per `bucket`."""
    keys = ", ".join(
        f"xxhash64({i}, simhash & {mask}L)" for i, mask in enumerate(masks)
    )
    return f"explode(array({keys})) AS bucket"


def _select_hot_bucket_representatives(lines: DataFrame) -> DataFrame:
    """Select a representative line (`other`) for each `bucket` covered by a large cluster of similar hashes.

    The sampled line with the smallest id in a hot bucket becomes a candidate for every bucket its hash maps to. If a
    bucket has several candidates, the one from the largest hot bucket is selected.
    """
    sampled_lines = lines.filter(f"line_id % {_LINES_PER_PROBE} = 0")
    bucket_counts = sampled_lines.selectExpr(
        "line_id", _explode_buckets_sql(_COARSE_BUCKET_MASKS)
    ).groupBy("bucket")
    bucket_counts = bucket_counts.agg(
        *to_columns(line_id="min(line_id)", scouts="count(*)")
    )
    hot_buckets = materialise_side_table(
        bucket_counts.filter(f"scouts * {_LINES_PER_PROBE} > {_SMALL_LINE_COUNT}").drop(
            "bucket"
        )
    )
    candidates = sampled_lines.join(hot_buckets, "line_id").selectExpr(
        _LINE_STRUCT_EXPR,
        "scouts",
        _explode_buckets_sql([*_COARSE_BUCKET_MASKS, *_FALLBACK_BUCKET_MASKS]),
    )
    return candidates.groupBy("bucket").agg(
        *to_columns(other="min_by(line, struct(-scouts, line.line_id))")
    )


def _find_candidate_pairs(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the pairs (`line`, `other`) that pass the SimHash and length filters."""
    join_keys = ["simhash", "band", "crowd"]
    other_join_keys = [f"other_{name}" for name in join_keys]
    shares_key_sql = " OR ".join(
        f"((simhash ^ other_simhash) & {mask}L) = 0" for mask in similarity.key_masks
    )
    pairs = materialize(find_hamming_pairs(lines, similarity.max_bits))
    if similarity.sure_bits < similarity.max_bits:
        pairs = pairs.filter(shares_key_sql)
    matched_hashes = pairs.selectExpr(
        "explode(array(simhash, other_simhash)) AS simhash"
    ).distinct()
    lines = SparseTable(matched_hashes, "simhash").joined_to(lines, "semi")
    for key_columns, side in ((join_keys, "line"), (other_join_keys, "other")):
        pairs = lookup(
            pairs,
            lines.selectExpr(*join_keys, "struct(line_id, simhash, length)").toDF(
                *key_columns, side
            ),
            key_columns,
        )
    return pairs.select("line", "other").filter(_is_candidate_pair_sql(similarity))


def _max_edit_distance_sql(similarity: LineSimilarity) -> str:
    """Build SQL for the maximum edit distance allowed between `line` and `other`."""
    return f"int(floor((1 - {similarity.min_similarity}BD) * greatest(line.length, other.length)))"


def _is_candidate_pair_sql(similarity: LineSimilarity) -> str:
    """Build a SQL predicate checking that `line` and `other` differ and pass the SimHash and length filters."""
    return (
        f"bit_count(line.simhash ^ other.simhash) <= {similarity.max_bits} AND line.line_id <> other.line_id"
        f" AND abs(line.length - other.length) <= {_max_edit_distance_sql(similarity)}"
    )


def _find_spanning_edges(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return enough edges to produce the same connected components as verifying every candidate pair.

    Each `source` is first checked against its smallest `target`. Other pairs are verified only if their endpoints
    remain in different components. Both passes use word alignment only. Edit distance has quadratic cost, so it is
    reserved for pairs that are still disconnected: two distant variants are usually connected through a third.
    """

    def filter_disconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
        for endpoint in ("source", "target"):
            pairs = lookup(
                pairs, components.toDF(endpoint, f"{endpoint}_root"), endpoint, "left"
            )
        pairs = pairs.filter("nvl(source_root, source) <> nvl(target_root, target)")
        return materialize(pairs.select(*candidates.columns))

    initial_pairs = candidates.groupBy("source").agg(
        *to_columns(target="min(target)", allowance="min_by(allowance, target)")
    )
    components = find_connected_components(
        _verify_pairs(initial_pairs, texts, words_align)
    )
    remaining_pairs = filter_disconnected_pairs(
        candidates.join(initial_pairs, ["source", "target"], "anti"), components
    )
    components = find_connected_components(
        _verify_pairs(remaining_pairs, texts, words_align).union(components)
    )
    return _verify_pairs(
        filter_disconnected_pairs(candidates, components), texts, within_edits
    ).union(components)


def _verify_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    is_similar: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Return the pairs (`source`, `target`) with enough shingle overlap that pass `is_similar` within `allowance` edits."""
    for endpoint in ("source", "target"):
        pairs = lookup(pairs, texts.toDF(endpoint, f"{endpoint}_line"), endpoint)
    source_line = col("source_line")
    target_line = col("target_line")
    is_match = when(
        _has_shingle_overlap(source_line, target_line),
        is_similar(source_line, target_line, col("allowance")),
    ).otherwise(False)
    return pairs.filter(is_match).select("source", "target")


def _has_shingle_overlap(left: Column, right: Column) -> Column:
    """Check that two lines share 10% of their shingles of log2(length) - 10 words. Always true below 2,048 characters."""

    def shingle_at(words: Column, start: Column, shingle_size: Column) -> Column:
        # Inside a lambda, `slice` would copy the whole word array for every shingle.
        return transform(
            sequence(start, start + shingle_size - 1), lambda i: get(words, i)
        )

    def hash_shingles(text: Column, shingle_size: Column) -> Column:
        hashes = let(
            split(text, " "),
            lambda words: transform(
                words, lambda _, i: xxhash64(shingle_at(words, i, shingle_size))
            ),
        )
        return array_distinct(hashes)

    def has_min_overlap(shingle_size: Column) -> Column:
        shingle_sets = array(
            hash_shingles(left, shingle_size), hash_shingles(right, shingle_size)
        )
        meets_threshold = let(
            shingle_sets,
            lambda pair: 20 * size(array_intersect(pair[0], pair[1]))
            >= size(flatten(pair)),
        )
        return when(shingle_size > 0, meets_threshold).otherwise(True)

    return let(
        log2(greatest(length(left), length(right)) / 1024).cast("int"), has_min_overlap
    )


def _find_lines_to_remove(
    occurrences: DataFrame, lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the line numbers to drop (`removed`) for each affected row."""
    near_duplicates = components.selectExpr(
        "explode(array(node, root)) AS line_id", "root"
    )
    verbatim_counts = (
        occurrences.filter("verbatim")
        .groupBy("line_id")
        .agg(*to_columns(copies="count(*)"))
    )
    line_counts = lines.select("line_id", "copies").union(verbatim_counts)
    exact_duplicates = line_counts.filter("copies > 1").selectExpr(
        "line_id", "line_id AS root"
    )
    duplicate_groups = SparseTable(
        near_duplicates.union(exact_duplicates)
        .groupBy("line_id")
        .agg(*to_columns(root="min(root)")),
        "line_id",
    )
    duplicates = duplicate_groups.joined_to(occurrences).selectExpr(
        "root",
        "brief",
        "struct(doc_id IS NULL AS unnamed, doc_id, row_key, number) AS place",
    )
    first_occurrences = duplicates.groupBy("root").agg(*to_columns(first="min(place)"))
    removals = lookup(
        duplicates,
        first_occurrences,
        "root",
        provided="IF(brief, place.row_key <> first.row_key, place <> first)",
    )
    return removals.groupBy("place.row_key").agg(
        *to_columns(removed="collect_list(place.number)")
    )
