"""All pairs of 64-bit hashes within a Hamming distance, with DataFrame functions only.

The bits form a ring of one block more than the distance. Two close hashes agree in some block from which on they
differ in one bit at most in the next block, two at most in the next two, and so on (Qin and Xiao 2018). So for each
block the hashes are turned to begin with it, and meet in an equi-join on its value, the bucket. There they are sorted
into cells by the bits that follow, and a hash is compared only with the few cells that the rule allows.

No pair is missed. At a distance of 10, a fifth of all unrelated pairs share a bucket, and in full tiles about one in
50 of those is compared. That part of the work still grows with the square of the hashes in a band.

Hashes travel in arrays, since a row for each hash and block would cost more than the comparisons.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer, expr

from touchline.functions.sql import to_columns
from touchline.llm.corpus import materialise_side_table
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize_with_metrics

_HASHES_PER_CHUNK, _CHUNKS_PER_TILE = 1 << 14, 256
_MOST_BUCKET_BITS, _MOST_CELL_BITS = 6, 12
_HASHES_PER_CELL = 16
_HASHES_PER_TASK = 1 << 16

_GROUP_COLUMNS = ["band", "crowd"]


def find_hamming_pairs(rows: DataFrame, max_bits: int) -> DataFrame:
    """The distinct pairs of rows within `max_bits`, in one band or in neighbouring ones.

    Rows have a `simhash`, a `band` and a `crowd`, none of them null; in a pair, the second's are named `other_...`.
    They are paired in one order or both, except within a crowd other than 0.
    A hash is paired with itself only if several rows have it.
    """
    ring = _BlockLayout(max_bits)
    rows, size = materialize_with_metrics(
        rows.groupBy("simhash", *_GROUP_COLUMNS).count(), "count(*) AS hashes"
    )
    tasks = (
        rows.sparkSession.sparkContext.defaultParallelism
        + size["hashes"] // _HASHES_PER_TASK
    )
    tiles = _build_tiles(rows, ring, tasks)

    own = "array(band, crowd, part)"
    other = "array(other_band, other_crowd, other_part)"
    facing = _pair_tiles(tiles, tasks).filter(
        f"{other} <= {own} AND (crowd = 0 OR crowd <> other_crowd)"
    )
    shared = rows.filter("crowd = 0 AND count > 1")
    return (
        _compare_tile_pairs(facing, ring, f"{own} = {other}")
        .union(shared.select(*["simhash", *_GROUP_COLUMNS] * 2))
        .distinct()
    )


class _BlockLayout:
    """SQL for the properties of a `block`, which is numbered from the highest bits.

    Attributes:
        start: How many bits precede it.
        bucket_bits: How many of its bits make the bucket.
        flips: The ways in which close hashes may differ in the `_MOST_CELL_BITS` after the bucket, ascending.
    """

    def __init__(self, max_bits: int):
        self.max_bits = max_bits
        self.blocks = min(max_bits, 64) + 1
        edges = [64 * block // self.blocks for block in range(self.blocks + 1)]
        widths = [end - start for start, end in itertools.pairwise(edges)]
        self.start = _block_lookup_sql(edges)
        self.bucket_bits = _block_lookup_sql(
            [min(width, _MOST_BUCKET_BITS) for width in widths]
        )
        self.flips = _block_lookup_sql(
            [
                _array_sql(_bit_flip_masks(widths[block:] + widths[:block]))
                for block in range(self.blocks)
            ]
        )


def _bit_flip_masks(widths: list[int]) -> list[int]:
    allowed = [place for place, width in enumerate(widths) for _ in range(width)]
    flips = [0]
    for most in allowed[min(widths[0], _MOST_BUCKET_BITS) :][:_MOST_CELL_BITS]:
        flips = [
            2 * flip + bit
            for flip in flips
            for bit in (0, 1)
            if flip.bit_count() + bit <= most
        ]
    return flips


def _array_sql(values: list) -> str:
    return f"array({', '.join(map(str, values))})"


def _block_lookup_sql(values: list) -> str:
    return f"{_array_sql(values)}[block]"


def _rotate_left_sql(value: str, bits: str) -> str:
    """SQL for a hash rotated to the left. Shifts count modulo 64."""
    return f"(shiftleft({value}, {bits}) | shiftrightunsigned({value}, -({bits})))"


def _cell_index_sql(value: str) -> str:
    """SQL for the `bits` of a hash after the first `skipped`. With the sign bit inverted, cells follow sort order."""
    return f"int(shiftright({value} ^ shiftleft(1L, 63), 64 - skipped - bits) & (shiftleft(1, bits) - 1))"


def _split_into_cells(rows: DataFrame) -> DataFrame:
    """Replace `hashes` by `cells`, an array of the hashes of each `_cell`. Their borders are found by bisection."""
    steps = "transform(sequence(int(log2(size(hashes) + 0.5D)), 0), power -> shiftleft(1, power))"
    onward = f"IF({_cell_index_sql('get(hashes, passed + step - 1)')} < cell, passed + step, passed)"
    borders = f"transform(sequence(0, shiftleft(1, bits)), cell -> aggregate(steps, 0, (passed, step) -> {onward}))"
    between = "slice(hashes, borders[cell] + 1, borders[cell + 1] - borders[cell])"
    cells = f"transform(sequence(0, shiftleft(1, bits) - 1), cell -> {between})"
    # As generators, they are computed once per row and not once per use.
    for name, value in {
        "hashes": "sort_array(hashes)",
        "steps": steps,
        "borders": borders,
        "cells": cells,
    }.items():
        rows = rows.withColumn(name, expr(f"explode_outer(array({value}))"))
    return rows.drop("hashes", "steps", "borders")


def _build_tiles(rows: DataFrame, ring: _BlockLayout, tasks: int) -> DataFrame:
    """The turned hashes of each `block`, `bucket`, `band` and `crowd`, in parts of bounded size."""
    # Without filters for nulls pushed into them, the two sides of a self-join share their shuffles.
    rows = rows.selectExpr(
        "simhash", *(f"nvl({name}, 0L) AS {name}" for name in _GROUP_COLUMNS)
    )
    split = (
        rows.groupBy(*_GROUP_COLUMNS)
        .agg(*to_columns(chunks=f"ceil(count(*) / {_HASHES_PER_CHUNK})"))
        .filter("chunks > 1")
    )
    chunks = (
        lookup(rows, materialise_side_table(split), _GROUP_COLUMNS, "left")
        .withColumn("chunk", expr("pmod(xxhash64(simhash), nvl(chunks, 1))"))
        .repartition(tasks, *_GROUP_COLUMNS, "chunk")
        .groupBy(*_GROUP_COLUMNS, "chunk")
        .agg(*to_columns(hashes="collect_list(simhash)"))
        .selectExpr(
            "*",
            f"chunk div {_CHUNKS_PER_TILE} AS part",
            f"explode(sequence(0, {ring.blocks - 1})) AS block",
        )
        .selectExpr(
            "*", f"{ring.start} AS start", "0 AS skipped", f"{ring.bucket_bits} AS bits"
        )
        # An array that cannot hold nulls is sorted without boxing.
        .withColumn(
            "hashes",
            expr(
                f"transform(hashes, hash -> coalesce({_rotate_left_sql('hash', 'start')}, 0L))"
            ),
        )
    )
    key = ["block", *_GROUP_COLUMNS, "part"]
    pieces = (
        _split_into_cells(chunks)
        .selectExpr(*key, "posexplode(cells) AS (bucket, hashes)")
        .filter("size(hashes) > 0")
    )
    tiles = pieces.repartition(tasks, *key, "bucket").groupBy(*key, "bucket")
    bits = (
        f"least(int(log2(greatest(size / {_HASHES_PER_CELL}, 1))), {_MOST_CELL_BITS})"
    )
    tiles = tiles.agg(
        *to_columns(hashes="flatten(collect_list(hashes))", size="sum(size(hashes))")
    )
    return _split_into_cells(
        tiles.selectExpr("*", f"{ring.bucket_bits} AS skipped", f"{bits} AS bits")
    ).drop("skipped")


def _pair_tiles(tiles: DataFrame, tasks: int) -> DataFrame:
    """Each tile beside those of its bucket in the same or a neighbouring band, whose columns are named `other_...`."""
    key = ["block", "bucket", "upper_band"]
    # Both sides read all columns of this one shuffle, so the tiles are sorted into cells once.
    tiles = tiles.withColumn(
        "upper_band", expr("explode(array(band, band + 1))")
    ).repartition(tasks, *key)
    others = tiles.toDF(
        *(name if name in key else f"other_{name}" for name in tiles.columns)
    )
    # Size estimates know nothing of the arrays' lengths, so they must not choose a broadcast.
    return others.join(tiles.hint("merge"), key).filter(
        "upper_band = greatest(band, other_band)"
    )


def _compare_tile_pairs(
    facing: DataFrame, ring: _BlockLayout, is_one_tile: str
) -> DataFrame:
    """The close pairs of facing tiles. Each hash of the smaller tile is sought in the cells of the larger."""
    unused = f"({_MOST_CELL_BITS} - bits)"
    searches = (
        facing.selectExpr(
            "*", "size > other_size AS swapped", f"{is_one_tile} AS is_one_tile"
        )
        .selectExpr(
            *(
                "band",
                "crowd",
                "other_band",
                "other_crowd",
                "block",
                "swapped",
                "is_one_tile",
            ),
            f"{ring.bucket_bits} AS skipped",
            "flatten(IF(swapped, other_cells, cells)) AS hashes",
            "IF(swapped, cells, other_cells) AS cells",
            "IF(swapped, bits, other_bits) AS bits",
        )
        .withColumn(
            "flips",
            expr(
                f"array_distinct(transform({ring.flips}, flip -> shiftright(flip, {unused})))"
            ),
        )
    )
    found = (
        searches.withColumn("sought", explode_outer("hashes"))
        .withColumn("cell", expr(_cell_index_sql("sought")))
        .withColumn("flip", explode_outer("flips"))
        .filter("NOT is_one_tile OR (cell ^ flip) >= cell")
        .withColumn("found", expr("explode(get(cells, cell ^ flip))"))
        .filter(
            f"bit_count(sought ^ found) <= {ring.max_bits} AND (NOT is_one_tile OR sought < found)"
        )
    )
    return found.selectExpr(
        f"{_rotate_left_sql('IF(swapped, found, sought)', f'-{ring.start}')} AS simhash",
        *_GROUP_COLUMNS,
        f"{_rotate_left_sql('IF(swapped, sought, found)', f'-{ring.start}')} AS other_simhash",
        *(f"other_{name}" for name in _GROUP_COLUMNS),
    )
