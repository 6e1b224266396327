"""Interpolated Kneser-Ney character models (Chen and Goodman 1998), trained on Spark and stored in sorted hash arrays.

Text is normalised to lowercase words, each followed by one space. Digits and punctuation act only as word separators.

N-grams are never pruned. Models too large to send to every task stay in a table and are applied with joins. Both paths
give bit-identical results: they use the same arithmetic, and any sums whose order differs between them are over
integers.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, lit, posexplode

from touchline.functions.sql import to_columns
from touchline.llm.batches import (
    LETTER,
    MARK,
    TEXT_BYTES,
    decode_characters,
    mix64,
    apply_text_udf,
    concat_ranges,
    iter_slices,
    window_hashes,
)
from touchline.llm.corpus import workspace
from touchline.operators.joins import lookup
from touchline.sources.scratch import materialize, materialize_with_metrics

# Each distinct n-gram is looked up once per slice, so slices are larger here than elsewhere.
SLICE_BYTES = 1 << 19

_DISCOUNT = 0.75
_UNIFORM = 1 / (sys.maxunicode + 1)

# Fixed-point scale for storing per-character log loss as an integer.
_UNITS_PER_BIT = 1 << 28


class NGrams(NamedTuple):
    """The dictionary-encoded n-grams of a batch of texts.

    Attributes:
        distinct: The distinct n-grams, as rows of code points.
        at_place: Index into `distinct` for each position in the concatenated texts.
        places: Number of positions in each text, or 0 for a text with no letters.
    """

    distinct: np.ndarray
    at_place: np.ndarray
    places: np.ndarray


def extract_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract the n-gram of length `order` ending at each modelled character. Texts are left-padded with spaces."""
    code_points, char_classes, offsets = decode_characters(texts, lead=order - 1)
    starts = offsets[:-1]
    in_word = (char_classes >= MARK) & np.repeat(
        np.maximum.reduceat(char_classes, starts) >= LETTER, np.diff(offsets)
    )
    is_modelled = in_word | np.roll(in_word, 1)
    keep_mask = is_modelled.copy()
    keep_mask[concat_ranges(starts, np.full(len(starts), order - 1))] = True
    symbols = np.maximum(code_points * in_word, ord(" "))[keep_mask]

    ngram_starts = np.flatnonzero(is_modelled[keep_mask][order - 1 :])
    encoded = pa.array(window_hashes(symbols, order)[ngram_starts]).dictionary_encode()
    ngram_indices = encoded.indices.to_numpy().astype(np.intp)
    distinct_starts = np.empty(len(encoded.dictionary), np.intp)
    distinct_starts[ngram_indices] = ngram_starts
    char_counts = np.add.reduceat(is_modelled, starts, dtype=np.int64)
    return NGrams(
        symbols[distinct_starts[:, None] + np.arange(order)], ngram_indices, char_counts
    )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column)
    return hashes


class HashArray(NamedTuple):
    """A lookup table from sorted 64-bit keys to numeric values."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is missing."""
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.values[indices] * (self.keys[indices] == keys)


def _build_hash_array(ngrams: np.ndarray, values: np.ndarray) -> HashArray:
    keys, first_indices = np.unique(_hash_rows(ngrams), return_index=True)
    return HashArray(keys, values[first_indices])


class NGramLevel(NamedTuple):
    """One order of a model: the discounted probability of each n-gram, and the sum of these per context.

    One minus a context's sum is the interpolation weight of the next lower order.
    """

    grams: HashArray
    contexts: HashArray


Model = Sequence[NGramLevel]


def _quantised_log_loss(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(
        -np.log2(np.maximum(probabilities, sys.float_info.min)) * _UNITS_PER_BIT
    ).astype(np.int64)


def cross_entropies(models: Sequence[Model], ngrams: NGrams) -> np.ndarray:
    """Return the bits per character of each text (row) under each model (column), or 0 for a text with no letters."""
    order = ngrams.distinct.shape[1]
    probabilities = np.full((len(models), len(ngrams.distinct)), _UNIFORM)
    for length in range(1, order + 1):
        suffixes = ngrams.distinct[:, order - length :]
        ngram_keys, ngram_indices = np.unique(_hash_rows(suffixes), return_inverse=True)
        context_keys, context_indices = np.unique(
            _hash_rows(suffixes[:, :-1]), return_inverse=True
        )
        for model, probability in zip(models, probabilities):
            probability *= (
                1 - model[length - 1].contexts.get(context_keys)[context_indices]
            )
            probability += model[length - 1].grams.get(ngram_keys)[ngram_indices]

    has_letters = ngrams.places > 0
    starts = (np.cumsum(ngrams.places) - ngrams.places)[has_letters]
    entropies = np.zeros((len(has_letters), len(models)))
    for model_index, losses in enumerate(_quantised_log_loss(probabilities)):
        entropies[has_letters, model_index] = (
            np.add.reduceat(losses[ngrams.at_place], starts)
            / ngrams.places[has_letters]
        )
    return entropies / _UNITS_PER_BIT


def entropy_column(models: Sequence[Model], order: int) -> Column:
    """Return an array column with the `cross_entropies` of `text`."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(cross_entropies(models, extract_ngrams(texts, order))),
            pa.list_(pa.float64()),
        )

    return apply_text_udf(score, "array<double>", SLICE_BYTES)


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (`seen`) of each `gram` in `text`, grouped by the string `lang` and the boolean `fold`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, fold in sorted(
                set(zip(batch["lang"].to_pylist(), batch["fold"].to_pylist()))
            ):
                group_texts = batch["text"].filter(
                    pc.and_(
                        pc.equal(batch["lang"], lang), pc.equal(batch["fold"], fold)
                    )
                )
                for row_slice in iter_slices(group_texts, SLICE_BYTES):
                    ngrams = extract_ngrams(group_texts[row_slice], order)
                    strings = pa.array(
                        ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
                    )
                    key_columns = {
                        "lang": pa.repeat(lang, len(strings)),
                        "fold": pa.repeat(fold, len(strings)),
                    }
                    yield pa.record_batch(
                        {
                            **key_columns,
                            "gram": strings,
                            "seen": np.bincount(ngrams.at_place),
                        }
                    )

    inputs = texts.selectExpr("lang", "fold", f"{TEXT_BYTES} AS text")
    partial_counts = inputs.mapInArrow(
        count_partition, "lang string, fold boolean, gram string, seen long"
    )
    return materialize(
        partial_counts.groupBy("lang", "fold", "gram").agg(
            *to_columns(seen="sum(seen)")
        )
    )


class ModelTable(NamedTuple):
    """Language models stored as a table with the discounted probability (`share`) of each `lang` and `gram`.

    `taken` is the sum of `share` over all n-grams with the same context.
    """

    shares: DataFrame
    size: int
    languages: Sequence[str]
    order: int


def fit_models(counts: DataFrame, languages: Sequence[str], order: int) -> ModelTable:
    """Fit one unpruned model per language from the output of `count_ngrams`.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct characters that
    precede an n-gram.
    """
    suffix_counts = (
        counts.selectExpr(
            "lang",
            "seen",
            f"explode(transform(sequence(1, {order}), n -> right(gram, n))) AS gram",
        )
        .groupBy("lang", "gram")
        .agg(*to_columns(seen="sum(seen)"))
    )
    by_shorter_suffix = suffix_counts.groupBy(
        "lang", expr("substring(gram, 2) AS gram")
    )
    lower_orders = by_shorter_suffix.agg(
        *to_columns(seen="sum(seen)", weight="count(*)")
    ).filter("gram <> ''")
    weighted = (
        suffix_counts.filter(f"length(gram) = {order}")
        .withColumn("weight", col("seen"))
        .unionByName(lower_orders)
    )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("lang", expr("left(gram, length(gram) - 1)"))
    total = F.sum("weight").over(context_window)
    num_successors = count("*").over(context_window)
    probabilities = weighted.withColumns(
        {
            "share": (col("weight") - _DISCOUNT) / total,
            "taken": (total - num_successors * _DISCOUNT) / total,
        }
    )
    materialized, metrics = materialize_with_metrics(probabilities, "count(*) AS grams")
    return ModelTable(
        materialized.select("lang", "gram", "share", "taken"),
        metrics["grams"],
        languages,
        order,
    )


def collect_models(models: ModelTable) -> list[Model]:
    """Collect the models to the driver as hash arrays, using 16 to 32 bytes per n-gram."""
    table = (
        models.shares.withColumn("length", F.length("gram")).toArrow().sort_by("gram")
    )

    def build_level(language: str, length: int) -> NGramLevel:
        rows = table.filter(
            pc.and_(
                pc.equal(table["lang"], language), pc.equal(table["length"], length)
            )
        )
        ngrams = (
            np.array(rows["gram"].to_pylist(), f"<U{length}")
            .view(np.uint32)
            .reshape(-1, length)
        )
        return NGramLevel(
            _build_hash_array(ngrams, rows["share"].to_numpy()),
            _build_hash_array(ngrams[:, :-1], rows["taken"].to_numpy()),
        )

    return [
        [build_level(language, length) for length in range(1, models.order + 1)]
        for language in models.languages
    ]


def with_entropies(docs: DataFrame, models: ModelTable) -> DataFrame:
    """Score `text` by joining with the model table, adding the `entropies` array and the character count `places`."""
    keyed_docs = docs.withColumn("text_key", expr(f"unhex(md5({TEXT_BYTES}))"))
    with workspace(docs.sparkSession) as keep:
        ngram_counts = materialize(
            _count_ngrams_by_text(
                keyed_docs.select("text_key", "text").distinct(), models.order
            )
        )
        model_indices = range(len(models.languages))
        entropies_sql = ", ".join(
            f"sum(seen * costs[{index}]) / sum(seen) / {_UNITS_PER_BIT}"
            for index in model_indices
        )
        scored_ngrams = lookup(
            ngram_counts,
            _score_ngrams(materialize(ngram_counts.select("gram").distinct()), models),
            "gram",
        )
        scores = keep(
            scored_ngrams.groupBy("text_key").agg(
                *to_columns(entropies=f"array({entropies_sql})", places="sum(seen)")
            )
        )
    return lookup(keyed_docs, scores, "text_key", "left").selectExpr(
        *docs.columns,
        f"nvl(entropies, array_repeat(0D, {len(model_indices)})) AS entropies",
        "nvl(places, 0L) AS places",
    )


def _count_ngrams_by_text(texts: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (`seen`) of each `gram` in `text`, per `text_key`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], SLICE_BYTES):
                ngrams = extract_ngrams(batch["text"][row_slice], order)
                strings = pa.array(
                    ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
                )
                position_to_text = np.repeat(
                    np.arange(len(ngrams.places)), ngrams.places
                )
                pair_keys, counts = np.unique(
                    position_to_text * len(strings) + ngrams.at_place,
                    return_counts=True,
                )
                text_indices, ngram_indices = np.divmod(pair_keys, max(len(strings), 1))
                text_keys = batch["text_key"][row_slice].take(text_indices)
                yield pa.record_batch(
                    {
                        "text_key": text_keys,
                        "gram": strings.take(ngram_indices),
                        "seen": counts,
                    }
                )

    inputs = texts.selectExpr("text_key", f"{TEXT_BYTES} AS text")
    return inputs.mapInArrow(count_partition, "text_key binary, gram string, seen long")


def _score_ngrams(ngrams: DataFrame, models: ModelTable) -> DataFrame:
    """Return the quantised log loss of each `gram`'s last character under each model, as the `costs` array."""

    def compute_log_loss(probabilities: pa.Array) -> pa.Array:
        return pa.array(_quantised_log_loss(probabilities.to_numpy()))

    ngram_probabilities = models.shares.selectExpr("lang", "gram AS ending", "share")
    contexts = models.shares.selectExpr(
        "lang", "left(gram, length(gram) - 1) AS context", "taken"
    ).distinct()
    rows = ngrams.select(
        "gram", posexplode(lit(list(models.languages))).alias("model", "lang")
    )
    rows = rows.withColumn("chance", lit(_UNIFORM))
    for length in range(1, models.order + 1):
        suffix_sql = f"right(gram, {length})"
        rows = rows.selectExpr(
            "*",
            f"{suffix_sql} AS ending",
            f"left({suffix_sql}, {length - 1}) AS context",
        )
        rows = lookup(
            lookup(rows, contexts, ["lang", "context"], "left"),
            ngram_probabilities,
            ["lang", "ending"],
            "left",
        )
        rows = rows.selectExpr(
            "gram",
            "model",
            "lang",
            "chance * (1 - nvl(taken, 0)) + nvl(share, 0) AS chance",
        )
    # Use a UDF because the JVM's logarithm may differ from NumPy's in the last bit.
    rows = rows.withColumn("cost", arrow_udf(compute_log_loss, "long")("chance"))
    return rows.groupBy("gram").agg(
        *to_columns(costs="sort_array(collect_list(struct(model, cost))).cost")
    )
