"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

A text that fits no model well is rejected. The rejection threshold is calibrated per language on a held-out 10% of
the training texts, scored by models fitted on the rest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit

from touchline.functions.sql import to_columns
from touchline.llm.batches import apply_text_udf
from touchline.llm.corpus import unwrap_rows, workspace, wrap_rows
from touchline.llm.kneser_ney import (
    SLICE_BYTES,
    ModelTable,
    Model,
    count_ngrams,
    cross_entropies,
    entropy_column,
    fit_models,
    extract_ngrams,
    collect_models,
    with_entropies,
)

UNDETERMINED = "und"

_PREDICTION_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}
_PREDICTION_DDL = ", ".join(map(" ".join, _PREDICTION_TYPES.items()))

# Split on a hash of the text so duplicates cannot leak between the training and calibration sets.
_CALIBRATION_FOLD = "pmod(xxhash64(text), 10) = 0 AS fold"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one model and one cross-entropy rejection threshold per language.

    The models are either arrays sent to every task or a table joined with the texts. Both give the same predictions.
    """

    order: int
    languages: Sequence[str]
    models: Sequence[Model] | ModelTable
    limits: Sequence[float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add language prediction columns to every row, based only on its full `text`.

        `lang_pred` is the most likely language, with ties broken by name, and `cross_entropy` is its bits per
        character. `rejected` is true if that exceeds the language's threshold. `score` ranges from 0 to 1 and is high
        when the cross-entropy is well below both that of the other languages and the threshold.

        If the text is null or has no letters, or no language was trained, the row is labelled "und" with score 0 and
        rejected. Other columns pass through unless they share a name with an output. Empty input gives empty output.
        """
        rows = wrap_rows(docs, "text")
        if isinstance(self.models, ModelTable):
            rows = self._judged_by_joins(rows)
        else:
            rows = rows.withColumn(
                "verdict", apply_text_udf(self._judge, _PREDICTION_DDL, SLICE_BYTES)
            )
        return unwrap_rows(
            rows, **{name: col("verdict")[name] for name in _PREDICTION_TYPES}
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that `identify` rejects, leaving the rest unchanged."""
        if isinstance(self.models, ModelTable):
            return unwrap_rows(
                self._judged_by_joins(wrap_rows(docs, "text")).filter(
                    "NOT verdict.rejected"
                )
            )
        return docs.filter(
            ~apply_text_udf(
                lambda texts: self._judge(texts).field("rejected"),
                "boolean",
                SLICE_BYTES,
            )
        )

    def _judged_by_joins(self, rows: DataFrame) -> DataFrame:
        picklable_identifier = replace(self, models=[])

        def predict(entropies: pa.Array, char_counts: pa.Array) -> pa.Array:
            return picklable_identifier._verdicts(
                entropies.flatten().to_numpy().reshape(len(char_counts), -1),
                char_counts.to_numpy(),
            )

        prediction = arrow_udf(predict, _PREDICTION_DDL)("entropies", "places")
        return with_entropies(rows, self.models).withColumn("verdict", prediction)

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        ngrams = extract_ngrams(texts, self.order)
        entropies = (
            cross_entropies(self.models, ngrams)
            if self.languages
            else np.zeros((len(texts), 1))
        )
        return self._verdicts(entropies, ngrams.places)

    def _verdicts(
        self, entropies: np.ndarray, char_counts: np.ndarray
    ) -> pa.StructArray:
        has_prediction = (char_counts > 0) & bool(self.languages)
        best_model = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        margin = np.array(self.limits or [0.0])[best_model] - min_entropy
        # Characters are far from independent, so scale the evidence by the square root of the character count.
        posterior = 1 / np.exp2(
            (min_entropy[:, None] - entropies) * np.sqrt(char_counts)[:, None]
        ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(
            np.where(has_prediction, best_model, len(self.languages))
        )
        score = has_prediction * posterior / (1 + np.exp2(-2 * margin))
        columns = [
            labels,
            score,
            pa.array(min_entropy, mask=~has_prediction),
            ~has_prediction | (margin < 0),
        ]
        return pa.StructArray.from_arrays(columns, list(_PREDICTION_TYPES))


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    *,
    max_languages: int = 500,
    max_grams: int = 4_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a `lang` and at least one letter. Rows are not deduplicated.

    Args:
        order: Maximum character n-gram length.
        false_rejection_rate: Maximum fraction of a language's calibration texts that its threshold may reject.
        max_languages: Maximum number of distinct labels.
        max_grams: Maximum total number of n-grams, at 16 to 32 bytes each, to send to every task. Larger models
            stay in a table, which is slower but gives identical results.

    Raises:
        ValueError: If there are more than `max_languages` labels.
    """
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "text", _CALIBRATION_FOLD
    )
    with workspace(docs.sparkSession) as keep:
        counts = count_ngrams(labelled, order)
        languages = [
            row.lang
            for row in counts.select("lang")
            .distinct()
            .orderBy("lang")
            .take(max_languages + 1)
        ]
        if len(languages) > max_languages:
            raise ValueError(f"The documents have more than {max_languages} languages.")
        if not languages:
            return LanguageIdentifier(order, [], [], [])
        full_models, calibration_models = (
            fit_models(subset, languages, order)
            for subset in (counts, counts.filter("NOT fold"))
        )
        alphabet_sizes = dict(
            full_models.shares.filter("length(gram) = 1")
            .groupBy("lang")
            .count()
            .collect()
        )
        if full_models.size <= max_grams:
            models = collect_models(full_models)
            scored = labelled.filter("fold").withColumn(
                "entropies", entropy_column(collect_models(calibration_models), order)
            )
        else:
            models = full_models._replace(shares=keep(full_models.shares))
            scored = with_entropies(labelled.filter("fold"), calibration_models)
        calibrated = _calibrate_thresholds(scored, languages, false_rejection_rate)
    # Floor each threshold at the entropy of a uniform guess over the alphabet, the fallback without calibration texts.
    floors = [math.log2(alphabet_sizes[language] + 1) for language in languages]
    thresholds = [
        max(calibrated.get(model_index, 0), floor)
        for model_index, floor in enumerate(floors)
    ]
    return LanguageIdentifier(order, languages, models, thresholds)


def _calibrate_thresholds(
    scored: DataFrame, languages: Sequence[str], false_rejection_rate: float
) -> dict[int, float]:
    """Return each model's threshold: the midpoint of its median cross-entropies on its own and on other languages.

    A threshold is raised if it would reject more than `false_rejection_rate` of the texts in its own language.
    """
    # Rounding bounds the number of distinct entropies, so exact percentiles use bounded memory.
    rounded_entropy = "ceil(entropy * 100) / 100"
    percentiles = (
        scored.selectExpr("lang", "posexplode_outer(entropies) AS (model, entropy)")
        .filter("entropy > 0")
        .withColumn("own", col("lang") == lit(list(languages))[col("model")])
        .groupBy("model")
        .agg(
            *to_columns(
                typical=f"percentile({rounded_entropy}, 0.5D) FILTER (WHERE own)",
                foreign=f"percentile({rounded_entropy}, 0.5D) FILTER (WHERE NOT own)",
                extreme=f"percentile({rounded_entropy}, {1 - false_rejection_rate}D) FILTER (WHERE own)",
            )
        )
    )
    return dict(
        percentiles.selectExpr(
            "model", "greatest((typical + foreign) / 2, extreme, 0D)"
        ).collect()
    )
