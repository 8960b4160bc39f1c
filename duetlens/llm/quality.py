"""Score document quality from text statistics using kernel ridge regression with isotonic calibration.

The Gaussian kernel is approximated as in Rahimi and Recht, "Random Features for Large-Scale Kernel Machines"
(NIPS 2007), which reduces fitting to sums that each partition can compute independently.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.llm.batches import (
    WHITESPACE_TRANSLATION,
    RaggedArray,
    iter_sliced_batches,
    split_words,
)
from duetlens.llm.frames import select_id_and_text
from duetlens.sources.scratch import materialize

_SENTENCE_MARKS = ".,;:'\"-()?"
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(
        char for char in string.punctuation if char not in _SENTENCE_MARKS
    ),
}
# The first three are log-transformed. The rest are square roots of fractions of the bytes, words or lines.
STATISTIC_NAMES = (
    "words",
    "bytes_per_word",
    "words_per_line",
    *_BYTE_CLASSES,
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_lines",
)

_CALIBRATION_STEPS = 200
_REDUCE_TASKS = 16


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        rows = RaggedArray.of_lists(statistics).values.reshape(-1, len(STATISTIC_NAMES))
        return np.sqrt(2 / len(self.phases)) * np.cos(
            rows @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` (probability of label 1) per row of :func:`compute_document_statistics`."""

        @F.arrow_udf("double")
        def predict_quality(rows: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(rows) @ self.weights,
                    self.raw_scores,
                    self.probabilities,
                )
            )

        return statistics.select("doc_id", predict_quality("statistics").alias("score"))


def score_quality(docs: DataFrame, labels: DataFrame, **fit_params: float) -> DataFrame:
    """Fit a model on ``docs`` with :func:`fit_quality` and return ``doc_id`` and ``score`` for each row.

    Each text is read once, in full, and no other column affects its score. Null text is scored as empty.
    Duplicate rows and rows with a null id are scored like any other.
    """
    statistics = materialize(compute_document_statistics(docs))
    return fit_quality(statistics, labels, **fit_params).score(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array in :data:`STATISTIC_NAMES` order for each row.

    All statistics are 0 for null or empty text.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches):
            rows = RaggedArray(
                _compute_text_statistics(batch["text"]).reshape(-1),
                np.arange(len(batch) + 1) * len(STATISTIC_NAMES),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "statistics": rows.to_lists()}
            )

    return select_id_and_text(docs).mapInArrow(
        compute_statistics, "doc_id long, statistics array<double>"
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all documents that have a ``quality`` of 0 or 1 in ``labels``, without sampling.

    ``bandwidth`` is the kernel width, in standard deviations of the statistics over all documents. Calibration
    is fitted on leave-one-out scores, so it reflects the ridge model's out-of-sample error.

    Label rows containing nulls are ignored, and multiple labels for a document are averaged. With no labels,
    every score is 0.5. With only one class, every score equals that class.
    """
    feature_map = _fit_fourier_features(statistics, n_features, bandwidth, seed)
    targets = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("target"))
        .dropna()
    )
    examples = materialize(
        statistics.join(targets, "doc_id").select("statistics", "target")
    )
    if (target_mean := examples.agg(F.avg("target")).first()[0]) is None:
        return QualityModel(
            feature_map, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
        )
    moments = _compute_normal_equations(examples, feature_map, target_mean)
    # Invert by eigendecomposition: numpy's ``inv`` can hang on a matrix of this size inside a PySpark application.
    inverse = np.linalg.pinv(
        moments[:, :-1] + ridge * np.eye(n_features), hermitian=True
    )
    weights = inverse @ moments[:, -1]
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic(
            *_bin_leave_one_out_scores(
                examples, feature_map, target_mean, inverse, weights
            )
        ),
    )


def fit_isotonic(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression (pool adjacent violators) and return its knots. Points must be sorted by ``x``."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(y, weights, strict=True):
        size = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_size = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            size = size + prev_size
        pools.append((value, weight, size))
    values, _, sizes = zip(*pools, strict=True)
    return x, np.repeat(values, sizes)


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    text_bytes = RaggedArray.of_binary(texts)
    words, distinct_words = split_words(texts, WHITESPACE_TRANSLATION)
    word_lengths = pc.binary_length(distinct_words).to_numpy()[words.values]
    split_lines = pc.split_pattern(texts, "\n")
    lines = RaggedArray(
        split_lines.flatten().dictionary_encode().indices.to_numpy(),
        split_lines.offsets.to_numpy(),
    )
    is_consecutive_repeat = (np.diff(words.values, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )

    def sqrt_fraction(mask: np.ndarray, items: RaggedArray) -> np.ndarray:
        return np.sqrt(
            RaggedArray(mask, items.bounds).sums() / np.maximum(items.sizes, 1)
        )

    class_masks = (
        np.isin(np.arange(256), list(chars.encode()))[text_bytes.values]
        for chars in _BYTE_CLASSES.values()
    )
    return np.column_stack(
        [
            np.log1p(words.sizes),
            np.log1p(text_bytes.sizes / np.maximum(words.sizes, 1)),
            np.log1p(words.sizes / lines.sizes),
            *(sqrt_fraction(mask, text_bytes) for mask in class_masks),
            sqrt_fraction((word_lengths > 1) & (word_lengths < 4), words),
            sqrt_fraction(is_consecutive_repeat, words),
            sqrt_fraction(_is_duplicate(words), words),
            sqrt_fraction(_is_duplicate(lines), lines),
        ]
    )


def _is_duplicate(codes: RaggedArray) -> np.ndarray:
    """Flag repeated codes within each list. The mask follows each list's sorted order, not its input order."""
    return np.diff(np.sort(codes.owners << 32 | codes.values), prepend=-1) == 0


def _fit_fourier_features(
    statistics: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    stddevs = statistics.agg(
        *(
            F.stddev_pop(F.col("statistics")[index])
            for index in range(len(STATISTIC_NAMES))
        )
    ).first()
    # The lower bound keeps a near-constant statistic from dominating the distances.
    length_scales = bandwidth * np.array(
        [max(round(stddev or 0, 6), 0.05) for stddev in stddevs]
    )
    rng = np.random.default_rng(seed)
    frequencies = (
        rng.standard_normal((len(STATISTIC_NAMES), n_features)) / length_scales[:, None]
    )
    return FourierFeatures(frequencies, rng.uniform(0, 2 * np.pi, n_features))


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, target_mean: float
) -> np.ndarray:
    """Compute ``[Z'Z | Z'(y - target_mean)]``, summing per partition and then reducing in a fixed number of tasks."""
    shape = (len(feature_map.phases), len(feature_map.phases) + 1)

    def to_record_batch(total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"moments": [total.tobytes()]})

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrices = (
            np.frombuffer(blob.as_py()).reshape(shape)
            for batch in batches
            for blob in batch["moments"]
        )
        return sum(matrices, np.zeros(shape))

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            features = feature_map(batch["statistics"])
            total += features.T @ np.column_stack(
                [features, batch["target"].to_numpy() - target_mean]
            )
        yield to_record_batch(total)

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_moments(batches))

    partial_sums = examples.mapInArrow(
        compute_partial_sum, "moments binary"
    ).repartition(_REDUCE_TASKS)
    return sum_moments(
        partial_sums.mapInArrow(merge_partial_sums, "moments binary")
        .toArrow()
        .to_batches()
    )


def _bin_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    target_mean: float,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Bin the examples by leave-one-out score and return each bin's mean score, mean label and count."""

    @F.arrow_udf("double")
    def predict_leave_one_out(statistics: pa.Array, targets: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        return pa.array(
            np.clip(
                (features @ weights - leverage * (targets.to_numpy() - target_mean))
                / (1 - leverage),
                -2,
                2,
            )
        )

    scored = examples.select(
        predict_leave_one_out("statistics", "target").alias("raw"), "target"
    )
    bins = scored.groupBy(F.floor(F.col("raw") * _CALIBRATION_STEPS)).agg(
        F.avg("raw"), F.avg("target"), F.count("*")
    )
    return np.array(sorted(bins.collect()), np.float64).T[1:]
