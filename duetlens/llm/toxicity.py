"""Multi-label toxicity classification with a chain of linear classifiers.

Follows Read et al., "Classifier Chains for Multi-label Classification" (2011). Each category has a logistic model
whose features are the terms of a text and the probabilities of the preceding categories. Training uses out-of-fold
predictions for those probabilities, so later models weight them by how reliable they are on unseen documents.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetlens.llm.batches import (
    PUNCTUATION_TRANSLATION,
    RaggedArray,
    hash_words,
    mix64,
    iter_text_slices,
    split_words,
)
from duetlens.llm.frames import select_id_and_text, valid_text
from duetlens.llm.logistic import LogisticModel, fit_logistic
from duetlens.operators.skipping import unique_column_name
from duetlens.sources.scratch import materialize

# English seed words used to assign toxic documents to subcategories when only binary labels are available.
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

_STEM_BYTES = 4
_SCREEN_ODDS_RATIO = 2
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class ToxicityChain:
    categories: tuple[str, ...]
    vocabulary: np.ndarray
    models: tuple[LogisticModel, ...]

    def score(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add a struct column ``output_col`` with the probability of each category.

        Scores the full text without a shuffle. Null text is treated as empty. All input columns are preserved,
        except that an existing ``output_col`` is replaced.
        """

        @F.arrow_udf(", ".join(f"`{category}` double" for category in self.categories))
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            probs = np.concatenate(
                [self.probabilities(texts[chunk]) for chunk in iter_text_slices(texts)]
            )
            return pa.StructArray.from_arrays(list(probs.T), self.categories)

        return docs.withColumn(output_col, predict_toxicity(valid_text()))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep the rows, unmodified, whose probability for the chain's last category is below ``threshold``."""
        score_col = unique_column_name(docs, "toxicity")
        return (
            self.score(docs, score_col)
            .filter(F.col(score_col)[self.categories[-1]] < threshold)
            .drop(score_col)
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        terms = _to_vocabulary_indices(_extract_term_hashes(texts), self.vocabulary)
        probs = np.empty((len(texts), 0))
        for model in self.models:
            probs = np.column_stack([probs, model.predict(terms, probs)])
        return probs


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the 0/1 ``categories`` for up to ``max_examples`` labelled documents.

    Documents are sampled by a hash of their id. Duplicate labels or texts for an id are resolved by taking the
    maximum. Label rows whose categories are all null are ignored.
    """
    deduped = labels.groupBy("doc_id").agg(
        *(F.max(F.col(name).cast("int")).alias(name) for name in categories)
    )
    eligible = deduped.dropna(how="all", subset=list(categories)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = eligible.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = select_id_and_text(docs).join(F.broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))


def with_weak_labels(
    examples: DataFrame,
    label: str = "toxic",
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
) -> DataFrame:
    """Add a weak label per subcategory, positive when ``label`` is 1 and the text contains one of its seed words."""
    patterns = {
        name: rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b"
        for name, words in seed_words.items()
    }
    return examples.withColumns(
        {
            name: ((F.col(label) == 1) & F.col("text").rlike(pattern)).cast("int")
            for name, pattern in patterns.items()
        }
    )


def fit_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_folds: int = 5,
    max_terms: int = 1 << 16,
) -> ToxicityChain:
    """Fit a classifier chain for ``categories``, in order, on the output of :func:`sample_labelled_docs`.

    Terms are lowercased words and their byte prefixes, which approximate stems. Counting and feature selection run
    on the cluster and keep up to ``max_terms`` terms, which are collected to the driver as vocabulary indices.
    An example with a null label is excluded from that category's model. A category with no positive examples,
    including when the input is empty, gets a probability of 0.
    """

    @F.arrow_udf("array<long>")
    def hash_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_term_hashes(texts[chunk]).to_lists()
                for chunk in iter_text_slices(texts)
            ]
        )

    targets = F.array(
        *(F.coalesce(F.col(name).cast("int"), F.lit(-1)) for name in categories)
    )
    hashed = materialize(
        examples.select(
            "doc_id", targets.alias("targets"), hash_terms(valid_text()).alias("terms")
        )
    )
    vocabulary = _select_vocabulary(hashed, len(categories), max_terms)
    index_dtype = np.min_scalar_type(max_terms - 1)

    @F.arrow_udf("binary")
    def index_terms(terms: pa.Array) -> pa.Array:
        indices, bounds = _to_vocabulary_indices(
            RaggedArray.of_lists(terms), vocabulary
        )
        return RaggedArray(indices.astype(index_dtype), bounds).to_binary()

    # Assign duplicate texts to the same fold to prevent label leakage.
    fold = F.pmod(F.xxhash64("terms"), F.lit(n_folds)).alias("fold")
    sample = (
        hashed.select("doc_id", "targets", fold, index_terms("terms").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    labels = RaggedArray.of_lists(sample["targets"]).values.reshape(-1, len(categories))
    terms = RaggedArray.of_binary(sample["terms"], index_dtype)
    models = _fit_models(terms, len(vocabulary), labels, sample["fold"].to_numpy())
    return ToxicityChain(tuple(categories), vocabulary, models)


def fit_from_binary_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityChain:
    """Fit a chain from binary labels: the weakly labelled :data:`SEED_WORDS` categories, then ``toxic``."""
    examples = with_weak_labels(
        sample_labelled_docs(docs, labels, max_examples=max_examples)
    )
    return fit_chain(examples, (*SEED_WORDS, "toxic"))


def _select_vocabulary(
    examples: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the most frequent terms that are predictive of any category.

    A term must occur in multiple positive examples and at least double the category's odds. This removes common
    words, which make up most of a text. The models apply a threshold four times as strict, so per-fold feature
    selection does not depend on the held-out labels seen by this filter.
    """
    targets = [F.col("targets")[i] for i in range(n_categories)]
    base_rates = examples.agg(
        *(F.avg(F.when(target >= 0, F.sign(target))) for target in targets)
    ).first()

    def is_predictive(target: Column, base_rate: float) -> Column:
        n_positive = F.count_if(target > 0)
        n_negative = F.count_if(target == 0)
        return (n_positive > 1) & (
            n_positive * (1 - base_rate) >= _SCREEN_ODDS_RATIO * n_negative * base_rate
        )

    checks = F.array(
        *(
            is_predictive(target, rate or 0.0)
            for target, rate in zip(targets, base_rates, strict=True)
        )
    )
    candidates = (
        examples.select("targets", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("count"), F.array_contains(checks, True).alias("passes")
        )
        .filter("passes")
    )
    return np.sort(
        candidates.orderBy(F.desc("count"), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _fit_models(
    terms: RaggedArray, n_terms: int, labels: np.ndarray, folds: np.ndarray
) -> tuple[LogisticModel, ...]:
    models = []
    previous_probs = np.empty((len(labels), 0))
    for target in labels.T:
        is_labelled = target >= 0
        models.append(
            fit_logistic(terms, n_terms, previous_probs, target > 0, is_labelled)
        )
        if len(models) < labels.shape[1]:
            out_of_fold = np.zeros(len(target))
            for fold in np.unique(folds):
                model = fit_logistic(
                    terms,
                    n_terms,
                    previous_probs,
                    target > 0,
                    is_labelled & (folds != fold),
                )
                out_of_fold[folds == fold] = model.predict(terms, previous_probs)[
                    folds == fold
                ]
            previous_probs = np.column_stack([previous_probs, out_of_fold])
    return tuple(models)


def _extract_term_hashes(texts: pa.Array) -> RaggedArray:
    """Return the sorted hashes of each text's distinct words and stems."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
    )
    words, unique_words = split_words(normalized, PUNCTUATION_TRANSLATION)
    stems = pc.binary_slice(unique_words, 0, _STEM_BYTES).dictionary_encode()
    hashes = np.stack(
        [
            hash_words(unique_words),
            mix64(hash_words(stems.dictionary))[stems.indices.to_numpy()],
        ]
    )
    terms, term_indices = np.unique(hashes.view(np.int64), return_inverse=True)
    pairs = np.sort(
        words.owners << 32 | term_indices.reshape(hashes.shape)[:, words.values],
        axis=None,
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return RaggedArray(
        terms[pairs & 0xFFFFFFFF],
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def _to_vocabulary_indices(terms: RaggedArray, vocabulary: np.ndarray) -> RaggedArray:
    """Map terms to vocabulary indices, dropping out-of-vocabulary terms."""
    indices = (
        pc.index_in(terms.values, value_set=pa.array(vocabulary, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    matched_positions = np.flatnonzero(indices >= 0)
    return RaggedArray(
        indices[matched_positions], np.searchsorted(matched_positions, terms.bounds)
    )
