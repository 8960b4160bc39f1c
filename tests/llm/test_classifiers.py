"""Test the toxicity classifier chain and quality scoring on held-out rows. Abusive words are injected test data."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from duetlens.llm import quality, toxicity
from tests.llm.corpus import make_documents_df, make_edge_case_rows, random_text
from tests.support import collect_multiset, make_df

CATEGORIES = ("insult", "threat", "toxic")
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
QUALITY_SCHEMA = "doc_id bigint, quality int"


class TestToxicity:
    @pytest.fixture(scope="class")
    @classmethod
    def chain(cls, spark):
        """Fit a chain where only twelve documents have a ``toxic`` label, too few to learn its term weights."""
        rng = Random(1)
        rows = make_edge_case_rows()
        labels = [(None, 1, 1, 1), (9000, None, None, None), (9008, 0, 0, 0)]
        for doc_id in range(400):
            insult = int(doc_id % 5 == 0)
            threat = int(doc_id % 7 == 3)
            toxic_words = [rng.choice(["nitwit", "dolt"])] * insult + [
                rng.choice(["smite", "thrash"])
            ] * threat
            rows.append((doc_id, " ".join([random_text(rng, 30), *toxic_words])))
            labels.append(
                (doc_id, insult, threat, insult | threat if doc_id < 12 else None)
            )
        examples_df = toxicity.sample_labelled_docs(
            make_documents_df(spark, rows),
            make_df(spark, LABELS_SCHEMA, labels * 2),
            CATEGORIES,
        )
        return toxicity.fit_chain(examples_df, CATEGORIES)

    def test_last_category_learns_from_earlier_category_probabilities(
        self, spark, chain
    ):
        rng = Random(2)
        expected_by_suffix = {
            "": (0, 0, 0),
            "“NITWIT”": (1, 0, 1),
            "thrash!": (0, 1, 1),
            "smite the dolt": (1, 1, 1),
        }
        rows = [
            (n, f"{random_text(rng, size)} {suffix}")
            for n, suffix in enumerate(expected_by_suffix)
            for size in (5, 40_000)
        ]
        for row in chain.score(make_documents_df(spark, rows)).collect():
            assert (
                tuple(map(round, row.toxicity))
                == list(expected_by_suffix.values())[row.doc_id]
            )
        assert not chain.models[-1].term_weights.any()

    def test_drop_toxic_preserves_edge_case_rows(self, spark, chain):
        docs_df = make_documents_df(spark, [*make_edge_case_rows(), (1, "you dolt")])
        filtered_df = chain.drop_toxic(docs_df)
        assert filtered_df.columns == docs_df.columns
        assert collect_multiset(filtered_df, "doc_id", "text", "toxicity") == Counter(
            (*row, "theirs") for row in make_edge_case_rows()
        )

    def test_vocabulary_excludes_non_discriminative_words(self, spark):
        shared_text = random_text(Random(5), 300)
        docs_df = make_documents_df(
            spark,
            [
                (doc_id, shared_text + " nitwit" * (doc_id < 20))
                for doc_id in range(100)
            ],
        )
        labels_df = make_df(
            spark,
            LABELS_SCHEMA,
            [(doc_id, None, None, int(doc_id < 20)) for doc_id in range(100)],
        )
        chain = toxicity.fit_from_binary_labels(docs_df, labels_df)
        # The vocabulary holds only the toxic word and its stem.
        assert len(chain.vocabulary) == 2
        assert sorted(
            row.doc_id for row in chain.drop_toxic(docs_df).collect()
        ) == list(range(20, 100))

    def test_caps_sample_size_and_keeps_all_docs_without_labels(self, spark):
        docs_df = make_documents_df(
            spark, [(doc_id, "you idiot") for doc_id in range(30)]
        )
        labels_df = make_df(
            spark, LABELS_SCHEMA, [(doc_id, 1, 1, 1) for doc_id in range(90)]
        )
        assert (
            toxicity.sample_labelled_docs(docs_df, labels_df, max_examples=20).count()
            == 20
        )
        assert (
            toxicity.fit_from_binary_labels(docs_df, labels_df.limit(0))
            .drop_toxic(docs_df)
            .count()
            == 30
        )


class TestQuality:
    def test_learns_nonlinear_decision_boundary(self, spark):
        """High-quality texts have moderate punctuation; low-quality texts have far too much or none."""
        rng, rows = Random(3), []
        for doc_id in range(600):
            sentence_length = [8, 9, 1, 10**6][doc_id % 4]
            words = random_text(rng, rng.randint(40, 200)).split()
            rows.append(
                (
                    doc_id,
                    " ".join(
                        word + "." * (n % sentence_length == 0)
                        for n, word in enumerate(words, start=1)
                    ),
                )
            )
        labels_df = make_df(
            spark,
            QUALITY_SCHEMA,
            [(n, int(n % 4 < 2)) for n in range(400)] + [(None, 1), (7, None)],
        )
        scores = quality.score_quality(
            make_documents_df(spark, rows + make_edge_case_rows()), labels_df
        ).collect()

        assert Counter(row.doc_id for row in scores) == Counter(
            doc_id for doc_id, _ in rows + make_edge_case_rows()
        )
        assert all(0 <= row.score <= 1 for row in scores)
        scores_by_id = dict(scores)
        assert (
            np.mean(
                [
                    abs(scores_by_id[doc_id] - (doc_id % 4 < 2))
                    for doc_id in range(400, 600)
                ]
            )
            < 0.02
        )
        assert scores_by_id[9000] == pytest.approx(scores_by_id[9001])

    @pytest.mark.parametrize(
        ("labels", "expected"),
        [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (1, 0), (2, 0)], 0.0)],
    )
    def test_scores_are_constant_with_fewer_than_two_classes(
        self, spark, labels, expected
    ):
        scores_df = quality.score_quality(
            make_documents_df(spark, [(1, "a b"), (2, None)]),
            make_df(spark, QUALITY_SCHEMA, labels),
        )
        assert collect_multiset(scores_df, "score") == Counter({(expected,): 2})

    def test_empty_input_returns_no_scores(self, spark):
        assert quality.score_quality(
            make_documents_df(spark, []), make_df(spark, QUALITY_SCHEMA, [(1, 1)])
        ).isEmpty()

    def test_isotonic_calibration_matches_max_min_formula(self):
        y, weights = np.random.default_rng(4).random((2, 30))

        def compute_expected(index: int) -> float:
            ends = range(index + 1, 31)
            return max(
                min(np.average(y[a:b], weights=weights[a:b]) for b in ends)
                for a in range(index + 1)
            )

        assert quality.fit_isotonic(np.arange(30), y, weights)[1] == pytest.approx(
            [compute_expected(index) for index in range(30)]
        )
