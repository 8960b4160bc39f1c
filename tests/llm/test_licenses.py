"""Tests for license scanning on synthetic file trees, with cosine similarity checked against dense vectors."""

from __future__ import annotations

import math
import re
from collections import Counter
from importlib import resources
from itertools import pairwise
from random import Random

import pytest

from duetlens.llm.license_templates import TEMPLATES
from duetlens.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import collect_multiset, make_df

FILES_SCHEMA = "path string, text string"


def get_license_text(name: str) -> str:
    return next(text for license_id, text in TEMPLATES if license_id == name)


def test_header_takes_precedence_over_nearest_license_file(spark):
    apache_header = "".join(
        f"# {line}\n" for line in get_license_text("Apache-2.0").splitlines()
    )
    bsd_text = f"Copyright (c) 2031, Someone. All rights reserved.\n\n{get_license_text('BSD-3-Clause')}"
    text_with_trailing_notice = (
        f"{random_text(Random(1), 40_000)}\nLicensed under CC BY-NC 4.0."
    )
    cases = [
        (
            "app/LICENSE",
            f"Copyright (c) 2031 Someone\n{get_license_text('MIT')}",
            "MIT",
            "app/LICENSE",
        ),
        *[("app/src/deep/main.py", "print(1)", "MIT", "app/LICENSE")] * 2,
        (
            "app/src/deep/main.py",
            apache_header + "print(2)",
            "Apache-2.0",
            "app/src/deep/main.py",
        ),
        (
            "/app//license.py",
            "# Check the license plate of each car",
            "MIT",
            "app/LICENSE",
        ),
        ("app/vendor/COPYING.txt", bsd_text, "BSD-3-Clause", "app/vendor/COPYING.txt"),
        ("app/vendor/a/b.c", "int b;", "BSD-3-Clause", "app/vendor/COPYING.txt"),
        (
            "app/vendor/old.c",
            "// SPDX-License-Identifier: GPL-2.0\nint c;",
            "GPL-2.0",
            "app/vendor/old.c",
        ),
        ("app/secret/licence.md", None, "NOASSERTION", "app/secret/licence.md"),
        ("app/secret/plan.txt", "", "NOASSERTION", "app/secret/licence.md"),
        (
            "application/notes.txt",
            text_with_trailing_notice,
            "CC-BY-NC-4.0",
            "application/notes.txt",
        ),
        *(
            (f"application/{i}", text, None, None)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (None, get_license_text("BSD-2-Clause"), "BSD-2-Clause", None),
        (None, None, None, None),
    ]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_df(spark, FILES_SCHEMA, [row[:2] for row in cases])
        )
    )
    actual = collect_multiset(scanned_df, "path", "license", "license_path", "file_key")
    assert actual == Counter(
        (path, license_id, license_path, "theirs")
        for path, _, license_id, license_path in cases
    )


def test_full_license_text_is_distinguished_from_similar_licenses_and_inherited(spark):
    names = [
        "Apache-2.0",
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
    ]
    license_dir = resources.files("duetlens.llm") / "license_texts"
    rows = [
        (
            f"{name}/COPYING",
            "Copyright 2031 Someone\n\n" + (license_dir / f"{name}.txt").read_text(),
        )
        for name in names
    ]
    rows += [(f"{name}/src/main.c", "int a;") for name in names]
    actual = collect_multiset(
        scan_licenses(make_df(spark, FILES_SCHEMA, rows)), "path", "license"
    )
    assert actual == Counter((path, path.partition("/")[0]) for path, _ in rows)


def test_root_license_applies_to_all_paths_and_ties_resolve_to_greatest_name(spark):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [("LICENSE", "same terms"), ("a/b/c", None), ("", None), (None, None)],
    )
    scanned_df = scan_licenses(files_df, [("one", "same terms"), ("two", "same terms")])
    assert collect_multiset(scanned_df, "path", "license") == Counter(
        [("LICENSE", "two"), ("a/b/c", "two"), ("", "two"), (None, None)]
    )


def test_similarity_matches_cosine_of_full_tf_idf_vectors(spark):
    rng = Random(2)
    texts = [" ".join(rng.choices("abcdefghij"[: 6 + i % 5], k=12)) for i in range(25)]
    templates = [(f"t{i}", text) for i, text in enumerate(texts[:3])]
    samples = texts[3:]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tf_idf(text: str) -> dict:
        doc_freqs = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        return {
            term: (1 + math.log(tf)) * (1 + math.log(4 / (1 + doc_freqs[term])))
            for term, tf in count_terms(text).items()
        }

    def cosine_similarity(left: str, right: str) -> float:
        x, y = compute_tf_idf(left), compute_tf_idf(right)
        return (
            sum(x[term] * y.get(term, 0) for term in x)
            / math.hypot(*x.values())
            / math.hypot(*y.values())
        )

    files_df = make_df(
        spark, FILES_SCHEMA, [(f"{i}/LICENSE", text) for i, text in enumerate(samples)]
    )
    scanned_df = scan_licenses(files_df, templates, min_similarity=0.0)
    for row in scanned_df.collect():
        best_similarity, best_license = max(
            (cosine_similarity(samples[int(row.path.partition("/")[0])], text), name)
            for name, text in templates
        )
        assert (row.similarity, row.license) == (
            pytest.approx(best_similarity),
            best_license,
        )
    assert not re.search(
        "Python|Pandas|InArrow",
        scanned_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_df(spark, FILES_SCHEMA, [])).isEmpty()
