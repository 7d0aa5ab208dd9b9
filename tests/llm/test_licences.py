"""Tests for licence detection and inheritance from parent directories. Files and copyright holders are fictional."""

import math
import posixpath
import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from keepline.llm.licence_matching import LicenceMatcher
from keepline.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from keepline.llm.licences import scan_licences
from keepline.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, evaluate_column

FILES_DDL = "repository string, path string, text string"
MIT = TEMPLATES["MIT"][0]
APACHE = TEMPLATES["Apache-2.0"][0]


def match_licences(spark, texts) -> list[str | None]:
    return [
        match and match["licence"]
        for match in evaluate_column(spark, LicenceMatcher().match("text"), texts)
    ]


def test_cosine_similarity_weights_terms_by_idf():
    matcher = LicenceMatcher({"first": ["red apple"], "second": ["red"]})
    common_idf = 1
    rare_idf = 1 + math.log(3 / 2)
    unseen_idf = 1 + math.log(3)
    cosine = (
        rare_idf**2
        / math.hypot(common_idf, rare_idf, rare_idf)
        / math.hypot(rare_idf, unseen_idf, unseen_idf)
    )
    assert matcher.closest("Apple pie") == ("first", pytest.approx(cosine))
    assert matcher.closest("pear") == (None, 0)


def test_detects_every_template_in_rewrapped_header_comment(spark):
    cases = [
        (licence, template)
        for licence, templates in TEMPLATES.items()
        for template in templates
    ]
    texts = []
    for _, template in cases:
        paragraphs = [
            "Copyright 2026 Example Ltd. All rights reserved.",
            *template.split("\n\n"),
        ]
        header = "\n#\n".join(
            textwrap.indent(textwrap.fill(paragraph, 60), "# ")
            for paragraph in paragraphs
        )
        texts.append(
            f"#!/bin/sh\n\n{header}\n\n"
            + "".join(f"run step{n} {n}\n" for n in range(300))
        )
    assert match_licences(spark, texts) == [licence for licence, _ in cases]


def test_detects_notices_anywhere_and_ignores_incidental_keywords(spark):
    cases = {
        "plain words\n" * 100_000
        + "This library is released under the MIT licence.": "MIT",
        "Some prose. Licensed under CC BY-NC 4.0. More prose follows here.": "CC-BY-NC-4.0",
        "Story\nAll rights reserved.\nThe end": ALL_RIGHTS_RESERVED,
        "She lost her driving licence while studying at MIT.": None,
        "The warranty on this software has run out.": None,
    }
    assert match_licences(spark, [*cases, *EDGE_CASE_TEXTS]) == [
        *cases.values(),
        *[None] * len(EDGE_CASE_TEXTS),
    ]


def test_scan_handles_nulls_duplicates_ties_and_column_collisions(spark, any_lookups):
    cases = [
        (("a", "LICENSE", MIT), ("MIT", "licence_file", "LICENSE")),
        (("a", "src/deep/main.py", None), ("MIT", "inherited", "LICENSE")),
        (("a", "src/license.py", "check(license)"), ("MIT", "inherited", "LICENSE")),
        (("a", "src/own.py", APACHE), ("Apache-2.0", "header", "src/own.py")),
        (("a", "lib/LICENSE-MIT", MIT), ("MIT", "licence_file", "lib/LICENSE-MIT")),
        (
            ("a", "lib/COPYING.txt", APACHE),
            ("Apache-2.0", "licence_file", "lib/COPYING.txt"),
        ),
        (("a", "./lib//x/y.c", ""), ("Apache-2.0", "inherited", "lib/COPYING.txt")),
        (("a", "library/y.c", ""), ("MIT", "inherited", "LICENSE")),
        (
            ("a", "lib/secret/Licence.md", "Ask first."),
            ("NOASSERTION", "licence_file", "lib/secret/Licence.md"),
        ),
        (
            ("a", "lib/secret/z.c", ""),
            ("NOASSERTION", "inherited", "lib/secret/Licence.md"),
        ),
        (("a", None, ""), (None, "none", None)),
        (("b", "src/main.py", ""), (None, "none", None)),
        ((None, "LICENSE", APACHE), ("Apache-2.0", "licence_file", "LICENSE")),
        ((None, "", ""), ("Apache-2.0", "inherited", "LICENSE")),
    ]
    rows = [(*file, i) for i, (file, _) in enumerate(cases)]
    files_df = create_literal_df(
        spark, rows * 2, f"{FILES_DDL}, folder int"
    ).withColumn("licence", lit("clash"))
    result_df = (
        scan_licences(files_df, keep=["folder"])
        .orderBy("folder")
        .select("licence", "origin", "stated_in")
    )
    assert result_df.collect() == [expected for _, expected in cases for _ in range(2)]
    assert scan_licences(files_df.limit(0)).isEmpty()


def test_inheritance_matches_recursive_parent_lookup(
    spark, many_partitions, any_lookups
):
    rng = random.Random(8)
    folders = sorted(
        {"/".join(rng.choices("abc", k=rng.randrange(1, 7))) for _ in range(400)}
    )
    licence_by_folder = {
        folder: rng.choice(sorted(TEMPLATES)) for folder in rng.sample(folders, 40)
    }

    def resolve_licence(folder: str) -> str | None:
        return licence_by_folder.get(folder) or (
            resolve_licence(posixpath.dirname(folder)) if folder else None
        )

    rows = [
        ("tree", f"{folder}/LICENSE", TEMPLATES[licence][0])
        for folder, licence in licence_by_folder.items()
    ]
    rows += [("tree", f"{folder}/file.txt", "words") for folder in folders]
    actual = dict(
        scan_licences(create_literal_df(spark, rows, FILES_DDL))
        .select("path", "licence")
        .collect()
    )
    assert actual == {
        path: resolve_licence(posixpath.dirname(path)) for _, path, _ in rows
    }
