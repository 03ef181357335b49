"""Tests for license detection. The documents here are synthetic but embed real license wording."""

import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq

from tagtide.llm import licenses
from tagtide.llm.jobs import license_findings
from tagtide.llm.license_templates import LICENSE_PASSAGES, default_templates
from tagtide.llm.licenses import read_templates, scan_licenses
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, random_text, table

TEMPLATES_DDL = "license string, text string"


def bigrams(text: str) -> set:
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def brute_force_license_matches(
    text: str, templates: list[tuple], min_dice: float
) -> list[str]:
    """Find matching licenses by comparing every passage with every template."""
    matches = set()
    for passage in {text, *text.split("\n"), *re.split(r"(?<=[.!?])\s+", text)}:
        passage_bigrams = bigrams(passage)
        neg_dice, name = min(
            (-2 * len(passage_bigrams & t) / (len(passage_bigrams) + len(t)), key)
            for key, t in templates
        )
        if -neg_dice >= min_dice - 1e-9:
            matches.add(name)
    return sorted(matches)


def test_identifies_licenses_in_notices_headers_and_license_files(spark):
    passages = dict(LICENSE_PASSAGES)
    header = textwrap.indent(textwrap.fill(passages["GPL-2.0"], 60), " * ")
    cases = [
        (f"{random_text(1, 50)}\nLICENCED under the mit licence!", ["MIT"]),
        (
            f"{random_text(2, 50)}. Licensed under CC BY-NC 4.0. {random_text(3, 9)}",
            ["CC-BY-NC-4.0"],
        ),
        ("Licensed under CC BY 4.0", ["CC-BY-4.0"]),
        (
            f"/* {random_text(4, 40)}\n *\n{header}\n */\n{random_text(5, 90)}",
            ["GPL-2.0"],
        ),
        (
            f"(c) 2020 Nobody. All rights reserved.\r\n\r\n{textwrap.fill(passages['MIT'])}",
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        ("// SPDX-License-Identifier: Apache-2.0\ncode();", ["Apache-2.0"]),
        ("We talked about the MIT License and other things under the sun all day.", []),
        (f"{random_text(6, 100_000)}\nReleased under the ISC License.", ["ISC"]),
    ]
    result = scan_licenses(table(spark, enumerate(text for text, _ in cases)))
    assert rows(result, "doc_id", "licenses") == list(
        enumerate(expected for _, expected in cases)
    )
    best_match = result.filter("doc_id = 1").first()
    assert (best_match.license, best_match.dice) == ("CC-BY-NC-4.0", 1.0)
    assert best_match.passage == "Licensed under CC BY-NC 4.0."


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = [(f"L{n}", random_text(n, 3 + 2 * n, 40)) for n in range(15)]
    templates.append(("A tie", templates[5][1]))

    def perturb_text(text: str) -> str:
        words = [word for word in text.split() if rng.random() > 0.05]
        return " ".join(
            [
                *words[rng.randrange(4) :],
                random_text(rng.random(), rng.randrange(8), 40),
            ]
        )

    texts = [perturb_text(rng.choice(templates)[1]) for _ in range(500)]
    template_bigrams = [(key, bigrams(text)) for key, text in templates]
    expected = [
        brute_force_license_matches(text, template_bigrams, 0.7) for text in texts
    ]
    assert 100 < sum(map(bool, expected)) < 400 and ["A tie"] in expected
    result = scan_licenses(
        table(spark, enumerate(texts)), table(spark, templates, TEMPLATES_DDL), 0.7
    )
    assert rows(result, "doc_id", "licenses") == list(enumerate(expected))


def test_handles_edge_case_documents_and_templates(spark):
    notices = [
        (None, "Released under the MIT License"),
        (10, "Licensed under the MIT License"),
    ] * 2
    result = scan_licenses(table(spark, [*edge_case_documents(), *notices]))
    assert Counter(rows(result, "doc_id", "license")) == Counter(
        [
            *((row[0], None) for row in edge_case_documents()),
            *((row[0], "MIT") for row in notices),
        ]
    )
    assert scan_licenses(table(spark, [])).isEmpty()
    for invalid_templates in (
        [],
        [(None, notices[0][1]), ("A", None), ("B", ""), ("C", "MIT")],
    ):
        result = scan_licenses(
            table(spark, notices[:1]), table(spark, invalid_templates, TEMPLATES_DDL)
        )
        assert rows(result, "licenses") == [([],)]


def test_full_text_templates_from_directory_match_and_use_few_rows(
    spark, tmp_path, out
):
    full_text = "\n\n".join(random_text(n, 100) for n in range(60))
    (tmp_path / "Long-1.0+.txt").write_text(full_text)
    (tmp_path / "README.md").write_text(random_text(99, 50))
    texts = [
        f"(c) Nobody\n{full_text[900:]}",
        full_text[:9000],
        random_text(99, 50),
        "Licensed under CC0 1.0",
    ]
    table(spark, enumerate(texts)).write.parquet(f"{out}/documents.parquet")
    findings = license_findings(spark, out, templates_dir=str(tmp_path))
    assert rows(findings, "doc_id", "license") == list(
        enumerate(["Long-1.0+", None, None, "CC0-1.0"])
    )
    assert (
        licenses._build_template_table(
            read_templates(spark, str(tmp_path)), 0.8
        ).count()
        <= 3
    )


def test_license_findings_match_brute_force(spark, sample_dir):
    sample = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    template_bigrams = [(key, bigrams(text)) for key, text in default_templates()]
    expected = [
        (row["doc_id"], brute_force_license_matches(row["text"], template_bigrams, 0.8))
        for row in sample
    ]
    assert any(matches for _, matches in expected)
    assert rows(license_findings(spark, sample_dir), "doc_id", "licenses") == expected
