"""Tests for PII detection. All addresses, numbers and identifiers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq

from tagtide.llm.jobs import personal_data_report
from tagtide.llm.personal_data import find_personal_data
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, random_text, table


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 12 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_spans_by_pattern(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detectors_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"..--  @@+()é🙂\n_a",
        "4111111111111111",
        "0",
        "12",
        "255",
        "256",
        "007",
        "1.2",
        "3.4.5",
        "a@b.c",
        "+1 (555) 010",
        "+49",
        "x.example",
        "4111 1111",
        "0000",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    documents = [
        *edge_case_documents(),
        *[(None, "a@b.c+d@e.f_g@h.i")] * 2,
        *enumerate(texts, 100),
    ]
    assert {
        span[0] for text in texts for span in find_spans_by_pattern(text)
    } == PII_RULES.keys()
    actual = find_personal_data(table(spark, documents)).documents.collect()
    assert Counter(
        (
            row.doc_id,
            *(
                (span.kind, span.start, span.end)
                for span in row.spans
                if not span.learned
            ),
        )
        for row in actual
    ) == Counter((row[0], *find_spans_by_pattern(row[1])) for row in documents)
    for row in actual:
        for learned in (span for span in row.spans if span.learned):
            assert (
                sum(s.start < learned.end and learned.start < s.end for s in row.spans)
                == 1
            )


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "@",
        "é x@y.example " * 20_000,
    ]
    result_df = find_personal_data(table(spark, enumerate(texts))).documents
    span_starts = dict(rows(result_df.selectExpr("doc_id", "spans.start")))
    assert span_starts == {0: [], 1: [], 2: [], 3: list(range(2, 280_000, 14))}
    assert find_personal_data(table(spark, [])).documents.isEmpty()


def test_context_patterns_bootstrap_new_identifiers_across_hops(
    spark, nothing_is_small
):
    seeds = [f"+1 555 010 {n:04}" for n in range(60)]
    first_hop = [f"0555 {n}100" for n in range(12)]
    sentences = [
        *(f"please ring {value}" for value in [*seeds, *first_hop]),
        *(f"or fax {value}" for value in [*first_hop, "FX-20/77"]),
        *(
            f"of item {value}"
            for value in [*seeds[:8], *(f"SKU-{n}000" for n in range(12))]
        ),
        *["rare context +1 555 010 0001", "rare context AB12345"] * 20,
        f"anywhere {first_hop[0]}",
    ]
    texts = [
        f"🙂 {random_text(n, 5)} {sentence}. {random_text(-n - 1, 5)}"
        for n, sentence in enumerate(sentences)
    ]

    def count_learned_values(hops: int) -> Counter:
        findings = find_personal_data(table(spark, enumerate(texts)), hops=hops)
        assert ("please ring _", "phone") in rows(findings.patterns, "pattern", "kind")
        return Counter(
            (span.kind, texts[row.doc_id][span.start : span.end])
            for row in findings.documents.collect()
            for span in row.spans
            if span.learned
        )

    expected = Counter(
        ("phone", value) for value in [*first_hop, *first_hop, first_hop[0]]
    )
    assert count_learned_values(hops=1) == expected
    assert count_learned_values(hops=3) == expected + Counter([("phone", "FX-20/77")])


def test_seed_values_bootstrap_pii_kind_without_detector(spark):
    texts = [f"{random_text(n, 5)} patient number PX{n:06}" for n in range(12)]
    seeds = [
        *(("patient", f"PX{n:06}") for n in range(10)),
        (None, "PX000011"),
        ("other", None),
    ]
    findings = find_personal_data(
        table(spark, enumerate(texts)),
        seed_values=table(spark, seeds, "kind string, value string"),
    )
    assert rows(findings.values, "kind", "value") == [
        ("patient", f"PX0000{n}") for n in (10, 11)
    ]
    spans_df = findings.documents.selectExpr("inline(spans)")
    assert rows(spans_df, "kind", "start", "end") == [("patient", 45, 53)] * 12


def test_keyword_cue_matches_seed_other_contexts(spark):
    numbers = [f"C0{n:07}" for n in range(11)]
    texts = [
        *(f"Passport: {num}" for num in numbers[1:]),
        *(f"Reisepass {num}" for num in numbers),
    ]
    input_df = table(spark, enumerate(texts))
    findings = find_personal_data(input_df)
    assert rows(findings.values, "kind", "value") == [("id_number", numbers[0])]
    assert (
        rows(findings.documents.selectExpr("spans.start", "spans.end"))
        == [([10], [19])] * 21
    )
    assert (
        find_personal_data(input_df, cues={})
        .documents.filter("size(spans) > 0")
        .isEmpty()
    )


def test_job_reports_regex_detected_spans(spark, sample_dir):
    sample = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    report = personal_data_report(spark, sample_dir).orderBy("doc_id").collect()
    for document, row in zip(sample, report, strict=True):
        spans = [
            ":".join(map(str, span)) for span in find_spans_by_pattern(document["text"])
        ]
        assert [row[f"n_{kind}"] for kind in PII_RULES] == [
            sum(span.startswith(kind) for span in spans) for kind in PII_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
