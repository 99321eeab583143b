"""Test PII detection and redaction. All addresses, numbers and secrets here are synthetic."""

import hashlib
import re
from random import Random

from matchloom.llm import queries
from matchloom.llm.pii import BASE_RECOGNIZERS, find_pii, redact_pii
from matchloom.llm.tables import read_documents
from tests.llm.corpus import documents, uses_python_workers


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_matches(spark, texts, **options):
    rows = find_pii(documents(spark, texts), **options).orderBy("doc_id").collect()
    return [
        [
            (span.kind, row.text[span.start : span.end], span.score)
            for span in row.pii_spans
        ]
        for row in rows
    ]


def test_query_matches_reference_regexes(spark, sample_dir):
    texts = {
        row.doc_id: row.text for row in read_documents(spark, sample_dir).collect()
    }
    result_df = queries.pii_findings(spark, sample_dir)
    assert not uses_python_workers(result_df)
    for row in result_df.collect():
        expected = find_reference_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts


def test_random_fragments_match_reference_regexes(spark):
    rng = Random(3)
    fragments = [
        *"0019 .-+@_(é😀a",
        "a@b.c",
        "1.2.3",
        "256",
        "0000000000255",
        "4111111111111111",
        "+4 (30) 12345",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)]
    for row in find_pii(
        documents(spark, texts), recognizers=BASE_RECOGNIZERS
    ).collect():
        assert [tuple(span)[:3] for span in row.pii_spans] == find_reference_spans(
            row.text
        ), row.text


def test_candidates_are_validated_by_checksum(spark):
    texts = [
        "GB82 WEST 1234 5698 7654 32.",
        "GB83WEST12345698765432",
        "4111 1111 1111 1111",
        "4111 1111 1111 1112",
    ]
    assert collect_pii_matches(spark, texts) == [
        [("iban", texts[0][:-1], 0.8)],
        [],
        [("card", texts[2], 0.8)],
        [],
    ]


def test_context_adjusts_score(spark):
    secret = "0a1b2c3d" * 4
    cases = {
        "my SSN: 123-45-6789": [("ssn", "123-45-6789", 0.7)],
        "part 123-45-6789": [],
        "ssn 000-45-6789": [],
        "ssn" + " " * 50 + "123-45-6789": [],
        "(212) 555-0100 is my phone": [("local_phone", "(212) 555-0100", 0.7)],
        "call +1 (212) 555-0100": [("phone", "+1 (212) 555-0100", 1.0)],
        f'api_key = "{secret}"': [("secret", secret, 0.6)],
        f"monkey {secret}": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "server 1.2.3.4": [("ip", "1.2.3.4", 1.0)],
    }
    assert collect_pii_matches(spark, list(cases)) == list(cases.values())
    assert collect_pii_matches(spark, ["version 1.2.3.4"], min_score=0.6) == [[]]


def test_redaction_covers_overlapping_spans(spark):
    texts = ["😀 a@b.example\ufeff, 1.2.3.4", "x 1.2.3.4z@b.example y", "plain", None]
    rows = redact_pii(find_pii(documents(spark, texts))).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "😀 <EMAIL>\ufeff, <IP>",
        "x <EMAIL><IP> y",
        "plain",
        None,
    ]


def test_handles_very_long_texts(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "+1" + " " * 300_000,
        "é 1.2.3.4" * 20_000,
    ]
    assert [len(matches) for matches in collect_pii_matches(spark, texts)] == [
        0,
        0,
        1,
        0,
        20_000,
    ]


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    docs_df = documents(
        spark, [(None, "a@b.c"), (None, "a@b.c"), (1, None), (2, "")]
    ).selectExpr("*", "7 AS pii_spans")
    result_df = find_pii(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(len(row.pii_spans) for row in result_df.collect()) == [0, 0, 1, 1]
    assert collect_pii_matches(spark, []) == []
