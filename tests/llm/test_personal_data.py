"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic or published examples."""

from __future__ import annotations

import random
import re

from retailflow.llm.personal_data import find_personal_data, redact
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and passes_luhn(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the email, IP, card and phone spans in ``text``, ordered by type and position."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_basic_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "a@b.c",
        "x.y",
        "@",
        "_",
        ".",
        "-",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "+",
        "0",
        "7",
        "256",
        " order ",
        "version ",
    ]
    parts += [
        "10.0.0.1",
        "0001.2.3.4",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (202) 555-0100",
        "9" * 12,
    ]
    rows = list(
        enumerate(
            ["".join(rng.choices(parts, k=30)) for _ in range(300)] + EDGE_CASE_TEXTS
        )
    )
    actual = find_personal_data(
        documents(spark, [*rows, rows[0], (None, "a@b.c")])
    ).collect()
    expected = [
        (doc_id, *span) for doc_id, text in rows for span in find_reference_spans(text)
    ]
    assert {span[1] for span in expected} == REFERENCE_RULES.keys()
    assert_same_rows(
        [span[:4] for span in actual if span.kind in REFERENCE_RULES], expected
    )


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "Pay to GB82 WEST 1234 5698 7654 32 now": "Pay to [iban] now",
        "Pay to GB83 WEST 1234 5698 7654 32 now": None,
        "😀 SSN: 078-05-1120, é": "😀 SSN: [ssn], é",
        "Part 078-05-1120": None,
        "SSN: 000-05-1120": None,
        "Call (202) 555-0100.": "Call [local_phone].",
        "Call about order 202 555 0100": None,
        'token = "0123456789abcdef0123abcd"': 'token = "[secret]"',
        "commit: 0123456789abcdef0123abcd": None,
        "é a@10.0.0.1 and 10.0.0.2": "é [email] and [ip]",
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    docs_df = documents(spark, enumerate(cases))
    redacted_rows = (
        redact(docs_df, find_personal_data(docs_df)).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted_rows] == [
        expected or text for text, expected in cases.items()
    ]


def test_nearby_context_words_adjust_score(spark):
    docs_df = documents(
        spark,
        enumerate(
            [
                "version 1.2.3.4",
                "at 1.2.3.4",
                "Server 1.2.3.4",
                f"server{' ' * 50}1.2.3.4",
            ]
        ),
    )
    assert [
        row.score for row in find_personal_data(docs_df).orderBy("doc_id").collect()
    ] == [0.55, 0.75, 1.0, 0.75]


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 150_000 + "c",
        "é 10.0.0.1," * 20_000,
    ]
    grouped_spans = find_personal_data(documents(spark, enumerate(texts))).groupBy(
        "doc_id", "kind"
    )
    summary_df = grouped_spans.agg({"*": "count", "end": "max"}).select(
        "doc_id", "kind", "count(1)", "max(end)"
    )
    assert_same_rows(
        summary_df.collect(), [(3, "email", 1, 300_003), (4, "ip", 20_000, 219_999)]
    )


def test_query_plan_has_no_python_udfs(spark):
    docs_df = documents(spark, [(1, "a@b.c")])
    plan = spark.sql(
        "EXPLAIN SELECT * FROM {masked}",
        masked=redact(docs_df, find_personal_data(docs_df)),
    ).first()[0]
    assert "Generate" in plan and not re.search("Python|Pandas|Arrow", plan)
