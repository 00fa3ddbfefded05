"""Detect and redact personal data (PII) using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum filters them, and
context words raise or lower their score. Splitting the text on the same regex
gives the gaps between matches. Cumulative lengths give the offsets and the edges
of each gap give the context, so the work is linear in the text length.
Only matches and their context are shuffled, never full texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    desc,
    expr,
    forall,
    inline_outer,
    isnotnull,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
)

CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
# Context words suggesting that a nearby number is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "build",
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


def _extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda text: length(_extract_digits(text)).between(min_digits, max_digits)


def is_card_number(text: Column) -> Column:
    """Return whether the text contains 13 to 19 digits that pass the Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    checksum = aggregate(
        transform(split(reverse(_extract_digits(text)), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(_digit_count_between(13, 19)(text), checksum % 10 == 0).otherwise(False)


def is_iban(text: Column) -> Column:
    """Validate an IBAN's length and mod-97 checksum (first four characters moved to the end, A-Z read as 10-35)."""
    compact = replace(text, lit(" "))
    characters = split(concat(substr(compact, lit(5)), left(compact, lit(4))), "")
    values = transform(
        characters, lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )
    return length(compact).between(15, 34) & (remainder == 1)


def _is_ipv4_address(text: Column) -> Column:
    return forall(
        split(text, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_issued_ssn(text: Column) -> Column:
    return ~text.rlike("^(000|666|9)|-00-|-0000$")


def _looks_random(text: Column) -> Column:
    return text.rlike("[A-Za-z]") & (size(array_distinct(split(text, ""))) >= 10)


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data.

    Every match must contain a substring from ``needs``; documents with none of them skip
    the regex. ``score`` is the base score of a valid match, and ``context`` words boost it.
    """

    kind: str
    pattern: str
    needs: Sequence[str]
    valid: Callable[[Column], Column]
    score: float
    context: Sequence[str]


_ANY_DIGIT = tuple("0123456789")
_PHONE_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telefon", "telephone")

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on arbitrarily long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        ["@"],
        isnotnull,
        0.85,
        ("contact", "email", "mail", "mailto"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _ANY_DIGIT,
        _is_ipv4_address,
        0.75,
        ("address", "client", "host", "ip", "server"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _ANY_DIGIT,
        is_card_number,
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        ["+"],
        _digit_count_between(9, 15),
        0.75,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _ANY_DIGIT,
        is_iban,
        0.85,
        ("account", "bank", "iban", "konto", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _ANY_DIGIT,
        _is_issued_ssn,
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        _ANY_DIGIT,
        _digit_count_between(9, 12),
        0.3,
        _PHONE_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+",
        ["=", ":"],
        _looks_random,
        0.3,
        ("apikey", "bearer", "key", "passwd", "password", "secret", "token"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Return valid spans scoring at least ``min_score``: ``doc_id``, ``kind``, ``start``, ``end``, ``score``.

    Offsets are zero-based code points, and ``end`` is exclusive; ``start_byte``
    and ``end_byte`` are the UTF-8 byte offsets. Matches of one kind are leftmost and
    non-overlapping, and substrings of a rejected match are not retried. Spans of
    different kinds may overlap. Rows with a null text or id produce no
    spans, and spans from duplicate rows are deduplicated.
    """

    def dispatch_by_kind(build_expr: Callable[[Recognizer], Column]) -> Column:
        return coalesce(
            *(
                when(col("kind") == recognizer.kind, build_expr(recognizer))
                for recognizer in recognizers
            )
        )

    def has_context_word(words: Sequence[str]) -> Column:
        return (
            col("context")
            .rlike(f"(?i)(?<![a-z])(?:{'|'.join(words)})(?![a-z])")
            .cast("int")
        )

    running_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = (
        _find_candidate_matches(docs, recognizers).repartition("doc_id").distinct()
    )
    end_offsets = {
        "end": F.sum("advance").over(running_window),
        "end_byte": F.sum("advance_bytes").over(running_window),
    }
    valid_matches = candidates.withColumns(end_offsets).filter(
        dispatch_by_kind(lambda recognizer: recognizer.valid(col("match")))
    )
    score = dispatch_by_kind(
        lambda recognizer: recognizer.score
        + _SUPPORT * has_context_word(recognizer.context)
    ) - _DOUBT * has_context_word(_NEGATIVE_CONTEXT_WORDS)
    return valid_matches.select(
        "doc_id",
        "kind",
        (col("end") - length("match")).alias("start"),
        "end",
        least(F.round(score, 6), lit(1.0)).alias("score"),
        (col("end_byte") - octet_length("match")).alias("start_byte"),
        "end_byte",
    ).filter(col("score") >= min_score)


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for every row, replacing each span with its kind, e.g. ``[email]``.

    Overlapping spans are merged and labelled with the kind of the first. Null texts stay null.
    """
    span_window = Window.partitionBy("doc_id").orderBy(
        "start_byte", desc("end_byte"), "kind"
    )
    previous_end = coalesce(
        F.max("end_byte").over(span_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    mask_start = expr(
        "if(start_byte >= resume, struct(resume, start_byte, kind), NULL)"
    )
    spans_by_doc = spans.withColumn("resume", previous_end).groupBy("doc_id")
    masks = spans_by_doc.agg(
        sort_array(collect_list(mask_start)).alias("masks"),
        F.max("end_byte").alias("last"),
    )
    mask_expr = "m -> string(substr(bytes, m.resume + 1, m.start_byte - m.resume)) || '[' || m.kind || ']'"
    redacted_expr = f"array_join(transform(masks, {mask_expr}), '') || string(substr(bytes, last + 1))"
    joined = docs.selectExpr("doc_id", "binary(text) AS bytes").join(
        masks, "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id", f"coalesce({redacted_expr}, string(bytes)) AS text"
    )


def _find_candidate_matches(
    docs: DataFrame, recognizers: Sequence[Recognizer]
) -> DataFrame:
    """Return each ``match`` with its ``number``, ``context`` and end offset relative to the previous match's end."""
    text = col("text")

    def extract_matches(recognizer: Recognizer) -> Column:
        passes_prefilter = array_contains(
            array(*map(text.contains, recognizer.needs)), True
        )
        matches = when(
            passes_prefilter, regexp_extract_all(text, lit(recognizer.pattern), 0)
        )
        # Bind the matches to a lambda variable so they are extracted once, and gaps are computed only if any exist.
        non_empty_matches = F.filter(array(matches), lambda matches: size(matches) > 0)
        kind = lit(recognizer.kind).alias("kind")
        gaps = split(text, recognizer.pattern).alias("gaps")
        return transform(
            non_empty_matches,
            lambda matches: struct(kind, matches.alias("matches"), gaps),
        )

    matches_by_kind = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", inline_outer(concat(*map(extract_matches, recognizers)))
    )
    match_structs_expr = f"""transform(matches, (match, number) -> struct(
        number AS number,
        match AS match,
        right(gaps[number], {CONTEXT_CHARACTERS}) || ' ' || left(gaps[number + 1], {CONTEXT_CHARACTERS}) AS context,
        length(gaps[number]) + length(match) AS advance,
        octet_length(gaps[number]) + octet_length(match) AS advance_bytes))"""
    return matches_by_kind.selectExpr("doc_id", "kind", f"inline({match_structs_expr})")
