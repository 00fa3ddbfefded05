"""Unit tests for column expressions. Phone numbers, IP addresses and malformed strings are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from itertools import product

import pytest

from retailflow.functions import buyers, network, numeric, strict_json, text, times
from tests.comparison import create_df


@pytest.fixture
def expect(spark):
    """Assert that an expression over the column ``value`` maps each key of ``cases`` to its value."""

    def check(expression, cases: dict, data_type: str = "string") -> None:
        df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression).collect()) == cases

    return check


def test_as_integer_requires_ascii_digits_within_type_range(expect):
    invalid = dict.fromkeys(
        [None, "", "+7", " 7", "7\n", "7.0", "1e3", "٣", "9223372036854775808"]
    )
    expect(
        numeric.as_integer("value"),
        {"-007": -7, "9223372036854775807": 2**63 - 1, **invalid},
    )
    expect(
        numeric.as_integer("value", "int"),
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


def test_as_number_accepts_only_plain_decimal_notation(expect):
    invalid = dict.fromkeys(
        [".5", "5.", "NaN", "Infinity", "1,5", "0x10", "2.5d", "1.5E3", "1.5E7"]
    )
    expect(numeric.as_number("value"), {"-2.50": -2.5, "3": 3.0, **invalid})


def test_to_cents_rounds_half_away_from_zero(expect):
    amounts = [0.0, 1.005, -1.005, 0.125, 2.675, 19.99, 0.004999, 1e15 + 0.25]
    amounts += [
        round(random.Random(seed).uniform(-1e6, 1e6), seed % 5) for seed in range(300)
    ]
    cents = {
        amount: int(Decimal(repr(amount)).scaleb(2).quantize(Decimal(1), ROUND_HALF_UP))
        for amount in amounts
    }
    expect(numeric.to_cents("value"), {None: None, **cents}, "double")


def test_prorate_is_exact_beyond_64_bits(spark):
    def compute_expected_share(amount, weight, total_weight):
        exact = Fraction(amount * weight, total_weight)
        return math.floor(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1)

    small_cases = [
        (a, p, w)
        for a in (-3, 0, 1, 100)
        for p in (-1, 1, 5)
        for w in (-6, -2, 2, 3, 8)
    ]
    cases = [
        *small_cases,
        (10**15 + 1, 10**15, 2 * 10**15),
        (-(10**15) - 1, 10**15, 2 * 10**15),
    ]
    df = create_df(spark, "a bigint, p bigint, w bigint", [*cases, (1, 1, 0)])
    shares = [row[0] for row in df.select(numeric.prorate("a", "p", "w")).collect()]
    assert shares == [*(compute_expected_share(*case) for case in cases), None]


def test_timestamp_and_date_parsing_is_strict(expect):
    invalid = [
        "2023-02-30 10:00:00",
        "2023-02-06",
        "2023-02-06 24:00:00",
        "1969-12-31 23:59:59",
        "2100-01-01 00:00:00",
    ]
    new_york_dst_gap = {"2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30)}
    expect(times.as_time("value"), {**new_york_dst_gap, **dict.fromkeys(invalid)})
    expect(
        times.as_date("value"),
        {"0001-01-01": date(1, 1, 1), "0000-01-01": None, "2023-2-6": None},
    )


def test_epoch_to_date_uses_utc(expect):
    day_expr = times.compact_day(
        times.epoch_to_date(times.as_epoch("value", times.MILLIS), times.MILLIS)
    )
    expect(
        day_expr,
        {
            "0": "19700101",
            "1675727999999": "20230206",
            "1675728000000": "20230207",
            "-1": None,
        },
    )


def test_age_group_uses_completed_years(expect):
    cases = {
        "2003-03-01": "20-",
        "2003-02-28": None,
        "1992-02-29": None,
        "1992-02-28": "30+",
        "2030-01-01": "20-",
    }
    expect(
        buyers.age_group("value", date(2023, 2, 28)),
        {**cases, "1980/01/01": None, None: None},
    )


def test_gender_name_maps_only_uppercase_m_to_man(expect):
    expect(
        buyers.gender_name("value"),
        {"M": "man", "m": "female", "M ": "female", None: "female"},
    )


def test_ipv4_to_long_requires_four_valid_octets(expect):
    invalid = dict.fromkeys(
        ["1.2.3", "1.2.3.256", "1.2.3.0004", "::1", "1.2.3.4\n", None]
    )
    expect(
        network.ipv4_to_long("value"),
        {"0.0.1.002": 258, "255.255.255.255": 2**32 - 1, **invalid},
    )


def test_split_tab_fields_ignores_trailing_tabs(expect):
    expect(
        text.split_tab_fields("value"),
        {"\ta\t\tb\t\t": ["", "a", "", "b"], "a\t ": ["a", " "], None: None},
    )


def test_last_field_matches_python_split(expect):
    lines = [
        "".join(parts) for size in range(7) for parts in product("\t墨", repeat=size)
    ]
    fields_by_line = {line: line.rstrip("\t").split("\t") for line in lines}
    expected = {
        line: fields[-1] if len(fields) == 3 else None
        for line, fields in fields_by_line.items()
    }
    expect(text.last_field("value", 3), {None: None, **expected})


def test_single_line_replaces_tabs_and_line_breaks_with_spaces(expect):
    expect(text.single_line("value"), {"a\t\r\n墨\n": "a   墨 ", "": "", None: None})


def test_url_decode_requires_two_hex_digits_per_escape(expect):
    invalid = {
        "5%": "5",
        "%4z": "4z",
        "%+1": " 1",
        "%-0": "-0",
        "%٣٣": "٣٣",
        "%%41": "A",
    }
    valid = {"a+b%2B%E5%A2%A8": "a b+墨", "墨%41": "墨A", "%FF": "�"}
    expect(text.url_decode("value"), {**valid, **dict.fromkeys(invalid)})
    expect(text.lenient_url_decode("value"), {**valid, **invalid})


def test_form_value_uses_last_occurrence_of_key(expect):
    cases = {
        "log=a&log=b%26c=d": "b&c=d",
        "log=a&log": "",
        "xlog=a": "",
        "a=log=b": "",
        "log=": "",
    }
    cases |= {
        "log&log=a": "a",
        "log=a&logs&x=log": "a",
        "log=a&log&x=1": "",
        "log=%": None,
        "": "",
        None: "",
    }
    expect(text.form_value("value", "log"), cases)


def test_masks_phone_numbers(expect):
    cases = {
        "x10000000001": "x100****0001",
        "1" * 23: "111****1111" * 2 + "1",
        "1000000000": "1000000000",
    }
    expect(text.mask_phone_digits("value"), cases)
    expect(
        text.mask_phone_positions("value"),
        {"100-0000-0001": "100xxxx0-00", "": "", "1000000000": None},
    )


def test_parse_json_object_requires_single_well_formed_object(expect):
    invalid = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '[{"a":1}]',
        "null",
        "",
    ]
    invalid += [
        '{"a":1},{"_end_of_text":true}]}',
        '{"a":1}]',
        '{"a":1},2] x',
        '{"a":1,"c":}',
        '{"a":"\t"}',
        None,
    ]
    valid = [
        ' {"a":1}\n',
        "{}",
        '{"a":[1]}',
        '{"a":{"b":{"c":1}}}',
        '{"_end_of_text":1}',
        '{"_damage":"]"}',
    ]
    is_object = strict_json.parse_json_object("value", ["a.b"]).isNotNull()
    expect(is_object, {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)})


def test_parse_json_object_returns_strings_and_keeps_last_duplicate_key(expect):
    cases = {
        '{"a":{"b":"x"}}': "x",
        '{"a":{"b":[1,{"c":true}]}}': '[1,{"c":true}]',
        '{"a":{"b":1,"b":2}}': "2",
        '{"a":{"b":1},"a":{"b":2}}': "2",
        '{"a":{"b":1},"a":null}': None,
        '{"a":{"b":1},"a":5}': None,
        '{"a":5,"a":{"b":1,"b":2}}': "2",
        '{"a":"{\\"b\\":1}"}': None,
        '{"a":{"B":1}}': None,
    }
    expect(strict_json.parse_json_object("value", ["a.b"])["a"]["b"], cases)


def test_json_type_mismatch_does_not_affect_other_fields(expect):
    cases = {'{"a":[{"b":1}],"c":"kept"}': "kept", '{"a":"text","c":7}': "7"}
    expect(strict_json.parse_json_object("value", ["a.b", "c"])["c"], cases)


def test_json_number_rejects_quoted_and_unquoted_scientific_notation(expect):
    cases = {
        "15000000.5": 15000000.5,
        "0.00001": 1e-5,
        '"-2.50"': -2.5,
        "3": 3.0,
        "1" + "0" * 20: 1e20,
    }
    cases |= dict.fromkeys(["1e2", "1.5E7", '"1.5E7"', "true", "null", "[1]", '" 1"'])
    number_expr = strict_json.json_number(
        strict_json.parse_json_object("value", ["a.b<>"])["a"]["b"]
    )
    expect(
        number_expr, {f'{{"a":{{"b":{text}}}}}': value for text, value in cases.items()}
    )


def test_object_text_preserves_numeric_precision_and_rejects_non_objects(spark):
    json_objects = ['{"amount":12345678901234567.89}', '{"amount":0.00001}', "{}"]
    values = [*json_objects, '"{}"', '"\\u007b}"', "[{}]", "7", "null"]
    messages_df = create_df(
        spark,
        "message string",
        [(f'{{"one":{value},"many":[{value},{{}}]}}',) for value in values],
    )
    parsed_df = strict_json.with_json(messages_df, "message", ["one", "many[]"])
    result_df = parsed_df.select(
        strict_json.object_text("message", "one"),
        strict_json.object_texts("message", "many"),
    )
    expected = [value if value in json_objects else None for value in values]
    assert result_df.collect() == [(value, [value, "{}"]) for value in expected]
