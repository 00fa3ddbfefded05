"""String expressions for tab-separated lines, URL-encoded forms and phone number masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from retailflow.functions.columns import ColumnOrName, column

_STRAY_PERCENT = "%(?![0-9A-Fa-f]{2})"
_PHONE_LENGTH = 11


def _strip_trailing_tabs(line: ColumnOrName) -> Column:
    """Strip trailing tabs. Trimming scans the whole string, so lines that do not end in a tab skip it."""
    line = column(line)
    return when(line.endswith("\t"), rtrim(line, lit("\t"))).otherwise(line)


def split_tab_fields(line: ColumnOrName) -> Column:
    """Split a line on tabs. Trailing tabs do not produce empty fields."""
    return split(_strip_trailing_tabs(line), "\t")


def last_field(line: ColumnOrName, num_fields: int) -> Column:
    """Return the last of :func:`split_tab_fields` without splitting; null unless there are ``num_fields`` (>= 2)."""
    line = _strip_trailing_tabs(line)
    prefix = substring_index(line, "\t", num_fields - 1)
    last = substring_index(line, "\t", -1)
    return when(
        octet_length(prefix) + 1 + octet_length(last) == octet_length(line), last
    )


def replace_field(fields: Column, index: int, value: Column) -> Column:
    """Join ``fields`` with tabs, replacing the field at ``index`` with ``value``."""
    trailing_fields = F.slice(fields, index + 2, size(fields))
    return concat_ws("\t", F.slice(fields, 1, index), value, trailing_fields)


def single_line(text: ColumnOrName) -> Column:
    """Replace tabs and line breaks with spaces so that the text fits in a single field."""
    for separator in "\t\r\n":
        text = replace(text, lit(separator), lit(" "))
    return text


def has_stray_percent(text: ColumnOrName) -> Column:
    return column(text).rlike(_STRAY_PERCENT)


def url_decode(text: ColumnOrName) -> Column:
    """Decode ``+`` and ``%XX``; null if any ``%`` is not followed by two hex digits.

    The JVM decoder also accepts a sign or non-ASCII digits after ``%``, so strings that may contain those are checked.
    """
    text = column(text)
    needs_validation = (
        text.contains("%+") | text.contains("%-") | (length(text) != octet_length(text))
    )
    return when(~(needs_validation & has_stray_percent(text)), try_url_decode(text))


def lenient_url_decode(text: ColumnOrName) -> Column:
    """Decode ``+`` and ``%XX`` after removing any ``%`` that is not followed by two hex digits."""
    return coalesce(
        url_decode(text), try_url_decode(regexp_replace(text, _STRAY_PERCENT, ""))
    )


def form_value(form: ColumnOrName, name: str) -> Column:
    """Return the decoded value of the last form parameter called ``name``, or an empty string if absent.

    The form is split before decoding, so an encoded ``&`` or ``=`` stays part of its value.
    """
    key_prefix = f"&{name}="
    valueless_key = f"&{name}&"
    remainder = substring_index(
        concat_ws("&", lit(key_prefix), form, lit("")), key_prefix, -1
    )
    return when(remainder.contains(valueless_key), "").otherwise(
        try_url_decode(substring_index(remainder, "&", 1))
    )


def from_first_brace(text: ColumnOrName) -> Column:
    """Return the substring starting at the first ``{``, or null if there is none."""
    return substr(text, nullif(instr(text, "{"), lit(0)))


def mask_phone_digits(text: ColumnOrName) -> Column:
    """Mask the middle four digits of every 11-digit sequence."""
    return regexp_replace(text, "([0-9]{3})[0-9]{4}([0-9]{4})", "$1****$2")


def mask_phone_positions(phone: ColumnOrName) -> Column:
    """Mask characters 4 to 7 and truncate to 11 characters; null if the phone number is shorter than that.

    An empty string has nothing to mask and is returned unchanged.
    """
    phone = column(phone)
    masked = concat(phone.substr(1, 3), lit("xxxx"), phone.substr(8, 4))
    return when(phone == "", phone).when(length(phone) >= _PHONE_LENGTH, masked)
