"""Strict parsing of JSON messages.

Fields are parsed as strings and cast later, so one malformed value never
invalidates the whole message. This loses the distinction between an object and a JSON-encoded
string, as well as a number's original notation. Where that matters, the field is parsed as a variant.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    ltrim,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from retailflow.functions.columns import ColumnOrName, column, prevent_filter_pushdown
from retailflow.functions.numeric import as_number

_CORRUPT_RECORD_COLUMN = "_damage"
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_TYPES_BY_SUFFIX = {"[]": "array<string>", "{}": "map<string,string>", "<>": "variant"}
# Values that string parsing can misread: strings starting with a brace, and decimals that a double would reformat.
_NEEDS_REPARSE_PATTERN = r'"(?:\{|\\u007[bB])|\.(?:(?<=[0-9]{8}\.)|000|[0-9]{9})'


def _field_types(paths: Iterable[str]) -> dict[str, str]:
    """Derive the data type of each top-level field from dotted paths such as ``common.mid``.

    A path is parsed as a string unless it ends in ``[]`` (array of strings),
    ``{}`` (map of strings) or ``<>`` (variant, for :func:`json_number`).
    """
    subpaths_by_field: dict[str, list[str]] = {}
    for path in dict.fromkeys(paths):
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    types = {}
    for name, subpaths in subpaths_by_field.items():
        if any(subpaths) and not all(subpaths):
            raise ValueError(
                f"member {name!r} cannot be read both whole and by its own members"
            )
        if any(subpaths):
            types[name] = _struct_ddl(_field_types(subpaths))
        elif name[-2:] in _TYPES_BY_SUFFIX:
            types[name[:-2]] = _TYPES_BY_SUFFIX[name[-2:]]
        else:
            types[name] = "string"
    return types


def _struct_ddl(types: Mapping[str, str]) -> str:
    return f"struct<{','.join(f'`{name}`:{data_type}' for name, data_type in types.items())}>"


def _parse_field(message: ColumnOrName, name: str, data_type: str) -> Column:
    return from_json(message, _struct_ddl({name: data_type}))[name]


def _is_single_json_value(text: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's JSON parsers all ignore trailing content.

    Wrapped in an array, the text must give length 1, and length 2 with an element appended.
    Text that closes the array itself would give the same length both times.
    """

    def wrapped_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    return (wrapped_length("]") == 1) & (
        ~text.contains("]") | (wrapped_length(",0]") == 2)
    )


def parse_json_object(text: ColumnOrName, paths: Iterable[str]) -> Column:
    """Parse the fields at ``paths`` into a struct; null unless the text is exactly one JSON object.

    Duplicate keys take the last value, and a field with an unexpected type is
    null. The parser reports type mismatches the same way as syntax errors, so
    these rare messages are reparsed field by field.
    """
    text, types = column(text), _field_types(paths)

    def parse(field_types: Mapping[str, str]) -> Column:
        return from_json(
            text,
            _struct_ddl({**field_types, _CORRUPT_RECORD_COLUMN: "string"}),
            _STRICT_OPTIONS,
        )

    def reparse_field(name: str, data_type: str) -> Column:
        if data_type in ("string", "variant"):
            return _parse_field(text, name, data_type)
        field_text = _parse_field(text, name, "string")
        opening_bracket = "[" if data_type.startswith("array") else "{"
        is_string = schema_of_variant(_parse_field(text, name, "variant")).eqNullSafe(
            "STRING"
        )
        return when(
            field_text.startswith(opening_bracket) & ~is_string,
            from_json(field_text, data_type),
        )

    def build_struct(parsed: Column) -> Column:
        parsed_fields = struct(*(parsed[name].alias(name) for name in types))
        reparsed_fields = struct(
            *(
                reparse_field(name, data_type).alias(name)
                for name, data_type in types.items()
            )
        )
        is_valid_json = parse(dict.fromkeys(types, "string"))[
            _CORRUPT_RECORD_COLUMN
        ].isNull()
        return when(parsed[_CORRUPT_RECORD_COLUMN].isNull(), parsed_fields).when(
            is_valid_json, reparsed_fields
        )

    is_single_object = ltrim(text, lit(" \t\r\n")).startswith(
        "{"
    ) & _is_single_json_value(text)
    return when(is_single_object, transform(array(parse(types)), build_struct)[0])


def with_json(df: DataFrame, text: ColumnOrName, paths: Iterable[str]) -> DataFrame:
    """Add a ``doc`` struct column, parsed once per row regardless of how often it is referenced downstream."""
    if isinstance(text, str):
        return df.select(
            "*", prevent_filter_pushdown(parse_json_object(text, paths)).alias("doc")
        )
    return with_json(
        df.select("*", prevent_filter_pushdown(text).alias("_json")), "_json", paths
    ).drop("_json")


def parse_json_fields(json_text: ColumnOrName, paths: Iterable[str]) -> Column:
    """Parse top-level fields like :func:`parse_json_object`, for JSON taken from an already validated message."""
    return from_json(json_text, _struct_ddl(_field_types(paths)))


def json_number(member: ColumnOrName) -> Column:
    """Convert a variant field to a double if it is an integer with an optional fractional part, quoted or not.

    The parser stores such numbers as decimals. Those with an exponent or more
    than 38 digits are parsed as doubles, and return null here.
    """
    member, variant_type = column(member), schema_of_variant(member)
    unquoted_number = when(
        (variant_type == "BIGINT") | variant_type.startswith("DECIMAL"),
        member.try_cast("double"),
    )
    return when(variant_type == "STRING", as_number(member.cast("string"))).otherwise(
        unquoted_number
    )


def _reparse_as_variant(message: ColumnOrName, member: str, data_type: str) -> Column:
    """Reparse a field as a variant for the rare messages where string parsing is unreliable; null otherwise."""
    return when(
        column(message).rlike(_NEEDS_REPARSE_PATTERN),
        _parse_field(message, member, data_type),
    )


def _json_text_if_object(text: Column, variant: Column) -> Column:
    json_text = coalesce(to_json(variant), text)
    return when(json_text.startswith("{"), json_text)


def object_text(message: ColumnOrName, member: str) -> Column:
    """Return top-level field ``member`` of ``doc`` as JSON with full numeric precision; null if not an object."""
    return _json_text_if_object(
        col("doc")[member], _reparse_as_variant(message, member, "variant")
    )


def object_texts(message: ColumnOrName, member: str) -> Column:
    """Return array field ``member`` of ``doc``, with each element converted as in :func:`object_text`."""
    variants = coalesce(_reparse_as_variant(message, member, "array<variant>"), array())
    return zip_with(col("doc")[member], variants, _json_text_if_object)
