"""Strict parsing of strings expected to contain exactly one JSON object."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    least,
    lit,
    map_entries,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

_ENVELOPE = "tidegate_envelope"
_END_SENTINEL = "tidegate_end_of_text"
_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": _NO_LIMIT,
    "maxNumLen": _NO_LIMIT,
    "maxStringLen": _NO_LIMIT,
}
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

# The parser has a non-configurable 50,000-byte limit on field names. Names up to this many characters always fit.
_MAX_PLAIN_NAME_LENGTH = 10_000
_LONG_NAME = "tidegate_long_name"
_ITS_VALUE = "tidegate_its_value"

_TYPES_BY_INITIAL = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse the top-level ``fields`` into a struct of strings, or null unless ``text`` is exactly one valid JSON object.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is wrapped in an
    envelope and followed by a sentinel, which must be the next element after the object. The sentinel is a hash of the
    text, so the input cannot spoof it.
    """
    sentinel = xxhash64(text).cast("string")
    fields_ddl = ", ".join(f"`{name}`: string" for name in [*fields, _END_SENTINEL])
    encoded_text = _encode_long_names(text)
    envelope = from_json(
        concat(
            lit(f'{{"{_ENVELOPE}":['),
            encoded_text,
            lit(f',{{"{_END_SENTINEL}":"'),
            sentinel,
            lit('"}]}'),
        ),
        f"{_ENVELOPE} array<struct<{fields_ddl}>>, corrupt string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )

    def unwrap_record(parsed: Column) -> Column:
        values = parsed[_ENVELOPE]
        is_valid = (
            parsed["corrupt"].isNull()
            & (size(values) == 2)
            & (get(values, 1)[_END_SENTINEL] == sentinel)
        )
        return when(is_valid, get(values, 0))

    # Bind the envelope to a lambda variable to avoid reparsing it on every reference.
    return transform(array(envelope), unwrap_record)[0]


def is_compact_object(text: Column, field_names: Sequence[str]) -> Column:
    """Check that an object has exactly the string fields in ``field_names``, in order, without spacing or escapes.

    Producers write most records this way, and :func:`extract_compact_field` reads those without a JSON parser.
    """
    members = ",".join(
        rf'"{re.escape(name)}":"[^"\\\x00-\x1f]*+"' for name in field_names
    )
    return text.rlike(rf"\A\{{{members}\}}\z")


def extract_compact_field(
    text: Column, field_names: Sequence[str], name: str
) -> Column:
    """Extract a field from an object that passed :func:`is_compact_object` by counting quotes from the nearer end."""
    fields_before = field_names.index(name)
    fields_after = len(field_names) - fields_before - 1
    if fields_before < fields_after:
        return substring_index(
            substring_index(text, '"', 4 * fields_before + 4), '"', -1
        )
    return substring_index(substring_index(text, '"', -(4 * fields_after + 2)), '"', 1)


def infer_field_types(text: Column) -> Column:
    """Return an array of (field_name, json_type) for the top-level fields of a valid JSON object of any depth or size.

    The parser returns every value as a string, so JSON strings are prefixed with ``s`` before parsing. The first
    character of each value then identifies its type. For duplicate field names, the last occurrence is used.
    """
    tagged = _encode_long_names(regexp_replace(text, _STRING_PATTERN, '"s$1"'))
    # The parser accepts any nesting depth, but can serialize only 1,000 levels back to a string.
    parse_attempts = (
        from_json(candidate, "map<string,string>", _STRICT_JSON_OPTIONS)
        for candidate in (tagged, _strip_nested_values(tagged))
    )
    members = reverse(
        transform(array(map_entries(coalesce(*parse_attempts))), _decode_long_names)[0]
    )
    type_lookup = create_map(
        *(lit(part) for pair in _TYPES_BY_INITIAL.items() for part in pair)
    )

    def infer_type(member: Column) -> Column:
        json_type = coalesce(
            type_lookup[substring(coalesce(member["value"], lit("null")), 1, 1)],
            lit("number"),
        )
        return struct(
            substr(member["key"], lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )

    def deduplicate_by_key(entries: Column) -> Column:
        deduplicated = F.filter(
            entries,
            lambda member, index: array_position(entries["key"], member["key"])
            == index + 1,
        )
        return when(
            size(array_distinct(entries["key"])) == size(entries), entries
        ).otherwise(deduplicated)

    return transform(transform(array(members), deduplicate_by_key)[0], infer_type)


def _encode_long_names(text: Column) -> Column:
    """Split each member with an oversized name into two members: one holding the name and the next holding the value.

    The parser still validates every character, so the result is valid JSON if and only if the input is.
    """
    string_regex = r'"(?:[^"\\]++|\\.)*+"'
    short_string_regex = rf'"(?:[^"\\]|\\.){{0,{_MAX_PLAIN_NAME_LENGTH}}}+"'
    next_long_name_regex = rf'\G((?:[^"]++|{string_regex}(?!\s*+:)|{short_string_regex})*+)({string_regex})'
    encoded_text = regexp_replace(
        text, next_long_name_regex, f'$1"{_LONG_NAME}":$2,"{_ITS_VALUE}"'
    )
    return when(octet_length(text) > _MAX_PLAIN_NAME_LENGTH, encoded_text).otherwise(
        text
    )


def _decode_long_names(members: Column) -> Column:
    """Recombine the members split by :func:`_encode_long_names` in an array of (``key``, ``value``) structs."""

    def restore_name(member: Column, index: Column) -> Column:
        name = when(
            member["key"] == _ITS_VALUE, get(members, index - 1)["value"]
        ).otherwise(member["key"])
        return struct(name.alias("key"), member["value"].alias("value"))

    return F.filter(
        transform(members, restore_name), lambda member: member["key"] != _LONG_NAME
    )


def _strip_nested_values(text: Column) -> Column:
    """Replace the nested objects and arrays in a JSON object with empty ones."""

    def make_state(depth: Column, output: Column) -> Column:
        return struct(depth.alias("depth"), output.alias("kept"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc["depth"] + when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_nested = least(depth, acc["depth"]) > 1
        return make_state(
            depth, when(is_nested, acc["kept"]).otherwise(concat(acc["kept"], token))
        )

    tokens = regexp_extract_all(
        text, lit(_STRING_PATTERN + r'|[\[\]{}]|[^"\[\]{}]++'), 0
    )
    return aggregate(tokens, make_state(lit(0), lit("")), consume_token)["kept"]
