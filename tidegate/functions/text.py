"""Decoding, splitting and formatting of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    replace,
    rtrim,
    split,
    when,
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def comma_fields(line: Column) -> Column:
    """Split a line on commas and drop trailing empty fields, without handling quotes or trimming whitespace.

    An empty line has one empty field; a line of only commas has none.
    """
    stripped = rtrim(line, lit(","))
    return when(
        (stripped == "") & (line != ""), array().cast("array<string>")
    ).otherwise(split(stripped, ","))


def format_tuple_line(*columns: str) -> Column:
    """Format the columns on one line as ``(a,b,c)``. Nulls become ``null`` and line breaks become spaces."""
    values = [coalesce(col(name).cast("string"), lit("null")) for name in columns]
    line = concat(lit("("), concat_ws(",", *values), lit(")"))
    return replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))
