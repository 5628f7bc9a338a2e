"""Tests for field splitting, decoding, and JSON and timestamp parsing. All malformed and edge-case input is synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, current_timestamp, timestamp_micros

from tests.comparing import at, rows
from tidegate.analytics.feed_health import profile_json_fields
from tidegate.functions.durations import to_micros, window_size_micros
from tidegate.functions.text import comma_fields, decode_utf8, format_tuple_line
from tidegate.functions.times import (
    ISO_PATTERN,
    PLAIN_PATTERN,
    format_millis,
    parse_millis,
    parse_time,
    reformat_time,
    window_start,
)
from tidegate.operators.ingest import (
    NAMED_EVENT,
    accepted,
    parse_named_events,
    parse_shop_actions,
)

TIME = '"time":"2020-03-02 10:00:05"'


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {data_type}")
    return [value for _, value in rows(df.select("place", function(col("value"))))]


def parse_event_lines(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "seq bigint, raw_line string")
    return [
        row[1:] for row in rows(parse_named_events(df).select("seq", "name", "reason"))
    ]


def test_trailing_empty_fields_are_dropped(spark):
    cases = {
        "a,b,,": ["a", "b"],
        "a,,b": ["a", "", "b"],
        ",a": ["", "a"],
        "": [""],
        ",,": [],
        "a, ": ["a", " "],
        "a,\n": ["a", "\n"],
        '"a,b"，c': ['"a', 'b"，c'],
    }
    assert apply_column_function(spark, comma_fields, cases) == list(cases.values())


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\xbf\xc0\xc2\xe0\xed\xa0\xf0\xf4\x90\xff")).map(
            bytes
        ),
        min_size=100,
    )
)
def test_invalid_utf8_decoding_matches_python(spark, payloads):
    assert apply_column_function(spark, decode_utf8, payloads, "binary") == [
        p.decode(errors="replace") for p in payloads
    ]


def test_format_tuple_line_replaces_line_breaks(spark):
    df = spark.createDataFrame([("a\r\nb", None, -5)], "x string, y string, z bigint")
    assert rows(df.select(format_tuple_line("x", "y", "z"))) == [("(a  b,null,-5)",)]


def test_parses_valid_json_variants(spark):
    cases = {
        f'{{"name":"a","behavior":"b",{TIME}}}': "a",
        f'{{"name":"a\\"\\u00e9\\\\","behavior":"b",{TIME}}}': 'a"é\\',
        f' {{ {TIME} , "name" : 7 }}\r\n': "7",
        f'{{"name":true,{TIME}}}': "true",
        f'{{"name":{10**40},{TIME}}}': str(10**40),
        f'{{"name":"a","deep":{"[" * 2000}{"]" * 2000},"long":{"9" * 2000},{TIME}}}': "a",
        f'{{"name":"first","name":"last",{TIME}}}': "last",
        f'{{"name":"first","name":null,{TIME}}}': None,
        f'{{"Name":"a","inner":{{"name":"b"}},{TIME}}}': None,
        f'{{"n\\u0061me":"a","corrupt":1,"records":2,{TIME}}}': "a",
    }
    assert parse_event_lines(spark, cases) == [(name, None) for name in cases.values()]


def test_invalid_json_gets_first_matching_rejection_reason(spark):
    valid = f"{{{TIME}}}"
    malformed = [
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        json.dumps(valid),
        valid[:-1],
        f"{valid} x",
        f"{valid}}}",
        valid * 2,
    ]
    malformed += [valid + ',{"tidegate_end_of_text":""}]} junk']
    malformed += [
        f"{valid},{valid}",
        f"{valid},",
        f'{valid}],"x":[1',
        f"{{{TIME},}}",
        valid.replace('"', "'"),
        f"\ufeff{valid}",
    ]
    malformed += [
        f'{{"x":NaN,{TIME}}}',
        f'{{"x":01,{TIME}}}',
        f'{{"name":"a\t","behavior":"b",{TIME}}}',
    ]
    cases = {
        None: "null_payload",
        **dict.fromkeys(malformed, "not_json_object"),
        **dict.fromkeys(
            ["{}", '{"time":null}', f'{{"inner":{valid}}}'], "missing_time"
        ),
        **dict.fromkeys(
            ['{"time":""}', '{"time":1583143205000}', '{"time":{}}'], "bad_time"
        ),
    }
    assert (
        dict(zip(cases, (reason for _, reason in parse_event_lines(spark, cases))))
        == cases
    )


@given(
    st.lists(
        st.tuples(
            st.integers(0, 60), st.integers(0, 2), st.text('{}[]",:\\ 1a\t', max_size=3)
        ),
        min_size=200,
    )
)
def test_fuzzed_json_validation_matches_stdlib_parser(spark, edits):
    line = f'{{"name":"a","behavior":"b",{TIME}}}'
    lines = [
        line[:offset] + inserted + line[offset + num_removed :]
        for offset, num_removed, inserted in edits
    ]

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert [
        reason != "not_json_object" for _, reason in parse_event_lines(spark, lines)
    ] == list(map(is_object, lines))


def test_record_with_invalid_utf8_in_value_is_accepted(spark):
    compact = b'{"user_id":"a\xed\xa0\x80\xf0\x9f","item_id":"1","category_id":"2","behavior":"b","ts":"%b"}'
    payloads = [
        (template % b"2020-03-02T10:00:05Z",) for template in (compact, b" " + compact)
    ]
    actions = accepted(
        parse_shop_actions(spark.createDataFrame(payloads, "payload binary"))
    )
    assert rows(actions.select("user_id", "item_id")) == [("a" + "\ufffd" * 4, "1")] * 2


def test_filters_do_not_duplicate_json_parsing_in_plan(spark, capsys):
    lines = spark.createDataFrame([], "seq bigint, raw_line string")
    accepted(parse_named_events(lines)).filter(
        "name = 'a' AND behavior = 'b'"
    ).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    lines = [
        '{"a":1,"a":"x","b":{"c":1,"c":2}}',
        '{"\\u0061":null,"":1e400,"b":[]}',
        '{"a":1} x',
    ]
    df = spark.createDataFrame(
        [(line, 0) for line in lines], "raw_line string, arrival_time int"
    )
    profile = profile_json_fields(df, NAMED_EVENT).select(
        "field_name", "json_type", "records"
    )
    assert rows(profile) == [
        ("", "number", 1),
        ("a", "null", 1),
        ("a", "string", 1),
        ("b", "array", 1),
        ("b", "object", 1),
    ]


@pytest.mark.parametrize(
    ("pattern", "separator"), [(PLAIN_PATTERN, "-"), ("yyyy/MM/dd HH:mm:ss", "/")]
)
def test_timestamp_parsing_is_strict(spark, pattern, separator):
    valid = [
        "2020-02-29 23:59:59",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "1582-10-10 00:00:00",
    ]
    invalid = [
        "2020-02-30 10:00:00",
        "2020-3-2 1:2:3",
        "2020-03-02 24:00:00",
        "2020-03-02 10:00:60",
        "2020-03-02",
    ]
    invalid += ["0000-01-01 00:00:00", "２０２０-03-02 10:00:05"]
    invalid += [f"{valid[0]}.0", f" {valid[0]}", f"{valid[0]}\n", f"+1{valid[0]}"]
    texts = [text.replace("-", separator) for text in valid + invalid]
    assert apply_column_function(
        spark, lambda text: parse_time(text, pattern), texts
    ) == [*map(at, valid), *[None] * len(invalid)]


def test_time_conversions(spark):
    assert apply_column_function(
        spark, lambda text: parse_millis(text, PLAIN_PATTERN), ["2020-03-02 10:00:05"]
    ) == [1583143205000]
    assert apply_column_function(
        spark, format_millis, [1583143205000, -1], "bigint"
    ) == [
        "Mon Mar 02 10:00:05 UTC 2020",
        "Wed Dec 31 23:59:59 UTC 1969",
    ]
    texts = ["2020-03-02T10:00:05Z", "x"]
    reformatted = apply_column_function(
        spark, lambda text: reformat_time(text, ISO_PATTERN, "dd.MM.yyyy"), texts
    )
    assert reformatted == ["02.03.2020", None]


def test_windows_are_epoch_aligned_including_pre_epoch_times(spark):
    starts = apply_column_function(
        spark,
        lambda us: window_start(timestamp_micros(us), "30 minutes"),
        [-1, 0],
        "bigint",
    )
    assert starts == [at("1969-12-31 23:30"), at("1970-01-01")]


def test_duration_parsing_and_validation():
    assert to_micros("2 minutes") == to_micros(timedelta(seconds=120)) == 120_000_000
    for invalid_size in ("soon", "1 month", "-1 second", timedelta(-1), "0 seconds"):
        with pytest.raises(ValueError):
            window_size_micros(invalid_size)


def test_field_profile_handles_deeply_nested_and_long_values(spark):
    texts = [
        f'{{"deep":{"[" * 1100}{"]" * 1100},"long":{"9" * 1100}}}',
        '{"a":1,"":"true","a":"\\"{","b":null}',
    ]
    lines = spark.createDataFrame(zip(texts), "raw_line string").withColumn(
        "arrival_time", current_timestamp()
    )
    assert rows(
        profile_json_fields(lines, NAMED_EVENT).select("field_name", "json_type")
    ) == [
        ("", "string"),
        ("a", "string"),
        ("b", "null"),
        ("deep", "array"),
        ("long", "number"),
    ]


def test_very_long_field_names_are_parsed_and_profiled(spark):
    long_name = "n" * 55_000
    escaped_name = '😀\\"' * 20_000
    base_fields = '"name":"a","time":"2024-03-01 00:00:00"'
    valid = [
        f'{{"{long_name}":1,{base_fields}}}',
        f'{{{base_fields},"{escaped_name}" :{{"{long_name}":"{long_name}"}},"{long_name}":[],"{long_name}":true}}',
    ]
    malformed = [
        f'{{"{long_name}\\q":1,{base_fields}}}',
        f'{{"k":"{long_name}":1,{base_fields}}}',
        f'{{"k":["{long_name}":1],{base_fields}}}',
        f'{{"{long_name}',
    ]
    lines = spark.createDataFrame(
        enumerate(valid + malformed), "seq bigint, raw_line string"
    )
    parsed = rows(parse_named_events(lines).select("seq", "name", "reason"))
    assert [row[1:] for row in parsed] == [("a", None)] * 2 + [
        (None, "not_json_object")
    ] * 4
    profile = profile_json_fields(
        lines.withColumn("arrival_time", current_timestamp()), NAMED_EVENT
    )
    assert set(rows(profile.select("field_name", "json_type", "records"))) == {
        ("name", "string", 2),
        ("time", "string", 2),
        (long_name, "number", 1),
        (long_name, "boolean", 1),
        ('😀"' * 20_000, "object", 1),
    }
