"""Tests for strict CSV and JSON line parsing. The malformed lines are synthetic test data."""

import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from siltbed.functions.expressions import literal
from siltbed.functions.parsing import parse_json_objects, parse_csv, parse_json
from tests.support import create_df

MALFORMED = None


def parse_lines(parser, columns, lines, **options):
    """Map each line to its parsed values, or to MALFORMED if only `_corrupt_record` is populated."""
    lines_df = create_df(
        "line STRING, raw_line STRING", [(line, line) for line in lines]
    )
    results = {}
    for line, *values, corrupt_record in parser(
        lines_df, StructType.fromDDL(columns), **options
    ).collect():
        if corrupt_record is not None:
            assert corrupt_record == line and set(values) == {None}
        results[line] = tuple(values) if corrupt_record is None else MALFORMED
    return results


def test_csv_quoting_and_field_count(spark):
    expected = {
        'a,"b,c"': ("a", "b,c"),
        '"say ""hi""",x': ('say "hi"', "x"),
        ',""': (None, None),
        " a , b ": (" a ", " b "),
        'a\\,"b\\"': ("a\\", "b\\"),
        'a,"never closed, so it runs on': ("a", "never closed, so it runs on"),
        'a,"': ("a", None),
        "#a,null": ("#a", "null"),
        "a": MALFORMED,
        "a,b,": MALFORMED,
        '"a,b': MALFORMED,
    }
    assert parse_lines(parse_csv, "one STRING, two STRING", expected) == expected


def test_csv_round_trips_arbitrary_text_without_corrupting_other_lines(spark):
    rng, tokens = random.Random(1), [
        *"xx \t\r\x00,;'\"\\#\u00e9\ufeff\uffff\u2028\U0001f600",
        "null",
    ]

    def encode_field(text):
        return (
            '"' + text.replace('"', '""') + '"'
            if set(text) & set('",') or rng.random() < 0.4
            else text
        )

    records = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(3)]
        for _ in range(3000)
    ]
    expected = {
        ",".join(map(encode_field, fields)): tuple(text or None for text in fields)
        for fields in records
    }
    assert (
        parse_lines(parse_csv, "one STRING, two STRING, three STRING", expected)
        == expected
    )


@pytest.mark.parametrize("separator", [",", "|", "::"])
def test_csv_handles_excessive_separators_without_failing(spark, separator):
    separators = separator * 100_000
    expected = {
        separators: MALFORMED,
        f"1{separators}x": MALFORMED,
        f'"1" "{separator}"{separators}x': MALFORMED,
        f'1{separator}"{separators}""\uffff"': (1, f'{separators}"\uffff'),
        f'2{separator}"{separators}': (2, separators),
        f"3{separator}x": (3, "x"),
    }
    results = parse_lines(parse_csv, "n INT, s STRING", expected, separator=separator)
    assert [results[line] == values for line, values in expected.items()] == [
        True
    ] * len(expected)


def test_csv_types(spark):
    expected = {
        "+7,-1.5e3,TRUE,2022-03-13 02:30:00": (
            7,
            -1500.0,
            True,
            datetime(2022, 3, 13, 2, 30),
        ),
        '"-9223372036854775808",.5,false,': (-(2**63), 0.5, False, None),
        "9223372036854775808,,,": MALFORMED,
        "1.0,,,": MALFORMED,
        "\u0661\u0662,,,": MALFORMED,
        ",12d,,": MALFORMED,
        ',"1,000",,': MALFORMED,
        ",,yes,": MALFORMED,
        ",,,2022-02-30 00:00:00": MALFORMED,
        ",,,2022-02-01 24:00:00": MALFORMED,
        ",,,2022-02-01": MALFORMED,
        ",,,2022-2-1 0:00:00": MALFORMED,
        ",,,2022-02-01 00:00:00.5": MALFORMED,
    }
    assert (
        parse_lines(
            parse_csv, "n BIGINT, x DOUBLE, b BOOLEAN, t TIMESTAMP_NTZ", expected
        )
        == expected
    )


def test_csv_separator_and_timestamp_format(spark):
    expected = {
        "a,b;01.02.2022 10:00": ("a,b", datetime(2022, 2, 1, 10)),
        "a,01.02.2022 10:00": MALFORMED,
    }
    options = {"separator": ";", "timestamp_format": "dd.MM.yyyy HH:mm"}
    assert (
        parse_lines(parse_csv, "s STRING, t TIMESTAMP_NTZ", expected, **options)
        == expected
    )


def test_json_line_must_be_single_object(spark):
    expected = {
        '{"s": "", "n": 1, "other": [1]}': (1, ""),
        '{"N": 1, "s": "a\\r\\n\\u00e9"}': (None, "a\r\n\u00e9"),
        " {} ": (None, None),
        '{"n": 1}{"n": 2}': MALFORMED,
        '{"n": 1},{"n": 2}': MALFORMED,
        '{"n": 1} trailing': MALFORMED,
        '[{"n": 1}]': MALFORMED,
        '{"n": 1}]}': MALFORMED,
        '{"n": 1}],"x":[1': MALFORMED,
        '{"n": 1}],"r":[{"n": 2}': MALFORMED,
        '{"n": 1}],"ended":true}': MALFORMED,
        '{"n": 1': MALFORMED,
        "null": MALFORMED,
        "7": MALFORMED,
        '""': MALFORMED,
    }
    assert parse_lines(parse_json, "n BIGINT, s STRING", expected) == expected
    objects_df = parse_json_objects(
        create_df("line STRING, raw_line STRING", [(line, line) for line in expected])
    )
    assert {row.line for row in objects_df.select("line").collect()} == set(
        filter(expected.get, expected)
    )


def test_json_types(spark):
    expected = {
        '{"n": -3, "x": 2, "b": true}': (-3, 2.0, True, None, None),
        '{"d": 999999999999999.9999}': (
            None,
            None,
            None,
            Decimal("999999999999999.9999"),
            None,
        ),
        '{"d": null, "t": "2022-03-13T02:30:00.25"}': (
            None,
            None,
            None,
            None,
            datetime(2022, 3, 13, 2, 30, 0, 250000),
        ),
        '{"n": 1.0}': MALFORMED,
        '{"n": "1"}': MALFORMED,
        '{"n": ""}': MALFORMED,
        '{"x": "1.5"}': MALFORMED,
        '{"b": 1}': MALFORMED,
        '{"d": "1.5"}': MALFORMED,
        '{"t": "2022-03-13"}': MALFORMED,
        '{"t": 1647138600}': MALFORMED,
    }
    assert (
        parse_lines(
            parse_json,
            "n BIGINT, x DOUBLE, b BOOLEAN, d DECIMAL(19, 4), t TIMESTAMP_NTZ",
            expected,
        )
        == expected
    )


def test_long_strings_are_not_truncated(spark):
    text = "word " * 200_000
    assert list(parse_lines(parse_csv, "s STRING", [text]).values()) == [(text,)]
    assert list(
        parse_lines(parse_json, "s STRING", [f'{{"s": "{text}"}}']).values()
    ) == [(text,)]


def test_long_invalid_number_is_rejected_without_regex_backtracking(spark):
    assert list(
        parse_lines(parse_csv, "x DOUBLE", ["1" * 1_000_000 + "x"]).values()
    ) == [MALFORMED]


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "a\\'; DROP",
        "${spark.app.name}",
        "line\nbreak",
        "100%_\\%",
        "\\u0041",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts
