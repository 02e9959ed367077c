"""Reading JSON lines. The corrupted lines are made up for the tests."""

import json

from platescore.operators.decoding import decode_lines, strict_rejection_reason
from platescore.operators.schema_inference import infer_fields
from platescore.sources.line_files import read_lines
from tests.support import write_file_atomically, collect_tuples


def make_lines_df(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "raw_line string")


def decode_to_dict(spark, lines, column, **options) -> dict:
    return dict(
        collect_tuples(
            decode_lines(make_lines_df(spark, lines), **options).select(
                "raw_line", column
            )
        )
    )


def test_requires_exactly_one_valid_json_object_per_line(spark):
    malformed = [
        *(
            "null",
            "17",
            '"text"',
            "[]",
            '[{"points": 1}]',
            "plain text",
            "\r",
            '{"cuisine": "Th',
            '{"a": 1,}',
        ),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{},",
            "{'a': 1}",
            "{a: 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": "\\q"}',
        ),
        *(
            '{"a": "\t"}',
            '{"points": tru}',
            '{"cuisine": "a" "points": 1}',
            "{} // note",
            '{"a": [1, }',
        ),
        *(
            '{"cuisine": "a\\q, "points": 1}',
            '{"cuisine": "a\t}',
            '{}], "more": [{}',
            "{}]}",
        ),
    ]
    expected = (
        dict.fromkeys(malformed, "malformed")
        | dict.fromkeys(["", "  ", " \t"], "blank")
        | dict.fromkeys(
            ["{}", " {}\t", '{"a": 1, "a": 2}', '{"evaluation": "Neutral"}'], "ok"
        )
        | dict.fromkeys(
            ['{"evaluation": "Positive"}', '{"evaluation": "Negative", "points": "4"}'],
            "unscorable",
        )
    )
    assert decode_to_dict(spark, expected, "status") == expected


def test_parses_points_only_from_json_numbers(spark):
    points_by_literal = {
        "7": (7, 7.0),
        "-0": (0, 0.0),
        "-9223372036854775808": (-(2**63), -(2.0**63)),
        "9223372036854775808": (None, 2.0**63),
        "7.0": (None, 7.0),
        "0.1": (None, 0.1),
        "1e2": (None, 100.0),
        '"1", "points": 2': (2, 2.0),
        '2, "points": "1"': (None, None),
        **dict.fromkeys(
            ['"7"', '"NaN"', "true", "null", "[7]", '{"a": 1, "a": 2}'], (None, None)
        ),
    }
    expected = {
        f'{{"points": {literal}, "cuisine": "kept"}}': points
        for literal, points in points_by_literal.items()
    }
    int_points = decode_to_dict(spark, expected, "points")
    float_points = decode_to_dict(spark, expected, "points", fractional=True)
    assert {
        line: (int_points[line], float_points[line]) for line in expected
    } == expected
    assert set(decode_to_dict(spark, expected, "cuisine").values()) == {"kept"}


def test_reads_cuisine_from_case_sensitive_top_level_field(spark):
    expected = {
        '{"cuisine": "Caf\\u00e9\\n\\ud83c\\udf62"}': "Café\n\U0001f362",
        '{"\\u0063uisine": ""}': "",
        '{"Cuisine": "a", "before": {"cuisine": "b"}}': None,
        '{"cuisine": null}': None,
        '{"cuisine": 12}': "12",
        '{"cuisine": [true, {"a": 1}]}': '[true,{"a":1}]',
    }
    assert decode_to_dict(spark, expected, "cuisine") == expected


def test_preserves_number_formatting_in_cuisine(spark):
    values = [
        "1.50",
        "1e2",
        "12345678901234567890.123",
        "-0",
        "1e999",
        '[1.50,"2.50",{"a\\"1":1E2},true]',
    ]
    expected = {
        f'{{"text": "1 \\" 2", "cuisine": {value}, "points": 1}}': value
        for value in values
    }
    expected |= {
        '{"cuisine": "1.50"}': "1.50",
        '{"cuisine": 1.0, "cuisine": 2.50}': "2.50",
    }
    assert decode_to_dict(spark, expected, "cuisine") == expected


def test_input_cannot_spoof_or_collide_with_end_of_line_sentinel(spark):
    expected = {
        '{"cuisine":"X","evaluation":"Positive","points":5},{"platescore_end_of_line":true}]}': "malformed",
        '{"cuisine":"X","platescore_end_of_line":"a"}': "ok",
    }
    assert decode_to_dict(spark, expected, "status") == expected


def test_points_that_overflow_on_negation_are_unscorable(spark):
    expected = {
        '{"evaluation": "Negative", "points": -9223372036854775808}': "unscorable",
        '{"evaluation": "Negative", "points": -9223372036854775807}': "ok",
        '{"evaluation": "Positive", "points": -9223372036854775808}': "ok",
    }
    assert decode_to_dict(spark, expected, "status") == expected


def test_strict_mode_distinguishes_missing_key_from_null(spark):
    expected = {
        '{"cuisine": null, "evaluation": null}': None,
        '{"cuisine": "a", "evaluation": "Positive", "points": 2.5}': None,
        '{"evaluation": "Positive", "before": {"cuisine": "a"}}': "missing_field",
        '{"cuisine": "a", "evaluation": "Positive", "points": "2"}': "bad_points",
        "{": "malformed",
        " ": "blank",
    }
    assert (
        decode_to_dict(spark, expected, strict_rejection_reason(), fractional=True)
        == expected
    )


def test_splits_on_line_feed_and_reads_arrival_from_path_or_mtime(spark, tmp_path):
    (tmp_path / "arrived=120").mkdir()
    write_file_atomically(
        tmp_path, "plain.json", ["windows\r", "in\rside"], modified=1000.9
    )
    write_file_atomically(tmp_path / "arrived=120", "stamped.json", ["stamped"])
    lines_df = read_lines(spark, str(tmp_path)).select("raw_line", "arrival")
    assert dict(collect_tuples(lines_df)) == {
        "windows": 1000,
        "in\rside": 1000,
        "stamped": 120,
    }


def test_schema_inference_handles_deeply_nested_objects(spark):
    nested = 2.0
    for _ in range(8):
        nested = {"d": nested}
    lines = [
        json.dumps(nested),
        '{"n": 1, "q": 1, "z": null, "l": [{"x": 1}]}',
        '{"n": 1e0, "q": "1", "b": true}',
    ]
    lines += ['{"e": {}, "e": {}}', '{"x": 1} x']
    fields = {
        path: field_stats
        for path, *field_stats in collect_tuples(
            infer_fields(make_lines_df(spark, lines))
        )
    }
    assert fields == {
        **{".".join("d" * depth): ["struct", 1, 0, 0] for depth in range(1, 8)},
        "d.d.d.d.d.d.d.d": ["double", 1, 0, 0],
        "n": ["double", 2, 0, 0],
        "q": ["string", 2, 0, 1],
        "z": ["string", 1, 1, 0],
        "l": ["array", 1, 0, 0],
        "b": ["boolean", 1, 0, 0],
        "e": ["struct", 1, 0, 0],
    }
