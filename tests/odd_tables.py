"""Generate small review tables that cover edge cases. All rows and corrupted lines are synthetic."""

import json
import random
import re
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from platescore.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Arrival times extend into the daylight saving time (DST) gap of the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 58)

CUISINES = [
    *(
        None,
        "",
        " ",
        "None",
        "null",
        "Thai",
        "thai",
        " Thai  ",
        "Café",
        "Café",
        "Cook's",
        "a\\n",
        "a\nb",
    ),
    *("a\rb", "x', (1, 2, 3, 4.0))", "50%/50%", "\U0001f362", "Ｚ", "long " * 70),
]
EVALUATIONS = (
    ["Positive"] * 30
    + ["Negative"] * 3
    + ["Neutral", "", None, "positive", " Negative", "Positive\n"]
)
POINTS = [*range(6)] * 5 + [None, None, -7, 999, 4294967295]
MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    '{"cuisine": "Th',
    "{}{}",
    '{"points": 1} x',
    "{'a': 1}",
]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named review table's schema, filling missing columns with null."""
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in re.findall(r"(\w+) (\w+)", SCHEMAS[table_name])
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for table_name in SCHEMAS:
        table = make_arrow_table(table_name, rows_by_table.get(table_name, []))
        path = Path(table_path(str(output_dir), table_name))
        path.mkdir()
        pq.write_table(table.slice(0, len(table) // 2), path / "a.parquet")
        pq.write_table(table.slice(len(table) // 2), path / "b.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    reviews = _reviews(rng)
    lines = _generate_lines(rng)
    tables = {
        "reviews": reviews,
        "review_lines": lines,
        "review_files": _generate_file_listing(rng, lines),
        "review_edits": _edits(rng, reviews),
        "restaurants": _generate_restaurants(rng),
        "cuisine_links": _links(rng),
        "line_repairs": _generate_repairs(random.Random(seed), lines),
    }
    return write_tables(
        output_dir,
        {
            table_name: rng.sample(rows, len(rows))
            for table_name, rows in tables.items()
        },
    )


def _skewed_choice(rng: random.Random, hot_key, candidates):
    """Return the hot key with probability 1/3, otherwise a random candidate."""
    return hot_key if rng.random() < 1 / 3 else rng.choice(candidates)


def _random_arrival(rng: random.Random) -> datetime:
    """Return an arrival time, often on or a microsecond before an interval boundary, skipping a one-minute outage."""
    offset_seconds = rng.choice([*range(0, 70, 5), *range(130, 260, 5)])
    return START_TIME + timedelta(
        seconds=offset_seconds, microseconds=rng.choice([0, 0, -1, 500_000])
    )


def _random_review_values(rng: random.Random) -> dict:
    day = datetime(2024, 8, 1) + timedelta(
        days=rng.choice([0, 3, 4, 11, 27, 28, 31, 60, 61, 95])
    )
    typical_time = day + timedelta(
        minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 0, 0, 1])
    )
    edge_case_times = [
        None,
        datetime(1970, 1, 1),
        datetime(1901, 5, 5, 5, 5, 5, 5),
        datetime(2031, 6, 15),
    ]
    return {
        "cuisine": _skewed_choice(
            rng, None, CUISINES[: rng.choice([4, 8, len(CUISINES)])]
        ),
        "evaluation": rng.choice(EVALUATIONS),
        "points": rng.choice(POINTS),
        "reviewed_at": (
            typical_time if rng.random() < 0.93 else rng.choice(edge_case_times)
        ),
    }


def _reviews(rng: random.Random) -> list[dict]:
    reviews = [
        {
            "review_id": review_id,
            "restaurant_id": _skewed_choice(rng, 1, [None, *range(12)]),
            "reviewer_id": _skewed_choice(rng, 7, [None, *range(25)]),
            "review_text": rng.choice(
                [None, "", "...", "Not good.", "Lovely \U0001f60b", "fine " * 3000]
            ),
            "arrived_at": _random_arrival(rng),
            **_random_review_values(rng),
        }
        for review_id in [*range(-100, 700), -(2**63), 2**63 - 1]
    ]
    for review in reviews:
        if review["restaurant_id"] in (2, 3) and rng.random() < 0.7:
            review.update(evaluation="Negative", cuisine="Thai")
    redelivered = [
        review
        | _random_review_values(rng)
        | {"arrived_at": review["arrived_at"] + timedelta(seconds=rng.choice([1, 131]))}
        for review in rng.sample(reviews, 60)
    ]
    return reviews + redelivered + rng.sample(reviews, 30) + [reviews[0]] * 40


def _random_line(rng: random.Random) -> str:
    if rng.random() < 0.06:
        return rng.choice(MALFORMED_LINES)
    values = _random_review_values(rng)
    review = {
        "cuisine": rng.choice([values["cuisine"]] * 20 + [12, True, ["a"], {"b": 1}]),
        "evaluation": values["evaluation"],
        "points": rng.choice([values["points"]] * 20 + [2.5, 3.0, "4", 2**63, [1]]),
        "date": rng.choice(
            [
                "2024-02-29",
                "2024-03-01",
                "2023-02-29",
                "2024-3-01",
                "2024-03-01 ",
                5,
                None,
            ]
        ),
        "before": {
            "cuisine": "Hidden",
            "points": 1,
            "a": {"b": {"c": {"d": rng.choice([1, None, {}])}}},
        },
        "Points": 50,
    }
    sampled_keys = rng.sample(list(review), len(review) - (rng.random() < 0.1))
    separators = rng.choice([(",", ":"), (", ", ": "), (",\r", ":\t")])
    return json.dumps(
        {key: review[key] for key in sampled_keys},
        ensure_ascii=rng.random() < 0.5,
        separators=separators,
    )


def _generate_lines(rng: random.Random) -> list[dict]:
    files = [
        [_random_line(rng) for _ in range(rng.choice([1, 2, 5, 20]))] for _ in range(40)
    ]
    large_file = [_random_line(rng) for _ in range(150)]
    files += [
        large_file,
        large_file,
        large_file[::-1],
        [""],
        [""],
        ["", ""],
        ["{}", "{}"],
        *files[:5],
        *files[:2],
    ]
    lines = []
    for file_id, file_lines in enumerate(files):
        arrived_at = _random_arrival(rng)
        line_no_step = rng.choice([1, 1, 3, 0.5])
        for index, raw_line in enumerate(file_lines):
            position = {
                "line_id": len(lines),
                "file_id": file_id,
                "line_no": 1 + int(index * line_no_step),
            }
            lines.append(position | {"arrived_at": arrived_at, "raw_line": raw_line})
    return lines


def _generate_file_listing(rng: random.Random, lines: list[dict]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.json",
            "size_bytes": sum(
                len(line["raw_line"].encode()) + 1
                for line in lines
                if line["file_id"] == file_id
            )
            + rng.choice([0, 0, 9]),
            "arrived_at": START_TIME + timedelta(seconds=rng.randrange(300)),
        }
        for file_id in range(3, 65)
    ]


def _edits(rng: random.Random, reviews: list[dict]) -> list[dict]:
    review_ids = [
        None,
        9001,
        9002,
        *(review["review_id"] for review in rng.sample(reviews, 40)),
    ]
    edits = [
        {
            "edit_id": edit_id,
            "review_id": _skewed_choice(rng, 5, review_ids),
            "edit_kind": rng.choice(
                ["upsert"] * 5 + ["delete"] * 3 + ["DELETE", "flag", None]
            ),
            "edited_at": datetime(2025, 1, rng.choice([1, 2])),
            "arrived_at": _random_arrival(rng),
            **_random_review_values(rng),
        }
        for edit_id in range(120)
    ]
    return edits + edits[:10]


def _generate_repairs(rng: random.Random, lines: list[dict]) -> list[dict]:
    duplicate_key_line = (
        '{"cuisine": null, "evaluation": "Positive", "points": "1", "points": 2}'
    )
    repairs = [
        {
            "repair_id": repair_id,
            "line_id": _skewed_choice(rng, 3, [None, -1, *range(len(lines))]),
            "repaired_line": rng.choice(
                [
                    _random_line(rng),
                    _random_line(rng),
                    duplicate_key_line,
                    None,
                    *rng.sample(MALFORMED_LINES, 1),
                ]
            ),
            "repaired_at": datetime(2025, 4, rng.choice([1, 2])),
        }
        for repair_id in range(1500)
    ]
    return repairs + repairs[:20]


def _generate_restaurants(rng: random.Random) -> list[dict]:
    return [
        {
            "restaurant_id": restaurant_id,
            "restaurant_name": rng.choice([None, "Corner", "Table"]),
            "cuisine": rng.choice(CUISINES),
            "city": rng.choice([None, "Northport", "Southport"]),
            "district": rng.choice([None, "Centre"]),
        }
        for restaurant_id in [*range(10), 99]
    ]


def _links(rng: random.Random) -> list[dict]:
    chain = [
        ("Thai", "group 0"),
        *((f"group {level}", f"group {level + 1}") for level in range(9)),
    ]
    cycles_and_root = [("thai", "thai"), ("group 9", "group 6"), ("top", None)]
    random_edges = [
        (rng.choice(CUISINES[1:]), rng.choice(["top", "group 4", "Thai", ""]))
        for _ in range(15)
    ]
    return [
        {"cuisine": cuisine, "parent_cuisine": parent}
        for cuisine, parent in chain + cycles_and_root + random_edges + chain[:2]
    ]
