"""A small dataset covering the edge cases that the jobs must handle.

All names, profiles and malformed lines are synthetic test data.
"""

import datetime
import math
import random
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RATING_FIELDS = {
    "user_id": pa.int64(),
    "item_id": pa.int64(),
    "rating": pa.float64(),
    "ts": pa.int64(),
}
_LINE_FIELDS = {"line_no": pa.int64(), "line": pa.string()}
SCHEMAS = {
    "rating_log": {"line_no": pa.int64(), **_RATING_FIELDS},
    "rating_feed": {
        "event_id": pa.int64(),
        **_RATING_FIELDS,
        "received_at": pa.timestamp("us", "UTC"),
    },
    "train_lines": _LINE_FIELDS,
    "test_lines": _LINE_FIELDS,
    "point_lines": _LINE_FIELDS,
    "point_feed": {"line_no": pa.int64(), "delivery": pa.int32(), "line": pa.string()},
    "tab_lines": {"line_no": pa.int64(), "file_name": pa.string(), "line": pa.string()},
    "raters": {
        "user_id": pa.int64(),
        "age": pa.int32(),
        "gender": pa.string(),
        "occupation": pa.string(),
        "zip": pa.string(),
    },
    "films": {
        "item_id": pa.int64(),
        "title": pa.string(),
        "release_date": pa.date32(),
        "genre_flags": pa.list_(pa.int32()),
    },
    "genres": {"genre": pa.string(), "flag_no": pa.int64()},
    "occupations": {"occupation": pa.string()},
    "orders": {"o_orderkey": pa.int64(), "o_custkey": pa.int64()},
    "lineitem": {
        "l_orderkey": pa.int64(),
        "l_partkey": pa.int64(),
        "l_quantity": pa.float64(),
    },
}

GUEST_USER_ID = 1
USER_IDS = [-7, 0, *range(2, 60), 2**62]
ITEM_IDS = [-3, 0, *range(1, 66), 2**40, 2**63 - 1]
NEW_YEAR_TIMESTAMP = 1_704_067_200
SECONDS_PER_DAY = 86_400

_RATING_VALUES = [1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.5, 5.0]
_EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.0, 10.0]
_EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -5,
    9_999_999_999,
    10_000_000_000,
    NEW_YEAR_TIMESTAMP + 31 * SECONDS_PER_DAY - 1,
]
_EDGE_CASE_IDS = [
    "",
    " ",
    "07",
    "7",
    "a,b",
    'say "hi"',
    '"open',
    "Émile",
    "Émile",
    "😀",
    "～",
]
_EDGE_CASE_RATING_TEXTS = [
    *["", " ", "N/A", "3,5", "4f", "0x10", "1_0", "٤", ".", "1e", "--4", "4 4"],
    *[
        "NaN",
        "-inf",
        "+Infinity",
        "1e999",
        " 4 ",
        "+4",
        "4e0",
        "4.",
        ".5",
        "-1",
        "-0",
        "3\r",
    ],
]


def build() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "rating_log": _shuffle_and_number(
            rng, _generate_ratings(rng, USER_IDS, ITEM_IDS, 1_500, 1_100)
        ),
        "rating_feed": _generate_feed(rng),
        "train_lines": _shuffle_and_number(rng, zip(_generate_train_lines(rng))),
        "test_lines": _shuffle_and_number(rng, zip(_generate_test_lines(rng))),
        "tab_lines": _shuffle_and_number(rng, _generate_tab_lines(rng)),
        "point_lines": _shuffle_and_number(rng, zip(_generate_point_lines(rng))),
        "raters": _generate_rater_rows(rng),
        "films": _generate_film_rows(rng),
        "genres": [
            ("Heist", 0),
            ("Farce", 1),
            ("Dance", 2),
            ("Jig", 2),
            ("Far", 40),
            ("Neg", -1),
        ],
        "occupations": [("baker",), ("piano tuner",), ("clerk",)],
        "orders": [(key, rng.choice([None, *range(25)])) for key in range(120)],
        "lineitem": [
            (
                rng.randrange(130),
                rng.choice([None, *range(30)]),
                rng.choice([None, math.nan, 0.0, -4.0, *map(float, range(1, 51, 3))]),
            )
            for _ in range(500)
        ],
        "point_feed": _shuffle_and_number(
            rng, zip(cycle([1, 2, 5]), _generate_point_lines(rng))
        ),
    }


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the schema of ``table_name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(SCHEMAS[table_name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)
    return str(path)


def _shuffle_and_number(rng: random.Random, rows) -> list[tuple]:
    """Shuffle rows, prepend non-consecutive IDs that start below zero, and shuffle again."""
    rows = list(rows)
    rng.shuffle(rows)
    numbered_rows = [(3 * i - 50, *row) for i, row in enumerate(rows)]
    rng.shuffle(numbered_rows)
    return numbered_rows


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.04
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_ratings(
    rng: random.Random, users: list, items: list, count: int, guest_count: int
) -> list:
    popularity = [1 / (rank + 8) for rank in range(len(items))]
    pairs = [(rng.choice(users), *rng.choices(items, popularity)) for _ in range(count)]
    pairs += [
        (GUEST_USER_ID, rng.choice([1, 1, 1, 2, 3, *items[:30:3]]))
        for _ in range(guest_count)
    ]
    rows = [
        (
            _maybe_edge_case(rng, user, [None], 0.01),
            _maybe_edge_case(rng, item, [None], 0.01),
            _maybe_edge_case(
                rng,
                4.0 if item in (4, 5, 6) else rng.choice(_RATING_VALUES),
                _EDGE_CASE_RATINGS,
            ),
            _maybe_edge_case(
                rng,
                NEW_YEAR_TIMESTAMP + rng.randrange(90) * SECONDS_PER_DAY,
                _EDGE_CASE_TIMESTAMPS,
            ),
        )
        for user, item in pairs
    ]
    zero_ratings = [
        (user, item, 0.0, NEW_YEAR_TIMESTAMP)
        for user in (900, 901)
        for item in (900, 901)
    ]
    return [*rows, *rows[:15], *zero_ratings, (902, 902, 3.0, None)]


def _generate_feed(rng: random.Random) -> list[tuple]:
    start = datetime.datetime(2024, 8, 1, tzinfo=datetime.UTC)
    ratings = _generate_ratings(
        rng, [*USER_IDS[:40], 700, 701, 702], [*ITEM_IDS, 800], 400, 150
    )
    events = [
        (
            *event,
            start + datetime.timedelta(hours=rng.randrange(6 * 24), microseconds=-1),
        )
        for event in _shuffle_and_number(rng, ratings)
    ]
    events_with_duplicates = events + events[:40] + events[:1] * 60
    rng.shuffle(events_with_duplicates)
    return events_with_duplicates


def _generate_text_ratings(
    rng: random.Random, count: int
) -> list[tuple[str, str, str]]:
    users = [*_EDGE_CASE_IDS, *(f"user {i}" for i in range(50))]
    items = [
        *_EDGE_CASE_IDS,
        "x" * 1_500,
        "back\\slash",
        *(f"Film {i}, The" for i in range(55)),
    ]
    return [
        (
            rng.choice(users),
            rng.choice(items),
            _maybe_edge_case(
                rng, str(rng.choice(_RATING_VALUES)), _EDGE_CASE_RATING_TEXTS, 0.15
            ),
        )
        for _ in range(count)
    ]


def _generate_train_lines(rng: random.Random) -> list[str]:
    lines = ["|".join(fields) for fields in _generate_text_ratings(rng, 1_100)]
    lines += [
        f"guest|Film {rng.choice([0] * 40 + [*range(12)])}, The|{rng.choice(_RATING_VALUES)}"
        for _ in range(800)
    ]
    lines += [f"zero {user}|nought {item}|0" for user in "ab" for item in "ab"]
    return [
        *lines,
        "",
        " \t\r",
        "a|b",
        "a\tb\t3",
        "user|item|rating",
        "||4",
        "7|07|2|more|fields",
    ]


def _generate_test_lines(rng: random.Random) -> list[str]:
    def maybe_quote(text: str) -> str:
        return rng.choice([text, '"' + text.replace('"', '""') + '"'])

    lines = [
        "|".join(map(maybe_quote, fields))
        for fields in _generate_text_ratings(rng, 300)
    ]
    lines += ["guest|Film 0, The|4"] * 100 + [
        "new|Film 1, The|3",
        "guest|new|3",
        "new|new|3",
    ]
    return [
        *lines,
        '"a|b"|7|"3"\r',
        '"a"b|7|3',
        '7|07|3|"open',
        '7|07|"3"\r\r',
        '""|""|2',
        "",
    ]


def _generate_tab_lines(rng: random.Random) -> list[tuple[str, str]]:
    lines = [
        "\t".join(
            [
                _maybe_edge_case(
                    rng, str(rng.choice([1] * 9 + [*range(20)])), ["07", "-1", "a"]
                ),
                _maybe_edge_case(
                    rng, str(rng.randrange(40)), [" 8 ", "9" * 18, "9" * 19, "+2"]
                ),
                _maybe_edge_case(
                    rng, str(rng.choice(_RATING_VALUES)), _EDGE_CASE_RATING_TEXTS, 0.1
                ),
                _maybe_edge_case(
                    rng,
                    str(NEW_YEAR_TIMESTAMP),
                    ["0", "5\r", "9" * 10, "9" * 13, "2024-01-01"],
                ),
            ]
        )
        for _ in range(400)
    ]
    lines += [
        "",
        "  ",
        "\x0b3\x0c4",
        "1 2 3 4",
        "1\t2\t3",
        "1\t2\t3\t4\textra",
        " 1\t2\t3\t4",
    ]
    lines_with_file_names = [
        (rng.choice(["a.tsv", "b c+%20.tsv", "07"]), line) for line in lines
    ]
    return [*lines_with_file_names, ("all-bad.tsv", "user\titem\trating\ttime")]


def _generate_point_lines(rng: random.Random) -> list[str]:
    centroids = [
        [100 * (i // 4) + 15 * (dim == i % 4) for dim in range(8)] for i in range(8)
    ]
    lines = [
        " ".join(f"{rng.gauss(value, 1):.2f}" for value in rng.choice(centroids))
        for _ in range(160)
    ]
    lines += [lines[0]] * 80 + ["  1  2 3 4 5 6 7 8e0 ", "0 " * 8, "-0 " * 8]
    malformed_lines = [
        f"1 2 3 4 5 6 7 {suffix}"
        for suffix in ("NaN", "inf", "?", "1,5", "1e999", "8\r", "8 9")
    ]
    return [*lines, *malformed_lines, "", "1 2 3", "1\t2 3 4 5 6 7 8"]


def _generate_rater_rows(rng: random.Random) -> list[tuple]:
    return [
        (
            user,
            _maybe_edge_case(rng, rng.randrange(18, 70), [None, 0, 199], 0.2),
            _maybe_edge_case(
                rng, rng.choice("FMX"), [None, "", " ", " f ", "?", "\t"], 0.3
            ),
            _maybe_edge_case(
                rng, "baker", [None, " ", "Piano Tuner ", "clerK", "diver"], 0.4
            ),
            _maybe_edge_case(rng, "01234", [None, "  "], 0.1),
        )
        for user in [GUEST_USER_ID, *USER_IDS[:-4], 700, 902, 5_000]
    ]


def _generate_film_rows(rng: random.Random) -> list[tuple]:
    edge_case_titles = [
        None,
        "",
        "a|b",
        "two\nlines",
        "cr\r",
        ' "Quoted", Ünïcode ',
        "Twin",
        "Twin",
    ]
    edge_case_flags = [None, [], [None, 1], [2, 1, 1, 1]]
    return [
        (
            item,
            _maybe_edge_case(rng, f"Film {item}", edge_case_titles, 0.3),
            _maybe_edge_case(
                rng, datetime.date(rng.randrange(1950, 2024), 1, 1), [None], 0.2
            ),
            _maybe_edge_case(rng, rng.choices([0, 1], k=3), edge_case_flags, 0.2),
        )
        for item in [*ITEM_IDS[3:], 5_000]
    ]
