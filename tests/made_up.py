"""Helpers for building small test datasets. All rows are synthetic, and some are intentionally malformed."""

import os
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 3, 3)

_TIMESTAMP_TYPE = pa.timestamp("us")
_RATING_FIELDS = [
    ("user_id", pa.int64()),
    ("isbn", pa.string()),
    ("rating", pa.int32()),
]
_BOOK_DETAIL_FIELDS = [
    ("title", pa.string()),
    ("author", pa.string()),
    ("pub_year", pa.int32()),
    ("publisher", pa.string()),
]
_LINE_FIELDS = [
    ("file_id", pa.int64()),
    ("line_no", pa.int64()),
    ("line_text", pa.string()),
]
_TABLE_FIELDS = {
    "ratings": _RATING_FIELDS,
    "books": [("isbn", pa.string()), *_BOOK_DETAIL_FIELDS],
    "target_list": [("user_id", pa.int64())],
    "rating_events": [
        ("event_id", pa.int64()),
        *_RATING_FIELDS,
        ("op", pa.string()),
        ("rated_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
    ],
    "book_changes": [
        ("change_id", pa.int64()),
        ("isbn", pa.string()),
        ("op", pa.string()),
        *_BOOK_DETAIL_FIELDS,
        ("changed_at", _TIMESTAMP_TYPE),
    ],
    "rating_lines": _LINE_FIELDS,
    "book_lines": _LINE_FIELDS,
}


def add_file(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append ``rows`` to a table as a new Parquet file with a later modification time than the existing files."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    schema = pa.schema(_TABLE_FIELDS[table])
    temp_path = table_dir / f".part-{part_index}"
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        temp_path,
    )
    os.utime(temp_path, (START.timestamp() + part_index,) * 2)
    # Rename the hidden file atomically so a stream watching the directory never sees a partial file.
    temp_path.rename(table_dir / f"part-{part_index}.parquet")


def write_tables(data_dir: Path | str, **tables: Sequence[tuple]) -> str:
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table in _TABLE_FIELDS:
        add_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


_USERS = [*range(1, 70), 0, -4, 2**40, 2**63 - 1]
_ISBNS = [
    *(f"{number:010d}" for number in range(1, 50)),
    *(
        "0306406152",
        "0-306-40615-2",
        "9780306406157",
        "306406152",
        "080442957x",
        "080442957X",
    ),
    *("", " ", "n/a", "7", "\U0001f4d6", "Ａ"),
]
_TITLES = [
    *(
        "Café Stories",
        "CAFÉ  stories ",
        "Cafe Stories",
        "Winter",
        "winter\t",
        "Harbour",
    ),
    *('a;b,"c" \\', "two\nlines", " ", "", None, "long " * 2000),
]
_AUTHORS = [
    "Ann Vale",
    "ann vale",
    "Bo Reed",
    "Zoë Marsh",
    "\U0001f58b",
    "Ａnn",
    "",
    None,
]
_RATINGS = [*range(11), 0, 0, 8, 9, 10, -3, 11, 2**31 - 1, None]


def _generate_edge_case_ratings(rng: random.Random) -> list[tuple]:
    """Generate ratings with a hot ISBN, a user who rates every book, duplicates, a disconnected component and nulls."""
    users, isbns = [*_USERS, None], [*_ISBNS, None]
    weights = [1 / (8 + i % 20) for i in range(len(isbns))]
    pairs = [(rng.choice(users), isbn) for isbn in rng.choices(isbns, weights, k=520)]
    pairs += [(user, _ISBNS[0]) for user in _USERS[5:]] + [(7, isbn) for isbn in _ISBNS]
    pairs += [
        (user, isbn)
        for user in range(20, 50)
        for isbn in _ISBNS[1:4]
        if rng.random() < 0.9
    ]
    pairs += [
        (user, f"island {book}")
        for user in range(900, 906)
        for book in range(5 + user % 2)
    ]
    pairs += [(800 + i, f"rare {i // 3}") for i in range(12)]
    rows = [(*pair, rng.choice(_RATINGS)) for pair in pairs]
    rows += (
        [(9, _ISBNS[6], 8)] * 300
        + [(None, "nobody's", 5)] * 6
        + [(None, None, None)] * 2
    )
    rng.shuffle(rows)
    return rows


def _generate_edge_case_book_details(rng: random.Random) -> tuple:
    year = rng.choice([0, 1987, 2003, 2099, None])
    publisher = rng.choice(["North", "South", "", None])
    return rng.choice(_TITLES), rng.choice(_AUTHORS), year, publisher


def _generate_edge_case_events(rng: random.Random, ratings: list[tuple]) -> list[tuple]:
    """Generate rating events with coarse-grained timestamps to produce ties and exact boundary values."""
    users = [*_USERS, 5000, 5001, None]
    isbns = [*_ISBNS, "rare 0", "rare 1", "new 1", "new 2", None]
    pairs = [row[:2] for row in rng.sample(ratings, 120)]
    pairs += [(rng.choice(users), rng.choice(isbns)) for _ in range(220)]
    pairs += [(rng.choice([7, 5000]), rng.choice(isbns[-6:])) for _ in range(40)]
    events = []
    for event_id in range(600):
        op = rng.choices(["rate", "remove", "RATE"], [14, 4, 1])[0]
        rated_at = START + timedelta(
            days=rng.choice([0, 1, 6, 7, 9, 22]), minutes=30 * rng.randrange(-3, 5)
        )
        rated_at += timedelta(seconds=rng.choice([0, 0, 0, 1]))
        received_at = rated_at + timedelta(hours=rng.choice([-1, 0, 0, 24, 25, 200]))
        rating = None if op == "remove" else rng.choice(_RATINGS)
        events.append(
            (
                event_id,
                *rng.choice(pairs),
                rating,
                op,
                rated_at if event_id % 25 else None,
                received_at,
            )
        )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def _generate_edge_case_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for change_id in range(90):
        op = rng.choice(["put", "put", "put", "delete", "patch"])
        details = (
            (None,) * 4 if op == "delete" else _generate_edge_case_book_details(rng)
        )
        changed_at = START + timedelta(days=rng.choice([-2, 0, 7, 8, 14, 30]))
        changes.append(
            (
                change_id,
                rng.choice([*_ISBNS, "new 1", "new 2"]),
                op,
                *details,
                changed_at,
            )
        )
    changes += rng.choices(changes, k=10)
    rng.shuffle(changes)
    return changes


def _to_file_lines(
    header: str, rows: list[tuple], malformed_lines: list[str]
) -> list[tuple]:
    """Return line records for two CSV files that split ``rows`` and ``malformed_lines``, plus a header-only file."""

    def quote_field(value: object) -> str:
        return (
            ""
            if value is None
            else '"' + str(value).replace("\\", "\\\\").replace('"', '\\"') + '"'
        )

    data_lines = [
        ";".join(map(quote_field, row)).replace("\n", " ") for row in rows
    ] + malformed_lines
    files = [[header, *data_lines[::2]], [header, *data_lines[1::2]], [header]]
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, covering nulls, duplicates, ties, skew and invalid values."""
    rng = random.Random(seed)
    ratings = _generate_edge_case_ratings(rng)
    catalog_isbns = [isbn for i, isbn in enumerate(_ISBNS) if i % 7 != 4]
    books = [
        (isbn, *_generate_edge_case_book_details(rng))
        for isbn in [*catalog_isbns, *catalog_isbns[::5], "unrated", None, None]
    ]
    books += books[:3] + [books[5]] * 20
    return {
        "ratings": ratings,
        "books": books,
        "target_list": [
            (user,)
            for user in (1, 2, 2, 7, 9, 21, -4, 2**40, 800, 900, 5000, 123456, None)
        ],
        "rating_events": _generate_edge_case_events(rng, ratings),
        "book_changes": _generate_edge_case_changes(rng),
        "rating_lines": _to_file_lines(
            '"User-ID";"ISBN";"Book-Rating"',
            ratings,
            [
                "",
                "  ",
                ";;",
                "1;007;+5",
                '"1";"007"',
                '"1";"007";"5";"x"',
                '"2";"00',
                '"abc";"7";"7.5"',
            ]
            + [
                '"NULL";"NULL";" 5"',
                f'"{"9" * 24}";" 7 ";"2147483648"',
                "#1;007;3",
                "\t",
                "1;007;5;",
            ],
        ),
        "book_lines": _to_file_lines(
            '"ISBN";"Book-Title";"Book-Author";"Pub-Year";"Publisher"',
            books,
            [
                "",
                '"007";"Cut off; in',
                '"007";"T";"A";"abc";"P"',
                "007;T;A;1999;P;more",
                '"";"";"";"";""',
            ],
        ),
    }
