"""Small tables of edge-case rows: hot keys, extreme IDs, nulls, NaN, ties and duplicates.

All data, including the malformed lines, is synthetic.
"""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tastemill.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

USERS = [-(2**63), -7, 2**63 - 1, 5_000_000_001, *range(1, 117)]
MOVIES = [2**63 - 1, -3, 5_000_000_002, *range(1, 38)]

_NEW_YEAR = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)

_DAT_LINES = {
    "users": [
        "1::F::25::4::00501",
        "2::M::x::::02134-0001\r",
        "3::::1234567890::7::",
        "004::m ::18::0::99999",
        "1::M::35::4::00501",
        "5::F::25::4",
        "6::F::25::4::1::extra",
        " 7::F::25::4::1",
        "\ufeff8::F::25::4::1",
        "\u0669::F::25::4::1",
        "",
        None,
    ],
    "movies": [
        '1::Tea, "Milk": A Story (1999)::Drama|Comedy',
        "2:::Colon First (2001)::Comedy|Drama\r",
        "3::Café Café \U0001f3ac::",
        "4::Two Returns::Action\r\r",
        "5::" + "long " * 2_000 + "::Action",
        "1::Listed Again::Drama",
        "6::Too::Many::Fields",
        "1234567890123456789::Id Too Long::Drama",
    ],
    "ratings": [
        *["1::1::5::100"] * 2,
        "1::1::3::soon",
        "2::1::4::\r",
        "2::2::1::0000000007",
        "3::3::2::-5",
        "4::10::3::1",
        "4::2::3::1",
        "99::1::3::1",
        "1::1::6::1",
        "1::1::05::1",
        "1::1::4.0::1",
        "1::+1::4::1",
        "1::1::4",
        "1,1,4,1",
        "1::1::4::1\r2",
        "\r",
        " ",
        None,
    ],
}
_CSV_LINES = {
    "ratings": [
        "userId,movieId,rating,timestamp",
        "1,2,0.5,3",
        "1,2,05.000,\r",
        "1,2,3.3,x",
        "1,2,5.01,3",
        "1,2,.5,3",
        "1,2,4.,3",
        "1,2,NaN,3",
        "1,2,1e0,3",
        '"1",2,3,4',
        "1,2,3",
        "",
    ],
    "pairs": ["1,2", "1,2", "01,002\r", "3,4", "3,4,5", "3,", "-3,4", None],
    "points": [
        "5.1,3.5,1.4,0.2,rose",
        "5.1,3.5,1.4,0.2,rose",
        "-1,007,1.25,0,\r",
        "1,2,3,4, padded ",
        "1,2,3,NaN,rose",
        "1,2,3,rose",
        "1,2,3,4,rose,red",
        None,
        "9,9,9,9,tulip",
    ],
}


def write_table(path: Path | str, name: str, rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the table `name`."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to `folder`; tables missing from `rows_by_table` are written empty."""
    for name in SCHEMAS:
        write_table(table_path(str(folder), name), name, rows_by_table.get(name, []))
    return str(folder)


def make_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    half_star_ratings = _make_half_star_ratings(rng)
    holdout_pairs = [row[:2] for row in rng.sample(half_star_ratings, 70)]
    genders = ["M"] * 12 + ["F"] * 6 + ["", "m", " F", None]
    genres = [
        "Drama",
        "Drama|Comedy",
        "Comedy|Drama",
        "Drama||Drama",
        "drama| War",
        "",
        "|",
        None,
    ]
    return {
        "viewers": [
            (
                user,
                "F" if user_idx < 5 else rng.choice(genders),
                rng.choice([25, 25, 25, 35, None]),
                rng.choice([0, 7, None]),
                rng.choice(["00501", "00544-1234", "90", "", None]),
            )
            for user_idx, user in enumerate(USERS[:-3])
        ],
        "movies": [
            (movie, rng.choice(["A, B", None]), rng.choice(genres))
            for movie in MOVIES[:-2]
        ]
        + [(999, "Never Rated", "Drama")],
        "star_ratings": _make_star_ratings(rng),
        "half_star_ratings": half_star_ratings,
        "holdout_pairs": [
            *holdout_pairs,
            *holdout_pairs[:5],
            (777, 1),
            (1, 777),
            (777, 777),
            (888, 888),
        ],
        "rating_feed": _make_feed(rng),
        "specimens": _make_specimens(rng),
        "embeddings": _make_embeddings(rng),
        "dat_lines": _make_raw_lines(_DAT_LINES),
        "csv_lines": _make_raw_lines(_CSV_LINES),
    }


def _make_star_ratings(rng: random.Random) -> list[tuple]:
    """Generate skewed ratings: four users rate most movies, and most users rate the first few."""
    rows = [
        (
            user,
            movie,
            rng.choice([1, 2, 3, 4, 5] * 4 + [0, 6, None]),
            rng.choice([None, -1, 5, 5, 9]),
        )
        for user_idx, user in enumerate(USERS[:-1])
        for movie_idx, movie in enumerate(MOVIES)
        if rng.random() < (0.85 if user_idx < 4 else max(0.15, 0.95 - 0.1 * movie_idx))
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]
    return rows + [rows[0]] * 200


def _make_half_star_ratings(rng: random.Random) -> list[tuple]:
    """Generate ratings for three communities bridged by one user and three movies.

    Some users give every movie the same rating.
    """
    values = [0.5, 0.5, 1.0, 2.5, 3.3, 4.0, 5.0, 5.0] * 3 + [
        0.0,
        5.5,
        math.nan,
        math.inf,
        None,
    ]
    rows = [
        (
            user,
            movie,
            3.3 if user_idx % 11 == 5 else rng.choice(values),
            rng.choice([None, 5, 5, 9]),
        )
        for user_idx, user in enumerate(USERS[:45])
        for movie_idx, movie in enumerate(MOVIES)
        if rng.random()
        < (
            0.9
            if 0 in (user_idx, movie_idx)
            else 0.4 if movie_idx < 3 or movie_idx % 3 == user_idx % 3 else 0.02
        )
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]
    return [*rows, *rows[:10], (888, 888, 4.0, 1), (889, 1, 2.0, 1)]


def _make_feed(rng: random.Random) -> list[tuple]:
    start = int(_NEW_YEAR.timestamp())
    timestamps = [
        None,
        -1,
        0,
        5,
        5,
        9,
        start,
        start + 86_399,
        4_102_444_799,
        4_102_444_800,
        -(2**63),
    ]
    delays = [0, 0.5, 86_399.999, 86_400, 86_400.9, 86_401, 200_000, 300_000]
    rows = [
        (
            event_id,
            rng.choice([None, *USERS[:1] * 8, *USERS[:16]]),
            rng.choice(MOVIES[:1] * 6 + MOVIES[:14] + [555]),
            rng.choice(["rate"] * 9 + ["retract", "retract", "Rate", "view"]),
            rng.choice([1, 2, 3, 4, 5] * 2 + [0, None]),
            rng.choice(timestamps),
            _NEW_YEAR + datetime.timedelta(seconds=rng.choice(delays)),
        )
        for event_id in range(-5, 400)
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _make_specimens(rng: random.Random) -> list[tuple]:
    """Generate points on a coarse grid so duplicate points and distance ties are common."""
    species = ["rose", "rose", "tulip", "Rose", "×hybrid", "", None]
    rows = [
        (
            specimen_id,
            rng.choice([1, 1, 1, -2, 5_000_000_003, None]),
            *[rng.choice([0.1, 0.2, 0.3, 1.25]) for _ in range(3)],
            rng.choice([0.0, -0.0]),
            rng.choice(species),
        )
        for specimen_id in rng.sample(range(-50, 500), 90)
    ]
    return [
        *rows,
        (600, 7, 1.0, 1.0, 1.0, 1.0, None),
        (601, 1, 1e6, -0.05, 0.25, 0.35, "outlier"),
        (602, 1, math.nan, 1.0, 1.0, 1.0, "rose"),
        (603, 8, 1.0, None, 1.0, 1.0, "rose"),
        (604, 1, 1.0, 1.0, -math.inf, 1.0, "rose"),
    ]


def _make_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(60)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [None] + [1.0] * 63,
        [math.nan] * 64,
        [math.inf] * 64,
    ]
    return [
        (vec_id, vector, rng.choice([-1, 0, 3, 4, 9, None]))
        for vec_id, vector in enumerate(vectors + vectors[:1] * 30 + invalid_vectors)
    ]


def _make_raw_lines(lines_by_kind: dict[str, list[str | None]]) -> list[tuple]:
    line_ids = itertools.count(10, 3)
    return [
        (next(line_ids), kind, f"drop/{kind} {copy_no}.txt", line_no, line)
        for kind, lines in lines_by_kind.items()
        for copy_no in (1, 2)
        for line_no, line in enumerate(lines, 1)
    ]
