"""Generators for small source tables covering the edge cases their schemas allow.

All members, meals and malformed CSV lines are synthetic test data.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from intake_analytics.schemas import FOODLOG_SCHEMA, MEAL_TYPES, MEMBERS_SCHEMA
from intake_analytics.sources.tables import SOURCE_SCHEMAS

# The date range includes 10 March 2024, when DST starts in the test session's time zone.
FIRST_MONDAY = date(2024, 2, 19)
NUM_UPLOADS = 5

USERS = [f"U{number:08}" for number in range(1, 31)]
LOGGING_USERS = USERS[:-8] + USERS[-2:]
EDGE_CASE_LOG_IDS = [None, "", "L1", "#7", "L99999999999"]
EDGE_CASE_USERS = [
    None,
    "",
    " U00000002",
    "u00000003",
    "U99999990",
    "Ｕ-wide",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -12.5,
    1234.56,
    98765.4,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "noon",
    "2024-02-30 12:00:00",
    "2024-03-05 24:00:00",
    "2024-03-05 12:00:60",
    "2024-03-05 12:00:00 ",
    "2024-03-05 12:00:00\n",
    "2024-03-05 12:00:00Z",
    "2024-3-5 12:00:00",
    "2024-03-05",
    "0000-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "0001-01-08 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:00",
    "1970-01-01 00:00:30",
    "2024-03-10 02:30:00",
    "9999-12-20 23:59:59",
    "9999-12-31 23:59:59",
]
LONG_FOOD_NAME = "slow stew, " + "stir and wait, " * 20
CATALOG = [
    ("Oat bowl", "breakfast", 400.0, 12.0, 60.0, 11.0),
    ("Oat bowls", "breakfast", 800.0, 24.0, 120.0, 22.0),
    ("Crêpe", "breakfast", 450.0, 14.0, 55.0, 19.0),
    ('9" pizza', "lunch", 700.0, 30.0, 80.0, 28.0),
    ("Soup, thick", "lunch", 500.0, 25.0, 50.0, 21.0),
    ("Борщ", "dinner", 600.0, 35.0, 45.0, 30.0),
    ("Hotpot \U0001f372", "dinner", 750.0, 50.0, 60.0, 33.0),
    ("Tea", "snack", 0.0, 0.0, 0.0, 0.0),
    ("Ox", "snack", 150.0, 20.0, 1.0, 7.0),
]
EDGE_CASE_FOODS = [
    None,
    "",
    " ",
    "x",
    "NA",
    "OAT  BOWL ",
    "oat\tbowl",
    "Oat bwol",
    "Crêpe",
    "Crepe",
    "Soup,\r\nthick",
    "Soup,\rthick\n",
    'back\\slash "and" quote\\',
    "БОРЩ",
    "Hotpot \U0001f35c",
    "Hotpot ！",
    LONG_FOOD_NAME,
    LONG_FOOD_NAME[:64] + LONG_FOOD_NAME[65:],
    LONG_FOOD_NAME[:200] + "X" + LONG_FOOD_NAME[201:],
]
EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        "NA",
        "n/a",
        "#N/A",
        "null",
        '"NULL"',
        '""',
        " NA",
        "Null",
        "Infinity",
        "0x1F",
        "1d",
    ),
    *(
        "34.0",
        "34.5",
        " 34 ",
        "+3.4e1",
        "-.5",
        "7.",
        "1e999",
        "1e-999",
        "12g",
        '"72,5"',
        "\t5",
    ),
    *('"open', 'mid"quote', '"shut"x', '"a""b"', '"a,b",c', "٣"),
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all source tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every source table, skewed so one user has a third of the food log."""
    rng = random.Random(seed)
    members = [
        (user_id, *_generate_profile(rng))
        for user_id in USERS[:26] + USERS[:6] + EDGE_CASE_USERS[:3]
    ]
    members += members[:2]
    week_starts = [
        FIRST_MONDAY + timedelta(weeks=week) for week in range(NUM_UPLOADS + 1)
    ]
    uploads: list[tuple] = []
    for week_start, upload_date in zip(week_starts, week_starts[1:]):
        uploads += [
            (*row, upload_date)
            for row in _generate_weekly_submissions(
                rng, week_start, [row[:-1] for row in uploads]
            )
        ]
    weekly_rows = _generate_weekly_submissions(rng, week_starts[2], [])
    return {
        "members": members,
        "member_updates": _generate_member_updates(rng),
        "foodlog_uploads": uploads,
        "foodlog_week": weekly_rows,
        "food_catalog": CATALOG,
        "member_csv": _generate_csv_lines(
            rng, MEMBERS_SCHEMA.names, members + members[10:] * 2
        ),
        "foodlog_csv": _generate_csv_lines(rng, FOODLOG_SCHEMA.names, weekly_rows),
    }


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: list, probability: float = 0.1
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_profile(rng: random.Random) -> tuple:
    goal = rng.choice(["weight_loss", "muscle_gain", "maintenance"])
    activity = rng.choice(["sedentary", "light", "moderate", "active"])
    edge_case_dates = [
        None,
        "",
        "2023-02-29",
        "2023-1-5",
        " 2023-01-05",
        "2023-01-05 00:00:00",
    ]
    return (
        _maybe_edge_case(rng, rng.randint(18, 70), [None, 0, 900, -1]),
        _maybe_edge_case(
            rng, rng.choice(["male", "female"]), [None, "", "Male", "other"], 0.2
        ),
        _maybe_edge_case(rng, rng.randint(5000, 11000) / 100, EDGE_CASE_NUMBERS),
        _maybe_edge_case(
            rng, rng.randint(3000, 3900) / 20, [None, math.nan, math.inf, 1.75], 0.25
        ),
        _maybe_edge_case(rng, goal, [None, "", "Weight_Loss", "a_b_c "], 0.2),
        _maybe_edge_case(rng, activity, [None, "very_active"], 0.2),
        _maybe_edge_case(
            rng,
            f"2023-{rng.randint(1, 3):02}-0{rng.randint(1, 2)}",
            edge_case_dates,
            0.25,
        ),
    )


def _generate_submission(rng: random.Random, week_start: date) -> tuple:
    food_item, meal_type, _, *macro_grams = rng.choice(CATALOG)
    portion = rng.uniform(0.7, 2.2)
    protein, carbs, fat = (round(amount * portion, 1) for amount in macro_grams)
    calorie_offset = rng.choice([0, 0, 0, 0, 19.9, 20, 20.1, -20, 250])
    calories = round(4 * protein + 4 * carbs + 9 * fat + calorie_offset, 1)
    offset_seconds = rng.randrange(7 * 48) * 1800 + rng.choice(
        [0, 0, 0, 1, -60, 120, 121]
    )
    timestamp = datetime.combine(week_start, datetime.min.time()) + timedelta(
        seconds=offset_seconds
    )
    timestamp += timedelta(weeks=_maybe_edge_case(rng, 0, [-2, -1, 1]))
    return (
        _maybe_edge_case(rng, f"L{rng.randrange(10**8):010}", EDGE_CASE_LOG_IDS, 0.03),
        _maybe_edge_case(
            rng,
            _maybe_edge_case(rng, rng.choice(LOGGING_USERS), EDGE_CASE_USERS),
            USERS[:1],
            0.33,
        ),
        _maybe_edge_case(
            rng,
            timestamp.isoformat(_maybe_edge_case(rng, " ", ["T"])),
            EDGE_CASE_TIMESTAMPS,
            0.06,
        ),
        _maybe_edge_case(
            rng, meal_type, [None, "", " Breakfast ", "brunch", "LUNCH", *MEAL_TYPES]
        ),
        _maybe_edge_case(rng, food_item, EDGE_CASE_FOODS, 0.15),
        *(
            _maybe_edge_case(rng, amount, EDGE_CASE_NUMBERS, 0.02)
            for amount in (calories, protein, carbs, fat)
        ),
    )


def _generate_weekly_submissions(
    rng: random.Random, week_start: date, previous_rows: list[tuple]
) -> list[tuple]:
    """Generate new submissions plus duplicates, resubmissions (new ID) and edits (same ID)."""
    rows = [_generate_submission(rng, week_start) for _ in range(600)]
    variants = rng.sample(rows + previous_rows, 40)
    for _ in range(40):
        duplicate, resubmitted, edited = rng.choices(variants, k=3)
        new_row = _generate_submission(rng, week_start)
        variants += [
            duplicate,
            (new_row[0], *resubmitted[1:3], new_row[3], resubmitted[4], *new_row[5:]),
            (edited[0], *new_row[1:]),
            (*edited[:5], *new_row[5:]),
        ]
    rows += variants[40:]
    rng.shuffle(rows)
    return rows


def _generate_member_updates(rng: random.Random) -> list[tuple]:
    start = datetime.combine(FIRST_MONDAY, datetime.min.time())
    rows = []
    for update_id in range(1, 241):
        user_id = _maybe_edge_case(rng, rng.choice(USERS[3:] + [""]), USERS[1:2], 0.33)
        offset = timedelta(
            hours=4 * rng.randrange(6 * 35), microseconds=_maybe_edge_case(rng, 0, [1])
        )
        change_type = _maybe_edge_case(
            rng, "update", ["close", "close", "register", "Close"], 0.3
        )
        profile = _generate_profile(rng)
        if change_type == "close":
            profile = _maybe_edge_case(rng, (None,) * 7, [profile])
        rows.append((update_id, user_id, start + offset, change_type, *profile))
    return rows + rows[::20]


def _generate_csv_lines(
    rng: random.Random, columns: list[str], rows: list[tuple]
) -> list[tuple]:
    def format_field(value: object, always_quote: bool) -> str:
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        needs_quotes = always_quote or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    headers = [
        columns,
        columns[::-1],
        ["app, build", *columns, columns[1], "", "app, build"],
        columns,
        columns[2:],
        [columns[0].upper(), *columns[1:]],
    ]
    files = []
    for file_index, header in enumerate(headers):
        quote_all = file_index == 3
        header_line = ",".join(format_field(name, quote_all) for name in header)
        lines = [header_line, "", " ", header_line, header_line]
        for row in rows[file_index :: len(headers)]:
            values = dict(zip(columns, row))
            fields = [
                format_field(values.get(name, "7.1"), quote_all) for name in header
            ]
            fields = [
                _maybe_edge_case(rng, text, EDGE_CASE_CSV_FIELDS, 0.04)
                for text in fields
            ]
            lines.append(
                ",".join(_maybe_edge_case(rng, fields, [fields[:3], [*fields, ""], []]))
            )
        files.append(lines)
    header = ",".join(columns)
    files += [
        [header],
        ["", header, "a,b"],
        [f'{header},"open', "a,b"],
        ["other", "other"],
    ]
    files.append(
        [header, *(",".join([text] * len(columns)) for text in EDGE_CASE_CSV_FIELDS)]
    )
    line_records = [
        (file_id, 3 * line_index + 5, line)
        for file_id, lines in enumerate(files, start=-1)
        for line_index, line in enumerate(lines)
    ]
    rng.shuffle(line_records)
    return line_records
