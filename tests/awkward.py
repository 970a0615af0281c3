"""Small synthetic test tables covering edge cases: ties, nulls and malformed or unusual text."""

import csv
import datetime
import io
import random

import pyarrow.parquet as pq

from tests.helpers import BASE_TIMESTAMP, make_arrow_table
from vacantia.schema import HEADER_TO_COLUMN, EXPORT_HEADER, POSTING_COLUMNS
from vacantia.sources.tables import SCHEMAS

BLANKS = [None, "", "  "]
MONEY_VALUES = [
    *(
        "40000",
        "$70,000.00",
        "100000",
        "1.5e5",
        "52000",
        "52000",
        "61000",
        "19.75",
        " $ 25 ",
    ),
    *(
        "0",
        "-0",
        "-52000",
        ".5",
        "7.",
        "\t300\n",
        "9000000",
        "TBD",
        "50K",
        "12d",
        "NaN",
        "1e999",
    ),
]
DATES = [
    *("2025-06-30", "2025-06-29T23:59:00.000", "2023-07-01", "2023-06-30", "2023-6-29"),
    *("2024-02-29", "2024-06-30", " 2024-1-5 (revised)", "2022-03-01", "2022-02-28"),
    *("1582-10-10", "0001-01-01", "2023-02-30", "0000-01-01", "03/04/2024", "soon"),
]
SNAPSHOT_DATES = [
    "2025-07-02",
    "2025-7-2",
    "2025-07-03",
    "2025-07-09",
    "2025-07-20",
    "2025-07-21",
]
AGENCIES = [
    "Parks",
    " Parks ",
    "parks",
    "Parks\t",
    "Ørsted",
    "Water",
    "𝒜 Board",
    "ｚ Board",
]
TITLES = [
    "Clerk",
    "clerk",
    "Clerk",
    "Clark",
    "Clerks",
    "lerk",
    "a",
    "b",
    "a🔧",
    "Clrek",
]
FREQUENCIES = ["Annual"] * 6 + [
    "Hourly",
    "DAILY",
    "Per Day",
    "Hourly (day shift)",
    "Yearly",
]
NEW_HEADERS = [
    "Bonus ($)",
    "BONUS",
    "Réf. #",
    "a.b`c",
    "???",
    "job/id",
    "To Apply",
    "Salary Band",
]
SKILLS = [
    *(
        "Welding",
        "welding ",
        "\twelding",
        "c++ basics",
        ".net core",
        "SQL",
        "русский язык",
        "qa🔧🔧",
    ),
    *("first aid", "aid work", "(a+b)*", "night work", "x" * 60, "y" * 61, "?desk", ""),
]
DESCRIPTIONS = [
    'Runs the "night" desk, then reports.\nFirst aid work, C++ basics and asp.net core.',
    "Welding; русский языкознание, (a+b)* and qa🔧🔧. Night workers use .NET Core a🔧desk",
    "A long text that two jobs can share, with a back\\slash. " * 3,
    "A LONG TEXT THAT TWO JOBS CAN SHARE, WITH A BACK\\SLASH. " * 3,
    "x" * 60 + " line\rbreak",
]
COLUMN_VALUES = {
    "job_id": [*map(str, range(5, 45)), "9999999999", " 7", *["7"] * 15],
    "agency": ["Parks", *AGENCIES],
    "posting_type": ["Internal", "External", " Internal ", "External", "internal"] * 2,
    "num_of_positions": [
        "1",
        "3 posts",
        "1.5",
        "007",
        "0",
        "n/a",
        "2147483647",
        "2147483648",
        "٣",
    ],
    "business_title": TITLES,
    "civil_service_title": ["CLERK", "CLERK ", "NURSE", "nurse"],
    "title_code": ["0042", " 7"],
    "job_category": ["Care", "Care", "Care ", "Trades", "Unspecified", *"ABCDEFGHIJK"],
    "full_time_part_time_indicator": ["F", "f", "P", "p", " F", "Full-Time"],
    "salary_range_from": MONEY_VALUES,
    "salary_range_to": MONEY_VALUES,
    "salary_frequency": FREQUENCIES,
    "division_work_unit": [f"Team {number}" for number in range(40)],
    "job_description": DESCRIPTIONS,
    "minimum_qual_requirements": [
        *("Ph.D.", "A master's degree", "A master’s degree", "four-year college"),
        *("four\nyear college", "60 semester credits", "Managed a team", "MBA"),
    ],
    "posting_date": DATES,
    "post_until": [*DATES, "9999-12-31", "Until filled"],
    "posting_updated": DATES[:2] + DATES[-1:],
    "process_date": SNAPSHOT_DATES,
}


def _random_posting(rng):
    row = {
        column: rng.choice(
            BLANKS if rng.random() < 0.08 else COLUMN_VALUES.get(column, ["text", None])
        )
        for column in POSTING_COLUMNS
    }
    skills = rng.choices(SKILLS, k=rng.randrange(9))
    separator = rng.choice([",", "; ", " • ", "·", "\r\n"])
    return row | {"preferred_skills": separator.join(skills) or None}


def _changes(rng):
    changes = []
    for i in range(300):
        changed_at = BASE_TIMESTAMP + datetime.timedelta(hours=12 * rng.randrange(45))
        published_at = changed_at + datetime.timedelta(
            hours=rng.choice([0, 0, 24, 25, 400])
        )
        kind = rng.choice(["new", "new", "edit", "edit", "withdraw", "WITHDRAW"])
        metadata = dict(
            change_id=i - 5,
            change_kind=kind,
            changed_at=changed_at,
            published_at=published_at,
        )
        overrides = (
            {"business_title": "Clerk", "salary_range_from": None} if i % 3 == 0 else {}
        )
        changes.append(metadata | _random_posting(rng) | overrides)
    return changes + rng.choices(changes, k=40)


def _random_csv_text(rng):
    header = list(EXPORT_HEADER)
    rng.shuffle(header)
    header = header[rng.randrange(2) :] + rng.sample(
        [*NEW_HEADERS, ""], rng.randrange(3)
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    line_terminator = rng.choice(["\n", "\r\n", "\r", "\n\n"])
    writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
    writer.writerow(header)
    for _ in range(rng.randrange(5)):
        row = _random_posting(rng)
        fields = [
            row.get(HEADER_TO_COLUMN.get(name), rng.choice(["", " x|y"]))
            for name in header
        ]
        writer.writerow(
            rng.choice([fields, fields, fields, fields[:-1], [*fields, "more"], [""]])
        )
    content = rng.choice(["", "", "\ufeff", "\ufeff\n"]) + buffer.getvalue()
    return content if rng.random() < 0.8 else content[: rng.randrange(len(content))]


def _random_export_files(rng):
    texts = [_random_csv_text(rng) for _ in range(60)] + [
        "",
        "",
        "\ufeff",
        "\r\n",
        " ",
        '"',
    ]
    texts += rng.choices(texts, k=15)
    return [
        (
            file_id,
            "export.csv",
            BASE_TIMESTAMP + datetime.timedelta(days=rng.randrange(3)),
            text,
        )
        for file_id, text in enumerate(texts)
    ]


def _random_reviews(rng):
    levels = ["PhD", "Master", "Bachelor", "Unspecified", "unsure", "phd", None]
    texts = [*COLUMN_VALUES["minimum_qual_requirements"], *BLANKS]
    return [
        (
            i,
            "7",
            rng.choice(texts),
            rng.choice(levels),
            BASE_TIMESTAMP - datetime.timedelta(days=5 * i),
        )
        for i in range(150)
    ]


def write_edge_case_tables(output_dir, seed=0):
    rng = random.Random(seed)
    postings = [_random_posting(rng) for _ in range(500)]
    tables = {
        "postings": postings + rng.choices(postings, k=60) + [{}],
        "posting_changes": _changes(rng),
        "posting_snapshots": [
            row | {"process_date": rng.choice([*SNAPSHOT_DATES, "soon"])}
            for row in rng.choices(postings[:80], k=500)
        ],
        "posting_files": _random_export_files(rng),
        "degree_reviews": _random_reviews(rng),
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")


def write_empty_tables(output_dir):
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), f"{output_dir}/{name}.parquet")
