"""Small input tables of edge-case rows. All names, addresses and malformed lines are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from siltbed.customers import CHANGE_COLUMNS, CUSTOMER_COLUMNS
from tests.support import create_arrow_table

ATTRIBUTE_COLUMNS = "first_name STRING, last_name STRING, email STRING, gender STRING, job_title STRING, amount DOUBLE"
LINE_SCHEMA = "line_id BIGINT, file_path STRING, raw_line STRING"

HOT_KEY_ID = 7
TEXTS = [
    "Ana",
    "ana",
    " Ana ",
    "",
    None,
    "Zo\u00eb",
    "Zoe\u0308",
    "\U0001f600",
    "\uffee",
    'say "hi", Bo',
    "a\\b",
]
AMOUNTS = [
    None,
    0.0,
    0.125,
    -0.125,
    1.005,
    12.5,
    99.0,
    -999.99,
    -1000.0,
    9999.99,
    10000.0,
    1000000.0,
]
FILE_DAYS = [
    date(2021, 12, 31),
    date(2022, 6, 30),
    date(2022, 7, 11),
    date(2022, 7, 12),
]


class EdgeCaseRowGenerator:
    """Generates rows with frequent nulls, boundary values, ties and duplicates. About a third share one customer ID."""

    def __init__(self):
        self.draw = random.Random(5)

    def id(self):
        other_ids = [None, 0, -1, 2**63 - 1, -(2**63), *range(10, 40)]
        return HOT_KEY_ID if self.draw.random() < 1 / 3 else self.draw.choice(other_ids)

    def customer(self):
        choice = self.draw.choice
        email = choice(
            [
                None,
                "",
                " ",
                *(
                    f"{user}{self.draw.randint(0, 400)}@mail.example"
                    for user in ("u", " U")
                ),
            ]
        )
        return (
            self.id(),
            choice(TEXTS),
            choice(["Lee", None]),
            email,
            "x",
            choice(TEXTS[:5]),
            choice(AMOUNTS),
        )

    def change(self):
        event_time = datetime(2022, 5, 28) + timedelta(
            hours=36 * self.draw.randint(0, 66)
        )
        edge_case_times = [
            None,
            datetime(2022, 3, 13, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(2100, 1, 1),
        ]
        flag = self.draw.choice([*"IIUUUUUUDD", "d", " U", None])
        return (
            self.draw.choice([event_time] * 30 + edge_case_times),
            flag,
            *self.customer(),
        )

    def consent(self):
        return self.draw.choice([True, True, False, None])

    def day(self):
        return date(2022, 6, 7) + timedelta(days=7 * self.draw.randint(0, 12))

    def repeating(self, rows):
        rows = [*rows, *self.draw.sample(rows, len(rows) // 8)]
        return self.draw.sample(rows, len(rows))

    def csv_file(self, path, columns, rows):
        def quote_field(value):
            return "" if value is None else '"' + str(value).replace('"', '""') + '"'

        header = ",".join(columns)
        lines = [",".join(map(quote_field, row)) for row in rows]
        malformed_lines = [
            header,
            "",
            "  ",
            "x" + lines[0][lines[0].find(",") :],
            lines[1] + ",extra",
            lines[2] + "\r",
        ]
        semicolon_line = (
            ";".join(map(quote_field, rows[3])).replace('"', "").replace(",", "")
        )
        return [
            (path, line)
            for line in [
                "\ufeff" + header,
                *self.repeating([*lines, *malformed_lines, semicolon_line]),
            ]
        ]

    def json_file(self, path, columns, rows):
        lines = [
            json.dumps(dict(zip(columns, row)), ensure_ascii=self.draw.random() < 0.5)
            for row in rows
        ]
        malformed_lines = [
            "",
            "{}",
            "[]",
            "null",
            '{"id": "7"}',
            '{"id": 7.0}',
            '{"ID": 7}',
            lines[0][:-3],
            lines[1] + "{}",
        ]
        return [(path, line) for line in self.repeating([*lines, *malformed_lines])]

    def daily_files(self, build_file, extension):
        lines = [(f"landing/20220711/customer_20220711.{extension}.tmp", "left over")]
        lines += [(f"landing/20220710/customer_20220710.{extension}", "")]
        for day in FILE_DAYS:
            path = f"landing/{day:%Y%m%d}/{{}}_{day:%Y%m%d}.{extension}"
            preferences = [(self.id(), self.consent()) for _ in range(30)]
            lines += build_file(
                path.format("customer"),
                CUSTOMER_COLUMNS,
                [self.customer() for _ in range(70)],
            )
            lines += build_file(
                path.format("customer_preferences"),
                ("id", "allow_contact"),
                preferences,
            )
        return lines

    def change_files(self):
        days = [*(date(2022, 8, day) for day in (1, 2, 3, 4)), date(2022, 9, 1)]
        paths = [f"landing/{day:%Y%m}/cdc_customer_{day:%Y%m%d}.csv" for day in days]
        return [
            line
            for path in paths
            for line in self.csv_file(
                path, CHANGE_COLUMNS, [self.change() for _ in range(90)]
            )
        ]


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    generator = EdgeCaseRowGenerator()
    data_dir = tmp_path_factory.mktemp("odd")
    snapshot_days = [
        date(2022, 6, 28) + timedelta(days=14 * index) for index in range(4)
    ]
    numbered_tables = {
        "cdc_feed": (
            f"row_id BIGINT, timeslice DATE, extract_date TIMESTAMP_NTZ, load_flag STRING, id BIGINT, {ATTRIBUTE_COLUMNS}",
            [
                (generator.day(), *change)
                for change in generator.repeating(
                    [generator.change() for _ in range(600)]
                )
            ],
        ),
        "customer_snapshots": (
            f"row_id BIGINT, timeslice DATE, id BIGINT, {ATTRIBUTE_COLUMNS}, allow_contact BOOLEAN",
            generator.repeating(
                [
                    (day, *generator.customer(), generator.consent())
                    for day in snapshot_days
                    for _ in range(70)
                ]
            ),
        ),
        "landing_csv": (LINE_SCHEMA, generator.daily_files(generator.csv_file, "csv")),
        "landing_jsonl": (
            LINE_SCHEMA,
            generator.daily_files(generator.json_file, "jsonl"),
        ),
        "landing_cdc": (LINE_SCHEMA, generator.change_files()),
    }
    for name, (schema, rows) in numbered_tables.items():
        numbered_rows = [(3 * index, *row) for index, row in enumerate(rows)]
        pq.write_table(
            create_arrow_table(schema, numbered_rows), data_dir / f"{name}.parquet"
        )
    preferences = generator.repeating(
        [(generator.id(), generator.day(), generator.consent()) for _ in range(200)]
    )
    preference_schema = "id BIGINT, timeslice DATE, allow_contact BOOLEAN"
    pq.write_table(
        create_arrow_table(preference_schema, preferences),
        data_dir / "preference_feed.parquet",
    )
    return str(data_dir)
