"""Generate small random deliveries with a high rate of data quality issues.

All names, API responses and malformed files are synthetic. Values are sampled from short lists so that
ties, duplicates and nulls occur within the same groups.
"""

import csv
import io
import json
from datetime import date, datetime, time, timedelta
from random import Random

from starloom.schema import FEEDS, Feed

_FULL_LOAD_DATES = [
    date(2023, 1, 30),
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2023, 9, 3),
    date(2023, 12, 31),
]
_FULL_LOAD_DATES += [date(2024, 1, 28) + timedelta(days=offset) for offset in range(9)]
_REPORT_DATES = [date(2024, 2, day) for day in (5, 6, 7, 9, 26, 29)] + [
    date(2024, 3, 1)
]
_DAYS_LATE = [0] * 8 + [-1, -1, 1, 3, 4, 30]
_TIMES = [time()] * 6 + [time(9, 30), time(12), time(23, 59, 59)]
_COLUMN_VALUES = {
    "city_id": [1, 1, 2, 3, 4, 5],
    "city_name": ["Northport", "a, b", "x" * 101, "y" * 100 + "  "],
    "customer_id": [2**40] * 6 + list(range(-1, 14)),
    "first_name": ["Ann", "ANN", "Ann ", "Zoë", "Zoe\u0308", "", "\U0001f600" * 100],
    "last_name": [
        "Lee",
        'O"Neil',
        "two\nlines",
        "Ким",
        *(f"Name{i}" for i in range(60)),
    ],
    "item_id": [1] * 4 + list(range(12)),
    "item_name": ["bolt", "Bolt", "bolt M8", "\uffee", "\U00010000", "z" * 151],
    "quantity": [1, 1, 1, 2, 3, 3, 6, 7, -2, 2**31 - 1] * 3 + [0],
    "payment_amount": [
        "0.01",
        "0.05",
        "10.01",
        "10.00",
        "0.00",
        "-0.25",
        "99999999.99",
        "7.50",
    ],
    "status": ["shipped"] * 5
    + ["refunded", "refunded", "Refunded", "refunded ", "s" * 51],
    "action_id": [1, 1, 2, 3],
    "category_id": [1, 2],
    "geo_id": [1, 2, 9],
    "sales_qty": [0, 5, 7, -3, 2**31 - 1],
    "sales_amt": [0, 100, 250, -400, 2**40],
}
_MALFORMED_VALUES = [
    "abc",
    " 1",
    "1e3",
    "1.234",
    "+1",
    "2024-02-30",
    "2024-02-05T00:00:00",
    "99999999999999999999",
]
_UNSUCCESSFUL_RESPONSES = ['{"status": "RUNNING"}'] * 4 + [
    '{"status": "NOT FOUND"}',
    '{"status": "SUCC',
    "[]",
    "{}",
    "no",
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every delivered table. Even seeds produce no null keys in the full report."""
    rng = Random(seed)
    tables = {}
    for feed in FEEDS:
        tables[feed.name] = _generate_extract(
            rng, feed, None, 250, null_share=0.06 * (seed % 2)
        )
        tables[feed.increment_name] = [
            row
            for day in _REPORT_DATES
            for row in _generate_extract(rng, feed, day, 50)
        ]
    return tables | _generate_archive(rng)


def _generate_extract(
    rng: Random,
    feed: Feed,
    report_date: date | None,
    num_rows: int,
    null_share: float = 0.06,
) -> list[dict]:
    rows = []
    for row_id in range(num_rows):
        day = (
            report_date - timedelta(days=rng.choice(_DAYS_LATE))
            if report_date
            else rng.choice(_FULL_LOAD_DATES)
        )
        row = {
            name: rng.choice(_COLUMN_VALUES[name])
            for name in feed.columns
            if name != feed.time_column
        }
        row |= {
            feed.time_column: datetime.combine(day, rng.choice(_TIMES)),
            "uniq_id": f"k{rng.randrange(900)}",
        }
        for key in sorted({"customer_id", "item_id"} & set(row)):
            if report_date and rng.random() < 0.2:
                row[key] = rng.randrange(100, 104)
        row = {
            name: None if rng.random() < null_share else value
            for name, value in row.items()
        }
        rows += [{**row, "id": row_id, "report_date": report_date}] * rng.choice(
            [1] * 15 + [2]
        )
    return rows


def _generate_archive(rng: Random) -> dict[str, list[dict]]:
    responses, files = [], []
    for request_id, report_date in enumerate([None] * 6 + _REPORT_DATES * 2):
        timestamp = datetime(2024, 2, 1) + timedelta(days=request_id)
        paths = {}
        for feed in FEEDS:
            table_name = feed.increment_name if report_date else feed.name
            path = f"reports/r {request_id}+%/{table_name}.csv"
            paths[table_name] = rng.choice([path] * 25 + [None, "reports/lost.csv"])
            files.append(
                {
                    "file_path": path,
                    "stored_at": timestamp,
                    "file_text": _generate_csv_text(rng, feed, report_date),
                }
            )
        bodies = rng.choices(_UNSUCCESSFUL_RESPONSES, k=rng.choice([0, 0, 1, 2, 8]))
        bodies.append(
            json.dumps(
                {"data": {"s3_path": paths, "status": "x"}, "status": "SUCCESS"},
                indent=1,
            )
        )
        request = {
            "request_id": request_id,
            "report_date": report_date,
            "received_at": timestamp,
        }
        responses += [
            {**request, "attempt": attempt, "body": body}
            for attempt, body in enumerate(bodies, 1)
        ]
    files.append(
        {
            "file_path": "reports/blank/user_activity_log.csv",
            "stored_at": timestamp,
            "file_text": "",
        }
    )
    files.append(
        {
            "file_path": "reports/other/notes.csv",
            "stored_at": timestamp,
            "file_text": "a,b\n1\n",
        }
    )
    return {"report_responses": responses, "extract_files": files}


def _generate_csv_text(rng: Random, feed: Feed, report_date: date | None) -> str:
    header = [
        name for name in feed.delivered_columns if rng.random() > 0.1
    ] + rng.choice([[], [], ["note"]])
    rng.shuffle(header)
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(header)
    for row in _generate_extract(rng, feed, report_date, rng.choice([0, 20, 30])):
        fields = [
            rng.choice(["", "NA", "null"]) if row.get(name) is None else str(row[name])
            for name in header
        ]
        if rng.random() < 0.1:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_VALUES)
        writer.writerow(rng.choice([fields] * 20 + [fields[1:], [*fields, ""]]))
        buffer.write(rng.choice([""] * 10 + [line_ending]))
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )
