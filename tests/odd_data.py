"""Generators for a small extract covering the edge cases that the table constraints allow.

All data is synthetic, including the deliberately malformed payloads. It contains nulls in any nullable
column, orphaned foreign keys, duplicate rows, name collisions and numeric boundary values.
"""

from __future__ import annotations

import json
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from starweir.sources.tables import Table
from starweir.sources.warehouse_tables import FACTS, LARGE_DIMENSIONS, SMALL_DIMENSIONS
from tests.building import at_minute, make_poll, make_post, record

DAYS = [
    date(1900, 1, 1),
    date(2025, 6, 15),
    *(date(2025, 6, 14) - timedelta(days=n * n) for n in range(30)),
]
TEXTS = [
    "a",
    "A",
    "a ",
    "",
    "a b",
    "é",
    "é",
    "～",
    "\U0001f642",
    "7",
    "true",
    '{"id":1}',
]
VALUES_BY_TYPE = {
    "long": [*range(1, 13), 1, 1, 1, 1, -1, 2**63 - 1],
    "integer": [-3, 0, 1, 2, 5, 40, 2**31 - 1, -(2**31)],
    "string": TEXTS,
    "boolean": [True, False],
    "date": DAYS,
    "decimal": [
        Decimal(text)
        for text in ("0", "-2.5", "1.005", "0.0001", "19.99", "999999999999999.9999")
    ],
    "timestamp_ntz": [
        datetime.combine(day, time_of_day)
        for day in DAYS
        for time_of_day in (time(0), time(23, 59, 59))
    ],
}
VALUES_BY_COLUMN = {
    "calendar_year": [2023, 2024],
    "calendar_quarter": [1, 2],
    "month_number_of_year": [1, 4, 5],
    "scenario_name": ["Actual", "Budget", "Budget", "Actual", "actual"],
    "gender": ["F", "M", "f", "M ", ""],
    "birth_date": [
        date(year, 12, 31)
        for year in (1974, 1975, 1984, 1985, 1994, 1995, 1999, 2000, 2009, 2010)
    ],
    "product_category_key": [1, 2, 3],
    "sales_order_number": ["big"] * 30 + [f"order {n}" for n in range(90)],
    "order_quantity": [-2, 0, 1, 1, 3, 1000],
    "calls": list(range(50)),
    "total_operators": [3, 4],
}
NEVER_NULL = {"sales_order_number", "sales_order_line_number"}

MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "<html>",
    "null",
    "7",
    '"[]"',
    "{}",
    '{"id":1,"userId":1,"title":"t","body":"b"}',
    '[{"id":1,"userId":1,"title":"t","body":"b"}',
    '[{"id":1,"userId":1,"title":"t","body":"b"}] trailing',
    '[{"id":1,"userId":1,"title":"t","body":"b"}],[]',
    "[] []",
    "[]]",
    "[{'id':1}]",
]
EDGE_CASE_ELEMENTS = [
    "null",
    "3",
    '"text"',
    "[]",
    "{}",
    '{"id":"7","userId":7.0,"title":404,"body":null}',
    '{"id":true,"userId":9223372036854775808,"title":{"a":1},"body":["b"]}',
    '{"id":1e2,"userId":1,"title":"t","body":"b"}',
    '{"id":90,"userId":1,"title":false,"body":"b"}',
    '{"ID":91,"userid":1,"title":"t","body":"b","meta":{"id":91,"userId":1}}',
    '{"id":92,"userId":1,"title":"t","body":"b","id":"92"}',
    '{"id":"93","userId":1,"title":"first","body":"b","id":93,"title":"last"}',
    '{"\\u0069d":-9223372036854775808,"userId":-0,"title":"","body":"\\ud83d\\ude42\\n","a.b c":[{"":0.50}]}',
]


def generate_warehouse_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_row(table: Table) -> dict:
        return {
            name: rng.choice(
                VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[data_type.typeName()]
            )
            for name, data_type in table.columns.items()
            if name in NEVER_NULL or rng.random() > 0.1
        }

    def generate_dimension_rows(table: Table, key_column: str) -> list[dict]:
        rows = [
            {
                name: value
                for name, value in generate_row(table).items()
                if name not in table.key
            }
            for _ in range(11)
        ]
        return [
            {**attributes, key_column: surrogate_key}
            for surrogate_key, attributes in enumerate(rows, 1)
        ]

    tables = {
        table.name: generate_dimension_rows(table, table.key[0])
        for table in LARGE_DIMENSIONS
    }
    tables["dim_lookup"] = [
        {"dim_name": "Date", "member_key": 12, "calendar_year": 1999}
    ] + [
        {**member, "dim_name": table.name.removeprefix("dim_")}
        for table in SMALL_DIMENSIONS
        for member in generate_dimension_rows(table, "member_key")
    ]
    for fact in FACTS:
        rows = [generate_row(fact) for _ in range(400)]
        tables[fact.name] = rows + rng.sample(rows, 40)
    return tables


def generate_feed_tables(seed: int = 0, num_polls: int = 160) -> dict[str, list[dict]]:
    rng = Random(seed)

    def generate_post_json(post_id: int) -> str:
        title = "title" if rng.random() < 0.7 else rng.choice(TEXTS)
        post = record(
            post_id, title, rng.choice(["body"] * 9 + ["body "]), rng.randrange(3)
        )
        return json.dumps(
            post, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )

    def generate_payload(poll_index: int) -> str | None:
        if poll_index < len(MALFORMED_PAYLOADS):
            return MALFORMED_PAYLOADS[poll_index]
        elements = [
            generate_post_json(post_id)
            for post_id in [1, *rng.choices(range(2, 40), k=5)][: rng.randrange(7)]
        ]
        if poll_index < len(MALFORMED_PAYLOADS) + 2 * len(EDGE_CASE_ELEMENTS):
            elements.insert(
                rng.randint(0, len(elements)),
                EDGE_CASE_ELEMENTS[poll_index % len(EDGE_CASE_ELEMENTS)],
            )
        return f" [{','.join(elements)}]\n"

    fetch_outcomes = [
        {"http_status": status} for status in (None, 304, 399, 400, 503)
    ] + [{"fetch_error": ""}]
    polls = [
        make_poll(
            poll_id,
            generate_payload(poll_index),
            at=5 * rng.randrange(36) + rng.choice([0, 0, 1e-6 / 60]),
            url=rng.choice(["busy", "busy", "quiet", "Quiet", "quiet "]),
            **(rng.choice(fetch_outcomes) if poll_index > num_polls * 0.75 else {}),
        )
        for poll_index, poll_id in enumerate(rng.sample(range(1000), num_polls))
    ]
    polls += rng.sample(polls, num_polls // 8)
    rng.shuffle(polls)
    existing_posts = [
        make_post(
            post_id,
            is_deleted=post_id % 3 == 0,
            updated_at=rng.choice([None, at_minute(-9), at_minute(90)]),
        )
        for post_id in range(1, 60, 2)
    ]
    return {"api_polls": polls, "posts": existing_posts}
