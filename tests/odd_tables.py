"""Generate a small warehouse with nulls, duplicates, late-arriving rows, invalid dates and edge-case strings.

All data is synthetic, including the malformed payloads and log records.
"""

import json
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from cohortspark.functions.dates import to_day_key
from cohortspark.plans.logs import ITEM_FLOW_HEADER
from tests.support import csv_record, write_table

# Skewed key: a third of all rows belong to this account.
BOT_USER_ID = 7001
USERS = [None, -5, *range(7002, 7062)]
INVALID_DAY_KEYS = [
    None,
    0,
    -20250301,
    20250431,
    20250229,
    20251301,
    20250700,
    202508011,
    2025091,
]
COUNTRIES = ["泰国", "泰国", "美国", "菲律宾", " 泰国", "", None, "\U0001f3dd", "Ａ"]
EVENT_NAMES = [
    "login",
    "item_use",
    "gacha",
    "gift",
    "Gift ",
    "登录",
    "",
    " \t",
    "　",
    None,
]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "tab\there",
    "two\nlines",
    '\n"\n,\n',
    "back\\slash\\",
    "\U0001f600 泰国",
    "k.z*(9)",
    '{"item_id":"IT-7","qty":2,"to":"7002"}',
    '{"item_id":"IT-71","qty":5}',
    '{"item_id":"IT-7","qt',
    "x" * 5000 + "IT-7",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "31%",
    "0,31",
    "1d",
    "0x10",
    "\t1",
]
TICKET_IDS = [
    "7001",
    "7001",
    " 7001",
    "7002",
    "700",
    "IT-7",
    "it-7",
    "泰国",
    'y "hi',
    '"',
    "a,b",
]
TICKET_IDS += ["k.z*(9)", "o\nl", "gift,gift", "nowhere", "", None]


def write_edge_case_tables(output_dir: Path) -> str:
    generators = {
        "game_events": _generate_events,
        "daily_user_info": _generate_statuses,
        "user_active": _generate_activity,
        "user_reg": _generate_registrations,
        "ltv_input": _generate_cohort_sheets,
        "mau_input": _generate_monthly_sheets,
        "log_files": _generate_log_files,
        "log_records": _generate_log_records,
        "search_ids": _generate_search_ids,
        "envelopes": _generate_envelopes,
    }
    for name, generate_rows in generators.items():
        random = Random(name)
        rows = list(generate_rows(random))
        random.shuffle(rows)
        for part in range(2):
            write_table(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::2],
            )
    return str(output_dir)


def _first_day(user_id: int | None) -> date:
    return date(2024, 12, 20) + timedelta(
        Random(str(user_id)).randrange(415) if user_id != BOT_USER_ID else 99
    )


def _random_visit(random: Random) -> tuple[int | None, date]:
    user_id = BOT_USER_ID if random.random() < 1 / 3 else random.choice(USERS)
    day_offset = random.choice(
        [-2, 0, 0, 1, 1, 3, 7, 14, 30, 31, 60, 61, 89, 90, random.randrange(300)]
    )
    return user_id, min(_first_day(user_id) + timedelta(day_offset), date(2026, 2, 3))


def _make_load_row(random: Random, user_id: int | None, day: date) -> dict:
    load_delay = timedelta(random.choice([1, 1, 1, 2, 36, 66, 120]))
    return {
        "user_id": user_id,
        "day_key": (
            random.choice(INVALID_DAY_KEYS)
            if random.random() < 0.1
            else to_day_key(day)
        ),
        "loaded_at": datetime.combine(
            day + load_delay, time(random.choice([0, 8, 23]))
        ),
    }


def _generate_activity(random: Random) -> Iterator[dict]:
    for _ in range(900):
        yield _make_load_row(random, *_random_visit(random))


def _generate_statuses(random: Random) -> Iterator[dict]:
    for row in _generate_activity(random):
        yield row | {
            "user_type": random.choice(
                ["nuu", "ruu", "ouu", "ouu", "ouu", "NUU", "ouu ", None]
            ),
            "app_id": random.choice([7101, 7101, 7101, 7101, 7102, None]),
            "is_water": random.choice([*["不是水"] * 9, "是水", "不是水 ", None]),
        }


def _generate_registrations(random: Random) -> Iterator[dict]:
    for user_id in [
        *USERS[:-8],
        *random.choices(USERS[:-8], k=40),
        *[BOT_USER_ID] * 45,
    ]:
        day = _first_day(user_id) + timedelta(random.choice([0, 0, 0, 2, 40]))
        yield _make_load_row(random, user_id, day) | {
            "country_name": random.choice(COUNTRIES)
        }


def _generate_events(random: Random) -> Iterator[dict]:
    for event_id in range(700):
        user_id, day = _random_visit(random)
        amount = random.choice([None, None, "0.00", "0.99", "4.99", "-4.99", "999.00"])
        event_time = datetime.combine(
            day, time(2, 30, 0, random.choice([0, 120_000, 999_999]))
        )
        event = {
            "event_id": event_id,
            "user_id": user_id,
            "event_name": random.choice(EVENT_NAMES),
            "event_time": random.choice([event_time, event_time, None]),
            "part_date": day,
            "amount": amount and Decimal(amount),
            "peer_id": (
                (user_id or 0) + random.randrange(4) if random.random() < 0.4 else None
            ),
            "props": random.choice([*EDGE_CASE_STRINGS, None]),
            "received_at": event_time + timedelta(random.choice([0, 0, 0, 1, 70])),
        }
        yield from [event] * random.choice([1, 1, 1, 2, 5])


def _format_numeric_cell(random: Random, value: float) -> str | None:
    if random.random() < 0.15:
        return random.choice(INVALID_NUMBERS)
    return random.choice(["{:.4f}", " {:.3f} ", "{:+.3f}", "{:.3e}"]).format(value)


def _generate_cohort_sheets(random: Random) -> Iterator[dict]:
    # Per cohort: day numbers, power-law retention coefficient and exponent, and maximum ARPU.
    cohort_specs = [
        (range(1, 61), 0.5, -0.4, 9),
        (range(1, 41), 0.1, 0.3, 0),
        (range(1, 21), 0.0, -1.0, 3),
        ([1, 2, 2, 2], 0.4, -0.5, 1),
        ([2, 4], 0.4, -0.5, -2),
        ([1], 0.4, -0.5, 200),
        ([], 0.4, -0.5, 1),
        (random.choices(range(1, 35), k=70), 0.6, -0.8, 30),
    ]
    for cohort_id, (days, coefficient, exponent, max_arpu) in enumerate(cohort_specs):
        formatted_days = [
            (random.choice(["{}", " {} ", "{}.7", "+{}e0"]).format(n), n) for n in days
        ]
        formatted_days += [
            (text, 5)
            for text in random.sample([*INVALID_NUMBERS, "0", "0.5", "-3", "3e9"], 5)
        ]
        for row_index, (text, day) in enumerate(formatted_days):
            retention = (
                coefficient * max(day - 1, 1) ** exponent * random.uniform(0.9, 1.1)
            )
            yield {
                "row_id": cohort_id * 1000 + row_index,
                "cohort_id": cohort_id,
                "num_day": text,
                "actual_rr": _format_numeric_cell(random, retention),
                "actual_arpu": _format_numeric_cell(
                    random, max_arpu * random.uniform(-0.1, 1)
                ),
                "note": random.choice([None, None, *EDGE_CASE_STRINGS[:11]]),
            }


def _generate_monthly_sheets(random: Random) -> Iterator[dict]:
    invalid_dates = [
        None,
        "",
        "2025-02-30",
        "2025-13",
        "202503",
        "2025/03",
        "2025-3-1",
        "2025-03/01",
    ]
    for segment_id, n_months in enumerate([0, 1, 3, 6, 7, 9, 40]):
        month_ends = [
            date(2024, random.randint(2, 12), 1) - timedelta(1) for _ in range(n_months)
        ]
        date_formats = ["%Y-%m-%d", "%Y/%m/%d", "%Y-%m", " %Y-%m-%d "]
        dates = [day.strftime(random.choice(date_formats)) for day in month_ends]
        for row_index, text in enumerate(dates + random.sample(invalid_dates, 3)):
            row = {"row_id": segment_id * 1000 + row_index, "segment_id": segment_id}
            for user_type in ("nuu", "ouu", "ruu"):
                row[user_type] = _format_numeric_cell(
                    random, random.randrange(-10, 900)
                )
                row[f"{user_type}_retention_rate"] = _format_numeric_cell(
                    random, random.uniform(0, 1.2)
                )
            yield row | {
                "data_date": text,
                "note": random.choice([None, *EDGE_CASE_STRINGS[:11]]),
            }


def _generate_log_files(random: Random) -> Iterator[dict]:
    files = [
        ("a/items.csv", 3, "﻿" + ITEM_FLOW_HEADER),
        ("b c/items.csv", 3, ITEM_FLOW_HEADER),
        (
            "b c/trade [old] 100%.CSV",
            1,
            '﻿id,id,Event_Name,"note, ""free""\ntext",A_TYP',
        ),
        ("a/plain.csv.tmp", 9, "uid,action,公会"),
        ("a/single.txt", 2, "account"),
        ("a/no records.csv", 2, "﻿x,y"),
    ]
    for file_id, (path, day, header) in enumerate(files):
        modified_at = datetime(2026, 1, day)
        yield {
            "file_id": file_id,
            "file_path": path,
            "modified_at": modified_at,
            "header_line": header,
        }


def _generate_log_records(random: Random) -> Iterator[dict]:
    cell_values = [
        *EDGE_CASE_STRINGS,
        *filter(None, EVENT_NAMES),
        "17001",
        "TRUE",
        " -3 ",
        "2.5e3",
        "9" * 20,
    ]
    for record_id in range(400):
        n_extra_cells = random.choice([0, 1, 2, 4, 9, 9, 9, 10, 30])
        cells = [
            str(random.choice(USERS[1:])),
            *random.choices(cell_values, k=n_extra_cells),
        ]
        text = "" if random.random() < 0.05 else csv_record(cells)
        yield {
            "record_id": record_id * 3,
            "file_id": random.randrange(5),
            "record_text": text,
        }


def _generate_search_ids(random: Random) -> Iterator[dict]:
    watchlist = [*TICKET_IDS, *map(str, range(6950, 7050))]
    entries = [("ticket", t) for t in TICKET_IDS] + [
        ("watchlist", t) for t in watchlist
    ]
    for entry_id, (list_name, target_id) in enumerate(entries):
        yield {"entry_id": entry_id, "list_name": list_name, "target_id": target_id}


def _generate_envelopes(random: Random) -> Iterator[dict]:
    column_names = [
        "#user_id",
        "#user_id",
        "#event_name",
        "$part_date",
        "amount",
        "备注",
    ]
    values = [
        7,
        "7002",
        2.5,
        "1.005",
        -0.125,
        True,
        None,
        "2025-02-28",
        "2025-02-30",
        "登录",
        "",
    ]
    values += ['q"\n', [1, "a"], {"k": 1}, "9" * 20, 10**11]
    for response_id in range(200):
        rows = [
            random.choices(values, k=random.randrange(7))
            for _ in range(random.randrange(4))
        ]
        body = {
            random.choice(["rows", "result"]): random.choice(
                [[], None, "[[1]]", {"a": [1]}]
            ),
            random.choice(["header", "columns"]): random.choice([[], None, "#user_id"]),
            random.choice(["rows", "result", "results", "list"]): [
                *rows,
                random.choice(values),
            ],
            random.choice(["header", "columns", "headers", "titles"]): random.sample(
                column_names, 4
            ),
        }
        document = random.choice(
            [body, body, {"data": body}, body | {"data": None}, [body]]
        )
        payload = json.dumps(document, ensure_ascii=random.random() < 0.5)
        yield {
            "response_id": response_id,
            "fetch_id": random.choice([0, random.randrange(40)]),
            "http_status": random.choice([200] * 9 + [500]),
            "content_type": random.choice(
                [*["application/json", "text/JSON"] * 4, "html", None]
            ),
            "payload": random.choice(
                [*[payload] * 12, payload[:-1], payload + "x", "", None, "<html>"]
            ),
        }
