"""Generate small, fully synthetic test tables with many edge-case values.

Keys are drawn from small pools to force collisions; load times fall on and around the cutoff dates.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_archive_rows, make_load_time, load

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1

LOAD_TIMES = [
    make_load_time(1, 1),
    make_load_time(4, 1) - timedelta(microseconds=1),
    make_load_time(4, 1),
    make_load_time(5, 9, 3, 250_000),
    make_load_time(7, 1) - timedelta(microseconds=1),
    make_load_time(7, 1),
    make_load_time(12, 31, 23),
    make_load_time(1, 1).replace(year=2090),
]
FILE_NAMES = ["B.csv", "a.csv", "é.csv"]

CUSTOMER_IDS = [None, -1, 0, LONG_MAX, *range(1, 60)]
CUSTOMER_NUMBERS = [None, "", "  ", "cu1", " CU1", *(f"CU{n}" for n in range(45))]
FIRST_NAMES = [
    None,
    "",
    " ",
    "Ann",
    " ann ",
    "Anne",
    "Ánn",
    "\tAnn",
    "An",
    "A😀n",
    "Ann ",
]
LAST_NAMES = [
    None,
    "",
    "Lee",
    "LEE ",
    "Le",
    "Lee",
    "李",
    "x" * 700,
    "x" * 350 + "y" + "x" * 349,
]
PLAUSIBLE_BIRTHDAYS = [date(1924, 1, 1), date(2026, 2, 1)]
CODES = [None, "", "M", " m ", "S", "s", "F", "f ", "\tM", "R", "T", "n/a"]
PRODUCTS = ["", "p1", "P1 ", "Ü-9", *(f"P{n}" for n in range(12))]
CATEGORIES = ["AA-BB", "CC-DD", "A-B-C"]
CATEGORY_IDS = [None, "", "AA_BB", "CC_DD", "A_B_C", "aa_bb"]
DATE_CODES = [
    *(None, 0, -1, -2013010, 2013011, 201301011, INT_MAX, -INT_MAX - 1),
    *(20130229, 20131301, 20130100, 20130015, 20130431),
    *(20121231, 20130101, 20240229, 20240701, 20241231, 20260201, 20260202),
    *[20250101, 20250228, 20250301, 20250630, 20250701, 20250702, 20250801, 20251231]
    * 3,
]
AMOUNTS = [None, 0.0, -0.0, -5.5, 0.1, 1 / 3, *[10.0, 20.0, 20.004, 20.006, 99.99] * 6]
EXTREME_AMOUNTS = [math.nan, math.inf, -math.inf, 1e200]

VALUE_POOLS = {
    "crm_customers": {
        "cst_id": CUSTOMER_IDS,
        "cst_key": CUSTOMER_NUMBERS,
        "cst_firstname": FIRST_NAMES,
        "cst_lastname": LAST_NAMES,
        "cst_marital_status": CODES,
        "cst_gndr": CODES,
        "cst_create_date": [None, date(1, 1, 1), date(2024, 12, 31), date(2025, 1, 1)],
    },
    "crm_products": {
        "prd_id": [None, *range(25)],
        "prd_key": [
            None,
            "AA",
            *(f"{category}-{key}" for category in CATEGORIES for key in PRODUCTS),
        ],
        "prd_nm": [None, "", 'Bell, "brass"', "back\\slash", " Tyre "],
        "prd_cost": [None, 0, -3, 7, 12, INT_MAX],
        "prd_line": CODES,
        "prd_start_dt": [None, date(2001, 12, 31), date(2002, 1, 1), date(2025, 7, 1)],
        "prd_end_dt": [None, None, None, None, date(1999, 1, 1), date(2025, 6, 30)],
    },
    "crm_sales": {
        "sls_ord_num": [None, None, "", "o1", "O1 ", *(f"O{n}" for n in range(150))],
        "sls_prd_key": [None, "gone", *PRODUCTS],
        "sls_cust_id": [999, *CUSTOMER_IDS, *[1] * 30],
        "sls_order_dt": DATE_CODES,
        "sls_ship_dt": DATE_CODES,
        "sls_due_dt": DATE_CODES,
        "sls_sales": AMOUNTS * 2 + EXTREME_AMOUNTS,
        "sls_quantity": [None, 0, -2, 1, 1, 2, 2, INT_MAX],
        "sls_price": AMOUNTS + EXTREME_AMOUNTS,
    },
    "erp_customers": {
        "cid": [
            *CUSTOMER_NUMBERS,
            "AB",
            *(f"{prefix}CU{n}" for prefix in ("ERX", "ABC") for n in range(0, 45, 2)),
        ],
        "bdate": [None, date(1923, 12, 31), date(2026, 2, 2), *PLAUSIBLE_BIRTHDAYS * 4],
        "gen": [None, "", " male ", "F", "Female", "M\t", "Diverse"],
    },
    "erp_locations": {
        "cid": [None, "--", "C-U-1", "CU–2", *(f"CU-{n}" for n in range(50))],
        "cntry": [None, "", " ", "US", "USA", " US", "DE", "de", "Côte d'Ivoire"],
    },
    "erp_categories": {
        "id": CATEGORY_IDS,
        "cat": [None, "", "Bikes", "Bikes ", "Parts"],
        "subcat": [None, "Road", "Chains"],
        "maintenance": [None, "Yes", "yes", "No"],
    },
}
EVENT_VALUE_POOLS = {
    "event_id": [-LONG_MAX, 1],
    "ts": [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    ],
    "user_id": [None, *range(25)],
    "event_type": [None, "", " ", "view", " View ", "\tview", "a\r\nb", 'é,"'],
    "value": [None, 0.1, 1.0, 1e-300, 1.5e22, math.nan, -math.inf],
    "props": [None, "", '""', ' {"k": "a,\\b\\"} ', "line\nbreak", "#", "😀"],
}
ROWS_PER_LOAD = {"crm_sales": 60, "crm_customers": 16, "erp_categories": 2}

MALFORMED_VALUES = [
    *(
        "n/a",
        "12,50",
        " 7",
        "7 ",
        "+7",
        "007",
        "-0",
        "1e3",
        "1E-2",
        "1.5",
        "1d",
        "NaN",
        "1e999",
    ),
    *(
        "٣",
        "0x1F",
        str(INT_MAX + 1),
        str(LONG_MAX + 1),
        "2026-02-30",
        "2026-2-3",
        "2026-02-03T",
    ),
    *('"', '{"a":"b"}', "tab\there", "back\\", "😀", "null"),
]
EDGE_CASE_FILE_NAMES = ["A.csv", "_b.csv", "c d+%41.csv", "e[1]{x}*.csv", "f:é.csv"]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {feed: _generate_bronze_rows(rng, feed) for feed in VALUE_POOLS}
    tables["landing_lines"] = [
        line for feed in VALUE_POOLS for line in _files(rng, feed)
    ]
    tables["events"] = [
        {column: rng.choice(pool) for column, pool in EVENT_VALUE_POOLS.items()}
        for _ in range(600)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_record(rng: random.Random, feed: str) -> dict:
    return {column: rng.choice(pool) for column, pool in VALUE_POOLS[feed].items()}


def _generate_bronze_rows(rng: random.Random, feed: str) -> list[dict]:
    rows: list[dict] = []
    for loaded_at in LOAD_TIMES:
        for file_name in FILE_NAMES:
            row_count = rng.choice([1, rng.randint(1, 2 * ROWS_PER_LOAD.get(feed, 10))])
            records = [_generate_record(rng, feed) for _ in range(row_count)]
            redelivered_rows = rng.sample(rows, min(len(rows), row_count // 4))
            rows += load(records + redelivered_rows, loaded_at, file_name)
    return rows + rng.sample(rows, len(rows) // 10)


def _files(rng: random.Random, feed: str) -> list[dict]:
    files = {"z.csv": [",".join(VALUE_POOLS[feed])]}
    for file_name in EDGE_CASE_FILE_NAMES:
        header = list(VALUE_POOLS[feed])
        if file_name != "A.csv":
            header += rng.sample(["sls_channel", " Extra", "", "_c1", header[0]], 2)
            header = rng.sample(header, len(header) - rng.randint(0, 1))
        lines = [[rng.choice([column, column.upper()]) for column in header]]
        for _ in range(ROWS_PER_LOAD.get(feed, 10)):
            record = _generate_record(rng, feed)
            fields = [
                _to_csv_field(rng, record.get(column, "web, shop")) for column in header
            ]
            lines.append(
                rng.choice([fields] * 6 + [[], fields[:-1], [*fields, "", "more"]])
            )
        files[file_name] = [
            ",".join(_maybe_quote(rng, field) for field in line) for line in lines
        ]
    return make_archive_rows(feed, files)


def _to_csv_field(rng: random.Random, value) -> str:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_VALUES)
    return "" if value is None else str(value)


def _maybe_quote(rng: random.Random, text: str) -> str:
    if '"' in text or "," in text or rng.random() < 0.05:
        return '"' + text.replace('"', '""') + '"'
    return text
