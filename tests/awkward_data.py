"""Synthetic, deliberately corrupted input tables with rare edge cases that the schemas allow."""

import math
import random
from datetime import datetime, timedelta

from ordermill import schema
from tests.builders import HEADER, make_csv_line

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

_LABELS = [
    "",
    " ",
    "NA",
    "null",
    "\x1fA\x85",
    "a,b",
    'say "hi"',
    "back\\",
    "#1",
    "Ａ",
    "\U0001f4da",
]
_LABELS += ["two\nlines", "two\r\nlines", "two\rlines", "\u200b", "'", '"', "x" * 5000]

#: Maps each column to a pair of (typical values, edge-case values).
_VALUE_POOLS = {
    "order_date": (
        [
            f"{year}-{month:02d}-15"
            for year in (2021, 2022, 2023)
            for month in (1, 2, 3, 7, 11, 12)
        ],
        [
            None,
            "",
            "2023-02-30",
            "2023-1-5",
            " 2023-01-05",
            "2023-01-05\n",
            "2023-01-05 10:00",
        ]
        + [
            "0000-01-01",
            "0001-01-01",
            "1582-10-10",
            "2022-01-01",
            "2024-02-29",
            "9999-12-31",
        ],
    ),
    "product_id": ([7] * 20 + list(range(40)), [None, LARGEST, SMALLEST]),
    "product_category": (
        ["Gadgets", "Apparel", " Gadgets\u3000", "gadgets"],
        [None, *_LABELS],
    ),
    "price": (
        [9.99, 10.0, 10.0, 10.01, 1.015, 250.0],
        [None, math.nan, 0.0, -0.0, -1.0, 0.0001, 1e7],
    ),
    "discount_percent": (
        [0.0, 0.5, 10.0, 30.0, 33.333],
        [None, math.nan, -0.0, -1.0, 100.0, 100.01],
    ),
    "quantity_sold": ([1, 2, 3, 5, 6], [None, 0, -1, 100, 101, 10**6]),
    "customer_region": (["Europe", "Asia", "\tAsia", "ASIA"], [None, None, *_LABELS]),
    "payment_method": (["Card", "Cash"], [None, None, *_LABELS]),
    "rating": ([1.5, 2.0, 3.0, 4.0, 4.3], [None, math.nan, 0.0, 5.0, 5.01, -0.1]),
    "review_count": ([0, 5, 12, None], [-3, 10**12]),
    "discounted_price": ([9.0, 9.99, 10.0, 10.05], [None, math.nan, -1.0]),
    "total_revenue": (
        [10.0, 10.0, 20.0, 0.545, 19.99],
        [None, math.nan, 0.0, -5.0, 0.001, 12345678.91],
    ),
}

_NUMBER_TEXTS = [
    "3.0",
    "3.",
    "+3",
    "-0",
    "003",
    "3e2",
    "1.50E1",
    "25e-1",
    ".5",
    "1.5",
    " 3",
    "3d",
]
_NUMBER_TEXTS += [
    "0x10",
    "1_000",
    "٣",
    "Infinity",
    "1e999",
    "-",
    ".",
    '"7"',
    '"NA"',
    '""',
]
_ID_TEXTS = [str(LARGEST), str(SMALLEST), str(LARGEST + 1), f"{LARGEST}.0", "1" * 22]
_LABEL_TEXTS = [
    '"a,b"',
    '"27"" wide"',
    '27" wide',
    '"open',
    '""""',
    '"a"b',
    " NA",
    '"NA"',
    "a\\",
    "a\rb",
]
_EDGE_CASE_LINES = [
    "",
    " ",
    HEADER,
    "end of page",
    "," * 12,
    "," * 13,
    "5",
    '5,"2023',
    '"',
    "#5,x",
]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all four input tables."""
    rng = random.Random(seed)
    feed = _generate_orders(rng, count=400, ids=range(400, 900))
    return {
        "raw_orders": _generate_orders(rng, count=1200, ids=range(-20, 700)),
        "order_feed": feed + feed[:40] + feed[:1] * 200,
        "order_file_lines": _generate_file_lines(rng),
        "dashboard_views": _generate_views(rng),
    }


def _generate_orders(rng: random.Random, count: int, ids: range) -> list[dict]:
    order_ids = [*ids, None, None, LARGEST, SMALLEST]
    return [
        {
            "row_no": row_no,
            "order_id": 5 if rng.random() < 0.3 else rng.choice(order_ids),
            **{
                name: rng.choice(pools[rng.random() < 0.15])
                for name, pools in _VALUE_POOLS.items()
            },
            "extracted_at": datetime(2024, 4, 6) + timedelta(hours=rng.randrange(60)),
            "source_file": rng.choice(["a.csv", "A.csv", "", "b c.csv"]),
        }
        for row_no in rng.sample(range(-(10**12), 10**12), count)
    ]


def _generate_file_lines(rng: random.Random) -> list[dict]:
    numeric_columns = [
        name for name, dtype in schema.ORDER.items() if dtype != "string"
    ][1:]
    edge_case_fields = [
        (name, text) for name in numeric_columns for text in _NUMBER_TEXTS
    ]
    edge_case_fields += [("product_id", text) for text in _ID_TEXTS]
    edge_case_fields += [
        (name, text) for name in schema.LABEL_COLUMNS for text in _LABEL_TEXTS
    ]
    lines = [
        make_csv_line(rng.randrange(300), **{name: text})
        for name, text in edge_case_fields
    ]
    lines += _EDGE_CASE_LINES * 3
    rng.shuffle(lines)
    files = {
        "b.csv": [HEADER, *lines[::3]],
        "B 50%+é=[1].csv": [HEADER, *lines[1::3]],
        "no header.csv": [make_csv_line(1), *lines[2::3], make_csv_line(1)],
        "blank first.csv": ["", HEADER, make_csv_line(2)],
        "only header.csv": [HEADER],
        "only junk.csv": [HEADER, '"'],
        "_late.csv": [HEADER, make_csv_line(301), "junk"],
        ".b.csv": [HEADER, make_csv_line(1), make_csv_line(302)],
    }
    line_ids = iter(rng.sample(range(-(10**6), 10**6), sum(map(len, files.values()))))
    return [
        {"line_id": line_id, "file_name": name, "line_text": text}
        for name, file_lines in files.items()
        for line_id, text in zip(
            sorted(next(line_ids) for _ in file_lines), file_lines, strict=True
        )
    ]


def _generate_views(rng: random.Random) -> list[dict]:
    filter_values = {
        "pick_years": [2021, 2022, 2023, 2023, 1999],
        "pick_quarters": ["Q1", "Q3", "Q4", "Q4", "q1"],
        "pick_categories": ["Gadgets", "Gadgets", "Apparel", " Gadgets", ""],
        "pick_regions": ["Europe", "Asia", "Asia", ""],
        "pick_payments": ["Card", "Cash", "NA"],
    }
    return [
        {
            "view_id": view_id,
            **{
                name: rng.choice(
                    [None, None, [], rng.choices([*pool, None], k=rng.randint(1, 3))]
                )
                for name, pool in filter_values.items()
            },
        }
        for view_id in range(-2, 30)
    ]
