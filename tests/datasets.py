"""Small source tables for tests. All rows, including their data quality issues, are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import make_order_line, product

CATALOGUE = {
    "product_category": [
        (1, "Bikes"),
        (2, "Accessories"),
        (3, None),
        (4, "Bikes"),
        (5, "bikes "),
        (6, ""),
    ],
    "product_subcategory": [
        (10, 1, "Road"),
        (20, 2, 'Bells, "loud"'),
        (30, 3, "Unnamed category"),
        (40, 4, None),
        (50, 5, "Lower case"),
        (60, 6, "Empty category name"),
        (70, None, "No category"),
        (80, 99, "Unknown category"),
    ],
    "territory": [
        (1, "North", "XA", "Inland"),
        (2, "South", "XB", "Coast"),
        (3, "South", "XC", "Coast"),
        (4, None, None, "Coast"),
        (5, 'Cape "Z", Жар', "", None),
        (6, "Without orders", "XD", "Polar"),
    ],
}

# Eleven order lines, few enough to calculate the expected results by hand.
HANDCRAFTED_TABLES = {
    **CATALOGUE,
    "product": [
        product(100, "Racer", 10),
        product(200, "Bell", 20),
        product(300, "Flyer"),
    ],
    "order_header": [
        (1, "2024-01-30 09:00", 10, 1),
        (2, "2024-01-31 23:59", 10, 2),
        (3, "2024-02-10 00:00", 11, None),
        (4, "2024-02-12 12:00", None, 1),
        (5, "2024-02-13 08:00", 12, 1),
    ],
    "order_detail": [
        make_order_line(1, 1, 100, 1000),
        make_order_line(1, 2, 200, 100, qty=2, price=50),
        make_order_line(2, 3, 100, 900, price=1000, discount=0.1),
        make_order_line(2, 4, 200, 50),
        make_order_line(2, 4, 200, 50),
        make_order_line(3, 5, 300, 0),
        make_order_line(3, 6, 200, 200, qty=4, price=50),
        make_order_line(4, 7, 200, 50),
        make_order_line(5, 8, 200, 0, qty=0, price=50),
        make_order_line(5, 9, None, None, qty=None, price=-5),
        make_order_line(99, 10, 999, 10),
    ],
}

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NULL",
    "Racer",
    "RACER",
    "Racers",
    ' Bell, "the loud one" ',
    "back\\slash\\",
    'ends with a quote"',
    '"',
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    "tab\tand\N{NO-BREAK SPACE}no-break",
    "Émoji 🚲 Ж",
    "#comment",
    "long " * 900,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables with many ties, duplicates, nulls and orphaned foreign keys."""
    choose = random.Random(seed).choice
    subcategories = [10, 10, 20, 20, 30, 40, 50, 60, 70, 80, 999, None]
    products = [
        product(
            i,
            name,
            choose(subcategories),
            choose(["H ", "h", " M", "", None]),
            choose(["Red", "", None]),
        )
        for i, name in enumerate(EDGE_CASE_NAMES, 1)
    ]
    days = [
        datetime(2023, 11, 20) + timedelta(days=choose(range(460))) for _ in range(70)
    ]
    customers = [None, 1, 1, 1, *range(2, 50)]
    territories = [1, 1, 2, 3, 4, 5, 77, None]
    headers = [
        (
            order_id,
            choose(days) + timedelta(hours=choose([0, 12, 23.999])),
            choose(customers),
            choose(territories),
        )
        for order_id in range(1, 161)
    ]
    lines = []
    for line_id in range(900):
        order_id, order_date, *_ = choose(
            [*headers[:-5], (1000, days[0]), (1001, days[1])]
        )
        quantity = choose([1, 1, 1, 1, 2, 2, 3, 51, 0, -1, None])
        price = choose(
            [Decimal(text) for text in ("0", "5", "5", "-5", "10", "19.9999", "2500.5")]
            + [None]
        )
        discount = choose(
            [Decimal("0"), Decimal("0"), Decimal("0.1"), Decimal("0.3333"), None]
        )
        computed = round(
            (price or Decimal(1)) * (1 - (discount or 0)) * (quantity or 1), 6
        )
        total = choose(
            [computed] * 8
            + [round(computed, 2), computed + Decimal("0.01"), computed + 1, 0, None]
        )
        modified_date = order_date + timedelta(days=choose([0, 0, 0, 1, 40, -2]))
        product_id = choose([1, 1, 1, 5, 5, 5, 5, None, 404, *range(2, len(products))])
        row = (
            order_id,
            choose([line_id] * 6 + [line_id // 2]),
            product_id,
            quantity,
            price,
            discount,
            total,
            modified_date,
        )
        lines += [row] * choose([1] * 8 + [2, 3])
    replies = [
        ("", 1, 422, '{"error": "empty"}'),
        ("racer", 1, 429, None),
        ("racer", 2, 202, '{"job_id": "job-1"}'),
        ("racers", 1, 200, '{"job_id": 7}'),
        ("null", 1, 500, '{"job_id": "job-2"}'),
        ("two\nlines", 1, 429, None),
    ]
    flags = [True, True, True, False, None]
    enrolments = [
        (i, choose([None, *days]), choose(flags), choose(flags[2:]))
        for i in range(1, 60)
    ]
    return {
        **CATALOGUE,
        "product": products,
        "order_header": headers,
        "order_detail": lines,
        "categorizer_reply": replies,
        "loyalty_enrolment": enrolments,
    }


def make_daily_series(
    *revenues: float, product_id: int = 100
) -> dict[str, list[tuple]]:
    """Generate one single-line order per day from 2024-03-01, with ``modified_date`` equal to the order date."""
    days = [
        datetime(2024, 3, 1) + timedelta(days=offset) for offset in range(len(revenues))
    ]
    return {
        **HANDCRAFTED_TABLES,
        "order_header": [(i, day, 10, 1) for i, day in enumerate(days)],
        "order_detail": [
            make_order_line(i, i, product_id, revenues[i], modified=day)
            for i, day in enumerate(days)
        ],
    }


def make_skewed_tables() -> dict[str, list]:
    """Generate skewed sales tables large enough for meaningful byte-size measurements.

    One hot product accounts for 10% of the lines, and a few lines have no matching product or order.
    """
    lines = []
    for line_id in range(40_000):
        product_id = line_id * 7919 % 503 or None if line_id % 10 else 7
        price = (product_id or 1) * 613 % 9000 / 4 + 1
        quantity = 1 + line_id % 3
        lines.append(
            make_order_line(
                line_id // 4,
                line_id,
                product_id,
                price * quantity,
                quantity,
                price,
                modified="2024-01-20",
            )
        )
    return {
        "product": [product(i, f"Bicycle part {i}", i % 4) for i in range(500)],
        "product_subcategory": [(i, i, f"Kind {i}") for i in range(3)],
        "product_category": [(i, f"Range {i}") for i in range(2)],
        "order_header": [
            (i, f"2024-01-{10 + i // 1000}", i * 31 % 9001, 1) for i in range(9990)
        ],
        "order_detail": lines,
    }
