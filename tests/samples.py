"""Input tables for the tests. All rows are synthetic, and malformed values are intentional."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

from tests.support import NAN

# Small enough to compute the expected results by hand.
WORKED_EXAMPLE = {
    "stores": [
        (2, "on", "bar", "north"),
        (10, "off", "market", "south"),
        (3, "off", "market", None),  # null in a non-feature column
        (7, "kiosk", "airport", "east"),  # no transactions
    ],
    "products": [
        (100, "beer", "lager", "brand", 6),
        (20, "Wine", "red", "brand", 6),
        (30, None, "misc", "brand", 6),
    ],
    "store_transactions": [
        (2, 100, "2022-01-03", None, 2),  # Monday of week 1
        (2, 100, "2022-01-09 23:59:59", None, 4),  # Sunday of week 1
        (2, 100, "2022-01-10", None, 8),
        (2, 100, "2022-01-31", None, -2),  # a return, after a gap
        (2, 100, "2022-03-07", None, 4),
        (2, 100, "2022-10-09", None, 10),  # the last training day
        (2, 100, "2022-10-10", None, 12),
        (2, 100, "2022-01-01", None, 1),  # week 52
        (2, 100, "2022-12-31", None, 3),  # week 52 as well
        (2, 100, "2021-12-31 23:59:59.999999", None, 99),
        (2, 100, "2023-01-01", None, 99),
        (2, 100, None, None, 99),
        (10, 20, "2022-01-03", None, None),
        (10, 20, "2022-01-04", None, NAN),
        (10, 20, "2022-01-10", None, 2.5),
        (10, 30, "2022-01-10", None, 5),  # the product's only row
        (3, 20, "2022-01-03", None, 1),
        (3, 20, "2022-01-10", None, 3),
        (99, 100, "2022-01-03", None, 7),  # store id missing from the stores table
    ],
}

_EDGE_TIMES = [
    "2021-12-31 23:59:59.999999",
    "2022-01-01 00:00:00",
    "2022-01-02 23:59:59.999999",
    "2022-03-13 02:30:00",  # falls in the DST gap of the session time zone
    "2022-10-09 23:59:59.999999",
    "2022-10-10 00:00:00",
    "2022-12-31 23:59:59.999999",
    "2023-01-01 12:00:00",
    "2023-01-02 00:00:00",
    "2023-02-05 23:59:59.999999",
    "2023-02-06 00:00:00",
    "1969-12-28 08:00:00",
]
_TEXT_VARIANTS = ["Bar", "bar", "Bar ", "", "Café", "Café", "Ａ", "\U0001f37a", None]
_BAD_IDS = [None, "", "nan", "12.0", "1" * 19, "١٢", "-2", "2\n", "\t2", "1 0"]
_BAD_TIMES = [
    None,
    "",
    "29/12/2022",
    "2022-02-30",
    "2022-12-29 24:00:00",
    "1899-12-31",
    "2022-1-5",
]
_BAD_QUANTITIES = [
    None,
    "",
    "nan",
    "1,5",
    "1e3",
    "3 boxes",
    ".5",
    "5.",
    "+1",
    "1234567890",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, duplicates, ties, orphan ids and one hot key on a third of the rows."""
    rng = random.Random(seed)
    store_ids = [2, 10, 3, -4, 0, 900, 2**53 + 1, 51, 52, 53]
    product_ids = [100, 20, 30, 4, 55, 600, 7, 81, 82, 83, 84, 85, 86]

    def maybe_replace(value: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases or [None]) if rng.random() < 0.05 else value

    def make_timestamp(start: date = date(2021, 12, 20), days: int = 415) -> datetime:
        return datetime(*start.timetuple()[:3]) + timedelta(
            hours=rng.randrange(24 * days)
        )

    def make_pair() -> tuple:
        if rng.random() < 1 / 3:
            return 2, 100
        product = rng.choices(product_ids, range(len(product_ids), 0, -1))[0]
        return maybe_replace(rng.choice(store_ids), None, 77), maybe_replace(
            product, None, 999
        )

    def make_sale() -> tuple:
        sold_at = maybe_replace(
            make_timestamp(), *map(datetime.fromisoformat, _EDGE_TIMES)
        )
        booked_on = sold_at.date() + timedelta(
            days=rng.choice([0, 0, 0, 1, 7, 8, 60, -1])
        )
        quantity = maybe_replace(
            rng.choice([1, 1, 2, 3, 4, 8, 0.25, 0, -1, -6]), None, NAN, 64, 1e6, -0.0
        )
        revenue = maybe_replace(rng.choice([10.1, 20.2, 0.07, -30.3]), None, NAN)
        return (
            *make_pair(),
            maybe_replace(sold_at),
            maybe_replace(booked_on),
            quantity,
            revenue,
        )

    def make_feed_line(line_id: int) -> tuple:
        store, product = (
            maybe_replace(rng.choice([f"{i}", f" 00{i} "]), *_BAD_IDS)
            for i in make_pair()
        )
        sold_at = make_timestamp().strftime(
            rng.choice(["%Y-%m-%d", "%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M:%S"])
        )
        quantity = maybe_replace(
            rng.choice(["2", "-1", "0.75", " 12 "]), *_BAD_QUANTITIES
        )
        sent_at = maybe_replace(
            make_timestamp(date(2023, 1, 2), 30), None, datetime(2023, 1, 16)
        )
        return (
            line_id,
            sent_at,
            store,
            product,
            maybe_replace(sold_at, *_BAD_TIMES),
            quantity,
            "9.90",
            None,
        )

    def make_promotion(promotion_id: int) -> tuple:
        start = make_timestamp().date()
        end = maybe_replace(
            start + timedelta(days=rng.randrange(-3, 30)), None, date(9999, 12, 31)
        )
        return (
            promotion_id,
            *make_pair(),
            maybe_replace(start),
            end,
            maybe_replace(rng.choice([5, 20, 40]), None, -5),
        )

    def make_stock_count() -> tuple:
        counted_at = datetime(2022, 12, 30) + timedelta(days=rng.randrange(5))
        return (
            *make_pair(),
            maybe_replace(counted_at),
            maybe_replace(rng.choice([0, 1, 2.5, 40, -3]), None, NAN),
        )

    def make_weather_reading() -> tuple:
        values = [
            maybe_replace(rng.randrange(-50, 300) / 10, None, NAN) for _ in range(2)
        ]
        return (
            rng.choice(["north", "North", "south", None]),
            maybe_replace(make_timestamp().date()),
            *values,
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        return rng.sample(rows, len(rows))

    edge_case_sales = [
        (61, 100, "2022-05-02", None, 3, 0.1),  # a store's only row
        (2, 87, "2022-05-02", None, 3, 0.1),  # a product's only row
        (
            62,
            None,
            "2022-05-02",
            None,
            3,
            0.1,
        ),  # a store whose only row has a null product id
        (3, 88, "2022-12-01", None, -5, -1.0),  # a product with only returns
        (
            63,
            20,
            "2023-01-10",
            None,
            4,
            1.0,
        ),  # a store that opens during the forecast horizon
        *[
            (s, 89, "2022-12-20", None, 9, 5.0) for s in (2, 10, 3, 51, 52, 53, 900)
        ],  # tied across stores
        *[
            (10, 90, date(2022, 1, 4) + timedelta(weeks=w), None, 2, 1.0)
            for w in range(52)
        ],  # constant demand
    ]
    store_categories = [
        "market",
        "market",
        "market",
        *_TEXT_VARIANTS,
        "market",
        "airport",
        None,
    ]
    pack_sizes = [6, 12, 0, 1, None]
    towns = ["north", "south", "North", "north", "nowhere", None]
    holidays = [
        "2021-12-25",
        "2022-01-02",
        "2022-02-22",
        "2022-02-23",
        "2022-02-23",
        "2022-06-06",
        None,
    ]
    return {
        "store_transactions": add_duplicates([make_sale() for _ in range(2500)])
        + edge_case_sales,
        "stores": [
            (store, ["on", "off", "OFF"][i % 3], store_categories[i], towns[i % 6])
            for i, store in enumerate([*store_ids, 61, 62, 63, 64, 65])
        ],
        "products": [
            (
                product,
                _TEXT_VARIANTS[i % 9],
                'a;"b"\nc',
                "brand" if i != 6 else None,
                pack_sizes[i % 5],
            )
            for i, product in enumerate([*product_ids, 87, 88, 89, 90, 91])
        ],
        "transaction_feed": add_duplicates(
            [make_feed_line(line_id) for line_id in range(600)]
        ),
        "promotions": add_duplicates(
            [make_promotion(promotion_id) for promotion_id in range(150)]
        ),
        "stock_counts": add_duplicates([make_stock_count() for _ in range(400)]),
        "weather_readings": add_duplicates(
            [make_weather_reading() for _ in range(400)]
        ),
        "holidays": [
            (day, "feast", "public") for day in [*holidays, "2022-12-23", "2023-01-18"]
        ],
    }


def generate_known_signal_tables() -> dict[str, list[tuple]]:
    """Generate ten stores and ten products whose demand is a known function of store, product and season."""
    ids = range(1, 11)
    return {
        "stores": [(i, "on", f"kind {i % 3}", "town") for i in ids],
        "products": [(i, f"category {i % 4}", "text", "brand", 6) for i in ids],
        "store_transactions": [
            (
                s,
                p,
                date.fromisocalendar(2022, w, 3),
                None,
                10 + s * p + 5 * math.sin(2 * math.pi * w / 52),
            )
            for s in ids
            for p in ids
            for w in range(1, 53)
        ],
    }
