"""A small dataset in which nearly every row is an edge case.

All values are synthetic, and the malformed text is intentional. Keys are drawn from small
ranges, so ties, duplicates and orphaned foreign keys are common.
"""

from __future__ import annotations

import datetime
import random

from tillwise.sources import schemas
from tillwise.sources.schemas import SCHEMAS

MAX_LONG = 2**63 - 1

CARD_IDS = [
    None,
    "",
    "a",
    "A",
    "A ",
    "é",
    "é",
    "Ａ",
    "🍕",
    *(f"c{n}" for n in range(12)),
]
ID_LISTS = [
    *[None, "", "null"] * 4,
    *[
        "NULL",
        " ",
        "1",
        "4",
        "4, 4",
        "1,2,3",
        " 2 , 5 ",
        ", 5",
        "3,",
        "#7",
        "0.5",
        "1.5, 2",
        "-4",
    ],
    *[
        "007",
        "1 2",
        "99",
        "6",
        "8",
        "8, 8",
        "8, 1",
        "9, 10, 2",
        "5, 1, 5, 11",
        "1\n",
        "٣",
        "4e0",
    ],
    *[
        str(MAX_LONG),
        str(MAX_LONG + 1),
        f"{'0' * 30}3",
        'no "crust", please',
        "a\r\nb\\",
        "très 🌶",
    ],
]
EDGE_CASE_PICKUPS = [
    *[None, "null"] * 5,
    *[
        "",
        "NULL",
        " null",
        "pending",
        "2021-02-30 10:00:00",
        "2021-03-14 24:00:00",
        "2021-03-14",
    ],
    *[
        "2021-03-14T02:30:00",
        "2021-3-14 02:30:00",
        " 2021-03-14 02:30:00",
        "2021-03-14 02:30:00\n",
    ],
    *[
        "2021-03-14 02:30:00.5",
        "0000-01-01 00:00:00",
        "2021-03-14 02:30:60",
        "1969-12-31 23:59:59",
    ],
]
DISTANCES = [
    *[
        None,
        "",
        "null",
        "n/a",
        "3,5 km",
        "4.2.1",
        "~6km",
        "1 2",
        ".",
        "\t5",
        "5\n",
        "1e3",
        "٣",
    ],
    *[
        "0km",
        "7 KM",
        "5.",
        ".5",
        "+2",
        "-3.335",
        "1.005",
        "11.7km",
        "20 km ",
        "km 8",
        "23.4",
    ],
    *["9999999999.99", "12345678901"],
]
DURATIONS = [
    *[
        None,
        "",
        "null",
        "unknown",
        "0",
        "20",
        "32 mins",
        "8.5 mins",
        "1h 05m",
        "-7",
        "040",
        "٣",
    ],
    *["15minutes", "40 MIN", "9" * 25],
]
BLANK_REASONS = [None, "", "null", " Null ", "  ", "NULL"]
REASONS = [*BLANK_REASONS, "Flat tyre", "flat tyre ", "étage? 🛵", "null\n"]
VALID_IDS = ["1", " 2 ", "+3", "-04", str(MAX_LONG), None]
RAW_VALUES_BY_TYPE = {
    "string": [None, "", "null", " x ", "a|b", "<NULL>", "1, 2"],
    "bigint": [*VALID_IDS * 6, "", "1.5", "12x", "\t1", "9" * 19],
    "int": [*["7", " -8", "2147483647", None] * 3, "2147483648", "null", "1e2"],
    "date": [
        *["2021-01-05", " 2020-02-29 ", None] * 5,
        "2021-02-29",
        "2021-1-5",
        "",
        "0000-01-01",
    ],
    "timestamp_ntz": [
        *["2021-03-14 02:30:00", " 2020-01-01 00:00:00 "] * 20,
        *EDGE_CASE_PICKUPS,
    ],
}

MENU = [
    (1, "ember roll", 17),
    (2, "Ember Roll", 21),
    (3, "stew", 9),
    (3, "stew", 9),
    (4, "tart", 5),
    (4, "ember roll", None),
    (4, "pie", 8),
    (4, "pie", 7),
    (5, None, 11),
    (6, "tea", None),
    (7, "water", 0),
    (8, None, 3),
    (8, "stew", 2**31 - 1),
    (20, "never sold", 4),
    (None, "dish of the day", 9),
]
PIZZA_NAMES = [
    (1, "Forge Feast"),
    (2, "Garden"),
    (2, "Autumn Garden"),
    (2, None),
    (4, "Forge Feast"),
    (4, "Anvil"),
    (5, "forge feast"),
    (5, "forge feast"),
    (6, None),
    (7, ""),
    (None, "Forge Feast"),
]
RECIPES = [
    (1, "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 99"),
    (2, "4,9"),
    (2, " 4 , 10,"),
    (4, "8"),
    (5, "99, 0.5"),
    (6, None),
    (7, ""),
    (8, "1"),
    (9, "6"),
    (None, "1, 2"),
]
TOPPINGS = [
    (1, "Basil"),
    (2, "BBQ dust"),
    (3, "anchovy"),
    (4, "Curd"),
    (4, "Curd"),
    (5, "Épice"),
    (6, None),
    (7, "basil"),
    (8, ""),
    (9, "Olive, black"),
    (10, "Olive, black"),
    (11, "Zest "),
    (11, "Aged zest"),
    (11, None),
    (MAX_LONG, "Gold leaf"),
    (None, "Nameless"),
]


class _RandomDataGenerator(random.Random):
    def key(self, upper_bound: int):
        """Return a nullable ID below `upper_bound`, skewed towards the hot key 1."""
        return self.choices([1, None, self.randrange(upper_bound)], [4, 1, 12])[0]

    def order_id(self):
        return (
            self.choice([-MAX_LONG - 1, MAX_LONG])
            if self.random() < 0.02
            else self.key(90)
        )

    def date(self):
        if self.random() < 0.08:
            return None
        start = self.choice([datetime.date(2020, 12, 26), datetime.date(2021, 1, 24)])
        return start + datetime.timedelta(days=self.randrange(14))

    def time(self) -> datetime.datetime:
        """Return a timestamp near the New York DST gap, or days to months after it."""
        return datetime.datetime(2021, 3, 14, 1, 30) + datetime.timedelta(
            days=self.choice([0, 0, 0, 1, 7, 14, 210]),
            minutes=self.choice([0, 45, 60, 75, 135]),
            seconds=self.choice([0, 0, 1, 59]),
        )

    def order_time(self):
        subsecond_offset = datetime.timedelta(
            microseconds=self.choice([0, 0, 0, 1, 999_999])
        )
        return None if self.random() < 0.08 else self.time() + subsecond_offset

    def run(self) -> tuple:
        pickup_time = (
            self.choice(EDGE_CASE_PICKUPS) if self.random() < 0.5 else str(self.time())
        )
        measures = self.choice(DISTANCES), self.choice(DURATIONS)
        return (
            self.order_id(),
            self.key(7),
            pickup_time,
            *measures,
            self.choice(REASONS),
        )

    def line(self) -> tuple:
        id_lists = self.choice(ID_LISTS), self.choice(ID_LISTS)
        return (
            self.order_id(),
            self.key(9),
            self.key(11),
            *id_lists,
            self.order_time(),
        )

    def raw_row(self, row_id: int) -> tuple:
        target_table = self.choice(list(SCHEMAS)[:10])
        fields = [
            self.choice(RAW_VALUES_BY_TYPE[field.dataType.simpleString()])
            for field in SCHEMAS[target_table]
        ]
        fields = self.choices(
            [fields, None, [], fields[1:], [*fields, "1"]], [16, 1, 1, 1, 1]
        )[0]
        target_table = self.choices(
            [target_table, None, target_table.title()], [20, 1, 1]
        )[0]
        return row_id, self.key(4), target_table, fields

    def change(self, change_id: int) -> tuple:
        operation = self.choices(
            ["upsert", "delete", "UPSERT", "hold", None], [8, 4, 1, 1, 1]
        )[0]
        return (change_id, self.order_time(), operation, *self.run())

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every declared table."""
    generator = _RandomDataGenerator(seed)
    sales = [
        (generator.choice(CARD_IDS), generator.date(), generator.key(11))
        for _ in range(260)
    ]
    sales += [
        ("no product", generator.date(), None),
        ("no price", None, 6),
        ("off menu", None, 10),
    ]
    members = [
        (generator.choice([*CARD_IDS[:16], "never came"]), generator.date())
        for _ in range(26)
    ]
    runs = [generator.run() for _ in range(130)]
    runs.append((2, 50, "2021-03-14 03:00:00", "1km", str(MAX_LONG), None))
    rating_values = [None, 0, 1, 2, 3, 4, 5, 5, 6]
    ratings = [
        (
            *generator.choice([generator.run(), *runs])[:2],
            generator.choice(rating_values),
        )
        for _ in range(120)
    ]
    ratings += [(*generator.run()[:2], 3) for _ in range(10)]
    return {
        schemas.SALES: generator.with_copies(sales),
        schemas.MENU: MENU,
        schemas.MEMBERS: generator.with_copies([*members, (CARD_IDS[-1], None)]),
        schemas.ORDER_LINES: generator.with_copies(
            [generator.line() for _ in range(260)]
        ),
        schemas.RUNS: generator.with_copies(runs),
        schemas.RUNNERS: generator.with_copies(
            [(generator.key(12), generator.date()) for _ in range(10)]
        ),
        schemas.RATINGS: generator.with_copies([*ratings, (5, 77, 4)]),
        schemas.PIZZA_NAMES: PIZZA_NAMES,
        schemas.RECIPES: RECIPES,
        schemas.TOPPINGS: TOPPINGS,
        schemas.RAW_ROWS: [generator.raw_row(row_id) for row_id in range(500)],
        schemas.RUN_CHANGES: generator.with_copies(
            [generator.change(change_id) for change_id in range(70)]
        ),
    }
