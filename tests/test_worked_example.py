"""Test queries against hand-computed results for two small, fictional businesses."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support.tables import date, collect_rows, time, write_dataset
from tillwise.catalog import get_entry_points
from tillwise.jobs import kitchen, reports
from tillwise.plans.delivery import queries as delivery
from tillwise.plans.delivery.pricing import PriceList, cast_to_double
from tillwise.plans.restaurant.points import PointsScheme
from tillwise.sources import schemas
from tillwise.sources.dataset import Dataset

# The restaurant's tables: sales, menu and members.
SALES = [
    ("A", date("2021-01-01"), 1),
    ("A", date("2021-01-01"), 2),
    ("A", date("2021-01-07"), 2),
    ("A", date("2021-01-10"), 3),
    ("A", date("2021-01-11"), 3),
    ("A", date("2021-01-11"), 3),
    ("B", date("2021-01-01"), 2),
    ("B", date("2021-01-02"), 2),
    ("B", date("2021-01-04"), 1),
    ("B", date("2021-01-11"), 1),
    ("B", date("2021-01-16"), 3),
    ("B", date("2021-02-01"), 3),
    ("C", date("2021-01-01"), 3),
    ("C", date("2021-01-01"), 3),
    ("C", date("2021-01-07"), 3),
]
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", date("2021-01-07")), ("B", date("2021-01-09"))]

# The delivery service's tables: runners, order lines, runs, pizzas, recipes and toppings.
RUNNERS = [
    (1, date("2021-01-01")),
    (2, date("2021-01-03")),
    (3, date("2021-01-08")),
    (4, date("2021-01-15")),
]
LINES = [
    (1, 101, 1, "", "", time("2020-01-01 18:05:02")),
    (2, 101, 1, "", "", time("2020-01-01 19:00:52")),
    (3, 102, 1, "", "", time("2020-01-02 23:51:23")),
    (3, 102, 2, "", None, time("2020-01-02 23:51:23")),
    (4, 103, 1, "4", "", time("2020-01-04 13:23:46")),
    (4, 103, 1, "4", "", time("2020-01-04 13:23:46")),
    (4, 103, 2, "4", "", time("2020-01-04 13:23:46")),
    (5, 104, 1, "null", "1", time("2020-01-08 21:00:29")),
    (6, 101, 2, "null", "null", time("2020-01-08 21:03:13")),
    (7, 105, 2, "null", "1", time("2020-01-08 21:20:29")),
    (8, 102, 1, "null", "null", time("2020-01-09 23:54:33")),
    (9, 103, 1, "4", "1, 5", time("2020-01-10 11:22:59")),
    (10, 104, 1, "null", "null", time("2020-01-11 18:34:49")),
    (10, 104, 1, "2, 6", "1, 4", time("2020-01-11 18:34:49")),
]
RUNS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
PIZZAS = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
TOPPINGS = [
    (1, "Bacon"),
    (2, "BBQ Sauce"),
    (3, "Beef"),
    (4, "Cheese"),
    (5, "Chicken"),
    (6, "Mushrooms"),
    (7, "Onions"),
    (8, "Pepperoni"),
    (9, "Peppers"),
    (10, "Salami"),
    (11, "Tomatoes"),
    (12, "Tomato Sauce"),
]

EXPECTED_RESTAURANT_RESULTS = {
    "customer_spend": [("A", 76), ("B", 74), ("C", 36)],
    "customer_visit_days": [("A", 4), ("B", 6), ("C", 2)],
    "first_purchase": [("A", "sushi"), ("B", "curry"), ("C", "ramen")],
    "top_product": [("ramen", 8)],
    "top_product_buyers": [("A", 3), ("B", 2), ("C", 3)],
    "favourite_products": [("A", 3), ("B", 1), ("B", 2), ("B", 3), ("C", 3)],
    "first_member_purchase": [("A", "curry"), ("B", "sushi")],
    "last_premember_purchases": [("A", "curry"), ("A", "sushi"), ("B", "sushi")],
    "last_premember_purchase_one": [
        ("A", date("2021-01-07"), date("2021-01-01"), 1, "sushi", 10),
        ("B", date("2021-01-09"), date("2021-01-04"), 1, "sushi", 10),
    ],
    "premember_totals": [("A", 2, 25), ("B", 3, 40)],
    "loyalty_points": [("A", 860), ("B", 940), ("C", 360)],
    "legacy_promo_points": [("A", 1850), ("B", 940)],
    "member_statement": [("A", 1370), ("B", 820)],
}

EXPECTED_DELIVERY_RESULTS = {
    "order_metrics_report": [(14, 10, 9, 8, 12, 3)],
    "runner_deliveries": [(1, 4), (2, 3), (3, 1)],
    "delivered_by_type": [("Meatlovers", 9), ("Vegetarian", 3)],
    "both_changes_by_rule": [(1, 1)],
    "hour_of_day_volume": [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)],
    "weekday_volume": [
        ("friday   ", 1),
        ("saturday ", 5),
        ("thursday ", 3),
        ("wednesday", 5),
    ],
    "weekly_signups": [("01", 2), ("02", 1), ("03", 1)],
    "legacy_pickup_delay": [(1, 92 / 6), (2, 23.4), (3, 10)],
    "pickup_delay": [(1, 14), (2, 59 / 3), (3, 10)],
    "prep_time_by_size": [(1, 12, 12), (2, 18, 18), (3, 29, 29)],
    "customer_delivery_averages": [
        (101, 29.5, 20),
        (102, 17.5, 18.4),
        (103, 40, 23.4),
        (104, 12.5, 10),
        (105, 25, 25),
    ],
    "duration_range": [(10, 40, 30)],
    "runner_success_rate": [(1, 4, 4, 100), (2, 4, 3, 75), (3, 2, 1, 50)],
    "max_recipe_length": [(8,)],
    "top_extra": [("Bacon", 4)],
    "top_exclusion": [("Cheese", 4)],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    tables = {
        schemas.SALES: SALES,
        schemas.MENU: MENU,
        schemas.MEMBERS: MEMBERS,
        schemas.RUNNERS: RUNNERS,
        schemas.ORDER_LINES: LINES,
        schemas.RUNS: RUNS,
        schemas.RATINGS: [(4, 2, 3)],
        schemas.PIZZA_NAMES: PIZZAS,
        schemas.RECIPES: RECIPES,
        schemas.TOPPINGS: TOPPINGS,
    }
    return write_dataset(tmp_path_factory.mktemp("example"), tables)


@pytest.fixture(scope="module")
def restaurant_report(spark, data):
    output = Dataset.for_output(spark)
    reports.loyalty_report(
        spark, data, output.folder, bonus_dish="sushi", excluded_customer="C"
    )
    return output


@pytest.mark.parametrize("name", EXPECTED_RESTAURANT_RESULTS)
def test_restaurant_query_returns_expected_rows(restaurant_report, name):
    assert (
        sorted(collect_rows(restaurant_report.read(name)))
        == EXPECTED_RESTAURANT_RESULTS[name]
    )


@pytest.mark.parametrize("name", EXPECTED_DELIVERY_RESULTS)
def test_delivery_query_returns_expected_rows(spark, data, name):
    assert (
        sorted(collect_rows(get_entry_points()[name](spark, data)))
        == EXPECTED_DELIVERY_RESULTS[name]
    )


@pytest.mark.parametrize(
    ("name", "options", "answer"),
    [
        (
            "loyalty_points",
            {"bonus_dish": "ramen"},
            [("A", 1120), ("B", 980), ("C", 720)],
        ),
        (
            "member_statement",
            {
                "as_of": date("2021-01-10"),
                "scheme": PointsScheme(1, multiplier=3, promo_days=1),
            },
            [("A", 82), ("B", 40)],
        ),
        (
            "points_after_lapses",
            {"as_of": date("2021-01-16"), "lapse_days": 5},
            [("A", 250, 510), ("B", 400, 220), ("C", 360, 0)],
        ),
        ("member_visit_spend", {}, [(1, 2, 25), (2, 2, 24), (3, 2, 36)]),
        ("revenue_with_extras", {"prices": PriceList(extra_fee=5)}, [(140,)]),
        ("total_profit", {"prices": PriceList(pay_per_km=Decimal(1))}, [(-25.2,)]),
    ],
)
def test_business_rules_are_configurable(spark, data, name, options, answer):
    assert (
        sorted(collect_rows(get_entry_points()[name](spark, data, **options))) == answer
    )


def test_only_legacy_rule_counts_null_list_as_modified(spark, data):
    def collect_counts(query):
        return sorted(
            collect_rows(
                query(spark, data).filter("customer_id = 102").drop("customer_id")
            )
        )

    assert collect_counts(delivery.legacy_modified_item_counts) == [
        ("modified", 1),
        ("unmodified", 2),
    ]
    assert collect_counts(delivery.modified_item_counts) == [("unmodified", 3)]


def test_delivery_speed_rounds_half_up(spark, data):
    speeds = collect_rows(delivery.delivery_speed(spark, data).orderBy("order_id"))
    assert [speed for _, _, speed in speeds] == [
        0.63,
        0.74,
        0.67,
        0.59,
        0.67,
        1,
        1.56,
        1,
    ]


def test_formats_line_with_exclusions_and_extras(spark, data):
    description = "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"
    ingredients = "Meatlovers: 2xBacon , Beef , 2xCheese , Chicken , Pepperoni , Salami"
    assert (10, description) in collect_rows(delivery.line_descriptions(spark, data))
    assert (10, 104, ingredients) in collect_rows(
        delivery.line_ingredient_lists(spark, data)
    )


def test_ingredient_usage(spark, data):
    usage = dict(collect_rows(kitchen.ingredient_usage(spark, data)))
    assert [usage[name] for _, name in TOPPINGS] == [
        12,
        8,
        9,
        10,
        9,
        11,
        3,
        9,
        3,
        9,
        3,
        3,
    ]


def test_delivery_details(spark, data):
    order_time = time("2020-01-04 13:23:46")
    pickup_time = time("2020-01-04 13:53:03")
    deliveries = collect_rows(delivery.delivery_details(spark, data))
    assert len(deliveries) == 8
    assert (103, 4, 2, 3, order_time, pickup_time, 29, 40, 23.4, 0.59, 3) in deliveries


def test_revenue_and_profit(spark, data, output):
    prices = PriceList(premium_pizza_name="Meatlovers")
    totals = reports.revenue_and_profit_report(
        spark, data, output.folder, prices=prices
    )
    profits = sorted(
        collect_rows(cast_to_double(output.read("order_profit"), "profit"))
    )
    assert collect_rows(totals) == [(138, 142, 143, 94.44)]
    assert [profit for _, profit in profits] == [6, 6, 17.98, 26.98, 9, 2.5, 4.98, 21]
