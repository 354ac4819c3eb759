"""Declared table schemas. Columns are nullable, duplicates are allowed and no key is enforced."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SALES = "restaurant_sales"
MENU = "menu"
MEMBERS = "members"

ORDER_LINES = "customer_orders"
RUNS = "runner_orders"
RUNNERS = "runners"
RATINGS = "runner_rating"
PIZZA_NAMES = "pizza_names"
RECIPES = "pizza_recipes"
TOPPINGS = "pizza_toppings"

RAW_ROWS = "load_rows"
RUN_CHANGES = "runner_order_changes"

_ID = LongType()
_INT = IntegerType()
_STRING = StringType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_RUN_COLUMN_TYPES = {
    "order_id": _ID,
    "runner_id": _ID,
    "pickup_time": _STRING,
    "distance": _STRING,
    "duration": _STRING,
    "cancellation": _STRING,
}

SCHEMAS = {
    SALES: _build_schema(customer_id=_STRING, order_date=_DATE, product_id=_ID),
    MENU: _build_schema(product_id=_ID, product_name=_STRING, price=_INT),
    MEMBERS: _build_schema(customer_id=_STRING, join_date=_DATE),
    ORDER_LINES: _build_schema(
        order_id=_ID,
        customer_id=_ID,
        pizza_id=_ID,
        exclusions=_STRING,
        extras=_STRING,
        order_time=_TIMESTAMP,
    ),
    RUNS: _build_schema(**_RUN_COLUMN_TYPES),
    RUNNERS: _build_schema(runner_id=_ID, registration_date=_DATE),
    RATINGS: _build_schema(order_id=_ID, runner_id=_ID, rating=_INT),
    PIZZA_NAMES: _build_schema(pizza_id=_ID, pizza_name=_STRING),
    RECIPES: _build_schema(pizza_id=_ID, toppings=_STRING),
    TOPPINGS: _build_schema(topping_id=_ID, topping_name=_STRING),
    RAW_ROWS: _build_schema(
        row_id=_ID, batch_no=_INT, target=_STRING, fields=ArrayType(_STRING)
    ),
    RUN_CHANGES: _build_schema(
        change_id=_ID, changed_at=_TIMESTAMP, change_kind=_STRING, **_RUN_COLUMN_TYPES
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def find_schema_mismatches(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each mismatch between `actual_schema` and the declared schema.

    Extra columns are allowed, as are 32-bit IDs, which Spark widens to bigint on read.
    """
    mismatches = []
    for field in SCHEMAS[table]:
        if field.name not in actual_schema.names:
            mismatches.append(f"{table}.{field.name} is missing")
            continue
        actual_type = actual_schema[field.name].dataType.simpleString()
        expected_type = field.dataType.simpleString()
        if actual_type != expected_type and (actual_type, expected_type) != (
            "int",
            "bigint",
        ):
            mismatches.append(
                f"{table}.{field.name} is {actual_type}, not {expected_type}"
            )
    return mismatches
