"""Schemas for the billing extracts and their change feeds.

Columns known to contain malformed values are declared as strings, so that invalid values reach
the cleaning step, where their rows can be quarantined.
"""

from collections.abc import Mapping

from runrate.functions.money import MONEY

Columns = Mapping[str, str]

# The business columns of each kind of extract, with their Spark types.
EXTRACT_SCHEMAS: Mapping[str, Columns] = {
    "orders": {
        "client_id": "bigint",
        "ordercode": "string",
        "renewcode": "string",
        "orderdate": "string",
        "expiredate": "string",
        "subscription_id": "string",
        "product_id": "bigint",
        "quantity": "bigint",
        "productprice": MONEY,
        "currency": "string",
        "duration_months": "string",
        "flag_recurring": "bigint",
    },
    "customers": {
        "client_id": "bigint",
        "client_country": "string",
        "join_date": "string",
        "segment": "string",
    },
    "products": {
        "product_id": "string",
        "product_code": "string",
        "product_desc": "string",
        "product_subgroup_desc": "string",
        "product_group_desc": "string",
        "product_subcat_desc": "string",
        "product_cat_desc": "string",
    },
    "subscriptions": {
        "subscription_id": "bigint",
        "creation_date": "string",
        "start_date": "string",
        "expire_date": "string",
        "status": "string",
        "product_code": "string",
    },
}

_CHANGE_COLUMNS = {"op": "string", "changed_at": "timestamp"}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "raw_orders": {**EXTRACT_SCHEMAS["orders"], "loaded_at": "timestamp"},
    "raw_customers": EXTRACT_SCHEMAS["customers"],
    "raw_products": EXTRACT_SCHEMAS["products"],
    "raw_subscriptions": EXTRACT_SCHEMAS["subscriptions"],
    "order_changes": {
        "change_id": "bigint",
        **_CHANGE_COLUMNS,
        **EXTRACT_SCHEMAS["orders"],
    },
    "subscription_updates": {
        "update_id": "bigint",
        **_CHANGE_COLUMNS,
        **EXTRACT_SCHEMAS["subscriptions"],
    },
    "product_updates": {
        "update_id": "bigint",
        **_CHANGE_COLUMNS,
        **EXTRACT_SCHEMAS["products"],
    },
    "extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "exchange_rates": {
        "rate_id": "bigint",
        "rate_date": "string",
        "currency": "string",
        "rate_to_eur": "decimal(18,6)",
    },
}

RAW_TABLES = tuple(f"raw_{kind}" for kind in EXTRACT_SCHEMAS)
FEED_TABLES = ("order_changes", "subscription_updates", "product_updates")

# Orders have no primary key, so all business columns form a line's composite key.
ORDER_LINE_COLUMNS = tuple(EXTRACT_SCHEMAS["orders"])

# The levels of the product hierarchy, from the top down.
HIERARCHY_COLUMNS = (
    "product_cat_desc",
    "product_subcat_desc",
    "product_group_desc",
    "product_subgroup_desc",
)


class SchemaError(ValueError):
    """Raised when a table or required column is missing, or a column has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(table: str, actual: Columns, expected: Columns) -> None:
    """Raise ``SchemaError`` listing any expected columns that are missing or of the wrong type."""
    errors = [
        f"{name} should be {data_type} but is {actual.get(name, 'absent')}"
        for name, data_type in expected.items()
        if actual.get(name) != data_type
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
