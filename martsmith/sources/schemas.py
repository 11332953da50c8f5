"""Schemas and constraints for the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from martsmith.sources.declarations import TableSpec, ForeignKey, optional, required

# Wholesale tables. Only the columns that the marts use are declared.

ORDERS = TableSpec(
    "orders",
    (
        required("o_orderkey", LongType()),
        optional("o_custkey", LongType()),
        optional("o_orderstatus", StringType()),
        optional("o_totalprice", DoubleType()),
        optional("o_orderdate", TimestampNTZType()),
    ),
    unique=("o_orderkey",),
)
LINEITEM = TableSpec(
    "lineitem",
    (
        required("l_orderkey", LongType()),
        optional("l_partkey", LongType()),
        optional("l_linenumber", IntegerType()),
        optional("l_quantity", DoubleType()),
        optional("l_extendedprice", DoubleType()),
        optional("l_discount", DoubleType()),
        optional("l_tax", DoubleType()),
        optional("l_shipdate", TimestampNTZType()),
    ),
    foreign_keys=(ForeignKey("l_orderkey", "orders", "o_orderkey"),),
)
CUSTOMER = TableSpec(
    "customer",
    (required("c_custkey", LongType()), optional("c_nationkey", IntegerType())),
    unique=("c_custkey",),
)
NATION = TableSpec(
    "nation",
    (
        required("n_nationkey", IntegerType()),
        optional("n_name", StringType()),
        optional("n_regionkey", IntegerType()),
    ),
    unique=("n_nationkey",),
)
REGION = TableSpec(
    "region",
    (required("r_regionkey", IntegerType()), optional("r_name", StringType())),
    unique=("r_regionkey",),
)

# Restaurant tables. Timestamps are in the restaurant's local time.

ORDER_LINES = TableSpec(
    "order_lines",
    (
        required("row_id", LongType()),
        required("order_id", VarcharType(10)),
        required("created_at", TimestampNTZType()),
        required("item_id", VarcharType(10)),
        required("quantity", IntegerType()),
        required("cust_id", LongType()),
        required("delivery", BooleanType()),
        required("add_id", LongType()),
    ),
    unique=("row_id",),
    foreign_keys=(
        ForeignKey("item_id", "menu_items", "item_id"),
        ForeignKey("add_id", "addresses", "add_id"),
        ForeignKey("cust_id", "customers", "cust_id"),
    ),
)
CUSTOMERS = TableSpec(
    "customers",
    (
        required("cust_id", LongType()),
        required("cust_firstname", VarcharType(50)),
        required("cust_lastname", VarcharType(50)),
    ),
    unique=("cust_id",),
)
MENU_ITEMS = TableSpec(
    "menu_items",
    (
        required("item_id", VarcharType(10)),
        required("sku", VarcharType(20)),
        required("item_name", VarcharType(100)),
        required("item_cat", VarcharType(100)),
        required("item_size", VarcharType(10)),
        required("item_price", DecimalType(10, 2)),
    ),
    unique=("item_id", "sku"),
)
ADDRESSES = TableSpec(
    "addresses",
    (
        required("add_id", LongType()),
        required("delivery_address1", VarcharType(200)),
        optional("delivery_address2", VarcharType(200)),
        required("delivery_city", VarcharType(50)),
        required("delivery_zipcode", VarcharType(20)),
    ),
    unique=("add_id",),
)
INGREDIENTS = TableSpec(
    "ingredients",
    (
        required("ing_id", VarcharType(10)),
        required("ing_name", VarcharType(200)),
        required("ing_weight", IntegerType()),
        required("ing_meas", VarcharType(20)),
        required("ing_price", DecimalType(5, 2)),
    ),
    unique=("ing_id",),
)
RECIPES = TableSpec(
    "recipes",
    (
        required("row_id", LongType()),
        required("recipe_id", VarcharType(20)),
        required("ing_id", VarcharType(10)),
        required("quantity", IntegerType()),
    ),
    unique=("row_id",),
    foreign_keys=(
        ForeignKey("recipe_id", "menu_items", "sku"),
        ForeignKey("ing_id", "ingredients", "ing_id"),
    ),
)
INVENTORY = TableSpec(
    "inventory",
    (
        required("inv_id", LongType()),
        required("item_id", VarcharType(10)),
        required("quantity", IntegerType()),
    ),
    unique=("inv_id",),
    # References the menu, but most inventory lots are ingredients, so violations only produce a warning.
    foreign_keys=(ForeignKey("item_id", "menu_items", "item_id", enforced=False),),
)
STAFF = TableSpec(
    "staff",
    (
        required("staff_id", VarcharType(20)),
        required("first_name", VarcharType(20)),
        required("last_name", VarcharType(20)),
        required("job_title", VarcharType(100)),
        required("hourly_rate", DecimalType(5, 2)),
    ),
    unique=("staff_id",),
)
SHIFTS = TableSpec(
    "shifts",
    (
        required("shift_id", VarcharType(20)),
        required("day_of_week", VarcharType(10)),
        required("start_time", StringType()),
        required("end_time", StringType()),
    ),
    unique=("shift_id",),
    clock_times=("start_time", "end_time"),
)
ROTA = TableSpec(
    "rota",
    (
        required("row_id", LongType()),
        required("rota_id", VarcharType(20)),
        required("rota_date", TimestampNTZType()),
        required("shift_id", VarcharType(20)),
        required("staff_id", VarcharType(20)),
    ),
    unique=("row_id",),
    foreign_keys=(
        ForeignKey("staff_id", "staff", "staff_id"),
        ForeignKey("shift_id", "shifts", "shift_id"),
    ),
)

# Feed tables and the rate fact table. Timestamps are UTC instants.

_RESPONSE_COLUMNS = (
    required("response_id", LongType()),
    required("fetched_at", TimestampType()),
    optional("http_status", IntegerType()),
    optional("body", StringType()),
)
MARKET_RESPONSES = TableSpec("market_responses", _RESPONSE_COLUMNS)
COUNTRY_RESPONSES = TableSpec("country_responses", _RESPONSE_COLUMNS)
COIN_RATES = TableSpec(
    "coin_rates",
    (
        required("coin_id", StringType()),
        required("snapshot_ts", TimestampType()),
        required("symbol", StringType()),
        required("name", StringType()),
        required("price", DecimalType(20, 8)),
        optional("market_cap", DecimalType(28, 2)),
        optional("total_volume", DecimalType(28, 2)),
        optional("high_24h", DecimalType(20, 8)),
        optional("low_24h", DecimalType(20, 8)),
        optional("price_change_24h", DecimalType(20, 8)),
        optional("price_change_pct_24h", DecimalType(10, 4)),
        required("source", StringType()),
        required("inserted_at", TimestampType()),
    ),
)

WHOLESALE_TABLES = (ORDERS, LINEITEM, CUSTOMER, NATION, REGION)
RESTAURANT_TABLES = (
    ORDER_LINES,
    CUSTOMERS,
    MENU_ITEMS,
    ADDRESSES,
    INGREDIENTS,
    RECIPES,
    INVENTORY,
    STAFF,
    SHIFTS,
    ROTA,
)
FEED_TABLES = (MARKET_RESPONSES, COUNTRY_RESPONSES, COIN_RATES)
TABLE_SPECS = {
    table.name: table for table in WHOLESALE_TABLES + RESTAURANT_TABLES + FEED_TABLES
}
