"""Data quality checks and previews for the restaurant's raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json

from martsmith.operators.quality import check_report, declared_checks, orphan_values
from martsmith.operators.ranking import top_n
from martsmith.sources.declarations import ForeignKey
from martsmith.sources.schemas import TABLE_SPECS

PREVIEW_ROWS = 5

# The stock reports join inventory lots to ingredients, although the declared foreign key references the menu.
_FOREIGN_KEY_OVERRIDES = {
    "inventory": (ForeignKey("item_id", "ingredients", "ing_id"),)
}


def build_constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per key, not-null, length and foreign key constraint declared on the given tables."""
    return check_report(
        (name, df, declared_checks(TABLE_SPECS[name], tables))
        for name, df in tables.items()
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each orphaned foreign key value with its row count and the lowest primary key among those rows."""

    def find_orphans(name: str, foreign_key: ForeignKey) -> DataFrame:
        first_row_id = F.min(TABLE_SPECS[name].key).alias("first_row_id")
        parent = tables[foreign_key.parent]
        return orphan_values(
            tables[name],
            foreign_key.column,
            parent,
            foreign_key.parent_column,
            first_row_id,
        ).select(
            lit(name).alias("table_name"),
            lit(foreign_key.column).alias("column_name"),
            col(foreign_key.column).cast("string").alias("missing_value"),
            "row_count",
            "first_row_id",
        )

    orphan_dfs = [
        find_orphans(name, foreign_key)
        for name in tables
        for foreign_key in _FOREIGN_KEY_OVERRIDES.get(
            name, TABLE_SPECS[name].foreign_keys
        )
        if foreign_key.parent in tables
    ]
    return reduce(DataFrame.union, orphan_dfs)


def preview_tables(tables: Mapping[str, DataFrame], n: int = PREVIEW_ROWS) -> DataFrame:
    """Return each table's row count and its first ``n`` rows in key order, serialized as JSON."""

    def build_preview(name: str, df: DataFrame) -> DataFrame:
        key = TABLE_SPECS[name].key
        return top_n(df, [key], n, "row_no").select(
            lit(name).alias("table_name"),
            "row_no",
            col(key).cast("string").alias("first_value"),
            df.agg(count("*")).scalar().alias("row_count"),
            to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias(
                "row_text"
            ),
        )

    return reduce(
        DataFrame.union, (build_preview(name, df) for name, df in tables.items())
    )
