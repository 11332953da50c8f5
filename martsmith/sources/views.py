"""Temporary and catalog views that expose results to SQL users and dashboards.

Temporary views are session-scoped. Catalog views last as long as the catalog (permanently, with a
metastore) and can be queried from any session without this package.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsmith.session import create_scratch_dir
from martsmith.sources import files

# Spark's directory name for a null partition value. It sorts after every date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def to_sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in a scratch directory and return its name."""
    scratch_dir = create_scratch_dir(spark, "scratch")
    database = scratch_dir.rpartition("/")[2].replace("-", "_")
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {to_sql_literal(files.qualify_path(spark, scratch_dir))}"
    )
    return database


def update_catalog_view(
    spark: SparkSession,
    view_name: str,
    base_path: str,
    schema: StructType,
    folders: Sequence[str],
) -> None:
    """Atomically point the view ``database.name`` at exactly the given directories under ``base_path``.

    Directories are named ``write_id=<id>[/<column>=<date>]``. They are registered as partitions of an
    external table that backs the view, so date filters still benefit from partition pruning.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view_name.partition('.')[0]}")
    if not folders:
        null_columns = ", ".join(
            f"CAST(NULL AS {column.dataType.simpleString()}) AS `{column.name}`"
            for column in schema
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {null_columns} WHERE false"
        )
        return

    base_path = files.qualify_path(spark, base_path)
    specs = [
        dict(segment.split("=") for segment in folder.split("/")) for folder in folders
    ]
    columns_ddl = schema.toNullable().add("write_id", "string").toDDL()
    table_ddl = f"({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(specs[0])}) LOCATION {to_sql_literal(base_path)}"
    backing_table = f"{view_name}_versions_{zlib.crc32(table_ddl.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {backing_table} {table_ddl}")
    spark.sql(
        f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, specs))}"
    )

    select_list = ", ".join(f"`{name}`" for name in schema.names)
    partition_exprs = ", ".join(
        f"coalesce(string({name}), '{NULL_PARTITION}')" for name in specs[0]
    )
    active_partitions = ", ".join(
        to_sql_literal("/".join(spec.values())) for spec in specs
    )
    view_query = f"SELECT {select_list} FROM {backing_table} WHERE concat_ws('/', {partition_exprs}) IN ({active_partitions})"
    spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {view_query}")


def _partition_clause(spec: dict[str, str]) -> str:
    assignments = (
        f"{name} = {'NULL' if value == NULL_PARTITION else to_sql_literal(value)}"
        for name, value in spec.items()
    )
    return f"PARTITION ({', '.join(assignments)})"
