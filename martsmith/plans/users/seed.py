"""Seed the application's user table so that a dashboard can be tested at any scale."""

from __future__ import annotations

import logging
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws

from martsmith.functions.keys import random_letters
from martsmith.sources.database import Database, DatabaseTable
from martsmith.sources.tables import Table

TABLE_NAME = "app_users"
USER_SCHEMA = "uid bigint not null, login string not null, name string not null"
PREVIEW_ROWS = 5

log = logging.getLogger(__name__)


def get_user_table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the user table in a warehouse directory."""
    return Table(spark, f"{warehouse_dir}/{TABLE_NAME}", USER_SCHEMA)


def generate_synthetic_users(
    spark: SparkSession, first_uid: int, last_uid: int, seed: int
) -> DataFrame:
    """Generate users for an inclusive ID range, with logins like ``k_17_wqzbe`` and names like ``Tmocra``."""
    uid = col("id")
    initial = random_letters(uid, 1, seed, "initial")
    surname = random_letters(uid, 5, seed, "surname")
    capital = random_letters(uid, 1, seed, "capital", string.ascii_uppercase)
    return spark.range(first_uid, last_uid + 1).select(
        uid.alias("uid"),
        concat_ws("_", initial, uid, surname).alias("login"),
        concat(capital, random_letters(uid, 5, seed, "name")).alias("name"),
    )


def seed_users(table: Table, count: int, seed: int) -> None:
    """Idempotently seed the table up to ``count`` users in a single commit, and log a preview."""
    max_uid = table.create_if_missing().read().agg(F.max("uid")).first()[0] or 0
    if max_uid < count:
        table.append(generate_synthetic_users(table.spark, max_uid + 1, count, seed))
    _log_preview(table.read())


def seed_database_users(
    spark: SparkSession, database: Database, count: int, seed: int
) -> DatabaseTable:
    """Idempotently seed the dashboard's database table up to ``count`` users, and log a preview."""
    table = DatabaseTable(
        spark, database, TABLE_NAME, USER_SCHEMA, key="uid"
    ).create_if_missing()
    table.append_missing(generate_synthetic_users(spark, 1, count, seed))
    _log_preview(table.read())
    return table


def _log_preview(users: DataFrame) -> None:
    for user in users.orderBy("uid").limit(PREVIEW_ROWS).collect():
        log.info("Stored user %d: %s, %s", user.uid, user.login, user.name)
