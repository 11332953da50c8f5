"""Job entry points for seeding users."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martsmith.plans.users import seed as seeding
from martsmith.sources.database import require_database


def seed_users(
    spark: SparkSession, warehouse: str, count: int = 100, seed: int = 0
) -> None:
    """Seed the warehouse's user table with synthetic users."""
    seeding.seed_users(seeding.get_user_table(spark, warehouse), count, seed)


def seed_database_users(spark: SparkSession, count: int = 100, seed: int = 0) -> None:
    """Seed the user table in the session's configured database with synthetic users."""
    seeding.seed_database_users(spark, require_database(spark), count, seed)
