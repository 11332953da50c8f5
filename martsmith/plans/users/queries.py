"""User seeding query over a directory of input tables. The output table is written to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsmith.plans.users.seed import seed_users, get_user_table
from martsmith.session import create_scratch_dir
from martsmith.sources.inputs import read_input


def app_users_seed(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Seed the user table with one synthetic user per customer and return its rows.

    IDs start at 1. Logins and names use pseudorandom letters determined only by the ID and ``seed``.
    """
    table = get_user_table(spark, create_scratch_dir(spark, "users"))
    seed_users(table, read_input(spark, data_dir, "customer").count(), seed)
    return table.read()
