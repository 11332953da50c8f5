"""Embedded test database that runs in the Spark JVM without opening a port."""

from __future__ import annotations

from pyspark.sql import SparkSession

from martsmith.session import create_scratch_dir
from martsmith.sources.database import Database


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty Derby database."""
    database_dir = create_scratch_dir(spark, "database")
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{database_dir}/derby.log"
    )
    return Database(f"jdbc:derby:{database_dir}/tables;create=true", max_connections=4)
