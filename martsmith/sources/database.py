"""JDBC access to relational database tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from martsmith.session import create_empty_df

SETTINGS_PREFIX = "spark.martsmith.database"

_ROWS_PER_STATEMENT = 10_000
_MAX_WRITE_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: the URL, ``properties`` (user, password) and connection limit."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.martsmith.database.*``, or None if ``url`` is not set.

    The other settings are ``user``, ``password``, ``driver`` and ``connections``.
    """

    def get_setting(name: str) -> str | None:
        return spark.conf.get(f"{SETTINGS_PREFIX}.{name}", None)

    if not get_setting("url"):
        return None
    properties = {
        name: value
        for name in ("user", "password", "driver")
        if (value := get_setting(name))
    }
    return Database(
        get_setting("url"),
        properties,
        int(get_setting("connections") or Database.max_connections),
    )


def require_database(spark: SparkSession) -> Database:
    """Return the session's configured database; raise ``RuntimeError`` if there is none."""
    if database := get_configured_database(spark):
        return database
    raise RuntimeError(
        f"Set {SETTINGS_PREFIX}.url to the JDBC address of the database."
    )


class DatabaseTable:
    """A database table with an integer primary key that is used to partition reads and writes.

    Wall-clock timestamps are stored as ISO strings. JDBC would convert them using each machine's time
    zone, which shifts values between machines and corrupts them around daylight saving transitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType | str,
        key: str,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = key
        self._stored_schema = StructType(
            [_to_storage_field(column) for column in self.schema]
        )
        self._properties = {
            "batchsize": str(_ROWS_PER_STATEMENT),
            "fetchsize": str(_ROWS_PER_STATEMENT),
        }
        self._properties.update(database.properties)

    def exists(self) -> bool:
        """Return whether the table can be opened. There is no portable error code for a missing table."""
        try:
            self.spark.read.jdbc(
                self.database.url, self.name, properties=self._properties
            )
        except (Py4JJavaError, PySparkException):
            return False
        return True

    def create_if_missing(self) -> DatabaseTable:
        """Create the table with its primary key if it does not exist."""
        if not self.exists():
            writer = create_empty_df(self.spark, self._stored_schema).write
            writer.jdbc(self.database.url, self.name, "errorifexists", self._properties)
            self._execute(
                f"ALTER TABLE {self.name} ADD PRIMARY KEY ({self._quoted_key()})"
            )
        return self

    def append_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the table, so that reruns are idempotent.

        Each task writes one key range, sorted for fast index inserts, and commits independently.
        If an executor is lost just after a commit, the retried task fails with a primary key violation,
        and the next attempt writes only the rows that are still missing.
        """
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing = df.join(self.read().select(self.key), self.key, "left_anti")
            partitioned = missing.repartitionByRange(
                self.database.max_connections, self.key
            ).sortWithinPartitions(self.key)
            writer = _cast_to_schema(partitioned, self._stored_schema).write
            try:
                writer.jdbc(self.database.url, self.name, "append", self._properties)
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Attempt %d to append to %s failed; sending the missing rows again",
                    attempt,
                    self.name,
                )

    def read(self) -> DataFrame:
        """Read the table over parallel connections, partitioned by key range. Filters are pushed down."""
        key = self._quoted_key()
        bounds_query = f"(SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {self.name}) extremes"
        min_key, max_key = self.spark.read.jdbc(
            self.database.url, bounds_query, properties=self._properties
        ).first()
        if min_key is None:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            column=self.key,
            lowerBound=min_key,
            upperBound=max_key,
            numPartitions=self.database.max_connections,
            properties=self._properties,
        )
        return _cast_to_schema(df, self.schema)

    def _quoted_key(self) -> str:
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.database.url
        )
        return dialect.quoteIdentifier(self.key)

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.database.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)


def _to_storage_field(column: StructField) -> StructField:
    is_timestamp_ntz = isinstance(column.dataType, TimestampNTZType)
    return (
        StructField(column.name, StringType(), column.nullable)
        if is_timestamp_ntz
        else column
    )


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*(col(column.name).cast(column.dataType) for column in schema))
