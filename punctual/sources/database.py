"""JDBC access to a relational database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from punctual.operators.quality import QualityError
from punctual.session import is_local_mode, get_settings_by_prefix

# Settings under this prefix are JDBC options: url, user, password, driver and so on.
SETTINGS_PREFIX = "spark.punctual.jdbc."
URL_SETTING = f"{SETTINGS_PREFIX}url"

# Hash of a row's key, since many databases ignore case or trailing spaces in string comparisons.
KEY_COLUMN = "_key"
MAX_STAGING_ATTEMPTS = 3


class RangePartitioning(NamedTuple):
    """JDBC read partitioning on a numeric, date or timestamp column. Bounds don't filter rows."""

    column: str
    lower: int | str
    upper: int | str
    count: int


@dataclass(frozen=True)
class Database:
    """A JDBC database client. `properties` holds JDBC options such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    fetch_size: int = 50_000
    batch_size: int = 20_000

    @classmethod
    def of_session(
        cls, spark: SparkSession, allow_embedded: bool = False
    ) -> "Database":
        """Create a client from the session's settings, optionally falling back to `embedded`."""
        properties = get_settings_by_prefix(spark, SETTINGS_PREFIX)
        if url := properties.pop("url", None):
            return cls(spark, url, properties)
        if allow_embedded:
            return cls.embedded(spark)
        raise RuntimeError(f"set {URL_SETTING} to the database's JDBC address")

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty in-memory Derby database for local runs, visible only to this process."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"executors can't see an embedded database; set {URL_SETTING}"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:punctual_{uuid.uuid4().hex};create=true")

    def read(
        self, table: str, partitioning: RangePartitioning | None = None
    ) -> DataFrame:
        """Read a table. Filters and projections on the result are pushed down to the database."""
        options = {"dbtable": table}
        if partitioning:
            options |= {
                "partitionColumn": partitioning.column,
                "lowerBound": partitioning.lower,
                "upperBound": partitioning.upper,
                "numPartitions": min(partitioning.count, self.max_connections),
            }
        return self._load(options)

    def read_split(self, table: str, column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric, date or timestamp column."""
        name = self.quoted(column)
        bounds_df = self.query(
            f"SELECT MIN({name}) AS lower_end, MAX({name}) AS upper_end FROM {table}"
        )
        lower, upper = bounds_df.select(
            [bounds_df[c].cast("string") for c in bounds_df.columns]
        ).first()
        return self.read(
            table,
            lower and RangePartitioning(column, lower, upper, self.max_connections),
        )

    def query(self, sql: str) -> DataFrame:
        """Return the result of a query written in the database's SQL dialect."""
        return self._load({"query": sql})

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table, creating it if it doesn't exist."""
        writer = df.write.options(
            url=self.url, dbtable=table, batchsize=self.batch_size
        )
        writer.options(numPartitions=self.max_connections).options(**self.properties)
        if KEY_COLUMN in df.columns:
            writer.options(createTableColumnTypes=f"{KEY_COLUMN} VARCHAR(64)")
        writer.save(format="jdbc", mode="append")

    def count(self, table: str) -> int:
        (count,) = self.query(f"SELECT COUNT(*) AS row_total FROM {table}").first()
        return count

    def quoted(self, column: str) -> str:
        """Quote a column name for the database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def transact(self, *statements: str) -> None:
        """Execute statements in a single database transaction. No rows pass through Spark."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write `df` to a new staging table, yield the table name, and drop the table on exit.

        A task that is retried after committing inserts duplicates. A row count check detects this,
        and the write is then retried with a new table.
        """
        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            table = f"staged_{uuid.uuid4().hex[:20]}"
            self.append(df.limit(0), table)
            try:
                self.append(df, table)
                if (actual_count := self.count(table)) == expected_count:
                    yield table
                    return
            finally:
                self.transact(f"DROP TABLE {table}")
        raise QualityError(
            f"{actual_count} rows arrived in the database, not {expected_count}"
        )

    def _load(self, options: Mapping[str, object]) -> DataFrame:
        reader = self.spark.read.options(url=self.url, fetchsize=self.fetch_size)
        return reader.options(**self.properties, **options).load(format="jdbc")
