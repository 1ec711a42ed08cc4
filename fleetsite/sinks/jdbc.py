"""Read and write relational tables over JDBC."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, when
from pyspark.sql.types import DoubleType, FloatType

from fleetsite.functions.numeric import is_finite
from fleetsite.storage import Folder
from fleetsite.workspace import new_folder, stage

SETTINGS_PREFIX = "spark.fleetsite.jdbc."


@dataclass(frozen=True)
class Database:
    """A JDBC target. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    At most ``connections`` tasks access the database concurrently. Errors propagate to the caller.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5_000

    def __post_init__(self) -> None:
        if not self.url:
            raise ValueError("A database needs a JDBC URL")

    def load(
        self, tables: Mapping[str, DataFrame], mode: str = "append"
    ) -> dict[str, int]:
        """Atomically append to or overwrite multiple tables, and return the rows written per table.

        Tasks write to one staging table per target, then a single transaction moves all rows. This
        preserves existing columns, indexes, constraints and grants, leaves the targets unchanged on
        failure, and prevents duplicate writes. Missing tables are created.
        """
        if mode not in ("append", "overwrite"):
            raise ValueError(
                f"Rows can be appended or overwritten, but the mode is {mode!r}"
            )
        spark = next(iter(tables.values())).sparkSession
        staging = {table: f"{table}_{uuid.uuid4().hex[:8]}" for table in tables}
        try:
            row_counts = {
                table: self.send(df, staging[table]) for table, df in tables.items()
            }
            with closing(Connection(spark, self)) as connection:
                statements_per_table = [
                    connection.move_statements(staging[table], table, mode)
                    for table in tables
                ]
                connection.execute(
                    *(
                        statement
                        for statements in statements_per_table
                        for statement in statements
                    )
                )
            return row_counts
        finally:
            with closing(Connection(spark, self)) as connection:
                connection.execute(
                    *[
                        f"DROP TABLE {name}"
                        for name in staging.values()
                        if connection.columns(name)
                    ]
                )

    def write(self, df: DataFrame, table: str, mode: str = "append") -> int:
        """Write a single table using ``load``, and return the number of rows written."""
        return self.load({table: df}, mode)[table]

    def send(self, df: DataFrame, new_table: str) -> int:
        """Write ``df`` to a new table, then verify and return the row count.

        NaN and infinite values are written as null because not all databases support them.
        """
        sanitised_columns = {
            column.name: when(is_finite(column.name), col(column.name))
            for column in df.schema
            if isinstance(column.dataType, (DoubleType, FloatType))
        }
        # Materialise first so that upstream computation is not also limited to ``connections`` tasks.
        staged = stage(df.withColumns(sanitised_columns))
        writer = staged.frame.write.options(
            numPartitions=self.connections, batchsize=self.batch_size
        )
        writer.jdbc(self.url, new_table, "errorifexists", dict(self.options))
        # A task lost just after committing is retried and inserts duplicate rows.
        with closing(Connection(df.sparkSession, self)) as connection:
            if (actual_count := connection.count(new_table)) != staged.rows:
                raise RuntimeError(
                    f"{new_table} gained {actual_count} rows instead of {staged.rows}"
                )
        return staged.rows

    def read(
        self, spark: SparkSession, table: str, split_like: DataFrame | None = None
    ) -> DataFrame:
        """Read a table, optionally in parallel by range-partitioning on a numeric column.

        ``split_like`` is a single-column DataFrame with that column's name and a similar distribution.
        Its quantiles define the range each connection reads, so the predicates can use an index on
        the column and outliers do not skew the partitions.
        """
        predicates = None
        if split_like is not None and self.connections > 1:
            (column_name,) = split_like.columns
            quantiles = [i / self.connections for i in range(1, self.connections)]
            if bounds := sorted(
                set(
                    split_like.agg(
                        percentile_approx(column_name, quantiles, 100)
                    ).first()[0]
                    or ()
                )
            ):
                column = _dialect(spark, self.url).quoteIdentifier(column_name)
                ranges = [
                    f"{column} >= {low} AND {column} < {high}"
                    for low, high in pairwise(bounds)
                ]
                predicates = [
                    f"{column} < {bounds[0]} OR {column} IS NULL",
                    *ranges,
                    f"{column} >= {bounds[-1]}",
                ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.options)
        )


class Connection:
    """A driver-side JDBC connection for statements that do not transfer table data over the network."""

    def __init__(self, spark: SparkSession, database: Database) -> None:
        properties = spark._jvm.java.util.Properties()
        for name, value in database.options.items():
            properties.setProperty(name, value)
        self._dialect = _dialect(spark, database.url)
        self._link = spark._jvm.java.sql.DriverManager.getConnection(
            database.url, properties
        )

    def close(self) -> None:
        self._link.close()

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        self._link.setAutoCommit(False)
        try:
            with closing(self._link.createStatement()) as cursor:
                for statement in statements:
                    cursor.execute(statement)
            self._link.commit()
        finally:
            self._link.rollback()
            self._link.setAutoCommit(True)

    def count(self, table: str) -> int:
        with closing(self._link.createStatement()) as cursor:
            result = cursor.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def columns(self, table: str) -> Sequence[str]:
        """Return the column names, or an empty list for an unreadable table (treated as missing, as in Spark)."""
        with closing(self._link.createStatement()) as cursor:
            try:
                metadata = cursor.executeQuery(
                    self._dialect.getSchemaQuery(table)
                ).getMetaData()
            except Py4JJavaError:
                return []
            return [
                metadata.getColumnLabel(i + 1) for i in range(metadata.getColumnCount())
            ]

    def move_statements(self, staging: str, table: str, mode: str) -> list[str]:
        """Build the SQL to move staged rows into ``table``, matching column names case-insensitively."""
        existing_cols = {name.lower(): name for name in self.columns(table)}
        if not existing_cols:
            name = table.rpartition(".")[2]
            is_derby = self._link.getMetaData().getURL().startswith("jdbc:derby")
            return [
                (
                    f"RENAME TABLE {staging} TO {name}"
                    if is_derby
                    else self._dialect.renameTable(staging, name)
                )
            ]
        source_cols = self.columns(staging)
        target_cols = [existing_cols.get(name.lower(), name) for name in source_cols]
        source_sql, target_sql = (
            ", ".join(map(self._dialect.quoteIdentifier, n))
            for n in (source_cols, target_cols)
        )
        insert = (
            f"INSERT INTO {table} ({target_sql}) SELECT {source_sql} FROM {staging}"
        )
        return [f"DELETE FROM {table}", insert] if mode == "overwrite" else [insert]


def _dialect(spark: SparkSession, url: str) -> JavaObject:
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database at ``spark.fleetsite.jdbc.url``, or None if it is not set.

    Other settings with the same prefix are passed as JDBC options.
    """
    url = spark.conf.get(f"{SETTINGS_PREFIX}url", None)
    if not url:
        return None
    options = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX) and name != f"{SETTINGS_PREFIX}url"
    }
    return Database(url, options)


def embedded_database(spark: SparkSession) -> Database:
    """Return a new, empty Derby database embedded in the driver, for local runs without a server."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url"
        )
    location = Folder.at(spark, new_folder(spark, "database")).root
    return Database(f"jdbc:derby:{location};create=true", connections=4)
