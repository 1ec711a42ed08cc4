"""Read and write plain Parquet datasets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from fleetsite.sources.listing import exists
from fleetsite.workspace import observe_metrics


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema. The optimizer prunes it from unions and joins."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if the path does not exist.

    The explicit schema also prevents partition values from being inferred as numbers or dates.
    """
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_frame(spark, schema)


def write_partitioned_parquet(
    df: DataFrame, path: str, mode: str = "append", by: str = "start_date"
) -> None:
    """Write ``df`` partitioned on the ``by`` column. Overwrite mode replaces the whole dataset."""
    _balanced_writer(df, by).mode(mode).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Overwrite only the ``by`` partitions present in ``df``, using dynamic partition overwrite."""
    writer = _balanced_writer(df, by).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def _balanced_writer(df: DataFrame, by: str) -> DataFrameWriter:
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    return df.hint("rebalance", by).write.partitionBy(by)


@dataclass(frozen=True)
class ParquetStore:
    """Parquet tables stored as subdirectories of ``folder``. Can be used in place of a ``Database``."""

    folder: str

    def __post_init__(self) -> None:
        if not self.folder:
            raise ValueError("A Parquet store needs a folder")

    def load(
        self, tables: Mapping[str, DataFrame], mode: str = "append"
    ) -> dict[str, int]:
        """Write multiple tables, and return the number of rows written per table."""
        return {table: self.write(df, table, mode) for table, df in tables.items()}

    def write(self, df: DataFrame, table: str, mode: str = "append") -> int:
        """Create, append to or overwrite a table, and return the number of rows written."""
        observed_df, get_metrics = observe_metrics(df, written=count("*"))
        observed_df.write.mode(mode).parquet(f"{self.folder}/{table}")
        return get_metrics()["written"]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table from the store."""
        return spark.read.parquet(f"{self.folder}/{table}")
