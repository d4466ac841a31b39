"""Reading and writing tables at the edges of a job.

Tables are Parquet folders (or single Parquet files) named after the table. Reads
always apply the declared schema so a drifted file fails at the scan rather than
deep inside a join, and so Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loomstar.schemas import SOURCE_SCHEMAS, STAR_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, schema) -> DataFrame:
    """Read one table with its declared schema; a file without one of the declared columns is an error."""
    declared = spark.read.schema(schema).parquet(location)
    missing = set(declared.columns) - set(spark.read.parquet(location).columns)
    if missing:
        raise ValueError(f"{location} lacks the columns {sorted(missing)}")
    return declared


def write_table(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write a table to a new location. Jobs never overwrite a path they are reading."""
    df.write.mode(mode).parquet(location)


def append_rows(df: DataFrame, location: str, columns: list[str]) -> None:
    """``INSERT INTO location (columns) SELECT ...``: append in declared column order."""
    df.select(*columns).write.mode("append").parquet(location)


def reset_table(spark: SparkSession, location: str, schema) -> DataFrame:
    """Create ``location`` as an empty table with ``schema`` and return it."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(location)
    return scan_table(spark, location, schema)


@dataclass(frozen=True)
class Sources:
    """The eight order-source tables the load reads."""

    wide: DataFrame
    masters_products: DataFrame
    orders_customers: DataFrame
    normalized_orders: DataFrame
    normalized_craftsmen: DataFrame
    normalized_customers: DataFrame
    external_orders: DataFrame
    external_customers: DataFrame


@dataclass(frozen=True)
class Star:
    """The warehouse star: one order fact table and three dimensions."""

    f_order: DataFrame
    d_customer: DataFrame
    d_craftsman: DataFrame
    d_product: DataFrame


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    def read(name):
        return scan_table(spark, table_path(base_dir, name), SOURCE_SCHEMAS[name])

    return Sources(
        wide=read("s1_craft_market_wide"),
        masters_products=read("s2_masters_products"),
        orders_customers=read("s2_orders_customers"),
        normalized_orders=read("s3_orders"),
        normalized_craftsmen=read("s3_craftsmans"),
        normalized_customers=read("s3_customers"),
        external_orders=read("ext_products_orders"),
        external_customers=read("ext_customers"),
    )


def read_star(spark: SparkSession, base_dir: str) -> Star:
    def read(name):
        return scan_table(spark, table_path(base_dir, name), STAR_SCHEMAS[name])

    return Star(read("f_order"), read("d_customer"), read("d_craftsman"), read("d_product"))


def write_star(star: Star, base_dir: str) -> None:
    """Write the four star tables, dimensions first, facts last."""
    write_table(star.d_craftsman, table_path(base_dir, "d_craftsman"))
    write_table(star.d_product, table_path(base_dir, "d_product"))
    write_table(star.d_customer, table_path(base_dir, "d_customer"))
    write_table(star.f_order, table_path(base_dir, "f_order"))
