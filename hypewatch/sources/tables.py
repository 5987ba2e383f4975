"""Input tables of a study, one Parquet dataset per table under a root folder."""

from pyspark.sql import DataFrame, SparkSession

from hypewatch.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))
