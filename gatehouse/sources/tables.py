"""Input tables: one Parquet file or folder per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The customer table's layout: merge key first, then the payload.
CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("surname", T.StringType(), True),
        T.StructField("tax_id", T.StringType(), True),
    ]
)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
CUSTOMER_KEYS = ["id"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (a Parquet file or directory)."""
    return spark.read.parquet(table_path(folder, name))
