"""Table readers.

Tables are Parquet folders or files named after the table under one data
folder. Column selection happens by name in the callers, so Catalyst prunes
the scan to the columns a job uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the labelled transaction history that the jobs use, by name.
TRANSACTION_COLUMNS = (
    "trans_num", "trans_date_trans_time", "category", "amt", "gender", "city_pop",
    "lat", "long", "dob", "merch_lat", "merch_long", "is_fraud",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a labelled transaction export and keep the model's columns by name.

    ``fmt='csv'`` reads a CSV with a header; columns are then typed by name
    with ``try_cast`` (a positional schema would bind the wrong columns when the
    export adds or reorders columns). Other columns (card number, names,
    address, job, merchant) are dropped here so they never reach a model.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).csv(path)
        types = {
            "trans_num": "string", "trans_date_trans_time": "timestamp_ntz", "category": "string",
            "amt": "double", "gender": "string", "city_pop": "bigint", "lat": "double",
            "long": "double", "dob": "date", "merch_lat": "double", "merch_long": "double",
            "is_fraud": "int",
        }
        return raw.select([F.col(c).try_cast(t).alias(c) for c, t in types.items()])
    return spark.read.format(fmt).load(path).select(*TRANSACTION_COLUMNS)


def load_transactions(df: DataFrame) -> DataFrame:
    """The raw transaction schema: number and label renamed, times as timestamps.

    ``trans_date_trans_time`` becomes a session timestamp equal to the stored
    wall clock in a UTC session.
    """
    return df.select(
        F.col("trans_num").cast("string").alias("event_id"),
        F.col("trans_date_trans_time").cast("timestamp").alias("trans_date_trans_time"),
        F.col("category").cast("string").alias("category"),
        F.col("amt").cast("double").alias("amt"),
        F.col("gender").cast("string").alias("gender"),
        F.col("city_pop").cast("bigint").alias("city_pop"),
        F.col("lat").cast("double").alias("lat"),
        F.col("long").cast("double").alias("long"),
        F.col("dob").cast("date").alias("dob"),
        F.col("merch_lat").cast("double").alias("merch_lat"),
        F.col("merch_long").cast("double").alias("merch_long"),
        F.col("is_fraud").cast("int").alias("actual_is_fraud"),
    )
