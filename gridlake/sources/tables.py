"""Reading the input tables of a data folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``data_dir/name.parquet`` read with the table's fixed schema, columns in schema order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    return df.select(*[f"`{f.name}`" for f in schema.fields])
