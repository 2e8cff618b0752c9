"""Intermediate tables written once and read back, so a lost executor costs no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gridlake.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back, which cuts its lineage.

    The folder is new for every call. Results are lazy, so it has to outlive the call;
    it lies in the folder whose content the cluster expires.
    """
    path = f"{checkpoint_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
