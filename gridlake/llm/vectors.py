"""What the embedding operators share: usable vectors, and blocks that bound a task's rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, has only finite numbers and isn't zero; in double precision."""
    doubles = F.col(column).cast("array<double>")
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return vectors.filter(F.col(column).isNotNull()).filter(finite & F.exists(column, lambda x: x != 0)).withColumn(column, doubles)


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)
