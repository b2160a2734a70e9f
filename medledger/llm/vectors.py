"""What vector operators share: usable vectors and their grouping into bounded blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str | Column) -> Column:
    """Whether a vector is neither null, empty nor zero and holds only finite numbers."""

    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))

    column = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(~F.exists(column, bad) & F.exists(column, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)
