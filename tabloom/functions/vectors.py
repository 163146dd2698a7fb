"""Vector operations on embeddings stored as arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column


def l2_normalize(vector: ColumnLike, dimensions: int | None = None) -> Column:
    """Scale a vector to unit length in double precision, so that dot products equal cosine similarity.

    Returns null if the vector has a null or non-finite element, is all zeros, or does not match ``dimensions``.
    """
    vector = column(vector).cast("array<double>")

    def normalize(squared_norm: Column) -> Column:
        is_valid = (squared_norm > 0) & (squared_norm < math.inf)
        return F.when(is_valid, F.transform(vector, lambda x: x / F.sqrt(squared_norm)))

    unit_vector = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x, normalize)
    return (
        unit_vector
        if dimensions is None
        else F.when(F.size(vector) == dimensions, unit_vector)
    )
