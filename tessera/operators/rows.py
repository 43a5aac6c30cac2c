"""User functions of a whole row, applied in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_apply(df: DataFrame, output_col: str, fn: Callable[[dict[str, Any]], Any], return_type: str) -> DataFrame:
    """Add ``output_col`` = ``fn(row)`` for every row, ``row`` being a dict of all columns.

    Rows reach Python in Arrow batches, with integers as integers and NULL as
    None; the result type is declared up front.
    """
    @F.arrow_udf(return_type)
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array([fn(row) for row in rows.to_pylist()])

    return df.withColumn(output_col, apply(F.struct(*[F.col(c) for c in df.columns])))
