"""Apply a caller's per-row Python function to one column, Arrow-batched.

Spark's built-in expressions should carry the hot path; this operator is for
the remaining cases.  The function is wrapped in a pandas UDF so rows travel
to the Python worker in Arrow batches rather than one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_scalar_udf(
    df: DataFrame,
    fn: Callable,
    column: str,
    alias: str,
    return_type: str = "string",
    cast_to: str | None = None,
    drop_input: bool = False,
) -> DataFrame:
    """Add ``alias = try_cast(fn(column))``; NULL inputs and results stay NULL.

    A result that cannot be cast becomes NULL, so no row fails or is dropped.
    With ``drop_input`` the input column is removed and ``alias`` goes last.
    """

    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    out = F.pandas_udf(apply, return_type)(F.col(column))
    if cast_to is not None:
        out = out.try_cast(cast_to)
    rest = [c for c in df.columns if not (drop_input and c == column)]
    return df.select(*rest, out.alias(alias))
