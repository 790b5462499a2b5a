"""Pattern tools: try a pattern on every line, or list every match in a text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview_pattern(
    df: DataFrame, pattern: str, groups: Sequence[int] = (1,), default: str = "no match", column: str = "value"
) -> DataFrame:
    """Each line with the captured groups of ``pattern``, or ``default`` where it does not match.

    NULL lines and lines that do not match give the sentinel; this never fails.
    """
    line = F.col(column)
    hit = F.coalesce(line.rlike(pattern), F.lit(False))
    return df.select(
        column,
        *[F.when(hit, F.regexp_extract(line, pattern, g)).otherwise(F.lit(default)).alias(f"group_{g}") for g in groups],
    )


def find_all_matches(
    df: DataFrame,
    column: str,
    pattern: str,
    group: int = 1,
    ignore_case: bool = True,
    keep: Iterable[str] = (),
) -> DataFrame:
    """One row per non-overlapping match of ``pattern`` in ``column``, numbered from 0.

    ``ignore_case`` folds ASCII letters only (Java's ``(?i)``).  Rows whose
    text is NULL or has no match give no rows.  The matches of one text are
    produced inside one task by a generator, so a long text never becomes a
    group on its own.
    """
    regex = ("(?i)" if ignore_case else "") + pattern
    matches = F.regexp_extract_all(F.col(column), F.lit(regex), group)
    return df.select(*keep, F.posexplode(matches).alias("match_index", "matched"))
