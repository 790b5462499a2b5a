"""Bounded-error sketches for logs too large for exact distinct counts or sorts.

Distinct hosts come from HyperLogLog sketches of fixed size per group, and
``percentile_approx`` is a mergeable quantile summary; both aggregate map-side
and merge small buffers, so memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binary logarithm of the number of registers in a distinct-count sketch: one
# standard deviation is 0.8% for the overall count and 1.6% for one per date.
TOTAL_REGISTERS = 14
GROUPED_REGISTERS = 12
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _distinct_hosts(registers: int) -> Column:
    # Sketches skip empty strings, but the empty host counts as one.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("h"), "host"), registers)).alias("approx_hosts")


def approx_unique_hosts_total(clean: DataFrame, registers: int = TOTAL_REGISTERS) -> DataFrame:
    return clean.agg(_distinct_hosts(registers))


def approx_daily_unique_hosts(clean: DataFrame, registers: int = GROUPED_REGISTERS) -> DataFrame:
    return (
        clean.groupBy(F.to_date("time").alias("date"))
        .agg(_distinct_hosts(registers))
        .orderBy("date")
    )


def approx_content_size_quantiles(
    clean: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Sizes at the given quantiles; each is a size that occurs in the input."""
    q = F.percentile_approx("content_size", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return clean.agg(q.alias("q")).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])
