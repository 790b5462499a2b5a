"""Page importance from followed links: a page counts for more when important pages link to it.

The wanted scores are the stationary distribution of a visitor who follows a
link with probability ``damping`` and otherwise, or from a page without links,
moves to any page.  Such a visitor's scores are in proportion to the sum over
all chains of links that end at a page, each weighed by ``damping`` and the
links passed up at every step; scaling that sum to 1 accounts for pages without
links.  Each pass extends the chains by one link, so only what the last pass
gained travels along the links again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.sources.sinks import store

# Passes planned as one job; more would only make plans longer.
_PASSES = 4


def _pass(pages: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """Send every page's last gain along its links and add up what arrives."""
    sent = links.join(pages.where("n_links > 0 and gain > 0").select("page", "n_links", "gain"), "page").select(
        F.col("target").alias("page"), F.lit(0).cast("long").alias("n_links"),
        (F.col("gain") * damping / F.col("n_links")).alias("gain"), F.lit(0.0).alias("last_gain"), F.lit(0.0).alias("total"),
    )
    kept = pages.select("page", "n_links", F.lit(0.0).alias("gain"), F.col("gain").alias("last_gain"), "total")
    summed = kept.union(sent).groupBy("page").agg(*(F.sum(c).alias(c) for c in ("n_links", "gain", "last_gain", "total")))
    return summed.withColumn("total", F.col("total") + F.col("gain"))


def page_importance(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """Importance of every page, all of them summing to 1: ``page, importance``.

    ``links`` has ``page`` and ``target``; repeated links count once.  Each
    value is exact to the relative ``tolerance``: after the gain of a pass, later
    ones can add at most the gain times ``damping / (1 - damping)`` in all, and
    at most a geometric series to a page if no page's gain grew.
    """
    links = store(links.select("page", "target").distinct(), "page_links")
    ends = links.select("page", F.lit(1).cast("long").alias("n")).union(links.select("target", F.lit(0).cast("long")))
    one = F.lit(1.0)
    pages = ends.groupBy("page").agg(F.sum("n").alias("n_links")).select("page", "n_links", one.alias("gain"), one.alias("last_gain"), one.alias("total"))
    while True:
        for _ in range(_PASSES):
            pages = _pass(pages, links, damping)
        pages = store(pages, "page_importance")
        growth = F.max(F.when(F.col("gain") > 0, F.col("gain") / F.col("last_gain")))
        gained, largest, ratio, total = pages.agg(F.sum("gain"), F.max(F.col("gain") / F.col("total")), growth, F.sum("total")).first()
        missing = (gained or 0.0) * damping / (1 - damping)
        if ratio and ratio < 1:
            missing = min(missing, largest * ratio / (1 - ratio))
        if missing <= tolerance / 4:
            return pages.select("page", (F.col("total") / F.lit(total)).alias("importance"))
