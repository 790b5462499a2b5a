"""Endpoint templates: paths that differ only in an item name or number, folded into one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.sources.sinks import store


def endpoint_templates(clean: DataFrame, limit: int = 40) -> DataFrame:
    """Requests and distinct endpoints per template: ``template, requests, endpoints``.

    Paths are settled one segment at a time.  Where paths that were settled
    alike continue with more than ``limit`` different texts, that segment
    becomes ``*`` for all of them, and paths that thereby became equal count as
    one from then on.  A group of at most ``limit`` paths can never branch that
    widely further down, so it is finished as written; what is left shrinks
    fast, and deep paths cost no pass each.
    """
    per_endpoint = clean.groupBy("endpoint").agg(F.count(F.lit(1)).alias("requests"))
    paths = per_endpoint.groupBy(F.split(F.substring_index("endpoint", "?", 1), "/", -1).alias("rest")).agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("endpoints")
    )
    left = store(paths.select(F.array().cast("array<string>").alias("settled"), "rest", "requests", "endpoints"), "endpoint_paths")
    finished = []
    while not left.isEmpty():
        branches = left.where(F.size("rest") > 0).groupBy("settled", F.get("rest", F.lit(0)).alias("next")).agg(F.count(F.lit(1)).alias("n"))
        groups = branches.groupBy("settled").agg(F.sum("n").alias("paths"), F.count(F.lit(1)).alias("texts"))
        # At most one group per `limit` paths, so Spark can broadcast them unless they are very many.
        grouped = left.join(groups.where(F.col("paths") > limit), "settled", "left")
        done = F.col("paths").isNull() | (F.size("rest") == 0)
        segment = F.when(F.col("texts") > limit, F.lit("*")).otherwise(F.get("rest", F.lit(0)))
        settled = F.when(done, F.concat("settled", "rest")).otherwise(F.concat("settled", F.array(segment)))
        rest = F.when(~done, F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(0))))
        passed = grouped.select(settled.alias("settled"), rest.alias("rest"), "requests", "endpoints")
        passed = store(passed.groupBy("settled", "rest").agg(F.sum("requests").alias("requests"), F.sum("endpoints").alias("endpoints")), "endpoint_paths")
        finished.append(passed.where(F.col("rest").isNull()))
        left = passed.where(F.col("rest").isNotNull())
    every = reduce(DataFrame.union, finished) if finished else left
    return every.groupBy(F.array_join("settled", "/").alias("template")).agg(
        F.sum("requests").alias("requests"), F.sum("endpoints").alias("endpoints")
    )
