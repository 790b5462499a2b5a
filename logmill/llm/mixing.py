"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its shuffled documents.  A document's virtual
finish time is the number of words its source has sent by then, divided by the
source's target; serving documents by that time keeps all sources in step with
their targets.  All sendings are sorted by it and cut where the total budget is
spent, close to time 1.  A source whose target exceeds its size starts over
once it has sent all.  Documents that are long for their source go out in
packets, so that no single one carries a source far from its target.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.common import stored, whole_rows, word_count
from logmill.llm.places import dealt_by_range

# A packet holds at most this part of its source's target, but at least one word.
PACKET_SHARE = 0.001
SENDING_ORDER = ["finish", "at", "source", "from"]


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in the order of their names,
    NULL last, have ``weights`` in turn.  Targets share ``share`` times all
    words by weight, none above ``most`` times its source; what exceeds that
    goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source from here on
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    # A source reaches its limit the sooner, the smaller the limit is for its weight.
    full_at = F.col("limit") / F.col("weight")
    sooner = Window.orderBy(full_at, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    budget = F.sum("source_size").over(every) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("limit").over(sooner), F.lit(0.0))) / (
        F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(sooner), F.lit(0.0))
    )
    levels = sources.withColumn("level", level)
    reached = F.min(F.when(full_at >= F.col("level") * (1 - 1e-12), F.struct(full_at, "level"))).over(every)["level"]
    target = F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """How much of each document the mix takes, in the order in which the mix sends them.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored
    and rows that repeat a ``doc_id`` are queued each.  Returns ``doc_id, size, source_size, target, taken,
    virtual_finish``: ``taken`` counts words and exceeds ``size`` when a
    document is sent again; the time is that of its first packet.  A source ends
    within a packet of its target, and the document it then sends is taken in
    part.  NULL texts have size 0 and NULL is a source of its own.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.monotonically_increasing_id().alias("row"))
    sizes = stored(sizes, "sizes")
    targets = source_targets(sizes, weights, share, most)
    # As many shuffled buckets as documents in a bucket, so that neither level of the sums grows large.
    buckets = max(1, math.isqrt(sizes.count()))
    shuffled = sizes.withColumn("at", F.xxhash64("doc_id", F.lit(seed)))
    shuffled = shuffled.withColumn("bucket", F.pmod("at", F.lit(buckets))).repartition("bucket")
    queue = Window.partitionBy("bucket", "source").orderBy("at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    queued = shuffled.withColumn("within", F.coalesce(F.sum("size").over(queue), F.lit(0)))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    starts = starts.select(F.col("source").alias("of"), F.col("bucket").alias("nth"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    starts = starts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    placed = queued.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("nth")))
    placed = placed.withColumn("start", F.col("before") + F.col("within"))
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    sent = _within_budget(dealt_by_range(_packets(placed), [], SENDING_ORDER, "packets"), budget)
    mixed = sent.groupBy("row", "doc_id", "size", "source_size", "target").agg(
        F.sum("taken").alias("taken"), F.min("finish").alias("virtual_finish")
    )
    return mixed.drop("row").repartitionByRange("virtual_finish", "doc_id").sortWithinPartitions("virtual_finish", "doc_id")


def _packets(placed: DataFrame) -> DataFrame:
    """Both sendings of each document in packets: where they start in the queue (``from``), their ``words`` and ``finish`` time.

    A source that has sent its target starts no further packet.  A document that
    comes too late keeps its first packet, without words.
    """
    packet = F.greatest(F.lit(1), F.floor(F.col("target") * PACKET_SHARE))
    sendings = placed.select("*", packet.alias("packet"), F.explode(F.array(F.lit(0), F.lit(1))).alias("again"))
    sendings = sendings.withColumn("start", F.col("start") + F.col("again") * F.col("source_size"))
    in_time = F.ceil(F.least(F.col("size"), F.ceil("target") - F.col("start")) / F.col("packet"))
    sendings = sendings.withColumn("in_time", in_time).where("in_time > 0 or again = 0")
    packets = sendings.withColumn("nth", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("in_time", F.lit(1)) - 1)))
    offset = F.col("nth") * F.col("packet")
    words = F.least(F.col("packet"), F.col("size") - offset)
    start = F.col("start") + offset
    return packets.select(
        "row", "doc_id", "source", "size", "source_size", "target", "at", start.alias("from"),
        F.when(F.col("in_time") > 0, words).otherwise(0).alias("words"), F.try_divide(start + words, F.col("target")).alias("finish"),
    )


def _within_budget(packets: DataFrame, budget: int) -> DataFrame:
    """Packets with the words ``taken`` when they are sent by finish time until ``budget`` words are spent."""
    earlier = lambda rows: rows.rowsBetween(Window.unboundedPreceding, -1)
    slots = packets.groupBy(F.col("slot").alias("nth")).agg(F.sum("words").alias("n"))  # one row per partition
    slots = slots.select("nth", F.coalesce(F.sum("n").over(earlier(Window.orderBy("nth"))), F.lit(0)).alias("before"))
    within = F.coalesce(F.sum("words").over(earlier(Window.partitionBy("slot").orderBy(*SENDING_ORDER))), F.lit(0))
    left = F.lit(budget) - F.col("before") - within
    return packets.join(slots, F.col("slot") == F.col("nth")).withColumn("taken", F.greatest(F.lit(0), F.least(F.col("words"), left)))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix, whole, repeated as often as it takes them.

    A document that the budget cuts stays if at least half of it was taken;
    one without words costs nothing and stays once.  Rows that share a
    ``doc_id``, or have none, are repeated equally often.
    """
    size, taken = F.sum("size"), F.sum("taken")
    times = F.when(size == 0, 1).otherwise(F.round(F.try_divide(taken, size)).cast("int"))
    copies = mix.groupBy(F.col("doc_id").alias("taken_id")).agg(times.alias("times")).where("times > 0")
    taken_rows = whole_rows(docs, F.col("doc_id")).join(copies, F.col("doc_id").eqNullSafe(F.col("taken_id")))
    return taken_rows.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
