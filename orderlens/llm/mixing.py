"""Interleaving sources so that every stretch of the output keeps their target weights.

Each source's documents are dealt into blocks of equal text volume. The n-th block of a
source with weight w may start at time (n - 1) / w and is due at n / w; serving the
block with the earliest deadline among those released keeps every source within one
block of its share at any time. Weights are whole numbers of slots in a period, so one
period is scheduled and then repeats. When a source ends, its later slots stay empty:
no document is dropped or repeated.

Null and empty source names are one source, a null text has volume 1, repeated rows are
documents of their own, and an empty table gives an empty result. Other columns pass
through unchanged, whatever their names.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

BLOCK_CHARS = 100_000
# A period is long enough for the smallest weight to earn a slot, within these bounds.
LEAST_SLOTS, MOST_SLOTS = 1_000, 200_000
# Without target weights, a source weighs its volume to this power: large ones are damped.
VOLUME_POWER = 0.5
# Documents numbered together by one task.
DOCS_PER_PART = 5_000


def whole_slots(weights: Mapping[str, float]) -> dict[str, int]:
    """Slots per period of every source, at least one each, as near to ``weights`` as whole numbers allow."""
    total = sum(weights.values())
    least = min((w for w in weights.values() if w > 0), default=1)
    slots = min(max(LEAST_SLOTS, round(total / least)), MOST_SLOTS)
    return {s: max(1, round(slots * w / total)) if total else 1 for s, w in weights.items()}


def schedule(shares: Mapping[str, int]) -> dict[str, list[int]]:
    """For one period, the slots at which each source's blocks run, earliest deadline first."""
    period = sum(shares.values())
    waiting = [(0, s, 0) for s in sorted(shares)]  # release time, source, block
    ready: list[tuple[int, str, int]] = []  # deadline, source, block
    heapq.heapify(waiting)
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, source, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // shares[source]), source, block))
        _, source, block = heapq.heappop(ready)
        slots[source].append(now)
        if block + 1 < shares[source]:
            heapq.heappush(waiting, ((block + 1) * period // shares[source], source, block + 1))
    return slots


def _placed(docs: DataFrame, weights: Mapping[str, float] | None, volume: Column | None, source: str, id_column: str) -> DataFrame:
    """``row`` (all columns of ``docs``) and ``place``, see :func:`interleave`."""
    spark = docs.sparkSession
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    volume = (F.coalesce(F.length("text") if volume is None else volume, F.lit(0)) + 1).cast("long")
    # One row per source: what the weights are about, not the documents.
    sizes = {r[0]: (r[1], r[2]) for r in docs.groupBy(name).agg(F.sum(volume), F.count("*")).collect()}
    if weights is None:
        weights = {s: v**VOLUME_POWER for s, (v, _) in sizes.items()}
    shares = whole_slots({s: weights.get(s, 0) for s in sizes}) if sizes else {}
    period = sum(shares.values())
    plan = [
        {"_source": s, "_share": shares[s], "_slots": slots, "_parts": -(-sizes[s][1] // DOCS_PER_PART)}
        for s, slots in schedule(shares).items()
    ]
    plan_type = "array<struct<_source:string,_share:bigint,_slots:array<bigint>,_parts:int>>"
    # A few numbers per slot of one period.
    planned = F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), plan_type))))

    # Running volumes: within parts of a source, then over the parts' totals.
    order = F.xxhash64(F.col(id_column).cast("string"))
    # One column for the whole row, so that its names cannot clash with those added here.
    packed = docs.select(
        F.struct("*").alias("row"), name.alias("_source"), volume.alias("_volume"), order.alias("_order"), F.col(id_column).alias("_id")
    )
    dealt = packed.join(planned, "_source")
    dealt = dealt.withColumn("_part", F.pmod("_order", F.col("_parts").cast("long")))
    totals = dealt.groupBy("_source", "_part").agg(F.sum("_volume").alias("_total"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_part").orderBy("_order", "_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_before", F.coalesce(F.sum("_volume").over(inside), F.lit(0))).join(starts, ["_source", "_part"])
    at = F.col("_start") + F.col("_before")
    block = F.floor(at / BLOCK_CHARS)
    slot = F.floor(block / F.col("_share")) * period + F.get("_slots", (block % F.col("_share")).cast("int"))
    place = F.struct(
        (F.col("_share") / F.lit(float(max(period, 1)))).alias("share"),
        block.alias("block"),
        slot.alias("slot"),
        (at % BLOCK_CHARS).alias("at"),
    )
    return placed.select("row", place.alias("place"))


def interleave(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    volume: Column | None = None,
    source: str = "source",
    id_column: str = "doc_id",
    place_column: str = "_place",
) -> DataFrame:
    """``docs`` with a new struct: the source's ``share``, the ``block``, its ``slot``, and ``at`` inside it.

    Ordering by slot and ``at`` gives the mixed sequence. ``volume`` is what a document
    counts for, by default the length of its ``text``.
    """
    if place_column in docs.columns:
        raise ValueError(f"the table has a column {place_column}; name another as place_column")
    return _placed(docs, weights, volume, source, id_column).select("row.*", F.col("place").alias(place_column))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """The same rows and columns, sorted into the mixed sequence."""
    return _placed(docs, weights, None, "source", "doc_id").orderBy("place.slot", "place.at").select("row.*")


def mixing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its source, the source's share of the mixture, and its place in the mixed sequence."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("chars"))
    return interleave(docs, volume=F.col("chars")).select("doc_id", "source", "_place.*")
