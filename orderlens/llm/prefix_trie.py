"""The trie of all conversations: which openings they share, and what keeping each once would save.

Every prefix of a conversation is known by a digest. A count-min sketch of all digests never
counts too low: where it says one, no other conversation begins that way, and the task that
holds the prefix knows its node already. Only the other prefixes are shuffled and grouped
exactly. The sketch has a fixed greatest size. When it fills up, it proves less and more
prefixes are shuffled, but the nodes stay the same.

Each node is named by the smallest conversation that passes through it, its first member. A
conversation is then the first member of all its nodes from some depth on, so sums over a
subtree need no walk through the trie: every conversation adds what it stands for to its nodes.

Turns are taken by their number, null first; equal numbers in a fixed order. A null role or
text counts as empty, and a repeated turn as a turn of its own. No turns and no conversations
give no nodes. Columns other than those named below are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

SKETCH_ROWS = 3
# Cells of a sketch row. The greatest number takes 100 MB of a task while counting and 12 MB once counted.
LEAST_CELLS, MOST_CELLS = 2**16, 2**25
BLOCK_CELLS = 2**16
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, the empty one included.

    ``conv_id, depth, node, parent`` (128-bit digests), ``size`` (UTF-8 bytes of the last
    text) and ``is_end`` (whether it is the whole conversation). Only digests of texts are
    shuffled. A prefix's digest joins those of its turns and their places by exclusive or,
    so it runs along a conversation of any length in constant memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select(
        "conv_id",
        F.lit(1).alias("kind"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit("second"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("size"),
    )
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    nothing = F.lit(0).cast("long")
    starts = ids.distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).alias("turn"), nothing.alias("a"), nothing.alias("b"), nothing.alias("size")
    )
    in_order = Window.partitionBy("conv_id").orderBy("kind", F.col("turn").asc_nulls_first(), "a", "b")
    placed = said.unionByName(starts).select(
        "conv_id", "size", "a", "b",
        (F.row_number().over(in_order) - 1).alias("depth"),
        F.lead("kind").over(in_order).isNull().alias("is_end"),
    )
    own = lambda first, second: F.when(F.col("depth") > 0, F.xxhash64("depth", first, second)).otherwise(nothing)
    placed = placed.withColumn("a", own("a", "b")).withColumn("b", own("b", "a"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    chained = placed.withColumn("all_a", F.bit_xor("a").over(so_far)).withColumn("all_b", F.bit_xor("b").over(so_far))
    parent = F.struct(F.col("all_a").bitwiseXOR(F.col("a")).alias("a"), F.col("all_b").bitwiseXOR(F.col("b")).alias("b"))
    return chained.select(
        "conv_id", "depth", F.struct(F.col("all_a").alias("a"), F.col("all_b").alias("b")).alias("node"),
        F.when(F.col("depth") > 0, parent).alias("parent"), "size", "is_end",
    )


def cells_of(digests: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each digest in each row of the sketch, numbered through all rows."""
    values = digests.astype(np.int64).view(np.uint64)
    for row in range(SKETCH_ROWS):
        mixed = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15 + 2 * row * 0x51ED2701)
        yield (mixed >> np.uint64(64 - width.bit_length() + 1)).astype(np.int64) + row * width


def count_min_sketch(digests: DataFrame, width: int) -> np.ndarray:
    """One bit for every cell of the sketch over the column ``digest``: whether it was met more than once.

    Every task counts for itself, up to two. The counts are added block by block as they
    arrive, so no task holds more than its own sketch or one block.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(SKETCH_ROWS * width, np.uint8)
        for batch in batches:
            for cells in cells_of(batch["digest"].to_numpy(), width):
                found, times = np.unique(cells, return_counts=True)
                seen[found] = np.minimum(seen[found] + times, 2)
        for no, block in enumerate(seen.reshape(-1, BLOCK_CELLS)):
            if block.any():
                yield pd.DataFrame({"block": [no], "counts": [block.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        no, total = None, None
        for batch in batches:
            for block, counts in zip(batch["block"], batch["counts"]):
                if block != no:
                    if no is not None:
                        yield pd.DataFrame({"block": [no], "repeated": [np.packbits(total > 1).tobytes()]})
                    no, total = block, np.zeros(BLOCK_CELLS, np.uint8)
                total = np.minimum(total + np.frombuffer(counts, np.uint8), 2)
        if no is not None:
            yield pd.DataFrame({"block": [no], "repeated": [np.packbits(total > 1).tobytes()]})

    counted = digests.select("digest").mapInPandas(count, "block int, counts binary")
    added = counted.repartition("block").sortWithinPartitions("block").mapInPandas(add, "block int, repeated binary")
    bits = np.zeros((SKETCH_ROWS * width // BLOCK_CELLS, BLOCK_CELLS // 8), np.uint8)
    for block in added.toLocalIterator():
        bits[block.block] = np.frombuffer(block.repeated, np.uint8)
    return bits.reshape(-1)


def _proved_single(rows: DataFrame) -> DataFrame:
    """``rows`` with ``single``: whether the sketch proves that no other conversation has this prefix."""
    width = LEAST_CELLS
    while width < min(2 * rows.count(), MOST_CELLS):
        width *= 2
    sketch = rows.sparkSession.sparkContext.broadcast(count_min_sketch(rows.select(F.col("node.a").alias("digest")), width))

    @F.pandas_udf("boolean")
    def counted_once(digests: pd.Series) -> pd.Series:
        once = np.zeros(len(digests), bool)
        for cells in cells_of(digests.to_numpy(), width):
            once |= (sketch.value[cells >> 3] >> (7 - (cells & 7)) & 1) == 0
        return pd.Series(once)

    # What goes on from a prefix that occurs once occurs once, too.
    above = F.coalesce("parent.a", "node.a")
    return rows.withColumn("single", counted_once("node.a") | counted_once(above))


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256`` from ``node, conv_id``: SHA-256 of each node's ids, ascending and comma-joined.

    The hash of a list can only be taken from its start to its end. Sorting and joining are
    spread over tasks by ranges of ids, and one task then reads a node's joined pieces.
    """
    flat = ends.select("node.a", "node.b", "conv_id")

    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch.groupby(["a", "b"], sort=False)["conv_id"]
            yield ids.agg(first="min", ids=lambda own: ",".join(map(str, own))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node is not None:
                    yield pd.DataFrame({"a": [node[0]], "b": [node[1]], "ends_sha256": [running.hexdigest()]})
                node, running = (a, b), hashlib.sha256(ids.encode())
        if node is not None:
            yield pd.DataFrame({"a": [node[0]], "b": [node[1]], "ends_sha256": [running.hexdigest()]})

    ranges = flat.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    joined = ranges.mapInPandas(join_ids, "a long, b long, first long, ids string")
    by_node = joined.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return by_node.mapInPandas(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _id_digest(conv_id: Column) -> Column:
    return F.sha2(conv_id.cast("string"), 256)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` (``conv_id``) may name more of them, which then have no turns. Columns:
    ``conv_id`` (the first member), ``depth`` in turns, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (childless nodes of the subtree), ``saved_tokens`` (bytes of text
    in the subtree that repeat) and ``ends_sha256`` (digest of the ids that end here).
    """
    rows = tables.materialize(prefixes(turns, conversations), "conversation-prefixes")
    rows = tables.materialize(_proved_single(rows), "screened-prefixes")
    shared, single = rows.where("NOT single"), rows.where("single")

    end_id = F.when(F.col("is_end"), F.col("conv_id"))
    nodes = tables.materialize(
        shared.groupBy("node").agg(
            F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"), F.max("size").alias("size"), F.count(end_id).alias("n_ends"), F.min(end_id).alias("end_id"),
        ),
        "shared-prefixes",
    )
    children = nodes.select("parent").unionByName(single.select("parent")).where("parent IS NOT NULL")
    children = children.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = tables.materialize(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "counted-prefixes")

    # What a first member stands for: the savings of its nodes, and its end if nothing goes on from there.
    stands_for = nodes.select("conv_id", "depth", "saved", (F.col("n_children") == 0).cast("int").alias("leaf")).unionByName(
        single.where("is_end").select("conv_id", "depth", F.lit(0).cast("long").alias("saved"), F.lit(1).alias("leaf"))
    )
    stands_for = stands_for.groupBy("conv_id").agg(
        F.min("depth").alias("from_depth"), F.sum("saved").alias("saved"), F.max("leaf").alias("leaf")
    )
    below = shared.select("node", "conv_id", "depth").join(stands_for.where("saved > 0 OR leaf > 0"), "conv_id")
    below = below.groupBy("node").agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.when(F.col("depth") < F.col("from_depth"), F.col("saved"))).alias("saved_below")
    )
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    ends = shared.where("is_end").select("node", "conv_id").join(nodes.where("n_ends > 1").select("node"), "node", "left_semi")
    first_members = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (
        nodes.withColumn("saved", F.sum("saved").over(deeper))
        .join(below, "node", "left")
        .join(_digests_of_ends(ends), "node", "left")
        .select(
            "conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves",
            (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", _id_digest(F.col("end_id")), F.lit(EMPTY_SHA256)).alias("ends_sha256"),
        )
    )
    one = F.lit(1).cast("long")
    alone = single.select(
        "conv_id", "depth", "parent", one.alias("n_convs"), (~F.col("is_end")).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("is_end"), _id_digest(F.col("conv_id"))).otherwise(EMPTY_SHA256).alias("ends_sha256"),
    )
    # A parent that was not grouped has one member, the same as its child.
    parent = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return found.unionByName(alone).join(first_members, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )
