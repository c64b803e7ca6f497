"""Documents whose word shingles overlap by a given share, and the groups they form.

Two sets of shingles that are similar enough must share one of the first few shingles of
both under any fixed order of all shingles. Two orders are used. Under the first, by hash,
a set must also share enough of a somewhat longer prefix with others; few sets do. Among
those, the second order puts rare shingles first, so common passages make no candidates.
The first shingle that two sets share in that order also bounds how many more they can
share. Pairs within the bound that share a prefix under both orders are verified on their
whole sets.

Documents with equal sets are one node of the search, however many there are. A text of
fewer words than a shingle is one shingle; a text without words, or null, has none and is
linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.components import connect

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Shingles of a set looked at beyond the least prefix, in percent; all but the least prefix must be shared.
MORE_PERCENT = 10
KNOWN_SETS = 500_000

_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64
)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``text``, A-Z in lower case."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(hashes))
    count = len(hashes) - width + 1 if width else 0
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed += hashes[k : k + count] * _MULTIPLIERS[k]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def missing(n: Column) -> Column:
    """Shingles that one of ``n`` may lack in a similar set."""
    return F.floor(n * (100 - MIN_PERCENT) / 100)


def prefix_length(n: int) -> int:
    """Shingles of a set of ``n`` that are looked at under the first order."""
    return n * (100 - MIN_PERCENT + MORE_PERCENT) // 100 + 1


def least_shared(n: Column, length: Column) -> Column:
    """How many of the first ``length`` shingles of ``n`` are also among the first of any similar set.

    One less than the set can lack itself leaves, as a similar set's prefix may be no
    longer than its own and hold a shingle that it lacks.
    """
    return F.greatest(F.lit(1), length - missing(n) - 1)


def _sets(docs: DataFrame, text: str, id_column: str, tokens: str) -> DataFrame:
    """``id, n, node`` of each document and its shingles: ``none``, ``prefix`` or ``all``.

    ``node`` identifies the set. Unless asked for none, a task returns a set only once.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: set[int] = set()
        for batch in batches:
            out = []
            for doc_id, value in zip(batch["id"], batch["text"]):
                found = shingles(value)
                node = xxhash.xxh64_intdigest(found.tobytes()) - 2**63 if len(found) else None
                if tokens != "none":
                    if node is None or node in known:
                        continue
                    known.add(node)
                    if len(known) > KNOWN_SETS:
                        known.clear()
                shown = {"none": None, "prefix": found[: prefix_length(len(found))], "all": found}[tokens]
                out.append((doc_id, len(found), node, shown))
            ids, sizes, nodes, found = zip(*out) if out else ((), (), (), ())
            # Through a float column, as nulls would otherwise make one, nodes would lose digits.
            yield pd.DataFrame({"id": ids, "n": sizes, "node": pd.array(nodes, "Int64"), "tokens": found})

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return rows.mapInPandas(measure, f"id {id_type}, n bigint, node bigint, tokens array<bigint>")


def similar_sets(docs: DataFrame, text: str, id_column: str) -> DataFrame:
    """``node, component`` of all distinct sets that are linked with another one."""
    # First order: by hash. Shingles seen in one set only cannot be shared.
    prefixes = _sets(docs, text, id_column, "prefix").select("id", "n", F.size("tokens").alias("length"), "node", F.explode("tokens").alias("token"))
    same = Window.partitionBy("token")
    shared = prefixes.withColumn("others", F.min("node").over(same) < F.max("node").over(same)).where("others")
    counts = shared.groupBy("id", "n", "length").agg(F.count("*").alias("shared"))
    likely = tables.materialize(counts.where(F.col("shared") >= least_shared(F.col("n"), F.col("length"))).select("id"), "likely-documents")

    candidates = docs.join(likely.withColumnRenamed("id", id_column), id_column, "left_semi")
    sets = tables.materialize(
        _sets(candidates, text, id_column, "all").select("node", "n", "tokens").dropDuplicates(["node"]), "candidate-sets"
    )
    # Second order: rare first, counted over the sets that are left.
    tokens = sets.select("node", "n", F.explode("tokens").alias("token"))
    uses = tokens.groupBy("token").agg(F.count("*").alias("uses")).where("uses > 1")
    # Shingles of one set only come first in the order, but make no buckets.
    ranked = tokens.join(uses, "token").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("uses", "token"))).alias("common"))
    left = missing(F.col("n")) + 1 - (F.col("n") - F.size("common"))
    prefix = F.slice("common", 1, F.greatest(left, F.lit(0)).cast("int"))
    places = ranked.select("node", "n", F.size("common").alias("size"), F.posexplode(prefix).alias("before", "t"))
    traits = F.struct("n", (F.col("size") - F.col("before")).alias("rest")).alias("traits")
    members = tables.materialize(places.select(F.col("t.token").alias("bucket"), "node", traits), "rare-shingles")
    # Where a bucket is the first shingle that two sets share, they share no more than the rest of either.
    most = F.least("traits.rest", "traits_a.rest")
    possible = (100 + MIN_PERCENT) * most >= MIN_PERCENT * (F.col("traits.n") + F.col("traits_a.n"))

    def linked(pairs: DataFrame) -> DataFrame:
        side = lambda k: sets.select(F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("tokens").alias(f"tokens_{k}"))
        both = pairs.join(side("a"), "a").join(side("b"), "b")
        first = lambda k: F.slice(f"tokens_{k}", F.lit(1), (missing(F.col(f"n_{k}")) + 1).cast("int"))
        likely = both.where(F.arrays_overlap(first("a"), first("b")))
        common = F.size(F.array_intersect("tokens_a", "tokens_b"))
        return likely.where(100 * common >= MIN_PERCENT * (F.col("n_a") + F.col("n_b") - common))

    return connect(members, possible, linked)


def duplicate_groups(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column, n_shingles, component_id`` of every row; a component is named by its smallest id."""
    sizes = tables.materialize(_sets(docs, text, id_column, "none").select("id", "n", "node"), "shingle-sets")
    linked = similar_sets(docs, text, id_column)
    groups = sizes.join(linked, "node", "left").withColumn("group", F.coalesce("component", "node"))
    firsts = groups.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("first"))
    return groups.join(firsts, "group", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("first", "id").alias("component_id")
    )


def keep_first_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those similar, directly or in steps, to one with a smaller id."""
    later = duplicate_groups(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(tables.materialize(later, "later-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of distinct shingles and the smallest document it is linked with."""
    return duplicate_groups(tables.read(spark, folder, "documents").select("doc_id", "text"))
