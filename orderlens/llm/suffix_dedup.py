"""Removing every byte covered by a 200-byte string that occurs more than once.

Comparing all strings with all would move each byte hundreds of times. Instead, the
strings starting next to each other are described by the smallest hash of the 32-byte
grams inside them: equal strings have equal smallest grams, so only neighbourhoods (spans)
whose gram occurs again are compared. Spans with equal bytes are compared once.

Spans are dealt to shards by their gram. A shard joins its spans into one text, sorts its
suffixes by Larsson-Sadakane refinement and finds equal strings by Kasai's common prefixes.
A gram with very many spans is spread over several shards, which each publish the strings
they hold; the lists are merged by binary search, so no shard grows with one passage.

Texts are UTF-8 bytes, a null text is empty, and strings never cross documents. Rows that
share a document id are taken for copies of one row and judged once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm import tables

LENGTH = 200
GRAM = 32
SHARD_SPANS = 10_000
# Positions per piece of a long text; hashes and positions share one 64-bit word.
POSITION_BITS = 22

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _grams(text: np.ndarray) -> np.ndarray:
    """64-bit hash of the ``GRAM`` bytes from every position."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)].copy().view("<u8")[:, 0]
    n = len(text) - GRAM + 1
    mixed = np.zeros(n, np.uint64)
    for at in range(0, GRAM, 8):
        mixed = (mixed ^ words[at : at + n]) * _ODD
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, gram, start, strings)`` of the runs of neighbouring strings with the same smallest gram."""
    joined = b"".join(texts)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    pieces = []
    step = (1 << POSITION_BITS) - LENGTH
    low = np.uint64((1 << POSITION_BITS) - 1)
    for begin in range(0, max(len(joined) - LENGTH + 1, 0), step):
        grams = _grams(np.frombuffer(joined, np.uint8, min(step + LENGTH - 1, len(joined) - begin), begin))
        best = _sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) & low
        at = begin + np.arange(len(best))
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(np.append(0, ends), begin, begin + len(best))))
        whole = at + LENGTH <= ends[owner]
        best, at, owner = best[whole].astype(np.int64), at[whole], owner[whole]
        if len(at):
            starts = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (owner[1:] != owner[:-1])]))
            of = owner[starts]
            counts = np.diff(np.append(starts, len(best)))
            pieces.append((of, grams[best[starts]].view(np.int64), at[starts] - (ends - sizes)[of], counts))
    if not pieces:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(p) for p in zip(*pieces))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. Groups sharing a prefix are refined by the rank of what follows it."""
    n = len(text)
    # Seven bytes at once; 0 stands for the end of the text, which comes before any byte.
    codes = np.concatenate([text.astype(np.int64) + 1, np.zeros(7, np.int64)])
    first = codes[:n].copy()
    for at in range(1, 7):
        first = first * 257 + codes[at : at + n]
    order = np.argsort(first)
    new = np.concatenate([[True], first[order][1:] != first[order][:-1]])
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    sorted_alone = new & np.append(new[1:], True)
    open_at, depth = np.flatnonzero(~sorted_alone), 7
    while len(open_at) and depth < 2 * n:
        suffix = order[open_at]
        group, follows = rank[suffix], rank[np.minimum(suffix + depth, n)]
        inside = np.argsort(group * (n + 1) + follows + 1)
        suffix, group, follows = suffix[inside], group[inside], follows[inside]
        order[open_at] = suffix
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (follows[1:] != follows[:-1])])
        rank[suffix] = open_at[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        open_at, depth = open_at[~(new & np.append(new[1:], True))], 2 * depth
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes each suffix shares with the one before it in ``order``.

    Read in text order, a suffix shares one byte less than the suffix a byte earlier,
    unless the bytes before the two compared suffixes differ; only there are bytes compared.
    """
    n = len(text)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], n
    at = np.arange(n)
    fresh = np.ones(n, bool)
    inner = (at > 0) & (before > 0) & (before < n)
    fresh[inner] = text[at[inner] - 1] != text[before[inner] - 1]
    fresh[1:] |= before[:-1] == n
    shared = np.zeros(n, np.int64)
    i = np.flatnonzero(fresh & (before < n))
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: n + 1].copy().view("<u8")[:, 0]
    while len(i):
        a, b = i + shared[i], before[i] + shared[i]
        room = n - np.maximum(a, b)
        different = words[a] ^ words[b]
        lowest = different & (~different + np.uint64(1))
        equal = np.where(different == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        equal = np.minimum(equal, room)
        shared[i] += equal
        i = i[(equal == 8) & (room > 8)]
    start = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(shared[start] - (at - start), 0)[order]


def string_classes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, start, class)`` of every ``LENGTH``-byte string in ``texts``; equal strings share a class."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    begin = np.cumsum(sizes) - sizes
    order = suffix_array(joined)
    classes = np.cumsum(common_prefixes(joined, order) < LENGTH)
    whole = order + LENGTH <= (begin + sizes)[owner[order]]
    order, classes = order[whole], classes[whole]
    return owner[order], order - begin[owner[order]], classes


def repeated_strings(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id, starts, counts``: per document, runs of neighbouring strings that occur more than once."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t.encode() for t in batch["text"]]
            owner, grams, starts, counts = spans(texts)
            digests = [
                xxhash.xxh3_64_intdigest(texts[o][s:e]) - 2**63
                for o, s, e in zip(owner.tolist(), starts.tolist(), (starts + counts + LENGTH - 1).tolist())
            ]
            yield pd.DataFrame({
                "id": batch["id"].to_numpy()[owner], "gram": grams, "start": starts, "strings": counts, "span": np.array(digests, np.int64)
            })

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where(F.octet_length("text") >= LENGTH)
    found = rows.mapInPandas(describe, f"id {id_type}, gram bigint, start bigint, strings bigint, span bigint")
    same_gram = Window.partitionBy("gram")
    again = found.withColumn("uses", F.count("*").over(same_gram)).where("uses > 1")
    again = tables.materialize(again, "recurring-spans")

    distinct = again.groupBy("gram", "span").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "strings")).alias("place"))
    rivals = distinct.groupBy("gram").agg(F.count("*").alias("rivals")).where("rivals > 1")
    compared = distinct.join(rivals, "gram")
    n_shards = max(1, compared.count() // SHARD_SPANS)
    parts = F.ceil(F.col("rivals") / SHARD_SPANS)
    # A gram's spans meet in one shard, or in as many as they fill.
    shard = F.pmod(F.xxhash64("gram", F.pmod("span", parts)), F.lit(n_shards))
    listed = compared.select("place.*", "span", "copies", shard.alias("shard"), (parts > 1).alias("spread"))
    by_document = listed.groupBy("id").agg(F.collect_list(F.struct("start", "strings", "span", "copies", "shard", "spread")).alias("cuts"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for value, cuts in zip(batch["text"], batch["cuts"]):
                data = value.encode()
                for c in cuts:
                    start = c["start"]
                    out.append((c["shard"], c["spread"], c["span"], c["copies"], data[start : start + c["strings"] + LENGTH - 1]))
            yield pd.DataFrame(out, columns=["shard", "spread", "span", "copies", "bytes"])

    cuts = rows.join(by_document, "id")
    dealt = cuts.select("text", "cuts").mapInPandas(cut, "shard bigint, spread boolean, span bigint, copies bigint, bytes binary")

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        """Runs of strings found again in the shard (``string`` null), and strings other shards may hold."""
        shard = shard.drop_duplicates("span")
        owner, start, classes = string_classes(list(shard["bytes"]))
        copies = shard["copies"].to_numpy()[owner]
        uses = np.bincount(classes, weights=copies)[classes]
        span = shard["span"].to_numpy()[owner]
        place = np.sort((owner * (1 << 40) + start)[uses > 1])
        first = np.flatnonzero(np.concatenate([[True], np.diff(place) != 1])) if len(place) else place
        known = pd.DataFrame({
            "span": shard["span"].to_numpy()[place[first] >> 40], "at": place[first] & ((1 << 40) - 1),
            "count": np.diff(np.append(first, len(place))), "string": pd.array([None] * len(first), "Int64"), "known": True,
        })
        spread = np.flatnonzero(shard["spread"].to_numpy()[owner])
        _, first = np.unique(classes[spread], return_index=True)
        asked = spread[first]
        data = list(shard["bytes"])
        strings = [xxhash.xxh3_64_intdigest(data[o][s : s + LENGTH]) - 2**63 for o, s in zip(owner[asked].tolist(), start[asked].tolist())]
        other = pd.DataFrame({
            "span": span[asked], "at": start[asked], "count": 1, "string": pd.array(strings, "Int64"), "known": uses[asked] > 1,
        })
        return pd.concat([known, other])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        """Strings not known to repeat that another shard's sorted list holds too."""
        strings = np.sort(group["string"].to_numpy(np.int64))
        asked = group[~group["known"]]
        own = asked["string"].to_numpy(np.int64)
        held = np.searchsorted(strings, own, "right") - np.searchsorted(strings, own, "left")
        return asked.loc[held > 1, ["span", "at", "count"]]

    judged = tables.materialize(
        dealt.groupBy("shard").applyInPandas(compare, "span bigint, at bigint, count bigint, string bigint, known boolean"), "shard-strings"
    )
    across = judged.where("string IS NOT NULL").groupBy(F.pmod("string", F.lit(16 * n_shards))).applyInPandas(merge, "span bigint, at bigint, count bigint")
    repeated = judged.where("string IS NULL").select("span", "at", "count").unionByName(across)

    # A span with copies repeats as a whole.
    runs = repeated.groupBy("span").agg(F.collect_list(F.struct("at", "count")).alias("runs"))
    copied = distinct.where("copies > 1").select("span", F.lit(True).alias("copied")).distinct()
    marked = again.join(copied, "span", "left").join(runs, "span", "left")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("at"), F.col("strings").alias("count")))
    placed = marked.select("id", "start", F.explode(F.when(F.col("copied"), whole).otherwise(F.col("runs"))).alias("r"))
    return placed.groupBy("id").agg(F.collect_set(F.struct((F.col("start") + F.col("r.at")).alias("start"), F.col("r.count").alias("count"))).alias("runs"))


def remove_repeats(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column, kept, removed`` of every row: the bytes left, and the ``start, end`` of what was removed."""
    runs = tables.materialize(repeated_strings(docs, text, id_column), "repeated-strings")

    @F.pandas_udf("struct<kept:binary, removed:array<struct<start:bigint, end:bigint>>>")
    def without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for value, runs in zip(texts, found):
            data, at, parts, gaps = value.encode(), 0, [], []
            for start, count in sorted((r["start"], r["count"]) for r in runs):
                end = start + count + LENGTH - 1
                if gaps and start <= gaps[-1]["end"]:
                    gaps[-1]["end"] = max(gaps[-1]["end"], end)
                else:
                    gaps.append({"start": start, "end": end})
            for gap in gaps:
                parts.append(data[at : gap["start"]])
                at = gap["end"]
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gaps)
        return pd.DataFrame({"kept": kept, "removed": removed})

    none = F.array().cast("array<struct<start:bigint,count:bigint>>")
    joined = docs.select(id_column, F.coalesce(F.col(text), F.lit("")).alias("_text")).join(runs.withColumnRenamed("id", id_column), id_column, "left")
    return joined.select(id_column, without("_text", F.coalesce("runs", none)).alias("_r")).select(id_column, "_r.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size in bytes, what the removal of repeated strings takes, and a digest of the rest."""
    left = remove_repeats(tables.read(spark, folder, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return left.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
