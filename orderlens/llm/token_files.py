"""Token-id files: patched frame-of-reference blocks, written and read by Spark.

The ids of all documents form one sequence in ascending document order. A file
row holds a run of whole documents: their ids in blocks of 1,024, each stored as
differences from the block's minimum at a width that fits 95 % of them, the rest
in an exception list. An index of block starts lets a reader decode any slice.
Parquet carries the rows, so files are committed by Spark and survive lost tasks.

A null text is empty: only the end id is written. Rows with equal or null document
ids are kept, nulls first. An empty table gives an empty set of files.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import tables

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1_024
FITTING_SHARE = 95
RUN_IDS = 1 << 20
# Words that a task knows before it starts anew, which costs time, never ids.
KNOWN_WORDS = 1_000_000
# Characters of the texts whose new words are encoded together, and words in each sequence given to the tokenizer.
GROUP_CHARS = 1_000_000
SEQUENCE_WORDS = 100

# A word with the white space before it is always split and merged by itself, as
# white space after another character starts a new pre-token.
SPACED_WORD = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
# Rarer white space followed by common white space: only there the rule above fails.
MIXED_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000][ \t\r\n]")


def pack(values: np.ndarray, width: int) -> bytes:
    """Pack rows of 64 unsigned integers under ``2**width`` into ``width`` 64-bit words each."""
    columns = np.ascontiguousarray(values.reshape(-1, 64).T, dtype=np.uint64)
    words = np.zeros((width, columns.shape[1]), np.uint64)
    for i in range(64):
        word, bit = divmod(i * width, 64)
        if width:
            words[word] |= columns[i] << np.uint64(bit)
        if bit + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - bit)
    return words.T.astype("<u8").tobytes()


def unpack(data: np.ndarray, width: int) -> np.ndarray:
    """Inverse of :func:`pack`; ``data`` holds little-endian 64-bit words."""
    words = np.ascontiguousarray(data.reshape(-1, width).T) if width else data
    rows = words.shape[1] if width else BLOCK_IDS // 64
    columns = np.zeros((64, rows), np.uint64)
    mask = np.uint64((1 << width) - 1)
    for i in range(64 if width else 0):
        word, bit = divmod(i * width, 64)
        columns[i] = words[word] >> np.uint64(bit)
        if bit + width > 64:
            columns[i] |= words[word + 1] << np.uint64(64 - bit)
        columns[i] &= mask
    return columns.T.reshape(-1)


def write_blocks(ids: np.ndarray) -> tuple[bytes, bytes]:
    """``(block_starts, payload)`` of a sequence of ids; the starts are 32-bit byte offsets."""
    count = -(-len(ids) // BLOCK_IDS)
    if not count:
        return b"", b""
    padded = np.full(count * BLOCK_IDS, ids[-1], np.uint32)
    padded[: len(ids)] = ids
    blocks = padded.reshape(count, BLOCK_IDS)
    least = blocks.min(axis=1)
    above = blocks - least[:, None]
    fitting = np.partition(above, BLOCK_IDS * FITTING_SHARE // 100, axis=1)[:, BLOCK_IDS * FITTING_SHARE // 100]
    widths = np.array([int(fits).bit_length() for fits in fitting])
    outlying = above >> widths[:, None].astype(np.uint32) > 0
    inside = np.where(outlying, 0, above)
    # Blocks of one width are packed together.
    packed: dict[int, bytes] = {}
    for width in np.unique(widths).tolist():
        blocks_of_width, size = np.flatnonzero(widths == width).tolist(), BLOCK_IDS * width // 8
        data = pack(inside[blocks_of_width], width)
        packed |= {no: data[i * size : (i + 1) * size] for i, no in enumerate(blocks_of_width)}
    starts, parts, at = [], [], 0
    for no, (low, width, row, out) in enumerate(zip(least.tolist(), widths.tolist(), above, outlying)):
        outliers = np.flatnonzero(out)
        head = np.array([low, width, len(outliers)], "<u4").tobytes()
        part = head + packed[no] + outliers.astype("<u2").tobytes() + row[outliers].astype("<u4").tobytes()
        starts.append(at)
        parts.append(part)
        at += len(part)
    return np.array(starts, "<u4").tobytes(), b"".join(parts)


def read_blocks(starts: bytes, payload: bytes, n_ids: int, begin: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``begin`` to ``end`` of a sequence of ``n_ids``, decoding only the blocks that hold them."""
    end = n_ids if end is None else min(end, n_ids)
    if begin >= end:
        return np.zeros(0, np.uint32)
    offsets = np.frombuffer(starts, "<u4")
    first, last = begin // BLOCK_IDS, (end - 1) // BLOCK_IDS
    out = np.empty((last - first + 1, BLOCK_IDS), np.uint32)
    heads = [(no, at, *struct.unpack_from("<3I", payload, at)) for no, at in enumerate(offsets[first : last + 1].tolist())]
    # Blocks of one width are unpacked together.
    for width in {head[3] for head in heads}:
        words, same = BLOCK_IDS * width // 64, [head for head in heads if head[3] == width]
        data = np.concatenate([np.frombuffer(payload, "<u8", words, at + 12) for _, at, *_ in same])
        out[[head[0] for head in same]] = unpack(data, width).reshape(-1, BLOCK_IDS) if width else 0
    for no, at, low, width, n_outliers in heads:
        at += 12 + BLOCK_IDS * width // 8
        where = np.frombuffer(payload, "<u2", n_outliers, at)
        out[no, where] = np.frombuffer(payload, "<u4", n_outliers, at + 2 * n_outliers)
        out[no] += np.uint32(low)
    return out.reshape(-1)[begin - first * BLOCK_IDS : end - first * BLOCK_IDS]


def _tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordTable:
    """The ids of every distinct word met so far, which the tokenizer encodes once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        # A byte-level token has a character for every byte that it stands for.
        vocabulary = tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words are encoded as sequences, and cut apart again by their bytes."""
        if not words:
            return []
        sequences = [words[i : i + SEQUENCE_WORDS] for i in range(0, len(words), SEQUENCE_WORDS)]
        found = self.tokenizer.encode_batch_fast(sequences, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
        reached, ends = np.cumsum(self.sizes[ids]), np.cumsum([len(word.encode()) for word in words])
        if len(ids) == 0 or reached[-1] != ends[-1]:
            # The vocabulary lacks some bytes.
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        cuts, data = (4 * np.searchsorted(reached, ends) + 4).tolist(), ids.tobytes()
        return [data[start:end] for start, end in zip([0, *cuts], cuts)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        # A text with mixed white space is a single word.
        words = [[text] if MIXED_SPACE.search(text) else SPACED_WORD.findall(text) for text in texts]
        every = list(chain.from_iterable(words))
        found = list(map(self.known.get, every))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = list({every[i] for i in missing})
        self.known.update(zip(new, self._encode(new)))
        for i in missing:
            found[i] = self.known[every[i]]
        ids = iter(found)
        return [b"".join(islice(ids, len(row))) for row in words]


@lru_cache(maxsize=1)
def _word_table(definition: bytes) -> WordTable:
    """The words of this Python worker, which later tasks find."""
    return WordTable(_tokenizer(definition))


def _in_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of all rows in order, as lists of about ``GROUP_CHARS`` characters."""
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["id"], batch["text"]):
            ids.append(doc_id)
            texts.append(text)
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield ids, texts
                ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def write_token_files(docs: DataFrame, text: str = "text", id_column: str = "doc_id", tokenizer_path: str | None = None) -> DataFrame:
    """Write the ids of all documents in ascending document order; returns the files' rows.

    Each row: ``file``, ``run_start`` (ids before it in the file), ``doc_ids``, ``lengths`` (ids per document, end id
    included), ``n_ids``, ``block_starts`` and ``payload``.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def write_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        table = _word_table(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        file, run_start = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def finished() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            starts, payload = write_blocks(ids)
            return pd.DataFrame({
                "file": [file], "run_start": [run_start], "doc_ids": [doc_ids], "lengths": [[len(p) // 4 for p in parts]],
                "n_ids": [len(ids)], "block_starts": [starts], "payload": [payload],
            })

        for ids, texts in _in_groups(batches):
            for doc_id, found in zip(ids, table.encode(texts)):
                parts.append(found + end)
                doc_ids.append(doc_id)
                size += len(parts[-1]) // 4
                if size >= RUN_IDS:
                    yield finished()
                    run_start, doc_ids, parts, size = run_start + size, [], [], 0
        if parts:
            yield finished()

    ordered = docs.select(F.col(id_column).cast("string").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(id_column).alias("_order"))
    ordered = ordered.repartitionByRange("_order").sortWithinPartitions("_order").select("id", "text")
    schema = "file int, run_start bigint, doc_ids array<string>, lengths array<bigint>, n_ids bigint, block_starts binary, payload binary"
    return tables.materialize(ordered.mapInPandas(write_runs, schema), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document ``id`` (as text), ``start`` in the whole sequence, and its ``ids`` as 32-bit integers."""
    per_file = files.groupBy("file").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_starts = per_file.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))

    def read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                ids = read_blocks(r.block_starts, r.payload, r.n_ids)
                edges = np.concatenate([[0], np.cumsum(r.lengths)]).astype(np.int64)
                yield pd.DataFrame({
                    "id": r.doc_ids,
                    "start": r.start + edges[:-1],
                    "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(edges, edges[1:])],
                })

    # One small row per file, and files are as many as the writing job's tasks.
    placed = files.join(F.broadcast(file_starts), "file").withColumn("start", F.col("file_start") + F.col("run_start"))
    return placed.select("doc_ids", "lengths", "n_ids", "block_starts", "payload", "start").mapInPandas(
        read_runs, "id string, start bigint, ids binary"
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, read them back, and list where each document lies."""
    back = read_token_files(write_token_files(tables.read(spark, folder, "documents")))
    return back.select(
        F.col("id").cast("long").alias("doc_id"),
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
