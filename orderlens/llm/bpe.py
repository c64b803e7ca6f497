"""Byte-level BPE encoding and decoding of whole documents.

Long texts are cut into overlapping chunks that are worked on in parallel. Both
neighbours pre-tokenise their overlap and stitch at its first boundary that lies
there wherever pre-tokenising began: from there on the later chunk splits the text
as one pass over the whole text would. As both see the same overlap, they agree
without exchanging anything, and each encodes its piece between two stitches. Where
an overlap holds no such boundary (one endless word), the chunks stay one piece and
are encoded together, so the result never depends on the chunk size.

A null text encodes like an empty one, to no ids. Repeated rows each get their ids.
Special-token strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

# The split pattern the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

CHUNK_CHARS = 16_384
OVERLAP_CHARS = 1_024
# No pre-token goes on from a letter, digit or other visible character across these places.
SURE_BOUNDARY = r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=[^\s\x1c-\x1f])(?=[\x20\t\n\r])"


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    merged = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merged, special_tokens={})


def _broadcast_ranks(spark: SparkSession, path: str | None):
    """The rank file (under 1 MB) for every executor, whether or not it has the folder."""
    with open(path or default_ranks_path(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encoded(encoding: tiktoken.Encoding, text: str) -> bytes:
    return np.asarray(encoding.encode_ordinary(text), dtype="<u4").tobytes()


def stitch(overlap: str) -> int | None:
    """The first pre-token boundary of ``overlap`` that any chunk holding it finds, if there is one.

    The last character is left out, as what follows it is not known.
    """
    sure = {m.start() for m in regex.finditer(SURE_BOUNDARY, overlap)}
    ends = (m.end() for m in regex.finditer(SPLIT_PATTERN, overlap))
    return next((e for e in ends if e in sure and e < len(overlap)), None)


def own_piece(chunk: str, first: bool, last: bool) -> tuple[str, bool, bool]:
    """The part of ``chunk`` between its stitches, and whether it is stitched before and after."""
    begin = 0 if first else stitch(chunk[:OVERLAP_CHARS])
    after = None if last else stitch(chunk[CHUNK_CHARS:])
    end = len(chunk) if last else CHUNK_CHARS + (after or 0)
    return chunk[begin or 0 : end], begin is not None, last or after is not None


def encode(
    docs: DataFrame, text: str = "text", id_columns: tuple[str, ...] = ("doc_id",), ranks_path: str | None = None
) -> DataFrame:
    """``id_columns`` of every row with ``token_ids``: its ids as little-endian unsigned 32-bit integers."""
    ranks = _broadcast_ranks(docs.sparkSession, ranks_path)
    rows = docs.select(*id_columns, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    is_long = F.length("_text") > CHUNK_CHARS

    # Arrow values become Python objects one by one, so a batch is never held as both.
    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([_encoded(encoding, t.as_py()) for t in texts], pa.binary())

    short = rows.where(~is_long).select(*id_columns, token_ids("_text").alias("token_ids"))
    return short.unionByName(encode_long_texts(rows.where(is_long), id_columns, ranks))


def encode_long_texts(rows: DataFrame, id_columns: tuple[str, ...], ranks) -> DataFrame:
    """``id_columns, token_ids`` of each row of ``id_columns, _text``, encoded chunk by chunk.

    A text is shuffled once, as chunks, and its ids once. Chunks of rows that are equal
    in all columns are counted before the shuffle and encoded once.
    """

    @F.pandas_udf("array<string>")
    def overlapping_chunks(texts: pd.Series) -> pd.Series:
        width = CHUNK_CHARS + OVERLAP_CHARS
        return texts.map(lambda t: [t[at : at + width] for at in range(0, len(t), CHUNK_CHARS)])

    @F.pandas_udf("stitched boolean, ids binary, open string")
    def encode_chunks(chunks: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        encoding = _encoding(ranks.value)
        found = [own_piece(*row) for row in zip(chunks, firsts, lasts)]
        return pd.DataFrame({
            "stitched": [before for _, before, _ in found],
            "ids": [_encoded(encoding, piece) if before and after else None for piece, before, after in found],
            "open": [None if before and after else piece for piece, before, after in found],
        })

    @F.pandas_udf("binary")
    def join_pieces(stitched: pd.Series, ids: pd.Series, unfinished: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([_joined(encoding, zip(*row)) for row in zip(stitched, ids, unfinished)], dtype=object)

    cut = rows.select(*id_columns, F.sha2("_text", 256).alias("_key"), overlapping_chunks("_text").alias("_chunks"))
    chunks = cut.select(*id_columns, "_key", F.size("_chunks").alias("_size"), F.posexplode("_chunks").alias("_no", "_chunk"))
    key = [*id_columns, "_key"]
    chunks = chunks.groupBy(*key, "_no", "_size").agg(F.first("_chunk").alias("_chunk"), F.count("*").alias("_copies"))
    piece = encode_chunks("_chunk", F.col("_no") == 0, F.col("_no") == F.col("_size") - 1)
    encoded = chunks.select(*key, "_no", "_copies", piece.alias("_piece"))
    pieces = F.sort_array(F.collect_list(F.struct("_no", "_piece.*"))).alias("_pieces")
    gathered = encoded.groupBy(*key).agg(pieces, F.max("_copies").alias("_copies"))
    joined = gathered.select(
        *id_columns, "_copies", join_pieces("_pieces.stitched", "_pieces.ids", "_pieces.open").alias("token_ids")
    )
    return joined.select(*id_columns, "token_ids", F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def _joined(encoding: tiktoken.Encoding, pieces: Iterable[tuple[bool, bytes | None, str | None]]) -> bytes:
    """Ids of one text from its pieces in order; pieces without a stitch between them are encoded as one."""
    out: list[bytes] = []
    unfinished = ""
    for stitched, ids, text in pieces:
        if stitched:
            out.append(_encoded(encoding, unfinished))
            unfinished = ""
        if ids is not None:
            out.append(ids)
        else:
            unfinished += text
    return b"".join([*out, _encoded(encoding, unfinished)])


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the raw bytes of its ``token_ids``, concatenated."""
    ranks = _broadcast_ranks(encoded.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def token_bytes(ids: pa.Array) -> pa.Array:
        encoding = _encoding(ranks.value)
        return pa.array([encoding.decode_bytes(np.frombuffer(b.as_py(), "<u4").tolist()) for b in ids], pa.binary())

    return encoded.withColumn("decoded", token_bytes("token_ids"))


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of BPE tokens and digests of the ids and of the decoded bytes."""
    decoded = decode(encode(tables.read(spark, folder, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
