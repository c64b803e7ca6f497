"""SentencePiece encoding and decoding of whole documents, each distinct word segmented once.

The model marks white space with ``▁``, and none of its pieces goes on from another character
into a marker. A text can therefore be cut before every run of markers without changing its
pieces. A task keeps a table of the marked words it has met: new ones are segmented together,
and the ids of a text are joined from the table in the order of its words. The table is held
to a fixed size by starting it anew, which costs time, never ids.

A null text encodes like an empty one, to the end id alone. Repeated rows each get their ids,
an empty table gives an empty result, and columns not named as ``id_columns`` are left out.
Strings like ``</s>`` in a text are ordinary text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
# A run of markers and the word behind it; markers are spaces again here, as the library takes them.
MARKED_WORD = re.compile(" +[^ ]*")
# Characters of the words that a task's table may hold before it starts anew: about 100 MB with their ids.
TABLE_SIZE = 5_000_000
# Characters of the texts whose new words are segmented together.
GROUP_CHARS = 1_000_000


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class WordTable:
    """The ids of every distinct marked word met so far, as bytes of 32-bit integers."""

    def __init__(self, model: bytes) -> None:
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        vocabulary = (self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in vocabulary):
            raise ValueError("a piece of this model crosses a white-space marker, so words cannot be segmented apart")
        self.end = _packed([self.pieces.eos_id()])
        self._start_anew()

    def _start_anew(self) -> None:
        # The library gives an empty text no marker, so the lone marker is looked up.
        self.ids = {" ": _packed([self.pieces.piece_to_id(MARKER)])}
        self.size = 0

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id; words new to the table are segmented in one call."""
        if self.size > TABLE_SIZE:
            self._start_anew()
        # The library puts a marker before a text unless that is empty.
        words = [MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        new = list(set(chain.from_iterable(words)).difference(self.ids))
        found = map(_packed, self.pieces.encode([word[1:] for word in new], num_threads=1))
        self.ids.update(zip(new, found))
        self.size += sum(map(len, new))
        return [b"".join(map(self.ids.__getitem__, row)) + self.end for row in words]


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _in_groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, as lists of about ``GROUP_CHARS`` characters; null is empty."""
    group, chars = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def _broadcast_model(spark: SparkSession, path: str | None):
    """The model file (under 1 MB) for every executor, whether or not it has the folder."""
    with open(path or default_model_path(), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(
    docs: DataFrame, text: str = "text", id_columns: tuple[str, ...] = ("doc_id",), model_path: str | None = None
) -> DataFrame:
    """``id_columns`` of every row with ``token_ids``, the ids of its whole text and the end id."""
    model = _broadcast_model(docs.sparkSession, model_path)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        table = _table(model.value)
        found = [ids for group in _in_groups(texts) for ids in table.encode(group)]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), np.int32))

    return docs.select(*id_columns, token_ids(text).alias("token_ids"))


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``token_ids`` stand for."""
    model = _broadcast_model(encoded.sparkSession, model_path)

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        pieces = _table(model.value).pieces
        return pa.array([pieces.decode(row.values.to_numpy().tolist()) for row in ids], pa.string())

    return encoded.withColumn("decoded", decoded("token_ids"))


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the text decoded from them."""
    both = decode(encode(tables.read(spark, folder, "documents")))
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
