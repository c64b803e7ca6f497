"""Document likelihood under a subword lattice that sums over all segmentations.

The pieces come from an existing subword vocabulary; their probabilities are learnt
from the training documents. A word's probability is the sum over every way to spell
it with pieces, computed by a forward recursion in log space, and a document's is the
product over its words and one end mark. As no piece crosses a word's start, each
distinct word of the corpus is evaluated once and looked up by the documents.

A plain word-unigram score with add-one smoothing is returned beside it. A null text
holds only the end mark. Rows that share a document id are scored as parts of one
document, each with its own end. An empty table gives an empty result, and other columns
are ignored.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

VOCABULARY_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# White space never occurs in a word, so this cannot clash with one.
END = b" end"
# Words looked up in executors' memory; all others are joined.
FREQUENT_WORDS = 100_000
COUNTED_WORDS = 200_000


def held_out(doc_id: Column) -> Column:
    """One document in seven is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end mark."""
    return [*(text or "").encode().lower().split(), END]


def count_words(docs: DataFrame, text: str, training: Column) -> DataFrame:
    """``word, n`` of every distinct word; only rows where ``training`` holds add to ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value, train in zip(batch["text"], batch["train"]):
                if train:
                    counts.update(words(value))
                else:
                    counts.update(dict.fromkeys(words(value), 0))
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    rows = docs.select(F.col(text).alias("text"), training.alias("train"))
    return rows.mapInPandas(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_log_probabilities(counts: DataFrame, model) -> dict[str, float]:
    """Natural-log probability of every piece, from its uses in the training words.

    At most one number per piece of the vocabulary reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(model.value)
        uses = [0] * vocabulary.vocab_size()
        for batch in batches:
            for ids, n in zip(vocabulary.encode([w.decode() for w in batch["word"]], num_threads=1), batch["n"]):
                for i in ids:
                    uses[i] += n
        yield pd.DataFrame({"piece": range(len(uses)), "uses": uses})

    trained = counts.where((F.col("n") > 0) & (F.col("word") != END)).mapInPandas(count, "piece int, uses bigint")
    uses = dict(trained.groupBy("piece").agg(F.sum("uses")).collect())
    vocabulary = _vocabulary(model.value)
    total = sum(uses.values()) + vocabulary.vocab_size()
    return {
        vocabulary.id_to_piece(i): math.log((uses.get(i, 0) + 1) / total)
        for i in range(vocabulary.vocab_size())
        if not vocabulary.is_control(i) and not vocabulary.is_unknown(i)
    }


def lattice_log_probability(word: str, pieces: dict[str, float], longest: int) -> float:
    """Natural log of the summed probability of all segmentations of ``word`` (with its start mark).

    A character that is no piece is spelt by the pieces of its UTF-8 bytes.
    """
    forward = [0.0]
    for end in range(1, len(word) + 1):
        paths = []
        for begin in range(max(0, end - longest), end):
            p = pieces.get(word[begin:end])
            if p is not None:
                paths.append(forward[begin] + p)
        if word[end - 1] not in pieces:
            paths.append(forward[end - 1] + sum(pieces[f"<0x{b:02X}>"] for b in word[end - 1].encode()))
        best = max(paths)
        forward.append(best + math.log(sum([math.exp(p - best) for p in paths])) if len(paths) > 1 else best)
    return forward[-1]


def score(docs: DataFrame, text: str = "text", id_column: str = "doc_id", vocabulary_path: str | None = None) -> DataFrame:
    """Per document: ``n_tokens, n_known, train_tokens, base_score, score`` (log10 probabilities)."""
    spark = docs.sparkSession
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    is_held_out = held_out(F.col(id_column))
    counts = tables.materialize(count_words(docs, text, ~is_held_out), "word-counts")
    n_train, n_distinct, n_ends, n_all = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.count_if(F.col("n") > 0),
        F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0)),
        F.count("*"),
    ).first()
    pieces = piece_log_probabilities(counts, model)
    longest = max(map(len, pieces))
    shared = spark.sparkContext.broadcast(pieces)
    # The end mark is drawn at its share of the training tokens, else a word follows, spelt by pieces.
    n_words = n_train - n_ends
    end_log = math.log((n_ends + 1) / (n_train + 2))
    word_log = math.log((n_words + 1) / (n_train + 2))

    @F.pandas_udf("double")
    def lattice(batch: pd.Series) -> pd.Series:
        known = shared.value
        by_pieces = np.array([
            0.0 if w == END else lattice_log_probability(WORD_START + w.decode(), known, longest) for w in batch
        ])
        return pd.Series(np.where(batch == END, end_log, word_log + by_pieces) / math.log(10))

    base = F.log10((F.col("n") + 1) / F.lit(float(n_train + n_distinct + 1)))
    scored = tables.materialize(counts.select("word", "n", base.alias("base"), lattice("word").alias("lattice")), "word-scores")

    # The sketch's error of one in 10,000 bounds how many words pass beyond the number asked for.
    share = max(0.0, 1 - FREQUENT_WORDS / max(n_all, 1))
    least = scored.agg(F.percentile_approx("n", F.lit(share), F.lit(10_000))).first()[0] or 0
    frequent = spark.sparkContext.broadcast(
        {bytes(r.word): (r.base, r.lattice) for r in scored.where(F.col("n") > least).toLocalIterator()}
    )

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per document with the sums over frequent words, and one per rarer distinct word."""
        known = frequent.value
        for batch in batches:
            ids, keys, uses, sums = [], [], [], []
            for doc_id, value in zip(batch["id"], batch["text"]):
                tokens = n_known = 0
                base_sum = lattice_sum = 0.0
                rare: dict[bytes, int] = {}
                for word in words(value):
                    tokens += 1
                    entry = known.get(word)
                    if entry is None:
                        rare[word] = rare.get(word, 0) + 1
                    else:
                        n_known += 1
                        base_sum += entry[0]
                        lattice_sum += entry[1]
                ids += [doc_id] * (len(rare) + 1)
                # A key of its own spreads the documents' rows evenly; it matches no word.
                keys += [b" " + str(doc_id).encode(), *rare]
                uses += [0, *rare.values()]
                sums += [(tokens, n_known, base_sum, lattice_sum), *[(0, 0, 0.0, 0.0)] * len(rare)]
            yield pd.DataFrame({"id": ids, "word": keys, "uses": uses}).join(
                pd.DataFrame(sums, columns=["tokens", "known", "base_sum", "lattice_sum"])
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    parts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text).alias("text")).mapInPandas(
        look_up, "id string, word binary, uses bigint, tokens bigint, known bigint, base_sum double, lattice_sum double"
    )
    rare = scored.where(F.col("n") <= least)
    summed = parts.join(rare, "word", "left").groupBy("id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("n") > 0, F.col("uses")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base_sum") + F.coalesce(F.col("uses") * F.col("base"), F.lit(0.0))).alias("base_score"),
        F.sum(F.col("lattice_sum") + F.coalesce(F.col("uses") * F.col("lattice"), F.lit(0.0))).alias("score"),
    )
    return summed.select(
        F.col("id").cast(id_type).alias(id_column),
        "n_tokens",
        "n_known",
        F.lit(n_train).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model trained on six in seven of them."""
    scored = score(tables.read(spark, folder, "documents"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
