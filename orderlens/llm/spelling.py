"""Spelling variants: words of a corpus that are one edit apart, grouped under the most used form.

An edit leaves either half of a word as it was. Every word is therefore filed twice, by its
first half and, read backwards, by its last; words that may be near meet in one shard. A shard
holds an FM-index of its words, set off by delimiters. The search matches the kept half exactly
and goes on across the other with one error, narrowing an interval of suffix ranks letter by
letter, for all words of the shard at once. Only counts and the best partner leave a shard,
never pairs.

A word's form is its near word with the most uses, if that has at least twice its own; ties go
to the smallest by code points. Null words are left out, and an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm import tables

MIN_CHARS = 5
MIN_USES = 3
# A form must be used so many times as often as its variant.
FORM_RATIO = 2
# Filed words per shard, about 10 MB of index each.
SHARD_WORDS = 100_000
SEARCHED_TOGETHER = 10_000


def letter_runs(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column, word`` for every run of Latin letters in ``text``; only A to Z are lower-cased."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    runs = docs.select(id_column, F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
    return runs.where("word != ''")


class SuffixRanks:
    """FM-index of delimited words that is searched from a word's first letter to its last.

    It is built over the words written backwards, where a search that prepends letters reads
    them forwards. A pattern's interval holds the ranks of all suffixes that begin with it.
    """

    def __init__(self, words: np.ndarray) -> None:
        text = "\0" + "\0".join(word[::-1] for word in words) + "\0"
        self.letters, codes = np.unique(np.frombuffer(text.encode("utf-32-le"), "<u4"), return_inverse=True)
        self.size = len(codes)
        self.word_ends = np.flatnonzero(codes == 0)[1:]
        # Suffixes need to be in order only as far as a pattern with both delimiters reaches.
        ranks, width, longest = codes.astype(np.int64), 1, max(map(len, words)) + 3
        while width < longest:
            after = np.zeros(self.size, np.int64)
            after[:-width] = ranks[width:] + 1
            ranks = np.unique(ranks * (self.size + 1) + after, return_inverse=True)[1]
            width *= 2
        self.suffixes = np.argsort(ranks, kind="stable")
        self.before = codes[self.suffixes - 1].astype(np.int64)
        order = np.argsort(self.before, kind="stable")
        self.places = self.before[order] * self.size + order

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The words as rows of letter codes, followed by delimiters (code 0)."""
        width = max(map(len, words)) + 2
        padded = "".join(word.ljust(width, "\0") for word in words)
        return np.searchsorted(self.letters, np.frombuffer(padded.encode("utf-32-le"), "<u4")).reshape(-1, width)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of patterns that go on with ``code``."""
        at = code * self.size
        return np.searchsorted(self.places, at + low), np.searchsorted(self.places, at + high)

    def next_codes(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``row, code`` for the letters that patterns with these intervals go on with somewhere."""
        few = high - low <= len(self.letters)
        sizes = np.where(few, high - low, 0)
        row = np.repeat(np.arange(len(low)), sizes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = np.unique(row * len(self.letters) + self.before[low[row] + within])
        every = np.flatnonzero(~few)[:, None] * len(self.letters) + np.arange(len(self.letters))
        row, code = np.divmod(np.concatenate([found, every.ravel()]), len(self.letters))
        return row[code > 0], code[code > 0]

    def words_at(self, low: np.ndarray) -> np.ndarray:
        """The numbers of the whole words whose intervals begin at ``low``."""
        return np.searchsorted(self.word_ends, self.suffixes[low], side="right")


def near_words(index: SuffixRanks, words: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``query, found``: indexed words that differ from a query by one edit behind its first ``kept`` letters.

    Of edits with the same outcome (one of two equal letters goes, or is added) only the last
    is tried, so every word is found once.
    """
    codes, lengths = index.codes(words), np.array([len(word) for word in words])
    query = np.arange(len(words))
    none = np.zeros(len(words), np.int64)
    low, high = index.extend(none, none + index.size, none)
    for place in range(kept.max()):
        on = place < kept
        low[on], high[on] = index.extend(low[on], high[on], codes[on, place])
    # Patterns without an error yet, and with one: query, next place, interval.
    exact, changed = (query, kept, low, high), None
    matches = []
    while len(exact[0]) or len(changed[0]):
        query, place, low, high = exact
        expected = codes[query, place]
        row, code = index.next_codes(low, high)
        new_low, new_high = index.extend(low[row], high[row], code)
        other = code != expected[row]
        replaced = other & (place[row] < lengths[query[row]])
        removed = (place < lengths[query]) & (expected != codes[query, place + 1])
        steps = [
            (query[row][other], place[row][other], new_low[other], new_high[other]),
            (query[row][replaced], place[row][replaced] + 1, new_low[replaced], new_high[replaced]),
            (query[removed], place[removed] + 1, low[removed], high[removed]),
        ]
        if changed is not None:
            q, p, lo, hi = changed
            lo, hi = index.extend(lo, hi, codes[q, p])
            done = (p == lengths[q]) & (lo < hi)
            matches.append((q[done], index.words_at(lo[done])))
            on = (p < lengths[q]) & (lo < hi)
            steps.append((q[on], p[on] + 1, lo[on], hi[on]))
        changed = tuple(map(np.concatenate, zip(*steps)))
        low, high = index.extend(low, high, expected)
        on = (place < lengths[query]) & (low < high)
        exact = (query[on], place[on] + 1, low[on], high[on])
    return tuple(map(np.concatenate, zip(*matches)))


def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """``word, n, n_near, near_n, near`` for the words that this shard is to search for.

    Rows hold ``word, n, backwards, searched``. A partner that keeps the first half is left to
    the forward search, so that no pair counts in both.
    """
    found = []
    for backwards, filed in shard.groupby("backwards"):
        filed = filed.sort_values("searched", ascending=False).drop_duplicates("word", ignore_index=True)
        read = filed["word"].map(lambda word: word[::-1]) if backwards else filed["word"]
        read, index = read.to_numpy(), SuffixRanks(read.to_numpy())
        for start in range(0, int(filed["searched"].sum()), SEARCHED_TOGETHER):
            own = filed[start : start + SEARCHED_TOGETHER]
            own = own[own["searched"]].reset_index(drop=True)
            half = own["word"].str.len() // 2
            kept = own["word"].str.len() - half if backwards else half
            query, near = near_words(index, read[start : start + len(own)], kept.to_numpy())
            pairs = pd.DataFrame({"query": query, "near": filed["word"].to_numpy()[near], "near_n": filed["n"].to_numpy()[near]})
            if backwards:
                words, halves = own["word"].to_numpy(), half.to_numpy()
                twice = [near[: halves[q]] == words[q][: halves[q]] for q, near in zip(pairs["query"], pairs["near"])]
                pairs = pairs[~np.array(twice, bool)]
            pairs = pairs.sort_values(["query", "near_n", "near"], ascending=[True, False, True])
            best = pairs.drop_duplicates("query").set_index("query")
            own["n_near"] = pairs.groupby("query").size().reindex(own.index, fill_value=0)
            own["near"] = best["near"].reindex(own.index)
            own["near_n"] = best["near_n"].reindex(own.index).astype("Int64")
            found.append(own[["word", "n", "n_near", "near_n", "near"]])
    return pd.concat(found) if found else pd.DataFrame(columns=["word", "n", "n_near", "near_n", "near"])


def _filed(words: DataFrame, shards: int) -> DataFrame:
    """Each word by the halves that it may share with a near word, which may be a letter longer or shorter."""

    def halves(backwards: bool) -> Column:
        read = F.reverse("word") if backwards else F.col("word")
        kept = lambda length: F.floor((length + int(backwards)) / 2).cast("int")
        own = kept(F.length("word"))
        by = lambda size: F.struct(
            F.pmod(F.xxhash64(F.lit(backwards), F.substr(read, F.lit(1), size)), F.lit(shards)).alias("shard"),
            F.lit(backwards).alias("backwards"),
            (size == own).alias("searched"),
        )
        return F.array_distinct(F.array(*[by(kept(F.length("word") + more)) for more in (-1, 0, 1)]))

    places = F.explode(F.concat(halves(False), halves(True))).alias("place")
    return words.select("word", "n", places).select("word", "n", "place.*")


def _with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``: the last word that its forms lead to.

    Uses at least double from form to form, so no path is longer than the bits of a count.
    Every round doubles the steps taken.
    """
    paths = tables.materialize(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-paths")
    while True:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if paths.join(further, "root", "left_semi").isEmpty():
            break
        paths = paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        paths = tables.materialize(paths, "spelling-paths")
    return words.join(paths, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_uses: int = MIN_USES) -> DataFrame:
    """The vocabulary of ``words`` (``word``, one row per use) with the form each word belongs to.

    Words with fewer characters or uses are left out; ``min_chars`` is 2 at least, for both
    halves to hold a letter. Columns: ``word, form, root, n`` (uses), ``n_near`` (words one edit
    away) and ``form_n`` (uses of the form).
    """
    counts = words.where(F.length("word") >= max(min_chars, 2)).groupBy("word").agg(F.count("*").alias("n"))
    counts = tables.materialize(counts.where(F.col("n") >= min_uses), "vocabulary")
    shards = 1 + 6 * counts.count() // SHARD_WORDS
    searched = _filed(counts, shards).groupBy("shard").applyInPandas(
        search_shard, "word string, n long, n_near long, near_n long, near string"
    )
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    merged = searched.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    merged = tables.materialize(
        merged.select(
            "word", F.when(is_form, F.col("best.near")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.less")).alias("form_n")
        ),
        "spelling-forms",
    )
    return _with_roots(merged).select("word", "form", "root", "n", "n_near", "form_n")
