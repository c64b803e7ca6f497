"""Fuzzy search for short licence notices in whole documents.

A text is reduced to its words (runs of letters, digits and non-ASCII characters,
A-Z in lower case) joined by single spaces. A notice with at most ``k`` edits keeps
at least one of ``k + 1`` equal parts intact, so exact hits of those parts, found by
one automaton in a single pass, locate every candidate. Bounded-error matching then
verifies the edits and gives the span.

A null text has no words. Overlapping notices are all reported, repeated ones each
time. Extra columns of the input are ignored.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

# Phrases that count wherever their words stand side by side, without edits.
EXACT_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notices found with edits; words as they remain after normalisation.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
}
# One edit is allowed for this many characters of a notice.
CHARS_PER_EDIT = 12

_LETTERS = bytes(range(ord("A"), ord("Z") + 1))
_KEPT = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_TO_WORDS = bytes(b + 32 if b in _LETTERS else b if b in _KEPT else 32 for b in range(256))

SPANS = "struct<n_words:bigint, spans:array<struct<label:string, first_word:bigint, n_words:bigint, edits:int, similarity:double, exact_phrase:boolean>>>"


def parts(notice: str, count: int) -> list[tuple[int, str]]:
    """``notice`` cut into ``count`` nearly equal parts, each with its offset."""
    edges = [len(notice) * i // count for i in range(count + 1)]
    return [(a, notice[a:b]) for a, b in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _searcher():
    found: dict[str, list] = {f" {phrase} ": [(phrase, 1, None)] for phrase in EXACT_PHRASES}
    patterns = {}
    for notice in NOTICES:
        edits = max(1, len(notice) // CHARS_PER_EDIT)
        patterns[notice] = edits, regex.compile(f"(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}", regex.ENHANCEMATCH)
        for offset, part in parts(notice, edits + 1):
            found.setdefault(part, []).append((notice, offset, edits))
    automaton = ahocorasick.Automaton()
    for part, uses in found.items():
        automaton.add_word(part, (len(part), uses))
    automaton.make_automaton()
    return automaton, patterns


def find_spans(text: str | None) -> tuple[int, list[dict]]:
    """Number of words of ``text`` and every licence span in it, in order."""
    automaton, patterns = _searcher()
    words = (text or "").encode().translate(_TO_WORDS).split()
    line = " " + b" ".join(words).decode() + " "
    places: list[tuple[int, int, str, int, bool]] = []  # start, end, notice, edits, exact phrase
    windows: dict[str, list[list[int]]] = {}
    for last, (length, uses) in automaton.iter(line):
        for notice, offset, edits in uses:
            at = last - length + 1
            if edits is None:
                places.append((at + 1, last, notice, 0, True))
                continue
            begin, end = max(0, at - offset - edits), at - offset + len(notice) + edits
            known = windows.setdefault(notice, [])
            if known and begin <= known[-1][1]:
                known[-1] = [min(known[-1][0], begin), max(known[-1][1], end)]
            else:
                known.append([begin, end])
    for notice, spans in windows.items():
        edits, pattern = patterns[notice]
        for begin, end in spans:
            for m in pattern.finditer(line, begin, min(end, len(line))):
                places.append((m.start(), m.end(), notice, sum(m.fuzzy_counts), False))
    out, word, at = [], -1, 0
    for start, end, notice, edits, exact in sorted(places):
        word += line.count(" ", at, start)
        at = start
        out.append({
            "label": EXACT_PHRASES[notice] if exact else NOTICES[notice],
            "first_word": word,
            "n_words": line.count(" ", start, end) + 1,
            "edits": edits,
            "similarity": 1 - edits / len(notice),
            "exact_phrase": exact,
        })
    return len(words), out


def scan(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``id_column, n_words, spans`` of every row; each span names its licence, place and edits."""

    @F.pandas_udf(SPANS)
    def licence_spans(texts: pd.Series) -> pd.DataFrame:
        found = [find_spans(t) for t in texts]
        return pd.DataFrame({"n_words": [f[0] for f in found], "spans": [f[1] for f in found]})

    return docs.select(id_column, licence_spans(text).alias("_found")).select(id_column, "_found.*")


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how often the exact phrases occur and where, all labels found, and the best similarity."""
    exact = F.filter("spans", lambda s: s["exact_phrase"])
    starts = F.transform(exact, lambda s: s["first_word"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return scan(tables.read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["similarity"])), F.lit(0.0)).alias("score"),
        "spans",
    )
