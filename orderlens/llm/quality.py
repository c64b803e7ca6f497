"""Quality rules whose thresholds adapt to each language and source.

Fixed base rules reject texts that are too short or mostly repeat themselves. For the
rest, mergeable quantile sketches of four measures are kept per language and source,
and a document is rejected when one of its measures lies far outside the quartiles of
its group. Small groups borrow the merged sketch of their language, or of the whole.

Texts are measured with SQL functions only. A null text has no words and fails the
base rules. Null and empty languages or sources are groups like any other. Repeated
rows are judged each by itself; an empty table gives an empty result. Other columns pass
through ``keep_good_documents`` unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fences lie this many interquartile ranges outside the quartiles.
FENCE_RANGES = 3.0
# A group whose documents are nearly all alike still allows this spread per measure.
LEAST_RANGES = {"word_length": 0.25, "symbols": 0.03, "repeated": 0.15, "repeated_lines": 0.12}
# Measures that can also be too low.
TWO_SIDED = ("word_length",)
MIN_GROUP = 100
SKETCH_SIZE = 400

MEASURES = "_quality_measures"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _with(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that occurs twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.sort_array(
        F.transform(starts, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("i")))
    )

    def positions(w: Column) -> Column:
        again = lambda x, k: (F.get(w, k + 1)["h"] == x["h"]) | (F.get(w, k - 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(w, lambda x, k: F.coalesce(again(x, k), F.lit(False))), lambda x: x["i"]))

    covered = F.aggregate(
        _with(windows, positions),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + 3).alias("end"), (a["n"] + i + 3 - F.greatest(a["end"], i)).alias("n")),
        lambda a: a["n"],
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``_quality_measures``: counts of words, symbols and repetition."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(value, WHITE_SPACE), "")
    lines = F.filter(F.split(value, "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))
    counted = F.struct(
        _with(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        )).alias("words"),
        F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _with(lines, lambda l: F.struct(
            F.size(l).cast("long").alias("n_lines"), (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines")
        )).alias("lines"),
    )
    return docs.withColumn(MEASURES, counted)


def _ratios() -> dict[str, Column]:
    m = F.col(MEASURES)
    n = F.greatest(m["words"]["n_words"], F.lit(1))
    return {
        "word_length": m["words"]["word_chars"] / n,
        "symbols": m["n_symbols"] / n,
        "repeated": m["words"]["n_repeat_words"] / n,
        "repeated_lines": m["lines"]["n_dup_lines"] / F.greatest(m["lines"]["n_lines"], F.lit(1)),
    }


def base_failed() -> Column:
    words = F.col(MEASURES)["words"]
    return (words["n_words"] < MIN_WORDS) | (100 * words["n_repeat_words"] > MAX_REPEATED_PERCENT * words["n_words"])


def _group(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def fences(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``_lang, _source`` and the lowest and highest value of each measure accepted there."""
    names = list(LEAST_RANGES)
    passing = measured.where(~base_failed()).select(_group(language).alias("_lang"), _group(source).alias("_source"), *[
        c.alias(k) for k, c in _ratios().items()
    ])
    groups = passing.groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(k, F.lit(SKETCH_SIZE)).alias(k) for k in names]
    )
    groups = tables.materialize(groups, "quality-sketches")
    by_language = groups.groupBy("_lang").agg(F.sum("n").alias("lang_n"), *[F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in names])
    overall = groups.agg(*[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in names])
    joined = groups.join(by_language, "_lang").crossJoin(F.broadcast(overall))  # one row

    def limits(k: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(k)).when(F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{k}")).otherwise(F.col(f"all_{k}"))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        spread = FENCE_RANGES * F.greatest(q3 - q1, F.lit(LEAST_RANGES[k]))
        low = q1 - spread if k in TWO_SIDED else F.lit(float("-inf"))
        return F.struct(low.alias("low"), (q3 + spread).alias("high")).alias(k)

    return tables.materialize(joined.select("_lang", "_source", *[limits(k) for k in names]), "quality-fences")


def judge(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with the boolean column ``_kept``."""
    limits = fences(measured, language, source)
    limits = limits.select(F.struct("_lang", "_source").alias("_group"), F.struct(*LEAST_RANGES).alias("_limits"))
    inside = F.lit(True)
    for k, value in _ratios().items():
        inside = inside & value.between(F.col("_limits")[k]["low"], F.col("_limits")[k]["high"])
    group = F.struct(_group(language).alias("_lang"), _group(source).alias("_source"))
    joined = measured.withColumn("_group", group).join(limits, "_group", "left")
    return joined.withColumn("_kept", ~base_failed() & F.coalesce(inside, F.lit(True))).drop("_group", "_limits")


def keep_good_documents(docs: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """The rows and columns of ``docs`` that pass the rules. Texts are measured once."""
    # One column for the whole row, so that its names cannot clash with those added here.
    packed = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("text"), F.col(language).alias("lang"), F.col(source).alias("source")
    )
    measured = tables.materialize(measure(packed).drop("text"), "measured-documents")
    return judge(measured).where("_kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its measures, whether the base rules reject it, and whether it is kept."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    measured = tables.materialize(measure(docs).drop("text"), "document-measures")
    m = F.col(MEASURES)
    return judge(measured).select(
        "doc_id",
        m["words"]["n_words"].alias("n_words"),
        m["words"]["word_chars"].alias("word_chars"),
        m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"),
        m["words"]["n_repeat_words"].alias("n_repeat_words"),
        base_failed().alias("base_failed"),
        F.col("_kept").alias("kept"),
    )
