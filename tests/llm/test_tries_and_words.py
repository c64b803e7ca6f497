"""The conversation trie, spelling variants and SentencePiece ids against brute-force versions.

All turns, words and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from orderlens.llm import pieces, prefix_trie, spelling

TURNS = "conv_id long, turn int, role string, text string, node string, size string"


def brute_trie(turns, ids) -> list[tuple]:
    talks = {c: [] for c in ids}
    for conv_id, turn, role, text, *_ in turns:
        talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [row[2:] for row in sorted(rows)] for c, rows in talks.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c in sorted(said):
        for depth in range(len(said[c]) + 1):
            members[tuple(said[c][:depth])].append(c)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    leaves, saved = {}, {}
    for opening in sorted(members, key=len, reverse=True):
        leaves[opening] = sum(leaves[c] for c in children[opening]) or 1
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        saved[opening] = own + sum(saved[c] for c in children[opening])
    return [
        (
            those[0], len(opening), members[opening[:-1]][0] if opening else None, len(those), len(children[opening]),
            leaves[opening], saved[opening],
            hashlib.sha256(",".join(str(c) for c in those if len(said[c]) == len(opening)).encode()).hexdigest(),
        )
        for opening, those in members.items()
    ]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "bot"]), rng.choice(["yes", "nó"]), "x", "y") for c in range(40) for t in range(rng.randrange(1, 6))]
    rows += [(c, t, "user", "the same long talk", "x", None) for c in range(100, 130) for t in range(30)]
    # Null and repeated turns, null and empty texts, one turn cut elsewhere between role and text.
    rows += [(200, None, None, None, "x", "y"), (200, None, None, None, "x", "y"), (201, 1, "", "", None, None)]
    rows += [(202, 1, "us", "eryes", "x", "y"), (203, 7, "user", "yes", "x", "y")]
    return rows


def same_rows(found, wanted) -> None:
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, wanted))


def test_trie_equals_brute_force_and_counts_conversations_without_turns(spark, turns):
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS), spark.createDataFrame([(7,), (900,), (901,)], "conv_id long"))
    same_rows(found.collect(), brute_trie(turns, [900, 901]))


@pytest.mark.parametrize("share", [0.5, 1])
def test_trie_does_not_depend_on_what_the_sketch_proves(spark, turns, share, monkeypatch):
    count = prefix_trie.count_min_sketch

    def fuller(digests, width):
        bits = count(digests, width)
        return bits | np.packbits(np.random.default_rng(1).random(8 * len(bits)) < share)

    monkeypatch.setattr(prefix_trie, "count_min_sketch", fuller)
    same_rows(prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS)).collect(), brute_trie(turns, []))


def test_sketch_never_counts_too_low(spark):
    digests = [random.Random(i % 3_000).getrandbits(63) for i in range(4_000)]
    width = prefix_trie.LEAST_CELLS
    bits = np.unpackbits(prefix_trie.count_min_sketch(spark.createDataFrame([(d,) for d in digests], "digest long").repartition(5), width))
    times = Counter(digests)
    once = np.zeros(len(digests), bool)
    for cells in prefix_trie.cells_of(np.array(digests), width):
        once |= bits[cells] == 0
    assert not any(proved and times[d] > 1 for d, proved in zip(digests, once))
    assert sum(once) > 0.95 * sum(n == 1 for n in times.values())


def test_trie_of_nothing_is_empty(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).isEmpty()


def edited_once(word: str) -> set[str]:
    letters = "abcdéß"
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + x + b[1:] for a, b in cuts if b for x in letters}
    return (found | {a + x + b for a, b in cuts for x in letters}) - {word}


def brute_variants(uses: list[str], min_chars: int, min_uses: int) -> list[tuple]:
    counts = {w: n for w, n in Counter(w for w in uses if w is not None).items() if len(w) >= min_chars and n >= min_uses}
    near = {w: edited_once(w) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        rows.append((word, forms.get(word), root, n, len(near[word]), counts.get(forms.get(word))))
    return rows


@pytest.mark.parametrize("min_chars", [2, 5])
def test_variants_equal_brute_force(spark, min_chars, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 500)
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdéß") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    words += ["a" * n for n in range(2, 12)] + ["abcabcabc", "abcabcabcabc" * 20, "abcabcabcabc" * 20 + "a"]
    words += [rng.choice(sorted(edited_once(w))) for w in words for _ in range(2)]
    # A chain of forms: every word is used at least twice as often as the one before.
    uses = [w for w in words for _ in range(rng.choice([1, 2, 3, 6, 20]))] + [None, ""]
    uses += [w for i in range(8) for w in ["zz" + "z" * i] * 3 * 2**i if set(w) <= set("abcdéß")]
    uses += [w for i in range(7) for w in ["cccc" + "d" * i] * 3 * 2**i]
    found = spelling.spelling_variants(spark.createDataFrame([(w, "x") for w in uses], "word string, n string"), min_chars)
    same_rows(found.collect(), brute_variants(uses, min_chars, spelling.MIN_USES))


def test_no_words_have_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).isEmpty()


def test_letter_runs_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "Été—ÀB c3d"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.letter_runs(docs).collect()) == sorted(["Été", "Àb", "c", "d"])


ODD_TEXTS = [
    None, "", " ", "  ", " a", "a ", "a  b\n c   ", "<s>x</s> <unk>", "▁a▁▁b", "ﬁ Å ａ　b\tc\r\n", "\x00 a​ b", "😀漢 \U0001f9d1‍",
    "z" * 30_000, "word " * 5_000, "é" * 500 + " x", "\n\n\n", "word word",
]


def test_piece_ids_equal_the_library(spark, monkeypatch):
    monkeypatch.setattr(pieces, "TABLE_SIZE", 1_000)
    monkeypatch.setattr(pieces, "GROUP_CHARS", 100)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS * 2)], "doc_id long, text string, token_ids string").coalesce(1)
    whole = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    rows = pieces.decode(pieces.encode(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for row in rows:
        ids = whole.encode((ODD_TEXTS * 2)[row.doc_id] or "", add_eos=True)
        assert (row.token_ids, row.decoded) == (ids, whole.decode(ids))


def test_no_documents_have_no_piece_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(none)).isEmpty()
    assert pieces.encode(none.select(F.col("text"), F.col("doc_id").alias("other")), id_columns=("other",)).columns == ["other", "token_ids"]
