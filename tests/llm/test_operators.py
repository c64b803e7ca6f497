"""Each text operator against a brute-force version, on small rows with odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers
from orderlens.llm import (
    bpe, components, lattice_lm, licenses, mixing, ngram_join, quality, rp_forest, suffix_dedup,
    token_files,
)

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = sentence(1, 120)
    near = base.split()
    near[60] = "changed"
    passage = sentence(2, 60)
    return [
        (1, base, "en", "a", "x"),
        (2, base, "en", "a", None),
        (3, " ".join(near), "en", "b", "x"),
        (4, sentence(3, 80) + "\n" + passage, "en", "b", "x"),
        (5, sentence(4, 80) + "\n" + passage, "de", None, "x"),
        (6, None, None, None, None),
        (7, "", "en", "a", "x"),
        (8, "only three words", "en", "a", "x"),
        (9, "only three words", "en", "b", "x"),
        (10, "spam " * 300, "en", "a", "x"),
        (11, "Licensed under the Apache Licence, Version 2.0. All rights reserved.", "en", "a", "x"),
        (12, "z" * 70_000 + " end  \n x" + " y's" * 9_000, "en", "a", "x"),
        (13, passage + " " + sentence(5, 100) + " " + passage, "en", "c", "x"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        after = [i]
        for j, y in enumerate(b, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (x != y)))
        row = after
    return row[-1]


def edited(line: str, edits: int, rng: random.Random) -> str:
    for _ in range(edits):
        at = rng.randrange(len(line))
        line = line[:at] + rng.choice(["", "x", "é" + line[at]]) + line[at + 1 :]
    return line


def test_bpe_chunks_of_any_text_encode_like_one_pass(spark):
    """Long texts that are hard to cut, each twice, one with a null id; made up for the test."""
    rng = random.Random(7)
    parts = ["word", " ", "  ", "\n", "'s", "'ll", "'", "12", "é", "\u0301", "。", "漢字", "!?", "\t", "\x1c", "\x85", "\u3000", "😀"]
    texts = ["".join(rng.choice(parts) for _ in range(25_000)) for _ in range(4)]
    texts += ["x" * 40_000, "'" * 17_000 + "s" * 17_000 + " end", " " * 40_000, "a b" * 6_000 + "!" * 20_000 + " c" * 9_000]
    big = 2**60 + 1
    rows = [(big + i, t) for i, t in enumerate(texts)] * 2 + [(None, texts[0])]
    with open(bpe.default_ranks_path(), "rb") as f:
        encoding = bpe._encoding(f.read())
    got = Counter((r.doc_id, bytes(r.token_ids)) for r in bpe.encode(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == Counter((i, bpe._encoded(encoding, t)) for i, t in rows)


def test_bpe_matches_one_pass_and_decodes(docs, rows, none):
    with open(bpe.default_ranks_path(), "rb") as f:
        encoding = bpe._encoding(f.read())
    got = bpe.decode(bpe.encode(docs)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == encoding.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()
    assert bpe.encode(none).count() == 0


def test_token_files_round_trip(docs, rows, none):
    got = {int(r.id): r for r in token_files.read_token_files(token_files.write_token_files(docs)).collect()}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as f:
        tokenizer = token_files._tokenizer(f.read())
    at = 0
    for doc_id, text, *_ in sorted(rows):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (at, want)
        at += len(want)
    assert token_files.read_token_files(token_files.write_token_files(none)).count() == 0


def test_new_words_are_encoded_many_at_a_time():
    """Each text gets the ids of one pass over it, also by a vocabulary without most bytes; made up for the test."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE), "rb") as f:
        whole = token_files._tokenizer(f.read())
    few = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2, "\u0120": 3}, [("a", "b")]))
    few.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = [sentence(21, 3_000), "dogs' don't  é\u0301 漢字。\n\n 😀 <|endoftext|> \x1c x\t", "ab cab\n", "", "xyz", sentence(21, 9)]

    class Counting:
        def __init__(self, tokenizer):
            self.get_vocab, self.tokenizer, self.sequences = tokenizer.get_vocab, tokenizer, 0

        def encode_batch_fast(self, sequences, **options):
            self.sequences += len(sequences)
            return self.tokenizer.encode_batch_fast(sequences, **options)

    for tokenizer in (whole, few):
        counting = Counting(tokenizer)
        table = token_files.WordTable(counting)
        for _ in range(2):
            got = [np.frombuffer(ids, "<u4").tolist() for ids in table.encode(texts)]
            assert got == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        if tokenizer is whole:
            assert len(table.known) > 2_000 and counting.sequences < 100


def test_blocks_hold_outliers_and_slices():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 90, 5_000).astype(np.uint32)
    ids[::97] = 4_000_000_000
    starts, payload = token_files.write_blocks(ids)
    assert (token_files.read_blocks(starts, payload, len(ids)) == ids).all()
    assert (token_files.read_blocks(starts, payload, len(ids), 1_000, 2_100) == ids[1_000:2_100]).all()


def test_quality_counts_and_verdicts(docs, rows, none):
    m = F.col(quality.MEASURES)
    judged = quality.judge(quality.measure(docs)).select("doc_id", m.alias("m"), "_kept").collect()
    texts = {r[0]: r[1] or "" for r in rows}
    for r in judged:
        words = texts[r.doc_id].split()
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(3)}
        assert (r.m.words.n_words, r.m.words.n_repeat_words) == (len(words), len(covered))
    kept = {r.doc_id for r in judged if r._kept}
    assert {1, 2, 3, 4} <= kept and not kept & {6, 7, 8, 10}
    assert quality.keep_good_documents(docs).columns == docs.columns
    assert quality.keep_good_documents(none).count() == 0


def test_mixing_stays_within_one_block():
    weights = {"a": 0.55, "b": 0.3, "c": 0.1, "d": 0.05}
    shares = mixing.whole_slots(weights)
    slots = mixing.schedule(shares)
    assert sorted(itertools.chain(*slots.values())) == list(range(sum(shares.values())))
    for source, own in slots.items():
        for now in range(sum(shares.values()) + 1):
            done = sum(s < now for s in own)
            assert abs(done - now * shares[source] / sum(shares.values())) < 1


def test_many_small_sources_leave_large_ones_their_weight():
    weights = {"large": 2_500.0, **{f"s{i}": 1.0 for i in range(5_000)}}
    shares = mixing.whole_slots(weights)
    assert shares["large"] / sum(shares.values()) == pytest.approx(1 / 3, rel=1e-3)


def test_mixed_documents_fill_the_slots_of_their_source(spark):
    rng = random.Random(4)
    sizes = {i: (rng.choice("aab"), rng.randint(0, 60_000)) for i in range(300)}
    docs = spark.createDataFrame([(i, s, v) for i, (s, v) in sizes.items()], "doc_id long, source string, row long")
    placed = mixing.interleave(docs, {"a": 0.7, "b": 0.3}, volume=F.col("row")).collect()
    shares = mixing.whole_slots({"a": 0.7, "b": 0.3})
    slots, period = mixing.schedule(shares), sum(shares.values())
    for source in "ab":
        volume = 0
        for r in sorted((r for r in placed if r.source == source), key=lambda r: (r._place.slot, r._place["at"])):
            block, at = divmod(volume, mixing.BLOCK_CHARS)
            turn, own = divmod(block, shares[source])
            assert (r._place.block, r._place["at"], r._place.slot) == (block, at, turn * period + slots[source][own])
            volume += r.row + 1
    assert sorted(r.doc_id for r in placed) == list(sizes)


def test_names_of_other_columns_do_not_matter(docs, none):
    """Extra columns named like the helpers of these modules; made up for the test."""
    names = ["_kept", "_group", "_limits", "row", "place", "_place", "_share", "_source", "_part", "_order", "_volume", "_quality_measures"]
    extra = docs.withColumns({name: F.lit(name) for name in names})
    for stage in (quality.keep_good_documents, mixing.in_mixed_order):
        kept = stage(extra)
        assert kept.columns == extra.columns
        assert all(r[name] == name for r in kept.collect() for name in names)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in stage(docs).collect())


def test_mixing_keeps_every_row(docs, rows, none):
    assert sorted(r.doc_id for r in mixing.in_mixed_order(docs).collect()) == [r[0] for r in rows]
    assert mixing.in_mixed_order(none).count() == 0


def test_licences(docs):
    found = {r.doc_id: r for r in licenses.scan(docs).collect()}
    labels = {(s.label, s.edits, s.exact_phrase) for s in found[11].spans}
    assert labels == {("apache-2.0", 1, False), ("reserved", 0, True)}
    assert found[6].n_words == 0 and found[1].spans == []


def fewest_edits(notice: str, line: str) -> int:
    """Edits between ``notice`` and the part of ``line`` nearest to it, by the whole table."""
    row = [0] * (len(line) + 1)
    for i, letter in enumerate(notice, 1):
        above, row = row, [i]
        for j, other in enumerate(line, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_licences_match_a_search_of_every_place():
    rng = random.Random(5)
    for seed in range(12):
        # Notices with random edits on both sides of what is allowed, and exact phrases, between made-up words.
        chosen = rng.sample(sorted(licenses.NOTICES), 2)
        pieces = [edited(n, len(n) // licenses.CHARS_PER_EDIT + rng.randint(-2, 1), rng) for n in chosen]
        pieces += rng.choices(["CC-BY", "All rights (reserved)", "General Public License", "all rights"], k=3)
        rng.shuffle(pieces)
        text = "; ".join(p + " " + sentence(seed, 4) for p in pieces)
        words = "".join(c.lower() if c.isalnum() or not c.isascii() else " " for c in text).split()
        n_words, spans = licenses.find_spans(text)
        assert n_words == len(words)

        phrases = {tuple(phrase.split()): label for phrase, label in licenses.EXACT_PHRASES.items()}
        places = [(i, phrases[p]) for i in range(n_words) for p in phrases if tuple(words[i : i + len(p)]) == p]
        assert sorted((s["first_word"], s["label"]) for s in spans if s["exact_phrase"]) == sorted(places)

        line = " " + " ".join(words) + " "
        near = {label for n, label in licenses.NOTICES.items() if fewest_edits(n, line) <= max(1, len(n) // licenses.CHARS_PER_EDIT)}
        assert {s["label"] for s in spans if not s["exact_phrase"]} == near


def test_licences_of_no_documents(none):
    assert licenses.scan(none).collect() == []


def test_likelihood_counts_and_sums_over_segmentations(docs, rows, none):
    counts: Counter = Counter()
    for doc_id, text, *_ in rows:
        if zlib.crc32(str(doc_id).encode()) % 7 != 2:
            counts.update(lattice_lm.words(text))
    total, distinct = sum(counts.values()), len(counts)
    got = lattice_lm.score(docs).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        words = lattice_lm.words(texts[r.doc_id])
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    # The whole score again, from the pieces that the vocabulary's own segmentation uses.
    with open(os.path.join(os.environ["TOKENIZER_DIR"], lattice_lm.VOCABULARY_FILE), "rb") as f:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=f.read())
    uses: Counter = Counter()
    for word, n in counts.items():
        if word != lattice_lm.END:
            uses.update({piece: n * times for piece, times in Counter(vocabulary.encode(word.decode())).items()})
    size, ends = vocabulary.vocab_size(), counts[lattice_lm.END]
    learnt = {vocabulary.id_to_piece(i): math.log((uses[i] + 1) / (sum(uses.values()) + size)) for i in range(size)}
    for r in got:
        words = [w.decode() for w in lattice_lm.words(texts[r.doc_id])[:-1] if len(w) < 1_000]
        if len(words) == r.n_tokens - 1:
            logs = [lattice_lm.lattice_log_probability("▁" + w, learnt, max(map(len, learnt))) for w in words]
            want = sum(logs) + len(words) * math.log((total - ends + 1) / (total + 2)) + math.log((ends + 1) / (total + 2))
            assert r.score == pytest.approx(want / math.log(10))
    pieces = {p: math.log(q) for p, q in {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.15, "aba": 0.05}.items()}
    by_hand = 0.2 * 0.1 * 0.2 + 0.3 * 0.2 + 0.2 * 0.15 + 0.05  # a-b-a, ab-a, a-ba, aba
    assert math.exp(lattice_lm.lattice_log_probability("aba", pieces, 3)) == pytest.approx(by_hand)
    assert lattice_lm.score(none).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(400)]
    vectors += [(400 + i, vectors[0][1]) for i in range(60)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = rp_forest.nearest(df, df.where("vec_id % 20 = 0")).collect()
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 460, 20):
        scores = np.round(unit @ unit[q], 12)
        scores[q] = -2
        best = np.lexsort((np.arange(460), -scores))[:5]
        own = [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q]
        assert len(own) == 5
        hits += len(set(own) & set(best.tolist()))
    assert hits >= 0.9 * 5 * 23
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 0] == [400, 401, 402, 403, 404]
    assert rp_forest.nearest(df.limit(0), df.limit(0)).count() == 0


def test_vectors_in_clusters_need_a_narrower_search():
    rng = np.random.default_rng(5)
    spread = rng.normal(size=(2_000, 16))
    clustered = 6 * rng.normal(size=(40, 16))[np.arange(2_000) % 40] + rng.normal(size=(2_000, 16))
    shares = []
    for vectors in (spread, clustered):
        unit = rp_forest.unit_rows(vectors)
        forest = [rp_forest.fit_tree(unit, 5, rng) for _ in range(4)]
        shares.append(rp_forest.needed_share(unit, forest, 5, 0.95, rng))
    assert 0 < 2 * shares[1] < shares[0] <= 4.001
    assert rp_forest.needed_share(unit[:1], forest, 5, 0.95, rng) == 4


def test_near_duplicates(docs, rows, none):
    sets = {r[0]: set(ngram_join.shingles(r[1]).tolist()) for r in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.duplicate_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert group[2] == group[3] == 1
    assert ngram_join.duplicate_groups(none).count() == 0


def test_small_sets_that_are_similar_pass_the_first_filter(spark):
    sizes = spark.createDataFrame([(n, ngram_join.prefix_length(n)) for n in range(1, 90)], "n long, length long")
    least = {r.n: r.least for r in sizes.select("n", ngram_join.least_shared(F.col("n"), F.col("length")).alias("least")).collect()}
    for common in range(1, 60):
        for more_a, more_b in itertools.product(range(common // 3 + 1), repeat=2):
            if 100 * common >= 75 * (common + more_a + more_b):
                a, b = common + more_a, common + more_b
                # At worst, what only one of them has comes first.
                shared = min(ngram_join.prefix_length(a) - more_a, ngram_join.prefix_length(b) - more_b, common)
                assert shared >= max(least[a], least[b]), (a, b, common)


def test_short_texts_with_a_word_more_are_near_duplicates(spark):
    texts = [sentence(1_000 + i, 8) for i in range(40)]
    rows = [(2 * i + k, t if k else t.rsplit(" ", 1)[0]) for i, t in enumerate(texts) for k in range(2)]
    found = ngram_join.duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_components_find_links_only_some_pairs_have(spark):
    """One bucket whose members are linked only through node 7, and one without links."""
    members = spark.createDataFrame([(0, i) for i in range(12)] + [(1, i) for i in range(20, 25)], "bucket long, node long")
    found = components.connect(members.withColumn("traits", F.lit(0)), F.lit(True), lambda pairs: pairs.where("a = 7 OR b = 7"))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(12)}


def test_components_test_no_pair_twice(spark):
    """Two buckets without links that share nodes of different ranks."""
    members = spark.createDataFrame([(0, i) for i in range(12)] + [(1, i) for i in range(5, 20)], "bucket long, node long")
    tested = Counter()

    def linked(pairs):
        tested.update((r.a, r.b) for r in pairs.collect())
        return pairs.where("a = b")

    assert components.connect(members.withColumn("traits", F.lit(0)), F.lit(True), linked).isEmpty()
    assert tested == Counter({*itertools.combinations(range(12), 2), *itertools.combinations(range(5, 20), 2)})


@pytest.mark.parametrize("shard_spans", [10_000, 1])
def test_repeated_strings(docs, rows, none, monkeypatch, shard_spans):
    monkeypatch.setattr(suffix_dedup, "SHARD_SPANS", shard_spans)
    size = suffix_dedup.LENGTH
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    uses = Counter(t[i : i + size] for t in texts.values() for i in range(len(t) - size + 1))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for doc_id, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - size + 1):
            if uses[text[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert hashlib.sha256(bytes(got[doc_id].kept)).digest() == hashlib.sha256(kept).digest(), doc_id
    assert suffix_dedup.remove_repeats(none).count() == 0
