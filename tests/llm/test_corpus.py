"""Corpus operators on small tables, against plain Python versions and on odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm.exact_copies import CuckooIndex, live_digests, mark_exact_copies
from staylens.llm.language import identify_languages
from staylens.llm.lines import drop_shared_lines
from staylens.llm.mixing import mix_sources, mixture_copies, source_targets
from staylens.llm.near_copies import Shingler, dart_signature, mark_near_copies
from staylens.llm.packing import WordEncoder, pack_documents, packing_patterns
from staylens.llm.private_data import find_private_data
from staylens.llm import quality
from staylens.llm.quality import fit_preferences, score_quality
from staylens.llm.sharding import assign_shards
from staylens.llm.vectors import link_vectors

SCHEMA = "doc_id long, text string, lang string, source string, row int, size string, shard string, kept int, node int"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "del", "fir", "gon", "hus", "jat")]


def prose(seed: int, n: int = 60) -> str:
    """Made-up words for the tests."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, blank and long texts, ties, a repeated row, and columns named like the operators' own."""
    texts = [None, "", " \n ", "x", prose(1), prose(1), prose(1) + " end", prose(2, 30_000), "é" * 40, prose(3), prose(3)]
    rows = [(i, t, "en" if i % 2 else None, "a" if i % 3 else None, i, "s", None, 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, prose(4), "en", "b", *[None] * 5)], SCHEMA)


@pytest.fixture(scope="module")
def operators(spark):
    labels = spark.createDataFrame([(4, 1), (6, 1), (3, 0), (8, 0), (9, None)], "doc_id long, quality int")
    return {"lines": drop_shared_lines, "shards": assign_shards, "mixture": mixture_copies, "exact": mark_exact_copies,
            "near": mark_near_copies, "private": find_private_data, "quality": lambda d: score_quality(d, labels),
            "language": lambda d: identify_languages(d, declared=F.col("lang"), host=F.col("source"))}


@pytest.mark.parametrize("name", ["lines", "shards", "mixture", "exact", "near", "private", "quality", "language"])
def test_odd_and_empty_tables(spark, odd, operators, name):
    out = operators[name](odd)
    assert len(set(out.columns)) == len(out.columns)
    assert sorted(str(r[0]) for r in out.select("doc_id").collect()) == sorted(
        str(r[0]) for r in odd.select("doc_id").collect())
    assert operators[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_lines_stay_in_the_last_document(spark):
    line = "This line is in many documents"
    docs = spark.createDataFrame([(1, f"one\n {line.upper()}\t\ntwo"), (2, line), (3, f"{line}\n{line}"), (4, "short\n"),
                                  (5, "short"), (6, "short")], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_shared_lines(docs).collect()}
    assert got == {1: ("one\ntwo", 3, 1), 2: ("", 1, 1), 3: (f"{line}\n{line}", 2, 0), 4: ("short\n", 2, 0),
                   5: ("short", 1, 0), 6: ("short", 1, 0)}


@pytest.mark.parametrize("n", [1, 2, 5, 97, 1000])
def test_shards_are_even_gapless_and_repeatable(spark, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    got = {r["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(docs, 4).collect()}
    again = {r["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(docs.repartition(7), 4).collect()}
    assert got == again
    assert set(got.values()) == {(i % 4, i // 4) for i in range(n)}


def test_source_targets_share_out_the_excess(spark):
    sizes = {"a": 10, "b": 100, "c": 1000, "d": 500, None: 70}
    got = {r["source"]: r["target"] for r in source_targets(
        spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
    weights, total = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2], strict=True)), 1.5 * sum(sizes.values())
    full: set = set()
    while True:  # fill, cap, and share the rest again
        level = (total - sum(2 * sizes[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and level * weights[s] > 2 * sizes[s]}
        if not over:
            break
        full |= over
    assert got == pytest.approx({s: 2 * sizes[s] if s in full else level * weights[s] for s in sizes})


def test_mixture_repeats_documents(spark):
    docs = spark.createDataFrame([(i, "a b c", "s") for i in range(400)], "doc_id long, text string, source string")
    n = Counter(r["doc_id"] for r in mix_sources(docs).collect())
    assert set(n.values()) == {1, 2} and len(n) == 400 and 599 <= sum(n.values()) <= 601


def test_small_sources_come_near_their_targets(spark):
    docs = spark.createDataFrame([(i, "w " * (20 + i % 30), f"s{i % 6}") for i in range(240)] + [(None, None, None)],
                                 "doc_id long, text string, source string")
    taken = mixture_copies(docs).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                                       F.first("target").alias("target")).collect()
    assert len(taken) == 7
    for r in taken:
        assert abs(r["taken"] - r["target"]) <= 25  # half of the longest document


def test_word_encoder_equals_the_tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    words = WordEncoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pick = random.Random(0)
    parts = [" ", "  ", "\n", "\t", " ", "it's", "Été", "12", "!?", "<|endoftext|>", "a", " ", "中文"]
    for text in ["", " ", *["".join(pick.choices(parts, k=12)) for _ in range(500)]]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_uses_every_length_once():
    histogram = {int(n): int(c) for n, c in zip(range(1, 65), np.random.default_rng(1).integers(0, 50, 64), strict=True)}
    used: Counter = Counter()
    for lengths, count in packing_patterns(histogram, 64):
        assert sum(lengths) <= 64 and count > 0
        for n in lengths:
            used[n] += count
    assert used == Counter({n: c for n, c in histogram.items() if c})


def test_packed_pieces_do_not_overlap(spark, odd):
    rows = pack_documents(odd, size=64, with_ids=True).collect()
    at: dict = {}
    for r in rows:
        at.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for pieces in at.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r["start"] == 0 for r in rows) == odd.count()
    assert pack_documents(odd.limit(0)).count() == 0


def test_private_data_and_look_alikes(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} or write a{i}@b.example.com from 10.0.{i % 250}.1 about "
                f"{4000 + i}.5 or 1234567890{i:06d}") for i in range(300)]
    rows += [(1000, "call (201) 555-1234 now"), (1001, "é 1.2.3.999, 4111 1111 1111 1111, x@y.z_w@v.u"), (1002, None)]
    got = {r["doc_id"]: r for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in got[1001]["base_spans"]] == [
        ("card", 13, 32), ("email", 34, 39), ("email", 39, 45)]
    assert [(s["kind"], s["start"], s["end"]) for s in got[1000]["spans"]] == [("phone", 5, 19)]
    assert got[1000]["base_spans"] == got[1002]["spans"] == []


def test_common_spellings_are_found_like_rare_ones(spark):
    # Made-up numbers and addresses; half of each are in a wider spelling.
    rows = [(i, f"call +1 ({200 + i}) 555-{1000 + i} or write a{i}@b.example.com about 1234567890{i:06d}") for i in range(300)]
    rows += [(i, f"call ({i - 100}) 555-{1000 + i} or write a{i} (at) b.example.com about 1234567890{i:06d}")
             for i in range(300, 600)]
    got = {r["doc_id"]: r["spans"] for r in find_private_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for kind in ("phone", "email"):
        assert all(kind in {s["kind"] for s in got[i]} for i in range(600))


def test_darts_estimate_weighted_similarity():
    pick = np.random.default_rng(2)
    keys = pick.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = pick.uniform(1, 4, 300), pick.uniform(1, 4, 300)
    one, other = dart_signature(keys, a, 2000), dart_signature(keys, b, 2000)
    assert abs((one == other).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_shingles_do_not_depend_on_their_place():
    shingler = Shingler(5)
    a, b = shingler("One two, three four FIVE six")[0], shingler("zero - one  two three\nfour five")[0]
    assert len(np.intersect1d(a, b)) == 1 and len(a) == len(b) == 2
    assert np.allclose(Shingler(1)("a b a")[1].max(), 1 + log(2))


def test_near_copies_are_grouped(spark):
    base = prose(5, 200).split()
    rows = [(i, prose(100 + i, 200)) for i in range(20)]
    rows += [(50 + i, " ".join([*base[:i], "changed", *base[i + 1:]])) for i in range(0, 200, 10)]
    got = {r["doc_id"]: r["group_id"] for r in mark_near_copies(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i if i < 50 else 50 for i, _ in rows}


def test_near_copies_linked_only_through_their_original(spark):
    base = prose(6, 400).split()
    rows = []
    for i in range(60):  # each copy has seven changed words of its own, so two copies are less than 0.8 similar
        copy = list(base)
        for j in random.Random(i).sample(range(2, 395, 6), 7):
            copy[j] = f"changed{i}x{j}"
        rows.append((i + 1, " ".join(copy)))
    rows.append((0, " ".join(base)))
    got = mark_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["group_id"] for r in got} == {0}


def test_cuckoo_index_grows_finds_and_forgets():
    index = CuckooIndex(2)
    digests = [sha256(str(i).encode()).digest() for i in range(2000)]
    for i, d in enumerate(digests):
        index.insert(d, [i, 1])
    index.delete(digests[7])
    assert index.find(digests[7]) is None
    assert all(index.find(d) == [i, 1] for i, d in enumerate(digests) if i != 7)


def test_withdrawn_digests_leave_the_index(spark):
    def rows(*pairs):
        return spark.createDataFrame([(bytearray([d] * 32), i) for d, i in pairs], "digest binary, keep_id long")

    live = live_digests(rows((1, 5), (1, 9), (2, 3)))
    after = live_digests(rows((2, 4), (3, 8)), live, rows((1, 0)))
    assert {(r["digest"][0], r["keep_id"], r["group_size"]) for r in after.collect()} == {(2, 4, 2), (3, 8, 1)}


def test_exact_copies(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "A"), (4, None), (5, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in mark_exact_copies(docs).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True)}


def test_preferences_recover_an_order():
    pick = np.random.default_rng(3)
    x, truth = pick.normal(size=(2000, 3)), np.array([2.0, -1.0, 0.0])
    first = pick.random(1000) < 1 / (1 + np.exp(-(x[:1000] - x[1000:]) @ truth))
    w = fit_preferences(np.where(first[:, None], x[:1000], x[1000:]), np.where(first[:, None], x[1000:], x[:1000]))
    assert np.abs(w - truth).max() < 0.4


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    scores = score_quality(docs, labels, ~held_out).join(labels.filter(held_out), "doc_id")
    assert scores.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_language_overrules_a_wrong_declaration(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).filter("n_chars > 200")
    wrong = F.col("doc_id") % 10 == 0
    got = identify_languages(docs, declared=F.when(wrong, "fr").otherwise(F.col("lang")), host=F.col("source"))
    right = got.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("language")).cast("int")))
    assert right.first()[0] > 0.98


def test_rare_language_in_a_large_table(spark):
    def text(seed, letters):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(letters, k=5)) for _ in range(150))

    rows = [(i, text(i, "abcdefg"), "en") for i in range(12_000)] + [(20_000 + i, text(i, "stuvwxyz"), "is") for i in range(10)]
    rows += [(30_000 + i, text(-i, "abcdefg"), "sq") for i in range(1, 6)]  # declared wrongly
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, declared=F.col("lang")).filter("accepted").collect()
    assert Counter((20_000 <= r["doc_id"] < 30_000, r["language"]) for r in got) == {(False, "en"): 12_005, (True, "is"): 10}


def test_vector_links_equal_all_pairs(spark):
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(20, 16))
    x = [[float(v) for v in centres[i % 20] + pick.normal(size=16) * 0.15] for i in range(300)]
    rows = [(i, v, i % 2) for i, v in enumerate(x)] + [(900, x[0], 0), (901, x[0], None), (902, None, 0), (903, [], 0),
            (904, [0.0] * 16, 0), (905, [float("nan")] * 16, 0), (906, [None] * 16, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in link_vectors(frame).collect()}
    ids, label = np.array([*range(300), 900]), np.array([i % 2 for i in range(300)] + [0])
    unit = np.array([*x, x[0]], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    found = sum(got[i][0] for i in ids)
    assert 0.97 * (linked.sum() - len(ids)) <= found <= linked.sum() - len(ids)
    assert all(got[i] == (0, i) for i in range(901, 907))
    assert link_vectors(frame.limit(0)).count() == 0


def test_quality_learns_from_all_labelled_documents(spark, monkeypatch):
    # texts made up for the test
    docs = spark.range(60).selectExpr("id AS doc_id", "if(id % 3 = 0, 'A calm line of text.', 'BUY!! $$$ 999') || id AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 = 0) AS quality")
    seen = []
    pairs = quality._pairs
    monkeypatch.setattr(quality, "_pairs", lambda *a: seen.append(pairs(*a)) or seen[0])
    assert score_quality(docs, labels).join(labels, "doc_id").filter("predicted = quality").count() == 60
    assert seen[0].count() == 60 * quality.PAIRS
