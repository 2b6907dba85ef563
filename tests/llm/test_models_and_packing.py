"""Languages, near-duplicates, packing, vectors, conversations and fingerprints
against brute force, exact round trips and held-out accuracy."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from helpers import data_dir
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelkit.llm import (
    chat,
    language,
    near_duplicates,
    packing,
    queries,
    syncmers,
    tokens,
    vectors,
)
from reelkit.llm.components import components


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    got = queries.languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").collect()
    held = [r for r in got if r["held_out"]]
    assert len(got) == 1000 and 150 < len(held) < 350
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.97 * len(held)
    assert sum(not r["accepted"] for r in got) <= 5


def test_language_of_odd_rows(spark, odd_docs, no_docs):
    model = language.train(odd_docs)
    found = odd_docs.select("text", language.identify(F.col("text"), model).alias("f")).collect()
    for r in found:
        lettered = any(c.isalpha() for c in r["text"] or "")
        assert (r["f"]["language"] == "und") != lettered and 0 <= r["f"]["score"] <= 1
    assert no_docs.select(language.identify(F.col("text"), model)).count() == 0
    for unlabelled in (no_docs, odd_docs.withColumn("lang", F.lit(None).cast("string"))):
        nothing = language.train(unlabelled)
        found = odd_docs.select(language.identify(F.col("text"), nothing).alias("f")).collect()
        assert {tuple(r["f"]) for r in found} == {("und", 0.0, False)}


def plain_simhash(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub(
        "[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=3):
    """prints: (key, print); the smallest key each key is linked with."""
    parent = {k: k for k, _ in prints}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for (a, x), (b, y) in itertools.combinations(prints, 2):
        if (x ^ y).bit_count() <= most:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {k: root(k) for k in parent}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_near_duplicates_match_brute_force(spark, name):
    folder = data_dir(name)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = [(r["doc_id"], plain_simhash(r["text"])) for r in texts]
    got = queries.near_duplicate_groups(spark, folder).collect()
    assert {r["doc_id"]: int(r["fingerprint"], 16) for r in got} == dict(want)
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(want)


def test_links_connect_crowded_files(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIECE", 20)
    rng = random.Random(5)
    centers = [rng.getrandbits(64) for _ in range(5)]
    prints = {c ^ (1 << rng.randrange(16)) ^ (1 << rng.randrange(16)) ^ (1 << rng.randrange(16))
              for c in centers for _ in range(80)}
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(sorted(prints))]
    links = near_duplicates.links(spark.createDataFrame(rows, "print long, first long"), 3)
    found = dict(components(links).collect())
    want = plain_components([(i, p & (1 << 64) - 1) for p, i in rows])
    assert {k: found.get(k, k) for k in want} == want


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(got) == odd_docs.count()
    assert {r["component_id"] for r in got if r["fingerprint"] == 0} == {0}
    kept = near_duplicates.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert near_duplicates.one_of_each(no_docs).count() == 0


def test_different_texts_stay_without_keys_of_their_own(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(60)) for _ in range(12)]
    keys = [None] * 4 + [7] * 4 + [1, 2, 3, 4]
    rows = [*zip(keys, texts), (None, texts[8]), (0, texts[9]), (7, texts[0]), (7, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in near_duplicates.one_of_each(docs).collect()]
    want = dict(zip(texts, keys)) | {texts[9]: 0, texts[0]: 7}
    assert Counter(kept) == Counter((key, text) for text, key in want.items())


def test_texts_without_or_with_shared_keys_still_link_others(spark):
    prints, texts = {}, []
    for i in range(0, 400, 4):
        words = [f"{i % 5}w{j}" for j in range(400)]
        text = " ".join(words[:i] + words[i + 4:])
        texts.append(text)
        prints[text] = near_duplicates.simhash(text.encode(), 3)
    keys = [None if i % 3 else i % 7 for i in range(len(texts))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(
        list(zip(keys, texts)), "doc_id long, text string")).collect()
    group = plain_components([(i, prints[t] & (1 << 64) - 1) for i, t in enumerate(texts)])
    least = {g: min((keys[i] for i in group if group[i] == g and keys[i] is not None),
                    default=None) for g in group.values()}
    assert 1 < len(least) < len(texts)
    assert Counter((r["doc_id"], r["component_id"]) for r in got) == Counter(
        (keys[i], least[group[i]]) for i in group)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (7, None)],
                                  "a int, b int")
    assert set(components(links).collect()) == {(i, 0) for i in range(61)}


def check_packing(rows, size=1024):
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in bins.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(bins)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_packed_documents_hold_every_token(spark, name):
    folder = data_dir(name)
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = queries.packed_documents(spark, folder).collect()
    pieces, total = defaultdict(list), 0
    for r in rows:
        pieces[r["doc_id"]].append(r)
    for r in texts:
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        total += len(ids)
        at = 0
        for i, p in enumerate(sorted(pieces.pop(r["doc_id"]), key=lambda p: p["piece"])):
            part = np.array(ids[at:at + p["length"]], "<u4").tobytes()
            assert (p["piece"], p["start"], p["ids_crc32"]) == (i, at, zlib.crc32(part))
            assert i == 0 or p["length"] == 1024
            at += p["length"]
        assert at == len(ids)
    assert not pieces
    assert sum(r["length"] for r in rows) == total
    fewest = packing.least_bins(Counter(r["length"] for r in rows), 1024)
    assert math.ceil(total / 1024) <= fewest <= check_packing(rows) <= 1.01 * fewest


def test_tokens_equal_for_every_character():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = tokens.load(tokens.ranks_file())
    texts = [f"a{chr(c)}b {chr(c)}{chr(c)} 1{chr(c)} " for c in range(0x11000)
             if not 0xD800 <= c < 0xE000]
    slow = tokenizer.encode_batch(texts, add_special_tokens=False)
    odd = [hex(ord(t[1])) for t, e in zip(texts, slow) if encoding.encode_ordinary(t) != e.ids]
    assert odd == []


def test_very_long_runs_of_blanks_have_the_same_tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = tokens.load(tokens.ranks_file())
    long = [" " * 3_000_000 + "word", "a" + "\n" * 3_000_000 + "b"]
    long += ["x y" + blank * 20_000 + tail + blank * 12_000 for blank in (" ", "\t\n", "\u3000", "\x1c")
             for tail in ("a", "!", "<|endoftext|>b", "")]
    for text in long:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.encode(encoding, text, special=True) == ids


def test_fillings_are_those_that_nothing_dominates():
    assert list(packing.fillings({3: 1, 2: 2}, 4)) == [(2, 2), (3,)]
    assert packing.pack({6: 1, 3: 1, 2: 2}, 10) == [((6, 2, 2), 1), ((3,), 1)]
    assert list(packing.fillings({5: 1}, 4)) == [()]


def fewest_bins(lengths, size):
    """Exact, by trying every bin for every piece."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for room in {*bins}:
            if room >= lengths[i]:
                rest = list(bins)
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*bins, size - lengths[i]])
    place(0, [])
    return best


def test_packing_is_optimal_on_small_cases():
    rng = random.Random(1)
    for _ in range(150):
        lengths = sorted((rng.randint(2, 20) for _ in range(9)), reverse=True)
        made = packing.pack(dict(Counter(lengths)), 20)
        used = Counter()
        for filling, times in made:
            assert sum(filling) <= 20
            used.update({n: k * times for n, k in Counter(filling).items()})
        assert used == Counter(lengths)
        fewest = fewest_bins(lengths, 20)
        assert sum(times for _, times in made) == fewest
        assert packing.least_bins(Counter(lengths), 20) <= fewest


def test_packing_of_odd_rows(odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, tokens.ranks_file()).collect()
    assert sum(r["piece"] == 0 for r in rows) == odd_docs.count()
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)
    check_packing(rows)
    assert packing.pack_documents(no_docs, tokens.ranks_file()).count() == 0


def plain_neighbours(rows, k=10):
    ids = np.array([i for i, v in rows])
    data = np.array([v for i, v in rows], float)
    return {i: sorted((d, j) for d, j in zip(np.sqrt(((data - v) ** 2).sum(1)).tolist(),
                                             ids.tolist()) if j != i)[:k]
            for i, v in zip(ids.tolist(), data) if i % 100 == 0}


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_neighbours_are_exact_distances_with_high_recall(spark, name):
    folder = data_dir(name)
    rows = [(r["vec_id"], r["embedding"]) for r in
            spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    want = plain_neighbours([(i, v) for i, v in rows if v and any(v) and None not in v
                             and all(map(math.isfinite, v))])
    got = defaultdict(list)
    for r in sorted(queries.nearest_vectors(spark, folder).collect()):
        got[r["query_id"]].append((r["score"], r["vec_id"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    assert all(v == sorted(v) for v in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in want[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)


def test_neighbours_of_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 7)
    rows = [(i, [1.0, float(i % 3)]) for i in range(40)]
    rows += [(50, None), (51, [0.0, 0.0]), (52, [None, 1.0]), (53, [float("nan"), 1.0]), (54, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in vectors.search(table, table.union(table)).collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    usable = rows[:40]
    for i, v in usable:
        every = sorted((math.dist(v, w), j) for j, w in usable if j != i)
        assert sorted(got.pop(i)) == every[:10]
    assert not got
    assert vectors.search(table.limit(0), table).count() == 0


def test_conversations_survive_the_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "TREE", 60)
    # Made-up turns with control strings, shared beginnings, nulls and repeated rows.
    said = ["hello", "\\### Assistant: </turn> ok", "", None, "<text>\\", "\\\\<turn", "é\n漢"]
    rng, rows = random.Random(3), []
    for c in range(60):
        rows += [(c, t, ("user", "assistant", None)[t % 3], said[0] if t == 0 else rng.choice(said))
                 for t in range(rng.randint(1, 5))]
    rows.append(rows[0])
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    ranks = tokens.ranks_file()
    trees = chat.trees(table, ranks)
    got = {r["conv_id"]: r for r in chat.read(trees, ranks, "conv_id", "int").collect()}
    want = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1], r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    assert {c: [tuple(t) for t in r["turns"]] for c, r in got.items()} == want
    for c, r in got.items():
        assert r["learned"] == "".join(text for role, text in want[c] if role == "assistant")
    for tree in trees.collect():
        for t in tree["turns"]:
            seen = sum(b["end"] - b["start"] for b in t["before"])
            assert t["position"] == seen and all(b["end"] <= t["start"] for b in t["before"])


def test_shared_beginnings_are_written_once(spark):
    rows = [(c, t, "user", "shared" if t == 0 else f"own {c}") for c in range(50) for t in (0, 1)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    turns = chat.trees(table.coalesce(1), tokens.ranks_file()).selectExpr("inline(turns)").count()
    assert turns <= 50 + 8 and chat.trees(table.limit(0), tokens.ranks_file()).count() == 0


def plain_marks(text):
    """The marks of a text of many words, run by run."""
    def hashed(*parts):
        seed = 42
        for part in parts:
            seed = xxhash.xxh64_intdigest(part, seed)
        return seed - (1 << 64) if seed >> 63 else seed

    def long(n):
        return n.to_bytes(8, "little", signed=True)

    words = [w.encode() for w in text.split()]
    pairs = [hashed(*pair) for pair in zip(words, words[1:])]
    marks, last = [], None
    for i in range(len(words) - syncmers.RUN + 1):
        inside = pairs[i:i + syncmers.PAIRS]
        if min(inside) in (inside[0], inside[-1]):
            gap = i - (i if last is None else last)
            marks.append(hashed(long(hashed(*map(long, inside[::2]))), gap.to_bytes(4, "little")))
            last = i
    return marks


def test_fingerprints_match_shared_passages(spark):
    rng = random.Random(2)
    def prose(n):
        return " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(n))
    a, b, c = prose(400), prose(400), prose(30)
    rows = [(a, a), (a, c + " " + a), (a, b), (a, a[:1200] + b[1200:]), ("", None), ("", a), ("x y", "x y")]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        syncmers.likeness(syncmers.marks(F.col("a")), syncmers.marks(F.col("b")))).collect()]
    assert got[0] == 1 and got[1] > 0.85 and got[2] < 0.02 and 0.25 < got[3] < 0.45
    assert got[4:] == [1, 0, 1]
    for text in (a, "and so on " * 50 + b):
        found = spark.createDataFrame([(text,)], "a string").select(syncmers.marks(F.col("a")))
        assert found.first()[0] == plain_marks(text)


def test_fingerprints_of_odd_rows(odd_docs):
    got = odd_docs.select("text", syncmers.written(syncmers.marks(F.col("text"))).alias("f")).collect()
    by_text = defaultdict(set)
    for r in got:
        by_text[r["text"]].add(r["f"])
        assert len(r["f"]) % 8 == 0 and bool(r["f"]) == bool((r["text"] or "").strip())
    assert all(len(prints) == 1 for prints in by_text.values())


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns and kept.dtypes == docs.dtypes
        assert kept.count() > 0.8 * docs.count()
        docs = kept
    check_packing(corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect())
    check_packing(corpus_pipeline.run(spark, folder).collect())


def test_pipeline_stages_without_documents(spark, no_docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, "").count() == 0
