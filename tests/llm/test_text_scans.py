"""Secrets, licenses, personal data and mixing against plain loops."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from reelkit.llm import licenses, mixing, personal_data, queries, secrets
from reelkit.llm.spans import match_spans
from reelkit.session import scratch_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r["doc_id"]: r["text"] or "" for r in docs}


def by_id(df):
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r["doc_id"]: r for r in rows}


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def plain_secrets(text):
    found = []
    assign = (r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
    for m in re.finditer(assign, text, re.IGNORECASE | re.ASCII):
        if len(m[2]) >= 6:
            found.append(("assign", *m.span()))
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ("assign", "access", "hex")
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def test_secrets_match_plain_loop(spark, folder, texts):
    got = by_id(queries.secret_spans(spark, folder))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        want = plain_secrets(text)
        assert got[key]["base_sha256"] == digest(want)
        assert got[key]["n_hex"] == sum(k == "hex" for k, _, _ in want)


def test_secret_positions_and_dropped_matches(spark):
    # Made-up credentials.
    texts = ["password: token: abcdefgh", "é API_KEY = 'abc123' then token=abcdef",
             "AKIA" + "A" * 16 + " AKIAB", "f" * 23 + " " + "0" * 24, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["found"]] for r in
           secrets.scan(docs, scratch_dir(spark, "t"), "doc_id", "text").collect()}
    assert got == {i: plain_secrets(t or "") for i, t in enumerate(texts)}
    assert got[0] == [] and len(got[1]) == 2


def test_ledger_scans_only_unseen_contents_and_rules(spark):
    # Made-up credentials.
    ledger = scratch_dir(spark, "ledger")
    first = spark.createDataFrame([(1, "token=abcdef"), (2, "token=abcdef"), (3, "none")],
                                  "doc_id int, text string")
    secrets.scan(first, ledger, "doc_id", "text", [secrets.ASSIGN]).collect()
    assert spark.read.parquet(ledger).count() == 2
    more = first.union(spark.createDataFrame([(4, "secret=123456")], "doc_id int, text string"))
    got = secrets.scan(more, ledger, "doc_id", "text", [secrets.ASSIGN])
    assert spark.read.parquet(ledger).count() == 3
    assert {r["doc_id"]: len(r["found"]) for r in got.collect()} == {1: 1, 2: 1, 3: 0, 4: 1}
    digits = secrets.Rule("digits", 1, "[0-9]", "[0-9]+", 0, 6)
    got = secrets.scan(more, ledger, "doc_id", "text", [secrets.ASSIGN, digits])
    assert {r["doc_id"]: len(r["found"]) for r in got.collect()} == {1: 1, 2: 1, 3: 0, 4: 2}


def plain_personal(text):
    email = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
    found = [("email", *m.span()) for m in re.finditer(email, text)] if "@" in text else []
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
                   for i, d in enumerate(digits[::-1])]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.findall("[0-9]", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_personal_data_matches_plain_loop(spark, folder, texts):
    got = by_id(queries.personal_spans(spark, folder))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        assert got[key]["base_sha256"] == digest(plain_personal(text))


@pytest.mark.parametrize("text", [
    # Made-up addresses and numbers.
    "a@b.c_d@e.fr x@@y.z @a.b a@b a.b@c.d.e@f.g", "1.2.3.4.5.6.7.8 256.1.1.1 01.002.3.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999 +12 +1 2 3 4 5 6 7 8",
    "1" * 5000, "@" * 5000, "1.1." * 3000])
def test_formats_match_plain_loop_on_odd_texts(text):
    assert personal_data.formatted(text) == plain_personal(text)


def test_patterns_begin_with_what_searches_skip_to():
    upper, cues = personal_data._UPPER, personal_data._CUES
    name = rf"{upper}(?:(?:-|['’](?!s\b))?{upper}?{personal_data._LOWER})+"
    plain = {personal_data.NAME: rf"\b(?!(?i:{cues})\b){name}(?: {name}){{1,2}}\b",
             personal_data.IDENTITY: r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
             personal_data.IP: r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)"}
    # Made-up names and numbers, joined at random.
    parts = ["Mr", "Name", "nom", "Señora", "Anna", "McDonald", "O'Neil", "John's", "E\u0301lodie",
             "Jean-Luc", "Smith", "ABC", "é", "É", "_", "x", "\n", "Ⓐb", "ǅa", "漢", "123-45-6789",
             "-", "7", "1.2.3.4", ".", "255", "٣"]
    rng = random.Random(5)
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "-"]) for _ in range(9))
             for _ in range(20000)]
    for fast, slow in plain.items():
        assert fast.pattern.lstrip("(").startswith("[")
        want = [[(m.span(), m.groups()) for m in re.finditer(slow, text)] for text in texts]
        assert sum(map(len, want)) > 100
        assert [[(m.span(), m.groups()) for m in fast.finditer(text)] for text in texts] == want


def test_votes_find_names_and_leave_capitalised_words(spark):
    # Made-up people.
    texts = [f"Dear all, contact: {a} {b} about this." for a in ("Maria", "Thomas", "Susan")
             for b in ("Okonda", "Velmer", "Trisk")]
    texts += [f"The Apache License and New Garden {i} are no people." for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = docs.select("doc_id", personal_data.find(
        F.col("text"), personal_data.train(docs)).alias("s")).collect()
    assert all([s["kind"] for s in r["s"]] == ["name"] * (r["doc_id"] < 9) for r in found)


def test_names_of_four_languages(spark):
    # Made-up people.
    names = ["John McDonald", "Mary O'Brien", "Élodie Martin", "Jean-Luc D’Aubigné", "Ángel Pérez",
             "Íñigo Núñez", "Jürgen Müller-Brandt", "Özlem Weiß", "E\u0301lodie Martin"]
    cues = ["Mme", "Name:", "Herr", "Sra.", "Mr."]
    texts = [(name, f"so {cue} {name}'s text") for name in names for cue in cues]
    texts += [(None, f"The Apache License and New Garden {i} are no people.") for i in range(200)]
    docs = spark.createDataFrame(texts, "name string, text string")
    found = docs.select("*", personal_data.find(
        F.col("text"), personal_data.train(docs)).alias("s")).collect()
    for r in found:
        assert [r["text"][s["start"]:s["end"]] for s in r["s"]] == [r["name"]] * bool(r["name"])


def test_names_without_list_or_cue_are_found_by_words(spark):
    # Made-up people and things; the labelers know the former's given names, and some cues.
    said = ["{} said that it works.", "We met {} in the morning.", "the report by {} was late",
            "a letter from {} arrived", "thanks to {} for the help", "please contact {} about it"]
    other = ["we deployed {} on the server", "the {} project is open", "install {} before you start",
             "a page about {} in the manual", "with {} you can edit files", "the city of {} is large"]
    people = [f"{a} {b}" for a in sorted(personal_data.GIVEN)[::4]
              for b in ("Okonda", "Velmer", "Haddad", "Novak")]
    things = [f"{a} {b}" for a in ("New", "General", "Public", "North", "Saint", "United")
              for b in ("Garden", "Harbour", "Editor", "Server", "Station", "Library", "Engine")]
    known = [text.format(name) for text in said for name in people]
    known += [text.format(name) for text in other for name in things]
    model = personal_data.train(spark.createDataFrame([(t,) for t in known], "text string"))
    new = [(text.format(name), name) for text in said for name in (
        "Priya Natarajan", "Chen Wei", "Oluwaseun Adeyemi", "Ingrid Solberg")]
    new += [(text.format(name), None) for text in other + ["{}", "Press {}.", "\n{}\n"] for name in (
        "Visual Studio", "Machine Learning", "Red Hat", "Green Valley", "Data Science")]
    found = (spark.createDataFrame(new, "text string, name string")
             .withColumn("s", personal_data.find(F.col("text"), model)).collect())
    for r in found:
        assert [r["text"][s["start"]:s["end"]] for s in r["s"]] == [r["name"]] * bool(r["name"]), r


def test_redaction_replaces_spans(spark):
    # Made-up addresses.
    docs = spark.createDataFrame([("é me@x.org, 1.2.3.4!",), ("none",), (None,)], "text string")
    spans = personal_data.find(F.col("text"), personal_data.train(docs))
    got = docs.withColumn("s", spans).select(personal_data.redact(F.col("text"), F.col("s")))
    assert [r[0] for r in got.collect()] == ["é [email], [ip]!", "none", None]


def test_license_places_match_plain_loop(spark, folder, texts):
    got = by_id(queries.license_labels(spark, folder))
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(
            "[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in licenses.PHRASES
                  for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        row = got[key]
        assert row["n_words"] == len(words) and row["n_base"] == len(places)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert row["first_word"] == min((i for i, _ in places), default=None)
        assert row["last_word"] == max((i for i, _ in places), default=None)
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the Apache License, Version 2.0.", {"apache"}),
    ("GNU Lesser General Public License v3", {"lgpl"}),
    ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
    ("SPDX-License-Identifier: MPL-2.0 Mozilla Public License", {"mpl"}),
    ("Permission is hereby granted, free of charge, to any person", {"mit"}),
    ("SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC",
     {"mit", "gpl", "isc"}),
    ("SPDX-License-Identifier: MIT\nbindings for python 2 and ruby", {"mit"}),
    ("Released under MIT.", {"mit"}), ("Licensed under the terms of the LGPLv2.1", {"lgpl"}),
    ("Licensed under Apache-2.0", {"apache"}), ("Available under Apache Spark", set()),
    ("This is public-domain work.", {"public-domain"}), ("in the public\n  domain", {"public-domain"}),
    ("Creative\nCommons Attribution", {"cc-by"}),
    ("the committee licensed a summit", set()), (None, set())])
def test_license_rules_and_suppression(spark, text, labels):
    found = spark.createDataFrame([(text,)], "text string").select(
        licenses.detect(F.col("text")).alias("d")).first()["d"]
    assert {d["label"] for d in found["detections"]} == labels


def test_bare_license_tags(spark):
    tags = {
        "MIT": "mit", "Apache-2.0": "apache", "MPL-2.0": "mpl", "LGPL-2.1": "lgpl",
        "LGPL-3.0-or-later": "lgpl", "AGPL-3.0": "agpl", "GPL-3.0-only": "gpl", "GPL-2.0+": "gpl",
        "ISC": "isc", "Zlib": "zlib", "0BSD": "bsd", "BSD-3-Clause": "bsd", "BSL-1.0": "boost",
        "BUSL-1.1": "bsl", "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-NC-SA-4.0": "cc-by-nc-sa",
        "AFL-3.0": "afl", "APSL-2.0": "apsl", "Artistic-2.0": "artistic", "BlueOak-1.0.0": "blueoak",
        "CDDL-1.0": "cddl", "CECILL-2.1": "cecill", "CPL-1.0": "cpl", "ECL-2.0": "ecl",
        "EPL-2.0": "epl", "EUPL-1.2": "eupl", "GFDL-1.3-or-later": "gfdl", "LPPL-1.3c": "lppl",
        "MS-PL": "ms-pl", "MS-RL": "ms-rl", "NCSA": "ncsa", "ODbL-1.0": "odbl", "OFL-1.1": "ofl",
        "OpenSSL": "openssl", "OSL-3.0": "osl", "PHP-3.01": "php", "PostgreSQL": "postgresql",
        "Python-2.0": "psf", "Ruby": "ruby", "SSPL-1.0": "sspl", "Unlicense": "unlicense",
        "UPL-1.0": "upl", "Vim": "vim", "W3C": "w3c", "WTFPL": "wtfpl", "ZPL-2.1": "zpl"}
    table = spark.createDataFrame([(t, f"// SPDX-License-Identifier: {t}\n") for t in tags],
                                  "tag string, text string")
    found = table.select("tag", licenses.detect(F.col("text")).alias("d")).collect()
    assert {r["tag"]: {d["label"] for d in r["d"]["detections"]} for r in found} == {
        tag: {label} for tag, label in tags.items()}
    assert all(r["d"]["score"] == 0.9 for r in found)


def plain_targets(sizes, most=3):
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(
        sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, held = sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        level = (total - sum(held.values())) / (sum(free.values()) or 1)
        over = {s: most * sizes[s] for s, w in free.items() if level * w > most * sizes[s]}
        if not over:
            return held | {s: level * w for s, w in free.items()}
        held |= over


def test_mix_meets_targets(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    sizes, got = defaultdict(int), by_id(queries.mixed_sources(spark, folder))
    for r in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert got[r["doc_id"]]["size"] == n
        sizes[r["source"]] += n
    taken, largest = defaultdict(int), defaultdict(int)
    for r in docs:
        row = got[r["doc_id"]]
        assert row["source_size"] == sizes[r["source"]] and row["taken"] <= 3 * row["size"]
        taken[r["source"]] += row["taken"]
        largest[r["source"]] = max(largest[r["source"]], row["size"])
    for source, target in plain_targets(sizes).items():
        assert abs(taken[source] - target) <= largest[source] + 1
    again = by_id(queries.mixed_sources(spark, folder))
    assert again == got


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.count() == odd_docs.count() and mixing.mix(no_docs).count() == 0
    assert mixing.repeated(odd_docs).columns == odd_docs.columns
    total = mixed.groupBy("source").agg(F.first("target").alias("t"), F.first("source_size")).agg(
        F.sum("t"), F.sum("first(source_size)")).first()
    assert total[0] == pytest.approx(total[1])


def test_a_new_rule_version_returns_its_own_spans_only(spark, tmp_path):
    # Made-up tokens.
    docs = spark.createDataFrame([(1, "tok_abc and tok_12"), (2, None)], "doc_id int, text string")
    first, second = (secrets.Rule("token", n, "tok_", f"tok_[{c}]+", 0, 0)
                     for n, c in ((1, "a-z"), (2, "0-9")))
    for rule, places in ((first, [(0, 7)]), (second, [(12, 18)]), (first, [(0, 7)])):
        found = secrets.scan(docs, str(tmp_path / "ledger"), "doc_id", "text", [rule])
        assert {r["doc_id"]: [(s["start"], s["end"]) for s in r["found"]]
                for r in found.collect()} == {1: places, 2: []}


def test_very_many_matches_in_one_text(spark):
    n = 200_000
    spans = spark.createDataFrame([("ab " * n,), (None,), ("",)], "text string").select(
        match_spans(F.col("text"), "b", 0, 1).alias("s")).collect()
    assert [(s["start"], s["end"]) for s in spans[0]["s"]] == [(3 * i + 1, 3 * i + 2) for i in range(n)]
    assert (spans[1]["s"], spans[2]["s"]) == (None, [])
