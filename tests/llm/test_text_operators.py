"""Counts, notices, scores and rates against plain versions of the same rules."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from riskwire.llm import license_scan, mixing, quality_rules, toxicity, words

# Made-up texts with repeated lines and passages, symbols, odd white space and other scripts.
TEXTS = [None, "", " \n\t\n", "one", "a b c d e f a b c d e f g", "x\ny y\nx\n\nx \nx", "# $ <b> é中文 |é|\n" * 3, "a a a a a a a a a a a",
         "Released under the MIT License. Licensed under the Apache License, Version 2.0. CC BY-NC!", "under the mit", "the mit license",
         "This work is licensed under the GNU General Public License, version 3. cc by nc cc by nc", "w " * 4000 + "cc by nc"]


def brute_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_counts_equal_the_plain_rules(monkeypatch):
    for segment in (words.SEGMENT, 7):
        monkeypatch.setattr(words, "SEGMENT", segment)
        found = quality_rules.count_texts([(t or "").encode() for t in TEXTS])
        assert found.tolist() == [brute_counts(t) for t in TEXTS]


def test_a_poor_host_is_rejected_with_its_good_documents(spark, docs):
    good, poor = " ".join(f"word{i}" for i in range(30)), "short"
    rows = [("good", good)] * 60 + [("good", poor)] * 2 + [("poor", poor)] * 50 + [("poor", good)] * 5 + [(None, good)] + [("tiny", poor)] + [("tiny", good)]
    table = spark.createDataFrame([(i, h, t, "clash") for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string, host_rejected string")
    kept = quality_rules.judge(table).groupBy("source").agg(F.sum(F.col("kept").cast("int")).alias("n")).collect()
    found = {r.source: r.n for r in kept}
    assert found["good"] == 60 and found["poor"] == 0 and found[None] == 1
    assert quality_rules.judge(table.limit(0)).count() == 0


def test_texts_full_of_symbols_go_and_count_against_their_host(spark):
    # Made-up junk: a symbol after every word.
    good = " ".join(f"word{i}" for i in range(30))
    junk = [good.replace(" ", f" {s} ") for s in ("$$$", "###", "|")]
    rows = [("good", good + " #1 & more")] * 60 + [("good", j) for j in junk] + [("junk", j) for j in junk * 20] + [("junk", good)]
    judged = quality_rules.judge(spark.createDataFrame(rows, "source string, text string"))
    found = {(r.source, r.text in junk): r for r in judged.groupBy("source", "text").agg(F.max("kept").alias("kept"), F.max("base_failed").alias("base")).collect()}
    assert {k: r.kept for k, r in found.items()} == {("good", False): True, ("good", True): False, ("junk", True): False, ("junk", False): False}
    assert not any(r.base for r in found.values())


def test_texts_are_read_once_for_hosts_and_once_for_word_weights(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        read.add(1)
        return text

    rows = spark.createDataFrame([("a b", "x", False), ("b c", "y", True), ("c d", "y", True)], "text string, host string, failed boolean")
    hosts = quality_rules.host_verdicts(rows.select(noted("host").alias("host"), "failed"), 0.5).collect()
    assert {(r.host, r.n_docs, r.n_failed) for r in hosts} == {("x", 1, 0), ("y", 2, 2)} and read.value == 3
    assert mixing.learn(rows.select(noted("text").alias("text"), F.col("host").alias("domain")), ["x", "y"]).count() == 4 and read.value == 6


def test_texts_are_counted_once_if_they_are_not_returned(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def noted(text):
        read.add(1)
        return text

    good = " ".join(f"word{i}" for i in range(30))
    rows = [(1, "a", good), (1, "a", good), (2, None, good), (3, "b", None), (None, "b", "short"), (4, "a", "")] + [(5, "c", "short")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = quality_rules.judge(docs.withColumn("text", noted("text")), keep=["doc_id"])
    assert found.columns == ["doc_id", "counts", "base_failed", "host_rejected", "kept"]
    got = sorted(found.collect(), key=repr)
    assert read.value == len(rows)
    assert got == sorted(quality_rules.judge(docs).drop("source", "text").collect(), key=repr)


def test_phrases_stand_where_a_plain_search_finds_them(docs):
    found = {r.doc_id: r for r in license_scan.scan(docs(TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, label) for phrase, label in license_scan.PHRASES for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split()]
        at = [p for p, _ in places]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(own), len(at), min(at, default=None), max(at, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and 0 <= r.score <= 1
    assert found[11].labels == "cc-by-nc,gpl-3"
    assert license_scan.scan(docs([])).count() == 0


def test_a_notice_is_found_with_a_word_more(docs):
    text = license_scan.NOTICES[2][0].replace("binary forms", "most binary forms")
    assert license_scan.scan(docs(["before " + text + " behind"])).first().labels == "bsd"


def test_license_headers_are_found_and_told_apart(docs):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    creative = 'This work is licensed under the Creative Commons {} International License. To view a copy of this license, visit http://creativecommons.org/licenses/{}/4.0/'
    mozilla = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    want = {
        gnu.format("General Public License", 3): "gpl-3", gnu.format("General Public License", 2): "gpl-2",
        gnu.format("General Public License", 3).replace("This program", "Our tool").replace("any later", "a later"): "gpl-3",
        gnu.format("Lesser General Public License", "2.1"): "lgpl", gnu.format("Lesser General Public License", 3): "lgpl",
        gnu.format("Affero General Public License", 3): "",
        "GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3",
        mozilla: "mpl-2", mozilla.replace("Source Code Form", "file").replace("v. 2.0", "version 2.0"): "mpl-2", "Mozilla Public License, v. 2.0": "mpl-2",
        creative.format("Attribution-ShareAlike 4.0", "by-sa"): "cc-by-sa", creative.format("Attribution 4.0", "by"): "",
        "This work is licensed under a Creative Commons Attribution 4.0 License": "",
    }
    found = {r.doc_id: r.labels for r in license_scan.scan(docs(list(want))).collect()}
    assert {text: found[i] for i, text in enumerate(want)} == want


def test_toxic_words_are_learned_and_clean_texts_left_alone(spark):
    rnd = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rnd.choice(vocabulary, 60)) for _ in range(1200)]
    rows = [(i, t + " Vile" if i % 5 == 0 else t, int(i % 5 == 0)) for i, t in enumerate(texts)] + [(5000, None, 0), (5001, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_labels(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    scored = table.where(toxicity.held_out(F.col("doc_id")) & (F.col("doc_id") < 5000)).select("toxic", toxicity.scorer(model)(F.col("text").cast("binary")).alias("s")).collect()
    assert len(scored) > 150 and all((r.s >= 0.5) == bool(r.toxic) for r in scored)
    nothing = toxicity.train_on_labels(table.select("doc_id", "text"), table.select("doc_id", "toxic").limit(0))
    assert [round(r[0], 6) for r in table.limit(2).select(toxicity.scorer(nothing)(F.col("text").cast("binary"))).collect()] == [0.5, 0.5]


def test_unseen_forms_of_a_toxic_word_are_known_by_their_stem(spark):
    rnd = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(300)]
    # Made-up compounds: no form occurs twice, all toxic ones begin alike.
    rows = [(i, " ".join([*rnd.choice(vocabulary, 40), f"{'grumbl' if i % 4 == 0 else f'{i * 7919:07d}'}x{i}"]), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_on_labels(table.drop("toxic"), table.drop("text"))
    scored = table.where(toxicity.held_out(F.col("doc_id"))).select("toxic", toxicity.scorer(model)(F.col("text").cast("binary")).alias("s")).collect()
    assert len(scored) > 100 and all((r.s >= 0.5) == bool(r.toxic) for r in scored)


def test_rates_meet_the_targets_and_keep_every_document(spark):
    # Made-up languages: each has its own words, one document mixes both.
    rows = [(i, " ".join(f"{'ab'[i % 10 == 0]}{(i + k) % 50}" for k in range(40)), "ab"[i % 10 == 0]) for i in range(400)] + [(900, "a1 b1 " * 20, None), (901, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = mixing.mix(table.drop("domain"), table.select("doc_id", "domain"), {"a": 0.7, "b": 0.3}).cache()
    total = found.agg(*(F.sum(F.col("rate") * F.col("n_tokens") * F.col("memberships")[d]).alias(d) for d in "ab")).first()
    assert abs(total.b / (total.a + total.b) - 0.3) < 0.01
    assert found.count() == 402 and found.agg(F.min("copies")).first()[0] >= 1
    assert found.first().target_miss < 0.01
    # No document belongs to the third domain, so its target can't be met.
    missed = mixing.mix(table.drop("domain"), table.select("doc_id", "domain"), {"a": 0.5, "b": 0.2, "absent": 0.3}).first().target_miss
    assert missed > 0.1
    assert mixing.mix(table.limit(0), table.select("doc_id", "domain"), {"a": 1.0}).count() == 0


def test_word_beginnings_hash_like_spans_of_their_bytes():
    data, _ = words.joined(["compound compounds a \u00e9l\u00e8ves".encode(), b"", b"abcd abcde", b"x" * 40])
    starts, ends = words.runs(words.ALPHANUMERIC[data])
    for size, (longer, hashes) in zip((4, 5, 8), words.hash_beginnings(data, starts, ends, (4, 5, 8)), strict=True):
        assert longer.tolist() == np.flatnonzero(ends - starts > size).tolist()
        assert hashes.tolist() == words.hash_spans(data, starts[longer], starts[longer] + size).tolist()


def test_texts_without_words_have_no_features():
    assert [len(x) for x in toxicity.features([b"", b" . "])] == [0, 0]


def test_distinct_features_are_those_of_each_text():
    texts = [b"", b"one two one two", b".", b"compounds and compounds", b""]
    buckets, owners = toxicity.features(texts)
    pairs = toxicity.distinct_features(texts)
    assert list(zip((pairs // toxicity.BUCKETS).tolist(), (pairs % toxicity.BUCKETS).tolist())) == sorted({*zip(owners.tolist(), buckets.tolist())})
    assert len(toxicity.distinct_features([b""])) == 0


def test_the_model_follows_the_plain_rule_of_each_step():
    rnd = np.random.default_rng(5)
    examples = [(np.unique(rnd.integers(0, 60, size=12)), int(rnd.random() < 0.4)) for _ in range(80)]
    alpha, beta, l1, l2 = 2.0, 1.0, 0.5, 1.0
    z, n = Counter(), Counter()
    share = np.mean([y for _, y in examples])
    start = np.log((share + 1e-4) / (1 - share + 1e-4))

    def weight(cell):
        limit = 0 if cell == "bias" else l1
        return 0.0 if abs(z[cell]) <= limit else -(z[cell] - np.sign(z[cell]) * limit) / ((beta + n[cell] ** 0.5) / alpha + l2)

    for at, label in examples * 3:
        old = {cell: weight(cell) for cell in [*at.tolist(), "bias"]}
        g = 1 / (1 + np.exp(-sum(old.values()) - start)) - label
        for cell, w in old.items():
            z[cell] += g - ((n[cell] + g * g) ** 0.5 - n[cell] ** 0.5) / alpha * w
            n[cell] += g * g
    model = toxicity.fit(examples, alpha, beta, l1, l2)
    assert dict(zip(model.buckets.tolist(), model.weights.round(9).tolist())) == {c: round(weight(c), 9) for c in range(60) if weight(c)}
    assert abs(model.bias - weight("bias") - start) < 1e-9
