"""The audits of filters and sources against plain versions."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from riskwire.llm import filter_audit, source_audit

# Texts made up for the tests.
WORDS = " ".join(f"w{i}" for i in range(60))
TEXTS = [WORDS, WORDS, WORDS + " $", "a b c", None, "", "word " * 80, WORDS.upper(), "A B # | é", WORDS + "\x0b x", "😀".encode("utf-16", "surrogatepass").decode("utf-16") * 70, "word " * 80]


def plain_audit(docs, labels):
    """Runs the filters in every order, document by document."""
    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    rows = defaultdict(list)
    for i, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": re.search("[#$%&*|]", text) is not None, "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs)}
        rows[source or ""].append((i, {f for f, bad in fails.items() if bad}))
    out = {}
    for part, own in rows.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), sum(f in x for _, x in own) - len(gone), sum(x == {f} for _, x in own), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
        for (p, order, step), line in out.items():
            if p == part:
                line.append(shapley[order[step - 1]])
    return out


def test_filters_in_all_orders(spark):
    docs = [(i, t, ["x", "y", None, ""][i % 4]) for i, t in enumerate(TEXTS)] + [(0, WORDS, "x"), (None, "a b c", "x"), (None, "a b c", "x"), (3, "a b d", "y")]
    labels = [(0, 1, 0), (1, 1, None), (2, None, 1), (3, 0, 1), (4, 1, 1), (4, 0, 0), (None, 1, 1), (99, 1, 1)]
    table = spark.createDataFrame([(*d, 1, "other") for d in docs], "doc_id long, text string, source string, n long, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit(table, marks).collect()}
    assert found == plain_audit(docs, labels)
    assert filter_audit.audit(table.limit(0), marks).count() == 0


def test_removal_intervals_cover_each_order_once():
    for n in (1, 3, 5):
        seen = Counter((mask, rank) for mask, _, a, b in filter_audit.removal_intervals(n) for rank in range(a, b))
        assert set(seen.values()) == {1} and len(seen) == ((1 << n) - 1) * len(list(permutations(range(n))))


def plain_divergence(docs, least, top):
    """Counts words one by one and compares every two sources over every term."""
    n, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        n[lang, source].update(terms)
        n[lang].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang, source in groups:
        kept = [t for t, d in documents[lang].items() if d >= least]

        def shares(key, kept=kept):
            total = sum(n[key][t] for t in kept)
            return {t: 1 + 1000000000 * (n[key][t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = shares((lang, source)), shares(lang)
        pairs = []
        for other in (s for g, s in groups if g == lang and s != source):
            theirs = shares((lang, other))
            pairs.append((other, sum(abs(own[t] - theirs[t]) for t in kept)))
        above = [(t, own[t] - whole[t]) for t in kept if n[lang, source][t] and own[t] > whole[t]]
        for part, found, last in (("pair", pairs, None), ("term", above, top)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(found[:last], 1)}
    return out


@pytest.mark.parametrize("limits", [{}, {"TILE": 2, "CELLS": 8, "SLICE": 300}])
def test_sources_differ_as_counted_one_by_one(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_audit, name, value)
    rnd = np.random.default_rng(5)
    words = ["a", "Ab", "ab", "übergrößen", "straßenbahn", "straßenbahnen", "straßenbahnhof", "x" * 40, "x" * 41, "é", "日本", "Éa", "eightlet", "eightlets"]
    docs = [(" ".join(rnd.choice(words, size=rnd.integers(0, 25))).replace(" ab", ["-ab", "\n1ab", "`ab"][i % 3]), ["de", "en", None][i % 3], f"s{i % 5}") for i in range(90)]
    docs += [(None, "de", None), ("", "fr", "alone"), ("123 !", "fr", ""), ("ab", "de", "s1"), ("ab", "de", "s1"), ("rare", "it", "only")]
    table = spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, source string, term string, n long")
    found = source_audit.divergence(table, least=3, top=4).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergence(docs, 3, 4)
    assert source_audit.divergence(table.limit(0)).count() == 0


def test_pointers_are_sorted_by_whole_words():
    rnd = np.random.default_rng(6)
    words = ["".join(rnd.choice(list("ab"), size=rnd.integers(1, 30))).encode() for _ in range(3000)]
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    lengths = np.array([len(w) for w in words])
    order, begins = source_audit.sort_pointers(data, np.cumsum(lengths) - lengths, lengths)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: (words[i], i))
    assert begins.tolist() == [i == 0 or words[order[i]] != words[order[i - 1]] for i in range(len(words))]
