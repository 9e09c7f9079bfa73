"""Lexicon scorer against a plain-Python statement of the same rules."""

import math
import random
import unicodedata

import pytest

from riskwire.operators.lexicon import score_by_join, score_texts

LEXICON = {"good": 1.9, "bad": -2.5, "great": 3.1, "crisis": -2.8, "gain": 2.0, "naïve": -1.6, "📈": 2.0,
           "flat": -0.0}
NEGATORS = {"not", "never", "no", "nor", "cannot", "without"}


def _strip_p(w):
    i, j = 0, len(w)
    while i < j and unicodedata.category(w[i]).startswith("P"):
        i += 1
    while j > i and unicodedata.category(w[j - 1]).startswith("P"):
        j -= 1
    return w[i:j]


def brute(text):
    words = text.split()
    norm = [_strip_p(w).lower() for w in words]
    has_lower = any(c.islower() for c in text)
    but = norm.index("but") if "but" in norm else None
    s, hits = 0.0, 0
    for i, n in enumerate(norm):
        if n not in LEXICON:
            continue
        hits += 1
        v = LEXICON[n]
        stripped = _strip_p(words[i])
        if stripped.isupper() and has_lower:
            v = v + 0.733 if v > 0 else v - 0.733
        if any(p in NEGATORS for p in norm[max(0, i - 3):i]):
            v *= -0.74
        if but is not None:
            v *= 0.5 if i < but else 1.5 if i > but else 1.0
        s += v
    if hits == 0:
        return 0.0
    return round(s / math.sqrt(s * s + 15), 4)


CASES = [
    "", "   ", "good", "GOOD news", "GOOD", "not good", "no, it is not really good", "never mind the GAIN",
    "good but bad", "bad but GREAT!", "the crisis... but gain, but bad", "naïve 📈 growth", "(good)", "flat FLAT x",
    "without a doubt, this is not the worst: crisis", "good good bad", "But good", "nor bad nor good",
    ":) good :(",
]


@pytest.fixture(params=[score_texts, score_by_join], ids=["looked up", "joined"])
def score(request):
    return request.param


def test_hand_cases_match_rules(spark, score):
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(CASES)], "id int, text string")
    got = {r.id: r.score for r in score(df, lex, "text", keep=["id"]).collect()}
    assert got == {i: brute(t) for i, t in enumerate(CASES)}


def test_random_texts_and_repeats(spark, score):
    rnd = random.Random(7)
    vocab = list(LEXICON) + ["but", "not", "no", "the", "market", "GOOD", "Bad!", "BUT", "x", "never,"]
    texts = [" ".join(rnd.choice(vocab) for _ in range(rnd.randint(0, 25))) for _ in range(150)]
    texts += texts[:10]
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").repartition(5)
    got = {r.id: r.score for r in score(df, lex, "text", keep=["id"]).collect()}
    assert len(got) == len(texts)
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_texts_are_scored_where_they_are_read(spark, capsys):
    lex = spark.createDataFrame(list(LEXICON.items()), "token string, valence double")
    df = spark.createDataFrame([(1, "good", "clash"), (2, None, None)], "id int, text string, score string")
    scored = score_texts(df, lex, "text", keep=["id"])
    scored.explain()
    assert "Exchange" not in capsys.readouterr().out
    # A lexicon that has a word twice counts it twice, as a join does.
    twice = score_texts(df, lex.union(lex), "text", keep=["id"]).collect()
    assert {r.id: r.score for r in twice} == {1: round(3.8 / math.sqrt(3.8 ** 2 + 15), 4), 2: 0.0}
