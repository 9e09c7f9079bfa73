"""Properties: text functions agree with Python's string rules on generated text, and
results do not depend on how the input is partitioned."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskwire.functions.text import WS_CHARS, split_words, strip_ws, summarize, word_count
from riskwire.operators import features as feat
from riskwire.operators.lexicon import score_texts

PIECES = st.sampled_from(list(WS_CHARS) + list("ab.CDé😀,!") + ["but", "not", "good"])
TEXTS = st.lists(st.lists(PIECES, max_size=40).map("".join), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(TEXTS)
def test_split_strip_and_count_follow_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: (r.w, r.n, r.s) for r in df.select(
        "id", split_words("t").alias("w"), word_count("t").alias("n"), strip_ws("t").alias("s")).collect()}
    assert got == {i: (t.split(), len(t.split()), t.strip()) for i, t in enumerate(texts)}


def _python_summary(t, n=2):
    pieces = [p.strip() for p in t.replace("\n", " ").split(".")]
    kept = [p for p in pieces if p]
    return ". ".join(kept[:n]) + "." if kept else ""


@settings(max_examples=10, deadline=None)
@given(TEXTS)
def test_summary_follows_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {r.id: r.s for r in df.select("id", summarize("t", 2).alias("s")).collect()}
    assert got == {i: _python_summary(t) for i, t in enumerate(texts)}


def test_daily_features_do_not_depend_on_partitioning(spark, sf001):
    from riskwire.plans import news_jobs
    lex = spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet")
    arts = news_jobs.read_news_batches(spark, sf001)
    macro = feat.read_macro(spark.read.parquet(f"{sf001}/macro_daily.parquet"))
    results = []
    for parts in (1, 5, 13):
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            scored = feat.scored_articles(arts.repartition(parts), lex)
            rows = feat.daily_features(scored, macro).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
        results.append(sorted((r.date, round(r.sentiment_score, 12), r.gdp) for r in rows))
    assert results[0] == results[1] == results[2]


def test_lexicon_scores_ignore_partitioning(spark, sf001):
    lex = spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet")
    df = spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", F.col("html").alias("text"))
    a = sorted(score_texts(df.repartition(1), lex, keep=["page_id"]).collect())
    b = sorted(score_texts(df.repartition(9), lex, keep=["page_id"]).collect())
    assert a == b
