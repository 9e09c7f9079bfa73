"""Chunking, pooling, labels and fallback with a keyword model defined here."""

import random
import sys
import uuid

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from riskwire.operators import chunks, classifier as clf
from riskwire.plans import text_jobs


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def keyword_model():
    def model(texts):
        out = []
        for t in texts:
            if "boom" in t:
                raise RuntimeError("made-up failure for the test")
            p = (0.8, 0.05, 0.15) if "good" in t else (0.1, 0.7, 0.2) if "bad" in t else (0.2, 0.2, 0.6)
            out.append([{"label": lab, "score": s} for lab, s in zip(("Positive", "NEGATIVE", "neutral"), p)])
        return out
    return model


def test_greedy_pack_budget_five():
    assert chunks.greedy_pack([2, 2, 1, 9, 1, 4, 1], 5) == [0, 3, 4, 6, 7]


def test_greedy_pack_equals_a_step_for_each_word():
    rnd = random.Random(3)
    for _ in range(300):
        lengths = [rnd.choice([0, 1, 1, 2, 3, 12]) for _ in range(rnd.randint(0, 40))]
        edges, used = [0], 0
        for i, n in enumerate(lengths):
            if used + n > 10 and i > edges[-1]:
                edges.append(i)
                used = 0
            used += n
        assert chunks.greedy_pack(lengths, 10) == edges + [len(lengths)] * bool(lengths)


def test_word_chunks_rejoin_to_words(spark):
    texts = [(1, " ".join(f"w{i}" for i in range(1000))), (2, ""), (3, "one two")]
    df = spark.createDataFrame(texts, "id int, t string")
    out = chunks.chunk_text(df, "t", ["id"], budget=450).orderBy("id", "chunk").collect()
    assert [(r.id, r.chunk, r.tokens) for r in out] == [(1, 0, 450), (1, 1, 450), (1, 2, 100), (2, 0, 0), (3, 0, 2)]
    assert " ".join(r.text for r in out if r.id == 1) == texts[0][1]


def test_a_text_of_many_chunks_is_split_into_words_once(spark):
    df = spark.createDataFrame([(1, "one two three")], "id int, t string")
    plan = chunks.chunk_text(df, "t", ["id"], budget=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_chunks_of_null_blank_and_repeated_texts(spark):
    df = spark.createDataFrame([(1, None), (2, " \t "), (3, "a  b c"), (3, "a  b c"), (None, "d")], "id int, t string")
    out = chunks.chunk_text(df, "t", ["id"], budget=2).orderBy("id", "chunk").collect()
    assert [tuple(r) for r in out] == [
        (None, 0, "d", 1), (1, 0, None, None), (2, 0, "", 0), (3, 0, "a b", 2), (3, 0, "a b", 2), (3, 1, "c", 1), (3, 1, "c", 1)]


def test_tokenizer_path_packs_by_token_lengths(spark):
    df = spark.createDataFrame([(1, "aa bb c ddddddddd e ffff g")], "id int, t string")
    out = chunks.chunk_text(df, "t", ["id"], budget=5, tokenizer=len).orderBy("chunk").collect()
    assert [r.text for r in out] == ["aa bb c", "ddddddddd", "e ffff", "g"]


def test_char_chunks_concatenate_back(spark):
    df = spark.createDataFrame([(1, "é" * 4000), (2, "")], "id int, t string")
    out = chunks.chunk_text_by_chars(df, "t", ["id"]).orderBy("id", "chunk").collect()
    assert [(r.id, r.chars) for r in out] == [(1, 1800), (1, 1800), (1, 400), (2, 0)]


def test_labels_ties_and_clamp(spark):
    df = spark.createDataFrame([(1, 0.4, 0.4, 0.2), (2, None, 0.3, 0.3)], "id int, positive double, negative double, neutral double")
    got = {r.id: (r.label, r.score, r.confidence) for r in clf.label_sentiment(df, ["id"]).collect()}
    assert got[1] == ("positive", 0.0, 0.4)
    assert got[2][0] == "negative" and got[2][1] == pytest.approx(-0.3)


def test_four_class_mixed_wins_but_is_left_out_of_probabilities(spark):
    res = spark.createDataFrame([(0, (0.2, 0.1, 0.1, 0.6))],
                                "Index int, SentimentScore struct<Positive: double, Negative: double, Neutral: double, Mixed: double>")
    texts = spark.createDataFrame([(0,), (1,)], "Index int")
    got = {r.Index: r.sentiment for r in clf.normalize_four_class(texts, res, "Index").collect()}
    assert (got[0].label, got[0].confidence) == ("mixed", 0.6) and got[0].score == pytest.approx(0.1)
    assert tuple(got[0].probabilities) == (0.2, 0.1, 0.1)
    assert (got[1].label, got[1].score, got[1].confidence) == ("neutral", 0.0, 0.0)


def test_pool_and_fallback_per_row(spark):
    rows = [(1, 0, "good day"), (1, 1, "bad day"), (2, 0, "boom"), (3, 0, "plain")]
    df = spark.createDataFrame(rows, "id int, chunk int, text string")
    classified = clf.classify_chunks(df, keyword_model, "kw")
    pooled = {r.id: (r.positive, r.negative, r.neutral) for r in clf.pool_chunk_scores(classified, ["id"]).collect()}
    assert pooled[1] == pytest.approx((0.45, 0.375, 0.175))
    assert pooled[2] == (None, None, None)
    primary = clf.sentiment_struct(clf.label_sentiment(clf.pool_chunk_scores(classified, ["id"]), ["id"]), ["id"])
    second = primary.sparkSession.createDataFrame([(2,)], "id int").select(
        "id", F.struct(F.lit("positive").alias("label"), F.lit(0.7).alias("score"), F.lit(0.8).alias("confidence"),
                       F.struct(F.lit(0.8).alias("positive"), F.lit(0.1).alias("negative"),
                                F.lit(0.1).alias("neutral")).alias("probabilities")).alias("sentiment"))
    out = {r.id: r.sentiment for r in clf.with_fallback(primary, second, ["id"]).collect()}
    assert out[2].label == "positive" and out[2].score == pytest.approx(0.7)
    assert out[3].label == "neutral" and out[1].label == "positive"


def test_each_distinct_chunk_is_inferred_once(spark, tmp_path):
    def counting_model():
        base = keyword_model()

        def model(texts):
            with open(tmp_path / uuid.uuid4().hex, "w") as f:
                f.write("\n".join(texts))
            return base(texts)
        return model

    texts = ["good day", "bad day", "plain", None, ""]
    df = spark.createDataFrame([(i, texts[i % 5]) for i in range(200)], "id int, text string").repartition(7)
    out = {r.id: r.scores for r in clf.classify_chunks(df, counting_model, str(tmp_path)).collect()}
    assert sorted("\n".join(f.read_text() for f in tmp_path.iterdir()).split("\n")) == ["", "bad day", "good day", "plain"]
    assert len(out) == 200 and all(out[i][0].score == (0.8, 0.1, 0.2, 0.2, 0.2)[i % 5] for i in out)


def test_articles_are_parsed_and_cleaned_once_for_their_sentiment(spark):
    # Made-up responses: a copy of an article, a blank one, one without any text, and a failed poll.
    found = '{"status": "ok", "articles": [{"title": "good"}, {"title": "good"}, {"title": " "}, {}, {"title": "bad boom"}]}'
    df = spark.createDataFrame([(1, "us", found), (1, "us", found), (2, "us", '{"status": "error"}')], "response_id long, country string, body string")
    out = text_jobs.classifier_sentiment(df.withColumn("fetched_at", F.current_timestamp()), keyword_model, "once")
    assert "from_json" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.response_id, r.position, r.sentiment.label, r.sentiment.score) for r in out.collect()) == [
        (1, 0, "positive", 0.75), (1, 1, "positive", 0.75), (1, 2, "neutral", 0.0), (1, 3, "neutral", 0.0), (1, 4, "neutral", 0.0)]
