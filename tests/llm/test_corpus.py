"""Stages of the corpus on documents whose ids are null or repeated."""

from collections import Counter

import corpus_pipeline


def text_of(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(None, text_of("a")), (None, text_of("b")), (None, text_of("c")), (3, text_of("c")), (7, text_of("d")), (7, text_of("d")), (7, text_of("e")), (2, text_of("f")), (1, text_of("f"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").select("doc_id", "text").collect()
    want = [(None, "a"), (None, "b"), (3, "c"), (7, "d"), (7, "e"), (1, "f")]
    assert Counter((r.doc_id, r.text) for r in kept) == Counter((i, text_of(name)) for i, name in want)


def test_rows_with_one_id_are_copied_each_by_its_own_rate(spark, tmp_path):
    # Made-up languages with words of their own; German is scarce and so gets copies.
    rows = [(i, text_of("en", 40), "en") for i in range(40)] + [(100 + i, text_of(x, 40), x) for i, x in enumerate(["de", "fr", "es"])]
    good = [(i, 1, 0) for i, _, _ in rows]
    spark.createDataFrame(good, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    def copies(more):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string")
        return Counter((r.doc_id, r.text) for r in corpus_pipeline.mix_languages(spark, docs, str(tmp_path)).select("doc_id", "text").collect())

    twice, apart = (copies([(i, text_of("de", 39), "de"), (j, text_of("de", 38), "de")]) for i, j in ((500, 500), (None, None)))
    for found, i in ((twice, 500), (apart, None)):
        one, other = found[i, text_of("de", 39)], found[i, text_of("de", 38)]
        assert 1 < one <= found[100, text_of("de", 40)] + 1 and abs(one - other) <= 1


def test_the_token_budget_follows_the_corpus_through_its_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    budget = corpus_pipeline.token_budget(spark, folder).collect()
    steps = [[r for r in budget if r.position == i] for i in range(5)]
    assert len({(r.source, r.lang) for r in budget}) == len(steps[0]) == len(steps[4])
    docs, tokens = ([sum(r[c] for r in step) for step in steps] for c in ("documents", "tokens"))
    assert docs[0] == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert docs[0] >= docs[1] >= docs[2] >= docs[3] <= docs[4] and tokens[0] >= tokens[1] >= tokens[2] >= tokens[3] <= tokens[4]
    corpus = corpus_pipeline.run(spark, folder)
    assert (docs[4], tokens[4]) == tuple(corpus.selectExpr("count(*)", "sum(n_tokens)").first())
