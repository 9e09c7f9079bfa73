"""Write/read round trips: news batch JSON files and the CSV export."""

import datetime

from pyspark.sql import functions as F

from riskwire import schemas
from riskwire.plans import news_jobs
from riskwire.session import new_work_dir
from riskwire.sources import logs, news


def test_written_batches_read_back_to_same_articles(spark, odd):
    arts = news_jobs.read_news_batches(spark, odd)
    path = new_work_dir(spark, "batches")
    news.write_batches(news.wrap_batches(arts), path)
    back = news.explode_batches(news.read_batch_files(spark, path))
    cols = list(schemas.ARTICLE_FIELDS)
    assert sorted(back.select(*cols).collect(), key=str) == sorted(arts.select(*cols).collect(), key=str)


def test_landed_poll_files_with_bad_and_empty_files(spark, tmp_path):
    good = tmp_path / "news_010124_1200.json"
    # Made-up poll file for the test.
    good.write_text('{\n "timestamp": "2024-01-01T12:00:00.000000", "countries": ["gb"], "keywords": ["bank"],\n'
                    ' "count": 1, "articles": [{"title": "Bank gains", "description": null, "content": "up",'
                    ' "source": null, "url": null, "publishedAt": "2024-01-01T12:00:00Z", "country": "gb"}]\n}\n')
    (tmp_path / "news_010124_1230.json").write_text('{"timestamp": "2024-01-01T12:30:00", "articles": [')
    (tmp_path / "news_010124_1300.json").write_text("")
    (tmp_path / "other.json").write_text('{"articles": [{"title": "ignored"}]}')
    rows = news.explode_batches(news.read_batch_files(spark, str(tmp_path))).collect()
    assert [(r.file_name, r.title, r.country) for r in rows] == [("news_010124_1200.json", "Bank gains", "gb")]


def test_csv_export_reads_back_same_rows(spark):
    rows = [("gb", 'He said "hi", then\nleft', 0.1, 1.0, None, 2.5, "v1", datetime.datetime(2024, 1, 1, 1, 2, 3)),
            (None, "  padded  ", None, None, None, 0.0, None, None), ("", "", 1.0, 2.0, 3.0, -1.5, "", None)]
    df = spark.createDataFrame(rows, schemas.RISK_VIEW)
    path = new_work_dir(spark, "csv")
    logs.append_csv(df, path, single_file=True)
    assert sorted(logs.read_csv(spark, path, schemas.RISK_VIEW).collect(), key=str) == sorted(df.collect(), key=str)


def test_ingested_batch_files_hold_exactly_the_kept_articles(spark, sf001):
    from riskwire.session import read_table
    resp = read_table(spark, sf001, "headline_responses")
    path = new_work_dir(spark, "ingested")
    batches = news.batches_from_responses(resp)
    news.write_batches(batches.drop("response_id"), path, max_records_per_file=3)
    back = news.explode_batches(news.read_batch_files(spark, path))
    kept = news_jobs.normalize_articles(spark, sf001).join(
        news_jobs.filter_keywords(spark, sf001).select("response_id", "position"), ["response_id", "position"])
    cols = list(schemas.ARTICLE_FIELDS)
    assert sorted(back.select(*cols).collect(), key=str) == sorted(kept.select(*cols).collect(), key=str)


def test_macro_csv_reader(spark, tmp_path):
    import datetime as dt
    from riskwire.sources.macro import read_macro_csv
    good = tmp_path / "macro.csv"
    good.write_text("cpi,date,gdp,unemployment,extra\n3.1,2024-01-02,100.5,5.5,x\nbad,2024-01-03,,6,y\n")
    rows = sorted(read_macro_csv(spark, str(good)).collect())
    assert rows == [(dt.date(2024, 1, 2), 100.5, 5.5, 3.1), (dt.date(2024, 1, 3), None, 6.0, None)]
    assert read_macro_csv(spark, str(tmp_path / "missing.csv")).count() == 0
    wrong = tmp_path / "wrong.csv"
    wrong.write_text("day,value\n2024-01-01,1\n")
    assert read_macro_csv(spark, str(wrong)).columns == ["date", "gdp", "unemployment", "cpi"]
    assert read_macro_csv(spark, str(wrong)).count() == 0


def test_a_timestamp_has_one_record_whatever_its_size(spark):
    # Made-up articles: one large batch and one ordinary batch.
    arts = [("2024-01-01T00:00:00", p, f"t{p}", None, None, None, None, None, "gb") for p in range(1500)]
    arts += [("2024-01-02T00:00:00", p, f"u{p}", None, None, None, None, None, "us") for p in range(5)]
    df = spark.createDataFrame(arts, "batch_timestamp string, position int, title string, description string, "
                                     "content string, source string, url string, publishedAt string, country string")
    assert sorted(r["count"] for r in news.wrap_batches(df).collect()) == [5, 1500]


def test_many_records_share_a_file(spark, tmp_path):
    # Made-up batches of one article each.
    article = F.struct(*[F.concat(F.lit(f"{f} "), F.col("id")).alias(f) for f in schemas.ARTICLE_FIELDS])
    batches = spark.range(10_000, numPartitions=4).select(
        F.col("id").cast("string").alias("timestamp"), F.array(F.lit("gb")).alias("countries"), F.array(F.lit("bank")).alias("keywords"),
        F.lit(1).cast("long").alias("count"), F.array(article).alias("articles"))
    news.write_batches(batches, str(tmp_path / "landed"))
    assert len(list((tmp_path / "landed").glob("part-*.json"))) == 4
    back = news.read_batch_files(spark, str(tmp_path / "landed")).drop("file_name")
    assert back.exceptAll(batches).isEmpty() and back.count() == 10_000


def test_rejected_files_and_lines_are_listed(spark, tmp_path):
    # Made-up files, most of them broken.
    good = '{"timestamp": "t", "articles": []}'
    for name, text in {"news_1.json": good, "news_2.json": good[:20], "news_3.json": "", "news_4.json": '{\n"timestamp": "t"\n}', "part-0.json": f"{good}\n{good[:9]}\n{good}\n"}.items():
        (tmp_path / name).write_text(text)
    found = sorted((r.file_name, r.reason) for r in news.rejected_files(spark, str(tmp_path)).collect())
    assert found == [("news_2.json", "unreadable"), ("news_3.json", "empty"), ("news_4.json", "no articles"), ("part-0.json", "unreadable")]


def test_rejected_responses_and_their_recovery(spark):
    at = lambda d, h: datetime.datetime(2024, 1, d, h)
    ok, rows = '{"status": "ok"}', []
    # Made-up bodies: country, time, body, and what is expected.
    for case in [("gb", at(1, 1), "", ("unreadable", at(1, 3))), ("gb", at(1, 2), '{"status": "error", "code": "x"}', ("status", at(1, 3))), ("gb", at(1, 3), ok, None),
                 ("gb", at(1, 3), ok + ok, ("unreadable", at(4, 1))), ("gb", at(2, 1), "null", ("unreadable", at(4, 1))), ("gb", at(4, 1), ok, None), ("gb", at(4, 1), "{}", ("status", None)),
                 ("us", at(1, 1), '{"status": "OK"}', ("status", None)), ("US", at(1, 2), ok, None)]:
        rows.append((len(rows), *case))
    df = spark.createDataFrame([r[:4] for r in rows], "response_id long, country string, fetched_at timestamp_ntz, body string")
    found = {r.response_id: (r.reason, r.recovered_at) for r in news.rejected_responses(df).collect()}
    assert found == {r[0]: r[4] for r in rows if r[4]}
    assert {r.response_id for r in news.parsed_responses(df).collect()} == {r[0] for r in rows if not r[4]}


def test_one_csv_file_keeps_the_order_of_many_tasks(spark, tmp_path):
    df = spark.range(20_000).repartition(8).orderBy("id")
    logs.append_csv(df, str(tmp_path / "csv"), single_file=True)
    part, = (tmp_path / "csv").glob("part-*")
    assert part.read_text().split() == ["id", *map(str, range(20_000))]
