"""Streams equal the batch jobs after files land in several steps, with a stop and
a restart from the checkpoint in between (no loss, no double counting)."""


import pytest

from riskwire import schemas
from riskwire.operators import usage
from riskwire.operators import features as feat
from riskwire.plans import news_jobs, stream_jobs
from riskwire.session import new_work_dir, read_table
from riskwire.sources import runs
from riskwire.sources.tables import SnapshotTable
from riskwire.streaming import news as news_streams
from riskwire.streaming import usage as usage_streams
from riskwire.streaming.common import file_stream
from tests.oracle import _close


def _land(df, folder, parts, key):
    """Write ``df`` into ``folder`` as ``parts`` files, one call per step."""
    cuts = df.selectExpr(f"ntile({parts}) OVER (ORDER BY {key}) AS _part", "*")
    for p in range(1, parts + 1):
        yield cuts.where(f"_part = {p}").drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _drop_last_commit(ck):
    """Simulate a crash after the sink wrote but before the stream committed its last
    micro-batch: remove that commit marker of the test's own checkpoint."""
    import os
    commits = os.path.join(ck.removeprefix("file:"), "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return commits, last


def _same(a, b):
    ra, rb = sorted(tuple(r) for r in a.collect()), sorted(tuple(r) for r in b.collect())
    assert len(ra) == len(rb)
    assert all(_close(x, y) for x, y in zip(ra, rb))


def test_hourly_and_summary_streams_restart(spark, sf001):
    inter = read_table(spark, sf001, "interactions")
    fb = read_table(spark, sf001, "feedback")
    src_i, src_f = new_work_dir(spark, "landed-i"), new_work_dir(spark, "landed-f")
    hourly = SnapshotTable(spark, new_work_dir(spark, "hourly"), usage_streams.HOURLY_SCHEMA)
    summary = SnapshotTable(spark, new_work_dir(spark, "summary"), usage_streams.SUMMARY_SCHEMA)
    ck_h, ck_s = new_work_dir(spark, "ck-h"), new_work_dir(spark, "ck-s")
    steps_i, steps_f = _land(inter, src_i, 3, "id"), _land(fb, src_f, 3, "id")
    for _ in range(3):
        next(steps_i)
        next(steps_f)
        usage_streams.hourly_requests_stream(spark, file_stream(spark, src_i, schemas.INTERACTIONS), hourly,
                                             ck_h).awaitTermination()
        usage_streams.summary_stream(spark, file_stream(spark, src_i, schemas.INTERACTIONS),
                                     file_stream(spark, src_f, schemas.FEEDBACK), summary, ck_s).awaitTermination()
    _same(hourly.read(), usage.hourly_requests(inter))
    _same(summary.read(), usage.metric_summary(inter, fb))


def test_feature_stream_equals_batch_after_replay_and_restart(spark, sf001):
    batches = read_table(spark, sf001, "news_batches")
    macro = read_table(spark, sf001, "macro_daily")
    lex = read_table(spark, sf001, "sentiment_lexicon")
    src = new_work_dir(spark, "landed-batches")
    table = SnapshotTable(spark, new_work_dir(spark, "features"), schemas.FEATURES)
    partials, ck = new_work_dir(spark, "partials"), new_work_dir(spark, "ck-f")
    steps = _land(batches, src, 2, "timestamp")
    seen = []
    for _ in range(2):
        next(steps)
        news_streams.features_stream(spark, file_stream(spark, src, schemas.NEWS_BATCH_TABLE), lambda: macro, lex,
                                     table, partials, ck, on_update=lambda f, b: seen.append(b)
                                     ).awaitTermination()
    assert seen == sorted(set(seen)) and len(seen) >= 2
    want_tab = SnapshotTable(spark, new_work_dir(spark, "batch-features"), schemas.FEATURES)
    want = news_jobs.build_features_into(spark, want_tab, batches, macro, lex)
    _same(table.read(), want)


def test_article_stream_restart_adds_no_duplicates(spark, sf001):
    resp = read_table(spark, sf001, "headline_responses")
    src, sink, ck = new_work_dir(spark, "landed-r"), new_work_dir(spark, "articles"), new_work_dir(spark, "ck-a")
    steps = _land(resp, src, 2, "response_id")
    for _ in range(2):
        next(steps)
        news_streams.articles_stream(file_stream(spark, src, schemas.HEADLINE_RESPONSES_TABLE), sink, ck
                                     ).awaitTermination()
    news_streams.articles_stream(file_stream(spark, src, schemas.HEADLINE_RESPONSES_TABLE), sink, ck).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("response_id", "position").distinct().count()
    assert got.count() == news_jobs.filter_keywords(spark, sf001).count()


def test_timed_trigger_returns_after_catching_up(spark, sf001):
    out = stream_jobs.stream_hourly_requests(spark, sf001, trigger={"processingTime": "1 second"})
    try:
        _same(out, usage.hourly_requests(read_table(spark, sf001, "interactions")))
        assert any(q.isActive for q in spark.streams.active)
    finally:
        for q in spark.streams.active:
            q.stop()


def test_feature_stream_replayed_batch_is_not_counted_twice(spark, sf001):
    import os
    batches = read_table(spark, sf001, "news_batches")
    macro = read_table(spark, sf001, "macro_daily")
    lex = read_table(spark, sf001, "sentiment_lexicon")
    src = new_work_dir(spark, "landed-replay")
    table = SnapshotTable(spark, new_work_dir(spark, "features-replay"), schemas.FEATURES)
    state, ck = new_work_dir(spark, "state-replay"), new_work_dir(spark, "ck-replay")
    for _ in _land(batches, src, 3, "timestamp"):
        pass

    def run():
        stream = file_stream(spark, src, schemas.NEWS_BATCH_TABLE, max_files_per_trigger=1)
        news_streams.features_stream(spark, stream, lambda: macro, lex, table, state, ck).awaitTermination()

    run()
    commits, last = _drop_last_commit(ck)
    run()
    assert os.path.exists(os.path.join(commits, str(last)))
    want_tab = SnapshotTable(spark, new_work_dir(spark, "batch-replay"), schemas.FEATURES)
    _same(table.read(), news_jobs.build_features_into(spark, want_tab, batches, macro, lex))


def test_hourly_stream_replayed_batch_keeps_counts(spark, sf001):
    inter = read_table(spark, sf001, "interactions")
    src = new_work_dir(spark, "landed-hourly-replay")
    hourly = SnapshotTable(spark, new_work_dir(spark, "hourly-replay"), usage_streams.HOURLY_SCHEMA)
    ck = new_work_dir(spark, "ck-hourly-replay")
    for _ in _land(inter, src, 3, "id"):
        pass

    def run():
        stream = file_stream(spark, src, schemas.INTERACTIONS, max_files_per_trigger=1)
        usage_streams.hourly_requests_stream(spark, stream, hourly, ck).awaitTermination()

    run()
    _drop_last_commit(ck)
    run()
    _same(hourly.read(), usage.hourly_requests(inter))
