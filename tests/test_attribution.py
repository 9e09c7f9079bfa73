"""Ratings attributed to requests, against a plain search."""

import datetime
import random

from riskwire.operators.attribution import attribute_feedback, ratings_by_model
from riskwire.schemas import FEEDBACK, INTERACTIONS

T0 = datetime.datetime(2024, 1, 1)


def test_a_busy_session_is_judged_across_tasks(spark):
    rnd = random.Random(4)

    def when():
        return None if rnd.random() < 0.02 else T0 + datetime.timedelta(minutes=rnd.randrange(600))

    def place():
        return "busy" if rnd.random() < 0.6 else f"s{rnd.randrange(9)}", rnd.choice(["summarize", "Summarize", None])

    requests = [(i, *place(), when(), rnd.choice(["a", "b", None])) for i in range(900)]
    ratings = [(i, *place(), when(), rnd.randrange(1, 6)) for i in range(700)]
    logs = spark.createDataFrame([(i, s, t, f, None, None, m, float(i), 1, None, None) for i, s, f, t, m in requests], INTERACTIONS)
    feedback = spark.createDataFrame([(i, t, s, f, r, None, 1, None) for i, s, f, t, r in ratings], FEEDBACK)
    # Small range partitions, so that the busy session fills several.
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = attribute_feedback(feedback, logs)
        got = {r.id: (r.request_id, r.model_name, r.latency_ms, r.usability_rating) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert len(got) == len(ratings)
    for i, s, f, t, r in ratings:
        fits = [(u, j, m) for j, s2, f2, u, m in requests if t and u and f and (s2, f2) == (s, f) and u <= t]
        best = max(fits, key=lambda x: x[:2]) if fits else (None, None, None)
        assert got[i] == (best[1], best[2], None if best[1] is None else float(best[1]), r)
    assert sum(r.ratings for r in ratings_by_model(found).collect()) == len(ratings)
    assert attribute_feedback(feedback, logs.limit(0)).where("request_id is null").count() == len(ratings)
