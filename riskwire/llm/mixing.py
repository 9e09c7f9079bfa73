"""Rates for documents that mix a corpus to target weights of domains.

A document need not belong to one domain: a classifier learned from a labelled table gives
each document a probability for every domain. Rates for the documents are then fitted by
projected gradient steps, so that the expected tokens of each domain meet its target
while no rate falls below its floor. All steps are DataFrame operations; what comes to the
driver are sums with one entry for each domain or pair of domains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskwire.llm.stores import checkpointed, written

BUCKETS = 1 << 14
# Labelled documents that the classifier is fitted on at most, chosen by a hash of their ids.
MAX_LABELLED = 20_000
SPACE = r"[\x20\x09-\x0D]+"


def _buckets(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the bucket of every word of the text."""
    words = docs.select(*keep, F.explode(F.split(F.lower("text"), SPACE)).alias("word")).where("word != ''")
    return words.select(*keep, F.pmod(F.hash("word"), F.lit(BUCKETS)).alias("bucket"))


def learn(labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Word weights of a naive Bayes classifier: (bucket, weights), an array in the order of ``domains``.

    ``labelled`` has text and domain. The table has a row for each bucket that occurs, so
    it never has more than ``BUCKETS`` rows.
    """
    counts = checkpointed(_buckets(labelled.where(F.col("domain").isin(domains)), "domain").groupBy("bucket").agg(
        *(F.sum((F.col("domain") == d).cast("long")).alias(f"n{i}") for i, d in enumerate(domains))))
    totals = counts.agg(*(F.sum(f"n{i}").alias(f"n{i}") for i in range(len(domains)))).first()
    # The same share is added for all domains: else unseen words would speak for the smallest.
    return counts.select("bucket", F.array(*(F.log(F.col(f"n{i}") / float(totals[i] or 1) + 1e-5) for i in range(len(domains)))).alias("weights"))


def memberships(docs: DataFrame, weights: DataFrame, domains: list[str], sharpness: float = 20.0, key: str = "doc_id") -> DataFrame:
    """(row, doc_id, key, n_tokens, p): each document's words and its probabilities of the domains.

    The evidence of all words is averaged and counts as that of ``sharpness`` words, so a
    long document can belong to several domains. Documents without words are spread evenly.
    """
    k = len(domains)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("doc_id"), F.col(key).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    # An empty word stands for the document itself, which so keeps its row.
    words = rows.select("row", "doc_id", "key", F.explode(F.split(F.concat(F.lit(" "), F.lower("text")), SPACE)).alias("word"))
    words = words.select("row", "doc_id", "key", F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(BUCKETS))).alias("bucket"))
    table = F.broadcast(weights.select(F.col("bucket").alias("b"), *(F.col("weights")[i].alias(f"w{i}") for i in range(k))))
    sums = words.join(table, F.col("bucket") == F.col("b"), "left").groupBy("row", "doc_id", "key").agg(
        F.count("bucket").alias("n_tokens"), *(F.coalesce(F.avg(f"w{i}"), F.lit(0.0)).alias(f"s{i}") for i in range(k)))
    best = F.greatest(*(F.col(f"s{i}") for i in range(k))) if k > 1 else F.col("s0")
    odds = [F.exp(sharpness * (F.col(f"s{i}") - best)) for i in range(k)]
    total = sum(odds[1:], odds[0])
    return sums.select("row", "doc_id", "key", "n_tokens", F.array(*(o / total for o in odds)).alias("p"))


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Gaussian elimination; one row for each domain."""
    rows = [[*line, r] for line, r in zip(matrix, right, strict=True)]
    for i in range(len(rows)):
        at = max(range(i, len(rows)), key=lambda j: abs(rows[j][i]))
        rows[i], rows[at] = rows[at], rows[i]
        for j in range(len(rows)):
            if j != i:
                f = rows[j][i] / rows[i][i]
                rows[j] = [a - f * b for a, b in zip(rows[j], rows[i], strict=True)]
    return [line[-1] / line[i] for i, line in enumerate(rows)]


def fit_rates(members: DataFrame, targets: list[float], floor: float, rounds: int = 30, tolerance: float = 2e-3) -> tuple[Column, float]:
    """A column with each document's rate, and the largest miss of a target as a share of all tokens.

    Least squares of the domains' token totals, measured in the metric in which the longest
    stable gradient step is one; after each step rates below ``floor`` are put back to it.
    A rate is a function of the totals' misses so far, so no table of rates is kept.
    """
    k = len(targets)
    tokens = F.col("n_tokens").cast("double")
    own = [F.col("p")[i] * tokens for i in range(k)]
    sums = members.agg(*(F.sum(x) for x in own), *(F.sum(own[i] * F.col("p")[j]) for i in range(k) for j in range(k))).first()
    have = [float(x or 0.0) for x in sums[:k]]
    total = sum(have)
    if not total:
        return F.lit(1.0), 0.0
    # The smallest corpus in which every domain has at least its present tokens.
    size = max((h / t for h, t in zip(have, targets, strict=True) if t), default=total)
    want = [t * size for t in targets]
    # Steps are shared out by membership; the small ridge keeps absent domains from mattering.
    gram = [[float(sums[k + i * k + j] or 0.0) + (1e-6 * total if i == j else 0.0) for j in range(k)] for i in range(k)]
    rate, misses, miss = F.lit(1.0), [], 0.0
    for left in range(rounds, -1, -1):
        got = members.agg(*(F.sum(x * rate) for x in own)).first()
        gap = [w - float(g or 0.0) for w, g in zip(want, got, strict=True)]
        miss = max(map(abs, gap)) / size
        if miss < tolerance or not left:
            break
        misses.append(_solve(gram, gap))
        steps = F.array(*(F.array(*map(F.lit, m)) for m in misses))

        def step(r: Column, m: Column) -> Column:
            moved = r
            for i in range(k):
                moved = moved + F.col("p")[i] * m[i]
            return F.greatest(F.lit(floor), moved)

        rate = F.aggregate(steps, F.lit(1.0), step)
    return rate, miss


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], floor: float = 1.0, key: str = "doc_id") -> DataFrame:
    """Rates at which documents enter a corpus with the target weights of domains.

    ``labelled`` (doc_id, domain) names domains of some documents. ``key`` is the column by
    which rows are told apart where a doc_id may be null or repeated; ``labelled`` and the
    result then have it too. Returns one row for each row of ``docs``: doc_id, n_tokens, memberships (a map by domain), rate, copies, the
    rate rounded up or down by a hash of the doc_id so that the mean is kept, and target_miss,
    equal in all rows: by how much the worst domain misses its target, as a share of all
    tokens. A large one means that these documents can't meet the targets. With a floor
    of 1 no document is lost and scarce domains are repeated; with 0 common ones are thinned.
    """
    domains = sorted(targets)
    weight = [targets[d] / sum(targets.values()) for d in domains]
    sample = (labelled.where(F.col("domain").isin(domains)).select("doc_id", F.col(key).alias("key"), "domain")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "key").limit(MAX_LABELLED).select("key", "domain"))
    texts = docs.select(F.col(key).alias("id"), "text").join(F.broadcast(sample), F.col("id") == F.col("key"))
    weights = written(learn(texts.select("text", "domain"), domains), "domain-weights")
    members = written(memberships(docs, weights, domains, key=key), "memberships")
    rate, miss = fit_rates(members, weight, floor)
    uniform = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    names = ["doc_id"] if key == "doc_id" else ["doc_id", F.col("key").alias(key)]
    return (members.select(*names, "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "p").alias("memberships"), rate.alias("rate"))
            .withColumn("copies", F.floor(F.col("rate") + uniform).cast("int")).withColumn("target_miss", F.lit(miss)))
