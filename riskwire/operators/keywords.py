"""Finance keyword filter over article text fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The default finance keywords polled for and re-checked on every article.
DEFAULT_KEYWORDS = ("finance", "economy", "loan", "debt", "bank", "market", "stocks", "budget",
                    "investment", "interest", "inflation", "currency", "forex", "credit",
                    "mortgage", "bond", "treasury")


def keyword_match(fields: list[Column], keywords) -> Column:
    """True when any lower-cased field (NULL as "") contains any lower-cased keyword
    as a plain substring; an empty keyword list matches nothing."""
    kws = sorted({k.lower() for k in keywords})
    if not kws:
        return F.lit(False)
    if "" in kws:
        return F.lit(True)
    lowered = [F.lower(F.coalesce(f, F.lit(""))) for f in fields]
    return reduce(lambda a, b: a | b, [f.contains(F.lit(k)) for f in lowered for k in kws])


def filter_keywords(articles: DataFrame, keywords=DEFAULT_KEYWORDS,
                    fields=("title", "description", "content")) -> DataFrame:
    """Keep the articles whose title, description or content mentions a keyword."""
    return articles.where(keyword_match([F.col(f) for f in fields], list(keywords)))
