"""Text Column expressions that follow Python's Unicode-aware string rules.

Spark's ``trim`` removes only spaces and Java's ``\\s`` is ASCII-only, whereas the
scoring rules treat every Unicode white-space character (no-break space, em space,
the information separators, line and paragraph separators) as white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, as literal characters.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex character class (valid in Java and RE2 syntax). The separators are
# one category, as Java tests every letter against each range that is listed by itself.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\p{Z}]"
NON_WS_CLASS = "[^" + WS_CLASS[1:]

# Negators and the contrast word of the lexicon scorer, and its constants.
NEGATORS = ("not", "never", "no", "nor", "cannot", "without")
CONTRAST_WORD = "but"
CAPS_BOOST = 0.733
NEGATION_FACTOR = -0.74
BEFORE_CONTRAST_WEIGHT = 0.5
AFTER_CONTRAST_WEIGHT = 1.5
NORMALIZE_ALPHA = 15.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip()``)."""
    return F.btrim(_c(c), F.lit(WS_CHARS))


def article_text(title: Column | str = "title", description: Column | str = "description",
                 content: Column | str = "content") -> Column:
    """Title, description and content joined by " \\n" (NULL as ""), then stripped.

    NULL parts keep their separators, unlike ``concat_ws``.
    """
    parts = [F.coalesce(_c(x), F.lit("")) for x in (title, description, content)]
    return strip_ws(F.concat(parts[0], F.lit(" \n"), parts[1], F.lit(" \n"), parts[2]))


def split_words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order (Python ``str.split()``)."""
    return F.filter(F.split(_c(c), WS_CLASS + "+"), lambda w: w != F.lit(""))


def word_count(c: Column | str) -> Column:
    """Number of white-space-separated words; blank text gives 0 and NULL stays NULL."""
    return F.regexp_count(_c(c), F.lit(NON_WS_CLASS + "+")).cast("bigint")


def strip_punct(c: Column) -> Column:
    """Drop leading and trailing Unicode punctuation (general category P)."""
    return F.regexp_replace(c, r"^\p{P}+|\p{P}+$", "")


def clean_text(c: Column | str) -> Column:
    """Classifier cleaning: strip, tags to a space, URLs to " URL ", unwrap cashtags,
    collapse white space, lower-case. NULL gives "" and there is no final strip."""
    t = strip_ws(F.coalesce(_c(c), F.lit("")))
    t = F.regexp_replace(t, r"<[^>]+>", " ")
    t = F.regexp_replace(t, r"(?i)https?://" + NON_WS_CLASS + r"+|www\." + NON_WS_CLASS + "+", " URL ")
    t = F.regexp_replace(t, r"\$([A-Za-z]{1,10})", "$1")
    t = F.regexp_replace(t, WS_CLASS + "+", " ")
    return F.lower(t)


def summarize(c: Column | str, max_sentences: int = 2) -> Column:
    """Rule-based summary: the first ``max_sentences`` non-empty pieces between full
    stops, joined by ". " and closed with "."; no pieces gives "" and NULL stays NULL."""
    pieces = F.split(F.replace(_c(c), F.lit("\n"), F.lit(" ")), r"\.")
    kept = F.filter(F.transform(pieces, strip_ws), lambda p: p != F.lit(""))
    first = F.slice(kept, 1, max_sentences)
    return F.when(_c(c).isNull(), F.lit(None).cast("string")).when(
        F.size(first) > 0, F.concat(F.array_join(first, ". "), F.lit("."))
    ).otherwise(F.lit(""))


def echo_summary(c: Column | str, min_chars: int = 60) -> Column:
    """The first max(min_chars, floor(length / 2)) characters of the text."""
    n = F.greatest(F.lit(min_chars), F.floor(F.char_length(_c(c)) / 2).cast("int"))
    return F.substring(_c(c), F.lit(1), n)
