"""License notices in documents, found by diagonal voting.

The rolling word k-grams of all documents are joined to the positions of the same k-grams
in a few notices. Matches that belong together have the same offset between both
positions, their diagonal. Votes are counted by diagonal, diagonals a few words apart are
merged, as a word more or less shifts the offset, and a span counts if it covers enough
of the notice and what tells the notice from those of related licenses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskwire.llm.words import ALPHANUMERIC, grams, hash_spans, joined, lower_ascii, runs

K = 3
# Phrases that must stand word by word, with their labels.
PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]
_GNU = "this {0} is free software you can redistribute it and or modify it under the terms of the gnu {1} as published by the free software foundation either version {2} of the license or at your option any later version"
_GPL, _LGPL = "general public license", "lesser general public license"
# Notices that may differ in a few words, with their labels and what must not differ, as the
# headers of related licenses are alike but for it: of each entry one alternative of K words.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit", []),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "apache-2", []),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd", []),
    ("gnu general public license version 3", "gpl-3", []),
    ("gnu general public license version 2", "gpl-2", []),
    ("gnu general public license as published by the free software foundation either version 3", "gpl-3", ["gnu general public", "either version 3|foundation version 3"]),
    ("gnu general public license as published by the free software foundation either version 2", "gpl-2", ["gnu general public", "either version 2|foundation version 2"]),
    (_GNU.format("program", _GPL, "3"), "gpl-3", ["gnu general public", "either version 3|version 3 of"]),
    (_GNU.format("program", _GPL, "2"), "gpl-2", ["gnu general public", "either version 2|version 2 of"]),
    ("gnu lesser general public license", "lgpl", []),
    (_GNU.format("library", _LGPL, "2 1"), "lgpl", ["gnu lesser general|the gnu lesser"]),
    (_GNU.format("library", _LGPL, "3"), "lgpl", ["gnu lesser general|the gnu lesser"]),
    ("mozilla public license version 2", "mpl-2", []),
    ("mozilla public license v 2", "mpl-2", []),
    ("this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
     "mpl-2", ["license v 2|v 2 0|mpl 2 0"]),
    ("this work is licensed under a creative commons attribution sharealike", "cc-by-sa", ["commons attribution sharealike"]),
    ("licensed under the creative commons attribution sharealike", "cc-by-sa", ["commons attribution sharealike"]),
    ("this work is licensed under the creative commons attribution sharealike 4 0 international license to view a copy of this license visit http creativecommons org licenses by sa 4 0",
     "cc-by-sa", ["commons attribution sharealike|licenses by sa"]),
]
# Diagonals this many words apart at most belong to one span.
SLACK = 3
# Part of a notice's k-grams that a span must hold.
LEAST_COVER = 0.8
# k-grams in a row of the intermediate table; a longer document has several rows.
RUN = 100_000


def text_grams(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the hashes of its rolling k-grams (signed)."""
    data = lower_ascii(joined([text])[0])
    words = hash_spans(data, *runs(ALPHANUMERIC[data]))
    return len(words), grams(words, K).view(np.int64)


def notice_grams(spark: SparkSession) -> DataFrame:
    """(gram, template, at, n, label, exact, must, mark): every k-gram position of the phrases and notices.

    ``must`` has a bit for each thing that may not differ, ``mark`` those that the k-gram shows.
    """
    rows = []
    for i, (text, label, fixed) in enumerate([(*p, []) for p in PHRASES] + NOTICES):
        found = text_grams(text.encode())[1].tolist()
        shown = [{text_grams(x.encode())[1].tolist()[0] for x in ways.split("|")} for ways in fixed]
        rows += [(g, i, at, len(found), label, i < len(PHRASES), (1 << len(fixed)) - 1, sum(1 << b for b, ways in enumerate(shown) if g in ways)) for at, g in enumerate(found)]
    return spark.createDataFrame(rows, "gram long, template int, at int, n int, label string, exact boolean, must int, mark int")


def scan(docs: DataFrame) -> DataFrame:
    """License notices of each document, one row for each row of ``docs``.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word (the
    smallest and largest of them, null without any), base_labels, labels (those of the
    notices too; both distinct, sorted, comma-joined, empty without any) and score (the
    largest part of a phrase or notice that was found). A null text is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, counts, firsts, lists = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                n, found = text_grams(text.as_py() or b"")
                for first in range(0, max(1, len(found)), RUN):
                    source.append(i)
                    counts.append(n)
                    firsts.append(first)
                    lists.append(found[first:first + RUN])
            edges = np.cumsum([0, *map(len, lists)])
            flat = np.concatenate(lists) if lists else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), batch.column(1).take(pa.array(source, pa.int64())), pa.array(counts, pa.int64()),
                 pa.array(firsts, pa.int64()), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat))],
                ["row", "doc_id", "n_words", "first", "grams"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    found = rows.mapInArrow(run, "row long, doc_id long, n_words long, first long, grams array<long>")
    # Position -1 stands for the document itself, which stays without any match.
    places = found.select("row", "doc_id", "n_words", "first", F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "grams")).alias("place", "gram"))
    notices = notice_grams(docs.sparkSession)
    own = docs.sparkSession.createDataFrame([(None, -1, 0, 1, None, False, 0, 0)], notices.schema)
    notices = notices.union(own).withColumnRenamed("gram", "notice_gram")
    matches = places.join(F.broadcast(notices), F.col("gram").eqNullSafe(F.col("notice_gram")))

    key = ["row", "doc_id", "template", "n", "label", "exact", "must"]
    diagonals = (matches.withColumn("diagonal", F.when(F.col("template") >= 0, F.col("first") + F.col("place") - 1 - F.col("at")))
                 .groupBy(*key, "diagonal").agg(F.max("n_words").alias("n_words"), F.bit_or("mark").alias("mark"), F.collect_set("at").alias("covered")))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > SLACK)
    spans = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("span", F.sum("apart").over(in_order))
             .groupBy(*key, "span").agg(
                 F.max("n_words").alias("n_words"), F.bit_or("mark").alias("mark"), F.min("diagonal").alias("start"),
                 (F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.col("n")).alias("cover")))
    base = F.col("exact") & (F.col("cover") == 1)
    verified = base | (~F.col("exact") & (F.col("cover") >= LEAST_COVER) & (F.col("mark") == F.col("must")))

    def names(chosen):
        return F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")

    return spans.groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"), F.sum(base.cast("long")).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        names(base).alias("base_labels"), names(verified).alias("labels"),
        F.max(F.when(F.col("template") >= 0, F.col("cover")).otherwise(0.0)).alias("score")).drop("row")
