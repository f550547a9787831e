"""License scans by diagonal voting, as one plan of built-in functions.

Every document is cut into overlapping grams of three words, whose hashes are joined with those of
the license templates. A hit votes for the diagonal on which it lies: its place in the document less
its place in the template. Votes of one notice meet on one diagonal, or on neighbouring ones where
words were added or left out; these are merged into a span. A span counts if it holds enough of the
template's grams.

The templates are a short fixed list, so the join needs no exchange; only hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskroute.llm.words import words_column

# Phrases that count wherever their words stand in a row, with the license that they name.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
# Notices that may differ from the template by some words, with the license that they grant.
NOTICES = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
     " documentation files", "mit"),
    ("Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the"
     " License", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
     " Public License", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
     " the following conditions are met", "bsd"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License", "mpl"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
     " granted", "isc"),
    ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
    ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("All rights reserved", "proprietary"),
)
# Diagonals that lie at most this many words apart belong to one span.
NEIGHBOURS = 2
# The share of a template's grams that a span must hold.
LEAST_COVER = 0.7


def templates(spark: SparkSession, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """One row per gram of each template, and one of empty words for the row that every document has."""
    listed = [(text, label, True) for text, label in phrases] + [(text, label, False) for text, label in notices]
    rows = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"),
                              F.lit(base).alias("base")) for i, (text, label, base) in enumerate(listed)])
    grams = (spark.range(1).select(F.explode(rows).alias("t")).select("t.*", words_column(F.col("t.text")).alias("words"))
             .withColumn("grams", F.greatest(F.size("words") - 2, F.lit(1))).where(F.size("words") >= 2)
             .select("template", "label", "base", "grams", F.posexplode(_grams(F.col("words"))).alias("place", "gram"))
             .where(F.col("place") < F.col("grams")))
    mark = spark.range(1).select(F.lit(-1).alias("template"), F.lit(None).cast("string").alias("label"),
                                 F.lit(False).alias("base"), F.lit(1).alias("grams"), F.lit(0).alias("place"),
                                 F.struct(F.lit("").alias("first"), F.lit("").alias("second"),
                                          F.lit(None).cast("string").alias("third")).alias("gram"))
    return grams.unionByName(mark).select("*", "gram.*", _key("gram").alias("key")).drop("gram")


def _grams(words: Column) -> Column:
    """Three words from each place on; the last two places lack some."""
    size = F.greatest(F.size(words), F.lit(1))
    return F.arrays_zip(words.alias("first"), F.slice(words, 2, size).alias("second"), F.slice(words, 3, size).alias("third"))


def _key(gram: str) -> Column:
    return F.xxhash64(f"{gram}.first", f"{gram}.second")


def scan_licenses(docs: DataFrame, phrases: tuple = PHRASES, notices: tuple = NOTICES) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words and spans, ordered by start.

    A span has label, base (a phrase), start and end (words from 0, the end exclusive) and cover (the
    share of the template found). Texts that are null or have no words have no spans.
    """
    # Two empty words in front make a gram that only the mark among the templates matches.
    words = F.concat(F.array(F.lit(""), F.lit("")), words_column(F.col("text")))
    grams = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
             .select("doc_id", "row", (F.size("words") - 2).cast("long").alias("n_words"),
                     F.posexplode(_grams(F.col("words"))).alias("at", "gram"))
             .select("doc_id", "row", "n_words", (F.col("at") - 2).alias("at"), "gram", _key("gram").alias("key")))
    known = F.broadcast(templates(docs.sparkSession, phrases, notices))
    same = ((grams["key"] == known["key"]) & (grams["gram.first"] == known["first"])
            & (grams["gram.second"] == known["second"])
            & (known["third"].isNull() | (grams["gram.third"] == known["third"])))
    hits = (grams.join(known, same)
            .select("doc_id", "row", "n_words", "template", "label", "base", "grams", "place", "at",
                    (F.col("at") + F.when(F.col("third").isNull(), 2).otherwise(3)).alias("until"),
                    (F.col("at") - F.col("place")).alias("diagonal"))
            .repartition("row"))

    # Hits in text order; a new span begins where the diagonal jumps, or where the template starts over.
    order = Window.partitionBy("row", "template").orderBy("at", "place")
    begins = F.coalesce((F.col("grams") == 1) | (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > NEIGHBOURS)
                        | (F.col("place") <= F.lag("place").over(order)), F.lit(True))
    spans = (hits.withColumn("span", F.sum(begins.cast("int")).over(order))
             .groupBy("row", "doc_id", "n_words", "template", "label", "base", "grams", "span")
             .agg(F.min("at").alias("start"), F.max("until").alias("end"),
                  (F.countDistinct("place") / F.col("grams")).alias("cover")))
    found = F.when((F.col("template") >= 0) & (F.col("cover") >= LEAST_COVER),
                   F.struct("start", "end", "label", "base", "cover"))
    return (spans.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(found)).alias("spans"))
            .select("doc_id", "n_words", "spans"))
