"""Licence notices in texts, found by similarity to templates.

Passages are brought to lower-case words and compared with licence templates by the
Dice coefficient over the sets of neighbouring word pairs: twice the shared pairs,
divided by the pairs of both.  The passages are each line of a text, the text as a
whole, and every run of as many words as the template has, across line breaks and
inside longer lines.

A coefficient of at least ``t`` is only possible when a text holds t / (2 - t) of the
template's pairs.  So it must hold one of any selection that leaves out fewer than
that; texts are first searched for such a selection of pairs of long words, which few
other texts hold.

Texts that are null, empty or shorter than two words match nothing.  Where
several templates fit a document, all licences are returned, once each with their
best coefficient; versions of a licence that differ in a few words fit each other's
templates.  Repeated rows give repeated matches.  Other columns are ignored.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faceoff.llm.normalise import once
from faceoff.sources.tables import run_folder, write_and_reload

# Short notices under which texts and programs are commonly published.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("all-rights-reserved", "Copyright. All rights reserved."),
    ("all-rights-reserved", "All rights reserved."),
]
# Whole licences and their standard file headers, in files named after the licence and the kind of text.
TEXTS = Path(__file__).parent / "licence_texts"


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: ``licence`` and ``text``."""
    texts = [(file.name.split("_")[0], file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + texts, "licence string, text string")


def words_of(text: Column) -> Column:
    """The words of ``text``, in lower case and without punctuation."""
    return F.transform(F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.lower(w))


def word_pairs(words: Column) -> Column:
    """The hash of every pair of neighbouring words, in order."""
    return F.when(F.size(words) > 1, F.transform(
        F.slice(words, 1, F.size(words) - 1), lambda w, i: F.xxhash64(w, F.get(words, i + 1)))).otherwise(F.array().cast("array<bigint>"))


def prepared(templates: DataFrame, similarity: float) -> DataFrame:
    """Per template its distinct ``template`` pairs, the ``least`` number a text must share, and ``rare`` pairs, one of which it must hold."""
    pairs = templates.select("licence", words_of(F.col("text")).alias("words")).where(F.size("words") > 1)
    length = F.transform("words", lambda w, i: F.length(w) + F.length(F.get("words", i + 1)))
    ranked = F.array_sort(F.array_distinct(F.zip_with(
        word_pairs(F.col("words")), F.slice(length, 1, F.size("words") - 1), lambda pair, n: F.struct((-n).alias("rank"), pair.alias("pair")))))
    pairs = pairs.select("licence", (F.size("words") - 1).alias("run"), ranked["pair"].alias("template"))
    pairs = pairs.withColumn("least", F.ceil(F.size("template") * similarity / (2 - similarity) - 1e-9).cast("int"))
    return pairs.withColumn("rare", F.slice("template", 1, F.size("template") - F.col("least") + 1))


def best_line(text: Column, template: Column) -> Column:
    """Of the lines of ``text`` and all of it, the one most similar to ``template``."""
    def compared(passage: Column) -> Column:
        dice = once(F.array_distinct(once(words_of(passage), word_pairs)),
                    lambda pairs: 2.0 * F.size(F.array_intersect(pairs, template)) / (F.size(pairs) + F.size(template)))
        return F.struct(dice.alias("similarity"), F.trim(passage).alias("notice"))

    return F.array_max(F.transform(F.array_distinct(F.concat(F.split(text, r"[\r\n]+"), F.array(text))), compared))


def best_run(pairs: Column, template: Column, run: Column) -> Column:
    """The ``similarity`` and the negated first place (``before``) of the ``run`` neighbouring pairs most similar to ``template``.

    A pair counts once in a run, at its first place there.  So each place adds to the runs that start after the
    pair's previous place and reach this one; sums over these changes, in order of start, give the counts of every run.
    """
    places = F.array_sort(F.transform(pairs, lambda pair, i: F.struct(
        pair.alias("pair"), i.alias("place"), F.array_contains(template, pair).cast("int").alias("shared"))))

    def change(start: Column, pairs: Column, shared: Column) -> Column:
        return F.struct(start.alias("start"), pairs.alias("pairs"), shared.alias("shared"))

    def changes(ordered: Column) -> Column:
        def of_place(x: Column, i: Column) -> Column:
            earlier = once(F.get(ordered, i - 1), lambda y: F.when(y["pair"] == x["pair"], y["place"]).otherwise(-1))
            return F.array(change(F.greatest(earlier, x["place"] - run) + 1, F.lit(1), x["shared"]),
                           change(x["place"] + 1, F.lit(-1), -x["shared"]))
        return F.array_sort(F.flatten(F.transform(ordered, of_place)))

    def add(acc: Column, x: Column) -> Column:
        here = F.struct((2.0 * acc["shared"] / (acc["pairs"] + F.size(template))).alias("similarity"), (-acc["start"]).alias("before"))
        return F.struct(x["start"].alias("start"), (acc["pairs"] + x["pairs"]).alias("pairs"), (acc["shared"] + x["shared"]).alias("shared"),
                        F.when(x["start"] > acc["start"], F.greatest(acc["best"], here)).otherwise(acc["best"]).alias("best"))

    none = F.struct(F.lit(0).alias("start"), F.lit(0).alias("pairs"), F.lit(0).alias("shared"),
                    F.struct(F.lit(0.0).alias("similarity"), F.lit(0).alias("before")).alias("best"))
    return F.aggregate(once(places, changes), none, add, lambda acc: acc["best"])


def passage(text: Column, first: Column, n_words: Column) -> Column:
    """``n_words`` words of ``text`` from place ``first``, as written."""
    written = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+[^\p{L}\p{N}]*"), F.lit(0))
    return F.regexp_replace(F.array_join(F.slice(written, first + 1, n_words), ""), r"\s[^\p{L}\p{N}]*$", "")


def find_licences(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  similarity: float = 0.8) -> DataFrame:
    """One row per document and licence found in it: ``doc_id``, ``licence``, ``similarity`` and the ``notice`` found."""
    templates = write_and_reload(prepared(templates, similarity), f"{run_folder(docs.sparkSession, 'licences')}/templates")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                        once(words_of(F.col(text_col)), word_pairs).alias("pairs"))
    likely = ((F.size("pairs") >= F.col("least")) & F.arrays_overlap("pairs", "rare")
              & (F.size(F.array_intersect("pairs", "template")) >= F.col("least")))
    text, template, run = F.col("text"), F.col("template"), F.col("run")
    in_run = once(best_run(F.col("pairs"), template, run), lambda best: F.struct(
        best["similarity"].alias("similarity"), passage(text, -best["before"], run + 1).alias("notice")))
    return (texts.join(F.broadcast(templates), likely)
            .select("row", "doc_id", "licence", F.greatest(best_line(text, template), in_run).alias("found"))
            .groupBy("row", "doc_id", "licence").agg(F.max("found").alias("best"))
            .where(F.col("best.similarity") >= similarity)
            .select("doc_id", "licence", "best.similarity", "best.notice"))
