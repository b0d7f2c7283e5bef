"""License notices in texts, found by voting on diagonals.

Every run of three words of a text is joined to the places where license
templates have the same run.  A copy of a template lines up: all its runs have
the same distance between their place in the text and in the template, so votes
are counted by that distance (the diagonal).  Neighbouring diagonals belong to
one copy with a few words added or left out.  A changed word spoils every run
that holds it, so each vote also compares the words around its run.  A copy
counts when enough of the template's words are found in it, and gives way to a
template that fits the same place better: a whole license to its first sentence.

Templates are a table, ``(text, label, sure)``; ``known_templates`` gives the
phrases, sentences and whole texts that come with this module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyloom.llm.license_texts import WHOLE_TEXTS
from skyloom.llm.spans import row_key
from skyloom.sources.tables import read_table

RUN = 3
AROUND = (*range(-RUN, 0), *range(RUN, 2 * RUN))
NEIGHBOURS = 2
COVERAGE = 0.8

# Phrases that name a license for sure, word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Sentences of common licenses and notices, which may be reworded a little.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "you may not use this file except in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license": "gpl",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
}


def words(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def runs(found: Column) -> Column:
    """All runs of ``RUN`` consecutive words with their places and the ``RUN`` words on either side."""
    places = F.when(F.size(found) >= RUN, F.sequence(F.lit(0), F.size(found) - RUN)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(
        i.alias("at"), F.concat_ws(" ", *(F.get(found, i + k) for k in range(RUN))).alias("run"),
        F.array(*(F.get(found, i + k) for k in AROUND)).alias("around")))


def known_templates(spark: SparkSession) -> DataFrame:
    """(text, label, sure) of the templates of this module; sure ones count only word for word."""
    listed = [F.struct(F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(sure).alias("sure"))
              for sure, texts in ((True, PHRASES.items()), (False, NOTICES.items()),
                                  (False, ((text, label) for label, text in WHOLE_TEXTS.items()))) for text, label in texts]
    return spark.range(1).select(F.inline(F.array(*listed)))


def template_runs(templates: DataFrame) -> DataFrame:
    """(template, label, sure, size, at, run, around): one row for each run of each template of ``size`` words.

    Templates of fewer than ``RUN`` words have no run and are never found.
    """
    rows = templates.select(F.xxhash64("text").alias("template"), "label", "sure", runs(words(F.col("text"))).alias("runs"))
    return rows.distinct().select("template", "label", "sure", (F.size("runs") + RUN - 1).alias("size"), F.inline("runs"))


def license_places(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """(doc_id, key, label, sure, start, coverage) of every template copy in ``docs(doc_id, text)``.

    ``start`` is the word of the text where the copy begins and ``coverage`` the
    share of the template's words in it.  Sure phrases need all their words on
    one diagonal.
    """
    found = docs.select("doc_id", row_key(F.coalesce("text", F.lit(""))).alias("key"), words(F.col("text")).alias("w"))
    rolled = found.select("doc_id", "key", F.inline(runs(F.col("w"))))
    rolled = rolled.select("doc_id", "key", F.xxhash64("run").alias("hash"), "run", "around",
                           F.col("at").alias("place"))
    known = template_runs(known_templates(docs.sparkSession) if templates is None else templates)
    known = known.withColumn("hash", F.xxhash64("run")).withColumnsRenamed({"run": "known_run", "around": "known_around"})
    if templates is None:  # the module's own templates have a fixed size; Spark decides about other tables
        known = F.broadcast(known)
    votes = rolled.join(known, "hash").where("run = known_run").withColumn("diagonal", F.expr("place - at"))
    same = ["doc_id", "key", "template", "label", "sure", "size"]
    agreeing = [F.when(F.get("around", F.lit(i)) == F.get("known_around", F.lit(i)), F.col("at") + k)
                for i, k in enumerate(AROUND)]
    matched = F.array_compact(F.array(*(F.col("at") + k for k in range(RUN)), *agreeing))
    lines = (votes.select(*same, "diagonal", F.explode(matched).alias("word")).groupBy(*same, "diagonal")
                  .agg(F.collect_set("word").alias("matched")))
    order = Window.partitionBy(*same).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("sure"), 0)
                       .otherwise(NEIGHBOURS), F.lit(True))
    lines = lines.withColumn("copy", F.sum(apart.cast("int")).over(order))
    copies = lines.groupBy(*same, "copy").agg(
        F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("matched"))
    copies = (copies.withColumn("coverage", F.col("matched") / F.col("size"))
                    .where(F.col("coverage") >= F.when(F.col("sure"), 1.0).otherwise(COVERAGE)))
    rivals = Window.partitionBy("doc_id", "key", "sure").orderBy("start").rangeBetween(-2 * NEIGHBOURS, 2 * NEIGHBOURS)
    fit = F.struct("matched", "coverage")
    return (copies.withColumn("best", F.max(fit).over(rivals)).where(F.col("sure") | (fit == F.col("best")))
                  .select("doc_id", "key", "label", "sure", "start", "coverage"))


def license_report(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Licenses that each row of ``docs(doc_id, text)`` names; null and empty texts name none.

    ``templates(text, label, sure)`` replaces the templates of this module.

    Rows without a doc_id keep their word count but are not looked up.
    """
    sure = F.col("sure")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    named = license_places(docs, templates).groupBy("doc_id", "key").agg(
        F.count(F.when(sure, 1)).alias("n_base"), F.min(F.when(sure, F.col("start").cast("long"))).alias("first_word"),
        F.max(F.when(sure, F.col("start").cast("long"))).alias("last_word"),
        joined(F.when(sure, F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", row_key(text).alias("key"), F.size(words(text)).cast("long").alias("n_words"))
    return rows.join(named, ["doc_id", "key"], "left").drop("key").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return license_report(read_table(spark, data_dir, "documents"))
