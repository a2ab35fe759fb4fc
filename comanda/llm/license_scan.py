"""Licence notices in documents, found by voting on diagonals.

Every pair of neighbouring words of a text is joined with the places where the
same pair stands in a template. The difference of the two places is a diagonal:
a passage that follows the template puts all its pairs on one, and a word more or
less moves it to a neighbouring one. A template whose pairs all vote for one
diagonal stands there word for word. For longer notices, neighbouring diagonals
are merged, and the share of the template's places that they cover decides. As
they lie close together, so does the passage: it is no longer than the template
and a few words, and a pair that repeats covers its place only once.

The work is done by Spark's own functions. The templates are a short, fixed list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that count at each place where they stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Longer notices that may differ in a few words, with labels of their own.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "subject to the terms of the mozilla public license": "mpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
}
LEAST_SHARE = 0.75
#: Words that may be missing from or extra in a notice. A notice has at most 64 words.
SLACK = 4
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _template_pairs(spark: SparkSession) -> DataFrame:
    """One row per neighbouring pair of each template, and one that stands for a text's end."""
    rows = [("", "", None, 0, 0, True, "")]
    for exact, templates in ((True, PHRASES), (False, NOTICES)):
        for text, label in templates.items():
            words = text.split(" ")
            rows += [(a, b, text, place, len(words) - 1, exact, label) for place, (a, b) in enumerate(zip(words, words[1:]))]
    pairs = spark.createDataFrame(rows, "left string, right string, template string, template_place int, pairs int, exact boolean, label string")
    return pairs.select(F.when(F.col("template").isNotNull(), F.xxhash64("left", "right")).otherwise(0).alias("pair"), "*")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with the licence phrases and notices it holds.

    Words are runs of letters, digits and non-ASCII signs, without regard to
    case. Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last of these places, else null), base_labels,
    labels (with those of notices; distinct, sorted, joined by commas) and score
    (the largest share of a template found). Null and empty texts have no words.
    Rows that repeat a doc_id are scanned one by one.
    """
    text = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    words = F.array_remove(F.split(text, _BETWEEN_WORDS), "")
    # The last element pairs a text's end with nothing; its place is the number of words.
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words.alias("words"))
    pairs = texts.select("doc_id", "row", F.posexplode(F.arrays_zip(
        F.concat("words", F.array(F.lit(""))).alias("left"), F.slice("words", 2, 2_000_000_000).alias("right"))).alias("place", "at"))
    ends = F.col("at.left") == ""
    pairs = pairs.select("doc_id", "row", "place", F.col("at.left").alias("own_left"), F.coalesce("at.right", F.lit("")).alias("own_right"),
                         F.when(ends, 0).otherwise(F.xxhash64("at.left", "at.right")).alias("pair"))
    votes = (pairs.join(F.broadcast(_template_pairs(docs.sparkSession)), "pair")
             .where((F.col("own_left") == F.col("left")) & (F.col("own_right") == F.col("right"))))
    diagonals = (votes.groupBy("doc_id", "row", "template", "label", "exact", "pairs",
                               (F.col("place") - F.col("template_place")).alias("diagonal"))
                 .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("template_place"))).alias("places")))

    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, SLACK)
    places = F.when(F.col("exact"), F.col("places")).otherwise(F.bit_or("places").over(near))
    runs = diagonals.withColumn("covered", F.bit_count(places)).withColumnRenamed("diagonal", "start")
    found = F.col("template").isNotNull() & (F.col("covered") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE) * F.col("pairs"))
    base = found & F.col("exact")

    def labels(which):
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return runs.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("covered") / F.col("pairs"))), F.lit(0.0)).alias("score"),
    ).drop("row")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
