"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words is joined to the places where the notices have
it. Pairs at the same distance between document and notice lie on one diagonal;
a notice stands complete where all its pairs vote for one diagonal. Pairs on
nearby diagonals are chained in the notice's order, so notices with a few words
added or lost are found too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

#: Phrases whose exact places are counted: words, label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
#: Longer notices that may be slightly changed: words, label.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache"),
    ("this work is licensed under the gnu general public license version", "gpl"),
    ("this program is free software you can redistribute it and or modify it under the terms", "gpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution", "cc-by"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
)
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words that may be added between two pairs of any notice; longer notices allow more.
ADDED = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHAINS = "struct<chains: array<struct<at: int, place: int, length: int>>, best: int>"


def longest_chain(votes: Column, pairs: Column) -> Column:
    """The most pairs of a notice that follow each other in its order, with few words added between them.

    ``votes`` are the (at, place) of all its pairs, by their place in the document.
    """
    added = F.lit(ADDED) + F.floor(pairs / 4).cast("int")

    def extend(state: Column, vote: Column) -> Column:
        near = F.filter(state["chains"], lambda c: vote["at"] - c["at"] < pairs + added)
        before = F.filter(near, lambda c: (c["at"] < vote["at"]) & (c["place"] < vote["place"])
                          & (vote["at"] - c["at"] <= vote["place"] - c["place"] + added))
        length = F.coalesce(F.array_max(F.transform(before, lambda c: c["length"])), F.lit(0)) + 1
        chain = F.struct(vote["at"].alias("at"), vote["place"].alias("place"), length.alias("length"))
        return F.struct(F.concat(near, F.array(chain)).alias("chains"), F.greatest(state["best"], length).alias("best"))

    start = F.struct(F.array().alias("chains"), F.lit(0).alias("best")).cast(CHAINS)
    return F.aggregate(votes, start, extend, lambda state: state["best"])


def scan_licenses(docs: DataFrame, least_share: float = 0.75) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``score`` is the largest share of a notice found. Null and empty texts have
    no words and no labels; repeated rows are scanned singly.
    """
    spark = docs.sparkSession
    places = [(number, label, number < len(PHRASES), len(words) - 1, place, f"{words[place]} {words[place + 1]}")
              for number, (text, label) in enumerate(PHRASES + NOTICES)
              for words in [text.split()] for place in range(len(words) - 1)]
    templates = spark.createDataFrame(places, "notice int, label string, base boolean, pairs int, place int, pair string")
    pairs = sorted({p[-1] for p in places})
    firsts = ", ".join(f"'{w}'" for w in sorted({p.split()[0] for p in pairs}))
    words = F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), GAP)
    found = F.expr(f"""filter(transform(words, (w, i) -> if(w in ({firsts}),
        struct(i as at, concat(w, ' ', get(words, i + 1)) as pair), null)), p -> p.pair is not null)""")
    scanned = saved(docs.select("doc_id", F.filter(words, lambda w: w != "").alias("words")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
        found.alias("found")), "licenses")
    votes = (scanned.select("row", F.explode("found").alias("f")).select("row", "f.at", "f.pair").join(F.broadcast(templates), "pair")
             .withColumn("diagonal", F.col("at") - F.col("place")))
    exact = (votes.where("base").groupBy("row", "label", "pairs", "diagonal").count().where("count = pairs")
             .groupBy("row").agg(F.count("*").alias("n_base"), F.min("diagonal").cast("long").alias("first_word"),
                                 F.max("diagonal").cast("long").alias("last_word"), F.collect_set("label").alias("base_set")))
    spans = (votes.where("not base").groupBy("row", "notice", "label", "pairs")
             .agg(F.array_sort(F.collect_list(F.struct("at", "place"))).alias("votes"))
             .select("row", "label", (longest_chain(F.col("votes"), F.col("pairs")) / F.col("pairs")).alias("share"))
             .groupBy("row").agg(F.max("share").alias("share"),
                                 F.collect_set(F.when(F.col("share") >= least_share, F.col("label"))).alias("more")))
    none = F.array().cast("array<string>")
    base_set, more = F.coalesce("base_set", none), F.coalesce("more", none)
    return scanned.drop("found").join(exact, "row", "left").join(spans, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.concat_ws(",", F.array_sort(base_set)).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union(base_set, more))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices of every document."""
    return scan_licenses(table(spark, folder, "documents"))
