"""One clean entry per product, and texts repaired by what other exports say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkboard.functions.text import match_key, trim_spaces

#: The character that stands where a wrong encoding destroyed another one.
LOST = "�"
LABELS = ["producto", "grupo", "clasificacion"]


def filled_text(c: str) -> Column:
    """The text without outer spaces; null if nothing is left."""
    return F.nullif(trim_spaces(F.col(c)), F.lit(""))


def product_catalogue(typed: DataFrame) -> DataFrame:
    """The most frequent name, group and class of each product, with its lines and first and last sale.

    Names that differ only in case or outer spaces are one product. Ties go to the
    smaller text. Lines are added up per distinct text before products are formed,
    so a product with many lines is no large group.
    """
    times = {"first_sold": F.min("apertura_ts"), "last_sold": F.max("apertura_ts")}
    texts = (typed.select(match_key(F.col("producto")).alias("match_key"), *[filled_text(c).alias(c) for c in LABELS], "apertura_ts")
             .where("match_key <> ''").groupBy("match_key", *LABELS)
             .agg(F.count("*").alias("n"), *[t.alias(c) for c, t in times.items()]))
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("of"), F.col(c).alias("text")) for c in LABELS]))
    texts = (texts.select("match_key", entries.alias("e"), "n", *times).groupBy("match_key", "e.of", "e.text")
             .agg(F.sum("n").alias("n"), F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold")))

    def best(c: str) -> Column:
        return F.min(F.when((F.col("of") == c) & F.col("text").isNotNull(), F.struct(-F.col("n"), "text")))["text"]

    def missing(c: str) -> Column:
        return F.when(best(c).isNull(), 0).otherwise(F.coalesce(F.sum(F.when((F.col("of") == c) & F.col("text").isNull(), F.col("n"))), F.lit(0)))

    return texts.groupBy("match_key").agg(
        *[best(c).alias(c) for c in LABELS], F.sum(F.when(F.col("of") == "producto", F.col("n"))).alias("lines"),
        *[missing(c).cast("bigint").alias(f"{c}_filled") for c in LABELS[1:]],
        F.min("first_sold").alias("first_sold"), F.max("last_sold").alias("last_sold"))


def fill_labels(lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """All ``lines``, with a missing or blank group or class taken from the product's catalogue entry."""
    known = catalogue.select(F.col("match_key").alias("product_key"), *[F.col(c).alias(f"usual_{c}") for c in LABELS[1:]])
    found = lines.join(known, match_key(lines["producto"]) == F.col("product_key"), "left")
    filled = {c: F.when(filled_text(c).isNull(), F.coalesce(f"usual_{c}", c)).otherwise(F.col(c)).alias(c) for c in LABELS[1:]}
    return found.select(*[filled.get(c, F.col(c)) for c in lines.columns])


def repaired_texts(texts: DataFrame) -> DataFrame:
    """For each damaged text, how many intact texts of its column fit it, and the text if only one does.

    ``texts`` has column_name, text and cells. An intact text fits if it has a
    character outside ASCII wherever one was lost and is equal elsewhere. Both
    kinds meet by their shape, in which every such character counts as lost.
    """
    texts = texts.groupBy("column_name", "text").agg(F.sum("cells").alias("cells")).withColumn(
        "shape", F.regexp_replace("text", r"[^\x00-\x7F]", LOST))
    is_damaged = F.contains("text", F.lit(LOST))
    damaged = texts.where(is_damaged).withColumnRenamed("text", "damaged")
    intact = texts.where(~is_damaged).select("column_name", "shape", F.col("text").alias("intact"))
    pattern = F.translate(F.regexp_replace("damaged", r"([\\%_])", r"\\$1"), LOST, "_")
    pairs = damaged.join(intact, ["column_name", "shape"], "left").withColumn(
        "intact", F.when(F.like("intact", pattern), F.col("intact")))
    return pairs.groupBy("column_name", "damaged", "cells").agg(
        F.count("intact").alias("candidates"), F.min("intact").alias("repaired")).withColumn(
        "repaired", F.when(F.col("candidates") == 1, F.col("repaired")))


def repair_cells(cells: DataFrame, repairs: DataFrame) -> DataFrame:
    """All ``cells`` (with column_name and cell), damaged texts replaced where ``repairs`` has one; outer spaces stay."""
    known = repairs.where("repaired is not null").select(F.col("column_name").alias("of"), "damaged", "repaired")
    found = cells.join(known, (F.lower(cells["column_name"]) == F.col("of")) & (trim_spaces(cells["cell"]) == F.col("damaged")), "left")
    mended = F.coalesce(F.replace("cell", F.col("damaged"), F.col("repaired")), F.col("cell")).alias("cell")
    return found.select(*[mended if c == "cell" else F.col(c) for c in cells.columns])
