"""Allow or block URLs by host rules, and by boosted trees where no rule fits.

The URLs that rules decide are the labelled examples: gradient-boosted trees
learn from their lexical features and judge the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkboard.llm.tables import saved, table

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "depth", "digit_share", "entropy", "parameters", "host_labels", "suffix_rate"]


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """(rule, verdict) of the longest rule for the host or a parent domain whose path begins the path; else null."""
    result = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        result = F.when(fits, F.struct(F.lit(domain + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def lexical_features(pages: DataFrame) -> DataFrame:
    """page_id, host, path, rule, verdict and the features of each URL; all are empty or 0 for a null URL."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parts = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id", "url", F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*+([^?#]*)", 1).alias("path"))
    length = F.greatest(F.length("url"), F.lit(1))
    share = "(length(url) - length(replace(url, c, ''))) / length(url)"
    entropy = f"aggregate(array_distinct(filter(split(url, ''), c -> c != '')), 0D, (sum, c) -> sum - {share} * log2({share}))"
    return parts.select(
        "page_id", "host", "path", matched_rule(F.col("host"), F.col("path")).alias("matched"),
        F.length("url").cast("double").alias("length"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        (F.regexp_count("url", F.lit("[0-9]")) / length).alias("digit_share"),
        F.coalesce(F.expr(entropy), F.lit(0.0)).alias("entropy"),
        F.regexp_count("url", F.lit("[?&][^=&#]*=")).cast("double").alias("parameters"),
        F.size(F.split("host", r"\.")).cast("double").alias("host_labels"),
        F.substring_index("host", ".", -2).alias("suffix"),
    ).select("*", "matched.rule", "matched.verdict").drop("matched")


def judge_urls(pages: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """page_id, host, path, rule, verdict and block_score for every row.

    At most ``max_examples`` URLs decided by a rule, chosen by hash, train the
    trees. Without examples of both verdicts, URLs outside all rules are allowed.
    """
    urls = saved(lexical_features(pages), "urls")
    label = (F.col("verdict") == "block").cast("double")
    rates = urls.where("verdict is not null").groupBy("suffix").agg(((F.sum(label) + 1) / (F.count("*") + 2)).alias("suffix_rate"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        urls.join(rates, "suffix", "left").fillna(0.5, ["suffix_rate"]))
    examples = saved(vectors.where("verdict is not null").select(label.alias("label"), *FEATURES, "page_id", "host", "path")
                     .orderBy(F.xxhash64("page_id", "host", "path")).limit(max_examples).select("label", *FEATURES), "urls")
    columns = ["page_id", "host", "path", "rule"]
    if examples.select("label").distinct().count() < 2:
        return urls.select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"), F.lit(0.0).alias("block_score"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(
        VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples))
    judged = trees.transform(vectors)
    guess = F.when(F.col("prediction") > 0, "block").otherwise("allow")
    return judged.select(*columns, F.coalesce("verdict", guess).alias("verdict"),
                         vector_to_array("probability")[1].alias("block_score"))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(table(spark, folder, "pages"))
