"""Allow or block URLs: by fixed rules where one fits, else by a model of what the URL looks like.

The model is a logistic regression on hashed character n-grams of host and
path. Its labelled table is small and comes from the rules themselves: URLs
that a rule decides, with the rule's verdict.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.staging import stage

# Verdict, host and path prefix of each rule.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str | Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A to Z in lower case; '' without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule whose host is the URL's or above it and whose path starts the URL's, as (length, rule, verdict)."""
    fits = [
        F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
            F.struct(F.lit(len(rule_host + rule_path)).alias("length"), F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, rule_path in rules
    ]
    return F.array_max(F.array(*fits))


def character_grams(text: Column, sizes: tuple[int, ...] = (3, 4)) -> Column:
    """All runs of so many characters, with a mark at either end."""
    text = F.concat(F.lit("^"), text, F.lit("$"))
    runs = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1))), lambda i, n=size: F.substring(text, i, F.lit(n)))
        for size in sizes
    ]
    return F.concat(*runs)


def judged_urls(
    urls: DataFrame, rules: list[tuple[str, str, str]] = RULES, training_rows: int = 20_000, features: int = 1 << 14
) -> DataFrame:
    """Add host, path, rule, block_score and verdict to rows with a ``url``.

    At most about ``training_rows`` distinct URLs that a rule decides, chosen
    by a hash, train the model. Columns of those names are replaced. A NULL
    url, or one without ://, has an empty host and path and is judged by the
    model. If the rules leave only one verdict to learn from, or none, the
    model gives that one, or allow.
    """
    parts = urls.withColumn("host", url_host("url")).withColumn("path", url_path("url"))
    parts = parts.withColumn("_fit", fitting_rule(F.col("host"), F.col("path"), rules))
    grams = F.concat(
        F.transform(character_grams(F.col("host")), lambda g: F.concat(F.lit("h"), g)),
        F.transform(character_grams(F.col("path")), lambda g: F.concat(F.lit("p"), g)),
    )
    decided = parts.where(F.col("_fit").isNotNull())
    share = min(1.0, training_rows / max(decided.count(), 1))
    picked = decided.where(F.pmod(F.xxhash64("host", "path"), F.lit(1_000_000)) < share * 1_000_000)
    picked = picked.select("host", "path", (F.col("_fit.verdict") == "block").cast("double").alias("label")).distinct()
    labelled = stage(picked.select("label", grams.alias("_grams")), "labelled_urls").coalesce(4)
    verdicts = {row.label for row in labelled.select("label").distinct().collect()}
    if len(verdicts) < 2:
        judged = parts.withColumn("block_score", F.lit(max(verdicts, default=0.0)))
    else:
        steps = [
            HashingTF(numFeatures=features, binary=True, inputCol="_grams", outputCol="_features"),
            LogisticRegression(featuresCol="_features", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_side", regParam=1e-3, maxIter=30),
        ]
        judged = Pipeline(stages=steps).fit(labelled).transform(parts.withColumn("_grams", grams))
        judged = judged.withColumn("block_score", vector_to_array("_chance")[1])
    return (
        judged.withColumn("rule", F.col("_fit.rule"))
        .withColumn("verdict", F.coalesce("_fit.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")))
        .drop("_fit", "_grams", "_features", "_chance", "_raw", "_side")
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow or block every page, by its URL."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judged_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")
