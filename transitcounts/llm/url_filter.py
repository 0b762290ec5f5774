"""Allow or block URLs by rules, and where no rule fits by a classifier of their characters."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NGRAM_LETTERS = 3
FEATURES = 1 << 12


class Rule(NamedTuple):
    """A host, with all its subdomains, and the beginning of a path."""

    host: str
    path: str
    verdict: str


def host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host up to `?` or `#`; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def fit_url_classifier(labelled: DataFrame, max_labelled: int = 5_000) -> PipelineModel | None:
    """Logistic regression on hashed character 3-grams of `host` and `path`, for a 0/1 `label`.

    At most `max_labelled` different rows, chosen by a hash of host and path, are fitted, so that addresses that
    occur often do not crowd out the others. Returns None unless both labels occur.
    """
    different = labelled.select("host", "path", "label").distinct()
    chosen = _letters(different.orderBy(F.xxhash64("host", "path"), "label").limit(max_labelled)).persist()
    try:
        if chosen.select("label").distinct().count() < 2:
            return None
        return Pipeline(
            stages=[
                NGram(n=NGRAM_LETTERS, inputCol="_letters", outputCol="_ngrams"),
                HashingTF(numFeatures=FEATURES, binary=True, inputCol="_ngrams", outputCol="_features"),
                LogisticRegression(regParam=0.01, maxIter=50, featuresCol="_features", probabilityCol="_odds", rawPredictionCol="_raw", predictionCol="_class"),
            ]
        ).fit(chosen)
    finally:
        chosen.unpersist()


def _letters(df: DataFrame) -> DataFrame:
    return df.withColumn("_letters", F.split(F.concat(F.lit("^"), F.col("host"), F.col("path"), F.lit("$")), ""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url_col: str = "url", block_from: float = 0.5) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` to every row; they replace columns of those names.

    A rule's verdict is final. For the other URLs, a classifier learnt from `labelled` (`url` and a `label` that is
    1 for URLs to block) gives the probability `block_score`, and `block_from` decides. Without labelled URLs,
    it learns from those that rules decide, and so carries the rules over to hosts and paths like theirs.
    URLs that are null or have no `://` have an empty host and path. If there is nothing to learn from, URLs
    without a rule are allowed.
    """
    url = F.col(url_col)
    parts = pages.withColumns({"host": host(url), "path": path(url)})
    judged = parts.withColumn("_rule", best_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        examples = judged.where("_rule is not null").select("host", "path", (F.col("_rule.verdict") == "block").cast("double").alias("label"))
    else:
        examples = labelled.select(host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.col("label").cast("double").alias("label")).where("label in (0, 1)")
    model = fit_url_classifier(examples)
    if model is None:
        scored = judged.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_letters(judged)).withColumn("block_score", vector_to_array("_odds")[1])
    learnt = F.when(F.col("block_score") >= block_from, "block").otherwise("allow")
    scored = scored.withColumns({"rule": F.col("_rule.rule"), "verdict": F.coalesce(F.col("_rule.verdict"), learnt)})
    return scored.drop("_rule", "_letters", "_ngrams", "_features", "_odds", "_raw", "_class")
