"""Filtering URLs by host and path rules, and by character language models where no rule fits.

URLs that the rules accept and reject train one smoothed variable-order Markov model each. Every other URL is judged by
the difference of its log-likelihoods under the two, divided by its length and held against a calibrated threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the longest context plus the predicted one, and the weight of the shorter context in each estimate.
GRAM = 6
SMOOTHING = 2.0

Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty where it is null or has no ``://``."""
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, as ``host`` + ``path``, and its verdict; null where none fits.

    A rule ``(host, path, verdict)`` fits its host and all subdomains where the URL's path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own_host, own_path, own_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        rule = F.when(fits, F.lit(own_host + own_path)).otherwise(rule)
        verdict = F.when(fits, F.lit(own_verdict)).otherwise(verdict)
    return rule, verdict


def _grams(urls: DataFrame) -> DataFrame:
    """One row for each character of a URL, with the characters before it. Digits count as one character."""
    text = F.concat(F.lit("\u0002" * (GRAM - 1)), F.translate("url", "123456789", "000000000"), F.lit("\u0003"))
    return urls.withColumn("_text", text).select(
        "*", F.explode(F.transform(F.sequence(F.lit(1), F.length("_text") - GRAM + 1),
                                   lambda i: F.substring(F.col("_text"), i, F.lit(GRAM)))).alias("gram")).drop("_text")


def gram_ratios(trained: DataFrame, scored: DataFrame) -> DataFrame:
    """Log-likelihood ratio of the last character of each gram, accepted over rejected.

    An estimate mixes the counts after a context with the estimate for the context one character shorter, down to equal
    chances for all characters. ``trained`` has the columns gram, allow and block (counts); ``scored`` has gram.
    """
    table = scored.select("gram", *(F.lit(1 / 128).alias(f"p_{k}") for k in ("allow", "block")))
    for order in range(1, GRAM + 1):
        seen = trained.groupBy(F.substring("gram", GRAM - order + 1, order).alias("_seen")) \
            .agg(F.sum("allow").alias("n_allow"), F.sum("block").alias("n_block"))
        context = seen.groupBy(F.expr(f"substring(_seen, 1, {order - 1})").alias("_context")) \
            .agg(F.sum("n_allow").alias("c_allow"), F.sum("n_block").alias("c_block"))
        table = table.withColumn("_seen", F.substring("gram", GRAM - order + 1, order)) \
            .withColumn("_context", F.expr(f"substring(_seen, 1, {order - 1})")) \
            .join(seen, "_seen", "left").join(context, "_context", "left")
        estimates = [((F.coalesce(f"n_{k}", F.lit(0)) + SMOOTHING * F.col(f"p_{k}"))
                      / (F.coalesce(f"c_{k}", F.lit(0)) + SMOOTHING)).alias(f"p_{k}") for k in ("allow", "block")]
        table = table.select("gram", *estimates)
    return table.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url") -> DataFrame:
    """Add host, path, rule, verdict (``allow`` or ``block``) and the model's ``ratio`` to each row.

    A fitting rule decides; otherwise the models do. The threshold lies between the mean ratios of accepted and
    rejected URLs, nearer to the one with less spread. If the rules accept or reject no URL at all, there is nothing to
    compare and the rest is allowed. A null URL is judged as an empty one. Repeated rows get equal verdicts; existing
    columns with the added names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    pages = pages.drop("ratio").withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"rule": rule, "verdict": verdict, "_url": F.coalesce(url_col, F.lit(""))})
    urls = pages.groupBy(F.col("_url").alias("url")).agg(F.first("verdict").alias("known"), F.count("*").alias("n"))
    grams = _grams(urls)
    counts = grams.groupBy("gram").agg(*(F.sum(F.when(F.col("known") == k, F.col("n")).otherwise(0)).alias(k)
                                         for k in ("allow", "block")))
    ratios = gram_ratios(counts.where("allow + block > 0"), counts)
    scores = grams.join(ratios, "gram").groupBy("url").agg(F.avg("ratio").alias("ratio"), F.first("known").alias("known"),
                                                           F.first("n").alias("n"))
    return _decide(pages, scores)


def _decide(pages: DataFrame, scores: DataFrame) -> DataFrame:
    scores = scores.checkpoint()
    spread = {r.known: r for r in scores.where("known is not null").groupBy("known").agg(
        F.avg("ratio").alias("mean"), F.coalesce(F.stddev("ratio"), F.lit(0)).alias("deviation")).collect()}
    threshold = float("-inf")
    if len(spread) == 2:
        good, bad = spread["allow"], spread["block"]
        total = good.deviation + bad.deviation
        share = bad.deviation / total if total else 0.5
        threshold = bad.mean + share * (good.mean - bad.mean)
    judged = pages.join(scores.select(F.col("url").alias("_url"), "ratio"), "_url", "left").drop("_url")
    by_model = F.when(F.col("ratio") >= threshold, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("verdict", by_model))
