"""A URL filter that generalises from a few rules to URLs that match no rule.

Two character n-gram language models are trained, one on accepted URLs and one on rejected URLs. Each interpolates
contexts of every length up to its order using Witten-Bell smoothing. A URL's `log_ratio` is the log-likelihood ratio
of the accepted model to the rejected model, in bits per character. It is calibrated with a logistic curve, fitted on
a 20% holdout of the labelled URLs scored by models trained on the rest.

Both models share one table of counts over all labelled URLs, and scoring is a join against it. No UDFs are used.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    split,
    translate,
    when,
    xxhash64,
)

from guarded_lake.llm.corpus import null_to_empty, read_pages
from guarded_lake.llm.training import Calibration
from guarded_lake.operators.joins import join_dimension
from guarded_lake.operators.shaping import unique_column_name
from guarded_lake.session import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_ORDER = 4

_START, _END = "\x02", "\x03"
# The uniform base probability of a character, before any counts are applied.
_UNSEEN_SYMBOL_PROBABILITY = 1 / 256
_CALIBRATION_MODULUS = 5


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


EXAMPLE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class UrlModel:
    """An n-gram model. `counts` holds how often each `symbol` follows each `context` in `accepted` and `rejected` URLs."""

    order: int
    counts: DataFrame
    calibration: Calibration = Calibration()

    def score(self, urls: DataFrame) -> DataFrame:
        """Return each distinct `url` with its `log_ratio` and probability `p_allow`. Null is treated as empty."""
        distinct_urls = urls.select(null_to_empty("url").alias("url")).distinct()
        # N-grams carry a surrogate key instead of their URL. Materialize it so task retries can't assign different ids.
        urls_with_id = materialize(
            distinct_urls.withColumn("url_no", monotonically_increasing_id())
        )
        ngrams = _explode_ngrams(urls_with_id, self.order).select("url_no", "gram")
        # Spark underestimates exploded rows. In a left join it can only broadcast the log ratios, whose size it knows.
        scored = join_dimension(
            ngrams,
            materialize(self._log_ratios(ngrams.select("gram").distinct())),
            "gram",
            "left",
        )
        ratios = scored.groupBy("url_no").agg(
            avg("log_ratio").cast("double").alias("log_ratio")
        )
        p_allow = self.calibration.probability(col("log_ratio"))
        return urls_with_id.join(ratios, "url_no").select(
            "url", "log_ratio", p_allow.alias("p_allow")
        )

    def _log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Return the log2 likelihood ratio of each n-gram's last character, as a decimal for order-independent sums."""
        classes = ("accepted", "rejected")
        context_stats = self.counts.groupBy("context").agg(
            *[F.sum(name).alias(f"{name}_total") for name in classes],
            *[count_if(col(name) > 0).alias(f"{name}_kinds") for name in classes],
        )
        with_counts = join_dimension(
            _explode_contexts(ngrams, self.order),
            self.counts,
            ["context", "symbol"],
            "left",
        )
        with_stats = join_dimension(with_counts, context_stats, "context", "left")

        # Each length interpolates the lower-order estimate p as `direct + backoff * p`. Unseen contexts leave p as is.
        terms = []
        prob_exprs = dict.fromkeys(classes, f"{_UNSEEN_SYMBOL_PROBABILITY}D")
        for name in classes:
            mass = f"{name}_total + {name}_kinds"
            direct = f"coalesce(try_divide({name}, {mass}), 0)"
            backoff = f"coalesce(try_divide({name}_kinds, {mass}), 1)"
            for length in range(self.order + 1):
                terms.append(
                    expr(
                        f"max(IF(length = {length}, {direct}, NULL)) AS {name}_own_{length}"
                    )
                )
                terms.append(
                    expr(
                        f"max(IF(length = {length}, {backoff}, NULL)) AS {name}_rest_{length}"
                    )
                )
                prob_exprs[name] = (
                    f"({name}_own_{length} + {name}_rest_{length} * {prob_exprs[name]})"
                )
        log_ratio = f"CAST(log2({prob_exprs['accepted']} / {prob_exprs['rejected']}) AS decimal(11, 7)) AS log_ratio"
        return with_stats.groupBy("gram").agg(*terms).selectExpr("gram", log_ratio)


def fit_url_model(labelled: DataFrame, order: int = NGRAM_ORDER) -> UrlModel:
    """Fit a model on all distinct rows of `url` and the boolean `accepted`, skipping rows where `accepted` is null."""
    examples = materialize(
        labelled.select(null_to_empty("url").alias("url"), "accepted")
        .dropna()
        .distinct()
    )
    is_held_out = pmod(xxhash64("url"), lit(_CALIBRATION_MODULUS)) == 0
    grouped = _explode_ngrams(
        examples.withColumn("held_back", is_held_out), order
    ).groupBy("gram", "held_back")
    ngram_counts = grouped.agg(
        count_if("accepted").alias("accepted"),
        count_if(~col("accepted")).alias("rejected"),
    )
    sums = [F.sum(name).alias(name) for name in ("accepted", "rejected")]
    by_split = materialize(
        _explode_contexts(ngram_counts, order)
        .groupBy("context", "symbol", "held_back")
        .agg(*sums)
    )
    counts = materialize(by_split.groupBy("context", "symbol").agg(*sums))

    # Fit the calibration on a histogram, so the range of the log ratio bounds the number of rows collected.
    holdout = examples.filter(is_held_out)
    train_model = UrlModel(order, by_split.filter("NOT held_back").drop("held_back"))
    scored = holdout.join(train_model.score(holdout), "url")
    histogram = sorted(
        scored.groupBy(F.round("log_ratio", 2), "accepted").count().collect()
    )
    ratios, accepted, url_counts = np.array(histogram, float).reshape(-1, 3).T
    return UrlModel(order, counts, Calibration.fit(ratios, accepted > 0, url_counts))


def with_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the longest matching `rule` and its `verdict` (null if no match).

    The host follows the first '://', with A to Z lower-cased. If the URL is null or has no '://', host and path are
    empty. Among rules of equal length, block rules take precedence.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), r"://([^/?#]*+)([^?#]*+)", group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )

    def match_rule(rule: UrlRule) -> Column:
        matches = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(matches, array(lit(rule.name), lit(rule.verdict)))

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    best_match = coalesce(
        *map(match_rule, rules_by_priority), lit(None).cast("array<string>")
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.5,
    order: int = NGRAM_ORDER,
) -> DataFrame:
    """Add the `with_rules` columns, `log_ratio` and `p_allow` to every row, replacing columns with the same names.

    The rules provide the training labels. Where no rule matches, the `verdict` is 'allow' if `p_allow` is at least
    `threshold`. Null URLs are treated as empty, long URLs are not truncated, and duplicates get the same result. If no
    rule matches any URL, `p_allow` is 0.5 for every row.
    """
    labelled = with_rules(pages, rules).drop("log_ratio", "p_allow")
    model = fit_url_model(
        labelled.select("url", (col("verdict") == ALLOW).alias("accepted")), order
    )
    key = unique_column_name(labelled, "key")
    scored = join_dimension(
        labelled.withColumn(key, null_to_empty("url")),
        model.score(pages).withColumnRenamed("url", key),
        key,
    )
    model_verdict = when(col("p_allow") >= threshold, ALLOW).otherwise(BLOCK)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict)).drop(key)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's allow or block verdict from the longest matching rule, falling back to the model."""
    classified = filter_urls(read_pages(spark, sf_dir), EXAMPLE_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "p_allow"
    )


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Return one row per URL character and end marker. `gram` is the `order` preceding characters plus that one."""
    characters = split(concat(lit(_START * order), "url", lit(_END)), "")
    return (
        urls.withColumn("characters", characters)
        .withColumn("place", expr("explode(sequence(1, length(url) + 1))"))
        .withColumn("gram", array_join(F.slice("characters", "place", order + 1), ""))
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Return one row per `length` of `context` preceding each n-gram's last character, `symbol`."""
    return ngrams.withColumn(
        "length", expr(f"explode(sequence(0, {order}))")
    ).selectExpr(
        "*",
        f"substr(gram, {order + 1} - length, length) AS context",
        f"substr(gram, {order + 1}) AS symbol",
    )
