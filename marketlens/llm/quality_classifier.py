"""Document quality scoring that combines a text classifier with site-level priors.

A logistic regression scores each text independently. Its probabilities are then aggregated by host
and by path within a host, and each group is shrunk toward its parent: path toward host, host toward
corpus. The shrinkage strength is estimated from the between-site variance (empirical Bayes, by the
method of moments). The path's posterior replaces the corpus-wide prior in the classifier's odds, so
the site can decide a borderline prediction but cannot override a confident one.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
)

from marketlens.functions.columns import ColumnLike, as_column
from marketlens.llm.signals import text_counts, text_ratios
from marketlens.llm.training import MAX_EXAMPLES, fit_logistic, sample_labelled_examples
from marketlens.operators.joins import HotKeys, skew_join
from marketlens.workspace import materialize

# Minimum and maximum prior strength for each level, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0

_L2_PENALTY = 0.01
_MAX_PROBABILITY = 1 - 1e-6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnLike,
    path: ColumnLike,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return `doc_id`, `score`, `kept` (score >= 0.5) and the score components for each input row.

    The components are `text_score`, the raw classifier probability, and `host_quality` and
    `path_quality`, the leave-one-out posteriors given the site's other documents. `host` and `path`
    identify a document's origin; `marketlens.llm.urls` derives both from a URL.

    The classifier is fitted on at most `max_examples` documents that have a `quality` of 0 or 1 in
    `labels`; the posteriors use all documents. Without labels, every score is 0.5. Null text is
    treated as empty, and a null host or path forms its own group. Duplicate rows are counted
    separately, and other columns are ignored.
    """
    # Wrap the join keys in structs to make equality null-safe.
    host_key = struct(as_column(host).cast("string").alias("name")).alias("host")
    path_key = struct(as_column(path).cast("string").alias("name")).alias("path")
    keyed_docs = docs.select("doc_id", "text", host_key, path_key)
    counts = materialize(text_counts(keyed_docs, ["doc_id", "host", "path"]))
    scored = counts.select(
        "doc_id",
        "host",
        "path",
        _fit_text_log_odds(counts, labels, max_examples).alias("log_odds"),
    ).withColumn("text_score", _sigmoid(col("log_odds")))

    text_score = col("text_score")
    doc_stats = scored.withColumns(
        {"n": lit(1), "total": text_score, "squares": text_score * text_score}
    )
    path_stats = materialize(_aggregate_stats(doc_stats, ["host", "path"]))
    host_stats = materialize(_aggregate_stats(path_stats, ["host"]))
    corpus_stats = _aggregate_stats(host_stats, []).first()
    corpus_quality = lit(
        corpus_stats["total"] / corpus_stats["n"] if corpus_stats["n"] else 0.5
    )

    def posterior(level: str, prior: Column, strength: float) -> Column:
        n_others = col(f"{level}_n") - 1
        return (col(f"{level}_total") - text_score + strength * prior) / (
            n_others + strength
        )

    host_quality = posterior(
        "host", corpus_quality, estimate_prior_strength(host_stats, [])
    )
    path_quality = posterior(
        "path", host_quality, estimate_prior_strength(path_stats, ["host"])
    )
    score = _sigmoid(col("log_odds") + _logit(path_quality) - _logit(corpus_quality))
    site_stats = path_stats.selectExpr(
        "host", "path", "n AS path_n", "total AS path_total"
    ).join(host_stats.selectExpr("host", "n AS host_n", "total AS host_total"), "host")
    hot_keys = HotKeys(path_stats, ["host", "path"], size=col("n"))
    return skew_join(
        scored, site_stats, ["host", "path"], "doc_id", hot=hot_keys
    ).select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).alias("kept"),
        "text_score",
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality"),
    )


def estimate_prior_strength(
    group_stats: DataFrame, parent_cols: Sequence[str]
) -> float:
    """Estimate the strength of the parent mean as a prior for its groups, as a pseudo-count.

    This is the within-group variance divided by the variance of the true group means, from an ANOVA
    on `n`, `total` and `squares`. Groups that differ only by chance get the strongest prior.
    """
    n = col("n").cast("double")
    total = col("total")
    explained = F.sum(total * total / n)
    anova_terms = group_stats.groupBy(*parent_cols).agg(
        (F.sum("squares") - explained).alias("within"),
        (F.sum(n) - count("*")).alias("within_freedom"),
        (explained - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (count("*") - 1).alias("between_freedom"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"),
    )
    term_cols = anova_terms.columns[len(parent_cols) :]
    sums = anova_terms.agg(*(F.sum(name).alias(name) for name in term_cols)).first()
    if not sums.within_freedom or not sums.between_freedom:
        return _STRONGEST_PRIOR
    within_variance = sums.within / sums.within_freedom
    between_variance = (
        sums.between - sums.between_freedom * within_variance
    ) / sums.weight
    if between_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(within_variance / between_variance, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )


def _fit_text_log_odds(
    counts: DataFrame, labels: DataFrame, max_examples: int
) -> Column:
    """Fit the text classifier and return its log-odds as a column expression over `counts`."""
    n_words = col("n_words")
    length_features = [scale / (n_words + scale) for scale in (10, 100)]
    features = [*(log1p(ratio) for ratio in text_ratios().values()), *length_features]
    doc_features = counts.select("doc_id", array(*features).alias("features"))
    examples = sample_labelled_examples(doc_features, labels, "quality", max_examples)
    vectors = examples.withColumn("features", array_to_vector("features"))
    model = fit_logistic(vectors, len(features), _L2_PENALTY)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.weights)
    )
    return sum(terms, lit(model.intercept))


def _aggregate_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n", "total", "squares"))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(1 - _MAX_PROBABILITY)), lit(_MAX_PROBABILITY)
    )
    return log(clipped / (1 - clipped))
