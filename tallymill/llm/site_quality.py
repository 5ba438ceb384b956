"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. The scores are then pooled by host and by path within the host, since
quality tends to be consistent across a site. A rate based on few documents is shrunk toward its parent level, with the
shrinkage strength estimated from the variance between sites. A document's posterior combines its own evidence with a
leave-one-out prior for its path.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    sqrt,
    try_parse_url,
)

from tallymill.checkpoints import materialize, snapshot
from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.aggregates import total
from tallymill.llm.expressions import logit, sigmoid
from tallymill.llm.fitting import (
    fit_linear,
    deduplicate_labels,
    logistic,
    sample_per_label,
)
from tallymill.llm.text_statistics import text_statistics
from tallymill.operators.skew import hot_keys_from_counts, salted_join

# Bounds on prior strength, as a pseudo-count of documents. At the upper bound, groups do not differ measurably.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e6
# Clamp rates away from 0 and 1, where infinite log-odds would override any evidence.
_MIN_RATE = 1e-6
_N_FEATURES = 9


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on :func:`quality_features`, with the positive rate of its training data."""

    weights: Sequence[float]
    bias: float
    base_rate: float

    def log_odds(self, features: Column) -> Column:
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercased host of a URL without ``www.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: ColumnOrName) -> Column:
    """Extract the first directory of a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def quality_features(counts: Column) -> Column:
    """Build a feature array from :func:`text_statistics`. No feature depends on a language's vocabulary."""
    n_words = counts["n_words"] + 1
    n_chars = counts["word_chars"] + 1
    char_count_fields = [
        "n_symbols",
        "n_capitals",
        "n_digits",
        "n_stops",
        "n_exclamations",
    ]
    return array(
        log(n_words),
        log(n_chars / n_words),
        counts["n_distinct_words"] / n_words,
        counts["n_repeat_words"] / n_words,
        *[sqrt(counts[name] / n_chars) for name in char_count_fields],
    )


def fit_quality_classifier(examples: DataFrame, max_examples: int) -> QualityClassifier:
    """Fit the classifier on up to ``max_examples`` rows of ``(doc_id, features, label)``, sampled by id hash."""
    sample = sample_per_label(materialize(examples), max_examples).toArrow()
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    labels = sample["label"].to_numpy()
    mean = features.sum(axis=0) / max(len(labels), 1)
    # Floor the standard deviation so that standardization does not amplify near-constant features.
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / max(len(labels), 1)).clip(
        min=0.01
    )
    weights, bias = fit_linear((features - mean) / std, labels, logistic, penalty=1.0)
    base_rate = float(labels.sum() + 1) / (len(labels) + 2)
    return QualityClassifier(
        (weights / std).tolist(), bias - float(weights @ (mean / std)), base_rate
    )


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_examples: int = 50_000,
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row of ``(doc_id, text)``, training on ``labels (doc_id, label)`` where 1 means high quality.

    The classifier is fitted on at most ``max_examples`` labelled documents; the priors use all documents.
    Returns ``doc_id``, ``host`` and ``path`` with:

    - ``text_score``: the classifier's probability that the text is high quality.
    - ``host_prior``, ``path_prior``: the smoothed rates of the host's other paths and of the path's other documents.
    - ``score``: the posterior probability, and ``kept``: whether it is at least ``threshold``.

    A null text, host or path is treated as an empty string. Rows with null or duplicate ids are all scored. With no
    labels, every score is 0.5. Other columns are ignored. Long texts are not truncated, and empty input returns no
    rows.
    """
    site_cols = [
        coalesce(as_column(column).cast("string"), lit("")) for column in (host, path)
    ]
    doc_stats = documents.select("doc_id", *site_cols, text_statistics("text")).toDF(
        "doc_id", "host", "path", "counts"
    )
    doc_features = materialize(
        doc_stats.withColumn("features", quality_features(col("counts"))).drop("counts")
    )
    examples = doc_features.select("doc_id", "features").join(
        deduplicate_labels(labels), "doc_id"
    )
    classifier = fit_quality_classifier(examples, max_examples)

    predictions = doc_features.withColumn(
        "log_odds", classifier.log_odds(col("features"))
    ).drop("features")
    with_priors = with_site_priors(
        predictions.withColumn("text_score", sigmoid(col("log_odds")))
    )
    log_likelihood_ratio = col("log_odds") - math.log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    scored = with_priors.withColumn(
        "score", sigmoid(log_likelihood_ratio + logit(col("path_prior")))
    )
    columns = [
        "doc_id",
        "host",
        "path",
        "text_score",
        "host_prior",
        "path_prior",
        "score",
    ]
    return scored.select(*columns, (col("score") >= threshold).alias("kept"))


def with_site_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to a materialized DataFrame of non-null ``(host, path, text_score)``.

    Each level is a beta-binomial model that treats the scores as soft counts. Each prior excludes the group that it
    applies to, so no document is counted twice.
    """
    score = col("text_score")
    path_aggs = [
        count("*").alias("n"),
        F.sum(score).alias("good"),
        F.sum(score * score).alias("squares"),
    ]
    global_metrics = {name: total(name) for name in ("n", "good", "squares")}
    path_stats = snapshot(
        scored.groupBy("host", "path").agg(*path_aggs), **global_metrics
    )
    n, score_sum = col("n"), col("good")
    host_stats = path_stats.rows.groupBy("host").agg(
        F.sum(n).alias("host_n"),
        F.sum(score_sum).alias("host_good"),
        F.sum(score_sum * score_sum / n).alias("fit_by_path"),
        F.sum(F.pow(n, 2)).alias("path_n_squared"),
    )
    host_n = col("host_n")
    host_score_sum = col("host_good")
    host_stats = snapshot(
        host_stats,
        fit_by_path=total("fit_by_path"),
        fit_by_host=total(host_score_sum * host_score_sum / host_n),
        path_n_squared=total("path_n_squared"),
        path_n_in_host=total(col("path_n_squared") / host_n),
        host_n_squared=total(F.pow(host_n, 2)),
    )
    anova = _AnovaSums(
        n_paths=path_stats.count,
        n_hosts=host_stats.count,
        **path_stats.metrics,
        **host_stats.metrics,
    )
    host_strength, path_strength = anova.strengths()

    host_prior = _shrink_to_prior(
        host_score_sum - score_sum,
        host_n - n,
        lit((anova.good + 1) / (anova.n + 2)),
        host_strength,
    )
    site_stats = salted_join(
        path_stats.rows,
        host_stats.rows,
        ["host"],
        hot_keys_from_counts(host_stats.rows, ["host"], "host_n"),
    )
    site_stats = materialize(
        site_stats.select("host", "path", "n", "good", host_prior.alias("host_prior"))
    )
    joined = salted_join(
        scored,
        site_stats,
        ["host", "path"],
        hot_keys_from_counts(site_stats, ["host", "path"], "n"),
    )
    path_prior = _shrink_to_prior(
        score_sum - score, n - 1, col("host_prior"), path_strength
    )
    return joined.withColumn("path_prior", path_prior).drop("n", "good")


def _shrink_to_prior(
    score_sum: Column, n: Column, prior: Column, strength: float
) -> Column:
    rate = (score_sum + strength * prior) / (n + strength)
    return least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))


@dataclass(frozen=True)
class _AnovaSums:
    """Aggregates for a nested analysis of variance (ANOVA): documents within paths within hosts."""

    n: int
    n_paths: int
    n_hosts: int
    good: float
    squares: float
    fit_by_path: float
    fit_by_host: float
    path_n_squared: float
    path_n_in_host: float
    host_n_squared: float

    def strengths(self) -> tuple[float, float]:
        """Estimate the host and path prior strengths, in documents, as within-group over between-group variance."""
        if not self.n:
            return _MAX_STRENGTH, _MAX_STRENGTH
        doc_variance = _mean_square(
            self.squares - self.fit_by_path, self.n - self.n_paths
        )
        path_sum_squares = (
            self.fit_by_path
            - self.fit_by_host
            - (self.n_paths - self.n_hosts) * doc_variance
        )
        path_variance = _mean_square(path_sum_squares, self.n - self.path_n_in_host)
        host_sum_squares = (
            self.fit_by_host - self.good**2 / self.n - (self.n_hosts - 1) * doc_variance
        )
        host_sum_squares -= (
            self.path_n_in_host - self.path_n_squared / self.n
        ) * path_variance
        host_variance = _mean_square(
            host_sum_squares, self.n - self.host_n_squared / self.n
        )
        return _prior_strength(
            doc_variance + path_variance, host_variance
        ), _prior_strength(doc_variance, path_variance)


def _mean_square(sum_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(sum_squares, 0.0) / degrees_of_freedom if degrees_of_freedom > 0.5 else 0.0
    )


def _prior_strength(within_var: float, between_var: float) -> float:
    return (
        min(max(within_var / between_var, _MIN_STRENGTH), _MAX_STRENGTH)
        if between_var
        else _MAX_STRENGTH
    )
