"""Score document quality from text features and site-level statistics.

A classifier scores each text independently. The scores are then averaged by host and by path
within the host, and each average is shrunk towards its parent level (empirical Bayes). Shrinkage
is stronger for small groups and when the variance between sites is low. The path-level estimate
replaces the corpus-wide prior in each document's odds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from lapsewise.llm.arrays import MB, bounded_batches, to_utf8_bytes
from lapsewise.llm.tables import materialize, materialize_with_metrics, select_texts
from lapsewise.operators.columns import require_columns

MAX_TRAINING_ROWS = 100_000

_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t",
    "line_breaks": b"\n",
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "separators": b"|/\\_=-",
    "symbols": b"#$%&*+<>@[]^`{}~",
}
_IN_CLASS = np.float64(
    [[byte in chars for byte in range(256)] for chars in _BYTE_CLASSES.values()]
)

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_length",
    "log_line_length",
    "repeated_words",
    "repeated_lines",
    "brevity",
)


def text_features(text: bytes) -> list[float]:
    """Compute ``FEATURES`` for a complete UTF-8 text. No feature depends on a word list."""
    words, lines = text.split(), text.splitlines()
    n_bytes, n_words, n_lines = (max(len(items), 1) for items in (text, words, lines))
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *np.sqrt(_IN_CLASS @ histogram / n_bytes).tolist(),
        math.log(n_words),
        math.log(n_bytes / n_words),
        math.log(n_bytes / n_lines),
        1 - math.log1p(len(set(words))) / math.log1p(n_words),
        1 - len(set(lines)) / n_lines,
        1 / math.sqrt(n_words),
    ]


def url_host(url: Column) -> Column:
    """Return a URL's lowercase host without the ``www.`` prefix, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory in a URL's path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def _logit(probability: Column) -> Column:
    clipped = least(greatest(probability, lit(1e-9)), lit(1 - 1e-9))
    return log(clipped) - log1p(-clipped)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_log_odds(features_df: DataFrame, labels: DataFrame, max_rows: int) -> Column:
    """Fit a logistic regression and return its log-odds as an expression over ``features``."""
    require_columns(labels, ["doc_id", "quality"], "The table of labels")
    labels = labels.select("doc_id", col("quality").cast("double").alias("label"))
    labelled_df, n_labelled = materialize_with_metrics(
        features_df.select("doc_id", "features")
        .join(labels.where(col("label").isin(0, 1)).distinct(), "doc_id")
        .distinct(),
        count("*"),
    )
    # Prefilter to about twice the sample size to keep the exact sort and limit cheap.
    sample_key = pmod(xxhash64("doc_id"), lit(max(n_labelled, 1)))
    training_df, n_rows, n_positive = materialize_with_metrics(
        labelled_df.where(sample_key < 2 * max_rows)
        .orderBy(sample_key, "doc_id", "label", "features")
        .limit(max_rows)
        .select(array_to_vector("features").alias("features"), "label"),
        count("*"),
        F.sum("label"),
    )
    if n_positive in (0, n_rows):
        return lit(math.log((n_positive + 1) / (n_rows - n_positive + 1)))
    model = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4).fit(training_df)
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))


@dataclass(frozen=True)
class SitePrior:
    """The global mean score and the host and path prior strengths, as document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def _estimate_prior_strength(
    within: float, within_df: int, between: float, between_df: int, size: float
) -> float:
    """Estimate the ratio of within-group to between-group variance by the method of moments."""
    if within_df <= 0 or between_df <= 0:
        return math.inf
    within_variance = max(within, 0) / within_df
    between_variance = (between - between_df * within_variance) / size
    return (
        max(within_variance / between_variance, 1.0)
        if between_variance > 1e-12
        else math.inf
    )


def _estimate_prior(host_stats: DataFrame) -> SitePrior:
    """Estimate the site prior with a nested ANOVA computed from a single row of aggregates."""
    sums = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_n) AS n",
        "sum(host_total) AS total",
        "sum(squares) AS squares",
        "sum(path_squares) AS path_squares",
        "sum(pow(host_total, 2) / host_n) AS host_squares",
        "sum(host_n) - sum(pow(host_n, 2)) / sum(host_n) AS host_size",
        "sum(host_n - path_n_squares / host_n) AS path_size",
    ).first()
    if not sums.hosts:
        return SitePrior(0.5, math.inf, math.inf)
    return SitePrior(
        mean=sums.total / sums.n,
        host_strength=_estimate_prior_strength(
            within=sums.squares - sums.host_squares,
            within_df=sums.n - sums.hosts,
            between=sums.host_squares - sums.total**2 / sums.n,
            between_df=sums.hosts - 1,
            size=sums.host_size,
        ),
        path_strength=_estimate_prior_strength(
            within=sums.squares - sums.path_squares,
            within_df=sums.n - sums.paths,
            between=sums.path_squares - sums.host_squares,
            between_df=sums.paths - sums.hosts,
            size=sums.path_size,
        ),
    )


def _leave_one_out_posterior_mean(level: str, prior: Column, strength: float) -> Column:
    """Return a site's posterior mean, excluding the current document to avoid double counting."""
    n = col(f"{level}_n") - 1
    total = col(f"{level}_total") - col("text_score")
    return coalesce(prior + (total - n * prior) / (n + strength), prior)


def pool_by_site(scored_df: DataFrame) -> DataFrame:
    """Pool each ``text_score`` with the scores from the same ``host`` and ``path``.

    Returns ``doc_id``, those three columns, ``host_score``, ``path_score`` and the final ``score``.
    A document with a null path falls back to its host's estimate, and one with a null host keeps
    its text score. Rows without a text score are dropped. Site totals use partial aggregation, and
    adaptive query execution handles skew from very large sites when the totals are joined back.
    """
    input_columns = ["doc_id", "host", "path", "text_score"]
    scored_df = scored_df.select(*input_columns).dropna(subset="text_score")
    path_stats = materialize(
        scored_df.where(col("host").isNotNull())
        .groupBy("host", "path")
        .agg(
            count("*").alias("path_n"),
            F.sum("text_score").alias("path_total"),
            F.sum(col("text_score") ** 2).alias("squares"),
        )
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            count("*").alias("paths"),
            F.sum("path_n").alias("host_n"),
            F.sum("path_total").alias("host_total"),
            F.sum("squares").alias("squares"),
            F.sum(col("path_total") ** 2 / col("path_n")).alias("path_squares"),
            F.sum(col("path_n") ** 2).alias("path_n_squares"),
        )
    )
    prior = _estimate_prior(host_stats)
    site_log_odds_ratio = _logit(col("path_score")) - _logit(lit(prior.mean))
    return (
        scored_df.join(host_stats, "host", "left")
        .join(path_stats, ["host", "path"], "left")
        .withColumn(
            "host_score",
            _leave_one_out_posterior_mean("host", lit(prior.mean), prior.host_strength),
        )
        .withColumn(
            "path_score",
            _leave_one_out_posterior_mean(
                "path", col("host_score"), prior.path_strength
            ),
        )
        .withColumn("score", _sigmoid(_logit(col("text_score")) + site_log_odds_ratio))
        .select(*input_columns, "host_score", "path_score", "score")
    )


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return the :func:`pool_by_site` columns and ``keep`` (``score >= threshold``) for each row.

    ``host`` and ``path`` are expressions over ``documents``, such as :func:`url_host` and
    :func:`url_section`. ``labels`` must have ``doc_id`` and ``quality``; labels other than 0 and 1
    are ignored. The classifier is trained on at most ``max_training_rows`` distinct labelled rows,
    sampled by a hash of ``doc_id``, while the site statistics cover every document. If either class
    has no examples, every text score is the smoothed positive rate. Duplicate rows are scored and
    counted separately.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 8 * MB):
            features = pa.array(
                [text_features(text) for text in to_utf8_bytes(batch["text"])]
            )
            yield batch.drop_columns("text").append_column("features", features)

    site_columns = host.cast("string").alias("host"), path.cast("string").alias("path")
    schema = "doc_id long, host string, path string, features array<double>"
    features_df = materialize(
        select_texts(documents, *site_columns).mapInArrow(extract_features, schema)
    )
    text_score = _sigmoid(_fit_log_odds(features_df, labels, max_training_rows))
    scores = pool_by_site(features_df.withColumn("text_score", text_score))
    return scores.withColumn("keep", col("score") >= threshold)
