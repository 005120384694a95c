"""Score toxicity severity with cumulative-link ordinal regression (McCullagh, 1980).

Features are hashed indicators of whether a word or word prefix occurs at least once, twice or three
times in a text. A single weight vector produces a score, and the probability that the grade exceeds
k is the logistic function of the score minus the k-th ordered threshold. Weights are sparse and
non-negative, so no amount of harmless text can offset abusive content.

In a large vocabulary, some rare words occur only in abusive texts by chance. Each weight's L1
penalty therefore decreases with the evidence for its feature, relative to the evidence expected by
chance (the adaptive lasso; Zou, 2006).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    log,
    when,
    xxhash64,
)

from traitmill.llm.documents import (
    repartition_for_compute,
    select_id_and_text,
    text_bytes,
)
from traitmill.llm.ragged import (
    concat_parts,
    parent_indices,
    ranges,
    iter_text_slices,
    to_lists,
)
from traitmill.llm.sampling import sample_per_class, get_sample_texts
from traitmill.llm.solvers import Objective, logistic, minimize_with_lower_bounds
from traitmill.llm.words import Words, mix64, term_counts
from traitmill.runtime import materialize, materialize_with_metrics
from traitmill.settings import SEED

_TERM_BITS = 24
_PREFIX_BYTES = (4, 5, 6, 7, 8)
# A term yields one feature per occurrence in a text, up to this limit.
_USES = 3
# Minimum likelihood-ratio statistic for selecting a feature, equivalent to three standard errors.
_MIN_LIKELIHOOD_RATIO = 9.0
_INITIAL_WORKING_SET_SIZE = 64


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending grades, their thresholds, and features with nonzero weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each row and return `(doc_id, severity, grade, toxic)`.

        `severity` is the expected grade, `grade` is the median grade, and `toxic` is `grade > 0`.
        A null or empty text has no features and gets the model's minimum severity. Null and
        duplicate ids pass through, and other columns are ignored.
        """

        @arrow_udf("severity double, grade int")
        def score_texts(texts: pa.Array) -> pa.Array:
            feature_indices, sizes = _extract_distinct_features(texts, self.features)
            scores = np.bincount(
                parent_indices(sizes), self.weights[feature_indices], len(texts)
            )
            prob_above = logistic(scores[:, None] - self.thresholds)
            severity = self.grades[0] + prob_above @ np.diff(self.grades)
            grade = self.grades[(prob_above >= 0.5).sum(axis=1)].astype(np.int32)
            return pa.StructArray.from_arrays([severity, grade], ["severity", "grade"])

        scored = select_id_and_text(docs).select(
            "doc_id", score_texts("text").alias("rating")
        )
        return scored.select("doc_id", "rating.*").withColumn("toxic", col("grade") > 0)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    max_documents: int = 20_000,
    max_features: int = 5_000,
    penalty: float = 0.5,
    seed: int = SEED,
) -> SeverityModel:
    """Fit a model on the documents that have an integer grade in `labels`, where 0 is harmless.

    Training uses at most `max_documents` labelled rows, sampled equally across grades and then
    deduplicated. Spark counts all their features and selects the `max_features` most informative;
    only those are collected. `penalty` is the L1 penalty, in log-likelihood per unit of weight, for
    a feature whose evidence equals the maximum expected by chance. Rows with a null grade or id are
    ignored. With a single grade the model always predicts that grade, and with none it predicts 0.
    """
    graded = labels.select(
        col("doc_id").cast("long"), col(grade).cast("int").alias("grade")
    )
    sample = sample_per_class(graded.dropna(), "grade", ["doc_id"], max_documents, seed)
    sample = materialize(sample.select("doc_id", "grade"))
    rows = (
        get_sample_texts(docs, sample)
        .join(broadcast(sample), "doc_id")
        .select("grade", "text")
    )
    # Longer texts have more features, so the baseline grade also considers a length-weighted mean.
    length_weighted_mean = F.sum(col("grade") * (text_bytes() + 1.0)) / F.sum(
        text_bytes() + 1.0
    )
    rows, grade_stats = materialize_with_metrics(
        repartition_for_compute(rows.distinct(), "text"),
        lowest=F.min("grade"),
        usual=greatest(avg("grade"), length_weighted_mean),
        highest=F.max("grade"),
    )
    if grade_stats["lowest"] == grade_stats["highest"]:
        empty = np.empty(0)
        return SeverityModel(
            np.array([grade_stats["lowest"] or 0]), empty, empty, empty
        )
    features, evidence = _select_features(rows, max_features, **grade_stats)

    @arrow_udf("array<long>")
    def extract_feature_indices(texts: pa.Array) -> pa.Array:
        return to_lists(*_extract_distinct_features(texts, features))

    sort_key = xxhash64("text").alias("key")
    table = rows.select(
        sort_key, "grade", extract_feature_indices("text").alias("columns")
    )
    table = table.toArrow().sort_by([("key", "ascending"), ("grade", "ascending")])
    grades, levels = np.unique(table["grade"].to_numpy(), return_inverse=True)
    feature_indices = table["columns"].combine_chunks()
    row_indices = parent_indices(feature_indices.value_lengths().to_numpy())
    params = _fit(
        row_indices, feature_indices.flatten().to_numpy(), levels, penalty / evidence
    )
    weights, threshold_deltas = np.split(params, [len(features)])
    return SeverityModel(
        grades, threshold_deltas.cumsum(), features[weights > 0], weights[weights > 0]
    )


def _hash_words_and_prefixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every word and word prefix."""
    words = Words.of(texts, drop_punctuation=True)
    row_indices = parent_indices(words.counts)
    parts = [(words.hashes(), row_indices)]
    for n_bytes in _PREFIX_BYTES:
        is_longer = words.sizes > n_bytes
        parts.append((mix64(words.heads(n_bytes)[is_longer]), row_indices[is_longer]))
    return tuple(concat_parts(parts))


def _extract_distinct_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct features and feature count.

    Given a sorted `vocabulary`, drop unknown features and return vocabulary indices instead.
    """
    is_allowed_term = np.full(2**_TERM_BITS, vocabulary is None)
    if vocabulary is not None:
        is_allowed_term[vocabulary.astype(np.int64) // _USES] = True

    def extract_from_slice(text_slice: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, row_indices = _hash_words_and_prefixes(text_slice)
        mask = is_allowed_term[(hashes >> 64 - _TERM_BITS).view(np.int64)]
        row_indices, terms, counts = term_counts(
            hashes[mask], row_indices[mask], _TERM_BITS
        )
        capped_counts = np.minimum(counts, _USES)
        row_indices = np.repeat(row_indices, capped_counts)
        features = ranges(terms * _USES, capped_counts)
        if vocabulary is not None:
            is_known = np.isin(features, vocabulary)
            row_indices = row_indices[is_known]
            features = np.searchsorted(vocabulary, features[is_known])
        return features, np.bincount(row_indices, minlength=len(text_slice))

    return concat_parts(map(extract_from_slice, iter_text_slices(texts)))


def _select_features(
    rows: DataFrame, max_features: int, lowest: int, usual: float, highest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most significantly associated with higher grades, and their evidence.

    Evidence is a likelihood-ratio statistic on grades scaled to [0, 1], divided by the maximum
    expected by chance among the same number of uninformative features.
    """

    @arrow_udf("array<long>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(*_extract_distinct_features(texts))

    def relative_entropy(p: Column, q: float) -> Column:
        return when(p > 0, p * log(p / q)).otherwise(0.0)

    observed, expected = (
        (mean - lowest) / (highest - lowest) for mean in (col("mean"), usual)
    )
    evidence = (
        2
        * col("n")
        * (
            relative_entropy(observed, expected)
            + relative_entropy(1 - observed, 1 - expected)
        )
    )
    features = rows.select("grade", explode(extract_features("text")).alias("feature"))
    features = features.groupBy("feature").agg(
        avg("grade").alias("mean"), count("*").alias("n")
    )
    features = features.filter("n > 1").withColumn(
        "evidence", when(observed > expected, evidence)
    )
    features, metrics = materialize_with_metrics(
        features.select("feature", "evidence"), n=count("*")
    )
    significant = features.filter(col("evidence") >= _MIN_LIKELIHOOD_RATIO)
    top_features = (
        significant.orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )
    expected_null_max = 2 * math.log(max(metrics["n"], 2))
    return (
        top_features["feature"].to_numpy(),
        top_features["evidence"].to_numpy() / expected_null_max,
    )


def _build_objective(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    levels: np.ndarray,
    penalties: np.ndarray,
) -> Objective:
    """Build the penalized loss over the weights, first threshold and later threshold deltas."""
    n_rows, n_features = len(levels), len(penalties)

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, threshold_deltas = np.split(params, [n_features])
        scores = np.bincount(row_indices, weights[feature_indices], n_rows)
        thresholds = np.concatenate([[-np.inf], threshold_deltas.cumsum(), [np.inf]])
        prob_at_least = logistic(scores - thresholds[levels])
        prob_above = logistic(scores - thresholds[levels + 1])
        likelihoods = np.maximum(prob_at_least - prob_above, 1e-300)
        lower_grad = prob_at_least * (1 - prob_at_least) / likelihoods
        upper_grad = prob_above * (1 - prob_above) / likelihoods
        threshold_grad = (
            np.bincount(levels, lower_grad)[1:] - np.bincount(levels, upper_grad)[:-1]
        )
        weight_grad = (
            np.bincount(
                feature_indices, (upper_grad - lower_grad)[row_indices], n_features
            )
            + penalties
        )
        loss = penalties @ weights - np.log(likelihoods).sum()
        return loss, np.concatenate([weight_grad, threshold_grad[::-1].cumsum()[::-1]])

    return compute_loss_and_gradient


def _fit(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    levels: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the parameters that minimize the loss from `_build_objective`.

    The solution is sparse, so the solver only optimizes a working set of features. The set doubles,
    adding the steepest gradients first, until no feature outside it could reduce the loss.
    """
    n_features = len(penalties)
    n_thresholds = levels.max()
    lower_bounds = np.concatenate(
        [np.zeros(n_features), [-np.inf], np.full(n_thresholds - 1, 1e-3)]
    )
    params = np.concatenate([np.zeros(n_features), np.ones(n_thresholds)])
    hessian_diag = (
        np.append(
            np.bincount(feature_indices, minlength=n_features),
            [len(levels)] * n_thresholds,
        )
        + 1.0
    )
    full_objective = _build_objective(row_indices, feature_indices, levels, penalties)
    in_working_set = np.arange(len(params)) >= n_features
    while True:
        working_set = np.flatnonzero(in_working_set)
        index_map = in_working_set.cumsum() - 1
        mask = in_working_set[feature_indices]
        working_objective = _build_objective(
            row_indices[mask],
            index_map[feature_indices[mask]],
            levels,
            penalties[working_set[:-n_thresholds]],
        )
        params[working_set] = minimize_with_lower_bounds(
            working_objective,
            params[working_set],
            lower_bounds[working_set],
            hessian_diag[working_set],
        )
        scaled_gradient = full_objective(params)[1] / np.sqrt(hessian_diag)
        candidates = np.flatnonzero(~in_working_set & (scaled_gradient < 0))
        if not len(candidates):
            return params
        ranked_candidates = candidates[
            np.argsort(scaled_gradient[candidates], kind="stable")
        ]
        in_working_set[
            ranked_candidates[: max(len(working_set), _INITIAL_WORKING_SET_SIZE)]
        ] = True
