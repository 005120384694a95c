"""Document quality scoring with a Bradley-Terry (1952) model and a quantile threshold.

A document's strength is a linear function of its full-text features, and the probability that one
document is preferred to another is the sigmoid of their strength difference. Strengths are only
meaningful as a ranking, so the good/poor threshold is a quantile of all documents' strengths.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from traitmill.functions.draws import seeded_hash, seeded_uniform
from traitmill.llm.documents import select_id_and_text
from traitmill.llm.ragged import flatten, parent_indices, iter_text_slices, to_binary
from traitmill.llm.sampling import sample_per_class, get_sample_texts
from traitmill.llm.solvers import fit_logistic
from traitmill.llm.words import Words, shingle_sets
from traitmill.operators.ordering import with_position
from traitmill.runtime import materialize
from traitmill.settings import SEED

_WORD_BITS = 6
# Bytes in the same class share a histogram bin. Every other byte gets its own bin.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes([*range(9), *range(14, 32), 127]),
    bytes(range(128, 256)),
)
# Floor for feature scaling, so a feature that is nearly constant in the training sample cannot
# dominate the score of texts where it does vary.
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per text feature."""

    weights: np.ndarray

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, strength)` for every row. Null text is treated as empty (strength 0).

        Null and duplicate ids are preserved, and other columns are ignored.
        """

        @arrow_udf("double")
        def strength_udf(texts: pa.Array) -> pa.Array:
            return pa.array((extract_text_features(texts) * self.weights).sum(axis=1))

        return select_id_and_text(docs).select(
            "doc_id", strength_udf("text").alias("strength")
        )


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    penalty: float = 1e-3,
    seed: int = SEED,
) -> QualityRanker:
    """Fit a ranker on a sample of at most `max_pairs` `(winner, loser)` id pairs.

    Pairs with a null or unknown id are ignored. If no valid pairs remain, all strengths are 0.
    """
    pairs = preferences.select(
        col("winner").cast("long"), col("loser").cast("long")
    ).dropna()
    rand = seeded_uniform(seed, "pair", "winner", "loser")
    pairs = (
        pairs.filter(rand * pairs.count() < 2 * max_pairs)
        .orderBy(rand)
        .limit(max_pairs)
    )
    pairs = materialize(pairs)

    @arrow_udf("binary")
    def features_udf(texts: pa.Array) -> pa.Array:
        matrix = extract_text_features(texts)
        return to_binary(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))

    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features = get_sample_texts(docs, ids).select(
        "doc_id", features_udf("text").alias("features")
    )
    features = features.toArrow().sort_by("doc_id")
    ids = features["doc_id"].to_numpy()
    pair_ids = np.column_stack(pairs.toArrow().columns)
    winners, losers = np.searchsorted(
        ids, pair_ids[np.isin(pair_ids, ids).all(axis=1)]
    ).T
    if not len(winners):
        return QualityRanker(np.zeros(1))
    matrix = (
        flatten(features["features"], np.float32)[0].reshape(len(ids), -1).astype(float)
    )
    scale = np.maximum(matrix.std(axis=0), _MIN_SCALE)
    matrix /= scale
    weights = np.full(len(winners), 1 / len(winners))
    return QualityRanker(
        fit_logistic(matrix[winners] - matrix[losers], weights, penalty) / scale
    )


def classify_by_quantile(
    strengths: DataFrame, poor_share: float, pass_score: float = 0.3
) -> DataFrame:
    """Return `(doc_id, score, predicted)`, predicting 0 for the bottom `poor_share` of rows, else 1.

    The quantile is exact, except that ties spanning the threshold all get 1. `score` increases with
    strength from 0 to 1 and equals `pass_score` at the threshold, so `predicted` is
    `score >= pass_score`.
    """
    if not (0 <= poor_share <= 1 and 0 < pass_score < 1):
        raise ValueError("poor_share and pass_score must lie between 0 and 1")
    ranked = with_position(
        strengths.select("doc_id", "strength"), ["strength", "doc_id"], "rank"
    )
    n_rows = ranked.count()
    n_poor = round(poor_share * n_rows)
    midpoint_df = ranked.filter(col("rank").between(n_poor - 1, n_poor)).agg(
        avg("strength")
    )
    threshold = (midpoint_df.first()[0] or 0.0) + (n_poor == n_rows)
    score = pass_score / (
        pass_score + (1 - pass_score) * exp(threshold - col("strength"))
    )
    predicted = (score >= pass_score).cast("int")
    return ranked.select("doc_id", score.alias("score"), predicted.alias("predicted"))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    poor_share: float | None = None,
    pass_score: float = 0.3,
    max_documents: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Fit a ranker on binary labels (1 = good, 0 = poor) and apply `classify_by_quantile`.

    Samples at most `max_documents` labelled rows, half per class, and pairs each with four rows of
    the opposite class. If `poor_share` is omitted, the fraction of poor documents in the corpus is
    estimated from the sample. Null labels are ignored. If either class is missing, all documents
    get the same score and pass.
    """
    is_good = col(label_col).cast("int") > 0
    targets = labels.select(col("doc_id").cast("long"), is_good.alias("good"))
    sample = materialize(
        sample_per_class(targets.dropna(), "good", ["doc_id"], max_documents, seed)
    )
    ranker = fit_ranker(
        docs, _build_preference_pairs(sample, 4, seed), 4 * max_documents, seed=seed
    )
    strengths = materialize(ranker.strengths(docs))
    if poor_share is None:
        poor_share = (
            _estimate_poor_fraction(strengths, sample) if ranker.weights.any() else 0.0
        )
    return classify_by_quantile(strengths, poor_share, pass_score)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text: byte and word frequencies, length and repetition."""
    byte_bins = np.arange(256)
    for byte_class in _BYTE_CLASSES:
        byte_bins[list(byte_class)] = byte_class[0]
    byte_bins = np.unique(byte_bins, return_inverse=True)[1]
    return np.concatenate(
        [
            _extract_batch_features(batch, byte_bins)
            for batch in iter_text_slices(texts)
        ],
        dtype=np.float32,
    )


def _extract_batch_features(texts: pa.Array, byte_bins: np.ndarray) -> np.ndarray:
    def sqrt_frequencies(
        bin_ids: np.ndarray, lengths: np.ndarray, n_bins: int
    ) -> np.ndarray:
        bin_ids += np.repeat(np.arange(len(lengths)) * n_bins, lengths)
        counts = np.bincount(bin_ids, minlength=len(lengths) * n_bins).reshape(
            -1, n_bins
        )
        return np.sqrt(counts / np.maximum(lengths, 1)[:, None])

    (data, lengths), words = flatten(texts), Words.of(texts)
    hashes, n_words = words.hashes(), words.counts
    repetition_ratios = [
        (np.maximum(n_words - n + 1, n_words > 0) - shingle_sets(hashes, n_words, n)[1])
        / np.maximum(n_words, 1)
        for n in (1, 3)
    ]
    avg_word_bytes = np.bincount(
        parent_indices(n_words), words.sizes, len(texts)
    ) / np.maximum(n_words, 1)
    return np.column_stack(
        [
            sqrt_frequencies(byte_bins[data], lengths, byte_bins.max() + 1),
            sqrt_frequencies(
                (hashes >> 64 - _WORD_BITS).view(np.int64), n_words, 2**_WORD_BITS
            ),
            np.log1p(n_words),
            np.log1p(avg_word_bytes),
            *repetition_ratios,
        ]
    )


def _build_preference_pairs(
    sample: DataFrame, pairs_per_row: int, seed: int
) -> DataFrame:
    """Pair each sampled row with random rows of the opposite class, using an equi-join on rank."""
    counts = dict(sample.groupBy("good").count().collect())
    n_opposite = when(col("good"), counts.get(False, 1)).otherwise(counts.get(True, 1))
    exploded = sample.withColumn("turn", explode(sequence(lit(1), lit(pairs_per_row))))
    partner_keys = exploded.select(
        col("doc_id").alias("asker"),
        (~col("good")).alias("good"),
        (pmod(seeded_hash(seed, "partner", "doc_id", "turn"), n_opposite) + 1).alias(
            "rank"
        ),
    )
    return partner_keys.join(sample, ["good", "rank"]).selectExpr(
        "if(good, doc_id, asker) AS winner", "if(good, asker, doc_id) AS loser"
    )


def _estimate_poor_fraction(strengths: DataFrame, sample: DataFrame) -> float:
    """Return the mean probability of poor quality over all documents, calibrated on the sample."""
    labelled = strengths.join(broadcast(sample), "doc_id").groupBy(
        "good", "rank", "class_rows"
    )
    labelled = labelled.agg(F.min("strength").alias("strength")).toArrow()
    labelled = labelled.sort_by([("good", "ascending"), ("rank", "ascending")])
    y = labelled["good"].to_numpy().astype(int)
    strength = labelled["strength"].to_numpy()
    weights = labelled["class_rows"].to_numpy() / np.bincount(y)[y]
    mean = strength.mean()
    signed_features = (
        np.column_stack([strength - mean, np.ones(len(y))]) * (2 * y - 1)[:, None]
    )
    slope, intercept = fit_logistic(
        signed_features, weights / weights.mean(), 1e-2
    ).tolist()
    odds = exp(slope * (col("strength") - float(mean)) + intercept)
    return strengths.agg(avg(1 / (1 + odds))).first()[0]
