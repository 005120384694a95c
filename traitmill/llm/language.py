"""Language identification with a byte-level bidirectional recurrent network.

The full text is scored in consecutive windows, matching those used in training. The network outputs
per-byte language probabilities, which are averaged over a document's letters. Scoring is a scan
with no shuffle, and apart from a few copies of the text, its memory use is independent of text
length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, pmod, substring

from traitmill.functions.draws import seeded_hash
from traitmill.llm.documents import select_id_and_text, unique_column_name
from traitmill.llm.ragged import (
    flatten,
    lengths_to_offsets,
    parent_indices,
    ranges,
    find_runs,
    iter_text_slices,
)
from traitmill.llm.recurrent import ByteNetwork
from traitmill.llm.sampling import sample_per_class
from traitmill.settings import SEED

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_EXCERPT_BYTES = 16 * _WINDOW_BYTES
_WINDOWS_PER_CALL = 1024
_WINDOWS_PER_STEP = 96
_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `languages` is sorted, and `network` is None if it is empty."""

    languages: Sequence[str]
    network: ByteNetwork | None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, lang_pred, score)` with each row's top language and its probability.

        Predictions use only the text. The result is `und` with score 0 if the text is null or has
        no letters, or if the model has no languages. Ties resolve to the first language. Null and
        duplicate IDs pass through.
        """
        predictions = select_id_and_text(docs).select(
            "doc_id", self.guess(col("text")).alias("guess")
        )
        return predictions.select("doc_id", "guess.*")

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float = 0.4,
        wanted: Sequence[str] | None = None,
    ) -> DataFrame:
        """Filter to rows whose language scores at least `min_score` and is in `wanted`, if given.

        Rows are returned unchanged. The default threshold keeps texts split evenly between two
        languages. A model with no languages cannot score texts, so it keeps every text containing
        a letter unless `wanted` is given.
        """
        if not self.languages and wanted is None:
            return docs.filter(col("text").rlike(_LETTER_PATTERN))
        prediction_col = unique_column_name(docs, "guess")
        language = col(prediction_col)["lang_pred"]
        score = col(prediction_col)["score"]
        is_allowed = (
            language != UNDETERMINED if wanted is None else language.isin(*wanted)
        )
        predictions = docs.withColumn(
            prediction_col, self.guess(col("text").cast("string"))
        )
        return predictions.filter(is_allowed & (score >= min_score)).drop(
            prediction_col
        )

    def guess(self, text: Column) -> Column:
        """Predict the language of a text column as a `(lang_pred, score)` struct."""
        names = pa.array([UNDETERMINED, *self.languages])

        @arrow_udf("lang_pred string, score double")
        def guess_language(texts: pa.Array) -> pa.Array:
            pooled = np.concatenate(
                [self._pool(chunk) for chunk in iter_text_slices(texts)]
            )
            pooled = np.column_stack([np.zeros(len(texts)), pooled])
            fields = [names.take(pooled.argmax(axis=1)), pa.array(pooled.max(axis=1))]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return guess_language(text)

    def label_spans(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, start, length, lang_pred)` per run of bytes with the same prediction.

        A document's spans cover all of its UTF-8 bytes. Null and empty texts produce no spans.
        """
        names = pa.array(self.languages or [UNDETERMINED])

        def predict_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offset = 0
                for texts in iter_text_slices(batch["text"]):
                    row, start, length, label = self._spans(texts)
                    columns = [
                        batch["doc_id"].take(offset + row),
                        start,
                        length,
                        names.take(label),
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "length", "lang_pred"]
                    )
                    offset += len(texts)

        schema = "doc_id long, start long, length long, lang_pred string"
        return select_id_and_text(docs).mapInArrow(predict_spans, schema)

    def _label(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(windows) if self.languages else 0, _WINDOWS_PER_CALL):
            batch_slice = slice(start, start + _WINDOWS_PER_CALL)
            yield batch_slice, self.network.probabilities(windows[batch_slice])

    def _pool(self, texts: pa.Array) -> np.ndarray:
        """Return mean-pooled language probabilities per text, or zeros if it has no letters."""
        windows, text_indices, _ = _extract_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for batch_slice, probabilities in self._label(windows):
            probabilities *= np.ascontiguousarray(
                _letter_mask(windows[batch_slice]).T, np.float32
            )[:, None]
            np.add.at(totals, text_indices[batch_slice], probabilities.sum(axis=0).T)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        totals[~has_letter.to_numpy(zero_copy_only=False)] = 0
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-30)

    def _spans(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        windows, text_indices, valid_mask = _extract_windows(texts)
        labels = np.zeros(windows.shape, np.int64)
        for batch_slice, probabilities in self._label(windows):
            labels[batch_slice] = probabilities.argmax(axis=1).T
        labels = labels[valid_mask]
        rows = np.repeat(text_indices, valid_mask.sum(axis=1))
        starts, lengths = find_runs(rows * (len(self.languages) + 1) + labels)
        text_starts = lengths_to_offsets(np.bincount(rows))
        return rows[starts], starts - text_starts[rows[starts]], lengths, labels[starts]


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8000,
    n_units: int = 12,
    n_steps: int = 300,
    seed: int = SEED,
) -> LanguageModel:
    """Train on `(doc_id, text, lang)` rows, skipping those with a null language or no letters.

    Samples at most `max_documents` rows, balanced by language, and takes one kilobyte from a random
    offset in each. Runs `n_steps` of Adam on batches that sample languages uniformly. The result is
    independent of partitioning. Increase `n_units` and `n_steps` when there are many languages.
    """
    encoded = col("text").cast("string").cast("binary")
    n_offsets = greatest(F.length(encoded) - _EXCERPT_BYTES + 1, lit(1))
    start = pmod(seeded_hash(seed, "excerpt", "doc_id"), n_offsets).cast("int") + 1
    excerpts = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        substring(encoded, start, _EXCERPT_BYTES).alias("excerpt"),
    )
    excerpts = excerpts.filter(col("excerpt").cast("string").rlike(_LETTER_PATTERN))
    sample = sample_per_class(
        excerpts, "lang", ["excerpt"], max_documents, seed
    ).toArrow()
    if not len(sample):
        return LanguageModel([], None)
    languages = sorted(set(sample["lang"].to_pylist()))
    windows, text_indices, _ = _extract_windows(sample["excerpt"])
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[text_indices]
    return LanguageModel(languages, _train(windows, labels, n_units, n_steps, seed))


def _train(
    windows: np.ndarray, labels: np.ndarray, n_units: int, n_steps: int, seed: int
) -> ByteNetwork:
    rng = np.random.default_rng(seed)
    by_class = np.argsort(labels, kind="stable")
    counts = np.bincount(labels)
    network = ByteNetwork.random(len(counts), n_units, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        classes = rng.integers(len(counts), size=_WINDOWS_PER_STEP)
        batch = windows[
            by_class[
                lengths_to_offsets(counts)[classes] + rng.integers(counts[classes])
            ]
        ]
        weights = _letter_mask(batch).astype(np.float32)
        _, grads = network.loss_and_gradient(
            batch, classes, weights / max(1, weights.sum())
        )
        learning_rate = 0.03 * min(1, 2 * (1 - (step - 1) / n_steps))
        learning_rate *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _extract_windows(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return lowercased, space-padded windows, their text indices and a non-padding byte mask."""
    data, lengths = flatten(texts)
    counts = -(-lengths // _WINDOW_BYTES)
    text_indices = parent_indices(counts)
    window_lengths = np.minimum(
        lengths[text_indices] - ranges(0, counts) * _WINDOW_BYTES, _WINDOW_BYTES
    )
    valid_mask = (
        np.arange(_WINDOW_BYTES, dtype=np.uint8)
        < window_lengths.astype(np.uint8)[:, None]
    )
    windows = np.full(valid_mask.shape, ord(" "), np.uint8)
    windows[valid_mask] = data + (data - ord("A") < 26) * np.uint8(32)
    return windows, text_indices, valid_mask


def _letter_mask(windows: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that can be part of a letter (a-z or non-ASCII)."""
    return (windows - ord("a") < 26) | (windows > 127)
