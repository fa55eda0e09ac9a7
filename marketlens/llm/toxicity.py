"""Score toxicity with a linear model over character n-grams.

Each n-gram's count is scaled by its naive Bayes log-count ratio before a logistic regression is
fitted (Wang and Manning, "Baselines and bigrams", 2012). This weakens the L2 penalty on
discriminative n-grams, so the model works well with a few hundred examples. Character n-grams
catch inflected and misspelt insults that a word list would miss. Scoring requires no shuffle.

Long texts are scored in overlapping windows of typical document length, so that surrounding text
does not dilute a toxic passage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, log, log1p, udf, when

from marketlens.llm.tasks import map_batches, iter_python_values, limit_arrow_batch_size
from marketlens.llm.training import MAX_EXAMPLES, fit_logistic, sample_labelled_examples
from marketlens.workspace import materialize

NGRAM_LENGTHS = (4, 5, 6)

_HASH_BITS = 23
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# An n-gram is a feature if its counts differ between the classes with p < 0.001 in a G-test.
_MIN_CHI_SQUARED = 10.83

_L2_PENALTY = 1.0

# Features are normalized by the square root of the text length relative to a typical document.
# The smoothing term stops a single n-gram from dominating the score of a very short text.
_TYPICAL_NGRAM_COUNT = 7000
_SMOOTHING_NGRAMS = 500

# Each window is the length of a typical document.
_WINDOW_CHARS = _TYPICAL_NGRAM_COUNT // len(NGRAM_LENGTHS)

# One in a few thousand clean windows is a false positive. Up to this many windows (about 5,000
# words), that is rare enough to use the maximum window score without correction.
_MAX_EFFECTIVE_WINDOWS = 25

# Prior log-odds of toxicity (about 1%), used when there are no training examples.
_UNTRAINED_LOG_ODDS = -4.6


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected n-grams, with their log-count ratios and fitted weights."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_ngrams: int = 100_000,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` documents with a `toxic` label of 0 or 1 in `labels`.

    If only one class is present, every text scores close to that class's label. With no examples,
    every text scores 0.01.
    """
    examples = sample_labelled_examples(
        docs.select("doc_id", "text"), labels, "toxic", max_examples
    )
    if examples.isEmpty():
        return ToxicityModel(
            np.zeros(0, np.int32), np.zeros(0), np.zeros(0), _UNTRAINED_LOG_ODDS
        )
    ngrams, ratios = _compute_log_count_ratios(examples, max_ngrams)
    vectorizer = _NgramVectorizer(ngrams, ratios)

    @udf(returnType=VectorUDT(), useArrow=False)
    def extract_features(text: str | None) -> SparseVector:
        return SparseVector(len(ngrams), *vectorizer.of(text))

    model = fit_logistic(
        examples.withColumn("features", extract_features("text")),
        len(ngrams),
        _L2_PENALTY,
    )
    return ToxicityModel(ngrams, ratios, model.weights, model.intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability that the full `text` is toxic.

    The score is the maximum over the text's windows. False positives accumulate with length, so
    beyond about 5,000 words the odds are capped at the summed window odds per 5,000 words.

    An existing `toxicity` column is overwritten. Null or empty text has no n-grams and gets the
    intercept-only score.
    """
    limit_arrow_batch_size(docs.sparkSession)
    vectorizer = _NgramVectorizer(model.ngrams, model.ratios * model.weights)

    @arrow_udf("double")
    def compute_log_odds(texts: pa.Array) -> pa.Array:
        log_odds = [
            _capped_max_log_odds(vectorizer.window_sums(text))
            for text in iter_python_values(texts)
        ]
        return pa.array(log_odds, pa.float64())

    return docs.withColumn(
        "toxicity", 1 / (1 + exp(-model.intercept - compute_log_odds("text")))
    )


def _capped_max_log_odds(log_odds: np.ndarray) -> float:
    """Return the maximum log-odds, capping the odds at `_MAX_EFFECTIVE_WINDOWS` times the mean."""
    max_log_odds = log_odds.max()
    return max_log_odds + min(
        0.0, math.log(_MAX_EFFECTIVE_WINDOWS * np.exp(log_odds - max_log_odds).mean())
    )


def _compute_log_count_ratios(
    examples: DataFrame, max_ngrams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and log-count ratios of the most discriminative n-grams."""
    counts = materialize(
        map_batches(examples, _count_ngrams, "ngram int, clean int, toxic int")
        .groupBy("ngram")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.zeros(0, np.int32), np.zeros(0)
    clean = col("clean")
    toxic = col("toxic")
    toxic_fraction = total_toxic / (total_clean + total_toxic)

    def g_test_term(observed: Column, expected_fraction: float) -> Column:
        expected = (clean + toxic) * expected_fraction
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = g_test_term(toxic, toxic_fraction) + g_test_term(
        clean, 1 - toxic_fraction
    )
    # Smooth with one pseudocount, split in proportion to the class totals.
    ratio = log1p(toxic / toxic_fraction) - log1p(clean / (1 - toxic_fraction))
    significant_df = counts.filter(g_statistic >= _MIN_CHI_SQUARED).orderBy(
        g_statistic.desc(), "ngram"
    )
    table = (
        significant_df.limit(max_ngrams)
        .select("ngram", ratio.alias("ratio"))
        .toArrow()
        .sort_by("ngram")
    )
    return table["ngram"].to_numpy(), table["ratio"].to_numpy()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum each n-gram's sublinear counts by class (clean or toxic) for one partition."""
    counts = np.zeros((2, 2**_HASH_BITS), np.int32)
    for batch in batches:
        for example in iter_python_values(batch):
            ngrams, term_freqs = _sublinear_counts(
                _hash_ngrams(_normalize_and_pad(example["text"]))
            )
            counts[example["label"]][ngrams] += term_freqs
    observed_ngrams = np.flatnonzero(counts.any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [observed_ngrams, *counts[:, observed_ngrams]],
        names=["ngram", "clean", "toxic"],
    )


def _normalize_and_pad(text: str | None) -> str:
    """Lowercase the text, collapse whitespace and pad both ends with a space."""
    return f" {' '.join((text or '').lower().split())} "


def _sliding_windows(normalized_text: str) -> Iterator[str]:
    """Yield equal-length windows at a half-window stride, aligning the last to the text's end."""
    last_start = max(len(normalized_text) - _WINDOW_CHARS, 0)
    for start in [*range(0, last_start, _WINDOW_CHARS // 2), last_start]:
        yield normalized_text[start : start + _WINDOW_CHARS]


def _hash_ngrams(normalized_text: str) -> np.ndarray:
    """Hash every character n-gram of a normalized text."""
    code_points = np.frombuffer(normalized_text.encode("utf-32-le"), np.uint32)
    rolling_hashes = np.zeros(len(code_points), np.uint64)
    ngram_hashes = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        last_chars = code_points[length - 1 :]
        rolling_hashes = (
            rolling_hashes[: len(last_chars)] + last_chars
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(rolling_hashes)
    return (np.concatenate(ngram_hashes) >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _sublinear_counts(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes and 1 + floor(log2(count)) for each. Integers keep sums exact."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    return unique_hashes, np.frexp(counts)[1]


class _NgramVectorizer:
    """Converts text to length-normalized sublinear counts of `ngrams`, multiplied by `scales`."""

    def __init__(self, ngrams: np.ndarray, scales: np.ndarray):
        self._ngrams = ngrams
        self._scales = scales
        self._is_chosen = None

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of the text's sparse feature vector."""
        return self._of_spaced(_normalize_and_pad(text))

    def window_sums(self, text: str | None) -> np.ndarray:
        """Return the sum of the feature values in each sliding window of the text."""
        return np.array(
            [
                self._of_spaced(window)[1].sum()
                for window in _sliding_windows(_normalize_and_pad(text))
            ]
        )

    def _of_spaced(self, normalized_text: str) -> tuple[np.ndarray, np.ndarray]:
        # The lookup mask is large, so build it lazily in each task instead of serializing it.
        if self._is_chosen is None:
            self._is_chosen = np.zeros(2**_HASH_BITS, bool)
            self._is_chosen[self._ngrams] = True
        hashes = _hash_ngrams(normalized_text)
        matched_ngrams, term_freqs = _sublinear_counts(hashes[self._is_chosen[hashes]])
        indices = np.searchsorted(
            self._ngrams, matched_ngrams.astype(self._ngrams.dtype)
        )
        length_norm = math.sqrt(
            _TYPICAL_NGRAM_COUNT / (len(hashes) + _SMOOTHING_NGRAMS)
        )
        return indices, term_freqs * self._scales[indices] * length_norm
