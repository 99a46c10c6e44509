"""Score document quality with heuristic rules and a calibrated logistic regression over hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from tillhouse.llm.batches import (
    Columns,
    append_derived_columns,
    map_batches,
    python_values,
)
from tillhouse.llm.frames import quoted
from tillhouse.llm.logistic import SparseRows, fit_platt_scaling, fit_logistic, sigmoid
from tillhouse.llm.words import TokenizedTexts, exact_keys, hashed_keys

FEATURE_BITS = 17
CHAR_NGRAM_SIZES = (2, 4)
# Character n-gram counts are normalized per this many characters, giving them about the same weight as words.
CHARACTERS_PER_WORD = 8
# Every fifth row of each class is held out from training and used for calibration.
CALIBRATION_EVERY = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality_probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Fixed filter thresholds, so a document's result doesn't depend on the rest of the corpus."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression weights per n-gram hash bucket, with calibration already applied."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return sigmoid(HashedNgrams(tokens).dot(self.weights) + self.intercept)


class HashedNgrams:
    """Feature-hashed relative frequencies of word unigrams, word bigrams and within-word character n-grams."""

    def __init__(self, tokens: TokenizedTexts):
        self._words = tokens
        hashes = tokens.entry_hashes()
        starts, bigram_ids = tokens.windows(2)
        self._word_owner = np.concatenate([tokens.owner, tokens.owner[starts]])
        self._word_bucket = _bucket_indices(
            np.concatenate(
                [hashes[tokens.ids], hashed_keys([hashes[ids] for ids in bigram_ids])]
            )
        )

        # Hash character n-grams once per distinct word, padded with a space on each side.
        lengths = pc.utf8_length(tokens.vocabulary).to_numpy() + 2
        padded = "".join(f" {word} " for word in python_values(tokens.vocabulary))
        code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        vocab_ids = np.repeat(np.arange(len(lengths)), lengths)
        ngram_starts = [
            np.flatnonzero(vocab_ids[: 1 - size] == vocab_ids[size - 1 :])
            for size in CHAR_NGRAM_SIZES
        ]
        ngrams = [
            [code_points[pos + i] for i in range(size)]
            for size, pos in zip(CHAR_NGRAM_SIZES, ngram_starts)
        ]
        self._gram_entry = vocab_ids[np.concatenate(ngram_starts)]
        self._gram_bucket = _bucket_indices(
            np.concatenate([hashed_keys(columns) for columns in ngrams])
        )

        self._word_share = 1 / np.maximum(tokens.counts, 1)
        self._gram_share = CHARACTERS_PER_WORD / np.maximum(tokens.total(lengths), 1)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's feature vector with ``weights``."""
        word_scores = np.bincount(
            self._word_owner, weights[self._word_bucket], len(self._word_share)
        )
        char_scores = np.bincount(
            self._gram_entry, weights[self._gram_bucket], len(self._words.vocabulary)
        )
        return (
            word_scores * self._word_share
            + self._words.total(char_scores) * self._gram_share
        )

    def of_single_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse feature vector (buckets, values) of a single-text batch. Bucket 0 is always included."""
        counts = np.bincount(self._words.ids, minlength=len(self._words.vocabulary))
        values = [
            [0],
            np.repeat(self._word_share, len(self._word_bucket)),
            counts[self._gram_entry] * self._gram_share,
        ]
        buckets, inverse = np.unique(
            np.concatenate([[0], self._word_bucket, self._gram_bucket]),
            return_inverse=True,
        )
        return buckets.astype(np.int32), np.bincount(
            inverse, np.concatenate(values)
        ).astype(np.float32)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 3000,
    penalty: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Train the model on at most ``max_rows`` labeled documents, sampled by id hash.

    Features are extracted from the full texts on the executors, and only the features are collected.
    Label 1 is high quality and 0 is low quality; rows with any other label or a null id are dropped, and
    conflicting labels resolve to 0. If either class is missing, the returned model accepts every document.
    """
    labeled = labels.select(
        quoted(id_column).alias("id"), quoted(label_column).cast("int").alias("label")
    )
    labeled = (
        labeled.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sample = broadcast(labeled.orderBy(xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(
        quoted(id_column).alias("id"), quoted(text_column).alias("text")
    ).join(sample, "id")
    examples = texts.select(xxhash64("id").alias("draw"), "label", "text")
    features = map_batches(
        examples,
        _extract_features,
        "draw long, label int, buckets array<int>, shares array<float>",
    )
    return _fit_model(features.toArrow().sort_by("draw"), penalty)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add full-text statistics, ``base_failed``, ``quality_probability`` and the ``kept`` flag.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    A text fails the base rules if it has too few words (including null and empty texts) or too many
    repeated words. It is kept if it passes the base rules and meets the probability threshold.
    Rows are scored independently without a shuffle, so null or duplicate ids are allowed.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> Columns:
        tokens = TokenizedTexts(texts)
        word_chars = tokens.total(pc.utf8_length(tokens.vocabulary).to_numpy()).astype(
            np.int64
        )
        n_symbols = tokens.total(
            pc.count_substring_regex(tokens.vocabulary, SYMBOL_PATTERN).to_numpy()
        ).astype(np.int64)
        n_dup_lines = [
            _count_duplicate_lines(text)
            for text in python_values(texts.cast(pa.binary()))
        ]
        n_repeated = _count_repeated_words(tokens)
        failed = (tokens.counts < thresholds.min_words) | (
            100 * n_repeated > thresholds.max_repeat_percent * tokens.counts
        )
        probability = broadcast_model.value.probabilities(tokens)
        passed = ~failed & (probability >= thresholds.min_probability)
        return [
            tokens.counts,
            word_chars,
            n_symbols,
            n_dup_lines,
            n_repeated,
            failed,
            passed,
            probability,
        ]

    return append_derived_columns(docs, text_column, score_batch, _RESULT_SCHEMA)


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        texts = batch["text"].fill_null("")
        vectors = [
            HashedNgrams(TokenizedTexts(texts.slice(row, 1))).of_single_text()
            for row in range(len(batch))
        ]
        yield [
            batch["draw"],
            batch["label"],
            [buckets for buckets, _ in vectors],
            [values for _, values in vectors],
        ]


def _fit_model(sample: pa.Table, penalty: float) -> QualityModel:
    labels = sample["label"].to_numpy() == 1
    if labels.all() or not labels.any():
        return QualityModel(np.zeros(1 << FEATURE_BITS), np.inf)
    flat_columns = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("buckets", "shares")
    )
    features = SparseRows(
        pc.list_value_length(sample["buckets"]).to_numpy(), *flat_columns
    )
    held_out = (
        np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % CALIBRATION_EVERY == 0
    )
    weights, intercept = fit_logistic(
        features.subset(~held_out), labels[~held_out], 1 << FEATURE_BITS, penalty
    )
    slope, offset = 1.0, 0.0
    if len(set(labels[held_out])) == 2:
        slope, offset = fit_platt_scaling(
            features.subset(held_out).dot(weights) + intercept, labels[held_out]
        )
    return QualityModel(slope * weights, slope * intercept + offset)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(tokens: TokenizedTexts, ngram_size: int = 3) -> np.ndarray:
    starts, columns = tokens.windows(ngram_size)
    _, inverse, counts = np.unique(
        exact_keys([tokens.owner[starts], *columns]),
        return_inverse=True,
        return_counts=True,
    )
    is_repeated = np.zeros(len(tokens.ids), bool)
    is_repeated[np.add.outer(starts[counts[inverse] > 1], np.arange(ngram_size))] = True
    return np.bincount(tokens.owner[is_repeated], minlength=len(tokens.counts))
