"""Language identification from averaged subword embeddings (Joulin et al., EACL 2017).

The byte n-grams of each word are hashed into an embedding table. The embeddings are averaged over
the whole text and passed through a linear layer and a softmax. Embeddings and weights are trained
with SGD on a bounded sample. The model's size is fixed by its config, and it is broadcast to score
all rows.

Part of the sample is held out to calibrate the rejection threshold and the softmax temperature, so
that a score is the probability that the prediction is correct.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from runrate.llm.batches import (
    MEGABYTE,
    expand_ranges,
    flat,
    map_texts,
    to_struct_array,
    to_offsets,
)
from runrate.llm.columns import readable, stored, with_outputs
from runrate.llm.words import splitmix64, tokenize_unicode

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_SUBWORD_BYTES = np.array([2, 3, 4])
_WORD_BATCH_SIZE = 10_000
_EXCERPT_WORDS = (2, 4, 8, 16, 32, 64)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for ``train``.

    The sample is roughly balanced across languages and capped at ``max_texts`` distinct texts and
    ``max_bytes`` in total. Texts larger than 1% of ``max_bytes`` are excluded. ``min_score`` is the
    confidence threshold, which is lowered as needed so that the fraction of calibration texts
    rejected is at most ``max_rejected``.
    """

    max_texts: int = 4000
    max_bytes: int = 16 * MEGABYTE
    buckets: int = 1 << 17
    dimensions: int = 16
    steps: int = 20_000
    learning_rate: float = 1.0
    min_score: float = 0.8
    max_rejected: float = 0.002
    seed: int = 0


class LanguageModel(NamedTuple):
    """Model parameters: ``embeddings`` has one row per dimension, ``weights`` one per language."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    threshold: float


def _hash_ngrams(words: pa.Array, buckets: int) -> np.ndarray:
    word_bytes, offsets = flat(words)
    padded = np.insert(word_bytes, np.repeat(offsets, 2)[1:-1], ord(" "))
    sizes = np.diff(offsets) + 2
    windows = np.ndarray(
        len(padded), "<u4", np.append(padded, np.zeros(4, np.uint8)), strides=1
    )
    ngrams = windows[:, None] & ((1 << 8 * _SUBWORD_BYTES) - 1).astype(np.uint32)
    bytes_left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(padded))
    return (
        splitmix64(ngrams[bytes_left[:, None] >= _SUBWORD_BYTES]) % np.uint64(buckets)
    ).astype(np.int32)


def _subword_buckets(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's n-gram bucket ids, including word boundaries, and per-word offsets."""
    starts = range(0, max(len(words), 1), _WORD_BATCH_SIZE)
    hashed = [
        _hash_ngrams(words.slice(start, _WORD_BATCH_SIZE), buckets) for start in starts
    ]
    sizes = pc.binary_length(words).to_numpy() + 2
    counts = sum(np.maximum(sizes - width + 1, 0) for width in _SUBWORD_BYTES)
    return np.concatenate(hashed, dtype=np.int64), to_offsets(counts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return language probabilities, summing each distinct word's embeddings once per chunk."""
    words = tokenize_unicode(texts)
    bucket_ids, bucket_offsets = _subword_buckets(
        words.distinct, model.embeddings.shape[1]
    )
    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    word_ids = words.ids.astype(np.int64)
    starts = words.offsets[nonempty_rows]
    counts = np.add.reduceat(np.diff(bucket_offsets).take(word_ids), starts)
    logits = np.zeros((len(texts), len(model.languages)))
    for embedding, weights in zip(model.embeddings, model.weights.T, strict=True):
        word_sums = np.add.reduceat(embedding.take(bucket_ids), bucket_offsets[:-1])
        logits[nonempty_rows] += np.outer(
            np.add.reduceat(word_sums.take(word_ids), starts) / counts, weights
        )
    return _softmax(logits)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        probabilities = _predict_probabilities(model, texts)[has_letter]
        labels[has_letter], scores[has_letter] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    return to_struct_array(
        lang=pa.array([*model.languages, UNDETERMINED]).take(labels), score=scores
    )


def _sample_training_data(
    docs: DataFrame, config: TrainingConfig, text: str, lang: str
) -> pa.Table:
    """Sample distinct labelled texts, in an order determined only by the data and the seed."""
    labelled = docs.select(
        col(lang).alias("lang"), readable(text).alias("text")
    ).dropna()
    lang_counts = stored(labelled.groupBy("lang").count())
    uniform = pmod(xxhash64(lit(config.seed), "text"), lit(1 << 52)) / (1 << 52)
    candidates = stored(
        labelled.join(lang_counts, "lang")
        .select("lang", "text", (uniform * col("count")).alias("place"))
        .filter(col("place") < config.max_texts / max(lang_counts.count(), 1))
        .filter(octet_length("text") <= config.max_bytes // 100)
        .filter(col("text").rlike(_LETTER_PATTERN))
        .distinct()
    )
    ranked = candidates.select("place", octet_length("text")).orderBy("place")
    sort_keys, lengths = (
        c.to_numpy() for c in ranked.limit(config.max_texts).toArrow().columns
    )
    sample_size = int((np.cumsum(lengths) <= config.max_bytes).sum())
    sampled = candidates.filter(
        col("place") <= float(sort_keys[:sample_size].max(initial=0))
    )
    return sampled.orderBy("place", "lang", "text").limit(sample_size).toArrow()


class _ExcerptSampler:
    """Samples random word spans. Short spans provide hard examples for training and calibration."""

    def __init__(self, texts: pa.Array, buckets: int, rng: np.random.Generator):
        self._random = rng
        self._words = tokenize_unicode(texts)
        self._buckets, offsets = _subword_buckets(self._words.distinct, buckets)
        self._firsts = offsets[:-1]
        self._sizes = np.diff(offsets)

    def draw(self, row: int) -> np.ndarray:
        """Return the subword bucket ids of a random excerpt of the text at ``row``."""
        word_ids = self._words.ids[
            self._words.offsets[row] : self._words.offsets[row + 1]
        ]
        size = min(
            len(word_ids), _EXCERPT_WORDS[self._random.integers(len(_EXCERPT_WORDS))]
        )
        word_ids = word_ids[self._random.integers(len(word_ids) - size + 1) :][:size]
        return self._buckets[
            expand_ranges(self._firsts[word_ids], self._sizes[word_ids])
        ]


def _run_sgd(
    sampler: _ExcerptSampler,
    rows: np.ndarray,
    labels: np.ndarray,
    model: LanguageModel,
    initial_lr: float,
) -> None:
    """Run one in-place SGD step per row on cross-entropy, decaying the learning rate to zero."""
    embeddings = model.embeddings.T
    weights = model.weights
    for row, lr in zip(
        rows, np.linspace(initial_lr, 0, len(rows), dtype=np.float32), strict=True
    ):
        bucket_ids, counts = np.unique(sampler.draw(row), return_counts=True)
        frequencies = (counts / max(counts.sum(), 1)).astype(np.float32)
        vectors = embeddings.take(bucket_ids, axis=0)
        pooled = frequencies @ vectors
        error = _softmax(weights @ pooled)
        error[labels[row]] -= 1
        embeddings[bucket_ids] = vectors - np.outer(frequencies, lr * error @ weights)
        weights -= np.outer(lr * error, pooled)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature minimising cross-entropy. Platt's label smoothing keeps it above zero."""
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    return min(np.geomspace(0.05, 20, 121), key=loss)


def train(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a language classifier on a sample of ``docs``; see ``TrainingConfig`` for the limits.

    Rows with a null language or no letters are dropped, and the sample is deduplicated. Every fifth
    text per language is held out for calibration; if there are too few, the training texts are
    reused. With no usable rows, the model has no languages. Training is deterministic.
    """
    sample = _sample_training_data(docs, config, text, lang)
    rng = np.random.default_rng(config.seed)
    texts = sample["text"].combine_chunks()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    weights = rng.standard_normal((len(languages), config.dimensions), np.float32)
    model = LanguageModel(languages.tolist(), embeddings.T, weights, config.min_score)
    if not model.languages:
        return model

    holdout_by_lang = [
        np.flatnonzero(labels == label)[4::5] for label in range(len(languages))
    ]
    train_rows = np.setdiff1d(
        np.arange(len(texts)), calibration_rows := np.concatenate(holdout_by_lang)
    )
    calibration_rows = calibration_rows if len(calibration_rows) else train_rows
    sampler = _ExcerptSampler(texts, config.buckets, rng)
    sgd_rows = rng.choice(train_rows, config.steps)
    _run_sgd(sampler, sgd_rows, labels, model, config.learning_rate)

    excerpt_rows = np.repeat(calibration_rows, len(_EXCERPT_WORDS))
    excerpt_vectors = (embeddings[sampler.draw(row)] for row in excerpt_rows)
    pooled = np.array(
        [vectors.sum(axis=0) / max(len(vectors), 1) for vectors in excerpt_vectors],
        np.float64,
    )
    scaled_weights = weights / _fit_temperature(
        pooled @ weights.T, labels[excerpt_rows]
    )
    model = model._replace(
        embeddings=np.ascontiguousarray(embeddings.T), weights=scaled_weights
    )
    scores = _predict_probabilities(model, texts.take(calibration_rows)).max(axis=1)
    score_cutoff = np.quantile(scores, config.max_rejected, method="lower")
    return model._replace(threshold=min(config.min_score, float(score_cutoff)))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated ``score``, and a ``rejected`` flag for low scores.

    Predictions use only the text column, without truncation. Texts that are null or have no letters
    are labelled ``und``, scored 0 and rejected, as are all texts if the model has no languages.
    Ties go to the first language in sort order. Identical texts get identical results, and empty
    input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    predictions = map_texts(
        lambda texts: _predict(LanguageModel(*broadcast_model.value), texts),
        "lang string, score double",
        readable(text),
    )
    return with_outputs(
        docs,
        predictions,
        lambda prediction: {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "rejected": (prediction["score"] == 0)
            | (prediction["score"] < model.threshold),
        },
    )
