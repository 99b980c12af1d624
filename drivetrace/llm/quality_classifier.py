"""A supervised quality classifier on subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. A document is represented by the
mean of its embeddings, and a softmax layer maps that mean to the probabilities of label 0 and label 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivetrace.llm.batches import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    byte_lengths,
    iter_chunk_slices,
    hash_strings,
    concat_bytes,
    segment_ids,
    mix64,
    segment_sums,
    split_words,
)
from drivetrace.llm.columns import null_to_empty
from drivetrace.sources.workspace import materialize

DEFAULT_SCORE_THRESHOLD = 0.7


@dataclass(frozen=True)
class ClassifierSettings:
    """Model hyperparameters and training limits.

    Attributes:
        hash_bits: The embedding table has `2 ** hash_bits` rows.
        char_ngrams: Character n-gram lengths, including the word boundary markers.
        max_documents, max_bytes: Limits on the training sample. A single task holds the sample and needs about ten
            times its size in memory.
        epochs, min_steps: Passes over the sample. Small samples get extra epochs until `min_steps` is reached.
    """

    hash_bits: int = 20
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (3, 4, 5)
    max_documents: int = 4000
    max_bytes: int = 16 << 20
    epochs: int = 4
    min_steps: int = 4000
    learning_rate: float = 0.2
    seed: int = 0


class _Features(NamedTuple):
    """Embedding indices, stored in `rows` as consecutive segments of the given `lengths`, one per word or text."""

    rows: np.ndarray
    lengths: np.ndarray


def _hash_to_embedding_indices(
    hashes: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    return (hashes * GOLDEN_RATIO_64 >> 64 - settings.hash_bits).view(np.int64)


def _word_features(
    words: TokenizedTexts, hashes: np.ndarray, settings: ClassifierSettings
) -> Iterator[_Features]:
    """Yield the vocabulary's unigram features, followed by its character n-gram features for each n-gram length."""
    yield _Features(
        _hash_to_embedding_indices(hashes, settings), np.ones(len(hashes), np.int64)
    )
    padded = pc.binary_join_element_wise(
        " ", words.vocabulary.cast(pa.string()), " ", ""
    )
    lengths = pc.utf8_length(padded).to_numpy()
    code_points = np.frombuffer(
        concat_bytes(padded).tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_indices = segment_ids(lengths)
    ngram_hashes = np.ones(len(code_points) + 1, np.uint64)
    for n in range(1, max(settings.char_ngrams, default=0) + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + code_points[n - 1 :]
        if n in settings.char_ngrams:
            in_word = word_indices[: len(ngram_hashes)] == word_indices[n - 1 :]
            yield _Features(
                _hash_to_embedding_indices(ngram_hashes[in_word], settings),
                np.maximum(lengths - n + 1, 0),
            )


def _bigram_features(
    words: TokenizedTexts, hashes: np.ndarray, settings: ClassifierSettings
) -> _Features:
    """Return each text's bigram features. All doubled words share one embedding, which generalises to unseen words."""
    token_hashes = hashes[words.ids]
    doc_indices = segment_ids(words.counts)
    bigram_hashes = mix64(token_hashes[1:] - token_hashes[:-1])[
        doc_indices[1:] == doc_indices[:-1]
    ]
    return _Features(
        _hash_to_embedding_indices(bigram_hashes, settings),
        np.maximum(words.counts - 1, 0),
    )


class Network(NamedTuple):
    """The learned embeddings, and the weights and biases of the softmax layer."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def folded(self) -> tuple[np.ndarray, float]:
        """Return the logit margin (label 1 minus label 0) contributed by each embedding and by the biases."""
        return self.vectors @ (self.weights[1] - self.weights[0]), float(
            self.biases[1] - self.biases[0]
        )


@dataclass(frozen=True)
class QualityModel:
    """A compact form of a `Network` for inference.

    A two-class softmax depends only on the logit difference, which is linear in the embeddings. Storing one margin
    per embedding therefore gives the same scores and takes 4 MB by default, regardless of corpus size.
    """

    settings: ClassifierSettings
    margins: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> Column:
        """Return the probability of label 1 for the full `text` of each row in `docs`."""
        settings, bias = self.settings, self.bias
        margins_bc = docs.sparkSession.sparkContext.broadcast(self.margins)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [
                    _mean_margins(texts[rows], margins_bc.value, settings)
                    for rows in iter_chunk_slices(texts)
                ]
            )
            return pa.array(np.exp(-np.logaddexp(0, -(margins + bias))))

        return quality_score(F.make_valid_utf8("text"))


def _mean_margins(
    texts: pa.Array, margins: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    words = split_words(texts)
    hashes = hash_strings(words.vocabulary)
    word_features = list(_word_features(words, hashes, settings))
    bigrams = _bigram_features(words, hashes, settings)

    def sum_margins(features: _Features) -> np.ndarray:
        return segment_sums(
            margins.take(features.rows).astype(np.float64), features.lengths
        )

    margin_sums = words.totals(sum(map(sum_margins, word_features))) + sum_margins(
        bigrams
    )
    feature_counts = (
        words.totals(sum(features.lengths for features in word_features))
        + bigrams.lengths
    )
    return margin_sums / np.maximum(feature_counts, 1)


def bag_of_features(
    text: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct embedding indices and their relative frequencies for an array containing a single text."""
    words = split_words(text)
    hashes = hash_strings(words.vocabulary)
    word_counts = np.bincount(words.ids)
    word_features = list(_word_features(words, hashes, settings))
    bigrams = _bigram_features(words, hashes, settings)
    indices, inverse = np.unique(
        np.concatenate([f.rows for f in (*word_features, bigrams)]), return_inverse=True
    )
    counts = np.concatenate(
        [
            *(np.repeat(word_counts, f.lengths) for f in word_features),
            np.ones(len(bigrams.rows)),
        ]
    )
    return indices.astype(np.int32), (
        np.bincount(inverse, counts) / max(counts.sum(), 1)
    ).astype(np.float32)


def _build_contiguous_feature_bags(
    texts: pa.Array, settings: ClassifierSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's `bag_of_features` as views into preallocated contiguous buffers.

    Large buffers are released to the OS after training, whereas the process would retain the memory of thousands of
    small arrays. Each byte yields at most two features of each kind, and unused capacity is never touched.
    """
    capacity = (
        (len(settings.char_ngrams) + 1) * int((byte_lengths(texts) + 2).sum()) * 2
    )
    index_buffer = np.empty(capacity, np.int32)
    freq_buffer = np.empty(capacity, np.float32)
    end = 0
    for i in range(len(texts)):
        indices, freqs = bag_of_features(texts[i : i + 1], settings)
        segment = slice(end, end := end + len(indices))
        index_buffer[segment], freq_buffer[segment] = indices, freqs
        yield index_buffer[segment], freq_buffer[segment]


def fit(texts: pa.Array, labels: np.ndarray, settings: ClassifierSettings) -> Network:
    """Minimise cross-entropy with SGD, using one document per step and a linearly decaying learning rate."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.hash_bits, settings.dimensions), np.float32)
    weights = rng.normal(
        0, settings.dimensions**-0.5, (2, settings.dimensions)
    ).astype(np.float32)
    biases = np.zeros(2, np.float32)
    bags = list(_build_contiguous_feature_bags(texts, settings))
    epochs = max(settings.epochs, -(-settings.min_steps // max(len(bags), 1)))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for lr, doc_index in zip(
        np.linspace(settings.learning_rate, 0, len(order), dtype=np.float32), order
    ):
        indices, freqs = bags[doc_index]
        doc_embeddings = embeddings.take(indices, axis=0)
        mean_embedding = freqs @ doc_embeddings
        logits = weights @ mean_embedding + biases
        grad_logits = np.exp(logits - np.logaddexp(*logits))
        grad_logits[labels[doc_index]] -= 1
        if len(indices):
            # Scale the update so that the step size of the mean embedding is independent of document length.
            embeddings[indices] = doc_embeddings - np.outer(
                freqs / (freqs @ freqs), lr * grad_logits @ weights
            )
        weights -= lr * np.outer(grad_logits, mean_embedding)
        biases -= lr * grad_logits
    return Network(embeddings, weights, biases)


def sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Return a seeded, bounded sample (draw, text, label) of documents (doc_id, text) with labels (doc_id, quality).

    Texts are never truncated; any that exceed the remaining byte budget are skipped. Labels other than 0 and 1,
    null ids and documents with conflicting labels are ignored, and rows are deduplicated.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.where("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    candidates = valid_labels.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id"
    ).limit(settings.max_documents)
    sample = (
        docs.select("doc_id", null_to_empty().alias("text"))
        .join(F.broadcast(candidates), "doc_id")
        .distinct()
    )
    sample = materialize(
        sample.withColumn("draw", F.xxhash64(F.lit(settings.seed), "doc_id", "text"))
    )

    selected_keys = []
    remaining_bytes = settings.max_bytes
    for key, size in (
        sample.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .take(settings.max_documents)
    ):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    selected_docs = sample.join(F.broadcast(keys_df), "draw", "semi")
    return selected_docs.select(
        "draw", F.make_valid_utf8("text").alias("text"), F.col("label").cast("int")
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Fit a model to the output of `sample_training_data`. With no labelled documents, it scores everything 0.5.

    Training runs in a single task and is deterministic on retry. Texts and embeddings are never sent to the driver.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            table = pa.Table.from_batches(all_batches).sort_by("draw")
            margins, bias = fit(
                table["text"].combine_chunks(), table["label"].to_numpy(), settings
            ).folded()
            yield pa.record_batch(
                {"margins": [margins.astype("<f4").tobytes()], "bias": [bias]}
            )

    sample = sample_training_data(docs, labels, settings)
    fitted = (
        sample.coalesce(1)
        .mapInArrow(fit_partition, "margins binary, bias double")
        .first()
    )
    if fitted is None:
        return QualityModel(
            settings, np.zeros(1 << settings.hash_bits, np.float32), 0.0
        )
    return QualityModel(settings, np.frombuffer(fitted.margins, "<f4"), fitted.bias)


def score_documents(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return doc_id, `score` and `predicted` (1 if score >= `threshold`) per row (doc_id, text), without a shuffle.

    The score depends only on the text. A null text or one with no words has a zero mean embedding, so it is scored by
    the bias alone. Duplicate rows and null ids are scored as usual. Empty input gives empty output.
    """
    scored = docs.select("doc_id", model.score(docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_accepted_documents(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_documents` predicts as 1, keeping all columns."""
    return docs.where(model.score(docs) >= threshold)
