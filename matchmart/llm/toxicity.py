"""Toxicity scores from a logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction", KDD 2013). Its
per-coordinate learning rates fit rare insults as fast as common ones, and its L1 penalty leaves
nearly all weights at exactly zero. The non-zero weights are broadcast, so scoring needs no shuffle.
Because only those weights are stored, features keep their full 64-bit hash, which avoids collisions
between harmless phrases and insults.

Each row is scored independently on its full text, regardless of its id. Null and empty texts get
the intercept-only score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from matchmart.llm.arrays import (
    look_up,
    parent_indices,
    expand_ranges,
    run_offsets,
    run_start_mask,
    iter_text_slices,
)
from matchmart.llm.frames import (
    select_id_and_text,
    integer_id,
    map_shards,
    stored,
    compute_sum,
    sanitize_text,
)
from matchmart.llm.hashing import combine, mix, string_hashes
from matchmart.llm.symbols import Terms

# Word offsets for each feature type: unigrams, bigrams and 1-skip-bigrams.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))
# Each word's prefix is also a feature, so that the inflections of an insult share a weight.
STEM_LETTERS = 5
# A feature saturates at one occurrence per this many words, so length alone adds no evidence.
FULL_RATE_WORDS = 400
INTERCEPT = 0
# The log-odds before training: without evidence, a text is classified as non-toxic.
PRIOR_LOG_ODDS = -2.0
FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """``max_examples`` limits the labelled sample, ``shard_bytes`` the training text per task and
    ``max_weights`` the broadcast. ``alpha`` and ``beta`` set the learning rates; ``l1`` and ``l2``
    are the penalties per pass. ``toxic_weight`` is the class weight of the rare toxic examples.
    """

    max_examples: int = 20_000
    shard_bytes: int = 10 << 20
    max_weights: int = 100_000
    passes: int = 15
    batch_size: int = 16
    alpha: float = 0.8
    beta: float = 1.0
    l1: float = 0.9
    l2: float = 0.001
    toxic_weight: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights, sorted by feature hash."""

    features: np.ndarray
    weights: np.ndarray


def _extract_hashed_features(terms: Terms) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each feature occurrence."""
    codes = terms.codes()
    text_idx = parent_indices(terms.bounds)
    stems = string_hashes(pc.utf8_slice_codeunits(terms.folded, 0, STEM_LETTERS))
    index_parts = [text_idx]
    hash_parts = [stems[terms.ids]]
    for seed, offsets in enumerate(NGRAM_OFFSETS):
        count = max(0, len(codes) - offsets[-1])
        hashes = mix(codes[:count], seed=seed)
        for offset in offsets[1:]:
            hashes = combine(hashes, codes[offset : offset + count])
        same_text = text_idx[:count] == text_idx[offsets[-1] :]
        index_parts.append(text_idx[:count][same_text])
        hash_parts.append(hashes[same_text])
    return np.concatenate(index_parts), np.concatenate(hash_parts)


def _vectorize(
    texts: pa.Array, feature_filter: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sparse vectors as (text index, feature hash, value) arrays, sorted by text index.

    ``feature_filter`` is a mask of candidate features, indexed by the top bits of their hashes.
    """
    terms = Terms(texts)
    text_idx, hashes = _extract_hashed_features(terms)
    if feature_filter is not None:
        mask = feature_filter[_top_bits(hashes)]
        text_idx, hashes = text_idx[mask], hashes[mask]
    text_idx = np.append(text_idx, np.arange(len(texts)))
    hashes = np.append(hashes, np.full(len(texts), INTERCEPT, np.uint64))
    order = np.lexsort((hashes, text_idx))
    runs = run_offsets(text_idx[order], hashes[order])
    text_idx = text_idx[order[runs[:-1]]]
    hashes = hashes[order[runs[:-1]]]
    rate = (
        np.diff(runs) / np.maximum(1, np.diff(terms.bounds) / FULL_RATE_WORDS)[text_idx]
    )
    return (
        text_idx,
        hashes,
        np.where(hashes == INTERCEPT, 1, np.minimum(1, rate)).astype(np.float32),
    )


def _top_bits(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - FILTER_BITS)).view(np.int64)


def _probabilities(
    text_idx: np.ndarray, contributions: np.ndarray, num_texts: int
) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(
        (PRIOR_LOG_ODDS + np.bincount(text_idx, contributions, num_texts)) / 2
    )


class Ftrl:
    """FTRL-proximal optimizer state. Coordinate 0 is the intercept, which has no L1 penalty."""

    def __init__(self, size: int, config: TrainingConfig):
        self.training = config
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.passes = 1.0

    def weights(self, coordinates: np.ndarray) -> np.ndarray:
        config, z = self.training, self.z[coordinates]
        thresholded = np.maximum(
            0, np.abs(z) - np.where(coordinates == 0, 0, config.l1 * self.passes)
        )
        inverse_rate = (config.beta + np.sqrt(self.n[coordinates])) / config.alpha
        return -np.sign(z) * thresholded / (inverse_rate + config.l2 * self.passes)

    def learn(
        self,
        text_idx: np.ndarray,
        coordinates: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ):
        """Run one update step on a mini-batch of sparse vectors."""
        weights = self.weights(coordinates)
        prev_sqrt_n = np.sqrt(self.n[coordinates])
        errors = _probabilities(text_idx, weights * values, len(labels)) - labels
        errors *= np.where(labels > 0, self.training.toxic_weight, 1)
        gradient = errors[text_idx] * values
        np.add.at(self.n, coordinates, gradient**2)
        self.z[coordinates] -= (
            (np.sqrt(self.n[coordinates]) - prev_sqrt_n) / self.training.alpha * weights
        )
        np.add.at(self.z, coordinates, gradient)


def _select_frequent_features(texts: pa.Array) -> np.ndarray:
    """Return the intercept and features found in multiple texts. The rest would only overfit."""
    hashes = np.concatenate([_vectorize(chunk)[1] for chunk in iter_text_slices(texts)])
    hashes.sort()
    repeated = np.append(np.uint64(INTERCEPT), hashes[~run_start_mask(hashes)])
    return repeated[run_start_mask(repeated)]


def fit_shard(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train a model on a single shard of examples."""
    features = _select_frequent_features(texts)
    parts = []
    for chunk in iter_text_slices(texts):
        text_idx, hashes, chunk_values = _vectorize(chunk)
        found, positions = look_up(features, hashes)
        parts.append(
            (
                np.bincount(text_idx[found]),
                positions.astype(np.int32),
                chunk_values[found],
            )
        )
    sizes, coordinates, values = map(np.concatenate, zip(*parts))
    starts = np.cumsum(sizes) - sizes

    optimizer = Ftrl(len(features), config)
    rng = np.random.default_rng(0)
    num_batches = -(-len(labels) // config.batch_size)
    for _ in range(config.passes):
        for batch in np.array_split(rng.permutation(len(labels)), num_batches):
            entries = expand_ranges(starts[batch], sizes[batch])
            text_idx = np.repeat(np.arange(len(batch)), sizes[batch])
            optimizer.learn(
                text_idx, coordinates[entries], values[entries], labels[batch]
            )
            optimizer.passes += 1 / num_batches
    weights = optimizer.weights(np.arange(len(features)))
    return ToxicityModel(features[weights != 0], weights[weights != 0])


def _sample_labeled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    binary_labels = labels.select(
        integer_id(), (col("toxic").cast("int") != 0).alias("toxic")
    )
    doc_labels = (
        binary_labels.dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
    )
    matched_labels = doc_labels.join(docs.select(integer_id()), "doc_id", "left_semi")
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    return stored(select_id_and_text(docs).join(broadcast(sample), "doc_id"))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that have a label in ``labels`` (doc_id, toxic).

    The sample is partitioned into shards that train in parallel, and their weights are averaged.
    Label rows with a null are ignored, and an id with several labels is toxic if any is positive.
    Without examples the model has no weights and classifies every text as non-toxic.
    """
    examples = _sample_labeled_docs(docs, labels, config.max_examples)
    num_shards = 1 + compute_sum(examples, octet_length("text")) // config.shard_bytes

    def fit(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        model = fit_shard(
            shard["text"].combine_chunks(), shard["label"].to_numpy(), config
        )
        return pa.table(
            {"feature": model.features.view(np.int64), "weight": model.weights}
        )

    shard_weights = map_shards(
        examples, ["doc_id"], num_shards, fit, "feature long, weight double"
    )
    mean_weights = shard_weights.groupBy("feature").agg(
        F.round(F.sum("weight") / num_shards, 9).alias("weight")
    )
    table = (
        mean_weights.orderBy(F.abs("weight").desc(), "feature")
        .limit(config.max_weights)
        .toArrow()
    )
    features = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return ToxicityModel(features[order], table["weight"].to_numpy()[order])


def score_texts(
    texts: pa.Array, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    feature_filter = np.zeros(1 << FILTER_BITS, bool)
    feature_filter[_top_bits(features)] = True
    scores = [np.empty(0)]
    for chunk in iter_text_slices(texts):
        text_idx, hashes, values = _vectorize(chunk, feature_filter)
        found, positions = look_up(features, hashes)
        scores.append(
            _probabilities(
                text_idx[found], weights[positions] * values[found], len(chunk)
            )
        )
    return np.concatenate(scores)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.features, model.weights))

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(score_texts(texts, *broadcast_model.value)) for texts in batches
        )

    return toxicity(sanitize_text())


def compute_toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, ranging from 0 (non-toxic) to 1 (toxic)."""
    return docs.select(
        "doc_id", _build_score_column(docs.sparkSession, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)
