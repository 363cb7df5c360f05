"""A quality classifier: logistic regression over hashed word n-grams.

Each word contributes two representations: its lower-cased form and its *shape*, which encodes only
the character classes at either end and whether it repeats the previous word. Shape features detect
navigation menus, all-caps text and keyword stuffing even for words not seen in training.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod

from tillroll.llm.common.examples import sample_labelled_texts
from tillroll.llm.common.slices import apply_sliced_udf, sliced, sanitise_text
from tillroll.llm.common.sparse import SparseRows, count_features, sigmoid
from tillroll.llm.common.words import (
    WHITE_SPACE,
    TokenisedTexts,
    make_translation_table,
    hash_ngrams,
    hash_words,
    ngram_bounds,
    split_words,
)
from tillroll.llm.filters.ftrl import FtrlLearner

_NGRAM_ORDERS = (1, 2)
_FEATURE_BITS = 18
_EXAMPLES_PER_SHARD = 2500
_CASE_PRESERVING_TRANSLATION = make_translation_table(WHITE_SPACE, keep_case=True)

# Map digits to "0", upper-case ASCII letters to "A" and other letters to "a". Keep punctuation.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights and an intercept, fitted on ``n_examples`` training examples."""

    weights: np.ndarray
    intercept: float
    n_examples: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Compute quality scores for one batch of texts (see ``score_quality``)."""
        margins = _extract_features(texts).dot(self.weights).astype(np.float64)
        return pa.array(sigmoid(self.intercept + margins))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, the probability that each row's text is high quality.

    Null texts and texts without words get the positive class prior. No shuffle is needed, and
    duplicate rows get the same score.
    """
    return docs.withColumn(
        "quality_score", apply_sliced_udf(model.score, "double", sanitise_text())
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. An untrained model keeps all rows."""
    if not model.n_examples:
        return docs
    return docs.filter(
        apply_sliced_udf(model.score, "double", sanitise_text()) >= min_score
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    epochs: int = 4,
    learner: FtrlLearner = FtrlLearner(),
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Duplicate texts count once. Examples are hash-partitioned into shards, one task trains on each
    shard, and the weights are averaged. The intercept is fixed at the log-odds of the positive
    class, so a short text is rejected only on negative evidence. With no examples, all scores are 0.5.
    """
    examples = sample_labelled_texts(docs, labels, "quality", max_examples)
    n_examples, n_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    intercept = math.log((n_positive + 1) / (n_examples - n_positive + 1))
    n_shards = max(1, math.ceil(n_examples / _EXAMPLES_PER_SHARD))

    def fit_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        rows = [
            (features, values, label)
            for batch in sliced(sorted_shard.to_batches())
            for (features, values), label in zip(
                _extract_features(batch["text"]),
                batch["label"].to_pylist(),
                strict=True,
            )
        ]
        rng = np.random.default_rng(0)
        shuffled_rows = (
            rows[index] for _ in range(epochs) for index in rng.permutation(len(rows))
        )
        weights = learner.fit(shuffled_rows, 1 << _FEATURE_BITS, intercept)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded_df = examples.withColumn("shard", pmod(F.hash("text"), lit(n_shards)))
    shard_weights = (
        sharded_df.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
    )
    mean_weights = (
        shard_weights.groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights, intercept, n_examples)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return the square root of each n-gram's relative frequency, to normalise for text length."""
    words = split_words(texts, _CASE_PRESERVING_TRANSLATION)
    lowercase_hashes = hash_words(map(bytes.lower, words.vocabulary))[words.codes]
    feature_groups = (
        (hash_ngrams(values, words.bounds, order), ngram_bounds(words.bounds, order))
        for values in (lowercase_hashes, _word_shapes(words, lowercase_hashes))
        for order in _NGRAM_ORDERS
    )
    counts = count_features(feature_groups, _FEATURE_BITS)
    return counts.normalised(np.sqrt(counts.values))


def _word_shapes(words: TokenisedTexts, hashes: np.ndarray) -> np.ndarray:
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[words.bounds] = 0
    shapes = is_repeat[:-1]
    first = words.starts
    last = words.ends - 1
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[positions]]
    return shapes
