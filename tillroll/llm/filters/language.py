"""Nearest-centroid language identification with multiple centroids per language.

Each text is an L2-normalised TF-IDF vector over the byte n-grams of its lower-cased words. Each
language's examples are clustered with spherical k-means, so that prose, lists and other registers
get their own centroids. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if it exceeds a distance threshold learned from that language's examples.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, col, xxhash64

from tillroll.common.frames import create_small_df
from tillroll.common.scratch import materialise
from tillroll.llm.common.arrays import lengths_to_offsets, record
from tillroll.llm.common.slices import (
    apply_sliced_udf,
    sliced,
    sanitise_text,
    with_struct_fields,
)
from tillroll.llm.common.sparse import SparseRows, count_features
from tillroll.llm.common.words import (
    NOT_ALPHANUMERIC,
    SPACE,
    make_translation_table,
    translate_and_pad,
)

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_NGRAM_ORDERS = (2, 3, 4)
_FEATURE_BITS = 15
_LETTER = r"\p{L}"
_LETTER_TRANSLATION = make_translation_table(NOT_ALPHANUMERIC + b"0123456789")
_KMEANS_PASSES = 8
_RESULT_SCHEMA = "language string, nearest_language string, language_score double"


@dataclass(frozen=True)
class LanguageModel:
    """Centroids stored as matrix columns, each with a language and an acceptance radius."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Compute the ``identify_languages`` output columns for one batch of texts."""
        similarities = _tf_idf(texts, self.idf).dot(self.centroids)
        nearest_centroids = similarities.argmax(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        scores = np.where(has_letter, similarities.max(axis=1).clip(0, 1), 0).astype(
            np.float64
        )
        nearest_languages = np.where(
            has_letter, np.array(self.languages)[nearest_centroids], UNDETERMINED
        )
        predictions = np.where(
            1 - scores <= self.radii[nearest_centroids], nearest_languages, UNDETERMINED
        )
        return record(
            language=predictions,
            nearest_language=nearest_languages,
            language_score=scores,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's text, adding ``language``, ``nearest_language`` and ``language_score``.

    The score is the cosine similarity to the nearest centroid. ``language`` is that centroid's
    language, or ``und`` if the text is outside its acceptance radius. Ties go to the language that
    sorts first. Null texts and texts without letters get ``und`` in both columns and a score of 0.
    No shuffle is needed, and duplicate rows get the same result.
    """
    return with_struct_fields(
        docs, apply_sliced_udf(model.classify, _RESULT_SCHEMA, sanitise_text())
    )


def fit_languages(
    docs: DataFrame,
    centroids_per_language: int = 4,
    examples_per_language: int = 2000,
    rejection_rate: float = 0.005,
) -> LanguageModel:
    """Fit a model on at most ``examples_per_language`` distinct texts per non-null ``lang``.

    Each language's radius is set to reject a ``rejection_rate`` fraction of its training examples.
    Texts without letters are ignored. With no examples, the model always predicts ``und``. Raises
    ``ValueError`` if there are more languages than ``MAX_CENTROIDS`` allows, because every task
    holds the whole model in memory.
    """
    examples = _sample_per_language(
        docs, examples_per_language, MAX_CENTROIDS // centroids_per_language
    )
    idf = _inverse_document_frequencies(examples)

    def fit_centroids(group: pa.Table) -> pa.Table:
        batches = sliced(group.sort_by("text").to_batches())
        vectors = [_tf_idf(batch["text"], idf) for batch in batches]
        centroids, similarities = _spherical_kmeans(vectors, centroids_per_language)
        radius = 1 - float(np.quantile(similarities, rejection_rate, method="lower"))
        common_fields = {"lang": group["lang"][0].as_py(), "radius": max(radius, 0.0)}
        return pa.Table.from_pylist(
            [{**common_fields, "centroid": centroid} for centroid in centroids.T]
        )

    schema = "lang string, radius double, centroid array<float>"
    clusters = (
        examples.groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    if not len(clusters):
        return LanguageModel(
            idf, np.zeros((len(idf), 1), np.float32), [UNDETERMINED], np.zeros(1)
        )
    centroids = (
        pc.list_flatten(clusters["centroid"])
        .to_numpy()
        .reshape(len(clusters), -1)
        .T.copy()
    )
    return LanguageModel(
        idf, centroids, clusters["lang"].to_pylist(), clusters["radius"].to_numpy()
    )


def _sample_per_language(
    docs: DataFrame, max_per_language: int, max_languages: int
) -> DataFrame:
    """Downsample each language by text hash before the shuffle, then cap at ``max_per_language``."""
    labelled_df = docs.select(col("lang").cast("string"), sanitise_text().alias("text"))
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    text_counts = (
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(max_languages + 1)
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"the model has room for {max_languages} languages, but there are more"
        )
    fractions = [
        (lang, (1.25 * max_per_language + 20) / count) for lang, count in text_counts
    ]
    fractions = create_small_df(
        docs.sparkSession, fractions, "lang string, share double"
    )
    sample_key = xxhash64("text") / 2.0**64 + 0.5
    sampled_df = labelled_df.join(broadcast(fractions), "lang").filter(
        sample_key <= col("share")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(sample_key, "text")
    )
    ranked_df = (
        sampled_df.select("lang", "text").distinct().withColumn("place", row_number)
    )
    return materialise(
        ranked_df.filter(col("place") <= max_per_language).drop("place"),
        "language-examples",
    )


def _inverse_document_frequencies(examples: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _FEATURE_BITS, np.int64)
        for batch in sliced(batches):
            counts += np.bincount(
                _ngram_counts(batch["text"]).features, minlength=len(counts)
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_document_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(1 << _FEATURE_BITS)
    frequencies[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + examples.count()) / (1 + frequencies))).astype(np.float32)


def _ngram_counts(texts: pa.Array) -> SparseRows:
    data, bounds = translate_and_pad(pc.utf8_lower(texts), _LETTER_TRANSLATION)
    # Collapse consecutive spaces so that blanked-out digits and symbols add no n-grams.
    keep_mask = data != SPACE
    keep_mask[1:] |= data[:-1] != SPACE
    keep_mask[bounds[:-1]] = True
    lengths = np.add.reduceat(keep_mask, bounds[:-1], dtype=np.int64)
    data, ends = data[keep_mask], np.cumsum(lengths)

    feature_groups = []
    packed = data.astype(np.uint32)
    is_complete = np.ones(len(data), bool)
    for order in range(2, max(_NGRAM_ORDERS) + 1):
        packed = packed << 8 | np.roll(data, 1 - order)
        is_complete[ends[lengths >= order - 1] - (order - 1)] = False
        if order in _NGRAM_ORDERS:
            ngrams_per_text = np.maximum(lengths - order + 1, 0)
            feature_groups.append(
                (
                    packed[is_complete] * np.uint32(0x9E3779B1),
                    lengths_to_offsets(ngrams_per_text),
                )
            )
    return count_features(feature_groups, _FEATURE_BITS)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _ngram_counts(texts)
    return counts.normalised((1 + np.log(counts.values)) * idf[counts.features])


def _spherical_kmeans(
    batches: list[SparseRows], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to k unit centroids as columns, and each vector's cosine similarity to the nearest."""
    vectors = [vector for batch in batches for vector in batch]
    assignments = np.random.default_rng(0).permutation(len(vectors)) % k
    for _ in range(_KMEANS_PASSES):
        sums = np.zeros((k, 1 << _FEATURE_BITS), np.float32)
        for cluster, (features, values) in zip(assignments, vectors, strict=True):
            sums[cluster][features] += values
        sums = sums[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()
        similarities = np.concatenate([batch.dot(centroids) for batch in batches])
        prev_assignments = assignments
        assignments = similarities.argmax(axis=1)
        if np.array_equal(prev_assignments, assignments):
            break
    return centroids, similarities.max(axis=1)
