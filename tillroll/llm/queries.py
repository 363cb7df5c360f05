"""Queries that run each corpus operator on a full input table and return easily compared results.

Classifiers are trained on a subset of folds and applied to all documents, so rows marked
``held_out`` can be used for evaluation. Large outputs, such as token ids and texts, are hashed.
"""

from fractions import Fraction
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from tillroll.common.scratch import new_scratch_path
from tillroll.llm import tables
from tillroll.llm.common.arrays import lengths_to_offsets
from tillroll.llm.common.slices import apply_sliced_udf, sanitise_text
from tillroll.llm.dedup.embeddings import link_embeddings
from tillroll.llm.dedup.jaccard import link_documents
from tillroll.llm.dedup.lines import drop_repeated_lines
from tillroll.llm.dedup.shingles import JaccardSimilarity
from tillroll.llm.extraction.main_text import main_text
from tillroll.llm.filters.decontamination import find_contamination
from tillroll.llm.filters.language import fit_languages, identify_languages
from tillroll.llm.filters.quality import QualityModel, fit_quality, score_quality
from tillroll.llm.filters.toxicity import fit_toxicity, score_toxicity
from tillroll.llm.tokens.sentence_pieces import encode_and_decode
from tillroll.llm.tokens.token_files import read_token_files, write_token_files
from tillroll.llm.tokens.vocabularies import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file

# Classification threshold: scores at or above it predict label 1.
MIN_SCORE = 0.7


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language and flag low-confidence predictions."""
    docs = tables.read_documents(spark, data_dir)
    held_out = tables.in_fold(1, 3)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest_language").alias("lang_pred"),
        col("language_score").alias("score"),
        (col("language") != col("nearest_language")).alias("rejected"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of toxic clauses."""
    docs = tables.read_documents(spark, data_dir)
    held_out = tables.in_fold(1, 3)
    model = fit_toxicity(docs, tables.read_labels(spark, data_dir).filter(~held_out))
    n_clauses = size("toxic_clauses").alias("n_clauses")
    return score_toxicity(docs, model).select(
        *_prediction_columns(held_out, "toxicity_score"), n_clauses
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is prose suitable for training."""
    scored = score_quality(
        tables.read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(*_prediction_columns(_is_quality_holdout(), "quality_score"))


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model_file = tokenizer_file(PIECE_MODEL)
    return encode_and_decode(tables.read_documents(spark, data_dir), model_file).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        apply_sliced_udf(_hash_token_ids, "string", col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bit-packed token shards and read back each document's offset, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = tables.read_documents(spark, data_dir)
    write_token_files(docs, output_dir, tokenizer_file(WORD_TOKENIZER), end_id=1)
    stored = read_token_files(spark, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by four-word shingles at a Jaccard threshold of 0.85."""
    similarity = JaccardSimilarity(words=4, threshold=Fraction(85, 100))
    return link_documents(tables.read_documents(spark, data_dir), similarity)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label at a cosine threshold of 0.93 and mark which to keep."""
    return link_embeddings(tables.read_embeddings(spark, data_dir), threshold=0.93)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = tables.read_pages(spark, data_dir)
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs = tables.read_documents(spark, data_dir)
    items = tables.read_benchmark(spark, data_dir)
    return find_contamination(docs, items).select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by five or more documents; return line counts and a hash of the rest."""
    deduplicated = drop_repeated_lines(tables.read_documents(spark, data_dir))
    digest = sha2(sanitise_text(), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit the quality classifier on the data in ``folder``, excluding held-out labels."""
    labels = tables.read_labels(spark, folder).filter(~_is_quality_holdout())
    return fit_quality(tables.read_documents(spark, folder), labels)


def _is_quality_holdout() -> Column:
    return tables.in_fold(2, 4)


def _prediction_columns(held_out: Column, score_col: str) -> list[Column]:
    predicted = (col(score_col) >= MIN_SCORE).cast("int").alias("predicted")
    return [
        col("doc_id"),
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        predicted,
    ]


def _hash_token_ids(rows: pa.ListArray) -> pa.Array:
    ids = rows.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(rows.value_lengths().to_numpy())
    return pa.array(
        [sha256(ids[start:end]).hexdigest() for start, end in pairwise(offsets)]
    )
