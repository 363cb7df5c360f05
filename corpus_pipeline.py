"""Prepare a training corpus: quality filtering, deduplication, decontamination and tokenisation.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
written to the cluster's shared checkpoint directory and read back by the next stage, so losing
an executor only requires recomputing its partitions of one stage. To run as a job:

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py DATA_FOLDER OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from tillroll.common.scratch import new_scratch_path, scratch_scope
from tillroll.common.session import build_session
from tillroll.llm.common.slices import sanitise_text
from tillroll.llm.dedup.jaccard import drop_near_duplicates
from tillroll.llm.dedup.lines import drop_repeated_lines
from tillroll.llm.filters.decontamination import decontaminate
from tillroll.llm.filters.quality import filter_by_quality_score
from tillroll.llm.queries import MIN_SCORE, quality_model
from tillroll.llm.tables import DOCUMENT_COLUMNS, read_benchmark, read_documents
from tillroll.llm.tokens.sentence_pieces import encode_and_decode
from tillroll.llm.tokens.vocabularies import PIECE_MODEL, tokenizer_file


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return filter_by_quality_score(
        docs.select(*DOCUMENT_COLUMNS), quality_model(spark, sf_dir), MIN_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five or more documents. Documents left empty are kept."""
    return _recompute_char_counts(drop_repeated_lines(_with_byte_counts(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by benchmark items and remove matching spans from the rest."""
    return _recompute_char_counts(
        decontaminate(_with_byte_counts(docs), read_benchmark(spark, sf_dir))
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ``ids``, token count and lossless round-trip flag."""
    return encode_and_decode(
        docs.select(*DOCUMENT_COLUMNS), tokenizer_file(PIECE_MODEL)
    ).select(
        *DOCUMENT_COLUMNS,
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitise_text()).alias("is_lossless"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a data directory and return the cleaned documents with their token IDs."""
    docs = read_documents(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        path = new_scratch_path(spark, stage_name)
        with scratch_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _with_byte_counts(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, octet_length("text").alias("bytes_before"))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Return the document columns, recomputing ``n_chars`` where text was removed."""
    is_modified = octet_length("text") != col("bytes_before")
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def main() -> None:
    """Run the pipeline on a data directory and write the result to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="the table to write; it must not exist yet")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
