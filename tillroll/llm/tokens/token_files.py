"""Write a corpus as shards of bit-packed token ids, and read them back.

The output directory contains ``shards`` and ``manifest``, a Parquet table that records their order.
Both use Spark's built-in writers, so they work on any file system the session can access and task
retries leave no duplicate files. The manifest is written last and marks the output as complete.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, substring, xxhash64

from tillroll.common.scratch import materialise
from tillroll.common.session import configured
from tillroll.llm.common.slices import sliced, small_arrow_batches, sanitise_text
from tillroll.llm.tokens.bit_packing import bits_needed
from tillroll.llm.tokens.chunk_table import add_special_tokens
from tillroll.llm.tokens.shard_format import (
    HEADER_FIELDS,
    MAGIC,
    ShardWriter,
    TokenShard,
)
from tillroll.llm.tokens.word_pieces import WordEncoder
from tillroll.operators.running import running_sum, with_running_aggregates

# Larger partitions raise each task's chunk cache hit rate, so fewer words need segmenting.
_LARGE_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "40m"}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = 1 << 22,
) -> None:
    """Encode each text, append ``end_id``, and write shards to a new directory in ``doc_id`` order.

    The largest token id sets the bit width. Shards roll over soon after ``tokens_per_file`` tokens,
    always at a document boundary. Null or empty texts are encoded as just ``end_id``. Every row is
    written: null document ids sort first, and ties on ``doc_id`` are broken by a hash of the text.
    """
    encoder = WordEncoder(tokenizer_file)
    width = bits_needed(max(encoder.largest_id, end_id))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        writer = ShardWriter(width)
        for batch in sliced(batches):
            writer.add(
                batch["doc_id"],
                add_special_tokens(encoder.encode(batch["text"]), [], [end_id]),
            )
            if writer.n_tokens >= tokens_per_file:
                yield pa.record_batch({"content": [writer.content(next(shard_ids))]})
                writer = ShardWriter(width)
        if writer.n_tokens:
            yield pa.record_batch({"content": [writer.content(next(shard_ids))]})

    texts = docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))
    texts = texts.withColumn("version", xxhash64("text"))
    sort_keys = ("doc_id", "version")
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("version")
    )
    # Only the text sink writes raw bytes. It appends a newline and chooses the file name.
    shards = sorted_texts.mapInArrow(build_shards, "content binary").select(
        col("content").cast("string")
    )
    with configured(docs.sparkSession, _LARGE_PARTITION_CONF), small_arrow_batches(
        docs.sparkSession
    ):
        shards.write.options(maxRecordsPerFile=1, compression="none").text(
            f"{path}/shards"
        )
    _build_manifest(docs.sparkSession, path).write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's ``file``, ``n_documents``, ``n_tokens`` and ``start`` token offset."""
    return spark.read.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` token offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian 32-bit integers, readable by ``numpy.frombuffer``.
    The read fails if a shard is missing or corrupt.
    """
    manifest = read_manifest(spark, path)
    shards = _read_shards(spark, path)
    if missing := manifest.join(shards, "file", "anti").select("file").first():
        raise FileNotFoundError(f"{path}/shards/{missing.file}")
    files = shards.join(manifest, "file").select("start", "content")
    return files.mapInArrow(
        _unpack_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{path}/shards").filter("length > 0")
    return files.select(col("_metadata.file_name").alias("file"), "content")


def _build_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Build the manifest from the headers of the written shards."""

    def parse_header_field(field: str) -> Column:
        field_bytes = substring(
            "content", len(MAGIC) + 8 * HEADER_FIELDS.index(field) + 1, 8
        )
        return conv(F.hex(field_bytes), 16, 10).cast("long").alias(field)

    fields = map(parse_header_field, ("place", "n_documents", "n_tokens"))
    headers = materialise(
        _read_shards(spark, path).select("file", *fields), "shard-headers"
    )
    with_offsets = with_running_aggregates(
        headers, [], ["place"], end=running_sum(col("n_tokens"))
    )
    return with_offsets.selectExpr(
        "file", "n_documents", "n_tokens", "end - n_tokens AS start"
    )


def _unpack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_start, content in zip(
            batch["start"].to_pylist(), batch["content"], strict=True
        ):
            for doc_ids, offsets, ids in TokenShard(content.as_buffer()).blocks():
                columns = [
                    doc_ids,
                    shard_start + offsets[:-1],
                    np.diff(offsets),
                    ids.cast(pa.binary()),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
