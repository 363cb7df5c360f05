"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillroll.common.scratch import materialise
from tillroll.llm.common.slices import sanitise_text


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, sample_size: int
) -> DataFrame:
    """Sample and materialise up to ``sample_size`` distinct (``text``, ``label``) pairs.

    ``labels`` must contain ``doc_id`` and ``label_column``; rows with a null id or a label other
    than 0 or 1 are ignored. Sampling uses a hash of the id, so it is independent of
    partitioning. Duplicate ids resolve to their maximum text and maximum label.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).try_cast("int").alias("label")
    )
    valid_labels = valid_labels.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sampled_labels = matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = materialise(
        sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size),
        "chosen-labels",
    )
    # The limit bounds the broadcast size, and broadcasting avoids shuffling unsampled texts.
    texts = docs.select("doc_id", sanitise_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return materialise(examples.select("text", "label").distinct(), "examples")
