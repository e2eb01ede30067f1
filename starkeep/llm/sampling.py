"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log1p,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from starkeep.llm.columns import sanitized_text
from starkeep.sources.scratch import stage

# Texts are sampled in hash buckets (steps), each growing the sample by about 1 / STEP_FINENESS.
STEP_FINENESS = 64


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the number and total byte size of distinct labelled texts in a training sample.

    Both budgets are split evenly across labels so that rare labels stay represented. Texts are
    never truncated, and a label's first bucket is included even if it exceeds that label's budget.
    """

    rows: int
    text_bytes: int


def sample_by_column(
    docs: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample the rows with a non-null `label_col`, returning `text`, `label` and `weight`."""
    return _stratified_sample(
        docs,
        docs.select(col(label_col).alias("label"), *_digest_and_size_columns()),
        limits,
    )


def sample_by_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample the documents labelled 0 or 1 in `labels`, returning `text`, `label` and `weight`.

    Other and null labels are ignored. A text that has both labels counts once under each.
    """
    binary_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    binary_labels = binary_labels.filter(col("label").isin(0, 1)).distinct()
    examples = (
        docs.select("doc_id", *_digest_and_size_columns())
        .distinct()
        .join(binary_labels, "doc_id")
    )
    return _stratified_sample(docs, examples.drop("doc_id"), limits)


def _digest_and_size_columns() -> tuple[Column, Column]:
    return xxhash64(sanitized_text()).alias("digest"), octet_length(
        sanitized_text()
    ).alias("size")


def _stratified_sample(
    docs: DataFrame, examples: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample each label's distinct texts in hash order, up to `limits`.

    Selection uses only hashes and sizes, so only the sampled texts are shuffled. Buckets are
    logarithmic, so a few thousand cover a corpus of any size. A text's `weight` is the number of
    distinct texts with the same label that it represents.
    """
    bucket = floor(log1p(shiftrightunsigned("digest", 1)) * STEP_FINENESS)
    examples = stage(
        examples.dropna(subset="label").distinct().withColumn("step", bucket)
    )
    buckets = examples.groupBy("label", "step").agg(
        count("*").alias("rows"), F.sum("size").alias("size")
    )
    label_count = max(examples.select("label").distinct().count(), 1)
    if label_count > limits.rows:
        raise ValueError(
            f"a sample of {limits.rows} rows cannot cover {label_count} labels"
        )
    label_window = Window.partitionBy("label")
    cumulative_window = label_window.orderBy("step")
    within_limits = (
        F.sum("rows").over(cumulative_window) <= limits.rows // label_count
    ) & (F.sum("size").over(cumulative_window) <= limits.text_bytes // label_count)
    is_selected = within_limits | (row_number().over(cumulative_window) == 1)
    buckets = buckets.withColumns(
        {"taken": is_selected, "all_rows": F.sum("rows").over(label_window)}
    )
    cutoffs = buckets.filter("taken").groupBy("label")
    cutoffs = cutoffs.agg(
        F.max("step").alias("cut"), (F.max("all_rows") / F.sum("rows")).alias("weight")
    )
    # Both broadcasts are small: there is one cutoff per label, and `limits.rows` caps the sample.
    selected = examples.join(broadcast(cutoffs), "label").filter(
        col("step") <= col("cut")
    )
    texts = docs.select(sanitized_text().alias("text"), _digest_and_size_columns()[0])
    sample = texts.join(
        broadcast(selected.select("digest", "label", "weight")), "digest"
    )
    return sample.select("text", "label", "weight").distinct()
