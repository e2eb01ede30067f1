"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every
stage except the last preserves its input columns. See each stage's operator for how it handles
nulls, duplicates and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, xxhash64

from starkeep.llm.bpe import Vocabulary, count_tokens
from starkeep.llm.language import fit_language_profiles, filter_by_language_score
from starkeep.llm.packing import pack_documents
from starkeep.llm.quality_rules import filter_and_clean
from starkeep.llm.simhash import drop_near_duplicates
from starkeep.sources.scratch import stage


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a profile for each labeled language and drop documents that match none of them."""
    return filter_by_language_score(docs, fit_language_profiles(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or boilerplate-heavy documents."""
    cleaned_df = filter_and_clean(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each document's BPE tokens into mixed-source training sequences.

    Near duplicates are removed upstream, so clustering by exact text is sufficient.
    """
    token_counts_df = count_tokens(docs, Vocabulary.load())
    return pack_documents(token_counts_df.withColumn("cluster_id", xxhash64("text")))


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
