"""Queries that run each text operator over its full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starkeep.llm import bpe, chat
from starkeep.llm.language import fit_language_profiles, identify_language
from starkeep.llm.language_model import score_texts
from starkeep.llm.packing import pack_documents
from starkeep.llm.quality_model import fit_quality_model, score_quality
from starkeep.llm.quality_rules import apply_rules
from starkeep.llm.search import quantise, top_k
from starkeep.llm.simhash import near_duplicate_groups
from starkeep.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        _read_table(spark, data_dir, "documents"), bpe.Vocabulary.load()
    )
    ids = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels for two thirds of the ids."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product for every hundredth embedding."""
    vector = quantise(col("embedding"), scale=1024).alias("vector")
    vectors = _read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text `turns`, then hash the turns and loss text parsed back from the output.

    A digest cannot be computed per segment, so each conversation is formatted as a single example.
    """
    turns_with_parts = turns.withColumn("parts", chat.text_parts(col("text")))
    formatted = chat.format_conversations(turns_with_parts, segment_turns=None)
    parsed = formatted.select(
        "conv_id",
        chat.ChatTemplate().turns(col("text")).alias("turns"),
        chat.extract_span_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").cast("bigint").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model fit on 90% of the corpus."""
    scored = score_texts(
        _read_table(spark, data_dir, "documents"), train=~_in_fold(0, of=10)
    )
    return scored.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on labels for 75% of the ids."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_language(docs, fit_language_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's BPE tokens to training sequences, keeping near-duplicates separate."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    grouped = near_duplicate_groups(bpe.count_tokens(docs, bpe.Vocabulary.load()))
    return pack_documents(grouped.withColumnRenamed("component_id", "cluster_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels for 80% of the ids."""
    docs = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    forest = fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, forest), held_out, QUALITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return apply_rules(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_removed_lines", "n_removed_words"),
    )


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string, modulo `of`, is `fold`; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
