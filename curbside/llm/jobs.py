"""One entry point per corpus job, each taking (spark, folder); `folder` holds documents.parquet."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.byte_bpe import ByteBPE, encode_documents
from curbside.llm.exact_dedup import exact_duplicates
from curbside.llm.fill_in_middle import fill_in_middle, restored_text
from curbside.llm.language_id import fit_language_models, identify_languages
from curbside.llm.line_dedup import remove_repeated_lines
from curbside.llm.near_dedup import near_duplicates
from curbside.llm.nearest_neighbours import nearest_neighbours
from curbside.llm.quality import quality_rules
from curbside.llm.source_mixing import mix_sources
from curbside.llm.suffix_dedup import remove_repeated_passages
from curbside.llm.token_counts import section_token_counts
from curbside.llm.toxicity import fit_toxicity, score_toxicity
from curbside.llm.whitening import is_finite_vector, whiten_vectors

ENGLISH_VOCABULARY = "byte_bpe_50k.tiktoken"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.7


def vocabulary(name: str, folder: str | None = None) -> ByteBPE:
    """A rank file of the tokeniser folder, by default the one that TOKENIZER_DIR names."""
    return ByteBPE.from_rank_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def fold(of: int) -> Column:
    """A document's fold for holding out: the checksum of its id, modulo `of`. No id counts as fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of, F.lit(0))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has."""
    return remove_repeated_lines(documents(spark, folder)).select("doc_id", "text", "removed_chunks", "removed_bytes")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of two thirds of them."""
    docs = documents(spark, folder)
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "passages",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and whether it is the one that stays."""
    return near_duplicates(documents(spark, folder)).drop("row_key")


def language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models learned from three quarters of them."""
    docs = documents(spark, folder)
    found = identify_languages(docs, fit_language_models(docs.where(fold(4) != 2)))
    return found.select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), "score", "accepted"
    )


def vocabulary_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and vocabulary fit of each document, and whether it passes the quality rules."""
    return quality_rules(documents(spark, folder), vocabulary(MULTILINGUAL_VOCABULARY))


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each line of each document."""
    return section_token_counts(documents(spark, folder), vocabulary(ENGLISH_VOCABULARY))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    length = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts each document belongs to, and whether it is the one that stays."""
    return exact_duplicates(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_sources(documents(spark, folder))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    encoded = encode_documents(documents(spark, folder), vocabulary(ENGLISH_VOCABULARY), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding, in steps of 1/64."""
    vectors = embeddings(spark, folder).where(is_finite_vector(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten_vectors(vectors.select("vec_id", steps.alias("embedding")))


def middles_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the result and of the
    text restored from it."""
    found = fill_in_middle(documents(spark, folder))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth id."""
    return nearest_neighbours(embeddings(spark, folder), F.col("vec_id") % 100 == 0)
