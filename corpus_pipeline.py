"""Turns raw documents into a tokenised training mix, in stages that are written one by one.

Every stage takes (spark, docs, folder), works on all documents the stage before it kept, and returns
documents again; the last returns their tokens. `run` applies them to the folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.byte_bpe import encode_documents
from curbside.llm.jobs import ENGLISH_VOCABULARY, documents, vocabulary
from curbside.llm.language_id import fit_language_models, in_known_languages
from curbside.llm.line_dedup import remove_repeated_lines
from curbside.llm.near_dedup import near_duplicates
from curbside.llm.source_mixing import mixed_documents
from curbside.sinks.storage import stage


def new_name(docs: DataFrame, name: str) -> str:
    """`name`, longer by underscores until no column of `docs` has it."""
    while name in docs.columns:
        name += "_"
    return name


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the collection names; others go."""
    return in_known_languages(docs, fit_language_models(docs))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the runs of lines that earlier ones have. Those with nothing else go.

    The last column, unique once the stage is written, tells rows apart that are equal in all else.
    """
    runs, size, row_no = (new_name(docs, name) for name in ("removed_runs", "removed_size", "row_no"))
    shorter = remove_repeated_lines(docs, counts=(runs, size)).where((F.col(runs) == 0) | F.col("text").rlike("[^ \\t-\\r]"))
    changed = F.when(F.col(runs) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns, F.monotonically_increasing_id().alias(row_no)
    )


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and one of rows equal in id and text: the first by the
    last column, which goes."""
    *names, row_no = docs.columns
    key = F.xxhash64("doc_id", "text")
    dropped = near_duplicates(docs).where("NOT kept").select("row_key", F.lit(-1).cast("long").alias("stays")).distinct()
    again = docs.groupBy(key.alias("row_key")).agg(F.min(row_no).alias("stays"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    gone = dropped.unionByName(again.drop("rows")).checkpoint()
    beyond = (F.xxhash64(docs["doc_id"], docs["text"]) == gone["row_key"]) & (docs[row_no] > gone["stays"])
    return docs.join(gone, beyond, "left_anti").select(*names)


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and offsets of each document, and whether they decode to its text."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    encoded = encode_documents(
        docs.withColumn("text_sha256", digest), vocabulary(ENGLISH_VOCABULARY), decoded=True,
        carried=("lang", "source", "text_sha256"),
    )
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "ids", "token_ends",
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip"),
    )


STAGES = [
    ("language ID", known_languages),
    ("line dedup", unrepeated_lines),
    ("near dedup", distinct_documents),
    ("source mixing", weighted_sources),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of the folder's documents; each stage is written to the shared folder and read back."""
    docs = documents(spark, folder)
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
