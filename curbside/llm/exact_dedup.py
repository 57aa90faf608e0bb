"""Exact duplicates of documents: a two-pass Bloom filter decides which rows have to be compared.

Texts are equal when they are identical after deleting white space. The first pass writes one narrow
fingerprint row per document and marks every filter bit that two rows hit. The second pass tests each
fingerprint against those bits: only rows that may repeat are shuffled by fingerprint, all others are
final where they stand. Texts themselves never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \t-\r]+"
# One bitmap row holds this many bits (4 KB), the size Spark's bitmap functions work with.
BITMAP_BITS = 32_768
BITS_PER_ROW = 16
# 64 MB. A fuller filter only lets more unrepeated rows through to the shuffle.
MAX_FILTER_BITS = 1 << 29


def repeat_filter(prints: DataFrame) -> DataFrame:
    """Bitmaps of the filter bits that at least two rows of `prints` (column slot) fall on."""
    repeated = prints.groupBy("slot").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return repeated.groupBy(F.expr(f"slot div {BITMAP_BITS}").alias("bitmap_no")).agg(
        F.bitmap_construct_agg(F.expr(f"slot % {BITMAP_BITS}")).alias("bitmap")
    )


def filter_bits(rows: int) -> int:
    """Size of a filter for so many rows, in whole bitmaps."""
    wanted = min(MAX_FILTER_BITS, BITS_PER_ROW * rows)
    return max(1, -(-wanted // BITMAP_BITS)) * BITMAP_BITS


def may_repeat(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """`rows` (with a column slot) and a column may_repeat: whether another row can have the same slot.

    `bitmaps` comes from repeat_filter, whose size filter_bits bounds, and so can be broadcast.
    """
    byte = F.conv(F.hex(F.expr(f"substring(bitmap, cast(slot % {BITMAP_BITS} div 8 as int) + 1, 1)")), 16, 10)
    is_set = byte.cast("int").bitwiseAND(F.expr("shiftleft(1, cast(slot % 8 as int))")) != 0
    return (
        rows.withColumn("bitmap_no", F.expr(f"slot div {BITMAP_BITS}"))
        .join(F.broadcast(bitmaps), "bitmap_no", "left")
        .withColumn("may_repeat", F.coalesce(is_set, F.lit(False)))
        .drop("bitmap", "bitmap_no", "slot")
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters stays, then the smallest id (a NULL id counts as
    the smallest); of rows equal in both, exactly one stays. NULL texts count as empty, so all texts
    without a visible character form one group. An empty input gives no rows; other columns of `docs`
    are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    prints = docs.select(
        F.col(id_column).alias("doc_id"),
        F.length(text).alias("length"),
        F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row_no"),
    ).checkpoint()

    slotted = prints.withColumn("slot", F.pmod(F.xxhash64("digest"), F.lit(filter_bits(prints.count()))))
    tested = may_repeat(slotted, repeat_filter(slotted.select("slot")))

    sha = F.lower(F.hex("digest")).alias("text_sha256")
    single = tested.where(~F.col("may_repeat")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), sha,
    )
    candidates = tested.where("may_repeat").drop("may_repeat")
    groups = candidates.groupBy("digest").agg(
        F.min(F.struct(-F.col("length"), "doc_id", "row_no")).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    )
    # A computed key gives the join a shuffle of its own, of which Spark can split skewed partitions.
    groups = groups.withColumn("digest", F.concat("digest", F.lit(b"")))
    grouped = candidates.join(groups, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("best.row_no")).alias("kept"), sha,
    )
    return single.unionByName(grouped)
