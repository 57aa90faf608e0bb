"""Mixing sources to target weights with thresholds on a hash of each document.

Every source gets a target number of words. A source above its target keeps the documents whose hash
lies under a threshold; one below it repeats all documents as often as fits and repeats those under
the threshold once more. Thresholds come from histograms of words by source and hash bucket, and only
the bucket that holds the budget's edge is split further, so nothing is ever sorted. Where the document at
the edge is too long for what is left of the budget, the search goes on among later ones that fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import join_small

WORD = "[^ \t-\r]+"
# Each level splits a bucket by 12 more bits of the hash; three levels tell 6.9e10 documents apart.
LEVEL_BITS = 12
LEVELS = 3
# A source this share short of its budget goes on behind the document that did not fit.
NEAR_ENOUGH = 0.02
MAX_RANGES = 8
# Per-source tables up to this many rows are broadcast to the documents.
MAX_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Per source (source_key, source, source_size): its target in words.

    Sources in code point order (NULL last) take the weights in turn. Together the targets equal all
    words; none exceeds max_repeats times its source's size, and what is cut off goes to the others by
    weight. With sources ordered by the level at which they are full, the common level is the largest
    of (words left once the sources before are full) / (weight from here on).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "cap", F.col("source_size") * max_repeats
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_from_here = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    words = F.sum("source_size").over(everything)
    levels = weighted.withColumn("level", (words - full_before) / weight_from_here)
    target = F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source_key", "source", "source_size", target.alias("target"))


def hash_part(level: int) -> Column:
    """The bits of the document's hash that tell buckets of this level apart."""
    return F.expr(f"shiftrightunsigned(draw, {64 - LEVEL_BITS * level}) & {(1 << LEVEL_BITS) - 1}")


def budget_edges(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: edge (leading hash bits at which its budget runs out) and whether they still fit.

    `budgets` has source_key and budget; `sized` has source_key, size and the hash, draw.
    """
    edges = budgets.select("source_key", "budget", F.lit(0).cast("long").alias("edge"))
    for level in range(1, LEVELS + 1):
        inside = join_small(sized, edges, "source_key", max_rows=MAX_BROADCAST_SOURCES)
        if level > 1:
            inside = inside.where(F.expr(f"shiftrightunsigned(draw, {64 - LEVEL_BITS * (level - 1)}) = edge"))
        buckets = inside.groupBy("source_key", hash_part(level).alias("bucket")).agg(
            F.sum("size").alias("words"), F.first("budget").alias("budget"), F.first("edge").alias("edge")
        )
        up_to = Window.partitionBy("source_key").orderBy("bucket")
        running = buckets.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        # The edge lies in the last bucket that starts within the budget.
        last = running.where("before <= budget").groupBy("source_key").agg(
            F.max(F.struct("bucket", "words", "before", "budget", "edge")).alias("at")
        )
        edges = last.select(
            "source_key",
            (F.col("at.budget") - F.col("at.before")).alias("budget"),
            F.expr(f"at.edge * {1 << LEVEL_BITS} + at.bucket").alias("edge"),
            F.col("at.words").alias("words"),
        ).checkpoint()
    # What shares even the last bits stands or falls together.
    fits = F.col("words") <= F.col("budget")
    left = F.col("budget") - F.when(fits, F.col("words")).otherwise(0)
    return edges.select("source_key", "edge", "words", fits.alias("edge_fits"), left.cast("double").alias("left")).checkpoint()


def leading_bits() -> Column:
    """The bits of the document's hash that edges are found on."""
    return F.expr(f"shiftrightunsigned(draw, {64 - LEVEL_BITS * LEVELS})")


def budget_ranges(sized: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source: ranges, the parts of the hash line that its budget pays for.

    A range takes documents of at most `longest` words after `after`, up to `edge`, which is in it or not. Later
    ranges use what the document at the edge of the one before was too long for. If what is left in the end
    is more than half of such a document, the shortest of them is taken after all.
    """
    found = []
    start = budgets.select("source_key", "budget", F.lit(-1).cast("long").alias("after"), F.lit(None).cast("double").alias("longest"))
    for _ in range(MAX_RANGES):
        if found:
            rest = join_small(sized, start.select("source_key", "after", "longest"), "source_key", max_rows=MAX_BROADCAST_SOURCES)
            inside = rest.where((leading_bits() > F.col("after")) & (F.col("size") <= F.col("longest"))).drop("after", "longest")
        else:
            inside = sized
        edges = budget_edges(inside, start).join(start.drop("budget"), "source_key")
        found.append(edges.select("source_key", F.struct("words", "after", "longest", "edge", "edge_fits").alias("range"), "left"))
        start = edges.join(budgets, "source_key").where(F.col("left") > F.col("budget") * NEAR_ENOUGH).select(
            "source_key", F.col("left").alias("budget"), F.col("edge").alias("after"), F.col("left").alias("longest")
        ).checkpoint()
        if start.isEmpty():
            break
    ranges = reduce(DataFrame.unionByName, found).groupBy("source_key").agg(F.collect_list("range").alias("ranges"), F.min("left").alias("left"))
    shortest = F.array_min(F.filter("ranges", lambda r: ~r["edge_fits"] & (r["words"] < 2 * F.col("left"))))
    return ranges.withColumn("shortest", shortest).select(
        "source_key",
        F.transform("ranges", lambda r: r.withField("edge_fits", r["edge_fits"] | F.coalesce(r == F.col("shortest"), F.lit(False)))).alias("ranges"),
    )


def sized_documents(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """`docs` with the columns that mixing works on: source_key (never NULL), size and draw (the hash)."""
    text = F.coalesce(docs[text_column], F.lit(""))
    source = docs[source_column].cast("string")
    return docs.withColumns(
        {
            "source_key": F.coalesce(F.concat(F.lit("="), source), F.lit("")),
            "size": F.regexp_count(text, F.lit(WORD)).cast("long"),
            "draw": F.xxhash64(docs[id_column], text),
        }
    )


def mixing_plan(sized: DataFrame, source_column: str, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """One row per source: its size and target, how often every document is taken, and in which ranges of the
    hash documents are taken once more."""
    totals = sized.groupBy("source_key").agg(
        F.first(F.col(source_column).cast("string")).alias("source"), F.sum("size").alias("source_size")
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (
        source_targets(totals, weights, max_repeats)
        .withColumn("whole", whole.cast("long"))
        .withColumn("budget", F.col("target") - F.col("whole") * F.col("source_size"))
        .checkpoint()
    )
    return targets.join(budget_ranges(sized, targets), "source_key").drop("source", "budget").checkpoint()


def with_repeats(sized: DataFrame, plan: DataFrame, max_repeats: int) -> DataFrame:
    """`sized` with the columns of `plan` and repeats, the times a document is taken."""
    def taken(part: Column) -> Column:
        under = (leading_bits() < part["edge"]) | ((leading_bits() == part["edge"]) & part["edge_fits"])
        return under & (leading_bits() > part["after"]) & F.coalesce(F.col("size") <= part["longest"], F.lit(True))

    under = F.exists("ranges", taken)
    return join_small(sized, plan, "source_key", max_rows=MAX_BROADCAST_SOURCES).withColumn(
        "repeats", F.least(F.col("whole") + under.cast("long"), F.lit(max_repeats)).cast("int")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, repeats, taken (= size * repeats).

    Size is the number of words; a NULL or blank text has none and adds none to a mix. NULL is a source
    of its own. The choice depends on ids and texts only, so reruns agree, and rows that share both are
    chosen together. An empty input gives no rows; other columns are ignored.
    """
    chosen = docs.select(
        docs[id_column].alias("doc_id"), docs[text_column].alias("text"), docs[source_column].alias("source")
    )
    sized = sized_documents(chosen, "doc_id", "text", "source").drop("text").checkpoint()
    plan = mixing_plan(sized, "source", weights, max_repeats)
    return with_repeats(sized, plan, max_repeats).select(
        "doc_id", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[int] = (1, 2, 3),
    max_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: the rows of `docs`, unchanged, each as often as mix_sources takes it.

    Only the sizes are staged; the plan of a row per source goes to the documents where they are.
    """
    chosen = docs.select(*[docs[c].alias(f"_{i}") for i, c in enumerate(docs.columns)])
    name = {c: f"_{i}" for i, c in enumerate(docs.columns)}
    sized = sized_documents(chosen, name[id_column], name[text_column], name[source_column])
    narrow = sized.select(name[source_column], "source_key", "size", "draw").checkpoint()
    plan = mixing_plan(narrow, name[source_column], weights, max_repeats)
    taken = with_repeats(sized, plan, max_repeats).where("repeats > 0")
    return taken.select(
        *[F.col(n).alias(c) for c, n in name.items()], F.explode(F.array_repeat(F.lit(1), F.col("repeats"))).alias("_copy")
    ).drop("_copy")
