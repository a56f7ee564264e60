"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SEED = 20240229
CELLS_PER_SIZE = 16  # parts into which documents of one source and size are dealt
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(totals: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """Each source's target size, from ``totals`` (``no_source``, ``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  A target never
    exceeds ``most_copies`` times its source; what is cut off goes to the others by weight.
    With sources ordered by limit per unit of weight, those at their limit are a prefix, so
    running sums give the common rate of the rest.  ``totals`` has one row per source, which
    is what meets in one task here, never documents.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy("no_source", "source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "no_source", "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    return (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.lit(float(most_copies)) * F.col("source_size"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn(
            "weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        )
        .withColumn("rate", F.col("left") / F.col("weight_left"))
        # The first source below its limit at its own rate has the rate of all that follow.
        .withColumn("open", F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate")))
        .withColumn("rate", F.min("open").over(everything)["rate"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("rate") * F.col("weight"), F.col("limit"))))
        .select("no_source", "source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Number of copies the mix takes of each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns one row per input row: ``doc`` (the row as a struct, so no column can clash),
    ``size`` (words), ``source_size``, ``target`` and ``copies``.  Within a source every row
    expects target / source_size copies.  Rows are ordered by size, their expected copies
    summed up with one random offset per source, and a row is taken once per whole number
    that its part of the sum crosses.  The order by size keeps the words taken within about
    one document of the target.

    Ranks come from counts per (source, size, part), so no task sorts a whole source.
    ``size`` replaces the word count.  Null texts have size 0, null sources form one source,
    repeated rows are taken as rows of their own, and an empty table gives an empty result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)) if size is None else size, F.lit(0)).cast("long")
    cell = ["no_source", "source", "size", "part"]
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col("source").isNull().alias("no_source"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        size.alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CELLS_PER_SIZE)).alias("part"),
    )
    cells = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("no_source", "source").orderBy("size", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    totals = rows.groupBy("no_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, most_copies)
    offset = F.pmod(F.xxhash64("no_source", "source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rank = F.col("earlier") + F.row_number().over(Window.partitionBy(*cell).orderBy("doc.doc_id"))
    return (
        rows.join(cells.join(targets, ["no_source", "source"]), cell)
        .withColumn("rank", rank)
        .select(
            "doc",
            "size",
            "source_size",
            "target",
            (F.floor(each * F.col("rank") + offset) - F.floor(each * (F.col("rank") - 1) + offset)).alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its own columns."""
    taken = mix_sources(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    # Words are counted first, so that no text is shuffled.
    docs = read_table(spark, root, "documents").select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("words"))
    return mix_sources(docs, F.col("words")).select(
        F.col("doc.doc_id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )
