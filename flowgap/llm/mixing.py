"""Mix sources to target weights, with repetition capped per source.

Every source has a weight and a size in words. Targets share out the size of
the whole corpus by weight, but no source may be repeated more than
``max_epochs`` times: sources that would need more are held at that cap, and
what they leave is shared by weight among the others until no source is above
its cap (water-filling). A source's documents are then taken whole, each
``floor(target / size)`` times, and a seeded selection of them once more, so
that the words taken come close to the target: they miss it by less than one document.

Rows and edge cases: a null text has no words; a null source is a source of its
own and comes last in the source order; documents without words are never
taken. Repeated rows count as separate documents, but rows that share a
``doc_id`` are selected together. An empty table gives an empty result. Other
columns of the input may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowgap.llm.storage import WORD_PATTERN, store, whole_row
from flowgap.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 17
# Words are first summed per slice of the seeded order, so that only the one slice
# of a source in which its selection ends has to be ordered document by document.
SLICE_BITS = 12


def _words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words per source. ``sizes`` has one row per source: source, source_size.

    Sources in code-point order, null last, take ``weights`` in turn. With
    sources ordered by cap over weight, the capped ones come first: a source is
    capped exactly when its cap is below its share of what the ones before it left.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    cap = F.col("source_size") * max_epochs
    shared = weighted.select(
        "source", "source_size", "weight", cap.alias("cap"),
        F.sum("source_size").over(everything).alias("total"),
        F.coalesce(F.sum(cap).over(before), F.lit(0)).alias("cap_before"),
        F.sum("weight").over(after).alias("weight_left"),
    ).withColumn("capped", F.col("cap") * F.col("weight_left") <= (F.col("total") - F.col("cap_before")) * F.col("weight"))
    held = F.coalesce(F.sum(F.when(F.col("capped"), F.col("cap"))).over(everything), F.lit(0))
    free_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    share = (F.col("total") - held) * F.col("weight") / free_weight
    return shared.select(
        "source", "source_size",
        F.when(F.col("capped"), F.col("cap").cast("double")).otherwise(share).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """Per row of ``docs``: ``row``, a struct of all its columns, with size, source_size, target and copies, the times it is taken.

    Needs the columns doc_id, source and text. Reads the texts twice: once for
    the source sizes and once for the result; only sizes are shuffled.
    """
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = store(docs.select("doc_id", "source", order.alias("place"), _words("text").alias("size")), "mix-sizes")
    slices = sized.groupBy("source", F.shiftright("place", 64 - SLICE_BITS).alias("slice")).agg(F.sum("size").alias("words"))
    slices = store(slices, "mix-slices")
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs.cast("int")).withColumn(
        "extra", F.col("target") - F.col("epochs") * F.col("source_size"))
    plan = _selection_ends(sized, slices, store(plan, "mix-targets"))
    once_more = F.col("extra").isNotNull() & ((order < F.col("next_place")) | F.col("doc_id").eqNullSafe(F.col("top_up")))
    return (
        docs.select(whole_row(docs), "doc_id", "source", _words("text").alias("size"))
        .join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", F.when(F.col("size") > 0, F.col("epochs") + once_more.cast("int")).otherwise(0))
        .select("row", "size", "source_size", "target", "copies")
    )


def _selection_ends(sized: DataFrame, slices: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with the documents taken once more: those before ``next_place`` in the seeded order, and ``top_up``.

    Documents are taken in order while they fit into a source's extra words; the one whose size is
    nearest to what is still missing then tops them up. Sources without extra words take nothing more.
    """
    plan = plan.withColumnRenamed("source", "of")
    of_source = F.col("source").eqNullSafe(F.col("of"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto, before = F.col("upto"), F.col("upto") - F.col("words")
    last = (
        slices.withColumn("upto", F.sum("words").over(running)).join(plan, of_source)
        .filter((F.col("extra") > 0) & (upto > F.col("extra")) & (before <= F.col("extra")) & (F.col("words") > 0))
        .select("of", F.col("slice").alias("last_slice"), before.alias("before"), "extra")
    )
    last = store(last, "mix-last-slices")
    inside = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.col("filled") <= F.col("extra")
    # The last slice always holds a document that does not fit; the selection ends just before the first one.
    ends = (
        sized.join(last, of_source & (F.shiftright("place", 64 - SLICE_BITS) == F.col("last_slice")))
        .withColumn("filled", F.col("before") + F.sum("size").over(inside))
        .groupBy("of").agg(
            F.min(F.when(~fits, F.col("place"))).alias("next_place"),
            (F.first("extra") - F.coalesce(F.max(F.when(fits, F.col("filled"))), F.first("before"))).alias("missing"))
    )
    ends = store(ends, "mix-ends")
    off = F.abs(F.col("size") - F.col("missing"))
    top_up = (
        sized.join(ends, of_source).filter((F.col("place") >= F.col("next_place")) & (off < F.col("missing")))
        .groupBy(F.col("source").alias("name")).agg(F.min_by("doc_id", F.struct(off, "place")).alias("top_up"))
    )
    ends = ends.join(top_up, F.col("of").eqNullSafe(F.col("name")), "left").select(
        F.col("of").alias("name"), "next_place", "top_up")
    plan = plan.join(ends, F.col("of").eqNullSafe(F.col("name")), "left").drop("name")
    extra = F.when(F.col("next_place").isNotNull(), F.col("extra")).alias("extra")
    return store(plan.select("of", "source_size", "target", "epochs", extra, "next_place", "top_up"), "mix-plan")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document's row as often as it is taken, with the columns of ``docs``."""
    mixed = mix_sources(docs, **options).filter("copies > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    mixed = mix_sources(docs)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken, "row.source")
