"""Mixing the documents of many sources to target weights by systematic sampling.

Within a source every document expects the same number of copies, target / size. The
expected copies are summed in order of document size, one random offset per source is
added, and a document is emitted once for each whole number that its stretch of the sum
crosses. Going by size makes every size class contribute its share of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: About so many documents are numbered in one task.
STRATUM = 100_000


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """``sizes`` (one row per source: source, source_size, more) with each source's target.

    Sources by code point, null last, take the weights in turn. Targets add up to ``share`` of
    all words and follow the weights, except that none exceeds ``most_repeats`` times its source:
    what is cut off goes to the others by weight. So each target is the smaller of that bound and
    one common level times the weight. Sorted by the level at which they reach their bound, the
    sources give the common level by running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("words", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full_before", F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("words") - F.col("full_before")) / F.col("weight_left"))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")))
        .drop("weight", "most", "full_at", "words", "full_before", "weight_left", "level")
    )


def draw(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    ``docs`` needs doc_id, source and text; other columns are ignored. size counts words, and
    null text has none; taken is copies times size. Null sources form one source. With a whole
    ``most_repeats`` no document is taken more often than that. Equal rows are drawn each.
    Reruns with one seed agree.
    """
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # tells null from empty, and joins
    sized = stored(
        docs.select("doc_id", "source", word_count("text").alias("size"))
        .withColumn("key", key)
        .withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 4))
        .withColumn("draw_order", F.xxhash64("doc_id", F.lit(seed))),
        "sizes",
    )
    # A size class with many documents is dealt to several strata, so that none is numbered in one task.
    classes = sized.groupBy("key", "size_class").agg(
        F.ceil(F.count("*") / STRATUM).alias("parts"), F.first("source").alias("source"), F.sum("size").alias("words")
    )
    classes = stored(classes, "size-classes")
    targets = source_targets(
        classes.groupBy("key").agg(F.first("source").alias("source"), F.sum("words").alias("source_size")),
        list(weights), share, most_repeats,
    ).drop("source")
    dealt = sized.join(classes.select("key", "size_class", "parts"), ["key", "size_class"]).withColumn(
        "part", F.pmod("draw_order", "parts")
    )
    falling = Window.partitionBy("key").orderBy(F.desc("size_class"), "part")
    before = dealt.groupBy("key", "size_class", "part").agg(F.count("*").alias("docs")).select(
        "key", "size_class", "part", (F.sum("docs").over(falling) - F.col("docs")).alias("before")
    )
    in_stratum = Window.partitionBy("key", "size_class", "part").orderBy(F.desc("size"), "draw_order", "doc_id")
    crossed = lambda place: F.floor(F.col(place) * F.col("expected") + F.col("offset"))
    return (
        dealt.withColumn("place", F.row_number().over(in_stratum))
        .join(before, ["key", "size_class", "part"])
        .join(targets, "key")
        .withColumn("expected", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
        .withColumn("offset", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 32)) / float(1 << 32))
        .withColumn("from", F.col("place") + F.col("before") - 1)
        .withColumn("to", F.col("place") + F.col("before"))
        .withColumn("copies", crossed("to") - crossed("from"))
        .selectExpr("doc_id", "size", "source_size", "target", "copies", "copies * size AS taken")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as ``draw`` says, columns unchanged.

    Needs distinct doc_ids; rows with a null doc_id are left out.
    """
    taken = draw(docs, **options).filter("copies > 0")
    copies = taken.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return docs.join(copies, docs["doc_id"] == copies["doc_id"]).select(*[docs[c] for c in docs.columns])
