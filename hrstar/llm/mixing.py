"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrstar.sources.sinks import stage

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def word_count(text: str = "text") -> Column:
    """Words between white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3
) -> DataFrame:
    """Words to take from each source, from rows of (``source``, ``size``).

    Sources in code point order, NULL last, take the weights in turn and share
    the total size by them.  No source gives more than ``max_repeats`` times
    its size; what it cannot give is shared out again by weight.  With sources
    in the order in which they reach that limit, the level of the others is
    the first ``(total - limits so far) / weights left`` that the next source
    can still give.  Both windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    turn = F.row_number().over(by_name) - 1
    shared = F.first(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level")), True)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
        .withColumn("_limit", max_repeats * F.col("source_size").cast("double"))
        .withColumn("_weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))
        .withColumn("_total", F.sum("source_size").over(Window.partitionBy()))
        .withColumn(
            "_level",
            (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            / F.sum("_weight").over(onward),
        )
        .withColumn("_level", shared.over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select(
            "source",
            "source_size",
            "mean_size",
            F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.lit(0.0))).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many copies of each document a mix of the sources takes.

    A source's target over its size is the number of copies expected of its
    documents.  The whole part is certain.  One more copy of some documents
    makes up the rest: they are ranked by their random odds over their
    inclusion odds (Pareto order sampling), and a source takes them in that
    order until its words are spent.  The inclusion odds grow with a
    document's length, from a quarter to four times those of a mean one; what
    all odds of a source have in common leaves the order as it is.

    The last gap is filled with unused documents, the longest that fit first,
    and one that is too long if that brings the source nearer to its target.

    The cut in a source's order is found from word sums over ranges of the
    rank, and only the documents of the range that holds the cut are sorted;
    no task sees all documents of a source.

    Returns id, ``source``, ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` words.  Random numbers come from the id and ``seed``, so
    reruns agree, and rows that repeat an id are drawn together.  Texts
    without words have size 0 and are taken by the same draw, with 0 words.
    """
    spark = docs.sparkSession
    sizes, _ = stage(docs.select(
        F.col(id_col).alias("_id"), F.col(source_col).alias("source"), word_count(text_col).alias("size")
    ), spark, "mix-sizes")

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan, _ = stage(
        source_targets(sizes, weights, max_repeats)
        .withColumn("_whole", F.least(F.lit(max_repeats), F.floor(ratio + 1e-12)).cast("int"))
        .withColumn("_budget", F.greatest(F.lit(0.0), F.col("target") - F.col("_whole") * F.col("source_size")))
        .withColumn("_partly", ratio > F.col("_whole"))  # other sources take whole copies only
        .withColumnRenamed("source", "_of"),
        spark, "mix-plan")

    chance = (F.shiftrightunsigned(F.xxhash64("_id", F.lit(seed)), 11) + 0.5) / float(2**53)
    length = F.greatest(F.lit(0.25), F.least(F.lit(4.0), F.try_divide("size", "mean_size")))
    pareto = chance / (1 - chance) / length
    placed = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
        .withColumn("_rank", pareto / (1 + pareto)).withColumn("_bin", F.floor(F.col("_rank") * BINS).cast("int"))
    )
    in_order = Window.partitionBy("source").orderBy("_bin")
    cuts, _ = stage(
        placed.groupBy("source", "_bin", "_budget").agg(F.sum("size").alias("_words"))
        .withColumn("_upto", F.sum("_words").over(in_order))
        .where(F.col("_upto") > F.col("_budget"))
        .groupBy(F.col("source").alias("_of"))
        .agg(F.min(F.struct("_bin", (F.col("_upto") - F.col("_words")).alias("spent"))).alias("_edge"))
        .select("_of", F.col("_edge._bin").alias("_cut"), F.col("_edge.spent").alias("_spent")),
        spark, "mix-cuts")

    placed = placed.join(cuts, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of").withColumn(
        "_cut", F.coalesce("_cut", F.lit(BINS)))
    first = Window.partitionBy("source").orderBy("_rank", "_id")
    sure = placed.where("_bin != _cut").withColumn("_more", (F.col("_partly") & (F.col("_bin") < F.col("_cut"))).cast("int"))
    fits = F.col("_spent") + F.sum("size").over(first) <= F.col("_budget")
    edge = placed.where("_bin = _cut").withColumn("_more", (F.col("_partly") & fits).cast("int"))
    chosen, _ = stage(sure.unionByName(edge), spark, "mix-chosen")

    gaps = chosen.groupBy(F.col("source").alias("_of")).agg(
        (F.first("_budget") - F.sum(F.col("_more") * F.col("size"))).alias("_gap"))
    unused = (
        chosen.where((F.col("_more") == 0) & (F.col("size") > 0) & (F.col("_whole") < max_repeats))
        .join(gaps, F.col("source").eqNullSafe(F.col("_of"))).where("size < 2 * _gap")
        .groupBy("_of", "_gap", "size").agg(F.min("_id").alias("id"))
        .groupBy("_of", "_gap").agg(F.sort_array(F.collect_list(F.struct("size", "id")), asc=False).alias("_unused"))
    )
    filled, _ = stage(unused.select("_of", _fillers("_gap", "_unused").alias("_fill")), spark, "mix-fill")
    copies = F.col("_whole") + F.greatest(
        "_more", F.coalesce(F.array_contains("_fill", F.col("_id")).cast("int"), F.lit(0)))
    return (
        chosen.join(filled, F.col("source").eqNullSafe(F.col("_of")), "left")
        .withColumn("copies", copies)
        .select(
            F.col("_id").alias(id_col), "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )
    )


def _fillers(gap: str, unused: str) -> Column:
    """Ids of unused documents, one of each size in descending order, that fill a gap of words.

    Each is taken if it fits in what is left.  The shortest that does not fit
    is added if less than twice what is left in the end.
    """
    none = F.transform(F.slice(unused, 1, 0), lambda d: d["id"])
    start = F.struct(F.col(gap).alias("left"), none.alias("ids"))
    taken = F.aggregate(unused, start, lambda state, d: F.when(
        d["size"] <= state["left"],
        F.struct((state["left"] - d["size"]).alias("left"), F.array_append(state["ids"], d["id"]).alias("ids")),
    ).otherwise(state))
    over = F.array_min(F.filter(unused, lambda d: (d["size"] > taken["left"]) & (d["size"] < 2 * taken["left"])))
    return F.when(over.isNull() | F.array_contains(taken["ids"], over["id"]), taken["ids"]).otherwise(
        F.array_append(taken["ids"], over["id"]))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: ``copies`` rows each, none where it is 0."""
    taken = mix.where("copies > 0").groupBy(F.col(id_col).alias("_taken")).agg(F.max("copies").alias("_copies"))
    return (
        docs.select(F.struct("*").alias("_doc"))
        .join(taken, F.col(f"_doc.{id_col}").eqNullSafe(F.col("_taken")))
        .select("_doc", F.explode(F.sequence(F.lit(1), "_copies")))
        .select("_doc.*")
    )
