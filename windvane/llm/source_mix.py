"""Mixing the sources of a corpus in given proportions, with repeats where a source is too small.

A source that shall give more words than it has is first taken whole, as often as that
fits.  The rest comes from Pareto order sampling: every document draws a random number,
its odds are divided by the odds that the document shall be taken with, and the documents
with the smallest quotients are taken until the source's words are reached.  So chances
may differ between documents while the size of the sample is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.session import work_path

#: Groups of quotients whose words are summed up before single documents are ranked.
RANK_GROUPS = 65_536
_DRAWS = 2**52


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float, most: float) -> dict[str | None, float]:
    """How many words each source shall give: ``share`` of all words, by weight, and at most ``most`` times its own.

    Weights go to the sources by code point, null last, and repeat.  What a source can't
    give is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), set(names), {}
    while open_names:
        rate = left / sum(weight[name] for name in names if name in open_names)
        full = [name for name in names if name in open_names and rate * weight[name] > most * sizes[name]]
        if not full:
            return targets | {name: rate * weight[name] for name in names if name in open_names}
        targets |= {name: float(most * sizes[name]) for name in full}
        left -= sum(targets[name] for name in full)
        open_names.difference_update(full)
    return targets


def measured(docs: DataFrame, seed: int = 0, odds: str | None = None) -> DataFrame:
    """``docs`` (doc_id, text, source) as doc_id, source, size in words, and the document's draw.

    ``odds`` names a column with how much rather than others of its source a document shall be
    taken, for instance a score of its quality; null or nothing positive counts as 1.
    """
    number = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(_DRAWS)) + 0.5
    own = F.col(odds).cast("double") if odds else F.lit(1.0)
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        (number / (_DRAWS - number) / F.when(own > 0, own).otherwise(1.0)).alias("draw"),
    )


def with_copies(rows: DataFrame, weights: Sequence[float], share: float, most: float = 2.0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document, to rows of ``measured``.

    A source's words differ from its target by half a document at most.  The same documents give the
    same mix, however they are stored.  Rows without text have no words; a null source is a source of
    its own; rows that repeat both doc_id and text are taken alike, which may exceed that half
    document; an empty table gives no rows.  Spark's driver keeps one entry for each source.
    """
    spark = rows.sparkSession
    sizes = {row["source"]: row["size"] for row in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    plan = []
    for name, target in targets.items():
        rate = target / sizes[name] if sizes[name] else 0.0
        whole, chance = int(rate), rate % 1
        plan.append((name, sizes[name], target, whole, chance / (1 - chance), target - whole * sizes[name]))
    schema = "source string, source_size long, target double, whole int, inclusion_odds double, missing double"
    planned = spark.createDataFrame(plan, schema).withColumnRenamed("source", "planned_source")
    ranked = rows.join(planned, F.col("source").eqNullSafe(F.col("planned_source")))
    # A source that needs no more than its whole copies has odds of 0, so that no document comes first.
    quotient = F.when(F.col("inclusion_odds") > 0, F.col("draw") / F.col("inclusion_odds"))
    ranked = ranked.withColumn("quotient", quotient)
    last = _last_taken(ranked.where("quotient is not null and size > 0"))
    last = last.withColumnRenamed("planned_source", "last_source")
    taken = ranked.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
    extra = F.coalesce((F.col("quotient") <= F.col("last_quotient")).cast("int"), F.lit(0))
    return taken.select(*rows.columns, "source_size", "target", (F.col("whole") + extra).alias("copies"))


def _last_taken(ranked: DataFrame) -> DataFrame:
    """The quotient of the last document that each source still takes."""
    group = F.least(F.floor(F.col("quotient") / (1 + F.col("quotient")) * RANK_GROUPS), F.lit(RANK_GROUPS - 1))
    ranked = ranked.select("planned_source", "missing", "quotient", "size", group.alias("rank_group"))
    groups = ranked.groupBy("planned_source", "missing", "rank_group").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("planned_source").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0))).where("before < missing")
    # The last of these groups is taken in part: its documents are ranked one by one.
    split = groups.groupBy(F.col("planned_source").alias("split_source")).agg(F.max(F.struct("rank_group", "before")).alias("split"))
    same = F.col("planned_source").eqNullSafe(F.col("split_source")) & (F.col("rank_group") == F.col("split.rank_group"))
    within = Window.partitionBy("planned_source").orderBy("quotient").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("split.before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    single = ranked.join(split, same).withColumn("words", words)
    fits = F.col("words") + F.col("size") / 2 <= F.col("missing")
    single = single.groupBy("planned_source").agg(F.max(F.when(fits, F.col("quotient"))).alias("in_split"), F.first("split.rank_group").alias("split_group"))
    return single.select("planned_source", F.coalesce("in_split", F.col("split_group") / (RANK_GROUPS - F.col("split_group"))).alias("last_quotient"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn, and give one and a half times all words."""
    path = work_path(spark, "measured-documents")
    measured(spark.read.parquet(f"{tables_dir}/documents.parquet")).write.parquet(path)
    mix = with_copies(spark.read.parquet(path), weights=(5, 2, 1), share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
