"""Registered names that are spelt almost like a given text, without comparing all pairs.

A name that is cut into two parts more than there are edits keeps at least two parts whole,
and edits move these by a few places at most.  So texts and names meet where they share
two parts in such places, and only these pairs have their edits counted.  One part alone
would be a syllable that many names have.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_name(text: Column) -> Column:
    """Lower case without leading and trailing spaces."""
    return F.lower(F.trim(text))


def _part_start(length: Column, part: Column, edits: int) -> Column:
    return F.floor(length * part / (edits + 2)).cast("int")


def _two_parts(text: str, edits: int, shifts: tuple[Column, Column]) -> Column:
    """Hash of two parts of ``text``, cut as a name of ``length`` is and moved by ``shifts``."""
    pieces = []
    for part, shift in zip((F.col("parts.one"), F.col("parts.two")), shifts):
        start = _part_start(F.col("length"), part, edits)
        pieces.append(F.substr(text, start + shift + 1, _part_start(F.col("length"), part + 1, edits) - start))
    return F.xxhash64("length", "parts", *pieces)


def nearest_names(texts: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """For each of ``texts`` (asked) all of ``names`` (name) with the fewest edits, ``edits`` at most: asked, name, distance.

    Both hold distinct texts.  An edit inserts, deletes or replaces one character.  Texts without such a name have no row.
    """
    pairs = [F.struct(F.lit(one).alias("one"), F.lit(two).alias("two")) for one, two in combinations(range(edits + 2), 2)]
    unmoved = F.lit(0), F.lit(0)
    cut = names.withColumn("length", F.length("name")).withColumn("parts", F.explode(F.array(*pairs)))
    cut = cut.select("name", _two_parts("name", edits, unmoved).alias("key"))

    # Each insertion or deletion moves what follows by one place: before the first part, between the two, or after them.
    steps = range(-edits, edits + 1)
    moves = [(a, a + b, a + b + c) for a, b, c in product(steps, repeat=3) if abs(a) + abs(b) + abs(c) <= edits]
    moves = [F.struct(*[F.lit(n).alias(name) for n, name in zip(move, ("one", "two", "end"))]) for move in moves]
    # The texts take little space but much work: a fixed number of partitions keeps them from being merged into one task.
    spread = texts.repartition(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    looking = spread.withColumn("move", F.explode(F.array(*moves))).withColumn("length", F.length("asked") - F.col("move.end"))
    looking = looking.where("length >= 0").withColumn("parts", F.explode(F.array(*pairs)))
    at = [_part_start(F.col("length"), F.col(f"parts.{part}"), edits) + F.col(f"move.{part}") for part in ("one", "two")]
    looking = looking.where((at[0] >= 0) & (at[1] >= 0))
    looking = looking.select("asked", _two_parts("asked", edits, (F.col("move.one"), F.col("move.two"))).alias("key"))

    distance = F.levenshtein("asked", "name", edits)
    near = looking.join(cut, "key").select("asked", "name", distance.alias("distance")).where("distance >= 0").distinct()
    nearest = F.rank().over(Window.partitionBy("asked").orderBy("distance"))
    return near.withColumn("place", nearest).where("place = 1").select("asked", "name", "distance")
