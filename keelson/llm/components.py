"""Distributed union-find: connected components of a link table.

Links are kept as (larger id, smaller id).  Two steps alternate until nothing
changes: every link is moved to the smallest neighbour of its lower end, and
the neighbours of every node are moved to the smallest among them.  Trees
flatten into stars in a logarithmic number of rounds.  Both steps are a grouped
minimum and a join, so a node with very many links is never held by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.staging import Stage


def _state(links: DataFrame) -> tuple:
    """A count and two sums that tell link tables apart; sums stay far below overflow."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo") % F.lit(1 << 30)),
                    F.sum(F.xxhash64("lo", "hi") % F.lit(1 << 30))).first()
    return tuple(row)


def connected_components(links: DataFrame, stage: Stage, name: str = "components") -> DataFrame:
    """Map every id in the two columns of ``links`` to the smallest id it is connected with.

    Returns ``node, component``.  Links from an id to itself are ignored, so
    ids without any other link do not appear.
    """
    a, b = links.columns
    current = (links.where(F.col(a) != F.col(b))
               .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    current = stage.write(current, f"{name}-0")
    before, turn = _state(current), 0
    while before[0]:
        turn += 1
        lowest = current.groupBy("hi").agg(F.min("lo").alias("low"))
        moved = (current.join(lowest.withColumnRenamed("hi", "lo"), "lo", "left")
                 .select("hi", F.coalesce("low", "lo").alias("lo")))
        lowest = moved.groupBy("hi").agg(F.min("lo").alias("low"))
        gathered = (moved.join(lowest, "hi").where(F.col("lo") != F.col("low"))
                    .select(F.col("lo").alias("hi"), F.col("low").alias("lo")))
        current = stage.write(gathered.unionByName(lowest.withColumnRenamed("low", "lo")).distinct(), f"{name}-{turn}")
        after = _state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
