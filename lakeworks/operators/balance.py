"""Choosing one of several places for each item so that no place gets far more than it must.

All items start at a place picked by a hash. Then, in rounds, places with too much pass items on towards places with room, over
others if need be. Where no such way is left, the load is unavoidable and the goal is raised to it. The rounds run over the stored
items; only one number for each place passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.session import stored

#: How far above the unavoidable load a place may go before items move, beside the largest item.
SLACK = 1.05
UNREACHED = 1 << 20


def _by_place(values: Sequence[float], place: Column | str) -> Column:
    """The place's entry in a list; written as one text, which Spark turns into an array once."""
    return F.get(F.split(F.lit(",".join(map(str, values))), ",").cast("array<double>"), F.col(place) if isinstance(place, str) else place)


def _coin(key: str, *seeds: int) -> Column:
    """A number from 0 to 1 that depends on the item and the seeds alone, so a repeated task decides alike."""
    return F.pmod(F.xxhash64(key, *map(F.lit, seeds)), F.lit(1 << 30)) / (1 << 30)


def _numbered_places(items: DataFrame, key: str, size: str, places: str) -> tuple[list[str], DataFrame]:
    """The names of all places, and the items with the numbers of their own places."""
    single = items.select(key, F.greatest(F.col(size), F.lit(0)).alias("size"), F.explode(F.array_distinct(places)).alias("name")).where("name IS NOT NULL")
    names = sorted(row.name for row in single.select("name").distinct().collect())
    numbers = items.sparkSession.createDataFrame(list(enumerate(names)), "number int, name string")
    return names, single.join(numbers, "name").groupBy(key, "size").agg(F.sort_array(F.collect_list("number")).alias("open"))


def _distances(placed: DataFrame, loads: list[int], goal: float, crowded: list[int]) -> list[int]:
    """For each place, over how many others its items can get to one below the goal; stops when the crowded ones are known."""
    far = [0 if load <= goal else UNREACHED for load in loads]
    for distance in range(1, len(loads) + 1):
        if all(far[i] < UNREACHED for i in crowded):
            break
        beside = F.exists("open", lambda place: _by_place(far, place) == distance - 1)
        found = placed.where((_by_place(far, "place") == UNREACHED) & beside).select("place").distinct().collect()
        if not found:
            break
        for row in found:
            far[row.place] = distance
    return far


def assign_evenly(items: DataFrame, key: str, size: str, places: str) -> DataFrame:
    """(key, place): one of the names in each item's array ``places``; items without a name are absent. ``key`` is unique.

    If M is the greatest mean load of any set of places by items that have no place outside it, no place gets more than 1.05 M plus
    the largest item. A negative size counts as 0.
    """
    names, numbered = _numbered_places(items, key, size, places)
    first = F.get("open", F.pmod(F.xxhash64(key), F.size("open")).cast("int"))
    placed = stored(numbered.withColumn("place", first), "places")
    largest = placed.agg(F.max("size")).first()[0] or 0
    goal, turn = 0.0, 0
    while True:
        found = dict(placed.groupBy("place").agg(F.sum("size")).collect())
        loads = [found.get(i, 0) for i in range(len(names))]
        goal = max(goal, SLACK * sum(loads) / max(1, len(loads)))
        crowded = [i for i, load in enumerate(loads) if load > goal + largest]
        if not crowded:
            break
        far = _distances(placed, loads, goal, crowded)
        closed = [load for load, distance in zip(loads, far) if distance == UNREACHED]
        if any(far[i] == UNREACHED for i in crowded):  # these share what only they can take
            goal = SLACK * sum(closed) / len(closed)
            continue
        turn += 1
        share = [1 - goal / load if load > goal + largest else 0 for load in loads]
        nearer = F.filter("open", lambda place: _by_place(far, place) == _by_place(far, "place") - 1)
        offered = (placed.withColumn("nearer", F.when(_coin(key, turn, 1) < _by_place(share, "place"), nearer))
                   .withColumn("next", F.get("nearer", F.pmod(F.xxhash64(key, F.lit(turn)), F.greatest(F.size("nearer"), F.lit(1))).cast("int"))))
        offers = dict(offered.where("next IS NOT NULL").groupBy("next").agg(F.sum("size")).collect())
        taken = [1 if far[i] else min(1.0, (goal + largest - loads[i]) / max(1, offers.get(i, 0))) for i in range(len(names))]
        moves = _coin(key, turn, 2) < _by_place(taken, "next")
        placed = stored(offered.withColumn("place", F.when(moves, F.col("next")).otherwise(F.col("place"))).drop("nearer", "next"), "places")
    numbers = items.sparkSession.createDataFrame(list(enumerate(names)), "place int, name string")
    return placed.join(numbers, "place").select(key, F.col("name").alias("place"))
