"""Link similar items through shared keys without forming all pairs of a key's items.

Every key names a leader, its most central item.  Items are compared with the
leaders of their keys first.  Groups of copies fall together in that step, so
only the items that stay apart from a key's main group are then compared with
the rest of that key's items.  Most of these pairs are ruled out unseen: what
either set has alone, and how far both are from the leader, bounds how similar
they can be.  Two items that share a key end up in one component, compared, or
proven dissimilar, so no link that joins components is lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage.llm.components import connected_components
from triage.llm.tables import cut


def linked_components(postings: DataFrame, sets: DataFrame, percent: int,
                      likely: Callable[[DataFrame], DataFrame] = lambda pairs: pairs) -> DataFrame:
    """Components of items that share a key and have 100 * |both| >= percent * |either|.

    ``postings`` has ``key``, ``id`` (long), ``size`` (elements of the item's set)
    and ``centrality``; ``sets`` has ``id`` and ``items``, an array of distinct longs.
    ``likely`` may drop pairs ``a``, ``b`` before their full sets are compared.
    Returns ``id``, ``label`` (the component's smallest id) for linked items.
    """
    rank = F.struct("centrality", (-F.col("id")).alias("low"), "id", "size")
    leaders = (postings.groupBy("key").agg(F.max(rank).alias("top"))
               .select("key", F.col("top.id").alias("leader"), F.col("top.size").alias("leader_size")))
    stars = (postings.join(leaders, "key").where("id != leader")
             .where(_possible(F.col("size") + F.col("leader_size"), F.abs(F.col("size") - F.col("leader_size")), percent))
             .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())
    measured = cut(differences(likely(stars), sets))
    links = measured.where(_possible(F.col("total"), F.col("difference"), percent)).select("a", "b")
    labels = connected_components(links)

    grouped = postings.join(labels, "id", "left").withColumn("group", F.coalesce("label", "id")).drop("label")
    mains = (grouped.groupBy("key")
             .agg(F.max(F.struct("centrality", (-F.col("id")).alias("low"), "id", "group")).alias("top"),
                  F.min("group").alias("first"), F.max("group").alias("last"))
             .where("first != last").select("key", F.col("top.id").alias("leader"), F.col("top.group").alias("main")))
    mixed = cut(grouped.join(mains, "key").select("key", "id", "size", "group", "leader", "main"))
    # An id with several sets has no single distance, so nothing is concluded from it.
    distances = (measured.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("difference").alias("distance"))
                 .where("n = 1").drop("n"))
    # Items have few keys each; a pair that shares several is formed under the first of them alone.
    keys = cut(mixed.groupBy("id").agg(F.collect_set("key").alias("keys")))
    known = cut(mixed.withColumns({"a": F.least("id", "leader"), "b": F.greatest("id", "leader")})
                .join(distances, ["a", "b"], "left").drop("a", "b")
                .join(keys, "id").join(own_items(sets, keys.select("id")), "id", "left"))

    strays = (known.where("group != main")
              .select("key", *(F.col(c).alias(f"stray_{c}") for c in ("id", "size", "group", "distance", "own", "keys"))))
    apart = (strays.join(known.where("id != leader"), "key")
             .where("group != stray_group and (group = main or id < stray_id)")
             .where(_possible(F.col("size") + F.col("stray_size"), _least_difference(), percent)
                    & (F.col("key") == F.array_min(F.array_intersect("keys", "stray_keys"))))
             .select(F.least("id", "stray_id").alias("a"), F.greatest("id", "stray_id").alias("b")).distinct())
    late = (differences(likely(apart), sets)
            .where(_possible(F.col("total"), F.col("difference"), percent)).select("a", "b"))
    return connected_components(links.union(late))


def _possible(total: Column, difference: Column, percent: int) -> Column:
    """Whether sets of ``total`` elements together, ``difference`` of them unshared, are similar enough."""
    return total * (100 - percent) >= difference * (100 + percent)


def _least_difference() -> Column:
    """A lower bound of the elements that only one of an item and a stray has.

    Both differ from a third set (the leader, or the empty set) by known numbers of
    elements.  They can share at most those differences that neither has alone.
    """
    def beyond(x: str, y: str) -> list[Column]:
        return [F.col(x) - F.col(y) + 2 * F.col("stray_own"), F.col(y) - F.col(x) + 2 * F.col("own")]

    return F.greatest(F.abs(F.col("size") - F.col("stray_size")), *beyond("size", "stray_size"),
                      *beyond("distance", "stray_distance"))


def own_items(sets: DataFrame, ids: DataFrame) -> DataFrame:
    """``own``: how many items of each of these sets no other of them has.

    Ids with several sets are left out.
    """
    mark = F.xxhash64("id")  # one more item for each set, which is its own unless the id repeats
    items = sets.join(ids, "id").select("id", F.explode(F.concat("items", F.array(mark))).alias("item"))
    single = items.groupBy("item").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    return (single.groupBy("id").agg((F.count("*") - 1).alias("own"), F.max(F.col("item") == mark).alias("marked"))
            .where("marked").drop("marked"))


def differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to pairs ``a``, ``b`` the ``total`` size of both sets and the elements that only one has."""
    left = sets.select(F.col("id").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("id").alias("b"), F.col("items").alias("items_b"))
    total = F.size("items_a") + F.size("items_b")
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", total.alias("total"),
                    (total - 2 * F.size(F.array_intersect("items_a", "items_b"))).alias("difference")))
