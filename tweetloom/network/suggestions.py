"""Exact friend-of-friend ranking that avoids enumerating all pairs of a hub's friends.

Candidates who share a non-hub friend with a user are few enough to enumerate. The rest share only
a subset of the user's hubs (the `circle` column). Such a candidate can only reach the top results
if they have one of the lowest ids among the users who are friends with every hub in that subset.
So users are ranked once per hub subset, and each user reads the top of their subsets' rankings.

A user with more than `_MAX_HUBS_FOR_SUBSETS` hubs would generate too many subsets. These `wide`
users are compared with each distinct hub set that overlaps their own, and only the top candidates
are shuffled.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    getbit,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tweetloom.friends.pairs import PAIR_KEY, symmetrize_pairs
from tweetloom.operators.ordering import number_within, top_per_key
from tweetloom.operators.skew import (
    HotKeys,
    hot_keys,
    join_both_ends,
    salted_join,
    stash_with_hot_keys,
)
from tweetloom.sources.scratch import stash, stash_with_metrics

MAX_ORDINARY_FRIENDS = 256
_MAX_HUBS_FOR_SUBSETS = 7


def suggest_contacts(
    pair_counts: DataFrame, count: int = 10, max_ordinary: int = MAX_ORDINARY_FRIENDS
) -> DataFrame:
    """Return each user's top `count` non-contacts by number of mutual friends.

    `pair_counts` is the output of `directed_counts`. Friends are users who have interacted in both
    directions. Hubs are users with more than `max_ordinary` friends.
    """
    is_mutual = (least("uid_to_cid", "cid_to_uid") > 0).alias("mutual")
    contacts = stash(
        symmetrize_pairs(pair_counts.select(*PAIR_KEY, is_mutual)), "contacts"
    )
    friends = contacts.filter("mutual").select("uid", col("cid").alias("via"))
    hub_degrees = friends.groupBy("via").count().filter(col("count") > max_ordinary)
    hubs, metrics = stash_with_metrics(hub_degrees, "hubs")

    if metrics["rows"]:
        hot = hot_keys(hubs, "via", count=F.sum("count"), above=max_ordinary)
        non_hub_edges, hub_edges = (
            salted_join(friends, hubs, "via", how, spread=["uid"], hot=hot)
            for how in ("anti", "semi")
        )
        candidates = _add_hub_candidates(
            _paired(non_hub_edges), _hub_lists(contacts, hub_edges, count), hot
        )
    else:
        candidates = _paired(friends)

    non_contacts = candidates.filter(col("uid") != col("cid")).join(
        contacts, PAIR_KEY, "anti"
    )
    suggestions = top_per_key(
        non_contacts, ["uid"], [desc("mutual_count"), "cid"], count
    )
    return suggestions.select("uid", "rank", "cid", "mutual_count")


def _paired(friends: DataFrame) -> DataFrame:
    others = friends.withColumnRenamed("uid", "cid")
    return (
        friends.join(others, "via")
        .groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("mutual_count"))
    )


def _hub_lists(contacts: DataFrame, hub_edges: DataFrame, count: int) -> DataFrame:
    """Return (uid, hubs, depth, wide) for each friend of a hub; `wide` users skip subset expansion.

    The top `depth` rows of any ranking leave `count` after excluding the user and their contacts.
    """
    hub_lists = hub_edges.groupBy("uid").agg(
        sort_array(collect_list("via")).alias("hubs")
    )
    depths = contacts.groupBy("uid").agg((F.count("*") + 1 + count).alias("depth"))
    is_wide = size("hubs") > _MAX_HUBS_FOR_SUBSETS
    return stash(hub_lists.join(depths, "uid").withColumn("wide", is_wide), "hub-lists")


def _add_hub_candidates(
    candidates: DataFrame, hub_lists: DataFrame, hubs: HotKeys
) -> DataFrame:
    shared_hubs = coalesce(array_size(array_intersect("uid_hubs", "cid_hubs")), lit(0))
    total_counts = join_both_ends(
        candidates, hub_lists.select("uid", "hubs"), hubs, "left"
    ).select(*PAIR_KEY, (col("mutual_count") + shared_hubs).alias("mutual_count"))
    all_candidates = total_counts.unionByName(_through_hubs_alone(hub_lists))
    return all_candidates.groupBy(*PAIR_KEY).agg(
        F.max("mutual_count").alias("mutual_count")
    )


def _subsets(items: Column) -> Column:
    masks = sequence(lit(1), F.pow(2, size(items)).cast("int") - 1)
    return transform(
        masks, lambda mask: F.filter(items, lambda _, i: getbit(mask, i) == 1)
    )


def _through_hubs_alone(hub_lists: DataFrame) -> DataFrame:
    hub_subsets = when(col("wide"), array("hubs")).otherwise(_subsets(col("hubs")))
    user_subsets = hub_lists.select(
        "uid", "depth", "wide", explode(hub_subsets).alias("circle")
    )
    members = user_subsets.filter("NOT wide").select(
        "circle", col("uid").alias("cid"), size("circle").alias("mutual_count")
    )
    candidates = reduce(
        DataFrame.unionByName, _top_candidates_by_hub_set(hub_lists), members
    )
    scored, hot = stash_with_hot_keys(candidates, "rankings", "circle")
    ranked = number_within(
        scored, ["circle"], [desc("mutual_count"), "cid"], "place", hot
    )

    # Bucket ranks into bands that double in size, so the top-`depth` lookup is an equi-join.
    banded = ranked.withColumn("band", length(F.bin("place")))
    bands = explode(sequence(lit(1), length(F.bin("depth")))).alias("band")
    user_bands = user_subsets.select("uid", "depth", "circle", bands)
    joined = salted_join(user_bands, banded, ["circle", "band"], spread=["uid"])
    return joined.filter(col("place") <= col("depth")).select(*PAIR_KEY, "mutual_count")


def _top_candidates_by_hub_set(hub_lists: DataFrame) -> Iterator[DataFrame]:
    """Yield the top candidates for each distinct hub set.

    A `wide` set is compared with all users; other sets are compared only with `wide` users.
    """
    if hub_lists.filter("wide").isEmpty():
        return
    users = hub_lists.select(
        col("uid").alias("cid"), "hubs", "wide", explode("hubs").alias("via")
    )
    depth = (
        F.pow(8, ceil(length(F.bin(F.max("depth"))) / 3)).cast("bigint").alias("depth")
    )
    hub_sets = stash(
        hub_lists.groupBy(col("hubs").alias("circle"), "wide").agg(depth), "hub-sets"
    )
    wide_flags = explode(array_distinct(array(~col("wide"), lit(True))))
    probes = hub_sets.withColumn("wide", wide_flags).withColumn(
        "via", explode("circle")
    )
    hot = hot_keys(users, "via", "wide", above=MAX_ORDINARY_FRIENDS)
    shared_hubs = array_intersect("circle", "hubs")

    # A window group limit must be a constant, so build one branch per power of 8.
    for (limit,) in hub_sets.select("depth").distinct().collect():
        batch = probes.filter(col("depth") == limit)
        joined = salted_join(
            users, batch, ["via", "wide"], spread=["cid"], hot=hot, fans_out=True
        )
        scored = joined.filter(col("via") == array_min(shared_hubs)).select(
            "circle", "cid", size(shared_hubs).alias("mutual_count")
        )
        yield top_per_key(
            scored, ["circle"], [desc("mutual_count"), "cid"], limit
        ).drop("rank")
