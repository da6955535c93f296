"""Graph algorithms against plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_replies_df
from tests.support import spy_row_counts, reference_rows
from tweetloom.network import queries, suggestions
from tweetloom.network.activity import directed_counts
from tweetloom.network.communities import find_communities
from tweetloom.network.components import connected_components
from tweetloom.network.cores import core_numbers
from tweetloom.network.distances import routes_from_hub
from tweetloom.network.graph import contact_graph
from tweetloom.network.neighbourhoods import two_hop_reach
from tweetloom.network.suggestions import suggest_contacts


def _build_adjacency(edges) -> dict[str, set[str]]:
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[str(a)].add(str(b))
            near[str(b)].add(str(a))
    return dict(near)


def _hop_distances(near: dict, start: str) -> dict[str, int]:
    hops, queue = {start: 0}, [start]
    for user in queue:
        for other in near[user] - hops.keys():
            hops[other] = hops[user] + 1
            queue.append(other)
    return hops


def _reference_components(near: dict) -> list[tuple]:
    found = {}
    for least in sorted(near):
        if least not in found:
            members = _hop_distances(near, least)
            found |= {user: (user, least, len(members)) for user in members}
    return sorted(found.values())


def _routes(near: dict) -> list[tuple]:
    hops = _hop_distances(near, min(near, key=lambda user: (-len(near[user]), user)))

    def via(user):
        return min(
            (n for n in near[user] if n in hops and hops[n] < hops[user]), default=None
        )

    return [(user, hops.get(user), via(user)) for user in sorted(near)]


def _cores(near: dict) -> list[tuple]:
    left = {user: set(others) for user, others in near.items()}
    level = 0
    found = []
    while left:
        user = min(left, key=lambda candidate: len(left[candidate]))
        level = max(level, len(left[user]))
        found.append((user, len(near[user]), level))
        for other in left.pop(user):
            left[other].remove(user)
    return sorted(found)


def _modularity(near: dict, rows: list) -> float:
    group = {user: name for user, name, _ in rows}
    volumes = Counter(group[user] for user in near for _ in near[user])
    arcs = volumes.total()
    inner = sum(group[user] == group[other] for user in near for other in near[user])
    return inner / arcs - sum((volume / arcs) ** 2 for volume in volumes.values())


@pytest.fixture
def near(data_dir) -> dict[str, set[str]]:
    return _build_adjacency(
        (row["uid"], row["cid"]) for row in reference_rows(data_dir, "pair_tweets")
    )


def test_components(spark, data_dir, near):
    assert sorted(
        queries.contact_components(spark, data_dir).collect()
    ) == _reference_components(near)


def test_a_long_path_is_one_component(spark):
    edges = [*pairwise(range(3000)), ("x", "y")]
    found = connected_components(contact_graph(make_replies_df(spark, edges)))
    assert sorted(found.collect()) == _reference_components(_build_adjacency(edges))


def test_routes(spark, data_dir, near):
    assert sorted(queries.hops_from_hub(spark, data_dir).collect()) == _routes(near)


@pytest.mark.parametrize(
    ("algorithm", "plain"), [(routes_from_hub, _routes), (core_numbers, _cores)]
)
def test_chains_of_thousands_take_few_jobs(spark, algorithm, plain):
    def chain(name: str, length: int, start, end) -> list[tuple]:
        return list(pairwise([start, *(f"{name}{no}" for no in range(length)), end]))

    edges = [
        *pairwise(range(3000)),
        *combinations([0, "a", "b", "c"], 2),
        ("a", 2),
        ("x", "y"),
    ]
    edges += chain("shortcut", 700, 0, 2000) + chain("loop", 301, 2500, 2500)
    edges += chain("ring", 200, "ring", "ring") + chain("twig", 90, 2900, "leaf")
    spark.sparkContext.setJobGroup(algorithm.__name__, "chains")
    found = algorithm(contact_graph(make_replies_df(spark, edges))).collect()
    assert sorted(found) == plain(_build_adjacency(edges))
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(algorithm.__name__))
        < 200
    )


def test_routes_from_a_hub_on_a_ring(spark):
    edges = [*pairwise(range(10)), (9, 0)]
    found = routes_from_hub(contact_graph(make_replies_df(spark, edges)))
    assert sorted(found.collect()) == _routes(_build_adjacency(edges))


def test_core_numbers(spark, data_dir, near):
    assert sorted(queries.contact_core_numbers(spark, data_dir).collect()) == _cores(
        near
    )


def test_cores_of_a_clique_with_a_ring_a_tail_and_a_star(spark, strained):
    edges = [*combinations("abcde", 2), *pairwise("apqrsb"), *pairwise("ctuvwxyz")]
    edges += [("hub", fan) for fan in range(60)]
    found = core_numbers(contact_graph(make_replies_df(spark, edges)))
    assert sorted(found.collect()) == _cores(_build_adjacency(edges))


def test_influence_solves_the_linear_system(spark, data_dir, near):
    index = {user: no for no, user in enumerate(near)}
    weights = np.zeros((len(index), len(index)))
    for row in reference_rows(data_dir, "pair_tweets"):
        if row["uid"] != row["cid"]:
            weights[index[row["target"]], index[row["author"]]] += 1 + (
                row["kind"] == "reply"
            )
    weights[:, weights.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    exact = np.linalg.solve(system, np.full(len(index), 0.15 / len(index)))
    found = dict(queries.influence_rank(spark, data_dir).collect())
    assert found == pytest.approx(dict(zip(index, exact)), rel=1e-3)


def test_communities_are_named_sized_and_inside_components(spark, data_dir, near):
    found = queries.contact_communities(spark, data_dir).collect()
    assert sorted(user for user, _, _ in found) == sorted(near)
    component = {user: least for user, least, _ in _reference_components(near)}
    members = defaultdict(list)
    for user, name, size in found:
        members[name, size].append(user)
        assert component[user] == component[name]
    assert all(key == (min(users), len(users)) for key, users in members.items())
    assert _modularity(near, found) > (0.5 if len(near) > 100 else 0)


def test_faint_communities_are_found_however_the_data_is_split(spark):
    chance = random.Random(2)
    edges = []
    for user in chance.choices(range(1200), k=12_000):
        inside = user // 150 * 150 + chance.randrange(150)
        edges.append(
            (user, inside if chance.random() < 0.5 else chance.randrange(1200))
        )
    tweets = make_replies_df(spark, edges)
    found = sorted(find_communities(contact_graph(tweets)).collect())
    assert _modularity(_build_adjacency(edges), found) >= 0.35
    assert (
        sorted(find_communities(contact_graph(tweets.repartition(7))).collect())
        == found
    )


def test_two_hop_reach(spark, data_dir, near):
    found = queries.approx_two_hop_reach(spark, data_dir).collect()
    assert {user: degree for user, degree, _ in found} == {
        u: len(n) for u, n in near.items()
    }
    for user, _, estimate in found:
        reach = near[user].union(*(near[other] for other in near[user])) - {user}
        assert estimate == pytest.approx(len(reach), rel=0.1, abs=2)


def test_reach_through_a_large_hub(spark):
    star = contact_graph(
        make_replies_df(spark, [(fan, "hub") for fan in range(20_000)])
    )
    estimates = [row.reach_estimate for row in two_hop_reach(star).collect()]
    assert 19_000 < min(estimates) <= max(estimates) < 21_000


@pytest.mark.parametrize("max_ordinary", [0, 12, 1000])
def test_suggestions_are_exact_whoever_counts_as_a_hub(spark, strained, max_ordinary):
    chance = random.Random(4)
    mutual = [
        (hub, fan)
        for hub in range(4)
        for fan in chance.sample(range(150), 130 - 30 * hub)
    ]
    mutual += [tuple(chance.sample(range(150), 2)) for _ in range(60)]
    one_way = [(77, other) for other in range(0, 150, 2)] + [
        (fan, 10) for fan in range(40)
    ]
    tweets = make_replies_df(spark, mutual + [(b, a) for a, b in mutual] + one_way)

    arcs = {*mutual, *((b, a) for a, b in mutual), *one_way}
    friends = _build_adjacency((a, b) for a, b in arcs if (b, a) in arcs)
    known = _build_adjacency(arcs)
    expected = []
    for user in sorted(friends):
        counts = Counter(other for friend in friends[user] for other in friends[friend])
        ranked = sorted(
            (-counts[other], other) for other in counts.keys() - known[user] - {user}
        )
        expected += [
            (user, no, other, -n) for no, (n, other) in enumerate(ranked[:10], start=1)
        ]
    found = suggest_contacts(directed_counts(tweets), max_ordinary=max_ordinary)
    assert sorted(found.collect()) == expected


def _to_mutual_edges(friends: DataFrame) -> DataFrame:
    return friends.toDF("uid", "cid").withColumns(
        {"uid_to_cid": lit(1), "cid_to_uid": lit(1)}
    )


def test_no_hub_has_its_friends_paired_however_many_hubs_there_are(spark, monkeypatch):
    paired = spy_row_counts(monkeypatch, suggestions, "_paired")
    friends = spark.range(15_000).selectExpr(
        "concat('fan', id)", "concat('hub', id % 5000)"
    )
    assert suggest_contacts(_to_mutual_edges(friends), max_ordinary=2).count() == 30_000
    # All that is left to pair is each hub with itself, through its fans.
    assert paired == [5000]


def test_offers_through_hubs_grow_in_proportion_to_their_friends(spark, monkeypatch):
    offers = spy_row_counts(monkeypatch, suggestions, "_through_hubs_alone")
    chance = random.Random(0)
    hubs = [f"hub{no}" for no in range(20)]
    for fans in (1500, 6000):
        friends = [
            (f"fan{no}", hub) for no in range(fans) for hub in chance.sample(hubs, 5)
        ]
        suggest_contacts(_to_mutual_edges(spark.createDataFrame(friends)))
    assert offers[1] < 5 * offers[0]
