"""Graph queries over a directory of input tables. Intermediate data goes to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.ingest.inputs import load_clean_tweets, materialize_tweets
from tweetloom.network import activity, neighbourhoods
from tweetloom.network.communities import find_communities
from tweetloom.network.components import connected_components
from tweetloom.network.cores import core_numbers
from tweetloom.network.distances import routes_from_hub
from tweetloom.network.graph import Graph, contact_graph
from tweetloom.network.influence import page_rank
from tweetloom.network.suggestions import suggest_contacts


def _graph(spark: SparkSession, data_dir: str) -> Graph:
    return contact_graph(load_clean_tweets(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's sent and received activity, and whether their profile is known.

    Returns one row per user who tweeted, was replied to or was retweeted. `contact_count` excludes
    the user themselves.
    """
    return activity.activity_by_user(load_clean_tweets(spark, data_dir))


def pair_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's interactions by direction, to distinguish mutual from one-sided contact.

    `reciprocity` ranges from 0 (one direction only) to 1 (equal counts in both directions).
    """
    return activity.directed_counts(load_clean_tweets(spark, data_dir))


def retweet_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and duration of each retweet cascade.

    `half_ts` is the time by which half of the timestamped retweets were posted. `original_seen`
    indicates whether the original tweet is in the table.
    """
    columns = ("id_str", "user_id_str", "retweet_id_str", "org_auth_str", "created_at")
    return activity.cascades(materialize_tweets(spark, data_dir, *columns))


def shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each edge's embeddedness: the number of contacts its two users have in common.

    `overlap` is the Jaccard similarity of the two users' other contacts.
    """
    return neighbourhoods.common_contacts(_graph(spark, data_dir))


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user.

    Paths through hubs are included. Small counts are exact; large ones have an error of about 2%.
    """
    return neighbourhoods.two_hop_reach(_graph(spark, data_dir))


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to ten friends of friends as new contacts for each user.

    Friends are users who have interacted in both directions. Anyone the user has already
    interacted with is excluded.
    """
    return suggest_contacts(pair_reciprocity(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the contact graph.

    Returns one row per user with a contact. `component_id` is the component's minimum user id.
    """
    return connected_components(_graph(spark, data_dir))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who interact mostly among themselves.

    Returns one row per user with a contact. `community_id` is the community's minimum user id.
    """
    return find_communities(_graph(spark, data_dir))


def contact_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number, which separates densely from loosely connected users.

    The core number is the largest k such that the user belongs to a subgraph in which every member
    has at least k contacts.
    """
    return core_numbers(_graph(spark, data_dir))


def hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distance from the highest-degree account, with a shortest path.

    `via_id` is the next hop on the path to the hub. Both `hops` and `via_id` are null for
    unreachable users.
    """
    return routes_from_hub(_graph(spark, data_dir))


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by the replies and retweets they receive, directly and transitively.

    `influence` is weighted PageRank. Scores sum to 1, and each is within 0.1% of its exact value.
    """
    return page_rank(load_clean_tweets(spark, data_dir))
