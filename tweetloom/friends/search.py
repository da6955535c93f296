"""Batch search for the contacts with whom a user exchanged a phrase or a hashtag.

Requests are deduplicated into queries, and each query is evaluated once, normally by scanning its
user's tweets. For a user with many distinct queries that would cost O(queries * tweets), so their
hits are pre-aggregated per phrase and per tag, and the results are built from those counts.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    lower,
    struct,
    when,
)

from tweetloom.friends.contacts import scored_contacts
from tweetloom.friends.pairs import (
    INTERACTION_TARGET_COLUMNS,
    PAIR_KEY,
    find_hubs,
    symmetrize_pairs,
    extract_interactions,
)
from tweetloom.functions.tags import distinct_tags
from tweetloom.operators.ordering import top_per_key
from tweetloom.operators.phrases import find_phrases
from tweetloom.operators.skew import (
    HotKeys,
    hot_keys,
    join_both_ends,
    salted_join,
    stash_with_hot_keys,
)
from tweetloom.session import run_concurrently
from tweetloom.sources.scratch import stash, stash_with_metrics

MAX_SCANS_PER_USER = 16

_QUERY_KEY = ["uid", "wanted", "phrase", "hashtag"]
_TERM_COLUMNS = ("phrase", "hashtag")
_RESULT_COLUMNS = ["cid", "phrase_hits", "hashtag_hits", "score"]
_BOTH = "both"


def search_contacts(
    requests: DataFrame,
    tweets: DataFrame,
    scores: DataFrame,
    count: int = 10,
    max_scans: int = MAX_SCANS_PER_USER,
) -> DataFrame:
    """Return the top contacts for each request, ranked by hits, then by `score_pairs` score."""
    interactions = _get_bidirectional_interactions(tweets)
    (normalized, hot_queries), contacts, hubs = run_concurrently(
        requests.sparkSession,
        lambda: stash_with_hot_keys(
            _normalize_requests(requests), "requests", *_QUERY_KEY
        ),
        lambda: stash(_get_contacts(scores), "contacts"),
        lambda: find_hubs(extract_interactions(tweets)),
    )
    queries = normalized.select(*_QUERY_KEY).distinct()
    over_limit = queries.groupBy("uid").count().filter(col("count") > max_scans)
    heavy_users, metrics = stash_with_metrics(
        over_limit, "busy-users", most=F.max("count")
    )

    inputs = queries, interactions, contacts
    if metrics["rows"]:
        hot_users = hot_keys(
            heavy_users, "uid", count=F.sum("count"), at_most=metrics["most"]
        )

        def join_heavy_users(how: str) -> Iterator[DataFrame]:
            for df, hot in zip(inputs, (hot_users, hubs, hubs)):
                yield salted_join(
                    df, heavy_users, "uid", how, spread=df.columns, hot=hot
                )

        scanned = _by_scanning(*join_heavy_users("anti"), hubs)
        matches = scanned.unionByName(
            _find_candidates_by_terms(*join_heavy_users("semi"), count)
        )
    else:
        matches = _by_scanning(*inputs, hubs)

    order = [(col("phrase_hits") + col("hashtag_hits")).desc(), desc("score"), "cid"]
    ranked = top_per_key(matches, _QUERY_KEY, order, count)
    results = salted_join(
        normalized, ranked, _QUERY_KEY, spread=["request_id"], hot=hot_queries
    )
    return results.select("request_id", "rank", *_RESULT_COLUMNS)


def _normalize_requests(requests: DataFrame) -> DataFrame:
    is_valid = col("user_id_str").isNotNull() & col("kind").isin(
        *INTERACTION_TARGET_COLUMNS, _BOTH
    )
    return (
        requests.filter(is_valid)
        .select(
            "request_id",
            col("user_id_str").alias("uid"),
            col("kind").alias("wanted"),
            coalesce("phrase", lit("")).alias("phrase"),
            coalesce(lower("hashtag"), lit("")).alias("hashtag"),
        )
        .distinct()
    )


def _get_bidirectional_interactions(tweets: DataFrame) -> DataFrame:
    """Return each tweet between two users once per direction, with its `kind` or "both"."""
    same_target = col(INTERACTION_TARGET_COLUMNS["reply"]).eqNullSafe(
        col(INTERACTION_TARGET_COLUMNS["retweet"])
    )
    interactions = extract_interactions(tweets).filter(col("uid") != col("cid"))
    deduplicated = interactions.filter(~same_target | (col("kind") == "reply"))
    kind = when(same_target, _BOTH).otherwise(col("kind")).alias("kind")
    tags = distinct_tags("hashtags").alias("tags")
    return symmetrize_pairs(deduplicated.select(*PAIR_KEY, "id", kind, "content", tags))


def _get_contacts(scores: DataFrame) -> DataFrame:
    kind = (
        when(col("retweet_count") == 0, "reply")
        .when(col("reply_count") == 0, "retweet")
        .otherwise(_BOTH)
    )
    return scored_contacts(scores).select(*PAIR_KEY, "score", kind.alias("kind"))


def _matches_requested_kind() -> Column:
    requested_kind = col("wanted")
    kind = col("kind")
    return (requested_kind == kind) | (requested_kind == _BOTH) | (kind == _BOTH)


def _by_scanning(
    queries: DataFrame, interactions: DataFrame, contacts: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Scan the interactions for each query's contacts of the requested kind, with hits and score."""
    has_phrase = (col("phrase") != "") & col("content").contains(col("phrase"))
    return (
        salted_join(interactions, queries, "uid", spread=["id"], hot=hubs)
        .filter(_matches_requested_kind())
        .groupBy(*_QUERY_KEY, "cid")
        .agg(
            count_if(has_phrase).alias("phrase_hits"),
            count_if(array_contains("tags", col("hashtag"))).alias("hashtag_hits"),
        )
        .join(contacts, PAIR_KEY)
        .select(*_QUERY_KEY, *_RESULT_COLUMNS)
    )


def _term(field: Column, text: str) -> Column:
    """Build the key of a search term: a phrase or tag, scoped to a user and a requested kind."""
    return struct("uid", "wanted", field.alias("field"), col(text).alias("text"))


def _explode_requested_kinds(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "wanted", explode(lit([*INTERACTION_TARGET_COLUMNS, _BOTH]))
    ).filter(_matches_requested_kind())


def _count_term_hits(queries: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return (term, cid, hits) for the queried phrases and tags."""
    phrases = queries.select("uid", "phrase").filter(col("phrase") != "").distinct()
    phrase_matches = find_phrases(
        interactions.drop("tags"), phrases, "uid", spread=["id"]
    )
    by_phrase = phrase_matches.select(*PAIR_KEY, "kind", lit("phrase"), "phrase")
    tags = queries.select("uid", "hashtag").distinct()
    exploded = interactions.withColumn("hashtag", explode("tags"))
    tag_matches = salted_join(exploded, tags, tags.columns, "semi", spread=["id"])
    by_tag = tag_matches.select(*PAIR_KEY, "kind", lit("hashtag"), "hashtag")
    matches = _explode_requested_kinds(
        by_phrase.union(by_tag).toDF(*PAIR_KEY, "kind", "field", "text")
    )
    term = _term(col("field"), "text").alias("term")
    return matches.groupBy(term, "cid").agg(F.count("*").alias("hits"))


def _find_candidates_by_terms(
    queries: DataFrame, interactions: DataFrame, contacts: DataFrame, count: int
) -> DataFrame:
    """Return the contacts that could rank in a query's top `count`, with their hits and score."""
    hits = stash(_count_term_hits(queries, interactions), "term-hits")
    candidates = _with_terms(
        stash(_candidates(queries, hits, contacts, count), "candidates")
    )
    lookups = [(contacts, PAIR_KEY)]
    for field in _TERM_COLUMNS:
        join_keys = [f"{field}_term", "cid"]
        lookups.append((hits.toDF(*join_keys, f"{field}_hits"), join_keys))

    enriched = candidates
    for lookup, join_keys in lookups:
        # The join keys are skewed: the same top contacts appear in all of a user's queries.
        hot = hot_keys(candidates, *join_keys)
        enriched = salted_join(
            enriched, lookup, join_keys, "left", spread=_QUERY_KEY, hot=hot
        )
    return enriched.select(*_QUERY_KEY, *_RESULT_COLUMNS).fillna(0)


def _with_terms(queries: DataFrame) -> DataFrame:
    return queries.withColumns(
        {f"{field}_term": _term(lit(field), field) for field in _TERM_COLUMNS}
    )


def _candidates(
    queries: DataFrame, hits: DataFrame, contacts: DataFrame, count: int
) -> DataFrame:
    """Generate the candidate contacts for each query.

    Candidates are the union of all contacts matching the less frequent term, the top contacts for
    the more frequent term, and the top contacts by score. Any other contact is outranked by
    `count` contacts in one of the last two lists.
    """
    by_score = [desc("score"), "cid"]
    scored_hits = hits.withColumn("uid", col("term.uid")).join(contacts, PAIR_KEY)
    top_by_term = top_per_key(scored_hits, ["term"], [desc("hits"), *by_score], count)
    top_by_score = top_per_key(
        _explode_requested_kinds(contacts), ["uid", "wanted"], by_score, count
    )
    query_terms = stash(_with_rarer_term(queries, hits), "questions")

    def join_candidates(lookup: DataFrame, *on: str) -> DataFrame:
        joined = salted_join(
            query_terms, lookup.select(*on, "cid"), on, spread=_QUERY_KEY
        )
        return joined.select(*_QUERY_KEY, "cid")

    return (
        join_candidates(hits.withColumnRenamed("term", "rarer"), "rarer")
        .union(
            join_candidates(
                top_by_term.withColumnRenamed("term", "commoner"), "commoner"
            )
        )
        .union(join_candidates(top_by_score, "uid", "wanted"))
        .distinct()
    )


def _with_rarer_term(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """Add each query's two terms as `rarer` and `commoner`, by number of matching contacts."""
    terms = ("phrase_term", "hashtag_term")
    query_terms = _with_terms(queries)
    hot_terms = hot_keys(
        query_terms.select(explode(array(*terms)).alias("term")), "term"
    )
    counts = join_both_ends(
        query_terms, hits.groupBy("term").count(), hot_terms, "left", terms
    )
    sort_keys = [
        struct(col(f"{term}_count").alias("size"), col(term).alias("term"))
        for term in terms
    ]
    rare_term = least(*sort_keys)["term"]
    frequent_term = greatest(*sort_keys)["term"]
    return counts.select(
        *_QUERY_KEY, rare_term.alias("rarer"), frequent_term.alias("commoner")
    )
