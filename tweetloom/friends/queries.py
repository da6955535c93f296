"""Pair queries over a directory of input tables. All writes go to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tweetloom.friends import adjacency, contacts, jobs, pairs, scores, search
from tweetloom.hashtags.usage import hashtags_by_author, interests
from tweetloom.ingest.inputs import (
    load_clean_tweets,
    load_deduplicated_tweets,
    materialize_tweets,
)
from tweetloom.ingest.users import get_latest_profiles
from tweetloom.keyed.jobs import keyed_table
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.scratch import new_scratch_path, stash, stash_with_metrics
from tweetloom.sources.tables import read_input_table, write_table
from tweetloom.sources.word_lists import read_input_word_list


def _load_inputs(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, WordList]:
    tweets, popular_tags = run_concurrently(
        spark,
        lambda: materialize_tweets(spark, data_dir, *(columns or pairs.TWEET_COLUMNS)),
        lambda: read_input_word_list(spark, data_dir, "popular_hashtags"),
    )
    return tweets, popular_tags


def _materialize_pairs(tweets: DataFrame, kind: str) -> DataFrame:
    output = new_scratch_path(tweets.sparkSession, f"{kind}-pairs")
    return write_table(pairs.build_pair_table(tweets, kind), output)


def _build_combined_pairs(tweets: DataFrame, popular_tags: WordList) -> DataFrame:
    (summaries, metrics), user_tags = run_concurrently(
        tweets.sparkSession,
        lambda: stash_with_metrics(pairs.summarize_pairs(tweets), "pair-tables"),
        lambda: stash(interests(tweets, popular_tags), "interests"),
    )
    pair_tables = (
        pairs.select_pair_table(summaries, kind)
        for kind in pairs.INTERACTION_TARGET_COLUMNS
    )
    return scores.combine_pair_tables(*pair_tables, user_tags, metrics["rows"])


def _friends(spark: SparkSession, data_dir: str) -> DataFrame:
    tweets, popular_tags = _load_inputs(spark, data_dir)
    combined_pairs, hashtags = run_concurrently(
        spark,
        lambda: _build_combined_pairs(tweets, popular_tags),
        lambda: stash(hashtags_by_author(tweets), "user-hashtags"),
    )
    return scores.classic_friend_table(combined_pairs, hashtags)


def _materialize_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the friend table columns needed to build documents."""
    combined_pairs = _build_combined_pairs(*_load_inputs(spark, data_dir))
    return stash(combined_pairs.select("uid", *adjacency.ENTRY_FIELDS), "friends")


def reply_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize replies by user pair: the count, the latest reply, and all texts and hashtags.

    One row per unordered pair. `tweet`, `ts_tw` and `tweet_id` describe the latest reply. `tw_list`
    and `ht_list` have one item per reply, delimited by `:::`.
    """
    return _materialize_pairs(
        materialize_tweets(spark, data_dir, *pairs.TWEET_COLUMNS), "reply"
    )


def retweet_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retweets by user pair: the count, the latest retweet, and all texts and hashtags.

    The schema matches `reply_pairs`. A tweet that is both a reply and a retweet appears in both
    tables.
    """
    return _materialize_pairs(
        materialize_tweets(spark, data_dir, *pairs.TWEET_COLUMNS), "retweet"
    )


def pair_text_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all texts and hashtags for each user pair, in pages of 100 tweets."""
    pages = pairs.paginate_texts(
        materialize_tweets(spark, data_dir, *pairs.TWEET_COLUMNS)
    )
    return write_table(pages, new_scratch_path(spark, "pair-pages"))


def friend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair of users who interacted by interaction count and shared hashtags.

    The `rp_` columns come from the pair's replies and the `rt_` columns from its retweets; either
    side may be null. `abs_latest` is the latest text of the side with the greater tweet ID.
    `uid_hash` holds the hashtags of `cid`, and vice versa.
    """
    return jobs.write_friend_table(
        _friends(spark, data_dir), new_scratch_path(spark, "friends")
    )


def friend_table_base64(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend table with its free text Base64-encoded for line-based loaders.

    Each `<name>64` column is the single-line Base64 encoding of the `<name>` column.
    """
    return scores.encode_texts(_friends(spark, data_dir))


def friend_table_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the friend table with the latest text by timestamp and each user's own hashtags.

    `latest_ts` and `latest_id` identify the latest tweet. The list columns are omitted.
    """
    tweets, popular_tags = _load_inputs(spark, data_dir)
    scored_pairs, hashtags = run_concurrently(
        spark,
        lambda: scores.score_pairs(tweets, popular_tags),
        lambda: stash(hashtags_by_author(tweets), "user-hashtags"),
    )
    return scores.fixed_friend_table(scored_pairs, hashtags)


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's counts, scores and latest text as bounded-size rows."""
    scored_pairs = scores.score_pairs(*_load_inputs(spark, data_dir))
    return scored_pairs.select(
        *pairs.PAIR_KEY,
        "reply_count",
        "retweet_count",
        "intscore",
        "hscore",
        "abs_latest",
    )


def hashtag_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shared tags used in each pair's hashtag score, with each user's usage count.

    One row per pair and `tag`. Pairs with no shared tags are omitted.
    """
    tweets, popular_tags = _load_inputs(
        spark,
        data_dir,
        "user_id_str",
        "hashtags",
        *pairs.INTERACTION_TARGET_COLUMNS.values(),
    )
    pair_keys = pairs.extract_interactions(tweets).select(*pairs.PAIR_KEY)
    user_tags, hubs = run_concurrently(
        spark,
        lambda: stash(interests(tweets, popular_tags), "interests"),
        lambda: pairs.find_hubs(pair_keys),
    )
    return scores.shared_tags(pair_keys.distinct(), user_tags, hubs)


def adjacency_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per user that lists all their contacts with scores and texts.

    `data` has one JSON object per contact, sorted by contact ID, with null fields omitted.
    """
    documents = adjacency.documents(_materialize_friends(spark, data_dir))
    return write_table(documents, new_scratch_path(spark, "documents"))


def adjacency_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user documents as delimited lines for the bulk loader.

    The `line` format is `"<uid><SEP>[...]"`. Users whose ID would break it are quarantined.
    """
    output = new_scratch_path(spark, "export")
    quarantine_path = new_scratch_path(spark, "unexportable")
    return jobs.export_documents(
        adjacency_documents(spark, data_dir), output, quarantine_path
    )


def adjacency_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user documents into pages of 100 contacts to limit value size for hub users.

    One row per user and `page_no`; `first_cid` and `last_cid` give the page's contact ID range.
    """
    return jobs.write_pages(
        _materialize_friends(spark, data_dir), new_scratch_path(spark, "pages")
    )


def adjacency_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a keyed table with one cell per contact and per text page, for graphs of any size."""
    table = keyed_table(spark, new_scratch_path(spark, "contact-cells"))
    jobs.load_contact_cells(*_load_inputs(spark, data_dir), table)
    return table.read()


def adjacency_parallel_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's contacts, counts and latest texts as parallel arrays.

    All four arrays are sorted by contact ID. If a pair has no replies or no retweets, the
    corresponding element is null.
    """
    activity = pairs.pair_activity(load_clean_tweets(spark, data_dir))
    return adjacency.build_parallel_lists(stash(activity, "pair-activity"))


def top_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 contacts, with their profile and the pair's latest tweet.

    `score` is `intscore` times `hscore`. Ties are broken by ascending contact ID.
    """
    users = get_latest_profiles(load_deduplicated_tweets(spark, data_dir))
    return contacts.get_top_contacts(pair_scores(spark, data_dir), users)


def contact_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the user's top 10 contacts by phrase or tag matches between them.

    A request's `kind` is reply, retweet or both. Phrases match literally; tags are case-insensitive.
    Any remaining slots are filled by contacts with no matches, ordered by score.
    """
    tweets, popular_tags = _load_inputs(spark, data_dir)
    requests = read_input_table(spark, data_dir, "contact_requests")
    return search.search_contacts(
        requests, tweets, scores.score_pairs(tweets, popular_tags)
    )
