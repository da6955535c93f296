"""Input schemas as DDL strings. Explicit schemas avoid a schema inference pass over the data."""

TWEET = """
    id bigint,
    id_str string,
    lang string,
    text string,
    created_at string,
    user struct<
        id: bigint, id_str: string, screen_name: string, description: string,
        followers_count: bigint
    >,
    entities struct<hashtags: array<struct<text: string>>>,
    in_reply_to_user_id bigint,
    in_reply_to_user_id_str string,
    favorite_count bigint,
    retweet_count bigint,
    retweeted_status struct<
        id_str: string,
        user: struct<id_str: string, screen_name: string, description: string>
    >
"""

EXPECTED_ANSWER = "tweet_id string, created_at string, user_id string, censored_text string, impactScore string"

NUMBERED_LINE = "line_no bigint, file_name string, line string"

LIST_ENTRY = "entry string"

INPUT_TABLES = {
    "raw_tweets": f"arrival_no bigint, received_at timestamp, {TWEET}",
    "dump_lines": NUMBERED_LINE,
    "load_lines": NUMBERED_LINE,
    "stored_cells": (
        "row_key string, family string, qualifier string, written_at timestamp, cell_value string"
    ),
    "contact_requests": (
        "request_id bigint, user_id_str string, kind string, phrase string, hashtag string"
    ),
    "range_requests": (
        "request_id bigint, time_start bigint, time_end bigint, uid_start bigint, uid_end bigint"
    ),
    "stop_words": LIST_ENTRY,
    "banned_words": LIST_ENTRY,
    "popular_hashtags": LIST_ENTRY,
}
