"""Generate small input tables with nulls, ties, duplicates, hot keys and malformed values.

All data, including the corrupt lines, is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import at, make_raw_tweet, json_line, profile, write_inputs

HUB_USER_ID = "525"
USERS = ["9", "10", "", "é", "a<SEP>b", "line\nbreak", " 7", *map(str, range(100, 125))]
TAGS = ["Pop", "pop", "Été", "ete", "a,b", ",", "", None, "日本", " x", *"cdefghijk"]
WORDS = [
    *(
        "the",
        "The",
        "cat",
        "Cat",
        "concat",
        "ababa",
        "aba",
        "ox",
        "dog-cat",
        "it's",
        "-",
        "42",
    ),
    *(
        "https://t.example/x",
        "http://blog.example/post/1",
        "ftp://a+(b\\c",
        "HTTP://big",
    ),
    *(
        ":::",
        "<SEP>",
        '"quoted"',
        "\\",
        "tab\t",
        "\r\n",
        "naïve",
        "😀",
        "sun",
        "moon",
        "star",
    ),
]
NAMES = ["ann", "Ann", "", None, ' "a", b\\', "two\r\nlines\r", "#\\N"]
TIMES = [
    *("", "Mon Jan 02 15:04", "2023-01-02T15:04:05Z", "Thu Feb 30 10:00:00 +0000 2023"),
    *(
        "Xyz Jan 02 23:30:00 -0530 2023",
        "Mon Jan 02 15:04:05 +0000 2023 ",
        "1672671845",
    ),
    *("Fri Jan 01 00:00:00 +0000 2100", "Wed Dec 31 23:59:59 +0000 1969"),
]
INVALID_OVERRIDES = [
    *(
        {column: None}
        for column in ("id", "id_str", "lang", "text", "created_at", "user")
    ),
    *({column: None} for column in ("entities", "favorite_count", "retweet_count")),
    *({"lang": lang} for lang in ("EN", "en ", "", "de", "ja", "fr")),
    *({"created_at": time} for time in TIMES),
    *({"entities": {"hashtags": tags}} for tags in (None, [], [None])),
    *({"id_str": text} for text in ("", "x", "17", "99999999999999999999")),
    {"text": ""},
    {"text": "cat sun " * 2000},
    {"favorite_count": 2**62, "retweet_count": 2**62},
    {"retweet_count": -5},
    {"retweeted_status": {"id_str": None, "user": None}},
    {"retweeted_status": {"id_str": "3", "user": profile(None)}},
]
MALFORMED_LINES = [
    *(
        "",
        " \t",
        "null",
        "[]",
        "7",
        '"text"',
        "{}",
        "stream closed",
        "\ufffd}",
        "{'id': 1}",
    ),
    *('{"id": 1} trailing', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '[{"id": 1}]'),
    *(
        '{"id": "1"}',
        '{"id": 1.5}',
        '{"id": 9223372036854775808}',
        '{"user": []}',
        '{"x": NaN}',
    ),
    *(
        '{"entities": {"hashtags": "a"}}',
        '{"entities": {"hashtags": ["a"]}}',
        '{"id": 1}]}',
    ),
    *(
        '{"user": {"followers_count": ""}}',
        '{"ID": 1, "text": 5, "lang": [true, {"a": null}]}',
    ),
    *(
        '{"delete": {"status": {"id": 5}}}',
        ' {"a.b": [[1, 2.0], [], 1e3], "": {"": null}} ',
    ),
    *(
        '{"x": 01}',
        '{"x": 2.5-5}',
        '{"x": 1.}',
        '{"x": 1 1}',
        '{"x": "\\q"}',
        '{"x": "a\tb"}',
    ),
    '{"x\\"1": "2.5:\\"", "\\u0041" : -0, "big": 123456789012345678901234567890123456789012}',
    *(
        f'{{"delete": {{"status": {{"id": {tweet_id}}}}}}}'
        for tweet_id in (*range(1000, 1080, 4), '"1001"')
    ),
    *(
        '{"delete": {"status": {"id": 1002.0}}}',
        '{"delete": {"status": {"id": 1003}}, "id": []}',
    ),
]
# Suffixes that try to close and reopen the JSON wrapper around a line.
INJECTION_SUFFIXES = [
    '],"x":[',
    '],"closed":true} junk',
    ",null]} junk",
    '],"content":[{}',
    ",{}",
]
LOAD_LINES = [
    *(
        '"{key}<SEP>[{no}]"',
        '"{key}<SEP>same"',
        '"{key}<SEP>"',
        '"{key}<SEP>é😀',
        "{key}<SEP>{no}",
    ),
    *(
        '"{key}<SEP>a\rb"<SEP><SEP>',
        '"{key}<SEP>{no}"<SEP>note{no}"',
        '"{key}<SEP><SEP>note"',
    ),
    *(
        '"{key}<SEP>a<SEP>b<SEP>c"',
        '"{key}<SEP>',
        '"{key},x"',
        '"<SEP>x"',
        "<SEP>x",
        "<SEP>",
        "",
    ),
    *('\ufeff"{key}<SEP>marked"', "\ufeff{key}<SEP>marked"),
]
DOCUMENTS = [
    '[{"cid": "1", "hscore": 1, "intscore": 0.5, "abs_latest": "\\u00e9"}, {"cid": "1"}, {}]',
    '[{"hscore": null, "other": [1]}]',
    *(
        "[]",
        "",
        "same",
        "null",
        "[null]",
        "[1]",
        '{"cid": "1"}',
        '[{"cid": "1"}',
        "[] []",
    ),
    *('[{"hscore": "1"}]', '[{"intscore": "NaN"}]', '[{"cid": "1"}, {"hscore": true}]'),
    *('[{"cid": "a"}]' + suffix for suffix in INJECTION_SUFFIXES),
]


def _make_raw_tweets(rng: random.Random, ids: range) -> list[dict]:
    def sample_user_id() -> str:
        return HUB_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS)

    def sample_profile(user_id: str) -> dict:
        is_renamed = rng.random() < 0.3
        return (
            profile(user_id, *rng.choices(NAMES, k=2))
            if is_renamed
            else profile(user_id)
        )

    rows = []
    for tweet_id in ids:
        author_id = sample_user_id()
        row = make_raw_tweet(
            tweet_id if rng.random() < 0.85 else rng.choice([ids[5], rng.choice(ids)]),
            text=" ".join(rng.choices(WORDS, k=rng.randrange(1, 9))),
            tags=rng.choices(TAGS, k=rng.randrange(1, 4)),
            second=rng.randrange(0, 20, 3) * 86400 + rng.choice([0, 1800, 3601, 86400]),
            answers=sample_user_id() if rng.random() < 0.45 else None,
            arrival_no=tweet_id * 7,
            favorite_count=rng.randrange(3),
        )
        author_index = [HUB_USER_ID, *USERS].index(author_id)
        row["user"] = {
            "id": author_index,
            **sample_profile(author_id),
            "followers_count": author_index % 3 * 2**31,
        }
        row["received_at"] += timedelta(
            seconds=rng.choice([0, 0, -9, 86400, 86400.5, 900000])
        )
        if rng.random() < 0.35:
            original_id = rng.choice([ids[3], rng.choice(ids), 10**6])
            row["retweeted_status"] = {
                "id_str": str(original_id),
                "user": sample_profile(sample_user_id()),
            }
        if rng.random() < 0.3:
            row |= rng.choice(INVALID_OVERRIDES)
        rows += [row] * rng.choice([1] * 12 + [2, 12])
    return rows


def _make_peripheral_tweets() -> list[dict]:
    """Build replies that form a path from the hub, a disconnected component and a self-loop."""
    edges = [
        (HUB_USER_ID, "c0"),
        ("c0", "c1"),
        ("c1", "c2"),
        ("i1", "i0"),
        ("solo", "solo"),
    ]
    return [
        make_raw_tweet(5000 + i, src, answers=dst) for i, (src, dst) in enumerate(edges)
    ]


def _number_lines(lines: list[str]) -> list[dict]:
    """Assign non-contiguous line numbers, and file names that do not follow line order."""
    return [
        {"line_no": i * i - 9, "file_name": f"file-{-i % 3}", "line": line}
        for i, line in enumerate(lines)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    raw_tweets = _make_raw_tweets(rng, range(-20, 480)) + _make_peripheral_tweets()
    rng.shuffle(raw_tweets)

    dump_lines = [json_line(row) for row in _make_raw_tweets(rng, range(1000, 1080))]
    dump_lines += [
        json.dumps(dict(reversed(json.loads(line).items()))) for line in dump_lines[:5]
    ]
    dump_lines += [line[:-9] for line in dump_lines[:5]] + MALFORMED_LINES
    dump_lines += [
        json_line(make_raw_tweet(2000, HUB_USER_ID, second=10**7)) + suffix
        for suffix in INJECTION_SUFFIXES
    ]
    dump_lines += [
        "\ufeff" + json_line(make_raw_tweet(tweet_id)) for tweet_id in range(3000, 3030)
    ]
    rng.shuffle(dump_lines)

    row_keys = [HUB_USER_ID] * 4 + ["9", "10", "é", "K", "k", " k", "100", "101"]
    load_lines = [
        rng.choice(LOAD_LINES).format(key=rng.choice(row_keys), no=i)
        for i in range(150)
    ]
    cells = [
        {
            "row_key": rng.choice([HUB_USER_ID, *USERS]),
            "family": rng.choice(["cf"] * 5 + ["CF"]),
            "qualifier": rng.choice(["data"] * 5 + ["note"]),
            "written_at": at(i * 37 % 120),
            "cell_value": rng.choice(DOCUMENTS[:2] * 3 + DOCUMENTS),
        }
        for i in range(120)
    ]
    contact_requests = [
        {
            "request_id": request_id,
            "user_id_str": rng.choice([HUB_USER_ID] * 40 + [None, "nobody", *USERS]),
            "kind": rng.choice(["reply", "retweet", "both"] * 3 + ["Both", None]),
            "phrase": rng.choice([None, "", "a", "t ", ".", "cat sun", *WORDS]),
            "hashtag": rng.choice(["ÉTÉ", "a", *TAGS]),
        }
        for request_id in range(220)
    ]
    start = int(at(0).timestamp())
    max_long = 2**63 - 1
    bounds = [
        (-max_long - 1, max_long, -max_long - 1, max_long),
        (start, start, 0, 0),
        (start, start + 86400 * 4, 3, 20),
        (start, start + 86400 * 4, 3, 20),
        (start + 1800, start + 3601, 0, max_long),
        (-5, 5, 0, max_long),
        (start + 9, start, 0, max_long),
        (0, max_long, 9, 1),
        (None, max_long, 0, max_long),
        (0, max_long, 0, None),
    ]
    fields = ("request_id", "time_start", "time_end", "uid_start", "uid_end")

    def make_entries(*lines: str) -> list[dict]:
        return [{"entry": line} for line in lines]

    return write_inputs(
        output_dir,
        {
            "raw_tweets": raw_tweets,
            "dump_lines": _number_lines(dump_lines),
            "load_lines": _number_lines(load_lines),
            "stored_cells": cells,
            "contact_requests": contact_requests + contact_requests[:9],
            "range_requests": [
                dict(zip(fields, (request_id, *row)))
                for request_id, row in enumerate(bounds)
            ],
            "stop_words": make_entries("THE", "the", "it's", "", "sun "),
            "banned_words": make_entries(
                "png", "PNG", "non", "bk", "42", "qbt-png", " fha", ""
            ),
            "popular_hashtags": make_entries("POP", "pop", "", "x", "日本"),
        },
    )
