"""The end-to-end graph build, from raw tweets to the loaded keyed table."""

import logging
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tweetloom.friends import adjacency
from tweetloom.friends.jobs import (
    export_documents,
    load_contact_cells,
    write_friend_table,
)
from tweetloom.friends.pairs import build_pair_table
from tweetloom.friends.scores import classic_friend_table, combine_pair_tables
from tweetloom.hashtags.usage import hashtags_by_author, interests
from tweetloom.ingest.cleaning import (
    get_arrival_order_column,
    flatten,
    deduplicate_tweets,
)
from tweetloom.ingest.users import get_latest_profiles
from tweetloom.keyed.jobs import bulk_load, keyed_table
from tweetloom.operators.word_list import WordList
from tweetloom.session import run_concurrently
from tweetloom.sources.batches import SNAPSHOTS, BatchTable, read_merge_metadata
from tweetloom.sources.files import unique_name
from tweetloom.sources.scratch import stash
from tweetloom.sources.tables import TEXT_HEAVY_OPTIONS, write_table

log = logging.getLogger(__name__)

# Stages in the same group depend only on earlier groups and run concurrently.
STAGE_GROUPS = (
    ("tweets_table", "users_table"),
    ("reply_pairs", "retweet_pairs", "user_hashtags", "contact_cells"),
    ("friend_table",),
    ("adjacency_documents",),
    ("adjacency_export",),
    ("keyed_table",),
)
ALL_STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)

# `contact_cells` is opt-in. It depends only on the tweets table, and replaces all later stages
# when the data for a user or pair is too large for a single value.
STAGES = tuple(stage for stage in ALL_STAGES if stage != "contact_cells")

_PAIR_STAGES = {"reply_pairs": "reply", "retweet_pairs": "retweet"}

_BATCH = "build"


def stages_until(last_stage: str) -> tuple[str, ...]:
    """Return the stages up to and including `last_stage`."""
    return STAGES[: STAGES.index(last_stage) + 1]


class GraphBuild:
    """A resumable build that writes each stage to a batch table at `<root>/<stage>`.

    A stage is finished only once its output is committed, so an interrupted build can always be
    resumed by rerunning it. New input requires a new root directory.
    """

    def __init__(self, raw: DataFrame, popular: WordList, root: str):
        self._spark = raw.sparkSession
        self._raw = raw
        self._is_collected = get_arrival_order_column(raw) == "arrival_no"
        self._kept: DataFrame | None = None
        self._popular = popular
        self._root = root

    def run(self, stages: Iterable[str] = STAGES) -> list[str]:
        """Build the requested stages that are not yet finished and return their names."""
        requested = set(stages)
        if unknown := requested.difference(ALL_STAGES):
            raise ValueError(f"unknown stages: {', '.join(sorted(unknown))}")
        built = []
        for group in STAGE_GROUPS:
            pending = [
                stage
                for stage in group
                if stage in requested and not self.is_finished(stage)
            ]
            if pending and group == STAGE_GROUPS[0]:
                self._kept = self._first_deliveries(readers=len(pending))
            run_concurrently(
                self._spark, *(partial(self._build, stage) for stage in pending)
            )
            built += pending
        return built

    def is_finished(self, stage: str) -> bool:
        """Return whether the stage's output has been committed."""
        return self._table(stage).find(_BATCH) is not None

    def folder(self, stage: str) -> str:
        """Return a finished stage's output directory, reflecting any later tweet deletions."""
        table = self._table(stage)
        batch = table.find(_BATCH)
        if batch is None:
            raise FileNotFoundError(
                f"the stage {stage} has not been built in {self._root}"
            )
        has_snapshots = read_merge_metadata(self._spark, table.path) == (SNAPSHOTS, [])
        return (table.batches()[-1] if has_snapshots else batch).folder

    def output(self, stage: str) -> DataFrame:
        """Read the output of a finished stage: rows, text lines or cells."""
        file_format = "text" if stage == "adjacency_export" else "parquet"
        return self._spark.read.load(self.folder(stage), file_format).drop("version")

    def row_counts(self) -> DataFrame:
        """Return (stage, row_count) for each finished stage, counted from its stored output."""

        def count_rows(stage: str) -> DataFrame:
            row_count = count("*").alias("row_count")
            return self.output(stage).select(lit(stage).alias("stage"), row_count)

        jobs = (
            partial(count_rows, stage)
            for stage in ALL_STAGES
            if self.is_finished(stage)
        )
        return reduce(DataFrame.union, run_concurrently(self._spark, *jobs))

    def _table(self, stage: str) -> BatchTable:
        return BatchTable(self._spark, f"{self._root}/{stage}")

    def _first_deliveries(self, readers: int) -> DataFrame:
        """Deduplicate the raw tweets, keeping the first delivery of each.

        A collector's table is columnar and cheap to rescan. A dump with multiple `readers` is
        materialized so that it is parsed only once.
        """
        if self._is_collected:
            return deduplicate_tweets(self._raw, in_place=True)
        deduplicated = deduplicate_tweets(self._raw).drop(
            "line", "file_name", "position"
        )
        return stash(deduplicated, "kept") if readers > 1 else deduplicated

    def _build(self, stage: str) -> None:
        log.info("building %s", stage)
        cells = keyed_table(self._spark, self._table(stage).path)
        if stage == "contact_cells":
            load_contact_cells(
                self.output("tweets_table"), self._popular, cells, _BATCH
            )
        elif stage == "keyed_table":
            quarantine_path = f"{self._root}/rejected_lines"
            export_path = self.folder("adjacency_export")
            bulk_load(export_path, cells, quarantine_path, name=_BATCH, in_place=True)
        else:
            self._table(stage).commit(
                _BATCH, lambda batch: self._write(stage, batch.folder)
            )

    def _write(self, stage: str, path: str) -> None:
        read = self.output
        write = partial(write_table, path=path, options=TEXT_HEAVY_OPTIONS)
        match stage:
            case "tweets_table":
                write(flatten(self._kept))
            case "users_table":
                write(get_latest_profiles(self._kept))
            case "reply_pairs" | "retweet_pairs":
                write(build_pair_table(read("tweets_table"), _PAIR_STAGES[stage]))
            case "user_hashtags":
                write(hashtags_by_author(read("tweets_table")))
            case "friend_table":
                user_tags = stash(
                    interests(read("tweets_table"), self._popular), "interests"
                )
                pairs = combine_pair_tables(
                    read("reply_pairs"), read("retweet_pairs"), user_tags
                )
                write_friend_table(
                    classic_friend_table(pairs, read("user_hashtags")), path
                )
            case "adjacency_documents":
                write(adjacency.documents(read("friend_table")))
            case "adjacency_export":
                quarantine_path = f"{self._root}/unexportable/{unique_name('export')}"
                export_documents(read("adjacency_documents"), path, quarantine_path)
