"""End-to-end tests for the corpus CLI. All texts, turns and data corruption are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tweetloom.llm.commands import REPORTS, main


@pytest.fixture
def put(tmp_path):
    """Return a helper that writes columns as a Parquet table under `tmp_path`."""
    return lambda name, **columns: pq.write_table(pa.table(columns), tmp_path / name)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command, expanding `@` to the `tmp_path` directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def read(tmp_path):
    """Return a helper that reads selected columns of a table under `tmp_path` as sorted rows."""

    def read_rows(name: str, *columns: str) -> list[tuple]:
        table = pq.read_table(tmp_path / name)
        return sorted(zip(*(table[column].to_pylist() for column in columns)))

    return read_rows


def test_cleaning_commands_can_be_chained(put, run, read):
    texts = ["menu\nred fish", "menu\nRed fish", "blue sky is the answer", "one two"]
    put("docs", doc_id=[1, 2, 3, 4], text=texts, source=["a", "b", "b", "c"])
    put("items", item_id=[7], text=["Is the answer here?"])
    put("weights", source=["a", "b"], weight=[2.0, 1.0])
    for command in (
        "boilerplate @docs @cut --min-sites 2",
        "dedup @cut @unique --similarity 0.9",
        "decontaminate @unique @items @clean --window 3",
        "mix @clean @weights @mix",
    ):
        assert run(command) == 0
    assert read("mix", "doc_id", "text") == [
        (1, "red fish"),
        (1, "red fish"),
        (3, "blue sky "),
    ]
    assert run("dedup @cut @unique") == 1


def test_grade_and_languages_commands_train_and_predict(put, run, read):
    ids = range(40)
    texts = [f"{'the fine thing' if i % 2 else 'übler Müll'} {i}" for i in ids]
    put("docs", doc_id=ids, text=texts, lang=["de", "en"] * 20)
    put("ratings", doc_id=ids[:30], grade=[1, 5] * 15)
    assert run("grade @docs @ratings @graded --min-grade 2.5") == 0
    assert run("languages @graded @docs @told") == 0
    predictions = read("told", "doc_id", "selected", "lang_pred")
    assert [row[1:] for row in predictions] == [(False, "de"), (True, "en")] * 20


def test_neighbours_command_with_recall_check(put, run, read):
    put("vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [2.0, 1.0], [0.0, 1.0]])
    assert run("neighbours @vectors @vectors @near --count 1 --min-recall 0.9") == 0
    assert read("near", "query_id", "vec_id", "score") == [
        (1, 2, 2),
        (2, 1, 2),
        (3, 2, 1),
    ]


def test_chat_command_accepts_custom_delimiters(put, run, read):
    put(
        "turns",
        conv_id=[1, 1],
        turn=[0, 1],
        role=["user", "assistant"],
        text=["hi", "[ok]"],
    )
    assert run("chat @turns @formatted --opening [ --divider = --closing ]") == 0
    assert read("formatted", "text") == [("[user=hi]\n[assistant=\\[ok\\]]\n",)]


def test_edit_command_updates_stored_token_counts(put, run, read):
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    put(
        "docs",
        text=["the cat"],
        edits=[[{"start": 3, "end": 3, "replacement": " big black"}]],
    )
    assert run(f"tokens @docs @counted --vocabulary {vocab_path}") == 0
    assert run(f"edit @counted @edited --vocabulary {vocab_path}") == 0
    assert read("edited", "text", "n_tokens") == [("the big black cat", 4)]


def test_audit_fails_when_replicas_diverge(put, run, read):
    for replica, html in (
        ("east", "<p>1</p>"),
        ("west", "<p>1</p>"),
        ("south", "<p>2</p>"),
    ):
        put(f"{replica}-pages", page_id=[1], url=["https://example.com/"], html=[html])
        assert run(f"archive @{replica}-pages @{replica} --captured-at 2024-05-01") == 0
    assert run("audit east=@east,west=@west @sound") == 0
    assert run("audit east=@east,west=@west,south=@south @unsound") == 1
    assert read("unsound/faults", "replica", "fault") == [("south", "diverged")]


@pytest.mark.parametrize("replicas", ["a=@a", "a=@a,a=@b", "a=@a,b=@b,@c"])
def test_audit_requires_multiple_uniquely_named_replicas(run, tmp_path, replicas):
    assert run(f"audit {replicas} @audit") == 1
    assert not (tmp_path / "audit").exists()


def test_lists_and_writes_reports(run, read, sample_dir, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )
    assert run(f"report benchmark_contamination {sample_dir} @report") == 0
    assert set(read("report", "contaminated")) == {(False,), (True,)}
