"""Test the CLI and check that every query it can run is documented."""

import json
import re
from pathlib import Path

import pytest

from tallyline import catalog, cli
from tallyline.plans.text.counts import COUNT_SCHEMA
from tallyline.sources.stored import KeyedTable
from tallyline.streaming import inboxes
from tests.support import assert_rows_equal, write_file


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs the CLI on the test SparkSession and returns the JSON metrics it prints."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_command


def test_cli_passes_typed_options_and_prints_metrics(run, tmp_path, data_dirs):
    feed_path = write_file(
        tmp_path / "feed.tsv",
        *(f"7\t2024-03-{day} 10:00:00.000000\tMug\t2\t9" for day in (25, 26)),
    )
    assert (
        run(
            "hourly-sales",
            feed_path,
            tmp_path / "a",
            "--window-seconds",
            86400,
            "--slide-seconds",
            86400,
        )["rows"]
        == 2
    )
    assert (
        run(
            "filtered-word-count",
            feed_path,
            tmp_path / "b",
            "--pattern",
            "Mu",
            "--expected",
            "Mug=2",
        )["matched"]
        == 1
    )
    assert run("query", "text_counters", data_dirs["awkward"], tmp_path / "c") == {
        "rows": 1
    }


@pytest.mark.parametrize(
    ("job", "first_batch"),
    [("product-catalog", "2024-03-01"), ("daily-totals", "2024-03-25")],
)
def test_cli_loads_each_completed_period_once(
    run, tmp_path, data_dirs, job, first_batch
):
    sales_path = f"{data_dirs['awkward']}/sale_records.parquet"
    assert run(job, sales_path, tmp_path, "--today", "2024-04-03") == {
        "loaded": [first_batch]
    }
    assert run(job, sales_path, tmp_path)["loaded"][0] == "2024-04-01"
    assert run(job, sales_path, tmp_path) == {"loaded": []}


def test_cli_resumes_streaming_job(spark, run, tmp_path):
    command = ("follow", "word-count", tmp_path / "inbox", tmp_path / "job")
    for name in ("monday", "tuesday"):
        write_file(tmp_path / "inbox" / name, f"on {name}")
        assert run(*command) == {"batches": 1}
    assert run(*command) == {"batches": 0}
    counts_table = KeyedTable(
        spark, str(tmp_path / "job" / "counts"), COUNT_SCHEMA, ["word"]
    )
    assert_rows_equal(counts_table.read(), [("on", 2), ("monday", 1), ("tuesday", 1)])
    with pytest.raises(ValueError, match="2 input"):
        run("follow", "contact-directory", tmp_path / "inbox", tmp_path / "other")


@pytest.mark.parametrize("name", inboxes.JOBS)
def test_every_streaming_job_starts_with_empty_input_directories(run, tmp_path, name):
    _, readers = inboxes.JOBS[name]
    (tmp_path / "inbox").mkdir()
    assert run(
        "follow", name, *[tmp_path / "inbox"] * len(readers), tmp_path / "job"
    ) == {"batches": 0}


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)` \|", query_docs, re.MULTILINE)) == sorted(
        catalog.queries()
    )
