"""Reader and writer tests that check the contents of real files on disk."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyline.sources import readers, tables, writers
from tests.support import (
    assert_rows_equal,
    read_sorted_lines,
    get_physical_plan,
    collect_rows,
    shards,
    write_file,
)

EDGE_CASE_STRINGS = [
    "a,b",
    '"',
    '""',
    '"q',
    ' "x" ',
    '",',
    "\\",
    'a\\"b',
    " lead",
    "trail ",
    "\t",
    "#c",
    "null",
    "\\N",
    "007",
    "a\rb",
    "a\r",
    "a\nb",
    "a\r\nb",
    "\n",
    "é😀\x85",
    "\x00z",
    "x" * 50_000,
    "",
    None,
]


def test_read_lines_splits_on_lf_or_crlf_and_preserves_blank_lines(spark, tmp_path):
    path = write_file(tmp_path / "text", "a\r", "", " ", "b\rc", "d\r\r", "é")
    assert collect_rows(readers.read_lines(spark, path)) == [
        ("a",),
        ("",),
        (" ",),
        ("b\rc",),
        ("d\r",),
        ("é",),
    ]
    assert collect_rows(readers.read_lines(spark, f"file://{path}", crlf=False))[0] == (
        "a\r",
    )


def test_line_numbers_are_continuous_across_file_splits(spark, settings, tmp_path):
    line_counts = {"large": 2000, "small": 3, "single": 1}
    for name, line_count in line_counts.items():
        write_file(
            tmp_path / name,
            *(f"{name} {line_no}" for line_no in range(1, line_count + 1)),
        )
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        assert readers.read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 5
        rows = collect_rows(readers.read_numbered_lines(spark, str(tmp_path)))
    assert len(rows) == sum(line_counts.values()) and len(
        {file_id for _, file_id, *_ in rows}
    ) == len(line_counts)
    assert all(
        line == f"{path.rpartition('/')[2]} {line_no}"
        for path, _, line_no, line in rows
    )


def test_only_first_line_of_each_file_is_treated_as_header(spark, settings, tmp_path):
    write_file(
        tmp_path / "a", "zip, n ", *['"007,1', "zip,", "b\\,3"] * 100, ending="\r\n"
    )
    write_file(tmp_path / "b", "zip,", "zip,")
    write_file(tmp_path / "c", "only a header")
    with settings({"spark.sql.files.maxPartitionBytes": "500"}):
        df = readers.read_delimited(
            spark, str(tmp_path), "zip string, n int", header=True
        )
        assert_rows_equal(
            df, [('"007', 1), ("zip", None), ("b\\", 3)] * 100 + [("zip", None)]
        )


@pytest.mark.parametrize("quoted", [False, True])
@pytest.mark.parametrize("bad_line", ["b", "b,1,2", "b,many"])
def test_malformed_lines_raise_even_when_filtered_out(
    spark, tmp_path, bad_line, quoted
):
    path = write_file(tmp_path / "input.csv", "a,1", bad_line)
    df = readers.read_delimited(spark, path, "name string, n int", quoted=quoted)
    with pytest.raises(Exception, match="Malformed line in .*input.csv"):
        df.filter("name = 'a'").select("name").collect()


@pytest.mark.parametrize("quoted", [False, True])
def test_malformed_lines_can_be_quarantined(spark, tmp_path, quoted):
    path = write_file(tmp_path / "input", "a,1", "b", "b,1,2", "b,many", "c,")
    quarantine_path = str(tmp_path / "bad")
    df = readers.read_delimited(
        spark,
        path,
        "name string, n int",
        quoted=quoted,
        quarantine_path=quarantine_path,
    )
    assert_rows_equal(df, [("a", 1), ("c", None)])
    assert read_sorted_lines(tmp_path / "bad") == ["b", "b,1,2", "b,many"]


@pytest.mark.parametrize("last_ending", ["", "\r\n"])
def test_quoted_files_support_crlf_line_endings(spark, tmp_path, last_ending):
    path = write_file(
        tmp_path / "input",
        "n,name",
        '1,"a,b"',
        "2,c",
        f"3,{last_ending}",
        ending="\r\n",
    )
    df = readers.read_delimited(
        spark, path, "n int, name string", header=True, quoted=True
    )
    assert_rows_equal(df, [(1, "a,b"), (2, "c"), (3, None)])


def test_csv_and_json_round_trip_preserves_values(spark, frame, tmp_path):
    schema = "first string, time timestamp_ntz, last string"
    rows = [
        (value, datetime(2024, 9, 29, 3, 0, 0, 123456), value)
        for value in EDGE_CASE_STRINGS
    ]
    assert writers.write_csv(
        frame(schema, rows), str(tmp_path / "csv"), ["A", " B", "C"]
    ) == len(rows)
    assert writers.write_json(frame(schema, rows), str(tmp_path / "json")) == len(rows)
    assert {shard[0] for shard in shards(tmp_path / "csv")} == {"A, B,C"}
    assert_rows_equal(
        readers.read_delimited(
            spark, str(tmp_path / "csv"), schema, header=True, quoted=True
        ),
        rows,
    )
    assert_rows_equal(readers.read_json(spark, str(tmp_path / "json"), schema), rows)


@pytest.mark.parametrize("count", [0, 50])
def test_write_single_file_uses_exact_path_and_one_header(spark, tmp_path, count):
    path = tmp_path / "new" / "report.csv"
    assert (
        writers.write_single_file(
            spark.range(count, numPartitions=4), str(path), header=["Number"]
        )
        == count
    )
    (lines,) = shards(path)
    assert (
        path.is_file()
        and lines[0] == "Number"
        and sorted(map(int, lines[1:])) == list(range(count))
    )


@pytest.mark.parametrize("single_file", [False, True])
def test_every_routed_shard_starts_with_its_header(spark, tmp_path, single_file):
    tag = (
        F.when(F.col("id") < 10, "few")
        .when(F.col("id") % 2 == 0, "even")
        .otherwise("bare")
    )
    routed_df = spark.range(400, numPartitions=4).select(
        tag.alias("tag"), F.col("id").cast("string").alias("line")
    )
    outputs = {name: str(tmp_path / name) for name in ("few", "even", "bare", "none")}
    headers = {"few": "Few", "even": "Even", "none": "None"}
    counts = writers.write_routed_lines(routed_df, outputs, headers, single_file)
    assert counts == {"few": 10, "even": 195, "bare": 195, "none": 0}
    for name, header in headers.items():
        assert {shard[0] for shard in shards(tmp_path / name)} == {header}
        assert sum(len(shard) - 1 for shard in shards(tmp_path / name)) == counts[name]
    assert sorted(map(int, read_sorted_lines(tmp_path / "bare"))) == list(
        range(11, 400, 2)
    )
    assert (tmp_path / "even").is_file() == single_file


def test_writers_do_not_overwrite_existing_path(frame, tmp_path):
    df = frame("tag string, line string", [("a", "x")])
    existing_path = write_file(tmp_path / "taken", "precious", "")
    for write in (
        writers.write_lines,
        writers.write_csv,
        writers.write_json,
        writers.write_table,
    ):
        with pytest.raises(AnalysisException, match="already exists"):
            write(df, existing_path)
    with pytest.raises(FileExistsError):
        writers.write_single_file(df, existing_path)
    with pytest.raises(FileExistsError):
        writers.write_routed_lines(df, {"a": existing_path})
    assert read_sorted_lines(tmp_path / "taken") == ["precious"]


def test_from_rows_enforces_schema(spark):
    assert readers.from_rows(spark, [], "a string, b int").dtypes == [
        ("a", "string"),
        ("b", "int"),
    ]
    with pytest.raises(ValueError):
        readers.from_rows(spark, [("a",)], "a string, b int")


def test_table_is_repartitioned_only_if_it_has_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for num_files in {1, parallelism}:
        emails_df = spark.range(1000, numPartitions=num_files).selectExpr(
            "string(id) AS name", "'' AS email"
        )
        emails_df.write.parquet(
            str(tmp_path / str(num_files) / "contact_emails.parquet")
        )
        df = tables.read_repartitioned(
            spark, str(tmp_path / str(num_files)), "contact_emails", by=["name"]
        )
        assert ("Exchange" in get_physical_plan(df)) == (num_files < parallelism)
        assert (df.rdd.getNumPartitions(), df.count()) == (parallelism, 1000)


def test_numbered_lines_are_preserved_when_split_size_changes(
    spark, settings, tmp_path
):
    path = write_file(tmp_path / "text", *map(str, range(1, 3001)))
    with settings({"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = readers.read_numbered_lines(spark, path)
    with settings({"spark.sql.files.maxPartitionBytes": "1700"}):
        assert_rows_equal(
            lines_df.select("line_no", "line"), [(n, str(n)) for n in range(1, 3001)]
        )


@pytest.mark.parametrize("quoted", [False, True])
def test_empty_first_line_is_treated_as_header(spark, tmp_path, quoted):
    write_file(tmp_path / "a", "", "a,1", "b,2")
    write_file(tmp_path / "b", "", "", "c,3", ending="\r\n")
    write_file(tmp_path / "c", "name,n", "", "d,4")
    df = readers.read_delimited(
        spark, str(tmp_path), "name string, n int", header=True, quoted=quoted
    )
    assert_rows_equal(df, [("a", 1), ("b", 2), ("c", 3), ("d", 4)])


def test_double_parsing_rejects_hex_and_type_suffixes(spark, tmp_path):
    path = write_file(
        tmp_path / "input",
        "3d",
        "4f",
        "0x1p3",
        " 1.5 ",
        "-.5e1",
        "5.",
        "NaN",
        "-Infinity",
    )
    df = readers.read_delimited(
        spark, path, "x double", quarantine_path=str(tmp_path / "bad")
    )
    assert_rows_equal(df, [(1.5,), (-5.0,), (5.0,), (float("nan"),), (float("-inf"),)])
    assert read_sorted_lines(tmp_path / "bad") == ["0x1p3", "3d", "4f"]


def test_first_line_preserves_leading_bom_character(spark, frame, tmp_path):
    lines = [("\ufeffa",), ("\ufeffb",)]
    writers.write_lines(frame("line string", lines).coalesce(1), str(tmp_path / "out"))
    assert_rows_equal(readers.read_lines(spark, str(tmp_path / "out")), lines)


@pytest.mark.parametrize("single_file", [False, True])
def test_routed_lines_preserve_leading_bom_character(
    spark, frame, tmp_path, single_file
):
    rows = [
        ("plain", "a"),
        ("marked", "\ufeffb"),
        ("marked", "\ufeffc"),
        ("marked", "d"),
        ("headed", "\ufeffe"),
    ]
    outputs = {tag: str(tmp_path / tag) for tag, _ in rows}
    counts = writers.write_routed_lines(
        frame("tag string, line string", rows), outputs, {"headed": "h"}, single_file
    )
    assert counts == {"plain": 1, "marked": 3, "headed": 1}
    for tag, path in outputs.items():
        expected = [(line,) for row_tag, line in rows if row_tag == tag]
        assert_rows_equal(
            readers.read_lines(spark, path, header=tag == "headed"), expected
        )


@pytest.mark.parametrize("open_files", [0, 2, 3])
def test_every_routed_shard_starts_with_its_header(
    spark, settings, tmp_path, open_files
):
    routed_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 'even', 'odd') AS tag", "string(id) line"
    )
    headers = {"odd": "odd numbers", "even": "even numbers"}
    with settings({"spark.sql.maxConcurrentOutputFileWriters": str(open_files)}):
        counts = writers.write_routed_lines(
            routed_df, {tag: str(tmp_path / tag) for tag in headers}, headers
        )
    assert counts == {"odd": 1500, "even": 1500}
    for tag, header in headers.items():
        assert [(lines[0], len(lines)) for lines in shards(tmp_path / tag)] == [
            (header, 501)
        ] * 3
