"""Tests for the CLI and the output files that jobs write for downstream tools."""

import csv
import random
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from sitemill.catalog import JOBS
from sitemill.cli import build_parser, main
from sitemill.ingest import conversion
from sitemill.sources.formats import read_files, write_files
from tests.comparison import assert_rows
from tests.tables import at, make_df

pytestmark = pytest.mark.usefixtures("spark")


def read_output_lines(output_dir):
    return sorted(
        line
        for file in Path(output_dir).glob("part-*")
        for line in file.read_text().splitlines()
    )


@pytest.fixture
def text_files(tmp_path):
    (tmp_path / "texts" / "nested").mkdir(parents=True)
    (tmp_path / "texts" / "a.txt").write_bytes("To be,\r\n\nor not to BÉ".encode())
    (tmp_path / "texts" / "nested" / "b.txt").write_text("to\n")
    return str(tmp_path / "texts")


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_word_count_from_plain_text_files(text_files, output):
    main(["word_count", text_files, output])
    assert read_output_lines(output) == ["be\t1", "bé\t1", "not\t1", "or\t1", "to\t3"]


def test_word_count_from_parquet_table(odd_data, output):
    main(["word_count", f"{odd_data}/documents.parquet", output])
    assert "cat\t10" in read_output_lines(output)


def test_failed_run_leaves_no_output(tmp_path, output):
    # This synthetic test file is intentionally not valid Parquet.
    (tmp_path / "documents.parquet").write_text("broken")
    with pytest.raises(Exception, match="documents.parquet"):
        main(["word_count", str(tmp_path), output])
    assert not Path(output).exists()


def test_existing_output_directory_is_not_overwritten(text_files):
    with pytest.raises(FileExistsError):
        main(["word_count", text_files, text_files])
    assert Path(text_files, "a.txt").exists()


def test_grep_writes_matches_with_path_and_line_number(text_files, output):
    main(["document_grep", text_files, output, "--pattern", r"(?i)\bo\p{Alpha}"])
    assert read_output_lines(output) == [f"file:{text_files}/a.txt\t3\tor not to BÉ"]


def test_grep_rejects_invalid_pattern_before_reading(tmp_path, output):
    with pytest.raises(ValueError, match="not a valid regular expression"):
        main(["document_grep", str(tmp_path / "missing"), output, "--pattern", "(["])


def test_report_uses_requested_format_and_partitioning(odd_data, output):
    options = ["--k", "2", "--format", "csv", "--partition-by", "place"]
    main(["top_orders_per_customer", odd_data, output, *options])
    assert sorted(path.name for path in Path(output).glob("place=*")) == [
        "place=1",
        "place=2",
    ]
    assert read_output_lines(f"{output}/place=2") == [
        "1,8,5.0",
        "o_custkey,o_orderkey,o_totalprice",
    ]


def test_backfill_accepts_date_range_and_output_can_be_exported(
    odd_data, tmp_path, output
):
    date_args = ["--first-day", "2025-03-31", "--last-day", "2025-03-31"]
    main(["daily_traffic_refresh", odd_data, output, *date_args, "--force"])
    main(["export_table", output, str(tmp_path / "export")])
    assert [str(day) for day in pq.read_table(tmp_path / "export")["request_day"]] == [
        "2025-03-31"
    ]


def test_total_sort_is_globally_ordered_across_part_files(sample_data, output):
    main(["orders_total_sort", sample_data, output])
    files = sorted(Path(output).glob("part-*"))
    prices = [
        price
        for file in files
        for price in pq.read_table(file)["o_totalprice"].to_pylist()
    ]
    assert len(files) >= 4
    assert prices == sorted(
        pq.read_table(f"{sample_data}/orders.parquet")["o_totalprice"].to_pylist()
    )


def test_matched_and_unmatched_orders_are_written_to_separate_partitions(
    odd_data, output
):
    main(["orders_by_line_match", odd_data, output])
    matched, unmatched = (
        pq.read_table(f"{output}/has_lines={flag}") for flag in ("true", "false")
    )
    assert sorted(matched["o_orderkey"].to_pylist()) == [0, 1, 2, 4, 5, 6, 7, 8]
    assert sorted(unmatched["o_orderkey"].to_pylist()) == [3, 9, 10, 11, 12, 13]


@pytest.fixture(scope="module")
def awkward_rows():
    """Return rows of synthetic strings built from characters that file formats treat specially."""
    rng, tokens = random.Random(8), [
        *"\",\\\t\n\r #'a\0\ufeff\u2028\x85😀",
        "\r\n",
        '""',
        "\\N",
        "null",
    ]
    random_strings = [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)
    ]
    texts = [None, "", *tokens, *random_strings]
    return [
        (text, at(30, microseconds=i), rng.choice(texts[:30]))
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_formats_round_trip_all_values(spark, awkward_rows, output, file_format):
    df = make_df(spark, "a string, ts timestamp_ntz, b string", awkward_rows)
    write_files(df, output, file_format)
    assert_rows(read_files(spark, output, file_format, df.schema), awkward_rows)


def test_csv_output_is_readable_by_standard_parser(spark, awkward_rows, output):
    write_files(
        make_df(spark, "a string, ts timestamp_ntz, b string", awkward_rows).coalesce(
            1
        ),
        output,
        "csv",
    )
    with next(Path(output).glob("part-*")).open(newline="") as file:
        parsed_rows = [(row["a"], row["b"]) for row in csv.DictReader(file)]
    assert_rows(parsed_rows, [(a or "", b or "") for a, _, b in awkward_rows])


def test_export_fails_on_row_count_mismatch(spark, output):
    def write_truncated(df, path, file_format):
        write_files(df.limit(2), path, file_format)

    with patch.object(conversion, "write_files", write_truncated), pytest.raises(
        ValueError, match="2 of 3 rows"
    ):
        conversion.export_formats(spark.range(3), output, ["json"])
    assert not Path(output).exists()
