"""Tests for the command-line interface."""

import datetime as dt
from pathlib import Path

import pytest

from tabulary import cli
from tabulary.sources.store import read_table


def test_every_job_has_help_and_typed_options():
    parser = cli.build_parser()
    assert all(name in parser.format_help() for name in cli.discover_jobs())
    args = parser.parse_args(
        ["traffic_upsert", "in", "--cuts", "2020-01-01", "2021-01-01"]
    )
    assert args.cuts == [dt.date(2020, 1, 1), dt.date(2021, 1, 1)]
    assert (
        parser.parse_args(["city_weather", "in", "--day", "2023-03-16"]).day.day == 16
    )
    assert (
        parser.parse_args(["ingest_inferred", "in", "--no-multi-line"]).multi_line
        is False
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["air_traffic_report", "only-one-path"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []


def test_job_writes_its_own_output_tables(spark, awkward_dir, tmp_path, capsys):
    options = ["--place", "Saint Malo", "--year", "1900", "--output", str(tmp_path)]
    cli.main(["publications_after", awkward_dir, *options])
    assert "Saint Malo" in capsys.readouterr().out
    books = read_table(spark, tmp_path, "publications_after").collect()
    publications = {
        (book.place_of_publication, book.date_of_publication) for book in books
    }
    assert publications == {("Saint Malo", 1901)}


def test_cli_writes_full_result_for_job_without_output_tables(
    spark, awkward_dir, tmp_path
):
    cli.main(
        ["assemble_features", awkward_dir, "--output", str(tmp_path), "--show", "1"]
    )
    assert read_table(spark, tmp_path, "assemble_features").count() == 61
