from datetime import date, datetime

import pytest

from tallyshelf import cli
from tallyshelf.sinks.reports import latest_version_path
from tests.helpers import read_report_rows, query_expected_rows


def parse(command_line: str) -> dict:
    return vars(cli.build_parser().parse_args(command_line.split()))


def test_options_are_parsed_to_job_parameter_types():
    options = parse(
        "low_stock_report in out --as-of 2025-04-01 --blocks a b --threshold 5"
    )
    assert (options["as_of"], options["blocks"], options["threshold"]) == (
        date(2025, 4, 1),
        ["a", "b"],
        5,
    )
    options = parse("campaign_stats_load in out --pulled-at 2025-04-01T09:00")
    assert (options["pulled_at"], options["window_days"]) == (
        datetime(2025, 4, 1, 9),
        7,
    )
    options = parse(
        "content_rating_report in out --as-of 2025-04-01 --conditions clip=Видео"
    )
    assert options["conditions"] == {"clip": "Видео"}
    assert parse("sheet_cell_rejects in out --strict")["strict"] is True


def test_report_requires_as_of_option(capsys):
    with pytest.raises(SystemExit):
        parse("stock_cover in out")
    assert "--as-of" in capsys.readouterr().err


def test_every_job_supports_help(capsys):
    for arguments in ("--help", *(f"{name} --help" for name in cli.JOBS)):
        with pytest.raises(SystemExit, match="0"):
            parse(arguments)
    assert "days of stock cover" in capsys.readouterr().out


def test_jobs_publish_to_output_directory(spark, sample_dir, out_dir):
    cli.main(["newest_messages", sample_dir, out_dir, "--count", "3"])
    assert (
        spark.read.parquet(
            latest_version_path(spark, f"{out_dir}/newest_messages")
        ).count()
        == 3
    )

    cli.main(["watchlist_skus", sample_dir, out_dir])
    watchlist_df = spark.read.parquet(
        latest_version_path(spark, f"{out_dir}/watchlist_skus")
    )
    assert watchlist_df.count() == len(
        query_expected_rows(sample_dir, "watchlist_skus")
    )

    cli.main(
        ["negative_reviews_report", sample_dir, out_dir, "--as-of", "2025-03-31T14:00"]
    )
    report_rows = read_report_rows(
        spark, f"{out_dir}/negative_reviews_report", "reviews"
    )
    assert len(report_rows) == len(
        query_expected_rows(sample_dir, "negative_reviews_report")
    )
