import json
from datetime import UTC, datetime

from tallyforge import cli
from tallyforge.plans.pictures.classifier import ring_colours
from tests.builders import payment, store


def parse_cli_args(command_line):
    return cli.build_parser().parse_args(command_line.split())


def test_arguments_are_converted_to_job_parameter_types():
    args = parse_cli_args(
        "expire-archive somewhere --hours 48 --as-of 2025-01-06T12:00"
    )
    assert (args.archive, args.hours, args.as_of) == (
        "somewhere",
        48,
        datetime(2025, 1, 6, 12, tzinfo=UTC),
    )
    assert (
        parse_cli_args("ingest a b c --catch-up").catch_up
        and not parse_cli_args("ingest a b c").catch_up
    )
    assert (
        parse_cli_args(
            f"classify-pictures a b --extract {ring_colours.__module__}:ring_colours"
        ).extract
        is ring_colours
    )


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_query_command_prints_written_row_count(spark, tmp_path, capsys):
    input_dir = store(
        spark, tmp_path, payments=[payment("a"), payment("b", merchant_id="merch_2")]
    )
    cli.main(["query", "payments.top_merchants", input_dir, f"{tmp_path}/result"])
    assert json.loads(capsys.readouterr().out) == 2
