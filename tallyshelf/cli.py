"""Command-line interface: each job is a subcommand, with its keyword-only arguments as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from tallyshelf.jobs import JOBS
from tallyshelf.session import build_session
from tallyshelf.sinks.reports import publish_table

# These jobs write only a side output, such as rejects or a summary, so the CLI writes their result.
_BY_PRODUCT_ONLY = {
    "approx_campaign_devices",
    "approx_fraud_screen",
    "fraud_purge_preview",
    "load_key_reconciliation",
    "mail_csv_rows",
    "mail_feed_arrivals",
    "watchlist_skus",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and publish its result as a Parquet table, unless the job writes it itself."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, out_dir = (
        options.pop(key) for key in ("job", "data_dir", "out_dir")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyshelf").setLevel(logging.INFO)

    spark, job = build_session(), JOBS[job_name]
    if "out_dir" in inspect.signature(job).parameters:
        options["out_dir"] = out_dir
    result_df = job(spark, data_dir, **options)
    if "out_dir" not in options or job_name in _BY_PRODUCT_ONLY:
        publish_table(result_df, f"{out_dir}/{job_name}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyshelf")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder of the landed tables")
        subparser.add_argument(
            "out_dir", help="the folder under which the job keeps its output"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_argparse_options(parameter),
                )
    return parser


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(
            namespace, self.dest, dict(value.partition("=")[::2] for value in values)
        )


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` options for a job parameter. Report dates are required."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if isinstance(parameter.default, date):
        return {"type": param_type.fromisoformat, "required": True}

    options = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is bool:
        return options | {"action": "store_true"}
    if get_origin(param_type) is Mapping:
        return options | {
            "action": _KeyValueAction,
            "nargs": "+",
            "metavar": "NAME=VALUE",
        }
    if get_origin(param_type) is Sequence:
        return options | {"nargs": "+"}
    parse: Callable[[str], object] = (
        param_type.fromisoformat if param_type in (date, datetime) else param_type
    )
    return options | {"type": parse}
