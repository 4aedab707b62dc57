"""Load a warehouse or run a single job from the command line."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from touchline.functions.times import to_datetime, to_micros
from touchline.jobs import all_jobs
from touchline.plans import json_ingest, layers, loading, serving
from touchline.plans.run import SOURCE_LABEL, OutOfOrderError
from touchline.session import build_session
from touchline.sources.feeds import Feeds
from touchline.sources.tables import SchemaMismatchError
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (OutOfOrderError, SchemaMismatchError, FileNotFoundError) as error:
        raise SystemExit(f"touchline: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    def add_warehouse_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument("--warehouse", required=True, help="the warehouse root")
        return subparser

    add_command("jobs", _list_jobs)

    load = add_warehouse_command("load", _load)
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="the folder of the feed tables")
    source_group.add_argument(
        "--json", help="a folder with one folder of JSON files per feed"
    )
    load.add_argument(
        "--load-ts", help="the last load to apply (ISO 8601); required with --json"
    )
    load.add_argument("--source-label", default=SOURCE_LABEL)

    silver = add_warehouse_command("silver", _update_silver)
    gold = add_warehouse_command("gold", _gold)
    silver.add_argument("--source-label", default=SOURCE_LABEL)
    gold.add_argument("--clock", required=True, help="the time of this run (ISO 8601)")
    for layer in (silver, gold):
        layer.add_argument("--table", help="run only this table of the layer")
    publish = add_warehouse_command("publish", _publish)
    publish.add_argument(
        "--database", help="also name the six gold tables in this database"
    )
    add_warehouse_command("withdraw", _withdraw_load).add_argument(
        "--load-ts", required=True
    )
    add_warehouse_command("resume", _resume)
    add_warehouse_command("obsolete", _list_obsolete)

    run = add_command("run", _run_job)
    run.add_argument("job", help="a name that the jobs command lists")
    run.add_argument("--input", required=True, help="the folder of the input tables")
    run.add_argument("--warehouse", help="the warehouse root, for jobs that use one")
    run.add_argument(
        "--output", help="a new folder for the result as Parquet; else it is shown"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def _list_jobs(_options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _load(options: argparse.Namespace) -> None:
    """Process new loads through the bronze, silver and gold layers."""
    if options.json and not options.load_ts:
        raise SystemExit("touchline: --json needs --load-ts")
    warehouse = Warehouse(_get_session(), options.warehouse)
    if options.json:
        applied_loads = json_ingest.load_json_folders(
            warehouse, options.json, options.load_ts, options.source_label
        )
    else:
        last_load = to_micros(options.load_ts) if options.load_ts else None
        feeds = Feeds(warehouse.spark, options.input, last_load=last_load)
        applied_loads = loading.load(feeds, warehouse, options.source_label)
    for load_ts in applied_loads:
        print(f"applied {to_datetime(load_ts).isoformat()}")
    if not applied_loads:
        print("no new load")


def _update_silver(options: argparse.Namespace) -> None:
    """Update the silver tables from the stored bronze tables."""
    layers.run_silver(
        Warehouse(_get_session(), options.warehouse),
        options.source_label,
        options.table,
    )


def _gold(options: argparse.Namespace) -> None:
    """Merge the stored silver tables into the dimensions, rebuild the facts and publish them."""
    layers.run_gold(
        Warehouse(_get_session(), options.warehouse), options.clock, options.table
    )


def _publish(options: argparse.Namespace) -> None:
    """Copy the dimensions that have changed to their gold folders."""
    warehouse = Warehouse(_get_session(), options.warehouse)
    serving.publish(warehouse)
    if options.database:
        serving.register_gold_tables(warehouse, options.database)


def _withdraw_load(options: argparse.Namespace) -> None:
    """Roll back a load and restate the warehouse without it."""
    loading.withdraw(Warehouse(_get_session(), options.warehouse), options.load_ts)


def _resume(options: argparse.Namespace) -> None:
    """Resume an interrupted run."""
    loading.resume(Warehouse(_get_session(), options.warehouse))


def _list_obsolete(options: argparse.Namespace) -> None:
    """List the folders of superseded and failed writes, which are safe to expire."""
    for folder in Warehouse(_get_session(), options.warehouse).obsolete_folders():
        print(folder)


def _run_job(options: argparse.Namespace) -> None:
    """Run one job."""
    job = all_jobs().get(options.job)
    if job is None:
        raise SystemExit(f"touchline: there is no job {options.job}")
    parameters = dict(options.set)
    if options.warehouse:
        parameters["warehouse_root"] = options.warehouse
    if unknown := parameters.keys() - inspect.signature(job).parameters:
        raise SystemExit(
            f"touchline: {options.job} takes no {', '.join(sorted(unknown))}"
        )
    if "options" in parameters:
        parameters["options"] = StreamOptions(**parameters["options"])
    result_df = job(_get_session(), options.input, **parameters)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value
