"""Forecast retail demand and assess stock-out risk on Apache Spark."""

import logging
import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from stockrisk.columns import DATE, PRODUCT, STORE
from stockrisk.operators.models import ForestSettings
from stockrisk.operators.scenarios import RiskSettings
from stockrisk.operators.selection import preview
from stockrisk.operators.serving import RISK_REPORT_SCHEMA
from stockrisk.plans.flow import STAGES, FlowSettings, run_flow
from stockrisk.plans.layers import quarantine_lines
from stockrisk.plans.workspace import RISK, Workspace
from stockrisk.queries.catalog import all_queries, describe_query
from stockrisk.sources.landing import read_landing_lines
from stockrisk.sources.layers import write_layer
from stockrisk.sources.serving_tables import CatalogTable, JdbcTable, ServingTable
from stockrisk.streaming.landing import start_landing_ingestion

# Read credentials from environment variables, because command-line arguments are visible to other users.
_JDBC_VARIABLES = {"user": "STOCKRISK_JDBC_USER", "password": "STOCKRISK_JDBC_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockrisk").setLevel(logging.INFO)
    options.command(options)


def _run_pipeline(options: Namespace) -> None:
    """Turn landing files into layers, a model and published stock-out risk."""
    settings = FlowSettings(
        by_header=options.by_header,
        strict_dates=options.strict_dates,
        forest=ForestSettings(options.trees, options.depth, options.seed),
        risk=RiskSettings(
            options.scenarios, options.volatility, options.opening_stock, options.seed
        ),
        single_csv_file=options.single_csv_file,
        retry_pause_seconds=options.retry_pause,
    )
    spark = _get_spark_session()
    serving_table = _build_serving_table(spark, options)
    workspace = run_flow(
        spark,
        options.landing,
        options.root,
        serving_table,
        options.run_id,
        options.stages,
        settings,
    )
    if "risk" in options.stages:
        preview(workspace.read(RISK), [PRODUCT, DATE, STORE]).show(truncate=False)


def _validate_landing_files(options: Namespace) -> None:
    """Validate landing files, quarantine their bad lines, and count them by reason."""
    spark = _get_spark_session()
    quarantined_df = quarantine_lines(
        Workspace(spark, options.root), read_landing_lines(spark, options.landing)
    )
    quarantined_df.groupBy("reason").count().orderBy("reason").show()


def _ingest_new_files(options: Namespace) -> None:
    """Append new landing files to bronze and silver, each file exactly once."""
    workspace = Workspace(_get_spark_session(), options.root)
    start_landing_ingestion(workspace, options.landing, interval=options.interval)
    if options.interval:
        workspace.spark.streams.awaitAnyTermination()


def _run_query(options: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result_df = all_queries()[options.name](_get_spark_session(), options.tables)
    if options.output:
        write_layer(result_df, options.output)
    else:
        result_df.show(truncate=False)


def _list_queries(_options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{describe_query(query)}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stockrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run_pipeline)
    check_parser = add_command("check", _validate_landing_files)
    follow_parser = add_command("follow", _ingest_new_files)
    for job_parser in (run_parser, check_parser, follow_parser):
        job_parser.add_argument("landing", help="URI of the folder with the CSV files")
        job_parser.add_argument("root", help="URI below which all outputs are stored")
    _add_run_options(run_parser)
    follow_parser.add_argument(
        "--interval",
        help="keep watching, e.g. every '5 minutes'; else catch up and end",
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("tables", help="URI of the folder with the input tables")
    query_parser.add_argument(
        "--output",
        help="store the whole result as Parquet instead of showing its start",
    )
    add_command("list", _list_queries)
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    add_option = parser.add_argument
    add_option(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run only these stages",
    )
    add_option(
        "--run-id", help="a name for the run; giving that of a stopped run resumes it"
    )
    add_option(
        "--retry-pause",
        type=float,
        default=180,
        help="seconds before a failed stage is tried again",
    )
    add_option(
        "--by-header",
        action="store_true",
        help="find columns by each file's header, not by position",
    )
    add_option(
        "--strict-dates",
        action="store_true",
        help="fail on a malformed date instead of making it null",
    )
    add_option(
        "--trees",
        type=int,
        default=ForestSettings.num_trees,
        help="size of the demand forest",
    )
    add_option(
        "--depth", type=int, default=ForestSettings.max_depth, help="depth of its trees"
    )
    add_option(
        "--scenarios",
        type=int,
        default=RiskSettings.n_scenarios,
        help="demand scenarios per series",
    )
    add_option(
        "--volatility",
        type=float,
        default=RiskSettings.volatility,
        help="deviation as a share of demand",
    )
    add_option(
        "--opening-stock",
        type=float,
        default=RiskSettings.opening_stock,
        help="units per series",
    )
    add_option(
        "--seed",
        type=int,
        default=RiskSettings.seed,
        help="seed of the forest and the scenarios",
    )
    add_option(
        "--single-csv-file",
        action="store_true",
        help="export one file; only for small results",
    )
    add_option("--table", default="stockout_risk", help="name of the serving table")
    add_option("--jdbc-url", help="serve from this database instead of Spark's catalog")
    add_option(
        "--jdbc-driver",
        help="class name of the JDBC driver, needed for a connector given with --jars",
    )


def _get_spark_session() -> SparkSession:
    """Get or create the session. ``spark-submit`` sets the cluster, storage connectors and checkpoint directory."""
    return (
        SparkSession.builder.appName("stockrisk")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _build_serving_table(spark: SparkSession, options: Namespace) -> ServingTable:
    if options.jdbc_url is None:
        location = Workspace(spark, options.root).uri("serving", options.table)
        return CatalogTable(spark, options.table, RISK_REPORT_SCHEMA, location)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _JDBC_VARIABLES.items()
        if env_var in os.environ
    }
    driver_options = {"driver": options.jdbc_driver} if options.jdbc_driver else {}
    return JdbcTable(
        spark,
        options.jdbc_url,
        options.table,
        RISK_REPORT_SCHEMA,
        credentials | driver_options,
    )
