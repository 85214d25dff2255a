"""Commands that load the warehouse and run its reports and analyses."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from starweir.cli.arguments import (
    OUTPUT_ARGS,
    SOURCE_ARGS,
    CommandGroup,
    get_provided_options,
    output_result,
    load_source_warehouse,
)
from starweir.plans import report_run, warehouse_load
from starweir.plans.analyses import WAREHOUSE_ANALYSES
from starweir.sources.warehouse import create_views

REPORT_OPTIONS = (
    "--as-of",
    "--stock-date",
    "--threshold-pct",
    "--territory-group",
    "--year",
    "--quarter",
)
ANALYSIS_OPTIONS = ("--as-of", "--start")

commands = CommandGroup()


@commands.add(*SOURCE_ARGS, "target", "--count-distinct")
def load_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Validate an extract or a database and publish its sixteen tables."""
    warehouse = warehouse_load.publish_warehouse(
        spark, load_source_warehouse(spark, args), args.target
    )
    count_rows = (
        warehouse_load.table_sizes if args.count_distinct else warehouse_load.row_counts
    )
    count_rows(warehouse).show(truncate=False)


@commands.add(*SOURCE_ARGS, "target", "name")
def extend_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Idempotently append an extract's facts to a published warehouse and refresh the dimensions from the extract."""
    warehouse = warehouse_load.extend_warehouse(
        spark, load_source_warehouse(spark, args), args.target, args.name
    )
    warehouse_load.row_counts(warehouse).show(truncate=False)


@commands.add(*SOURCE_ARGS, "target", *REPORT_OPTIONS)
def run_reports(spark: SparkSession, args: Namespace) -> None:
    """Run and save all 35 warehouse reports."""
    parameters = report_run.ReportParameters(
        **get_provided_options(args, REPORT_OPTIONS)
    )
    counts_df = report_run.run_reports(
        spark, load_source_warehouse(spark, args), args.target, parameters
    )
    counts_df.orderBy("report").show(len(report_run.REPORTS), truncate=False)


@commands.add("report", *SOURCE_ARGS, *OUTPUT_ARGS, *REPORT_OPTIONS)
def show_report(spark: SparkSession, args: Namespace) -> None:
    """Run one warehouse report."""
    _run_job(
        spark,
        report_run.REPORTS[args.report],
        get_provided_options(args, REPORT_OPTIONS),
        args,
    )


@commands.add("analysis", *SOURCE_ARGS, *OUTPUT_ARGS, *ANALYSIS_OPTIONS)
def analyze(spark: SparkSession, args: Namespace) -> None:
    """Run one analysis, estimate or model on the warehouse."""
    _run_job(
        spark,
        WAREHOUSE_ANALYSES[args.analysis],
        get_provided_options(args, ANALYSIS_OPTIONS),
        args,
    )


@commands.add("statement", *SOURCE_ARGS, *OUTPUT_ARGS)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc Spark SQL query against the sixteen warehouse tables."""
    create_views(load_source_warehouse(spark, args), camel_case=args.camel_case)
    output_result(spark.sql(args.statement), "query_result", args)


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    parameters: Mapping[str, object],
    args: Namespace,
) -> None:
    if unknown_parameters := parameters.keys() - signature(job).parameters.keys():
        raise SystemExit(
            f"{job.__name__} does not take {', '.join(sorted(unknown_parameters))}"
        )
    output_result(
        job(spark, load_source_warehouse(spark, args), **parameters), job.__name__, args
    )
