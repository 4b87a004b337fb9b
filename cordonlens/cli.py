"""Command-line interface with one subcommand per job."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from operator import attrgetter
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordonlens.config import LossRates, Study, apply_overrides
from cordonlens.functions.dates import month_range, parse_month
from cordonlens.functions.numeric import round_columns
from cordonlens.jobs import (
    causal_study,
    compaction,
    dashboard_export,
    demand_study,
    forecast_refresh,
    forecast_study,
    ingest,
    positioning,
    quarantine,
    regrouping,
    reports,
    summary_audit,
    toll_zones,
    whole_study,
    zone_clustering,
)
from cordonlens.runtime import materialize
from cordonlens.sources.csv_files import CsvReport, parse_sort_keys
from cordonlens.sources.paths import MissingInputError
from cordonlens.sources.schemas import to_ddl
from cordonlens.sources.zone_tables import ZoneTables
from cordonlens.streaming import monitors

Tables = dict[str, DataFrame]

_MONITORS_BY_NAME = {
    "hourly-summary": monitors.HourlySummary,
    "toll-revenue": monitors.TollRevenue,
    "zone-toll-share": monitors.ZoneTollShare,
    "control-ratio": monitors.DailyControlRatio,
}

_get_report_format = attrgetter("order", "decimals", "rounding")

# Job outputs to print, mapped to their sort keys, decimal places and optional rounding mode (default: half to even).
_REPORT_FORMATS = {
    "raw_columns": (("name", "type"), None),
    "raw_toll_totals": (("file_month",), 2),
    "top_tolled_zones": (("rank_no",), 3),
    "unit_status": (("month", "dataset"), 2),
    "late_trips": (("dataset", "merge_action"), None),
    "group_moves": (("month", "company", "old_group", "new_group"), 2),
    "quarantine_balance": (("file_month", "dataset"), None),
    "summary_units": (("stored",), None),
    "summary_coverage": (("month", "dataset"), None),
    "monthly_volumes": _get_report_format(reports.SUMMARY_MONTHS),
    "month_audit": _get_report_format(reports.MONTH_AUDIT),
    "before_after_kpis": _get_report_format(reports.HEADLINE),
    "did_trips": (("term",), 3),
    "did_robustness": (("spec", "grp"), 2),
    "did_spec_comparison": (("outcome", "grp"), 2),
    "forecast_placebo": (("grp",), 1),
    "forecast_effects": (("year", "grp"), 1),
    "monthly_effects": (("month", "grp"), 1),
    "citywide_medians": (("zones",), 2),
    "cluster_scores": (("k",), 3),
    "cluster_profile": (("segment_id",), 2),
    "cluster_areas": _get_report_format(reports.CLUSTER_AREAS),
    "cluster_busiest_zones": _get_report_format(reports.CLUSTER_BUSIEST_ZONES),
    "demand_fit": (("subset",), 3),
    "demand_importance": (("rank_no",), 3),
    "best_opportunities": (("rank_no",), 2),
    "opportunity_totals": (("is_total", "segment_name"), 2),
    "dashboard_outputs": (("extract_name",), None),
    "kpi_tiles": (("tile_order",), 2),
}

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], Tables], Sequence[str]]
] = {}


def month(label: str) -> str:
    parse_month(label)
    return label


def parse_numbered_label(pair: str) -> tuple[int, str]:
    number, label = pair.split("=", 1)
    return int(number), label


def load_study_config(path: str) -> Study:
    try:
        return apply_overrides(
            Study(), json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _folder(help_text: str) -> dict:
    return {"required": True, "metavar": "FOLDER", "help": help_text}


_OPTIONS = {
    "--raw": _folder("raw trips, as two tables or as monthly files"),
    "--zones": _folder("the zone tables"),
    "--summary": _folder("the stored hourly summary"),
    "--results": _folder("the studies' CSV files"),
    "--output": _folder("where to write"),
    "--routes": _folder("a summary that was built with --by-route"),
    "--model": _folder("where the fitted model is kept"),
    "--landing": _folder("where files arrive, in one subfolder per dataset"),
    "--lookup": {
        "required": True,
        "metavar": "CSV",
        "help": "zone ids with their boroughs and names",
    },
    "--islands": {
        "type": int,
        "nargs": "+",
        "default": [],
        "metavar": "ID",
        "help": "zones unfit as controls",
    },
    "--airports": {
        "type": int,
        "nargs": "+",
        "default": [],
        "metavar": "ID",
        "help": "zones that are airports",
    },
    "--month": {"type": month, "metavar": "YYYY-MM", "help": "a single month"},
    "--first": {
        "type": month,
        "metavar": "YYYY-MM",
        "help": "the first month (default: the start of the history)",
    },
    "--last": {
        "type": month,
        "metavar": "YYYY-MM",
        "help": "the last month (default: this one)",
    },
    "--by-route": {
        "action": "store_true",
        "help": "the summary also keeps the dropoff zone",
    },
    "--k": {
        "type": int,
        "help": "the number of clusters (default: the one with the best silhouette)",
    },
    "--grouping": {
        "choices": ("learned", "planned"),
        "default": "learned",
        "help": "group zones by the learned clusters (the default) or by the zone_segments table",
    },
    "--cluster-name": {
        "type": parse_numbered_label,
        "action": "append",
        "default": [],
        "metavar": "N=NAME",
    },
    "--note": {
        "type": parse_numbered_label,
        "action": "append",
        "default": [],
        "metavar": "TILE=TEXT",
    },
    "--loss-rates": {
        "type": float,
        "nargs": 3,
        "metavar": ("LOW", "MID", "HIGH"),
        "help": "shares lost per minute",
    },
    "--interval": {"help": "such as '10 minutes' (default: catch up, then stop)"},
    "monitor": {"choices": tuple(_MONITORS_BY_NAME)},
}


def _register_command(name: str, *options: str) -> Callable:
    def decorator(handler: Callable) -> Callable:
        _COMMANDS[name] = handler, options
        return handler

    return decorator


def _load_clusters(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.grouping == "planned":
        return ZoneTables(spark, args.zones).segments
    return zone_clustering.learned_grouping(spark, args.results)


def _load_clusters_with_names(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    clusters_df = _load_clusters(spark, args)
    if args.grouping == "planned":
        return clusters_df, ZoneTables(spark, args.zones).segment_names
    return clusters_df, zone_clustering.cluster_names(
        clusters_df, dict(args.cluster_name)
    )


@_register_command(
    "infer-zones", "--raw", "--lookup", "--output", "--islands", "--airports"
)
def _infer_zones(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Draft the zone lists from what trips were charged."""
    extra_zone_sets = {"island": args.islands, "airport": args.airports}
    return toll_zones.run(
        spark, args.raw, args.lookup, args.output, args.study, extra_zone_sets
    )


@_register_command(
    "build-summary",
    "--raw",
    "--zones",
    "--summary",
    "--month",
    "--first",
    "--last",
    "--by-route",
)
def _build_summary(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Summarise the published months that the summary lacks."""
    start_month = args.month or args.first or f"{args.study.history.first:%Y-%m}"
    end_month = args.month or args.last or f"{date.today():%Y-%m}"
    job = ingest.Ingest.at(
        spark, args.raw, args.zones, args.summary, args.study, args.by_route
    )
    statuses = job.refresh(month_range(start_month, end_month))
    print_tables({"unit_status": job.report(statuses)}, args.save)
    ingest.require_complete(statuses)
    return {}


@_register_command("merge-late", "--raw", "--zones", "--summary", "--by-route")
def _merge_late(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Add the valid trips that came in a later month's file to the summary."""
    job = ingest.Ingest.at(
        spark, args.raw, args.zones, args.summary, args.study, args.by_route
    )
    job.merge_late_trips()
    grouped = job.store.rows_with_late_trips().groupBy("dataset", "merge_action")
    return {
        "late_trips": grouped.agg(
            F.count("*").alias("rows"), F.sum("late_trips").alias("late_trips")
        )
    }


@_register_command("compact", "--summary", "--output", "--by-route")
def _compact(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Publish the summary as one plain Parquet file per dataset and month."""
    compaction.run(spark, args.summary, args.output, args.by_route)
    return {}


@_register_command("regroup", "--routes", "--zones", "--output")
def _regroup(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Make a new hourly summary under other zone lists, without reading raw trips."""
    return regrouping.run(spark, args.routes, args.zones, args.output)


@_register_command("quarantine", "--raw", "--output")
def _quarantine(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Set aside the raw trips that validation drops."""
    return quarantine.run(spark, args.raw, args.output, args.study)


@_register_command("audit", "--summary")
def _audit(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Check the summary for missing months and jumps in volume."""
    return summary_audit.run(spark, args.summary, args.study)


@_register_command("audit-month", "--summary", "--month")
def _audit_month(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Check one month for plausible values, by default the toll's first."""
    return summary_audit.run_month_audit(
        spark, args.summary, args.month or f"{args.study.toll_start:%Y-%m}"
    )


@_register_command("report", "--summary", "--output", "--month")
def _report(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Write the summary's checks and the headline comparison as rounded CSV files."""
    summary_audit.write(
        spark,
        args.summary,
        args.output,
        args.month or f"{args.study.toll_start:%Y-%m}",
        args.study,
    )
    return {}


@_register_command("causal", "--summary", "--zones", "--results")
def _causal(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Estimate the toll's effects by difference-in-differences."""
    return causal_study.run(spark, args.summary, args.zones, args.results, args.study)


@_register_command("forecast", "--summary", "--zones", "--results")
def _forecast(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Estimate the trips lost against a forecast without the toll."""
    return forecast_study.run(spark, args.summary, args.zones, args.results, args.study)


@_register_command("refresh-effects", "--summary", "--zones", "--model", "--output")
def _refresh_effects(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Score newly summarised months with the stored no-toll model, which the first run fits."""
    return forecast_refresh.run(
        spark, args.summary, args.zones, args.model, args.output, args.study
    )


@_register_command("cluster", "--summary", "--zones", "--results", "--k")
def _cluster(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Group zones by how their KPIs changed."""
    return zone_clustering.run(
        spark, args.summary, args.zones, args.results, args.study, args.k
    )


@_register_command("demand", "--summary", "--zones", "--results", "--grouping")
def _demand(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Rank the factors behind the timing of demand."""
    return demand_study.run(
        spark,
        args.summary,
        args.zones,
        args.results,
        args.study,
        _load_clusters(spark, args),
    )


@_register_command(
    "opportunity",
    "--summary",
    "--zones",
    "--results",
    "--grouping",
    "--cluster-name",
    "--loss-rates",
)
def _opportunity(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Rank segments and times of day by the margin at risk from longer waits."""
    return positioning.run(
        spark,
        args.summary,
        args.results,
        *_load_clusters_with_names(spark, args),
        args.study,
    )


@_register_command(
    "export",
    "--summary",
    "--zones",
    "--results",
    "--output",
    "--grouping",
    "--cluster-name",
    "--loss-rates",
    "--note",
)
def _export(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Write the dashboard's extracts and map."""
    dirs = args.summary, args.zones, args.results, args.output
    return dashboard_export.run(
        spark,
        *dirs,
        *_load_clusters_with_names(spark, args),
        args.study,
        dict(args.note),
    )


@_register_command(
    "study",
    "--raw",
    "--zones",
    "--output",
    "--k",
    "--cluster-name",
    "--loss-rates",
    "--note",
)
def _study(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run every stage, from raw trips to the dashboard."""
    labels = dict(args.cluster_name), dict(args.note)
    return whole_study.run(
        spark, args.raw, args.zones, args.output, args.study, args.k, *labels
    )


@_register_command(
    "stream", "monitor", "--landing", "--zones", "--output", "--interval"
)
def _stream(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Keep a table current while trip files arrive."""
    monitor = _MONITORS_BY_NAME[args.monitor](
        spark, args.zones, args.output, args.study
    )
    monitor.start(args.landing, interval=args.interval).awaitTermination()
    return {}


def print_tables(tables: Tables, save_dir: str | None) -> None:
    """Print each table that has a report format in full, and also write it to `save_dir` if provided."""
    for name, df in tables.items():
        if name in _REPORT_FORMATS:
            report = CsvReport(name, to_ddl(dict(df.dtypes)), *_REPORT_FORMATS[name])
            df = materialize(df)
            print(name)
            display_df = round_columns(
                df.orderBy(*parse_sort_keys(*report.order)),
                report.decimals,
                report.rounding,
            )
            display_df.show(df.count(), truncate=False)
            if save_dir:
                report.write(df, save_dir)


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="cordonlens", description="Measure what a road toll did to trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--study",
            type=load_study_config,
            default=Study(),
            metavar="JSON",
            help="settings to override",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also write the printed tables there, as CSV",
        )
        subparser.set_defaults(run=handler)
    args = parser.parse_args(argv)
    if getattr(args, "loss_rates", None):
        args.study = replace(args.study, loss_rates=LossRates(*args.loss_rates))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("cordonlens")
    logger.setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cordonlens {args.command}").getOrCreate()
    try:
        print_tables(args.run(spark, args), args.save)
    except (MissingInputError, ingest.IncompleteSummaryError) as error:
        logger.error("%s", error)
        return 1
    return 0
