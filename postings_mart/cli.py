"""Run the jobs from the command line: python -m postings_mart <command> --help."""

import json
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime
from functools import cached_property, partial
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from postings_mart.plans import (
    backfill,
    daily,
    landing,
    maintenance,
    monitoring,
    repairs,
    reports,
    rules,
    staging,
    star_schema,
    title_model,
)
from postings_mart.plans.publishing import register_input_tables
from postings_mart.queries import (
    data_quality,
    fetching,
    loads,
    marts,
    relevance,
    star,
    streams,
    text_rules,
)
from postings_mart.schemas import (
    BLOCKED_JOBS,
    JOB_DETAILS,
    JOB_SKILLS,
    LAYERS,
    RAW_JOBS,
    REJECTED_TITLES,
    SEARCH_PAGES,
    STAGING,
    Table,
)
from postings_mart.session import start_session
from postings_mart.settings import PERIODS_PER_YEAR, FieldNames, Settings, TitleRules
from postings_mart.sources import scratch
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.warehouse import Warehouse
from postings_mart.streaming.daily import ingest_stream
from postings_mart.streaming.pages import (
    ingest_pages,
    match_details,
    deduplicate_posting_versions,
    upsert_landing,
)
from postings_mart.streaming.skill_demand import count_skill_demand
from postings_mart.streaming.staging import upsert_staging

QUERIES = {
    name: query
    for module in (
        fetching,
        text_rules,
        loads,
        star,
        data_quality,
        marts,
        relevance,
        streams,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass
class Run:
    """The Spark session, settings and parsed arguments passed to a command handler."""

    spark: SparkSession
    settings: Settings
    args: Namespace

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.args.inputs)

    def stream(self, table: Table) -> DataFrame:
        return self.inputs.stream(table, self.args.files_per_batch)

    def deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.save(self.args.output, self.args.format, header=True)
        else:
            df.show()


type Command = Callable[[Run], object]

OPTIONS = {
    "--inputs": {"required": True, "help": "folder of input tables"},
    "--warehouse": {
        "required": True,
        "help": "folder of the tables that the jobs maintain",
    },
    "--output": {"help": "folder to write to"},
    "--format": {
        "choices": ("parquet", "csv", "json"),
        "default": "parquet",
        "help": "file format of --output",
    },
    "--first-day": {"required": True, "type": date.fromisoformat},
    "--last-day": {"required": True, "type": date.fromisoformat},
    "--days-per-step": {
        "type": int,
        "default": 7,
        "help": "days of runs to publish at a time",
    },
    "--detect-only": {
        "action": "store_true",
        "help": "count repeated keys and write nothing",
    },
    "--retrain": {"action": "store_true", "help": "replace a saved model"},
    "--files-per-batch": {"type": int, "help": "most files to take into one batch"},
    "--profile": {
        "help": "name of the stored rule profile whose titles, roles and skills apply"
    },
    "--rules": {
        "help": "folder of the rule tables, which label_drift and stale_skills need"
    },
    "--keep-versions": {
        "type": int,
        "default": 10,
        "help": "versions that readers may still have open",
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "reports": {
        "nargs": "*",
        "choices": sorted(reports.REPORTS),
        "metavar": "REPORT",
        "help": "any of: %(choices)s",
    },
    "table": {"metavar": "TABLE"},
    "statement": {"metavar": "SQL"},
}
FOLDER_OPTIONS = ("--inputs", "--warehouse")
STREAM_OPTIONS = (*FOLDER_OPTIONS, "--files-per-batch")

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("adopt", *FOLDER_OPTIONS)
def _adopt(ctx: Run):
    """Initialize the warehouse from existing landing, staging and skill tables."""
    register_input_tables(ctx.warehouse, ctx.inputs, LAYERS)


@command("ingest", *FOLDER_OPTIONS, "--profile")
def _ingest(ctx: Run):
    """Run the scheduled ingestion: load, stage, delete expired jobs and write reports."""
    return daily.daily_ingest(ctx.warehouse, ctx.inputs, ctx.settings)


@command("load", *FOLDER_OPTIONS, "--profile")
def _load(ctx: Run):
    """Load search pages into landing."""
    return landing.load_landing(ctx.warehouse, ctx.inputs, ctx.settings).figures


@command("backfill", *FOLDER_OPTIONS, "--first-day", "--last-day", "--days-per-step")
def _backfill(ctx: Run):
    """Backfill historical runs, each as of its own run time; resumes after an interruption."""
    range_args = ctx.args.first_day, ctx.args.last_day, ctx.args.days_per_step
    return {
        "runs": backfill.backfill(ctx.warehouse, ctx.inputs, ctx.settings, *range_args)
    }


@command("changes", *FOLDER_OPTIONS)
def _changes(ctx: Run):
    """List fetched jobs that are new or changed compared with landing."""
    return dict(
        landing.list_changes(ctx.warehouse, ctx.inputs, ctx.settings)
        .groupBy("status")
        .count()
        .collect()
    )


@command("stage", *FOLDER_OPTIONS, "--profile")
def _stage(ctx: Run):
    """Transform landing and merge it into the staging and skill tables, e.g. after a rule change."""
    return staging.stage(ctx.warehouse, ctx.inputs, ctx.settings)


@command("rebuild", *FOLDER_OPTIONS, "--profile")
def _rebuild(ctx: Run):
    """Rebuild staging from landing with new ids, dropping staged jobs that cannot be derived from landing."""
    return staging.rebuild_staging(ctx.warehouse, ctx.inputs, ctx.settings).figures


@command("profiles", *FOLDER_OPTIONS)
def _profiles(ctx: Run):
    """Transform landing with each rule profile."""
    return {
        "rows": staging.restage_with_profiles(
            ctx.warehouse, ctx.inputs, ctx.settings
        ).count
    }


@command("check-values", "--warehouse")
def _check_values(ctx: Run):
    """Quarantine landed postings with invalid numeric or boolean values."""
    staging.validate_landed_values(ctx.warehouse, ctx.warehouse.read(RAW_JOBS.name))


@command("sweep", "--warehouse")
def _sweep(ctx: Run):
    """Delete expired jobs from staging."""
    return {"deleted": maintenance.delete_expired(ctx.warehouse, ctx.settings)}


@command("dedupe", "--warehouse", "--detect-only")
def _dedupe(ctx: Run):
    """Deduplicate the landing, staging and skill tables, keeping the last row per key."""
    if ctx.args.detect_only:
        return maintenance.count_duplicates(ctx.warehouse)
    return {
        name: table.figures["removed"]
        for name, table in maintenance.remove_duplicates(ctx.warehouse).items()
    }


@command("purge", *FOLDER_OPTIONS, "--profile")
def _purge(ctx: Run):
    """Delete stored jobs that are blocked or whose staged title fails the title rules."""
    removed, _ = maintenance.purge_excluded(
        ctx.warehouse, ctx.inputs.read(BLOCKED_JOBS), ctx.settings
    )
    return removed


@command("repair", *FOLDER_OPTIONS, "--profile")
def _repair(ctx: Run):
    """Repair truncated descriptions in landing from the detail responses and restage those postings."""
    counts, _ = repairs.repair_descriptions(ctx.warehouse, ctx.inputs, ctx.settings)
    return counts


@command("rate-skills", *FOLDER_OPTIONS, "--profile")
def _rate_skills(ctx: Run):
    """Backfill importance and proficiency in the stored skill rows from the current descriptions."""
    return repairs.backfill_skill_levels(
        ctx.warehouse, ctx.inputs, ctx.settings
    ).figures


@command("report", "reports", "--warehouse", "--rules")
def _report(ctx: Run):
    """Publish the named market reports or table audits; defaults to the five standard reports."""
    names = ctx.args.reports or reports.DEFAULT_REPORTS
    rule_tables = ctx.args.rules and Inputs(ctx.spark, ctx.args.rules)
    published = reports.publish_reports(ctx.warehouse, ctx.settings, names, rule_tables)
    return {name: report.count for name, report in published.items()}


@command("monitor", "--warehouse")
def _monitor(ctx: Run):
    """Write the data quality reports."""
    return {
        name: report.count
        for name, report in monitoring.write_quality_reports(ctx.warehouse).items()
    }


@command("star", "--warehouse", "--output")
def _star(ctx: Run):
    """Publish the star schema to the source warehouse, or to a separate one at --output."""
    target = Warehouse(ctx.spark, ctx.args.output) if ctx.args.output else ctx.warehouse
    summary_df = star_schema.build_star_schema(ctx.warehouse, target, ctx.settings)
    return dict(summary_df.select("table_name", "row_count").collect())


@command("salary-audit", "--warehouse")
def _salary_audit(ctx: Run):
    """Publish the salary fact table with quoted and annualized amounts."""
    return {"rows": star_schema.refresh_salary_audit(ctx.warehouse, ctx.settings).count}


@command("employers", "--warehouse")
def _employers(ctx: Run):
    """Add new employers to the employer dimension, preserving existing surrogate keys."""
    return {
        "rows": star_schema.extend_employers(
            ctx.warehouse, ctx.warehouse.read(STAGING.name)
        ).count
    }


@command("train", *FOLDER_OPTIONS, "--retrain")
def _train(ctx: Run):
    """Train and save the title model, reusing an existing model unless --retrain is set."""
    training_dfs = ctx.warehouse.read(STAGING.name), ctx.inputs.read(REJECTED_TITLES)
    return {
        "terms": len(
            title_model.load_or_train(
                ctx.warehouse, *training_dfs, retrain=ctx.args.retrain
            ).rows
        )
    }


@command("stream-ingest", *STREAM_OPTIONS, "--profile")
def _stream_ingest(ctx: Run):
    """Ingest new page files into the landing, staging and skill tables."""
    ingest_stream(ctx.warehouse, ctx.stream(SEARCH_PAGES), ctx.inputs, ctx.settings)


@command("stream-pages", *STREAM_OPTIONS)
def _stream_pages(ctx: Run):
    """Append postings from new page files."""
    ingest_pages(ctx.warehouse, ctx.stream(SEARCH_PAGES), ctx.settings)


@command("stream-landing", *STREAM_OPTIONS, "--profile")
def _stream_landing(ctx: Run):
    """Upsert landing from new page files."""
    upsert_landing(ctx.warehouse, ctx.stream(SEARCH_PAGES), ctx.inputs, ctx.settings)


@command("stream-staging", *STREAM_OPTIONS, "--profile")
def _stream_staging(ctx: Run):
    """Upsert staging and skills from new landing files."""
    upsert_staging(ctx.warehouse, ctx.stream(RAW_JOBS), ctx.inputs, ctx.settings)


@command("stream-versions", *STREAM_OPTIONS)
def _stream_versions(ctx: Run):
    """Deduplicate posting versions, appending the first occurrence of each."""
    deduplicate_posting_versions(ctx.warehouse, ctx.stream(SEARCH_PAGES), ctx.settings)


@command("stream-details", *STREAM_OPTIONS)
def _stream_details(ctx: Run):
    """Join truncated postings to subsequent detail responses."""
    input_streams = ctx.stream(SEARCH_PAGES), ctx.stream(JOB_DETAILS)
    match_details(ctx.warehouse, *input_streams, ctx.settings)


@command("stream-skill-demand", *STREAM_OPTIONS)
def _stream_skill_demand(ctx: Run):
    """Update the daily skill counts from new skill files."""
    count_skill_demand(ctx.warehouse, ctx.stream(JOB_SKILLS))


@command("query", "query", "--inputs", "--output", "--format")
def _query(ctx: Run):
    """Show or save the result of a predefined query."""
    query = QUERIES[ctx.args.query]
    kwargs = {"settings": ctx.settings} if "settings" in query.__annotations__ else {}
    ctx.deliver(query(ctx.spark, ctx.args.inputs, **kwargs))


@command("export", "table", "--warehouse", "--output", "--format")
def _export(ctx: Run):
    """Show a warehouse table, or export it as plain files for other tools."""
    ctx.deliver(ctx.warehouse.read(ctx.args.table))


@command("sql", "statement", "--warehouse", "--output", "--format")
def _sql(ctx: Run):
    """Show or save the result of a Spark SQL query over the warehouse's tables."""
    ctx.warehouse.create_views()
    ctx.deliver(ctx.spark.sql(ctx.args.statement))


@command("unused", "--warehouse", "--keep-versions")
def _unused(ctx: Run):
    """List directories used only by older versions or failed jobs."""
    return ctx.warehouse.unused_folders(ctx.args.keep_versions)


def _terms(text: str) -> list[str]:
    return [term.strip().lower() for term in text.split(",") if term.strip()]


def _json_object(text: str) -> dict:
    return dict(**json.loads(text))


def _build_parser() -> ArgumentParser:
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    add_setting = common_parser.add_argument_group("settings").add_argument
    add_setting(
        "--now",
        type=datetime.fromisoformat,
        help="the clock, such as 2026-03-15T00:00Z; default: the present",
    )
    add_setting(
        "--include", type=_terms, help="comma list of words that make a title relevant"
    )
    add_setting(
        "--exclude", type=_terms, help="comma list of words that rule a title out"
    )
    add_setting(
        "--roles",
        type=_json_object,
        help='role keywords, such as {"Analyst": ["analyst", "bi"]}',
    )
    add_setting(
        "--skill-terms",
        type=_terms,
        help="comma list of skills to look for, in place of the dictionary's",
    )
    add_setting(
        "--skill-aliases",
        type=_json_object,
        help='names to report skills under, such as {"postgres": "sql"}',
    )
    add_setting(
        "--runs-from",
        type=datetime.fromisoformat,
        help="load only the runs that started at this time or later",
    )
    add_setting(
        "--runs-before",
        type=datetime.fromisoformat,
        help="load only the runs that started before this time",
    )
    add_setting(
        "--periods-per-year",
        type=_json_object,
        help='pay factors to add or change, such as {"per month": 12}',
    )
    add_setting(
        "--fields",
        type=_json_object,
        help='JSON field names of the board, such as {"job_id": "id"}',
    )
    add_setting(
        "--default-source", help="the source that a blank source name stands for"
    )
    add_setting(
        "--title-threshold",
        type=float,
        help="confidence from which the title model keeps a title",
    )
    add_flag = partial(add_setting, action=BooleanOptionalAction)
    add_flag(
        "--use-title-model",
        help="admit titles by the model instead of the term lists; default: off",
    )
    add_flag(
        "--enrich", help="repair cut descriptions from the detail answers; default: on"
    )
    add_flag(
        "--skip-unchanged",
        help="let a daily run land and stage only new and changed postings; default: off",
    )
    add_flag(
        "--restage-all",
        help="transform all of landing, not only the newly landed rows; default: on",
    )
    add_flag("--sweep-expired", help="delete expired jobs from staging; default: on")
    add_flag(
        "--monitor", help="write the quality reports after a daily run; default: on"
    )

    parser = ArgumentParser(prog="postings_mart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _build_settings(args: Namespace) -> Settings:
    def get_overrides(config_cls: type) -> dict:
        arg_values = {
            field.name: getattr(args, field.name, None) for field in fields(config_cls)
        }
        return {name: value for name, value in arg_values.items() if value is not None}

    nested_settings = {
        "titles": TitleRules(**get_overrides(TitleRules)),
        "fields": FieldNames(**args.fields or {}),
        "periods_per_year": PERIODS_PER_YEAR | (args.periods_per_year or {}),
    }
    return Settings(**get_overrides(Settings) | nested_settings)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, run the selected command, and print its result as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _build_settings(args)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    handler, _ = COMMANDS[args.command]
    spark = SparkSession.getActiveSession() or start_session(args.master)
    if getattr(args, "profile", None) is not None:
        try:
            settings = rules.apply_profile(
                settings, Inputs(spark, args.inputs), args.profile
            )
        except rules.UnknownProfile as error:
            parser.error(str(error))
    with scratch.released_afterwards(spark):
        result = handler(Run(spark, settings, args))
    if result is not None:
        print(json.dumps(result))
