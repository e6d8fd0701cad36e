"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from postings_mart.operators import audits, quality
from postings_mart.plans.monitoring import SOURCE_REPORT, write_quality_reports
from postings_mart.plans.rules import load_skill_dictionary
from postings_mart.queries.context import FIXED_SETTINGS, create_scratch_warehouse
from postings_mart.schemas import LAYERS, POSTCODE_AREAS, RAW_JOBS, STAGED_JOBS
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs


def _read_layers(spark: SparkSession, data_dir: str) -> quality.Layers:
    return quality.Layers(*map(Inputs(spark, data_dir).read, LAYERS))


def _description_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.description_lengths(Inputs(spark, data_dir).read(STAGED_JOBS))


def quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-load quality report: enrichment rate, skill totals and warnings per source."""
    return write_quality_reports(
        create_scratch_warehouse(Inputs(spark, data_dir), *LAYERS), detailed=False
    )[SOURCE_REPORT].rows


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys in landing, staging and skills, most duplicated first."""
    return quality.duplicate_groups(_read_layers(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate keys per table, with the three most duplicated as examples."""
    return quality.duplicate_report(_read_layers(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile jobs across landing, staging and skills to find orphans and jobs that were never staged."""
    return quality.layer_reconciliation(_read_layers(spark, data_dir))


def employer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the employer dimension covers every employer in staging."""
    return quality.employer_consistency(Inputs(spark, data_dir).read(STAGED_JOBS))


def description_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, short and adequate descriptions per source."""
    return quality.length_profile(_description_lengths(spark, data_dir))


def truncation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find description lengths that occur often enough to suggest truncation."""
    return quality.truncation_risk(_description_lengths(spark, data_dir))


def label_drift(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Count the jobs whose labels would change on restaging, grouped by stored and recomputed value."""
    layers = _read_layers(spark, data_dir)
    return audits.label_drift(
        layers.landing,
        layers.staged,
        Inputs(spark, data_dir).read(POSTCODE_AREAS),
        settings,
    )


def pay_period_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Find jobs whose annualized pay is based on a pay period that conflicts with the job board's own data."""
    return audits.pay_period_conflicts(Inputs(spark, data_dir).read(RAW_JOBS), settings)


def stale_skills(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Find stored skills that would no longer be extracted with the current posting and skill dictionary."""
    layers = _read_layers(spark, data_dir)
    return audits.stale_skills(
        layers.landing,
        layers.skills,
        load_skill_dictionary(Inputs(spark, data_dir), settings),
    )
