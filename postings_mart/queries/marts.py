"""Job market queries: salaries, employers, locations and skill demand."""

from pyspark.sql import DataFrame, SparkSession

from postings_mart.operators import market, skill_demand
from postings_mart.queries.context import FIXED_SETTINGS
from postings_mart.schemas import JOB_SKILLS, STAGED_JOBS
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs


def _read_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read(STAGED_JOBS)


def _read_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).read(JOB_SKILLS)


def salary_band_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Aggregate postings and applications by salary band."""
    return market.salary_band_distribution(_read_jobs(spark, data_dir), settings.today)


def age_demand_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Aggregate postings by posting age and application count."""
    return market.age_demand_matrix(_read_jobs(spark, data_dir), settings.today)


def salary_by_role_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median salary by role and seniority, with subtotals."""
    return market.salary_by_role_seniority(_read_jobs(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles by role and work mode."""
    return market.salary_quantiles(_read_jobs(spark, data_dir))


def employer_market(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Rank employers by hiring volume, with reach, salary and application metrics."""
    return market.employer_market(_read_jobs(spark, data_dir), settings.now)


def employer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employer IDs by shared names, so renamed and affiliated companies resolve to one entity."""
    return market.employer_groups(_read_jobs(spark, data_dir))


def location_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job volume, employers, flexible work share and top skills by location."""
    return market.location_market(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir)
    )


def low_competition_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Return jobs that expire within three days and have few applicants, highest salary first per role."""
    return market.low_competition_shortlist(_read_jobs(spark, data_dir), settings.today)


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged jobs per skill."""
    return skill_demand.skill_counts(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir)
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of staged jobs that list a skill in each category."""
    return skill_demand.category_coverage(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir)
    )


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries for jobs with and without each skill within the same role."""
    return skill_demand.skill_pay_premium(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir)
    )


def skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for skill pairs."""
    return skill_demand.skill_pairs(_read_skills(spark, data_dir))


def skill_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly demand trend for each skill."""
    return skill_demand.skill_weekly_trend(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir)
    )


def skill_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Forecast demand for each skill four weeks ahead from its twelve-week trend."""
    return skill_demand.skill_demand_forecast(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir), settings.today
    )


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate job and employer counts per skill."""
    return skill_demand.skill_reach(
        _read_jobs(spark, data_dir), _read_skills(spark, data_dir)
    )
