"""Skill demand reports: job counts, co-occurrence, pay premiums, trends and forecasts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postings_mart.functions.dates import utc_week_start
from postings_mart.functions.measures import TOP_BAND_END, valid_salary_midpoint
from postings_mart.functions.text import normalize_label
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.lookup import hashed, lookup_join
from postings_mart.operators.ranking import rank_by_count
from postings_mart.operators.skills import UNCATEGORIZED
from postings_mart.schemas import JOB_KEY, SKILL_KEY, STAGED_JOBS
from postings_mart.sources.scratch import checkpointed

SKILLS_PER_TILE = 64
HISTORY_WEEKS = 12
FORECAST_WEEKS = 4
# HyperLogLog sketches with 2**14 registers have a standard error below 1%.
SKETCH_BITS = 14


def clean_skills(skills: DataFrame) -> DataFrame:
    """Drop rows with a blank skill and normalize the remaining skill names."""
    return skills.filter(F.trim("skill") != "").withColumn(
        "skill", normalize_label("skill")
    )


def distinct_skills(skills: DataFrame) -> DataFrame:
    """Return distinct (job, skill) pairs, which caps each job's join fan-out at the vocabulary size."""
    return clean_skills(skills).select(*SKILL_KEY).distinct()


def _row_count_scalar(rows: DataFrame) -> Column:
    return rows.select(F.count("*")).scalar()


def skill_counts(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Count the staged jobs that list each skill and those that mark it essential, and rank skills by demand."""
    job_keys = jobs.select(*JOB_KEY).distinct()
    counts = (
        clean_skills(skills)
        .groupBy(*SKILL_KEY)
        .agg(
            F.bool_or(normalize_label("importance_level") == "essential").alias(
                "essential"
            )
        )
        .join(hashed(job_keys), list(JOB_KEY))
        .groupBy("skill")
        .agg(
            F.count("*").alias("jobs"), F.count_if("essential").alias("essential_jobs")
        )
        .withColumn("job_share", F.col("jobs") / _row_count_scalar(job_keys))
    )
    ranked = rank_by_count(checkpointed(counts), "jobs", "demand_rank")
    return ranked.select("skill", "jobs", "job_share", "essential_jobs", "demand_rank")


def category_coverage(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Compute the share of staged jobs that list at least one skill in each category."""
    job_keys = jobs.select(*JOB_KEY).distinct()
    return (
        clean_skills(skills)
        .select(
            *SKILL_KEY, normalize_label("category", UNCATEGORIZED).alias("category")
        )
        .distinct()
        .join(hashed(job_keys), list(JOB_KEY))
        .groupBy("category")
        .agg(
            F.count_distinct(*JOB_KEY).alias("jobs"),
            F.count_distinct("skill").alias("skills"),
        )
        .withColumn("coverage", F.col("jobs") / _row_count_scalar(job_keys))
    )


def skill_pay_premium(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Compare the mean pay of jobs with and without each skill, per role.

    Pay above the top salary band is excluded as an outlier. Totals for jobs without a skill are derived by
    subtraction from the role's totals, which avoids a cross join of jobs and skills.
    """
    role = normalize_label("job_role_category", "unknown").alias("role")
    job_pay = latest_rows(
        jobs, STAGED_JOBS, role, valid_salary_midpoint().alias("pay")
    ).filter(F.col("pay") <= TOP_BAND_END)
    role_totals = job_pay.groupBy("role").agg(
        F.count("*").alias("role_jobs"), F.sum("pay").alias("role_pay")
    )
    skill_totals = (
        job_pay.join(distinct_skills(skills), list(JOB_KEY))
        .groupBy("role", "skill")
        .agg(F.count("*").alias("jobs_with"), F.sum("pay").alias("pay_with"))
    )
    return skill_totals.join(role_totals, "role").selectExpr(
        "role",
        "skill",
        "jobs_with",
        "pay_with / jobs_with AS mean_pay_with",
        "role_jobs - jobs_with AS jobs_without",
        "try_divide(role_pay - pay_with, jobs_without) AS mean_pay_without",
        "try_divide(mean_pay_with, mean_pay_without) AS pay_ratio",
    )


def skill_pairs(skills: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` of each skill pair.

    To avoid a self-join, jobs with identical skill sets are aggregated into one weighted set, and each set's
    upper triangle of the co-occurrence matrix is split into tiles of bounded size. The tiles are distributed
    across the cluster, and each task pre-aggregates its pairs before they are shuffled.
    """
    skill_sets = checkpointed(
        clean_skills(skills)
        .groupBy(*JOB_KEY)
        .agg(F.sort_array(F.collect_set("skill")).alias("members"))
        .groupBy("members")
        .agg(F.count("*").alias("jobs"))
    )
    tile_size = SKILLS_PER_TILE
    pair_counts = (
        skill_sets.filter("size(members) > 1")
        .selectExpr("*", f"explode(sequence(1, size(members), {tile_size})) AS top")
        .selectExpr("*", f"explode(sequence(top, size(members), {tile_size})) AS side")
        .groupBy(
            F.slice("members", "top", tile_size).alias("firsts"),
            F.slice("members", "side", tile_size).alias("seconds"),
        )
        .agg(F.sum("jobs").alias("jobs"))
        .withColumn("skill_a", F.explode("firsts"))
        .withColumn("skill_b", F.explode("seconds"))
        .filter("skill_a < skill_b")
        .groupBy("skill_a", "skill_b")
        .agg(F.sum("jobs").alias("jobs_both"))
    )
    skill_totals = (
        skill_sets.select(F.explode("members").alias("skill"), "jobs")
        .groupBy("skill")
        .agg(F.sum("jobs"))
    )
    with_total_a = pair_counts.join(skill_totals.toDF("skill_a", "jobs_a"), "skill_a")
    with_totals = with_total_a.join(skill_totals.toDF("skill_b", "jobs_b"), "skill_b")
    total_jobs = skill_sets.select(F.sum("jobs").cast("double")).scalar()
    lift = F.col("jobs_both") * total_jobs / F.expr("double(jobs_a) * jobs_b")
    return with_totals.select(
        "skill_a", "skill_b", "jobs_both", "jobs_a", "jobs_b", lift.alias("lift")
    )


def _jobs_with_week(jobs: DataFrame) -> DataFrame:
    return latest_rows(
        jobs, STAGED_JOBS, utc_week_start("posted_at").alias("week_start")
    ).dropna(subset="week_start")


def _weekly_counts(dated_jobs: DataFrame, skills: DataFrame) -> DataFrame:
    job_skills = dated_jobs.join(distinct_skills(skills), list(JOB_KEY))
    return job_skills.groupBy("skill", "week_start").agg(F.count("*").alias("jobs"))


def skill_weekly_trend(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Count jobs per skill and posting week, with their share of the weekly total and the week-over-week change."""
    dated_jobs = _jobs_with_week(jobs)
    weekly_totals = dated_jobs.groupBy("week_start").agg(
        F.count("*").alias("week_jobs")
    )
    previous_week_window = (
        Window.partitionBy("skill")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        _weekly_counts(dated_jobs, skills)
        .join(weekly_totals, "week_start")
        .selectExpr("skill", "week_start", "jobs", "jobs / week_jobs AS week_share")
        .withColumn(
            "previous_jobs",
            F.coalesce(F.sum("jobs").over(previous_week_window), F.lit(0)),
        )
        .withColumn("job_change", F.expr("jobs - previous_jobs"))
    )


def skill_demand_forecast(jobs: DataFrame, skills: DataFrame, today: date) -> DataFrame:
    """Forecast demand per skill from the current week on, using a least-squares linear fit of recent complete weeks.

    Weeks with no jobs contribute zero to both regression sums, so they do not need to be zero-filled.
    """
    current_week = today - timedelta(days=today.weekday())
    first_week = F.lit(current_week - timedelta(weeks=HISTORY_WEEKS))
    mean_week = (HISTORY_WEEKS - 1) / 2
    sum_of_squares = sum((week - mean_week) ** 2 for week in range(HISTORY_WEEKS))

    history = _jobs_with_week(jobs).filter(
        (F.col("week_start") >= first_week)
        & (F.col("week_start") < F.lit(current_week))
    )
    centered_week = F.datediff("week_start", first_week) / 7 - mean_week
    trends = (
        _weekly_counts(history, skills)
        .groupBy("skill")
        .agg(
            F.sum("jobs").alias("history_jobs"),
            (F.sum(centered_week * F.col("jobs")) / sum_of_squares).alias("slope"),
        )
    )
    week = F.col("week_no")
    forecast = F.col("history_jobs") / HISTORY_WEEKS + F.col("slope") * (
        week - mean_week
    )
    forecast_week = F.explode(
        F.lit(list(range(HISTORY_WEEKS, HISTORY_WEEKS + FORECAST_WEEKS)))
    )
    return trends.withColumn("week_no", forecast_week).select(
        "skill",
        F.date_add(first_week, week * 7).alias("week_start"),
        "history_jobs",
        F.round("slope", 6).alias("weekly_slope"),
        F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast_jobs"),
    )


def skill_reach(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Estimate distinct jobs and employers per skill with HyperLogLog; the 'ALL' row merges the per-skill sketches.

    Row counts and job sketches are aggregated directly from the scan. Only employers need a join. It uses a 64-bit
    job hash as the join key and one skill set per job, avoiding a many-to-many join of skill and staged rows.
    """
    job_hash = F.xxhash64(*JOB_KEY).alias("job")
    job_skills = clean_skills(skills).select(job_hash, "skill")
    job_sketches = job_skills.groupBy("skill").agg(
        F.count("*").alias("skill_rows"),
        F.hll_sketch_agg("job", SKETCH_BITS).alias("jobs"),
    )
    job_employers = jobs.select(job_hash, "employer_id", "staging_id").dropna(
        subset="employer_id"
    )
    skill_sets = job_skills.groupBy("job").agg(F.collect_set("skill").alias("skills"))
    employer_sketches = (
        lookup_join(
            job_employers, skill_sets, ["job"], spread_by=["staging_id"], how="inner"
        )
        .select(F.explode("skills").alias("skill"), "employer_id")
        .groupBy("skill")
        .agg(F.hll_sketch_agg("employer_id", SKETCH_BITS).alias("employers"))
    )
    sketches = checkpointed(
        job_sketches.unionByName(employer_sketches, allowMissingColumns=True)
    )
    aggregations = [
        F.coalesce(F.sum("skill_rows"), F.lit(0)).alias("skill_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
            for name in ("jobs", "employers")
        ),
    ]
    return (
        sketches.groupBy("skill")
        .agg(*aggregations)
        .union(sketches.select(F.lit("ALL"), *aggregations))
    )
