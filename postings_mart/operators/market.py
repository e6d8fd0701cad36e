"""Salary, employer, location and competition reports built from the staged jobs."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postings_mart.functions.measures import (
    AGE_BANDS,
    DEMAND_BANDS,
    dimension_band_start,
    midpoint_band_start,
    job_measures,
    valid_salary_midpoint,
)
from postings_mart.functions.text import normalize_label
from postings_mart.operators.components import connected_components
from postings_mart.operators.dedup import latest_rows
from postings_mart.operators.dimensions import dim_salaryband, assign_surrogate_key
from postings_mart.operators.lookup import hashed, lookup_join
from postings_mart.operators.ranking import exact_median, rank_by_count, row_numbers
from postings_mart.operators.skill_demand import distinct_skills
from postings_mart.schemas import JOB_KEY, STAGED_JOBS
from postings_mart.sources.inputs import create_local_dataframe
from postings_mart.sources.scratch import checkpointed

TOP_SKILLS = 3
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _label(column: str, alias: str) -> Column:
    return normalize_label(column, "unknown").alias(alias)


def salary_band_distribution(jobs: DataFrame, today: date) -> DataFrame:
    """Return posting counts and mean applications per day by salary band. Key 0 holds unbanded postings."""
    apps_per_day = job_measures(today)["apps_per_day"]
    # A single scan aggregates to at most 55 x 56 rows, from which both the bands and their totals are derived.
    band_totals = checkpointed(
        jobs.groupBy(
            dimension_band_start().alias("opened"),
            midpoint_band_start().alias("band_start"),
        ).agg(
            F.count("*").alias("postings"),
            F.sum(apps_per_day).alias("interest"),
            F.count(apps_per_day).alias("rated"),
        )
    )
    bands = dim_salaryband(
        assign_surrogate_key(
            band_totals.selectExpr("opened AS band_start"), "salaryband_key"
        )
    )
    unbanded = create_local_dataframe(
        jobs.sparkSession, [(0,)], "salaryband_key bigint"
    )
    return (
        band_totals.join(F.broadcast(bands), "band_start", "left")
        .unionByName(bands, allowMissingColumns=True)
        .unionByName(unbanded, allowMissingColumns=True)
        .fillna({"salaryband_key": 0, "band_label": "unbanded", "postings": 0})
        .groupBy("salaryband_key", "band_label")
        .agg(
            F.sum("postings").alias("postings"),
            F.expr("try_divide(sum(interest), sum(rated)) AS mean_apps_per_day"),
        )
        .withColumn(
            "posting_share",
            F.try_divide("postings", band_totals.select(F.sum("postings")).scalar()),
        )
        .select(
            "salaryband_key",
            "band_label",
            "postings",
            "posting_share",
            "mean_apps_per_day",
        )
    )


def age_demand_matrix(jobs: DataFrame, today: date) -> DataFrame:
    """Return posting counts and mean applications per day by age and demand band, including empty combinations."""
    band_keys = ["ageband_key", "demandband_key"]
    band_stats = (
        jobs.withColumns(job_measures(today))
        .groupBy(*band_keys)
        .agg(
            F.count("*").alias("postings"),
            F.avg("apps_per_day").alias("mean_apps_per_day"),
        )
    )
    band_combinations = create_local_dataframe(
        jobs.sparkSession,
        [
            (age.key, demand.key, age.label, demand.span, demand.label)
            for age in AGE_BANDS
            for demand in DEMAND_BANDS
        ],
        "ageband_key int, demandband_key int, ageband_label string, demand_range string, demand_label string",
    )
    return band_combinations.join(band_stats, band_keys, "left").fillna(0, "postings")


def salary_by_role_seniority(jobs: DataFrame) -> DataFrame:
    """Return the mean and exact median salary of current jobs by role and seniority, with 'ALL' subtotals."""
    group_cols = ["role", "seniority"]
    labels = (
        _label("job_role_category", "role"),
        _label("seniority_level", "seniority"),
    )
    grand_total = create_local_dataframe(jobs.sparkSession, [(0,)], "jobs bigint")
    histogram = (
        latest_rows(jobs, STAGED_JOBS, *labels, valid_salary_midpoint().alias("pay"))
        .groupingSets(
            [[*group_cols, "pay"], ["role", "pay"], ["seniority", "pay"], ["pay"]],
            *group_cols,
            "pay",
        )
        .agg(F.count("*").alias("jobs"))
        .unionByName(grand_total, allowMissingColumns=True)
        .fillna("ALL", group_cols)
        .transform(checkpointed)
    )
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("jobs").alias("jobs"),
        F.expr("sum(IF(pay IS NULL, 0, jobs)) AS paid_jobs"),
        F.expr(
            "sum(pay * jobs) / sum(jobs) FILTER (WHERE pay IS NOT NULL) AS mean_pay"
        ),
    )
    return totals.join(
        exact_median(histogram, "pay", group_cols, "median_pay", F.col("jobs")),
        group_cols,
        "left",
    )


def salary_quantiles(jobs: DataFrame) -> DataFrame:
    """Return approximate salary quantiles by role and work mode, computed from mergeable sketches."""
    salaries = jobs.select(
        _label("job_role_category", "role"),
        _label("work_location_type", "work_mode"),
        valid_salary_midpoint().alias("pay"),
    )
    quantiles = F.percentile_approx("pay", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        salaries.dropna(subset="pay")
        .groupBy("role", "work_mode")
        .agg(
            F.count("*").alias("postings"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def employer_market(jobs: DataFrame, now: datetime) -> DataFrame:
    """Summarize current jobs by employer: most frequent name, job volume, locations, applications and median salary."""
    trimmed_name = F.trim("employer_name")
    current_jobs = latest_rows(
        jobs,
        STAGED_JOBS,
        "employer_id",
        F.when(trimmed_name != "", trimmed_name).alias("name"),
        normalize_label("location_name").alias("place"),
        (F.col("expires_at") >= F.lit(now)).alias("is_active"),
        F.greatest("applications", F.lit(0)).alias("applications"),
        valid_salary_midpoint().alias("pay"),
    )
    current_jobs = checkpointed(
        current_jobs.dropna(subset="employer_id").drop(*JOB_KEY, "staging_id")
    )
    totals = current_jobs.groupBy("employer_id").agg(
        F.count_if("is_active").alias("active_jobs"),
        F.count_distinct("place").alias("places"),
        F.sum("applications").alias("applications"),
    )
    job_counts = (
        current_jobs.groupBy("employer_id", "name")
        .count()
        .groupBy("employer_id")
        .agg(
            F.expr(
                "min_by(name, (-count, name)) FILTER (WHERE name IS NOT NULL) AS employer_name"
            ),
            F.sum("count").alias("jobs"),
        )
    )
    return (
        rank_by_count(job_counts, "jobs", "volume_rank")
        .join(totals, "employer_id")
        .join(
            exact_median(current_jobs, "pay", ["employer_id"], "median_pay"),
            "employer_id",
            "left",
        )
        .withColumn(
            "market_share", F.col("jobs") / current_jobs.select(F.count("*")).scalar()
        )
        .select(
            *job_counts.columns,
            "market_share",
            *totals.columns[1:],
            "median_pay",
            "volume_rank",
        )
    )


def employer_groups(jobs: DataFrame) -> DataFrame:
    """Group employer ids into connected components by shared name. Each group is identified by its lowest id."""
    name_counts = checkpointed(
        jobs.dropna(subset="employer_id")
        .groupBy("employer_id", normalize_label("employer_name").alias("name"))
        .count()
    )
    # Link each id to the lowest id with the same name, so a name shared by n ids gives n edges, not n squared.
    employer_names = name_counts.dropna(subset="name").select(
        F.col("employer_id").alias("high"), "name"
    )
    min_id_by_name = employer_names.groupBy("name").agg(F.min("high").alias("low"))
    components = connected_components(
        lookup_join(employer_names, min_id_by_name, ["name"], spread_by=["high"])
    )

    members = (
        name_counts.groupBy("employer_id")
        .agg(F.sum("count").alias("postings"))
        .join(
            components.withColumnRenamed("high", "employer_id"), "employer_id", "left"
        )
        .select(
            "employer_id",
            F.coalesce("low", "employer_id").alias("group_id"),
            "postings",
        )
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("postings").alias("group_postings")
    )
    return lookup_join(members, groups, ["group_id"], spread_by=["employer_id"]).select(
        "employer_id", *groups.columns
    )


def location_market(jobs: DataFrame, skills: DataFrame) -> DataFrame:
    """Summarize current jobs by location: job and employer counts, share of remote or hybrid work, and top skills."""
    is_flexible = (
        normalize_label("work_location_type", "").isin("remote", "hybrid").cast("int")
    )
    current_jobs = latest_rows(
        jobs,
        STAGED_JOBS,
        _label("location_name", "place"),
        "employer_id",
        is_flexible.alias("flexible"),
    )
    location_stats = current_jobs.groupBy("place").agg(
        F.count("*").alias("jobs"),
        F.count_distinct("employer_id").alias("employers"),
        F.avg("flexible").alias("flexible_share"),
    )
    top_skills = (
        distinct_skills(skills)
        .join(hashed(current_jobs.select(*JOB_KEY, "place")), list(JOB_KEY))
        .groupBy("place", "skill")
        .count()
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy("place").orderBy(F.desc("count"), "skill")
            ),
        )
        .filter(F.col("position") <= TOP_SKILLS)
        .groupBy("place")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "skill")))["skill"].alias(
                "top_skills"
            )
        )
    )
    return location_stats.join(top_skills, "place", "left").withColumn(
        "top_skills", F.coalesce("top_skills", F.array())
    )


def low_competition_shortlist(jobs: DataFrame, today: date) -> DataFrame:
    """Return current jobs that expire soon and have few applicants, ranked by salary within each role."""
    output_cols = ["job_title", "salary_average", "applications", "days_to_expiry"]
    shortlist_entry = F.when(
        F.col("is_low_competition_ending_soon"),
        F.struct(_label("job_role_category", "role"), *output_cols),
    )
    shortlist = (
        latest_rows(
            jobs.withColumns(job_measures(today)),
            STAGED_JOBS,
            shortlist_entry.alias("chosen"),
        )
        .filter("chosen IS NOT NULL")
        .select("staging_id", "chosen.*")
    )
    order_by = [F.desc_nulls_last("salary_average"), "applications", "staging_id"]
    return row_numbers(shortlist, "place", order_by, ["role"]).select(
        "staging_id", "role", "place", *output_cols
    )
