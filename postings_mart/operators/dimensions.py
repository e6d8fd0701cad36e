"""Build the dimension tables of the star schema.

A dimension's members are the distinct values of its natural key, and surrogate keys are assigned in sort
order. `job_members` and `skill_members` define the natural keys, `build_key_tables` assigns surrogate keys for
any subset of them, and the dimensions and facts are built from the resulting key tables.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label
from postings_mart.functions.measures import (
    AGE_BANDS,
    BAND_WIDTH,
    DEMAND_BANDS,
    dimension_band_start,
)
from postings_mart.functions.skill_levels import UNKNOWN
from postings_mart.functions.text import capitalized, normalize_label
from postings_mart.functions.titles import job_type
from postings_mart.functions.working_terms import working_pattern
from postings_mart.operators.lookup import lookup_join
from postings_mart.operators.ranking import row_numbers
from postings_mart.sources.inputs import create_local_dataframe
from postings_mart.sources.scratch import materialize_partitions

# Maps each surrogate key name to its lookup table.
type KeyTables = Mapping[str, DataFrame]

# Surrogate key name for each single-label dimension.
LABEL_DIMENSIONS = {
    "dim_source": "source_key",
    "dim_seniority": "seniority_key",
    "dim_salarytype": "salarytype_key",
    "dim_skill_importance": "importance_key",
    "dim_skill_proficiency": "proficiency_key",
}

# Sentinel for a null location id during key assignment; it sorts after every hex digest.
_NO_LOCATION_ID = "none"


def _contract_labels() -> dict[str, Column]:
    pattern = working_pattern(F.col("full_time"), F.col("part_time"))
    return {
        "contract_type": normalize_label("contract_type"),
        "working_pattern": pattern,
    }


def job_labels(default_source: str) -> dict[str, Column]:
    """Return the normalized label expressions for staged jobs, shared by dimensions and facts."""
    return {
        "source_name": normalize_label("source_name", default_source),
        "seniority_label": normalize_label("seniority_level"),
        "salary_type": normalize_label("salary_type"),
    } | _contract_labels()


def skill_labels() -> dict[str, Column]:
    """Return the normalized label expressions for skill rows, shared by dimensions and facts."""
    return {
        "skill_name": normalize_label("skill"),
        "importance_level": normalize_label("importance_level", UNKNOWN),
        "proficiency_level": normalize_label("proficiency_level", UNKNOWN),
    }


def location_id(location_name: Column, work_mode: Column) -> Column:
    return F.md5(F.concat(location_name, F.lit("|"), work_mode))


@dataclass(frozen=True)
class NaturalKey:
    """The columns that identify a dimension member. Rows with a null in any are excluded unless `allows_null`."""

    columns: Mapping[str, Column]
    allows_null: bool = False

    @property
    def is_member(self) -> Column:
        required = () if self.allows_null else self.columns.values()
        return reduce(
            lambda acc, column: acc & column.isNotNull(), required, F.lit(True)
        )

    def members_in(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.is_member).select(
            *(column.alias(name) for name, column in self.columns.items())
        )


@dataclass(frozen=True)
class Members:
    """A source table and the natural keys derived from it, indexed by surrogate key name."""

    rows: DataFrame
    keys: Mapping[str, NaturalKey]

    def only(self, *names: str) -> "Members":
        return Members(
            self.rows, {name: key for name, key in self.keys.items() if name in names}
        )

    def stacked(self) -> DataFrame:
        """Extract all members in one scan, tagged by `key_name`. Columns of other dimensions are null."""
        all_columns = {
            name: column
            for key in self.keys.values()
            for name, column in key.columns.items()
        }

        def build_member_struct(key_name: str, key: NaturalKey) -> Column:
            values = (
                F.when(F.lit(name in key.columns), column).alias(name)
                for name, column in all_columns.items()
            )
            return F.struct(F.when(key.is_member, key_name).alias("key_name"), *values)

        members = F.inline(
            F.array(
                *(build_member_struct(name, key) for name, key in self.keys.items())
            )
        )
        return self.rows.select(members).dropna(subset="key_name")


def _location_natural_id(location_name: Column, work_mode: Column) -> Column:
    return F.when(
        location_name.isNotNull(),
        F.coalesce(location_id(location_name, work_mode), F.lit(_NO_LOCATION_ID)),
    )


def _job_locations(jobs: DataFrame) -> DataFrame:
    normalized = jobs.select(
        normalize_label("location_name").alias("place"),
        normalize_label("work_location_type").alias("mode"),
    )
    return normalized.dropna(subset="place").withColumn(
        "location_id", _location_natural_id(F.col("place"), F.col("mode"))
    )


def _employer_natural_key() -> NaturalKey:
    return NaturalKey({name: F.col(name) for name in ("employer_id", "employer_name")})


def _location_natural_key() -> NaturalKey:
    return NaturalKey(
        {
            "location_id": _location_natural_id(
                normalize_label("location_name"), normalize_label("work_location_type")
            )
        }
    )


def _contract_natural_key() -> NaturalKey:
    return NaturalKey(_contract_labels(), allows_null=True)


def _salary_band_natural_key() -> NaturalKey:
    return NaturalKey({"band_start": dimension_band_start()}, allows_null=True)


def job_members(jobs: DataFrame, default_source: str) -> Members:
    labels = {
        name: NaturalKey({name: label})
        for name, label in job_labels(default_source).items()
    }
    keys = {
        "employer_key": _employer_natural_key(),
        "location_key": _location_natural_key(),
        "source_key": labels["source_name"],
        "seniority_key": labels["seniority_label"],
        "contract_key": _contract_natural_key(),
        "salarytype_key": labels["salary_type"],
        "salaryband_key": _salary_band_natural_key(),
    }
    return Members(jobs, keys)


def skill_members(skills: DataFrame) -> Members:
    labels = {name: NaturalKey({name: label}) for name, label in skill_labels().items()}
    keys = {
        "skill_key": "skill_name",
        "importance_key": "importance_level",
        "proficiency_key": "proficiency_level",
    }
    return Members(skills, {key: labels[name] for key, name in keys.items()})


def job_type_members(jobs: DataFrame) -> Members:
    job_type_counts = job_types(jobs)
    return Members(
        job_type_counts,
        {
            "jobtype_key": NaturalKey(
                {name: F.col(name) for name in job_type_counts.columns}
            )
        },
    )


def employers(jobs: DataFrame) -> DataFrame:
    return _employer_natural_key().members_in(jobs)


def locations(jobs: DataFrame) -> DataFrame:
    return _location_natural_key().members_in(jobs)


def contracts(jobs: DataFrame) -> DataFrame:
    return _contract_natural_key().members_in(jobs)


def salary_bands(jobs: DataFrame) -> DataFrame:
    return _salary_band_natural_key().members_in(jobs)


def job_types(jobs: DataFrame) -> DataFrame:
    """Count postings per job type. No fact table references this dimension."""
    return (
        jobs.groupBy(job_type("job_title").alias("job_type"))
        .agg(F.count("*").alias("postings"))
        .dropna()
    )


def assign_surrogate_key(
    members: DataFrame, key_name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Assign sequential keys from 1 to the distinct members, ordered by their columns with nulls last."""
    order_by = [
        F.asc_nulls_last(column)
        for column in members.columns
        if column not in partition_by
    ]
    return row_numbers(members.distinct(), key_name, order_by, partition_by).select(
        key_name, *members.columns
    )


def _union_members(sources: Iterable[Members]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(Members.stacked, sources),
    )


def build_key_tables(*sources: Members) -> KeyTables:
    """Assign surrogate keys for several dimensions in one sort.

    Each key table is materialized so that joins are planned with its actual size.
    """
    keys = {name: key for source in sources for name, key in source.keys.items()}
    partitions = materialize_partitions(
        assign_surrogate_key(_union_members(sources), "member_no", ("key_name",)),
        "key_name",
        keys,
    )
    return {
        name: partitions[name].select(F.col("member_no").alias(name), *key.columns)
        for name, key in keys.items()
    }


def label_dimensions(*sources: Members) -> DataFrame:
    """Combine the members of all single-label dimensions into one table."""
    labels = _union_members(
        source.only(*LABEL_DIMENSIONS.values()) for source in sources
    )
    dimension = first_matching_label(
        {name: F.col("key_name") == key for name, key in LABEL_DIMENSIONS.items()}
    )
    members = labels.select(
        dimension.alias("dimension"),
        F.coalesce(*labels.drop("key_name").columns).alias("label"),
    )
    return assign_surrogate_key(members, "label_key", ("dimension",)).select(
        "dimension", "label", "label_key"
    )


def extend_dimension(
    published: DataFrame, members: DataFrame, key_name: str
) -> DataFrame:
    """Append new members to a published dimension, flagged `is_new`, with keys continuing from its maximum."""
    new_members = assign_surrogate_key(
        members.distinct().join(published, members.columns, "left_anti"), key_name
    )
    max_key = published.select(F.coalesce(F.max(key_name), F.lit(0))).scalar()
    new_rows = new_members.withColumns(
        {key_name: F.col(key_name) + max_key, "is_new": F.lit(True)}
    )
    return published.select(
        key_name, *members.columns, F.lit(False).alias("is_new")
    ).unionByName(new_rows)


def dim_location(jobs: DataFrame, location_keys: DataFrame) -> DataFrame:
    """Build one row per location and work mode. Rows without a work mode have a null id and share the last key."""
    natural_id = F.col("location_id")
    return lookup_join(
        _job_locations(jobs).distinct(),
        location_keys,
        ["location_id"],
        spread_by=["place"],
    ).select(
        "location_key",
        F.when(natural_id != _NO_LOCATION_ID, natural_id).alias("location_id"),
        capitalized("place").alias("location_name"),
        F.col("mode").alias("work_location_type"),
    )


def dim_salaryband(band_keys: DataFrame) -> DataFrame:
    band_end = F.col("band_start") + (BAND_WIDTH - 1)
    label = F.format_string("£%d–£%d", "band_start", band_end)
    return band_keys.withColumns(
        {
            "band_end": band_end,
            "band_label": label,
            "sort_order": F.col("salaryband_key"),
        }
    )


def dim_skill(skill_keys: DataFrame) -> DataFrame:
    return skill_keys.withColumn("skill_id", F.md5("skill_name"))


def dim_job_text(jobs: DataFrame) -> DataFrame:
    """Select the long text columns, for reports that load the fact table without them."""
    return jobs.select("job_id", "job_title", "job_description")


def dim_ageband(spark: SparkSession) -> DataFrame:
    rows = [(band.key, band.label, band.low, band.high, band.key) for band in AGE_BANDS]
    return create_local_dataframe(
        spark,
        rows,
        "ageband_key int, ageband_label string, min_days int, max_days int, sort_order int",
    )


def dim_demandband(spark: SparkSession) -> DataFrame:
    rows = [
        (band.key, band.low, band.high, band.span, band.label, band.key)
        for band in DEMAND_BANDS
    ]
    schema = "demandband_key int, min_val int, max_val int, band_key string, band_label string, sort_order int"
    return create_local_dataframe(spark, rows, schema)


def all_dimensions(jobs: DataFrame, keys: KeyTables) -> dict[str, DataFrame]:
    """Return all fourteen dimension tables, keyed by table name."""
    return {name: keys[key] for name, key in LABEL_DIMENSIONS.items()} | {
        "dim_employer": keys["employer_key"],
        "dim_contract": keys["contract_key"],
        "dim_location": dim_location(jobs, keys["location_key"]),
        "dim_salaryband": dim_salaryband(keys["salaryband_key"]),
        "dim_skill": dim_skill(keys["skill_key"]),
        "dim_jobtype": keys["jobtype_key"],
        "dim_job_text": dim_job_text(jobs),
        "dim_ageband": dim_ageband(jobs.sparkSession),
        "dim_demandband": dim_demandband(jobs.sparkSession),
    }
