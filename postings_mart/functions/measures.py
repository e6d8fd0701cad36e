"""Age, expiry, demand and salary measures and bands for staged jobs."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from postings_mart.functions.basics import first_matching_label
from postings_mart.functions.dates import utc_date


class Band(NamedTuple):
    key: int
    low: int
    high: int | None
    label: str

    @property
    def span(self) -> str:
        return f"{self.low}+" if self.high is None else f"{self.low}-{self.high}"

    def holds(self, value: Column) -> Column:
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


# Bands for days since posting and for application count.
AGE_BANDS = (
    Band(1, 0, 3, "0–3 days"),
    Band(2, 4, 7, "4–7 days"),
    Band(3, 8, 14, "8–14 days"),
    Band(4, 15, 30, "15–30 days"),
    Band(5, 31, 9999, "31+ days"),
)
DEMAND_BANDS = (
    Band(1, 0, 12, "Very Low"),
    Band(2, 13, 24, "Low"),
    Band(3, 25, 41, "Moderate"),
    Band(4, 42, 77, "High"),
    Band(5, 78, None, "Very High"),
)
HIGHEST_LOW_DEMAND_KEY = 2
ENDING_SOON_DAYS = 3

# Salary bands in GBP per year.
BAND_WIDTH = 10_000
TOP_BAND_START = 540_000
TOP_BAND_END = TOP_BAND_START + BAND_WIDTH - 1


def band_key(value: Column, bands: tuple[Band, ...]) -> Column:
    return first_matching_label({band.key: band.holds(value) for band in bands})


def salary_midpoint() -> Column:
    """Return the midpoint of the salary range, or null if either bound is null."""
    return ((F.col("salary_min") + F.col("salary_max")) / 2).cast("double")


def valid_salary_midpoint() -> Column:
    """Return `salary_midpoint` if both bounds are positive, otherwise null."""
    return F.when(
        (F.col("salary_min") > 0) & (F.col("salary_max") > 0), salary_midpoint()
    )


def _band_start(amount: Column) -> Column:
    return (
        F.floor(F.least(amount, F.lit(TOP_BAND_START)) / BAND_WIDTH) * BAND_WIDTH
    ).cast("int")


def dimension_band_start() -> Column:
    """Return the start of a job's salary band for the dimension table, treating null or negative bounds as 0."""
    return _band_start(
        (F.greatest("salary_min", F.lit(0)) + F.greatest("salary_max", F.lit(0))) / 2
    )


def midpoint_band_start() -> Column:
    """Return the start of the salary midpoint's band. Bands end on whole pounds, so 19999.50 returns null."""
    midpoint = salary_midpoint()
    start = _band_start(midpoint)
    return F.when(
        midpoint.between(0, TOP_BAND_END),
        F.when(midpoint <= start + (BAND_WIDTH - 1), start),
    )


def job_measures(as_of_date: date) -> dict[str, Column]:
    """Return the measure expressions for a staged job on `as_of_date`, keyed by column name."""
    posted_date = utc_date("posted_at")
    expires_date = utc_date("expires_at")
    days_open = F.greatest(F.datediff(F.lit(as_of_date), posted_date), F.lit(0))
    days_to_expiry = F.datediff(expires_date, F.lit(as_of_date))
    is_ending_soon = days_to_expiry.between(0, ENDING_SOON_DAYS)
    demand_band_key = band_key(F.col("applications"), DEMAND_BANDS)
    return {
        "salary_average": salary_midpoint(),
        "posted_date": posted_date,
        "expires_date": expires_date,
        "days_open": days_open,
        "days_to_expiry": days_to_expiry,
        "is_active": days_to_expiry >= 0,
        "is_ending_soon": is_ending_soon,
        "apps_per_day": F.col("applications") / F.greatest(days_open, F.lit(1)),
        "ageband_key": band_key(days_open, AGE_BANDS),
        "demandband_key": demand_band_key,
        "is_low_competition_ending_soon": is_ending_soon
        & (demand_band_key <= HIGHEST_LOW_DEMAND_KEY),
    }
