"""User-configurable settings, their defaults and the validation run before a job starts."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import UTC, date, datetime

# Default include and exclude terms for the job title filter.
TITLE_INCLUDE = ("data", "bi", "analyst", "fabric")
TITLE_EXCLUDE = (
    "trainee",
    "intern",
    "apprentice",
    "asbestos",
    "cabling",
    "data protection",
    "desktop support",
    "data administrator",
    "it support",
    "laboratory analyst",
    "lab analyst",
    "lab technician",
    "project manager",
    "qc",
    "qa",
    "recruitment",
    "test analyst",
)

# Title keywords for each role category. Categories are matched in the order listed.
ROLE_CATEGORIES = {
    "Engineering": (
        "engineer",
        "engineering",
        "developer",
        "devops",
        "infrastructure",
        "platform",
    ),
    "Analyst": ("analyst", "analytics", "business intelligence", "bi", "data analyst"),
    "Scientist": ("scientist", "research", "machine learning", "ml engineer"),
    "Architect": ("architect", "architecture"),
}

# Pay periods in a working year. Monthly pay is not annualized unless "per month" is added.
PERIODS_PER_YEAR = {"per hour": 1950, "per day": 260, "per week": 52}


def _validate_terms(setting_name: str, terms: Sequence[str]) -> None:
    if isinstance(terms, str) or not all(isinstance(term, str) for term in terms):
        raise ValueError(f"{setting_name} must be a list of words, not {terms!r}")


@dataclass(frozen=True)
class TitleRules:
    """A title passes if it matches an include term and no exclude term. An empty list disables that check."""

    include: Sequence[str] = TITLE_INCLUDE
    exclude: Sequence[str] = TITLE_EXCLUDE

    def __post_init__(self) -> None:
        _validate_terms("include", self.include)
        _validate_terms("exclude", self.exclude)


@dataclass(frozen=True)
class FieldNames:
    """JSON field names that vary by job board."""

    results: str = "results"
    total: str = "totalResults"
    job_id: str = "jobId"
    posted: str = "datePosted"
    expires: str = "expirationDate"
    modified: str = "dateModified"

    def __post_init__(self) -> None:
        if not all(astuple(self)):
            raise ValueError("a JSON field name cannot be empty")


@dataclass(frozen=True)
class Settings:
    """Reference time and rules for one run. Jobs read the current time from `now`, so runs are reproducible.

    `skill_terms` and `skill_aliases` override the dictionary tables unless they are None. A batch load processes
    fetch runs that started between `runs_from` (inclusive) and `runs_before` (exclusive); both are optional.
    """

    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    titles: TitleRules = TitleRules()
    roles: Mapping[str, Sequence[str]] = field(default_factory=ROLE_CATEGORIES.copy)
    periods_per_year: Mapping[str, float] = field(default_factory=PERIODS_PER_YEAR.copy)
    skill_terms: Sequence[str] | None = None
    skill_aliases: Mapping[str, str] | None = None
    runs_from: datetime | None = None
    runs_before: datetime | None = None
    fields: FieldNames = FieldNames()
    default_source: str = "board_a"
    use_title_model: bool = False
    title_threshold: float = 0.7
    enrich: bool = True
    skip_unchanged: bool = False
    restage_all: bool = True
    sweep_expired: bool = True
    monitor: bool = True

    def __post_init__(self) -> None:
        if not isinstance(self.now, datetime) or self.now.utcoffset() is None:
            raise ValueError(
                f"now must be a datetime with a time zone, not {self.now!r}"
            )
        if any(
            bound and bound.utcoffset() is None
            for bound in (self.runs_from, self.runs_before)
        ):
            raise ValueError("runs_from and runs_before need a time zone")
        _validate_terms("skill_terms", self.skill_terms or ())
        _validate_terms(
            "the values of skill_aliases", list((self.skill_aliases or {}).values())
        )
        if not 0 <= self.title_threshold <= 1:
            raise ValueError(
                f"title_threshold must lie between 0 and 1, not {self.title_threshold}"
            )
        if not self.default_source.strip():
            raise ValueError("default_source cannot be blank")
        if any(periods <= 0 for periods in self.periods_per_year.values()):
            raise ValueError("periods_per_year must all be above 0")
        for category, keywords in self.roles.items():
            _validate_terms(f"role category {category!r}", keywords)

    @property
    def today(self) -> date:
        return self.now.astimezone(UTC).date()
