"""Build market reports and audits from the loaded tables and publish each as its own table."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from postings_mart.operators import audits, market, skill_demand
from postings_mart.plans.publishing import skills_by_job
from postings_mart.plans.rules import load_skill_dictionary
from postings_mart.schemas import LANDING, POSTCODE_AREAS, STAGING
from postings_mart.session import run_concurrently
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.scratch import releases_scratch
from postings_mart.sources.warehouse import Snapshot, Warehouse, WriteResult

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportContext:
    """Report inputs: a snapshot of the loaded tables and, for audits, the rule tables in `inputs`."""

    tables: Snapshot
    inputs: Inputs | None
    settings: Settings

    @property
    def landing(self) -> DataFrame:
        return self.tables.read(LANDING.name)

    @property
    def jobs(self) -> DataFrame:
        return self.tables.read(STAGING.name)

    @property
    def skills(self) -> DataFrame:
        return skills_by_job(self.tables)

    @property
    def rules(self) -> Inputs:
        if self.inputs is None:
            raise ValueError(
                "this audit needs the input folder that holds the rule tables"
            )
        return self.inputs


REPORTS: dict[str, Callable[[ReportContext], DataFrame]] = {
    "salary_band_distribution": lambda ctx: market.salary_band_distribution(
        ctx.jobs, ctx.settings.today
    ),
    "age_demand_matrix": lambda ctx: market.age_demand_matrix(
        ctx.jobs, ctx.settings.today
    ),
    "salary_by_role_seniority": lambda ctx: market.salary_by_role_seniority(ctx.jobs),
    "approx_salary_quantiles": lambda ctx: market.salary_quantiles(ctx.jobs),
    "employer_market": lambda ctx: market.employer_market(ctx.jobs, ctx.settings.now),
    "employer_identity_groups": lambda ctx: market.employer_groups(ctx.jobs),
    "location_market": lambda ctx: market.location_market(ctx.jobs, ctx.skills),
    "low_competition_shortlist": lambda ctx: market.low_competition_shortlist(
        ctx.jobs, ctx.settings.today
    ),
    "skill_counts": lambda ctx: skill_demand.skill_counts(ctx.jobs, ctx.skills),
    "category_coverage": lambda ctx: skill_demand.category_coverage(
        ctx.jobs, ctx.skills
    ),
    "skill_pay_premium": lambda ctx: skill_demand.skill_pay_premium(
        ctx.jobs, ctx.skills
    ),
    "skill_pairs": lambda ctx: skill_demand.skill_pairs(ctx.skills),
    "skill_weekly_trend": lambda ctx: skill_demand.skill_weekly_trend(
        ctx.jobs, ctx.skills
    ),
    "skill_demand_forecast": lambda ctx: skill_demand.skill_demand_forecast(
        ctx.jobs, ctx.skills, ctx.settings.today
    ),
    "approx_skill_reach": lambda ctx: skill_demand.skill_reach(ctx.jobs, ctx.skills),
    "label_drift": lambda ctx: audits.label_drift(
        ctx.landing, ctx.jobs, ctx.rules.read(POSTCODE_AREAS), ctx.settings
    ),
    "pay_period_conflicts": lambda ctx: audits.pay_period_conflicts(
        ctx.landing, ctx.settings
    ),
    "stale_skills": lambda ctx: audits.stale_skills(
        ctx.landing, ctx.skills, load_skill_dictionary(ctx.rules, ctx.settings)
    ),
}
DEFAULT_REPORTS = (
    "skill_counts",
    "category_coverage",
    "salary_band_distribution",
    "employer_market",
    "location_market",
)


@releases_scratch
def publish_reports(
    warehouse: Warehouse,
    settings: Settings,
    names: Sequence[str] = DEFAULT_REPORTS,
    inputs: Inputs | None = None,
) -> dict[str, WriteResult]:
    """Overwrite the named reports in one commit. All read the same snapshot and leave the source tables unchanged."""
    if unknown := set(names) - REPORTS.keys():
        raise LookupError(f"there is no report named {', '.join(sorted(unknown))}")
    ctx = ReportContext(warehouse, inputs, settings)
    with warehouse.commit() as commit:

        def publish(name: str) -> WriteResult:
            return commit.replace(name, REPORTS[name](ctx))

        results = run_concurrently(
            warehouse.spark, {name: partial(publish, name) for name in names}
        )
    log.info("published the reports %s", ", ".join(results))
    return results
