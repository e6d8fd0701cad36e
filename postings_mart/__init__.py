"""Spark pipelines that transform raw job posting search pages into a star schema and market reports."""

from postings_mart.settings import FieldNames, Settings, TitleRules
from postings_mart.sources.warehouse import Warehouse

__all__ = ["FieldNames", "Settings", "TitleRules", "Warehouse"]
