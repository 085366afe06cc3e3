"""Collect, flatten and analyse multi-tenant usage data with Spark."""

from meterloom.jobs.report import build_usage_report
from meterloom.jobs.top_lists import top_entities_job
from meterloom.operators.flatten import Field
from meterloom.operators.rows import responses_to_rows
from meterloom.schemas import ENTITY_SCHEMA
from meterloom.session import build_session
from meterloom.sources.requests import ListRequest
from meterloom.sources.tables import read_table

__all__ = [
    "ENTITY_SCHEMA",
    "Field",
    "ListRequest",
    "build_session",
    "read_table",
    "responses_to_rows",
    "top_entities_job",
]
