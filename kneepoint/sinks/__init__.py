"""Sinks for job output: Parquet tables with atomic commits, and file trees."""

from kneepoint.sinks.output import Output
from kneepoint.sinks.table import CAMPAIGN_RANGE, Table

__all__ = ["CAMPAIGN_RANGE", "Output", "Table"]
