"""The daily session job."""

import logging

from pyspark.sql import DataFrame

from candlewick.plans import tables
from candlewick.sessions.audits import require_unique_sessions
from candlewick.sessions.summary import summarize_sessions
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_session_summary(
    warehouse: Warehouse, channels: DataFrame, events: DataFrame
) -> DataFrame:
    """Overwrite the session summary table and return its new contents."""
    summary_table = warehouse.table(tables.SESSION_SUMMARY)
    summary_table.replace(summarize_sessions(channels, events))
    return summary_table.read()


def build_session_summary(
    warehouse: Warehouse, channels: DataFrame, events: DataFrame
) -> int:
    """Publish the session summary and return its row count.

    Fails after the write if the table contains duplicate sessions.
    """
    summary = publish_session_summary(warehouse, channels, events)
    n_rows = summary.count()
    log.info("%s holds %d rows", tables.SESSION_SUMMARY.name, n_rows)
    require_unique_sessions(tables.SESSION_SUMMARY.name, summary)
    return n_rows
