"""Persist and log job findings for operators."""

import logging

from pyspark.sql import DataFrame

from wardflow.sources.warehouse import Warehouse

log = logging.getLogger("wardflow")

_MAX_LOGGED_FINDINGS = 20


def report_findings(
    warehouse: Warehouse,
    table: str,
    findings_df: DataFrame,
    template: str,
    level: int = logging.WARNING,
) -> None:
    """Write all findings to ``table`` and log the first few, formatted with ``template``.

    The number of findings grows with the data, so log output is capped and refers to the table for the rest.
    """
    stored_df = warehouse.store(table, findings_df)
    if not log.isEnabledFor(level):
        return
    sample_rows = stored_df.take(_MAX_LOGGED_FINDINGS + 1)
    for finding in sample_rows[:_MAX_LOGGED_FINDINGS]:
        log.log(level, template.format(**finding.asDict()))
    if len(sample_rows) > _MAX_LOGGED_FINDINGS:
        log.log(level, "... and more: see the table %s (%s).", table, warehouse.target)
