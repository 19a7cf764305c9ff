"""Weekly incremental load of a lake's dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casklake.maintenance.dimensions import extend_dimensions
from casklake.maintenance.fact import merge_deliveries
from casklake.plans.lake import Lake

QUARANTINE_TABLE = "rejected_records"


def update_lake(
    lake: Lake,
    deliveries: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Merge deliveries into a lake with an updatable fact table, and return a dimension growth report.

    Dimensions are loaded first to preserve referential integrity even if the job is interrupted. Records without
    an invoice number are written to :data:`QUARANTINE_TABLE`. ``rules`` must match those used to build the lake.
    """
    fact_table = lake.updatable_fact()
    growth_report = extend_dimensions(lake, deliveries, holidays, rules)
    merge_deliveries(
        fact_table, deliveries, weather, lake.path(QUARANTINE_TABLE), rules
    )
    return growth_report
