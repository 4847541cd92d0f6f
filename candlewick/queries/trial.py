"""Default query parameters and scratch warehouse setup."""

from datetime import date

from candlewick.plans import tables
from candlewick.sources.inputs import Inputs
from candlewick.sources.warehouse import Warehouse

RUN_DATE = date(2025, 7, 1)
LEAD_SYMBOL = "QORVU-USD"


def create_scratch_warehouse(
    inputs: Inputs, raw: str | None = None, history: str | None = None
) -> Warehouse:
    """Create a scratch warehouse, seeding its raw and history tables from the named inputs."""
    warehouse = Warehouse.scratch(inputs.spark)
    for spec, seed_table in ((tables.RAW_PRICES, raw), (tables.HISTORY, history)):
        if seed_table:
            warehouse.table(spec).create_if_absent(inputs.paths(seed_table))
    return warehouse
