"""Single entry point for running the pipeline stages: ddl, ingest, bronze, silver and gold."""

import logging
from collections.abc import Sequence

from transitlake.errors import UsageError
from transitlake.plans import bronze, gold, incremental, silver
from transitlake.plans.layers import create_layers, reset_layers
from transitlake.plans.manifest import write_manifest
from transitlake.sources import catalog
from transitlake.sources.landing import Landing
from transitlake.storage.warehouse import Warehouse

STAGES = ("ddl", "ingest", "bronze", "silver", "gold")

logger = logging.getLogger(__name__)


def run(
    warehouse: Warehouse,
    landing: Landing | None = None,
    *,
    stage: str | None = None,
    reset: bool = False,
    local: bool = False,
    years: Sequence[int] = catalog.DEFAULT_YEARS,
    skip_unchanged: bool = False,
) -> None:
    """Run one stage, or all stages in order. A failure aborts the run but keeps earlier commits.

    Args:
        warehouse: the warehouse that stores the tables.
        landing: the catalog and landed files; required only for ingest and bronze.
        stage: a single stage to run, using the stored output of earlier stages.
        reset: drop all layers first. Without a `stage`, nothing is loaded afterwards.
        local: reuse the stored manifest instead of selecting resources again.
        years: the delay years to load. Previously loaded years are retained until a reset.
        skip_unchanged: load incrementally, maintaining a load log to skip unchanged inputs.
    """
    stages = _stages_to_run(stage, reset)
    if landing is None and ("bronze" in stages or ("ingest" in stages and not local)):
        raise UsageError("the ingest and bronze stages need landed files")
    if reset:
        reset_layers(warehouse)
    if {"ddl", "ingest", "bronze"} & set(stages):
        create_layers(warehouse)
    for name in stages:
        logger.info("stage %s", name)
        if name == "ingest" and not local:
            write_manifest(warehouse, *landing.planned(years))
        elif name == "bronze" and skip_unchanged:
            incremental.load(warehouse, landing)
        elif name == "bronze":
            bronze.load(warehouse, landing)
        elif name == "silver":
            silver.build(warehouse)
        elif name == "gold":
            gold.build(warehouse)


def _stages_to_run(stage: str | None, reset: bool) -> Sequence[str]:
    if stage is None:
        return () if reset else STAGES
    if stage not in STAGES:
        raise UsageError(f"unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    return (stage,)
