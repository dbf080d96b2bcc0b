"""The nightly refresh from sources to star schema, with support for resuming after a failure."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial

from tillstar.model.calendar import FIRST_DAY, LAST_DAY
from tillstar.model.registry import register_gold
from tillstar.model.silver import CLEANING_RULES, SourceRegistry, CleaningRules
from tillstar.model.star import StoredStar
from tillstar.model.views import publish_views
from tillstar.operators.frames import aggregate
from tillstar.plans.stages import (
    History,
    Stage,
    ingest_bronze,
    load_dimensions,
    load_facts,
    refresh_silver,
)
from tillstar.run import Run
from tillstar.sources.catalog import SourceSystem
from tillstar.sources.warehouse import Warehouse


class RefreshFailed(RuntimeError):
    """Raised when a refresh fails. ``runs`` lists the started runs; ``errors`` maps failed stages to exceptions."""

    def __init__(self, runs: list[Run], errors: Mapping[Stage, Exception]) -> None:
        super().__init__(
            "\n".join(
                f"{stage.name.lower()}: {error}" for stage, error in errors.items()
            )
        )
        self.runs, self.errors = runs, errors


def refresh(
    warehouse: Warehouse,
    sources: SourceSystem,
    stages: Iterable[Stage] = Stage,
    at: datetime | None = None,
    history: History = History.BY_LOAD,
    facts_by_month: bool = True,
    fail_fast: bool = True,
    rules: Mapping[str, CleaningRules] = CLEANING_RULES,
    days: tuple[date, date] = (FIRST_DAY, LAST_DAY),
    database: str | None = None,
) -> list[Run]:
    """Run ``stages`` in order, each reading the previous stage's output, and return their runs.

    Rerunning on the same input leaves row counts and surrogate keys unchanged. If a stage fails, later
    stages are skipped unless ``fail_fast`` is False; either way ``RefreshFailed`` is raised at the end.

    Every source declared in ``sources`` is ingested, then cleaned using its ``rules``. ``days`` is the date
    dimension's inclusive range. If ``database`` is set, the last stage also registers the gold tables and views
    in the Spark catalog.
    """
    create_star = partial(
        StoredStar, warehouse, SourceRegistry(sources.declared, rules)
    )

    def publish(run: Run) -> None:
        publish_views(create_star())
        if database:
            register_gold(warehouse, database)

    stage_runners = {
        Stage.BRONZE: partial(ingest_bronze, warehouse, sources),
        Stage.SILVER: lambda run: refresh_silver(warehouse, run, create_star()),
        Stage.DIMENSIONS: lambda run: load_dimensions(
            warehouse, run, create_star(), history, days
        ),
        Stage.FACTS: partial(load_facts, warehouse, by_month=facts_by_month),
        Stage.VIEWS: publish,
    }
    runs, errors = [], {}
    for stage in stages:
        runs.append(Run.start(stage.value, at))
        try:
            stage_runners[stage](runs[-1])
        except Exception as error:
            errors[stage] = error
            if fail_fast:
                break
    if errors:
        raise RefreshFailed(runs, errors) from next(iter(errors.values()))
    return runs


def get_remaining_stages(warehouse: Warehouse) -> list[Stage]:
    """Return the stages left to run, according to the run log.

    The list starts at the first stage that failed or has not run since its predecessor.
    """
    stages = list(Stage)
    if not warehouse.run_log.exists():
        return stages
    runs_df = aggregate(
        warehouse.run_log.read(),
        ["run_id"],
        outcome="(min(started_at), every(status = 'SUCCESS'))",
    )
    latest_outcomes = dict(
        aggregate(
            runs_df, ["substring_index(run_id, '_', 1)"], outcome="max(outcome)"
        ).collect()
    )

    upstream_started_at = datetime.min
    while stages[0] is not Stage.VIEWS:
        started_at, succeeded = latest_outcomes.get(
            stages[0].value, (datetime.min, False)
        )
        if not succeeded or started_at < upstream_started_at:
            break
        upstream_started_at = started_at
        stages = stages[1:]
    return stages
