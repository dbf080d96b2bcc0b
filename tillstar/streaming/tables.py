"""Streaming jobs that maintain silver tables and the customer dimension history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillstar.model.dimensions import CUSTOMER, stage_customers
from tillstar.model.silver import CLEANING_RULES, CleaningRules, silver_columns
from tillstar.operators.cleanse import PRECEDENCE
from tillstar.operators.frames import project
from tillstar.plans.store import restate_dimension
from tillstar.run import Run
from tillstar.sources.landing import Landing
from tillstar.streaming.job import StreamJob


class SilverStream(StreamJob):
    """Maintains any silver table. A late-arriving row never overwrites one with a later load time."""

    def __init__(
        self,
        landing: Landing,
        folder: str,
        files_per_batch: int | None = None,
        name: str = "orders",
        rules: Mapping[str, CleaningRules] = CLEANING_RULES,
    ) -> None:
        super().__init__(landing, folder, files_per_batch, rules)
        self.name = name

    def stream(self) -> DataFrame:
        return self.arrivals.read(self.name)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.upsert_cleaned(self.name, batch_df, batch_id)

    def result(self) -> DataFrame:
        return project(
            self.table(self.name).read(), *silver_columns(self.name, self.book)
        ).drop("_source_system")


class CustomerHistoryStream(StreamJob):
    """Maintains the SCD Type 2 customer dimension, ordering versions by load time regardless of arrival order.

    A late-arriving row can split a version or make a later one redundant. The job therefore stores one
    cleaned row per customer per load, and each batch rebuilds history for only the affected customers.
    """

    def stream(self) -> DataFrame:
        return self.arrivals.read("customers")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self.upsert_cleaned("customers", batch_df, batch_id, per_load=True)
        if not self.has_taken(CUSTOMER.table, batch_id):
            changed_ids = project(changes, CUSTOMER.id).distinct()
            run = Run.start("stream")
            staged_df = stage_customers(
                self.table("customers").matching(changed_ids).drop(PRECEDENCE)
            )
            restate_dimension(
                self.table(CUSTOMER.table),
                CUSTOMER,
                staged_df,
                run,
                changed_ids,
                batch=batch_id,
            )

    def result(self) -> DataFrame:
        return project(self.table(CUSTOMER.table).read(), *CUSTOMER.columns)
