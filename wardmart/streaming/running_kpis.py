"""KPI tables maintained incrementally from stored aggregates, without rescanning the fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, struct, to_json

from wardmart.operators.totals import adjust_totals
from wardmart.operators.upsert import REMOVED, Upsert, drop_removed_rows
from wardmart.plans import kpis
from wardmart.scratch import ScratchSpace
from wardmart.sources.schemas import APPOINTMENT_FACT, BILLING_FACT, Fact
from wardmart.sources.table import Table
from wardmart.warehouse import GROUP, SCOPE, Warehouse


@dataclass(frozen=True)
class IncrementalKpi:
    """A KPI that ``finish`` derives from a fact table's additive ``totals``, grouped by ``groups``.

    The KPI has one row per value of the first grouping column. ``scope`` lists the grouping
    columns that split it into independently computable subsets. Each batch reads and writes only
    the affected scopes.

    The totals and KPI tables are committed atomically and labeled with the fact version they
    reflect. A version mismatch, caused by a job stopping before the commit or another job
    changing the fact table, triggers a full recompute.
    """

    table: str
    fact: Fact
    groups: tuple[str, ...]
    scope: tuple[str, ...]
    totals: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    def catch_up(self, warehouse: Warehouse) -> None:
        """Recompute the totals and the KPI unless they match the current fact version."""
        fact_table = warehouse[self.fact.table]
        version_label = str(fact_table.version())
        if warehouse[self.table].label() != version_label:
            with warehouse.together() as txn:
                totals_df = self._totals(txn).replace(
                    self._keyed(self.totals(fact_table.read())), version_label
                )
                kpi_df = self.finish(totals_df).withColumn(
                    GROUP, _build_group_key(self.groups[:1])
                )
                txn[self.table].replace(kpi_df, version_label)

    def follow(
        self,
        warehouse: Warehouse,
        upsert: Upsert,
        previous_version: int,
        scratch: ScratchSpace,
    ) -> None:
        """Update the totals and the KPI for an upsert just committed on ``previous_version``."""
        if warehouse[self.table].label() != str(previous_version):
            self.catch_up(warehouse)
            return
        added_df, replaced_df = map(
            self.totals, (drop_removed_rows(upsert.patch), upsert.replaced)
        )
        delta_df = scratch.pin(
            self._keyed(
                adjust_totals(added_df.limit(0), self.groups, added_df, replaced_df)
            )
        )
        stored_df = (
            self._totals(warehouse)
            .look_up(delta_df, SCOPE)
            .join(delta_df, SCOPE, "left_semi")
        )
        totals_df = scratch.pin(
            adjust_totals(stored_df, [*self.groups, GROUP, SCOPE], plus=delta_df)
        )

        kpi_key = _build_group_key(self.groups[:1]).alias(GROUP)
        is_empty = col("row_count") == 0
        affected_keys_df = totals_df.groupBy(kpi_key).agg(
            every(is_empty).alias(REMOVED)
        )
        kpi_df = self.finish(totals_df.filter(~is_empty)).select("*", kpi_key)
        version_label = str(warehouse[self.fact.table].version())
        with warehouse.together() as txn:
            self._totals(txn).patch(
                totals_df.withColumn(REMOVED, is_empty), label=version_label
            )
            txn[self.table].patch(
                affected_keys_df.join(kpi_df, GROUP, "left"), label=version_label
            )

    def _totals(self, warehouse: Warehouse) -> Table:
        return warehouse[f"{self.table}_totals"]

    def _keyed(self, totals_df: DataFrame) -> DataFrame:
        keyed_df = totals_df.withColumns(
            {GROUP: _build_group_key(self.groups), SCOPE: _build_group_key(self.scope)}
        )
        return keyed_df.sortWithinPartitions(SCOPE)


def _build_group_key(group_cols: Sequence[str]) -> Column:
    """Build a null-safe JSON string key from the grouping columns."""
    return to_json(struct(*group_cols))


DAILY_OPD_TREND = IncrementalKpi(
    table=kpis.DAILY_OPD_TREND,
    fact=APPOINTMENT_FACT,
    groups=("appt_date", "doctor_key"),
    scope=("appt_date",),
    totals=kpis.visit_totals,
    finish=kpis.daily_opd_trend,
)
INSURANCE_MIX = IncrementalKpi(
    table=kpis.INSURANCE_MIX,
    fact=BILLING_FACT,
    groups=("payment_type",),
    scope=(),
    totals=kpis.payment_totals,
    finish=kpis.insurance_mix,
)
INCREMENTAL_KPIS = {kpi.fact: kpi for kpi in (DAILY_OPD_TREND, INSURANCE_MIX)}
