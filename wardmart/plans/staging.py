"""The five staged feeds and the unmaterialized views derived from them."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wardmart.operators.bags import union_tables
from wardmart.plans import cleansing, masters
from wardmart.policy import DEFAULT_POLICY, Policy
from wardmart.sources.inputs import read_input
from wardmart.sources.schemas import ENTITIES, Entity, Feed


@dataclass(frozen=True)
class Staging:
    """Lazy views over the staging tables, which ``read`` returns by name."""

    read: Callable[[str], DataFrame]
    policy: Policy = DEFAULT_POLICY

    @classmethod
    def at(
        cls, spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
    ) -> Self:
        """Create staging views over the input tables in ``data_dir``."""
        return cls(partial(read_input, spark, data_dir), policy)

    def raw(self, feed: Feed) -> DataFrame:
        """Return the feed's raw staged rows."""
        return self.read(feed.table).select(*feed.columns)

    def cleaned(self, feed: Feed) -> DataFrame:
        """Drop rows with missing ids and standardize the rest, repairing them in a dirty feed."""
        return cleansing.clean(self._admitted(feed), feed, self.policy.amount_scale)

    def quarantined(self, entity: Entity) -> DataFrame:
        """Return the raw rows of the dirty feed that fail validation."""
        return cleansing.quarantine(
            self.raw(entity.dirty), entity, self.policy.amount_scale
        )

    def records(self, entity: Entity) -> DataFrame:
        """Union the cleaned rows of both feeds."""
        return union_tables(map(self.cleaned, entity.feeds))

    def master(self, entity: Entity) -> DataFrame:
        """Deduplicate the entity's records, keeping the highest-ranked record per id."""
        return masters.master(self.records(entity), entity)

    def master_ids(self, entity: Entity) -> DataFrame:
        """Return the ids in :meth:`master` without cleaning or ranking any records."""
        ids = union_tables(
            self._admitted(feed).select(entity.id) for feed in entity.feeds
        )
        return ids.dropna().distinct()

    def _admitted(self, feed: Feed) -> DataFrame:
        df = self.raw(feed)
        for entity in ENTITIES:
            if self.policy.exclude_quarantined and feed == entity.dirty:
                df = df.filter(
                    ~cleansing.fails_validation(entity, self.policy.amount_scale)
                )
        return df
