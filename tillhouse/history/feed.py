"""Filter and deduplicate change data capture (CDC) feeds whose events are full post-change rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_day
from tillhouse.operators.latest import earliest_per_key, latest_per_key
from tillhouse.operators.relational import project


@dataclass(frozen=True)
class ChangeFeed:
    """The key, event timestamp and tie-breaking sequence columns of a change feed.

    Duplicate and out-of-order events do not affect the deduplicated results.
    """

    key: str
    changed_at: str
    sequence: str

    @property
    def order(self) -> tuple[str, str]:
        return (self.changed_at, self.sequence)

    def usable(self, changes: DataFrame, *columns: str) -> DataFrame:
        """Drop rows with a null key or timestamp; select the key, sort columns and ``columns``."""
        valid_changes = changes.dropna(subset=[self.key, self.changed_at])
        return project(valid_changes, self.key, *self.order, *columns)

    def first(self, valid_changes: DataFrame) -> DataFrame:
        """Return the earliest change for each key."""
        return earliest_per_key(valid_changes, [self.key], self.order)

    def last(self, valid_changes: DataFrame) -> DataFrame:
        """Return the latest change for each key."""
        return latest_per_key(valid_changes, [self.key], self.order)

    def last_per_day(self, valid_changes: DataFrame) -> DataFrame:
        """Return the latest change for each key and UTC date, with that date as ``valid_from``.

        Even a hot key is reduced to at most one row per calendar day, which makes it safe to
        run window functions over each key's history downstream.
        """
        dated_changes = project(
            valid_changes.drop("valid_from"), "*", valid_from=utc_day(self.changed_at)
        )
        return latest_per_key(dated_changes, [self.key, "valid_from"], self.order)


CUSTOMER_FEED = ChangeFeed(
    key="customer_id", changed_at="updated_at", sequence="update_id"
)
