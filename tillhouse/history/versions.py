"""Slowly changing dimensions with history (SCD Types 2, 3, 4 and 6), built from daily changes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions.dates import date_literal
from tillhouse.history.feed import CUSTOMER_FEED, ChangeFeed
from tillhouse.operators.relational import project

# Sentinel end date for current versions.
OPEN_END_DATE = date_literal(date(9999, 12, 31))

# Silver table that stores the customer versions.
VERSIONS_TABLE = "customer_scd2"


@dataclass(frozen=True)
class HistorySpec:
    """Defines which change feed columns a dimension stores and tracks.

    A day's last change creates a version if it alters a ``tracked`` column (null-safe comparison).
    ``carried`` columns take their values from that change but never trigger a new version.
    ``daily_changes`` arguments must be the output of :meth:`daily`, with each key's full history.
    """

    feed: ChangeFeed
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        return (*self.carried, *self.tracked)

    def usable(self, changes: DataFrame) -> DataFrame:
        """Filter to valid changes and select the columns that the dimension needs."""
        return self.feed.usable(changes, *self.attributes)

    def daily(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key and day."""
        return self.feed.last_per_day(self.usable(changes))

    def _along(self, expr: str, frame: str = "") -> str:
        return f"{expr} OVER (PARTITION BY {self.feed.key} ORDER BY valid_from {frame})"

    def versions(self, daily_changes: DataFrame) -> DataFrame:
        """Build SCD Type 2: one row per version, valid over ``[valid_from, valid_to)``."""
        state = f"struct({', '.join(self.tracked)})"
        with_previous = project(
            daily_changes, "*", _before=self._along(f"lag({state})")
        )
        next_start = self._along("lead(valid_from)")
        return project(
            with_previous.filter(f"_before IS DISTINCT FROM {state}"),
            self.feed.key,
            *self.attributes,
            "valid_from",
            valid_to=f"coalesce({next_start}, {OPEN_END_DATE})",
            is_current=f"{next_start} IS NULL",
        )

    def keyed_versions(self, daily_changes: DataFrame) -> DataFrame:
        """Build versions with a surrogate key (key and start date) that is stable on late data."""
        surrogate_key = (
            f"concat_ws('_', 'SK', {self.feed.key}, valid_from) AS surrogate_key"
        )
        return self.versions(daily_changes).selectExpr(surrogate_key, "*")

    def numbered_versions(self, daily_changes: DataFrame) -> DataFrame:
        """Build versions with a 1-based version number per key."""
        return project(
            self.versions(daily_changes),
            "*",
            version_number=self._along("row_number()"),
        )

    def closed_versions(self, daily_changes: DataFrame) -> DataFrame:
        """Build the SCD Type 4 history table; ``valid_to`` is inclusive, or null if current."""
        return project(
            self.versions(daily_changes),
            self.feed.key,
            *self.attributes,
            "valid_from",
            valid_to="if(is_current, NULL, date_sub(valid_to, 1))",
        )

    def latest(self, daily_changes: DataFrame) -> DataFrame:
        """Build the SCD Type 4 current table from each key's latest change, versioned or not."""
        return project(
            self.feed.last(daily_changes), self.feed.key, *self.attributes, "valid_from"
        )

    def hybrid_versions(self, daily_changes: DataFrame) -> DataFrame:
        """Build SCD Type 6: versions with ``previous_`` and ``current_`` tracked values."""
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        return self.versions(daily_changes).selectExpr(
            self.feed.key,
            *self.attributes,
            *(
                f"{self._along(f'lag({name})')} AS previous_{name}"
                for name in self.tracked
            ),
            *(
                f"{self._along(f'last({name})', frame)} AS current_{name}"
                for name in self.tracked
            ),
            "valid_from",
            "valid_to",
            "is_current",
        )

    def shifted(self, daily_changes: DataFrame) -> DataFrame:
        """Build SCD Type 3: one row per key with its current and previous tracked values.

        Carried columns come from the key's first version.
        """
        columns = {name: self._along(f"first({name})") for name in self.carried}
        for name in self.tracked:
            columns |= {
                f"current_{name}": name,
                f"previous_{name}": self._along(f"lag({name})"),
            }
        columns["effective_date"] = "valid_from"
        return get_current_versions(
            project(
                self.versions(daily_changes), self.feed.key, "is_current", **columns
            )
        )


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return versions.filter("is_current").drop("valid_to", "is_current")


def get_versions_as_of(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return the version of each key valid on ``as_of_date``. ``valid_to`` is exclusive."""
    as_of = date_literal(as_of_date)
    return versions.filter(f"valid_from <= {as_of} AND {as_of} < valid_to").drop(
        "is_current"
    )


CUSTOMER_HISTORY = HistorySpec(
    CUSTOMER_FEED, tracked=("city", "loyalty_tier"), carried=("customer_name",)
)
