"""The interface that jobs use to read raw tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame


class Sources(ABC):
    """Base class for providers that read raw tables by name, with their declared schemas."""

    # Materialized bronze, silver and gold tables that can be read instead of recomputed.
    built: Collection[str] = ()

    @abstractmethod
    def has(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read all rows of the table."""


# Input to a batch job: the path to a directory of raw tables, or a Sources instance.
Source = str | Sources
