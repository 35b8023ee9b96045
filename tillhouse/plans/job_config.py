"""Parse and validate the YAML configuration of a bronze, silver and gold job.

See ``configs/`` for examples of the format. Errors are raised before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import yaml

from tillhouse.storage.warehouse import Layer, validate_identifier


class ConfigError(ValueError):
    """Raised when a job's configuration is incomplete or malformed."""


@dataclass(frozen=True)
class JobConfig:
    """A source table and its per-layer transformations. Expressions are Spark SQL.

    The source is a table in the warehouse's ``source_schema``, or a raw table if no schema is set.
    It is always read in full.
    """

    source: str
    source_schema: str | None
    tables: Mapping[Layer, tuple[str, str]]
    columns: Mapping[str, str]
    filters: tuple[str, ...]
    transformations: Mapping[str, str]
    group_by: tuple[str, ...]
    metrics: Mapping[str, str]

    @classmethod
    def from_yaml(cls, text: str) -> JobConfig:
        """Parse a job configuration from a YAML string."""
        try:
            document = yaml.safe_load(text)
        except yaml.YAMLError as error:
            raise ConfigError(
                f"the configuration is not valid YAML: {error}"
            ) from error
        source = _ConfigSection(document, "source")
        bronze = _ConfigSection(document, "bronze", "columns")
        silver = _ConfigSection(document, "silver", "filters", "transformations")
        gold = _ConfigSection(document, "gold", "group_by", "metrics")
        return cls(
            source=source.name("table"),
            source_schema=source.name("schema") if source.has("schema") else None,
            tables={
                layer: (section.name("schema"), section.name("table"))
                for layer, section in zip(Layer, (bronze, silver, gold))
            },
            columns=bronze.by_target("columns", "source"),
            filters=silver.texts("filters"),
            transformations=silver.by_target("transformations", "expr"),
            group_by=gold.texts("group_by"),
            metrics=gold.by_target("metrics", "expr"),
        )

    def __post_init__(self) -> None:
        if len(set(self.tables.values())) < len(self.tables):
            raise ConfigError("each layer needs a table of its own")


class _ConfigSection:
    """A config section with validating getters whose errors name the section and key."""

    # A warehouse has a single catalog, so the catalog key is accepted but ignored.
    PLACE = ("catalog", "schema", "table")

    def __init__(self, document: object, section_name: str, *allowed_keys: str):
        if not isinstance(document, dict) or not isinstance(
            document.get(section_name), dict
        ):
            raise ConfigError(f"the configuration lacks the section '{section_name}'")
        self._title = section_name
        self._values = document[section_name]
        for key in self._values.keys() - {*self.PLACE, *allowed_keys}:
            raise self._error(key, "is not a known setting")

    def _error(self, key: str, message: str) -> ConfigError:
        return ConfigError(f"{self._title}.{key} {message}")

    def name(self, key: str) -> str:
        try:
            return validate_identifier(str(self._values.get(key) or "").strip())
        except ValueError as error:
            raise self._error(key, "must be given as a plain name") from error

    def has(self, key: str) -> bool:
        return key in self._values

    def texts(self, key: str) -> tuple[str, ...]:
        values = self._values.get(key) or []
        if not isinstance(values, list) or not all(
            isinstance(value, str) for value in values
        ):
            raise self._error(key, "must be a list of texts")
        return tuple(values)

    def by_target(self, key: str, value_key: str) -> dict[str, str]:
        entries = self._values.get(key)
        try:
            mapping = {str(entry["target"]): str(entry[value_key]) for entry in entries}
        except (TypeError, KeyError) as error:
            raise self._error(
                key, f"must list entries with 'target' and '{value_key}'"
            ) from error
        if not mapping or len(mapping) < len(entries):
            raise self._error(key, "must name at least one target, and each only once")
        return mapping
