"""The settings file, which configures the input paths, the message broker and the output target.

It is a JSON object on any file system that Spark can access; see ``conf/`` for examples.

- ``inputs``: a ``path`` for each of the six datasets, with an optional ``format`` (default: csv) and ``topic``
  (default: the dataset name). CSV fields are mapped by "position", unless ``columns`` is set to "header".
- ``broker``: a ``folder``, or Kafka's ``servers`` with optional connector ``options``.
- ``target``: a ``folder``, or a ``database`` given as ``[catalog.]database`` with an optional table ``engine``.
- ``spark``: optional session settings, such as those of a catalog plugin.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from tillhouse import storage
from tillhouse.datasets import DATASETS, Dataset
from tillhouse.sinks.catalogs import create_catalog_target
from tillhouse.sinks.tables import FolderTarget, Target
from tillhouse.sources.brokers import (
    Broker,
    FolderBroker,
    KafkaBroker,
    TopicMappingBroker,
)


class SettingsError(ValueError):
    """The settings file is unreadable, or has missing, unknown or invalid entries."""


@dataclass(frozen=True)
class InputSettings:
    """A dataset's input files and the topic that they are published to."""

    path: str
    topic: str
    format: str = "csv"
    columns: str = "position"


@dataclass(frozen=True)
class Settings:
    """Validated settings, bound to a Spark session."""

    inputs: Mapping[Dataset, InputSettings]
    broker: Broker
    target: Target


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read and validate a settings file, and apply its ``spark`` section to the session."""
    try:
        config = json.loads(storage.read_text(spark, path))
    except (FileNotFoundError, ValueError) as error:
        raise SettingsError(f"Can't read the settings in {path}: {error!r}") from error
    _validate_section(
        config,
        "settings",
        {"inputs": dict, "broker": dict, "target": dict},
        {"spark": dict},
    )
    inputs = _parse_inputs(config["inputs"])
    topics = {dataset.name: source.topic for dataset, source in inputs.items()}
    broker = TopicMappingBroker(_build_broker(spark, config["broker"]), topics)
    for name, value in config.get("spark", {}).items():
        spark.conf.set(name, value)
    return Settings(inputs, broker, _target(spark, config["target"]))


def write_folder_settings(
    spark: SparkSession,
    folder: str,
    csv_paths: Mapping[Dataset, str] | None = None,
    *,
    columns: str = "position",
    target: Mapping[str, str] | None = None,
) -> str:
    """Write a settings file and return its path. Topics and the default inputs and target are under ``folder``."""
    paths = csv_paths or {
        dataset: f"{folder}/exports/{dataset.name}" for dataset in DATASETS
    }
    config = {
        "inputs": {
            dataset.name: {
                "path": path,
                "format": "csv",
                "columns": columns,
                "topic": dataset.name,
            }
            for dataset, path in paths.items()
        },
        "broker": {"folder": f"{folder}/topics"},
        "target": target or {"folder": f"{folder}/results"},
    }
    path = f"{folder}/settings.json"
    storage.write_text(spark, path, json.dumps(config, indent=2))
    return path


def _parse_inputs(section: dict[str, Any]) -> dict[Dataset, InputSettings]:
    _validate_section(section, "inputs", {dataset.name: dict for dataset in DATASETS})
    for name, entry in section.items():
        _validate_section(
            entry,
            f"inputs.{name}",
            {"path": str},
            {"format": str, "topic": str, "columns": str},
        )
        if entry.get("columns", "position") not in ("position", "header"):
            raise SettingsError(
                f'inputs.{name}.columns must be "position" or "header".'
            )
    inputs = {
        dataset: InputSettings(**{"topic": dataset.name, **section[dataset.name]})
        for dataset in DATASETS
    }
    if len({source.topic for source in inputs.values()}) < len(inputs):
        raise SettingsError("Each data set needs a topic of its own.")
    return inputs


def _build_broker(spark: SparkSession, section: dict[str, Any]) -> Broker:
    if "servers" in section:
        _validate_section(section, "broker", {"servers": str}, {"options": dict})
        return KafkaBroker(spark, **section)
    _validate_section(section, "broker", {"folder": str})
    return FolderBroker(spark, section["folder"])


def _target(spark: SparkSession, section: dict[str, Any]) -> Target:
    if "database" in section:
        _validate_section(section, "target", {"database": str}, {"engine": str})
        return create_catalog_target(spark, **section)
    _validate_section(section, "target", {"folder": str})
    return FolderTarget(spark, section["folder"])


def _validate_section(
    section: Any,
    section_name: str,
    required: Mapping[str, type],
    optional: Mapping[str, type] | None = None,
) -> None:
    """Reject missing, unknown and wrongly typed entries. Error messages omit values, which may be secrets."""
    if not isinstance(section, dict):
        raise SettingsError(f"{section_name} must be a JSON object.")
    allowed = {**required, **(optional or {})}
    if missing := sorted(required.keys() - section.keys()):
        raise SettingsError(f"{section_name} lacks {', '.join(missing)}.")
    if unknown := sorted(section.keys() - allowed.keys()):
        raise SettingsError(f"{section_name} has no setting {', '.join(unknown)}.")
    for name, value in section.items():
        if not isinstance(value, allowed[name]) or value == "":
            raise SettingsError(
                f"{section_name}.{name} must be {'text' if allowed[name] is str else 'a JSON object'}."
            )
