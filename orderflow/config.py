"""Settings shared by the capture job, the consumer and the other lake jobs.

``examples/orders.yml`` lists every setting. Each job reads only the settings it uses, so the rest
can be omitted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType, TimestampType

from orderflow.schema import ORDER_SCHEMA, build_schema
from orderflow.sources.files import PathLike
from orderflow.sources.jdbc import JdbcSource
from orderflow.sources.lake import Lake
from orderflow.sources.orders import FileSource, OrderSource
from orderflow.sources.tables import MAX_FILES_PER_BATCH
from orderflow.sources.topic import FolderTopic, KafkaTopic, Topic

DEFAULT_INTERVAL = timedelta(seconds=5)

# Allowed keys per section. The JDBC URL already includes host, port and db, so those are ignored.
KNOWN_SETTINGS = {
    "postgres": "jdbc_url host port db table user password password_env max_connections options",
    "source_files": "path format",
    "change_log": "path",
    "kafka": "brokers topic options connector",
    "topic_folder": "path max_files_per_batch",
    "datalake": "path format extra_fields record_landing_time retired_path",
    "streaming": "checkpoint_location last_processed_timestamp_location batch_interval"
    " drop_repeats_within_hours progress_log_location",
    "capture": "break_ties settle_seconds lookback_hours keep_microseconds",
}

_REQUIRED = object()


class SettingsError(ValueError):
    """Raised when settings are missing or invalid."""


@dataclass(frozen=True)
class Settings:
    sections: Mapping[str, Mapping[str, Any]] = field(repr=False)

    @classmethod
    def load(cls, path: PathLike) -> Settings:
        """Load settings from a local file. See ``parse`` for the supported formats."""
        file_path = Path(path)
        if not file_path.is_file():
            raise SettingsError(f"there is no settings file at {file_path}")
        return cls.parse(file_path.read_text(encoding="utf-8"), str(file_path))

    @classmethod
    def parse(cls, text: str, filename: str) -> Settings:
        """Parse JSON, or YAML if PyYAML is installed. Unknown sections and keys are rejected."""
        try:
            sections = (
                json.loads(text) if filename.endswith(".json") else _parse_yaml(text)
            )
        except ValueError as error:
            raise SettingsError(f"cannot read {filename}: {error}") from error
        if not isinstance(sections, dict):
            raise SettingsError(f"{filename} must hold sections of settings")
        for section, values in sections.items():
            if section not in KNOWN_SETTINGS or not isinstance(values or {}, dict):
                raise SettingsError(f"{section} is not a section of settings")
            if unknown_keys := set(values or {}) - set(KNOWN_SETTINGS[section].split()):
                raise SettingsError(
                    f"{section} has no setting {', '.join(map(str, unknown_keys))}"
                )
        return cls(sections)

    @classmethod
    def below(cls, base_dir: PathLike, source_path: PathLike | None = None) -> Settings:
        """Configure the topic, lake and state under ``base_dir``, with an optional file source."""
        return cls(
            {
                **({"source_files": {"path": source_path}} if source_path else {}),
                "topic_folder": {"path": f"{base_dir}/topic"},
                "datalake": {"path": f"{base_dir}/lake"},
                "streaming": {
                    "checkpoint_location": f"{base_dir}/checkpoint",
                    "last_processed_timestamp_location": f"{base_dir}/capture",
                },
            }
        )

    def get(self, section: str, key: str, default: Any = _REQUIRED) -> Any:
        value = (self.sections.get(section) or {}).get(key)
        if value is None and default is _REQUIRED:
            raise SettingsError(f"the setting {section}.{key} is missing")
        return default if value is None else value

    @property
    def interval(self) -> timedelta:
        """The polling interval, also used as the micro-batch trigger interval."""
        seconds = self.get(
            "streaming", "batch_interval", DEFAULT_INTERVAL.total_seconds()
        )
        if not isinstance(seconds, int | float) or seconds <= 0:
            raise SettingsError(
                "streaming.batch_interval must be a positive number of seconds"
            )
        return timedelta(seconds=seconds)

    @property
    def cursor_location(self) -> str:
        return self.get("streaming", "last_processed_timestamp_location")

    @property
    def checkpoint_location(self) -> str:
        return self.get("streaming", "checkpoint_location")

    def source(self, spark: SparkSession) -> OrderSource:
        if self._chosen("postgres", "source_files") == "source_files":
            file_format = self.get("source_files", "format", "parquet")
            return FileSource(spark, self.get("source_files", "path"), file_format)
        return JdbcSource(
            spark,
            url=self.get("postgres", "jdbc_url"),
            table=self.get("postgres", "table"),
            properties=self._connection_properties(),
            max_connections=self.get(
                "postgres", "max_connections", JdbcSource.max_connections
            ),
        )

    def topic(self, spark: SparkSession) -> Topic:
        if self._chosen("kafka", "topic_folder") == "topic_folder":
            max_files = self.get(
                "topic_folder", "max_files_per_batch", MAX_FILES_PER_BATCH
            )
            return FolderTopic(spark, self.get("topic_folder", "path"), max_files)
        return KafkaTopic(
            spark,
            self.get("kafka", "brokers"),
            self.get("kafka", "topic"),
            self._options("kafka"),
            self.get("kafka", "connector", KafkaTopic.connector),
        )

    def lake(self, spark: SparkSession) -> Lake:
        schema = ORDER_SCHEMA
        if extra_fields := self.get("datalake", "extra_fields", None):
            schema = build_schema(schema, StructType.fromDDL(extra_fields))
        if self.get("datalake", "record_landing_time", False):
            schema = build_schema(schema, landed_at=TimestampType())
        return Lake(
            spark,
            self.get("datalake", "path"),
            self.get("datalake", "format", "parquet"),
            schema,
            self.get("datalake", "retired_path", None),
        )

    def _chosen(self, *section_names: str) -> str:
        configured_sections = [name for name in section_names if name in self.sections]
        if len(configured_sections) != 1:
            raise SettingsError(
                f"give exactly one of the sections {' and '.join(section_names)}"
            )
        return configured_sections[0]

    def _options(self, section: str) -> dict[str, str]:
        return {
            key: str(value) for key, value in self.get(section, "options", {}).items()
        }

    def _connection_properties(self) -> dict[str, str]:
        credentials = {
            key: self.get("postgres", key, None) for key in ("user", "password")
        }
        password_env = self.get("postgres", "password_env", None)
        if password_env:
            if password_env not in os.environ:
                raise SettingsError(
                    f"the environment variable {password_env} is not set"
                )
            credentials["password"] = os.environ[password_env]
        properties = {
            key: str(value) for key, value in credentials.items() if value is not None
        }
        if self.get("postgres", "jdbc_url").startswith("jdbc:postgresql:"):
            # The JVM does not auto-discover JDBC drivers in JARs added with --packages.
            properties["driver"] = "org.postgresql.Driver"
        return properties | self._options("postgres")


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as import_error:
        raise SettingsError(
            "install PyYAML, or give the settings as a .json file"
        ) from import_error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise SettingsError(str(error)) from error
