"""Pipeline configuration: sources, output locations and credentials."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from string import Template

from pyspark.sql import SparkSession

from weirlake.sources.broker import Broker, KafkaBroker, MessageArchive
from weirlake.streaming.runner import EVERY_TEN_SECONDS
from weirlake.tables import HEARTBEAT_TOPIC, TOPIC_PREFIX, TableSpec, Topics


@dataclass(frozen=True)
class LakeConfig:
    """Configuration for one pipeline. Field names match the keys in its TOML file.

    Messages are read from ``kafka_servers`` or a ``message_archive``. ``starting_silver`` and
    ``earlier_bronze`` are dataset directories with tables that predate the pipeline. ``spark``
    holds session settings, such as an object store's endpoint and keys. If ``max_failure_percent``
    is set, gold is refreshed only when no data quality check exceeds that row failure rate.
    """

    bronze_dir: str
    silver_dir: str
    gold_dir: str
    checkpoint_dir: str
    kafka_servers: str | None = None
    message_archive: str | None = None
    topic_prefix: str = TOPIC_PREFIX
    heartbeat_topic: str = HEARTBEAT_TOPIC
    starting_silver: str | None = None
    earlier_bronze: str | None = None
    trigger_interval: str = EVERY_TEN_SECONDS
    max_failure_percent: int | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    spark: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if bool(self.kafka_servers) == bool(self.message_archive):
            raise ValueError("set exactly one of kafka_servers and message_archive")

    @classmethod
    def under(cls, root: str, **settings: object) -> LakeConfig:
        """Create a config with all layers under one root directory."""
        layer_dirs = [
            f"{root}/{name}" for name in ("bronze", "silver", "gold", "checkpoints")
        ]
        return cls(*layer_dirs, **settings)

    @classmethod
    def load(cls, path: str) -> LakeConfig:
        """Load a TOML file, expanding ``${NAME}`` environment variables in its values."""
        with open(path, "rb") as file:
            return cls(**_expand_env_vars(tomllib.load(file)))

    @property
    def locations(self) -> tuple[str, ...]:
        return self.bronze_dir, self.silver_dir, self.gold_dir, self.checkpoint_dir

    def bronze_path(self, spec: TableSpec) -> str:
        return f"{self.bronze_dir}/{spec.name}"

    def replayed_path(self, spec: TableSpec) -> str:
        """Return the bronze path for replayed events, which can't share a streaming sink's path."""
        return f"{self.bronze_dir}/replayed/{spec.name}"

    def silver_path(self, spec: TableSpec) -> str:
        return f"{self.silver_dir}/{spec.name}"

    def broker(self, spark: SparkSession) -> Broker:
        topics = Topics(self.topic_prefix, self.heartbeat_topic)
        if self.message_archive:
            return MessageArchive(spark, self.message_archive, topics)
        return KafkaBroker(spark, self.kafka_servers, self.kafka_options, topics)


def _expand_env_vars(value: object) -> object:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
