"""Test KafkaTopic against a fake of Spark's Kafka connector that mimics its options and columns."""

from __future__ import annotations

import json
import time
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from orderflow import cli
from orderflow.config import Settings
from orderflow.session import session_setting
from orderflow.sources.scratch_database import create_scratch_order_table
from orderflow.sources.topic import KafkaTopic
from tests.support import noon_plus, to_multiset, with_partition_date, create_df, order


@pytest.fixture
def topic(spark, tmp_path):
    """Return a topic backed by a fake broker: a directory with one file per message."""

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.folder = Path(options["kafka.bootstrap.servers"], options["topic"])

        def write(self, rows):
            for (value,) in rows:
                (self.folder / f"{time.time_ns()}-{uuid.uuid4().hex}").write_bytes(
                    value.encode()
                )
            return WriterCommitMessage()

    class Reader(DataSourceReader):
        def __init__(self, options):
            assert options["startingOffsets"] == "earliest"
            self.folder = Path(options["kafka.bootstrap.servers"], options["subscribe"])

        def read(self, partition):
            for offset, message_file in enumerate(sorted(self.folder.iterdir())):
                yield None, message_file.read_bytes(), 0, offset, datetime.now(
                    timezone.utc
                )

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.whole_topic = Reader(options)

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            records = [*self.whole_topic.read(None)]
            return iter(records[start["offset"] :]), {"offset": len(records)}

        def readBetweenOffsets(self, start, end):
            return iter([*self.whole_topic.read(None)][start["offset"] : end["offset"]])

    class Connector(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(self.options)

        def simpleStreamReader(self, schema):
            return StreamReader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Connector)
    (tmp_path / "orders").mkdir()
    return KafkaTopic(
        spark, brokers=str(tmp_path), name="orders", connector=Connector.name()
    )


def test_ingests_orders_from_database_through_kafka_into_lake(spark, topic, tmp_path):
    orders = [
        order(1),
        order(2, "-1"),
        order(3, created_at=noon_plus(days=1), item="🍜"),
    ]
    url = f"jdbc:derby:{tmp_path / 'database'};create=true"
    with session_setting(spark, "spark.orderflow.jdbc.url", url):
        table = create_scratch_order_table(create_df(spark, orders), empty=True)
    sections = Settings.below(tmp_path).sections | {
        "postgres": {"jdbc_url": url, "table": table.table},
        "kafka": {
            "brokers": topic.brokers,
            "topic": topic.name,
            "connector": topic.connector,
        },
    }
    del sections["topic_folder"]
    (config_path := tmp_path / "settings.json").write_text(json.dumps(sections))

    for rows in (orders[:2], [order(1, order_status="DELIVERED"), orders[2]]):
        table.refill(create_df(spark, rows))
        assert cli.main(["run", "--config", str(config_path), "--once"]) == 0
    assert topic.replay().count() == 3
    assert to_multiset(Settings(sections).lake(spark).read()) == to_multiset(
        [with_partition_date(orders[0]), with_partition_date(orders[2])]
    )


def test_custom_options_override_defaults(spark):
    topic = KafkaTopic(
        spark, "broker.example.com:9092", "orders", {"startingOffsets": "latest"}
    )
    assert topic.read_options()["startingOffsets"] == "latest"
