from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, date_from_unix_date, lit

from orderflow import cli
from orderflow.config import Settings, SettingsError
from orderflow.jobs.daily_totals import DailyTotals
from orderflow.jobs.replica import OrderReplica
from orderflow.schema import MONEY
from orderflow.sources.orders import FileSource
from orderflow.sources.tables import TABLE_SCHEMAS, get_table_path
from orderflow.sources.topic import KafkaTopic
from orderflow.streaming.latest import LatestOrders
from orderflow.streaming.order_states import StatusBoard
from tests.support import (
    NOON,
    create_arrow_table,
    noon_plus,
    read_data_files,
    create_partitioned_orders_df,
    create_df,
    collect_order_ids,
    order,
    collect_records,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "orders.yml"


@pytest.fixture
def config(spark, tmp_path) -> str:
    orders = [
        order(1),
        order(2, "-1"),
        order(3, created_at=noon_plus(days=1), customer_name="Bo"),
    ]
    FileSource(spark, tmp_path / "source").append(create_df(spark, orders), "seed")
    config_path = tmp_path / "settings.json"
    config_path.write_text(
        json.dumps(Settings.below(tmp_path, str(tmp_path / "source")).sections)
    )
    return str(config_path)


def test_cli_ingests_reports_and_validates_orders(config, tmp_path, capsys):
    lake_path = str(tmp_path / "lake")
    for arguments, expected in [
        (["run", "--config", config, "--once"], ""),
        (["report", lake_path], "|total  |NULL      |2 "),
        (["inventory", lake_path], "|2025-03-10|1 "),
        (["check", lake_path], "every folder passes"),
        (["validate", "--config", config], "|topic |3 "),
        (["messages", "--config", config, "--first", "3"], '"amount":-1.00'),
    ]:
        assert cli.main(arguments) == 0
        assert expected in capsys.readouterr().out


def test_repairs_are_rejected_until_lake_is_released(spark, config, tmp_path, capsys):
    lake_path = str(tmp_path / "lake")
    cli.main(["run", "--config", config, "--once"])
    assert cli.main(["erase", "--config", config, "bo"]) == cli.REFUSED
    assert "release the lake" in capsys.readouterr().err

    assert cli.main(["release", "--config", config]) == 0
    assert cli.main(["erase", "--config", config, "bo"]) == 0
    assert f"delete {lake_path}-retired" in capsys.readouterr().out
    assert collect_order_ids(
        spark.read.parquet(lake_path).where("customer_name IS NULL")
    ) == [3]
    assert cli.main(["check", lake_path]) == cli.CHECKS_FAILED


def test_cli_maintains_derived_tables(spark, config, small_tables, tmp_path):
    sections = json.loads(Path(config).read_text())
    sections["datalake"]["record_landing_time"] = True
    sections["change_log"] = {"path": get_table_path(small_tables, "order_changes")}
    Path(config).write_text(json.dumps(sections))
    inserts_path = get_table_path(small_tables, "order_inserts")
    for command, *arguments in [
        ("run", "--once"),
        ("totals", tmp_path / "totals"),
        ("maintain", "--once", "latest-orders", tmp_path / "latest"),
        ("follow", "--once", "status-board", tmp_path / "board"),
        (
            "load",
            inserts_path,
            "--name",
            "monday",
            "--rejections",
            tmp_path / "rejections",
        ),
        ("replicate", tmp_path / "replica"),
    ]:
        assert cli.main([command, "--config", config, *map(str, arguments)]) == 0
    assert DailyTotals(spark, tmp_path / "totals").read().count() == 2
    assert collect_order_ids(LatestOrders(spark, tmp_path / "latest").result()) == [
        1,
        3,
    ]
    assert not StatusBoard(spark, tmp_path / "board").result().isEmpty()
    loaded_count = FileSource(spark, tmp_path / "source").read().count()
    assert 3 < loaded_count < OrderReplica(spark, tmp_path / "replica").read().count()


def extend_config(config_path: str, **overrides: dict) -> Settings:
    sections = json.loads(Path(config_path).read_text())
    for name, values in overrides.items():
        sections[name] = sections.get(name, {}) | values
    Path(config_path).write_text(json.dumps(sections))
    return Settings(sections)


def test_extra_fields_landing_times_and_totals_are_correct_after_repairs(
    spark, config, tmp_path
):
    def run_commands(*commands):
        for command, *arguments in map(str.split, commands):
            assert cli.main([command, "--config", config, *arguments]) == 0

    def collect_totals():
        rows = DailyTotals(spark, tmp_path / "totals").read().orderBy("date").collect()
        return [(row.date.day, row.row_count, row.total_amount) for row in rows]

    lake_options = {"extra_fields": "tip decimal(10,2)", "record_landing_time": True}
    settings = extend_config(config, datalake=lake_options)
    refresh_command = f"totals {tmp_path / 'totals'}"
    lake = settings.lake(spark)
    for batch_name, payload in [
        ("first", order(1, order_status="NEW", tip=3)),
        ("copy", order(1, tip=1)),
    ]:
        value = lit(json.dumps(payload, default=str).replace(" 12:", "T12:")).alias(
            "value"
        )
        settings.topic(spark).publish(spark.range(1).select(value), batch_name)
        run_commands("consume --once")
    first_landed_at = min(row["landed_at"] for row in collect_records(lake.read()))
    run_commands(refresh_command, "release")
    mispartitioned_order = order(
        3,
        created_at=noon_plus(days=1),
        customer_name="Bo",
        date=noon_plus(days=2).date(),
    )
    inconsistent_df = create_partitioned_orders_df(
        spark, [mispartitioned_order, order(9, created_at=noon_plus(days=5))]
    )
    lake.append(inconsistent_df.withColumn("tip", lit(2).cast(MONEY)), "strays")
    run_commands(refresh_command)
    assert collect_totals() == [(9, 2, 20), (11, 1, 10), (14, 1, 10)]

    run_commands("compact", "deduplicate", "synchronize", "refile", refresh_command)
    rows = collect_records(lake.read().orderBy("order_id"))
    assert [(row["order_id"], row["tip"]) for row in rows] == [
        (1, Decimal(3)),
        (3, Decimal(2)),
    ]
    assert (rows[0]["order_status"], rows[0]["landed_at"]) == (
        "PLACED",
        first_landed_at,
    )
    assert collect_totals() == [(9, 1, 10), (10, 1, 10)]

    files_before = read_data_files(lake.root)
    run_commands(f"upkeep --{refresh_command}")
    assert read_data_files(lake.root) == files_before and collect_totals() == [
        (9, 1, 10),
        (10, 1, 10),
    ]


def test_replication_skips_processed_change_log_files(spark, config, tmp_path):
    (tmp_path / "log").mkdir()
    extend_config(config, change_log={"path": str(tmp_path / "log")})
    for order_id in (1, 2):
        change = {
            "log_position": order_id,
            "change_type": "delete",
            "committed_at": NOON,
        }
        changes = create_arrow_table(
            [change | {"order_id": order_id}], TABLE_SCHEMAS["order_changes"]
        )
        pq.write_table(changes, log_file := tmp_path / "log" / f"{order_id}.parquet")
        assert (
            cli.main(["replicate", "--config", config, str(tmp_path / "replica")]) == 0
        )
        log_file.write_text("spoilt on purpose, so that reading it again would fail")
    assert collect_order_ids(OrderReplica(spark, tmp_path / "replica").read()) == [3]


def test_consumer_logs_throughput_and_rejection_counts(config, caplog):
    assert cli.main(["run", "--config", config, "--once"]) == 0
    assert "batch 0 read 3 messages at" in caplog.text
    assert "0 for their id and 1 for their amount" in caplog.text


def test_long_report_is_sorted_and_not_truncated(
    spark, config, monkeypatch, tmp_path, capsys
):
    dates_df = spark.range(1_500).select(
        date_from_unix_date(col("id").cast("int")).alias("date")
    )
    monkeypatch.setattr(cli, "take_inventory", lambda lake: dates_df.repartition(3))
    assert cli.main(["inventory", str(tmp_path)]) == 0
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|19")
    ]
    assert len(lines) == 1_500 and lines == sorted(lines)


def test_parameterized_query_runs_on_pipeline_export(spark, config, tmp_path):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "result")
    cli.main(["run", "--config", config, "--once"])
    assert cli.main(["export", "--config", config, tables_dir]) == 0
    query_args = ["query", "lookup_by_customer", tables_dir, "--output", output_dir]
    assert cli.main([*query_args, "--set", "nickname=Bo"]) == cli.REFUSED
    assert cli.main([*query_args, "--set", "name=Bo"]) == 0
    assert collect_order_ids(spark.read.parquet(output_dir)) == [3]


def test_example_settings_configure_jdbc_source_and_kafka_topic(spark, monkeypatch):
    pytest.importorskip("yaml")
    # Dummy password for testing.
    monkeypatch.setenv("ORDERS_DB_PASSWORD", "not-a-real-password")
    settings = Settings.load(EXAMPLE_CONFIG_PATH)
    source = settings.source(spark)
    assert [*source.properties.values()] == [
        "capture",
        "not-a-real-password",
        "org.postgresql.Driver",
    ]
    assert "not-a-real-password" not in repr(source)
    assert settings.topic(spark) == KafkaTopic(
        spark, "broker.example.com:9092", "orders"
    )
    assert settings.interval == Settings({}).interval == timedelta(seconds=5)


@pytest.mark.parametrize(
    ("sections", "complaint"),
    [
        ({}, "exactly one of the sections postgres and source_files"),
        ({"postgres": {"jdbc_url": "jdbc:x"}}, "postgres.table is missing"),
        (
            {"postgres": {"jdbc_url": "x", "table": "t", "password_env": "UNSET_"}},
            "UNSET_",
        ),
    ],
)
def test_incomplete_settings_raise_descriptive_error(spark, sections, complaint):
    with pytest.raises(SettingsError, match=complaint):
        Settings(sections).source(spark)
