"""End-to-end CLI tests, from a settings file to query results."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorlake import cli, plans
from sensorlake.deployment import Deployment
from sensorlake.schema import CORRECTION, READING, SAMPLE
from sensorlake.sources.topics import KafkaTopic
from tests.builders import START, make_arrow_table, at, payload, encode_reading
from tests.compare import assert_same_rows

SAMPLES = [(1, 1, 1, at(), 20.004, 50.0), (2, 1, 1, at(days=1), 30.0, 60.0)]
FIRST = ("sensor_1", at(), 20.0, 50.0, 0)
SECOND = ("sensor_1", at(days=1), 30.0, 60.0, 1)
EXAMPLES = Path(__file__).parents[1] / "examples"


class Installation:
    """A test deployment in a local folder, accessed only through the CLI."""

    def __init__(self, spark, folder, namespace, table_format):
        self.spark, self.folder = spark, folder
        self.settings = folder / "settings.toml"
        self.settings.write_text(f"""
            table_format = "{table_format}"
            quarantine = "rejected"
            topic = {{ kind = "lines", path = "{folder}/topic" }}
            namespace = {{ name = "{namespace}", location = "{folder}/tables" }}
            checkpoint = {{ path = "{folder}/progress" }}
        """)
        self.run("publish", self.dataset("samples", SAMPLES, SAMPLE))

    def dataset(self, name, rows, schema):
        pq.write_table(make_arrow_table(rows, schema), self.folder / name)
        return self.folder / name

    def send(self, name, message):
        (self.folder / "topic" / name).write_bytes(message)

    def run(self, command, *args):
        """Run a CLI command and return its output as a DataFrame, or None if it has no output."""
        output_path = self.folder / f"result-{len(list(self.folder.iterdir()))}"
        cli.main(
            [
                str(arg)
                for arg in ("--output", output_path, command, self.settings, *args)
            ]
        )
        return (
            self.spark.read.parquet(str(output_path)) if output_path.exists() else None
        )

    def ingest(self, *args):
        self.run("ingest", "--until-caught-up", *args)

    def readings(self):
        return self.run("sql", f"SELECT {', '.join(READING)} FROM readings")


@pytest.fixture
def install(spark, tmp_path, workspace):
    yield lambda table_format: Installation(
        spark, tmp_path, workspace.namespace.name, table_format
    )
    spark.sql("USE default")


@pytest.mark.parametrize("table_format", ["parquet", "by-day"])
def test_published_samples_are_ingested_once_and_can_be_queried(
    install, table_format, capfd
):
    deployment = install(table_format)
    deployment.send("bad", b"not a message")
    deployment.ingest()
    deployment.ingest()
    assert_same_rows(deployment.readings(), [FIRST, SECOND])
    assert_same_rows(
        deployment.run("sql", "SELECT reject_reason FROM rejected"),
        [("malformed_json",)],
    )
    assert (
        not deployment.run("sql", "SHOW TABLES")
        .where("tableName = 'readings'")
        .isEmpty()
    )
    schema_df = deployment.run("sql", "DESCRIBE readings").where(
        "col_name NOT RLIKE '^#|^day$'"
    )
    assert_same_rows(schema_df.drop("comment"), READING.items())

    avg_query = (
        "SELECT device_id, avg(temperature) AS mean FROM readings GROUP BY device_id"
    )
    cli.main(["sql", str(deployment.settings), avg_query])
    assert "|sensor_1 |25.0|" in capfd.readouterr().out


def test_replay_can_be_rolled_back_or_deduplicated(install, capsys):
    deployment = install("by-day")
    deployment.ingest()
    deployment.run("backup")
    deployment.ingest("--replay", "again")
    deployment.run("backup")
    assert_same_rows(
        deployment.run("history").select("batch", "rows"), [(0, 2), (0, 2)]
    )
    assert_same_rows(
        deployment.run("changes", 1), [("insert", *row, 1) for row in (FIRST, SECOND)]
    )
    assert_same_rows(deployment.run("rollback", 1), [("sensor_1", 4, 2)])
    deployment.run("rollback", 2)
    deployment.run("compact")
    deployment.run("deduplicate", "--days", START.date())
    assert_same_rows(deployment.readings(), [FIRST, SECOND, SECOND])
    capsys.readouterr()
    deployment.run("retired")
    retired_suffixes = [line[-4:] for line in capsys.readouterr().out.splitlines()]
    assert retired_suffixes == ["09/0", "09/1", "09/2", "10/0", "10/1"]


def test_debug_output_has_one_line_per_reading(install, capsys):
    deployment = install("by-day")
    deployment.send("many", b"\n".join([payload()] * 100))
    deployment.ingest("--debug")
    assert (
        len(capsys.readouterr().out.splitlines())
        == deployment.readings().count()
        == 102
    )


def test_merge_recovers_from_lost_checkpoint(install):
    deployment = install("by-day")
    deployment.ingest()
    deployment.settings.write_text(
        deployment.settings.read_text().replace("/progress", "/new-progress")
    )
    deployment.send("later", encode_reading("b", at(days=2)))
    deployment.run("merge")
    deployment.ingest()
    assert_same_rows(
        deployment.readings(), [FIRST, SECOND, ("b", at(days=2), 21.5, 55.25, 7)]
    )


def test_archive_backfill_is_idempotent(install):
    deployment = install("by-day")
    archive_dir = deployment.folder / "archives"
    archive_dir.mkdir()
    (archive_dir / "old.jsonl").write_bytes(encode_reading("b", at(days=-9)) + b"\r\n{")
    deployment.run("backfill", archive_dir)
    deployment.run("backfill", f"{archive_dir}/")
    deployment.ingest()
    assert_same_rows(
        deployment.readings(), [FIRST, SECOND, ("b", at(days=-9), 21.5, 55.25, 7)]
    )


def test_add_column_reprocess_correct_and_expire_update_table(install):
    deployment = install("by-day")
    deployment.run("add-column", "battery")
    deployment.send(
        "new", payload(timestamp=json.dumps(at(days=2).isoformat()), battery="90")
    )
    deployment.send("spaced", payload(timestamp=f'"{at(days=3)}"', battery="80"))
    deployment.ingest()
    assert_same_rows(deployment.run("reprocess").select("repair"), [("space",)])
    deployment.run(
        "correct",
        deployment.dataset("feed", [(1, START, "delete", *SECOND)], CORRECTION),
    )
    deployment.run("expire", at(days=1).date())
    stored_df = deployment.run("sql", "SELECT event_ts, battery FROM readings")
    assert_same_rows(stored_df, [(at(days=2), 90.0), (at(days=3), 80.0)])


def test_ingest_failure_raises_and_stops_streams(spark, install):
    deployment = install("parquet")
    deployment.send(
        "broken.gz", b"made up for the test: not compressed, despite its name"
    )
    with pytest.raises(StreamingQueryException):
        deployment.run("ingest")
    assert not spark.streams.active


def test_invalid_settings_or_arguments_exit_with_error_message(
    install, awkward_dir, capsys
):
    deployment = install("parquet")
    invalid_settings = deployment.folder / "misspelt.toml"
    invalid_settings.write_text(
        deployment.settings.read_text().replace("location", "place")
    )
    error_cases = {
        ("compact", str(deployment.settings)): 'needs table_format = "by-day"',
        ("history", str(invalid_settings)): "unexpected keyword argument 'place'",
        ("history", str(EXAMPLES / "cluster.toml")): "is missing or unknown",
        (
            "run",
            "count_readings",
            awkward_dir,
            "--store",
            "x",
        ): "unrecognized arguments: --store",
    }
    for args, expected_error in error_cases.items():
        with pytest.raises(SystemExit):
            cli.main(args)
        assert expected_error in capsys.readouterr().err


def test_jobs_are_listed_and_run(spark, awkward_dir, tmp_path, capfd):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capfd.readouterr().out.splitlines()] == list(
        plans.jobs()
    )
    cli.main(["run", "land_raw_messages", awkward_dir, "--store", str(tmp_path)])
    assert "null_payloads" in capfd.readouterr().out
    assert (tmp_path / "tables" / "raw_messages").is_dir()


def test_readme_lists_every_job():
    readme = (EXAMPLES.parent / "README.md").read_text()
    assert [name for name in plans.jobs() if f"`{name}`" not in readme] == []


def test_job_parameters_are_exposed_as_cli_options(spark, awkward_dir, capfd):
    cli.main(["run", "forecast_hourly_temperature", awkward_dir, "--day", "2025-03-11"])
    assert "2025-03-11 23:00:00" in capfd.readouterr().out
    for name in plans.jobs():
        with pytest.raises(SystemExit, match="0"):
            cli.main(["run", name, "--help"])


def test_credentials_are_passed_to_connectors_but_omitted_from_repr():
    # Dummy credentials for testing only.
    env_vars = {
        "CATALOG_USER": "made-up-user",
        "CATALOG_PASSWORD": 'made-up-"pass$word',
        "AWS_ACCESS_KEY_ID": "made-up-key",
        "AWS_SECRET_ACCESS_KEY": "made-up-secret",
    }
    deployment = Deployment.from_file(EXAMPLES / "cluster.toml", env_vars)
    settings = deployment.spark_settings()
    assert isinstance(deployment.topic, KafkaTopic)
    assert settings["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
    assert (
        settings["spark.sql.catalog.lake.jdbc.password"] == env_vars["CATALOG_PASSWORD"]
    )
    assert settings["spark.sql.catalog.lake.s3.access-key-id"] == "made-up-key"
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert "made-up" not in repr(deployment)


def test_folder_example_needs_no_connector_settings():
    deployment = Deployment.from_file(EXAMPLES / "folder.toml", {"LAKE": "/data/lake"})
    assert deployment.topic.path == "/data/lake/topic"
    assert deployment.spark_settings() == {}
