"""Ingest, query and maintain tables of sensor readings, or run a ready-made job."""

import inspect
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sensorlake import plans
from sensorlake.deployment import BY_DAY_FORMAT, Deployment, DeploymentError
from sensorlake.operators import maintenance, publishing, quarantine
from sensorlake.operators.changes import Backups, changes_between
from sensorlake.schema import CORRECTION, SAMPLE, Schema, to_ddl
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.files import Folder
from sensorlake.sources.topics import LineFolder, ParquetLog
from sensorlake.streaming.ingest import start_merge

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# How a job's option is read, by the type of its default.
_ARG_PARSERS = {int: int, date: date.fromisoformat}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. A result is shown, or written whole to the folder `--output`."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is None:
        for name, job in plans.jobs().items():
            print(f"{name:32}{_get_doc_summary(job)}")
        return
    try:
        session = SparkSession.builder.appName(f"sensorlake {options.command.__name__}")
        if "settings" in options:
            options.deployment = Deployment.from_file(options.settings)
            session = session.config(map=options.deployment.spark_settings())
        result = options.command(session.getOrCreate(), options)
    except DeploymentError as error:
        parser.error(str(error))
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the topic's readings to the table, resuming where the last run stopped."""
    deployment = options.deployment
    checkpoint = deployment.checkpoint
    if options.until_caught_up:
        checkpoint = replace(checkpoint, until_caught_up=True)
    if options.replay:
        checkpoint = checkpoint.beside(f"replay-{options.replay}")
    replace(deployment, checkpoint=checkpoint).run_ingest(spark, options.debug)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Catch up with the topic after a lost checkpoint, adding only what the table lacks."""
    deployment = options.deployment
    checkpoint = replace(deployment.checkpoint, until_caught_up=True)
    messages = deployment.topic.stream(spark)
    start_merge(messages, _get_day_table(spark, options), checkpoint).awaitTermination()


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Load a folder of archived JSON-lines files by the ingest's rules, each file once."""
    _get_day_table(spark, options)
    deployment = options.deployment
    folder = Folder(spark, options.folder)
    if not folder.exists():
        raise DeploymentError(f"there is no folder {folder.uri}")
    progress = f"backfill-{uuid.uuid5(uuid.NAMESPACE_URL, folder.uri).hex}"
    checkpoint = replace(deployment.checkpoint.beside(progress), until_caught_up=True)
    replace(deployment, topic=LineFolder(folder.uri), checkpoint=checkpoint).run_ingest(
        spark
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Send a Parquet dataset of raw samples to the topic, as producers do."""
    topic = options.deployment.topic
    if isinstance(topic, ParquetLog):
        raise DeploymentError(
            "a Parquet log is a copy of a topic and can't be published to"
        )
    topic.publish(
        publishing.samples_to_messages(_read_parquet(spark, options.samples, SAMPLE))
    )


def sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement in the namespace of the readings table."""
    deployment = options.deployment
    deployment.readings_table(spark)
    if deployment.quarantine:
        deployment.quarantine_table(spark)
    spark.sql(f"USE {deployment.namespace.qualified()}")
    return spark.sql(options.statement)


def history(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the batches that were appended to the table, newest first."""
    return maintenance.get_append_history(_get_day_table(spark, options)).orderBy(
        "written_at", ascending=False
    )


def backup(spark: SparkSession, options: Namespace) -> None:
    """Save a numbered copy of the table."""
    print(f"saved backup {Backups(_get_day_table(spark, options)).save()}")


def changes(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the rows that the table has gained and lost since a backup."""
    table = _get_day_table(spark, options)
    return changes_between(Backups(table).read(options.since), table.read())


def retired(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that rewrites and expiry have left behind."""
    for folder in _get_day_table(spark, options).retired_folders():
        print(folder)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite each day's files into ones of a target size."""
    maintenance.compact(
        _get_day_table(spark, options), options.target_bytes, options.days
    )


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Keep rows that are equal in every column once."""
    maintenance.deduplicate(_get_day_table(spark, options), options.days)


def correct(spark: SparkSession, options: Namespace) -> None:
    """Apply a Parquet dataset of upserts and deletes."""
    corrections = _read_parquet(spark, options.corrections, CORRECTION)
    maintenance.apply_corrections(_get_day_table(spark, options), corrections)


def expire(spark: SparkSession, options: Namespace) -> None:
    """Replace the readings before a day by daily summaries in `<table>_summaries`."""
    table = _get_day_table(spark, options)
    deployment = options.deployment
    summaries = deployment.open_table(
        spark,
        f"{deployment.table}_summaries",
        maintenance.DAILY_SUMMARY_SCHEMA,
        "event_day",
    )
    maintenance.expire(table, summaries, options.before)


def rollback(spark: SparkSession, options: Namespace) -> DataFrame:
    """Make a backup the table's content again, and compare each device's row counts."""
    return Backups(_get_day_table(spark, options)).restore(options.version)


def add_column(spark: SparkSession, options: Namespace) -> None:
    """Store a further numeric field of the messages, from the ingest's next start on."""
    _get_day_table(spark, options).add_column(options.field, "double")


def reprocess(spark: SparkSession, options: Namespace) -> DataFrame:
    """Win back quarantined messages with a repairable timestamp; list all repairs so far."""
    table = _get_day_table(spark, options)
    deployment = options.deployment
    rejected = deployment.quarantine_table(spark)
    repairs = deployment.open_table(
        spark, f"{deployment.table}_repairs", quarantine.LISTED_REPAIR_SCHEMA
    )
    quarantine.reprocess(rejected, table, repairs)
    return repairs.read()


def run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made job on a folder of datasets."""
    job = plans.jobs()[options.job]
    given = {name: getattr(options, name) for name in _get_optional_parameters(job)}
    return job(spark, options.data_dir, **given)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sensorlake", description=__doc__)
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the result there as Parquet"
    )
    parser.add_argument(
        "--show", metavar="ROWS", type=int, default=50, help="rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, deployed: bool = True) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if deployed:
            subparser.add_argument("settings", help="the deployment's TOML file")
        return subparser

    ingesting = add(ingest)
    ingesting.add_argument(
        "--until-caught-up", action="store_true", help="stop after the backlog"
    )
    ingesting.add_argument(
        "--debug", action="store_true", help="also print readings as they come"
    )
    ingesting.add_argument(
        "--replay", metavar="NAME", help="append the whole topic once more"
    )
    add(merge)
    add(backfill).add_argument("folder")
    add(publish).add_argument("samples")
    add(sql).add_argument("statement")
    add(history)
    add(backup)
    add(changes).add_argument("since", type=int)
    add(retired)
    compacting = add(compact)
    compacting.add_argument(
        "--target-bytes", type=int, default=maintenance.TARGET_FILE_BYTES
    )
    for rewriting in (compacting, add(deduplicate)):
        rewriting.add_argument("--days", type=date.fromisoformat, nargs="+")
    add(correct).add_argument("corrections")
    add(expire).add_argument("before", type=date.fromisoformat)
    add(rollback).add_argument("version", type=int)
    add(add_column).add_argument("field")
    add(reprocess)
    _add_job_subcommands(add(run, deployed=False))
    commands.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    return parser


def _add_job_subcommands(parser: ArgumentParser) -> None:
    """One subcommand per job, with an option for each of its optional parameters."""
    jobs = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in plans.jobs().items():
        subparser = jobs.add_parser(name, description=inspect.getdoc(job))
        subparser.add_argument("data_dir", help="the folder of datasets")
        for option, default in _get_optional_parameters(job).items():
            subparser.add_argument(
                "--" + option.replace("_", "-"),
                type=_ARG_PARSERS.get(type(default), str),
                default=default,
                help="default: %(default)s",
            )


def _get_optional_parameters(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        each.name: each.default for each in parameters if each.default is not each.empty
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    return spark.read.schema(to_ddl(schema)).parquet(path)


def _get_day_table(spark: SparkSession, options: Namespace) -> DayTable:
    if options.deployment.table_format != BY_DAY_FORMAT:
        raise DeploymentError(
            f'this command needs table_format = "{BY_DAY_FORMAT}"; a table format has its own SQL for it'
        )
    return options.deployment.readings_table(spark)
