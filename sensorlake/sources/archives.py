"""Extract uploaded archives into a directory of JSON Lines files for ingestion."""

import uuid

from pyspark.sql import DataFrame

from sensorlake.operators.publishing import get_latest_archive_lines
from sensorlake.sources.files import Folder
from sensorlake.sources.topics import LineFolder


def extract_archives(archives: DataFrame, topic: LineFolder) -> None:
    """Publish the lines of unprocessed archives to the topic.

    For a re-uploaded file, only lines missing from its previous upload are added. Each call commits
    one subdirectory atomically, containing the new lines and the ids of their source archives.
    """
    spark = archives.sparkSession
    folder = Folder(spark, topic.path)
    run_id = uuid.uuid4().hex
    manifest_paths = [
        f"{run}/_archives"
        for run in folder.names()
        if folder.exists(f"{run}/_archives")
    ]
    processed_ids = spark.read.schema("archive_id bigint").parquet(
        *map(folder.child, manifest_paths)
    )
    new_archives = archives.join(processed_ids, "archive_id", "left_anti")
    if new_archives.isEmpty():
        return
    uploads = archives.join(new_archives, "file_name", "left_semi")
    processed_uploads = uploads.join(processed_ids, "archive_id", "left_semi")
    reuploads, new_file_uploads = (
        uploads.join(processed_uploads, "file_name", how)
        for how in ("left_semi", "left_anti")
    )
    lines = get_latest_archive_lines(new_file_uploads).union(
        get_latest_archive_lines(reuploads).exceptAll(
            get_latest_archive_lines(processed_uploads)
        )
    )

    LineFolder(folder.child(f"_{run_id}")).publish(lines)
    new_archives.select("archive_id").write.parquet(
        folder.child(f"_{run_id}/_archives")
    )
    folder.move(f"_{run_id}", run_id)
