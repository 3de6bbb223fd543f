"""Export directories for downstream consumers, fully replaced on each run.

An export directory only ever contains the files of one complete write, so any reader can load it
directly. A new version is written to a staging directory and swapped in with two renames. Between
the renames the directory is briefly missing, but it never holds partial or duplicate data. Previous
versions are archived in the hidden sibling directory ``.<name>.history``.
"""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from podium.sources.files import Folder
from podium.sources.store import PARQUET, FileFormat

_METADATA_FILE = "_export.json"


def write_export(df: DataFrame, path: str, file_format: FileFormat = PARQUET) -> None:
    """Write ``df`` as the export at ``path``. Fails if ``path`` is non-empty and not an export."""
    spark = df.sparkSession
    target = Folder(spark, path)
    if not target.is_empty() and not target.exists(_METADATA_FILE):
        raise FileExistsError(f"{path} is not an export, so it will not be replaced")
    parent, name = target.parent_and_name()
    version = (
        f".{name}.history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    staging_dir = f"{version}-draft"
    backup_dir = f"{version}-replaced"

    df.write.save(
        f"{parent.path}/{staging_dir}", file_format.name, **file_format.write_options
    )
    options = {"format": file_format.name, **file_format.read_options}
    metadata = {"schema": df.schema.jsonValue(), "options": options}
    parent.create_text(f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata))

    if target.exists():
        parent.move(name, backup_dir)
    try:
        parent.move(staging_dir, name)
    finally:
        if not target.exists() and parent.exists(backup_dir):
            parent.move(backup_dir, name)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with its saved schema. The result is valid until the export is replaced."""
    folder = Folder(spark, path)
    if not folder.exists(_METADATA_FILE):
        raise FileNotFoundError(f"nothing has been exported to {path}")
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    reader = spark.read.schema(StructType.fromJson(metadata["schema"]))
    return reader.load(folder.path, **metadata["options"])
