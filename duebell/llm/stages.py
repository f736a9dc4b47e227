"""Run checkpointed stages over a corpus, so an interrupted job resumes after its last commit."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from duebell.llm.documents import documents_path
from duebell.storage.location import Dispose, Location, PathLike
from duebell.storage.versions import VersionLog

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's Parquet output path, its row count, and whether it came from an earlier run."""

    name: str
    folder: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    source: PathLike,
    output: PathLike,
    dispose: Dispose | None = None,
) -> Iterator[StageResult]:
    """Write each stage's output under its name in ``output``, and yield its result once committed.

    A completed stage is skipped if its input file names and total size are unchanged. Changes to a
    stage's code or configuration are not detected, so use a new ``output`` for those. Superseded
    and partially written directories from earlier runs are passed to ``dispose``.
    """
    location = Location(spark, documents_path(source))
    docs = spark.read.parquet(location.uri)
    for name, stage in stages:
        versions = VersionLog(spark, f"{os.fspath(output)}/{name}", dispose)
        file_names_hash = hashlib.sha256(
            "\n".join(sorted(docs.inputFiles())).encode()
        ).hexdigest()
        input_signature = {
            "input_files": file_names_hash,
            "input_bytes": location.size(),
        }
        reused = versions.current().notes == input_signature
        if reused:
            versions.tidy()
        else:
            with versions.draft() as version:
                stage(spark, docs, os.fspath(source)).write.mode("append").parquet(
                    version.uri
                )
                versions.commit(version, [version.name], input_signature)
        location = versions.root / versions.current().folders[0]
        docs = spark.read.parquet(location.uri)
        yield StageResult(name, location.uri, docs.count(), reused)
