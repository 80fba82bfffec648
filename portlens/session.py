"""Helpers for the caller's SparkSession: shared work folders and lineage cuts."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor can reach (HDFS, S3,
    ...), and an unset setting is an error.  Only with a local master, where
    all work is done on one machine, a new temporary folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "shared folder before running jobs that materialise or write results"
        )
    return root


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder a job writes its results to: ``out_dir`` or a stable one per job.

    The default is stable (not random) so reruns replace their own output
    instead of piling up copies.
    """
    if out_dir:
        return out_dir
    return os.path.join(checkpoint_root(spark), "portlens-output", name)


def run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Folder for the results of one run of a job: ``out_dir`` or a new one.

    Results of earlier runs stay readable.
    """
    return out_dir or os.path.join(output_dir(spark, name), uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    Writes the rows as a Parquet table under the shared checkpoint folder
    and reads it back: later passes scan the written columns instead of
    recomputing scans and shuffles, a lost executor does not force a
    recompute from the source, and the optimizer sees the table's real size
    (which drives its broadcast decisions).  One write pass, unlike an eager
    ``checkpoint()`` of an uncached plan, which computes the plan twice.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "portlens-tables", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    scopes = getattr(_scopes, "stack", None)
    if scopes:
        scopes[-1].append(path)
    table = spark.read.parquet(path)
    _paths[table] = path
    return table


#: Where each table that ``materialize`` returned was written.
_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(table: DataFrame) -> None:
    """Delete a table that ``materialize`` returned, once nothing will read it any more.

    Everything made from it must have been written or collected before.
    """
    _delete(table.sparkSession, _paths.pop(table))


def _delete(spark: SparkSession, path: str) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


_scopes = threading.local()


@contextmanager
def scratch_tables(spark: SparkSession):
    """Delete the intermediate tables ``materialize`` writes inside this block.

    For repeated work such as a streaming trigger that mines its whole state:
    once the block's results are written, its intermediate tables are removed,
    so the checkpoint folder does not grow with every trigger.  DataFrames
    that read those tables must not be used after the block.  The record is
    per thread, so concurrent streaming queries keep separate records.
    """
    if not hasattr(_scopes, "stack"):
        _scopes.stack = []
    made: list[str] = []
    _scopes.stack.append(made)
    try:
        yield made
    finally:
        _scopes.stack.pop()
        for path in made:
            _delete(spark, path)
