"""Session helpers: a configured SparkSession and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from .operators.scan import HOUR


def build_session(master: str | None = None, app: str = "ashsense", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the library relies on.

    UTC session time, adaptive query execution (runtime broadcast choice,
    partition coalescing and skew-join splitting) and Arrow transfer for the
    few pandas-backed steps.  On a cluster, leave ``master`` unset.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh private folder (tests); a cluster session must
    name a shared folder, since executors can be lost and a machine-local
    folder would not survive that.
    """
    conf = spark.sparkContext.getConf()
    path = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="ashsense-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/ashsense/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open local paths."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path


# Stage tables -----------------------------------------------------------------
#
# Long plans that scan their input several times (each distributed prefix scan
# reads its input for the bucket summaries and again for the carry-in join)
# are cut into stages: a stage is written as Parquet under the shared folder
# and read back, which cuts the lineage, gives the optimizer true sizes, and
# survives the loss of executors.  A stage built from the same inputs in the
# same application is written once and reused.

_STAGES: dict[tuple, str] = {}
#: Names of the folders that cut_lineage wrote in this process; each is unique.
_WRITTEN: set[str] = set()
#: Stage tables are written once and read a few times, so they are packed tightly.
PACKED = {"compression": "zstd"}


def _input_signature(spark: SparkSession, paths: tuple[str, ...]) -> tuple:
    """Sizes and modification times of input paths, so a changed input rebuilds a stage."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            sig.append((p, None))
            continue
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        sig.append((p, summary.getLength(), summary.getFileCount(), status.getModificationTime()))
    return tuple(sig)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the application delete a stage folder that it is about to write when it ends."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(p.getParent())
    fs.deleteOnExit(p)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet stage under the shared folder and read it back.

    The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    _delete_at_exit(spark, path)
    df.write.mode("error").options(**PACKED).parquet(path)
    _WRITTEN.add(path.rsplit("/", 1)[1])
    return spark.read.schema(df.schema).parquet(path)


def drop_stages(*stages: DataFrame) -> None:
    """Delete tables that :func:`cut_lineage` wrote in this run, once nothing will read them again."""
    for df in stages:
        spark = df.sparkSession
        for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            if path.getName() in _WRITTEN and folder.endswith(f"/ashsense/{path.getName()}"):
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
                _WRITTEN.discard(path.getName())


def _table_name(path: str) -> str:
    """Name in the catalog of a stage in buckets; its folder's name is unique."""
    return "ashsense_" + re.sub(r"\W", "_", path.rsplit("/", 1)[1])


def _lasting_dir(spark: SparkSession, name: str, inputs: tuple[str, ...]) -> str:
    source = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_dir(spark).rstrip('/')}/ashsense/tables/{name}-{source}"


def lasting_table(spark: SparkSession, name: str, inputs: tuple[str, ...]) -> DataFrame | None:
    """The latest complete table ``name`` that any application has written for ``inputs``, or None."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{_lasting_dir(spark, name, tuple(inputs))}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    paths = sorted(f.getPath().getParent().toString() for f in found or [])
    return spark.read.parquet(paths[-1]).drop(HOUR) if paths else None


def input_bytes(spark: SparkSession, path: str) -> int:
    """Size of an input file or folder."""
    return (_input_signature(spark, (path,))[0][1] or 0)


def _stage_key(spark: SparkSession, name: str, inputs: tuple[str, ...]) -> tuple:
    return spark.sparkContext.applicationId, name, _input_signature(spark, tuple(inputs))


@contextmanager
def passing_stage(spark: SparkSession, name: str, inputs: tuple[str, ...]) -> Iterator[None]:
    """Delete the stage ``name`` at the end of the block, if it was first built inside; no other table reads it then."""
    key = _stage_key(spark, name, inputs)
    kept = key in _STAGES
    yield
    if not kept and key in _STAGES:
        path = _STAGES.pop(key)
        spark.sql(f"DROP TABLE IF EXISTS {_table_name(path)}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stage(
    spark: SparkSession, name: str, inputs: tuple[str, ...], build, lasting: bool = False, buckets: tuple[int, str, str] | None = None
) -> DataFrame:
    """The stage ``name`` built from ``inputs`` by ``build()``, written once per application.

    A ``lasting`` table stays when the application ends, for other jobs to read
    with :func:`lasting_table`; each application that builds it adds a version.
    With ``buckets``, a number and two columns, the table is kept in that many
    buckets by those columns, and what groups rows by them needs no shuffle.
    Such a table is listed in the session's catalog under the name of its folder.
    """
    key = _stage_key(spark, name, inputs)
    path = _STAGES.get(key)
    if path is None or not _exists(spark, path):
        if lasting:
            path = f"{_lasting_dir(spark, name, tuple(inputs))}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        else:
            path = new_output_dir(spark, name)
            _delete_at_exit(spark, path)
        if buckets:
            build().write.mode("error").bucketBy(*buckets).options(path=path, **PACKED).saveAsTable(_table_name(path))
        else:
            build().write.mode("error").options(**PACKED).parquet(path)
        _STAGES[key] = path
    return spark.table(_table_name(path)) if buckets else spark.read.parquet(path)
