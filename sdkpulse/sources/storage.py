"""Where jobs keep their tables, and file-system helpers through Hadoop's API.

Everything goes through Hadoop's ``FileSystem`` so the same code works on a
local disk, HDFS or an object store.  Jobs that need a folder of their own
take it under the session's checkpoint directory (``spark.checkpoint.dir``),
the shared folder a cluster names for that purpose.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder only in local mode.

    On a cluster the setting must name a shared folder; a machine-local
    temporary folder would vanish with its executor, so it is never invented
    there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    root = tempfile.mkdtemp(prefix="sdkpulse-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/sdkpulse/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to flag a complete version)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def written_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """The files that a write left in each sub-folder of ``folder``, by the sub-folder's name (one file each)."""
    fs, pattern = _fs(spark, f"{folder}/*/part-*")
    paths = [s.getPath().toString() for s in fs.globStatus(pattern)]
    return {path.split("/")[-2]: path for path in paths}


def put_files(spark: SparkSession, moves: dict[str, str]) -> None:
    """Move finished files, each in one step, to new paths in place of the files that are there."""
    if not moves:
        return
    fs, _ = _fs(spark, next(iter(moves)))
    jvm = spark.sparkContext._jvm
    new_path, rename = jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())

    def put(move: tuple[str, str]) -> None:
        source, target = (fs.makeQualified(new_path(p)) for p in move)
        # Replacing a file costs ten times as much as a plain move, which is enough where there is none.
        if fs.exists(target) or not fs.rename(source, target):
            files.rename(source, target, how)

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda folder: fs.mkdirs(new_path(folder)), {target.rpartition("/")[0] for target in moves.values()}))
        list(pool.map(put, moves.items()))
