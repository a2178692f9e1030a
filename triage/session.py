"""Where jobs keep their durable intermediate state.

Streaming checkpoints, keyed result tables, saved models and lineage
checkpoints all live under one shared folder.  On a cluster that folder is
the one the deployment names in ``spark.checkpoint.dir`` (a shared file
system such as HDFS or an object store), so it is read from the session.
Only when the session has none do we pick one under the SQL warehouse, which
is shared storage as well, and register it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid

from pyspark.sql import SparkSession

_FALLBACK_SUBDIR = "_triage_state"
# Part of every state folder name: a change to how state is laid out gets
# new folders instead of reading old ones.
STATE_LAYOUT = "layout-3"
# What a state folder keeps of the files it was made from.
_INPUTS = "_inputs.json"


def state_root(spark: SparkSession) -> str:
    """Return the shared folder for job state, registering one if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = None
    if not root:
        try:
            sc = spark.sparkContext
            root = sc.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            sc = None
        if root:  # Spark has added a folder of its own for this session
            root = root.rstrip("/").rpartition("/")[0]
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/" + _FALLBACK_SUBDIR
        if sc is not None:
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def fingerprint(*parts: str) -> str:
    """Short stable name for a set of inputs, used to keep their state apart."""
    text = "\x1f".join(os.path.abspath(p) if os.path.isabs(p) or os.path.exists(p) else p
                       for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def state_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """Folder for one job's state over the given inputs.

    The same job over the same inputs maps to the same folder, so a rerun resumes
    from saved progress, also when files were added since.  Once a file that the
    state was made from has been replaced or removed, the job gets a new folder.
    """
    base = f"{state_root(spark)}/{job}/{STATE_LAYOUT}/{fingerprint(*inputs)}"
    files = _input_files(spark, inputs)
    for name in reversed(list_folders(spark, base)):
        known = _read_json(spark, f"{base}/{name}/{_INPUTS}")
        if known is not None and known.items() <= files.items():
            if known != files:
                _write_json(spark, f"{base}/{name}/{_INPUTS}", files)
            return f"{base}/{name}"
    path = f"{base}/{_stamped('state')}"
    _write_json(spark, f"{path}/{_INPUTS}", files)
    return path


def _stamped(kind: str) -> str:
    return f"{kind}-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whichever file system Spark finds it."""
    fs, folder = _file_system(spark, path)
    return fs.exists(folder) and fs.getFileStatus(folder).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    fs, file = _file_system(spark, path)
    return fs.exists(file)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, file = _file_system(spark, path)
    fs.create(file, True).close()


def _input_files(spark: SparkSession, inputs: tuple[str, ...]) -> dict[str, list[int]]:
    """Length and change time of every file of the input tables."""
    found = {}
    for path in inputs:
        fs, folder = _file_system(spark, path)
        if fs.exists(folder):
            for status in fs.listStatus(folder):
                if not status.isDirectory() and not status.getPath().getName().startswith(("_", ".")):
                    found[str(status.getPath())] = [status.getLen(), status.getModificationTime()]
    return found


def _read_json(spark: SparkSession, path: str) -> dict | None:
    fs, file = _file_system(spark, path)
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _write_json(spark: SparkSession, path: str, value: dict) -> None:
    fs, file = _file_system(spark, path)
    stream = fs.create(file, True)
    try:
        stream.write(bytearray(json.dumps(value).encode()))
    finally:
        stream.close()


def run_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A fresh folder for one run's output, under the job's state folder.

    Names sort by start time, so the newest run is the largest name.  Jobs
    write new folders instead of overwriting earlier ones.
    """
    return f"{state_path(spark, job, *inputs)}/{_stamped('run')}"


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist).

    Uses the Hadoop file system of the session, so it works for any shared
    storage Spark can write to.
    """
    fs, folder = _file_system(spark, path)
    if not fs.exists(folder):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(folder) if st.isDirectory())
