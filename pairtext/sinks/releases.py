"""Published sets that replace each other as a whole.

Every release is written into a folder of its own and becomes visible only when the log names
it, in one new file. A run that stops earlier, even between two splits, changes nothing for
readers: the release before it stays complete and current. The log is only ever added to.
One run at a time may publish below a root.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

LOG = "log"
ENTRY_SCHEMA = "number bigint, release string, path string"


def _file_system(spark: SparkSession, path: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def log(spark: SparkSession, root: str) -> list:
    """Entries (number, release, path) in the order of their commits."""
    files, path = _file_system(spark, f"{root}/{LOG}")
    if not files.exists(path):
        return []
    return spark.read.schema(ENTRY_SCHEMA).json(f"{root}/{LOG}").orderBy("number").collect()


def releases(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every release by name, the current one last. A release that was published again counts once."""
    found: dict[str, str] = {}
    for entry in log(spark, root):
        found.pop(entry.release, None)
        found[entry.release] = f"{root}/{entry.path}"
    return found


def publish_release(spark: SparkSession, root: str, release: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a fresh folder, then make it the current release; returns the folder."""
    folder = f"data/{release}-{uuid.uuid4().hex}"
    write(f"{root}/{folder}")
    number = max((entry.number for entry in log(spark, root)), default=0) + 1
    entry = json.dumps({"number": number, "release": release, "path": folder})
    # Readers skip names that start with an underscore; the new name appears at once.
    files, draft = _file_system(spark, f"{root}/{LOG}/_{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(entry.encode()))
    out.close()
    _, committed = _file_system(spark, f"{root}/{LOG}/{number:010d}.json")
    if files.exists(committed) or not files.rename(draft, committed):
        raise RuntimeError(f"another run has published below {root}")
    return f"{root}/{folder}"
