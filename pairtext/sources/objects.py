"""Object-store listings with contents: which objects a load reads, and which it must not.

A listing row is one uploaded object version (object_name, generation, updated_at,
size_bytes, content). Loads treat names as paths: an object belongs to a directory only
when its name starts with the directory *and* its slash, so a sibling such as
``train_data_preprocessed_old/`` is outside ``train_data_preprocessed/``. Names whose
segments below the directory start with ``.`` or ``_`` (``_SUCCESS``, ``.part-0.crc``,
``_temporary/``) are bookkeeping, not data. Of several uploads of one name only the highest
generation is current.

Only the (name, generation) keys travel through shuffles here; object contents stay where
the scan put them and are matched back through a row id whose key table is broadcast when
its size is proven small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Published directories and the split each holds.
TRAIN_DIR = "train_data_preprocessed"
VALIDATION_DIR = "preprocessed_validation"
TEST_DIR = "preprocessed_test"
SPLIT_OF_DIR = {TRAIN_DIR: "train", VALIDATION_DIR: "validation", TEST_DIR: "test"}
PUBLISHED_DIRS = (TRAIN_DIR, VALIDATION_DIR, TEST_DIR)


def directory_of(name, dirs: Sequence[str] = PUBLISHED_DIRS) -> Column:
    """The directory (without slash) that ``name`` lies in, or null if none of ``dirs``."""
    name = F.col(name) if isinstance(name, str) else name
    out = F.lit(None).cast("string")
    for d in reversed(list(dirs)):
        out = F.when(name.startswith(f"{d}/"), F.lit(d)).otherwise(out)
    return out


def below(name, directory) -> Column:
    """The part of ``name`` after ``directory/``."""
    name = F.col(name) if isinstance(name, str) else name
    directory = F.col(directory) if isinstance(directory, str) else directory
    return name.substr(F.length(directory) + F.lit(2), F.lit(1 << 30))


def is_hidden(name, directory) -> Column:
    """True when a path segment below ``directory`` starts with ``.`` or ``_``."""
    return below(name, directory).rlike(r"(^|/)[._]")


def with_row_id(listing: DataFrame) -> DataFrame:
    """Tag every listing row with a stable id, so keys can be matched back without contents."""
    return listing.withColumn("_rid", F.monotonically_increasing_id())


def _pick(listing: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``listing`` (with ``_rid``) whose id is in ``chosen._rid``."""
    return listing.join(chosen.select("_rid"), "_rid", "left_semi")


def distinct_versions(listing: DataFrame) -> DataFrame:
    """One row per (object_name, generation); copies of a version are interchangeable."""
    listing = with_row_id(listing)
    chosen = listing.groupBy("object_name", "generation").agg(F.min("_rid").alias("_rid"))
    return _pick(listing, chosen).drop("_rid")


def current_objects(listing: DataFrame, dirs: Sequence[str] = PUBLISHED_DIRS) -> DataFrame:
    """The object versions a load reads: in ``dirs``, not hidden, newest generation.

    Adds ``directory``. One row per visible name, whatever the number of copies.
    """
    listing = with_row_id(listing.withColumn("directory", directory_of("object_name", dirs)))
    visible = listing.where(F.col("directory").isNotNull()
                            & ~is_hidden("object_name", "directory"))
    chosen = (visible.groupBy("object_name")
                     .agg(F.max(F.struct("generation", "_rid"))["_rid"].alias("_rid")))
    return _pick(visible, chosen).drop("_rid")


def visible_listing(listing: DataFrame, dirs: Sequence[str] = PUBLISHED_DIRS) -> DataFrame:
    """Listing columns of ``current_objects`` without contents."""
    keys = listing.drop("content")
    return current_objects(keys, dirs).select(
        "object_name", "directory", "generation", "size_bytes", "updated_at")


def superseded_versions(listing: DataFrame) -> DataFrame:
    """Every (name, generation) below its name's newest, with whether it is a byte prefix of it.

    An older version is a prefix of the latest when it is no longer and the latest's
    leading bytes equal it. Only older versions and the newest of names that have them
    meet in the join; the key tables it filters by hold no content.
    """
    versions = distinct_versions(listing)
    latest = versions.groupBy("object_name").agg(F.max("generation").alias("latest_generation"))
    older = (versions.join(latest, "object_name")
                     .where(F.col("generation") < F.col("latest_generation")))
    newest = versions.select(
        "object_name", F.col("generation").alias("latest_generation"),
        F.col("size_bytes").alias("latest_size_bytes"), F.col("content").alias("_latest"))
    joined = older.join(newest, ["object_name", "latest_generation"])
    n = F.length("content")
    prefix = (n <= F.length("_latest")) & (F.substring("_latest", 1, n) == F.col("content"))
    return joined.select(
        "object_name", "generation", "size_bytes", "latest_generation", "latest_size_bytes",
        F.coalesce(prefix, F.lit(False)).alias("prefix_of_latest"))


def prefix_siblings(listing: DataFrame, directory: str = TRAIN_DIR) -> DataFrame:
    """Versions a bare prefix listing of ``directory`` would wrongly include.

    Their names start with ``directory`` but not with ``directory/``. ``shadows`` tells
    whether the same path with its first segment replaced by ``directory`` exists.
    """
    versions = distinct_versions(listing.drop("content"))
    siblings = versions.where(F.col("object_name").startswith(directory)
                              & ~F.col("object_name").startswith(f"{directory}/"))
    first = F.substring_index("object_name", "/", 1)
    rest = F.col("object_name").substr(F.length(first) + F.lit(1), F.lit(1 << 30))
    siblings = siblings.withColumn("_shadow_name", F.concat(F.lit(directory), rest))
    names = versions.select(F.col("object_name").alias("_shadow_name")).distinct()
    marked = siblings.join(names.withColumn("shadows", F.lit(True)), "_shadow_name", "left")
    return marked.select("object_name", "generation", "size_bytes",
                         F.coalesce("shadows", F.lit(False)).alias("shadows"))
