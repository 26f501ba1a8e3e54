"""Built-in column expressions for storage paths. All matching is literal and case-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twotrack.storage import MOUNT_POINT, STORAGE_PREFIX


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the path up to and including the last slash, or '' if it has no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def mounted_path(
    path: Column | str, prefix: str = STORAGE_PREFIX, mount_point: str = MOUNT_POINT
) -> Column:
    """Replace every occurrence of ``prefix`` in the path with ``mount_point``."""
    return F.replace(path, F.lit(prefix), F.lit(mount_point))


def decode_file_uri(path: Column | str) -> Column:
    """Percent-decode ``file://`` URIs. Other paths, including Spark's ``file:/`` paths, need no decoding."""
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(F.startswith(path, F.lit("file://")), decoded), path)


def rebase(path: Column | str, old_root: str, new_root: str) -> Column:
    """Replace the ``old_root`` prefix with ``new_root``. Return null for paths outside ``old_root``."""
    relative_path = F.substr(path, F.lit(len(old_root) + 1))
    return F.when(
        F.startswith(path, F.lit(old_root)), F.concat(F.lit(new_root), relative_path)
    )


def is_safe_relative_path(path: Column | str) -> Column:
    """Check that a relative path has no empty, '.' or '..' components, to prevent path traversal. Never null."""
    return F.coalesce(
        ~F.arrays_overlap(F.split(path, "/"), F.lit(["", ".", ".."])), F.lit(False)
    )


def without_suffix(path: Column | str, suffix: str) -> Column:
    """Remove ``suffix`` from the path, if present."""
    return F.left(
        path,
        F.length(path)
        - F.when(F.endswith(path, F.lit(suffix)), len(suffix)).otherwise(0),
    )


def unique_stem(path: Column | str) -> Column:
    """Build a unique, filesystem-safe relative path without an extension.

    The result keeps a readable part of the file name and is sharded across 256 directories by hash prefix.
    """
    digest = F.sha2(path, 256)
    slug = F.regexp_replace(
        without_suffix(file_name(path), ".wav"), "[^A-Za-z0-9]+", "-"
    )
    return F.concat(
        F.left(digest, F.lit(2)),
        F.lit("/"),
        F.left(slug, F.lit(64)),
        F.lit("-"),
        digest,
    )
