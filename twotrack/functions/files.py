"""Column functions that read and write individual files on the executors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.arrow import audio_udf, batch_udf


def resolve_location(folder: str, name: Column | str) -> Column:
    """Resolve the relative path ``name`` against ``folder``."""
    return F.concat(F.lit(storage.join(folder, "")), name)


def save_file(
    writer: storage.StagedFileWriter, name: Column | str, content: Column | str
) -> Column:
    """Write ``content`` to the file ``name`` and return its size in bytes. Null content is skipped."""

    def save(relative_path: str, raw_bytes: memoryview | None) -> int | None:
        if raw_bytes is None:
            return None
        writer.write(relative_path, raw_bytes)
        return len(raw_bytes)

    return audio_udf(save, "bigint").asNondeterministic()(name, content)


def copy_file(
    source_dir: str, writer: storage.StagedFileWriter, name: Column | str
) -> Column:
    """Copy the file ``name`` from ``source_dir`` if the target file is missing, differs in size or is older.

    Returns a struct with the target file's size (``length``) and whether it was copied (``is_new``).
    """

    def copy(relative_path: str) -> dict:
        source_info, target_info = (
            storage.info(storage.join(folder, relative_path))
            for folder in (source_dir, writer.folder)
        )
        is_new = (
            not target_info.is_file
            or target_info.size != source_info.size
            or target_info.mtime_ns < source_info.mtime_ns
        )
        if is_new:
            writer.copy(storage.join(source_dir, relative_path), relative_path)
        return {
            "length": storage.info(storage.join(writer.folder, relative_path)).size,
            "is_new": is_new,
        }

    return batch_udf(
        copy, "struct<length: bigint, is_new: boolean>"
    ).asNondeterministic()(name)


def load_file(location: Column | str) -> Column:
    """Read the bytes of the file at ``location``, or return null if it does not exist."""

    def load(path: str | None) -> bytes | None:
        return (
            storage.read_bytes(path)
            if path is not None and storage.is_file(path)
            else None
        )

    return audio_udf(load, "binary").asNondeterministic()(location)


def file_sha256(location: Column | str) -> Column:
    """Compute the SHA-256 of the file at ``location`` without loading its bytes into the JVM."""
    return batch_udf(storage.sha256, "string").asNondeterministic()(location)
