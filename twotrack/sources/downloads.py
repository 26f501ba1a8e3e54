"""Download the files listed in a manifest on the executors."""

import shutil
import time
from collections.abc import Callable
from contextlib import closing
from http.client import HTTPException
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twotrack import storage
from twotrack.functions.arrow import batch_udf
from twotrack.functions.paths import is_safe_relative_path
from twotrack.runtime import materialize, get_task_count

Opener = Callable[[str], BinaryIO]

_TIMEOUT_S = 60
_INITIAL_BACKOFF_S = 0.5


def open_url(url: str) -> BinaryIO:
    """Open a URL, percent-encoding only the characters that are invalid in a request, such as spaces."""
    return urlopen(quote(url, safe="%/:?#[]@!$&'()*+,;="), timeout=_TIMEOUT_S)


def validate_manifest(manifest: DataFrame) -> DataFrame:
    """Return the distinct ``file_name, base_url`` entries with a ``status`` that is null for valid entries.

    An entry is 'rejected' if a field is null or the name is not a plain file name. It is a 'conflict' if the
    same name maps to multiple URLs, since the downloads would overwrite each other.
    """
    entries = manifest.select("file_name", "base_url").distinct()
    conflicts = manifest.groupBy("file_name").agg(
        (F.min("base_url") != F.max("base_url")).alias("contested")
    )
    is_invalid = (
        F.col("base_url").isNull()
        | ~is_safe_relative_path("file_name")
        | F.col("file_name").contains("/")
    )
    status = F.when(is_invalid, "rejected").when(F.col("contested"), "conflict")
    flagged = entries.join(
        materialize(conflicts.filter("contested"), "contested-names"),
        "file_name",
        "left",
    )
    return flagged.select("file_name", "base_url", status.alias("status"))


def fetch_files(
    manifest: DataFrame,
    folder: str,
    opener: Opener = open_url,
    attempts: int = 3,
    connections: int | None = None,
) -> DataFrame:
    """Download the files in a manifest to ``folder``, skipping those that already exist.

    Returns the validated manifest, with each valid entry marked 'stored', or 'failed' with an ``error``. At most
    ``connections`` downloads run concurrently.
    """
    entries = validate_manifest(manifest)
    repartitioned = entries.repartition(
        connections or get_task_count(manifest.sparkSession), "file_name", "base_url"
    )
    with storage.publishing(folder) as writer:

        def fetch_file(name: str, base_url: str, status: str | None) -> dict:
            if status is not None:
                return {"status": status}
            try:
                if not storage.is_file(storage.join(folder, name)):
                    _retry(
                        lambda: _download(opener, base_url + name, writer, name),
                        attempts,
                    )
            except (OSError, HTTPException, ValueError) as error:
                return {"status": "failed", "error": f"{type(error).__name__}: {error}"}
            return {"status": "stored"}

        outcome = batch_udf(
            fetch_file, "struct<status: string, error: string>"
        ).asNondeterministic()(*entries.columns)
        report = repartitioned.withColumn("outcome", outcome).select(
            "file_name", "base_url", "outcome.*"
        )
        return materialize(report, "downloads")


def _download(
    opener: Opener, url: str, writer: storage.StagedFileWriter, name: str
) -> None:
    with closing(opener(url)) as response, writer.create(name) as file:
        shutil.copyfileobj(response, file)
        # Reading an HTTP response in chunks does not raise if the connection drops early.
        if remaining_bytes := getattr(response, "length", None):
            raise ConnectionError(f"the response ended {remaining_bytes} bytes early")


def _retry(action: Callable[[], None], attempts: int) -> None:
    """Run ``action`` up to ``attempts`` times, retrying transient errors with exponential backoff."""
    for attempt in range(attempts - 1):
        try:
            return action()
        except (OSError, HTTPException) as error:
            if _is_permanent(error):
                raise
            time.sleep(_INITIAL_BACKOFF_S * 2**attempt)
    return action()


def _is_permanent(error: Exception) -> bool:
    if isinstance(error, HTTPError):
        return error.code < 500 and error.code not in (408, 429)
    return isinstance(
        getattr(error, "reason", error), FileNotFoundError | IsADirectoryError
    )
