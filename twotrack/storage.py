"""File-level I/O on shared storage, for operations that Spark's readers and writers don't support.

A location is a mounted path, a ``file:`` path, or a URI of any file system that PyArrow supports. Names are
treated literally: spaces, ``+`` and ``%`` are never encoded or decoded.
"""

import errno
import hashlib
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyarrow import fs

# The URI scheme used in file listings, and the local mount point of the same storage on each node.
STORAGE_PREFIX = "dbfs:"
MOUNT_POINT = "/dbfs"

_REMOTE = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(//(?P<authority>[^/]*))?(?P<path>/.*|)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 1 << 18


@cache
def _remote_root(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    location = re.sub(r"^file:(//)?", "", location)
    location = re.sub(f"^{STORAGE_PREFIX}", MOUNT_POINT, location)
    if uri_match := _REMOTE.fullmatch(location):
        filesystem, root = _remote_root(
            uri_match["scheme"], uri_match["authority"] or ""
        )
        return filesystem, root.rstrip("/") + uri_match["path"]
    return fs.LocalFileSystem(), (
        location if location.startswith("/") else posixpath.abspath(location)
    )


def qualify_path(location: str) -> str:
    """Return ``location`` in the fully qualified form that Spark's file source reports."""
    filesystem, path = _resolve(location)
    is_local_path = filesystem.type_name == "local" and not location.startswith(
        STORAGE_PREFIX
    )
    return f"file:{posixpath.normpath(path)}" if is_local_path else location


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join((folder.rstrip("/"), *parts))


def is_safe_relative_path(name: str | None) -> bool:
    """Return whether ``name`` is a relative path that stays inside the folder it is joined to."""
    return (
        name is not None
        and "\0" not in name
        and not {"", ".", ".."} & set(name.split("/"))
    )


def info(location: str) -> fs.FileInfo:
    """Return the type, size and modification time of the entry at ``location``."""
    filesystem, path = _resolve(location)
    return filesystem.get_file_info(path)


def exists(location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    return info(location).type != fs.FileType.NotFound


def is_file(location: str) -> bool:
    """Return whether a file exists at ``location``. Invalid file names return ``False`` instead of raising."""
    try:
        return "\0" not in location and info(location).is_file
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return False
        raise


def list_children(folder: str) -> list[fs.FileInfo]:
    """List the direct children of ``folder``, or return an empty list if it does not exist."""
    filesystem, path = _resolve(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access binary reads, without inferring compression from its extension."""
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


def read_bytes(location: str) -> bytes:
    """Read the entire contents of a file."""
    with open_file(location) as file:
        return file.read()


@contextmanager
def local_path(location: str) -> Iterator[str]:
    """Yield a local path for libraries that require one. A remote file is held in memory until the context exits."""
    filesystem, path = _resolve(location)
    if filesystem.type_name == "local":
        yield path
        return
    with open_file(location) as remote_file, open(
        os.memfd_create("download"), "wb"
    ) as memory_file:
        shutil.copyfileobj(remote_file, memory_file, _BUFFER_BYTES)
        memory_file.flush()
        yield f"/dev/fd/{memory_file.fileno()}"


def sha256(location: str, skip: int = 0) -> str:
    """Return the SHA-256 digest of a file, excluding its first ``skip`` bytes. The file is read in chunks."""
    digest = hashlib.sha256()
    with open_file(location) as file:
        file.seek(skip)
        while chunk := file.read(_BUFFER_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def write_bytes(location: str, content: bytes | memoryview) -> None:
    """Write a file atomically, so it appears at ``location`` only once complete."""
    folder, name = posixpath.split(location)
    with publishing(folder or ".") as writer:
        writer.write(name, content)


@dataclass(frozen=True)
class StagedFileWriter:
    """Writes files to ``staging``, then moves them into ``folder``. Created by ``publishing`` and passed to tasks."""

    folder: str
    staging: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a staged file for writing and move it to the relative path ``name`` once complete."""
        if not is_safe_relative_path(name):
            raise ValueError(f"The name {name!r} leaves the target folder.")
        filesystem, target_path = _resolve(join(self.folder, name))
        # Use one staging subfolder per process to avoid contention on a single directory.
        _, staging_dir = _resolve(join(self.staging, str(os.getpid())))
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        filesystem.create_dir(staging_dir)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            yield file
        filesystem.create_dir(posixpath.dirname(target_path))
        filesystem.move(temp_path, target_path)

    def write(self, name: str, content: bytes | memoryview) -> None:
        """Write ``content`` to ``name`` atomically."""
        with self.create(name) as file:
            file.write(content)

    def copy(self, location: str, name: str) -> None:
        """Copy the file at ``location`` to ``name`` atomically, without loading it all into memory."""
        with open_file(location) as source_file, self.create(name) as target_file:
            shutil.copyfileobj(source_file, target_file, _BUFFER_BYTES)


@contextmanager
def publishing(folder: str) -> Iterator[StagedFileWriter]:
    """Yield a staged writer for ``folder``, so a task that fails or races with its retry never leaves a partial file.

    In-progress files go to a hidden staging folder next to ``folder``, so even a killed run leaves none in the target.
    The parent folder must therefore be writable and on the same file system. The staging folder is deleted on exit.
    """
    folder = qualify_path(folder).rstrip("/")
    filesystem, path = _resolve(folder)
    filesystem.create_dir(path)
    with temporary_folder(posixpath.dirname(folder), ".staging-") as staging_dir:
        yield StagedFileWriter(folder, staging_dir)


@contextmanager
def temporary_folder(parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and delete it on exit."""
    folder = join(parent, prefix + uuid.uuid4().hex)
    filesystem, path = _resolve(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        with suppress(OSError):
            filesystem.delete_dir(path)


@contextmanager
def provisional_folder(folder: str, seal: str) -> Iterator[str]:
    """Yield ``folder``, which must not exist yet, and delete it on exit unless it has the commit marker ``seal``."""
    if exists(folder):
        raise FileExistsError(folder)
    try:
        yield folder
    finally:
        if not is_file(join(folder, seal)):
            filesystem, path = _resolve(folder)
            with suppress(OSError):
                filesystem.delete_dir(path)
