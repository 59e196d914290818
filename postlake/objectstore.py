"""Read and write individual files from Spark tasks.

Spark's writers cannot set output file names, and its readers skip empty files and names that
start with ``_`` or ``.``. Image stores need both, so tasks use Arrow's file systems instead.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Staging folder under the root. Files are written here and then moved into place.
INCOMING_FOLDER = "_incoming"
# Folder under an archive's root that holds its file index table.
INDEX_FOLDER = "_index"
REMOTE_THREADS = 16

_CHUNK_BYTES = 4 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems where uploads are atomic and folders need not be created.
_ATOMIC_UPLOADS = ("s3", "gcs")


class ObjectStore:
    """Files under a root URI, addressed by relative path. The root must include a scheme."""

    def __init__(self, root: str):
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:]+):(//[^/]*)?(.*)", root
        ).groups("")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}{quote(path)}"
        self._system, root_path = fs.FileSystem.from_uri(uri)
        self._root = root_path.rstrip("/")
        self._known_folders: set[str] = set()
        # Use a random staging subfolder to reduce directory lock contention between writers.
        self._incoming = f"{INCOMING_FOLDER}/{uuid.uuid4().hex[:2]}"

    def _path(self, key: str) -> str:
        if ".." in key.split("/"):
            raise ValueError(f"{key!r} leads out of its store")
        return f"{self._root}/{key}".rstrip("/")

    def map(self, func: Callable, items: Iterable) -> Iterator:
        """Apply ``func`` to each item, preserving order. Remote stores use a thread pool."""
        if self._system.type_name == "local":
            yield from map(func, items)
            return
        with ThreadPoolExecutor(REMOTE_THREADS) as pool:
            for batch in batched(items, 4 * REMOTE_THREADS):
                yield from pool.map(func, batch)

    def children(self, folder: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(key, is_folder)`` for each direct child of a folder.

        Local folders are listed lazily. For remote folders, Arrow returns the full listing at once.
        """
        if self._system.type_name == "local":
            with os.scandir(self._path(folder)) as entries:
                yield from (
                    (posixpath.join(folder, e.name), e.is_dir()) for e in entries
                )
            return
        for entry in self._system.get_file_info(fs.FileSelector(self._path(folder))):
            yield posixpath.join(
                folder, entry.base_name
            ), entry.type == fs.FileType.Directory

    def info(self, key: str) -> fs.FileInfo:
        """Return the file type, size and modification time of a key, which need not exist."""
        return self._system.get_file_info(self._path(key))

    def mounted_path(self, key: str) -> str | None:
        """Return the local path of a file, or None if the store is remote."""
        return self._path(key) if self._system.type_name == "local" else None

    def open(self, key: str, compression: str | None = None) -> pa.NativeFile:
        """Open a file for sequential reading."""
        return self._system.open_input_stream(self._path(key), compression=compression)

    def read(self, key: str) -> bytes:
        """Return the contents of a file."""
        with self.open(key) as stream:
            return stream.read()

    def chunks(self, key: str) -> Iterator[bytes]:
        """Stream a file in chunks, without loading it all into memory."""
        with self.open(key) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                yield chunk

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Write a file atomically, so readers never see partial output even if the task fails.

        Lazily generated chunks are streamed to a temporary path rather than buffered in full.
        """
        target_path = self._path(key)
        is_bucket = self._system.type_name in _ATOMIC_UPLOADS
        if is_bucket and isinstance(chunks, list):
            self._upload(target_path, chunks)
            return
        staging_path = self._path(f"{self._incoming}/{uuid.uuid4().hex}")
        folders = (
            set()
            if is_bucket
            else set(map(posixpath.dirname, (staging_path, target_path)))
        )
        for folder in folders - self._known_folders:
            self._system.create_dir(folder)
            self._known_folders.add(folder)
        try:
            self._upload(staging_path, chunks)
            self._system.move(staging_path, target_path)
        except BaseException:
            with suppress(OSError):
                self._system.delete_file(staging_path)
            raise

    def _upload(self, path: str, chunks: Iterable[bytes]) -> None:
        with self._system.open_output_stream(
            path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
