"""Read and write whole files by object key, on any file system that PyArrow supports."""

import errno
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyarrow import NativeFile, fs

_LOCAL_SCHEME = re.compile(r"^file:(//(?=/))?")
_HADOOP_S3_SCHEME = re.compile(r"^s3[an]://")

# Writes to these stores are atomic, so no rename is needed.
_OBJECT_STORES = ("s3", "gcs")
_MAX_OBJECT_KEY_BYTES = 1024
_FILE_SYSTEMS = ("local", "hdfs")
_MAX_FILE_NAME_BYTES = 255

# File system error codes that indicate an invalid key.
_KEY_ERRORS_BY_ERRNO = {
    errno.ENAMETOOLONG: "KEY_TOO_LONG",
    errno.EEXIST: "KEY_CLASH",
    errno.EISDIR: "KEY_CLASH",
    errno.ENOTDIR: "KEY_CLASH",
}


class InvalidKeyError(ValueError):
    """No file can be stored at this key. The message is `KEY_TOO_LONG`, `KEY_CLASH` (folder conflict) or `NOT_A_PATH`."""


# Non-retryable errors when opening a file.
OPEN_ERRORS = (FileNotFoundError, PermissionError, InvalidKeyError)


class FileEntry(NamedTuple):
    """Metadata for one version of a file. Size and modification time are None for folders."""

    key: str
    size_bytes: int | None
    modified_ns: int | None

    @property
    def is_folder(self) -> bool:
        return self.size_bytes is None


class ObjectFolder:
    """Reads and writes files under `root`. Can be serialized to executors, which must have access to `root`."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        local_path = _LOCAL_SCHEME.sub("", self.root)
        if local_path.startswith("/"):
            self._files = fs.LocalFileSystem()
            self._base = local_path
        else:
            self._files, self._base = fs.FileSystem.from_uri(
                _HADOOP_S3_SCHEME.sub("s3://", self.root)
            )

    def check(self, key: str) -> None:
        """Validate `key` without accessing the store.

        Raise `InvalidKeyError` if it is too long, would escape the root, or would resolve to the same file as another key.
        """
        segments = key.encode().split(b"/")
        if "\0" in key or {b"", b".", b".."} & set(segments):
            raise InvalidKeyError("NOT_A_PATH")
        object_key = f"{self._base}/{key}".partition("/")[2].encode()
        if (
            self._files.type_name in _OBJECT_STORES
            and len(object_key) > _MAX_OBJECT_KEY_BYTES
        ):
            raise InvalidKeyError("KEY_TOO_LONG")
        if (
            self._files.type_name in _FILE_SYSTEMS
            and max(map(len, segments)) > _MAX_FILE_NAME_BYTES
        ):
            raise InvalidKeyError("KEY_TOO_LONG")

    def stat(self, key: str) -> FileEntry | None:
        """Return the metadata of the file at `key`, or None if there is no such file."""
        try:
            with _translate_key_errors():
                info = self._files.get_file_info(self._path(key))
        except InvalidKeyError:
            return None
        return FileEntry(key, info.size, info.mtime_ns) if info.is_file else None

    def exists(self, key: str) -> bool:
        """Return whether a file exists at `key`."""
        return self.stat(key) is not None

    def create(self) -> None:
        """Create the root folder if it does not exist."""
        self._files.create_dir(self._base)

    def has_folder(self, prefix: str = "") -> bool:
        """Return whether the root, or its subfolder `prefix`, exists."""
        return (
            self._files.get_file_info(f"{self._base}/{prefix}".rstrip("/")).type
            == fs.FileType.Directory
        )

    def open(self, key: str) -> NativeFile:
        """Open the file for random-access reads."""
        return self._files.open_input_file(self._path(key))

    def read(self, key: str) -> bytes | None:
        """Return the file's bytes, or None if there is no such file."""
        try:
            file = self.open(key)
        except (FileNotFoundError, InvalidKeyError):
            return None
        except OSError:
            if self.exists(key):
                raise
            return None
        with file:
            return file.read()

    def write(self, key: str, content: bytes | bytearray | Iterable[bytes]) -> None:
        """Atomically write a file at exactly `key`, or raise `InvalidKeyError`. Readers never see a partial file.

        `content` may be an iterable of chunks. If producing a chunk fails, the existing file is left unchanged.
        """
        path = self._path(key)
        if self._files.type_name in _OBJECT_STORES and isinstance(
            content, bytes | bytearray
        ):
            self._put(path, content)
            return
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        with _translate_key_errors():
            try:
                self._put(temp_path, content)
                self._files.move(temp_path, path)
            except Exception:
                if self._files.get_file_info(temp_path).is_file:
                    self._files.delete_file(temp_path)
                raise

    def children(self, prefix: str = "") -> list[str]:
        """List the names directly under the root or its subfolder `prefix`. A missing folder gives an empty list."""
        return sorted(entry.key.rpartition("/")[2] for entry in self.entries(prefix))

    def entries(self, prefix: str = "") -> Iterator[FileEntry]:
        """Yield the file at `prefix`, or the files and folders directly under it, including hidden and empty ones."""
        if file := self.stat(prefix):
            yield file
            return
        parent = prefix.rstrip("/") + "/" if prefix else ""
        for info in self._files.get_file_info(
            fs.FileSelector(f"{self._base}/{parent}"[:-1], allow_not_found=True)
        ):
            if info.is_file:
                yield FileEntry(
                    parent + _decode_file_name(info), info.size, info.mtime_ns
                )
            elif info.type == fs.FileType.Directory:
                yield FileEntry(parent + info.base_name, None, None)

    def bytes_below(self, prefix: str) -> int:
        """Return the total size in bytes of all files under the subfolder `prefix`, recursively."""
        file_infos = self._files.get_file_info(
            fs.FileSelector(self._path(prefix), recursive=True)
        )
        return sum(info.size for info in file_infos if info.is_file)

    def _path(self, key: str) -> str:
        self.check(key)
        return f"{self._base}/{key}"

    def _put(self, path: str, content: bytes | bytearray | Iterable[bytes]) -> None:
        try:
            file = self._files.open_output_stream(path, compression=None)
        except FileNotFoundError:
            self._files.create_dir(path.rpartition("/")[0])
            file = self._files.open_output_stream(path, compression=None)
        with file:
            file.writelines(
                [content] if isinstance(content, bytes | bytearray) else content
            )


def _decode_file_name(info: fs.FileInfo) -> str:
    """Return the file name with invalid UTF-8 bytes escaped, so such a file is listed even though it cannot be opened."""
    try:
        return info.base_name
    except UnicodeDecodeError as error:
        return error.object.decode(errors="backslashreplace")


@contextmanager
def _translate_key_errors() -> Iterator[None]:
    """Convert OS errors caused by an invalid key to `InvalidKeyError`, to distinguish them from retryable errors."""
    try:
        yield
    except OSError as error:
        if error.errno in _KEY_ERRORS_BY_ERRNO:
            raise InvalidKeyError(_KEY_ERRORS_BY_ERRNO[error.errno]) from error
        raise
