"""Files that tasks write to and read from the cluster's shared folders."""

from __future__ import annotations

from pyarrow import fs


def store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` (or an absolute path) and the path in it."""
    return fs.FileSystem.from_uri(uri)


def write_bytes(uri: str, *parts: bytes) -> None:
    files, path = store(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    with files.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def read_bytes(uri: str) -> bytes:
    files, path = store(uri)
    with files.open_input_stream(path, compression=None) as found:
        return found.read()
