"""Binary files that tasks write, or read in part, through PyArrow's file systems."""

import re

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop and PyArrow have different names for the same store.
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def create_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None)


def read_range(uri: str, offset: int, n_bytes: int) -> bytes:
    file_system, path = _resolve_filesystem(uri)
    with file_system.open_input_file(path) as file:
        content = file.read_at(n_bytes, offset)
    if len(content) < n_bytes:
        raise EOFError(f"{uri} ends before byte {offset + n_bytes}")
    return content
