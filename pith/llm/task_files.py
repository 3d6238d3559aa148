"""Binary files that tasks read and write themselves, on any file system that PyArrow knows."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 1 << 20


@contextmanager
def published(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name, and give it its own only when it is complete.

    A lost task therefore leaves nothing that a reader would see, and its retry can start afresh.
    """
    system, path = FileSystem.from_uri(uri)
    folder, name = posixpath.split(path)
    system.create_dir(folder)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(draft, path)


def opened(uri: str) -> pa.NativeFile:
    """Open a file for reading from any offset."""
    system, path = FileSystem.from_uri(uri)
    return system.open_input_file(path)
