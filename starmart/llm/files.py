"""Files that tasks write to and read from shared storage themselves.

A task gives each file a name of its own, so a repeated or speculative attempt never touches the file of another. Only
files that the written manifest lists count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, NativeFile]]:
    """Name and stream of a new file in ``folder``, which may be a path or a URI."""
    name = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = FileSystem.from_uri(name)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as stream:
        yield name, stream


def open_file(name: str) -> NativeFile:
    system, path = FileSystem.from_uri(name)
    return system.open_input_stream(path, compression=None)
