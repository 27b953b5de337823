"""Binary files in a shared store that tasks write and read.

Each attempt of a task writes files under names of its own; only the files
that successful tasks report are ever read, so a lost executor or a repeated
task leaves nothing that counts twice.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder (any URI that Arrow opens, or a local path) and the folder's path in it."""
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_new(folder: str, suffix: str, data: bytes) -> str:
    """Write ``data`` to a new file in ``folder`` and return its name."""
    store, path = _open_store(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data)
    return name


def read_file(folder: str, name: str) -> bytes:
    store, path = _open_store(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        return file.read()
