"""Access to files of the shared folder from inside tasks."""

from __future__ import annotations

import re

import pyarrow.fs


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if "://" not in uri and not uri.startswith("file:"):
        uri = f"file://{uri}"
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
