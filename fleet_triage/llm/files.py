"""File systems that every executor reaches, by path or URI."""

from __future__ import annotations

import pyarrow.fs as pafs


def opened(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``path`` (local, HDFS or an object store) and the path within it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)
