"""Small helpers for folder paths given as local paths or URIs."""

from __future__ import annotations

import re

# Scheme and authority of a URI ("file:", "hdfs://namenode:8020", "s3a://bucket").
SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def path_part(folder: str) -> str:
    """The path of a folder without scheme and authority, and without a trailing slash."""
    return re.sub(SCHEME, "", folder).rstrip("/")


def open_folder(folder: str):
    """Arrow's file system of a folder (local, HDFS or object store) and the folder's path in it."""
    from pyarrow import fs as pafs

    return pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + path_part(folder))


def folder_exists(folder: str) -> bool:
    """Whether a folder exists, through Arrow's file system layer (local, HDFS or object store)."""
    from pyarrow import fs as pafs

    filesystem, path = open_folder(folder)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def file_url(folder: str) -> str:
    """A ``file://`` URL for a local folder given as a path or a ``file:`` URI."""
    return "file://" + path_part(folder)
