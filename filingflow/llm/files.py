"""Binary files in storage that all executors reach."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or path, and the path inside it."""
    folder = re.sub(r"^file:/(?!/)", "file:///", folder)
    if "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)
