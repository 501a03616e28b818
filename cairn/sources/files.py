"""Files of shared storage, opened from inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """(file system, path) of a folder given as a local path or as the URI that Spark uses for it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri.rstrip("/")))
