"""Shared storage access for Python workers: mounted filesystems, HDFS and object stores."""

import re

from pyarrow.fs import FileSystem


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
