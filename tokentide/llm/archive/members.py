"""Multi-member gzip files, which tasks write in a single pass and read by byte range.

Tasks access the files through PyArrow, so they may be on HDFS, an object store or a shared mount.
"""

import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import lru_cache
from uuid import uuid4

from pyarrow import NativeFile

from tokentide.sources.task_storage import resolve_filesystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4


class GzipMemberWriter(ExitStack):
    """Appends gzip members to a new file. The file and its directory are created on the first append.

    Each task attempt writes its own file. Only the attempt that Spark accepts reports its byte ranges,
    so orphan files from a lost executor are never referenced.
    """

    def __init__(self, folder_uri: str, suffix: str):
        super().__init__()
        self.name = f"{uuid4().hex}{suffix}"
        self._folder_uri = folder_uri
        self._stream = None
        self._size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Write ``content`` as a new gzip member and return its offset and compressed length."""
        if self._stream is None:
            fs, directory = resolve_filesystem(self._folder_uri)
            fs.create_dir(directory)
            self._stream = self.enter_context(
                fs.open_output_stream(f"{directory}/{self.name}", None, 1 << 20)
            )
        length = self._stream.write(
            zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        self._size += length
        return self._size - length, length


@contextmanager
def member_reader(folder_uri: str) -> Iterator[Callable[[str, int, int], bytes]]:
    """Yield a function that decompresses a member given its file name, offset and length. One file is open at a time."""
    fs, directory = resolve_filesystem(folder_uri)
    with ExitStack() as stack:

        @lru_cache(maxsize=1)
        def open_file(name: str) -> NativeFile:
            stack.close()
            return stack.enter_context(fs.open_input_file(f"{directory}/{name}"))

        yield lambda name, offset, length: zlib.decompress(
            open_file(name).read_at(length, offset), _GZIP_WBITS
        )
