"""Write multi-member gzip files, read them by byte range, and format and parse WARC 1.1 records."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Mapping
from contextlib import AbstractContextManager
from urllib.parse import quote

from pyarrow import fs

_GZIP_WBITS = 31


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as used by web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``headers`` whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a single WARC record into its headers and content block."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or len(body) != int(headers["Content-Length"]) + 4
    ):
        raise ValueError("the range does not hold exactly one WARC record")
    return headers, body[:-4]


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


class MemberWriter(AbstractContextManager):
    """Writes gzip members to a hidden temporary file, which is renamed on success.

    Each task attempt uses a unique file name, so a retry never overwrites a file whose offsets
    have already been recorded.
    """

    def __init__(self, folder: str, suffix: str):
        self.name = uuid.uuid4().hex + suffix
        self.size = 0
        self._files, self._folder = _resolve_filesystem(folder)
        self._files.create_dir(self._folder)
        self._hidden = f"{self._folder}/.{self.name}"
        self._stream = self._files.open_output_stream(
            self._hidden, None, buffer_size=2**20
        )

    def append(self, content: bytes) -> dict:
        """Append a gzip member and return its ``file``, ``offset`` and ``length``."""
        member = zlib.compress(content, wbits=_GZIP_WBITS)
        self._stream.write(member)
        self.size += len(member)
        return {
            "file": self.name,
            "offset": self.size - len(member),
            "length": len(member),
        }

    def __exit__(self, exc_type, *_) -> None:
        self._stream.close()
        if exc_type:
            self._files.delete_file(self._hidden)
        else:
            self._files.move(self._hidden, f"{self._folder}/{self.name}")


class MemberReader(AbstractContextManager):
    """Reads individual gzip members from files in a folder, keeping the last file open."""

    def __init__(self, folder: str):
        self._files, self._folder = _resolve_filesystem(folder)
        self._name = self._stream = None

    def read(self, file: str, offset: int, length: int) -> bytes:
        if file != self._name:
            self.__exit__()
            self._name, self._stream = file, self._files.open_input_file(
                f"{self._folder}/{file}"
            )
        return zlib.decompress(self._stream.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *_) -> None:
        if self._stream:
            self._stream.close()
