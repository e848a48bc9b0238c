"""Task-level I/O on a single WARC file: write it, scan a byte range, or read records by offset.

Files are either uncompressed or have a `.gz` extension and one gzip member per record. A "frame"
is an uncompressed record or a gzip member.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import numpy as np
from pyarrow import fs

RECORD_END = b"\r\n\r\n"

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD = re.compile(rb"(?:([\w-]+):|[ \t])(.*)\r\n")
_READ_BYTES = 8192


def write_temp_archive(
    uri: str, records: Iterable[bytes], gzip_level: int | None
) -> str:
    """Write an archive to a unique hidden temp file next to `uri` and return its path."""
    filesystem, path = _resolve_uri(uri)
    directory, filename = path.rsplit("/", 1)
    temp_path = f"{directory}/.{filename}.{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            is_plain = gzip_level is None
            stream.write(
                record if is_plain else zlib.compress(record, gzip_level, _GZIP_WINDOW)
            )
    return temp_path


def commit_temp_archive(uri: str, draft: str) -> None:
    """Rename the temp file `draft` to `uri`, unless an earlier attempt already committed it."""
    filesystem, path = _resolve_uri(uri)
    if (
        filesystem.get_file_info(draft).is_file
        or not filesystem.get_file_info(path).is_file
    ):
        filesystem.move(draft, path)


def scan_range(uri: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of complete candidate frames that begin in [start, end)."""
    is_gzip = uri.endswith(".gz")
    magic = _GZIP_MAGIC if is_gzip else _PLAIN_MAGIC
    with _open(uri) as stream:
        file_size = stream.seek(0, io.SEEK_END)
        stream.seek(start)
        content = stream.read(end - start + len(magic) - 1)
        offsets = [
            start + match.start() for match in re.finditer(re.escape(magic), content)
        ]
        ends = [
            (
                _member_end(stream, offset)
                if is_gzip
                else _record_end(stream, offset, file_size)
            )
            for offset in offsets
        ]
    frames = np.array(
        [pair for pair in zip(offsets, ends) if pair[1]], np.int64
    ).reshape(-1, 2)
    return frames[:, 0].copy(), frames[:, 1].copy()


def find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each candidate in a range, return the first offset on its chain not in `offsets`."""
    jump = _next_candidate(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        jump = jump[jump]
    return successors[jump]


def find_reachable_candidates(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> np.ndarray:
    """Return the candidate offsets in a range reachable from `entry`, using pointer jumping."""
    jump = _next_candidate(offsets, successors)
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[jump[reachable]] = True
        jump = jump[jump]
    return offsets[reachable]


def read_records(
    uri: str, offsets: Iterable[int]
) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Yield (offset, headers keyed by lowercase name, block) per record in the given frames."""
    with _open(uri) as stream:
        for offset in offsets:
            stream.seek(offset)
            frame = (
                io.BytesIO(b"".join(_inflate(stream)))
                if uri.endswith(".gz")
                else stream
            )
            while fields := _read_header(frame):
                yield offset, fields, frame.read(int(fields["content-length"]))
                if frame is stream:
                    break
                frame.read(len(RECORD_END))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark URI, which may have an s3a/s3n scheme or unescaped non-ASCII characters."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="%/:@"))


def _open(uri: str) -> BinaryIO:
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 1 << 18)


def _next_candidate(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each candidate's successor index, or its own if the successor is not a candidate."""
    indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indices] == successors, indices, np.arange(len(offsets)))


def _read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the header at the current position; return None if invalid or missing its length."""
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields: dict[str, str] = {}
    name = ""
    while match := _FIELD.fullmatch(line := stream.readline()):
        value = match[2].strip(b" \t").decode(errors="replace")
        if match[1]:
            name = match[1].decode().lower()
            fields[name] = value
        else:
            fields[name] = f"{fields.get(name, '')} {value}"
    has_length = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    return fields if line == b"\r\n" and has_length else None


def _record_end(stream: BinaryIO, offset: int, file_size: int) -> int | None:
    stream.seek(offset)
    if not (fields := _read_header(stream)):
        return None
    stream.seek(min(stream.tell() + int(fields["content-length"]), file_size))
    return stream.tell() if stream.read(len(RECORD_END)) == RECORD_END else None


def _member_end(stream: BinaryIO, offset: int) -> int | None:
    stream.seek(offset)
    prefix = b""
    try:
        for chunk in _inflate(stream):
            prefix += chunk[: len(_PLAIN_MAGIC) - len(prefix)]
    except (zlib.error, EOFError):
        return None
    return stream.tell() if prefix == _PLAIN_MAGIC else None


def _inflate(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the stream positioned just after it."""
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (compressed := stream.read(_READ_BYTES)):
            raise EOFError("the gzip member is cut off")
        yield decompressor.decompress(compressed)
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
