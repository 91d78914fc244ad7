"""Single records of WARC files (ISO 28500), plain or with a gzip member each, as tasks read and write them."""

import io
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_LINE_END = b"\r\n"
_BLANK_LINE = 2 * _LINE_END
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):[ \t]*(.*)\r\n")
_MAX_LINE_BYTES = 16 << 20
_DECOMPRESS_CHUNK_BYTES = 4096


class WarcRecord(NamedTuple):
    """A record's header fields, named in lower case, its block, and the offset in the file after it."""

    fields: dict[str, str]
    block: bytes
    end: int

    def head_and_payload(self) -> tuple[str | None, bytes]:
        """The HTTP header and body of the block; a block of another kind is all payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        head, _, payload = self.block.partition(_BLANK_LINE)
        return head.decode("latin-1"), payload


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a location that is written as Hadoop writes it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """A record with those of the `fields` that are not None. Their values must not hold line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


def _read_plain(stream: BinaryIO, size: int, with_block: bool) -> WarcRecord | None:
    if not re.fullmatch(rb"WARC/1\.\d\r\n", stream.read(len(_PLAIN_MAGIC) + 3)):
        return None
    fields = {}
    while (line := stream.readline(_MAX_LINE_BYTES)) != _LINE_END:
        if field := _FIELD_PATTERN.fullmatch(line):
            name = field[1].decode().lower()
            fields[name] = field[2].decode(errors="replace").rstrip(" \t")
        elif fields and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.decode(errors="replace").strip()
        else:
            return None
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return None
    end = stream.tell() + int(length) + len(_BLANK_LINE)
    if end > size:
        return None
    block = stream.read(int(length)) if with_block else b""
    stream.seek(end - len(_BLANK_LINE))
    return (
        WarcRecord(fields, block, end)
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        else None
    )


class WarcFile:
    """An open WARC file. Its first bytes tell whether it is compressed."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        self._size = size
        self._compressed = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def magic_offsets(self, start: int, stop: int) -> list[int]:
        """The offsets from `start` to `stop` at which a record might begin."""
        magic = _GZIP_MAGIC if self._compressed else _PLAIN_MAGIC
        self._stream.seek(start)
        data = self._stream.read(stop - start + len(magic) - 1)
        return [start + found.start() for found in re.finditer(re.escape(magic), data)]

    def record_at(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """The well-formed record at an offset, if there is one. It may still be part of another's payload."""
        self._stream.seek(offset)
        if not self._compressed:
            return _read_plain(self._stream, self._size, with_block)
        inflater = zlib.decompressobj(_GZIP_WBITS)
        member = io.BytesIO()
        try:
            while not inflater.eof and (
                data := self._stream.read(_DECOMPRESS_CHUNK_BYTES)
            ):
                member.write(inflater.decompress(data))
        except zlib.error:
            return None
        size = member.tell()
        member.seek(0)
        record = _read_plain(member, size, with_block)
        if not (inflater.eof and record and record.end == size):
            return None
        return record._replace(end=self._stream.tell() - len(inflater.unused_data))


@contextmanager
def open_archive(uri: str) -> Iterator[WarcFile]:
    """Open a WARC file for reading at any offset."""
    system, path = resolve_uri(uri)
    with system.open_input_file(path) as file, io.BufferedReader(
        file, 1 << 18
    ) as stream:
        yield WarcFile(stream, file.size())
