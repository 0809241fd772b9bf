"""Write pages as WARC files, and read WARC files in parallel while tolerating corruption.

Files are uncompressed, or gzipped per record if their names end in ``.gz``. Tasks open them with
PyArrow, so the directory must be on a shared disk, HDFS or an object store that PyArrow supports.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairband.llm.words import limit_arrow_batch_bytes
from fairband.runtime import materialize
from fairband.sinks.files import HadoopPath

FILE_BYTES = 1 << 30
SPLIT_BYTES = 32 << 20
READ_AHEAD_BYTES = 1 << 20
DECOMPRESS_CHUNK_BYTES = 1 << 12
ROWS_PER_BATCH = 1000

GZIP_WBITS = 31
GZIP_MAGIC = b"\x1f\x8b\x08"
WARC_MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
MAX_HEADER_BYTES = 1 << 16
CHECKSUM_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")

INDEX_SCHEMA = "page_id long, file string, offset long, length long"
SEGMENT_SCHEMA = """
    file string, offset long, length long, digest string, intact boolean,
    record_id string, target_uri string, block binary"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to a new directory and return their index.

    Each task writes its own temporary files and renames them, so a retry replaces whole files.
    A null ``html`` becomes an empty record and a null ``url`` becomes ``about:blank``. Duplicate
    rows are kept, and empty input produces an empty directory. ``captured_at`` is in UTC.
    """
    output_path = HadoopPath(pages.sparkSession, output_dir)
    if output_path.exists():
        raise FileExistsError(f"{output_dir} exists already")
    output_path.create()
    limit_arrow_batch_bytes(pages.sparkSession)
    output_uri = output_path.uri()
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve(output_uri)
        rows = (
            row
            for batch in batches
            for row in zip(*(c.to_pylist() for c in batch.columns))
        )
        for file_number, first_row in enumerate(rows):
            file_name = (
                f"pages-{TaskContext.get().partitionId():06d}-{file_number:04d}.warc.gz"
            )
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            index_rows = []
            offset = 0
            with fs.open_output_stream(temp_path, buffer_size=READ_AHEAD_BYTES) as file:
                for page_id, url, html in itertools.chain([first_row], rows):
                    length = file.write(
                        _deflate(build_resource_record(page_id, url, html, date))
                    )
                    index_rows.append((page_id, file_name, offset, length))
                    if (offset := offset + length) >= file_bytes:
                        break
            fs.move(temp_path, f"{path}/{file_name}")
            yield pa.record_batch(list(zip(*index_rows)), schema=schema)

    binary_df = pages.selectExpr("bigint(page_id)", "binary(url)", "binary(html)")
    return materialize(binary_df.mapInArrow(write_partition, INDEX_SCHEMA))


def build_resource_record(
    page_id: int | None, url: bytes | None, html: bytes | None, date: str
) -> bytes:
    """Serialize a page as an uncompressed WARC record with a deterministic record id."""
    block, uri = html or b"", quote(url or b"about:blank", safe="%/:?#[]@!$&'()*+,;=")
    digest = hashlib.sha256(block).hexdigest()
    header_lines = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Block-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header_lines).encode() + BLANK_LINE + block + BLANK_LINE


def scan_warc(
    spark: SparkSession,
    input_dir: str,
    with_blocks: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read every ``.warc`` and ``.warc.gz`` file in a directory as contiguous segments.

    A segment is an ``intact`` record with valid framing and checksums, or the corrupt bytes up to
    the next record. It has a ``file``, ``offset``, ``length`` and the SHA-256 ``digest`` of its
    stored bytes; a record also has a ``record_id``, ``target_uri`` and, if requested, ``block``.
    A task reads one file split, and past its end only to finish the last segment. Apart from the
    blocks it returns, a task uses a few megabytes of memory, regardless of segment length.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    start = explode(sequence(lit(0), col("length") - 1, lit(split_bytes))).alias(
        "start"
    )
    splits_df = materialize(
        reader.load(input_dir).where("length > 0").select("path", start)
    )
    schema = to_arrow_schema(StructType.fromDDL(SEGMENT_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            rows = scan_split(split["path"], split["start"], split_bytes, with_blocks)
            while batch := list(itertools.islice(rows, ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch)), schema=schema)

    return splits_df.repartition(max(splits_df.count(), 1)).mapInArrow(
        scan_partition, SEGMENT_SCHEMA
    )


@dataclass(frozen=True)
class WarcRecord:
    """A valid record: its stored length, header fields keyed by lower-case name, and block."""

    length: int
    fields: dict[str, str]
    block: bytes | None


class RecordScanner:
    """Finds and validates the records in a file, buffering only a sliding window of it."""

    def __init__(self, file: pa.NativeFile, is_compressed: bool):
        self.file = file
        self.size = file.size()
        self.is_compressed = is_compressed
        self.first, self.window = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes at ``offset``, or fewer at the end of the file."""
        if not self.first <= offset <= self.first + len(self.window):
            self.first, self.window = offset, b""
        window_end = self.first + len(self.window)
        if window_end < min(offset + length, self.size):
            # Keep some earlier bytes buffered, since a record is re-read for hashing once validated.
            window_start = max(self.first, offset - READ_AHEAD_BYTES)
            chunk = self.file.read_at(
                min(max(length, READ_AHEAD_BYTES), self.size - window_end), window_end
            )
            self.first, self.window = (
                window_start,
                self.window[window_start - self.first :] + chunk,
            )
        return self.window[offset - self.first : offset - self.first + length]

    def parts(self, offset: int, length: int) -> Iterator[bytes]:
        """Yield a byte range of any length in chunks."""
        for bytes_read in range(0, length, READ_AHEAD_BYTES):
            yield self.read(
                offset + bytes_read, min(READ_AHEAD_BYTES, length - bytes_read)
            )

    def next_start(self, offset: int, stop: int) -> int:
        """Return the first record offset at or after ``offset``, capped at ``stop``."""
        magic = GZIP_MAGIC if self.is_compressed else WARC_MAGIC
        while offset < stop and len(
            chunk := self.read(offset, DECOMPRESS_CHUNK_BYTES)
        ) >= len(magic):
            match_index = chunk.find(magic)
            if match_index >= 0 and self.begins_record(offset + match_index):
                return min(offset + match_index, stop)
            offset += (
                match_index + 1 if match_index >= 0 else len(chunk) - len(magic) + 1
            )
        return stop

    def begins_record(self, offset: int) -> bool:
        """Check for a WARC version line at ``offset``, without validating the rest of the record."""
        prefix = self.read(offset, 1024)
        if self.is_compressed:
            try:
                prefix = zlib.decompressobj(GZIP_WBITS).decompress(prefix, 10)
            except zlib.error:
                return False
        return prefix.startswith((b"WARC/1.0\r\n", b"WARC/1.1\r\n"))

    def record_at(self, offset: int, with_block: bool) -> WarcRecord | None:
        """Return the record at ``offset``, or None if it is corrupt."""
        return (self._compressed if self.is_compressed else self._plain)(
            offset, with_block
        )

    def _plain(self, offset: int, with_block: bool) -> WarcRecord | None:
        length = _parse_header(self.read(offset, MAX_HEADER_BYTES))[2]
        if offset + length > self.size:
            return None
        # A corrupt length can be huge, so check a long record's trailer before reading its block.
        trailer_offset = offset + length - len(BLANK_LINE)
        if (
            length > READ_AHEAD_BYTES
            and self.file.read_at(len(BLANK_LINE), trailer_offset) != BLANK_LINE
        ):
            return None
        validated = _validate_record(self.parts(offset, length), with_block)
        return validated and WarcRecord(length, *validated)

    def _compressed(self, offset: int, with_block: bool) -> WarcRecord | None:
        decompressor, end = zlib.decompressobj(GZIP_WBITS), offset

        def decompress_chunks() -> Iterator[bytes]:
            nonlocal end
            while not decompressor.eof and (
                chunk := self.read(end, DECOMPRESS_CHUNK_BYTES)
            ):
                end += len(chunk)
                yield decompressor.decompress(chunk)

        try:
            validated = _validate_record(decompress_chunks(), with_block)
        except zlib.error:
            return None
        length = end - len(decompressor.unused_data) - offset
        return (
            WarcRecord(length, *validated) if validated and decompressor.eof else None
        )


def scan_split(
    uri: str, start: int, split_bytes: int, with_blocks: bool
) -> Iterator[tuple]:
    """Yield the records that start in a split, along with any corrupt segment after each one."""
    fs, path = _resolve(uri)
    file_name = path.rpartition("/")[2]
    with fs.open_input_file(path) as file:
        scanner = RecordScanner(file, file_name.endswith(".gz"))
        end = min(start + split_bytes, scanner.size)
        offset = scanner.next_start(start, end) if start else 0
        if offset == end:
            return
        while offset < end or (
            offset < scanner.size and not scanner.begins_record(offset)
        ):
            record = scanner.record_at(offset, with_blocks)
            length = (
                record.length
                if record
                else scanner.next_start(offset + 1, scanner.size) - offset
            )
            digest = hashlib.sha256()
            for chunk in scanner.parts(offset, length):
                digest.update(chunk)
            fields, block = (record.fields, record.block) if record else ({}, None)
            identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
            yield file_name, offset, length, digest.hexdigest(), record is not None, *identifiers, block
            offset += length


def _parse_header(content: bytes) -> tuple[dict[str, str], int, int]:
    """Return the header fields, block offset and record length; both numbers are 0 if unknown."""
    header = HEADER_PATTERN.match(content)
    lines = header[1].decode(errors="replace").split("\r\n") if header else []
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if not re.fullmatch(r"[0-9]{1,15}", fields.get("content-length", "")):
        return fields, 0, 0
    return (
        fields,
        header.end(),
        header.end() + int(fields["content-length"]) + len(BLANK_LINE),
    )


def _validate_record(
    chunks: Iterator[bytes], with_block: bool
) -> tuple[dict[str, str], bytes | None] | None:
    """Return a record's fields and optional block, or None if its framing or checksum is invalid."""
    head = b""
    for chunk in chunks:
        head += chunk
        if BLANK_LINE in head or len(head) >= MAX_HEADER_BYTES:
            break
    fields, block_start, length = _parse_header(head)
    if not length:
        return None
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    checksum = hashlib.new(algorithm) if algorithm in CHECKSUM_ALGORITHMS else None
    remaining = int(fields["content-length"])
    block_chunks = []
    trailer = b""
    for chunk in itertools.chain([head[block_start:]], chunks):
        payload = chunk[:remaining]
        trailer = trailer + chunk[remaining:]
        remaining -= len(payload)
        if len(trailer) > len(BLANK_LINE):
            return None
        if checksum:
            checksum.update(payload)
        if with_block:
            block_chunks.append(payload)
    if trailer != BLANK_LINE:
        return None
    if checksum and expected_digest.rstrip("=") not in (
        checksum.hexdigest(),
        _base32(checksum.digest()),
    ):
        return None
    return fields, b"".join(block_chunks) if with_block else None


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def _deflate(record: bytes) -> bytes:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe="/:@"))
