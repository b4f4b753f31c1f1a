"""Write web pages to WARC files and read records back, tolerating corrupt files.

Tasks stream files through Arrow, which supports local paths, HDFS, S3, GCS and Azure storage,
including their Hadoop URI schemes. A task parses one record at a time, and does not buffer the
content block when only digests are needed.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime
from itertools import batched, chain
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpanel.llm.tasks import Columns, map_batches
from fleetpanel.operators.partitioning import repartition_by
from fleetpanel.sources import files

# Magic bytes of a gzip member and of an uncompressed record, and the record terminator.
_GZIP = b"\x1f\x8b\x08"
_PLAIN = b"WARC/1."
_END = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_MAX_HEADER_LINES = 256


class Record(NamedTuple):
    """A byte range of a WARC file. Corrupt ranges have only an offset, a length and a digest.

    The digest covers the uncompressed content of a valid record, or a corrupt range's raw bytes.
    """

    offset: int
    length: int
    sha256: str
    intact: bool
    record_id: str | None = None
    url: str | None = None
    block: bytes | None = None


class _GzipMember(io.RawIOBase):
    """A stream that decompresses one gzip member. At EOF, the file is positioned just after it."""

    def __init__(self, file: BinaryIO):
        self.file = file
        self.inflater = zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(4096)
            if not compressed:
                raise zlib.error("The member is cut off")
            content = self.inflater.decompress(compressed, len(buffer))
            self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
        buffer[: len(content)] = content
        return len(content)


def _parse_record(
    stream: BinaryIO, keep_block: bool
) -> tuple[str, dict[str, str], bytes | None]:
    """Return the next record's digest, header fields and block. Raise ``ValueError`` if invalid."""
    lines = [stream.readline(16)]
    while lines[-1] != b"\r\n":
        if (
            not lines[0].startswith(_PLAIN)
            or not lines[-1]
            or len(lines) > _MAX_HEADER_LINES
        ):
            raise ValueError("No WARC header")
        lines.append(stream.readline(_READ_BYTES))
    header = b"".join(lines)
    pairs = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    can_verify = algorithm in ("md5", "sha1", "sha256", "sha512")
    record_hash = hashlib.sha256(header)
    block_hash = hashlib.new(algorithm if can_verify else "sha1")
    remaining = int(fields.get("content-length", ""))
    chunks = []
    while remaining > 0 and (chunk := stream.read(min(remaining, _READ_BYTES))):
        remaining -= len(chunk)
        record_hash.update(chunk)
        block_hash.update(chunk)
        if keep_block:
            chunks.append(chunk)
    if remaining or stream.read(len(_END)) != _END:
        raise ValueError("The block does not end where the header says")
    encoded_digests = block_hash.hexdigest(), b32encode(
        block_hash.digest()
    ).decode().lower().rstrip("=")
    if can_verify and expected_digest.rstrip("=") not in encoded_digests:
        raise ValueError("The block does not have the digest that the header states")
    return record_hash.hexdigest(), fields, b"".join(chunks) if keep_block else None


def _read_record_at(file: BinaryIO, offset: int, keep_block: bool) -> Record | None:
    file.seek(offset)
    is_compressed = file.read(len(_GZIP)) == _GZIP
    file.seek(offset)
    stream = io.BufferedReader(_GzipMember(file)) if is_compressed else file
    try:
        digest, fields, block = _parse_record(stream, keep_block)
        if is_compressed and stream.read(1):
            return None
    except (ValueError, zlib.error):
        return None
    identifiers = fields.get("warc-record-id"), fields.get("warc-target-uri")
    return Record(offset, file.tell() - offset, digest, True, *identifiers, block)


def _read_corrupt_range(file: BinaryIO, offset: int, file_size: int) -> Record:
    """Return the byte range from ``offset`` to the next valid record or the end of the file."""
    magic_pattern = re.compile(_GZIP + b"|" + re.escape(_PLAIN))
    digest = hashlib.sha256()
    end = offset
    while end < file_size and not _read_record_at(file, end, keep_block=False):
        file.seek(end)
        window = file.read(_READ_BYTES + len(_PLAIN))
        match = magic_pattern.search(window, 1)
        skipped = window[: match.start() if match else _READ_BYTES]
        digest.update(skipped)
        end += len(skipped)
    return Record(offset, end - offset, digest.hexdigest(), False)


def scan_records(file: BinaryIO, keep_blocks: bool = True) -> Iterator[Record]:
    """Yield the records and corrupt ranges of an uncompressed or per-record gzipped WARC file."""
    offset, file_size = 0, file.seek(0, io.SEEK_END)
    while offset < file_size:
        record = _read_record_at(file, offset, keep_blocks) or _read_corrupt_range(
            file, offset, file_size
        )
        offset += record.length
        yield record


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the ``uri`` and relative path (``file``) of every WARC file under ``input_dir``."""
    files_df = spark.read.load(
        input_dir, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.warc*"
    )
    depth = files.qualify_path(spark, input_dir).rstrip("/").count("/") + 1
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"),
        F.regexp_replace("_metadata.file_path", f"^([^/]*/){{{depth}}}", "").alias(
            "file"
        ),
    )


def read_records(
    spark: SparkSession, input_dir: str, keep_blocks: bool = True
) -> DataFrame:
    """Read each record or corrupt range under ``input_dir`` as ``file`` plus `Record` fields."""

    def scan_files(file_batch: pa.RecordBatch) -> Iterator[Columns]:
        for row in file_batch.to_pylist():
            fs, path = files.resolve_arrow_path(row["uri"])
            with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
                for records in batched(
                    scan_records(file, keep_blocks), 64 if keep_blocks else 4096
                ):
                    yield [unquote(row["file"])] * len(records), *map(
                        list, zip(*records)
                    )

    return map_batches(
        repartition_by(list_files(spark, input_dir), ["file"]),
        scan_files,
        "file string, offset bigint, length bigint, sha256 string, intact boolean,"
        " record_id string, url string, block binary",
    )


def build_resource_record(
    url: str, block: bytes, date: datetime, id_seed: str
) -> bytes:
    """Build an uncompressed record fetched at ``date`` (UTC), deriving its id from ``id_seed``."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {id_seed}').urn}>",
        "WARC-Date": f"{date:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20]", lambda match: f"%{ord(match[0]):02X}", url
        ),
        "WARC-Block-Digest": f"sha1:{b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "".join(f"{field}: {value}\r\n" for field, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _END


def write_archive(
    pages_df: DataFrame,
    output_dir: str,
    date: datetime,
    target_file_bytes: int = 1 << 30,
) -> int:
    """Write ``url`` and ``html`` as gzipped records to a new directory and return the record count.

    Null URLs are written as ``about:blank`` and null pages as empty. Pages are neither truncated
    nor deduplicated. Output is deterministic per partition and files are moved into place only
    when complete, so task retries are idempotent. Other columns are ignored.
    """
    spark = pages_df.sparkSession
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    output_uri = files.qualify_path(spark, output_dir)
    schema = StructType.fromDDL("n_records bigint")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = files.resolve_arrow_path(output_uri)
        prefix = f"part-{TaskContext.get().partitionId():05d}"
        rows = (row for batch in batches for row in zip(batch["url"], batch["html"]))
        members = (
            gzip.compress(
                build_resource_record(url.as_py(), html.as_py(), date, f"{prefix} {i}"),
                6,
                mtime=0,
            )
            for i, (url, html) in enumerate(rows)
        )
        for file_index, first_member in enumerate(members):
            fs.create_dir(path)
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            n_records = 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    n_records += 1
                    if file.tell() >= target_file_bytes:
                        break
            fs.move(temp_path, f"{path}/{prefix}-{file_index:05d}.warc.gz")
            yield pa.record_batch([[n_records]], to_arrow_schema(schema))

    cleaned_df = pages_df.select(
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    )
    counts_df = cleaned_df.sortWithinPartitions("url", "html").mapInArrow(
        write_partition, schema
    )
    n_records = counts_df.agg(F.sum("n_records")).first()[0] or 0
    files.create_text(spark, f"{output_dir}/_SUCCESS", "")
    return n_records
