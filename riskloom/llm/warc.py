"""Write pages to WARC 1.1 archives and read records through an index.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and digest. Readers filter
the index and fetch only the matching byte ranges, coalescing nearby records into one read. No archive is scanned.

Tasks access archives through pyarrow, which supports mounted filesystems, HDFS, S3, GCS and Azure. Each file is
renamed to a content-addressed name only once complete, and Spark commits the index. A failed or re-executed task
can therefore leave an orphan file, but never an incorrect or duplicate record in the index.
"""

import base64
import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import map_rows
from riskloom.llm.keys import left_join_skewed
from riskloom.session import planned_parallelism
from riskloom.sources.files import StoragePath
from riskloom.workspace import materialize

RESPONSE, REVISIT = "response", "revisit"
FILE_BYTES = 256 * 1024 * 1024
GAP_BYTES = 64 * 1024
READ_BYTES = 4 * 1024 * 1024

_METADATA_SCHEMA = "page_id bigint, url string, payload_digest string, record_type string, record_id string, refers_to string"
INDEX_SCHEMA = f"{_METADATA_SCHEMA}, file string, offset bigint, length bigint"
RECORD_SCHEMA = f"{_METADATA_SCHEMA}, payload binary"

# WARC format constants.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_PLACEHOLDER_URL = "about:blank"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP_WBITS
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple[tuple, bytes]:
    """Build the index entry and gzipped WARC record for a page."""
    digest = _digest(payload)
    is_revisit = original is not None and (original["page_id"], original["url"]) != (
        page_id,
        url,
    )
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            date, original["page_id"], original["url"], digest
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    entry = (
        page_id,
        url,
        digest,
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
    )
    return entry, _build_gzip_member(
        fields, http_header + _BLANK_LINE + (b"" if is_revisit else payload)
    )


def _write_files(
    uri: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    fs, directory = _resolve_filesystem(uri)
    records = (_build_page_record(date, *row) for row in rows)
    partition_id = TaskContext.get().partitionId()
    for file_number, first_record in enumerate(records):
        fs.create_dir(directory)
        temp_path, hasher, entries = (
            f"{directory}/_attempt-{uuid.uuid4().hex}",
            hashlib.sha256(),
            [],
        )
        warcinfo_fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(uri, date, partition_id, file_number),
            "WARC-Date": date,
        }
        warcinfo_fields["Content-Type"] = "application/warc-fields"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=READ_BYTES
        ) as stream:
            hasher.update(
                warcinfo := _build_gzip_member(
                    warcinfo_fields,
                    b"software: riskloom\r\nformat: WARC File Format 1.1\r\n",
                )
            )
            offset = stream.write(warcinfo)
            for entry, member in itertools.chain([first_record], records):
                entries.append((entry, offset, len(member)))
                hasher.update(member)
                offset += stream.write(member)
                if offset >= file_bytes:
                    break
        filename = f"pages-{partition_id:05}-{hasher.hexdigest()[:24]}.warc.gz"
        fs.move(temp_path, f"{directory}/{filename}")
        yield from (
            (*entry, filename, start, length) for entry, start, length in entries
        )


def coalesce_ranges(
    entries: Iterable[tuple], gap_bytes: int, read_bytes: int
) -> Iterator[list[tuple]]:
    """Group sorted (file, offset, length, ...) entries into batches that can each be fetched in one range read."""
    batch = []
    for entry in entries:
        file, offset, length = entry[:3]
        if batch:
            gap = offset - (batch[-1][1] + batch[-1][2])
            if (
                file != batch[0][0]
                or not 0 <= gap <= gap_bytes
                or offset + length - batch[0][1] > read_bytes
            ):
                yield batch
                batch = []
        batch.append(entry)
    if batch:
        yield batch


def _parse_record(member: memoryview, url: str | None, expected_digest: str) -> tuple:
    header, _, body = zlib.decompress(member, wbits=_GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if record_type == RESPONSE
        else None
    )
    if digest != expected_digest or (
        payload is not None and _digest(payload) != digest
    ):
        raise ValueError("The payload does not have the digest that the index gives.")
    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
    return (
        page_id,
        url,
        digest,
        record_type,
        fields["WARC-Record-ID"],
        fields.get("WARC-Refers-To"),
        payload,
    )


def _read_ranges(uri: str, gap_bytes: int, entries: Iterator[tuple]) -> Iterator[tuple]:
    fs, directory = _resolve_filesystem(uri)
    for file, batches in itertools.groupby(
        coalesce_ranges(entries, gap_bytes, READ_BYTES), lambda batch: batch[0][0]
    ):
        with fs.open_input_file(f"{directory}/{file}") as archive:
            for batch in batches:
                start = batch[0][1]
                buffer = memoryview(
                    archive.read_at(batch[-1][1] + batch[-1][2] - start, start)
                )
                for _, offset, length, url, digest in batch:
                    try:
                        yield _parse_record(
                            buffer[offset - start : offset - start + length],
                            url,
                            digest,
                        )
                    except (zlib.error, KeyError, ValueError) as error:
                        raise OSError(
                            f"The record at byte {offset} of {file} is damaged."
                        ) from error


class WarcArchive:
    """A directory of WARC files and their index, on storage shared by all executors."""

    def __init__(self, spark: SparkSession, directory: str):
        self.spark = spark
        self._folder = StoragePath(spark, directory)

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = FILE_BYTES,
    ) -> None:
        """Write one record per row, with its UTF-8 ``html`` as the payload. Fails if the index already exists.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
        (``page_id``, ``url``) becomes the response record and the others become revisit records that refer to it.
        Nulls sort first, and null html is treated as empty. Duplicate rows produce duplicate records.

        In record headers, spaces, control characters and non-ASCII characters in the URL are percent-encoded, and
        a missing URL becomes 'about:blank'. The index keeps the original URL.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
        rows = pages.select(
            F.col("page_id").cast("bigint"),
            F.make_valid_utf8("url").alias("url"),
            payload,
        )
        # Compare payloads by SHA-256, because the SHA-1 digest used by WARC is vulnerable to collision attacks.
        rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
        originals = (
            rows.filter(F.octet_length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("pages"),
            )
            .filter("pages > 1")
        )
        rows = left_join_skewed(
            rows,
            materialize(originals.drop("pages"), "revisited"),
            "content",
            "page_id",
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write_files = partial(
            _write_files, (self._folder / "records").uri(), date, file_bytes
        )
        index = map_rows(
            rows.select("page_id", "url", "payload", "original"),
            write_files,
            INDEX_SCHEMA,
        )
        index.write.parquet(str(self._folder / "index"))

    def index(self) -> DataFrame:
        """Return one ``INDEX_SCHEMA`` row per record. A revisit's ``refers_to`` is its response's ``record_id``."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(str(self._folder / "index"))

    def read(self, index_rows: DataFrame, gap_bytes: int = GAP_BYTES) -> DataFrame:
        """Read the records for the given index rows as ``RECORD_SCHEMA``. Revisit records have a null payload.

        Records at most ``gap_bytes`` apart are fetched together, and large files are split across tasks. A corrupt
        record or digest mismatch fails the job.
        """
        entries = (
            index_rows.select("file", "offset", "length", "url", "payload_digest")
            .repartitionByRange(planned_parallelism(self.spark), "file", "offset")
            .sortWithinPartitions("file", "offset")
        )
        return map_rows(
            entries,
            partial(_read_ranges, (self._folder / "records").uri(), gap_bytes),
            RECORD_SCHEMA,
        )

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for the given index rows. Each response is read only once."""
        requested_pages = index_rows.select(
            "page_id", "url", F.coalesce("refers_to", "record_id").alias("record_id")
        )
        responses = (
            self.index()
            .join(requested_pages.select("record_id").distinct(), "record_id")
            .dropDuplicates(["record_id"])
        )
        payloads = self.read(responses).select(
            "record_id", F.col("payload").cast("string").alias("html")
        )
        return left_join_skewed(
            requested_pages, materialize(payloads, "payloads"), "record_id", "page_id"
        ).drop("record_id")
