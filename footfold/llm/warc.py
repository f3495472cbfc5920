"""Web archives (WARC): writing pages as records, and a Spark data source that reads them.

Pages are written by Spark's own text writer, one file per task. The reader
plans whole files into partitions, takes equality filters on header columns, and
reads each record's headers before anything else. The payload of a record that
no filter wants, or of any record if payloads are not asked for, is skipped.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition

from footfold.plans.storage import new_table_path, write_partitioned
from footfold.sources.tables import read_table

LINE = "\r\n"
RECORD_END = LINE * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Columns that come from a record's header, and the name of the header.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "content_type": "content-type",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"
PARTITION_BYTES = 128 << 20
BATCH_BYTES, BATCH_ROWS = 8 << 20, 4096
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONV_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(value: Column) -> Column:
    """SHA-1 of a binary value in upper-case base 32: every five hexadecimal digits make four letters."""
    digest = F.sha1(value)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV_32, BASE_32)


def record_name(key: Column) -> Column:
    """URI that names the record of a key."""
    return F.concat(F.lit("<urn:record:"), F.url_encode(F.coalesce(key.cast("string"), F.lit(""))), F.lit(">"))


def key_of(name: Column) -> Column:
    """The key in a record's URI, as text; null if it is empty."""
    return F.nullif(F.url_decode(F.regexp_extract(name, "^<urn:record:(.*)>$", 1)), F.lit(""))


def archive_records(pages: DataFrame, key: str = "page_id", url: str = "url", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """One WARC record per row as text (``value``), without its end.

    Of the rows with equal payloads of at least ``min_bytes`` bytes, that with the
    smallest key is a response with the payload. The others revisit it: they carry
    the digest and the length, not the payload. A null payload is empty. Rows that
    repeat the smallest key are responses too. Line breaks in a URL are
    percent-encoded; a null URL gives no header.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("_key"), F.col(url).cast("string").alias("_url"), body.alias("_body"))
    rows = rows.withColumn("_same", F.when(F.octet_length("_body") >= min_bytes, F.sha2("_body", 256)))
    copies = rows.where("_same is not null").groupBy("_same").agg(F.min("_key").alias("_first"), F.count("*").alias("_n"))
    # Written first, so that Spark knows its size: pages are only shuffled if there are too many copies to broadcast.
    copies = write_partitioned(pages.sparkSession, copies.where("_n > 1").drop("_n"), "copies")
    rows = rows.join(copies, "_same", "left")
    again = F.col("_first").isNotNull() & ~F.col("_key").eqNullSafe(F.col("_first"))
    size = F.octet_length("_body").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size, F.lit(RECORD_END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("_body").cast("string")))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    headers = F.concat_ws(
        LINE,
        F.lit("WARC/1.1"),
        header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_name(F.col("_key"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.replace(F.replace("_url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("_body")))),
        F.when(again, header("WARC-Refers-To", record_name(F.col("_first")))),
        F.when(again, header("WARC-Profile", F.lit(REVISIT_PROFILE))),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
    )
    return rows.select(F.concat(headers, F.lit(RECORD_END), block).alias("value"))


def write_archives(pages: DataFrame, path: str, compression: str = "none", **columns: object) -> None:
    """Write the records of ``pages`` to files in a new folder; options as in ``archive_records``."""
    archive_records(pages, **columns).write.option("lineSep", RECORD_END).option("compression", compression).text(path)


class Files(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to an empty one, by name in lower case; the first of repeated ones counts."""
    found, name = {}, None
    while (line := stream.readline()).strip():
        text = line.decode("utf-8", "replace").rstrip(LINE)
        if text[0] in " \t" and name:  # goes on from the line before
            found[name] += " " + text.strip()
            continue
        name, _, value = text.partition(":")
        name = name.strip().lower()
        found.setdefault(name, value.strip())
    return found


def _number(text: str | None) -> int | None:
    return int(text) if text and text.isascii() and text.isdigit() else None


class ArchiveReader(DataSourceReader):
    """Reads records of the files under a path, headers first."""

    def __init__(self, path: str, with_payload: bool, partition_bytes: int) -> None:
        self.path, self.with_payload, self.partition_bytes = path, with_payload, partition_bytes
        self.wanted: dict[str, set[str | None]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Takes equality and membership of header columns, and leaves all else to Spark."""
        for one in filters:
            name = one.attribute[0] if isinstance(one, (EqualTo, EqualNullSafe, In)) and len(one.attribute) == 1 else None
            if name not in HEADERS:
                yield one
                continue
            values = set(one.value) if isinstance(one, In) else {one.value}
            if not isinstance(one, EqualNullSafe):
                values.discard(None)  # nothing equals null
            self.wanted[name] = self.wanted.get(name, values) & values

    def partitions(self) -> list[Files]:
        """Files in order of size, dealt to partitions of about ``partition_bytes``; a larger file stands alone."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(root)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.path)
        files = [found] if found.type == fs.FileType.File else store.get_file_info(fs.FileSelector(root, recursive=True))
        files = [f for f in files if f.type == fs.FileType.File and f.size and f.base_name[0] not in "._"]
        parts, room = [], 0
        for file in sorted(files, key=lambda f: (-f.size, f.path)):
            if file.size > room:
                parts.append([])
                room = self.partition_bytes
            parts[-1].append(file.path)
            room -= file.size
        return [Files(part) for part in parts or [[]]]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([*((name, pa.string()) for name in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 20) as file:
                stream = gzip.GzipFile(fileobj=file) if file.peek(2)[:2] == b"\x1f\x8b" else file
                for row in self.records(stream, path):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream: io.BufferedIOBase, path: str) -> Iterator[dict[str, object]]:
        """Wanted records of one file; what a record holds beyond its headers is read only if needed."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: a record should start at byte {stream.tell() - len(line)}")
            headers = _headers(stream)
            length = _number(headers.get("content-length"))
            if length is None:
                raise ValueError(f"{path}: a record before byte {stream.tell()} has no length")
            end = stream.tell() + length
            row = {name: headers.get(header) for name, header in HEADERS.items()}
            if all(row[name] in values for name, values in self.wanted.items()):
                http = _headers(stream) if (row["content_type"] or "").startswith("application/http") and length else {}
                left = end - stream.tell()
                row["payload_bytes"] = _number(http.get("content-length")) if row["record_type"] == "revisit" else left
                row["payload"] = stream.read(left) if self.with_payload and row["record_type"] != "revisit" else None
                yield row
            stream.seek(end)


class Archives(DataSource):
    """``spark.read.format("warc")``: one row per record of the archives under a path.

    Options: ``payload`` (``false`` skips all payloads) and ``partition_bytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> ArchiveReader:
        path = self.options["path"]
        local = unquote(path.removeprefix("file:")) if path.startswith("file:") else path
        with_payload = self.options.get("payload", "true").lower() == "true"
        return ArchiveReader("/" + local.lstrip("/") if local.startswith("/") else local, with_payload, int(self.options.get("partition_bytes", PARTITION_BYTES)))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records under ``path``: header columns, ``payload_bytes`` and, if asked for, ``payload``.

    A revisit has no payload of its own; its ``payload_bytes`` is that of the page.
    Files may be compressed by gzip. An empty folder gives an empty table.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(Archives)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def run_page_archives(spark: SparkSession, base: str) -> DataFrame:
    """All pages written to archives and read back: size and digest of each payload, and which record a copy refers to."""
    folder = new_table_path(spark, "archives")
    write_archives(read_table(spark, base, "pages"), folder)
    number = lambda name: key_of(F.col(name)).cast("long")
    responses = read_archives(spark, folder).where("record_type = 'response'")
    revisits = read_archives(spark, folder, payload=False).where("record_type = 'revisit'")
    read = responses.withColumn("_digest", base32_sha1(F.col("payload"))).drop("payload")
    read = read.unionByName(revisits.withColumn("_digest", F.regexp_extract("payload_digest", "^sha1:(.*)$", 1)).drop("payload"))
    return read.select(number("record_id").alias("page_id"), "payload_bytes", F.col("_digest").alias("payload_digest"), "record_type", number("refers_to").alias("refers_to"))
