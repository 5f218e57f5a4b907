"""Web archives in WARC form, written in order and read back.

Pages are range-partitioned and sorted by id. Each range is one task's series of
archive files, rolled by their compressed size; every record is a gzip member of
its own with fresh headers and digests. Files are written under temporary names,
listed in a manifest and renamed once the whole manifest is stored, so that a
repeated task or a broken run leaves no half-written archive under a final name.
The same pages always give the same files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.sharding import balanced_ranges, range_of
from vitrina.llm.tables import read_table, record_batch, stored
from vitrina.session import new_run_dir

RANGE_BYTES = 64 << 20
MAX_FILE_BYTES = 64 << 20
CAPTURED = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = pa.schema([("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()),
                       ("bytes", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64())])
_RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload_digest", pa.string()), ("record_type", pa.string()),
                      ("refers_to", pa.int64()), ("html", pa.string())])


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def _member(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record as a gzip member."""
    head = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response with the payload, or a revisit that names the record holding an equal one."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", CAPTURED), ("WARC-Target-URI", quote(url or "about:blank", safe="!#$%&'()*+,/:;=?@[]~")),
        ("Content-Type", "application/http; msgtype=response"), ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
        ("WARC-Block-Digest", f"sha1:{_digest(block)}")]
    if refers_to is not None:
        headers += [("WARC-Refers-To", _record_id(refers_to)), ("WARC-Profile", _PROFILE)]
    return _member(headers, block)


def _writer(folder: str, max_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        out, entry, part, roll, link = None, {}, None, 0, (None, None)

        def close() -> pa.RecordBatch:
            out.close()
            return record_batch(_MANIFEST, **{k: [v] for k, v in entry.items()})

        for batch in batches:
            columns = [batch.column(x) for x in ("part", "page_id", "url", "refers_to")]
            for i, (new_part, page_id, url, refers_to) in enumerate(zip(*(c.to_pylist() for c in columns))):
                if refers_to is not None:  # stands before the page that it is about
                    link = page_id, refers_to
                    continue
                html = batch.column("html")[i]
                record = page_record(page_id, url, html.as_buffer().to_pybytes() if html.is_valid else b"",
                                     link[1] if link[0] == page_id else None)
                if out and (new_part != part or entry["bytes"] + len(record) > max_bytes):
                    yield close()
                    out = None
                if new_part != part:
                    part, roll = new_part, 0
                if out is None:
                    name = f"pages-{part:06d}-{roll:04d}.warc.gz"
                    entry = {"file": name, "temporary": f".{name}.{uuid.uuid4().hex}", "records": 0, "bytes": 0,
                             "first_id": page_id, "last_id": page_id}
                    out, roll = store.open_output_stream(f"{path}/{entry['temporary']}", compression=None), roll + 1
                    about = _member([("WARC-Type", "warcinfo"), ("WARC-Record-ID", f"<urn:x-file:{name}>"),
                                     ("WARC-Date", CAPTURED), ("WARC-Filename", name),
                                     ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
                    out.write(about)
                    entry["bytes"] = len(about)
                out.write(record)
                entry.update(bytes=entry["bytes"] + len(record), records=entry["records"] + 1, last_id=page_id)
        if out:
            yield close()

    return write


def _commit(folder: str):
    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch.column("file").to_pylist(), batch.column("temporary").to_pylist()):
                # A repeated task finds its file renamed already.
                if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch.drop_columns(["temporary"])

    return rename


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   range_bytes: int = RANGE_BYTES, max_file_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """Write a record for every page below ``folder`` and return the manifest of the files.

    ``pages`` has page_id, url and html; ``folder`` is a URI or absolute path that
    all executors share and must be new. Of pages with equal payloads of at least
    ``min_revisit_bytes`` the smallest page_id is stored, the others refer to it.
    A null html is an empty payload, a null url is written as about:blank. No
    pages give no files.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = stored(pages.select(
        F.col("page_id").cast("long").alias("key"), F.xxhash64("page_id").alias("tie"),
        (F.octet_length(payload) + F.lit(512)).cast("long").alias("weight"), F.unhex(F.sha2(payload, 256)).alias("digest")), "warc")
    size = F.col("weight") - 512
    shared = stored(keys.where(size >= min_revisit_bytes).groupBy("digest")
                    .agg(F.min("key").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc")
    links = (keys.where(size >= min_revisit_bytes).join(shared, "digest").where("key <> refers_to")
             .select(F.col("key").alias("page_id"), "refers_to"))
    total = keys.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    boundaries, _ = balanced_ranges(keys, max(1, -(-total // range_bytes)))
    spark = pages.sparkSession
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    # Links travel as rows of their own, so that the payloads are shuffled only once.
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.lit(None).cast("long").alias("refers_to"))
            .unionByName(links, allowMissingColumns=True)
            .withColumn("part", range_of(boundaries, "page_id", F.xxhash64("page_id"))))
    manifest = stored(
        rows.repartitionById(len(boundaries) + 1, "part")
        .sortWithinPartitions("part", "page_id", F.col("refers_to").asc_nulls_last())
        .mapInArrow(_writer(folder, max_file_bytes),
                    "file string, temporary string, records long, bytes long, first_id long, last_id long"), "warc")
    files = manifest.repartition(max(1, manifest.count()), "file").mapInArrow(
        _commit(folder), "file string, records long, bytes long, first_id long, last_id long")
    files.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(source) -> Iterator[bytes]:
    """The gzip members of an open file, one at a time."""
    data, unpacker, parts = b"", zlib.decompressobj(31), []
    while data or (data := source.read(1 << 20)):
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends inside a record")


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def parse_record(record: bytes, with_html: bool) -> tuple | None:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html) of a page's record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = _fields(head)
    if warc["warc-type"] not in ("response", "revisit"):
        return None
    block = rest[:int(warc["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated, full = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "response"
    if f"sha1:{_digest(block)}" != warc["warc-block-digest"] or full and _digest(payload) != stated:
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    number = lambda name: int(warc[name].strip("<>").rpartition(":")[2]) if name in warc else None
    return (number("warc-record-id"), warc["warc-target-uri"], int(_fields(http)["content-length"]), stated,
            warc["warc-type"], number("warc-refers-to"), payload.decode() if with_html and full else None)


def read_archives(manifest: DataFrame, folder: str, with_html: bool = False) -> DataFrame:
    """The page records of all files in ``manifest``, their digests checked.

    html is filled for responses if ``with_html`` is set.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    for record in _members(source):
                        if row := parse_record(record, with_html):
                            rows.append(row)
                            size += len(record) if with_html else 200
                        if size > 1 << 22:
                            yield record_batch(_RECORDS, **dict(zip(_RECORDS.names, map(list, zip(*rows)))))
                            rows, size = [], 0
                if rows:
                    yield record_batch(_RECORDS, **dict(zip(_RECORDS.names, map(list, zip(*rows)))))

    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, html string")


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder below ``spark.checkpoint.dir`` and list the records read back."""
    out = new_run_dir(spark, "archives")
    return read_archives(write_archives(read_table(spark, folder, "pages"), out), out).drop("url", "html")
