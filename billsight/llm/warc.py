"""Write web pages to WARC archives and read them back.

Pages are sorted by id into shards with fixed borders. Each shard writes its
records one gzip member each, starts a new file when the compressed size
reaches the limit, and gives the file its final name only when it is whole.
The same pages always make the same files, so a task that runs again
replaces them with their like. A file counts once it is in the manifest.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.llm.staging import small_side, stage
from billsight.session import work_path

_MANIFEST = "file string, shard int, number int, records long, bytes long"
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _record(page: dict, date: str) -> bytes:
    """One record: WARC header, HTTP header and payload, which a revisit leaves out."""
    payload = (page["html"] or "").encode()
    revisit = page["refers_to"] is not None
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or f"urn:page:{page['page_id']}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page["page_id"]} {url} {page["digest"]}')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{page['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["page_id"] is not None:
        lines.append(f"Page-ID: {page['page_id']}")
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Refers-To-Page-ID: {page['refers_to']}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _borders(pages: DataFrame, shards: int, sample: int = 20_000) -> list[float]:
    """Ids that cut the pages into shards of about equal counts.

    They come from about ``sample`` ids chosen by a hash, so they depend on the ids alone.
    """
    step = max(1, pages.count() // sample)
    chosen = pages.where((F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0) & F.col("page_id").isNotNull())
    ids = np.sort(np.array([float(row.page_id) for row in chosen.select("page_id").collect()] or [0.0]))
    inner = sorted(set(ids[np.arange(1, shards) * len(ids) // shards].tolist()))
    return [float("-inf"), *(inner or [0.0]), float("inf")]


def write_archives(
    pages: DataFrame, path: str, shard_bytes: int = 64 << 20, file_bytes: int = 32 << 20, repeat_bytes: int = 100, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write a record per row of page_id, url and html below ``path``, and return the manifest of files.

    Of pages with the same payload of at least ``repeat_bytes`` bytes, the
    smallest page_id is stored and the others are revisits of it. NULL html is
    an empty payload. ``path`` is a folder that all machines share, on a file
    system that pyarrow opens; ``date`` stands in every record. An empty table
    writes no file.
    """
    spark = pages.sparkSession
    text = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha2(text.cast("binary"), 256)).withColumn("size", F.octet_length(text))
    same = pages.where(F.col("size") >= repeat_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    same = small_side(stage(same.where(F.col("n") > 1).select("digest", "first"), "same_payload"))
    total = pages.agg(F.sum("size")).head()[0] or 0
    borders = _borders(pages, 1 + total // shard_bytes)
    placed = Bucketizer(splits=borders, inputCol="_id", outputCol="_shard").transform(
        pages.join(same, "digest", "left")
        .withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first")))
        .withColumn("_id", F.coalesce(F.col("page_id").cast("double"), F.lit(0.0)))
    )
    placed = placed.withColumn("shard", F.col("_shard").cast("int")).select("shard", "page_id", "url", "html", "digest", "refers_to")
    sorted_pages = placed.repartitionById(len(borders) - 1, F.col("shard")).sortWithinPartitions("page_id", "digest", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _opened(path)
        out, made = None, []

        def close() -> None:
            out.close()
            system.move(f"{folder}/{made[-1]['part']}", f"{folder}/{made[-1]['file']}")

        for batch in batches:
            for row in range(batch.num_rows):
                page = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                if out is None or made[-1]["bytes"] >= file_bytes:
                    if out is not None:
                        close()
                    name = f"pages-{page['shard']:06d}-{len(made):06d}.warc.gz"
                    made.append({"file": name, "part": f".{name}.{uuid.uuid4().hex}", "shard": page["shard"], "number": len(made), "records": 0, "bytes": 0})
                    out = system.open_output_stream(f"{folder}/{made[-1]['part']}", compression=None)
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(_record(page, date)) + packer.flush()
                out.write(member)
                made[-1]["records"] += 1
                made[-1]["bytes"] += len(member)
        if out is not None:
            close()
            columns = {name: [f[name] for f in made] for name in ("file", "shard", "number", "records", "bytes")}
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], names=list(columns))

    system, folder = _opened(path)
    system.create_dir(folder, recursive=True)
    sorted_pages.mapInArrow(write, _MANIFEST).write.parquet(f"{path}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files in the manifest, with each payload's digest computed from what was read.

    A revisit has no payload; its size and digest are those of its headers.
    """
    files = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest").select("file")

    def records(name: str) -> Iterator[tuple]:
        system, folder = _opened(path)
        with system.open_input_stream(f"{folder}/{name}", compression=None) as stream, gzip.GzipFile(fileobj=stream) as archive:
            while archive.readline():
                header = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(archive.readline, b"\r\n"))
                http, _, payload = archive.read(int(header["Content-Length"])).partition(b"\r\n\r\n")
                archive.read(4)
                kind, number, first = header["WARC-Type"], header.get("Page-ID"), header.get("Refers-To-Page-ID")
                known = (int(re.search(rb"Content-Length: (\d+)", http)[1]), header["WARC-Payload-Digest"].removeprefix("sha256:"))
                size, digest = known if kind == "revisit" else (len(payload), hashlib.sha256(payload).hexdigest())
                if (size, digest) != known:
                    raise ValueError(f"{name}: page {number} doesn't match its digest")
                yield (
                    number and int(number), header["WARC-Target-URI"], kind, first and int(first), size, digest,
                    None if kind == "revisit" else payload,
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, held = [], 0
                for record in records(name):
                    rows.append(record)
                    held += record[4]
                    if held > 8 << 20 or len(rows) == 2000:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, _RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each page's record holds."""
    path = work_path(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
