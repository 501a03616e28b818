"""Web archives: write pages, normalise whole-file gzip streams, read records back.

Crawlers often compress a whole WARC file as one gzip stream, which can only
be read from its start.  The normaliser inflates such a stream once, rewrites
every record as a gzip member of its own and writes a sidecar index of
offsets next to the archive, so that any record can be read alone.  Payloads
that several records share are kept once; the others become revisit records.

Files are reached through ``pyarrow.fs``, so folders may be any address it
opens (a shared mount, HDFS, object stores).  Names depend only on the
partition, and a file appears under its name when it is complete: a task that
runs again replaces its own file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.files import open_folder

#: Uncompressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 256 * 2**20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@contextmanager
def _new_file(path: str) -> Iterator:
    """A file that appears under its name when the block ends well."""
    store, at = open_folder(path)
    part = f"{at}.{uuid.uuid4().hex}"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, at)


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record."""
    lines = [f"{k}: {v}" for k, v in (headers | {"Content-Length": str(len(block))}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record of an inflated stream."""
    while version := stream.readline():
        if not version.strip():
            continue
        headers = {}
        while line := stream.readline().decode().strip():
            name, _, value = line.partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def write_crawl(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                payload_col: str = "html", level: int = 1) -> DataFrame:
    """Write every row as a response record into whole-file gzip archives under ``folder``.

    Returns (archive, n, id, payload_bytes, payload_digest), n numbering the
    records of an archive from 0.  A null payload is empty, a null address
    becomes ``urn:page:<id>``.
    """
    store, at = open_folder(folder)
    store.create_dir(at)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, u, (p or "").encode()) for b in batches for i, u, p in zip(*(c.to_pylist() for c in b.columns)))
        part, row = 0, next(rows, None)
        while row:
            path, n, size, out = f"{folder}/part-{TaskContext.get().partitionId():06d}-{part:04d}.warc.gz", 0, 0, []
            with _new_file(path) as file, gzip.GzipFile(fileobj=file, mode="wb", compresslevel=level, mtime=0) as packed:
                while row and size < ARCHIVE_BYTES:
                    i, url, payload = row
                    sha1 = hashlib.sha1(payload)
                    packed.write(record({
                        "WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{'' if i is None else i}>",
                        "WARC-Date": date, "WARC-Target-URI": quote(url, safe=";/?:@&=+$,#%[]!'()*~") if url else f"urn:page:{i}",
                        "WARC-Payload-Digest": "sha1:" + base64.b32encode(sha1.digest()).decode(),
                        "Content-Type": "application/http;msgtype=response"}, HTTP + payload))
                    out.append((path, n, i, len(payload), sha1.hexdigest()))
                    n, size, row = n + 1, size + len(payload), next(rows, None)
            part += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    names = ["archive", "n", "id", "payload_bytes", "payload_digest"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return source.withColumn("id", F.col("id").cast("long")).mapInArrow(
        run, "archive string, n long, id long, payload_bytes long, payload_digest string")


def find_revisits(written: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``written`` with ``refers_to``: the largest id of the records with the same payload, null on that one.

    Payloads under ``min_bytes`` are never shared.
    """
    kept = (written.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
            .agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))
    return written.join(kept.select("payload_digest", "kept"), "payload_digest", "left").withColumn(
        "refers_to", F.when(~F.col("kept").eqNullSafe(F.col("id")), F.col("kept"))).drop("kept")


def normalise_archive(source: str, target: str, revisits: dict[int, int], level: int = 6) -> int:
    """Rewrite one archive with a gzip member per record and an index; returns the number of records.

    ``revisits`` maps record numbers to the page id that holds the same payload.
    """
    store, at = open_folder(source)
    offset, n = 0, -1
    with store.open_input_stream(at, compression=None) as packed, _new_file(target) as out, \
            _new_file(target + ".index.jsonl") as index:
        for n, (headers, block) in enumerate(read_records(io.BufferedReader(gzip.GzipFile(fileobj=packed), 2**20))):
            if n in revisits:
                head, _, payload = block.partition(b"\r\n\r\n")
                headers |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{revisits[n]}>",
                            "WARC-Profile": PROFILE, "WARC-Payload-Length": str(len(payload))}
                block = head + b"\r\n\r\n"
            member = gzip.compress(record(headers, block), level, mtime=0)
            out.write(member)
            entry = {"offset": offset, "length": len(member), "type": headers["WARC-Type"], "id": headers["WARC-Record-ID"]}
            index.write(json.dumps(entry).encode() + b"\n")
            offset += len(member)
    return n + 1


def spread(archives: DataFrame) -> DataFrame:
    """Rows dealt by archive over all shuffle partitions.

    The rows are tiny next to the archives they name, so partitions must not
    be merged by the rows' size; a given number prevents it.
    """
    return archives.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "archive")


def normalise(written: DataFrame, folder: str) -> DataFrame:
    """Normalise every archive named in ``written`` (archive, n, refers_to) into ``folder``: (archive, records)."""
    store, at = open_folder(folder)
    store.create_dir(at)

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        target = f"{folder}/{key[0].rsplit('/', 1)[1]}"
        shared = rows[rows["refers_to"].notna()]
        revisits = dict(zip(shared["n"].astype(int), shared["refers_to"].astype(int)))
        return pd.DataFrame({"archive": [target], "records": [normalise_archive(key[0], target, revisits)]})

    return spread(written.select("archive", "n", "refers_to")).groupBy("archive").applyInPandas(
        run, "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of normalised archives, each read through the index by its own offset.

    Returns (record_id, uri, record_type, refers_to, payload_bytes,
    payload_digest); ids are page ids, size and digest are those of the full
    payload, also for revisits.  A payload that does not match its digest is
    an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["archive"].to_pylist()):
            store, at = open_folder(path)
            out = []
            with store.open_input_stream(f"{at}.index.jsonl") as lines, store.open_input_file(at) as file:
                for entry in map(json.loads, io.TextIOWrapper(lines, "utf-8")):
                    file.seek(entry["offset"])
                    member = zlib.decompress(file.read(entry["length"]), 31)
                    headers, block = next(read_records(io.BytesIO(member)))
                    payload = block.partition(b"\r\n\r\n")[2]
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    revisit = headers["WARC-Type"] == "revisit"
                    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{path}: the record at {entry['offset']} does not match its digest")
                    page, other = (headers.get(k, "").removeprefix("<urn:page:").rstrip(">")
                                   for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    out.append((int(page) if page else None, headers["WARC-Target-URI"], headers["WARC-Type"],
                                int(other) if other else None,
                                int(headers["WARC-Payload-Length"]) if revisit else len(payload), digest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    names = ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    return spread(archives.select("archive")).mapInArrow(run, "record_id long, uri string, record_type string, refers_to long, "
                                                      "payload_bytes long, payload_digest string")
