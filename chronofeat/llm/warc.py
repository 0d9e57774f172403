"""Write pages to WARC archives with an index, and read selected records back by byte range.

Each writing task makes one archive of separately compressed records and returns the
index rows of what it wrote: archive, offset, length, URL and digest. Only the index of
tasks that succeeded is stored, so what a lost executor left behind is never read.
Readers sort the index rows they are given by archive and offset, join neighbouring
ranges into one read, and parse the records from it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX = "page_id long, url string, archive string, offset long, length long, digest string"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
#: Ranges with a gap of up to so many bytes are read at once, up to so many bytes at a time.
MAX_GAP, MAX_READ = 64_000, 16_000_000
#: Archive bytes that one task reads at least, if there are cores for it, and about at most.
MIN_TASK, MAX_TASK = 1_000_000, 128_000_000


def _opened(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _record(page_id: int, url: str | None, date: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    body = b"" if refers_to is not None else payload
    clean = re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {clean}"] if clean else []),
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]),
        f"X-Payload-Length: {len(payload)}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload`` of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
        raise ValueError(f"record of page {number('WARC-Record-ID')} doesn't match its digest")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), int(fields["X-Payload-Length"]), digest, fields["WARC-Type"], number("WARC-Refers-To"), body


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives under ``folder`` and return the stored index.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the
    smallest id holds the payload and the others refer to it. A null html is an empty
    payload, a null URL is left out. Rows repeated with one id each get a record; those
    after the first with the id of the holder are responses too. ``folder`` must be new
    and shared by the cluster.
    """
    payload = F.coalesce("html", F.lit(""))
    given = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("sha1"))
    firsts = (
        given.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"), F.max(F.octet_length("html")).alias("size")).where(f"n > 1 and size >= {int(revisit_from)}")
    )
    marked = given.join(firsts.select("sha1", "first"), "sha1", "left").withColumn("refers_to", F.expr("if(first = page_id, null, first)")).drop("first")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        archive, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        files, path = _opened(archive)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        with files.open_output_stream(path, compression=None) as out:
            while batch is not None:
                rows = []
                for page_id, url, html, sha1, refers_to in zip(batch.page_id, batch.url, batch.html, batch.sha1, batch.refers_to, strict=True):
                    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                    raw = gzip.compress(_record(page_id, url, date, html.encode(), digest, None if pd.isna(refers_to) else int(refers_to)), 1, mtime=0)
                    out.write(raw)
                    rows.append((page_id, url, archive, at, len(raw), digest))
                    at += len(raw)
                yield pd.DataFrame(rows, columns=["page_id", "url", "archive", "offset", "length", "digest"])
                batch = next(batches, None)

    marked.select("page_id", "url", "html", "sha1", "refers_to").mapInPandas(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def _ranges(rows: pd.DataFrame) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Neighbouring records joined: archive, first byte, number of bytes, and each record's place within them."""
    archive, start, end, parts = None, 0, 0, []
    for a, offset, length in zip(rows.archive, rows.offset, rows.length, strict=True):
        if parts and (a != archive or offset - end > MAX_GAP or offset + length - start > MAX_READ):
            yield archive, start, end - start, parts
            parts = []
        if not parts:
            archive, start = a, offset
        parts.append((offset - start, length))
        end = offset + length
    if parts:
        yield archive, start, end - start, parts


def read_records(selected: DataFrame, payloads: bool = True) -> DataFrame:
    """The records that the given index rows point to, checked against their digests.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to and
    payload (empty for revisits; null if ``payloads`` is false). No index rows, no records.
    """
    columns = [x.split()[0] for x in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, source = None, None
        for batch in batches:
            for archive, start, length, parts in _ranges(batch):
                if archive != name:
                    if source:
                        source.close()
                    files, path = _opened(archive)
                    name, source = archive, files.open_input_file(path)
                held = source.read_at(length, start)
                rows = pd.DataFrame([parse_record(zlib.decompress(held[a : a + n], 31)) for a, n in parts], columns=columns)
                rows["refers_to"] = rows["refers_to"].astype("Int64")
                yield rows if payloads else rows.assign(payload=None)
        if source:
            source.close()

    places = selected.select("archive", "offset", "length")
    # The index rows are small, but what they point to is not: the number of tasks follows the bytes to read.
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + max(size // MAX_TASK, min(size // MIN_TASK, selected.sparkSession.sparkContext.defaultParallelism))
    by_place = places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return by_place.mapInPandas(read, RECORD)
