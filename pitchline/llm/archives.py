"""Web archives (WARC) with an index that is written first and read first.

Each task writes one archive of compressed records and reports where every record lies. The index of all records is a
table: a reader selects rows of it, sorts them by place and fetches neighbouring records with one read. A payload that
another page already holds is stored once; the other pages only refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.llm.common import stored
from pitchline.session import scratch_path

INDEX = ("id string, url string, digest string, payload_bytes long, record_type string, refers_to string, "
         "archive string, offset long, length long")
RECORD = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"
#: Shorter payloads are always stored, as a reference would take as much room.
SHARED_BYTES = 100
#: Groups of equal pages this far up by size are matched without moving pages; each further one is a small share of all.
LARGE_GROUPS = 1000
#: Records this near to each other are fetched with one read, of at most so many bytes.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
#: Bytes of archive that one task reads, on average.
TASK_BYTES = 1 << 25
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def open_folder(path: str):
    """The file system of a folder and the folder's path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path.removeprefix("file:"))


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record, compressed on its own. Headers without a value are left out."""
    named = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in named.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def page_record(row, date: str) -> bytes:
    """The record of a page. One that refers to another page keeps the head of the reply, not the payload."""
    refers = None if pd.isna(row.refers_to) else f"<urn:page:{row.refers_to}>"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row.payload)}\r\n\r\n"
    printable = None if pd.isna(row.url) else quote(row.url, safe="".join(map(chr, range(33, 127))))
    return record("revisit" if refers else "response", {
        "WARC-Record-ID": f"<urn:page:{'' if pd.isna(row.id) else row.id}>", "WARC-Date": date,
        "WARC-Target-URI": printable, "WARC-Payload-Digest": f"sha256:{row.digest}", "WARC-Refers-To": refers,
        "WARC-Profile": _REVISIT if refers else None, "Content-Type": "application/http;msgtype=response",
    }, head.encode() + (b"" if refers else bytes(row.payload)))


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``id, url, payload`` with ``digest`` and ``refers_to``: the smallest other id with the same payload, if any."""
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    groups = stored(pages.where(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "page-copies")
    large = groups.orderBy(F.desc("n"), "digest").limit(LARGE_GROUPS)
    found = pages.join(F.broadcast(large.select("digest", F.col("first").alias("_large"))), "digest", "left")
    # Pages of large groups are settled; their own ids as keys spread them over all tasks of the second join.
    key = F.when(F.col("_large").isNull(), F.col("digest")).otherwise(F.xxhash64("id", "url").cast("string"))
    found = found.withColumn("_key", key).join(
        groups.select(F.col("digest").alias("_key"), F.col("first").alias("_small")), "_key", "left")
    first = F.coalesce("_large", "_small")
    return found.select("id", "url", "payload", "digest", F.when(~first.eqNullSafe(F.col("id")), first).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (id, url, payload: binary) and return the stored ``INDEX``.

    Of pages with equal payloads of at least ``SHARED_BYTES`` the one with the smallest id is a response and the others
    are revisits that refer to it; rows that repeat that id are responses too. A null payload is empty, a null url or id
    is left out of the record. ``date`` is the time of capture. Archives go to ``folder``, by default below the shared
    checkpoint folder. A task that runs again writes a new archive, and the index names only those of finished tasks.
    """
    spark = pages.sparkSession
    target = folder or scratch_path(spark, "archives")
    names = _names(INDEX)

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = open_folder(target)
        out, offset, name = None, 0, f"{path}/{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(name, compression=None)
                    offset = out.write(record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                                                           "Content-Type": "application/warc-fields"}, b"format: WARC/1.1\r\n"))
                length = out.write(page_record(row, date))
                rows.append((row.id, row.url, row.digest, len(row.payload),
                             "response" if pd.isna(row.refers_to) else "revisit", row.refers_to, name, offset, length))
                offset += length
            yield pd.DataFrame(rows, columns=names)
        if out is not None:
            out.close()

    whole = pages.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    found = with_first_copies(whole)
    return stored(found.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")}).mapInPandas(write, INDEX),
                  "archive-index")


def runs(places: Iterable[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Cut sorted (archive, offset, length) into runs worth a single read."""
    run: list[tuple[str, int, int]] = []
    for archive, offset, length in places:
        if run and (archive != run[0][0] or offset - run[-1][1] - run[-1][2] > GAP_BYTES
                    or offset + length - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append((archive, offset, length))
    if run:
        yield run


def read_records(index: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records that ``index`` (all or selected rows) points to, as ``RECORD`` and, if wanted, ``payload``.

    Digest and length are taken from the payload itself; a revisit has those of the payload it refers to, and a null
    ``payload``. An index row that is repeated gives a repeated record.
    """
    schema = RECORD + (", payload binary" if payload else "")

    def page(data: bytes) -> tuple:
        headers, block = parse(data)
        head, _, body = block.partition(b"\r\n\r\n")
        refers = headers.get("WARC-Refers-To")
        digest, size = hashlib.sha256(body).hexdigest(), len(body)
        if refers:
            digest, size = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(head.rpartition(b": ")[2])
        named = [None if value is None else value[len("<urn:page:"):-1] or None
                 for value in (headers["WARC-Record-ID"], refers)]
        row = (named[0], headers.get("WARC-Target-URI"), headers["WARC-Type"], named[1], digest, size)
        return (*row, None if refers else body) if payload else row

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_folder(folder)
        for batch in batches:
            for run in runs(batch.itertuples(index=False, name=None)):
                (archive, start, _), (_, last, length) = run[0], run[-1]
                with system.open_input_file(archive) as file:
                    data = file.read_at(last + length - start, start)
                yield pd.DataFrame([page(data[at - start:at - start + size]) for _, at, size in run],
                                   columns=_names(schema))

    wanted = index.select("archive", "offset", "length")
    tasks = math.ceil((wanted.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES)
    return (wanted.repartitionByRange(max(1, tasks), "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInPandas(read, schema))
