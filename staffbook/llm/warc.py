"""Web archives (WARC): write pages as records, index them, read them back.

Each task writes its pages to one archive of gzip members, one for each record,
and reports where every record lies. These reports are the index: a table of
file, offset, length, URL and digest. Reading starts from the index: the wanted
records are sorted by place, neighbouring byte ranges are joined into one read,
and several tasks share a file.

Pages with equal content are stored once: the response with the largest id
holds the payload, the others are revisits that refer to it. A task that runs
again writes a new file, and only the files that the index names count.

Archives are reached through Arrow's file systems, so the folder may be local,
on HDFS or in an object store.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffbook.workspace import materialize, new_run_dir

#: Payloads under this many bytes are stored with every page.
LEAST_SHARED = 1000
#: Ranges closer than this are read together, up to the largest read.
GAP, LARGEST_READ = 64 * 1024, 8 * 2**20
#: Bytes of archive that one reading task takes.
TASK_BYTES = 32 * 2**20
INDEX = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
_DATE = "1970-01-01T00:00:00Z"


def _file_system(path: str) -> tuple:
    from pyarrow import fs

    local = re.match(r"file:/+", path)
    return (fs.LocalFileSystem(), "/" + path[local.end() :]) if local else fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    return int(record_id[10:-1]) if record_id and record_id[10:-1] else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit without."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": _DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def _packed(data: bytes) -> bytes:
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def parse(data: bytes) -> dict:
    """Headers and payload of one unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"Content-Length: (\d+)", http)
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "record_type": headers["WARC-Type"],
        "refers_to": _page_id(headers.get("WARC-Refers-To")),
        "url": headers["WARC-Target-URI"],
        "payload": payload,
        "payload_bytes": int(stated[1]) if stated else len(payload),
        "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"][5:]).hex(),
    }


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the page that stores the same payload, or null where this one stores it."""
    pages = pages.withColumn("html", F.coalesce("html", F.lit(""))).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    large = pages.where(F.octet_length("html") >= LEAST_SHARED).select("digest", "page_id")
    shared = large.groupBy("digest").agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    other = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("_first")), F.col("_first"))
    return pages.join(shared, "digest", "left").withColumn("refers_to", other).drop("_first")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` under ``folder``; returns the index.

    A null ``html`` is an empty payload. Rows that repeat the id which stores a
    shared payload all store it. Other columns are not archived.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _file_system(folder)
        system.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        out, offset = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                page, other = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                url = url if isinstance(url, str) else None
                packed = _packed(record(page, url, html.encode("utf-8", "replace"), digest, other))
                out = out or system.open_output_stream(f"{base}/{name}", compression=None)
                out.write(packed)
                rows.append((name, offset, len(packed), url, digest, page, "response" if other is None else "revisit"))
                offset += len(packed)
            made = pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
            yield made.astype({"page_id": "Int64"})
        if out:
            out.close()

    columns = with_originals(pages.select("page_id", "url", "html")).select("page_id", "url", "html", "digest", "refers_to")
    return materialize(columns.mapInPandas(run, INDEX), "warc-index")


def _joined_ranges(places: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Groups of records near enough to read at once; ``places`` is sorted by offset."""
    first = 0
    ends = (places["offset"] + places["length"]).to_numpy()
    starts = places["offset"].to_numpy()
    for i in range(1, len(places) + 1):
        if i == len(places) or starts[i] - ends[i - 1] > GAP or ends[i] - starts[first] > LARGEST_READ:
            yield places.iloc[first:i]
            first = i


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists: ids, type, URL, and size and digest of the full payload, with the payload itself.

    The digest of a stored payload is computed from the bytes read; a record
    whose bytes do not match its digest raises an error. Revisits have a null payload.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _file_system(folder)
        for batch in batches:
            for name, places in batch.groupby("file", sort=False):
                with system.open_input_file(f"{base}/{name}") as source:
                    for near in _joined_ranges(places.sort_values("offset")):
                        start = int(near["offset"].iloc[0])
                        data = source.read_at(int(near["offset"].iloc[-1] + near["length"].iloc[-1]) - start, start)
                        rows = [parse(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in zip(near["offset"], near["length"])]
                        for row in rows:
                            if row["record_type"] == "revisit":
                                row["payload"] = None
                            elif hashlib.sha1(row["payload"]).hexdigest() != row["payload_digest"]:
                                raise ValueError(f"{name}: a payload does not match its digest")
                        yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    schema = "page_id long, record_type string, refers_to long, url string, payload binary, payload_bytes long, payload_digest string"
    # The number of tasks follows from the bytes to read; the index rows alone look too small to share out.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    stretch = F.floor(F.col("offset") * 4 / TASK_BYTES)
    return index.select("file", "offset", "length").repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset").mapInPandas(run, schema)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive the pages, read all archives back, and list what each record holds."""
    folder = new_run_dir(pages.sparkSession, "warc")
    records = read_records(write_archives(pages, folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
