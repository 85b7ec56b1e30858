"""Web archives: records written by many tasks, and read back from any byte range."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.session import ensure_checkpoint_dir

SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 18

_MAGIC = b"\x1f\x8b\x08"
_LINE = b"\r\n"
_DATE = "2000-01-01T00:00:00Z"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    clean = {k: " ".join(str(v).split()) for k, v in fields.items() if v is not None}
    return _LINE.join([first.encode(), *(f"{k}: {v}".encode("utf-8", "surrogatepass") for k, v in clean.items())]) + 2 * _LINE


def record(page_id: int | str | None, url: str | None, payload: bytes, refers_to: int | str | None) -> bytes:
    """One compressed record: a response, or a revisit whose block keeps only the HTTP headers.

    A page without an id gets a random record id.
    """
    revisit = refers_to is not None
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(_headers("WARC/1.1", fields) + block + 2 * _LINE) + packer.flush()


def _writer(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Writes one archive a task, under a name that no other attempt uses, and reports it."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        path, size, out = f"{root}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, url, html, first in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                out = out or store.open_output_stream(path, compression=None)
                payload = html.encode("utf-8", "surrogatepass") if isinstance(html, str) else b""
                size += out.write(record(None if pd.isna(page) else page, url, payload, None if pd.isna(first) else first))
        if out:
            out.close()
            yield pd.DataFrame({"path": [path], "bytes": [size]})

    return write


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives below ``folder`` and return their ``path`` and ``bytes``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    id is stored as a response and the others as revisits of it.  A missing payload is
    empty.  Pages without an id are read back without one.  ``folder`` is a URI that every executor
    can write to.  The returned table is stored, so it names exactly the archives of the tasks
    that counted; a lost task leaves at most a file that nothing names.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    latest = pages.groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    refers = F.when(~F.col("last").eqNullSafe(F.col("page_id")) & (F.octet_length("html") >= least_bytes), F.col("last"))
    ids = F.col("page_id").cast("string").alias("page_id"), refers.cast("string").alias("refers_to")  # pandas rounds large numbers beside nulls
    rows = pages.join(latest, "digest", "left").select("url", "html", *ids)
    return rows.mapInPandas(_writer(folder), "path string, bytes long").checkpoint()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page_number(urn: str | None) -> int | None:
    return int(urn.strip("<>").rpartition(":")[2]) if urn and urn.startswith("<urn:page:") else None


def _parse(data: bytes) -> tuple:
    """The row of one uncompressed record."""
    head, _, rest = data.partition(2 * _LINE)
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(2 * _LINE)
    revisit = fields["warc-type"] == "revisit"
    return (
        _page_number(fields["warc-record-id"]),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        _page_number(fields.get("warc-refers-to")),
        int(_fields(http)["content-length"]) if revisit else len(payload),
        fields["warc-payload-digest"].partition(":")[2] if revisit else payload_digest(payload),
        None if revisit else payload,
    )


def _member(source, size: int, at: int) -> tuple[bytes, int] | None:
    """The content and end of the record that starts at byte ``at``; None if none does."""
    unpacker, parts, place = zlib.decompressobj(31), [], at
    source.seek(at)
    while not unpacker.eof:
        data = source.read(min(READ_BYTES, size - place))
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if not data or (len(parts) == 1 and parts[0][:5] != b"WARC/"[: len(parts[0])]):
            return None
        place += len(data)
    return b"".join(parts), place - len(unpacker.unused_data)


def records_in_range(source, size: int, start: int, end: int) -> Iterator[bytes]:
    """The records of an archive that start at a byte from ``start`` up to but not including ``end``.

    From ``start`` on, every place that looks like the head of a compressed member is tried
    until one decodes to a record; chance matches inside compressed data do not.  From there
    members follow each other.
    """
    at = start
    while at < end:
        found = _member(source, size, at)
        if found:
            yield found[0]
            at = found[1]
            continue
        source.seek(at + 1)
        window = source.read(min(READ_BYTES, max(end - at - 1, 0)) + len(_MAGIC) - 1)
        near = window.find(_MAGIC)
        at = at + 1 + near if near >= 0 else at + 1 + max(len(window) - len(_MAGIC) + 1, 1)


def _reader(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        exact = pd.DataFrame(rows, columns=columns, dtype=object)
        return exact.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, size, start, end in zip(batch["path"], batch["bytes"], batch["start"], batch["end"]):
                with store.open_input_file(path) as source:
                    rows, held = [], 0
                    for data in records_in_range(source, size, start, end):
                        rows.append(_parse(data))
                        held += len(data)
                        if held > SPLIT_BYTES:
                            yield table(rows)
                            rows, held = [], 0
                    if rows:
                        yield table(rows)

    return read


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of ``archives(path, bytes)`` below ``folder``, as the columns of ``RECORDS``.

    Archives are read in ranges of ``split_bytes``, so one large archive is shared by many tasks.
    A revisit has no payload, but the size and digest of the page it stands for.
    """
    starts = F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {split_bytes}L)"))
    ranges = archives.select("path", "bytes", starts.alias("start"))
    ranges = ranges.withColumn("end", F.least(F.col("start") + split_bytes, F.col("bytes")))
    # Ranges are tiny rows, which adaptive execution would put into one task unless their number of tasks is given.
    tasks = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), archives.sparkSession.sparkContext.defaultParallelism)
    ranges = ranges.repartition(tasks, "path", "start")
    return ranges.mapInPandas(_reader(folder), RECORDS)
