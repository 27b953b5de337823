"""Web archives without repeated payloads: write them, read them, resolve their revisits.

Pages are grouped by payload digest.  The first page of a group is stored as
a response; the others become revisit records, which have headers only and
name the response.  Every record is a gzip member of its own, as archive tools
expect.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmgeo.config import cut_lineage, new_folder, table_path
from firmgeo.llm.shared_files import read_file, write_new

SUFFIX = ".warc.gz"
FILE_BYTES = 32_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the smallest page with the same payload, null for responses.

    Payloads shorter than ``least_bytes`` are always stored.  A missing html
    is an empty payload.  A missing page id is never referred to.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.sha1(payload).alias("_digest")
    heads = pages.select("page_id", digest, F.length(payload).alias("_bytes")).where(F.col("_bytes") >= least_bytes)
    first = heads.groupBy("_digest").agg(F.min("page_id").alias("refers_to"))
    # Only digests meet by payload; the pages themselves are dealt by their ids, however many share a payload.
    revisits = heads.join(first, "_digest").where(~F.col("refers_to").eqNullSafe(F.col("page_id")))
    revisits = revisits.select(F.col("page_id").alias("_page"), F.col("_digest").alias("_same"), "refers_to").distinct()
    keyed = pages.select("page_id", "url", "html", digest)
    joined = keyed.join(revisits, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("_digest") == F.col("_same")), "left")
    return joined.select("page_id", "url", "html", "refers_to")


def record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; ``refers_to`` makes it a revisit, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    block = http + payload if refers_to is None else http
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record fields, HTTP fields (names in lower case) and payload of every record of an archive."""

    def fields(lines: list[bytes]) -> dict[str, str]:
        pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
        return {k.strip().lower(): v.strip() for k, _, v in pairs}

    with gzip.GzipFile(fileobj=io.BytesIO(data)) as archive:
        while line := archive.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("not a web archive record")
            lines = []
            while (line := archive.readline()).strip():
                lines.append(line)
            head = fields(lines)
            http, _, payload = archive.read(int(head["content-length"])).partition(b"\r\n\r\n")
            yield head, fields(http.split(b"\r\n")[1:]), payload


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write all pages to archives in ``folder``; returns ``name, records`` per file."""
    written = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, n = io.BytesIO(), 0
        for batch in batches:
            for page, url, html, first in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                payload = (html or "").encode()
                record = record_bytes(page and int(page), url, payload, None if first is None else int(first), written)
                out.write(gzip.compress(record, 6, mtime=0))
                n += 1
                if out.tell() >= FILE_BYTES:
                    yield pd.DataFrame({"name": [write_new(folder, SUFFIX, out.getvalue())], "records": [n]})
                    out, n = io.BytesIO(), 0
        if n:
            yield pd.DataFrame({"name": [write_new(folder, SUFFIX, out.getvalue())], "records": [n]})

    return cut_lineage(resolve_revisits(pages, least_bytes).mapInPandas(write, "name string, records long"))


def read_archives(folder: str, files: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the listed archives.

    ``page_id, url, payload_bytes, payload_digest, record_type, refers_to`` and,
    if asked for, ``payload`` (null for revisits).  Size and digest of a revisit
    describe the full payload; those of a response are taken from its bytes.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name in batch["name"]:
                rows = []
                for head, http, payload in read_records(read_file(folder, name)):
                    stored = head["warc-type"] == "response"
                    size = len(payload) if stored else int(http["content-length"])
                    digest = _digest(payload) if stored else head["warc-payload-digest"].removeprefix("sha1:")
                    page = int(head["page-id"]) if "page-id" in head else None
                    row = (page, head["warc-target-uri"], size, digest, head["warc-type"], head["warc-record-id"], head.get("warc-refers-to"))
                    rows.append((*row, payload if stored else None)[: 7 + with_payload])
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})
                        rows = []
                yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64"})

    schema = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, record_id string, refers_to_id string"
              + ", payload binary" * with_payload)
    names = [x.split()[0] for x in schema.split(", ")]
    records = cut_lineage(files.select("name").mapInPandas(read, schema))
    named = records.where("refers_to_id is not null").select("refers_to_id").distinct()
    original = records.select(F.col("record_id").alias("refers_to_id"), F.col("page_id").alias("refers_to"))
    original = original.join(named, "refers_to_id", "left_semi").distinct()
    return records.join(original, "refers_to_id", "left").select(*names[:5], "refers_to", *names[7:])


def archive_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    folder = new_folder(spark, "web-archives")
    files = write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    return read_archives(folder, files, with_payload=False)
