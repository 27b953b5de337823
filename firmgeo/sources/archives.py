"""Records of zipped, headerless, ';'-separated Latin-1 files, parsed in parallel.

A ZIP member can only be inflated from its start, so one task streams each
archive, but it does no more than store the text in parts that end at a line
end.  All parts are then parsed at once.  A part may begin inside a quoted
field, as quoted text may hold line ends.  Each part is therefore scanned for
both cases, and running over the parts of an archive, a window picks the case
that holds, numbers the records, and hands the rest of a record that a later
part completes to the part in which it starts.
"""

from __future__ import annotations

import csv
import io
import logging
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import new_folder
from .landing import is_zip_name, kind_of, with_parts

log = logging.getLogger(__name__)

PART_BYTES = 4 << 20
BATCH_ROWS = 20_000

# A field in quotes ends at a single quote, and what follows up to the next ';' still belongs to it.
_QUOTED_REST = rb'(?:[^"]++|"")*+"[^;\n]*+'
_FIELD = rb'(?:"' + _QUOTED_REST + rb'|(?!")[^;\n]*+)'
_RECORD = re.compile(rb"(?:" + _FIELD + rb";)*+" + _FIELD + rb"(?:\n|\Z)")
_RECORD_REST = re.compile(_QUOTED_REST + rb"(?:;" + _FIELD + rb")*+(?:\n|\Z)")
_LINE_END = re.compile(rb"\r?\n")
_BLANK = (b"", b"\n", b"\r\n")
_RETURN = "\ue000"  # stands for a carriage return inside a line, which the csv module takes for a line end

_PARTS = "path string, part int, data binary, status string"
_SCANS = "path string, part int, size int, head int, open_if_outside boolean, open_if_inside boolean, n_if_outside long, n_if_inside long"
_RECORDS = "path string, record_no long, fields array<string>"


# ------------------------------------------------------------------ inflating


def _open(path: str) -> BinaryIO:
    """A seekable binary file for a local path or a URI (hdfs://, s3://, file://)."""
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs.open_input_file(inner)
    return open(path, "rb")


def _line_parts(member: BinaryIO, size: int) -> Iterator[bytes]:
    """The member's text in parts of about ``size`` bytes; all but the last end in a line end."""
    held = []
    while piece := member.read(size):
        cut = piece.rfind(b"\n") + 1
        if cut:
            yield b"".join([*held, piece[:cut]])
            held = []
        held.append(piece[cut:])
    if rest := b"".join(held):
        yield rest


def _first_member(file: BinaryIO, size: int) -> Iterator[bytes]:
    with zipfile.ZipFile(file) as archive:
        if names := archive.namelist():
            with archive.open(names[0]) as member:
                yield from _line_parts(member, size)


def _inflated(archives: DataFrame, part_bytes: int) -> DataFrame:
    """The parts of every archive, and one row per archive with its status: read, empty or not_zip."""
    columns = [x.split()[0] for x in _PARTS.split(", ")]

    def inflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch["path"].to_pylist()):
                file = io.BytesIO(batch["content"][i].as_py() or b"") if "content" in batch.schema.names else _open(path)
                with file:
                    empty = not file.read(1)
                    try:
                        for part, data in enumerate(() if empty else _first_member(file, part_bytes)):
                            row = [[path], pa.array([part], pa.int32()), [data], pa.array([None], pa.string())]
                            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], columns)
                        status = "empty" if empty else "read"
                    except (zipfile.BadZipFile, EOFError, NotImplementedError, zlib.error):
                        status = "not_zip"
                row = [[path], pa.array([None], pa.int32()), pa.array([None], pa.binary()), [status]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], columns)

    return archives.mapInArrow(inflate, _PARTS)


# ------------------------------------------------------------------ scanning and parsing


def _ends(data: bytes, at: int) -> Iterator[int]:
    """Where the records end that start at ``at`` or later; none for one that is still open at the end."""
    while at < len(data) and (record := _RECORD.match(data, at)):
        at = record.end()
        yield at


def _scan(data: bytes) -> tuple[int, int, bool, bool, int, int]:
    """Size, length of the first record's rest if ``data`` begins inside quotes, and for both
    beginnings whether a record stays open and how many records start here."""
    ends = [0, *_ends(data, 0)]
    filled = [0]  # records before each end that are not blank
    for a, b in zip(ends, ends[1:], strict=False):
        filled.append(filled[-1] + (b - a > 2 or data[a:b] not in _BLANK))
    is_open = ends[-1] < len(data)
    rest = _RECORD_REST.match(data)
    if not rest:
        return len(data), len(data), is_open, True, filled[-1] + is_open, 0
    head = at = rest.end()
    known, n, later = {end: i for i, end in enumerate(ends)}, 0, _ends(data, head)
    # From the first end that both readings share on, they are the same.
    while at not in known:
        end = next(later, None)
        if end is None:
            return len(data), head, is_open, at < len(data), filled[-1] + is_open, n + (at < len(data))
        n += data[at:end] not in _BLANK
        at = end
    return len(data), head, is_open, is_open, filled[-1] + is_open, n + filled[-1] - filled[known[at]] + is_open


def _scanned(parts: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scan(x.as_py()) for x in batch["data"]]
            columns = [pa.array(x) for x in zip(*found, strict=True)] if found else [pa.array([])] * 6
            types = [pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["path"], batch["part"], *(c.cast(t) for c, t in zip(columns, types, strict=True))],
                [x.split()[0] for x in _SCANS.split(", ")])

    return parts.mapInArrow(scan, _SCANS)


def _placed(scans: DataFrame) -> DataFrame:
    """Per part: whether it begins inside quotes, the records before it, and the part that its head belongs to.

    A part either fixes how the next one begins, or passes its own beginning
    on, or turns it round; so a beginning follows from the last part that fixed
    it and the turns since.
    """
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    outside, inside = F.col("open_if_outside"), F.col("open_if_inside")
    turns = F.coalesce(F.sum((outside & ~inside).cast("int")).over(before), F.lit(0))
    scans = scans.withColumn("turns", turns)
    fixed = F.when(outside == inside, F.struct(outside.alias("open"), "turns"))
    last = F.last(fixed, ignorenulls=True).over(before)
    turned = (F.col("turns") - F.coalesce(last["turns"], F.lit(0))) % 2 == 1
    scans = scans.withColumn("inside", F.coalesce(last["open"], F.lit(False)) != turned)
    scans = scans.withColumn("head", F.when(F.col("inside"), F.col("head")).otherwise(0))
    n = F.when(F.col("inside"), F.col("n_if_inside")).otherwise(F.col("n_if_outside"))
    return scans.select(
        "path", "part", "head", F.coalesce(F.sum(n).over(before), F.lit(0)).alias("records_before"),
        F.last(F.when(F.col("head") < F.col("size"), F.col("part")), ignorenulls=True).over(before).alias("starts_in"),
    )


def _parsed(parts: DataFrame) -> DataFrame:
    """Records of parts that begin and end with a record."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 31)
        for batch in batches:
            for path, number, data in zip(*(batch[c].to_pylist() for c in ("path", "records_before", "data")), strict=True):
                ends = [0, *_ends(data, 0)]
                if ends[-1] < len(data):  # quotes left open at the end of the file
                    ends.append(len(data))
                lines = (_LINE_END.sub(b"", data[a:b]).decode("latin-1").replace("\r", _RETURN) for a, b in zip(ends, ends[1:], strict=False))
                rows = []
                for fields in csv.reader(lines, delimiter=";", quotechar='"'):
                    if fields:
                        rows.append([x.replace(_RETURN, "\r") for x in fields])
                    if len(rows) == BATCH_ROWS:
                        yield batch_of(path, number, rows)
                        number, rows = number + len(rows), []
                yield batch_of(path, number, rows)

    def batch_of(path: str, before: int, rows: list[list[str]]) -> pa.RecordBatch:
        numbers = pa.array(range(before + 1, before + len(rows) + 1), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array([path] * len(rows), pa.string()), numbers, pa.array(rows, pa.list_(pa.string()))], ["path", "record_no", "fields"])

    return parts.select("path", "records_before", "data").mapInArrow(parse, _RECORDS)


def archive_records(archives: DataFrame, part_bytes: int = PART_BYTES) -> tuple[DataFrame, DataFrame]:
    """Records of the first member of every archive, and the status of every archive.

    ``archives`` has ``path`` and, unless the files are to be opened at their
    path, ``content``.  The records are ``path, record_no, fields``: numbered
    from 1, blank lines left out, fields as texts.  Inside quotes, ';' is text,
    two quotes mean one, and line ends vanish.  The statuses are ``path,
    status``: ``read``, ``empty`` or ``not_zip``; only archives that could be
    read to their end give records.
    """
    spark, folder = archives.sparkSession, new_folder(archives.sparkSession, "archive-parts")
    _inflated(archives, part_bytes).write.parquet(folder)
    stored = spark.read.schema(_PARTS).parquet(folder)
    statuses = stored.where("status IS NOT NULL").select("path", "status")
    parts = stored.where("status IS NULL").select("path", "part", "data")
    places = _placed(_scanned(parts).join(statuses.where("status = 'read'"), "path", "left_semi"))
    placed = parts.join(places, ["path", "part"])
    rests = (placed.where("head > 0").groupBy("path", F.col("starts_in").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col("part").alias("at"), F.expr("substring(data, 1, head)").alias("text")))).alias("rests")))
    rest = F.aggregate("rests", F.lit(b""), lambda done, x: F.concat(done, x["text"]))
    whole = placed.join(rests, ["path", "part"], "left").select(
        "path", "records_before", F.concat(F.expr("substring(data, head + 1)"), F.coalesce(rest, F.lit(b""))).alias("data"))
    return _parsed(whole.where(F.octet_length("data") > 0)), statuses


def report_skipped(statuses: DataFrame) -> None:
    """Log every archive that gave no records because it is empty or not a complete ZIP file."""
    for row in statuses.where("status != 'read'").orderBy("path").collect():
        log.warning("archive skipped: %s is %s", row["path"], {"empty": "empty", "not_zip": "not a complete ZIP file"}[row["status"]])


def check_archive(path: str) -> str:
    """'valid', 'empty' or 'not_zip' for the archive at ``path``; only its ends are read."""
    with _open(path) as file:
        if not file.read(1):
            return "empty"
        return "valid" if zipfile.is_zipfile(file) else "not_zip"


def audit_archive_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, status`` of archives on disk, checked by the executors."""
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, min(len(paths), 64)), "path")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status = [check_archive(p) for p in batch["path"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(status, pa.string())], ["path", "status"])

    return listing.mapInArrow(check, "path string, status string")


# ------------------------------------------------------------------ releases


def release_records(archives: DataFrame) -> DataFrame:
    """``release, file_name, record_no, n_fields, fields`` of all archives of known kinds in a landing folder.

    Archives that can't be read are reported.
    """
    known = with_parts(archives).where(is_zip_name(F.col("file_name")) & kind_of(F.col("file_name")).isNotNull())
    records, statuses = archive_records(known.select("path", "content"))
    report_skipped(statuses)
    return with_parts(records).select(
        "release", "file_name", "record_no", F.size("fields").alias("n_fields"), "fields")


def named_fields(records: DataFrame, names: list[str]) -> DataFrame:
    """``fields`` as columns: NULL where a record is too short, further fields dropped."""
    return records.select(*[c for c in records.columns if c != "fields"],
                          *[F.get("fields", i).alias(name) for i, name in enumerate(names)])


def scan_zipped_csv(spark: SparkSession, paths: list[str], fields: list[str]) -> DataFrame:
    """Records of the archives at ``paths`` with their ``fields`` as columns.

    ``file_name, record_no, n_fields`` tell where a record stood and how many
    fields it had.  Archives that can't be read are reported.
    """
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)), "path")
    records, statuses = archive_records(listing)
    report_skipped(statuses)
    records = records.select(F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"), "record_no",
                             F.size("fields").alias("n_fields"), "fields")
    return named_fields(records, fields)
