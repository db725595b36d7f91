"""Web pages as WARC archives with a two-level capture index.

Pages are written as WARC/1.1 records, each compressed on its own, so that a
record can be read by its place in the file. Of captures with equal payloads the
one with the smallest page_id is stored as a response and the others as revisits
that refer to it.

Captures are indexed by URL with the host reversed ("org,example,www)/path"), so
that those of a site stand together. The sorted lines are compressed in blocks
of a few thousand. A directory with the first key of each block is kept for
every index file, and the first keys of the files are few enough for everyone to
hold. A lookup searches these, then the file's directory, then one block, and
reads just the record's range from the archive.

Files lie in a folder that all executors reach, by a path pyarrow can open
(local or mounted paths, hdfs, s3, gs). A repeated task writes new files; what
an unfinished one left is never referred to.

A null html is an empty payload. A null url has an empty key and no target. Rows
that repeat the smallest page_id of their payload are each stored as a response;
a null page_id is larger than any other. An empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table, written
from hirelens.shipping import ship_package
from hirelens.workspace import run_folder

FILE_BYTES = 1 << 30  # a task starts a new archive file beyond this
BLOCK_LINES = 3000
RANGE_BYTES = 8 << 20  # neighbouring records are read together up to this size
GAP_BYTES = 64 << 10

CAPTURE_SCHEMA = "key string, page_id long, file string, offset long, length long"
BLOCK_SCHEMA = "key string, page_id long, file string, offset long, length long, lines long"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"

Key = tuple[str, bool, int]  # URL key, page_id is null, page_id


def url_key(url: str | None) -> str:
    """The URL without scheme, user and fragment, its host reversed and lower-cased."""
    rest = (url or "").split("#", 1)[0]
    rest = rest.split("://", 1)[-1]
    host = rest.split("/", 1)[0].split("?", 1)[0]
    path = rest[len(host) :] or ("/" if host else "")
    name, colon, port = host.rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(name.removeprefix("www.").split("."))) + colon + port + (")" if host else "") + path


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if "://" in path else path.replace("file:", "", 1))


class Output:
    """New files in ``folder``, with the place of each member written to them."""

    def __init__(self, folder: str, ending: str):
        self.folder, self.ending, self.stream, self.at = folder, ending, None, 0

    def add(self, data: bytes) -> tuple[str, int, int]:
        """Compress ``data`` as a member of its own; returns file, offset and length."""
        if self.stream is None:
            self.name = f"{self.folder}/{uuid.uuid4().hex}{self.ending}"
            system, path = opened(self.name)
            system.create_dir(path.rsplit("/", 1)[0], recursive=True)
            self.stream, self.at = system.open_output_stream(path, compression=None), 0
        member = gzip.compress(data, 6, mtime=0)
        self.stream.write(member)
        place = self.name, self.at, len(member)
        self.at += len(member)
        if self.at >= FILE_BYTES:
            self.close()
        return place

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()
            self.stream = None


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str = "1970-01-01T00:00:00Z") -> bytes:
    """The WARC record of a page; a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _id(page_id),
        "WARC-Date": captured,
        "WARC-Target-URI": None if url is None else quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else _id(refers_to),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(body),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict[str, object]:
    """The columns of RECORD_SCHEMA; raises if a stored payload does not have its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.startswith(b"Content-Length:"))
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload), digest(payload)) != (length, stated):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = fields.get(name, "<urn:page:>")[len("<urn:page:") : -1]
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "payload_bytes": length, "payload_digest": stated, "refers_to": page("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _rows(rows: list, schema: str) -> pd.DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]
    out = pd.DataFrame(rows, columns=names)
    return out.astype({c: "Int64" for c in ("page_id", "refers_to") if c in names})


def _ids(column: pd.Series) -> list[int | None]:
    return [None if missing else int(i) for i, missing in zip(column, column.isna())]


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None) -> DataFrame:
    """Write every page to archives under ``folder``; returns where each capture lies.

    ``captured`` is the time of the capture, by default that of this call.
    """
    date = (captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha", F.sha1("payload"))
    repeated = pages.groupBy("sha").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first IS NOT NULL")
    pages = pages.join(written(repeated.select("sha", "first"), "payload_groups"), "sha", "left")
    pages = pages.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = Output(folder, ".warc.gz")
        for rows in batches:
            found = []
            for page_id, url, data, refers_to in zip(_ids(rows["page_id"]), rows["url"], rows["payload"], _ids(rows["refers_to"])):
                found.append((url_key(url), page_id, *out.add(record(page_id, url, bytes(data), refers_to, date))))
            yield _rows(found, CAPTURE_SCHEMA)
        out.close()

    return written(pages.select("page_id", "url", "payload", "refers_to").mapInPandas(run, CAPTURE_SCHEMA), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort ``captures`` into compressed blocks under ``folder``; returns the first key and place of each index file's directory."""
    spark = captures.sparkSession
    order = [F.col("key"), F.col("page_id").asc_nulls_last()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, lines, blocks = Output(folder, ".cdx.gz"), [], []

        def close() -> None:
            blocks.append([*lines[0][:2], *out.add("\n".join(map(json.dumps, lines)).encode()), len(lines)])
            lines.clear()

        for rows in batches:
            for line in zip(rows["key"], _ids(rows["page_id"]), rows["file"], rows["offset"], rows["length"]):
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    close()
        if lines:
            close()
        out.close()
        if blocks:
            directory = Output(folder, ".idx.gz")
            place = directory.add("\n".join(map(json.dumps, blocks)).encode())
            directory.close()
            yield _rows([(*blocks[0][:2], *place, sum(b[-1] for b in blocks))], BLOCK_SCHEMA)

    sorted_ = captures.repartitionByRange(parts, *order, "file", "offset").sortWithinPartitions(*order, "file", "offset")
    return written(sorted_.mapInPandas(run, BLOCK_SCHEMA), "capture_index")


def _key(line: list) -> Key:
    return line[0].encode(), line[1] is None, line[1] or 0


def _lines(file: str, offset: int, length: int) -> list[list]:
    system, path = opened(file)
    with system.open_input_file(path) as f:
        data = f.read_at(length, offset)
    return [json.loads(line) for line in gzip.decompress(data).split(b"\n")]


class CaptureIndex:
    """Finds captures by key; holds the last directory and block it read."""

    def __init__(self, files: list[tuple]):
        self.files = [list(f) for f in files]  # in key order
        self.first = [_key(f) for f in self.files]
        self.held: dict[int, tuple[list, list, tuple]] = {}

    def _read(self, level: int, place: list) -> tuple[list, list]:
        """The lines at ``place`` and their keys."""
        place = tuple(place[2:5])
        if level not in self.held or self.held[level][2] != place:
            lines = _lines(*place)
            self.held[level] = lines, [_key(line) for line in lines], place
        return self.held[level][:2]

    def find(self, url: str, page_id: int | None) -> Iterator[list]:
        """The index lines of one capture: one, or more if it was archived more than once."""
        key = _key([url, page_id])
        # Lines with the key may begin before the last file or block whose first key equals it.
        for file in self._candidates(self.files, self.first, key):
            for block in self._candidates(*self._read(0, file), key):
                lines, keys = self._read(1, block)
                end = bisect_right(keys, key)
                while end and keys[end - 1] == key:
                    end -= 1
                    yield lines[end]

    @staticmethod
    def _candidates(entries: list, first: list[Key], key: Key) -> Iterator[list]:
        at = bisect_right(first, key) - 1
        while at >= 0:
            yield entries[at]
            if first[at] != key:
                return
            at -= 1


def look_up(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """Where the captures ``wanted`` (url, page_id) lie; ``index`` comes from write_index."""
    spark = wanted.sparkSession
    ship_package(spark)
    # One entry an index file, of which there are no more than shuffle partitions.
    files = sorted((tuple(r) for r in index.collect()), key=_key)
    known = spark.sparkContext.broadcast(files)
    keyed = F.pandas_udf(lambda urls: urls.map(url_key, na_action=None), "string")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        captures = CaptureIndex(known.value)
        for rows in batches:
            found = [line for url, page_id in zip(rows["key"], _ids(rows["page_id"])) for line in captures.find(url, page_id)]
            yield _rows(found, CAPTURE_SCHEMA)

    # Equal captures are looked up once: the index lists each of them.
    keys = wanted.select(keyed(F.col("url").cast("string")).alias("key"), F.col("page_id").cast("long").alias("page_id")).distinct()
    return keys.repartitionByRange(parts, "key", "page_id").sortWithinPartitions("key", "page_id").mapInPandas(run, CAPTURE_SCHEMA)


def read_records(places: DataFrame) -> DataFrame:
    """The records at ``places``, whose neighbours are read together."""
    ship_package(places.sparkSession)
    parts = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def read(wanted: list[tuple[str, int, int]]) -> Iterator[dict[str, object]]:
        file, begin, _ = wanted[0]
        system, path = opened(file)
        with system.open_input_file(path) as f:
            data = f.read_at(wanted[-1][1] + wanted[-1][2] - begin, begin)
        for _, offset, length in wanted:
            yield parse_record(zlib.decompress(data[offset - begin : offset - begin + length], 31))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near: list[tuple[str, int, int]] = []
        for rows in batches:
            for place in zip(rows["file"], rows["offset"], rows["length"]):
                if near:
                    file, end = near[-1][0], near[-1][1] + near[-1][2]
                    if place[0] != file or place[1] - end > GAP_BYTES or end - near[0][1] > RANGE_BYTES:
                        yield _rows(list(read(near)), RECORD_SCHEMA)
                        near = []
                near.append(place)
        if near:
            yield _rows(list(read(near)), RECORD_SCHEMA)

    places = written(places.select("file", "offset", "length"), "capture_places")
    ordered = places.repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInPandas(run, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, index the archives, and read every record back through the index."""
    pages = read_table(spark, root, "pages")
    folder = run_folder(spark, "warc")
    index = write_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    return read_records(look_up(pages, index)).drop("payload", "url")
