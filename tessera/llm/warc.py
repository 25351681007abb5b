"""Web archives: WARC files with a two-level capture index.

Every task writes one archive of gzip-compressed records, one gzip member each, so that a
record can be read alone. The index has one line for each capture, sorted by the url's key
with the host reversed (``org,example,blog)/en/685``). Ranges of sorted lines go to one index
file each, cut into compressed blocks; the file ends with a sparse directory of its blocks'
first keys. A lookup binary-searches the directory, then the block, and reads one range of one
archive.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property, lru_cache

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.url_rules import url_host
from tessera.session import fresh_path
from tessera.sources.tables import read_table

LINES_PER_BLOCK = 3000
LEAST_REVISIT_BYTES = 0
CAPTURED = "2025-01-01T00:00:00Z"
_TAIL = 8  # bytes at an index file's end that hold its directory's length
_ID = "urn:x-capture:"


def _open(uri: str, write: bool = False):
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_output_stream(path, compression=None) if write else system.open_input_file(path)


def url_key(url: Column) -> Column:
    """Sort key of a url: host labels from the right, then the rest in full; empty for null."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*(.*)$", 1)
    return F.regexp_replace(F.concat(host, F.lit(")"), rest), r"[\x00-\x20]", "_")


def _capture_key() -> Column:
    return F.concat(url_key(F.col("url")), F.lit(" "), F.coalesce(F.col("id").cast("string"), F.lit("")))


def record(capture: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the capture ``refers_to``."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = head if refers_to is not None else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.0", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{_ID}{capture or ''}>", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{_ID}{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Headers, HTTP headers and payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html",
                   date: str = CAPTURED) -> DataFrame:
    """Writes a record for every row below ``folder`` and returns the stored capture list: line
    key, archive, offset and length.

    Of records with equal payloads of at least ``LEAST_REVISIT_BYTES``, that with the largest
    ``key`` is the response and the others revisit it; rows that repeat it are responses, too. A
    null page is an empty payload. A task that runs again writes a new file; the capture list names
    only files of tasks that finished.
    """
    own = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.coalesce(F.col(page), F.lit("")).alias("page"))
    digests = stored(own.select("id", F.sha1(F.col("page").cast("binary")).alias("digest"),
                                F.octet_length("page").alias("size")), "payload-digests")
    groups = digests.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("id").alias("response"), F.min("id").alias("least"), F.count(F.lit(1)).alias("n"))
    groups = groups.where("n > 1 and (least < response or response is null)")
    revisits = stored(digests.join(groups, "digest").where("id < response").select("id", "digest", "response").distinct(),
                      "revisits")
    own = own.withColumn("digest", F.sha1(F.col("page").cast("binary"))).join(revisits, ["id", "digest"], "left").select(
        "id", "url", "page", F.col("response").cast("string").alias("response"), _capture_key().alias("line"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, at, out = f"{folder}/archive-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            rows = []
            for capture, own_url, text, response, line in batch[["id", "url", "page", "response", "line"]].itertuples(index=False):
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                data = record(capture, own_url, text.encode("utf-8", "surrogatepass"), response, date)
                data = pack.compress(data) + pack.flush()
                if out is None:
                    out = _open(name, write=True)
                out.write(data)
                rows.append((line, name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(rows, columns=["line", "archive", "offset", "length"])
        if out is not None:
            out.close()

    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    return stored(own.withColumn("id", F.col("id").cast("string")).mapInPandas(
        write, "line string, archive string, offset bigint, length bigint"), "captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Writes the index files and returns each one's first line key and name, sorted: one entry
    for each range of the sort."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, at, out, first = f"{folder}/index-{uuid.uuid4().hex}", 0, None, None
        directory, held = [], []

        def flush() -> None:
            nonlocal at, out, first
            out = out or _open(name, write=True)
            first = held[0][0] if first is None else first
            data = zlib.compress(json.dumps(held).encode("utf-8", "surrogatepass"), 6)
            directory.append((held[0][0], at, len(data)))
            out.write(data)
            at += len(data)
            held.clear()

        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                held.append(row)
                if len(held) == LINES_PER_BLOCK:
                    flush()
        if held:
            flush()
        if out is not None:
            data = zlib.compress(json.dumps(directory).encode("utf-8", "surrogatepass"))
            out.write(data + len(data).to_bytes(_TAIL, "big"))
            out.close()
            yield pd.DataFrame({"first": [first], "name": [name]})

    files = captures.repartitionByRange("line").sortWithinPartitions("line", "archive", "offset").mapInPandas(
        write, "first string, name string")
    return sorted((r[0], r[1]) for r in stored(files, "index-files").collect())


class CaptureIndex:
    """Reads captures through the index: ``files`` as :func:`write_index` returns them."""

    def __init__(self, files: list[tuple[str, str]]):
        self.firsts, self.names = [f[0] for f in files], [f[1] for f in files]

    def __reduce__(self):
        return CaptureIndex, (list(zip(self.firsts, self.names, strict=True)),)

    @cached_property
    def _directory(self):
        @lru_cache(4)
        def read(name: str) -> list:
            with _open(name) as file:
                size = file.size()
                file.seek(size - _TAIL)
                length = int.from_bytes(file.read(_TAIL), "big")
                file.seek(size - _TAIL - length)
                return json.loads(zlib.decompress(file.read(length)))
        return read

    @cached_property
    def _block(self):
        @lru_cache(4)
        def read(name: str, at: int, length: int) -> list:
            with _open(name) as file:
                file.seek(at)
                return json.loads(zlib.decompress(file.read(length)))
        return read

    @cached_property
    def _archive(self):
        return lru_cache(256)(_open)

    def places(self, start: str, end: str) -> Iterator[tuple[str, str, int, int]]:
        """Index lines with start <= key < end."""
        for n in range(max(0, bisect_left(self.firsts, start) - 1), bisect_left(self.firsts, end)):
            blocks = self._directory(self.names[n])
            keys = [b[0] for b in blocks]
            for _, at, length in blocks[max(0, bisect_left(keys, start) - 1):bisect_left(keys, end)]:
                lines = self._block(self.names[n], at, length)
                found = [line[0] for line in lines]
                yield from map(tuple, lines[bisect_left(found, start):bisect_left(found, end)])

    def read(self, archive: str, offset: int, length: int) -> tuple[dict[str, str], dict[str, str], bytes]:
        """One record by a range read of its archive."""
        file = self._archive(archive)
        file.seek(offset)
        return parse_record(zlib.decompress(file.read(length), 31))


def read_captures(lines: DataFrame, files: list[tuple[str, str]], kind: str) -> DataFrame:
    """The records of the distinct line keys in the column ``line``, looked up in the index.

    Returns id, payload_bytes, payload_digest, record_type and refers_to. The lines are sorted
    first, so a task's lookups fall into neighbouring blocks. A response whose payload doesn't
    have the digest that its header names raises an error.
    """
    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(files)
        for batch in batches:
            rows = []
            for line in batch["line"]:
                for _, archive, offset, length in index.places(line, line + "\0"):
                    headers, http, payload = index.read(archive, offset, length)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    refers = headers.get("WARC-Refers-To")
                    if refers is None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise OSError(f"{archive} is damaged at {offset}")
                    own = headers["WARC-Record-ID"][len(_ID) + 1:-1]
                    rows.append((own or None, int(http["Content-Length"]), digest, headers["WARC-Type"],
                                 refers and refers[len(_ID) + 1:-1]))
            yield pd.DataFrame(rows, columns=["id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    found = lines.select("line").distinct().repartitionByRange("line").sortWithinPartitions("line").mapInPandas(
        look_up, "id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string")
    return found.withColumns({"id": F.col("id").cast(kind), "refers_to": F.col("refers_to").cast(kind)})


def archive_pages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Archives every row, indexes the archives and reads every capture back through the index:
    ``key``, payload_bytes, payload_digest, record_type and refers_to, one row a record."""
    folder = fresh_path(pages.sparkSession, "llm", "warc")
    files = write_index(write_archives(pages, folder, key, url, page), folder)
    lines = pages.select(F.col(key).alias("id"), F.col(url).alias("url")).select(_capture_key().alias("line"))
    return read_captures(lines, files, pages.schema[key].dataType.simpleString()).withColumnRenamed("id", key)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives and read back."""
    return archive_pages(read_table(spark, root, "pages"))
