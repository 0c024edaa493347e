"""WARC archives of captured pages, and a capture index merged from locally sorted runs.

Pages are written as WARC 1.1 records, each compressed by itself so that it can be read alone. The
archives are read back into index rows. Every task sorts its rows into a run; the runs are then cut
at common keys, and one task for each key range merges its part of all runs with a loser tree.
The result is ordered by URL key and time across the whole index.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.common import limit_text_batches
from smogcast.session import materialize, new_table_path

ARCHIVE_BYTES = 1 << 30  # an archive is closed beyond this size
MAX_RUNS = 256  # that one merge reads at a time
BATCH_ROWS = 1024  # of each run that a merge holds
RANGES_SAMPLE = 50  # keys sampled for each key range
RECORD_ID = "urn:page:"
INDEX = ("sort_key string, page_id long, url string, url_key string, captured_at string, archive string, offset long, "
         "length long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _open(path: str):
    """The file system of a path, and the path within it.

    Spark and pyarrow name some stores differently; ``dbfs:`` is mounted on every executor.
    """
    from pyarrow import fs

    path = re.sub("^s3[an]:", "s3:", re.sub("^dbfs:/+", "/dbfs/", path))
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def url_key(url: str | None) -> str:
    """A URL as a sortable key: the host's labels from right to left, then the path and the query."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return (url or "").lower()
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return f"{place}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def record(page_id: int | None, url: str, at: str, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a page that repeats an earlier payload is a revisit and carries none itself."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": at,
        "WARC-Target-URI": quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, int, bytes]]:
    """``(offset, length, content)`` of each compressed record of an archive, one at a time."""
    offset, data = 0, b""
    while data := data or stream.read(1 << 20):
        inflate, parts, length = zlib.decompressobj(31), [], 0
        while not inflate.eof:
            data = data or stream.read(1 << 20)
            if not data:
                raise ValueError("an archive ends within a record")
            parts.append(inflate.decompress(data))
            length += len(data) - len(inflate.unused_data)
            data = inflate.unused_data
        yield offset, length, b"".join(parts)
        offset += length


def parse(content: bytes) -> dict:
    """The index fields of a record. A response's payload must agree with its digest."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    whole = fields["WARC-Type"] == "revisit" or len(payload) == size and _digest(payload) == digest
    if not whole:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix(f"<{RECORD_ID}").rstrip(">")) else None
    key = url_key(fields["WARC-Target-URI"])
    page, at = number("WARC-Record-ID"), fields["WARC-Date"]
    return {"sort_key": f"{key} {at} {page or 0:020d}", "page_id": page, "url": fields["WARC-Target-URI"], "url_key": key,
            "captured_at": at, "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To")}


def _digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html", time_col: str | None = None) -> DataFrame:
    """Write every page to archives in ``folder``; returns their names, records and bytes.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, that with the least id is
    written in full. Names are unique for each attempt, so a task that runs again leaves the files
    of its first attempt unused: only the archives returned count. Without ``time_col``, or where
    it is null, the time of the call is the time of capture.
    """
    limit_text_batches(pages.sparkSession, 200)
    html = F.coalesce(F.col(html_col), F.lit(""))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    at = F.date_format(F.col(time_col), "yyyy-MM-dd'T'HH:mm:ss'Z'") if time_col else F.lit(None)
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        html.alias("html"), F.coalesce(at, F.lit(now)).alias("at"), F.sha1(html.cast("binary")).alias("sha1"))
    firsts = rows.groupBy("sha1").agg(F.min("id").alias("first"))
    repeats = (F.col("id") != F.col("first")) & (F.octet_length("html") >= min_revisit_bytes)
    marked = rows.join(firsts, "sha1").select(
        "id", "url", "html", "at", "sha1", F.octet_length("html").alias("size"), F.when(repeats, F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        stream, name, count = None, "", 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                if stream is None:
                    name, count = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(f"{base}/{name}", compression=None)
                optional = lambda x: None if pd.isna(x) else int(x)
                stream.write(gzip.compress(record(
                    optional(r.id), r.url, r.at, r.html.encode(), r.size, b32encode(bytes.fromhex(r.sha1)).decode(),
                    optional(r.refers_to)), 6, mtime=0))
                count += 1
                if stream.tell() >= ARCHIVE_BYTES:
                    size = stream.tell()
                    stream.close()
                    stream = None
                    yield pd.DataFrame({"archive": [name], "records": [count], "bytes": [size]})
        if stream is not None:
            size = stream.tell()
            stream.close()
            yield pd.DataFrame({"archive": [name], "records": [count], "bytes": [size]})

    store, base = _open(folder)
    store.create_dir(base, recursive=True)
    return materialize(marked.mapInPandas(write, "archive string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """An index row for each record of the listed archives, with where it lies."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        columns = [c.split()[0] for c in INDEX.split(", ")]
        for name in (n for batch in batches for n in batch["archive"]):
            rows = []
            with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                for offset, length, content in members(stream):
                    rows.append(parse(content) | {"archive": name, "offset": offset, "length": length})
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    tasks = max(archives.count(), 1)
    return archives.select("archive").repartition(tasks, "archive").mapInPandas(read, INDEX)


class LoserTree:
    """Merges sorted iterators of ``(key, row)``; each step replays one path from leaf to root."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for leaf in range(len(runs)):
            self._enter(leaf)

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` gives its row first; ended runs come last, and ties go by number."""
        x, y = self.heads[a], self.heads[b]
        if x is None or y is None:
            return y is None and (x is not None or a < b)
        return (x[0], a) < (y[0], b)

    def _enter(self, leaf: int) -> None:
        """Let a leaf play its way up; the loser of each match stays in its node."""
        winner, node = leaf, (leaf + len(self.runs)) // 2
        while node:
            rival = self.losers[node]
            if rival < 0:  # the first to come waits for its rival
                self.losers[node] = winner
                return
            if self._before(rival, winner):
                self.losers[node], winner = winner, rival
            node //= 2
        self.winner = winner

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run][1]
            self.heads[run] = next(self.runs[run], None)
            self._enter(run)


def _part_of_run(path: str, low: str, high: str | None) -> Iterator[tuple]:
    """The rows of a run with ``low <= key < high``, read in small batches from the row groups that can hold them."""
    import pyarrow.parquet as pq

    store, name = _open(path)
    with store.open_input_file(name) as source:
        run = pq.ParquetFile(source)
        groups = []
        for i in range(run.num_row_groups):
            s = run.metadata.row_group(i).column(0).statistics
            if s is None or not s.has_min_max or s.max >= low and (high is None or s.min < high):
                groups.append(i)
        columns = [c.split()[0] for c in INDEX.split(", ")]
        for batch in run.iter_batches(BATCH_ROWS, groups, columns) if groups else ():
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if high is not None and row[0] >= high:
                    return
                if row[0] >= low:
                    yield row[0], row


def merge_runs(spark: SparkSession, runs: list[str], cuts: list[str], most: int = MAX_RUNS) -> DataFrame:
    """Merge sorted run files into one order; partition i holds the keys from cut i-1 up to cut i.

    A merge reads at most ``most`` runs. If there are more, each range is first merged in groups of so many,
    whose results are its runs in the next pass.
    """
    groups = [runs[i:i + most] for i in range(0, len(runs), most)]
    ranges = {part: groups for part in range(len(cuts) + 1)}
    while any(len(own) > 1 for own in ranges.values()):
        merged = materialize(_merged(spark, [(part, files) for part, own in ranges.items() for files in own], cuts), "merged-runs")
        found: dict[int, list[str]] = {part: [] for part in ranges}
        for r in merged.select("part", F.col("_metadata.file_path").alias("file")).distinct().orderBy("file").collect():
            found[r["part"]].append(r["file"])
        ranges = {part: [files[i:i + most] for i in range(0, len(files), most)] for part, files in found.items()}
    return _merged(spark, [(part, own[0] if own else []) for part, own in ranges.items()], cuts)


def _merged(spark: SparkSession, jobs: list[tuple[int, list[str]]], cuts: list[str]) -> DataFrame:
    """Merge each job's files within its key range; every job is a task, and its rows are in order."""
    lows, highs = ["", *cuts], [*cuts, None]
    columns = [c.split()[0] for c in INDEX.split(", ")]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, runs in (jobs[int(i)] for batch in batches for i in batch["id"]):
            rows: list[tuple] = []
            for row in LoserTree([_part_of_run(r, lows[part], highs[part]) for r in runs]):
                rows.append((*row, part))
                if len(rows) == 10 * BATCH_ROWS:
                    yield pd.DataFrame(rows, columns=[*columns, "part"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=[*columns, "part"])

    return spark.range(0, len(jobs), 1, len(jobs)).mapInPandas(merge, f"{INDEX}, part int")


def capture_index(rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """Order index rows by URL key, time and page, as runs that are sorted locally and then merged."""
    spark = rows.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_runs = materialize(rows.sortWithinPartitions("sort_key"), "capture-runs")
    total = sorted_runs.count()
    every = max(total // (ranges * RANGES_SAMPLE), 1)
    sample = sorted(r[0] for r in sorted_runs.where(
        F.pmod(F.xxhash64("sort_key"), F.lit(every)) == 0).select("sort_key").distinct().collect())
    cuts = sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []
    return merge_runs(spark, sorted(sorted_runs.inputFiles()), cuts)


def archive_pages(pages: DataFrame, folder: str | None = None, min_revisit_bytes: int = 0, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html", time_col: str | None = None) -> DataFrame:
    """Write pages to WARC archives, read them back and return the ordered capture history.

    One row per page: its id, URL, URL key and time, the archive with offset and length of the
    record, the size and digest of the payload, ``record_type`` and, for revisits, ``refers_to``.
    Row order follows the URL key, then time and id; ``part`` numbers the key ranges in order.

    The archives go to ``folder``, by default a new one in the shared working folder. A null html
    is an empty payload and a null URL an empty one; repeated rows are archived one by one; other
    columns are ignored; an empty table gives an empty result.
    """
    folder = folder or new_table_path(pages.sparkSession, "warc")
    archives = write_archives(pages, folder, min_revisit_bytes, id_col, url_col, html_col, time_col)
    records = read_archives(archives, folder)
    return capture_index(records).drop("sort_key").withColumnRenamed("page_id", id_col)
