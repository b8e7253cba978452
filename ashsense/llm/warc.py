"""Writing pages to WARC archives and reading them back.

Records are range-sorted by id and written by many tasks at once.  Each task
rolls to a new file once the compressed size reaches a limit, and moves every
finished file from a temporary name to its final one.  File contents depend on
the records alone, so a task that runs again writes the same bytes.  A manifest
table is written last.  Readers open only what the manifest lists, so a failed
run leaves nothing that anyone reads.

Files go through ``pyarrow.fs``: the folder may be a local or mounted path or
any store that it knows by URI.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ashsense.session import cut_lineage, new_output_dir

#: Compressed size at which a new file begins.
FILE_BYTES = 256 << 20
#: Payloads below this size are stored again instead of referring to an equal one.
REVISIT_BYTES = 0
#: Capture date in all headers, as the pages carry none and files must be reproducible.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_MANIFEST = "name string, records long, bytes long, sha256 string"
_RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def make_record(page_id: int | None, url: str | None, size: int, digest: str, refers_to: int | None, payload: bytes | None) -> bytes:
    """One response record, or a revisit without a body if ``payload`` is None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = "".join(c for c in url or "" if c not in "\r\n")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if payload is not None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{_sha1(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if payload is None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


class _Roll:
    """Writes members to files of about ``limit`` bytes under temporary names; ``close`` moves them."""

    def __init__(self, folder: str, limit: int, task: int):
        self.fs, self.path = pafs.FileSystem.from_uri(folder)
        self.limit, self.task, self.files, self.out = limit, task, 0, None

    def add(self, member: bytes) -> Iterator[tuple]:
        if self.out is None:
            self.temporary = f"{self.path}/_temporary-{uuid.uuid4().hex}"
            self.out, self.records, self.size, self.sha = self.fs.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        self.out.write(member)
        self.sha.update(member)
        self.records += 1
        self.size += len(member)
        if self.size >= self.limit:
            yield self.close()

    def close(self) -> tuple:
        self.out.close()
        name = f"pages-{self.task:06d}-{self.files:05d}.warc.gz"
        self.fs.move(self.temporary, f"{self.path}/{name}")
        self.out, self.files = None, self.files + 1
        return name, self.records, self.size, self.sha.hexdigest()


def _as_uri(folder: str) -> str:
    return folder if ":" in folder else f"file://{folder}"


def write_warc(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) as a record under ``folder``; return the manifest.

    A null html is an empty payload.  Of equal payloads of at least
    ``revisit_bytes`` bytes, the record with the smallest id holds the body and
    the others refer to it.  Rows that repeat that id, and rows without an id
    where no equal payload has one, hold the body too.  An empty table gives an
    empty manifest.
    """
    spark = pages.sparkSession
    uri = _as_uri(folder)
    store, path = pafs.FileSystem.from_uri(uri)
    store.create_dir(path)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha2(html, 256)).alias("key"))
    firsts = cut_lineage(keyed.groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    revisit = F.coalesce((F.octet_length("html") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    light = cut_lineage(keyed.select("page_id", "key", F.octet_length("html").alias("size")).join(firsts, "key").select("page_id", "key", "first").distinct(), "repeats")
    rows = keyed.join(light.withColumnRenamed("page_id", "id"), F.col("page_id").eqNullSafe(F.col("id")) & (keyed.key == light.key), "left")
    rows = rows.select(
        "page_id", "url", F.octet_length("html").alias("size"), F.unhex(F.sha1("html")).alias("sha1"), F.when(revisit, F.col("first")).alias("refers_to"), F.when(~revisit, F.encode("html", "UTF-8")).alias("payload")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        roll = _Roll(uri, file_bytes, TaskContext.get().partitionId())
        for batch in batches:
            done = []
            for page_id, url, size, sha1, refers_to, payload in zip(*[batch[c].astype(object).where(batch[c].notna(), None) for c in batch]):
                digest = base64.b32encode(bytes(sha1)).decode()
                record = make_record(None if page_id is None else int(page_id), url, int(size), digest, None if refers_to is None else int(refers_to), None if payload is None else bytes(payload))
                done += roll.add(_gzip(record))
            yield pd.DataFrame(done, columns=["name", "records", "bytes", "sha256"])
        if roll.out is not None:
            yield pd.DataFrame([roll.close()], columns=["name", "records", "bytes", "sha256"])

    ordered = rows.repartitionByRange("page_id", "url").sortWithinPartitions("page_id", "url", "refers_to")
    ordered.mapInPandas(write, _MANIFEST).write.mode("error").parquet(f"{uri}/manifest")
    return spark.read.schema(_MANIFEST).parquet(f"{uri}/manifest")


def _records(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one record each."""
    unpack, parts, data = zlib.decompressobj(31), [], b""
    while True:
        data = data or stream.read(chunk)
        if not data:
            return
        parts.append(unpack.decompress(data))
        data = b""
        if unpack.eof:
            data = unpack.unused_data
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []


def parse_record(record: bytes) -> tuple:
    """The fields of one record; a body that doesn't match its digest is an error."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload), _sha1(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    refers = fields.get("WARC-Refers-To")
    return _page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, kind, _page_id(refers) if refers else None, payload if kind == "response" else None


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives that the manifest under ``folder`` lists.

    A revisit has no payload of its own, but the size and digest of the full
    one.  With ``payloads`` False, bodies are checked and left out.
    """
    uri = _as_uri(folder)
    names = _RECORD.replace("payload binary", "").split(" ")[::2]
    columns = [c for c in ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = pafs.FileSystem.from_uri(uri)
        for name in (n for batch in batches for n in batch["name"]):
            with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                rows, size = [], 0
                for record in _records(stream):
                    row = parse_record(record)
                    rows.append(row if payloads else (*row[:-1], None))
                    size += len(record) if payloads else 500
                    if size > 8 << 20:
                        yield _frame(rows, columns)
                        rows, size = [], 0
                yield _frame(rows, columns)

    files = spark.read.schema(_MANIFEST).parquet(f"{uri}/manifest").select("name")
    # With a stated number of partitions, Spark doesn't merge the short list of names into one task.
    return files.repartitionByRange(max(files.count(), 1), "name").mapInPandas(read, _RECORD)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records as they read back."""
    target = new_output_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_warc(spark, target, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
