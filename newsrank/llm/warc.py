"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` plans the files in parts, finds the
first record of each part by itself, and reads a record's header before
anything else. Filters on header columns are applied there, and the payload of
an unwanted record is skipped: by its length if the writer stored it in the
gzip header, else without being decoded. Option ``payload`` = ``false`` skips
all payloads. Packed files (``.gz``) may hold one record a member, as usual, or
several; files that aren't packed are read as well, each by one task. Names that
begin with a dot or an underscore are left out. ``df.write.format("warc").mode("append").save(folder)`` writes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)

from newsrank.llm.files import store

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string,"
    " payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest",
}
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member with an extra field "sl": its compressed and its full length.
GZIP = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
START = b"\x1f\x8b\x08"
CHUNK = 1 << 16


def record(row: dict, date: str) -> bytes:
    """One gzip member with the record of ``row``."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    size = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {name: row[column] for column, name in HEADERS.items()}
    fields |= {"WARC-Date": date, "WARC-Profile": IDENTICAL if revisit else None}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    clean = (f"{k}: {quote(str(v), safe=SAFE)}\r\n" for k, v in fields.items() if v is not None)
    data = f"WARC/1.1\r\n{''.join(clean)}\r\n".encode() + block + b"\r\n\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = pack.compress(data) + pack.flush()
    length = len(GZIP) + 8 + len(body) + 8
    return GZIP + struct.pack("<II", length, len(data)) + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


#: Header values keep all but control characters, percent signs and what isn't ASCII.
SAFE = "".join(chr(c) for c in range(32, 127) if c != ord("%"))


@dataclass
class Part(InputPartition):
    path: str
    start: int
    end: int


@dataclass
class Written(WriterCommitMessage):
    draft: str


class Member:
    """Records that are unpacked no further than asked for: those of one gzip
    member (mostly a single one) or of a file that isn't packed."""

    def __init__(self, file, begin: int, packed: bool):
        self.file, self.begin, self.at = file, begin, begin
        self.unpack = zlib.decompressobj(31) if packed else None
        self.data = b""
        self.left = 0  # bytes of the current record that nobody asked for yet
        first = file.read_at(24, begin) if packed else b""
        self.length = struct.unpack_from("<I", first, 16)[0] if first[:4] == GZIP[:4] and first[10:16] == GZIP[10:] else 0

    def _more(self) -> bool:
        """Unpack the next bytes; False at the end."""
        if self.unpack and self.unpack.eof:
            return False
        found = self.file.read_at(min(CHUNK, self.file.size() - self.at), self.at)
        if not found and self.unpack:
            raise EOFError(f"the record at {self.begin} is cut off")
        self.at += len(found)
        self.data += self.unpack.decompress(found) if self.unpack else found
        return bool(found)

    def more(self) -> bool:
        """Whether another record follows; skips the rest of the last one."""
        while self.left > len(self.data):
            self.left -= len(self.data)
            self.data = b""
            if not self.unpack:
                self.at, self.left = self.at + self.left, 0
            elif not self._more():
                return False
        self.data, self.left = self.data[self.left :], 0
        while not (data := self.data.lstrip()):
            self.data = b""
            if not self._more():
                return False
        self.data = data
        return True

    def header(self) -> tuple[str, dict[str, str]]:
        """The first line and the fields, by lower-case name, of the header that comes next."""
        while (stop := self.data.find(b"\r\n\r\n")) < 0 and self._more():
            pass
        head, self.data = self.data[:stop], self.data[stop + 4 :]
        self.left -= stop + 4
        first, *lines = head.decode("utf-8", "replace").split("\r\n")
        fields = (line.partition(":") for line in lines)
        return first, {name.strip().lower(): value.strip() for name, _, value in fields}

    def take(self) -> bytes:
        """The rest of the record."""
        parts, held = [self.data], len(self.data)
        self.data = b""
        while held < self.left and self._more():
            parts.append(self.data)
            held += len(self.data)
            self.data = b""
        whole = b"".join(parts)
        found, self.data, self.left = whole[: self.left], whole[self.left :], 0
        return found

    def end(self) -> int:
        """Where the next member begins, once ``more`` found no further record."""
        if self.length:
            return self.begin + self.length
        return self.at - len(self.unpack.unused_data) if self.unpack else self.file.size()


def first_record(file, at: int, end: int) -> int:
    """The first place from ``at`` on where a record begins, or ``end``."""
    while at and at < end:
        found = file.read_at(min(CHUNK, file.size() - at), at)
        k = found.find(START)
        while k >= 0:
            try:
                if zlib.decompressobj(31).decompress(file.read_at(CHUNK, at + k), 5) == b"WARC/":
                    return min(at + k, end)
            except zlib.error:
                pass  # the three bytes occur inside a member too
            k = found.find(START, k + 1)
        at += max(1, len(found) - len(START) + 1)
    return min(at, end)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.folder = options["path"]
        self.payload = str(options.get("payload", "true")).lower() != "false"
        self.split = int(options.get("splitBytes", 64 << 20))
        self.allowed: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.allowed.append((f.attribute[0], tuple(f.value) if isinstance(f, In) else (f.value,)))
            else:
                yield f

    def partitions(self) -> list[Part]:
        from pyarrow.fs import FileSelector

        files, path = store(self.folder)
        found = files.get_file_info(FileSelector(path, recursive=True, allow_not_found=True))
        archives = [f for f in found if f.is_file and f.base_name[0] not in "._" and not f.base_name.endswith(".draft")]
        # Where a record begins can only be told in packed files; others are read from the start.
        steps = {f.path: self.split if f.path.endswith(".gz") else max(1, f.size) for f in archives}
        parts = [Part(f.path, at, min(at + steps[f.path], f.size)) for f in archives for at in range(0, f.size, steps[f.path])]
        return parts or [Part("", 0, 0)]

    def read(self, part: Part) -> Iterator[tuple]:
        if not part.path:
            return
        files, _ = store(self.folder)
        with files.open_input_file(part.path) as file:
            packed = file.read_at(3, 0) == START
            at = first_record(file, part.start, part.end) if packed else part.start
            while at < part.end:
                member = Member(file, at, packed)
                while member.more():
                    if (row := self._row(member, part.path)) is not None:
                        yield row
                    if member.length:
                        break  # a member of known length holds one record: the rest needn't be unpacked
                at = member.end()

    def _row(self, member: Member, path: str) -> tuple | None:
        version, header = member.header()
        if not version.startswith("WARC/"):
            raise ValueError(f"{path} isn't a WARC file")
        member.left = int(header.get("content-length", 0))
        row = {column: header.get(name.lower()) for column, name in HEADERS.items()}
        row = {k: v and unquote(v) for k, v in row.items()}
        if any(row[column] not in values for column, values in self.allowed):
            return None
        size = member.left
        if header.get("content-type", "").startswith("application/http") and size:
            _, http = member.header()
            size = int(http.get("content-length", member.left)) if row["record_type"] == "revisit" else member.left
        digest = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        whole = self.payload and row["record_type"] != "revisit"
        return (
            row["record_id"], row["record_type"], row["target_uri"], row["refers_to"], digest, size,
            member.take() if whole else None,
        )


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a draft; all are renamed once every task has ended."""

    def __init__(self, options: dict):
        self.folder = options["path"]

    def write(self, iterator) -> Written:
        files, folder = store(self.folder)
        files.create_dir(folder, recursive=True)
        draft = f"{folder}/{uuid.uuid4().hex}.draft"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with files.open_output_stream(draft, compression=None) as out:
            for batch in iterator:
                for row in batch.to_pylist():
                    out.write(record(row, date))
        return Written(draft)

    def commit(self, messages: list) -> None:
        files, _ = store(self.folder)
        for m in messages:
            if m is not None:
                files.move(m.draft, m.draft.removesuffix(".draft") + ".warc.gz")

    def abort(self, messages: list) -> None:
        files, _ = store(self.folder)
        for m in messages:
            if m is not None:
                files.delete_file(m.draft)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def page_records(
    pages: DataFrame, min_bytes: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """A WARC record per page, in the data source's schema.

    Of pages with equal payloads of at least ``min_bytes``, the one with the
    largest id is a response and the others revisit it; all smaller ones are
    responses. Null pages have an empty payload, and rows with a null id are
    always responses. Pages meet by digest, and only the largest id of each
    digest is kept, so very many copies of a page cost one row.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    base = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"),
        F.sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    latest = (
        base.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max("id").alias("latest"), F.min("id").alias("first"))
        .where("first < latest")
        .select("payload_digest", "latest")
    )
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.coalesce(F.col("id") < F.col("latest"), F.lit(False))
    return base.join(latest, "payload_digest", "left").select(
        name("id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, name("latest")).alias("refers_to"), F.concat(F.lit("sha1:"), "payload_digest").alias("payload_digest"),
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"),
    )


def write_warc(records: DataFrame, folder: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(folder)


def read_warc(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records below ``folder``, with filters on headers applied while reading."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)
