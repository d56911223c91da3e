"""Write web pages to WARC archives, deduplicating identical payloads, and read them back."""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.files import create_file, open_file
from tillbook.llm.tasks import (
    MAX_BATCH_BYTES,
    STEP_SPARK_CONF,
    Columns,
    map_batches,
    store_step,
    split_text_batches,
    to_utf8_bytes,
)
from tillbook.llm.warc_format import (
    CorruptRange,
    CorruptArchiveError,
    Record,
    encode_record,
    format_sha1_digest,
    parse_digest,
    read_records,
    salvage_records,
)
from tillbook.runtime import setting_defaults, resolve_shared_location

MANIFEST = "archive string, bytes long"
RECORDS = (
    "archive string, offset long, record_type string, record_id string, page_id long, url string, "
    "payload_digest string, refers_to_record string, payload binary, fault string"
)
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile for revisit records matched by payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Placeholder for pages without a URL, since the WARC spec requires a target URI.
NO_URL = "about:invalid#no-url"
UNFIT_FOR_HEADERS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WebArchive:
    """WARC files under ``folder``/archives, listed in a table under ``folder``/manifest.

    Each task attempt writes to unique file names. The manifest lists only files from committed
    attempts, so orphaned files from a lost executor are never read.
    """

    spark: SparkSession
    folder: str
    archive_bytes: int = 256 << 20
    min_revisit_bytes: int = 1000

    def write(self, pages: DataFrame, captured_at: datetime) -> None:
        """Write one record per (``page_id``, ``url``, ``html``) row to a new folder.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id,
        with ties broken by the highest url, becomes the response record and the rest become
        revisits. Nulls sort lowest. Identical rows produce identical records. A null ``html`` is
        written as an empty payload, and payloads are never truncated. Spaces and control
        characters in a url are percent-encoded. Other columns are ignored, and empty input
        produces no archive.
        """
        folder = resolve_shared_location(self.spark, self.folder)
        target_bytes = self.archive_bytes
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (
                row
                for batch, _ in split_text_batches(batches)
                for row in batch.to_pylist()
            )
            members = (_encode_page_record(row, date) for row in rows)
            for first_member in members:
                archive = f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
                with create_file(archive) as file:
                    bytes_written = file.write(_encode_warcinfo_record(archive, date))
                    for member in chain([first_member], members):
                        bytes_written += file.write(member)
                        if bytes_written >= target_bytes:
                            break
                yield {"archive": [archive], "bytes": [bytes_written]}

        manifest = map_batches(self._with_originals(pages), write_archives, MANIFEST)
        with setting_defaults(self.spark, STEP_SPARK_CONF):
            manifest.write.parquet(f"{folder}/manifest")

    def records(self) -> DataFrame:
        """Return the response and revisit records, with the same schema as ``read_archives``."""
        manifest = self.spark.read.schema(MANIFEST).parquet(f"{self.folder}/manifest")
        return read_archives(manifest).filter(F.col("record_type") != "warcinfo")

    def _with_originals(self, pages: DataFrame) -> DataFrame:
        """Add an ``original`` column identifying the canonical page for each duplicated payload."""
        payload = to_utf8_bytes("html")
        digest = F.when(
            F.octet_length(payload) >= self.min_revisit_bytes, F.sha2(payload, 256)
        )
        keyed_pages = pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("text"),
            # Give small pages their own join keys to avoid skew on the null key.
            F.coalesce(digest, F.xxhash64("page_id", "url").cast("string")).alias(
                "content"
            ),
            digest.isNotNull().alias("is_large"),
        )
        duplicates = (
            keyed_pages.filter("is_large")
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "url")).alias("original"),
                F.count("*").alias("pages"),
            )
            .filter(F.col("pages") > 1)
        )
        joined = keyed_pages.join(
            store_step(duplicates, "shared-payloads"), "content", "left"
        )
        return joined.select("page_id", "url", "text", "original")


def read_archives(files: DataFrame, salvage: bool = False) -> DataFrame:
    """Read the files in the ``archive`` column into ``RECORDS`` rows, each file in a single task.

    ``payload_digest`` is hex-encoded, and ``payload`` is null for revisits. A record that is
    truncated, malformed or fails digest verification fails the job with an error identifying it.
    With ``salvage``, each corrupt byte range instead yields a row with ``record_type`` ``damaged``
    and its ``offset`` and ``fault``, and reading resumes at the next valid record.
    """
    record_reader = salvage_records if salvage else read_records

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with open_file(archive) as file:
                try:
                    yield from _batch_rows(
                        _record_to_row(archive, record)
                        for record in record_reader(file)
                    )
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{archive}: {error}") from error

    archives = files.select("archive")
    return map_batches(
        archives.repartition(max(archives.count(), 1)), read_partition, RECORDS
    )


def resolve_revisits(records: DataFrame, *inherited_columns: str) -> DataFrame:
    """Fill each revisit's ``inherited_columns`` and ``refers_to`` (page id) from its response.

    These columns are null if the response is missing from ``records``. Select only the columns you
    need beforehand, because the input is materialized so that it can be read twice.
    """
    records = store_step(records, "warc-records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*inherited_columns)
    originals = records.filter(~is_revisit).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *inherited_columns,
    )
    referenced = originals.join(
        revisits.select("refers_to_record").distinct(), "refers_to_record"
    )
    lookup = store_step(
        referenced.dropDuplicates(["refers_to_record"]), "revisited-records"
    )
    resolved = revisits.join(lookup, "refers_to_record", "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _encode_page_record(page: dict, date: str) -> bytes:
    digest = format_sha1_digest(hashlib.sha1(page["text"]).digest())
    record_id, original_id = [
        _record_id(row, digest) for row in (page, page["original"] or page)
    ]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    headers = HTTP_HEADERS % len(page["text"])
    if record_id == original_id:
        return encode_record(fields, headers + page["text"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": _format_target_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(fields | revisit_fields, headers)


def _encode_warcinfo_record(archive: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": archive.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
    }
    return encode_record(
        fields, b"software: tillbook\r\nformat: WARC File Format 1.1\r\n"
    )


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['page_id'], page['url'], digest))).urn}>"


def _format_target_uri(url: str | None) -> str:
    return (
        NO_URL
        if url is None
        else UNFIT_FOR_HEADERS.sub(lambda match: quote(match[0]), url)
    )


def _record_to_row(archive: str, record: Record | CorruptRange) -> dict:
    if isinstance(record, CorruptRange):
        empty_row = _record_to_row(archive, Record(record.offset, {}, b""))
        return empty_row | {
            "record_type": "damaged",
            "payload": None,
            "fault": record.fault,
        }
    get_field = record.fields.get
    digest = get_field("warc-payload-digest")
    url = get_field("warc-target-uri")
    return {
        "archive": archive,
        "offset": record.offset,
        "record_type": get_field("warc-type"),
        "record_id": get_field("warc-record-id"),
        "page_id": int(get_field("page-id")) if get_field("page-id") else None,
        "url": None if url == NO_URL else url,
        "payload_digest": parse_digest(digest)[1].hex() if digest else None,
        "refers_to_record": get_field("warc-refers-to"),
        "payload": None if get_field("warc-type") == "revisit" else record.payload,
        "fault": None,
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[Columns]:
    rows = iter(rows)
    for first_row in rows:
        batch, batch_bytes = [], 0
        for row in chain([first_row], rows):
            batch.append(row)
            batch_bytes += len(row["payload"] or b"") + 512
            if batch_bytes >= MAX_BATCH_BYTES:
                break
        yield {name: [row[name] for row in batch] for name in first_row}
