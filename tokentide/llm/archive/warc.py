"""Write web pages to WARC 1.1 files and look up captures through their index.

Each record is a separate gzip member, so it can be read by byte range. Large payloads are deduplicated:
duplicates are written as revisit records under the identical-payload-digest profile. Page ids are stored
in two extension fields, ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokentide import filesystem
from tokentide.functions.sql import literal, named_columns
from tokentide.llm.archive.capture_index import (
    BLOCK_LINES,
    CAPTURE_SCHEMA,
    search_index,
    url_key,
    write_index,
)
from tokentide.llm.archive.members import GzipMemberWriter, member_reader
from tokentide.llm.arrays.batches import SLICE_BYTES, map_batches
from tokentide.runtime import stored, materialize_parquet

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_LINE_END, _HEAD_END = "\r\n", "\r\n\r\n"

_RECORD_SCHEMA = """page_id BIGINT, url STRING, record_type STRING, record_id STRING, payload BINARY, payload_bytes BIGINT,
    payload_digest STRING, refers_to BIGINT, refers_to_url STRING, refers_to_record STRING"""

# File offsets are grouped into buckets of this size so that nearby captures are read by the same task.
_NEIGHBOURHOOD_BYTES = 256 << 10


@dataclass(frozen=True)
class WebArchive:
    """Reader for the archive under ``root``. Its ``captures`` table is the manifest of the archive's files.

    Reads return one row per record: ``page_id``, ``url``, ``record_type``, ``record_id``, ``payload``, and the
    ``payload_bytes`` and SHA-1 ``payload_digest`` declared in its headers. A revisit record has a null payload
    and references the original response through ``refers_to``, ``refers_to_url`` and ``refers_to_record``.
    """

    spark: SparkSession
    root: str

    def read_all(self) -> DataFrame:
        """Read every record in the archive."""
        return self._read(self.spark.read.parquet(f"{self.root}/captures"))

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return the distinct records whose URL key matches that of any input ``url``."""
        return self._search(
            urls.select(
                *named_columns(prefix=f"concat({url_key(_target_uri('url'))}, ' ')")
            )
        )

    def look_up_domains(self, domains: DataFrame) -> DataFrame:
        """Return the distinct records from any input ``domain`` or its subdomains."""
        reversed_domain = f"substring_index({url_key('domain')}, ')', 1)"
        prefixes = f"explode(transform(array(')', ',', ':'), ending -> concat({reversed_domain}, ending)))"
        return self._search(domains.select(*named_columns(prefix=prefixes)))

    def with_payloads(self, records: DataFrame) -> DataFrame:
        """Fill in each revisit record's payload from the response it references."""
        records = stored(records)
        responses = self.look_up(
            records.filter("record_type = 'revisit'").selectExpr("refers_to_url AS url")
        )
        originals = responses.selectExpr(
            "record_id AS refers_to_record", "payload AS original"
        )
        joined_df = records.join(
            stored(originals.dropDuplicates(["refers_to_record"])),
            "refers_to_record",
            "left",
        )
        return joined_df.withColumn(
            "payload", F.coalesce("payload", "original")
        ).select(*records.columns)

    def _search(self, prefixes: DataFrame) -> DataFrame:
        return self._read(search_index(prefixes, f"{self.root}/index"))

    def _read(self, captures: DataFrame) -> DataFrame:
        files_uri = filesystem.qualify_path(self.spark, f"{self.root}/warc")

        def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
            records, buffered_bytes = [], 0
            with member_reader(files_uri) as read:
                for byte_range in (
                    byte_range
                    for batch in batches
                    for byte_range in zip(*batch.to_pydict().values())
                ):
                    content = read(*byte_range)
                    records.append(_parse_record(content))
                    if (buffered_bytes := buffered_bytes + len(content)) > SLICE_BYTES:
                        yield zip(*records)
                        records, buffered_bytes = [], 0
            if records:
                yield zip(*records)

        byte_ranges = captures.select(
            "file",
            "offset",
            "length",
            *named_columns(area=f"offset div {_NEIGHBOURHOOD_BYTES}"),
        )
        sorted_ranges = (
            byte_ranges.repartition("file", "area")
            .distinct()
            .sortWithinPartitions("file", "offset")
        )
        return map_batches(sorted_ranges.drop("area"), read_records, _RECORD_SCHEMA)


def write_archive(
    pages: DataFrame,
    root: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    block_lines: int = BLOCK_LINES,
) -> WebArchive:
    """Write and index one record per row of ``page_id``, ``url`` and ``html``, under a new ``root``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes
    the response and the others become revisits. Null ids rank lowest, and rows tied for the largest id are all
    responses. Null html becomes an empty payload, a null URL becomes ``about:blank``, and control characters and
    spaces in a URL become ``%20``. Other columns are ignored, and empty input produces an empty archive.
    """
    spark = pages.sparkSession
    files_uri = filesystem.qualify_path(spark, f"{root}/warc")

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        with GzipMemberWriter(files_uri, ".warc.gz") as writer:
            for batch in batches:
                yield batch["url_key"], [writer.name] * len(batch), *zip(
                    *map(writer.append, batch["record"].to_pylist())
                )

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = _with_revisit_originals(pages, min_revisit_bytes).select(
        *named_columns(url_key=url_key("url"), record=_serialize_record(warc_date))
    )
    captures = materialize_parquet(
        map_batches(records, write_file, f"url_key STRING, {CAPTURE_SCHEMA}"),
        f"{root}/captures",
    )
    write_index(captures, f"{root}/index", block_lines)
    return WebArchive(spark, root)


def _target_uri(url: str) -> str:
    utf8_url = f"make_valid_utf8(coalesce(CAST({url} AS STRING), 'about:blank'))"
    return f"regexp_replace({utf8_url}, {literal(r'[\x00-\x20\x7F]')}, '%20')"


def _with_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its ``payload`` and, for revisits, the id and URL of its ``original``.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    payload = "coalesce(CAST(CAST(html AS STRING) AS BINARY), X'')"
    captures = pages.select(
        "page_id",
        *named_columns(
            url=_target_uri("url"),
            payload=payload,
            identity=f"coalesce(sha2({payload}, 256), '')",
        ),
    )
    originals = stored(
        captures.filter(f"length(payload) >= {min_bytes}")
        .groupBy("identity")
        .agg(*named_columns(original="max(struct(page_id, url))", copies="count(*)"))
        .filter("copies > 1")
    )
    revisit_target = F.expr("IF(page_id <=> original.page_id, NULL, original)")
    return captures.join(originals, "identity", "left").withColumn(
        "original", revisit_target
    )


def _serialize_record(warc_date: str) -> str:
    """Return SQL that serializes a page as a binary WARC record. Null header fields are omitted."""

    def build_record_id(qualifier: str) -> str:
        digest = f"md5(concat_ws(' ', {qualifier}page_id, {qualifier}url, identity))"
        return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    def if_revisit(value: str, otherwise: str = "NULL") -> str:
        return f"IF(original IS NULL, {otherwise}, {value})"

    http_headers = (
        f"concat({literal(_HTTP_HEADER_PREFIX)}, length(payload), {literal(_HEAD_END)})"
    )
    body = if_revisit("X''", otherwise="payload")
    fields = {
        "WARC-Type": if_revisit("'revisit'", otherwise="'response'"),
        "WARC-Record-ID": build_record_id(""),
        "WARC-Date": literal(warc_date),
        "WARC-Target-URI": "url",
        "WARC-Page-ID": "page_id",
        "WARC-Payload-Digest": "concat('sha1:', sha1(payload))",
        "WARC-Profile": if_revisit(literal(_REVISIT_PROFILE)),
        "WARC-Refers-To": if_revisit(build_record_id("original.")),
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": if_revisit(literal(warc_date)),
        "WARC-Refers-To-Page-ID": "original.page_id",
        "Content-Type": "'application/http;msgtype=response'",
        "Content-Length": f"length({http_headers}) + length({body})",
    }
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    headers = f"concat(concat_ws({literal(_LINE_END)}, 'WARC/1.1', {lines}), {literal(_HEAD_END)}, {http_headers})"
    return f"concat(binary({headers}), {body}, binary({literal(_HEAD_END)}))"


def _parse_record(content: bytes) -> tuple:
    fields, body = _split_headers_and_body(content)
    http_fields, payload = _split_headers_and_body(
        body[: int(fields["Content-Length"])]
    )
    page_id, refers_to = (
        fields.get(name) and int(fields[name])
        for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        fields["WARC-Record-ID"],
        payload if fields["WARC-Type"] == "response" else None,
        int(http_fields["Content-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        refers_to,
        fields.get("WARC-Refers-To-Target-URI"),
        fields.get("WARC-Refers-To"),
    )


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields and body, skipping the start line."""
    headers, _, body = message.partition(_HEAD_END.encode())
    return (
        dict(line.split(": ", 1) for line in headers.decode().split(_LINE_END)[1:]),
        body,
    )
