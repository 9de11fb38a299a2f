"""Write web pages to WARC archives and read archives that contain segmented records.

Both paths use Spark's built-in readers and output committers, so they work on any file system that
Spark supports, and task retries do not produce duplicate records.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm import frames
from patronage.llm.kernels import warc_format
from patronage.sources.folders import resolve_hadoop_path
from patronage.workspace import checkpoint_compact

_HEADER_COLUMNS = (
    "record_id",
    "record_type",
    "page_id",
    "url",
    "payload_digest",
    "refers_to",
)
_COLUMNS = (*_HEADER_COLUMNS, "payload", "n_segments", "problem")
# A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MiB.
_MAX_SEGMENT_BYTES = 1 << 23
_MAX_CONCURRENT_RENAMES = 16


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = 1 << 14,
    chunk_bytes: int = 1 << 12,
    file_bytes: int = 1 << 26,
    gzip_level: int = 1,
    suffix: str | None = ".warc.gz",
) -> None:
    """Write `page_id`, `url` and `html` as gzipped WARC files in a new `output_dir`.

    Each page is stored as a chunked HTTP response and split into continuation records every
    `segment_bytes`, so no file holds more than `file_bytes` of record blocks. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: the page with the smallest id is written as the
    response, and the rest as revisit records that refer to it.

    Null html is treated as empty. A null id or URL is omitted from the header, and null ids sort
    last. Control characters and spaces in URLs are percent-encoded. Every row produces a record, so
    a duplicate row becomes a revisit. Other columns are ignored, and empty input writes no records.

    Spark writes `.txt` files, which are then renamed to use `suffix`. Pass None where a rename is a
    copy, such as on an object store: `read_warc` detects archives by their content.
    """
    if not (0 < segment_bytes <= _MAX_SEGMENT_BYTES and chunk_bytes > 0):
        raise ValueError(
            f"sizes must be positive, and segments at most {_MAX_SEGMENT_BYTES} bytes"
        )
    warc_date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    writer = warc_format.WarcWriter(warc_date, segment_bytes, chunk_bytes, gzip_level)
    gzip_members = _prepare_captures(pages, min_revisit_bytes).mapInArrow(
        writer.members, "content binary"
    )
    # Strip each member's trailing zero byte, since the text writer adds it back as the separator.
    ends_in_zero = F.endswith("content", F.lit(b"\0"))
    trimmed = F.when(
        ends_in_zero, F.substring("content", 1, F.length("content") - 1).cast("string")
    )
    lines = gzip_members.select(
        trimmed.otherwise(F.raise_error("a record's header exceeds 8 MiB"))
    )
    records_per_file = max(1, file_bytes // segment_bytes)
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    if suffix is not None:
        _rename_with_suffix(pages.sparkSession, output_dir, suffix)


def _rename_with_suffix(spark: SparkSession, output_dir: str, suffix: str) -> None:
    file_system, dir_path = resolve_hadoop_path(spark, output_dir)

    def rename_file(path: str) -> None:
        src, dst = (
            resolve_hadoop_path(spark, name)[1]
            for name in (path, path.removesuffix(".txt") + suffix)
        )
        if not file_system.rename(src, dst):
            raise OSError(f"could not rename {path}")

    paths = (status.getPath().toString() for status in file_system.listStatus(dir_path))
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_file, (path for path in paths if path.endswith(".txt"))))


def _prepare_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record name and set the payload of revisits to null.

    A revisited response is named after its digest, so revisits can refer to it without a lookup.
    """
    payload = frames.utf8_bytes("html")
    digest = F.sha1(payload).alias("digest")
    pages = pages.select("page_id", "url", digest, payload.alias("payload"))
    page_digests = checkpoint_compact(
        pages.where(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    first_page = F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first")
    digest_counts = page_digests.groupBy("digest").agg(
        first_page, F.count("*").alias("n_pages")
    )
    duplicates = frames.PrefilteredJoin(
        digest_counts.where("n_pages > 1"), "digest", skewed_like=page_digests
    )

    original_columns = "first.page_id", "first.url", "digest"
    originals = duplicates.inner(pages).select(*original_columns, "payload").distinct()
    revisits = duplicates.lookup.keep(page_digests).exceptAll(
        duplicates.lookup.table.select(*original_columns)
    )
    standalone_pages = (
        duplicates.left(pages).where("first IS NULL").select(*pages.columns)
    )
    unreferenced = standalone_pages.unionByName(revisits, allowMissingColumns=True)
    unique_name = F.concat_ws("/", "digest", F.monotonically_increasing_id()).alias(
        "name"
    )
    return unreferenced.select(unique_name, "*").union(originals.select("digest", "*"))


def read_warc(spark: SparkSession, path: str, *columns: Column | str) -> DataFrame:
    """Read the plain or gzipped archives under `path`, returning one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `payload_digest`, `refers_to`,
    `payload`, `n_segments` and `problem`. HTTP headers and chunk framing are stripped from the
    payload. If segments are missing, or the total length, framing or digest is invalid, the payload
    is null and `problem` gives the reason. A corrupt file yields the records before the corruption,
    plus one such error row.

    The archives are parsed once and checkpointed. Pass column names or expressions as `columns` to
    store only what you need. Each file is read whole by one task, so it must fit in memory.

    Segments may span files and appear in any order. Adjacent segments that form a complete record
    are reassembled during parsing, and copies of them elsewhere are ignored. Only the remaining
    segments are shuffled and deduplicated. A record archived in full twice yields two rows.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    parsed = files.mapInArrow(
        warc_format.parse_files, from_arrow_schema(warc_format.RECORD_SCHEMA)
    )
    columns = columns or _COLUMNS
    is_complete = F.isnotnull("n_segments")
    checkpointed = checkpoint_compact(
        parsed.withColumn("payload", F.when(is_complete, F.col("content"))).select(
            F.when(is_complete, F.struct(*columns)).alias("record"),
            F.when(~is_complete, F.struct(*parsed.columns)).alias("segment"),
            F.when(F.col("n_segments") > 1, F.col("record_id")).alias("record_id"),
        )
    )
    reassembled = _reassemble_segments(
        checkpointed.where("segment IS NOT NULL").select("segment.*")
    )
    remaining = reassembled.join(
        checkpointed.select("record_id").dropna(), "record_id", "anti"
    )
    return remaining.select(*columns).union(
        checkpointed.where("record IS NOT NULL").select("record.*")
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    part = F.struct(F.col("segment_number").alias("number"), "total_length", "content")
    header = F.when(
        F.col("segment_number") == 1, F.struct(*_HEADER_COLUMNS, "content_type")
    )
    records = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("origin")
    ).agg(
        F.array_distinct(F.array_sort(F.collect_list(part))).alias("parts"),
        F.min(header).alias("header"),
    )
    validated = records.withColumn("gap", _check_segments(F.col("parts")))
    block = F.array_join(F.col("parts.content").cast("array<string>"), "").cast(
        "binary"
    )
    complete_block = F.when(F.isnull("gap"), block)
    decoded = frames.apply_arrow_kernel(
        warc_format.payloads, warc_format.PAYLOAD_TYPE, complete_block, "header"
    )
    header_fields = (F.col("header")[name] for name in _HEADER_COLUMNS[1:])
    problem = F.coalesce("gap", decoded.problem)
    reassembled = validated.select(
        "origin", *header_fields, decoded.content, F.size("parts"), problem
    )
    return reassembled.toDF(*_COLUMNS)


def _check_segments(parts: Column) -> Column:
    declared_length = F.element_at(parts, -1).total_length
    actual_length = F.aggregate(
        parts, F.lit(0).cast("long"), lambda acc, part: acc + F.length(part.content)
    )
    in_sequence = parts.number == F.sequence(F.lit(1).cast("long"), F.size(parts))
    sequence_error = F.when(
        ~in_sequence | declared_length.isNull(), "missing or conflicting segments"
    )
    return sequence_error.when(declared_length != actual_length, "wrong total length")
