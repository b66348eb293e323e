"""Write web pages to deduplicated WARC archives, and read archives as DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from postlens.llm.runtime import prepare_workers, sanitize_utf8
from postlens.llm.skew import group_size, skew_join
from postlens.llm.warc_source import WarcSource
from postlens.workspace import store

PAGE_ID_HEADER = "Page-ID"
ORIGINAL_ID_HEADER = "Refers-To-Page-ID"
DIGEST_PREFIX = "sha256:"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register_source(spark: SparkSession) -> None:
    """Register the ``warc`` data source in a session."""
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)
    # Spark resolves formats through the calling thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
) -> DataFrame:
    """Read a WARC file, or a directory's ``.warc`` and ``.warc.gz`` files, as one row per record.

    Predicates in ``where`` on ``record_type``, ``record_id``, ``date``, ``target_uri``,
    ``payload_digest``, ``refers_to``, ``content_type`` or ``content_length`` are pushed down to the
    headers, so the payloads of non-matching records are never decoded. The other columns are
    ``headers``, ``file``, ``offset`` and, unless ``payloads`` is false, ``http_status``,
    ``http_headers`` and ``payload``. A missing path or a corrupt file raises an error.
    """
    register_source(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    options = {
        "payloads": payloads,
        "partitionBytes": partition_bytes,
        "pushdown": True,
    }
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.load(path, "warc", minPartitions=parallelism, **options)
    filtered = records if where is None else records.filter(where)
    # A non-deterministic filter acts as a pushdown barrier. It keeps the caller's later filters out
    # of the reader, where Spark would cache them and apply them to every use of this DataFrame.
    return filtered.filter(spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 100
) -> None:
    """Append one record per ``page_id, url, html`` row to the archives in the directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record, and the others as revisit records that refer to it and keep only
    their HTTP headers. ``date`` is the capture timestamp, such as ``2024-05-01T00:00:00Z``.

    Null html is written as an empty payload, and a null url as ``about:blank``. A page with a null
    id is always a response. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    register_source(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        coalesce(sanitize_utf8("url"), lit("about:blank")).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicate_groups = by_digest.agg(
        F.min("page_id").alias("first"), group_size()
    ).filter("size > 1")
    # Short payloads can be the most skewed, so give them a null key, which is spread over all tasks.
    join_key = when(length("payload") >= min_revisit_bytes, col("digest"))
    duplicate_lookup = store(
        duplicate_groups.withColumnRenamed("digest", "key"), "payloads"
    )
    joined = skew_join(
        captures.withColumn("key", join_key), duplicate_lookup, "key", "page_id", "left"
    )
    original_id = when(col("first") < col("page_id"), col("first"))
    _build_warc_records(joined, original_id, date).write.save(path, "warc", "append")


def _build_warc_records(
    captures: DataFrame, original_id: Column, date: str
) -> DataFrame:
    is_revisit = original_id.isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(
            coalesce(col("page_id").cast("string"), "url"), date
        ),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit(DIGEST_PREFIX), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(original_id.cast("string"), date)
        ),
        "Content-Type": lit("application/http; msgtype=response"),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        ORIGINAL_ID_HEADER: original_id.cast("string"),
    }
    http_head = concat(lit(_HTTP_HEAD), length("payload"), lit("\r\n\r\n")).cast(
        "binary"
    )
    return captures.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        when(is_revisit, http_head)
        .otherwise(concat(http_head, "payload"))
        .alias("block"),
    )


def _record_id(page_key: Column, date: str) -> Column:
    """Build a deterministic UUID, so a revisit can reference its response record without a join."""
    md5_hex = md5(concat_ws(" ", lit(date), page_key, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
