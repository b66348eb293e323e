"""Queries that run each operator with production settings on the tables in a data directory.

The tables are ``documents`` (``doc_id, text``), ``labels`` (``doc_id, quality, toxic``),
``embeddings`` (``vec_id, embedding``) and ``pages`` (``page_id, url, html``). Large outputs such as
token ids and payloads are reported as digests, which makes runs easy to compare. The constants
ending in ``_SQL`` are DuckDB reference queries that define the expected results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, replace, sha2, when

from postlens.llm import (
    bpe,
    embeddings,
    licenses,
    packing,
    quality,
    toxicity,
    web_archive,
)
from postlens.llm.embedding_dedup import embedding_groups
from postlens.llm.near_dedup import near_duplicate_groups
from postlens.llm.tokenization import tokenizer_path
from postlens.llm.top_k import max_score_search
from postlens.llm.url_filter import ALLOW, BLOCK, classify_pages
from postlens.sources.tables import read_table, create_small_table
from postlens.workspace import create_scratch_dir

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
# Placeholder, because the pages table has no fetch timestamp.
CAPTURE_DATE = "1970-01-01T00:00:00Z"
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Train the classifier chain on ``labels.toxic``, using keywords for unlabelled categories."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.train_chain(documents, labels, cues=toxicity.CATEGORY_KEYWORDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, overall and by category."""
    return toxicity.score_toxicity(
        _read_documents(spark, data_dir), toxicity_chain(spark, data_dir)
    )


def is_held_out() -> Column:
    """Return a predicate for the third of ids whose quality labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality model on ``labels.quality``, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality.train_quality_model(_read_documents(spark, data_dir), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, high-quality probability and predicted label."""
    scored = quality.score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens."""
    return packing.pack_documents(
        documents, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence position of each document piece, with the CRC-32 of its tokens."""
    pieces = training_pieces(_read_documents(spark, data_dir))
    checksum = crc32("token_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode_documents(_read_documents(spark, data_dir), tokenizer_file)
    return bpe.decode_documents(encoded, tokenizer_file).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity >= 0.9 and its resulting group."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th vector, quantised to 1/256 steps."""
    valid_df = read_table(spark, data_dir, "embeddings").filter(
        embeddings.is_finite("embedding")
    )
    corpus = valid_df.select(
        col("vec_id").alias("id"),
        embeddings.positions("embedding").alias("terms"),
        embeddings.quantize_weights("embedding", 256).alias("weights"),
    )
    top_hits = max_score_search(corpus, corpus.filter("id % 50 = 0"), k=5)
    return top_hits.withColumnRenamed("id", "vec_id")


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and report how each page is stored."""
    warc_dir = create_scratch_dir(spark, "warc")
    web_archive.archive_pages(
        read_table(spark, data_dir, "pages"), warc_dir, CAPTURE_DATE
    )

    def get_header_as_long(header: str) -> Column:
        return col("headers")[header.lower()].cast("long")

    records = web_archive.read_warc(
        spark, warc_dir, "record_type IN ('response', 'revisit')"
    )
    # Responses use their own payload. Revisits have none, so use the original's from the headers.
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    header_digest = replace("payload_digest", lit(web_archive.DIGEST_PREFIX))
    return records.select(
        get_header_as_long(web_archive.PAGE_ID_HEADER).alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        get_header_as_long(web_archive.ORIGINAL_ID_HEADER).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND first < page_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first, NULL) AS refers_to
FROM payloads
"""


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the positions of exact base phrase matches."""
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir))
    base_hits = F.filter(
        "matches", lambda m: (m["edits"] == 0) & m["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_hits).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "matches",
    )


BASE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS word,
           unnest(words) AS a, unnest(words[2:]) AS b, unnest(words[3:]) AS c
    FROM split
), found AS (
    SELECT doc_id, word, CASE WHEN a = 'cc' AND b = 'by' THEN 'cc-by'
        WHEN a = 'general' AND b = 'public' AND c = 'license' THEN 'gpl'
        WHEN a = 'all' AND b = 'rights' AND c = 'reserved' THEN 'reserved' END AS label
    FROM places WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(word) AS n_base,
       min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and similarity >= 0.8."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed under `URL_RULES`, directly or through its aliases."""
    rule_rows = [dict(zip(("action", "host", "path"), rule)) for rule in URL_RULES]
    rules = create_small_table(
        spark, rule_rows, "action string, host string, path string"
    )
    return classify_pages(read_table(spark, data_dir, "pages"), rules)


OWN_URL_RULES_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(action, domain, prefix)
    ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)
