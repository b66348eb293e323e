"""SQL fragments shared by multiple queries."""

IS_FLAGGED = (
    "tweet_language = 'tr' AND is_retweet = 'false' AND contains(tweet_time, '2020-01')"
)
IS_ORIGINAL = "lang = 'tr' AND retweeted_status IS NULL"
IS_VERIFIED = f'{IS_ORIGINAL} AND "user".verified'
FULL_TEXT = "coalesce(extended_tweet.full_text, text)"
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
TEXT_RECORD_PATTERN = r"(?s)^(.*),(-?\d+),(-?\d+),(true|false)$"

CREATION_MONTH = """CASE
    WHEN account_creation_date IS NULL THEN 'null'
    WHEN len(string_split(rtrim(account_creation_date, '-'), '-')) = 3
        THEN array_to_string(string_split(account_creation_date, '-')[1:2], '-')
    ELSE 'unknown' END"""

MESSAGE_CANONICAL_COLUMNS = f"""
    "user".description AS user_profile_description, "user".followers_count AS follower_count,
    "user".friends_count AS following_count, "user".created_at AS account_creation_date,
    {FULL_TEXT} AS tweet_text, created_at AS tweet_time"""

# Archive lines that are valid JSON objects, with their fields parsed into columns.
MESSAGES = """(
    SELECT *, unnest(json_transform(TRY_CAST(line AS JSON), '{
        "id": "BIGINT", "created_at": "VARCHAR", "text": "VARCHAR", "lang": "VARCHAR",
        "user": {"description": "VARCHAR", "followers_count": "BIGINT", "friends_count": "BIGINT",
                 "created_at": "VARCHAR", "verified": "BOOLEAN"},
        "extended_tweet": {"full_text": "VARCHAR"},
        "retweeted_status": "VARCHAR", "delete": "VARCHAR", "limit": "VARCHAR"}'))
    FROM archive_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END)"""

HAS_REQUIRED_FIELDS = """text IS NOT NULL AND lang IS NOT NULL AND "user".verified IS NOT NULL
    AND "user".followers_count IS NOT NULL AND "user".friends_count IS NOT NULL"""

COMMITTED_LINES = """(
    SELECT folder, rtrim(line, chr(13)) AS line FROM output_lines
    WHERE starts_with(file_name, 'part-')
      AND folder IN (SELECT folder FROM output_markers WHERE file_name = '_SUCCESS'))"""

VALID_VECTORS = """(
    SELECT * FROM post_vectors
    WHERE len(features) = 768 AND len(list_filter(features, lambda x: isfinite(x))) = 768)"""

SCORED_VECTORS = f"""(
    SELECT model_id, vector_id, label,
           intercept + list_dot_product(coefficients, features::DOUBLE[]) AS margin,
           1 / (1 + exp(-margin)) AS probability, (probability > threshold)::INT AS prediction
    FROM saved_models JOIN {VALID_VECTORS} ON encoder = 'dense')"""

SCORED_MESSAGES = rf"""(
    SELECT model_id, id, author_id, day, hour,
           intercept + coalesce(list_sum(list_select(coefficients, positions)), 0) AS margin,
           1 / (1 + exp(-margin)) AS probability, (probability > threshold)::INT AS prediction
    FROM saved_models JOIN (
        SELECT id, "user".id AS author_id, day, hour, list_distinct(list_transform(
                   regexp_extract_all({FULL_TEXT}, '[\pL\pN]+'),
                   lambda token: ('0x' || md5(token)[:8])::BIGINT % 768 + 1)) AS positions
        FROM archive_posts WHERE {IS_ORIGINAL} AND {FULL_TEXT} IS NOT NULL
    ) ON encoder = 'cased')"""


def trim_text(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def clean_text(expr: str) -> str:
    return rf"regexp_replace({trim_text(expr)}, '[\t\r\n]+', ' ', 'g')"


def parse_bigint(expr: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({trim_text(expr)}, '^[+-]?[0-9]+$'), '') AS BIGINT)"


def csv_roundtrip(source_query: str) -> str:
    """Build SQL that simulates writing ``source_query`` to canonical CSV and reading it back."""
    return f"""
        SELECT nullif({trim_text("user_profile_description")}, '') AS user_profile_description,
               follower_count, following_count,
               nullif({trim_text("account_creation_date")}, '') AS account_creation_date,
               nullif({trim_text("tweet_text")}, '') AS tweet_text,
               nullif({trim_text("tweet_time")}, '') AS tweet_time
        FROM ({source_query})"""


RECORD_CANONICAL_COLUMNS = f"""
    user_profile_description, {parse_bigint("follower_count")} AS follower_count,
    {parse_bigint("following_count")} AS following_count, account_creation_date, tweet_text, tweet_time"""

TEXT_RECORD = f"""{clean_text(FULL_TEXT)} || ',' || "user".followers_count
    || ',' || "user".friends_count || ',' || "user".verified"""
