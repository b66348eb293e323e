"""Generate small test datasets that combine edge-case values for every column.

All posts, accounts and malformed lines are synthetic.
"""

import csv
import io
import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postlens.schemas import DUMP_COLUMNS

TEXTS = [
    None,
    "",
    " \t\r\n",
    "\xa0",
    "düz bir ileti",
    "düz bir ileti",
    ' a "q", b\\ ',
    '"',
    '""x',
    'sonu ters bölü\\"',
    "l1\nl2\r\nl3\rl4\n",
    "a, b,10,20,true",
    "#etiket ilk sırada",
    "IŞIK İyi Straße ﬁ ς s\u0327 q\u0301 ❤\ufe0f 𝐚ｂ ´",
    "Bir. İki!?\u2028Üç 3.5 x.y\x1c\x85 SLM slm",
    "\x00\x01sıfır\x00içinde\x1f",
    "uzun, " * 2500 + "son",
]
COUNTS = [None, "", "0", "7", "7", " 12\t", "+5", "-1"]
COUNTS += ["12.0", "12,400", "n/a", "٣", "1\x7f", "9" * 19]
DATES = [
    None,
    "",
    "2019-03-07",
    "2019-03-07-",
    "2019-03-",
    "a-b-c",
    "--x",
    "2019/03/07",
    "ı-😂-z",
]
TIMES = [
    None,
    "2020-01-31 23:59",
    "2020-01-02 03:04",
    " x2020-01",
    "2019-12 2020-01",
    "31.01.2020",
]
FEED_TIMES = [
    None,
    "Thu Jan 02 06:01:15 +0000 2020",
    "Mon Jan 02 07:59:59 +0000 2020",
    "Thu Jan 02 01:30:00 +0300 2020",
    "Sun Mar 08 02:30:00 +0000 2020",
    "Sun Feb 30 06:01:15 +0000 2020",
    "Thu Jan 02 25:01:15 +0000 2020",
    "Thu JAN 02 06:01:15 +0000 2020",
    "Thu Jan 02 06:01:15 +0000 2020\n",
    "Thu Jan 02 06:01",
    "Thu Jan 02 06:01:15 +9999 2020",
    "Xyz Jan 02 06:01:15 +0000 2020",
]
LANGUAGES = ["tr"] * 8 + ["TR", " tr", "en", None]
DAY_HOUR_PARTITIONS = [
    ("01", "00"),
    ("02", "06"),
    ("02", "06"),
    ("02", "07"),
    ("06", "23"),
    ("08", "00"),
]
MALFORMED_LINES = [
    "",
    " \t",
    "12",
    "null",
    "retrying",
    '{"lang":"tr"',
    '{"lang":"tr"} debris',
    '{"lang":"tr"}{"lang":"tr"}',
    '[{"lang":"tr"}]',
    '{"id":2,"lang":"tr"},null]} junk',
    '{"lang":"tr"},{"_seal":"0"}]',
    "{'lang':'tr'}",
]
SPARSE_LINES = [
    "{}",
    ' {"lang" : "\\u0074r", "rare": {"a": {"b": [], "c": {}}, "B": 1.5}} ',
    '{"delete":{}}',
    '{"limit":{"track":3},"delete":null}',
    '{"lang":"en","quoted_status":{"lang":"tr","user":{"verified":true}}}',
]
RECORD_LINES = [
    "",
    "\r",
    "a,1,2,true",
    ",1,-2,true\r\r",
    "a, b,1,2,false,3,4,true",
    "1,2,true",
]
RECORD_LINES += [
    "a,1,2,True",
    "a,1,2,true ",
    f"😂,{'9' * 20},0,false",
    "x\u2028y,0,0,true",
    " a,1",
]
FOLDERS = [
    "flagged/2019_01",
    "flagged/2019_02",
    "archive/02_06",
    "archive/02_07",
    "archive/10_10",
]
MARKER_FILES = [
    ("flagged/2019_01", "_SUCCESS"),
    ("flagged/2019_02", "._SUCCESS.crc"),
    ("archive/02_06", "_SUCCESS"),
    ("archive/02_07", "_temporary"),
    ("archive/06_23", "_SUCCESS"),
]
LEXICON = [("slm", "selam"), ("SLM", "merhaba"), ("selam", "x"), ("ışık", "nur topu")]
LEXICON += [(None, "y"), ("bir", None)]


def write(output_dir: Path, like: str) -> str:
    """Write every table with edge-case rows, using its schema from the ``like`` directory."""
    return _write_tables(output_dir, like, _generate_tables())


def write_empty_tables(output_dir: Path, like: str) -> str:
    """Write every table with no rows, except for ``saved_models``."""
    tables = {
        name: rows if name == "saved_models" else []
        for name, rows in _generate_tables().items()
    }
    return _write_tables(output_dir, like, tables)


def _write_tables(output_dir: Path, like: str, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_tables() -> dict[str, list[dict]]:
    choice = random.Random(7).choice

    def make_dump_record() -> dict:
        return {
            "tweetid": choice([None, "1", "2"]),
            "userid": choice([None, "", "u1", "u1", "u1", "U1", "u2", "a-b-c"]),
            "user_profile_description": choice(TEXTS[:-1]),
            "follower_count": choice(COUNTS),
            "following_count": choice(COUNTS),
            "account_creation_date": choice(DATES),
            "tweet_language": choice(LANGUAGES),
            "tweet_text": choice(TEXTS),
            "tweet_time": choice(TIMES),
            "is_retweet": choice(["false"] * 6 + ["False", "true", None]),
            "source_file": choice(["posts_2020_01.csv", "posts_2020_02.csv"]),
        }

    def make_archive_post() -> dict:
        user = {
            "id": choice([None, 1, 1, 2]),
            "description": choice(TEXTS[:-1]),
            "followers_count": choice([None, 0, 5, 5, 2**62]),
            "friends_count": choice([None, -1, 3, 3, 4]),
            "created_at": choice(FEED_TIMES),
            "verified": choice([None, False, True, True, True]),
        }
        return {
            "id": choice([None, *range(30)]),
            "created_at": choice(FEED_TIMES),
            "text": choice(TEXTS),
            "lang": choice(LANGUAGES),
            "user": choice([None] + [user] * 9),
            "extended_tweet": choice([None, None, {}, {"full_text": choice(TEXTS)}]),
            "retweeted_status": choice([None] * 6 + [{}, {"id": 4}]),
        }

    def choose_partition() -> dict:
        return dict(zip(("day", "hour"), choice(DAY_HOUR_PARTITIONS)))

    def make_archive_line(line: str) -> dict:
        partition = choose_partition()
        is_late = partition["hour"] == "06" and choice([False, True])
        fetched_at = (
            datetime(2020, 2, 1) if is_late else datetime(2020, 1, 31, 23, 59, 59)
        )
        file_name = choice(["00.json.bz2", "a b+c.json.bz2"])
        return partition | {
            "file_name": file_name,
            "fetched_at": fetched_at,
            "line": line,
        }

    def make_csv_dump(n_records: int, line_terminator: str, quoting: int) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_terminator, quoting=quoting)
        writer.writerow(DUMP_COLUMNS)
        for _ in range(n_records):
            fields = [*map(make_dump_record().get, DUMP_COLUMNS), "extra"]
            writer.writerow(fields[: choice([0, 3, 10, 12, 14, 13, 13, 13, 13])])
        return buffer.getvalue()

    def make_vector() -> list:
        return [choice([-1, -0.125, 0, 0.5]) for _ in range(768)]

    def make_model(model_id: int, encoder: str, scale: float) -> dict:
        weights = [value * scale for value in make_vector()]
        params = {"threshold": 0.5, "intercept": -scale, "coefficients": weights}
        return {"model_id": model_id, "encoder": encoder} | params

    vectors = [make_vector() for _ in range(12)] + [
        None,
        [],
        [1.0],
        make_vector() + [0],
    ]
    vectors += [
        make_vector()[1:] + [invalid]
        for invalid in (None, *map(float, ("nan", "inf", "-inf")))
    ]
    lines = [
        json.dumps(make_archive_post(), ensure_ascii=choice([False, True]))
        for _ in range(200)
    ]
    csv_dumps = {
        "lf.csv": make_csv_dump(60, "\n", csv.QUOTE_MINIMAL),
        "crlf + more.csv": make_csv_dump(60, "\r\n", csv.QUOTE_MINIMAL),
        "quoted.csv": make_csv_dump(60, "\r\n", csv.QUOTE_ALL),
        "header.csv": make_csv_dump(0, "\r\n", csv.QUOTE_MINIMAL),
    }
    model_specs = [
        ("cased", 0.5),
        ("cased", 256),
        ("uncased", 1),
        ("dense", 1 / 64),
        ("dense", 0),
    ]
    return {
        "flagged_posts": [make_dump_record() for _ in range(300)],
        "flagged_accounts": [
            make_dump_record() | {"userid": choice([None, "u1", "u9"])}
            for _ in range(40)
        ],
        "dump_files": [
            {"file_name": name, "content": text} for name, text in csv_dumps.items()
        ],
        "archive_posts": [make_archive_post() | choose_partition() for _ in range(300)]
        + [choose_partition()],
        "archive_lines": [
            make_archive_line(line)
            for line in lines + 2 * (MALFORMED_LINES + SPARSE_LINES)
        ],
        "output_lines": [
            {"folder": folder, "file_name": file_name, "line": line}
            for folder in FOLDERS
            for file_name in (
                "part-00000",
                "part-00001",
                ".part-00000.tmp",
                "preview.txt",
            )
            for line in RECORD_LINES
        ],
        "output_markers": [
            {"folder": folder, "file_name": file_name}
            for folder, file_name in MARKER_FILES
        ],
        "labelled_posts": [
            make_dump_record()
            | {"post_id": n, "label": choice([0, 1, 1])}
            | {"account_creation_date": choice(DATES + FEED_TIMES)}
            for n in range(120)
        ],
        "post_vectors": [
            {"vector_id": n, "features": features, "label": choice([0, 1])}
            for n, features in enumerate(3 * vectors)
        ],
        "saved_models": [make_model(n, *spec) for n, spec in enumerate(model_specs, 1)],
        "spelling_lexicon": [
            dict(zip(("variant", "standard"), entry)) for entry in LEXICON
        ],
    }
