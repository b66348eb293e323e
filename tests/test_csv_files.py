"""Tests for reading and writing the CSV dialect. The randomized records are synthetic."""

import random

import pytest

from postlens.sources.csv_files import detect_line_endings, read_csv, write_csv
from tests.support import sort_nulls_first, rows, setting, read_output_text, write_files

CSV_FRAGMENTS = [
    '"',
    '"',
    ",",
    "\\",
    "\n",
    "\r\n",
    "\rx",
    " ",
    "x",
    "ş",
    "#",
    "\t",
    "'",
    "\0",
]


def generate_random_csv(
    seed: int, n_records: int, line_endings=("\n", "\r\n"), fragments=CSV_FRAGMENTS
) -> tuple[str, list[tuple]]:
    """Return CSV text with random line endings and quoting, and its expected parsed rows."""
    rng = random.Random(seed)
    lines, expected = ["a,b,c"], []
    for _ in range(n_records):
        n_fields = rng.choice([0, 1, 2, 3, 3, 3, 5])
        fields = [
            "".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(n_fields)
        ]
        line = ",".join(
            (
                '"' + field.replace('"', '""') + '"'
                if set(field) & set('",\r\n') or rng.random() < 0.3
                else field
            )
            for field in fields
        )
        lines.append(line)
        if line:
            expected.append(tuple(field or None for field in [*fields, "", ""][:3]))
    return "".join(rng.choice(line_endings) + line for line in lines).lstrip(), expected


def test_parses_random_well_formed_files(spark, tmp_path):
    files = {f"{seed} +.csv": generate_random_csv(seed, 400) for seed in range(10)}
    write_files(tmp_path, {name: text for name, (text, _) in files.items()})
    expected = [
        (name, *row) for name, (_, file_rows) in files.items() for row in file_rows
    ]
    df = read_csv(spark, f"{tmp_path}/*.csv", "file")
    assert df.columns == ["file", "a", "b", "c"]
    assert rows(df) == sort_nulls_first(expected)


def test_preserves_quoted_carriage_return_at_end_of_record(spark, tmp_path):
    lf = 'a,b\n1,"x\r"\n"\r"\n2,"\r"\n3,y\n'
    crlf = 'a,b\r\n4,"x\r"\r\n5,"\n"\r\n6,y'
    folder = write_files(tmp_path, {"lf.csv": lf, "crlf.csv": crlf})
    assert rows(read_csv(spark, folder)) == [
        *[("\r", None), ("1", "x\r"), ("2", "\r"), ("3", "y")],
        *[("4", "x\r"), ("5", "\n"), ("6", "y")],
    ]


@pytest.mark.parametrize("split_bytes", [1500, 2**27])
def test_uses_per_file_line_endings_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    files = {
        "lf.csv": generate_random_csv(1, 1000, ["\n"], [*CSV_FRAGMENTS, "\r"]),
        "crlf.csv": generate_random_csv(2, 1000, ["\r\n"], [*CSV_FRAGMENTS, "\r"]),
        "mixed.csv": generate_random_csv(3, 1000),
        "changes late.csv": (
            "a,b,c\r\n" + "1,2,3\r\n" * 999 + "1,2,3\n",
            [("1", "2", "3")] * 1000,
        ),
    }
    folder = write_files(tmp_path, {name: text for name, (text, _) in files.items()})
    expected = [
        (name, *row) for name, (_, file_rows) in files.items() for row in file_rows
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        df = read_csv(spark, folder, "file")
        assert rows(df) == sort_nulls_first(expected)
        assert rows(df.select("b")) == sort_nulls_first(row[2:3] for row in expected)


@pytest.mark.parametrize(("usual", "other"), [("\n", "\r\n"), ("\r\n", "\n")])
@pytest.mark.parametrize("quoted", [True, False])
def test_detects_mixed_line_endings_on_any_line_unless_quoted(
    spark, tmp_path, usual, other, quoted
):
    record = f'"{other * 150}"{usual}' if quoted else f'"{usual * 150}"{other}'
    files = {f"{n}.csv": f"a{usual}" * n + record + f"z{usual}" for n in range(1, 70)}
    endings_df = detect_line_endings(spark, write_files(tmp_path, files)).select(
        "has_crlf", "has_lf"
    )
    assert (
        rows(endings_df)
        == [(usual == "\r\n" or not quoted, usual == "\n" or not quoted)] * 69
    )


def test_trust_header_is_ignored_for_crlf_header(spark, tmp_path):
    folder = write_files(tmp_path, {"x.csv": "a,b\r\n1,2\r\n"})
    assert rows(read_csv(spark, folder, trust_header=True)) == [("1", "2")]


def test_quoted_and_unquoted_empty_fields_are_null(spark, tmp_path):
    folder = write_files(tmp_path, {"x.csv": 'a,b\r\n"",\r\n,""\r\n'})
    assert rows(read_csv(spark, folder)) == [(None, None)] * 2


def test_allows_empty_and_duplicate_column_names(spark, tmp_path):
    folder = write_files(tmp_path, {"x.csv": ",a,a\n1,2,3\n"})
    assert rows(read_csv(spark, folder)) == [("1", "2", "3")]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    folder = write_files(tmp_path, {"x.csv": "a,b\n1,2\n", "y.csv": "b,a\n2,1\n"})
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, folder).collect()


def test_write_quotes_all_fields(spark, tmp_path):
    df = spark.createDataFrame(
        [(' a "q", b\\ ', 7, None)], "a string, b long, c string"
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert read_output_text(tmp_path / "out") == '"a","b","c"\n"a ""q"", b\\","7",""\n'


def test_round_trip_preserves_values_except_padding(spark, tmp_path):
    _, input_rows = generate_random_csv(1, 3000)
    write_csv(
        spark.createDataFrame(input_rows, "a string, b string, c string"),
        str(tmp_path / "out"),
    )
    padding = "".join(map(chr, range(33)))
    expected = [
        tuple((value or "").strip(padding) or None for value in row)
        for row in input_rows
    ]
    assert rows(read_csv(spark, str(tmp_path / "out"))) == sort_nulls_first(expected)
