"""Small test inputs for the corpus operators. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "?!",
    "It's  a tie.\n\n We'll   see \u00a0 \u3000x ",
    "It's  a tie.\n\n We'll   see \u00a0 \u3000x ",
    "İSTANBUL ΟΔΟΣ Straße ﬁ e\u0301 \u0301 😀👍🏽 中文 ٣ 12345",
    "\x00nul\x01 \x1c\x85 \u2028end\ufeff",
    "a  <|endoftext|> b<|startoftext|><|endoftext|>c <|ENDOFTEXT|>",
    "a" * 5001 + " " + "ab" * 3000,
    " ".join(f"long{n % 977} text" for n in range(40_000)),
]

# Names that collide with the operators' output and internal columns.
_CLASHING_COLUMNS = (
    "score size node parent component class_id kept key rank start length offset token_ids labels"
    " matches host path rule verdict vector number first digest payload draw row _salt _listed_id"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "ve",
        "dor",
        "pi",
        "an",
        "el",
        "os",
    ]
    words = []
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3])))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.title() if starts_sentence else word) + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text`` with unique tokens."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``doc_id, text`` pairs, adding columns with clashing names."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
