"""Column expressions for Turkish morphology and informal spelling variants.

All functions expect words that have been case-folded using Turkish rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    endswith,
    greatest,
    least,
    left,
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

VOWELS = "aeıioöuü"
# Vowel harmony: the low and the high suffix vowel that follow each of the vowels above.
_LOW_VOWEL_HARMONY = "aeaeaeae"
_HIGH_VOWEL_HARMONY = "ıiıiuüuü"

# ASCII-folded inflectional suffixes, in attachment order.
# A stands for a low vowel, I for a high vowel, and D for d or t.
_NOUN_SLOTS = (
    ("lAr",),
    ("I?m", "I?n", "s?I", "I?mIz", "I?nIz"),
    ("[yn]?I", "[yn]?A", "n?DA", "n?DAn", "n?In", "y?lA"),
    ("DIr",),
)
_TENSES = ("I?yor", "y?AcA[kg]", "DI", "mIs", "mAlI", "mAk", "sA")
_VERB_SLOTS = (
    ("y?DI", "y?mIs", "y?sA"),
    ("m", "y?Im", "n", "sIn", "k", "y?Iz", "nIz", "sInIz", "lAr"),
)
_MAX_SUFFIX_LENGTH = 20
_MIN_STEM_LENGTH = 3

# The same letter three or more times in a row, except in three-letter words like "www" and "iii".
_ELONGATION_PATTERN = r"(\p{L})\1{2,}+(?:(?=\S)|(?<=\S{4}))"
# The question particle with its personal suffixes, "de" and "da" (too), and "ki" (that).
_PARTICLE_PATTERN = r"\A(?:m[ıiuü](?:y[ıiuü][mz]|s[ıiuü]n(?:[ıiuü]z)?)?|d[ae]|ki)\z"

# Maps standard verb suffixes to their colloquial forms.
_COLLOQUIAL_SUFFIXES = {
    "yorum": "yom",
    "yorsun": "yon",
    "yoruz": "yoz",
    "yorsunuz": "yonuz",
    "yorlar": "yolar",
    "yor": "yo",
    "acağım": "ıcam",
    "eceğim": "icem",
    "acağız": "ıcaz",
    "eceğiz": "icez",
    "acak": "ıcak",
    "ecek": "icek",
}


def ascii_form(word: Column | str) -> Column:
    """Replace Turkish letters with their ASCII equivalents: ``çok`` becomes ``cok``."""
    return translate(word, "çğıöşü", "cgiosu")


def consonant_form(word: Column | str) -> Column:
    """Remove vowels (``selam`` becomes ``slm``). Return null if fewer than three letters remain."""
    consonants = translate(word, VOWELS, "")
    return when(F.length(consonants) >= 3, consonants)


def spoken_form(word: Column | str) -> Column:
    """Return a verb's colloquial form (``geliyom`` for ``geliyorum``), or null for other words."""
    candidates = [
        when(endswith(word, lit(written)), regexp_replace(word, f"{written}$", spoken))
        for written, spoken in _COLLOQUIAL_SUFFIXES.items()
    ]
    return coalesce(*candidates)


def is_elongated(word: Column | str) -> Column:
    """Check for the same letter three times in a row (ignoring case), which no Turkish word has."""
    return regexp_like(word, lit(f"(?iu){_ELONGATION_PATTERN}"))


def unstretch(word: Column | str) -> Column:
    """Collapse letters that are repeated for emphasis: ``çoook`` becomes ``çok``."""
    return regexp_replace(word, _ELONGATION_PATTERN, "$1")


def is_particle(word: Column | str) -> Column:
    """Check whether a word is a particle that is pronounced as a suffix but written separately."""
    return regexp_like(word, lit(_PARTICLE_PATTERN))


def analyses(word: Column | str) -> Column:
    """Return every split of the word into a ``stem`` and an ``ending`` of inflectional suffixes.

    The ending may be empty. It is ASCII-folded and is not checked for vowel harmony.
    """
    folded, length = ascii_form(word), F.length(word)
    min_position = greatest(length - _MAX_SUFFIX_LENGTH, lit(_MIN_STEM_LENGTH))
    positions = sequence(least(min_position, length), length)

    def split_at(pos: Column) -> Column:
        return struct(
            left(word, pos).alias("stem"), substr(folded, pos + 1).alias("ending")
        )

    return F.filter(
        transform(positions, split_at),
        lambda split: split["ending"].rlike(_build_suffix_pattern()),
    )


def inflect(stem: Column | str, ending: Column | str) -> Column:
    """Attach an ending from `analyses` to a stem, restoring Turkish letters by vowel harmony."""
    suffix = regexp_replace(translate(ending, "g", "ğ"), "(?<=m[iu])s", "ş")

    def append_letter(word: Column, letter: Column) -> Column:
        last_vowel = regexp_extract(word, f"([{VOWELS}])[^{VOWELS}]*+$", 1)
        harmonized = (
            when(last_vowel == "", letter)
            .when(
                letter.isin("a", "e"), translate(last_vowel, VOWELS, _LOW_VOWEL_HARMONY)
            )
            .when(
                letter.isin("i", "u"),
                translate(last_vowel, VOWELS, _HIGH_VOWEL_HARMONY),
            )
        )
        return concat(word, harmonized.otherwise(letter))

    return aggregate(F.split(suffix, ""), stem, append_letter)


def match_case(word: Column | str, original: Column | str) -> Column:
    """Apply the casing of ``original`` (uppercase, capitalised or lowercase) to a folded word."""

    def to_upper(text: Column | str) -> Column:
        return upper(translate(text, "iı", "İI"))

    capitalized = concat(to_upper(substring(word, 1, 1)), substr(word, lit(2)))
    return (
        when(regexp_like(original, lit(r"\A\P{Lu}")), concat(word))
        .when(regexp_like(original, lit(r"\p{Ll}")), capitalized)
        .otherwise(to_upper(word))
    )


def _build_suffix_pattern() -> str:
    def build_optional_groups(slots: tuple[tuple[str, ...], ...]) -> str:
        return "".join(f"(?:{'|'.join(slot)})?" for slot in slots)

    verb_pattern = (
        f"(?:mA?)?(?:{'|'.join(_TENSES)}){build_optional_groups(_VERB_SLOTS)}"
    )
    placeholders = str.maketrans({"A": "[ae]", "I": "[iu]", "D": "[dt]"})
    return (
        "^(?:"
        + f"{build_optional_groups(_NOUN_SLOTS)}|{verb_pattern}".translate(placeholders)
        + ")$"
    )
