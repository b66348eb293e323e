"""Unicode normalisation, combining mark removal and case folding.

Spark has no SQL function for normalisation or full case folding, but it bundles the ICU library.
Calling ICU through ``try_reflect`` avoids Python workers and returns null for values that cannot
be processed instead of failing the task. These calls block predicate pushdown, so filter before
normalising.
"""

import sys
import unicodedata
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, regexp_replace, try_reflect, when

NORMAL_FORMS = ("NFC", "NFKC", "NFD", "NFKD")


def _call_icu(class_name: str, method: str, text: Column | str, flag: bool) -> Column:
    result = try_reflect(lit(f"com.ibm.icu.{class_name}"), lit(method), text, lit(flag))
    return when(isnotnull(text), result)


def check_normal_form(form: str) -> None:
    """Raise ``ValueError`` unless ``form`` is one of the four Unicode normalisation forms."""
    if form not in NORMAL_FORMS:
        raise ValueError(
            f"unknown normal form {form!r}; choose from {', '.join(NORMAL_FORMS)}"
        )


def unicode_normalize(text: Column | str, form: str = "NFKC") -> Column:
    """Convert text to the given Unicode normalisation form."""
    check_normal_form(form)
    method = "compose" if form.endswith("C") else "decompose"
    return _call_icu("text.Normalizer", method, text, "K" in form)


def casefold(text: Column | str, turkish: bool = True) -> Column:
    """Apply full case folding. The Turkish rule folds ``I`` to ``ı`` and ``İ`` to ``i``."""
    return _call_icu("lang.UCharacter", "foldCase", text, not turkish)


def strip_combining(text: Column | str) -> Column:
    """Remove characters with a non-zero combining class. Keep variation selectors and joiners."""
    return regexp_replace(text, _build_combining_pattern(), "")


@cache
def _build_combining_pattern() -> str:
    code_points = map(
        ord, filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    )
    ranges = []
    for _, group in groupby(enumerate(code_points), key=lambda pair: pair[1] - pair[0]):
        run = [code_point for _, code_point in group]
        ranges.append(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}")
    # Two cheap checks skip the range list for ordinary letters. Cn covers marks newer than the JVM.
    return rf"[[^\x00-˿]&&[[\p{{M}}\p{{Cn}}]&&[{''.join(ranges)}]]]"
