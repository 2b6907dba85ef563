import os
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))

#: Texts made up to be odd: none, blank, very long, repeated, with unusual characters.
ODD_TEXTS = [
    None, "", " ", "\n\t", "a", "word", "two words", "Ünïcode ÀÉÎ straße 漢字 \U0001f600",
    "x" * 50_000, "again and " * 5_000, "The same words in a row, every one of them here.",
    "The same words in a row, every one of them here.", "1234", "\\ </turn> <turn>",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts, null keys and sources, repeated rows, and
    columns whose names the operators use themselves."""
    rows = [(i, text, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", i, "x", 0)
            for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no key", "en", "s1", 6, "x", 0), (3, ODD_TEXTS[3], None, "s0", 3, "x", 0)]
    return spark.createDataFrame(rows, (
        "doc_id long, text string, lang string, source string, n_chars long,"
        " score string, size int"))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
