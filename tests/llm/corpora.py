"""Synthetic documents shared across tests."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ra", "ne", "si"],
    "bb": ["sch", "ung", "ei", "ber", "ß", "öt", "ne"],
    "cc": ["да", "не", "ко", "ст", "ов", "ри", "ka"],
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate a text of ``n_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


LONG_TEXT = generate_text(0, 70_000)

# Covers nulls in every column, empty and very long texts, and duplicate texts, IDs and rows.
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 40), "aa", "web"),
    (1, generate_text(1, 40), "aa", "web"),
    (2, generate_text(1, 40), None, "news"),
    (2, generate_text(2, 25, "bb"), "bb", "news"),
    (3, None, "aa", "web"),
    (4, "", "bb", None),
    (5, " \t\r\n\x0b\x0c", None, None),
    (6, LONG_TEXT, "aa", "books"),
    (7, LONG_TEXT + " end", "aa", "books"),
    (8, "Two\u00a0words ÉCOLE\x00 😀", None, ""),
    (9, "12 + 34 = 46", "aa", "web"),
    (10, "KA lo", None, "web"),
    (11, "ka \n LO", None, "Web"),
    (-5, generate_text(3, 30, "cc"), "cc", None),
    (None, generate_text(3, 30, "cc"), "cc", "web"),
    (None, generate_text(4, 12), "aa", None),
    (None, None, None, None),
]
