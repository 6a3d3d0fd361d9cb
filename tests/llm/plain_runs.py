"""Brute-force reference for periodic run detection that checks every period at every word."""

import hashlib
import re
from fractions import Fraction
from itertools import groupby


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_runs(
    words: list[str], min_repeats: int = 4, min_length: int = 6
) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run, sorted by start and then period."""
    runs = []
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_length, min_repeats * period):
                span = words[start : start + count + period]
                if all(span[shift:] != span[:-shift] for shift in range(1, period)):
                    runs.append((start, len(span), period))
            start += count
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_collapsed_text(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """Drop each run's words after its first period and join the remaining words."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def reference_report(words: list[str]) -> tuple:
    """Return the expected run report row for a document, excluding its ID."""
    runs = reference_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    texts = "".join(
        "{},{},{}\n".format(*run) for run in runs
    ), reference_collapsed_text(words, runs)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        len(runs),
        *top_run_stats,
        *[hashlib.sha256(text.encode()).hexdigest() for text in texts],
    )
