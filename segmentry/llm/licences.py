"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Text is split into sentences. Those containing a legal keyword are normalised and matched in full
against the patterns of known licence sentences. Ordered rules are then applied to the resulting
sequence of identifiers. All other sentences become gaps, which an ordinary notice cannot span.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from segmentry.llm.licence_rules import (
    CATEGORIES,
    NEGATION_PATTERN,
    GAP,
    COPYRIGHT_NOTICE,
    KEYWORDS,
    LATER_VERSIONS,
    LICENCE_NAME_PATTERNS,
    NAMING_SENTENCE_PATTERNS,
    ONWARDS,
    RULES,
    SENTENCE_PATTERNS,
    SPELLINGS,
    UNKNOWN,
    UNKNOWN_WORDING,
    LicenceRule,
)
from segmentry.llm.rows import AliasedFrame
from segmentry.llm.texts import text_bytes

_FINDINGS_SCHEMA = """
    array<struct<
        licence: string, category: string, sentences: array<string>, start: int, end: int,
        is_binding: boolean
    >>
"""

# Upper bounds on characters and lines per matched sentence, and on copyright holders per notice.
_MAX_SENTENCE_LENGTH = 1000
_MAX_LINES = 12
_MAX_COPYRIGHT_HOLDERS = 50

# Sentence boundaries: terminal punctuation followed by whitespace (except after an initial or
# abbreviation), a line containing only comment markers, or the number of a list item.
_SENTENCE_END = re.compile(
    r"[.!?](?<!\b[vV]\.)(?<!\b[vV]er\.)(?<! [A-Z]\.)(?! and | or )\s+"
    r"|\n[ \t\r#*/;%-]*+(?:\n\s*|\d\d?[.)] )"
)
# A line that does not begin in lowercase may start a sentence. An SPDX tag ends at the line break.
_LINE_END = re.compile(
    r"\n(?![ \t#*/;%-]*+[a-z])|(?i:license-identifier:)[^\n]{0,200}\n"
)
_WORD = re.compile(r"[^\W\d_]+|\d+|©|(?<=\d)\+")
_LATER_VERSIONS = re.compile(rf"\b{LATER_VERSIONS}\b")
_KNOWN_SENTENCE = re.compile(
    "|".join(f"(?P<{name}>{pattern})" for name, pattern in SENTENCE_PATTERNS.items())
)
_NAMING_SENTENCES = [re.compile(pattern) for pattern in NAMING_SENTENCE_PATTERNS]
_ANY_NAME = "|".join(
    f"(?P<{name}>{pattern})" for name, pattern in LICENCE_NAME_PATTERNS.items()
)
_EXCEPTION = r" with (?:\w+ ){1,4}(?:exception|note)(?: \d+)*"
_NAME = re.compile(rf"(?:the |an? )?(?:{_ANY_NAME})(?: licenses?)?(?:{_EXCEPTION})?")
_NEGATION = re.compile(NEGATION_PATTERN)
# A line opening with a capitalised grant starts a new sentence, so a preceding negation is ignored.
_CAPITALISED_GRANT = re.compile(r"\n\W*[A-Z][a-z]+ (?:[a-z]+ )*under\b")
_UNKNOWN = re.compile(rf"\b(?:{UNKNOWN_WORDING})\b")

# Encode each identifier as one character so that rules can be matched as regular expressions.
_IDENTIFIER_TO_CHAR = {
    name: chr(0x100 + i)
    for i, name in enumerate([GAP, UNKNOWN, *LICENCE_NAME_PATTERNS, *SENTENCE_PATTERNS])
}


class Sentence(NamedTuple):
    """A sentence identifier and its span. ``is_option`` marks licences offered as alternatives."""

    identifier: str
    start: int
    end: int
    is_option: bool = False


def scan_licences(docs: DataFrame, rules: Sequence[LicenceRule] = RULES) -> DataFrame:
    """Detect licence notices in the full text of each document, without a shuffle.

    ``findings`` lists every notice with its sentence identifiers and character span (zero-based,
    ``end`` exclusive). ``licences`` holds the sorted, distinct licence names, and ``category`` is
    the most restrictive category among the binding findings. All findings are binding, except that
    among licences joined only by "or", only the least restrictive is. Matching ignores case,
    punctuation, comment markers and line wrapping. Negated grants are skipped, and licence wording
    that matches no pattern is reported as ``Unknown``.

    Texts without a notice, including null and empty ones, get empty lists and category ``none``.
    If several rules match at the same sentence, the first wins. Duplicate rows get identical
    results, and empty input yields empty output. The three result columns overwrite any input
    columns with the same names.
    """
    findings_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    pattern = _compile_rules(rules)

    @F.arrow_udf(findings_type)
    def find_notices(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        findings = [
            _apply_rules(identify_sentences(text), rules, pattern) for text in decoded
        ]
        return pa.array(findings, to_arrow_type(findings_type))

    aliased = AliasedFrame(docs)
    binding_findings = F.filter("findings", lambda finding: finding["is_binding"])
    scanned = aliased.rows.withColumn(
        "findings", find_notices(text_bytes(aliased["text"]))
    ).withColumns(
        {
            "licences": F.array_sort(F.array_distinct("findings.licence")),
            "category": _strictest_category(binding_findings["category"]),
        }
    )
    return aliased.restore(scanned, ["licences", "category", "findings"])


def identify_sentences(text: str) -> list[Sentence]:
    """Return the licence sentences in order, inserting a gap wherever other words separate two."""
    if not _has_keyword(text):
        return []
    sentences = []
    boundaries = [
        0,
        *[match.end() for match in _SENTENCE_END.finditer(text)],
        len(text),
    ]
    for start, end in pairwise(boundaries):
        for sentence in (
            _identify_lines(text, start, end) if _has_keyword(text[start:end]) else ()
        ):
            if sentences and any(
                map(str.isalpha, text[sentences[-1].end : sentence.start])
            ):
                sentences.append(Sentence(GAP, sentences[-1].end, sentence.start))
            sentences.append(sentence)
    return sentences


def _identify_lines(text: str, start: int, end: int) -> Iterator[Sentence]:
    """Greedily match runs of lines to known sentences, as notices often lack end punctuation."""
    boundaries = [
        start,
        *[match.end() for match in _LINE_END.finditer(text, start, end - 1)],
        end,
    ]
    first, unmatched_start = 0, start
    while first < len(boundaries) - 1:
        for last in range(min(first + _MAX_LINES, len(boundaries) - 1), first, -1):
            if matched := _identify_span(text, boundaries[first], boundaries[last]):
                yield from _identify_unknown(text, unmatched_start, boundaries[first])
                yield from matched
                first, unmatched_start = last, boundaries[last]
                break
        else:
            first += 1
    yield from _identify_unknown(text, unmatched_start, end)


def _identify_span(text: str, start: int, end: int) -> list[Sentence]:
    """Match a full span to a known sentence, returning its identifiers (one per licence named)."""
    if end - start > _MAX_SENTENCE_LENGTH or not _has_keyword(
        sentence := text[start:end].rstrip()
    ):
        return []
    normalised = _normalise(sentence)
    span = (start, start + len(sentence))
    if known_match := _KNOWN_SENTENCE.fullmatch(normalised):
        has_holder = (
            known_match.lastgroup == "rights_reserved"
            and normalised.startswith("copyright")
        )
        return [
            Sentence(name, *span)
            for name in ["copyright"] * has_holder + [known_match.lastgroup]
        ]
    if _NEGATION.fullmatch(normalised) and not _CAPITALISED_GRANT.search(sentence):
        return [Sentence(GAP, *span)]
    for pattern in () if sentence.endswith("?") else _NAMING_SENTENCES:
        if naming_match := pattern.fullmatch(normalised):
            parts = re.split(" (and or|and|or) ", naming_match["names"])
            matches = map(_NAME.fullmatch, parts[::2])
            names = [match.lastgroup if match else UNKNOWN for match in matches]
            if set(names) != {UNKNOWN}:
                return [
                    Sentence(name, *span, set(parts[1::2]) == {"or"}) for name in names
                ]
    return []


def _identify_unknown(text: str, start: int, end: int) -> list[Sentence]:
    sentence = text[start:end].rstrip()
    has_licence_wording = _has_keyword(sentence) and _UNKNOWN.search(
        _normalise(sentence)
    )
    return (
        [Sentence(UNKNOWN, start, start + len(sentence))] if has_licence_wording else []
    )


def _normalise(sentence: str) -> str:
    words = " ".join(
        SPELLINGS.get(word, word) for word in _WORD.findall(sentence.lower())
    )
    return _LATER_VERSIONS.sub(ONWARDS, words)


def _has_keyword(text: str) -> bool:
    return any(map(text.lower().__contains__, KEYWORDS))


def _compile_rules(rules: Sequence[LicenceRule]) -> re.Pattern:
    """Compile the rules into one regex over encoded identifiers. Group i + 1 captures rule i."""

    def encode_pattern(identifier_pattern: str) -> str:
        encoded = re.sub(
            r"\w+", lambda match: _IDENTIFIER_TO_CHAR[match[0]], identifier_pattern
        )
        return encoded.replace(" ", "").replace("(", "(?:")

    def build_notice_pattern(rule: LicenceRule) -> str:
        prefix = (
            "copyright"
            if rule.category in ("unknown", "proprietary")
            else COPYRIGHT_NOTICE
        )
        return f"(?:{encode_pattern(prefix)}){{0,{_MAX_COPYRIGHT_HOLDERS}}}+({encode_pattern(rule.sentences)})"

    return re.compile("|".join(map(build_notice_pattern, rules)))


def _apply_rules(
    sentences: list[Sentence], rules: Sequence[LicenceRule], pattern: re.Pattern
) -> list[tuple]:
    """Return the findings in text order. Each identifier belongs to at most one finding."""
    matches = pattern.finditer(
        "".join(_IDENTIFIER_TO_CHAR[sentence.identifier] for sentence in sentences)
    )
    notices = [
        (rules[match.lastindex - 1], sentences[slice(*match.span())])
        for match in matches
    ]
    strictest_first = sorted(
        notices, key=lambda notice: -CATEGORIES.index(notice[0].category)
    )
    least_restrictive = {
        matched[-1].start: rule.category for rule, matched in strictest_first
    }
    findings = []
    for rule, matched in notices:
        is_binding = (
            not matched[-1].is_option
            or rule.category == least_restrictive[matched[-1].start]
        )
        identifiers = [sentence.identifier for sentence in matched]
        findings.append(
            (*rule[:2], identifiers, matched[0].start, matched[-1].end, is_binding)
        )
    return findings


def _strictest_category(categories: Column) -> Column:
    present = [
        F.when(F.array_contains(categories, name), name)
        for name in reversed(CATEGORIES)
    ]
    return F.coalesce(*present, F.lit("none"))
