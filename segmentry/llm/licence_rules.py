"""Sentence patterns and sentence-sequence rules for licence detection.

Each sentence pattern is a regular expression that matches a full normalised sentence: lowercase
words and numbers separated by single spaces, with punctuation removed.
"""

from typing import NamedTuple

# Keyword prefilter: every known sentence contains at least one of these when lowercased.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "warrant",
    "distribut",
    "endorse",
    "under",
    "domain",
    "provided",
    "misrepresent",
    "advertising",
    "terms",
    "commercial",
    "cc by",
    "cc-by",
    "cc0",
    "commons",
)

# Maps spelling variants to their canonical form during normalisation.
SPELLINGS = {
    "©": "copyright",
    "+": "or later",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "ver": "version",
    "v": "version",
    "gplv": "gpl version",
    "lgplv": "lgpl version",
    "agplv": "agpl version",
}

# "Or later" phrases are collapsed into a single token so that their "or" is not parsed as a choice
# between licences.
LATER_VERSIONS = r"or (?:at your option )?(?:any )?later(?: version)?"
ONWARDS = "onwards"

_PUBLISHER = r"(?: as published by the free software foundation)?"
_VERSION_PREFIX = rf"(?: license)?{_PUBLISHER}(?: either)?(?: version)?"
_EXACT_VERSION_SUFFIX = r"(?: 0)?(?: of the license)?(?: only)?"
_OR_LATER_SUFFIX = rf"(?: 0)?(?: of the license)? {ONWARDS}"
_GPL = rf"(?:gnu )?(?:general public license(?: gpl)?|gpl){_VERSION_PREFIX}"
_LGPL = rf"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl){_VERSION_PREFIX}"
_AGPL = rf"(?:gnu )?(?:affero general public license(?: agpl)?|agpl){_VERSION_PREFIX}"
_BY = r"(?:cc by|creative commons (?:by|attribution))"
_NC = r"(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*(?: works)?)"
_SA = r"(?:sa|share ?alike)"
_CC_VERSION_SUFFIX = r"(?: \d \d)?(?: international| unported| generic| universal)?"

# Patterns for each full licence name, excluding any leading article or trailing "license".
LICENCE_NAME_PATTERNS = {
    "mit_name": r"mit|expat",
    "isc_name": r"isc",
    "zlib_name": r"zlib",
    "bsd3_name": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "bsd2_name": r"bsd 2 clause|2 clause bsd|simplified bsd",
    "apache2_name": rf"apache(?: software)?{_VERSION_PREFIX} 2(?: 0)?",
    "mpl2_name": rf"(?:mozilla public|mpl){_VERSION_PREFIX} 2(?: 0)?",
    "epl2_name": rf"(?:eclipse public|epl){_VERSION_PREFIX} 2(?: 0)?",
    "agpl3_later_name": rf"{_AGPL} 3{_OR_LATER_SUFFIX}",
    "agpl3_name": rf"{_AGPL}(?: 3{_EXACT_VERSION_SUFFIX})?",
    "lgpl3_later_name": rf"{_LGPL} 3{_OR_LATER_SUFFIX}",
    "lgpl3_name": rf"{_LGPL} 3{_EXACT_VERSION_SUFFIX}",
    "lgpl21_later_name": rf"{_LGPL} 2 1{_OR_LATER_SUFFIX}",
    "lgpl21_name": rf"{_LGPL} 2 1{_EXACT_VERSION_SUFFIX}",
    "lgpl_name": _LGPL,
    "gpl3_later_name": rf"{_GPL} 3{_OR_LATER_SUFFIX}",
    "gpl3_name": rf"{_GPL} 3{_EXACT_VERSION_SUFFIX}",
    "gpl2_later_name": rf"{_GPL} 2{_OR_LATER_SUFFIX}",
    "gpl2_name": rf"{_GPL} 2{_EXACT_VERSION_SUFFIX}",
    "gpl_name": _GPL,
    "cc_by_nc_nd_name": rf"{_BY} {_NC} {_ND}{_CC_VERSION_SUFFIX}",
    "cc_by_nc_sa_name": rf"{_BY} {_NC} {_SA}{_CC_VERSION_SUFFIX}",
    "cc_by_nc_name": rf"{_BY} {_NC}{_CC_VERSION_SUFFIX}",
    "cc_by_nd_name": rf"{_BY} {_ND}{_CC_VERSION_SUFFIX}",
    "cc_by_sa_name": rf"{_BY} {_SA}{_CC_VERSION_SUFFIX}",
    "cc_by_name": rf"{_BY}{_CC_VERSION_SUFFIX}",
    "cc0_name": rf"(?:cc|creative commons(?: cc)?) (?:0|zero){_CC_VERSION_SUFFIX}",
    "unlicense_name": r"unlicense",
}

# Negations, and qualifiers that make a statement restricted, past or hypothetical. Wildcards in a
# grant exclude both, and no wildcard may consume the wording of another notice.
_NEGATION_WORDS = "not|no|never|none|nothing|neither|nor|cannot|isn|aren|wasn|weren|hasn|haven|doesn|won"
_QUALIFIER_WORDS = (
    "except|unless|but|only|if|whether|until|once|was|were|formerly|previously|originally|will|"
    "would|should|could|might"
)
_OTHER_WORD = rf"(?!(?:under|licen\w*|{_BY}|all rights)\b)\w+"
_FILLER_WORDS = (
    rf"(?:(?!(?:{_NEGATION_WORDS}|{_QUALIFIER_WORDS})\b){_OTHER_WORD} ){{0,14}}?"
)
_TRAILING_WORDS = r"(?: (?!licensed|spdx|rights reserved|under (?:the )?(?:gnu|[al]?gpl|cc|creative))\w+)*"
_SUBJECT = rf"{_FILLER_WORDS}(?:licen\w* )?"
_REMARK = (
    r"(?: at your option| the license(?: you may not use this file except in compliance with the "
    rf"license)?| (?:see|(?:that|which) (?:can be found|is available)){_TRAILING_WORDS})?"
)

# Sentence patterns whose ``names`` group captures licence names joined by "and" or "or".
NAMING_SENTENCE_PATTERNS = (
    r"(?:spdx )?license(?: identifier)? (?P<names>.+)",
    rf"{_SUBJECT}(?:under|subject to) (?:the terms (?:and conditions )?of )?"
    rf"(?:either (?:of )?|both )?(?P<names>.+?){_REMARK}",
    rf"{_FILLER_WORDS}(?P<names>(?:{_BY} (?:\d|{_NC}|{_ND}|{_SA})|cc 0 1)\b.*)",
)

# Patterns for all other known sentences, keyed by identifier.
SENTENCE_PATTERNS = {
    "rights_reserved": rf"(?:{_OTHER_WORD} ){{0,30}}all rights reserved(?: {_OTHER_WORD}){{0,8}}",
    "copyright": rf"(?:copyright )+(?:c|\d{{4}}|year|yyyy)(?: {_OTHER_WORD}){{0,30}}",
    "as_is": rf"\w+ (?:software|program|work) is provided (?:by {_FILLER_WORDS})?as is{_TRAILING_WORDS}",
    "mit_grant": (
        r"permission is hereby granted free of charge to any person obtaining a copy(?: of this "
        r"software(?: and associated documentation files(?: the software)?)?)?(?: to deal in the "
        r"software without restriction(?: including without limitation the rights to use copy "
        r"modify merge publish distribute sublicense and or sell copies of the software and to "
        r"permit persons to whom the software is furnished to do so subject to the following "
        r"conditions)?)?"
    ),
    "mit_notice": (
        r"the above copyright notice and this permission notice (?:including the next paragraph )?"
        r"shall be included in all copies(?: or substantial portions of the software)?"
    ),
    "isc_grant": (
        r"permission to use copy modify and (?:or )?distribute this software for any purpose with "
        r"or without fee is hereby granted(?: provided that the above copyright notice and this "
        r"permission notice appear in all copies)?"
    ),
    "bsd_grant": (
        r"redistribution and use in source and binary forms with or without modification are "
        r"permitted(?: provided that the following conditions are met)?"
    ),
    "bsd_source": rf"redistributions of source code must retain {_FILLER_WORDS}(?:notice|disclaimer)",
    "bsd_binary": (
        rf"redistributions in binary form must reproduce {_FILLER_WORDS}(?:notice|disclaimer)(?: in the "
        r"documentation and or other materials provided with the distribution)?"
    ),
    "bsd_advertising": rf"all advertising materials mentioning features or use of this{_TRAILING_WORDS}",
    "bsd_endorse": (
        r"(?:neither the|no|the) names? (?:\w+ ){0,20}may (?:not )?be used to endorse or promote "
        r"products (?:derived from this software )?without (?:specific prior written )?permission"
    ),
    "zlib_grant": (
        r"permission is granted to anyone to use this software for any purpose including "
        r"commercial applications and to alter it and redistribute it freely subject to the "
        r"following restrictions"
    ),
    "apache_copy": rf"you may obtain a copy of the license at{_TRAILING_WORDS}",
    "apache_as_is": (
        r"unless required by applicable law or agreed to in writing software distributed under the "
        rf"license is distributed on an as is basis{_TRAILING_WORDS}"
    ),
    "gnu_no_warranty": rf"{_FILLER_WORDS}is distributed in the hope that it will be useful but{_TRAILING_WORDS}",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "public_domain": rf"{_FILLER_WORDS}(?:released|placed|dedicated) (?:in|into|to) the public domain",
    # Titles and closing sentences of full licence texts.
    "apache2_title": r"apache license version 2 0 january 2004(?: https? www apache org licenses)?",
    "agpl3_title": r"gnu affero general public license version 3 19 november 2007",
    "gpl3_title": r"gnu general public license version 3 29 june 2007",
    "gpl2_title": r"gnu general public license version 2 june 1991",
    "lgpl3_title": r"gnu lesser general public license version 3 29 june 2007",
    "lgpl21_title": r"gnu lesser general public license version 2 1 february 1999",
    "mpl2_title": r"mozilla public license version 2 0",
    "end_of_terms": r"end of terms and conditions",
    "apache_closing": rf"see the license for the specific language governing permissions{_TRAILING_WORDS}",
    "gnu_closing": rf"(?:if this is what you want to do|for more information on this and){_TRAILING_WORDS}",
    "gpl3_closing": r"but first please read https? www gnu org \w+ why not lgpl html",
    "lgpl3_closing": rf"if the library as you received it specifies that a proxy can{_TRAILING_WORDS}",
    "lgpl21_closing": rf"{_FILLER_WORDS}hereby disclaims all copyright interest in the library{_TRAILING_WORDS}",
    "mpl2_closing": rf"this source code form is incompatible with secondary licenses as{_TRAILING_WORDS}",
}

# Identifier for one or more sentences that are unrelated to licensing or that negate a grant.
GAP = "gap"
NEGATION_PATTERN = (
    rf"(?!.*\b(?:except|unless|but|only|without|other)\b)(?:(?!under )\w+ )*?(?:{_NEGATION_WORDS}) "
    r"(?:\w+ ){0,5}(?:under|the public domain)\b(?!.*\bunder\b).*"
)

# Identifier for an unrecognised sentence containing one of these phrases. Requires manual review.
UNKNOWN = "unknown"
UNKNOWN_WORDING = (
    r"licensed under|under (?:\w+ ){1,8}license|spdx license identifier|rights reserved|"
    rf"under (?:\w+ ){{0,5}}(?:[al]?gpl|{_BY})|{_BY} (?:\d|{_NC}|{_ND}|{_SA})|"
    r"permission is hereby granted|redistribution and use in source|"
    r"(?:non ?|not for |no )commercial (?:use|purposes)"
)


class LicenceRule(NamedTuple):
    """A sequence of sentence identifiers that grants a licence. Supports regex ``( | ) ? *``."""

    licence: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Optional prefix of a known licence notice. "All rights reserved" is not proprietary here, because
# the licence that follows grants those rights.
COPYRIGHT_NOTICE = "copyright rights_reserved?"


def _full_text_pattern(title: str, quoted_notice: str, closing: str) -> str:
    """Build a pattern for a full licence text, including its legal wording and quoted notice."""
    body = f"( {GAP} | {UNKNOWN} | copyright | gnu_no_warranty | end_of_terms | {quoted_notice} )*"
    return f"{title} ( {body} ( {closing} | end_of_terms ) )?"


# At each sentence the first matching rule wins, so a rule must precede any that is a prefix of it.
RULES = (
    LicenceRule("MIT", "permissive", "mit_grant mit_notice? as_is? | mit_name"),
    LicenceRule("ISC", "permissive", "isc_grant as_is? | isc_name"),
    LicenceRule(
        "BSD-4-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorse as_is?",
    ),
    LicenceRule("BSD-3-Clause", "permissive", "bsd3_name"),
    LicenceRule(
        "BSD-2-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary as_is? | bsd2_name",
    ),
    LicenceRule("Zlib", "permissive", "zlib_grant | zlib_name"),
    LicenceRule("Apache-2.0", "permissive", "apache2_name apache_copy?"),
    LicenceRule(
        "Apache-2.0",
        "permissive",
        _full_text_pattern(
            "apache2_title",
            "apache2_name | apache_copy | apache_as_is",
            "apache_closing",
        ),
    ),
    LicenceRule("MPL-2.0", "copyleft", "mpl2_name"),
    LicenceRule(
        "MPL-2.0",
        "copyleft",
        _full_text_pattern("mpl2_title", "mpl2_name", "mpl2_closing"),
    ),
    LicenceRule("EPL-2.0", "copyleft", "epl2_name"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "agpl3_later_name gnu_no_warranty?"),
    LicenceRule("AGPL-3.0", "copyleft", "agpl3_name gnu_no_warranty?"),
    LicenceRule(
        "AGPL-3.0",
        "copyleft",
        _full_text_pattern("agpl3_title", "agpl3_later_name", "gnu_closing"),
    ),
    LicenceRule("LGPL-3.0-or-later", "copyleft", "lgpl3_later_name gnu_no_warranty?"),
    LicenceRule("LGPL-3.0", "copyleft", "lgpl3_name gnu_no_warranty?"),
    LicenceRule(
        "LGPL-3.0",
        "copyleft",
        _full_text_pattern("lgpl3_title", "gpl_name", "lgpl3_closing"),
    ),
    LicenceRule("LGPL-2.1-or-later", "copyleft", "lgpl21_later_name gnu_no_warranty?"),
    LicenceRule("LGPL-2.1", "copyleft", "lgpl21_name gnu_no_warranty?"),
    LicenceRule(
        "LGPL-2.1",
        "copyleft",
        _full_text_pattern("lgpl21_title", "lgpl21_later_name", "lgpl21_closing"),
    ),
    LicenceRule("LGPL", "copyleft", "lgpl_name gnu_no_warranty?"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "gpl3_later_name gnu_no_warranty?"),
    LicenceRule("GPL-3.0", "copyleft", "gpl3_name gnu_no_warranty?"),
    LicenceRule(
        "GPL-3.0",
        "copyleft",
        _full_text_pattern(
            "gpl3_title", "gpl3_later_name | gnu_closing", "gpl3_closing"
        ),
    ),
    LicenceRule("GPL-2.0-or-later", "copyleft", "gpl2_later_name gnu_no_warranty?"),
    LicenceRule("GPL-2.0", "copyleft", "gpl2_name gnu_no_warranty?"),
    LicenceRule(
        "GPL-2.0",
        "copyleft",
        _full_text_pattern("gpl2_title", "gpl2_later_name", "gnu_closing"),
    ),
    LicenceRule("GPL", "copyleft", "gpl_name gnu_no_warranty?"),
    LicenceRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd_name"),
    LicenceRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa_name"),
    LicenceRule("CC-BY-NC", "restricted", "cc_by_nc_name"),
    LicenceRule("CC-BY-ND", "restricted", "cc_by_nd_name"),
    LicenceRule("CC-BY-SA", "copyleft", "cc_by_sa_name"),
    LicenceRule("CC-BY", "permissive", "cc_by_name"),
    LicenceRule("CC0-1.0", "public_domain", "cc0_name"),
    LicenceRule("Unlicense", "public_domain", "unlicense_grant | unlicense_name"),
    LicenceRule("Public-Domain", "public_domain", "public_domain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
    LicenceRule("Unknown", "unknown", f"{UNKNOWN} | bsd_grant"),
)
