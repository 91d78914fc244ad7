"""Patterns for licence notice sentences, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lowercased, converted to American spelling, and with
each run of characters other than letters, digits and `+` collapsed to one space. Entries in each table are
applied in order, and text matched by one entry is not available to later ones. `$1` refers to the
pattern's first capture group.
"""

_VERSION = "(?:version |v ?)?"
# Short licence names need context because they are also ordinary words in some languages.
_LICENSE_NAME_LOOKBEHIND = "(?<=under |the |an |or |and |license |identifier |> )"
_GPL = "(?:general public license|gpl)"
_PUBLISHED = (
    "(?:[al]?gpl )?(?:as published by the free software foundation )?(?:either )?"
)
_GNU_VERSION = f" ?{_PUBLISHED}{_VERSION}"
_CREATIVE_COMMONS = "(?:cc by|creative commons attribution)"
_CC_VERSION = f"(?: (?:international |license )*{_VERSION}([1-4]) ([05]))?"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"

# Prefilter: texts and sentences that contain none of these keywords are skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
    "warrant",
    "software",
    "domain",
    "commons",
    "under",
    "governed",
    "covered",
    "terms",
    "provided",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Sentences from well-known licences, matched by their opening or most distinctive words.
STANDARD_SENTENCES = (
    (
        "mit-grant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit-notice",
        "the above copyright notice and this permission notice .{0,40}shall be included",
    ),
    (
        "boost-grant",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "isc-grant",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    ),
    (
        "isc-notice",
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "bsd-grant",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-source",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-binary",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd-advertising",
        "all advertising materials mentioning features or use of this software must display",
    ),
    (
        "bsd-endorsement",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "zlib-grant",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("zlib-origin", "the origin of this software must not be misrepresented"),
    (
        "unlicense-grant",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "public-domain",
        "(?:is|are|(?<!not )(?:placed|released|dedicated)) (?:in|into|to) the public domain",
    ),
    ("as-is", "(?:software|program|work) is provided (?:by .{1,80} )?as is"),
    (
        "no-warranty",
        "distributed in the hope that it will be useful but without any warranty",
    ),
    ("all-rights-reserved", "all rights reserved"),
    ("copyright", "^copyright (?:c )?[0-9]{4}"),
)

# A licence name only counts in a sentence that has a grant phrase and no negation.
_GRANT_VERBS = "licensed|released|distributed|published|available|provided|offered"
GRANT_PATTERN = (
    rf"\b(?:(?:{_GRANT_VERBS}|modify it) under|(?:governed|covered) by|subject to the terms of)\b"
    r"|spdx license identifier|^license "
)
NEGATION_PATTERN = (
    rf"\b(?:not|never|no longer) (?:be |been )?(?:{_GRANT_VERBS}|governed|covered)\b"
)

LICENSE_NAMES = (
    ("grants-agpl-$1", f"(?:affero {_GPL}|agpl){_GNU_VERSION}([13])(?: 0)?"),
    ("grants-lgpl-21", f"(?:lesser {_GPL}|lgpl){_GNU_VERSION}2 1"),
    (
        "grants-lgpl-$1",
        f"(?:(?:lesser|library) {_GPL}|lgpl){_GNU_VERSION}([23])(?: 0)?",
    ),
    ("grants-agpl", f"(?:affero {_GPL}|agpl)"),
    ("grants-lgpl", f"(?:(?:lesser|library) {_GPL}|lgpl)"),
    ("grants-gpl-$1", f"{_GPL}{_GNU_VERSION}([123])(?: 0)?"),
    ("grants-gpl", _GPL),
    ("or-later", r"(?:or (?:at your option )?(?:any )?later|(?<=>)\+)"),
    (
        "grants-apache-$1$2",
        f"apache (?:software )?(?:license )?{_VERSION}([12])(?: ([01]))?",
    ),
    ("grants-mpl-$1$2", f"(?:mozilla public license|mpl) {_VERSION}([12]) ([01])"),
    ("grants-epl-$1", f"(?:eclipse public license|epl) {_VERSION}([12]) 0"),
    ("grants-bsd-$1$2", "(?:bsd ([234]) clause|([234]) clause bsd)"),
    ("grants-mit", f"{_LICENSE_NAME_LOOKBEHIND}mit"),
    ("grants-isc", f"{_LICENSE_NAME_LOOKBEHIND}isc"),
    ("grants-unlicense", "unlicense"),
    ("grants-cc0", "(?:cc0|creative commons zero)"),
    ("grants-cc-by-nc-nd-$1$2", f"{_CREATIVE_COMMONS} {_NC} {_ND}{_CC_VERSION}"),
    ("grants-cc-by-nc-sa-$1$2", f"{_CREATIVE_COMMONS} {_NC} {_SA}{_CC_VERSION}"),
    ("grants-cc-by-nc-$1$2", f"{_CREATIVE_COMMONS} {_NC}{_CC_VERSION}"),
    ("grants-cc-by-nd-$1$2", f"{_CREATIVE_COMMONS} {_ND}{_CC_VERSION}"),
    ("grants-cc-by-sa-$1$2", f"{_CREATIVE_COMMONS} {_SA}{_CC_VERSION}"),
    ("grants-cc-by-$1$2", f"{_CREATIVE_COMMONS}{_CC_VERSION}"),
)

_CC_KINDS = ("BY-NC-ND", "BY-NC-SA", "BY-NC", "BY-ND", "BY-SA", "BY")
_GNU_KINDS = ("AGPL", "LGPL", "GPL")

# Licence names (SPDX where available) and the sequences of sentence identifiers that indicate them.
RULES = (
    (
        "BSD-4-Clause",
        "<bsd-grant><bsd-source><bsd-binary><bsd-advertising><bsd-endorsement>",
    ),
    ("BSD-3-Clause", "<bsd-grant><bsd-source><bsd-binary><bsd-endorsement>"),
    ("BSD-2-Clause", "<bsd-grant><bsd-source><bsd-binary>"),
    ("BSD-$1-Clause", "<grants-bsd-(.)>"),
    ("MIT", "<mit-grant><mit-notice>|<grants-mit>"),
    ("MIT-0", "<mit-grant><as-is>"),
    ("ISC", "<isc-grant><isc-notice>|<grants-isc>"),
    ("0BSD", "<isc-grant><as-is>"),
    ("BSL-1.0", "<boost-grant>"),
    ("Zlib", "<zlib-grant><zlib-origin>"),
    ("Apache-2.0", "<grants-apache-20?>"),
    ("Apache-1.$1", "<grants-apache-1([01])>"),
    ("MPL-$1.$2", "<grants-mpl-(.)(.)>"),
    ("EPL-$1.0", "<grants-epl-(.)>"),
    ("LGPL-2.1-or-later", "<grants-lgpl-21><or-later>"),
    ("LGPL-2.1-only", "<grants-lgpl-21>"),
    *(
        (f"{kind}-$1.0-or-later", f"<grants-{kind.lower()}-(.)><or-later>")
        for kind in _GNU_KINDS
    ),
    *((f"{kind}-$1.0-only", f"<grants-{kind.lower()}-(.)>") for kind in _GNU_KINDS),
    *((kind, f"<grants-{kind.lower()}>") for kind in _GNU_KINDS),
    *(
        (f"CC-{kind}-$1.$2", f"<grants-cc-{kind.lower()}-([1-4])([05])>")
        for kind in _CC_KINDS
    ),
    *((f"CC-{kind}", f"<grants-cc-{kind.lower()}->") for kind in _CC_KINDS),
    ("CC0-1.0", "<grants-cc0>"),
    ("Unlicense", "<unlicense-grant>|<grants-unlicense>"),
    ("Public-Domain", "<public-domain>"),
    ("Unknown", "<unknown-grant>"),
    ("All-Rights-Reserved", "<all-rights-reserved>"),
)

# Licence categories by name prefix, ordered from most to least restrictive.
CATEGORIES = (
    ("proprietary", "All-Rights-Reserved"),
    ("unknown", "Unknown"),
    ("non_commercial", "CC-BY-NC"),
    ("no_derivatives", "CC-BY-ND"),
    ("copyleft", "AGPL|GPL|CC-BY-SA"),
    ("weak_copyleft", "LGPL|MPL|EPL"),
    ("permissive", "MIT|BSD|0BSD|ISC|BSL|Zlib|Apache|CC-BY"),
    ("public_domain", "CC0|Unlicense|Public-Domain"),
)
