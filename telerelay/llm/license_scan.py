"""Licenses stated in texts, recognised sentence by sentence.

Everything is a Spark SQL expression over the text column.

1. A text is cut into sentences, and each is normalised: lower case, with every
   run of punctuation and space as one space.  Line breaks stay, because a
   sentence may begin on a new line without a full stop before it.
2. Each sentence is mapped to the identifiers of the known license sentences that
   it holds.  A grant that names licenses ("Licensed under ...") has the names
   as its identifiers.  The sentences of a whole license text, from its opening
   on, have the license's name as their one identifier (``LICENSE_TEXTS``).
3. The sequence of identifiers is matched against ``LICENSE_RULES``.  At each
   place the first rule that fits wins, so longer licenses are listed before
   those that are part of them.  An unknown sentence interrupts a sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTENCE_END = r"(?<=[.!?])\s++(?![0-9])|\n\s*\n"
UNKNOWN = "-"

# Patterns are written for normalised sentences; a space also stands for a line break.
NAMING = (
    r"(?:license identifier"
    r"|(?:licen[cs]ed|released|distributed|published|available) under"
    r"|licen[cs]es this \w+ to you under"
    r"|(?:is|are) subject to the"
    r"|you (?:can|may) redistribute it and or modify it under the terms of"
    r"|permission is granted to copy distribute and or modify this \w+ under the terms of)"
)
# "License: X" is read like the tag "SPDX-License-Identifier: X".
LABEL = r"""licen[cs]e["'`*]*\x20*[:=]"""
# A grant has any subject, but none of these up to three words before it.
DENIAL = r"(?:not|never|no longer|nor|neither|nothing|none|cannot|n t)"
GRANT = rf"(?<!\w)(?={NAMING})(?<!{DENIAL}{r'(?: \w{1,20}|)' * 3} ){NAMING}"
WORDS_BEFORE_NAME = 12


def _gnu_names() -> dict[str, str]:
    names = {}
    for short, long, versions in (
        ("GPL", "general public", ("1.0", "2.0", "3.0")),
        ("LGPL", "(?:lesser|library) general public", ("2.0", "2.1", "3.0")),
        ("AGPL", "affero general public", ("3.0",)),
        ("GFDL", "free documentation", ("1.1", "1.2", "1.3")),
    ):
        for version in versions:
            number = version.replace(".0", "(?: 0)?+").replace(".", " ")
            name = rf"(?:gnu {long} licen[cs]e|(?:gnu )?{short.lower()})(?: as published by the free software foundation)?(?: either)? ?(?:version |v)?{number}(?! [0-9])"
            later = r"(?:\+|(?: \w+){0,8}? later)"
            names[f"{short}-{version}-or-later"] = name + later
            names[f"{short}-{version}-only"] = rf"{name}(?!\w|{later})"
    return names


def _creative_commons_names() -> dict[str, str]:
    long = {"BY": "attribution", "NC": "non ?commercial", "ND": "no ?deriv(?:ative)?s", "SA": "share ?alike"}
    names = {"CC0-1.0": r"(?:cc0|creative commons zero)"}
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        parts = terms.split("-")
        either = f"(?:cc {' '.join(parts).lower()}|creative commons {' '.join(long[p] for p in parts)})"
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{terms}-{version}"] = rf"{either}(?: international| licen[cs]e| version)* {version.replace('.', ' ')}"
    return names


LICENSE_NAMES = {
    "Apache-2.0": r"apache (?:software )?(?:licen[cs]e )?(?:version )?v?2(?: 0)?",
    "MIT": r"(?:mit licen[cs]e|(?<=identifier |under |the |or |and )mit)",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified) bsd)",
    "ISC": r"isc(?: licen[cs]e)?",
    "MPL-1.1": r"(?:mozilla public licen[cs]e|mpl) (?:version )?v? ?1 1",
    "MPL-2.0": r"(?:mozilla public licen[cs]e|mpl) (?:version )?v? ?2(?: 0)?",
    "EPL-2.0": r"(?:eclipse public licen[cs]e|epl) (?:version )?v? ?2(?: 0)?",
    "Unlicense": r"unlicense",
} | _gnu_names() | _creative_commons_names()

LICENSE_SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "keep-notice": r"the above copyright notice and this permission notice shall be included",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided",
    "free-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?! provided)",
    "redistribute": r"redistribution and use in source and binary forms with or without modification are permitted",
    "keep-in-source": r"redistributions of source code must retain the above copyright notice",
    "keep-in-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "no-endorsement": r"neither the names? of",
    "as-is": r"th(?:e|is) software is provided (?:by (?:\w+ ){1,20}?)?as is",
    "no-liability": r"in no event (?:shall|will)",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "public-domain": r"this is free and unencumbered software released into the public domain",
}

# First sentences of long license texts, after their titles and copyright lines.
LICENSE_OPENINGS = {
    "apache-2-opening": "license shall mean the terms and conditions for use reproduction and distribution as defined by",
    "artistic-opening": "the intent of this document is to state the conditions under which a package may be copied",
    "cc0-opening": "the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights",
    "gfdl-opening": "the purpose of this license is to make a manual textbook or other functional and useful document free",
    "gpl-1-opening": "the license agreements of most software companies try to keep users at the mercy of those companies",
    "gpl-2-opening": "the licenses for most software are designed to take away your freedom to share and change it",
    "gpl-3-opening": "the gnu general public license is a free copyleft license for software and other kinds of works",
    "lgpl-3-opening": "this version of the gnu lesser general public license incorporates the terms and conditions of version 3",
    "mpl-1-opening": "commercial use means distribution or otherwise making the covered code available to a third party",
    "mpl-2-opening": "contributor means each individual or legal entity that creates contributes to the creation of or owns covered software",
}

# License, opening, number of sentences from the opening on, and their ``sentences_digest``.
# A text with an example of a grant is listed with it and, after that, without it.
LICENSE_TEXTS = [
    ("Apache-2.0", "apache-2-opening", 40, 538405902443918552),
    ("Artistic-1.0-Perl", "artistic-opening", 35, -5478192059421296245),
    ("CC0-1.0", "cc0-opening", 33, -3209252223684683278),
    ("GFDL-1.2-only", "gfdl-opening", 134, -4175053500447690049),
    ("GFDL-1.2-only", "gfdl-opening", 130, -2947240876852985868),
    ("GFDL-1.3-only", "gfdl-opening", 147, -6392830963637779563),
    ("GFDL-1.3-only", "gfdl-opening", 143, -6404298929023324017),
    ("GPL-1.0-only", "gpl-1-opening", 61, -5698497256722420187),
    ("GPL-1.0-only", "gpl-1-opening", 54, -2554153589603969527),
    ("GPL-2.0-only", "gpl-2-opening", 86, -4328653693451698841),
    ("GPL-2.0-only", "gpl-2-opening", 79, -1151066586210776364),
    ("GPL-3.0-only", "gpl-3-opening", 185, -8803472242096910934),
    ("GPL-3.0-only", "gpl-3-opening", 178, -4176850364949491955),
    ("LGPL-2.0-only", "gpl-2-opening", 137, 2703928688799002678),
    ("LGPL-2.0-only", "gpl-2-opening", 129, 8056612940651524357),
    ("LGPL-2.1-only", "gpl-2-opening", 144, 7989059631170270625),
    ("LGPL-2.1-only", "gpl-2-opening", 136, -5164166465611870193),
    ("LGPL-3.0-only", "lgpl-3-opening", 44, 1757957312255374684),
    ("MPL-1.1", "mpl-1-opening", 125, -316301263915844061),
    ("MPL-2.0", "mpl-2-opening", 98, 6445759212782094809),
]

LICENSE_RULES = [
    ("MIT", ["mit-grant", "keep-notice", "as-is", "no-liability"]),
    ("MIT", ["mit-grant", "keep-notice", "as-is"]),
    ("MIT-0", ["mit-grant", "as-is", "no-liability"]),
    ("BSD-3-Clause", ["redistribute", "keep-in-source", "keep-in-binary", "no-endorsement", "as-is", "no-liability"]),
    ("BSD-2-Clause", ["redistribute", "keep-in-source", "keep-in-binary", "as-is", "no-liability"]),
    ("ISC", ["isc-grant", "as-is", "no-liability"]),
    ("0BSD", ["free-grant", "as-is", "no-liability"]),
    ("Zlib", ["as-is", "no-liability", "zlib-grant"]),
    ("Unlicense", ["public-domain"]),
    *((name, [name]) for name in dict.fromkeys([*LICENSE_NAMES, *(name for name, *_ in LICENSE_TEXTS)])),
]

KNOWN_SENTENCES = LICENSE_SENTENCES | LICENSE_OPENINGS

# Texts without any known sentence need no further look.  Between words a text may have any signs.
HINT = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{LABEL}|" + "|".join([NAMING, *KNOWN_SENTENCES.values()]).replace(" ", r"[^\p{L}\p{N}+]+") + ")"


def _spaced(pattern: str) -> str:
    return pattern.replace(" ", r"\s") + r"(?!\w)"


def _at_line_start(pattern: str) -> str:
    return "(?m)^" + _spaced(pattern)


def normalised_sentences(text: Column) -> Column:
    """The sentences of ``text`` that have letters, as an array of normalised strings."""
    labelled = lambda s: F.regexp_replace(F.lower(s), LABEL, "license identifier ")
    spaced = lambda s: F.regexp_replace(labelled(s), r"[^\p{L}\p{N}+\n]+", " ")
    lines = F.transform(F.split(text, SENTENCE_END, -1), lambda s: F.trim(F.regexp_replace(spaced(s), r" ?\n[\n ]*", "\n")))
    return F.filter(lines, lambda s: s.rlike(r"\p{L}"))


def sentence_identifiers(sentence: Column) -> Column:
    """Identifiers of the known license sentences within a normalised sentence, or ``UNKNOWN``."""
    naming = GRANT + rf" (?:(?!{DENIAL} )\S+ ){{0,{WORDS_BEFORE_NAME}}}?"
    listed = lambda patterns, whole: F.array_compact(F.array(*[
        F.when(sentence.rlike(whole(pattern)), F.lit(name)) for name, pattern in patterns.items()
    ]))
    none = F.array().cast("array<string>")
    named = F.when(sentence.rlike(_spaced(GRANT)), listed(LICENSE_NAMES, lambda name: _spaced(naming + name))).otherwise(none)
    any_known = _at_line_start(f"(?:{'|'.join(KNOWN_SENTENCES.values())})")
    known = F.when(sentence.rlike(any_known), listed(KNOWN_SENTENCES, _at_line_start)).otherwise(none)
    found = F.concat(known, named)
    return F.transform(F.array(found), lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))))[0]


def sentences_digest(sentences: Column) -> Column:
    """A hash of normalised sentences that does not depend on where their lines break."""
    return F.xxhash64(F.transform(sentences, lambda s: F.trim(F.translate(s, "\n", " "))))


def license_identifiers(sentences: Column) -> Column:
    """Identifiers of all normalised sentences in order, where a whole license text has only its license's name."""
    texts = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(LICENSE_OPENINGS[opening]).alias("opening"), F.lit(size).alias("size"), F.lit(digest).alias("digest"))
        for name, opening, size, digest in LICENSE_TEXTS
    ])

    def text_from(sentence: Column, i: Column) -> Column:
        opened = F.trim(F.translate(sentence, "\n", " "))
        same = lambda t: opened.startswith(t["opening"]) & (sentences_digest(F.slice(sentences, i + 1, t["size"])) == t["digest"])
        text = F.get(F.filter(texts, same), F.lit(0))
        return F.when(text.isNotNull(), F.struct(i.alias("first"), text["size"].alias("size"), text["name"].alias("name")))

    def with_sentences_before(stops: Column) -> Column:
        def identifiers(stop: Column, k: Column) -> Column:
            last = F.get(stops, k - 1)
            begin = F.coalesce(last["first"] + last["size"], F.lit(0))
            between = F.slice(sentences, begin + 1, F.greatest(stop["first"] - begin, F.lit(0)))
            return F.concat(F.flatten(F.transform(between, sentence_identifiers)), F.array_compact(F.array(stop["name"])))

        return F.flatten(F.transform(stops, identifiers))

    end = F.struct(F.size(sentences).alias("first"), F.lit(0).alias("size"), F.lit(None).cast("string").alias("name"))
    stops = F.concat(F.array_compact(F.transform(sentences, text_from)), F.array(end))
    return F.flatten(F.transform(F.array(stops), with_sentences_before))


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """Add ``into``: what each whole text says about its license, as a struct of three string arrays.

    ``names`` are the SPDX identifiers of the licenses found, each once, in order of
    appearance.  ``sentences`` are the identifiers of all known license sentences in
    order, and ``unmatched`` those that no rule covers, such as a disclaimer on
    its own or a changed license.  A license text is
    recognised whole, whatever its line breaks; one with changed terms is left in
    ``unmatched`` by its opening.  A null or empty text has three empty arrays.
    A column named ``into`` is replaced.
    """
    sequences = [" ".join(ids) for _, ids in LICENSE_RULES]
    any_rule = rf"(?<= )(?:{'|'.join(map(re.escape, sequences))})(?= )"
    license_of = F.create_map(*[F.lit(x) for (name, _), ids in zip(LICENSE_RULES, sequences) for x in (ids, name)])
    none = F.array().cast("array<string>")
    known = lambda ids: F.filter(ids, lambda i: (i != UNKNOWN) & (i != ""))

    def matched(ids: Column) -> Column:
        line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
        return F.struct(
            F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(any_rule), F.lit(0)), lambda s: license_of[s])).alias("names"),
            known(ids).alias("sentences"),
            known(F.split(F.regexp_replace(line, any_rule, ""), " ")).alias("unmatched"),
        )

    identifiers = F.flatten(F.transform(F.array(normalised_sentences(F.col(text))), license_identifiers))
    nothing = F.struct(none.alias("names"), none.alias("sentences"), none.alias("unmatched"))
    return docs.withColumn(into, F.when(F.col(text).rlike(HINT), F.transform(F.array(identifiers), matched)[0]).otherwise(nothing))
