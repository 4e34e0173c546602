"""Licence scans by sentence rules.

A text is cut into pieces where its lines and sentences end.  Pieces that
together make up a known sentence of a licence text or notice become that
sentence's identifier, however the lines are wrapped.  Sentences are looked up
in hash sets, so the time doesn't depend on how many are known.  A licence is found
where its identifiers follow one another in the document, other known sentences
not between them.  Rules are ordered: a rule that names a longer text comes
first and uses up its sentences, so that a full text is not reported again as
a part of it.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, normalised: lower case, letters and digits only, single spaces.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache_notice_long": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "gpl_redistribute_3": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl_redistribute_2": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl_no_warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "lgpl_redistribute_3": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl_redistribute_2_1": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "agpl_redistribute_3": "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "neither the name of nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "mpl_terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "all_rights": "all rights reserved",
}

#: Known sentences into which the licensor fills a name: the words before it and those after it.
BLANKS = (("neither the name of", "nor the names of its contributors"),)

#: Ordered licence rules: identifier of the licence, and the sentences that make it out.
RULES = (
    ("MIT", ("mit_grant", "mit_condition")),
    ("MIT", ("mit_grant",)),
    ("GPL-3.0-or-later", ("gpl_redistribute_3", "gpl_no_warranty")),
    ("GPL-3.0-or-later", ("gpl_redistribute_3",)),
    ("GPL-2.0-or-later", ("gpl_redistribute_2", "gpl_no_warranty")),
    ("GPL-2.0-or-later", ("gpl_redistribute_2",)),
    ("LGPL-3.0-or-later", ("lgpl_redistribute_3",)),
    ("LGPL-2.1-or-later", ("lgpl_redistribute_2_1",)),
    ("AGPL-3.0-or-later", ("agpl_redistribute_3",)),
    ("Apache-2.0", ("apache_notice_long",)),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("ISC", ("isc_grant",)),
    ("Zlib", ("zlib_grant",)),
    ("MPL-2.0", ("mpl_terms",)),
    ("Unlicense", ("unlicense_release",)),
    ("all-rights-reserved", ("all_rights",)),
)

#: Names that short notices call the licences by, normalised.
NAMES = {
    "MIT": "the mit license",
    "Apache-2.0": "the apache license version 2 0",
    "GPL-3.0-only": "the gnu general public license version 3",
    "GPL-2.0-only": "the gnu general public license version 2",
    "LGPL-3.0-only": "the gnu lesser general public license version 3",
    "LGPL-2.1-only": "the gnu lesser general public license version 2 1",
    "AGPL-3.0-only": "the gnu affero general public license version 3",
    "BSD-2-Clause": "the bsd 2 clause license",
    "BSD-3-Clause": "the bsd 3 clause license",
    "ISC": "the isc license",
    "Zlib": "the zlib license",
    "BSL-1.0": "the boost software license version 1 0",
    "MPL-2.0": "the mozilla public license version 2 0",
    "EPL-2.0": "the eclipse public license version 2 0",
    "CC0-1.0": "cc0 1 0",
}
#: The Creative Commons licences' terms, as in their identifiers and in full.
CREATIVE_COMMONS = {
    "BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives", "BY-NC": "attribution noncommercial",
    "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives",
}
#: How short notices begin.
OPENINGS = ("released under", "licensed under", "distributed under", "this work is licensed under", "this project is licensed under", "this software is licensed under")


def notices() -> dict[str, str]:
    """The licence that each known short notice names."""
    names = {name: licence for licence, name in NAMES.items()}
    for terms, full in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            port = "international" if version == "4.0" else "unported"
            spoken = version.replace(".", " ")
            names[f"cc {terms.lower().replace('-', ' ')} {spoken}"] = f"CC-{terms}-{version}"
            names[f"a creative commons {full} {spoken} {port} license"] = f"CC-{terms}-{version}"
    return {f"{opening} {name}": licence for opening in OPENINGS for name, licence in names.items()}


#: A known sentence begins and ends at a line break, or at a stop, colon or semicolon before white space.
SENTENCE_END = r"\n+|(?<=[.!?:;])[ \t\r]+"
#: Marks such a place in normalised text, which has no other capitals.
_MARK = "E"


def _across_lines(words: str) -> str:
    """A pattern for the words in marked text, wrapped anywhere."""
    return words.replace(" ", f"[ {_MARK}]+")


def pieces(text: Column) -> Column:
    """The text's pieces between ends of lines and sentences, normalised: lower case, letters and digits, single spaces.

    Names filled into known sentences are left out, however long they are.
    """
    marked = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, f" {_MARK} "), r"[^\p{L}\p{N}]+", " ")
    for before, after in BLANKS:
        # each part ends where the next blank begins, so that every character is searched once
        parts = F.split(marked, rf"\b{_across_lines(before)} ")
        filled = F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(F.regexp_replace(part, rf"^.*?\b(?={_across_lines(after)}\b)", "")))
        marked = F.array_join(filled, f"{before} ")
    return F.split(F.trim(marked), f" ?{_MARK}[ {_MARK}]*")


#: Identifier of every known sentence.
KNOWN = {words: name for name, words in SENTENCES.items()} | {words: f"{licence} notice" for words, licence in notices().items()}
#: Notices count by themselves.
NOTICE_RULES = tuple((licence, (f"{licence} notice",)) for licence in dict.fromkeys(notices().values()))


def known_sentences(pieces: Column, known: dict[str, str] = KNOWN) -> Column:
    """Array of the identifiers of the known sentences among ``pieces``, in order.

    A sentence is put together from the piece that begins it and those after
    it, for as long as they begin a known sentence.  The longest one counts.
    ``pieces`` is used often: pass a column, not the expression that makes it.
    """
    beginnings = sorted({start for words in known for start in accumulate(words.split(" "), lambda a, b: f"{a} {b}")})
    longest = max(len(words.split(" ")) for words in known)
    whole = lambda words: words.isin(list(known))

    def longer(state: Column, piece: Column) -> Column:
        joined = F.concat(state["open"], F.lit(" "), piece)
        return F.struct(F.when(joined.isin(beginnings), joined).alias("open"), F.when(whole(joined), joined).otherwise(state["whole"]).alias("whole"))

    def sentence_at(start: Column) -> Column:
        piece = F.get(pieces, start)
        begun = F.struct(piece.alias("open"), F.when(whole(piece), piece).alias("whole"))
        return F.aggregate(F.slice(pieces, start + 2, F.lit(longest)), begun, longer, lambda state: state["whole"])

    starts = F.array_compact(F.transform(pieces, lambda piece, i: F.when(piece.isin(beginnings), i)))
    names = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.transform(F.array_compact(F.transform(starts, sentence_at)), lambda words: F.element_at(names, words))


def matched_licences(found: Column, rules=NOTICE_RULES + RULES) -> Column:
    """Distinct licences whose sentence sequence occurs in ``found``, in rule order."""
    rest = F.concat(F.lit("|"), F.array_join(F.transform(found, lambda x: F.concat(x, F.lit("|"))), "|"))
    hits = []
    for licence, sequence in rules:
        needle = "|" + "||".join(sequence) + "|"
        hits.append(F.when(F.contains(rest, F.lit(needle)), F.lit(licence)))
        if len(sequence) > 1:
            rest = F.replace(rest, F.lit(needle), F.lit("|"))
    return F.array_distinct(F.array_compact(F.array(*hits)))


def scan_licences(docs: DataFrame, known: dict[str, str] = KNOWN, rules=NOTICE_RULES + RULES) -> DataFrame:
    """doc_id, licences and sentence_ids (arrays of strings) for every document.

    A null or empty text, and one without a known sentence, has empty arrays.
    Rows are handled one by one: repeated rows each get their result.
    """
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", pieces(F.coalesce("text", F.lit(""))).alias("pieces")).select("doc_id", known_sentences(F.col("pieces"), known).alias("sentence_ids"))
    some = F.size("sentence_ids") > 0
    return found.select("doc_id", F.when(some, matched_licences(F.col("sentence_ids"), rules)).otherwise(none).alias("licences"), "sentence_ids")
