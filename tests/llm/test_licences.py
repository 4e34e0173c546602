import textwrap

from healthlake.llm.licences import NOTICE_RULES, RULES, SENTENCES, scan_licences

MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
)
BSD = [SENTENCES["bsd_grant"] + ":", SENTENCES["bsd_source"] + ".", SENTENCES["bsd_binary"] + "."]


def _found(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: (r.licences, r.sentence_ids) for r in scan_licences(rows).collect()}


def test_sentences_and_ordered_rules(spark):
    found = _found(
        spark, f"Some text. {MIT} More.", "  * LICENSED under CC BY-NC 4.0! All rights reserved.", "\n".join(BSD), "\n".join(reversed(BSD)),
        "We licensed nothing under any license.", "Released under the MIT License.\nReleased under the MIT License.",
    )
    assert found[0] == (["MIT"], ["mit_grant", "mit_condition"])
    assert found[1][0] == ["CC-BY-NC-4.0", "all-rights-reserved"]
    assert found[2][0] == ["BSD-2-Clause"]
    assert found[3][0] == []  # the same sentences in another order are no licence
    assert found[4] == ([], [])
    assert found[5][0] == ["MIT"]


APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
    "You may obtain a copy of the License at"
)
GPL_3 = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
)
GPL_2 = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
    "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
)
NO_WARRANTY = (
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."
)
BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
)
BSD_NAMES = "3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."


def test_standard_notices_are_found_however_they_are_wrapped(spark):
    notices = {
        "MIT": MIT.split("\n"), "Apache-2.0": [APACHE], "GPL-3.0-or-later": [GPL_3, NO_WARRANTY], "GPL-2.0-or-later": [GPL_2, NO_WARRANTY], "BSD-2-Clause": BSD_2,
    }
    cases = [(name, parts) for name, parts in notices.items()]
    cases += [("BSD-3-Clause", (*BSD_2, BSD_NAMES.format(name))) for name in ("the copyright holder", "Example Inc.", "Example Inc. and friends " * 20)]
    texts, expected = [], []
    for name, parts in cases:
        for width, before in ((10_000, ""), (79, ""), (72, " * "), (40, "# ")):
            lines = [textwrap.fill(part, width, initial_indent=before, subsequent_indent=before) for part in parts]
            texts += [f"\n{before}\n".join(lines), f"\r\n{before}\r\n".join(lines).replace("\r\n", "\n").replace("\n", "\r\n")]
            expected += [[name]] * 2
    found = _found(spark, *texts)
    assert [found[i][0] for i in range(len(texts))] == expected


def test_known_licences(spark):
    assert len({licence for licence, _ in NOTICE_RULES + RULES}) >= 30
    texts = {
        "AGPL-3.0-or-later": GPL_3.replace("GNU General", "GNU Affero General"),
        "LGPL-2.1-or-later": GPL_2.replace("program", "library").replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one.",
        "CC-BY-NC-SA-4.0": "A header\nThis work is licensed under a Creative Commons\nAttribution-NonCommercial-ShareAlike 4.0 International License\nand a line below",
        "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file)",
        "CC0-1.0": "Licensed under CC0 1.0",
    }
    found = _found(spark, *texts.values())
    assert [found[i][0] for i in range(len(texts))] == [[name] for name in texts]


def test_long_texts_of_sentence_beginnings(spark):
    """Time grows with the text only, also where every line begins a known sentence."""
    text = "neither the name of\n" * 20_000 + "this\n" * 50_000 + "this program\nLicensed under the MIT License.\n" * 5_000
    assert _found(spark, text)[0] == (["MIT"], ["MIT notice"] * 5_000)


def test_odd_rows(spark, odd_documents, no_documents):
    rows = scan_licences(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.licences == [] for r in rows)
    assert scan_licences(no_documents).count() == 0
