import re
import textwrap
from pathlib import Path

import pytest

from telerelay.llm.license_scan import LICENSE_OPENINGS, LICENSE_SENTENCES, scan_licenses

# License texts that Debian and its descendants install.
INSTALLED = Path("/usr/share/common-licenses")
INSTALLED_NAMES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2-only",
    "GFDL-1.3": "GFDL-1.3-only",
    "GPL-1": "GPL-1.0-only",
    "GPL-2": "GPL-2.0-only",
    "GPL-3": "GPL-3.0-only",
    "LGPL-2": "LGPL-2.0-only",
    "LGPL-2.1": "LGPL-2.1-only",
    "LGPL-3": "LGPL-3.0-only",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}

MIT_TEXT = """Copyright (c) 2020 Example

Permission is hereby granted, free of charge, to any person obtaining a copy of
this software, to deal in it without restriction, subject to these conditions:

The above copyright notice and this permission notice shall be included in all copies.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. IN NO EVENT SHALL
THE AUTHORS BE LIABLE FOR ANY CLAIM."""

BSD_TEXT = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice.
{}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".
 * IN NO EVENT SHALL THEY BE LIABLE.
 */"""

CASES = [
    (None, []),
    ("", []),
    ("He was released under a cloud. The software is fine.", []),
    ("no full stop before\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Text.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ("# Licensed under the\n# Apache License, Version 2.0 (the \"License\");", ["Apache-2.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or (at your option) any later version.", ["GPL-3.0-or-later"]),
    ("Released under the MIT License. More.\nReleased under the MIT License.", ["MIT"]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", ["Apache-2.0", "MIT"]),
    ("SPDX-License-Identifier: LGPL-2.1+", ["LGPL-2.1-or-later"]),
    ("Licensed under LGPL 2.0 only", ["LGPL-2.0-only"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ["MPL-2.0"]),
    ("This work is not licensed under the MIT License.", []),
    ("Licensed under the Apache License, Version 2.0.\nReleased under the MIT License.", ["Apache-2.0", "MIT"]),
    ("Example Tools is licensed under the MIT License.", ["MIT"]),
    ("Code released under the MIT License", ["MIT"]),
    ("All files and\ndocuments here are licensed\nunder the Apache License 2.0.", ["Apache-2.0"]),
    ("You can redistribute it and/or modify it under the terms of the GPL v3", ["GPL-3.0-only"]),
    ("# Example\nLicense: MIT", ["MIT"]),
    ('  "license": "MIT",', ["MIT"]),
    ("**License**: GPLv3", ["GPL-3.0-only"]),
    ("The tools are not\nlicensed under the MIT License.", []),
    ("Example Tools isn't released under the MIT License.", []),
    ("Die License mit Anhang.", []),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1", ["MPL-1.1"]),
    ("Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version", ["GFDL-1.3-or-later"]),
    ("Delivery is subject to the weather.", []),
    (MIT_TEXT, ["MIT"]),
    (BSD_TEXT.format(" * 3. Neither the name of the copyright holder may be used to endorse products."), ["BSD-3-Clause"]),
    (BSD_TEXT.format(" *"), ["BSD-2-Clause"]),
    ("mit der word " * 100_000 + ".\nReleased under the MIT License.", ["MIT"]),
    ("Licensed under word" + " word" * 300_000, []),
]


def test_licenses_by_sentences(documents):
    rows = {r.doc_id: r for r in scan_licenses(documents([text for text, _ in CASES])).collect()}
    assert {text and text[:60]: rows[i].licenses.names for i, (text, _) in enumerate(CASES, 1)} == {text and text[:60]: names for text, names in CASES}
    assert all(r.licenses.unmatched == [] for r in rows.values() if r.licenses.names)


def test_each_known_sentence_is_found_on_its_own(documents):
    examples = {
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy",
        "keep-notice": "The above copyright notice and this permission notice shall be included",
        "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided",
        "free-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "redistribute": "Redistribution and use in source and binary forms, with or without\n * modification, are permitted",
        "keep-in-source": "Redistributions of source code must retain the above copyright notice",
        "keep-in-binary": "Redistributions in binary form must reproduce the above copyright notice",
        "no-endorsement": "Neither the name of",
        "as-is": 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS"',
        "no-liability": "In no event shall",
        "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications",
        "public-domain": "This is free and unencumbered software released into the public domain",
    }
    assert examples.keys() == LICENSE_SENTENCES.keys()
    rows = scan_licenses(documents(list(examples.values()))).orderBy("doc_id").collect()
    assert [r.licenses.sentences for r in rows] == [[name] for name in examples]


def installed_texts() -> dict[str, str]:
    texts = {name: INSTALLED / file for file, name in INSTALLED_NAMES.items() if (INSTALLED / file).exists()}
    if not texts:
        pytest.skip("no license texts are installed here")
    return {name: path.read_text() for name, path in texts.items()}


def test_whole_license_texts_have_one_name(documents):
    texts = installed_texts()
    rows = scan_licenses(documents(list(texts.values()))).orderBy("doc_id").collect()
    assert [(r.licenses.names, r.licenses.unmatched) for r in rows] == [([name], []) for name in texts]


def test_license_texts_in_a_row_with_other_line_breaks(documents):
    texts = {name: text for name, text in installed_texts().items() if name.startswith(("GPL", "LGPL"))}
    narrow = ["\n\n".join(textwrap.fill(p, 50, break_long_words=False, break_on_hyphens=False) for p in re.split(r"\n\s*\n", text)) for text in texts.values()]
    whole = "\n\n".join(["Released under the MIT License.", *narrow, "Licensed under the Apache License, Version 2.0."])
    assert scan_licenses(documents([whole])).first().licenses.names == ["MIT", *texts, "Apache-2.0"]


def test_license_text_with_changed_terms_is_left_for_review(documents):
    text = installed_texts()["LGPL-3.0-only"]
    changed = text.replace("You may convey", "You may not convey", 1)
    assert changed != text
    row = scan_licenses(documents([changed])).first()
    assert (row.licenses.names, row.licenses.unmatched) == ([], ["lgpl-3-opening"])


def test_openings_alone_name_no_license(documents):
    rows = scan_licenses(documents([f"Terms.\n\n{words}." for words in LICENSE_OPENINGS.values()])).orderBy("doc_id").collect()
    assert [(r.licenses.names, r.licenses.unmatched) for r in rows] == [([], [opening]) for opening in LICENSE_OPENINGS]


def test_changed_license_is_left_for_review(documents):
    changed = MIT_TEXT.replace("THE SOFTWARE IS", "Use by rivals is forbidden. THE SOFTWARE IS")
    row = scan_licenses(documents([changed])).first()
    assert row.licenses.names == []
    assert row.licenses.unmatched == row.licenses.sentences == ["mit-grant", "keep-notice", "as-is", "no-liability"]


def test_empty_table_and_clashing_column(documents):
    assert scan_licenses(documents(["x"]).limit(0)).collect() == []
    assert scan_licenses(documents(["Released under the MIT License."]), into="offset").first().offset.names == ["MIT"]
