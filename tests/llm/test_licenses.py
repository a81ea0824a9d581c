"""Licence names against a plain search, and notices by their rare words."""

from clickscope.llm.licenses import NAMES, scan_licenses
from tests.llm.documents import documents, odd_rows
from tests.llm.test_decontamination import words

MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
       "and associated documentation files (the Software)")


def test_names_are_all_found(spark):
    rows = odd_rows() + [
        (200, "Released under the MIT License. mit LICENSE, the-mit license"), (201, "mit licenses mit"),
        (202, "GNU General Public License; Apache License 2"), (203, MIT), (204, "permission is hereby granted free of charge"),
        (205, "license mit license"), (206, "x " * 20_000 + "apache license")]
    got = {r["doc_id"]: r for r in scan_licenses(documents(spark, rows)).collect()}
    for i, text in rows:
        own = words(text)
        places = {(s, t.label) for t in NAMES for s in range(len(own)) if own[s:s + len(t.phrase.split())] == t.phrase.split()}
        starts = sorted(s for s, _ in places)
        r = got[i]
        assert (r["n_words"], r["n_base"]) == (len(own), len(places))
        assert (r["first_word"], r["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
    assert got[203]["labels"] == "mit" and got[203]["score"] == 1.0
    assert got[204]["labels"] == ""  # the phrase alone, without the notice's other words
    assert scan_licenses(documents(spark, [])).count() == 0


# Notices as they stand in files, with other line breaks, marks, versions and names than the templates.
NOTICES = {
    "gpl": """ * Foo is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "lgpl": """This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU Lesser General Public License for more details.""",
    "agpl": """Foo is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version""",
    "apache": """# Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
# except in compliance with the License. You may obtain a copy of the License at""",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed",
    "bsd": "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-3-clause": """3. Neither the name of Foo nor the names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.""",
    "mit": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
}
NEAR_MISSES = [
    "The report is published by the Free Software Foundation under terms that you can redistribute.",
    "Contributors may be used to long hours, and endorse products derived from this software.",
    "Licensed under a license of our own, version 2.0; you may obtain a copy at the desk.",
    "Source code must retain the above notice, and redistributions follow conditions.",
]


def test_notices_are_found_in_altered_form(spark):
    texts = [*NOTICES.values(), *NEAR_MISSES]
    rows = [(i, f"some words before {text} and others after it") for i, text in enumerate(texts)]
    got = {r["doc_id"]: r["labels"].split(",") for r in scan_licenses(documents(spark, rows)).collect()}
    for i, label in enumerate(NOTICES):
        assert label in got[i], label
        assert set(got[i]) <= {label, "gpl"}  # the name of the GPL is part of the other GNU licences' names
    assert all(got[len(NOTICES) + i] == [""] for i in range(len(NEAR_MISSES)))
