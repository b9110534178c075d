"""License notices: versions and variants are told apart, and coverage equals a plain alignment."""

from __future__ import annotations

import random

import pytest

from flowgap.llm.licenses import EDGES, TemplateIndex, read_templates, scan_licenses

GNU_HEADER = (
    "This {what} is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {kind} Public License as "
    "published by\n * the Free Software Foundation; either version {version} of the License, or\n * (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
THIRD_CLAUSE = (
    "\n3. Neither the name of Example Corp. nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission."
)
NOTICES = {
    GNU_HEADER.format(what="program", kind="General", version="2"): "GPL-2.0",
    GNU_HEADER.format(what="program", kind="General", version="3"): "GPL-3.0",
    GNU_HEADER.format(what="library", kind="Lesser General", version="2.1"): "LGPL-2.1",
    GNU_HEADER.format(what="program", kind="Affero General", version="3"): "AGPL-3.0",
    GNU_HEADER.format(what="program", kind="General", version="7"): None,
    BSD: "BSD-2-Clause",
    BSD + THIRD_CLAUSE: "BSD-3-Clause",
    "Licensed under CC BY 3.0.": "CC-BY-3.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-NC-SA 2.5.": "CC-BY-NC-SA-2.5",
    "Licensed under CC BY 9.0. Since 4.0": None,
    "Licensed under CC0 1.0.": "CC0-1.0",
    "Released under the FOO License.": None,
    "Released under the ISC License.": "ISC",
    "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
    "This work is licensed under the GNU General Public License, version 2. Not 3.": "GPL-2.0",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
    "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
    "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
    "non-commercial, and by any means.": "Unlicense",
}


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for i, y in enumerate(b):
            corner, row[i + 1] = row[i + 1], corner + 1 if x == y else max(row[i], row[i + 1])
    return row[-1]


def plain(text: str) -> list[str]:
    return [EDGES.sub("", x.lower()) for x in text.split()]


def test_versions_and_variants_in_a_table(spark):
    draw = random.Random(4)
    words = "stone river light table seven green paper house cloud the under license".split()
    rows = []
    for i, notice in enumerate(NOTICES):
        around = [" ".join(draw.choices(words, k=n)) for n in (40, 30)]
        rows.append((i, f"{around[0]}\n\n{notice}\n\n{around[1]}", "clash"))
    rows += [(100, None, ""), (101, "", ""), (102, "license " * 5000, ""), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, license string")
    found = scan_licenses(docs).collect()
    want = [(i, name) for i, name in enumerate(NOTICES.values()) if name]
    assert sorted((x.doc_id, x.license) for x in found) == sorted([*want, want[0]])
    texts = {x[0]: x[1] for x in rows}
    for x in found:
        assert texts[x.doc_id][x.start : x.start + x.length] == x.notice
        covered = [common_words(plain(t), plain(x.notice)) / len(t.split()) for name, t in read_templates() if name == x.license]
        assert any(abs(x.coverage - y) < 1e-9 for y in covered)
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("changed", [0, 1, 2])
def test_every_template_is_found_under_its_own_name(changed):
    """Each template's text, also with some of its other words replaced, gives its license over its whole length."""
    index = TemplateIndex(read_templates())
    for name, text in read_templates():
        words = text.split()
        free = [i for i in range(2, len(words) - 1) if "[" not in words[i] + words[i + 1]]
        if changed and len(free) < 12:
            continue
        for i in free[5 : 5 + 6 * changed : 6]:
            words[i] = "zzz"
        shown = " ".join(words).replace("[", "").replace("]", "")
        found = index.scan(f"aaa bbb {shown} ccc")
        assert [x[0] for x in found] == [name], text
        assert abs(found[0][1] - (len(words) - words.count("zzz")) / len(words)) < 1e-9
