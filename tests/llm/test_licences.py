"""Licence texts in other dress, on documents made up for the tests."""

from pathlib import Path

import pytest

from marginlane.llm.licences import BSD_END, BSD_NAMES, BSD_START, MIT, find_licences

SYSTEM_TEXTS = Path("/usr/share/common-licenses")


def test_licences_are_found_in_any_dress(spark):
    changed = "Copyright (c) 2020 Some One\n© 2021 Another\n\n" + MIT.lower().replace("sublicense", "sub-licence").replace('"', "").replace(" ", "  \n")
    rows = [
        (1, changed, "MIT", ["MIT"]),
        (2, (BSD_START + BSD_END).replace("COPYRIGHT HOLDERS", "copyright owners"), "BSD-2-Clause", ["BSD-2-Clause"]),
        (3, "Some prose.\nreleased under the MIT licence\nMore.\n* Licensed under CC BY-NC 4.0 *", None, ["CC-BY-NC-4.0", "MIT"]),
        (4, "It was released under the MIT License, they said.", None, []),
        (5, MIT + " Or not.", None, []),
        (6, None, None, []),
        (7, "", None, []),
        (8, "word " * 50_000, None, []),
        (9, "LICENSED UNDER the Apache License version 2.0", "Apache-2.0", ["Apache-2.0"]),
    ]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, *_ in [*rows, rows[0]]], "doc_id int, text string, licences string")
    got = find_licences(docs).collect()
    assert sorted(((x.doc_id, x.whole_licence, x.licences) for x in got), key=lambda r: r[0]) == sorted(((r[0], *r[2:]) for r in [*rows, rows[0]]), key=lambda r: r[0])
    assert find_licences(docs.limit(0)).count() == 0


def test_titles_and_reserved_rights_do_not_matter(spark):
    text = "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + BSD_START + BSD_NAMES + BSD_END
    assert find_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).first().whole_licence == "BSD-3-Clause"


@pytest.mark.skipif(not SYSTEM_TEXTS.is_dir(), reason="this system has no licence texts")
def test_long_licences_are_found(spark):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only", "LGPL-2.1": "LGPL-2.1-only", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    docs = spark.createDataFrame([(f, (SYSTEM_TEXTS / f).read_text()) for f in names], "doc_id string, text string")
    assert {x.doc_id: x.whole_licence for x in find_licences(docs).collect()} == names
