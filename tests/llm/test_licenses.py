"""License notices and quoted license texts among other sentences."""

from __future__ import annotations

import re

import pytest

from payrisk.llm.licenses import RULES, SENTENCES, TELLING
from payrisk.llm.queries import document_licenses


def found(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id long, text string, license string").write.parquet(f"{folder}/documents.parquet")
    return sorted(tuple(row) for row in document_licenses(spark, str(folder)).collect())


def quote(rule, then=" "):
    return then.join(SENTENCES[name] for name in rule.split())


def test_licenses_of_every_document(spark, tmp_path):
    # Made up for the test.
    mit, bsd = quote("mit-grant mit-notice"), quote("bsd-binary bsd-names")
    texts = {
        1: "Some words***\nLicensed under the Apache License, Version 2.0.",
        2: "word " * 20000 + "end.\nThis work is licensed under the GNU General Public License, version 3.",
        3: "# Title\n\n# " + mit.replace(" the ", "\n# the ").replace("conditions: ", "conditions:\n#\n# "),
        4: "Redistribution is permitted:\n\n2. " + bsd.replace("distribution. ", "distribution.\n\n3. "),
        5: "// SPDX-License-Identifier: MIT\nimport this",
        6: mit.replace("conditions: ", "conditions: Pay first. "),
        7: "Licensed under CC BY-NC 4.0. Released under the MIT License.",
        8: "We lost our driving license.", 9: None, 10: "",
    }
    assert found(spark, tmp_path, [(k, t, "x") for k, t in texts.items()]) == [
        (1, "Apache-2.0"), (2, "GPL-3.0"), (3, "MIT"), (4, "BSD-3-Clause"), (5, "MIT"), (7, "CC-BY-NC-4.0"), (7, "MIT")]


# Sentences and headers as projects write them, with the licenses that they grant.
WRITTEN = [
    ("Our tool is released under the MIT license and kept up by volunteers", {"MIT"}),
    ("Dual-licensed: available under either the Apache License 2.0 or the MIT license.", {"Apache-2.0", "MIT"}),
    ("SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause", {"GPL-2.0", "BSD-3-Clause"}),
    ("License: CC0", {"CC0-1.0"}),
    ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance with the License.", {"Apache-2.0"}),
    ("/* This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU Affero General Public License as published by\n"
     " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version. */", {"AGPL-3.0"}),
    ("This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
     "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.", {"LGPL-2.1"}),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright", {"GPL-3.0"}),
    ("The data are published under Creative Commons Attribution-ShareAlike 4.0 International", {"CC-BY-SA-4.0"}),
    ("This file is distributed under the terms of the LGPLv3.", {"LGPL-3.0"}),
    ("The samples are not licensed under the MIT License.", set()),
    ("The results were published under MIT supervision.", set()),
    ("She read the General Public License on the train.", set()),
    ("license " * 3000 + "or the MIT license " * 3000, set()),
]


def test_notices_as_projects_write_them(spark, tmp_path):
    assert found(spark, tmp_path, [(k, text, None) for k, (text, _) in enumerate(WRITTEN)]) == sorted(
        (k, name) for k, (_, names) in enumerate(WRITTEN) for name in names)


def test_rows_that_repeat_an_id_and_empty_tables(spark, tmp_path):
    notice = quote("mit-grant mit-notice")
    rows = [(1, notice, None), (1, notice, None), (2, notice, None), (None, notice, None)]
    assert sorted(found(spark, tmp_path / "a", rows[:3])) == [(1, "MIT"), (1, "MIT"), (2, "MIT")]
    assert found(spark, tmp_path / "b", rows[3:]) == [(None, "MIT")]
    assert found(spark, tmp_path / "c", []) == []


@pytest.mark.parametrize("license, rule", RULES)
def test_every_rule_has_a_telling_word(license, rule):
    assert re.search(TELLING, quote(rule))
