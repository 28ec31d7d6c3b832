"""Licenses that texts name or quote, found sentence by sentence with DataFrame functions only.

A text's sentences are brought into one form and mapped to the identifiers of known
license sentences.  The text is then a sequence of identifiers, with a dash for
every other sentence, and a license is quoted where the sequence of one of its
rules occurs in it unbroken.  Notices ("Licensed under the MIT License.") are
recognised by the names that follow their opening words, also within a longer
sentence and where several names are listed.

A row is read on its own, so nothing is shuffled, and texts without any word that
a rule needs are passed over.

Defined cases: case, punctuation, numbering and comment marks don't matter.  A
text is read twice, since a line end may be a wrap within a sentence or its end.
Null and empty texts have no license.  Rows that repeat an id each give their own
rows.  A license that is refused ("not licensed under ...") or spoken of without
the opening words of a notice is not found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licenses in notices, as patterns over lower-case words without punctuation.
NAMES = {
    "Apache-2.0": r"apache (?:public )?(?:license )?(?:version |v ?)?2(?: 0)?",
    "MIT": r"mit(?= licen[sc]e| expat|$| or | and )",
    "ISC": r"isc(?= licen[sc]e|$| or | and )",
    "BSD-2-Clause": r"bsd 2 clause|(?:2|two) clause bsd|simplified bsd|freebsd",
    "BSD-3-Clause": r"bsd 3 clause|(?:3|three) clause bsd|new bsd|modified bsd|revised bsd",
    "MPL-2.0": r"(?:mpl|mozilla public license) ?(?:version |v ?)?2(?: 0)?",
    "BSL-1.0": r"(?:bsl|boost software license) ?(?:version |v ?)?1(?: 0)?",
    "Unlicense": r"unlicense",
    "CC0-1.0": r"cc0(?: 1 0)?|creative commons zero",
}
for short, long, versions in [("GPL", "general", ("2", "3")), ("LGPL", "lesser general", ("2 1", "3")), ("AGPL", "affero general", ("3",))]:
    for version in versions:
        NAMES[f"{short}-{version.replace(' ', '.') if ' ' in version else version + '.0'}"] = (
            rf"(?:gnu )?(?:{long} public license|{short.lower()})(?: as published by the free software foundation either)?"
            rf" ?(?:version |v ?)?{version}(?: 0)?")
for terms, words in {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial",
                     "BY-ND": "attribution noderivatives", "BY-NC-SA": "attribution noncommercial sharealike",
                     "BY-NC-ND": "attribution noncommercial noderivatives"}.items():
    for version in ("3.0", "4.0"):
        NAMES[f"CC-{terms}-{version}"] = (rf"(?:cc|creative commons) (?:{terms.lower().replace('-', ' ')}|{words})"
                                          rf" (?:license )?{version.replace('.', ' ')}")

#: Opening words of a notice; the license's name follows.
OPENING = (r"(?<!\bnot )\b(?:(?:licensed|released|distributed|published|available|redistribute it and or modify it) under(?: the terms of)?"
           r"|spdx license identifier|^license)")

#: Known sentences of license texts and headers.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                 "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
                 "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
                 "Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                 "provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "author-as-is": "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
                    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                  "disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                 "derived from this software without specific prior written permission.",
    "bsd-as-is": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
                 "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
    "zlib-liability": "In no event will the authors be held liable for any damages arising from the use of this software.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
                  "and redistribute it freely, subject to the following restrictions:",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "public-domain-use": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
                         "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "apache-title": "Apache License", "apache-date": "Version 2.0, January 2004",
    "gpl-title": "GNU GENERAL PUBLIC LICENSE", "gpl-2-date": "Version 2, June 1991", "gpl-3-date": "Version 3, 29 June 2007",
    "lgpl-title": "GNU LESSER GENERAL PUBLIC LICENSE", "lgpl-2.1-date": "Version 2.1, February 1999",
    "agpl-title": "GNU AFFERO GENERAL PUBLIC LICENSE", "agpl-3-date": "Version 3, 19 November 2007",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
                 "Software Foundation;",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free "
                  "Software Foundation;",
    "version-2": "either version 2 of the License, or (at your option) any later version.",
    "version-2.1": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3": "either version 3 of the License, or (at your option) any later version.",
}
#: Sentences that follow each other in a license's text or header.
RULES = [
    ("MIT", "mit-grant mit-notice"),
    ("ISC", "isc-grant author-as-is"),
    ("0BSD", "0bsd-grant author-as-is"),
    ("BSD-2-Clause", "bsd-binary bsd-as-is"),
    ("BSD-3-Clause", "bsd-binary bsd-names"),
    ("Zlib", "zlib-liability zlib-grant"),
    ("Unlicense", "public-domain public-domain-use"),
    ("Apache-2.0", "apache-title apache-date"),
    ("GPL-2.0", "gpl-title gpl-2-date"),
    ("GPL-3.0", "gpl-title gpl-3-date"),
    ("LGPL-2.1", "lgpl-title lgpl-2.1-date"),
    ("LGPL-3.0", "lgpl-title gpl-3-date"),
    ("AGPL-3.0", "agpl-title agpl-3-date"),
    ("GPL-2.0", "gpl-terms version-2"),
    ("GPL-3.0", "gpl-terms version-3"),
    ("LGPL-2.1", "lgpl-terms version-2.1"),
    ("LGPL-3.0", "lgpl-terms version-3"),
]
#: Every notice and every rule has one of these words.
TELLING = r"(?i)licen[sc]e|permission|redistribut|unencumbered|released|distributed|published|available"
#: Ends of a sentence where lines are wrapped, and where every line ends one.  A license's name may follow "License:".
STOP = r"(?:[.!?;]|(?<!(?i:license|identifier)):)\s"
WRAPPED, LINES = STOP + r"|\n[^\p{L}\p{N}]{0,9}\n", STOP + r"|[\r\n]"


def normalised(sentence: Column) -> Column:
    """Lower-case words with single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentences(text: Column, ends: str) -> Column:
    """Normalised sentences, without those that are empty or only a number."""
    return F.filter(F.transform(F.split(text, ends), normalised), lambda s: s.rlike(r"\p{L}"))


def identifiers(said: Column) -> Column:
    """Identifiers of the sentences in order, parted by spaces; a dash stands for a sentence that no license has."""
    known = F.create_map(*[part for name, text in SENTENCES.items() for part in (normalised(F.lit(text)), F.lit(name))])
    return F.concat(F.lit(" "), F.array_join(F.transform(said, lambda s: F.coalesce(F.try_element_at(known, s), F.lit("-"))), " "), F.lit(" "))


def quoted(said: Column) -> Column:
    """Licenses with a rule whose sentences follow each other."""
    sequence = identifiers(said)
    return F.array_compact(F.transform(F.array(sequence), lambda ids: F.array(
        *[F.when(ids.contains(f" {rule} "), license) for license, rule in RULES]))[0])


def noticed(said: Column) -> Column:
    """Licenses that are named after the opening words of a notice, or after another name in its list."""
    listed = rf"(?:{OPENING}|\G(?: licen[sc]e| only| or later)? (?:or|and)) (?:either )?(?:(?:the|a|an) )?({'|'.join(NAMES.values())})\b"

    def license(name: Column) -> Column:
        found = F.lit(None).cast("string")
        for called, pattern in reversed(NAMES.items()):
            found = F.when(name.rlike(rf"^(?:{pattern})$"), called).otherwise(found)
        return found

    return F.transform(F.flatten(F.transform(said, lambda s: F.regexp_extract_all(s, F.lit(listed), 1))), license)


def licenses(docs: DataFrame, id_col: str, text: Column) -> DataFrame:
    """One row per row of ``docs`` and license found in it: ``id_col`` and ``license``."""
    telling = docs.select(F.col(id_col), text.alias("text")).where(F.col("text").rlike(TELLING))
    readings = telling.select(id_col, sentences(F.col("text"), WRAPPED).alias("wrapped"), sentences(F.col("text"), LINES).alias("lines"))
    found = F.array_distinct(F.concat(*[find(F.col(reading)) for reading in ("wrapped", "lines") for find in (quoted, noticed)]))
    return readings.select(id_col, F.explode(found).alias("license"))
