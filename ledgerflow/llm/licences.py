"""Licence scan: texts that are, as a whole, a known licence or licence notice.

A text is brought to canonical form (case, punctuation, copyright lines and
equivalent spellings don't count), and its digest is looked up among the digests of
known texts by a hash join. Whole documents are looked up, and so is every line of
theirs, since a notice is usually one line. Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.rows import documents
from ledgerflow.session import stored

# Short licences in full, as published. The folder licence_texts holds the others, each in a file named
# after it; " - " and a note follow the name of a further edition.
LICENCE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}
# Licences by the names that notices call them.
LICENCE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["the MIT License", "MIT"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the Modified BSD License", "BSD-3-Clause"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GNU GPL v2", "GPLv2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GNU GPL v3", "GPLv3", "GPL-3.0"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICE_OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under", "SPDX-License-Identifier:"]
NOTICE_SUBJECTS = ["", "This work is ", "This file is ", "This software is ", "This project is "]
# Spellings that mean the same in licence texts; the left one is replaced, after lower-casing.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "non infringement": "noninfringement",
             "merchantibility": "merchantability", "favour": "favor", "organisation": "organization", "v 2": "version 2",
             "v 3": "version 3", "v2": "version 2", "v3": "version 3", "https": "http"}
# Headings above the text of a short licence.
TITLES = ["", "{0} ", "{0} License ", "The {0} License ", "The {0} License ({0}) ", "{0} License ({0}) "]
TITLE_NAMES = {"BSD-2-Clause": ["BSD-2-Clause", "BSD", "Simplified BSD", "FreeBSD"],
               "BSD-3-Clause": ["BSD-3-Clause", "BSD", "New BSD", "Modified BSD", "Revised BSD", "3-Clause BSD"]}
# The publisher's address in the GNU licences, and the one before it.
ADDRESS = (r"51 Franklin St(?:reet)?, Fifth Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
# What may follow the terms of a long licence: how to apply it.
TERMS_END = "END OF TERMS AND CONDITIONS"
# In canonical form, the places where a licence names its holder; what follows the groups doesn't count.
HOLDER = (r" (?:(is provided by) .{1,200}?(?= as is\b)|(as is and) .{1,100}?(?= disclaims?\b)|(in no event shall) .{1,200}?(?= be liable\b)"
          r"|(neither the names? of) .{1,200}? nor the names? of(?: its| any| their| other| the)?(?= contributors\b))")
# Lines that only say whose work it is. Where a line of running text begins with "copyright" or "(c)", one of these words follows.
COPYRIGHT_LINE = (r"(?m)^\W*(?:copyright\b(?!\W*(?:notices?|holders?|owners?|ownership|licen[cs]es?|licensing|laws?|lines?|statements?"
                  r"|interests?|permission|disclaimer|treaty|doctrines|patent|and|or|on|of|in|to|for|if|is|are|also|like|that|those"
                  r"|resulting|remains|appears?|s)\b)"
                  r"|\(c\)(?!\W*(?:you|under|representations|the licen[cs]es)\b)|©|all rights reserved[^\w\n]*$)[^\n]*$")

# Up to this many known texts, some 20 MB of digests, are sent to every executor; longer lists are joined by a shuffle.
BROADCAST_TEXTS = 200_000


def canonical(text: Column) -> Column:
    """Lower-case words between single spaces, without copyright lines and with one spelling for each word."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for old, new in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {old} "), F.lit(f" {new} "))
    return F.trim(F.regexp_replace(text, HOLDER, " $1$2$3$4"))


def licence_texts() -> list[tuple[str, str]]:
    """All full texts (licence, text), with the headings, and without the list numbers and appendices, that copies of them have or lack."""
    stored = [(file.name.removesuffix(".txt").split(" - ")[0], file.read_text("utf-8"))
              for file in (files(__package__) / "licence_texts").iterdir() if file.name.endswith(".txt")]
    texts = []
    for licence, text in sorted([*stored, *LICENCE_TEXTS.items()]):
        if licence in LICENCE_TEXTS or licence in TITLE_NAMES:
            bodies = {text, re.sub(r"(?m)^\d\. ", "", text)}
            texts += [(licence, title.format(name) + body) for name in TITLE_NAMES.get(licence, [licence])
                      for title in TITLES for body in bodies]
        else:
            for edition in {text, re.sub(*ADDRESS, text)}:
                terms, end, _ = edition.partition(TERMS_END)
                texts += [(licence, body) for body in {edition, terms, terms + end}]
    return texts


def known_licences(spark: SparkSession) -> DataFrame:
    """The built-in list of texts (licence, text): licences in full, and notices that name a licence."""
    notices = [(licence, f"{subject}{opening} {name}") for licence, names in LICENCE_NAMES.items()
               for subject, opening, name in product(NOTICE_SUBJECTS, NOTICE_OPENINGS, names)]
    return spark.createDataFrame(notices + licence_texts(), "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document: ``whole`` names the licence that its text is, ``licences`` all found in the text or its lines.

    Null and empty texts have none. A text that two known licences share gets the
    first by name. Rows repeated with their id get equal results. Reads ``doc_id``
    and ``text``; an empty table gives none.
    """
    digests = stored(known.select("licence", F.sha2(canonical(F.col("text")), 256).alias("digest"))
                     .groupBy("digest").agg(F.min("licence").alias("licence")))
    if digests.count() <= BROADCAST_TEXTS:  # then the digests of all lines stay where they are
        digests = F.broadcast(digests)
    row = F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), "doc_id", "text")
    parts = rows.select("row", F.posexplode(F.concat(F.array("text"), F.split("text", "\n"))).alias("part", "text"))
    # A digest that can't be null needs no null filter before the join, which would compute it a second time.
    found = (parts.withColumn("digest", F.coalesce(F.sha2(canonical(F.col("text")), 256), F.lit(""))).join(digests, "digest")
             .groupBy("row").agg(F.array_sort(F.collect_set("licence")).alias("licences"),
                                 F.min(F.when(F.col("part") == 0, F.col("licence"))).alias("whole")))
    return rows.select("row", "doc_id").join(found, "row", "left").select(
        "doc_id", "whole", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))


def licences_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence notices in all documents."""
    return find_licences(documents(spark, folder), known_licences(spark))
