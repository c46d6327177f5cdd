"""Recognise licence texts and notices by the digest of their canonical form.

Two texts have the same canonical form if they differ only in case, white
space, punctuation, copyright lines and equivalent spellings. Whole documents,
and each of their lines as a text of its own, are joined with the digests of
known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlane.llm.corpus import set_aside
from marginlane.llm.licence_digests import DIGESTS
from marginlane.llm.line_quality import let

# Words that licence texts spell in either way.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfil": "fulfill",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "recognise": "recognize",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# SPDX identifier and text of short licences, and the titles that may stand above them.
WHOLE = (
    ("MIT", MIT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n{ISC_DISCLAIMER}"),
    ("0BSD", f"{ISC_GRANT}.\n\n{ISC_DISCLAIMER}"),
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_NAMES + BSD_END),
)
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License", "Modified BSD License"),
}

# Whole licences, then the notices that stand for one.
KNOWN = (
    *WHOLE,
    *((name, f"{title}\n\n{text}") for name, text in WHOLE for title in TITLES[name]),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)


def canonical_texts(text: Column) -> Column:
    """The canonical forms of a whole text and, after it, of its lines; both come from one pass over the text."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^a-z0-9\n]*(?:(?:copyright[ \t:]+(?:\(c\)|©|[0-9]{4}|by )|\(c\)|©)[^\n]*|all rights reserved[^a-z0-9\n]*)$", " ")
    patterns = {variant.replace(" ", "[ \n]+"): usual for variant, usual in SPELLINGS.items()}

    def spelled(plain: Column) -> Column:
        usual = plain
        for variant, word in patterns.items():
            usual = F.regexp_replace(usual, rf"\b{variant}", word)
        # few texts hold a variant, and only those go through all replacements
        return F.when(plain.rlike(rf"\b(?:{'|'.join(patterns)})"), usual).otherwise(plain)

    plain = let(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), spelled)
    lines = F.filter(F.transform(F.split(plain, "\n"), lambda x: F.trim(x)), lambda x: x != "")
    return let(lines, lambda x: F.concat(F.array(F.array_join(x, " ")), x))


def known_licences(spark: SparkSession) -> DataFrame:
    """``digest`` and ``licence`` of the known texts."""
    rows = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, text in KNOWN))
    texts = spark.range(1).select(F.explode(rows).alias("k")).select("k.*")
    long = F.array(*(F.struct(F.lit(digest).alias("digest"), F.lit(name).alias("licence")) for digest, name in DIGESTS.items()))
    short = texts.select(F.sha2(canonical_texts(F.col("text"))[0], 256).alias("digest"), "licence")
    return short.unionByName(spark.range(1).select(F.explode(long).alias("k")).select("k.*")).distinct()


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``whole_licence`` and ``licences`` to every document.

    ``whole_licence`` is the licence whose text the document is, or null.
    ``licences`` lists, sorted, the licences of the document and of its single
    lines. Null and empty texts have none; repeated rows are each reported.
    ``known`` has ``digest`` and ``licence``; its size decides how it is joined.
    Input columns of the new names are renamed ``_input_<n>_<name>``.
    """
    docs, _ = set_aside(docs, ["whole_licence", "licences", "_key", "digest", "licence"])
    docs = docs.withColumn("_key", F.xxhash64(id_col, text_col))
    known = known_licences(docs.sparkSession) if known is None else known
    texts = docs.filter(F.col(text_col).isNotNull()).select("_key", F.posexplode(canonical_texts(F.col(text_col))).alias("part", "text"))
    found = (
        texts.select("_key", "part", F.sha2("text", 256).alias("digest")).join(known, "digest")
        .groupBy("_key").agg(F.max(F.when(F.col("part") == 0, F.col("licence"))).alias("whole_licence"), F.array_sort(F.collect_set("licence")).alias("licences"))
    )
    return docs.join(found, "_key", "left").withColumn("licences", F.coalesce("licences", F.array().cast("array<string>"))).drop("_key")
