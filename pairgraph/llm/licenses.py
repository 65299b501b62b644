"""Licence texts in a corpus, found by the digest of their canonical form.

A text is made canonical by dropping copyright lines, case, punctuation and white space and by
writing equivalent spellings alike.  Documents are then hash-joined to a table of known licence
digests.  Each document is looked up as a whole, and so is each of its lines, since a notice
often closes a text of other content.

Defined results: a null, empty or punctuation-only text has no digest and matches nothing;
several notices in one document are all listed, once each, in alphabetical order; repeated rows
match alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use interchangeably, and the one they are compared by.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed",
    "sub-license": "sublicense", "sub-licence": "sublicense", "non-commercial": "noncommercial",
    "organisation": "organization", "favour": "favor", "merchantibility": "merchantability",
    "copyright owner": "copyright holder", "copyright holders": "copyright holder",
    "per cent": "percent", "http://": "https://",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

#: (licence, text): short licences and usual notices.  Longer ones are in ``license_texts``.
KNOWN = (
    ("MIT", _MIT), ("MIT", "MIT License\n" + _MIT), ("MIT", "The MIT License (MIT)\n" + _MIT),
    ("ISC", _ISC), ("ISC", "ISC License\n" + _ISC), ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    *((f"CC-{name.upper()}-{version}", f"Licensed under CC {name.upper()} {version}.")
      for name in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
      for version in ("2.0", "3.0", "4.0")),
)


#: What ends the terms of a licence; hints on how to apply them may follow or be left out.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: What may stand before the text of a licence, besides the lines that ``canonical`` leaves out.
TITLES = {"BSD-2-Clause": ("", "BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'),
          "BSD-3-Clause": ("", "BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License',
                           "New BSD License")}


def full_texts() -> list[tuple[str, str]]:
    """(licence, text) of each file in ``license_texts``, in the forms that are in use."""
    rows = []
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        # A file may say after "_" which of several wordings it holds.
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
        rows += [(name, f"{title}\n{rights}\n{body}") for title in TITLES.get(name, ("",))
                 for rights in ("", "All rights reserved.")
                 for body in dict.fromkeys((text, re.sub(r"(?m)^[1-4]\. ", "* ", text)))
                 if name in TITLES or (body, rights) == (text, "")]
        terms, end, _ = text.partition(TERMS_END)
        if end:
            rows += [(name, terms), (name, terms + end)]
    return rows


def canonical(text: Column) -> Column:
    """Letters and digits of a text, without copyright lines, in one spelling."""
    said = F.lower(F.regexp_replace(
        text, r"(?im)^[^\w\n]*+(?:copyright\b|\(c\)|©)(?=.*\d{4}|.*all rights reserved).*$", ""))
    for other, usual in SPELLINGS.items():
        said = F.replace(said, F.lit(other), F.lit(usual))
    return F.regexp_replace(said, r"[^\p{L}\p{N}]+", "")


def digest(text: Column) -> Column:
    """The digest of a text's canonical form; null where nothing is left of it."""
    return F.sha2(F.nullif(canonical(text), F.lit("")), 256)


def digests(spark: SparkSession, known: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """The lookup table (digest, license) of (licence, text) rows, by default of all known ones."""
    rows = spark.createDataFrame([*KNOWN, *full_texts()] if known is None else list(known), "license string, text string")
    return rows.select(digest(F.col("text")).alias("digest"), "license").distinct()


def scan(docs: DataFrame, licenses: DataFrame, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """One row (key, licenses, is_license) for each row of ``docs``.

    ``licenses`` lists what was found, or is empty; ``is_license`` says that a whole text is a
    licence.  Rows that share a key share what is found in any of them.  Only digests that match
    are grouped, and no text is shuffled.
    """
    lines = F.transform(F.split(F.col(text), "\n"),
                        lambda line: F.struct(digest(line).alias("digest"),
                                              F.lit(False).alias("whole")))
    whole = F.array(F.struct(digest(F.col(text)).alias("digest"), F.lit(True).alias("whole")))
    units = docs.select(F.col(key).alias("key"), F.inline(F.concat(whole, lines)))
    found = (units.where(F.col("digest").isNotNull()).join(licenses, "digest")
             .groupBy("key").agg(F.sort_array(F.collect_set("license")).alias("licenses"),
                                 F.max("whole").alias("is_license")))
    return (docs.select(F.col(key).alias("doc")).join(found, F.col("doc").eqNullSafe(F.col("key")),
                                                      "left")
            .select(F.col("doc").alias(key),
                    F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("is_license", F.lit(False)).alias("is_license")))
