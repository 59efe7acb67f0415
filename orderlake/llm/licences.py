"""Licence notices inside documents.

Overlapping windows of a text retrieve licence templates by MinHash: a window
and a template that share the lowest hash under any of many seeds meet. What
meets is verified by exact containment of the template's shingles. SPDX tags and
mentions of a licence by name are matched word for word.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common short licence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Released under the BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
_GPL = (
    "free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"
    " as published by the Free Software Foundation, either version 3 of the License"
)
_BSD_3 = "distribution. {}Neither the name of", "distribution. {}The name of", "distribution. {}The names of"
#: Full texts and file headers: identifier, file or text, and words that tell it from similar licences (five or more in a row).
LONG_NOTICES = [
    ("Apache-2.0", "Apache-2.0.txt", ["TERMS AND CONDITIONS FOR USE, REPRODUCTION"]),
    ("BSD-2-Clause", "BSD-2-Clause.txt", ["with the distribution. THIS SOFTWARE"]),
    *(("BSD-3-Clause", "BSD-3-Clause.txt", [told.format(number)]) for told in _BSD_3 for number in ("", "3. ")),
    ("CC-BY-4.0", "CC-4.0.txt", ["this Creative Commons Attribution 4.0 International Public License"]),
    ("CC-BY-NC-4.0", "CC-4.0.txt", ["this Creative Commons Attribution-NonCommercial 4.0 International Public License"]),
    ("CC-BY-SA-4.0", "CC-4.0.txt", ["this Creative Commons Attribution-ShareAlike 4.0 International Public License"]),
    ("GPL-3.0", "GPL-3.0.txt", ["GNU GENERAL PUBLIC LICENSE Version 3"]),
    ("GPL-3.0", _GPL, ["GNU General Public License as", "version 3 of the License"]),
    ("MIT", "MIT.txt", ["above copyright notice and this permission notice"]),
    ("MPL-2.0", "MPL-2.0.txt", ["Mozilla Public License Version 2.0"]),
]
#: Names of licences as patterns; a space stands for anything between two words.
_NAMES = {
    "Apache-2.0": "Apache (?:Software )?(?:Licen[cs]e )?(?:version |v ?)?2(?: 0)?",
    "BSD-2-Clause": "BSD 2 Clause|(?:2|two) Clause BSD|Simplified BSD",
    "BSD-3-Clause": "BSD 3 Clause|(?:3|three) Clause BSD|(?:New|Modified|Revised) BSD",
    "CC-BY-4.0": "(?:CC BY|Creative Commons Attribution) 4 0",
    "CC-BY-NC-4.0": "(?:CC BY NC|Creative Commons Attribution Non ?Commercial) 4 0",
    "CC-BY-SA-4.0": "(?:CC BY SA|Creative Commons Attribution Share ?Alike) 4 0",
    "GPL-3.0": "(?:GNU )?(?:GPL|General Public Licen[cs]e) ?(?:version |v ?)?3(?: 0)?|version 3 of the (?:GNU )?(?:GPL|General Public Licen[cs]e)",
    "MIT": "(?:MIT|Expat) Licen[cs]e",
    "MPL-2.0": "(?:MPL|Mozilla Public Licen[cs]e) (?:version |v ?)?2(?: 0)?",
}
_BEFORE = "(?:under|governed by|licen[cs]ed?(?: is)?) (?:the |an? )?(?:terms (?:and conditions )?of (?:the )?)?"
_TAG = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.:+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.:+-]*\)*)*)"
_SHINGLE = 5


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; letters and digits count, case does not."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    once = F.transform(
        F.array(words),
        lambda w: F.when(
            F.size(w) >= _SHINGLE,
            F.transform(F.sequence(F.lit(1), F.size(w) - _SHINGLE + 1), lambda i: F.xxhash64(F.slice(w, i, _SHINGLE))),
        ),
    )
    return F.coalesce(F.get(once, F.lit(0)), F.array().cast("array<bigint>"))


def _pattern(words: str) -> str:
    gap = r"[^\p{L}\p{N}]"
    return rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{words})(?![\p{{L}}\p{{N}}]|-\d)".replace(" ?", gap + "{0,9}").replace(" ", gap + "{1,9}")


def named_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that a text names in an SPDX tag or as what it is under: ``doc_id`` and ``licence``.

    A tag's identifiers are given as written, without ``-only``, ``-or-later``
    or ``+``; exceptions after ``WITH`` are left out.
    """
    phrases = {licence: f"{_BEFORE}(?:{names})" for licence, names in _NAMES.items()}
    phrases["MIT"] += "|licen[cs]ed? (?:under )?(?:the )?(?:MIT|Expat)"
    named = F.array(*(F.when(F.col("text").rlike(_pattern(p)), F.lit(licence)) for licence, p in phrases.items()))
    tags = F.array_join(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1)), " AND ")
    parts = F.split(F.regexp_replace(tags, r"[()]|\s+WITH\s+\S+", ""), r"\s+(?:AND|OR)\s+")
    tagged = F.transform(parts, lambda p: F.regexp_replace(p, r"[.:-]+$|\+$|-only$|-or-later$", ""))
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
        .where(F.lower("text").contains("licen") | F.lower("text").contains("under"))
        .select("doc_id", F.explode(F.array_union(F.array_compact(named), tagged)).alias("licence"))
        .where("licence != ''")
    )


def _known_notices() -> list[tuple[str, str, list[str]]]:
    read = lambda text: (Path(__file__).parent / "notices" / text).read_text("utf-8") if text.endswith(".txt") else text
    return [(licence, text, []) for licence, text in NOTICES.items()] + [(licence, read(text), told) for licence, text, told in LONG_NOTICES]


def find_licences(
    docs: DataFrame, notices: dict[str, str] | None = None, contained: float = 0.8, bands: int = 64, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licences found in each document: ``doc_id``, ``licence``, ``containment``.

    A notice is found where a window holds at least ``contained`` of its
    five-word shingles. A window is twice to four times as long as a notice, so
    that they share a fifth of their shingles or more. Under each of ``bands``
    seeds they then meet with a chance of one in five; under 64 all miss once in
    a million times. ``notices`` replaces the known ones; those of fewer than five
    words are never found. Licences that a text names (``named_licences``) count as
    contained in full. A null or empty text has no licence; rows of one id are
    taken together.
    """
    spark = docs.sparkSession
    size = F.size("wanted")
    width = F.pow(F.lit(2), F.ceil(F.log2(size))).cast("int")  # half a window
    given = _known_notices() if notices is None else [(licence, text, []) for licence, text in notices.items()]
    known = (
        spark.createDataFrame(given, "licence string, notice string, told array<string>")
        .select(
            "licence",
            F.array_distinct(shingles(F.col("notice"))).alias("wanted"),
            F.flatten(F.transform("told", shingles)).alias("telling"),
        )
        .where(size > 0)
        .withColumn("width", width)
    )
    rows = known.collect()  # as many as there are notices
    named = named_licences(docs, doc_id, text).select("doc_id", "licence", F.lit(1.0).alias("share"))
    if not rows:
        return named.groupBy("doc_id", "licence").agg(F.max("share").alias("containment"))
    # a window that holds a notice has all that tells it from others, or else one of any few more shingles than may be missing
    keys: dict[int, set[int]] = {}
    for r in rows:
        missing = int((1 - contained) * len(r["wanted"]) + 1e-9)
        keys.setdefault(r["width"], set()).update(r["telling"][:1] or r["wanted"][: missing + 1])
    any_of = lambda hashes: F.array(*(F.lit(h) for h in sorted(hashes)))
    of_any = any_of(set().union(*keys.values()))
    of_width = F.coalesce(*(F.when(F.col("width") == w, any_of(hashes)) for w, hashes in keys.items()))
    widths = F.array(*(F.lit(w) for w in sorted(keys)))

    def signature(of: str) -> Column:
        lowest = lambda seed: F.array_min(F.transform(of, lambda h: F.xxhash64(h, seed)))
        return F.transform(F.sequence(F.lit(1), F.lit(bands)), lowest)

    texts = docs.select(F.col(doc_id).alias("doc_id"), shingles(F.col(text)).alias("all")).where(F.arrays_overlap("all", of_any))
    windows = (
        texts.select("doc_id", "all", F.explode(widths).alias("width"))
        .where(F.arrays_overlap("all", of_width))
        .select("doc_id", "width", "all", F.explode(F.sequence(F.lit(1), F.size("all"), F.col("width"))).alias("at"))
        .select("doc_id", "width", F.slice("all", F.col("at"), 2 * F.col("width")).alias("window"))
        .where(F.arrays_overlap("window", of_width))
    )
    met = windows.select("*", F.posexplode(signature("window")).alias("band", "value")).join(
        F.broadcast(known.select("*", F.posexplode(signature("wanted")).alias("band", "value"))), ["width", "band", "value"]
    )
    share = F.size(F.array_intersect("wanted", "window")) / F.size("wanted")
    return (
        met.where(F.size(F.array_except("telling", "window")) == 0)
        .select("doc_id", "licence", share.alias("share"))
        .where(F.col("share") >= contained)
        .unionByName(named)
        .groupBy("doc_id", "licence")
        .agg(F.max("share").alias("containment"))
    )
