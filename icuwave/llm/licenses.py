"""Finds known licences by the digest of their canonical text."""

from __future__ import annotations

import re
from hashlib import sha256
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from icuwave.llm.shared import with_own_names

# Spellings that licence matching treats as equal: text as found, canonical text.
SPELLINGS = [
    ("licence", "license"), ("sub license", "sublicense"), ("sub-license", "sublicense"),
    ("non commercial", "noncommercial"), ("non-commercial", "noncommercial"),
    ("acknowledgement", "acknowledgment"), ("judgement", "judgment"), ("organis", "organiz"),
    ("authoris", "authoriz"), ("recognis", "recogniz"), ("initialis", "initializ"),
    ("utilis", "utiliz"), ("analyse", "analyze"), ("favour", "favor"), ("fulfil ", "fulfill "),
    ("artefact", "artifact"), ("analogue", "analog"), ("programme", "program"),
    ("whilst", "while"), ("per cent", "percent"), ("copyright owner", "copyright holder"),
    ("merchantibility", "merchantability"), ("&", " and "),
]

# Names by which notices call a licence, besides its identifier.
NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License, Version 2",
                   "Apache 2.0 License", "Apache 2.0", "Apache 2 License", "Apache Software License 2.0"],
    "Artistic-1.0-Perl": ["Artistic License", "Artistic License 1.0"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License 1.0", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "CC0 License", "Creative Commons Zero",
                "Creative Commons CC0 1.0 Universal"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "Mozilla Public License v1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License v2.0",
                "MPL 2.0", "MPLv2"],
    "Unlicense": ["Unlicense License"],
    "Zlib": ["zlib License"],
}
for _short, _long, _versions in [
        ("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Library General Public License", ("2.0",)),
        ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
        ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3"))]:
    for _version in _versions:
        _brief = _version.removesuffix(".0")
        _called = [f"{_name}{_link}{_number}" for _name in (f"GNU {_long}", f"GNU {_short}", _short)
                   for _link in (" version ", " v", " ") for _number in dict.fromkeys((_brief, _version))]
        _called.append(f"{_short}v{_brief}")
        NAMES[f"{_short}-{_version}-only"] = [
            f"{_name}{_end}" for _name in _called for _end in ("", " only")]
        NAMES[f"{_short}-{_version}-or-later"] = [
            f"{_name}{_end}" for _name in _called
            for _end in (" or later", " or any later version", " or (at your option) any later version")]
for _terms, _long in [
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _port in ("2.0", "Generic"), ("3.0", "Unported"), ("4.0", "International"):
        NAMES[f"CC-{_terms}-{_version}"] = [
            f"{_article}{_name}{_end}" for _article in ("", "a ") for _end in ("", " License")
            for _name in (f"CC {_terms} {_version}", f"Creative Commons {_long} {_version}",
                          f"Creative Commons {_long} {_version} {_port}")]

# What comes before the name in a notice.
OPENINGS = ["License: ", "SPDX-License-Identifier: "] + [
    f"{subject}{verb} under {terms}{article}"
    for subject in ["", *(f"This {thing} is " for thing in (
        "project", "software", "work", "program", "library", "package", "code", "file", "document"))]
    for verb in ("released", "licensed", "distributed", "published", "available", "made available", "provided")
    for terms in ("", "the terms of ") for article in ("", "the ")]

_APPENDIX = re.compile(r"\n[ \t]*(?:(?:appendix|addendum): )?how to (?:apply|use) (?:these terms|this license|the apache)", re.I)
_COPYRIGHT_LINE = re.compile(r"(?:[^\w©]|_)*(?:(?:copyright|\(c\)|©)[ \t]*(?:\(c\)|©|\d{4}|[<\[{]|by\b)"
                             r"|all rights reserved)")
_WORD = re.compile(r"[^\W_]+")


def canonical_lines(text: str) -> list[str]:
    """Non-blank lines in lower case and canonical spelling, without copyright lines and punctuation.

    Words are separated by one blank.
    """
    plain = "\n".join(line for line in text.lower().split("\n") if not _COPYRIGHT_LINE.match(line))
    for found, usual in SPELLINGS:
        plain = plain.replace(found, usual)
    lines = (" ".join(_WORD.findall(line)) for line in plain.split("\n"))
    return [line for line in lines if line]


def text_digests(text: str) -> list[str]:
    """SHA-256 of the whole canonical text, then of each of its lines if it has several."""
    lines = canonical_lines(text)
    units = [" ".join(lines), *lines] if len(lines) > 1 else lines
    return [sha256(unit.encode("utf-8", "surrogatepass")).hexdigest() for unit in units]


def _digests(text: str) -> Column:
    @F.arrow_udf("array<string>")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array([text_digests(value.as_py() or "") for value in texts], pa.list_(pa.string()))

    return digests(F.col(text))


def _versions(text: str) -> set[str]:
    """A licence text as it stands, without its appendix on use, and without the line that ends the terms."""
    terms = _APPENDIX.split(text)[0]
    return {text, terms, terms.split("END OF TERMS AND CONDITIONS")[0]}


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``license_text`` of the licences that ship with the library, and of notices:
    every opening with every name of a licence.

    A GNU licence text does not say whether later versions hold too, so it has the ``-only`` id.
    A file called ``id@variant.txt`` is another wording of the licence ``id``.
    """
    folder = resources.files("icuwave.llm") / "license_texts"
    texts = [(f.name.removesuffix(".txt").split("@")[0], text)
             for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")
             for text in sorted(_versions(f.read_text("utf-8")))]
    names = spark.createDataFrame([(i, name) for i, called in NAMES.items() for name in [i, *called]],
                                  "license_id string, _name string")
    openings = spark.createDataFrame([(o,) for o in OPENINGS], "_opening string")
    notices = names.crossJoin(F.broadcast(openings)).select("license_id", F.concat("_opening", "_name"))
    return spark.createDataFrame(texts, "license_id string, license_text string").union(notices)


@with_own_names
def scan_licenses(docs: DataFrame, licenses: DataFrame, text: str = "text") -> DataFrame:
    """One row per document text, or line of it, that is a known licence as a whole.

    ``licenses`` has ``license_id`` and ``license_text``. Texts are compared by the SHA-256 digest
    of their canonical form, in their entirety: a licence text among other text is found only if it
    fills a line, as notices do. The result has the columns of ``docs`` other than ``text``, then
    ``line`` (int: null for the whole text, else the number from 1 among the non-blank lines),
    ``license_id`` and ``digest``.

    Defined results: null and empty texts match nothing; a document of one line that is a licence
    gives one row, for the whole text; repeated documents give repeated rows; if two licences have
    the same canonical text, the smaller ``license_id`` is reported. Columns already called
    ``line``, ``license_id`` or ``digest`` are replaced.

    The digest table has one row per known licence. It is the small side of a hash join whose
    large side streams through without a shuffle.
    """
    known = (licenses.select("license_id", F.get(_digests("license_text"), F.lit(0)).alias("digest"))
             .groupBy("digest").agg(F.min("license_id").alias("license_id")))
    others = [c for c in docs.columns if c not in (text, "line", "license_id", "digest")]
    # A plain explode would filter on the digests first, and so derive them twice.
    units = (docs.select(*others, _digests(text).alias("_digests"))
             .select(*others, F.posexplode_outer("_digests").alias("line", "digest")))
    return (units.join(F.broadcast(known), "digest")
            .select(*others, F.when(F.col("line") > 0, F.col("line")).alias("line"), "license_id", "digest"))
