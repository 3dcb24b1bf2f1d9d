"""Licence notices in documents, found with DataFrame functions only.

A document's words are cut into overlapping windows, and each window gets one
MinHash value per band over its two-word shingles. Templates with an equal value
in any band are retrieved, and a template counts as found where the window
holds enough of its shingles exactly, and the words that name the licence and its
version just as they are. The number of bands follows from the
smallest similarity that a window with a notice can have to its template, so that a
notice is retrieved with probability 0.999.

Only windows with an anchor word go that far: each template has a small set of
words of which any sufficient copy must hold at least one.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of licences as notices write them, beside their SPDX identifiers.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-clause BSD license", "3-clause BSD license"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License, v. 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0 license", "Creative Commons Zero v1.0 Universal"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
}
GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Words that tell licences apart, rarer ones first. Where several follow each other in a notice, a copy must hold them just so.
TELLING = (
    "affero noncommercial sharealike noderivatives noderivs creativecommons identifier unlicense zlib eclipse boost isc cc0 mozilla apache gnu lgpl agpl gpl mpl bsd cc lgplv3 agplv3 gplv3 gplv2 license licence licenses "
    "attribution lesser clause public general version nc nd sa mit by v v2 v3 0 1 2 3 4"
).split()


def usual_notices() -> dict[str, list[str]]:
    """Short notices by which texts state their licence."""
    notices = {name: [f"{start} the {full}" for full in names for start in ("under", "terms of")] for name, names in NAMES.items()}
    notices["MIT"] += ["licensed under MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"]
    notices["Apache-2.0"].append("licensed under Apache 2.0")
    notices["BSD"].append("Redistribution and use in source and binary forms, with or without modification, are permitted")
    for name, (kind, version) in GNU.items():
        full, short = f"GNU {kind} Public License", name.split("-")[0]
        notices[name] = [f"{start} the {full}{joint}{version}" for start in ("under", "terms of") for joint in (", version ", " v", " ")]
        notices[name] += [f"terms of the {full} as published by the Free Software Foundation, {either}version {version}" for either in ("", "either ")]
        notices[name] += [f"{start} {short}{joint}{version}" for start in ("licensed under", "under the", "under the GNU") for joint in ("v", " v", " version ", "-")]
    for short, full in CREATIVE_COMMONS.items():
        for version, region in (("4.0", "International"), ("3.0", "Unported")):
            notices[f"CC-{short}-{version}"] = [
                f"under CC {short} {version}", f"under the CC {short} {version}", f"creativecommons.org/licenses/{short}/{version}",
                f"under a Creative Commons {full} {version} {region} License", f"under the Creative Commons {full} {version} {region} License",
            ]
    for name, texts in notices.items():
        texts.append(f"SPDX-License-Identifier: {name}")
        texts += [re.sub("License(?![a-z-])", "Licence", text) for text in texts if re.search("License(?![a-z-])", text)]
    return notices | {"all-rights-reserved": ["All rights reserved."]}


NOTICES = usual_notices()
CONTAINMENT = 0.85
MISSED = 0.001


def template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def words_of(text: Column) -> Column:
    """The text's runs of letters a-z and digits, in lower case."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda word: word != "")


def telling_phrases(words: list[str]) -> list[list[str]]:
    """Runs of telling words, each with the word after it: a copy must hold them exactly, as they tell its licence from others."""
    phrases, first = [], 0
    for at in range(len(words) + 1):
        if at == len(words) or words[at] not in TELLING:
            if at - first > 1:
                phrases.append(words[first : at + 1])
            first = at + 1
    return phrases


def anchors(words: list[str], containment: float = CONTAINMENT) -> set[str]:
    """Words of which every sufficient copy of a template holds one: without them a telling phrase is missing or too few shingles are left."""
    telling = {word for phrase in telling_phrases(words) for word in phrase if word in TELLING}
    if telling:
        return {min(telling, key=TELLING.index)}
    pairs = set(zip(words, words[1:]))
    chosen: set[str] = set()
    while sum(not chosen & set(pair) for pair in pairs) >= containment * len(pairs):
        chosen.add(max((w for w in words if w not in chosen), key=lambda w: (len(w), w)))
    return chosen


def bands_needed(window: int, shortest: int, containment: float = CONTAINMENT, missed: float = MISSED) -> int:
    """Bands of one value each that retrieve the shortest template of a window size with probability ``1 - missed``."""
    shared = containment * (shortest - 1)
    similarity = shared / (window - 1 + shortest - 1 - shared)
    return math.ceil(math.log(missed) / math.log(1 - similarity))


def _shingles(words: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words) - 1), lambda a, b: F.xxhash64(a, b))
    return F.array_distinct(pairs)


def _windows(words: Column, begins: Column, size: int) -> Column:
    """Runs of ``size`` words with their first positions; each window carries its own words only."""
    return F.transform(begins, lambda at: F.struct(at.alias("word"), F.slice(words, at + 1, size).alias("words")))


def _signature(shingles: Column, bands: int) -> Column:
    """The smallest hash of the shingles under each band's own hash function."""

    def lowest(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))

    return F.array(*[lowest(band) for band in range(bands)])


def license_notices(
    docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id", text_col: str = "text", containment: float = CONTAINMENT
) -> DataFrame:
    """Pairs of a document and a licence it names.

    Returns the document's id, ``license``, ``containment`` (the greatest share of
    a notice's two-word shingles in one window) and ``word`` (where that window
    begins, from 0). Upper and lower case and punctuation make no difference. NULL
    and empty texts and rows without an id give no rows, and rows that repeat an
    id count as one document. Other columns are ignored. The notices are a
    parameter, some hundred short texts of at least three words, and small enough
    to be sent to all tasks.
    """
    known = [(name, template_words(text)) for name, texts in (notices or NOTICES).items() for text in texts]
    anchor_words = sorted({word for _, words in known for word in anchors(words, containment)})
    anchor = f"(?<![a-z0-9])(?:{'|'.join(anchor_words)})(?![a-z0-9])"
    found = None
    # Windows come in sizes; each serves templates of half to all of the room it leaves beside its step.
    sizes = sorted({1 << (len(words) - 1).bit_length() for _, words in known})
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull() & F.lower("text").rlike(anchor))
    texts = texts.select("id", words_of(F.col("text")).alias("words"))
    for size in sizes:
        served = [
            (name, " ".join(words), [f" {' '.join(phrase)} " for phrase in telling_phrases(words)])
            for name, words in known
            if 1 << (len(words) - 1).bit_length() == size
        ]
        step, window = max(1, size // 2), size + max(1, size // 2)
        bands = bands_needed(window, min(len(text.split()) for _, text, _ in served), containment)
        templates = docs.sparkSession.createDataFrame(served, "license string, notice string, telling array<string>")
        templates = templates.select("license", "telling", _shingles(F.split("notice", " ")).alias("notice"))
        templates = templates.select("license", "telling", "notice", F.posexplode(_signature(F.col("notice"), bands)).alias("band", "value"))
        begins = F.sequence(F.lit(0), F.greatest(F.size("words") - 1 - step, F.lit(0)), F.lit(step))
        windows = texts.select("id", F.explode(_windows(F.col("words"), begins, window)).alias("w"))
        windows = windows.where((F.size("w.words") > 1) & F.arrays_overlap("w.words", F.array(*map(F.lit, anchor_words))))
        windows = windows.select("id", "w.word", F.concat(F.lit(" "), F.array_join("w.words", " "), F.lit(" ")).alias("said"), _shingles(F.col("w.words")).alias("shingles"))
        signed = windows.select("id", "word", "said", "shingles", F.posexplode(_signature(F.col("shingles"), bands)).alias("band", "value"))
        held = F.size(F.array_intersect("notice", "shingles")) / F.size("notice")
        part = signed.join(F.broadcast(templates), ["band", "value"]).where(F.forall("telling", lambda phrase: F.contains("said", phrase)))
        part = part.select("id", "license", held.alias("containment"), "word")
        part = part.where(F.col("containment") >= containment)
        found = part if found is None else found.unionAll(part)
    best = found.groupBy("id", "license").agg(F.max(F.struct("containment", (-F.col("word")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "license", "best.containment", (-F.col("best.back")).alias("word"))
