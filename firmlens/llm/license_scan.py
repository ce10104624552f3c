"""Find licence texts inside documents.

Documents are compared with licence templates, the terms and usual short
notices of common licences, by the Dice coefficient of their sets of word
bigrams.  A passage that is enough like a template must share one of a few
telling bigrams with it, so only passages around these are cut out: windows of
the template's length and somewhat longer ones, and the whole line.  One whose
number of bigrams rules out the threshold is never compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm.expressions import let

# Opening terms of common licences and the notices that they ask for.
LICENSE_TEXTS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
}

# Licences with versions: full name, short name, versions.
VERSIONED = {
    "GPL": ("GNU General Public License", "GPL", ("3.0", "2.0", "1.0")),
    "LGPL": ("GNU Lesser General Public License", "LGPL", ("3.0", "2.1", "2.0")),
    "AGPL": ("GNU Affero General Public License", "AGPL", ("3.0",)),
    "MPL": ("Mozilla Public License", "MPL", ("2.0", "1.1")),
    "EPL": ("Eclipse Public License", "EPL", ("2.0", "1.0")),
    "Apache": ("Apache License", "Apache", ("2.0",)),
    "Artistic": ("Artistic License", "Artistic License", ("2.0",)),
}

# Licences without versions, by the names in use.
NAMED = {
    "MIT": ("MIT License", "Expat License", "MIT/X11 License", "MIT-style License"),
    "BSD": ("BSD License", "BSD-style License"),
    "BSD-2-Clause": ("2-Clause BSD License", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("3-Clause BSD License", "BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "Creative Commons Zero"),
}

CREATIVE_COMMONS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.5", "2.0")

# Words too common to tell a licence from other texts.
COMMON = set("a above all and any are as at be by can copy following for free in is it may modify not of or or that the this to under use with without you".split())

BLOCK = 2_000  # words of a document that are looked through at once


def _notices() -> Iterator[tuple[str, str]]:
    """Usual short notices: licence and wording."""
    for name, (full, short, versions) in VERSIONED.items():
        yield from ((name, f"under the {n}") for n in {full, short})
        for v in versions:
            n = v.removesuffix(".0")
            for wording in (f"the {full} version {n}", f"the terms of the {full} version {n}", f"the {full} v{n}", f"the {full} {n}", f"version {n} of the {full}", f"{full} version {n}"):
                yield f"{name}-{v}", f"under {wording}"
            for wording in (f"{short} {n}", f"{short} v{n}", f"{short}v{n}", f"{short} version {n}"):
                yield from ((f"{name}-{v}", f"{lead} {wording}") for lead in ("under", "under the", "under the GNU", "license identifier"))
    for name, known in NAMED.items():
        for n in known:
            yield from ((name, f"{lead} {n}") for lead in ("under", "under the", "under an" if n[0] in "EI" else "under a", "terms of the"))
        yield name, f"license identifier {name}"
    for kind in CREATIVE_COMMONS_KINDS:
        parts = [CREATIVE_COMMONS[p] for p in kind.split("-")[1:]]
        spaced = [{"NonCommercial": "Non Commercial", "ShareAlike": "Share Alike", "NoDerivatives": "No Derivatives"}[p] for p in parts]
        names = {" ".join(["Creative Commons Attribution", *p]) for p in (parts, spaced)}
        yield f"CC-{kind}", f"under CC {kind}"
        yield from ((f"CC-{kind}", f"{n} License") for n in names)
        for v in CREATIVE_COMMONS_VERSIONS:
            n = v.removesuffix(".0")
            yield from ((f"CC-{kind}-{v}", f"{x} {n}") for x in (f"under CC {kind}", f"license identifier CC {kind}", f"creativecommons.org/licenses/{kind}", *names))
            yield from ((f"CC-{kind}-{v}", f"{x} License {n}") for x in names)


def license_templates() -> dict[str, list[str]]:
    """Texts that stand for each licence: its terms and usual notices."""
    found = {name: [text] for name, text in LICENSE_TEXTS.items()}
    for name, text in _notices():
        found.setdefault(name, []).append(text)
    return found


def _plain(text: Column) -> Column:
    """Lower case, with a space for every run of other characters than
    letters, digits and line ends, one line end for several, and none of them
    at either end or beside each other; "licence" is spelt "license"."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return F.replace(plain, F.lit("licence"), F.lit("license"))


def _pairs(words: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair`` of all neighbouring words."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), pair)


def _bigrams(words: Column) -> Column:
    return F.array_distinct(_pairs(words, lambda a, b: F.concat_ws(" ", a, b)))


def _template_places(spark: SparkSession, templates: Mapping[str, str | Sequence[str]], low: float) -> tuple[DataFrame, list[tuple[str, str]], int]:
    """Where telling bigrams stand in templates, with the windows to cut around
    each; all telling bigrams; and the number of words of the longest template.

    A passage above the threshold shares at least low * n of a template's n
    bigrams, so it has one of any n - low * n + 1; the rarest are taken."""
    texts = [(name, t) for name, known in templates.items() for t in ([known] if isinstance(known, str) else known)]
    words = F.split(F.trim(F.regexp_replace(_plain(F.col("template")), "[ \n]+", " ")), " ")
    known = spark.createDataFrame(texts, "license string, template string").select("license", words.alias("words")).distinct().collect()
    rows = []
    for license, words in known:
        placed = list(zip(words, words[1:]))
        n, size = len(set(placed)), len(words)
        rarest = sorted(set(placed), key=lambda p: (sum(w in COMMON for w in p), placed.count(p), -len(p[0] + p[1]), p))
        telling = set(rarest[: n - math.ceil(low * n - 1e-9) + 1])
        more = size // 4
        sides = {(0, 0), (more, 0), (0, more), (2 * more, 0), (0, 2 * more)} if size >= 8 else {(0, 0)}
        pairs = sorted({" ".join(p) for p in placed})
        rows += [(*p, license, " ".join(words), pairs, [(-at - a, size - at + b) for a, b in sides]) for at, p in enumerate(placed) if p in telling]
    places = spark.createDataFrame(rows, "a string, b string, license string, template string, pairs array<string>, windows array<struct<start: int, stop: int>>")
    return places.select(F.xxhash64("a", "b").alias("h"), "license", "template", "pairs", "windows"), sorted({r[:2] for r in rows}), max(len(r["words"]) for r in known)


def _telling_places(docs: DataFrame, telling: Column, reach: int) -> DataFrame:
    """Every place of a telling bigram in the documents: ``h``, its word number
    ``at``, up to ``reach`` words on either side as ``near``, its place ``k``
    there, and the ``line`` it is on as a window around it."""
    hashed = lambda words: _pairs(words, lambda a, b: F.xxhash64(a, b))
    rows = docs.where(F.arrays_overlap(let(F.split("plain", "[ \n]+"), hashed), telling))
    # A word that begins a line keeps the line end before it.
    marked = F.split(F.regexp_replace(F.trim(F.regexp_replace("plain", " ?\n[ \n]*", "\n")), "\n", " \n"), " +")
    block = lambda words, o: F.struct(o.alias("o"), F.greatest(o - reach, F.lit(0)).alias("first"), F.slice(words, F.greatest(o - reach, F.lit(0)) + 1, BLOCK + 2 * reach).alias("words"))
    blocks = let(marked, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 1, F.lit(BLOCK)), lambda o: block(w, o)))
    rows = rows.select("doc_id", "row", F.explode(blocks).alias("b")).select("doc_id", "row", "b.*")
    rows = rows.withColumn("bare", F.transform("words", lambda w: F.replace(w, F.lit("\n"), F.lit(""))))

    def places(hashes: Column) -> Column:
        met = F.array_intersect(hashes, telling)
        all_places = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        own = lambda i: (i + F.col("first") >= F.col("o")) & (i + F.col("first") < F.col("o") + BLOCK)
        return let(met, lambda m: F.filter(all_places, lambda x: F.array_contains(m, x["h"]) & own(x["i"])))

    def around(x: Column) -> Column:
        start = F.greatest(x["i"] - reach, F.lit(0))
        near = lambda words: F.slice(words, start + 1, x["i"] - start + reach)
        begins = F.filter(F.transform(near(F.col("words")), lambda w, j: F.when(w.startswith("\n"), j + start - x["i"])), lambda j: j.isNotNull())
        line = let(begins, lambda b: F.struct(
            F.coalesce(F.array_max(F.filter(b, lambda j: j <= 0)), F.lit(-reach)).alias("start"),
            F.coalesce(F.array_min(F.filter(b, lambda j: j > 0)), F.lit(reach)).alias("stop"),
        ))
        return F.struct(x["h"].alias("h"), (x["i"] + F.col("first")).alias("at"), (x["i"] - start).alias("k"), near(F.col("bare")).alias("near"), line.alias("line"))

    found = F.transform(let(hashed(F.col("bare")), places), around)
    return rows.select("doc_id", "row", F.explode(found).alias("x")).select("doc_id", "row", "x.*")


def license_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that documents hold: doc_id, license, ``dice`` of the passage
    most like one of its templates, that ``passage`` and the ``template``, both
    normalised.

    One row for each document row and licence with a coefficient of at least
    ``threshold``.  Of overlapping passages the one counts that has most
    bigrams in common with its template, less those that only one of them has;
    of equal ones the first in the text, then in alphabetical order of
    licences.  So the name of a licence within its terms is no notice of its
    own.  Null and empty texts hold none.  ``templates`` maps licences to one
    or more texts of at least two words (default: ``license_templates()``).
    """
    low, high = threshold / (2 - threshold), (2 - threshold) / threshold
    places, telling, longest = _template_places(docs.sparkSession, templates or license_templates(), low)
    telling = F.array(*[F.xxhash64(F.lit(a), F.lit(b)) for a, b in telling])
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.monotonically_increasing_id().alias("row"), _plain(F.col(f"`{text}`")).alias("plain"))
    found = _telling_places(rows, telling, 2 * longest).join(F.broadcast(places), "h")  # as many rows as templates have telling bigrams

    def compared(window: Column) -> Column:
        start = F.greatest(F.col("k") + window["start"], F.lit(0))
        stop = F.least(F.col("k") + window["stop"], F.size("near"))
        size = F.size("pairs")

        def dice(pairs: Column) -> Column:
            shared, both = F.size(F.array_intersect(pairs, "pairs")), F.size(pairs) + size
            fields = (2 * shared / both).alias("dice"), (start - stop).alias("shortness"), (3 * shared - both).alias("lead"), start.alias("start"), stop.alias("stop")
            return F.when(F.size(pairs).between(low * size, high * size), F.struct(*fields))

        return let(_bigrams(F.slice("near", start + 1, stop - start)), dice)

    found = found.withColumn("best", F.array_max(F.transform(F.array_append("windows", F.col("line")), compared))).where(F.col("best.dice") >= threshold)
    place = lambda end: (F.col("at") - F.col("k") + F.col(f"best.{end}")).alias(end)
    passage = F.array_join(F.slice("near", F.col("best.start") + 1, -F.col("best.shortness")), " ")
    order = F.struct((-F.col("best.lead")).alias("lead"), place("start"), place("stop"), "license", "template").alias("order")
    found = found.select("doc_id", "row", "at", "best.dice", order, passage.alias("passage")).repartition("row")
    # The best template at each place, unless a better passage overlaps its own.
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("row", "at").orderBy("order"))).where("n = 1")
    others = F.collect_list("order").over(Window.partitionBy("row").orderBy("at").rangeBetween(-4 * longest, 4 * longest))
    found = found.withColumn("others", others).where("NOT exists(others, x -> x < order AND x.start < order.stop AND order.start < x.stop)")
    found = found.select("doc_id", "row", "dice", "passage", "order.license", "order.template")
    best = found.groupBy("row", "doc_id", "license").agg(F.min(F.struct((-F.col("dice")).alias("d"), "passage", "template")).alias("b"))
    return best.select("doc_id", "license", (-F.col("b.d")).alias("dice"), F.col("b.passage").alias("passage"), F.col("b.template").alias("template"))
