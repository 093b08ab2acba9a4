"""Licence notices in documents, found by MinHash over text windows.

Templates are cut into windows of a few shingles, and each window is kept as the
minimum of its shingle hashes under several permutations, one band each.
Documents are cut the same way, with windows that overlap by half. A template
of a given length is indexed with the largest window that must lie wholly
inside it wherever it stands in a text, so an unchanged notice always meets its
template in every band, and a changed one does so through the windows that are
still whole or nearly so. The templates retrieved are then verified: at least
``LEAST_CONTAINED`` of their shingles must occur in the document, among them one
around each version and licence name that tells a template from its siblings.

All of this happens within a row, so nothing is shuffled. Templates are a
Python dictionary, part of the plan, searched in blocks of ``BLOCK``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.expressions import bind, constant_array, shingle_hashes

SHINGLE = 5
LEAST_CONTAINED = 0.8
BLOCK = 50
# Window sizes in shingles, with the step between windows of a document.
WINDOWS = {1: 1, 8: 4}
# One permutation for each band: hashes are compared after flipping these bits.
BANDS = (0x0000000000000000, 0x5A5A5A5A5A5A5A5A, 0x3C3C3C3C3C3C3C3C, 0x6996699669966996)

# Names and versions that must occur unchanged.
IDENTITY = re.compile(r"\bgnu (?:lesser |affero )?general public\b|\b(?:version|v|by|sa|nc|nd) \d+(?: \d+)?\b")

# Wording of common notices, as their authors publish it.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-nd-4.0": "Licensed under CC BY-NC-ND 4.0.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "mit": "Released under the MIT License.",
    "mit-permission": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
    "bsd-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-project": "This project is licensed under the MIT License.",
    "apache-2.0-released": "Released under the Apache License, Version 2.0.",
    "gpl-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-2.0-header": "GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "gpl-3.0-header": "GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "lgpl-2.1": "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
    "lgpl-3.0": "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
    "agpl-3.0": "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
    "cc-by-3.0": "Licensed under CC BY 3.0.",
    "cc-by-sa-3.0": "Licensed under CC BY-SA 3.0.",
    "cc-by-nc-sa-4.0": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nd-4.0": "Licensed under CC BY-ND 4.0.",
    "cc-by-4.0-name": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4.0-name": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


def notice_words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def window_minima(hashes: Column, size: int, step: int) -> Column:
    """The band values of all windows of ``size`` hashes, ``step`` apart; the last window may be shorter."""
    if size == 1:
        return hashes
    last = F.greatest(F.size(hashes) - 1, F.lit(0))
    starts = F.sequence(F.lit(1), last + 1, F.lit(step))

    def minima(start: Column) -> Column:
        window = F.slice(hashes, start, size)
        bands = [F.array_min(F.transform(window, lambda h, m=mask: h.bitwiseXOR(F.lit(m)))) for mask in BANDS]
        return F.array(*[F.xxhash64(F.lit(k), b) for k, b in enumerate(bands)])

    return F.flatten(F.transform(starts, minima))


def _window_size(n_shingles: int) -> int:
    """The largest window that lies inside any run of ``n_shingles``, wherever the windows start."""
    return max(size for size, step in WINDOWS.items() if size == 1 or n_shingles >= size + step - 1)


def _hashes_and_bands(hashes: Column, window: int) -> Column:
    return bind(hashes, lambda h: F.struct(h.alias("hashes"), window_minima(h, window, 1).alias("bands")))


def _index(spark, templates: dict[str, str]) -> list[dict]:
    """Each template with its shingle size, window size, shingle hashes and band values."""
    index, columns = [], []
    for name, wording in templates.items():
        words = [w for w in re.split(r"[\W_]+", wording.lower()) if w]
        n_words = len(words)
        shingle = min(SHINGLE, n_words)
        window = _window_size(n_words - shingle + 1)
        hashes = shingle_hashes(notice_words(F.lit(wording)), shingle)
        columns.append(_hashes_and_bands(hashes, window))
        spans = [m.span() for m in IDENTITY.finditer(" ".join(words))]
        places = [(" ".join(words)[:a].count(" "), " ".join(words)[:b].count(" ") + 1) for a, b in spans]
        # For each name or version, the shingles that hold all of it.
        identity = [range(max(0, b - shingle), min(a, n_words - shingle) + 1) for a, b in places]
        index.append({"name": name, "shingle": shingle, "window": window, "identity": identity})
    # One row computed by Spark, so that templates and documents are hashed alike.
    row = spark.range(0, 1, 1, 1).select(*[c.alias(str(k)) for k, c in enumerate(columns)]).first()
    return [t | found.asDict() for t, found in zip(index, row, strict=True)]


def _matches(text: Column, index: list[dict]) -> Column:
    """The templates of one block found in a text."""

    def within(words: Column, shingle: int) -> Column:
        own = [t for t in index if t["shingle"] == shingle]

        def verify(hashes: Column) -> Column:
            def check(retrieved: Column, t: dict) -> Column:
                wanted = constant_array(sorted(set(t["hashes"])), "bigint")
                shared = F.array_intersect(hashes, wanted)
                part = F.size(shared) / len(set(t["hashes"]))
                found = F.struct(
                    F.lit(t["name"]).alias("license"),
                    part.alias("contained"),
                    (F.array_position(hashes, F.get(shared, F.lit(0))) - 1).alias("first_word"),
                )
                met = F.arrays_overlap(retrieved, constant_array(sorted(set(t["bands"])), "bigint"))
                same = [F.arrays_overlap(shared, constant_array([t["hashes"][k] for k in places], "bigint")) for places in t["identity"]]
                return F.when(reduce(Column.__and__, same, met & (part >= LEAST_CONTAINED)), found)

            sizes = {t["window"] for t in own}
            bands = F.concat(*[window_minima(hashes, size, WINDOWS[size]) for size in sorted(sizes)])
            known = constant_array(sorted({b for t in own for b in t["bands"]}), "bigint")
            checked = bind(F.array_intersect(bands, known), lambda r: F.when(F.size(r) > 0, F.array(*[check(r, t) for t in own])))
            return F.coalesce(F.array_compact(checked), F.array().cast(MATCHES))

        return bind(shingle_hashes(words, shingle), verify)

    shingles = sorted({t["shingle"] for t in index})
    return bind(notice_words(text), lambda words: F.concat(*[within(words, s) for s in shingles]))


MATCHES = "array<struct<license: string, contained: double, first_word: bigint>>"


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text", templates: dict[str, str] | None = None) -> DataFrame:
    """(``id_col``, license, contained, first_word) for every notice in every document.

    ``contained`` is the part of the template's shingles that the document
    holds, ``first_word`` the position of the first of them. Shingles have five
    words; a shorter template is one shingle. Null and empty texts hold no
    notices; repeated rows are reported each. ``templates`` maps names to
    wordings with at least one word each.
    """
    wordings = list((TEMPLATES if templates is None else templates).items())
    blocks = [dict(wordings[k : k + BLOCK]) for k in range(0, len(wordings), BLOCK)]
    slim = docs.select(F.col(id_col), F.col(text).alias("notice_text"))
    found = [slim.select(F.col(id_col), F.explode(_matches(F.col("notice_text"), _index(docs.sparkSession, b))).alias("m")) for b in blocks]
    return reduce(DataFrame.unionByName, found).select(id_col, "m.license", "m.contained", "m.first_word")
