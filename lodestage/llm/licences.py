"""Licences of files, from their texts or from the nearest folder that has one.

Each line and each paragraph of a file is compared with licence notices by the cosine
of their TF-IDF vectors, weighted by how many files hold a word.  Punctuation, and with it
the marks of comments, is no part of words, and a line without words ends a paragraph.  A file without a
notice of its own takes the licence of the licence file in the nearest folder above it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestage.llm.tables import settle
from lodestage.llm.wordhash import BARE_WORD_KINDS, TextSlice, text_slices, words
from lodestage.llm.wordstats import BIN_BITS, bins, word_counts

SIMILARITY = 0.7

#: Notices by SPDX identifier, as files and licence texts word them.
NOTICES: dict[str, list[str]] = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation; either version 3 of the License, or (at your "
        "option) any later version.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0.", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Creative Commons Legal Code CC0 1.0 Universal"],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        "Eclipse Public License - v 2.0",
    ],
    "EPL-1.0": [
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        "Eclipse Public License - v 1.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 3 of the License, or (at your "
        "option) any later version.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Mozilla Public License Version 2.0",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
        "Mozilla Public License Version 1.1",
    ],
    "Apache-2.0 OR MIT": [
        "Licensed under either Apache-2.0 or MIT.",
        "Licensed under either of Apache-2.0 or MIT at your option.",
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.",
        "Licensed under either of Apache License, Version 2.0 (LICENSE-APACHE or http://www.apache.org/licenses/LICENSE-2.0) "
        "MIT license (LICENSE-MIT or http://opensource.org/licenses/MIT) at your option.",
        "Dual-licensed under Apache-2.0 or MIT.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ],
}
for _code, _terms in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        NOTICES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_terms} {_version} {_scope} License."]
for _name, _texts in NOTICES.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")

#: Names of licence files: alone, with the name or version of a licence, and as plain or marked-up text.
LICENCE_FILE = (r"(?i)^((un)?licen[sc]e|copying|notice)([-_.](lesser|v?[0-9.]+|"
                + "|".join(sorted({part.lower() for name in NOTICES for part in re.findall("[A-Za-z]+", name)}))
                + r"))*(\.(txt|md|rst))?$")
#: Licences that hold all of another one and more: a passage of theirs outweighs the other's.
EXTENDED = {"BSD-2-Clause": "BSD-3-Clause"}


def _vectors(texts: TextSlice, weights: np.ndarray, paragraphs: bool) -> tuple[np.ndarray, ...]:
    """TF-IDF vectors of the lines or paragraphs of a slice: for each distinct word of a
    passage the passage's number, the word's bin and its value at a length of 1; and the
    text of each passage."""
    found = words(texts, kinds=BARE_WORD_KINDS)
    breaks = texts.data == ord("\n")
    breaks[:-1] |= (texts.data[:-1] == ord("\r")) & ~breaks[1:]
    passage = np.append(0, np.cumsum(breaks))[found.starts]
    if paragraphs:
        passage = np.cumsum(np.diff(passage, prepend=0) > 1)
    passage = passage + found.rows
    passage = np.unique(passage, return_inverse=True)[1] if len(passage) else passage
    keys, counts = np.unique(passage << BIN_BITS | bins(found.hashes), return_counts=True)
    passages, at = keys >> BIN_BITS, keys & ((1 << BIN_BITS) - 1)
    values = counts * weights[at]
    lengths = np.sqrt(np.bincount(passages, weights=values ** 2))
    rows = np.zeros(len(lengths), dtype=np.int64)
    rows[passage] = found.rows
    return passages, at, values / lengths[passages], rows


def _words_of_rows(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bin of each word."""
    found = words(texts, kinds=BARE_WORD_KINDS)
    return found.rows, bins(found.hashes)


def _names_itself(name: str, notice: str) -> bool:
    """Whether a notice states its licence's name or version, and not only its terms."""
    return re.search(rf"\b({re.escape(re.split('[- ]', name)[0])}|version|v\.?) ?[0-9]*\b", notice, re.IGNORECASE) is not None


def licence_notices(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                    similarity: float = SIMILARITY):
    """A function from a text column to a struct of ``licence`` and ``score``: the notice
    most like any passage of the text, both null if none is similar enough.  Where a notice
    states words of its licence's name, its version among them, a passage must have them too."""
    n_files = files.count()
    weights = np.log((n_files + 1) / (word_counts(files, BARE_WORD_KINDS)[1] + 1)) + 1
    names = [name for name, texts in notices.items() for _ in texts]
    one = next(text_slices(pa.array([text for texts in notices.values() for text in texts]), 1 << 30))
    which, at, values, _ = _vectors(one, weights, True)
    known = np.zeros(1 << BIN_BITS, dtype=np.int32)
    terms = np.unique(at)
    known[terms] = np.arange(1, len(terms) + 1)
    table = np.zeros((len(terms) + 1, len(names)))
    table[known[at], which] = values
    titles = next(text_slices(pa.array([name if _names_itself(name, text) else "" for name, texts in notices.items()
                                        for text in texts]), 1 << 30))
    title, word = _words_of_rows(titles)
    must = np.zeros(table.shape, dtype=bool)
    must[known[word], title] = True
    must &= table > 0
    n_must = must.sum(axis=0)

    def match(texts: pa.Array) -> pa.Array:
        found: list[tuple[str | None, float | None]] = []
        for part in text_slices(texts):
            best, name = np.zeros(part.rows), np.zeros(part.rows, dtype=np.int64)
            more: dict[tuple[int, str], tuple[float, int]] = {}
            for paragraphs in (False, True):
                passages, bin_, value, rows = _vectors(part, weights, paragraphs)
                some = np.flatnonzero(known[bin_])
                # The part of a passage's length that lies in words of notices bounds its cosine.
                able = np.bincount(passages[some], weights=value[some] ** 2, minlength=len(rows)) >= similarity ** 2
                some = some[able[passages[some]]]
                ids, place = np.unique(passages[some], return_inverse=True)
                alike = np.zeros((len(ids), len(names)))
                np.add.at(alike, place, table[known[bin_[some]]] * value[some, None])
                stated = np.zeros(alike.shape, dtype=np.int64)
                np.add.at(stated, place, must[known[bin_[some]]])
                alike[stated < n_must] = 0
                for row, scores in zip(rows[ids], alike):
                    if scores.max() > best[row] + 1e-9:
                        best[row], name[row] = scores.max(), scores.argmax()
                    if scores.max() >= similarity and names[scores.argmax()] in EXTENDED.values():
                        key = int(row), names[scores.argmax()]
                        more[key] = max(more.get(key, (0.0, 0)), (scores.max(), int(scores.argmax())))
            for row in {row for row, _ in more}:
                best[row], name[row] = more.get((row, EXTENDED.get(names[name[row]], "")), (best[row], name[row]))
            found += [(names[k], float(min(score, 1))) if score >= similarity else (None, None)
                      for k, score in zip(name, best)]
        return pa.StructArray.from_arrays([pa.array([a for a, _ in found], pa.string()),
                                           pa.array([b for _, b in found], pa.float64())], names=["licence", "score"])

    return F.arrow_udf(match, "licence string, score double")


def file_licences(files: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES,
                  similarity: float = SIMILARITY) -> DataFrame:
    """Find the licence of each of ``files`` (path, text).

    Returns one row per row: path, licence, score and ``found_in``: the path itself, or
    the licence file that a licence was taken from.  All three are null where neither the
    text nor a folder above has one.  Where a folder has several licence files, the best
    match counts, then the first path.  Null texts read as empty; rows with a null path
    have no folder.
    """
    match = licence_notices(files, notices, similarity)
    # Relative paths start at the folder ".", so that their tree has a root too.
    rooted = F.regexp_replace("path", r"^(\./+)*(?!/)", "./")
    own = settle(files.select("path", match(F.col("text")).alias("own"))
                 .select("path", "own.*", F.regexp_extract(rooted, r"^(.*)/[^/]*$", 1).alias("folder")), "licences")
    stated = (own.where(F.col("licence").isNotNull() & F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE))
              .groupBy("folder").agg(F.min(F.struct((-F.col("score")).alias("order"), "path", "licence", "score")).alias("given")))
    # Each folder looks upwards once, however many files it holds.
    parts = F.split("folder", "/")
    above = (own.where("licence is null and path is not null").select("folder").distinct()
             .select("folder", F.explode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.struct(
                 n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("up"))
             .select("folder", "up.*"))
    nearest = (above.join(stated.withColumnRenamed("folder", "above"), "above")
               .groupBy("folder").agg(F.max_by("given", "depth").alias("given")))
    found = own.join(nearest, "folder", "left")
    taken = F.col("licence").isNull() & F.col("path").isNotNull()
    return found.select(
        "path", F.when(taken, F.col("given.licence")).otherwise(F.col("licence")).alias("licence"),
        F.when(taken, F.col("given.score")).otherwise(F.col("score")).alias("score"),
        F.when(taken, F.col("given.path")).when(F.col("licence").isNotNull(), F.col("path")).alias("found_in"))
