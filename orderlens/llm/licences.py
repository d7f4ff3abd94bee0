"""Finding licence notices by MinHash over overlapping windows of a text.

Templates are put into classes by length.  A class's windows are twice as long
as its longest template and begin every half window, so each notice lies whole
in one of them and makes up a quarter of it or more.  32 bands of one place
then find it with a chance of over 99.98 %.  The template's shingles are
compared with the window's before a notice is reported.

Templates are short notices, the headers that licences ask for in source files,
and the full texts in ``licence_texts``.  Punctuation is left out, and with it
the comment marks at the start of lines.
"""

from __future__ import annotations

import string
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.byte_ngrams import normalise
from orderlens.llm.hashing import chunks, mix, words_of

BANDS = 32
SHINGLE_WORDS = 5
LEAST_CONTAINED = 0.8
CHUNK_BYTES = 1 << 21
PUNCTUATION = string.punctuation.encode()
TEXTS = Path(__file__).with_name("licence_texts")

#: Short notices by which texts state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met:",
}

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version.")

#: What licences ask to be put at the top of source files.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                  "in compliance with the License. You may obtain a copy of the License at",
    "GPL-2.0": GNU_HEADER.format(2),
    "GPL-3.0": GNU_HEADER.format(3),
    "LGPL-2.1": GNU_HEADER.format("2.1").replace("General", "Lesser General"),
    "LGPL-3.0": GNU_HEADER.format(3).replace("General", "Lesser General"),
    "AGPL-3.0": GNU_HEADER.format(3).replace("General", "Affero General"),
}


def all_templates() -> list[tuple[str, str]]:
    """Short notices, headers and full texts: (licence, text)."""
    texts = [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    return [*NOTICES.items(), *HEADERS.items(), *texts]


def plain_words(text: str | None) -> bytes:
    """The text's words in lower case without punctuation, each with a space after it."""
    return b" ".join([*normalise(text).translate(None, PUNCTUATION).split(), b""])


def place_in_text(text: str, word: int) -> int:
    """The place among all words of a text of the one at ``word`` among those that are not only punctuation."""
    words = normalise(text).split()
    return [i for i, w in enumerate(words) if w.translate(None, PUNCTUATION)][word]


def ordered_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all full shingles in text order, with their text's number and first word's place."""
    words, count = words_of([plain_words(t) for t in texts])
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
    full = place + SHINGLE_WORDS <= np.repeat(count, count)
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    for k in range(SHINGLE_WORDS):
        total += mix(padded[k:k + len(words)], k + 1)
    return total[full], owner[full], place[full]


def find_licences(text: Column, notices: list[tuple[str, str]] | None = None) -> Column:
    """Each text's notices: an array of (licence, word), once for each licence, by name.

    ``notices`` has templates (licence, text), several for a licence if need
    be.  ``word`` is the place of the first matching word, from 0.  A notice is
    found if the text has 80 % of its five-word shingles close together.  Of
    templates that share half their shingles, such as two versions' headers,
    only the best match counts.  Null and empty texts have none; templates need
    five words.
    """
    notices = all_templates() if notices is None else notices
    names = [name for name, _ in notices]
    templates = [np.unique(ordered_shingles([notice])[0]) for _, notice in notices]
    for name, shingles in zip(names, templates):
        if not len(shingles):
            raise ValueError(f"the notice of {name} has fewer than {SHINGLE_WORDS} words")
    classes: dict[int, list[int]] = {}
    for k, shingles in enumerate(templates):
        classes.setdefault(1 << int(np.ceil(np.log2(len(shingles)))), []).append(k)
    least_of = [[mix(shingles, 100 + band).min() for band in range(BANDS)] for shingles in templates]
    rivals = [[j for j, b in enumerate(templates) if names[j] != names[k]
               and 2 * len(np.intersect1d(a, b)) >= max(len(a), len(b))] for k, a in enumerate(templates)]

    @F.pandas_udf("array<struct<licence: string, word: int>>")
    def found(texts: pd.Series) -> pd.Series:
        strings = [t or "" for t in texts]
        matches: list[dict[int, tuple[float, int]]] = [{} for _ in strings]
        for part in chunks(strings, CHUNK_BYTES):
            shingles, owner, place = ordered_shingles(strings[part])
            if not len(shingles):
                continue
            candidates = set()
            for band in range(BANDS):
                values = mix(shingles, 100 + band)
                for step, members in classes.items():
                    blocks = np.minimum.reduceat(values, np.arange(0, len(values), step))
                    least = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                    for k in members:
                        hits = np.flatnonzero(least == least_of[k][band])
                        candidates.update((int(hit) * step, step, k) for hit in hits)
            for begin, step, k in sorted(candidates):
                window = slice(begin, begin + 2 * step)
                match = np.isin(shingles[window], templates[k])
                for i in np.unique(owner[window][match]):
                    mine = match & (owner[window] == i)
                    share = len(np.unique(shingles[window][mine])) / len(templates[k])
                    if share >= LEAST_CONTAINED and share > matches[part.start + i].get(k, (0, 0))[0]:
                        matches[part.start + i][k] = share, int(place[window][mine][0])
        result = []
        for string, mine in zip(strings, matches):
            first: dict[str, int] = {}
            for k, (share, word) in mine.items():
                if all(mine.get(j, (0, 0))[0] <= share for j in rivals[k]):
                    first[names[k]] = min(word, first.get(names[k], word))
            result.append([{"licence": n, "word": place_in_text(string, w)} for n, w in sorted(first.items())])
        return pd.Series(result)

    return found(text)
