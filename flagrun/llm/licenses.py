"""Find licence notices in documents, wherever they stand in a line or sentence.

Around every cue, such as "licensed", the words are compressed with each known notice as
raw dictionary.  Notices are tried in order of the bytes they save, and the first whose
wording is close enough is the one.  A licence's name and version must be the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from flagrun.llm.words import pieces

#: Licences that come in versions: SPDX name, name in a notice, versions.
VERSIONED = [
    ("Apache", "the Apache License, Version", ["1.0", "1.1", "2.0"]),
    ("GPL", "the GNU General Public License, version", ["1.0", "2.0", "3.0"]),
    ("LGPL", "the GNU Lesser General Public License, version", ["2.1", "3.0"]),
    ("AGPL", "the GNU Affero General Public License, version", ["3.0"]),
    ("MPL", "the Mozilla Public License, version", ["1.0", "1.1", "2.0"]),
    ("EPL", "the Eclipse Public License, version", ["1.0", "2.0"]),
    ("BSL", "the Boost Software License, Version", ["1.0"]),
    *((f"CC-{terms}", f"CC {terms}", ["1.0", "2.0", "2.5", "3.0", "4.0"])
      for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
]
#: Public notices by SPDX identifier, as projects put them into their files.
NOTICES = {
    **{f"{name}-{version}": f"Licensed under {title} {version}."
       for name, title, versions in VERSIONED for version in versions},
    # The file headers that the GNU licences recommend.
    **{f"{name}-{version}-or-later":
       f"This {work} is free software: you can redistribute it and/or modify it under the terms of "
       f"{title.removesuffix(', version')} as published by the Free Software Foundation, either version {version} "
       "of the License, or (at your option) any later version."
       for name, title, versions in VERSIONED if "GNU" in title for version in versions
       for work in ["library" if "Lesser" in title else "program"]},
    **{f"{name}-{version}-only":
       f"you can redistribute it and/or modify it under the terms of {title} {version}."
       for name, title, versions in VERSIONED if "GNU" in title for version in versions},
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                         "this file except in compliance with the License.",
    "MIT": "Released under the MIT License.",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                 "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC": "Released under the ISC License.",
    "ISC-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted",
    "BSD-2-Clause": "Released under the BSD 2-Clause License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:",
    "MPL-2.0-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "proprietary": "All rights reserved.",
}
#: Words that tell one licence from another; so does any word with a digit.
NAMES = {"affero", "apache", "boost", "bsd", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa", "cc", "eclipse",
         "gnu", "isc", "lesser", "mit", "mozilla"}
#: Every notice has a word with one of these; a text without any has no notice.
CUES = ("licen", "copyright", "permission", "redistribut", "reserved")
#: Share of words that may differ from the notice.
TOLERANCE = 0.2
WORD = re.compile(r"\w+(?:[.-]\w+)*")
VERSION = re.compile(r"v?(\d+(?:\.[1-9]\d*)?)(?:\.0)*")


def _plain(word: str) -> str:
    """Lower-cased; a version without "v" and final zeros."""
    version = VERSION.fullmatch(word.lower())
    return version[1] if version else word.lower()


def _words(text: str) -> list[str]:
    return [_plain(word) for word in WORD.findall(text)]


def _names(words: list[str]) -> Counter[str]:
    """The words that say which licence it is, and which version."""
    return Counter(w for w in words if w in NAMES or any(c.isdigit() for c in w))


def _cues(words: list[str]) -> list[tuple[int, str]]:
    return [(i, cue) for i, word in enumerate(words) for cue in CUES if cue in word]


def _follow(words: list[str], own: list[str], most: float) -> tuple[int, int, int] | None:
    """Lay all ``words`` over a beginning of ``own`` with the fewest words added, left out or changed.

    Returns how many those are, how many words of ``own`` are covered, and how many at
    least; None if more than ``most`` differ.
    """
    own = own[:len(words) + int(max(most, 0))]
    row = list(range(len(own) + 1))
    for i, word in enumerate(words, 1):
        last, row = row, [i]
        for j, other in enumerate(own):
            row.append(min(last[j] + (word != other), last[j + 1] + 1, row[j] + 1))
        if min(row) > most:
            return None
    differ = min(row)
    ends = [j for j, cost in enumerate(row) if cost == differ]
    return (differ, min(ends, key=lambda j: abs(j - len(words))), ends[0]) if differ <= most else None


class NoticeScanner:
    """Finds the notice around each cue."""

    def __init__(self, notices: dict[str, str]):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.notices = []
        for name, text in notices.items():
            words = _words(text)
            self.notices.append((name, words, _names(words), _cues(words), zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(
                    " ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))))
        self.reach = max(int(len(words) * (1 + TOLERANCE)) for _, words, *_ in self.notices)

    def ranked(self, own: list[str], at: int, cue: str) -> list[tuple[int, str, list[str], int]]:
        """(bytes saved, notice, its words, place of the cue in it), most bytes first.

        The block compressed is as long as the notice and lies as the cue lies in it.
        Notices whose names don't all stand near the cue can't be confirmed and are left out.
        """
        around = _names(own[max(0, at - self.reach):at + 1 + self.reach])
        saved = []
        for name, words, names, cues, compressor in self.notices:
            if names <= around:
                for i in (i for i, other in cues if other == cue):
                    block = " ".join(own[max(0, at - i):at - i + len(words)]).encode()
                    saved.append((len(self.alone.compress(block)) - len(compressor.compress(block)), name, words, i))
        return sorted(saved, key=lambda s: (-s[0], -len(s[2]), s[1], s[3]))

    def confirm(self, own: list[str], at: int, words: list[str], i: int) -> tuple[float, range, int, str] | None:
        """Lay a notice over the words around a cue.

        Returns the similarity, the words that no other notice can have, the first word
        and the wording that differs; None if too much does, or a name or version.
        """
        most = TOLERANCE * len(words) - (words[i] != own[at])
        left = _follow(words[:i][::-1], own[max(0, at - self.reach):at][::-1], most)
        right = left and _follow(words[i + 1:], own[at + 1:at + 1 + self.reach], most - left[0])
        if not right:
            return None
        start = at - left[1]
        found = own[start:at + 1 + right[1]]
        if _names(found) != _names(words):
            return None
        differ = left[0] + right[0] + (words[i] != own[at])
        steps = SequenceMatcher(None, words, found, autojunk=False).get_opcodes() if differ else []
        return (1 - differ / len(words), range(at - left[2], at + 1 + right[2]), start, "; ".join(
            f"{' '.join(words[a:b])} -> {' '.join(found[c:d])}" for kind, a, b, c, d in steps if kind != "equal"))

    def scan(self, text: str) -> list[tuple[int, str, float, str]]:
        """(first character, notice, similarity, wording differences), one row per place."""
        lowered = text.lower()
        if not any(cue in lowered for cue in CUES):
            return []
        places = list(WORD.finditer(text))
        own = [_plain(place[0]) for place in places]
        hits = []
        for at, cue in _cues(own):
            confirmed = ((saved, name, self.confirm(own, at, words, i))
                         for saved, name, words, i in self.ranked(own, at, cue))
            hits += [next((hit for hit in confirmed if hit[2]), None)]
        found, taken = [], set()
        # Of notices that overlap, the one that saves most.
        for _, name, (similarity, core, start, differences) in sorted(
                filter(None, hits), key=lambda hit: (-hit[0], -hit[2][0], hit[2][2])):
            if taken.isdisjoint(core):
                taken.update(core)
                found.append((places[start].start(), name, similarity, differences))
        return sorted(found)


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row for each notice in a document: doc_id, start, license, similarity, differences.

    Documents without a notice, and empty or null texts, have no row.
    """
    notices = notices or NOTICES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = NoticeScanner(notices)
        for batch in pieces(batches):
            rows = [(doc_id, *hit)
                    for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True)
                    if text for hit in scanner.scan(text)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "start", "license", "similarity", "differences"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, license string, similarity double, differences string")
