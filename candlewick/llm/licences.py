"""Licences named or quoted in documents, recognised sentence by sentence.

Each known sentence has an identifier, and a licence is a sequence of
identifiers. Rules are tried in order and take the sentences they match, so a
full notice counts once and not again for each of its sentences.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_APACHE_HEADER = (
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "See the License for the specific language governing permissions and limitations under the License.",
)
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
_MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_GPL_WARRANTY = "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
_BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."


def _gpl(version: str) -> str:
    return f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."


#: Licences by SPDX identifier with the sentences that state them, longest notices first.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Apache-2.0", _APACHE_HEADER),
    ("MIT", (_MIT_GRANT, _MIT_NOTICE)),
    ("GPL-3.0-or-later", (_gpl("3"), _GPL_WARRANTY)),
    ("GPL-2.0-or-later", (_gpl("2"), _GPL_WARRANTY)),
    ("BSD-3-Clause", (_BSD_START, _BSD_SOURCE, _BSD_BINARY, _BSD_NAMES)),
    ("BSD-2-Clause", (_BSD_START, _BSD_SOURCE, _BSD_BINARY)),
    ("Apache-2.0", _APACHE_HEADER[:1]),
    ("MIT", (_MIT_GRANT,)),
    ("GPL-3.0-or-later", (_gpl("3"),)),
    ("GPL-2.0-or-later", (_gpl("2"),)),
    ("ISC", ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",)),
    ("MPL-2.0", ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    ("Unlicense", ("This is free and unencumbered software released into the public domain.",)),
)
#: Short statements: how they begin, and the licence names that may follow.
STATEMENTS = ("Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under", "This software is licensed under", "This project is licensed under")
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
    "MIT": ("the MIT License", "the MIT licence", "MIT"),
    "GPL-3.0-only": ("the GNU General Public License, version 3", "the GNU GPL v3", "GPLv3"),
    "GPL-2.0-only": ("the GNU General Public License, version 2", "the GNU GPL v2", "GPLv2"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "the Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"),
}
#: A sentence can only be known if it holds one of these words, in any case.
ANCHORS = ("under", "licen[cs]e", "permi(?:t|ssion)", "warranty", "redistribut", "endorse", "public domain")
#: Sentences end after their mark or with an empty line; lines count as sentences too.
_SENTENCE, _LINE = r"(?<=[.!?:;])\s+|\n\s*\n", r"\n"


def _parts(sentences: tuple[str, ...]) -> list[str]:
    """The sentences cut as texts are: at colons and semicolons too."""
    return [part for s in sentences for part in re.split(_SENTENCE, s)]


def known_sentences() -> dict[str, str]:
    """Identifier by sentence, for the statements and every sentence of the rules."""
    stated = {f"{start} {name}.": f"says:{licence}" for licence, names in NAMES.items() for start in STATEMENTS for name in names}
    quoted = dict.fromkeys(s for _, sentences in RULES for s in _parts(sentences))
    return stated | {s: f"s{i}" for i, s in enumerate(quoted)}


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between the words."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))


def _plain(sentence: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in sentence.lower()).split())


def _recognised(text: Column, cut: str) -> Column:
    """The licences and leftover sentences of a text, in its order."""
    known = {_plain(s): i for s, i in known_sentences().items()}
    ids = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    found = F.filter(F.transform(F.split(text, cut), lambda s: F.try_element_at(ids, normalised(s))), lambda i: i.isNotNull())
    # every identifier has its own spaces, so neighbours can be replaced alike
    sequence = F.concat(F.lit(" "), F.array_join(found, "  "), F.lit(" "))
    numbers = known_sentences()
    rules = [("".join(f" {numbers[s]} " for s in _parts(sentences)), f" says:{licence} ") for licence, sentences in RULES]
    left = reduce(lambda seq, rule: F.replace(seq, F.lit(rule[0]), F.lit(rule[1])), rules, sequence)
    return F.filter(F.split(F.trim(left), " +"), lambda i: i != "")


def licence_scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, licences, unmatched)`` for each document that holds a known licence sentence.

    ``licences`` are the SPDX identifiers that rules or statements give,
    sorted; ``unmatched`` counts known sentences that no rule explains. Line
    breaks within a sentence, case, spacing and punctuation don't matter. Null
    and empty texts hold nothing; repeated keys keep their rows; other columns
    are ignored. All of it runs in one pass without a shuffle.
    """
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(f"(?i){'|'.join(ANCHORS)}"))
    both = own.select("key", F.array(*(_recognised(F.col("text"), cut) for cut in (_SENTENCE, _LINE))).alias("ways"))
    said = F.array_sort(F.array_distinct(F.transform(F.filter(F.flatten("ways"), lambda i: i.startswith("says:")), lambda i: F.substring(i, 6, 99))))
    left = F.array_size(F.array_distinct(F.filter(F.flatten("ways"), lambda i: ~i.startswith("says:"))))
    return both.select(F.col("key").alias(key), said.alias("licences"), left.alias("unmatched")).where((F.size("licences") > 0) | (F.col("unmatched") > 0))
