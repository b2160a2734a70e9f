"""Find licence notices in texts through a positional index of their rarest words."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """The words of a licence notice that must stand in a text one after another, and what they show."""

    label: str
    phrase: str


# Names of licences in plain mentions; every place where one stands is counted.
NAMES = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)

# Sentences that every copy of a licence, or of its notice in a source file, contains.
SENTENCES = (
    Notice("agpl", "gnu affero general public license"),
    Notice("apache-2.0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms"),
    Notice("boost", "boost software license"),
    Notice("cc-by", "creative commons attribution"),
    Notice("cc0", "creative commons zero"),
    Notice("epl", "eclipse public license"),
    Notice("gfdl", "gnu free documentation license"),
    Notice("gpl-3.0", "gnu general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mpl", "mozilla public license"),
    Notice("unlicense", "free and unencumbered software released into the public domain"),
)

@dataclass(frozen=True)
class Passage:
    """Words from the body of a licence, which may differ a little in a text, and a phrase that must be among them."""

    label: str
    key: str
    words: str


# Passages that are copied with or without the rest of their licence. AGPL shares most of its body with GPL.
PASSAGES = (
    Passage("agpl", "affero general public license", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    Passage("agpl", "interacting with it remotely", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    Passage("apache-2.0", "in compliance with the license", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Passage("apache-2.0", "distributed under the license", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    Passage("apache-2.0", "hereby grants to you", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of"),
    Passage("apache-2.0", "otherwise transfer the work", "patent license to make have made use offer to sell sell import and otherwise transfer the work"),
    Passage("artistic", "artistic control", "the copyright holder maintains some semblance of artistic control over the development of the package"),
    Passage("artistic", "free software package", "this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    Passage("boost", "person or organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    Passage("bsd", "source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Passage("bsd", "of source code", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"),
    Passage("bsd", "in binary form", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials"),
    Passage("bsd", "are disclaimed", "any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"),
    Passage("bsd", "substitute goods or services", "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption"),
    Passage("epl", "eclipse public license", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    Passage("gfdl", "free documentation license", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    Passage("gpl", "gnu general public license", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Passage("gpl", "gnu general public license", "without even the implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more details"),
    Passage("gpl", "the program s source code", "verbatim copies of the program s source code as you receive it in any medium provided that you conspicuously and appropriately publish on each copy"),
    Passage("gpl", "derived from the program", "you must cause any work that you distribute or publish that in whole or in part contains or is derived from the program or any part thereof"),
    Passage("isc", "this software for any purpose", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Passage("isc", "the author disclaims", "the software is provided as is and the author disclaims all warranties with regard to this software"),
    Passage("lgpl", "lesser general public license", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    Passage("mit", "obtaining a copy", "permission is hereby granted free of charge to any person obtaining a copy"),
    Passage("mit", "the software", "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    Passage("mit", "and noninfringement", "without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"),
    Passage("mit", "authors or copyright holders", "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise"),
    Passage("mpl", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    Passage("unlicense", "anyone is free to", "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"),
    Passage("zlib", "the authors be held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    Passage("zlib", "alter it and redistribute it", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    Passage("zlib", "altered source versions", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
)
PASSAGE_ANCHORS, AGREEING, SLACK = 6, 4, 3  # rare words of a passage, how many must agree on its start, and within how many words
SAME_WORDS = 0.8  # the share of a passage's different words that must stand there

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """The words of a text, ASCII letters in lower case; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def rarity_of_words(df: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """The number of texts that contain each word of the vocabulary, over the whole table.

    The result has at most one entry per word, so it is small whatever the table's size.
    """
    found = F.array_intersect(_words(text), F.array(*map(F.lit, vocabulary)))
    rows = df.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def _places(phrase: list[str], anchors: list[str]) -> Column:
    """Where a phrase starts in ``words``, by the positions of its rarest words in ``hits``."""
    starts = None
    for anchor in anchors:
        offset = phrase.index(anchor)
        here = F.transform(F.filter("hits", lambda h: h["word"] == anchor), lambda h: h["at"] - offset)
        starts = here if starts is None else F.array_intersect(starts, here)
    wanted = F.array(*map(F.lit, phrase))
    return F.filter(starts, lambda s: (s >= 0) & (F.slice(F.col("words"), s + 1, len(phrase)) == wanted))


def _passage_labels(passages: tuple[Passage, ...], rarest: dict[str, list[str]]) -> Column:
    """The labels of the passages in ``words``, by the positions of their rarest words in ``hits``."""

    def template(p: Passage) -> Column:
        words = p.words.split()
        offsets = F.create_map(*[x for a in rarest[p.words] for x in (F.lit(a), F.lit(words.index(a)))])
        different = sorted(set(words))
        return F.struct(F.lit(p.label).alias("label"), F.lit(f" {p.key} ").alias("key"), offsets.alias("offsets"), F.array(*map(F.lit, different)).alias("different"),
                        F.lit(len(words)).alias("length"), F.lit(int(SAME_WORDS * len(different))).alias("least"))

    def stands(p: Column) -> Column:
        starts = F.array_sort(F.filter(F.transform("hits", lambda h: h["at"] - p["offsets"][h["word"]]), lambda s: s.isNotNull()))
        # an array of one binds the sorted starts, which would be sorted again for each of them otherwise
        agreed = F.flatten(F.transform(F.array(starts), lambda all_: F.filter(all_, lambda s, i: F.get(all_, i + (AGREEING - 1)) - s <= SLACK)))

        def holds(s: Column) -> Column:
            there = F.slice(F.col("words"), F.greatest(s - SLACK, F.lit(0)) + 1, p["length"] + 3 * SLACK)
            return (F.size(F.array_intersect(there, p["different"])) >= p["least"]) & F.contains(F.concat(F.lit(" "), F.array_join(there, " "), F.lit(" ")), p["key"])

        return F.exists(agreed, holds)

    return F.transform(F.filter(F.array(*map(template, passages)), stands), lambda p: p["label"])


def scan_licenses(df: DataFrame, text: str = "text", names: tuple[Notice, ...] = NAMES, sentences: tuple[Notice, ...] = SENTENCES,
                  passages: tuple[Passage, ...] = PASSAGES) -> DataFrame:
    """``df`` with the licence notices of each whole text.

    One pass counts in how many texts each licence word occurs. The two rarest words of a phrase are
    its index: their positions in a text must agree on where the phrase starts, and then all of its
    words are checked there. Passages of licence bodies may differ in a few words: most of their rarest words
    must agree on the start, and their key phrase and most of their words must stand there. Adds ``n_words``, ``n_base`` (places of plain names), ``first_word`` and
    ``last_word`` (their smallest and largest start, from 0, null without any), ``base_labels`` and
    ``labels`` (comma-joined; the latter with those of sentences and passages) and ``score``: the share of the found
    labels that a sentence or passage proves, raised to half for names alone, and 0 without labels. A null text counts
    as empty. Existing columns of these names are replaced, and rows stay as they are.
    """
    phrases = {n.phrase: n.phrase.split() for n in (*names, *sentences)}
    bodies = {p.words: p.words.split() for p in passages}
    counts = rarity_of_words(df, sorted({w for words in [*phrases.values(), *bodies.values()] for w in words}), text)
    rarest = {p: sorted(dict.fromkeys(words), key=lambda w: (counts[w], w))[:2] for p, words in phrases.items()}
    # only words that stand once in a passage tell where it starts
    rarest_of_bodies = {b: sorted({w for w in words if words.count(w) == 1}, key=lambda w: (counts[w], w))[:PASSAGE_ANCHORS] for b, words in bodies.items()}
    anchors = sorted({w for words in [*rarest.values(), *rarest_of_bodies.values()] for w in words})

    own = {f"__{c}": F.col(f"`{c}`") for c in df.columns}
    rows = df.select(*[c.alias(n) for n, c in own.items()], _words(text).alias("words"))
    any_anchor = F.arrays_overlap("words", F.array(*map(F.lit, anchors)))
    at = F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at"))))
    nothing = F.array().cast("array<struct<word:string,at:int>>")
    rows = rows.withColumn("hits", F.when(any_anchor, F.filter(at, lambda h: h.isNotNull())).otherwise(nothing))

    def sought(notices: tuple[Notice, ...]) -> Column:
        return F.array(*[F.struct(F.lit(n.label).alias("label"), _places(phrases[n.phrase], rarest[n.phrase]).alias("starts")) for n in notices])

    empty = F.array().cast("array<struct<label:string,starts:array<int>>>")
    some = F.size("hits") > 0
    rows = rows.withColumns({"places": F.when(some, sought(names)).otherwise(empty), "found": F.when(some, sought(sentences)).otherwise(empty),
                             "bodies": F.when(F.size("hits") >= AGREEING, _passage_labels(passages, rarest_of_bodies)).otherwise(F.array().cast("array<string>"))})

    def present(column: str) -> Column:
        return F.transform(F.filter(column, lambda p: F.size(p["starts"]) > 0), lambda p: p["label"])

    starts = F.flatten(F.transform("places", lambda p: p["starts"]))
    proven = F.array_distinct(F.concat(present("found"), "bodies"))
    labels = F.array_sort(F.array_distinct(F.concat(present("places"), proven)))
    results = {
        "n_words": F.size("words").cast("long"),
        "n_base": F.size(starts).cast("long"),
        "first_word": F.array_min(starts).cast("long"),
        "last_word": F.array_max(starts).cast("long"),
        "base_labels": F.array_join(F.array_sort(F.array_distinct(present("places"))), ","),
        "labels": F.array_join(labels, ","),
        "score": F.when(F.size(labels) == 0, 0.0).otherwise(F.greatest(F.lit(0.5), F.size(proven) / F.size(labels))),
    }
    kept = [F.col(f"`__{c}`").alias(c) for c in df.columns if c.lower() not in results]
    return rows.select(*kept, *[c.alias(n) for n, c in results.items()])
