"""Licence notices in documents.

Passages of a text (its lines, its paragraphs if blank lines part them, and the
whole) are compared to licence templates: both are lower-cased words without punctuation, and the
measure is the Dice coefficient over word bigrams, each counted as often as it
occurs. A passage can only reach the threshold with a template of about its
own size, so the number of words rules out most pairs before any bigram is
made. Numbers in a template, such as its version, must also be in the passage. A notice inside a longer passage is found by windows of a template's size,
which begin wherever the text has a bigram of a template. Texts without a word
that a matching passage must have are not cut up.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.words import let

MIN_DICE = 0.8

# Everyday English words, which tell little about a text.
COMMON = frozenset("a above an and any are as at be by can for from in is it may not of on or that the this to under use "
                   "was with you your".split())

# Name and wording of notices and short licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
     the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met:"""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
     option) any later version."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International
     License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("MIT", "under the MIT License"),
    ("ISC", "under the ISC License"),
    ("BSD", "under the BSD License"),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("EPL-2.0", "under the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License v. 2.0"),
    *((f"{short}-{version}", text.format(name=name, version=version.removesuffix(".0")))
      for short, name, versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                    ("AGPL", "Affero General", ("3.0",)))
      for version in versions for text in (
          "This work is licensed under the GNU {name} Public License, version {version}.",
          "under the GNU {name} Public License, version {version}",
          "under the GNU {name} Public License v{version}",
          """you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by
           the Free Software Foundation, either version {version} of the License, or (at your option) any later
           version.""")),
    *((f"CC-{short}-4.0", text.format(short=short.replace("-", " ", 1), name=name))
      for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
      for text in ("under {short} 4.0", "under a Creative Commons {name} 4.0 International License")),
    ("CC0-1.0", "under CC0 1.0"),
    ("CC0-1.0", "under the Creative Commons Zero license"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("Unlicense", "under the Unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def normal_words(text: Column) -> Column:
    """Lower-case words without ASCII punctuation."""
    return F.array_remove(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def template_bigrams(text: str) -> list[str]:
    """The bigrams of a template, in the form of :func:`numbered_bigrams`."""
    w = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b} {k}" for (a, b), n in Counter(zip(w, w[1:])).items() for k in range(n)]


def with_numbers(of: str, pairs: Column) -> Column:
    """Whether all words of the template ``of`` that hold a digit, such as ``3`` or ``v3``, are in these bigrams."""
    numbers = sorted({w for w in re.findall(r"[^\W_]+", of.lower()) if re.search("[0-9]", w)})
    return F.forall(F.array(*map(F.lit, numbers)), lambda d: F.exists(
        pairs, lambda p: p.startswith(F.concat(d, F.lit(" "))) | p.endswith(F.concat(F.lit(" "), d)))) if numbers else F.lit(True)


def telling_words(text: str, min_dice: float) -> set[str]:
    """Words of a template of which any passage that reaches ``min_dice`` has one.

    Such a passage shares a fixed part of the template's bigrams; the longest
    words, everyday ones last, are taken until the bigrams without them are fewer than that.
    """
    w = re.findall(r"[^\W_]+", text.lower())
    needed = min_dice * (1 + min_dice / (2 - min_dice)) / 2 * (len(w) - 1)
    telling: set[str] = set()
    for word in sorted(set(w), key=lambda x: (x in COMMON, -len(x), x)):
        if sum(not telling & {a, b} for a, b in zip(w, w[1:])) < needed - 1e-9:
            break
        telling.add(word)
    return telling


def bigrams(w: Column) -> Column:
    """Each word with the next."""
    return F.zip_with(F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))


def numbered_bigrams(pairs: Column) -> Column:
    """Bigrams with a number where one occurs again, so that a set of them counts repeats."""
    return let(F.array_sort(pairs), lambda p: F.transform(p, lambda x, i: F.concat_ws(
        " ", x, (i + 1 - F.array_position(p, x)).cast("string"))))


def scan(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
         min_dice: float = MIN_DICE) -> DataFrame:
    """The licence notices of each row of ``docs``.

    Returns struct ``row`` and ``notices``, an array of
    ``(license, dice, passage)`` with the best template of each passage that
    reaches ``min_dice``, in normal words; equal passages of one text count once, and equal
    scores go to the licence whose name comes last. Of overlapping windows the
    best counts, unless a passage already shows that notice. Null and empty texts have
    no notices.
    """
    known = [(name, text, grams) for name, text in templates if (grams := template_bigrams(text))]
    low, high = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    sizes = sorted({len(t) for *_, t in known})
    plain = sorted({g.rpartition(" ")[0] for *_, t in known for g in t})
    repeats = max(len(t) - len({g.rpartition(" ")[0] for g in t}) for *_, t in known)

    def compare(w: Column) -> Column:
        n = F.size(w) - 1

        def best(pairs: Column, grams: Column) -> Column:
            return F.array_max(F.array(*[F.when(n.between(low * len(t), high * len(t)) & with_numbers(of, pairs), F.struct(
                (2.0 * F.size(F.array_intersect(grams, F.lit(t))) / (n + len(t))).alias("dice"),
                F.lit(name).alias("license"))) for name, of, t in known]))

        def likely(pairs: Column) -> Column:
            # no template of fitting size can share more than these bigrams and its own repeats
            most = F.size(F.array_intersect(pairs, F.lit(plain))) + repeats
            return F.when(2 * most >= min_dice * (1 + low) * n, let(numbered_bigrams(pairs), lambda grams: best(pairs, grams)))

        fits = F.lit(False)
        for size in sizes:
            fits = fits | n.between(low * size, high * size)
        return F.when(fits, let(bigrams(w), likely))

    def windows(w: Column) -> Column:
        def inside(pairs: Column) -> Column:
            places = F.filter(F.transform(pairs, lambda p, i: F.when(p.isin(plain), i)), lambda i: i.isNotNull())
            return let(places, lambda at: best_apart(F.flatten(F.transform(at, lambda i, j: matches(pairs, at, i, j)))))

        def matches(pairs: Column, at: Column, i: Column, j: Column) -> Column:
            return F.filter(F.concat(*[of_size(size, pairs, at, i, j) for size in sizes]), lambda m: m["dice"] >= min_dice)

        def of_size(size: int, pairs: Column, at: Column, i: Column, j: Column) -> Column:
            def scored(inside: Column) -> Column:
                return let(numbered_bigrams(inside), lambda grams: F.array(*[F.struct(
                    F.when(with_numbers(of, inside), F.size(F.array_intersect(grams, F.lit(t))) / F.lit(float(size))).otherwise(
                        0.0).alias("dice"),
                    F.lit(size).alias("size"), F.lit(name).alias("license"), (-i).alias("back"))
                    for name, of, t in known if len(t) == size]))

            # a window needs that many bigrams of templates to be like one of them
            needed = math.ceil(min_dice * size - 1e-9)
            return F.when(F.get(at, j + (needed - 1)) - i < size, let(
                F.slice(pairs, i + 1, F.lit(size)), scored)).otherwise(F.array().cast(window))

        def best_apart(found: Column) -> Column:
            def add(kept: Column, m: Column) -> Column:
                met = F.exists(kept, lambda k: (k["back"] - k["size"] <= m["back"]) & (m["back"] - m["size"] <= k["back"]))
                return F.when(met, kept).otherwise(F.array_append(kept, m))

            return F.aggregate(F.sort_array(found, asc=False), F.array().cast(window), add)

        window = "array<struct<dice:double,size:int,license:string,back:int>>"
        return F.transform(let(bigrams(w), inside), lambda m: F.struct(
            m["dice"].alias("dice"), m["license"].alias("license"),
            F.array_join(F.slice(w, 1 - m["back"], m["size"] + 1), " ").alias("passage")))

    text = F.coalesce(F.col("row.text"), F.lit(""))

    def passages(lines: Column) -> Column:
        paragraphs = F.when(text.rlike(r"\n[\x20\t\r]*\n"), F.transform(
            F.split(text, r"\n[\x20\t\r]*\n"), normal_words)).otherwise(F.array().cast("array<array<string>>"))
        return F.array_distinct(F.concat(F.filter(lines, lambda w: F.size(w) > 1), paragraphs, F.array(F.flatten(lines))))

    telling = sorted(set().union(*[telling_words(t, min_dice) for _, t in templates]))
    worth = F.lower(text).rlike(rf"\b(?:{'|'.join(telling)})\b")

    def notices(lines: Column) -> Column:
        found = F.transform(let(lines, passages), lambda w: let(w, compare).withField("passage", F.array_join(w, " ")))
        return let(F.filter(found, lambda f: f["dice"] >= min_dice), lambda known: F.concat(known, F.array_distinct(
            F.filter(let(F.flatten(lines), inner), lambda m: ~F.exists(known, lambda f: shown(f, m))))))

    def inner(w: Column) -> Column:
        return F.when(F.size(w) > 1, windows(w)).otherwise(F.array().cast(form))

    def shown(f: Column, m: Column) -> Column:
        return (f["passage"].contains(m["passage"]) | m["passage"].contains(f["passage"])) & (
            (f["license"] == m["license"]) | (f["dice"] >= m["dice"]))

    form = "array<struct<dice:double,license:string,passage:string>>"
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.select("row", F.when(worth, let(F.transform(F.split(text, "\n"), normal_words), notices)).otherwise(
        F.array().cast(form)).alias("notices"))
