"""Find licence notices by comparing stretches of text with templates.

A stretch and a template are compared by the Dice coefficient of their word bigrams, whatever
the line ends.  Only bigrams that a template holds are looked at, in blocks of the
template's size, so a long text is no more work in one place than many short ones.
Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Licence notices and grants, by licence: the public wording that projects put into their files.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    *[(name, f"SPDX-License-Identifier: {name}") for name in (
        "MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "EPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "CC0-1.0",
    )],
)


def _normal(text: Column | str) -> Column:
    """Words in lower case with single spaces, one spelling of "licence", and line ends kept."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "), "licence", "license")


def _with(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with a column that is computed once, however often later expressions name it."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _bigrams(rows: DataFrame) -> DataFrame:
    """``rows(text)`` with ``pairs``: each pair of neighbouring words as its place from 0, hash, lines of both words, and paragraph."""
    lines = F.flatten(F.transform(F.split("text", r"\n *\n"), lambda p, k: F.transform(F.split(p, "\n"), lambda line: F.struct(k.alias("para"), line.alias("line")))))
    each = F.transform(lines, lambda x, i: F.transform(F.split(F.trim(x["line"]), " "), lambda w: F.struct(w.alias("word"), (i + x["para"]).alias("line"), x["para"].alias("para"))))
    rows = _with(rows, "words", F.filter(F.flatten(each), lambda w: w["word"] != "")).drop("text").where("size(words) > 1")
    return rows.withColumn("pairs", F.expr("""transform(sequence(0, size(words) - 2), i -> named_struct(
        'pos', i, 'pair', xxhash64(words[i].word, words[i + 1].word), 'line', words[i].line, 'last', words[i + 1].line, 'para', words[i].para))"""))


#: The shared pairs with the place ``before`` where the same pair stood last, so that repeated ones count once.
_BEFORE = """
    transform(shared, x -> named_struct('pos', x.pos, 'line', x.line, 'last', x.last, 'para', x.para,
        'before', coalesce(array_max(transform(filter(shared, y -> y.pair = x.pair and y.pos < x.pos), y -> y.pos)), -1)))
"""
#: For each shared pair that can begin a notice, the stretch of text from there that fits the template best.
_BEST_FROM_EACH = """
    transform(filter(shared, s -> s.pos < (block + 1) * span), s -> named_struct('start', s.pos, 'line', s.line, 'para', s.para, 'best', aggregate(
        filter(shared, y -> y.pos >= s.pos and y.pos < s.pos + span),
        named_struct('common', 0, 'best', named_struct('dice', 0D, 'common', 0, 'stop', s.pos, 'last', s.last)),
        (a, y) -> named_struct(
            'common', a.common + int(y.before < s.pos),
            'best', greatest(a.best, named_struct(
                'dice', 2D * (a.common + int(y.before < s.pos)) / (y.pos - s.pos + 1 + t), 'common', a.common + int(y.before < s.pos), 'stop', y.pos, 'last', y.last))),
        a -> a.best)))
"""
#: Of overlapping notices the one with most shared pairs, then the next that overlaps none of those kept.
_APART = """
    aggregate(sort_array(near), slice(near, 1, 0),
        (kept, n) -> if(exists(kept, k -> k.start <= n.stop and n.start <= k.stop), kept, concat(kept, array(n))))
"""


def find_licences(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, unit, number, licence, template, dice)``: each notice in the texts, with the template that fits it best.

    A notice may be part of a ``line`` or be wrapped over several of a ``paragraph``, which
    ends at a blank line; both are numbered from 0.  The coefficient is at least
    ``threshold``; of overlapping notices the one that shares most word pairs with its
    template counts.  Templates have two words or more.  Null, empty and other texts give no
    rows, nor does an empty table; repeated documents repeat theirs.  Other columns are ignored.
    """
    known = docs.sparkSession.createDataFrame([(i, k, t) for i, (k, t) in enumerate(templates)], "template int, licence string, text string")
    known = _bigrams(known.select("template", "licence", _normal("text").alias("text"))).withColumn("pairs", F.array_distinct("pairs.pair"))
    known = known.select("template", "licence", F.size("pairs").alias("t"), F.explode("pairs").alias("pair"))
    known = known.withColumn("span", F.floor(F.col("t") * (2 - threshold) / threshold + 1e-9).cast("int"))

    texts = _with(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("raw")), "text", _normal("raw")).drop("raw").where("text is not null")
    pairs = _bigrams(texts).withColumn("row", F.monotonically_increasing_id()).select("row", "doc_id", F.inline("pairs"))
    # A notice has at most ``span`` pairs, so it lies in the two blocks of that size from the one where it begins.
    shared = pairs.join(F.broadcast(known), "pair").withColumn("block", F.explode(F.expr("array(pos div span, pos div span - 1)")))
    shared = shared.groupBy("row", "doc_id", "template", "licence", "t", "span", "block").agg(F.sort_array(F.collect_list(F.struct("pos", "pair", "line", "last", "para"))).alias("shared"))
    shared = shared.where(F.size(F.array_distinct("shared.pair")) >= F.col("t") * threshold / (2 - threshold) - 1e-9)
    shared = _with(shared, "marked", F.expr(_BEFORE)).drop("shared").withColumnRenamed("marked", "shared")
    notices = shared.select("row", "doc_id", "template", "licence", F.inline(F.expr(_BEST_FROM_EACH))).select("*", "best.*").where(F.col("dice") >= threshold)

    earlier = Window.partitionBy("row").orderBy("start", "stop", "template")
    reached = F.max("stop").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    notices = notices.withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")).withColumn("group", F.sum("fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.struct((-F.col("common")).alias("rank"), (-F.col("dice")).alias("less"), "template", "start", "stop", "line", "last", "para", "licence", "dice")
    found = notices.groupBy("row", "doc_id", "group").agg(F.collect_list(ranked).alias("near")).select("doc_id", F.inline(F.expr(_APART)))
    one_line = F.col("line") == F.col("last")
    unit, number = F.when(one_line, "line").otherwise("paragraph"), F.when(one_line, F.col("line")).otherwise(F.col("para"))
    return found.select("doc_id", unit.alias("unit"), number.alias("number"), "licence", "template", "dice")
