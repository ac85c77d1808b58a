"""Find licence texts and notices in documents.

Licence templates are looked up by rare words.  A count over the whole corpus
gives each licence word its inverse document frequency.  The rarest word of a
template's key phrase is its entry in the index, with its place in the template.
Where a document has such a word, that place says where the template would
start.  There its key phrase must stand word for word, and the other words near
their own places: those found, by weight, are the score.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
in lower case.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.tables import keep


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    #: The part that must stand in a document word for word; in lower case, without punctuation.
    key: str
    #: A plain mention of a licence by name, counted wherever it stands.
    name: bool = False


NAMES = [
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
]

#: Notices and opening sentences of common licences.
TEMPLATES = NAMES + [
    Template("agpl", "gnu affero general public license", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    Template("gpl-2.0", "gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3", "gnu general public license version 3"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
    Template("cc-by", "creative commons attribution", "creative commons attribution"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "hereby granted free of charge",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee is hereby granted",
    ),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

#: Whole licence texts, found by their later parts too.
TEMPLATES += [
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "copies or substantial portions of the software",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
        "the author disclaims all warranties with regard to this software",
    ),
]

#: The share of a template's weight that must stand where the template would.
ALIKE = 0.8
#: A word may stand away from its place by one for so many words of the template, as edits move it.
WORDS_A_STEP = 16
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _normalized(text: Column) -> Column:
    """The words, each with one space before and after it."""
    return F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), SEPARATORS, " ")


def _words(template: Template) -> list[str]:
    return re.sub(SEPARATORS, " ", template.text.lower()).split()


def word_weights(texts: DataFrame) -> dict[str, float]:
    """The inverse document frequency of each word of a template, over all rows of ``texts (words)``."""
    vocabulary = sorted({word for t in TEMPLATES for word in _words(t)})
    held = F.array_intersect(F.split("words", " "), F.lit(vocabulary))
    # The empty word stands for the document itself.
    counts = texts.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count()
    found = dict(map(tuple, counts.collect()))  # a row for each word of the templates at most
    return {word: math.log1p(found.get("", 0) / (found.get(word, 0) + 1)) + 1e-9 for word in vocabulary}


INDEX_TYPE = (
    "array<struct<entry: string, label: string, name: boolean, place: int, key: string, key_place: int, key_words: int, step: int, "
    "before: int, after: int, of: double, parts: array<struct<word: string, place: int, weight: double>>>>"
)


def build_index(weights: dict[str, float]) -> list[dict]:
    """An element of ``INDEX_TYPE`` for each template, under the rarest word of its key phrase."""
    rows = []
    for t in TEMPLATES:
        words, key = _words(t), t.key.split()
        first = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        within = max(range(len(key)), key=lambda i: (weights[key[i]], -i))
        place, step = first + within, len(words) // WORDS_A_STEP
        parts = [{"word": word, "place": i, "weight": weights[word]} for i, word in enumerate(words)]
        rows.append({
            "entry": key[within], "label": t.label, "name": t.name, "place": place, "key": t.key, "key_place": first, "key_words": len(key),
            "step": step, "before": place + step, "after": len(words) - place + step, "of": sum(weights[w] for w in words), "parts": parts,
        })
    return rows


def _surroundings(index: list[dict]) -> Column:
    """``(at, entry, begin, near)``: each index word of ``tokens``, and the words around it that its templates could cover."""
    reach: dict[str, tuple[int, int]] = {}
    for row in index:
        before, after = reach.get(row["entry"], (0, 0))
        reach[row["entry"]] = max(before, row["before"]), max(after, row["after"])

    def by_word(word: Column, side: int) -> Column:
        out = F.lit(0)
        for entry, sides in reach.items():
            out = F.when(word == entry, F.lit(sides[side])).otherwise(out)
        return out

    def around(hit: Column) -> Column:
        begin = F.greatest(hit["at"] - by_word(hit["entry"], 0), F.lit(0))
        near = F.slice("tokens", begin + 1, hit["at"] - begin + by_word(hit["entry"], 1))
        return F.struct(hit["at"].alias("at"), hit["entry"].alias("entry"), begin.alias("begin"), near.alias("near"))

    places = F.transform("tokens", lambda word, i: F.when(word.isin(list(reach)), F.struct(i.alias("at"), word.alias("entry"))))
    return F.transform(F.filter(places, lambda hit: hit.isNotNull()), around)


def scan(documents: DataFrame) -> DataFrame:
    """One row for each document.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: how often licences
    are named, and the first and last word where a name starts, counted from 0
    (null without any); ``base_labels``: those licences; ``labels``: these and
    the ones whose templates match, comma-joined; ``score``: the weight share
    of the best match, 0 without one.  Null and empty texts have no words.
    Each row is judged by its own text, also where ids are missing or repeated.
    """
    text = _normalized(F.coalesce(F.col("text").cast("string"), F.lit("")))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("words"))
    index = build_index(word_weights(rows))
    holds_entry = F.lit(False)
    for word in sorted({row["entry"] for row in index}):
        holds_entry = holds_entry | F.contains("words", F.lit(f" {word} "))
    n_words = (F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1).cast("long")
    rows = keep(rows.select(F.monotonically_increasing_id().alias("_row"), "doc_id", n_words.alias("n_words"), F.when(holds_entry, F.col("words")).alias("words")), "licence-candidates")

    hits = rows.where("words is not null").select("_row", F.split(F.trim("words"), " ").alias("tokens")).select("_row", F.inline(_surroundings(index)))
    stored = F.from_json(F.lit(json.dumps(index)), INDEX_TYPE)
    templates = documents.sparkSession.range(1).select(F.inline(stored))
    starts = hits.join(F.broadcast(templates), "entry").withColumn("start", F.col("at") - F.col("place"))
    key_at = F.col("start") + F.col("key_place") - F.col("begin")
    starts = starts.where((key_at >= 0) & (F.array_join(F.slice("near", F.greatest(key_at, F.lit(0)) + 1, F.col("key_words")), " ") == F.col("key")))

    def stands(part: Column) -> Column:
        """Whether a template's word stands near its place."""
        first = F.col("start") + part["place"] - F.col("step") - F.col("begin")
        length = F.greatest(2 * F.col("step") + 1 + F.least(first, F.lit(0)), F.lit(0))
        return F.array_contains(F.slice("near", F.greatest(first, F.lit(0)) + 1, length), part["word"])

    weight = F.aggregate("parts", F.lit(0.0), lambda total, part: total + F.when(stands(part), part["weight"]).otherwise(0.0))
    matches = starts.select("_row", "label", "name", "start", F.least(weight / F.col("of"), F.lit(1.0)).alias("score")).where(F.col("score") >= ALIKE)
    named = F.when(F.col("name"), F.col("start").cast("long"))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = matches.groupBy("_row").agg(
        F.count(named).alias("n_base"), F.min(named).alias("first_word"), F.max(named).alias("last_word"),
        joined(F.when(F.col("name"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"), F.max("score").alias("score"),
    )
    out = rows.select("_row", "doc_id", "n_words").join(found, "_row", "left").drop("_row")
    return out.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})

