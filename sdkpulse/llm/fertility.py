"""Reject texts that a public vocabulary splits in an unusual way.

A byte-fallback vocabulary measures each text: characters per token, the share
of tokens that stand for single bytes, and the entropy of the text's tokens.
Each depends on the language and on the length of a text, so texts are judged
against bands taken from all texts of their language and length class, in
interquartile ranges beyond the quartiles.  Rejected are texts

* whose words break into far more or fewer tokens, or into far more bytes,
  than the language's do (another script, encoded data);
* that are far less varied than others of their length (lists, slogans);
* that are both unusually broken up and unusually monotonous (symbols strung
  between words, shouting).  A text in two languages is broken up but varied,
  and stays.

Before that, texts fail outright if they have fewer than 20 words or if over
30 % of their words lie in eight-word passages that the text repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.tables import keep, with_row_ids
from sdkpulse.llm.tokens import WordTokens, packed

WINDOW = 8
#: Interquartile ranges beyond a quartile that count as unusual, far out, and out of the language.
UNUSUAL, FAR, FOREIGN = 1.5, 3.0, 10.0
#: Texts that a language and length class needs for bands of its own; smaller ones share the language's.
LEAST = 50
#: The measures, and the least interquartile range that each is taken to have.
MEASURES = {"chars_per_token": 0.02, "byte_share": 0.01, "token_entropy": 0.05}

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANK = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

SCHEMA = (
    "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)

_FACTORS = np.random.default_rng(12).integers(1, 2**62, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(numbers: np.ndarray) -> int:
    """How many words lie in windows of eight that occur twice or more; equal words have equal numbers."""
    n = len(numbers) - WINDOW + 1
    if n < 2:
        return 0
    values = (numbers + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    windows = sum(values[i : i + n] * _FACTORS[i] for i in range(WINDOW))
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(numbers) + 1, np.int64)
    starts = order[np.r_[same, False] | np.r_[False, same]]
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges)[:-1] > 0).sum())


def entropy(ids: np.ndarray) -> float:
    """Bits per token of the text's own token frequencies."""
    ids = np.sort(ids)
    counts = np.diff(np.flatnonzero(np.r_[True, ids[1:] != ids[:-1], True]))
    share = counts / len(ids)
    return float(-(share * np.log2(share)).sum())


def measure(documents: DataFrame, model: bytes) -> DataFrame:
    """The measures of every text (``SCHEMA``); those of tokens are null for a text without words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        is_byte = np.array([vocabulary.is_byte(i) for i in range(vocabulary.get_piece_size())])
        words = WordTokens(lambda new: [packed(ids) for ids in vocabulary.encode(new, num_threads=1)])

        def row(doc_id: int, lang: str | None, text: str) -> tuple:
            found = WORD.findall(text)
            chars = len(text) - sum(map(text.count, BLANK))
            lines = [x for x in text.split("\n") if x.strip(BLANK)]
            numbers = words.number(found)
            ids = words.tokens(numbers) if found else np.zeros(0, np.uint32)
            tokens = (chars / len(ids), float(is_byte[ids].mean()), entropy(ids)) if len(ids) else (None, None, None)
            repeated = repeated_words(numbers)
            return (doc_id, lang, len(found), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated, len(ids), *tokens)

        for batch in batches:
            out = [row(*x) for x in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), (t.as_py() or "" for t in batch.column(2)))]
            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in out], schema=arrow)

    names = [field.split()[0] for field in SCHEMA.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    arrow = pa.schema([(name, kinds[field.split()[1]]) for name, field in zip(names, SCHEMA.split(", "))])
    lang = F.col("lang").cast("string") if "lang" in documents.columns else F.lit(None).cast("string")
    return documents.select(F.col("doc_id").cast("long"), lang.alias("lang"), F.col("text").cast("string")).mapInArrow(rows, SCHEMA)


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    A missing language is one of its own.  Bands come from all texts that do
    not fail outright.  A text is held against those of its language and length;
    where these are fewer than ``LEAST``, against its whole language, and then
    against all texts.  Entropy grows with length, so there it is held against
    texts of this length in any language, and then against what the length
    leads to expect, by a line through all texts.
    """
    rows = measured.withColumns({
        "base_failed": base_failed(),
        "_lang": F.coalesce("lang", F.lit("")),
        "_size": F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))),
    })

    def bands(name: str, *group: str, least: int = LEAST) -> DataFrame:
        quartiles = F.struct(*[F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in (*MEASURES, "_rest")])
        found = rows.where("not base_failed").groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), quartiles.alias(name))
        return keep(found.where(F.col("_n") >= least).drop("_n"), "text-bands")

    def away(band: Column, m: str) -> Column:
        """How many interquartile ranges a measure lies below (negative) or above the quartiles."""
        low, high = band[m][0], band[m][1]
        return (F.least(F.col(m) - low, F.lit(0.0)) + F.greatest(F.col(m) - high, F.lit(0.0))) / F.greatest(high - low, F.lit(MEASURES.get(m, MEASURES["token_entropy"])))

    length = F.log2(F.greatest("n_tokens", F.lit(1)))
    line = rows.where("not base_failed").agg(F.regr_slope("token_entropy", length).alias("slope"), F.regr_intercept("token_entropy", length).alias("start")).first()
    expected = F.lit(line["start"] or 0.0) + F.lit(line["slope"] or 0.0) * length
    rows = rows.withColumns({"_any": F.lit(0), "_rest": F.col("token_entropy") - expected})
    for name, group, least in (("_class", ["_lang", "_size"], LEAST), ("_language", ["_lang"], LEAST), ("_length", ["_size"], LEAST), ("_all", ["_any"], 1)):
        rows = rows.join(bands(name, *group, least=least), group, "left")
    band = F.coalesce("_class", "_language", "_all")
    broken = away(band, "chars_per_token")
    varied = F.coalesce(away(F.coalesce("_class", "_length"), "token_entropy"), away(F.col("_all"), "_rest"))
    foreign = (F.abs(broken) > FOREIGN) | (away(band, "byte_share") > FOREIGN)
    odd = foreign | (varied < -FAR) | ((varied < -UNUSUAL) & (broken < -UNUSUAL))
    return rows.select(*measured.columns, "base_failed", (~F.col("base_failed") & ~F.coalesce(odd, F.lit(False))).alias("kept"))


def quality(documents: DataFrame, model: bytes) -> DataFrame:
    """Measures and verdict of every document, by the sentencepiece ``model`` given as its file's bytes."""
    return judge(keep(measure(documents, model), "text-measures"))


def keep_good(documents: DataFrame, model: bytes) -> DataFrame:
    """The documents that pass, unchanged.  Each row is judged by itself, also where ids are missing or repeated."""
    rows = with_row_ids(documents)
    judged = quality(rows.select(F.col("_row").alias("doc_id"), "lang", "text"), model)
    return rows.join(judged.where("not kept").select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
