"""The language of web pages, from their text, markup, address and host.

Bayes' rule joins independent evidence.  Byte trigrams of the visible text give
a likelihood for each language; the language that the markup declares is right
more often than not.  The prior comes from the other pages of the host,
smoothed towards those of its domain, its address suffix and the whole web
table in turn, so a page of few words leans on its neighbours, and a host of
few pages on its domain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sdkpulse.llm.tables import keep

BUCKETS = 1 << 15
#: Labelled texts that the model is fitted on for each language, about; smaller languages give all they have.
SAMPLE = 5000
#: Trigrams overlap and repeat each other: the weight of one as evidence.
TRIGRAM_WEIGHT = 0.1
#: How often declared languages are right.
DECLARED_RIGHT = 0.9
#: Pages that each level of the prior adds from the level above.
STRENGTH = 5.0
LEVELS = ("suffix", "domain", "host")


@dataclass(frozen=True)
class Model:
    languages: list[str]
    #: The log probability of each trigram bucket, one column for each language.
    trigrams: np.ndarray


def _trigrams(text: bytes) -> np.ndarray:
    b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    return ((b[:-2] * 65599 + b[1:-1]) * 65599 + b[2:]) * np.uint32(2654435761) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit trigram frequencies on rows of ``(doc_id, lang, text)``, about ``sample`` for each language, chosen by a hash.

    Languages are counted over all labelled rows, so none is missing, however rare.
    """
    rows = labelled.where("lang is not null and text is not null")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    rows = rows.join(F.broadcast(sizes), "lang").where(chance * F.col("n") < sample)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        counts = np.zeros(BUCKETS, np.int64)
        for text in table.column("text"):
            counts += np.bincount(_trigrams(text.as_py()), minlength=BUCKETS)
        return pa.table({"lang": [key[0].as_py()], "counts": pa.array([counts.tolist()], pa.list_(pa.int64()))})

    found = rows.select("lang", F.col("text").cast("binary").alias("text")).groupBy("lang").applyInArrow(count, "lang string, counts array<long>")
    found = sorted(found.collect(), key=lambda r: r["lang"])  # one row for each language
    counts = np.array([r["counts"] for r in found], float).reshape(len(found), BUCKETS).T + 0.05
    return Model([r["lang"] for r in found], np.log(counts / counts.sum(axis=0)))


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>", " ")


def _shares(likelihood: np.ndarray) -> np.ndarray:
    shares = np.exp(likelihood - likelihood.max())
    return shares / shares.sum()


def text_evidence(pages: DataFrame, model: Model) -> DataFrame:
    """``pages`` with ``text`` replaced by ``likelihood``, one log likelihood for each language, and ``shares``, what it says alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.trigrams[_trigrams(t.as_py() or b"")].sum(axis=0) * TRIGRAM_WEIGHT for t in batch.column("text")]
            columns = [pa.array([x.tolist() for x in out], pa.list_(pa.float64())) for out in (found, map(_shares, found))]
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], names=[*kept.schema.names, "likelihood", "shares"])

    schema = ", ".join(f"`{c}` {t}" for c, t in pages.dtypes if c != "text")
    return pages.mapInArrow(rows, f"{schema}, likelihood array<double>, shares array<double>")


def identify(pages: DataFrame, model: Model) -> DataFrame:
    """``(page_id, host, declared, text_language, language, confidence)`` of every page.

    Pages without text, markup language or address lean on what they have;
    with nothing at all they get the most common language.  Without a model
    (no labelled text) languages are null.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    rows = pages.select(
        F.col("page_id").cast("long"), host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"),
        F.nullif(declared, F.lit("")).alias("declared"), visible_text(F.coalesce("html", F.lit(""))).cast("binary").alias("text"),
    )
    names, n = model.languages, len(model.languages)
    if not n:
        nothing = F.lit(None).cast("string")
        return rows.select("page_id", "host", "declared", nothing.alias("text_language"), nothing.alias("language"), F.lit(0.0).alias("confidence"))
    rows = keep(text_evidence(rows, model), "page-evidence")

    def summed(frame: DataFrame, *by: str, name: str) -> DataFrame:
        return keep(frame.groupBy(*by).agg(F.array(*[F.sum(F.col("shares")[i]) for i in range(n)]).alias(name)), "language-counts")

    counts = summed(rows, name="all").first()
    prior = F.array(*[F.lit((x + 1) / (sum(counts["all"]) + n)) for x in counts["all"]]) if counts["all"][0] is not None else F.array(*[F.lit(1 / n)] * n)
    for level in LEVELS:
        rows = rows.join(summed(rows, level, name=f"{level}_counts"), level)
        # The page itself is left out: its own text already counts.
        others = F.zip_with(f"{level}_counts", "shares", lambda a, b: F.greatest(a - b, F.lit(0.0)))
        total = F.aggregate(others, F.lit(0.0), lambda a, b: a + b) + STRENGTH
        rows = rows.withColumn("prior", F.zip_with(others, prior, lambda a, p: (a + STRENGTH * p) / total)).drop(f"{level}_counts")
        prior = F.col("prior")

    known = F.array(*[F.lit(x) for x in names])
    wrong = (1 - DECLARED_RIGHT) / max(1, n - 1)
    markup = F.transform(known, lambda x: F.when(~F.array_contains(known, F.col("declared")) | F.col("declared").isNull(), 0.0).when(x == F.col("declared"), F.lit(np.log(DECLARED_RIGHT).item())).otherwise(F.lit(np.log(wrong).item())))
    joined = F.zip_with(F.zip_with("likelihood", markup, lambda a, b: a + b), F.col("prior"), lambda a, p: a + F.log(p))
    rows = rows.withColumn("joined", joined)
    best = F.array_max("joined")
    confidence = 1 / F.aggregate("joined", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    pick = lambda values: F.element_at(known, F.array_position(values, F.array_max(values)).cast("int"))
    return rows.select("page_id", "host", "declared", pick(F.col("shares")).alias("text_language"), pick(F.col("joined")).alias("language"), confidence.alias("confidence"))
