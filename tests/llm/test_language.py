"""Language of pages: held-out accuracy, and what decides when text cannot."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sdkpulse.llm.language import fit, identify, visible_text


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")


@pytest.fixture(scope="module")
def model(documents):
    return fit(documents.where("doc_id % 2 = 0"))


def test_held_out_accuracy_by_text_alone(documents, model):
    pages = documents.where("doc_id % 2 = 1 and length(text) > 100").select(F.col("doc_id").alias("page_id"), F.lit(None).cast("string").alias("url"), F.col("text").alias("html"))
    found = identify(pages, model).join(documents.withColumnRenamed("doc_id", "page_id"), "page_id")
    right, total = found.agg(F.count_if(F.col("language") == F.col("lang")), F.count("*")).first()
    assert total > 300 and right / total > 0.97


def test_hosts_and_markup_decide_for_pages_without_text(spark, documents, model):
    german = [r["text"] for r in documents.where("lang = 'de' and length(text) > 300").limit(30).collect()]
    rows = [(i, "https://www.example.org/x", f"<p>{t}</p>", "x") for i, t in enumerate(german)]
    rows += [(100, "https://www.example.org/empty", "<p></p>", "x"), (101, "https://new.example.org/", None, None)]
    rows += [(102, None, '<html lang="fr-CA"><body></body>', "x"), (None, "no address", None, None)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, language string")
    got = {r["page_id"]: r for r in identify(df, model).collect()}
    assert len(got) == len(rows) and {got[i]["language"] for i in (*range(len(german)), 100, 101)} == {"de"}
    assert got[102]["declared"] == "fr" and 0 < got[102]["confidence"] <= 1
    assert identify(df.where("false"), model).count() == 0
    assert identify(df, fit(documents.where("false"))).where("language is null").count() == len(rows)


def test_visible_text(spark):
    html = "<a href='x'>one</a><script>var t = '</p>';</script><!-- <b> --><style>p{}</style>two"
    assert spark.range(1).select(visible_text(F.lit(html)).alias("t")).first()["t"].split() == ["one", "two"]


def test_rare_languages_are_known(spark):
    rows = [(i, "en", f"the house number {i} by the river") for i in range(3000)] + [(5000, "is", "húsið við ána"), (5001, "fo", "húsið við ánna")]
    model = fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"), 50)
    assert model.languages == ["en", "fo", "is"]
    page = spark.createDataFrame([(1, None, '<html lang="is">húsið við ána</html>')], "page_id long, url string, html string")
    assert identify(page, model).first()["language"] == "is"
