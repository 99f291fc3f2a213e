"""Every language of the labelled documents is learned, on texts made up for the test."""

from __future__ import annotations

from strata.llm import language_id


def test_rare_languages_and_long_texts_are_learned(spark):
    english, swedish, german = "the of and to in is that it ", "och att det som en är av för ", "der die und den von zu das mit "
    rows = [(i, english * 5, "en") for i in range(2000)] + [(5000 + i, swedish * 5, "sv") for i in range(2)] + [(6000, german * 1000, "de")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language_id.train(documents, 20)
    assert model.languages == ["de", "en", "sv"]
    found = language_id.predict(documents.where("doc_id >= 1999"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1999: "en", 5000: "sv", 5001: "sv", 6000: "de"}
