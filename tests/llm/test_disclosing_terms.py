"""Words that give an entity away are marked wherever they stand."""

from __future__ import annotations

from strata.llm import personal_data


def test_disclosing_terms_are_marked_far_from_their_entity(spark):
    # Addresses and texts are made up for the test.
    filler = "the box at the door " * 20
    rows = [(i, f"write to Zanzibar at the z@b.co box {i}") for i in range(30)] + [(100 + i, filler) for i in range(50)]
    rows += [(200, f"é (ZANZIBAR), not Zanzibars {filler}zanzibar"), (201, f"the z@b.co box {filler}Zanzibar!")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id >= 200")
    texts = dict(rows)
    marked = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found.collect()}
    assert marked == {200: ["(ZANZIBAR),", "zanzibar"], 201: ["z@b.co", "Zanzibar!"]}
