"""Sound-alike matching over an ordered term list."""

from __future__ import annotations

import pytest

from conftest import write_tables
from textpulse.plans import terms

# Made up for the test: surnames that are textbook pairs of the code, one of them written three
# ways, an accent that is no letter here, entries without any letter, and a null.
ROWS = [
    (5, "Tymczak"),
    (9, "Rupert"),
    (10, None),
    (14, "Rubin"),
    (17, " robert"),
    (18, "42"),
    (23, "Tomasek"),
    (31, "\u00c9mile"),
    (32, "#ROBERT!"),
    (40, "Rupert"),
    (44, ""),
    (51, "Mila"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, term_list=ROWS[::-1])


def test_clusters_keep_list_order(spark, tables):
    clusters = {r["code"]: (r["members"], r["n_terms"]) for r in terms.phonetic_clusters(spark, tables).collect()}
    assert clusters == {
        "R163": ("Rupert/ robert/#ROBERT!/Rupert", 4),
        "T522": ("Tymczak/Tomasek", 2),
        "M400": ("\u00c9mile/Mila", 2),
        "R150": ("Rubin", 1),
        "": ("42/", 2),
    }


def test_links_point_to_the_earliest_sound_alike(spark, tables):
    links = {(r["first_id"], r["first_term"], r["term_id"]) for r in terms.phonetic_links(spark, tables).collect()}
    assert links == {(9, "Rupert", 17), (9, "Rupert", 32), (9, "Rupert", 40), (5, "Tymczak", 23), (31, "\u00c9mile", 51)}


def test_first_spellings_survive(spark, tables):
    kept = sorted(r["term_id"] for r in terms.phonetic_dedup(spark, tables).collect())
    assert kept == [5, 9, 14, 18, 31, 44]
    job = {r["code"]: r["survivor"] for r in terms.term_matching_job(spark, tables).collect()}
    assert job == {"R163": "Rupert", "T522": "Tymczak", "M400": "\u00c9mile", "R150": "Rubin", "": "42"}


def test_members_span_many_chunks_in_order(spark):
    from textpulse.operators.terms import sound_alike_clusters, term_codes

    rows = [(i, f"Hi{'i' * (i % 3)}") for i in range(0, 50)]
    folder = write_tables(spark, term_list=rows)
    coded = term_codes(spark.read.parquet(f"{folder}/term_list.parquet"))
    got = sound_alike_clusters(coded, chunk=7).first()
    assert got["members"] == "/".join(t for _, t in rows) and got["n_terms"] == 50
