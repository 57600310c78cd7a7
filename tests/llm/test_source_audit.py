"""The audit of sources against its statement in SQL."""

import os

import duckdb
import pytest

from pitchline.llm import source_audit


def _expected(path: str) -> list[tuple]:
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
        return sorted(con.sql(source_audit.AUDITED_SOURCES_SQL).fetchall())


@pytest.mark.parametrize("table", ["sf0001", "odd"])
def test_documents(spark, request, table):
    root = request.getfixturevalue(table)
    assert sorted(map(tuple, source_audit.audited_sources(spark, root).collect())) == _expected(os.path.join(root, "documents.parquet"))


def test_odd_rows(spark, tmp_path):
    # Made up: terms split over pieces, signs, capitals, nulls, a source without terms and a language without kept ones.
    rows = [(1, "The the, the. a-b", "en", "s"), (2, "THE b", "en", "t"), (3, "(the) É é b1b", "en", None), (4, None, "en", "u"), (5, "zz", "fr", "s"),
            (6, "zz \x1f", "fr", "t"), (7, "", None, None), (8, "b " * 50_000, "en", "s"), (9, "only,here only.here", "en", "t"), (10, "only;there", "en", "t")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, source string, doc string")
    docs.write.parquet(str(tmp_path / "docs"))
    got = sorted(map(tuple, source_audit.audit(docs).collect()))
    assert got == _expected(str(tmp_path / "docs" / "*.parquet")) and {r[3] for r in got if r[2] == "term"} <= {"the", "b"}
    assert source_audit.audit(docs.where("false")).count() == 0
