"""Quality rules against a plain count of each measure, on rows made up for the tests."""

import re
from collections import Counter

import pytest

from pitchline.llm import quality_rules, tables

PROSE = " ".join(f"the {a}{b} is {b}{a} of {a}{a}{b}" for a in "bdfgklm" for b in ("ark", "ill"))
TEXTS = [None, "", " \n\t ", PROSE, PROSE + "\n" + PROSE, "word " * 5000, "a b c a b c a b", "x x x", "x x x x", "a\n\na\n a\n\x0b\nb", PROSE + " ###" * 40,
         PROSE.upper(), "é ü ö ß 🎈 | <b>", "\n".join(["one line of the menu"] * 40), "ab" * 100_000]


def _measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    windows = list(zip(words, words[1:], words[2:]))
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def _found(df) -> dict:
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in df.collect()}


def test_measures_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = quality_rules.judged(docs)
    assert _found(rows) == {i: _measures(t) for i, t in enumerate(TEXTS)}
    verdict = {r.doc_id: (r.base_failed, r.failed_rules) for r in rows.collect()}
    assert verdict[0] == verdict[1] == (True, []) and verdict[3] == (False, [])
    assert verdict[10][1] == ["symbols"] and "repeated_lines" in verdict[13][1] and verdict[13][0]
    assert quality_rules.judged(docs.where("false")).count() == 0


def test_documents_and_labels(spark, sf001):
    texts = {r.doc_id: r.text for r in tables.read(spark, sf001, "documents").collect()}
    rows = quality_rules.ruled_documents(spark, sf001).persist()
    assert _found(rows) == {i: _measures(t) for i, t in texts.items()}
    judged = rows.where("NOT base_failed").join(tables.read(spark, sf001, "labels"), "doc_id").collect()
    assert sum(r.kept == (r.quality == 1) for r in judged) >= 0.97 * len(judged)
    rows.unpersist()


@pytest.mark.parametrize("bounds, kept", [((0, 1), True), ((2, 3), False)])
def test_rules_are_a_table(spark, bounds, kept):
    docs = spark.createDataFrame([(1, PROSE)], "doc_id long, text string")
    assert quality_rules.judged(docs, (("mine", "n_stop_words", "n_words", *bounds),)).first().kept is kept
