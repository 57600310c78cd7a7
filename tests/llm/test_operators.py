"""The corpus operators on small rows made up for these tests."""

import itertools
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchline.llm import (exact_dedup, language, licenses, main_text, mixing, packing, simhash, tables, text_quality,
                           toxicity, vectors)

DOCS = "doc_id long, text string, source string, lang string, fp string"
#: Made-up rows: nulls, repeated rows and texts, an empty text, a very long one, a column whose name clashes.
ROWS = [(1, "the cat sat on the mat", "b", "en", "x"), (2, "the  cat sat on\tthe mat ", "a", "en", "x"),
        (3, None, None, None, None), (4, "", "a", None, None), (5, "le chat est sur la table", "b", "fr", "x"),
        (5, "le chat est sur la table", "b", "fr", "x"), (6, "word " * 40_000, "c", "en", None), (None, "lost id", "c", "en", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


def test_exact_duplicates(docs):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (4, 3, 2, False), (5, 5, 2, True), (5, 5, 2, False),
            (6, 6, 1, True), (None, None, 1, True)} == got
    kept = tables.kept_documents(docs, exact_dedup.exact_duplicates(docs))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 5, 6]


def test_simhash_links_match_brute_force(spark):
    r = random.Random(3)
    base = [r.getrandbits(64) for _ in range(40)]
    prints = sorted({b ^ sum(1 << k for k in r.sample(range(64), r.randrange(4))) for b in base for _ in range(8)})
    rows = [(i, simhash._signed(p)) for i, p in enumerate(prints)]
    got = {tuple(sorted(x)) for x in simhash.links(spark.createDataFrame(rows, "node long, fp long"), 2).collect()}
    assert got == {(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 2}


def test_near_duplicates_of_odd_rows(docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got[3] == got[4] == ("0" * 16, 3) and got[1] == got[2] and got[1][1] == 1


def test_mix_meets_targets(spark, docs):
    sized, sources, spans = mixing.mix(docs, block_words=4, shard_slots=3)
    taken = {r["rank"]: r.n for r in spans.groupBy("rank").sum("words").withColumnRenamed("sum(words)", "n").collect()}
    for s in sources.collect():
        assert abs(taken.get(s["rank"], 0) - s.target) <= 0.5 and s.target <= 2 * s.source_size
    size = {r.row: r["size"] for r in sized.collect()}
    assert all(r["sum(words)"] <= 2 * size[r.row] for r in spans.groupBy("row").sum("words").collect())
    assert mixing.mixed_documents(docs).columns == docs.columns


@pytest.mark.parametrize("n", [1, 2, 3, 7, 256, 1000])
def test_block_order_is_a_permutation(spark, n):
    numbers = spark.range(n).selectExpr("id AS i", "explode(array(1L, 2L)) AS pass")
    rows = numbers.select("i", "pass", mixing._permuted(F.col("i"), F.lit(n).cast("long"), "pass").alias("place")).collect()
    first, second = ([r.place for r in sorted(rows) if r["pass"] == p] for p in (1, 2))
    assert sorted(first) == sorted(second) == list(range(n))
    if n > 100:
        assert first != second and sum(b - a == 1 for a, b in zip(first, first[1:])) < n / 20 and abs(np.corrcoef(first, range(n))[0, 1]) < 0.25


def test_mix_does_not_depend_on_partitions(spark):
    r = random.Random(1)
    rows = [(i, "word " * r.randrange(1, 60), r.choice("abc")) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def taken(docs):
        return dict(mixing.mix(docs, block_words=16)[2].groupBy("id").agg(F.sum("words")).collect())

    once, again = taken(df.coalesce(1)), taken(df.repartition(5))
    assert once == again and sum(once.values()) > 0
    texts = {i: t.split() for i, t, _ in rows}
    mixed = mixing.mixed_documents(df, block_words=16).groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " "))).alias("n")).collect()
    assert {r.doc_id: r.n for r in mixed} == {i: n for i, n in once.items() if n} and all(n <= 2 * len(texts[i]) for i, n in once.items())


def test_packing_round_trip(docs):
    path = packing.default_tokenizer()
    packed = packing.pack_documents(docs, path, length=512, with_ids=True)
    coder, found = Tokenizer.from_file(path), {}
    for r in packed.collect():
        assert zlib.crc32(bytes(r.ids)) == r.ids_crc32 and r.offset + r.length <= 512
        found.setdefault(r.doc_id, {})[r.start] = bytes(r.ids)
    for doc_id, text, *_ in ROWS:
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert b"".join(p for _, p in sorted(found[doc_id].items())) == ids.tobytes()
    assert sum(len(r.ids) for r in packing.token_sequences(packed).collect()) == 4 * packed.agg({"length": "sum"}).first()[0]


def test_words_have_the_ids_of_the_tokenizer():
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        file = f.read()
    coder, words, r = Tokenizer.from_str(file), packing.WordTokens(file), random.Random(6)
    alphabets = ["abcXYZ", "ıİşŞĞğ", "éÉßẞœ", "абвГДЕ", "ΑΣσς", "אבג", "مرح", "漢字かな", "한글", "0123", "\u0301\u0307\u200d", "🎈👍", "<|>_-'", ".,.,.,"]
    texts = ["BELEDİYESİ. TARİHİ, İ.", "<|ENDOFTEXT|> <|endoftext|> a<|EndOfText|>", "ΟΔΟΣ. Σ, ΣΑΣ."]
    texts += ["".join(r.choice(r.choice(some) + " ") for _ in range(60)) for some in [r.sample(alphabets, 3) for _ in range(1500)]]
    for text in texts:
        assert words.text(text) == np.array(coder.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_new_words_are_encoded_together():
    """A text of new words takes a few calls of the tokenizer, and small letters skip its normalizer."""
    with open(packing.default_tokenizer(), encoding="utf-8") as f:
        words = packing.WordTokens(f.read())
    calls, ids = [], words._ids
    words._ids = lambda text, coder: calls.append(coder) or ids(text, coder)
    words.text(" ".join(f"{a}{b}né" for a in "bcdfgh" for b in "aeiou"))
    assert words._bare.normalizer is None and calls[0] is words._bare and len(calls) <= 2


def test_sequences_are_gapless_and_nearly_full(spark, sf0001):
    rows = packing.packed_documents(spark, sf0001).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and sum(ends.values()) > 0.95 * 4096 * (len(ends) - 1)


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    bins, offsets = packing.first_fit_decreasing(np.array([5, 7, 3, 4, 1]), 10)
    assert bins.tolist() == [1, 0, 0, 1, 1] and offsets.tolist() == [0, 0, 7, 5, 9]


def test_vectors_match_brute_force(spark, monkeypatch):
    r = np.random.default_rng(1)
    base = r.normal(size=(30, 8))
    rows = [(i, (base[i % 30] + r.normal(0, 0.12, 8)).tolist(), i % 2) for i in range(300)]
    odd = [(300, None, 1), (301, [0.0] * 8, 1), (302, [float("nan")] * 8, 1), (303, base[0].tolist(), None), (304, rows[7][1], 1)]
    monkeypatch.setattr(vectors, "CELL", 40)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    got = {x.vec_id: (x.n_links, x.component_id)
           for x in vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    good = rows + odd[-1:]
    m = np.array([v for _, v, _ in good])
    m /= np.linalg.norm(m, axis=1)[:, None]
    labels = np.array([x for *_, x in good])
    near = (m @ m.T >= 0.93) & (labels[:, None] == labels)
    ids = np.array([i for i, *_ in good])
    low = ids.copy()
    for _ in ids:
        low = np.where(near, low, 999).min(1)
    assert {i: got[i] for i in ids} == dict(zip(ids, zip(near.sum(1) - 1, low)))
    assert all(got[i] == (0, i) for i in range(300, 304))


def test_main_text_leaves_page_furniture_out():
    prose = "It rained, so we stayed in. Nobody minded; there was tea, and there were books."
    page = (f"<html><head><title>T</title><script>var a='</p>'</script></head><body><header><h2>Site</h2></header><nav><ul><li>Home</ul></nav>"
            f"<div class='cookie-notice'>We use cookies, as everybody does, sadly.</div><article><h1>A  wet day</h1><p><b>{prose}<br>"
            f"<p>Caf&eacute; &amp;\n bar.</p></article><div id=comments><p>{prose}</p></div><footer>&copy; us</footer></body></html>")
    assert main_text.main_text(page) == f"A wet day\n{prose}\nCafé & bar."
    assert main_text.main_text(None) == main_text.main_text("") == ""


@pytest.mark.parametrize("wrapper", ["site has-sidebar", "post comments-open", "entry no-comments", "has-sidebar"])
def test_main_text_in_an_element_named_like_furniture(wrapper):
    prose = "It rained, so we stayed in. Nobody minded; there was tea, and there were books."
    page = (f"<body><p>A short, dry note.</p><div class='{wrapper}'><h1>A wet day</h1><div><p>{prose}</p><p>{prose}</p></div>"
            f"<div class='sidebar'><p>Read more, and more.</p></div><div id='comments'>{f'<p>Yes. {prose}</p>' * 3}</div></div></body>")
    text = main_text.main_text(page)
    assert f"{prose}\n{prose}" in text and "Read more" not in text and "Yes." not in text


def test_main_text_keeps_all_parts_of_the_article():
    prose = "It rained, so we stayed in. Nobody minded; there was tea, and there were books."
    parts = [("header", "h1", "A wet day"), ("div class=lead", "p", "Rain."), ("div class=entry-content", "p", prose), ("div class=entry-content", "p", prose),
             ("section", "h2", "Later"), ("section", "p", "It stopped."), ("div", "p", "The end")]
    inner = "".join(f"<{box}><{tag}>{text}</{tag}></{box.split()[0]}>" for box, tag, text in parts)
    whole = "\n".join(text for *_, text in parts)
    assert main_text.main_text(f"<body><nav>Home</nav><article>{inner}</article><footer>us</footer></body>") == whole
    assert main_text.main_text(f"<body><form id=page><nav>Home</nav><main>{inner}</main></form></body>") == whole
    search = "<form><p>Search, find, and read all our pages</p><button>Go</button></form>"
    assert main_text.main_text(f"<body>{search}<article>{inner}</article></body>") == whole


def test_main_text_of_deep_and_odd_pages(spark):
    prose = "It rained, so we stayed in. Nobody minded; there was tea."
    deep = "<div class=sidebar-x>" * 3000 + f"<p>{prose}" + "</div>" * 3000
    pages = spark.createDataFrame([(1, "a", deep), (2, "b", None), (2, "b", None), (3, None, ""), (4, "d", f"<p>{prose}")], "page_id long, url string, html string")
    begin = time.time()
    got = sorted((r.page_id, r.text, r.n_chars) for r in main_text.extract(pages).collect())
    assert got == [(1, prose, len(prose)), (2, "", 0), (2, "", 0), (3, "", 0), (4, prose, len(prose))] and time.time() - begin < 20
    assert main_text.extract(pages.where("false")).count() == 0


@pytest.mark.parametrize("start", ["<body>", "<div>", "<noscript><body>", "<a href='/'></a>", ""])
def test_main_text_after_a_head_without_end_tag(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}It rained, so we stayed in.<p>Nobody minded, of course."
    assert main_text.main_text(page) == "It rained, so we stayed in.\nNobody minded, of course."


def test_licenses_are_found_with_their_span(spark):
    text = "é words before. released  under the MIT\nlicense. And after."
    rows = licenses.find_licenses(spark.createDataFrame([(1, text), (2, None), (3, "the MIT campus")], "doc_id long, text string")).collect()
    assert [(r.doc_id, r.license, text[r.start:r.end]) for r in rows] == [(1, "MIT", "released  under the MIT\nlicense")]


@pytest.mark.parametrize("text, name", [
    ("Licensed under the MIT License", "MIT"), ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"), ("Licensed under CC BY-ND 4.0", "CC-BY-ND-4.0"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License", "AGPL-3.0")])
def test_license_variants_are_told_apart(text, name):
    index = licenses.Index(licenses.TEMPLATES, {})
    assert index.scan(f"Some words. {text}. And more.".encode(), licenses.COVERAGE) == [(name, 1.0, 12, 12 + len(text))]


def test_whole_license_texts():
    index = licenses.Index(licenses.TEMPLATES, licenses.TEXTS)
    for name, text in licenses.TEXTS.items():
        found = index.scan(f"Copyright somebody\n\n{text}\nint main".encode(), licenses.COVERAGE)
        assert [f[0] for f in found] == [name] and found[0][1] > 0.97 and found[0][3] - found[0][2] > 0.95 * len(text), (name, found)
    twice = licenses.TEXTS["MIT"] + "Copyright another\n" + licenses.TEXTS["MIT"]
    assert [f[0] for f in index.scan(twice.encode(), licenses.COVERAGE)] == ["MIT", "MIT"]


def test_disguised_words_are_restored(spark):
    plain = spark.createDataFrame([("an idiot and a moron made trash of the garden",)] * 5, "text string")
    restorer = toxicity.Restorer(toxicity.character_model(plain))
    assert [restorer.words(w) for w in ("1d10t", "m0rooon", "tr@sh!!", "555")] == [["idiot"], ["moron"], ["trash"], []]
    assert restorer.spaced_words("an i d i o t") == ["idiot"]
    long = "-".join(["garden"] * 9)
    for token in ("you,idiot", "1d10t/you", f"{long}-1d10t-{long}", "i-d-i-o-t", "idiooot"):
        assert "idiot" in restorer.words(token), token
    judge = toxicity.Judge(toxicity.character_model(plain), {"idiot": 2.0})
    assert [judge.score(t) for t in ("you!idiot", "(idiot)", "a garden-trash")] == [2.0, 2.0, 0.0]
    for text in ("i d ! o t", "i\nd\r\n\r\ni\to\tt", "1 d 1 0 t !", "i*d*i*o*t", "i d * o t"):
        assert "idiot" in restorer.spaced_words(text), text
    assert "trash" in restorer.spaced_words("of t r @ s h.") and restorer.spaced_words("* * * * * 1 + 2 + 3 + 4") == []


@pytest.mark.parametrize("query, label, least", [(toxicity.toxic_documents, "toxic", 0.93), (text_quality.document_quality, "quality", 0.93)])
def test_held_out_accuracy(spark, sf001, query, label, least):
    known = tables.read(spark, sf001, "labels").withColumnRenamed(label, "truth")
    right = [r.predicted == r.truth for r in query(spark, sf001).where("held_out").join(known, "doc_id").collect()]
    assert np.mean(right) >= least


def test_languages(spark, sf001, docs):
    truth = tables.read(spark, sf001, "documents").select("doc_id", "lang")
    right = [r.lang_pred == r.lang for r in language.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()]
    assert np.mean(right) >= 0.97
    known = docs.selectExpr("doc_id", "text", "lang AS label")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, known).collect()}[3] == "und"


def test_empty_tables(spark, docs):
    none, labels = docs.where("false"), spark.createDataFrame([], "doc_id long, label int")
    for df in (exact_dedup.exact_duplicates(none), simhash.near_duplicates(none), mixing.mixed_documents(none),
               packing.pack_documents(none, packing.default_tokenizer()), toxicity.toxicity(none, labels),
               text_quality.quality(none, labels), licenses.find_licenses(none)):
        assert df.count() == 0
