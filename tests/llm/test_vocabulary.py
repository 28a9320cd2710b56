"""Source audit, spelling variants and top-k search against plain versions, on small tables made up here."""

import math
import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from candlewick.llm import divergence, spelling, top_products

DOCS = "doc_id long, text string, lang string, source string, value long, term string"


def docs_of(spark, rows):
    """Rows of (text, lang, source) beside columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, *r, -1, "x") for i, r in enumerate(rows)], DOCS)


def test_source_divergence_matches_statement(spark):
    draw = random.Random(3)
    words = ["Apfel", "äpfel", "Äpfel", "the", "THE", "of", "12", "日本", "a-b", "ı", "x" * 300]
    rows = [
        (" ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randrange(40))), draw.choice(["en", "de", None]), draw.choice("abc"))
        for _ in range(80)
    ]
    rows += [(None, "en", None), ("", "xx", "a"), ("only one", "xx", "b"), ("?! \x00", None, "")] + [rows[0]] * 5
    docs = docs_of(spark, rows)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    expected = sorted(con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected
    assert {r[4] for r in expected if r[0] == "xx"} == {0}
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_tied_terms_fill_the_last_ranks_in_byte_order(spark):
    rows = [(" ".join("w" + chr(97 + i) for i in range(20)), "en", "a")] * 3 + [("other", "en", "b")] * 3
    found = divergence.source_divergence(docs_of(spark, rows), top=5).where("part = 'term' AND source = 'a'")
    assert [(r.item, r.rank) for r in found.orderBy("rank").collect()] == [("w" + chr(97 + i), i + 1) for i in range(5)]


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and (a[at + 1 :] == b[at:] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def slow_variants(words, ratio=10):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= 7 and n >= 2}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: (v[0][1] if v and -v[0][0] >= ratio * counts[w] else None) for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants_match_all_pairs(spark):
    draw = random.Random(4)
    # Made-up words over few letters, so that many are one edit apart; some around and beyond the longest usual length.
    words = ["".join(draw.choices("abcdé", k=draw.randrange(6, 9))) for _ in range(400)]
    for length in (62, 63, 64, 65, 126, 127, 128, 129, 3000):
        long = "".join(draw.choices("abc", k=length))
        at = draw.randrange(length)
        words += [long, long[:at] + long[at + 1 :], long[:at] + "z" + long[at + 1 :], "y" + long, long + "y"]
    words = [w for w in words for _ in range(2)]
    words += ["running"] * 2000 + ["runing"] * 50 + ["runnings"] * 150 + ["runnimgs"] * 15 + ["runnimgz"] * 1 + [None, ""]
    words += ["runnimg"] * 12 + ["ruhnimgs"] * 1 + ["rannimgs"] * 1
    table = spark.createDataFrame([(w, 0, "x") for w in words], "word string, n long, key string")
    found = spelling.spelling_variants(table)
    expected = slow_variants(words)
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(expected)
    assert ("runnimgs", "runnings", "running", 15, 2, 150) in expected
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_in_texts(spark):
    docs = docs_of(spark, [("L'Été, ÉTÉ x2y\n", "fr", "a"), (None, "fr", "a"), ("", "fr", "a")])
    assert sorted(r.word for r in spelling.words_in(docs).collect()) == ["l", "x", "y", "ÉtÉ", "Été"]


def test_top_products_match_all_pairs(spark):
    draw = random.Random(5)
    vectors = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(300)]
    vectors += [vectors[0]] * 40 + [[0.0] * 8, [], [1.0], [30_000.0] * 8, [-30_000.0] * 8]
    unusable = [None, [None] * 8, [math.nan] * 8, [math.inf], [1e30]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + unusable)] + [(None, vectors[1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score long")
    whole = {
        r.vec_id: [math.floor(256 * x) for x in r.embedding]
        for r in table.where("vec_id IS NOT NULL").collect() if r.vec_id < len(vectors)
    }
    expected = []
    for q in whole:
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:3], 1)]
    for block_rows in (10_000, 50):
        found = top_products.top_products(table, F.col("vec_id") % 5 == 0, k=3, block_rows=block_rows)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    few = top_products.top_products(table.where("vec_id < 3"), F.col("vec_id") == 0, k=5)
    assert [r["rank"] for r in few.collect()] == [1, 2]
    twice = table.where("vec_id = 0").unionByName(table.where("vec_id = 0"))
    assert top_products.top_products(twice, F.lit(True)).count() == 2
    assert top_products.top_products(table.limit(0), F.lit(True)).count() == 0
