"""Text operators against brute force, exact round trips and held-out accuracy, on small tables made up here."""

import hashlib
import os
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from candlewick.llm import (
    components,
    digests,
    language,
    mixing,
    packing,
    passages,
    pseudo_likelihood,
    quality,
    simhash,
    surrogates,
    token_files,
)
from candlewick.llm.tokens import Encoder, read_tokenizer
from candlewick.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, digest string, size long, hash long"
ENGLISH = "the of and to in that it was for with this from have are which their would there been said".split()
GERMAN = "der die und das nicht ist mit auch sich eine werden über nach können zwischen durch möchte".split()


def prose(seed, n, words=ENGLISH):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(10**6)) * (draw.random() < 0.4) for _ in range(n))


def table(spark, texts, first=0, **columns):
    """Rows with clashing extra columns; made-up texts."""
    rows = [
        (first + i, t, columns.get("lang", [None] * len(texts))[i], columns.get("source", ["a"] * len(texts))[i], "x", -1, -1)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(5, 30_000)
    return [None, "", " \n\t ", "one", "Same text here", "Same text here", "Same text here ", long, long, "é" * 50 + "\x00 ¿", "🙂 " * 80]


OPERATORS = {
    "quality": quality.judge,
    "copies": lambda d: digests.mark_copies(d, digests.new_index(d.sparkSession)),
    "near": simhash.near_duplicates,
    "private": lambda d: surrogates.replace_entities(d, b"k"),
    "language": lambda d: language.language_spans(d, language.learn_languages(d)),
    "likelihood": lambda d: pseudo_likelihood.score(d, pseudo_likelihood.fit(d, rounds=1)),
    "mix": mixing.mix_sources,
    "pack": lambda d: packing.pack(d, read_tokenizer("word_bpe_49k.json")),
    "files": lambda d: token_files.read_documents(
        token_files.write_token_files(d, read_tokenizer("byte_bpe_50k.json"), scratch_path(d.sparkSession, "t"))
    ),
    "passages": passages.repeated_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd_texts, name):
    operator = OPERATORS[name]
    docs = table(spark, odd_texts, source=["a", None] * 5 + ["b"], lang=["en", None] * 5 + ["en"])
    docs = docs.unionByName(docs.where("doc_id = 4")).unionByName(docs.where("doc_id = 5").selectExpr("null AS doc_id", *docs.columns[1:]))
    rows = operator(docs).collect()
    if name == "passages":
        assert {r.doc_id for r in rows} == {7, 8}
    else:
        assert Counter({r.doc_id for r in rows}) == Counter({r.doc_id for r in docs.collect()})
    assert operator(docs.limit(0)).count() == 0


def test_exact_copies_match_statement_and_survive_a_repeat(spark):
    docs = table(spark, ["a", "b", "a", None, "", "c", "a"])
    index = digests.new_index(spark)
    first = sorted(digests.mark_copies(docs, index).collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [(r.doc_id, r.text) for r in docs.collect()])
    assert [tuple(r) for r in first] == sorted(con.execute(digests.EXACT_COPIES_SQL).fetchall())
    assert sorted(digests.mark_copies(docs, index).collect()) == first
    later = {r.doc_id: r for r in digests.mark_copies(table(spark, ["a", "new"], first=100), index).collect()}
    assert (later[100].keep_id, later[100].kept, later[101].kept) == (6, False, True)
    assert later[101].text_sha256 == hashlib.sha256(b"new").hexdigest()


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(pairs, nodes):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_near_duplicates_match_brute_force(spark):
    draw, texts = random.Random(1), []
    for i in range(60):
        words = prose(i, 200).split()
        texts.append(" ".join(words))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(len(words))] = "Changed"
            texts.append(" ".join(words))
    found = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    assert all(found[i].fingerprint % (1 << 64) == p for i, p in enumerate(prints))
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= 4]
    assert {i: r.component_id for i, r in found.items()} == groups_of(pairs, range(len(texts)))


@pytest.mark.parametrize("crowd", [20_000, 40])
def test_links_of_a_dense_group_connect_it(spark, monkeypatch, crowd):
    """A walk through fingerprints a few bits apart, beside random ones, also with cells cut into parts."""
    monkeypatch.setattr(simhash, "CROWDED", crowd)
    monkeypatch.setattr(simhash, "SAMPLED", 1)
    draw, at = random.Random(2), 12345
    prints = {draw.getrandbits(64) for _ in range(300)}
    for _ in range(500):
        at ^= 1 << draw.randrange(24) | 1 << draw.randrange(24)
        prints.add(at)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    got = groups_of([(r.node, r.other) for r in links.collect()], signed)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert got == groups_of(near, signed)


def test_components_of_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(1, i) for i in range(40, 60)] + [(130, 1), (7, 8), (None, 3)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert got == {n: 1 for n in [1, *range(40, 60), *range(100, 131)]} | {7: 7, 8: 7}


def test_quality_measures_and_verdicts(spark):
    good = prose(1, 120)
    texts = [good, good.replace(" ", "### "), "word " * 80, "a b c d a b c", "x y\n\nx y\n \n \n# |"]
    rows = {r.doc_id: r for r in quality.judge(table(spark, texts)).collect()}
    assert [rows[i].kept for i in range(5)] == [True, False, False, False, False]
    assert (rows[2].n_repeat_words, rows[2].base_failed) == (80, True)
    assert rows[3].n_repeat_words == 6
    assert (rows[4].n_dup_lines, rows[4].n_symbols, rows[4].word_chars) == (1, 2, 6)


def test_surrogates_keep_format_and_distinctness():
    """All entities below are made up for the test."""
    key = b"secret"
    cards = [surrogates.surrogate("card", f"4{i:014d}"[:15] + str(i % 10), key) for i in range(300)]
    assert len(set(cards)) == 300 and all(c.startswith("4") for c in cards)
    valid = surrogates.surrogate("card", "4111 1111 1111 1111", key).replace(" ", "")
    assert surrogates._check_digit(valid[:-1]) == int(valid[-1])
    ips = {surrogates.surrogate("ip", f"10.0.{i}.{j}", key) for i in range(20) for j in range(20)}
    assert len(ips) == 400
    text, found = surrogates.hide("Write to ann.lee@mail.example.com or +1 (017) 555-7713, says Mary Stone. MARY", key)
    again, _ = surrogates.hide("ann.lee@mail.example.com", key)
    assert found == {"email": 1, "phone": 1, "name": 1} and again in text and "555-7713" not in text
    given = text.split("says ")[1].split()[0]
    assert given in surrogates.GIVEN_NAMES[1] and given != "Mary"
    assert surrogates.hide("Nothing private in 1999 or 3.14 here", key) == ("Nothing private in 1999 or 3.14 here", {})


def test_language_of_unseen_and_mixed_texts(spark):
    texts = [prose(i, 60, ENGLISH if i % 2 else GERMAN) for i in range(80)]
    langs = ["en" if i % 2 else "de" for i in range(80)]
    model = language.learn_languages(table(spark, texts[:40], lang=langs[:40]))
    mixed = " ".join(ENGLISH + GERMAN)
    rows = {r.doc_id: r for r in language.language_spans(table(spark, [*texts[40:], mixed, "12 34", None]), model).collect()}
    assert np.mean([rows[i].lang_pred == langs[i] for i in range(40)]) > 0.95
    assert [(s.lang, s.first_word) for s in rows[40].spans] == [("en", 0), ("de", len(ENGLISH))]
    assert rows[41].lang_pred == rows[42].lang_pred == "und"


def test_trained_network_beats_word_frequencies(spark):
    draw, texts = random.Random(3), []
    for _ in range(300):  # each word fixes the next one, so neighbours tell a lot
        at = draw.randrange(40)
        texts.append(" ".join(f"w{(at + k) % 40}" for k in range(100)))
    docs = table(spark, texts)
    rows = pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs, rounds=4, every=1)).collect()  # so few words are all needed
    assert sum(r.log_likelihood for r in rows) / sum(r.n_words for r in rows) > -np.log(40) + 0.5


def test_mix_meets_targets(spark):
    sources = [None, "a", "b", "c", "d"]
    texts = [prose(i, 1 + i % 50) for i in range(1500)]
    docs = table(spark, texts, source=[sources[min(i % 7, 4)] for i in range(1500)])
    rows = {r.doc_id: r for r in mixing.mix_sources(docs).collect()}
    assert rows == {r.doc_id: r for r in mixing.mix_sources(docs.repartition(5)).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", [(r.doc_id, r.text, r.source) for r in docs.collect()])
    for source, target in con.execute(mixing.MIX_TARGETS_SQL).fetchall():
        own = [rows[r.doc_id] for r in docs.collect() if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 25
        assert all(r.taken in (0, r.size, 2 * r.size) for r in own)


def test_tokens_packed_and_stored_are_the_tokenizer_s(spark, odd_texts):
    texts = [*odd_texts, "a  b\n c  d　 e's <|endoftext|>", "x<|startoftext|>y <|endoftext|>  z<|startoftext|>", *(prose(i, 10 + 97 * i) for i in range(40))]
    docs = table(spark, texts)
    for name, end in (("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 2)):
        tokenizer = Tokenizer.from_str(read_tokenizer(name))
        ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for t in texts]
        if end == 1:
            pieces = packing.pack(docs, read_tokenizer(name), with_ids=True).collect()
            for p in pieces:
                part = ids[p.doc_id][p.start : p.start + p.length]
                assert (p.ids, p.ids_crc32, p.doc_tokens) == (part.tolist(), zlib.crc32(part), len(ids[p.doc_id]))
            fill = Counter()
            for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
                assert p.offset == fill[p.sequence_id]
                fill[p.sequence_id] += p.length
            total = sum(map(len, ids))
            assert sum(fill.values()) == total and max(fill.values()) <= 2048 and len(fill) <= -(-total // 2048) + 1
        else:
            files = token_files.write_token_files(docs, read_tokenizer(name), scratch_path(spark, "tokens"))
            stored = {r.doc_id: r for r in token_files.read_documents(files).collect()}
            start = 0
            for i, own in enumerate(ids):
                assert (stored[i].start, stored[i].n_tokens, stored[i].ids_crc32) == (start, len(own), zlib.crc32(own))
                start += len(own)
            first = files.orderBy("part").first()
            sequence, mask = token_files.read_sequence(token_files.open_sequences(first.file), 0)
            real = int(mask.sum())
            assert sequence[:real].tolist() == np.concatenate(ids)[:real].tolist()


def test_repeated_passages_link_their_documents(spark):
    shared, near = prose(900, 60), prose(901, 120).split()
    changed = [w if i % 40 else "other" for i, w in enumerate(near)]
    texts = [prose(i, 150) for i in range(30)]
    for i in (3, 9, 20):
        texts[i] = f"{prose(100 + i, 70)} {shared} {prose(200 + i, 90)}"
    texts[11], texts[12] = " ".join([prose(301, 40), *near]), " ".join([*changed, prose(302, 80)])
    texts[25] = texts[26] = " ".join(shared.split()[:40])  # too short to count
    rows = {r.doc_id: r for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert {i: r.class_id for i, r in rows.items()} == {3: 3, 9: 3, 20: 3, 11: 11, 12: 11}
    assert (rows[9].first_word, rows[9].n_words) == (70, 60)


def test_passages_behind_a_common_line_are_found(spark):
    line, one, other = prose(1, 40), prose(2, 30), prose(3, 30)
    texts = [f"{prose(10 + i, 60)} {line} {prose(500 + i, 60)}" for i in range(60)]
    for first, second, passage in ((20, 41, one), (33, 58, other)):
        for i in (first, second):
            texts[i] = f"{prose(10 + i, 60)} {line} {passage} {prose(500 + i, 60)}"
    rows = {r.doc_id: r.class_id for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert {i: rows[i] for i in (20, 41, 33, 58)} == {20: 20, 41: 20, 33: 33, 58: 33}


def test_signatures_no_other_text_can_have_are_left_out():
    """Two texts with a passage in common: all their common signatures stay, most others go."""
    width, passage = 46, prose(1, 70)
    one, other = (passages.tokens_of(f"{prose(i, 200)} {passage} {prose(i + 1, 200)}".encode()) for i in (10, 20))
    windows = [np.unique(passages.smallest_tokens(t, width, passages.SIDE)) for t in (one, other)]
    everything = [set(passages.signatures(t, w, width)[0].tolist()) for t, w in zip((one, other), windows)]
    known = np.intersect1d(*windows)
    some = [set(passages.signatures(t, known, width)[0].tolist()) for t in (one, other)]
    assert some[0] & some[1] == everything[0] & everything[1]
    low, base, expected = passages.smallest_tokens(one, width).T.tolist(), int(passages.BASE), set()
    for place in low:
        hits = [place[function] in set(known.tolist()) for function in range(passages.SIDE)]
        for number, (a, b, c) in enumerate(passages.THREES):
            if any(hits) and all(hits[function] for function in (a, b, c) if function < passages.SIDE):
                expected.add((((place[a] * base + place[b]) * base + place[c]) * base + number) % (1 << 64))
    assert {key % (1 << 64) for key in some[0]} == expected


def test_texts_with_many_common_signatures_are_one_group(spark):
    rows = [(key, doc, key, key + 1) for key in range(300) for doc in ((1, 2) if key % 2 else (1, 2, 3))] + [(900, 4, 0, 0)]
    found = spark.createDataFrame(rows, "key long, doc_id long, first long, last long")
    groups = passages._groups(found).collect()
    assert sorted((r.doc_id, r.first, r["last"]) for r in groups) == [(1, 0, 299), (1, 1, 300), (2, 0, 299), (2, 1, 300), (3, 0, 299)]


def test_near_copies_behind_unlike_versions_are_found(spark):
    """Many edited versions of one text; the last of each set are near copies of each other only."""
    texts = []
    for group in range(12):
        base = prose(700 + group, 60).split()
        for version in range(22):
            changed = {12 + version % 13, 36 + version * 5 % 12} if version < 20 else {30} if version == 20 else set()
            texts.append(" ".join(f"v{version}" if i in changed else w for i, w in enumerate(base)))
    rows = {r.doc_id: r.class_id for r in passages.repeated_passages(table(spark, texts)).collect()}
    width = passages.PASSAGE_WORDS - passages.SHINGLE + 1
    pairs = [
        (i, j)
        for i, a in enumerate(texts)
        for j, b in enumerate(texts[:i])
        if i // 22 == j // 22 and passages.shared_passage(a.encode(), b.encode(), width, passages.SIMILARITY)
    ]
    assert {(22 * g + 21, 22 * g + 20) for g in range(12)} <= set(pairs)
    low = groups_of(pairs, range(len(texts)))
    assert rows == {i: low[i] for i in {n for pair in pairs for n in pair}}


def test_few_distinct_words_are_noticed_at_every_length():
    """A made-up page of 300 words in random order."""
    words = random.Random(4).choices(prose(8, 300).split(), k=20_000)
    broken = quality.RULES["few_distinct_words"]
    assert all(broken(quality.Page(" ".join(words[:n]).encode())) for n in (4999, 5000, 5001, 20_000))
    assert not broken(quality.Page(" ".join(f"w{i % 4000}" for i in range(40_000)).encode()))


def test_words_at_every_place_are_learned(spark):
    """Texts that repeat the same eight words, so a place left out is a word never predicted."""
    docs = table(spark, [" ".join(f"w{i % 8}" for i in range(160))] * 1000)
    row = pseudo_likelihood.score(docs, pseudo_likelihood.fit(docs)).first()
    assert row.mean_log_likelihood > -np.log(8)


def test_training_follows_the_slope_of_the_likelihood():
    """One step against the same step worked out word by word."""
    draw = np.random.default_rng(5)
    target, around = draw.integers(pseudo_likelihood.VOCABULARY, size=40) // 7, draw.integers(pseudo_likelihood.EDGE + 1, size=(40, 4))
    weights = [w.astype(np.float64) for w in pseudo_likelihood.first_weights()]
    slopes = [np.zeros_like(w) for w in weights]
    for word, near in zip(target, around):
        group, place = divmod(word, pseudo_likelihood.GROUPS)
        hidden = np.tanh((weights[0][near] * weights[1]).sum(axis=0))
        chances = [np.exp(hidden @ weights[2] + weights[4]), np.exp(hidden @ weights[3][group] + weights[5][group])]
        first, second = (c / c.sum() - (np.arange(len(c)) == at) for c, at in zip(chances, (group, place)))
        back = (weights[2] @ first + weights[3][group] @ second) * (1 - hidden**2)
        for side, other in enumerate(near):
            slopes[0][other] += back * weights[1][side]
            slopes[1][side] += back * weights[0][other]
        for at, more in ((2, np.outer(hidden, first)), (4, first)):
            slopes[at] += more
        slopes[3][group] += np.outer(hidden, second)
        slopes[5][group] += second
    expected = [w - 0.05 * s / 40 / np.sqrt(1 + (s / 40) ** 2) for w, s in zip(weights, slopes)]
    found = pseudo_likelihood.first_weights()
    pseudo_likelihood.train(found, target, around, [np.ones_like(w) for w in found])
    for one, other in zip(found, expected):
        np.testing.assert_allclose(one, other, atol=1e-6)


def test_plain_words_are_encoded_by_the_model_alone():
    """Every Latin letter and sign around a word; only words with other characters need the whole tokenizer."""
    definition = read_tokenizer("word_bpe_49k.json")
    encoder, tokenizer = Encoder(definition), Tokenizer.from_str(definition)
    assert encoder._learn_plain(["Über,", "naïve", "it's", "x1", "(a)", "..."]) == ["it's", "x1", "(a)"]
    signs = [chr(i) for i in range(1, 0x180)]
    texts = [*(f"{c}Ab{c} \n b{c}.{c}" for c in signs), "".join(signs), "e\u0301 \u0301e", "a\x1cb \x1d c"]
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for t in texts]
    assert encoder.encode([t.encode() for t in texts], 1) == ids


def test_quick_test_lets_every_entity_pass():
    """All entities below are made up for the test."""
    for text in ("The server is 8.8.8.8", "key " + "a1b2c3d4" * 4, "key " + "ABCDEFAB" * 4, "a@b.org", "Dr. Stone", "Mary Stone"):
        assert surrogates.ENTITY.search(text) and surrogates.hide(text, b"k")[0] != text


def test_all_mentions_of_a_name_get_its_surrogate():
    """All names below are made up for the test."""
    cases = {
        "Mary Stone came. Stone's car was red, said Mary.": (3, ["Mary", "Stone"]),
        "John Fitzgerald Kennedy, then Kennedy": (2, ["John", "Fitzgerald", "Kennedy"]),
        "Mary O'Brien and Dr. Smith-Jones; later O'Brien, Jones": (4, ["Mary", "Brien", "Smith", "Jones"]),
        "Peter F. van der Berg met Berg": (2, ["Peter", "F.", "Berg"]),
    }
    for text, (count, parts) in cases.items():
        hidden, found = surrogates.hide(text, b"k")
        assert found == {"name": count} and not any(part in hidden for part in parts)
    first, again = surrogates.hide("Mary Stone. Stone", b"k")[0].split(". ")
    assert first.split()[1] == again


def test_tokenizer_folder_is_a_parameter():
    assert read_tokenizer("word_bpe_49k.json", os.environ["TOKENIZER_DIR"]).startswith("{")


def test_runs_of_words_hash_alike_only_when_equal():
    words = [w.encode() for w in random.Random(5).choices(["a", "b", "ab"], k=400)]
    for length in (1, 5, 50, 400, 401):
        runs = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        hashes = passages.run_hashes(passages.word_hashes(words), length).tolist()
        assert len(hashes) == len(runs)
        assert len(set(zip(runs, hashes))) == len(set(runs)) == len(set(hashes))


def test_more_languages_than_a_byte_holds(spark):
    """150 made-up languages, each with a word of its own."""
    own = ["".join(chr(97 + (i // 26**p) % 26) * 3 for p in range(2)) for i in range(150)]
    texts = [" ".join([w] * 30) for w in own]
    docs = table(spark, texts, lang=[f"l{i:03}" for i in range(150)])
    found = language.language_spans(docs, language.learn_languages(docs))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {i: f"l{i:03}" for i in range(150)}


def tree_windows(hashes, width, left=0):
    """The smallest of every ``width`` hashes in a row, told from a Cartesian tree built node by node."""
    if len(hashes) < width:
        return {}
    at = min(range(len(hashes)), key=hashes.__getitem__)
    own = {left + start: hashes[at] for start in range(max(0, at - width + 1), min(at, len(hashes) - width) + 1)}
    return own | tree_windows(hashes[:at], width, left) | tree_windows(hashes[at + 1 :], width, left + at + 1)


def test_compact_windows_are_nodes_of_the_cartesian_tree():
    tokens = passages.tokens_of(prose(77, 400).encode())
    single = passages.smallest_tokens(tokens, 1)
    for function, low in enumerate(passages.smallest_tokens(tokens, 46).tolist()):
        assert dict(enumerate(low)) == tree_windows(single[function].tolist(), 46)


def test_passages_beside_a_repeated_line_are_found():
    """One text has a line of 44 words twice, the other once; both have a nearly equal passage of 70 words."""
    width = passages.PASSAGE_WORDS - passages.SHINGLE + 1
    for seed in range(6):
        line, passage = prose(seed, 44), prose(100 + seed, 70).split()
        near = " ".join("other" if i == 35 else w for i, w in enumerate(passage))
        one = " ".join([prose(200 + seed, 30), line, line, prose(300 + seed, 29), "before", *passage, "after", prose(400 + seed, 30)])
        other = " ".join([line, prose(500 + seed, 29), "earlier", near, "later", prose(600 + seed, 30)])
        places = passages.shared_passage(one.encode(), other.encode(), width, passages.SIMILARITY)
        turned = passages.shared_passage(other.encode(), one.encode(), width, passages.SIMILARITY)
        assert places == (148, 213, 74, 139) == (*turned[2:], *turned[:2])
