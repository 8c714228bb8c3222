"""The text operators on small made-up rows: brute force, exact round trips, and odd input."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.llm import decontamination, fingerprints, language_model, languages, main_text, mixing, near_duplicates, repeated_passages, resharding, url_rules
from hearth.llm.common import Scratch
from hearth.llm.components import connected

RND = random.Random(5)
WORDS = ["".join(RND.choice("abcdefghij") for _ in range(RND.randint(2, 8))) for _ in range(3000)]


def prose(n, seed):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(n))


ODD = [(None, None, None), (1, None, "a"), (2, "", "a"), (3, " \n\t", None), (4, "é", "b"), (5, "two words", "b"), (5, "two words", "b"), (5, "other text", "b")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(*r, 0) for r in ODD], "doc_id long, text string, source string, size int").withColumn("lang", F.lit("xx"))


def test_components_match_a_search(spark):
    rnd = random.Random(1)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)] + [(500, 500)]
    root = {n: n for e in edges for n in e}
    for _ in range(100):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == root


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rows, rnd = [], random.Random(2)
    for i in range(60):
        words = prose(rnd.choice([4, 6, 30, 200, 900]), i).split()
        for _ in range(3):
            rows.append((len(rows), " ".join(words)))
            words = [rnd.choice(WORDS) if rnd.random() < 0.02 else w for w in words]
    rows += [(1000, None), (1001, ""), (1002, rows[0][1].upper())]
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(10):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in group}


def test_leaks_match_brute_force(spark):
    items = [(i, prose(14 + 3 * i, 100 + i)) for i in range(15)] + [(90, None), (91, "")]
    docs = [(i, prose(200, i) + (" " + items[i][1] if i < 10 else "") + " " + prose(900, i + 50)) for i in range(20)] + [(50, None), (51, "")]
    want = {(d, i) for d, t in docs for i, q in items if shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q))}
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == want and len(want) == 10
    assert decontamination.without_leaks(docs, items).count() == 12


def test_repeated_passages_resist_insertions(spark):
    passage = prose(60, 7)
    docs = [(1, prose(100, 1) + " " + passage + " end"), (2, "shift " + prose(33, 2) + " " + passage + " " + prose(50, 3)), (3, prose(200, 4)), (4, None)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = repeated_passages.repeated_passages(docs)
    rows = found.collect()
    assert {(r.doc_id, r.kept_doc_id) for r in rows} == {(2, 1)} and sum(r.n_words for r in rows) >= 30
    texts = {r.doc_id: r.text for r in repeated_passages.without_passages(docs, found).collect()}
    assert len(texts[2].split()) < 115 and texts[4] is None and passage in texts[1]


def test_passages_without_spaces_are_reported(spark):
    rnd = random.Random(8)
    signs = lambda n: "".join(chr(rnd.randrange(0x4E00, 0x9000)) for _ in range(n))  # made-up text in a script without spaces
    copied, short = signs(3000), signs(60)
    docs = [(1, copied), (2, copied), (3, signs(500) + short), (4, signs(500) + short)]
    got = repeated_passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.kept_doc_id, r.start, r.n_bytes) for r in got] == [(2, 1, 0, 9000)]


@pytest.mark.parametrize("size", [0, 1, 200, 5000])
def test_chunks_cover_a_text_once(size):
    text = ("é" + prose(size, size))[: size * 3].encode()
    ends = repeated_passages.chunk_ends(np.frombuffer(text, np.uint8))
    assert b"".join(text[a:b] for a, b in zip([0, *ends], ends)) == text
    assert all(text[a:b].decode() for a, b in zip([0, *ends], ends))


def test_apportionment_follows_highest_quotients():
    rnd = random.Random(3)
    for _ in range(30):
        votes, seats = [rnd.randint(0, 1000) for _ in range(8)], rnd.randint(0, 60)
        held = [0] * 8
        for _ in range(seats if any(votes) else 0):
            held[max(range(8), key=lambda i: (votes[i] / (2 * held[i] + 1), -i))] += 1
        assert mixing.apportion(votes, seats).tolist() == held


def test_mix_reaches_targets_with_whole_texts(spark):
    rows = [(i, prose(20 + i % 50, i), f"s{i % 4}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    got = mixed.collect()
    for source in "0123":
        own = [r for r in got if r.source == "s" + source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    assert all(r.taken <= 2 * r["size"] for r in got)
    words = Counter()
    for r in mixing.mixed_texts(mixed).collect():
        words[r.doc_id] += len(r.text.split())
    assert words == {r.doc_id: r.taken for r in got if r.taken}


def test_transfers_move_the_fewest_bytes():
    rnd = random.Random(4)
    for _ in range(20):
        sizes = [rnd.randint(0, 500) for _ in range(7)]
        room = resharding.equal_capacities(sum(sizes), 7)
        flow = resharding.solve_transfers(sizes, room)
        assert flow.sum(1).tolist() == sizes and (flow.sum(0) <= room).all()
        assert flow.sum() - np.trace(flow) == sum(max(0, a - b) for a, b in zip(sizes, room))


def test_only_changed_shards_are_rewritten(spark, tmp_path):
    folders = {}
    for shard, n in enumerate([10, 10, 15, 5]):
        folders[shard] = str(tmp_path / f"old{shard}")
        spark.createDataFrame([(100 * shard + i, f"text {i:03}") for i in range(n)], "doc_id long, text string").write.parquet(folders[shard])
    now = resharding.reshard_files(spark, folders, 4, str(tmp_path / "new"))
    assert now == {0: folders[0], 1: folders[1], 2: f"{tmp_path}/new/shard=2", 3: f"{tmp_path}/new/shard=3"}
    ids = {s: {r.doc_id for r in spark.read.parquet(f).collect()} for s, f in now.items()}
    assert [len(i) for i in ids.values()] == [10] * 4 and len(set().union(*ids.values())) == 40
    assert len(ids[2] & set(range(200, 215))) == 10 and ids[3] >= set(range(300, 305))


def test_url_decisions_reach_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "https://a.org/x", link.format("http://www.b.net/es/1")), (2, "http://WWW.example.com/en/", ""), (3, "http://m.example.com/en/?q", None),
             (4, "no address", ""), (5, None, None), (6, "http://c.org/x", link.format("/y")), (7, "http://a.org/x/?utm_source=again", "")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: ("a.org", "/x", None, "block"), 2: ("www.example.com", "/en/", "www.example.com/en/", "allow"), 3: ("m.example.com", "/en/", "example.com/en/", "block"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("c.org", "/x", None, "allow"), 7: ("a.org", "/x/", None, "block")}


def test_parameters_tell_pages_apart(spark):
    link = '<link rel="canonical" href="http://b.net/es/1">'
    pages = [(1, "http://a.org/view?id=1&p=2", link), (2, "http://a.org/view?id=2&p=2", ""), (3, "http://www.a.org/view?p=2&UTM_medium=x&id=1#top", ""), (4, "http://a.org/view", "")]
    got = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_relative_links_are_resolved(spark):
    link = '<link rel="canonical" href="{}">'
    pages = [(1, "http://a.net/es/1", link.format("http://b.org/n/x/page.html")), (2, "http://b.org/n/x/2", link.format("page.html")),
             (3, "http://b.org/n/y/3", link.format("../x/page.html?gclid=q")), (4, "http://b.org/4", '<base href="/n/x/">' + link.format("./page.html")),
             (5, "http://b.org/n/5", link.format("page.html")), (6, "http://c.net", link.format("fr/.")), (7, "http://b.org/7", link.format("mailto:x"))]
    got = url_rules.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                redirects=spark.createDataFrame([("http://b.org/n/x/8", "page"), ("http://b.org/7", "8")], "from_url string, to_url string"))
    assert {r.page_id: r.verdict for r in got.collect()} == {1: "block", 2: "block", 3: "block", 4: "block", 5: "allow", 6: "block", 7: "allow"}


def test_main_text(spark):
    menu = "<div>Shared menu</div><p>Call us</p>"
    pages = [(1, "http://a.org/n/1", f"{menu}<p>First  story &amp; more</p>"), (2, "http://a.org/n/2", f"{menu}<p>Second story</p>"),
             (3, "http://a.org/n/3", "<nav>x</nav><article><h1>T</h1><p>a<br>b</p><div class='comments'>no</div></article><footer>y</footer>"), (4, None, None)]
    got = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "First story & more", 2: "Second story", 3: "T\n\na b", 4: ""}


def test_neighbours_tell_notices_from_articles(spark):
    menu, story = "<div>Shared menu</div>", lambda i: f"<p>Story {i}</p>"
    prose = "A made-up paragraph that two versions of a page have in common. " * 3
    article = lambda i: f"<div>Site name</div><article><h1>Recipe</h1><div>Write to us</div><p>{i} eggs</p><div>Stir {i} times</div></article>"
    pages = [(1, "http://a.org/en/1/", menu + story(1)), (2, "http://a.org/en/2/", menu + story(2)),  # folders of their own
             (3, "http://b.org/view?id=3", menu + story(3)), (4, "http://b.org/view?id=4", menu + story(4)),  # only parameters differ
             *((i, "http://c.org/1", menu + story(5)) for i in (5, 6, 7)), (8, "http://c.org/2", menu + story(8)),  # copies
             (9, "http://d.org/1", article(1)), (10, "http://d.org/2", article(2)),
             (11, "http://e.org/1", f"{menu}<div>{prose}</div>"), (12, "http://e.org/1/print", f"<div>{prose}</div>"),
             (13, "http://f.org/1", menu), (14, None, menu), (15, None, menu + story(15))]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.main_texts(docs).collect()}
    assert got == {i: f"Story {i}" for i in (1, 2, 3, 4, 5, 8)} | {6: "Story 5", 7: "Story 5", 9: "Recipe\n\n1 eggs\n\nStir 1 times", 10: "Recipe\n\n2 eggs\n\nStir 2 times",
                   11: f"Shared menu\n\n{prose.strip()}", 12: prose.strip(), 13: "Shared menu", 14: "Shared menu", 15: "Shared menu\n\nStory 15"}


def test_neighbours_are_the_nearest_across_ranges(spark):
    rows = [(i, f"http://a.org/{i:03}", f"<p>Text {i}</p>") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr(
        "'a.org' as host", "page_id as content", "substring(url, 13) as address", "array(page_id) as hashes")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.content: (r.before and r.before.hashes[0], r.after and r.after.hashes[0]) for r in main_text.neighbours(pages).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {i: (i - 1 if i else None, i + 1 if i < 199 else None) for i in range(200)}


def test_fingerprints(spark):
    rows = [(i, prose(300, i)) for i in range(20)] + [(100, None), (101, ""), (102, prose(300, 3))]
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[3].fingerprint == got[102].fingerprint != got[4].fingerprint and got[100].fingerprint == ""
    assert all(got[i].near_edited > 0.1 > got[i].near_next for i in range(1, 20))


def test_language_model_beats_words_alone(spark):
    rows = [(i, " ".join(f"{w} and its {w}s" for w in prose(60, i % 50 + i).split())) for i in range(300)] + [(400, None), (401, "")]
    got = language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 0).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == 302 and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_word_counts_and_base_scores_match_brute_force(spark):
    texts = {i: prose(i % 40, i % 70).title() for i in range(150)} | {200: None, 201: "", 202: "x" * 200_000, 203: "\x0b a\u00a0b \t"}
    train = [w for i, t in texts.items() if i % 3 for w in [*(t or "").lower().encode().split(), None]]
    seen, want = Counter(train), {}
    for i, t in texts.items():
        own = [*(t or "").lower().encode().split(), None]
        want[i] = len(own), sum(w in seen for w in own), len(train), sum(np.log10((seen[w] + 1) / (len(train) + len(seen) + 1)) for w in own)
    got = language_model.score(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), F.col("doc_id") % 3 == 0).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in got} == {i: w[:3] for i, w in want.items()}
    assert all(abs(r.base_score - want[r.doc_id][3]) < 1e-6 and np.isfinite(r.score) for r in got)


def test_language_model_tells_sentences_from_shuffled_words(spark):
    sentences = [prose(8, i) for i in range(40)]
    rows = [(i, " ".join(random.Random(i).sample(sentences, 12))) for i in range(200)]
    shuffled = [(1000 + i, " ".join(random.Random(i).sample(t.split(), len(t.split())))) for i, t in rows[:40]]
    docs = spark.createDataFrame(rows + shuffled, "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score(docs, (F.col("doc_id") % 5 == 0) | (F.col("doc_id") >= 1020)).collect()}
    assert all(got[i] > got[1000 + i] + 50 for i in range(40))


def test_languages_on_held_out_texts(spark):
    tongues = {"aa": "abcde", "bb": "defgh"}
    def text(lang, seed):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice(tongues[lang]) for _ in range(4)) for _ in range(40))
    rows = [(i, text(lang, i), lang, "s") for i, lang in enumerate(["aa", "bb"] * 100)]
    model = languages.train(spark.createDataFrame(rows[:150], "doc_id long, text string, lang string, source string"))
    test = spark.createDataFrame([(i, t, None, None) for i, t, _, _ in rows[150:]] + [(900, None, "aa", "s")], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.language for r in languages.identify(languages.document_evidence(test), *model).collect()}
    assert got == {i: lang for i, _, lang, _ in rows[150:]} | {900: None}


def test_rare_languages_are_learned_and_unknown_ones_kept(spark):
    letters = {"aa": "abcde", "bb": "бгджз", "cc": "กขคงจ"}
    def text(lang, seed):
        rnd = random.Random(seed)
        return " ".join("".join(rnd.choice(letters[lang]) for _ in range(4)) for _ in range(40))
    rows = [(i, text(lang, i), lang, "s") for i, lang in enumerate(["aa"] * 3000 + ["bb"] * 12 + ["cc"] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    names, model = languages.train(docs, 100)
    got = {r.doc_id: (r.language, r.kept) for r in languages.identify(languages.document_evidence(docs), names, model).collect()}
    assert names == ["aa", "bb", ""]
    assert all(got[i] == ("bb", True) for i in range(3000, 3012)) and all(got[i][1] for i in range(3012, 3015))


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(odd_docs, empty):
    docs = odd_docs.where("false") if empty else odd_docs
    n = 0 if empty else len(ODD)
    assert near_duplicates.near_duplicate_groups(docs).count() == n
    assert mixing.mix(docs).count() == n
    assert fingerprints.fingerprint_edits(docs).count() == n
    assert resharding.shard_documents(docs).count() == n
    assert repeated_passages.repeated_passages(docs).count() == 0
    assert languages.identify(languages.document_evidence(docs), *languages.train(docs)).count() == n
    assert language_model.score(docs, F.lit(False)).count() == n


def test_documents_may_have_columns_of_any_name(spark):
    rows = [(i, prose(30, i % 8), f"s{i % 2}", i, i + 1, i + 2, i + 3, i + 4, i + 5) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, target int, taken int, _id int, row int, _at int")
    groups = near_duplicates.keep_first(docs)
    assert groups.columns == docs.columns and {tuple(r) for r in groups.collect()} == set(rows[:8])
    mixed = mixing.mixed_texts(mixing.mix(docs))
    assert mixed.columns == docs.columns and all(r[3:] == rows[r.doc_id][3:] for r in mixed.collect())
    shards = resharding.shard_documents(docs, 3)
    assert shards.columns == [*docs.columns, "shard"] and {tuple(r)[:-1] for r in shards.collect()} == set(rows)


def test_neighbours_of_ids_over_the_whole_range(spark):
    ids = [-(2**63), -(2**62), -5, 0, 7, 2**62, 2**63 - 1, None]
    got = fingerprints.with_next(spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string"), ["doc_id"]).collect()
    falling = [*sorted((i for i in ids if i is not None), reverse=True), None]
    assert {r.doc_id: r.next.doc_id for r in got} == dict(zip(falling, [*falling[1:], falling[0]]))


def test_many_texts_around_one_that_is_missing(spark):
    base = prose(150, 1).split()

    def changed(i, n):
        rnd, words = random.Random(i), list(base)
        for at in rnd.sample(range(150), n):
            words[at] = f"w{i}x{at}"
        return " ".join(words)

    rows = [(i, changed(i, 1 + i % 5)) for i in range(120)]
    sets, group = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == group and 1 < len(set(group.values())) < 120


def test_scoring_frees_its_intermediates(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, prose(80, i)) for i in range(60)], "doc_id long, text string")
    made = []
    monkeypatch.setattr("hearth.llm.common.work_dir", lambda _, label: made.append(f"{tmp_path}/{len(made)}-{label}") or made[-1])
    assert language_model.score(docs, F.col("doc_id") % 5 == 0).count() == 60
    rows = [spark.read.parquet(path).count() for path in made]
    assert rows == [0] * 6 + [60] and spark.conf.get(Scratch.SETTING, None) is None


def test_words_are_numbered_in_bulk():
    texts = [b"One  two\tone", None, b"", "\x0b \u00c9a\u00a0b TWO \n".encode(), b"\xff A"]  # the last is made-up, broken UTF-8
    words, ids, begin = language_model.numbered_words(pa.array(texts, pa.binary()))
    spelling = words.to_pylist()
    got = [[spelling[i] for i in part] for part in np.split(ids, begin[1:])]
    assert got == [[*(t or b"").lower().split(), b""] for t in texts] and len(set(spelling)) == len(spelling)


def test_markers_are_the_most_frequent_words_of_all_texts(spark):
    # Made-up words: the one numbered i is in all but i of 1,200 texts.
    texts = [(" ".join(f"w{i}" for i in range(60) if n >= i).encode(),) for n in range(1200)]
    words = language_model.count_words(spark.createDataFrame(texts, "text binary").repartition(5))
    assert language_model.find_markers(words) == {f"w{i}".encode(): i + 1 for i in range(language_model.MARKERS)}
    assert words.where("word = cast('' as binary)").first().n == 1200


def made_up_model():
    rnd = np.random.default_rng(5)
    slots = 1 << language_model.SLOT_BITS
    predictions, alone = rnd.integers(0, 256, (language_model.HASHED, slots), dtype=np.uint8), rnd.normal(size=65536).astype(np.float32)
    gates = rnd.random((language_model.HASHED + 1, 64)).astype(np.float32), rnd.uniform(0.1, 0.9, (64, 49)).astype(np.float32)
    return language_model.huffman(rnd.random(65536) * 100), (predictions, alone, *gates)


def test_shared_beginnings_are_looked_up_once():
    words, marker = [b"reading", b"reader", b"reading", b"", b"reader"], np.array([1, 1, 2, 0, 1])
    places, number = language_model.beginnings(language_model.spell(words, marker))
    spelled = [(m, (w + b" " if w else b"\n ")[:i + 1]) for w, m in zip(words, marker.tolist()) for i in range(len(w) + 1 if w else 2)]
    assert [spelled[places[n]] for n in number] == spelled and len(places) == len(set(spelled))


def test_frequent_pairs_are_not_spelled_again(monkeypatch):
    code, model = made_up_model()
    words, ids, begin = language_model.numbered_words(pa.array([b"to be or not to be", b"", b"be to", None]))
    hashes, _ = language_model.sequences(words, ids, begin, 40)
    markers = {b"to": 1, b"be": 2}
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32)
    want = language_model.Speller(markers, code, model, none).score(words, hashes, ids, begin)
    before = language_model.last_markers(ids, language_model.marker_numbers(words, markers), begin)
    keys, at = np.unique(language_model.pair_hashes(hashes[ids], before), return_index=True)
    asked, score_words = [], language_model.score_words
    monkeypatch.setattr(language_model, "score_words", lambda w, *rest: asked.extend(w) or score_words(w, *rest))
    got = language_model.Speller(markers, code, model, (keys[1:], want[at[1:]])).score(words, hashes, ids, begin)
    assert np.array_equal(got, want) and asked == [words[int(ids[at[0]])].as_py()]


def test_places_in_order_of_close_and_equal_values():
    rnd = np.random.default_rng(3)
    for values in (rnd.integers(0, 50, 999), rnd.integers(0, 1 << 63, 999), (1 << 62) + rnd.integers(0, 50, 999), np.zeros(0, np.int64)):
        assert np.array_equal(language_model.in_order(values.astype(np.uint64)), np.argsort(values, kind="stable"))
