"""Each operator against a plain version, and on odd rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorelake.llm import (decontaminate, language, licenses, main_text, near_duplicates, packing, quality, repeats,
                           secrets, urls)

LONG = " ".join(f"word{k % 977}x{k}" for k in range(30_000))
# Made-up texts, among them a made-up credential.
ODD = [None, "", " \n\t ", "one", "one", "ünï cödé \U0001F600 text", "a b c d e " * 40, "a b c d e " * 40, LONG,
       'token = "a1b2c3d4e5f6a7b8c9d0e1f2a3"', "12345 !!!"]


@pytest.fixture(scope="module")
def texts():
    """Random sentences with exact copies, edited copies and shared passages."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(2, 7)))
    shared = " ".join(word() for _ in range(70))
    out = []
    for k in range(60):
        words = [word() for _ in range(rng.randint(5, 160))]
        out.append(" ".join(words))
        if k % 4 == 0:
            for _ in range(rng.randint(1, 4)):
                edited = [word() if rng.random() < 0.06 else w for w in words]
                out.append(" ".join(edited) if rng.random() < 0.7 else out[-1])
        if k % 9 == 0:
            out[-1] += " " + shared + " " + word()
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, ["en", "fr", None][k % 3], f"owner{k % 4}/repo", -1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long").repartition(3)


@pytest.fixture(scope="module")
def plain(docs):
    return docs.withColumnRenamed("doc_id", "id")


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_all_pairs(plain, texts):
    sets = [shingles(t, 2) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b in range(a):
                if x and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.duplicate_groups(plain, words=2).collect()}
    assert got == {k: (len(s), root[k], root[k] == k) for k, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks(plain, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.duplicate_groups(plain, words=2).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 150)
    assert {tuple(r) for r in near_duplicates.duplicate_groups(plain, words=2).collect()} == whole


@pytest.mark.parametrize("batches", [1, 3])
def test_repeats_equal_all_windows(plain, texts, batches):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + 200] for d in data for p in range(len(d) - 199))
    kept = {}
    for k, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept[k] = np.frombuffer(d, np.uint8)[~gone].tobytes()
    assert {r.id: bytes(r.kept) for r in repeats.remove_repeats(plain, batches).collect()} == kept
    assert any(0 < len(kept[k]) < len(d) for k, d in enumerate(data))


def test_packing_restores_every_document(spark, plain, texts):
    named = ["<|endoftext|>", "One text. <|endoftext|>  Another \n<|endoftext|><|endoftext|>\n\n end", "<|endoftext| >"]
    more = spark.createDataFrame([(len(texts) + k, t) for k, t in enumerate(named)], "id long, text string")
    rows = packing.pack_documents(plain.select("id", "text").union(more)).collect()
    encoding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, places = defaultdict(bytes), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.id, r.piece)):
        assert r.start * 4 == len(ids[r.id]) and len(r.ids) == 4 * r.length
        ids[r.id] += r.ids
        places[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts + named):
        assert np.frombuffer(ids[k], "<u4").tolist() == [*encoding.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_best_fit_takes_the_tightest_and_closes_the_fullest():
    bins = packing.BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    assert [bins.place(n) for n in (5, 6, 2)] == [(3, 0), (4, 0), (4, 6)]


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": "the of and ing tion er", "bb": "der die und ung lich keit"}
    make = lambda lang: " ".join("".join(rng.choices(kinds[lang].split(), k=2)) for _ in range(30))
    rows = [(k, make(lang), lang) for k in range(40) for lang in kinds]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(make(lang), lang) for lang in kinds for _ in range(20)] + [(None, "und"), ("12 ?", "und")],
                                  "text string, truth string")
    for r in language.identify(asked, language.learn_profiles(known)).collect():
        assert r.lang_pred == r.truth and 0 <= r.score <= 1


def test_quality_counts(docs, texts, spark):
    labels = spark.createDataFrame([(k, 1) for k in range(50)] + [(9999, 0), (3, None)], "doc_id long, quality int")
    for r in quality.judge_quality(docs, labels).collect():
        words = re.findall("[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        many = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if many[w] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_cutoffs_need_evidence(spark):
    rows = [(0, 0.1, True)] * 400 + [(0, 8.0, False)] * 20 + [(1, 0.1, True)] * 20 + [(2, 5.0, True)] * 400
    labelled = spark.createDataFrame(rows, "stratum int, excess double, good boolean")
    assert {r.stratum: r.cutoff for r in quality.safe_cutoffs(labelled).collect()} == {0: 6.0, 2: 9.0}


def test_url_rules(spark):
    cases = {"https://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://x.net/fr/#t": ("x.net", "/fr/", "net/fr/", "block"), "http://telecom": ("telecom", "", None, "allow"),
             "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in urls.judge_urls(pages).collect()}
    assert list(dict(sorted(got.items())).values()) == [c[:3] for c in cases.values()]


def test_url_models_judge_what_no_rule_decides(spark):
    rng = random.Random(4)
    good, bad = "garden recipes history weather library museum".split(), "casino poker jackpot betting roulette bonus".split()
    make = lambda words, end, folder: f"https://{rng.choice(words)}-{rng.choice(words)}.{end}/{folder}/{rng.choice(words)}{rng.randint(1, 99)}"
    rows = [(make(good, "com", rng.choice(["fr", "de"])), None) for _ in range(300)] + [(make(bad, "net", "fr"), None) for _ in range(300)]
    rows += [(make(words, "org", "fr"), truth) for words, truth in ((good, "allow"), (bad, "block")) for _ in range(60)]
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, truth string")
    verdicts = urls.judge_urls(pages).join(pages, "page_id").where("truth is not null").collect()
    assert len(verdicts) == 120 and all(r.rule is None for r in verdicts)
    assert sum(r.verdict == r.truth for r in verdicts) >= 114


def test_url_models_block_nothing_if_both_kinds_look_alike(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeinorst", k=6))
    rows = [(k, f"http://{word()}.{end}/fr/{word()}") for k, end in enumerate(["com", "net", "org"] * 400)]
    verdicts = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).where("rule is null").collect()
    assert len(verdicts) == 400 and all(r.verdict == "allow" for r in verdicts)


def test_secrets_tell_copies_from_owned(spark):
    # Made-up credentials.
    copied, owned = "0123456789abcdef01234567", "fedcba987654321001234567"
    rows = [(k, f"secret: {copied}", f"o{k}", "r") for k in range(6)] + [(9, f"é {owned}", "o1", None), (10, None, None, None)]
    docs = spark.createDataFrame(rows, "id long, text string, owner string, repository string")
    found = secrets.scan_secrets(docs)
    got = {r.id: [(s.start, s.end, s.live) for s in r.spans] for r in found.collect()}
    assert got[0] == [(0, 32, False), (8, 32, False)] and got[9] == [(2, 26, True)] and got[10] == []
    masked = secrets.mask_live(docs.withColumnRenamed("id", "doc_id"), found)
    assert {r.doc_id: r.text for r in masked.collect()} == {k: t for k, t, *_ in rows} | {9: "é [SECRET]"}


def test_search_finds_every_part_above_the_threshold():
    rng = random.Random(5)
    items = [(k, " ".join(rng.choices("abcdefgh", k=30)) + ". " + " ".join(rng.choices("abcdefgh", k=9))) for k in range(200)]
    index = decontaminate.Index(items)
    for _ in range(30):
        terms = rng.sample(range(len(index.terms)), 25)
        scores = Counter()
        for t in terms:
            scores.update(dict(zip(*index.postings[t])))
        for least in (0.3, 0.5):
            assert index.search(terms, least) == pytest.approx({k: s for k, s in scores.items() if s >= least})


def test_benchmark_items_are_found_in_any_case(spark, docs, texts):
    item = "Quelle est la réponse à cette très longue question posée ici? La réponse est quarante-deux, bien sûr."
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    held = spark.createDataFrame([(1000, f"x {texts[0]} {item.upper()} {texts[1]}"), (1001, item[:60])], "doc_id long, text string")
    found = decontaminate.find_leaks(docs.select("doc_id", "text").union(held), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1000, 1)]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = ["Capital of France? Paris", "法国的首都是哪一座城市？答案是巴黎，位于塞纳河畔。", "首都？巴黎", "เมืองหลวงของประเทศไทยคือกรุงเทพมหานคร",
             "Capital of France? Paris", "?!", "What is the longest river of all Africa?\n(...)"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["He asked: “CAPITAL of France?” — “Paris”.", f"前言{items[1]}后记", "中国首都？巴黎。", f"ก่อน{items[3]}หลัง", "capital of France",
             "Paris", "Capital of", "France? Paris", "So what is the longest river of all Africa? Tell me", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert found == [(0, 0), (0, 4), (1, 1), (2, 2), (3, 3), (8, 6)]


def test_question_and_answer_stand_together(spark):
    long = " ".join(f"w{k}" for k in range(60))
    items = ["Which river flows through the old town of the northern capital city? Yes", f"{long}. {long.replace('w', 'v')}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    filler = " ".join(f"filler{k}" for k in range(150))
    changed = " ".join("other" if k % 15 == 7 else w for k, w in enumerate(items[1].split()))
    texts = [items[0], "Which river flows through the old town? " + filler + " yes", items[0][:-4] + " " + filler + " yes", items[0][:-4],
             f"{filler} {items[0]} {filler}", f"{filler} {changed}", long, f"{filler} {items[1]} {filler}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect())
    assert found == [(0, 0), (4, 0), (5, 1), (7, 1)]


def test_licenses(spark):
    text = "Prose.\nLicensed under the Apache License, Version 2.0.\nMore\n\n\n\nA license to write badly is not given here"
    rows = licenses.find_licenses(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    assert [(text[r.start:r.end][:8], r.license) for r in rows] == [("Licensed", "Apache-2.0"), ("A licens", None)]


def test_every_template_is_found_in_documents(spark):
    templates = [(name, text) for name, texts in licenses.load_templates().items() for text in texts]
    docs = spark.createDataFrame([(k, f"Some prose.\n{text}\nMore prose.") for k, (_, text) in enumerate(templates)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.find_licenses(docs).where("license is not null").orderBy("doc_id", "start", ascending=False).collect()}
    assert [found[k].license if k in found else text[:200] for k, (_, text) in enumerate(templates)] == [name for name, _ in templates]
    assert all(0 < r.saved <= 1 for r in found.values())


def test_neighbouring_licenses_are_all_found():
    known = licenses.Templates(licenses.load_templates())
    text = ("Dual-licensed:\nLicensed under the MIT License.\nLicensed under the Apache License, Version 2.0.\n"
            "Parts: SPDX-License-Identifier: ISC\nLicensed under CC BY-SA 4.0.")
    found = known.recognise(text)
    assert [f[2] for f in found] == ["MIT", "Apache-2.0", "ISC", "CC-BY-SA-4.0"]
    assert text[found[1][0]:found[1][1]] == "Licensed under the Apache License, Version 2.0"


def test_similar_licenses_are_told_apart():
    templates = licenses.load_templates()
    known = licenses.Templates(templates)
    for name, texts in templates.items():
        for text in texts:
            assert [f[2] for f in known.recognise("Some prose. " + text + " More prose.")][:1] == [name], text[:200]
    notice = licenses.NOTICES["GPL-3.0"][1]
    assert known.recognise(notice.replace("version 3", "version 7")) == []
    assert [f[2] for f in known.recognise(notice.replace("program", "tool").replace(" you", "\n * you"))] == ["GPL-3.0"]


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>About us</a></ul></nav>"
            "<article><h1>A &amp; B {0}</h1><p>First  long\nsentence of the text, number {0}.<p>Second <b>bold</b> sentence follows."
            "<div class='comments'>I disagree with all of this, {0} times.</div></article><footer>&copy; somebody</footer>")
    pages = spark.createDataFrame([(k, "u", page.format(k)) for k in range(40)] + [(98, None, None), (99, "u", "")],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages, main_text.learn_trees(pages)).collect()}
    assert got[7] == "A & B 7\nFirst long sentence of the text, number 7.\nSecond bold sentence follows."
    assert got[98] == got[99] == ""


def test_layouts_that_no_page_taught(spark):
    """Lists and tables of an article stay, readers' comments and menus go, however short."""
    page = ("<body><nav><ul><li><a href=/>Home {0}</a><li><a href=/b>About</a></ul></nav><div class=ad>Buy {0} now.</div>"
            "<article><h1>Title {0}</h1><p>First long sentence of the text, number {0}. It goes on.</p><p>The second one is here.</p></article>"
            "<footer>Somebody</footer>")
    taught = spark.createDataFrame([(k, page.format(k)) for k in range(60)], "page_id long, html string")
    trees = main_text.learn_trees(taught)
    article = ("<body><article><h1>Soup</h1><p>Take these things first.</p><ul><li>Two onions<li>Salt</ul><table><tr><td>Water<td>1 l</table>"
               "<section id=comments><p>I made this soup last week, and it was really good. Thank you so much for it.</p></section></article>")
    assert main_text.page_text(article, trees) == "Soup\nTake these things first.\nTwo onions\nSalt\nWater\n1 l"
    assert main_text.page_text("<body><nav>Home</nav><p>A short page.</p>", trees) == "A short page."
    assert main_text.page_text("<body><nav>Home</nav><form>Search</form>", trees) == main_text.page_text(None, trees) == ""


def test_text_after_open_options_and_within_formulas_is_kept():
    page = ("<body><input list=c><datalist id=c><option value=a>Alpha<option value=b>Beta</datalist><article><p>The sum "
            "<math><semantics><mrow><mi>a</mi><mo>+</mo><mi>b</mi></mrow><annotation>a + b</annotation></semantics></math>"
            " is known.</p></article>")
    elements, _ = main_text.page_elements(page)
    assert main_text.main_blocks(elements, np.ones(len(elements))) == ["The sum a+b is known."]


def test_empty_tables(spark, docs):
    none, plain = docs.limit(0), docs.limit(0).withColumnRenamed("doc_id", "id")
    assert near_duplicates.duplicate_groups(plain).count() == 0
    assert repeats.remove_repeats(plain).count() == 0
    assert packing.pack_documents(plain).count() == 0
    assert language.identify(docs, language.learn_profiles(none)).where("lang_pred <> 'und'").count() == 0
    assert secrets.corpus_secrets(none).count() == 0
    assert quality.judge_quality(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert licenses.find_licenses(none).count() == 0
    assert decontaminate.find_leaks(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert main_text.learn_trees(spark.createDataFrame([], "page_id long, url string, html string")) is None
