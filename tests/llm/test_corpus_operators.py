"""Text operators against brute-force versions over small texts, all made up for these tests."""

import itertools
import random
import re
from base64 import b64encode

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontamination, html_text, jaccard_join, language_id, language_model, mixing, nearest, secrets, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, items string, score string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Random texts, edited and exact copies, and odd rows: null, empty, blank, very long, one word, a repeated row."""
    rng = random.Random(5)
    word = lambda: rng.choice(["an", "Be", "cé", "do", "eat", "far", "go"]) + rng.choice("abcdefghij") + rng.choice(["", "ing", "é"])
    base = [[word() for _ in range(rng.choice([3, 12, 60, 120]))] for _ in range(40)]
    rows = [" ".join(w) for w in base]
    for words in base[:25]:
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 2, 5])):
                edited[rng.randrange(len(edited))] = word()
            rows.append("\n ".join(edited))
    rows += [None, "", " \t\n", "one", " ".join(base[30] * 40), "a b c d e", "A b C d e"]
    return [*enumerate(rows), (7, rows[7]), (None, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 4 else None, "x", "y") for i, t in texts], SCHEMA)


def test_near_copies_match_all_pairs(docs, texts):
    sets = []
    for _, text in texts:
        w = split(text)
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((texts[i][0] for i in range(len(texts)) if group[i] == g and texts[i][0] is not None), default=None) for g in group}
    key = lambda row: tuple((x is None, x or 0) for x in row)
    expected = sorted(((texts[i][0], len(sets[i]), least[group[i]]) for i in range(len(texts))), key=key)
    assert sorted(map(tuple, jaccard_join.near_copies(docs).collect()), key=key) == expected


def test_long_shared_passage_links_nothing(spark):
    rng = random.Random(1)
    passage = " ".join(f"c{k}" for k in range(130))
    rows = [(k, passage + " " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(66))) for k in range(400)]
    rows += [(1000 + k, text + " more") for k, text in rows[:5]]
    found = {r.doc_id: r.component_id for r in jaccard_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: k - 1000 if k >= 1000 else k for k, _ in rows}


@pytest.mark.parametrize("window", [5, 13, 30])
def test_repeats_match_window_scan(docs, texts, window):
    last = 10**9
    first = {}
    rows = [(i, (t or "").split()) for i, t in texts]
    for i, w in rows:
        for k in range(len(w) - window + 1):
            key = tuple(w[k:k + window])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = []
    for i, w in rows:
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if first[tuple(w[k:k + window])] < (last if i is None else i):
                keep[k:k + window] = [False] * window
        left = [x for x, y in zip(w, keep) if y]
        expected.append((str(i), len(w), len(w) - len(left), " ".join(left)))
    found = [(str(r[0]), *r[1:]) for r in map(tuple, substring_dedup.remove_repeats(docs, window).collect())]
    assert sorted(found) == sorted(expected)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard_join.near_copies(none).count() == substring_dedup.remove_repeats(none).count() == mixing.mix_sources(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert language_id.label_language(docs.limit(3), language_id.fit_on(none)).where("lang_pred = 'und' AND score = 0").count() == 3
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(vectors, vectors).count() == 0


def test_benchmark_items_are_found_and_cut(spark):
    item = "the quick brown fox jumps over the lazy dog near a river bank"
    items = spark.createDataFrame([(1, item), (2, "tiny item"), (3, None), (None, "a river"), (4, "!!")], "item_id long, text string")
    rows = [(1, f"Before. {item.upper()}! After that comes much more text of its own, which nobody has ever seen in any test."), (2, "clean text of the quick brown fox"),
            (3, "a TINY, item"), (4, None), (5, ""), (6, item)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, hits string, items string")
    found = {r.doc_id: (r.n_words, r.n, r["items"]) for r in decontamination.find_items(docs, items).withColumn("n", decontamination.n_hit()).collect()}
    assert found == {1: (31, 13, ["1"]), 2: (7, 0, []), 3: (3, 2, ["2"]), 4: (0, 0, []), 5: (0, 0, []), 6: (13, 13, ["1"])}
    cut = {r.doc_id: r for r in decontamination.remove_items(docs, items).collect()}
    assert sorted(cut) == [1, 2, 4, 5] and cut[1].text.startswith("Before. ! After") and cut[2].text == rows[1][1] and cut[1].hits == "x"


def test_common_words_are_no_benchmark_passage(spark, tmp_path):
    items = [(1, "of the"), (2, "Which river runs through Vienna?"), (3, "\u54ea\u6761\u6cb3\u6d41\u7ecf\u7ef4\u4e5f\u7eb3")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rest = "The end of the day came, and all of the people went home by the old road."
    rows = [(1, rest, 0), (2, "of the", 0), (3, f"{rest} {items[1][1]}", 0), (4, f"{rest} {items[2][1]}", 0)]
    kept = corpus_pipeline.remove_benchmarks(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), str(tmp_path))
    assert {r.doc_id: r.text.rstrip(" ?") for r in kept.collect()} == {1: rest, 2: "of the", 3: rest, 4: rest}


def test_language_scores_on_unseen_texts(spark):
    words = {"aa": ["kalo", "kami", "tako", "mika"], "bb": ["struft", "glumpf", "brunft", "zwolf"]}
    rng = random.Random(1)
    text = lambda x, n: " ".join(rng.choice(words[x]) + rng.choice(["", "n", "s"]) for _ in range(n))
    model = language_id.fit([text(x, 40) for x in ["aa", "bb"] * 40], ["aa", "bb"] * 40)
    rows = [("aa", text("aa", 30)), ("bb", text("bb", 5)), ("aa", text("aa", 60) + " " + text("bb", 20)), ("und", None), ("und", "123 !?"), ("und", "")]
    found = language_id.label_language(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert [r.lang_pred for r in found] == [x for x, _ in rows] and all(0 <= r.score <= 1 for r in found)


def test_rare_languages_are_known(spark):
    rows = [(i, "the sun is warm", "en") for i in range(5000)] + [(i, "aurinko on nyt korkealla", "fi") for i in range(5000, 5010)]
    model = language_id.fit_on(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20)
    assert sorted(model.languages) == ["en", "fi"]


def test_forward_recursion_is_exact():
    rng = np.random.default_rng(0)
    chain = language_model.Chain.from_counts(rng.random((3, 1 + 3 + 5)))
    lengths = [1, 2, 7, 2 * language_model.LANE + 3]
    classes, start = rng.integers(0, 5, sum(lengths)), np.concatenate([[0], np.cumsum(lengths)])
    for k, found in enumerate(chain.log_likelihood(classes, start)):
        state, log = chain.begin, 0.0
        for t, x in enumerate(classes[start[k]:start[k + 1]]):
            state = (state if t == 0 else state @ chain.moves) * chain.writes[:, x]
            log += np.log(state.sum())
            state = state / state.sum()
        assert found == pytest.approx(log)


def test_counts_of_the_language_model(docs, texts):
    rows = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in language_model.score_texts(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))).collect()]
    train = [x for i, t in texts if i is not None and i % 3 for x in [*split(t), "\n"]]
    count = {x: train.count(x) for x in set(train)}
    for i, text in texts:
        w = [*split(text), "\n"]
        base = sum(np.log10((count.get(x, 0) + 1) / (len(train) + len(count) + 1)) for x in w)
        assert any(r[:4] == (i, len(w), sum(x in count for x in w), len(train)) and r[4] == pytest.approx(base) for r in rows)


def test_toxicity_learns_new_terms(spark):
    rng = random.Random(2)
    plain = lambda: " ".join(rng.choice(["the", "sun", "is", "warm", "and", "trees", "grow"]) + rng.choice(["", "er", "ly"]) for _ in range(20))
    scorer = toxicity.fit([plain() + (f" zorgwit{'abc'[k % 3]} vexxil" if k % 5 == 0 else "") for k in range(300)], [int(k % 5 == 0) for k in range(300)])
    rows = [(plain(),), (plain() + " Zorgwitq vexxil",), (None,), ("",)]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "text string"), scorer).collect()]
    assert scores[1] > 0.5 > max(scores[0], scores[2], scores[3])


def test_toxicity_of_long_texts():
    # made-up words: each marked text has three of 40, one plain text in ten has one by chance
    rng = random.Random(3)
    marked = ["".join(rng.choices("bdfgkz", k=3)) + f"{a}{b}x" for a in "aeiou" for b in "lmnprstv"]
    plain = lambda: " ".join(rng.choice(["the", "sun", "is", "warm", "and", "trees", "grow"]) for _ in range(60))
    clean = [plain() + (" " + rng.choice(marked) if k % 10 == 0 else "") for k in range(2000)]
    toxic = [plain() + " " + " ".join(rng.sample(marked, 3)) for _ in range(300)]
    scorer = toxicity.fit(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    long_clean, one_inside = " ".join(clean), " ".join(clean[:100] + [" ".join(toxic[:8])] + clean[100:200])
    scores = scorer.scores(pa.array([clean[1], toxic[0], long_clean, one_inside, None]))
    assert min(scores[1], scores[3]) > 0.5 > max(scores[0], scores[2], scores[4])


def test_mix_stays_within_a_block(spark):
    docs = spark.createDataFrame([(i, "abc"[min(2, i % 7)], i) for i in range(1400)], "doc_id long, source string, mix_row int")
    rows = mixing.mix_sources(docs, {"a": 5.0, "b": 3.0, "c": 2.0}, block_rows=4, period=10).collect()
    assert len({r.doc_id for r in rows}) == 1400 and rows[0].mix_row == 0
    turns = sorted({(r.mix_slot, r.source) for r in rows})
    done = dict.fromkeys("abc", 0)
    for slot, source in turns[:90]:
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * w) < 1 for s, w in (("a", 0.5), ("b", 0.3), ("c", 0.2)))


@pytest.mark.parametrize("weights", [{"a": 19.0, **{f"s{k}": 2.0 for k in range(19)}}, {"a": 7.3, "b": 2**0.5, "c": 0.011, "d": 1.0, "e": 3.1}])
def test_mix_holds_any_weights(spark, weights):
    total = sum(weights.values())
    sizes = {s: int(3000 * w / total) + 1 for s, w in weights.items()}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    rows = mixing.mix_sources(docs, weights, block_rows=1, period=100).select("mix_slot", "source").collect()
    assert len(rows) == len({r.mix_slot for r in rows}) == docs.count()
    done = dict.fromkeys(weights, 0)
    for t, (slot, source) in enumerate(rows[:2900]):
        done[source] += 1
        assert slot == t and all(abs(done[s] - (t + 1) * w / total) < 1 for s, w in weights.items())


def test_secrets_need_structure():
    # made-up credentials
    der = bytes([0x30, 0x26, 0x02, 1, 0, 0x04, 0x21]) + b"x" * 33
    assert secrets.is_der_key(der) and not secrets.is_der_key(der + b"x") and not secrets.is_der_key(b"x" * 40)
    assert secrets.find_secrets("PASSWORD: 'hunter22' token=abc " + der.hex()) == [("assign", 0, 19), ("hex", 31, 111), ("key", 31, 111)]
    assert secrets.find_secrets(None) == secrets.find_secrets("tokens of trust") == []


@pytest.mark.parametrize("newline", ["\n", "\\n", " "])
def test_encrypted_keys_are_secrets(newline):
    # made-up keys: the encrypted parts are one repeated byte
    wrap = lambda data: newline.join(re.findall(".{1,64}", b64encode(data).decode()))
    pem = lambda kind, body: newline.join([f"-----BEGIN {kind}PRIVATE KEY-----", body, f"-----END {kind}PRIVATE KEY-----"])
    named = lambda name: bytes([0x30, len(name) + 4 + 64 + 2, 0x30, len(name) + 2, 0x06, len(name)]) + name + bytes([0x04, 64]) + b"\xa7" * 64
    cipher, digest = bytes.fromhex("2a864886f70d01050d"), bytes.fromhex("608648016503040201")
    headers = newline.join(["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF", "", ""])
    for key in (pem("ENCRYPTED ", wrap(named(cipher))), pem("RSA ", headers + wrap(b"\xa7" * 160))):
        assert ("key", 2, 2 + len(key)) in secrets.find_secrets(f"a {key} b")
    assert not secrets.is_key(named(digest)) and not secrets.find_secrets(pem("RSA ", wrap(b"\xa7" * 160)))


def test_passages_are_found_and_cut_by_one_worker(spark, capsys):
    """Each Python step of a stage takes a worker for every running task."""
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    decontamination.remove_items(docs, docs.withColumnRenamed("doc_id", "item_id")).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_mask_secrets_keeps_clean_rows(spark):
    docs = spark.createDataFrame([(1, "a secret=abcdef1 b", "x"), (2, None, "y"), (3, "plain", "z")], "doc_id long, text string, doc string")
    assert sorted(map(tuple, secrets.mask_secrets(docs).collect())) == [(1, "a [SECRET] b", "x"), (2, None, "y"), (3, "plain", "z")]


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>The cat is on the mat &amp; it
      is in the house of the king and the queen.<p>Short.<div class="comments"><p>I like the cat and the king of the house by the sea.</div></article><footer>The end of the page and of the day for all of us."""
    assert html_text.main_text(page) == "Title\nThe cat is on the mat & it is in the house of the king and the queen.\nShort."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<script>the of and</script>") == ""


@pytest.mark.parametrize("body, text", [
    ("<nav>Menu</nav><h1>Title</h1><p>Short one.</p><p>Short two.</p>", "Title\nShort one.\nShort two."),
    ("<ul><li><a href='x'>Home</a></ul><h1>Title</h1><p>Short.</p>", "Title\nShort."),
    ("<h1>Kissa</h1><p>" + "Kissa istuu matolla ja katselee lintuja ikkunasta. " * 2, "Kissa\n" + " ".join(["Kissa istuu matolla ja katselee lintuja ikkunasta."] * 2)),
    ("<article><p>He wrote <a href='x'>The Long Book of Cats</a>.</p><p>Short.</p><ul><li><a href='x'>More cats</a></ul></article>", "He wrote The Long Book of Cats.\nShort."),
    ("<h1>Title</h1><p>The cat is on the mat and it is in the house of the king and the queen.</p><p>Copyright Example Company, Imprint, Contact, Privacy, Terms, Sitemap</p>",
     "Title\nThe cat is on the mat and it is in the house of the king and the queen."),
])
def test_main_text_without_clear_blocks(body, text):
    assert html_text.main_text(f"<html><body>{body}</body></html>") == text


@pytest.mark.parametrize("around", ["content no-sidebar", "site has-sidebar", "post with-comments", "widget", "layoutSidebarNone"])
def test_theme_names_keep_the_article(around):
    text = "The cat is on the mat and it is in the house of the king and the queen."
    for page in (f'<div class="{around}"><article><h1>Title</h1><p>{text}</p></article></div>', f'<article class="{around}"><h1>Title</h1><p>{text}</p></article>'):
        assert html_text.main_text(f"<body><div class='menu'>Home</div>{page}<p>Imprint</p></body>") == f"Title\n{text}"


def test_names_of_what_is_no_article():
    text = "The cat is on the mat and it is in the house of the king and the queen."
    dropped = ["ad", "adsbygoogle", "cookiebar", "cookie-notice", "site-footer", "comment-list", "shareButtons", "related_posts", "x newsletter-signup"]
    page = f"<article><p class='share-price'>{text}</p>" + "".join(f"<div class='{x}'><p>{text} {x}</p></div>" for x in dropped) + "</article>"
    assert html_text.main_text(page) == text
    cards = f"<div class='related-posts'><article><p>{text}</p></article></div>"
    assert html_text.main_text(f"<article><p>{text} One.</p></article>{cards}") == f"{text} One."
    assert html_text.main_text(f"<div><p>{text} One.</p><p>{text} Two.</p></div>{cards}") == f"{text} One.\n{text} Two."


def test_neighbours_against_all(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16)) + 2 * rng.normal(size=(20, 16))[np.arange(600) % 20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, vectors[0].tolist()), (701, None), (702, [0.0] * 16), (703, [float("nan")] * 16), (704, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest.nearest(frame, frame.where("vec_id % 50 = 0"), 10).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    ids, every = np.array([*range(600), 700]), np.vstack([vectors, vectors[:1]])
    hits = 0
    for query, near in found.items():
        score = every @ every[ids == query][0]
        score[ids == query] = -np.inf
        hits += len({i for _, i in near} & set(ids[np.lexsort((ids, -score))[:10]]))
    assert len(found) == 13 and hits >= 0.9 * 130
