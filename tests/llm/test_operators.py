"""The text operators against brute force, exact expectations and odd rows that each test builds."""

import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from snapdiff.llm import fingerprints, html_text, jaccard, language, leaks, mixing, quality, secret_scan, sharding, url_filter

ODD = [(1, None), (2, ""), (3, " \n"), (4, "Één woord"), (5, "same text here"), (5, "same text here"), (None, "no key"), (7, "long " * 30_000)]


@pytest.fixture()
def odd_texts(spark):
    """Null, empty, blank, repeated and very long texts, with a column that operators also add."""
    rows = [(k, t, "x") for k, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets, least = {k: shingles(t) for k, t in rows}, {k: k for k, _ in rows}
    for _ in rows:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    least[a] = least[b] = min(least[a], least[b])
    return {k: (len(sets[k]), least[k]) for k in sets}


def test_near_copies_match_brute_force(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[:60 - i])) for i in range(12)]  # a chain of ever shorter copies
    rows += [(20, "A b c"), (21, "a B c"), (22, "a b d"), (23, None), (24, " "), (25, " ".join(words[30:] + words[:30]))]
    found = jaccard.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == brute_components(rows)


def test_texts_without_a_key_link_near_copies(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words[:80])), (None, " ".join(words[:90])), (2, " ".join(words))]  # 1 and 2 link through it only
    found = jaccard.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component for r in found] == [1, 1, 1]


def test_frequent_groups_link_as_small_ones_do(spark, monkeypatch):
    words = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join(words[:i] + ["x"] + words[i + 1 :])) for i in range(0, 80, 5)]
    monkeypatch.setattr(jaccard, "SMALL_RUN", 2)
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    found = jaccard.link_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == brute_components(rows)


def test_mix_meets_targets(spark):
    rows = [(i, "a b c d e", "big") for i in range(200)] + [(900 + i, "a b", "small") for i in range(5)] + [(999, None, None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = Counter()
    for r in mixed.collect():
        amount = sum(d.amount for d in r.draws)
        assert amount <= 3 * r.size
        taken[r.source] += amount
    # The small source stops at three times its 10 words; the big one takes the rest of 1010.
    assert abs(taken["small"] - 30) <= 2 and abs(taken["big"] - 980) <= 5
    texts = mixing.mixed_rows(mixed).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(taken.values())


def test_mix_takes_whole_texts(spark):
    rows = [(i, " ".join(f"w{k}" for k in range(1 + i % 90)), "ab"[i % 2]) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, weights={"a": 1, "b": 7}, blocks=4)
    texts = {i: text for i, text, _ in rows}
    taken, target = Counter(), {r.source: r.target for r in mixed.select("source", "target").distinct().collect()}
    for r in mixing.mixed_rows(mixed).collect():
        assert r.text == texts[r.doc_id]
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - target[s]) <= 90 for s in "ab")


def test_mix_report_comes_near_its_targets(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(0.8) * 9 % 4000)), f"s{i % 7}", "kept") for i in range(560)]
    rows += [(900, None, None, "kept"), (901, "", "s1", "kept"), (902, "one two", None, "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, _part string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.mixed_documents(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    taken, target, total = Counter(), {}, Counter()
    for r in found:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 900 else "one two" if r.doc_id == 902 else "").split())
        assert r.taken == r.size * len(r.shards) <= 3 * r.size
        taken[r.source] += r.taken
        total[r.source] += r.size
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(total.values())) < 1e-6 * sum(total.values())
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target if s)
    assert {r._part for r in mixing.mixed_rows(mixing.mix_sources(df)).collect()} == {"kept"}


def test_shards_fit_their_limit(spark):
    rows = [(i, "x" * (i % 50)) for i in range(500)] + [(1000, "y" * 5000), (1001, None)]
    found = sharding.shard_rows(spark.createDataFrame(rows, "doc_id long, text string"), limit=1000).collect()
    assert sorted(r.doc_id for r in found) == sorted(k for k, _ in rows)
    size = Counter()
    for r in found:
        size[r.shard] += len(r.text or "")
    assert all(n <= 1000 or n >= 5000 for n in size.values())
    assert all(size[r.shard] == r.shard_bytes for r in found)


def test_urls(spark):
    urls = ["http://a.net/x", "https://www.Example.net/en/1", "http://example.com/de/1", "http://a.org/fr/", "http://net", "nothing", None]
    found = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    got = {r.url: (r.host, r.path, r.rule) for r in found}
    assert got["http://a.net/x"] == ("a.net", "/x", "net/")
    assert got["https://www.Example.net/en/1"] == ("www.example.net", "/en/1", "example.net/en/")
    assert got["http://a.org/fr/"][2] == "org/fr/" and got["http://net"] == ("net", "", None)
    assert got[None] == got["nothing"] == ("", "", None)
    assert all(r.verdict in ("allow", "block") for r in found)


def test_quality_of_held_out_documents(spark):
    good = [(i, f"The {i} men went to the old house, and they saw nothing there.", 1) for i in range(150)]
    bad = [(200 + i, f"BUY%%% NOW!! {i}### BUY%%% NOW!! $$$ BUY%%%", 0) for i in range(150)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    learn = ~quality.held_out()
    model = quality.fit_quality(rows.filter(learn), rows.filter(learn))
    scored = quality.score_quality(rows.filter(~learn), model).collect()
    assert scored and all((r.score >= 0.3) == (r.quality == 1) for r in scored)


def test_languages(spark):
    texts = {"en": "the men and the women went there with the other", "de": "der mann und die frau gingen nicht in das haus"}
    rows = [(i, t, k) for k, t in texts.items() for i in range(3)] + [(9, "123 !", "en"), (10, None, "de")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(df, language.learn_profiles(df)).collect()
    assert all(r.lang_pred == ("und" if r.doc_id > 8 else r.lang) for r in found)


def test_fingerprints_follow_the_next_document(spark):
    rows = [(i, "".join(chr(97 + (i * j * j + j) % 26) for j in range(40 + i))) for i in range(30)]
    rows[3] = (3, None)
    found = fingerprints.compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [t or "" for _, t in sorted(rows, reverse=True)]
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 30
    for at, (key, _) in enumerate(sorted(rows, reverse=True)):
        own, after = texts[at], texts[(at + 1) % 30]
        edited = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        assert by_id[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_id[key].fingerprint == fingerprints.fingerprints([own])[0]


def test_moved_passages_stay_alike():
    passage = "".join(chr(97 + (j * j + 7 * j) % 23) + " " * (j % 5 == 0) for j in range(600))
    a, b = fingerprints.fingerprints([passage, "seven more words stand before it " + passage])
    assert fingerprints.likeness(a, b) > 0.8


def test_secrets_in_layers():
    # Made-up credentials.
    plain = "x password = abcdefgh12 y"
    assert [tuple(f) for f in secret_scan.find_secrets(plain)] == [(2, 23, "assign", 0)]
    packed = base64.b64encode(zlib.compress(b"token=abcdefgh12 " * 3)).decode()
    inner = base64.b64encode(f"see {packed}".encode()).decode()
    assert [(f.start, f.end, f.kind) for f in secret_scan.find_secrets(f"é {inner}")] == [(2, 2 + len(inner), "assign")]
    assert [f.kind for f in secret_scan.find_secrets("%70assword%3Dabcdefgh12")] == ["assign"]
    assert secret_scan.find_secrets("token=short AKIA12 " + "a" * 31) == []


def kinds_in(text):
    return {f.kind for f in secret_scan.find_secrets(text)}


def test_secrets_anywhere_in_compressed_layers():
    # Made-up credentials.
    late = b"a line of a log\n" * 1_250_000 + b"token=abcdefgh12\n"
    assert kinds_in(base64.b64encode(gzip.compress(late)).decode()) == {"assign"}
    members = gzip.compress(b"first\n") + gzip.compress(b"second\n") + gzip.compress(b"token=abcdefgh12\n")
    assert kinds_in(base64.b64encode(members).decode()) == {"assign"}
    for shift in range(0, 24, 5):  # a secret that crosses the end of a piece
        text = b"x," * (secret_scan.PIECE // 2 - 12) + b"y" * shift + b" token = abcdefgh12 " + b"z," * 99
        assert kinds_in(base64.b64encode(gzip.compress(text)).decode()) == {"assign"}


@pytest.mark.parametrize("pack", [gzip.compress, zlib.compress, bytes])
def test_secrets_in_layers_of_any_content(pack):
    # Made-up credentials, next to bytes that plain text seldom holds.
    secret = "a note, password=abcdefgh1234, and more"
    contents = [
        b"\x00" + secret.encode(), b"\x1b[31m" + secret.encode(), f"caf\u00e9 {secret}".encode("latin-1"), b"\x0c" + secret.encode(),
        secret.encode("utf-16"), secret.encode("utf-16-le"), secret.encode("utf-16-be"), b"\xff\x00\x81" + secret.encode(),
    ]
    for content in contents:
        assert kinds_in("see " + base64.b64encode(pack(content)).decode()) == {"assign"}, content


def test_document_report_matches_the_plain_rules(spark, tmp_path):
    # Made-up credentials.
    texts = ["Password: 'abcdefgh1' é api-key=zzzzzzzz", "AKIA" + "Z" * 12 + " AKIA" + "f" * 31, "0" * 32 + "g" + "a" * 40, None, "", "token=1234567"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rules = {
        "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32),
    }
    for r in secret_scan.document_secrets(spark, str(tmp_path)).collect():
        found = {k: [m.span() for m in re.finditer(p, texts[r.doc_id] or "") if len(m[g]) >= n] for k, (p, g, n) in rules.items()}
        spans = sorted((a, i, f"{k}:{a}:{b}") for i, k in enumerate(rules) for a, b in found[k])
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(len(found[k]) for k in rules)
        assert r.base_sha256 == hashlib.sha256(",".join(s for _, _, s in spans).encode()).hexdigest()


def test_secrets_in_wrapped_base64():
    # Made-up credentials; the secret crosses the end of the first line.
    text = b"x" * 40 + b" password=abcdefgh1234 " + b"y " * 60
    for content in (text, gzip.compress(bytes(range(32, 127)) * 2 + text)):
        wrapped = base64.encodebytes(content).decode()
        for one in (wrapped, wrapped.replace("\n", "\r\n"), f"Body:\n\n{wrapped}\nRegards"):
            whole = [f for f in secret_scan.find_secrets(one) if f.kind == "assign"]
            start = one.index(wrapped[:76])
            assert (start, start + len(one[start:].split("\nRegards")[0].rstrip())) in {(f.start, f.end) for f in whole}


def test_page_text(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>One &amp; two</h1><p>First <b>bold</b>\n text<p>Second<div class='comments'><p>Nice!</div></article>"
        "<footer>me</footer>"
    )
    rows = [(1, "http://a.b/1", page), (2, "http://a.b/2", page.replace("Second", "Other")), (3, "http://a.b/3", None), (4, None, "")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts == {1: "One & two\n\nFirst bold text\n\nSecond", 2: "One & two\n\nFirst bold text\n\nOther", 3: "", 4: ""}


def test_pages_of_another_layout_keep_their_text(spark):
    def body(inner):
        return f"<body><nav>Menu</nav><div class=top>Our site</div>{inner}<p class=end>All rights</p></body>"

    pages = [body(f"<article><h1>Title {i}</h1><p>Story {i}</p></article>") for i in range(4)]
    pages += [body(f"<div class=post><h2>Plain {i}</h2><p>Text {i}<p>More</div>") for i in range(3)]
    rows = [(i, None if i % 2 else "http://a.b/", page) for i, page in enumerate(pages * 2)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), keep=["page_id"])
    texts = {r.page_id: r.text for r in found.collect()}
    expected = [f"Title {i}\n\nStory {i}" for i in range(4)] + [f"Plain {i}\n\nText {i}\n\nMore" for i in range(3)]
    assert [texts[i] for i in range(14)] == expected * 2


STORY = "<h1>Title {i}</h1><p>Story {i} of some length, as stories go.</p><h3>Sources</h3><p>Book {i}</p>"
STORY_TEXT = "Title {i}\n\nStory {i} of some length, as stories go.\n\nSources\n\nBook {i}"


@pytest.mark.parametrize("count", [2, 5])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class='layout with-sidebar'><article>STORY</article><div class=sidebar>Read {i} too</div></div>",
        "<div class='layout with-sidebar'><div class=post>STORY</div><div class='left-sidebar'>Read {i} too</div></div>",
        "<article>STORY</article><ol class=commentlist><li>Nice {i}!</ol>",
        "<div class=post>STORY</div><ol class=commentlist><li>Nice {i}!</ol>",
        "<div class=day>Thought {i} of the day</div><article>STORY</article><p>Seen {i} times</p>",
        "<div class=day>Thought {i}</div><div class=post>STORY</div>",
        "<div class=greeting>Welcome to our site</div><div class=post>STORY</div><div class=end>Come again</div>",
        "<div class=greeting>Welcome to our site</div>STORY<div class=end>Come again</div>",
        "<article><header>TITLE</header>REST<section id=comments><article>Nice {i}!</article></section></article>",
        "<article><div class=article-header>TITLE</div>REST</article>",
        "<div class=post><div class=article-header>TITLE</div><div class=text>REST</div></div><div class=site-footer>{i}</div>",
        "<form action=/><div class=greeting>Welcome</div><div class=post>STORY</div></form>",
        "<main><div class=greeting>Welcome</div><div class=post>STORY</div></main><p>Seen {i} times</p>",
    ],
)
def test_pages_give_the_article_and_nothing_else(spark, layout, count):
    title, rest = STORY.split("</h1>")
    layout = layout.replace("STORY", STORY).replace("TITLE", f"{title}</h1>").replace("REST", rest)
    rows = [(i, "http://a.b/", f"<body><nav>Menu</nav>{layout.format(i=i)}</body>") for i in range(count)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: STORY_TEXT.format(i=i) for i in range(count)}


def test_wrappers_mark_repeated_and_optional_groups():
    assert html_text.folded(list("abcbcd")) == ["a", "(b c)+", "d"]
    assert html_text.aligned(["a", "b", "d"], ["a", "(b)+", "c", "d"]) == ["a", "(b)+", "(c)?", "d"]


def test_leaks(spark):
    item = "which river runs past the seven old mills before it meets the northern sea near the harbour town"
    words = [f"filler{i} and then some other thing number {i}" for i in range(400)]
    docs = [(i, " ".join(words[i * 10 : i * 10 + 10])) for i in range(40)] + [(50, None), (51, "")]
    docs += [(60, f"{words[1]} {words[2]} {item} {words[3]}"), (61, item.replace("old", "ancient").replace("town", "city").upper())]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    index = leaks.fit_index(df, spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    found = {r.doc_id: [k.item for k in r.leaks] for r in leaks.find_leaks(df, index).collect() if r.leaks}
    assert found == {60: [7], 61: [7]}


def test_leaks_in_capitals(spark):
    item = "où étaient été élèves écrits à l'école après les études de l'été à évian"
    df = spark.createDataFrame([(1, item.upper()), (2, "rien de tel ici")], "doc_id long, text string")
    index = leaks.fit_index(df, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [len(r.leaks) for r in leaks.find_leaks(df, index).orderBy("doc_id").collect()] == [1, 0]


def test_leaks_of_short_and_reworded_texts(spark):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 8))) for _ in range(3000)]
    common = vocabulary[:60]

    def prose(n):
        return [rng.choice(common if rng.random() < 0.5 else vocabulary) for _ in range(n)]

    cases = [(6, 0), (10, 0), (15, 0), (40, 0), (20, 0.3), (30, 0.3), (80, 0.3)] * 20
    items, docs = [], [(10_000 + i, " ".join(prose(rng.randint(1, 400)))) for i in range(300)]
    for i, (n, replaced) in enumerate(cases):
        text = prose(n)
        items.append((i, " ".join(text)))
        for at in rng.sample(range(n), int(n * replaced)):
            text[at] = prose(1)[0]
        docs.append((i, " ".join(prose(rng.randint(0, 150)) + text + prose(rng.randint(0, 150)))))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    index = leaks.fit_index(df, spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: [k.item for k in r.leaks] for r in leaks.find_leaks(df, index).collect()}
    recall = Counter(case for i, case in enumerate(cases) if i in found[i])
    assert all(recall[case] >= 18 for case in cases), recall
    assert not any(k != i for i, items in found.items() for k in items)


def test_odd_rows_keep_their_number(spark, odd_texts):
    n = len(ODD)
    model = quality.fit([], [])
    assert quality.score_quality(odd_texts, model).count() == n
    assert jaccard.link_texts(odd_texts).count() == n
    assert language.identify_languages(odd_texts, {}).count() == n
    assert secret_scan.scan_texts(odd_texts).count() == n
    assert fingerprints.compare_with_edits(odd_texts).count() == n
    assert sharding.shard_rows(odd_texts, limit=100).count() == n
    empty = odd_texts.limit(0)
    for result in (jaccard.link_texts(empty), sharding.shard_rows(empty), fingerprints.compare_with_edits(empty)):
        assert result.count() == 0
