"""Operators on single texts: main text, language, quality, fingerprints and url rules."""

from __future__ import annotations

import hashlib
import time
import tracemalloc

import numpy as np
import pytest

from tessera.llm.fingerprints import banded_terms, compare_edited, fingerprint_documents
from tessera.llm.language import UNDETERMINED, LanguageModel, language_of, learn_languages
from tessera.llm.main_text import BlockField, extract_main_text, labelled_pages, leaf_blocks
from tessera.llm.quality import QualityModel, learn_quality, quality_of
from tessera.llm.url_rules import judge_urls, rule_table
from tessera.llm.words import blocks, run_hashes


def test_url_rules_match_checking_every_rule(spark):
    rules = [("org", "/", "allow"), ("example.org", "/a/", "block"), ("b.example.org", "/a", "allow"), ("net", "/", "block"),
             ("x.net", "/", "block"), ("x.net", "/", "allow")]
    urls = [None, "", "no scheme", "http://", "http://ORG/", "http://org", "https://example.org/a/b?c", "https://b.example.org/a/b#c",
            "https://www.b.example.org/ab", "http://notexample.org/a/", "http://a.x.net/", "http://x.net/q", "http://x.net/q",
            "http://é.org/ü", "http://a..org/", "ftp://y.com/" + "long/" * 3000]

    def judge(url: str | None) -> tuple:
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path, host = rest[len(host):].split("?")[0].split("#")[0], host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id bigint, url string, host string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rule_table(spark, rules)).collect() == []
    assert {r.verdict for r in judge_urls(pages, rule_table(spark, [])).collect()} == {"allow"}


FIELD = BlockField(labelled_pages(30), steps=20)
# made-up pages
ARTICLE = "<h1>A title</h1><p>First &amp; <b>bold</b>\n  words<br>here, quite some of them.<p>Second paragraph, unclosed.<ul><li>An item.</ul>"
TEXT = "A title\nFirst & bold words here, quite some of them.\nSecond paragraph, unclosed.\nAn item."


@pytest.mark.parametrize("page", [
    f"<html><head><title>A title</title><script>if (1 < 2) '<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
    f"<article>{ARTICLE}</article><footer>&copy; us</footer></body></html>",
    f"<body><div class='menu'><a href=/>Home</a><a href=/b>Next</a></div><main>{ARTICLE}<aside>Buy this now.</aside></main>"
    "<section id=comments><h3>Comments</h3><p>I like it very much.</p></section><form><label>Mail</label><button>Send</button></form>",
])
def test_main_text_keeps_the_article_only(spark, page):
    rows = [(0, "u", page), (1, None, None), (2, "u", ""), (3, "u", "<nav><a href=/>Home</a></nav>")]
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_main_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: ("u", TEXT, len(TEXT)), 1: (None, "", 0), 2: ("u", "", 0), 3: ("u", "", 0)}


@pytest.mark.parametrize("unit", ["<a ", '<a "', "<a '\"", "<div>x", "<p class='", "</a ", "<!-- "])
def test_long_broken_pages_take_seconds(unit):
    start = time.process_time()
    BlockField.decode(FIELD, leaf_blocks(unit * (1_000_000 // len(unit))))
    assert time.process_time() - start < 60


def test_main_text_of_empty_tables_and_clashing_names(spark):
    rows = spark.createDataFrame([(1, None, f"<article>{ARTICLE}</article>", "a", 2)], "page_id int, url string, html string, text string, page int")
    assert [tuple(r) for r in extract_main_text(rows).collect()] == [(1, None, TEXT, len(TEXT))]
    assert extract_main_text(rows.limit(0)).collect() == []


def invented(rng: np.random.Generator, letters: str, words: int) -> str:
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(words))


def test_languages_are_told_apart(spark, documents):
    rng = np.random.default_rng(3)
    alphabets = {"aa": "aeioulmn", "bb": "aeioukrz", "cc": "öäüßxy"}  # made-up languages
    langs = [list(alphabets)[i % 3] for i in range(90)]
    texts = [invented(rng, alphabets[lang], int(rng.integers(20, 60))) for lang in langs]
    docs = documents(texts + [None, "", "12 !?", "A" * 200_000], lang=langs + ["aa", None, "bb", None])
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    found = {r.doc_id: r.found for r in docs.select("doc_id", language_of(docs["text"], model).alias("found")).collect()}
    held_out = range(1, 90, 2)
    assert sum(found[i].lang == langs[i] for i in held_out) > 0.95 * len(held_out)
    assert {found[i].lang for i in (90, 91, 92)} == {UNDETERMINED} and found[93].lang in alphabets
    assert all(0 <= r.score <= 1 for r in found.values())
    assert learn_languages(docs.limit(0)) is None
    assert docs.select(language_of(docs["text"], None)["lang"]).distinct().first()[0] == UNDETERMINED


def test_neighbours_do_not_change_a_score():
    rng = np.random.default_rng(8)
    model = LanguageModel({"aa": invented(rng, "aeioulmn", 900), "bb": invented(rng, "aeioukrz", 900)})
    text = invented(rng, "aeioulmn", 50)
    for other in ("İ" * 250, "", "漢字" * 300, text * 40):
        assert model.rates([other, text, other])[1].tolist() == model.rates([text])[0].tolist()
        assert model.rates([text, other])[1].tolist() == model.rates([other])[0].tolist()


def test_workers_keep_little_memory_between_texts(monkeypatch):
    monkeypatch.setattr("tessera.llm.words._held_powers", {})
    tracemalloc.start()
    try:
        for bits in range(18, 10, -1):
            run_hashes(np.ones((1 << bits) - 1, np.uint64), np.array([0]), np.array([5]))
        assert tracemalloc.get_traced_memory()[0] < 2.1 * 8 * (1 << 18)  # two rows of powers, whatever the sizes
    finally:
        tracemalloc.stop()


def test_scores_do_not_depend_on_the_words_looked_up_at_once(monkeypatch):
    texts = ["good words stand here", None, "", "bad BAD 123 bad", "x", " ", "one two three four five six"]
    model = QualityModel(texts, [1, 0, 0, 0, 1, 0, 1])
    whole = model.pool(texts)
    monkeypatch.setattr("tessera.llm.quality.LOOKED_UP", 3)
    assert (model.pool(texts) == whole).all() and np.count_nonzero(whole.any(1)) == 4


def test_quality_is_learned(spark, documents):
    rng = np.random.default_rng(4)
    labels = [i % 2 for i in range(400)]
    texts = [invented(rng, "aeiostrn", 40) if good else " ".join(["BUY!!!", "now $$$"][int(k)] for k in rng.integers(0, 2, 30))
             for good in labels]
    docs = documents(texts + [None, ""])
    marks = spark.createDataFrame(list(enumerate(labels)) + [(400, None), (999, 1)], "doc_id bigint, quality int")
    model = learn_quality(docs, marks.where("doc_id < 300 or doc_id >= 400"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality_of(docs["text"], model)).collect()}
    assert all((scores[i] >= 0.5) == (labels[i] == 1) for i in range(300, 400))
    assert scores[400] == scores[401] and 0 <= scores[400] <= 1
    assert learn_quality(docs.limit(0), marks) is None


def test_fingerprints_of_edited_texts(documents):
    rng = np.random.default_rng(5)
    texts = [invented(rng, "aeioustrnlm", int(n)) for n in rng.integers(20, 300, 60)] + [None, "", "é", "x " * 5000]
    texts.append(texts[0])
    docs = documents(texts)
    plain = [t or "" for t in texts]
    rows = {r.doc_id: r for r in compare_edited(docs).collect()}
    for i, text in enumerate(plain):
        half = len(text) // 2
        edited = text[:len(text) - half] + plain[i - 1][:half]  # the next one by descending id
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
    assert rows[0].fingerprint == rows[64].fingerprint and rows[60].fingerprint == rows[61].fingerprint
    assert {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()} == {i: r.fingerprint for i, r in rows.items()}
    assert np.mean([rows[i].near_edited for i in range(60)]) > 2 * np.mean([rows[i].near_next for i in range(1, 60)])
    assert compare_edited(docs.limit(0)).collect() == []


def test_terms_are_kept_by_their_exact_number_of_documents(documents, monkeypatch):
    """Very many rare words don't bring each other into the band, also if tasks count few terms at a time."""
    monkeypatch.setattr("tessera.llm.fingerprints.COUNTED_TERMS", 500)
    texts = [" ".join(["all", f"half{i % 2}", f"ten{i // 10}", *[f"own{i}x{j}" for j in range(200)]] * 2) for i in range(100)] + [None]
    docs = documents(texts)

    def hashes(words: list[str]) -> list[int]:
        return sorted(next(blocks([" ".join(words)]))[1].hashes.tolist())

    tens = [f"ten{i}" for i in range(10)]
    assert banded_terms(docs, band=(0.3, 0.6)).tolist() == hashes(tens)
    assert banded_terms(docs, band=(0.1, 0.6)).tolist() == hashes([*tens, "half0", "half1"])
    assert banded_terms(docs, band=(0.1, 0.6), most=5).tolist() == hashes(["half0", "half1"])
    assert banded_terms(docs.limit(0)).tolist() == []


def test_fingerprints_do_not_depend_on_the_terms_held_in_memory(documents):
    rng = np.random.default_rng(8)
    words = ["".join(map(chr, rng.integers(97, 123, 5))) for _ in range(300)]
    docs = documents([None, "", *(" ".join(words[int(300 * x ** 2)] for x in rng.random(60)) for _ in range(120))])
    whole, alone = sorted(compare_edited(docs).collect()), sorted(fingerprint_documents(docs).collect())
    for most in (0, 40):
        assert len(banded_terms(docs, most=most)) <= most < len(banded_terms(docs))
        assert sorted(compare_edited(docs, most=most).collect()) == whole
        assert sorted(fingerprint_documents(docs, most=most).collect()) == alone
