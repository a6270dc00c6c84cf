"""Piece encoding, token counts, URL rules, languages and quality on texts that the tests make up."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece

from postflow.llm.language import identify, learn as learn_languages
from postflow.llm.passage_quality import learn as learn_quality, score_texts
from postflow.llm.pieces import PieceCodec, default_model, encode_texts
from postflow.llm.quality_rules import judge_texts
from postflow.llm.token_counts import count_tokens
from postflow.llm.url_filters import GlobAutomaton, judge_urls, read_rules

ODD = [None, "", " ", "\n\n", "a", "  a b  ", "x" * 5000, "日本語 😀\t😀é", "▁▁a ▁b", "<s> </s> <0x0A>", "\x00\x01", "be " * 4000,
       "int a = f(b);\r\nreturn a;\r\n"]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load(default_model())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model())


def test_ids_and_texts_equal_the_library(codec, library):
    rng = random.Random(1)
    letters = "ab cdeth  \n\t\r\r;){}▁éñ日😀.,<>01the and ing" + "".join(map(chr, range(32)))
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(3000)]
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    decoded = codec.decode(ids, offsets).to_pylist()
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert ids[offsets[i]: offsets[i + 1]].tolist() == want
        assert decoded[i] == library.decode(want)


def test_words_with_one_hash_are_encoded_apart(codec, library):
    """A Thue-Morse word and its complement collide under polynomial hashes modulo a power of two."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    texts = [word, word.translate(str.maketrans("ab", "ba")), word]
    ids, offsets = codec.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        library.encode(t, add_bos=True, add_eos=True) for t in texts]


def test_any_ids_decode_like_the_library(codec, library):
    rng = random.Random(2)
    many = [[rng.randrange(3, 259) if rng.random() < 0.4 else rng.randrange(32000) for _ in range(rng.randrange(9))]
            for _ in range(2000)]
    flat = pa.array([x for ids in many for x in ids], pa.uint32()).to_numpy()
    offsets = pa.array([sum(map(len, many[:i])) for i in range(len(many) + 1)]).to_numpy()
    assert codec.decode(flat, offsets).to_pylist() == [library.decode(ids) for ids in many]


def test_encode_texts_keeps_repeated_rows_and_ignores_other_columns(spark):
    rows = [(1, "a b", 7), (1, "a b", 7), (None, None, None)]
    got = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), default_model()).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.decoded) for r in got) == [(0, 2, ""), (1, 4, "a b"), (1, 4, "a b")]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(empty, default_model()).count() == 0
    assert encode_texts(empty, default_model(), decode=False).columns == ["doc_id", "n_tokens", "token_ids"]


def test_counts_equal_a_unigram_model_of_the_library(spark):
    """The library segments with the same pieces and scores once the model is marked as a unigram model."""
    import math

    from sentencepiece import sentencepiece_model_pb2 as protocol

    model = protocol.ModelProto()
    with open(default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    ordinary = [p for p in model.pieces if p.type == 1]
    harmonic = math.log(sum(1 / (r + 1) for r in range(len(ordinary))))
    for rank, piece in enumerate(ordinary):
        piece.score = -math.log(rank + 1) - harmonic
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [t for t in ODD if t is None or len(t) < 4000] + ["The quick brown fox jumps over the lazy dog.", "naïve façade"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(df, default_model()).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_url_rules(spark):
    urls = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "https://EXAMPLE.net/en/1?q=2": ("example.net", "/en/1", "example.net/en/", "allow"),
        "https://m.example.net/EN/1": ("m.example.net", "/EN/1", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://x.example.com/de/#t": ("x.example.com", "/de/", "example.com/de/", "block"),
        "https://a.com/x.example.com/de/": ("a.com", "/x.example.com/de/", None, "allow"),
        "https://a.org/fr/b": ("a.org", "/fr/b", "org/fr/", "allow"),
        "https://my-casino.com/": ("my-casino.com", "/", None, "block"),
        "https://my-casino.com": ("my-casino.com", "", None, "block"),
        "https://my-casino.com?a=/b": ("my-casino.com", "", None, "block"),
        "https://casinos-of-history.com/": ("casinos-of-history.com", "/", None, "allow"),
        "https://m.free-bets.a.com/": ("m.free-bets.a.com", "/", None, "block"),
        "https://a.com/casino/": ("a.com", "/casino/", None, "allow"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://a.com/" + "y" * 3000: ("a.com", "/" + "y" * 3000, None, "allow"),
    }
    df = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df).collect()} == urls


def test_thousands_of_globs_match_like_regular_expressions():
    rng = random.Random(13)
    letters = ["a", "b", "/", ".", "é"]
    globs = ["".join(rng.choice([*letters, "*", "**", "?"]) for _ in range(rng.randrange(1, 9))) for _ in range(3000)]
    texts = ["", *("".join(rng.choice(letters[:4]) for _ in range(rng.randrange(9))) for _ in range(300)), "aéb"]
    found = GlobAutomaton(globs).match(pa.array(texts, pa.large_string()))
    for i, glob in enumerate(globs):
        # Runs of stars are one: it crosses slashes if any two of them do.
        pattern = b"".join(
            (b".*" if len(t) > 1 else b"[^/]*") if t[:1] == b"*" else b"[^/]" if t == b"?" else re.escape(t)
            for t in re.findall(rb"\*+|[^*]", glob.encode()))
        assert found[:, i].tolist() == [bool(re.fullmatch(pattern, t.encode(), re.S)) for t in texts], glob


def test_rules_come_from_a_table(spark):
    rows = [("net/", "block"), ("a.net/", "allow"), ("a.net/", "block"), ("org/", None), (None, "block"), ("com/", "other")]
    rules = read_rules(spark.createDataFrame(rows, "rule string, verdict string"))
    assert [(r.text, r.verdict) for r in rules] == [("a.net/", "allow"), ("net/", "block")]
    with pytest.raises(ValueError):
        read_rules(spark.createDataFrame(rows, "rule string, verdict string"), most=1)
    urls = spark.createDataFrame([("http://a.net/",), ("http://b.net/",), ("http://b.org/",)], "url string")
    assert [r.verdict for r in judge_urls(urls, rules=rules).collect()] == ["allow", "block", "allow"]


def _prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(3)
    words = {"en": "the of and with other thing where which".split(), "de": "der die und nicht schon auch über".split()}
    rows = [(i, lang, _prose(rng, words[lang], 60)) for i, lang in enumerate(["en", "de"] * 40)] + [(99, None, "x"), (98, "en", None)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    tests = [(1, "which other things"), (2, "nicht über"), (3, None), (4, "12 + 3 😀"), (5, ""), (5, "")]
    got = identify(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in got) == [(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (5, "und")]
    assert all(0 <= r.score <= 1 for r in got)


def test_attention_finds_junk_in_part_of_a_text(spark):
    rng = random.Random(4)
    words = "the of and with other thing where which red green".split()
    docs, labels = [], []
    for i in range(160):
        text = _prose(rng, words, 130)
        if i % 2:
            text += " " + " ".join(w + "###" for w in _prose(rng, words, 70).split())
        docs.append((i, text))
        labels.append((i, 1 - i % 2))
    docs = spark.createDataFrame(docs + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = learn_quality(docs, labels.where("doc_id < 120"))
    got = {r.doc_id: r.score for r in score_texts(docs, model).collect()}
    assert len(got) == 162 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.5) == (i % 2 == 0) for i in range(120, 160))


def test_quality_without_labels_to_tell_apart(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert all(r.score > 0.99 for r in score_texts(docs, learn_quality(docs, labels)).collect())
    model = learn_quality(docs.limit(0), labels.limit(0))
    assert [r.score for r in score_texts(docs, model).collect()] == [0.5, 0.5]
    assert score_texts(docs.limit(0), model).count() == 0


def test_quality_counts_equal_brute_force_and_junk_goes(spark):
    rng = random.Random(5)
    words = "the of and with other thing where which red green blue house".split()
    texts = [_prose(rng, words, rng.randrange(60, 300)) + "." for _ in range(300)]
    texts += ["# " + " ".join(w + "*$%" for w in t.split()) for t in texts[:4]]
    texts += [None, "", "a b", "a\na\nb\n \n \na", "x y z x y z q", "| a\x0bb\xa0c |", "be " * 3000]
    df = spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in judge_texts(df).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        again = {j + k for j in range(len(found) - 2) if windows[tuple(found[j: j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(found) < 50 or 100 * len(again) > 50 * len(found))
        assert r.kept == (not r.base_failed and i < 300)


def test_few_texts_are_judged_by_their_own_language(spark):
    rng = random.Random(6)
    english = "the of and with other thing where which red green blue house".split()
    german = "Verwaltungsgericht Zusammenarbeit Bundesregierung Wissenschaft Gesellschaft zwischen unterschiedlichen".split()
    german += "Entwicklungen Rechtsprechung Geschwindigkeit verschiedene Universität".split()
    rows = [(i, _prose(rng, english, 100), "en", "web") for i in range(150)]
    rows += [(i, _prose(rng, german, 100), "de", "law" if i % 3 else "web") for i in range(200, 212)]
    rows += [(300, " ".join(w + "*$%" for w in _prose(rng, english, 100).split()), "en", "small")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in judge_texts(df).where("NOT kept").collect()] == [300]
