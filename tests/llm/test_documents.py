"""Near copies, repeats, benchmark leaks, language-model scores and the pipeline against plain versions."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from postflow.llm import repeats
from postflow.llm.decontamination import find_leaks
from postflow.llm.ppm import score_texts
from postflow.llm.repeats import remove_repeats
from postflow.llm.simhash import near_duplicate_groups

WORDS = [a + b for a in "ka lo mi nu pe ra si to vu".split() for b in "ba de fi go hu".split()]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(12):
        base = _text(rng, 200).split()
        for _ in range(12):
            changed = base.copy()
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(200)] = "zz"
            texts.append(" ".join(changed))
    texts += [None, "", " \n", "one two", "ONE two", texts[0], texts[0]]
    prints = [_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            label[i] = min(label[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id)
           for r in near_duplicate_groups(_docs(spark, list(enumerate(texts)))).collect()}
    assert got == {i: (prints[i], label[i]) for i in range(len(texts))}
    assert near_duplicate_groups(_docs(spark, [])).count() == 0


def _without_repeats(rows, length):
    first = {}
    for i, t in sorted(rows, key=lambda r: r[0]):
        for j in range(len(t) - length + 1):
            first.setdefault(t[j: j + length], i)
    out = []
    for i, t in rows:
        gone = bytearray(len(t))
        for j in range(len(t) - length + 1):
            if first[t[j: j + length]] < i:
                gone[j: j + length] = b"\1" * length
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out.append((i, len(t), sum(gone), spans, bytes(c for c, g in zip(t, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [4000, 1 << 24])
def test_repeats_equal_brute_force_however_blocks_are_cut(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    passages = ["".join(rng.choice("ab é") for _ in range(rng.randrange(30, 160))) for _ in range(25)]
    passages += ["x" * 200, "be " * 80]
    rows = [(i, "".join(rng.choice(passages + [f"q{i} "]) for _ in range(rng.randrange(7)))) for i in range(120)]
    rows += [(7, passages[0] + passages[1]), (200, None), (201, "")]
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(_docs(spark, rows)).collect())
    assert got == _without_repeats([(i, (t or "").encode()) for i, t in rows], 50)


def test_leaks_with_other_numbers_and_names(spark):
    item = "Then Alice has 12 red apples and gives 5 apples to Dan before the long trip home of 4 miles today."
    docs = [
        (1, "Well. Then Bob has 7 red apples and gives 3 apples to Carol before the long trip home of 9 miles today. Yes."),
        (2, "Then Bob has 7 red apples and gives 7 apples to Bob before the long trip home of 9 miles today."),
        (3, item), (3, item), (4, None), (5, ""), (6, "1 2 3 4 5 6 7 8 9 10 11"), (7, "quite another text " * 50),
    ]
    benchmark = spark.createDataFrame([(5, item), (9, item), (6, None), (7, "too short"), (8, "3 1 4 1 5 9 2 6")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_leaks(_docs(spark, docs), benchmark).collect())
    assert got == [(1, 5), (3, 5)]
    assert find_leaks(_docs(spark, []), benchmark).count() == 0


def _leaks(spark, item, *texts):
    """Which of the texts hold the item."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return sorted(r.doc_id for r in find_leaks(_docs(spark, list(enumerate(texts))), benchmark).collect())


def test_leaks_whose_sentences_start_with_names(spark):
    item = "Alice has 12 apples. Alice gives 5 to Dan."
    assert _leaks(spark, item, "Bob has 7 apples. Bob gives 3 to Carol.", "Bob has 7 apples.\nBob gives 3 to Carol.",
                  "Bob has 7 apples. Carol gives 7 to Carol.") == [0, 1]


def test_leaks_however_words_are_marked(spark):
    item = "green apples fall on seven quiet roofs at night"
    assert _leaks(spark, item, "(((((*_green_*))))) apples fall, on seven quiet roofs!!!!!!! at night", "?????? !!!!!! ,,,") == [0]


def test_leaks_equal_counting_windows_with_a_common_opening(spark):
    """Documents hold an item if they have four fifths of its windows, whatever other items share with it."""
    rng = random.Random(12)
    opening = "which of the following is correct"
    items = [f"{opening} {_text(rng, rng.randrange(3, 30))}" for _ in range(60)]
    docs = [f"{_text(rng, 5)} {opening} {_text(rng, 20)}" for _ in range(60)]
    for item in items[:40]:
        words = item.split()
        words[rng.randrange(len(words))] = "zz"
        docs.append(f"{_text(rng, 5)} {' '.join(words)} {_text(rng, 5)}")

    def windows(text):
        words = text.split()
        return [tuple(words[i: i + 5]) for i in range(len(words) - 4)]

    want = []
    for d, doc in enumerate(docs):
        have = set(windows(doc))
        for i, item in enumerate(items):
            share = [w in have for w in windows(item)]
            if sum(share) >= 0.8 * len(share):
                want.append((d, i))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = find_leaks(_docs(spark, list(enumerate(docs))), benchmark)
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == sorted(want) and want


def test_leaks_with_one_inconsistent_value(spark):
    words = _text(random.Random(8), 60).split()
    words[10] = words[40] = "12"
    item = " ".join(words)
    words[40] = "13"
    assert _leaks(spark, item, " ".join(words), item.upper(), " ".join(words[:30])) == [0, 1]


def test_leaks_dense_in_numbers_and_units(spark):
    item = "What is 12 km plus 7 km minus 3 km in miles?"
    assert _leaks(spark, item, "What is 15 km plus 8 km minus 4 km in miles?", "So: What is 9 m plus 5 m minus 2 m in yards?",
                  "7 km 8 km 9 km 10 km 11 km 12 km", "What is 15 km plus 15 km minus 15 km in miles?") == [0, 1]


def test_language_model_scores(spark):
    rng = random.Random(6)
    rows = [(i, _text(rng, rng.randrange(1, 80))) for i in range(60)] + [(100, None), (101, ""), (102, " A\n B "), (102, " A\n B ")]
    got = {r.doc_id: r for r in score_texts(_docs(spark, rows), "doc_id % 10 != 0").collect()}
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for i, t in rows}
    counts = Counter(w for i, _ in rows if i % 10 for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, found in tokens.items():
        want = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in found)
        assert got[i].base_score == pytest.approx(want, abs=1e-6)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(found), sum(w in counts for w in found), n)
        assert got[i].score < 0
    # Words from the training vocabulary are likelier than the same letters in disorder.
    mixed = score_texts(_docs(spark, rows[:50] + [(60, "kaba lode mifi"), (70, "abka edol fiim")]), "doc_id % 10 != 0")
    mixed = {r.doc_id: r.score for r in mixed.collect()}
    assert mixed[60] > mixed[70]


def _plain_ppm(training, text, order=5):
    """log10 of a text's probability under method C with exclusion, one byte after another."""
    end = "\n"

    def read(t):
        return (" ".join((t or "").lower().split()) + end).encode()

    seen = {}
    for t in map(read, training):
        padded = end.encode() * order + t
        for i in range(order, len(padded)):
            for k in range(order + 1):
                seen.setdefault(padded[i - k: i], Counter())[padded[i]] += 1
    total = 0.0
    padded = end.encode() * order + read(text)
    for i in range(order, len(padded)):
        excluded = set()
        for k in range(order, -1, -1):
            counts = seen.get(padded[i - k: i])
            if counts is None:
                continue
            left = {b: n for b, n in counts.items() if b not in excluded}
            whole = sum(left.values()) + len(left)
            if padded[i] in left:
                total += math.log10(left[padded[i]] / whole)
                break
            if left:
                total += math.log10(len(left) / whole)
            excluded |= counts.keys()
        else:
            total -= math.log10(max(1, 256 - len(excluded)))
    return total


def test_language_model_equals_a_plain_one(spark):
    rng = random.Random(21)
    texts = ["".join(rng.choice("aab c\n") for _ in range(rng.randrange(30))) for _ in range(40)]
    texts += ["abc é zz", None, "", "a" * 300, texts[0]]
    got = {r.doc_id: r.score for r in score_texts(_docs(spark, list(enumerate(texts))), "doc_id < 25").collect()}
    for i, text in enumerate(texts):
        assert got[i] == pytest.approx(_plain_ppm(texts[:25], text), abs=1e-4)


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(7)
    texts = [_text(rng, 120) for _ in range(30)]
    item = texts[3].split(" ", 60)[-1]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(texts)]
    rows += [(50, texts[0], None, None, None), (0, texts[0], "en", "a", 5), (51, None, "en", "a", 0), (52, "short", "en", "a", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    schema += "".join(f", {c} string" for c in ("block", "kept", "n_bytes", "_key", "key", "row", "bucket"))
    rows = [(*r, *[str(r[0])] * 7) for r in rows]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert got == [i for i in range(30) if i != 3]
    nothing = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, str(tmp_path)).count() == 0


def test_pipeline_judges_rows_without_an_id_one_by_one(spark, tmp_path):
    rng = random.Random(9)
    a, b, c = (_text(rng, 120) for _ in range(3))
    spark.createDataFrame([(1, c)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, a, "en", None, 1), (None, b, "en", None, 1), (None, b, "en", None, 1), (None, c, "en", None, 1),
            (None, "short", "en", None, 1), (4, a, "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    def left(stage):
        return sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, str(tmp_path)).collect())

    assert left(corpus_pipeline.quality_rules) == sorted([(0, a), (0, b), (0, b), (0, c), (4, a)])
    assert left(corpus_pipeline.near_duplicates) == sorted([(0, b), (0, c), (0, "short"), (4, a)])
    assert left(corpus_pipeline.benchmark_leaks) == sorted([(0, a), (0, b), (0, b), (0, "short"), (4, a)])


def test_pipeline_decodes_what_it_encodes(spark):
    texts = ["one two", "", None, "a\rb  c é"]
    got = corpus_pipeline.token_ids(spark, _docs(spark, list(enumerate(texts))), "").collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t or "" for i, t in enumerate(texts)}
