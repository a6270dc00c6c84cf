"""Source mixes and source differences against plain versions on texts that the tests make up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from postflow.llm import divergence, mixing
from postflow.llm.divergence import audit_sources
from postflow.llm.mixing import measure_texts, mix_sources, source_targets

WORDS = "Red red green blue été 日本 x2y don't house tree <b> of 123   a-b".split(" ")
SCHEMA = "doc_id long, text string, lang string, source string, size string, part int"


def _rows(seed, n, longest=40):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        source = "hot" if i % 3 == 0 else rng.choice(["a", "b", "é", "c", None, ""])
        words = [w for w in WORDS if rng.random() < 0.7] or WORDS
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(longest)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source, "x", 1))
    return rows + [rows[0], (None, None, None, None, None, None), (n, "", "fr", "only", "x", 1), (n + 1, "rare", "fr", "two", "x", 1)]


def _audit(rows, least, most):
    """All differences, term by term."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in found]
        documents[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang, in_lang in documents.items():
        kept = [t for t, n in in_lang.items() if n >= least]
        own = {s: c for (x, s), c in counts.items() if x == lang}
        own[None] = sum(own.values(), Counter())
        p = {}
        for s, c in own.items():
            total = sum(c[t] for t in kept)
            p[s] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for s in own.keys() - {None}:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own.keys() - {None, s}]
            terms = [(p[None][t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item.decode(), -v, r + 1) for r, (v, item) in enumerate(items)}
    return out


@pytest.mark.parametrize("shard_bytes, most_postings", [(1 << 25, 1 << 20), (800, 20)])
def test_differences_equal_a_plain_version(spark, monkeypatch, shard_bytes, most_postings):
    monkeypatch.setattr(divergence, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(divergence.term_frequencies, "__defaults__", (most_postings,))
    rows = _rows(1, 300)
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = [tuple(r) for r in audit_sources(df, 12, 3).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == _audit(rows, 12, 3)
    assert audit_sources(df.limit(0)).count() == 0


def _targets(sizes):
    """Cap, share out what is over, repeat."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    share = dict(zip(names, [5, 2, 1] * len(names)))
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(share[s] for s in free)
        over = {s for s in free if level * share[s] > 3 * sizes[s]}
        for s in over or free:
            target[s] = 3.0 * sizes[s] if over else level * share[s]
        if not over:
            break
        free -= over
        left -= sum(target[s] for s in over)
    return target


def test_mix_meets_its_targets(spark):
    rows = _rows(2, 900)
    df = spark.createDataFrame(rows, SCHEMA)
    sized = measure_texts(df)
    got = mix_sources(sized, source_targets(sized)).collect()
    again = mix_sources(sized.repartition(3), source_targets(sized)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again)) and len(got) == len(rows)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    total, taken, longest = Counter(), Counter(), Counter()
    for r in got:
        assert r.size == size[r.doc_id] and 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        total[r.source] += r.size
        taken[r.source] += r.taken
        longest[r.source] = max(longest[r.source], r.size)
    want = _targets(total)
    for r in got:
        assert r.source_size == total[r.source] and abs(r.target - want[r.source]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 for s in want)
    for s in want:  # complete epochs come first
        epochs = {r.taken // r.size for r in got if r.source == s and r.size}
        assert not epochs or max(epochs) - min(epochs) <= 1
    empty = measure_texts(df.limit(0))
    assert mix_sources(empty, source_targets(empty)).count() == 0


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "s" if i % 2 else "t", 10, 1.0 if i % 4 < 2 else 0.1) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    taken = Counter()
    for r in mix_sources(sized, source_targets(sized, (1.0, 3.0))).where("source = 's'").collect():
        taken[r.doc_id % 4 < 2] += r.taken > 0
    assert taken[True] > 3 * taken[False] > 0
