"""Wire-line and page jobs against plain-Python versions, and streaming
jobs against their batch counterparts."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from postflow.plans import facts, landing, lines
from tests import bruteforce as bf
from tests.compare import diff, spark_rows
from tests.conftest import DATA_DIR

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
COUNTS = ["like_count", "reply_count", "quote_count", "author_followers_count", "author_following_count", "author_tweet_count"]
STRINGS = ["tweet_id", "text", "author_id", "author_username"]


@pytest.fixture(params=["sf0.01", "odd"])
def tables_dir(request):
    return os.path.join(DATA_DIR, request.param)


def parse(value):
    obj = bf.parse_line(value)
    rec = {}
    for k in STRINGS:
        v = None if obj is None else obj.get(k)
        rec[k] = v if isinstance(v, str) else (None if v is None or isinstance(v, (dict, list)) else (str(v).lower() if isinstance(v, bool) else str(v)))
    for k in COUNTS:
        v = None if obj is None else obj.get(k)
        rec[k] = v if isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX else None
    v = None if obj is None else obj.get("verified")
    rec["verified"] = v if isinstance(v, bool) else None
    v = None if obj is None else obj.get("created_at")
    rec["created_at"] = bf.parse_time(v) if isinstance(v, str) else None
    rec["ok"] = obj is not None
    return rec


def parsed_lines(tables_dir):
    return [(r, parse(r["value"])) for r in bf.load(tables_dir, "post_lines")]


def test_parse_post_lines(spark, tables_dir):
    want = Counter()
    for r, p in parsed_lines(tables_dir):
        ts = p["created_at"]
        want[(r["line_id"], p["tweet_id"], p["text"], ts, p["like_count"], p["reply_count"], p["quote_count"],
              p["author_id"], p["author_username"], p["verified"], p["author_followers_count"],
              p["author_following_count"], p["author_tweet_count"], *(bf.hk(ts) or (None,) * 4))] += 1
    got = spark_rows(lines.parse_post_lines(spark, tables_dir))
    assert got == want, diff(got, want)


def status(p):
    if not p["ok"]:
        return "unparsable"
    if p["tweet_id"] is None or p["tweet_id"].strip() == "":
        return "missing_id"
    if p["author_id"] is None or p["author_id"].strip() == "":
        return "missing_author"
    if p["created_at"] is None:
        return "missing_time"
    return "valid"


def test_split_invalid_lines(spark, tables_dir):
    want = Counter((r["line_id"], status(p)) for r, p in parsed_lines(tables_dir))
    got = spark_rows(lines.split_invalid_lines(spark, tables_dir))
    assert got == want, diff(got, want)


def test_new_posts_and_late_arrivals(spark, tables_dir):
    landed = {r["tweet_id"] for r in bf.load(tables_dir, "landing_posts") if r["tweet_id"] is not None}
    per = defaultdict(list)
    late = defaultdict(list)
    for r, p in parsed_lines(tables_dir):
        if p["tweet_id"] is not None:
            per[p["tweet_id"]].append((r["line_id"], p["like_count"]))
        if p["created_at"] is not None:
            lag = (r["received_at"] - p["created_at"]) // dt.timedelta(seconds=1)
            late[r["received_at"].date()].append((lag, p["created_at"]))
    want = Counter()
    for i, ls in per.items():
        if i not in landed:
            likes = [x for _, x in ls if x is not None]
            want[(i, min(l for l, _ in ls), len(ls), max(likes) if likes else None)] += 1
    got = spark_rows(lines.new_posts(spark, tables_dir))
    assert got == want, diff(got, want)
    want_late = Counter((d, len(v), sum(1 for g, _ in v if g > 3600), max(g for g, _ in v), min(c for _, c in v))
                        for d, v in late.items())
    got_late = spark_rows(lines.late_arrival_report(spark, tables_dir))
    assert got_late == want_late, diff(got_late, want_late)


def test_mention_rollups(spark, tables_dir):
    posts, _ = bf.exact_dims(tables_dir)
    names = bf.lexicon(tables_dir)
    pairs, day_country, country, total = Counter(), Counter(), Counter(), 0
    hour_country = defaultdict(Counter)
    for p in posts.values():
        found = bf.whole_word(p["text"], names)
        if not found:
            continue
        total += 1
        d = dt.date(*p["H"][:3])
        for i, a in enumerate(found):
            day_country[(d, a)] += 1
            country[a] += 1
            hour_country[p["H"]][a] += 1
            for b in found[i + 1:]:
                pairs[(a, b)] += 1
    assert spark_rows(facts.country_cooccurrence(spark, tables_dir)) == Counter((a, b, n) for (a, b), n in pairs.items())
    want = Counter([("day_country", d, c, n) for (d, c), n in day_country.items()]
                   + [("country", None, c, n) for c, n in country.items()] + [("total", None, None, total)])
    got = spark_rows(facts.country_mentions_rollup(spark, tables_dir))
    assert got == want, diff(got, want)
    want_top = Counter()
    for H, cnt in hour_country.items():
        c, n = min(cnt.items(), key=lambda kv: (-kv[1], kv[0]))
        want_top[(*H, c, n)] += 1
    assert spark_rows(facts.top_country_per_hour_exact(spark, tables_dir)) == want_top


def test_lookback_fact_is_the_window_of_the_exact_fact(spark, tables_dir):
    full = bf.exact_fact(tables_dir)
    start, end = dt.datetime(2026, 3, 14, 23), dt.datetime(2026, 3, 19, 18)
    want = {H: v for H, v in full.items() if start <= dt.datetime(*H) < end}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in landing.lookback_hourly_fact(spark, tables_dir).collect()}
    assert got == want
