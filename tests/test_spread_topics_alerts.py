"""Shared links, country topics and country alerts against plain versions."""

import datetime as dt
import json
import os
import re
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from postflow.operators.links import link_spread as spread_of
from postflow.plans.landing import country_topics, link_spread
from postflow.streaming.alerts import country_alerts, watch_countries
from postflow.streaming.landing import read_line_stream, run_to_end
from tests.bruteforce import best_posts, lexicon, load, whole_word
from tests.conftest import DATA_DIR

LINK = re.compile(r"(?:(?<=[ \t\n\r])|^)https?://[^ \t\n\r]+")
FOLDERS = ["sf0.01", "odd"]


def _spread(posts):
    """posts: (tweet_id, author_id, created_at, text)."""
    uses = defaultdict(list)
    for tweet, author, at, text in posts:
        if text is not None and author is not None:
            for link in set(LINK.findall(text)):
                uses[link].append((at, tweet, author))
    out = {}
    for link, found in uses.items():
        found.sort()
        peak = max(len({a for t, _, a in found if s <= t < s + dt.timedelta(seconds=60)}) for s, _, _ in found)
        out[link] = (len(found), len({a for _, _, a in found}), found[0][0], found[0][2], peak)
    return out


def _rows(df):
    return {r.link: (r.posts, r.authors, r.first_at, r.first_author_id, r.peak_authors) for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_link_spread(spark, folder):
    path = os.path.join(DATA_DIR, folder)
    posts = best_posts(load(path, "landing_posts")).values()
    assert _rows(link_spread(spark, path)) == _spread([(p["tweet_id"], p["author_id"], p["created_at"], p["text"]) for p in posts])


def test_links_posted_at_nearly_the_same_time(spark):
    """Made-up posts a few seconds apart, around full minutes and exactly 60 seconds apart."""
    start = dt.datetime(2024, 1, 1, 10, 0, 50)
    texts = ["http://a.b/c", "x http://a.b/c\nhttps://q http://a.b/c", "xhttp://a.b http:// HTTP://a", None, "https://q."]
    posts = [(f"t{i}", None if i % 11 == 5 else f"u{i * i % 7}", start + dt.timedelta(seconds=(i * 37) % 400 // 10 * 10), texts[i % 5])
             for i in range(120)]
    df = spark.createDataFrame(posts, "tweet_id string, author_id string, created_at timestamp, text string")
    assert _rows(spread_of(df)) == _spread(posts)
    assert spread_of(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_country_topics(spark, folder):
    path = os.path.join(DATA_DIR, folder)
    names = lexicon(path)
    skipped = {w for n in names for w in re.findall(r"\w+", n)}
    posts = best_posts(load(path, "landing_posts")).values()
    everywhere, naming, within = Counter(), Counter(), defaultdict(Counter)
    for p in posts:
        found = set(re.findall(r"\w+", LINK.sub("", p["text"] or "").lower())) - skipped
        everywhere.update(found)
        for country in whole_word(p["text"], names):
            naming[country] += 1
            within[country].update(found)
    want = {}
    for country, n in naming.items():
        others = len(posts) - n
        scores = [(Fraction(a, n) - (Fraction(everywhere[w] - a, others) if others else 0), a, w) for w, a in within[country].items()]
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], -s[1], s[2].encode()))[:10]
        want.update({(country, i): (w, a, pytest.approx(float(s))) for i, (s, a, w) in enumerate(best, 1)})
    got = {(r.country, r["rank"]): (r.word, r.posts, r.score) for r in country_topics(spark, path).collect()}
    assert want and got == want


def _alerts(lines, names):
    """lines: (received_at, value)."""
    posts = defaultdict(set)
    for at, value in lines:
        try:
            record = json.loads(value)
        except ValueError:
            continue
        if isinstance(record, dict) and isinstance(record.get("tweet_id"), str):
            for country in whole_word(record.get("text"), names):
                posts[country, at.replace(minute=0, second=0, microsecond=0)].add(record["tweet_id"])
    hour = dt.timedelta(hours=1)
    first = min(at for at, _ in lines).replace(minute=0, second=0, microsecond=0)
    out = {}
    for (country, at), ids in posts.items():
        before = [len(posts.get((country, at - i * hour), ())) for i in range(1, 169)]
        mean = sum(before) / 168
        deviation = (sum((x - mean) ** 2 for x in before) / 168) ** 0.5
        if at >= first + 168 * hour and len(ids) >= 3 and len(ids) > mean + 3 * deviation:
            out[at, country] = (len(ids), pytest.approx(mean), pytest.approx(deviation))
    return out


def _found(df):
    return {(r.received_hour, r.country): (r.posts, r["mean"], r.deviation) for r in df.collect()}


def test_alerts_come_once_however_lines_arrive(spark):
    """Made-up lines over nine days, a busy hour on the last, in mixed order and with a restart."""
    start = dt.datetime(2024, 1, 1, 0, 30)
    lines = []
    for i in range(300):
        at = start + dt.timedelta(hours=i * 7 % 216)
        lines.append((i, at, json.dumps({"tweet_id": f"t{i}", "text": "Peru and Oman" if i % 3 else "Oman"})))
    for i in range(300, 330):
        lines.append((i, start + dt.timedelta(hours=200), json.dumps({"tweet_id": f"t{i % 20}b", "text": "PERU!"})))
    lines.append((400, start + dt.timedelta(hours=210), "not json"))
    lines = [lines[i * 101 % len(lines)] for i in range(len(lines))]
    df = spark.createDataFrame(lines, "line_id long, received_at timestamp, value string")
    names = spark.createDataFrame([("Peru",), ("Oman",)], "name string")
    out, source = tempfile.mkdtemp(prefix="alerts-"), tempfile.mkdtemp(prefix="alerts-src-")
    for half in (0, 1):
        for part in (0, 1):
            df.where(F.col("line_id") % 4 == 2 * half + part).coalesce(1).write.mode("append").parquet(source)
        run_to_end(watch_countries(read_line_stream(spark, source, maxFilesPerTrigger=1), names, f"{out}/a", f"{out}/cp"))
    want = _alerts([(at, value) for _, at, value in lines], ["oman", "peru"])
    assert want and _found(country_alerts(spark, f"{out}/a")) == want
    log = [(r.received_hour, r.country) for r in spark.read.parquet(f"{out}/a/log").collect()]
    assert len(log) == len(set(log)) and set(log) >= set(want)
