"""Whole-word matching with long name lists, and posts located by name."""

import json
import os
import random
import re

from postflow.functions import lexicon
from postflow.operators.mentions import exact_mentions, literal_mentions
from postflow.operators.pages import located_posts
from postflow.schemas import PAGE
from tests.compare import spark_rows
from tests.conftest import DATA_DIR


def test_mentions_do_not_depend_on_the_way_of_matching(spark, monkeypatch):
    path = os.path.join(DATA_DIR, "odd")
    posts = spark.read.parquet(f"{path}/post_dimension.parquet")
    names = spark.read.parquet(f"{path}/country_lexicon.parquet")
    unique = posts.where("tweet_id IS NOT NULL").dropDuplicates(["tweet_id"]).checkpoint()
    short = spark_rows(literal_mentions(posts, names)), spark_rows(exact_mentions(unique, names))
    monkeypatch.setattr(lexicon, "INLINE_NAMES", 3)
    assert (spark_rows(literal_mentions(posts, names)), spark_rows(exact_mentions(unique, names))) == short


def test_posts_are_located_by_place_or_else_by_text(spark):
    """Pages made up for the test."""
    places = [{"id": "p", "name": "Giza", "country": "Egypt"}, {"id": "q", "name": "Paris", "country": "France"},
              {"id": "r", "name": "Paris", "country": "United States"}, {"id": "s", "name": "Nowhere", "country": " "},
              {"id": "t", "name": " ", "country": "Peru"}, {"id": "u", "name": "New Giza", "country": "Oman"}]
    posts = [("1", "Paris", "p"), ("2", "in PARIS, not giza_", None), ("3", "new giza and giza", "s"), ("4", None, "zz"),
             ("5", "peru nowhere", None), ("1", "again", None), (None, "Giza", None)]
    page = {"page_id": 1, "data": [{"id": i, "text": t, "geo": {"place_id": p}} for i, t, p in posts], "includes": {"places": places}}
    pages = spark.read.schema(PAGE).json(spark.sparkContext.parallelize([json.dumps(page)]))
    got = {r.tweet_id: (r.countries, r.source) for r in located_posts(pages).collect()}
    assert got == {"1": (["Egypt"], "place"), "2": (["France", "United States"], "text"), "3": (["Egypt", "Oman"], "text"),
                   "4": ([], "none"), "5": (["Peru"], "text")}


def test_located_posts_equal_a_plain_version(spark):
    pages = spark.read.schema(PAGE).parquet(os.path.join(DATA_DIR, "odd", "search_responses.parquet"))
    rows = sorted(pages.select("page_id", "data", "includes").collect(), key=lambda r: r.page_id)
    names = {}
    for r in rows:
        for p in (r.includes and r.includes.places) or []:
            for n in (p.name, p.country) if p and (p.country or "").strip(" ") else ():
                if (n or "").strip(" "):
                    names.setdefault(n.lower(), set()).add(p.country)
    pattern = re.compile(r"(?<!\w)(" + "|".join(re.escape(n) for n in sorted(names, key=lambda n: (-len(n), n))) + r")(?!\w)")
    want = {}
    for r in rows:
        for post in r.data or []:
            if post.id is None or post.id in want:
                continue
            tag = post.geo and next((p for p in (r.includes and r.includes.places) or [] if p.id == post.geo.place_id), None)
            if tag and (tag.country or "").strip(" "):
                want[post.id] = ([tag.country], "place")
            else:
                found = sorted({c for n in pattern.findall((post.text or "").lower()) for c in names[n]})
                want[post.id] = (found, "text" if found else "none")
    assert {r.tweet_id: (r.countries, r.source) for r in located_posts(pages).collect()} == want
