"""Author history, repair of landing, refresh losses and the full build, on small invented posts."""

import datetime as dt
import json
import random
from postflow.plans.history import HISTORY, complete_authors, update_author_history, versions_at
from postflow.plans.upkeep import build_warehouse, losses, refresh_loss_report
from postflow.plans.warehouse import Warehouse
from postflow.schemas import AUTHOR_DIM, PAGE, POST_DIM
from tests.helpers import LOAD_1, landing, lexicon, post


def at(hour, minute=0):
    return dt.datetime(2023, 5, 1, hour, minute)


def page(page_id, fetched, posts, users=(), places=()):
    return json.dumps({
        "page_id": page_id, "fetched_at": f"2023-05-02T{fetched:02}:00:00.000Z",
        "data": [{
            "id": i, "text": text, "created_at": time and f"2023-05-01T{time}:00.000Z", "author_id": author,
            "public_metrics": {"like_count": likes, "reply_count": 1, "quote_count": None},
            "geo": {"place_id": "p"}, "media": [{"media_id": f"m{i}", "kind": "photo"}],
        } for i, text, time, author, likes in posts],
        "includes": {"users": [{"id": u, "username": f"{u} of page {page_id}"} for u in users],
                     "places": [{"id": p, "name": p} for p in places]},
    })


def pages(spark, *lines):
    return spark.read.schema(PAGE).json(spark.createDataFrame([(x,) for x in lines], "value string").rdd.map(lambda r: r.value))


def versions(df):
    return {(r.author_id, r.author_followers_count, r.valid_from.hour, r.valid_to and r.valid_to.hour)
            for r in df.collect()}


def test_history_is_corrected_by_a_late_hour_and_stays_on_a_rerun(spark):
    wh = Warehouse.create(spark)
    first = [post("1", 600, "a", True, 10, "x"), post("2", 660, "a", True, 10, "x"),
             post("3", 780, "a", True, 12, "x"), post("4", 840, "a", True, 10, "x"), post("5", 600, "b", None, None, "x")]
    want = {("a", 10, 10, 13), ("a", 10, 14, None), ("a", 12, 13, 14), ("b", None, 10, None)}
    assert versions(update_author_history(wh, landing(spark, first))) == want
    late = landing(spark, [*first, post("6", 720, "a", True, 11, "x")])
    want = {("a", 10, 10, 12), ("a", 11, 12, 13), ("a", 10, 14, None), ("a", 12, 13, 14), ("b", None, 10, None)}
    assert versions(update_author_history(wh, late)) == want
    files = sorted(wh.read(HISTORY).inputFiles())
    update_author_history(wh, late)
    assert sorted(wh.read(HISTORY).inputFiles()) == files
    assert versions(wh.read(HISTORY)) == want


def test_authors_come_from_the_page_or_else_the_version_valid_then(spark):
    history = spark.createDataFrame(
        [("a", "old", True, 1, 1, at(10), at(12)), ("a", "new", None, 2, 1, at(12), None)],
        "author_id string, author_username string, verified boolean, author_followers_count int, "
        "author_following_count int, valid_from timestamp, valid_to timestamp")
    found = complete_authors(pages(
        spark, page(1, 1, [("1", "x", "11:59", "a", 1), ("2", "x", "12:00", "a", 1), ("3", "x", "09:59", "a", 1),
                           ("4", "x", None, "a", 1), ("5", "x", "12:00", None, 1), ("6", "x", "12:00", "b", 1)]),
        page(2, 1, [("1", "x", "11:59", "a", 1)], users=["a"])), history)
    assert sorted((r.page_id, r.position, r.author_username, r.author_source) for r in found.collect()) == [
        (1, 1, "old", "history"), (1, 2, "new", "history"), (1, 3, None, "none"), (1, 4, None, "none"),
        (1, 5, None, "none"), (1, 6, None, "none"), (2, 1, "a of page 2", "page")]


def test_events_find_the_last_version_before_them(spark):
    rng = random.Random(5)
    start = dt.datetime(2023, 5, 1)
    times = {a: sorted(rng.sample(range(24 * 9), n)) for a, n in (("a", 60), ("b", 3), ("c", 1))}
    history = [(a, f"{a}{h}", True, h, 1, start + dt.timedelta(hours=h), None) for a, hours in times.items() for h in hours]
    events = [(rng.choice(["a", "b", "c", "d", None]), start + dt.timedelta(minutes=30 * rng.randrange(-9, 500))) for _ in range(400)]
    events += [("a", None), events[0]]
    found = versions_at(
        spark.createDataFrame([(i, *e) for i, e in enumerate(events)], "n int, author_id string, created_at timestamp"),
        spark.createDataFrame(history, "author_id string, author_username string, verified boolean, author_followers_count int, "
                              "author_following_count int, valid_from timestamp, valid_to timestamp")).collect()
    want = {i: max((h for h in times.get(a, []) if t and start + dt.timedelta(hours=h) <= t), default=None)
            for i, (a, t) in enumerate(events)}
    assert len(found) == len(events)
    assert {r.n: r.version and r.version.author_followers_count for r in found} == want


def test_each_lost_post_counts_at_its_first_missing_step(spark):
    rows = landing(spark, LOAD_1)
    posts = rows.select(*POST_DIM.fieldNames()).where("tweet_id <> '1'")
    authors = rows.select(*AUTHOR_DIM.fieldNames()).where("author_id <> 'd'")
    found = losses(rows, posts, authors, lexicon(spark))
    assert sorted(tuple(r)[3:] for r in found.collect()) == [
        (10, 3, 1, 0, 0, 2), (11, 3, 0, 2, 0, 1), (12, 1, 0, 0, 1, 0)]


def test_jobs_over_a_folder_of_tables(spark, tmp_path):
    def save(df, name):
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    one = page(1, 1, [("1", "France", "10:05", "a", 3), ("2", "x", "10:10", "b", None), ("3", "x", "11:00", "a", 1)],
               users=["a"], places=["p"])
    save(pages(spark, one, one), "search_responses")
    save(landing(spark, LOAD_1), "landing_posts")
    save(spark.createDataFrame([], AUTHOR_DIM), "author_dimension")
    save(spark.createDataFrame([], POST_DIM), "post_dimension")
    save(lexicon(spark), "country_lexicon")
    totals = build_warehouse(spark, str(tmp_path))
    assert sorted(tuple(r)[3:] for r in totals.collect()) == [(10, 2, 2, 3, 2, 0, 1, 2), (11, 1, 1, 1, 1, 0, 1, 1)]
    assert all(r.landed == r.not_stored + r.no_author + r.no_country + r.in_fact
               for r in refresh_loss_report(spark, str(tmp_path)).collect())
