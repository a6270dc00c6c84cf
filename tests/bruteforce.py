"""Plain-Python versions of jobs, row by row, to check the Spark plans on
small tables.  Slow and simple on purpose."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq

WORD = r"[^\W]"  # Python's \w is Unicode letters, digits and '_'
TAG = re.compile(r"(?:^|\s)#(\w+)")
LITERAL_TAG = re.compile(r"\s+#")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$")


def load(tables_dir: str, name: str) -> list[dict]:
    table = pq.read_table(f"{tables_dir}/{name}.parquet")
    rows = table.to_pylist()
    for r in rows:
        for k, v in r.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return rows


def nkey(*values):
    """Sort key with NULL lowest."""
    return tuple((v is not None, v if v is not None else 0) for v in values)


def hk(ts):
    return None if ts is None else (ts.year, ts.month, ts.day, ts.hour)


def lexicon(tables_dir: str) -> list[str]:
    return sorted({r["name"].lower() for r in load(tables_dir, "country_lexicon") if r["name"] is not None})


def whole_word(text: str | None, names: list[str]) -> list[str]:
    if text is None:
        return []
    alts = "|".join(re.escape(n) for n in sorted(names, key=lambda n: (-len(n), n)))
    pattern = re.compile(rf"(?<!\w)({alts})(?!\w)")
    return sorted(set(pattern.findall(text.lower())))


def tags(text: str | None) -> list[str]:
    return [] if text is None else TAG.findall(text.lower())


def best_posts(landing: list[dict]) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for r in landing:
        if r["tweet_id"] is None or r["created_at"] is None:
            continue
        k = nkey(r["like_count"], r["reply_count"], r["quote_count"], r["text"], r["author_id"], r["created_at"], r["verified"])
        cur = best.get(r["tweet_id"])
        if cur is None or k > cur[0]:
            best[r["tweet_id"]] = (k, r)
    return {i: dict(r, H=hk(r["created_at"])) for i, (k, r) in best.items()}


def author_states(landing: list[dict]) -> dict[tuple, dict]:
    best: dict[tuple, tuple] = {}
    for r in landing:
        H = (r["year"], r["month"], r["day"], r["hour"])
        if r["author_id"] is None or None in H:
            continue
        k = nkey(r["created_at"], r["tweet_id"], r["like_count"], r["reply_count"], r["quote_count"],
                 r["author_followers_count"], r["author_tweet_count"], r["author_username"], r["verified"],
                 r["author_following_count"])
        key = (r["author_id"], H)
        if key not in best or k > best[key][0]:
            best[key] = (k, r)
    return {key: r for key, (k, r) in best.items()}


def exact_dims(tables_dir: str):
    landing = load(tables_dir, "landing_posts")
    posts = best_posts(landing)
    post_hours = {p["H"] for p in posts.values()}
    kept: dict[str, tuple] = {}
    for r in load(tables_dir, "post_dimension"):
        H = (r["year"], r["month"], r["day"], r["hour"])
        if r["tweet_id"] is None or H in post_hours:
            continue
        k = nkey(r["like_count"], r["reply_count"], r["quote_count"], r["text"], r["author_id"], r["created_at"])
        if r["tweet_id"] not in kept or k > kept[r["tweet_id"]][0]:
            kept[r["tweet_id"]] = (k, dict(r, H=H))
    for i, (k, r) in kept.items():
        posts.setdefault(i, r)
    states = author_states(landing)
    author_hours = {H for (_, H) in states}
    kept_a: dict[tuple, tuple] = {}
    for r in load(tables_dir, "author_dimension"):
        H = (r["year"], r["month"], r["day"], r["hour"])
        if r["author_id"] is None or H in author_hours:
            continue
        k = nkey(r["author_followers_count"], r["author_following_count"], r["author_username"], r["verified"])
        if (r["author_id"], H) not in kept_a or k > kept_a[(r["author_id"], H)][0]:
            kept_a[(r["author_id"], H)] = (k, r)
    for key, (k, r) in kept_a.items():
        states.setdefault(key, r)
    return posts, states


def exact_fact(tables_dir: str, grain=lambda p: p["H"]) -> dict:
    posts, states = exact_dims(tables_dir)
    names = lexicon(tables_dir)
    groups: dict = defaultdict(list)
    for p in posts.values():
        groups[grain(p)].append(p)
    out = {}
    for g, ps in groups.items():
        counts = Counter()
        verified = length = ntags = nment = 0
        for p in ps:
            st = states.get((p["author_id"], p["H"]))
            verified += 1 if st is not None and st["verified"] is True else 0
            length += len(p["text"]) if p["text"] is not None else 0
            ntags += len(tags(p["text"]))
            found = whole_word(p["text"], names)
            nment += len(found)
            counts.update(found)
        latest = max((p for p in ps if p["tweet_id"] is not None), key=lambda p: nkey(p["created_at"], p["tweet_id"]))
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0] if counts else None
        out[g] = (len(ps), verified, length, latest["tweet_id"], len({p["author_id"] for p in ps if p["author_id"] is not None}),
                  ntags, nment, top)
    return out


def author_history(tables_dir: str) -> Counter:
    rows = [r for r in load(tables_dir, "landing_posts")
            if r["author_id"] is not None and r["created_at"] is not None and r["author_username"] is not None]
    by_author = defaultdict(list)
    for r in rows:
        by_author[r["author_id"]].append(r)
    out = Counter()
    for a, rs in by_author.items():
        rs.sort(key=lambda r: nkey(r["created_at"], r["tweet_id"], r["like_count"], r["author_username"], r["verified"]))
        versions = []
        prev = object()
        for r in rs:
            cur = (r["author_username"], r["verified"])
            if cur != prev:
                versions.append([cur, r["created_at"]])
                prev = cur
        for i, (cur, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out[(a, i + 1, cur[0], cur[1], start, end)] += 1
    return out


def follower_growth(tables_dir: str) -> Counter:
    best = {}
    for r in load(tables_dir, "landing_posts"):
        if r["author_id"] is None or r["created_at"] is None or r["author_followers_count"] is None:
            continue
        key = (r["author_id"], r["created_at"].date())
        k = nkey(r["created_at"], r["tweet_id"], r["author_followers_count"])
        if key not in best or k > best[key][0]:
            best[key] = (k, r["author_followers_count"])
    out = Counter()
    by_author = defaultdict(list)
    for (a, d), (k, f) in best.items():
        by_author[a].append((d, f))
    for a, days in by_author.items():
        days.sort()
        for i, (d, f) in enumerate(days):
            out[(a, d, f, None if i == 0 else f - days[i - 1][1])] += 1
    return out


def hashtag_trend(tables_dir: str) -> Counter:
    posts = best_posts(load(tables_dir, "landing_posts"))
    hourly = Counter()
    for p in posts.values():
        for t in set(tags(p["text"])):
            hourly[(p["H"], t)] += 1
    out = Counter()
    for (H, t), n in hourly.items():
        start = dt.datetime(*H)
        total = sum(hourly.get((hk(start - dt.timedelta(hours=i)), t), 0) for i in range(24))
        out[(*H, t, n, total)] += 1
    return out


def parse_time(s):
    if s is None or not ISO.match(s):
        return None
    s2 = s.replace(" ", "T")
    m = re.match(r"^(.*?)(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$", s2)
    base, frac, zone = m.group(1), m.group(2) or "", m.group(3)
    micro = int((frac[1:] + "000000")[:6]) if frac else 0
    t = dt.datetime.fromisoformat(base).replace(microsecond=micro)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[-2:])
        t = t - sign * dt.timedelta(hours=hh, minutes=mm)
    return t.replace(microsecond=(t.microsecond // 1000) * 1000)


def flatten(tables_dir: str) -> Counter:
    out = Counter()
    for page in load(tables_dir, "search_responses"):
        users = (page["includes"] or {}).get("users") or []
        for post in page["data"] or []:
            user = next((u for u in users if u["id"] is not None and u["id"] == post["author_id"]), None)
            pm = post["public_metrics"] or {}
            um = (user or {}).get("public_metrics") or {}
            out[(page["page_id"], post["id"], post["text"], parse_time(post["created_at"]), pm.get("like_count"),
                 pm.get("reply_count"), pm.get("quote_count"), post["author_id"],
                 user["username"] if user else None, user["verified"] if user else None,
                 um.get("followers_count"), um.get("following_count"), um.get("tweet_count"), post["lang"])] += 1
    return out


def collected(tables_dir: str) -> dict:
    """First occurrence of each post id by (page_id, position), with its place."""
    first = {}
    for page in sorted(load(tables_dir, "search_responses"), key=lambda p: p["page_id"]):
        places = (page["includes"] or {}).get("places") or []
        for pos, post in enumerate(page["data"] or []):
            if post["id"] is None or post["id"] in first:
                continue
            pid = (post["geo"] or {}).get("place_id")
            place = next((pl for pl in places if pl["id"] is not None and pl["id"] == pid), None)
            first[post["id"]] = dict(post, created=parse_time(post["created_at"]), place=place)
    return first


def reply_edges(tables_dir: str) -> dict:
    edges = {}
    for p in collected(tables_dir).values():
        if p["author_id"] is None or p["in_reply_to_user_id"] is None:
            continue
        key = (p["author_id"], p["in_reply_to_user_id"])
        n, first = edges.get(key, (0, None))
        t = p["created"]
        edges[key] = (n + 1, t if first is None else (first if t is None else min(first, t)))
    return edges


def components(edges) -> Counter:
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    out = Counter()
    for members in groups.values():
        for m in members:
            out[(m, min(members), len(members))] += 1
    return out


def pagerank(edges: dict, d: float = 0.85) -> dict:
    import numpy as np

    nodes = sorted({a for a, b in edges} | {b for a, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), (cnt, _) in edges.items():
        if a != b:
            w[idx[a], idx[b]] += cnt
    out_w = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(10000):
        dangling = r[out_w == 0].sum()
        contrib = (r[out_w > 0] / out_w[out_w > 0]) @ w[out_w > 0]
        new = (1 - d) / n + d * (contrib + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return {nodes[i]: r[i] for i in range(n)}


def parse_line(value: str):
    try:
        obj = json.loads(value)
    except Exception:
        return None
    return obj if isinstance(obj, dict) else None


def frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows)
