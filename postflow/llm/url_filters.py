"""Allow and block lists of URL patterns, matched by one bit-parallel automaton.

Every pattern is a glob over the canonical URL, which is the lower-cased host
followed by the path, without scheme, query and fragment:

* ``*`` stands for any run of characters other than ``/``,
* ``**`` for any run of characters,
* ``?`` for one character other than ``/``.

All patterns are packed one after another into the bits of a few 64-bit
words.  One shift, two masks and an OR then advance every pattern by one
character of every URL of a batch, so the cost does not depend on how many
patterns match, and no pattern backtracks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.llm.flat import join_texts
from postflow.llm.session import table


@dataclass(frozen=True)
class Rule:
    """``example.net/en/`` fits that host and its subdomains where the path starts with ``/en/``."""

    text: str
    verdict: str

    def globs(self) -> tuple[str, str]:
        return f"{self.text}**", f"*.{self.text}**"


RULES = (
    Rule("net/", "block"),
    Rule("example.net/en/", "allow"),
    Rule("example.com/de/", "block"),
    Rule("org/fr/", "allow"),
)

#: Hosts with these parts are blocked where no rule fits: advertising, pornography, gambling, pharmacy and spam sites.
#: A part lies between dots and hyphens, so "casino" fits www.my-casino.com but not casinos-of-history.org.
BLOCKED_PARTS = (
    "ads-track", "doubleclick", "porn", "xxx", "casino", "poker", "free-bets", "cheap-pills", "spam-farm",
)


def read_rules(table: DataFrame, most: int = 20_000) -> tuple[Rule, ...]:
    """The rules in a table with ``rule`` and ``verdict`` (block or allow), such as a published list.

    Rows that lack one of them or have another verdict are left out; a rule with both verdicts allows.
    Every task simulates all rules, so a table of more than ``most`` is refused.
    """
    rows = table.where("rule <> '' AND verdict IN ('allow', 'block')").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    found = rows.limit(most + 1).collect()
    if len(found) > most:
        raise ValueError(f"more than {most} rules")
    return tuple(Rule(r["rule"], r["verdict"]) for r in sorted(found))


class GlobAutomaton:
    """Simulates all patterns at once; bit ``first[p] + j`` means that j literals of pattern p have matched."""

    def __init__(self, globs: list[str]):
        self.first, self.last, literal, loop = [], [], [], []
        for glob in globs:
            self.first.append(len(literal))
            literal.append(None)
            loop.append("")
            for token in glob.encode().replace(b"**", b"\0"):
                if token in (0x00, 0x2A):
                    loop[-1] = "any" if token == 0 or loop[-1] == "any" else "part"
                else:
                    literal.append(token)
                    loop.append("")
            self.last.append(len(literal) - 1)
        self.words = -(-len(literal) // 64)
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for i, (byte, kind) in enumerate(zip(literal, loop)):
            word, bit = i // 64, np.uint64(1 << (i % 64))
            if byte == 0x3F:
                self.step[:, word] |= bit
                self.step[0x2F, word] &= ~bit
            elif byte is not None:
                self.step[byte, word] |= bit
            if kind:
                self.stay[:, word] |= bit
            if kind == "part":
                self.stay[0x2F, word] &= ~bit

    def match(self, texts: pa.Array) -> np.ndarray:
        """A row per text and a column per pattern: whether the whole text fits the pattern."""
        data, offsets = join_texts(texts)
        lengths = np.diff(offsets) - 1
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = offsets[:-1][order], lengths[order]
        state = np.zeros((len(order), self.words), np.uint64)
        for i in self.first:
            state[:, i // 64] |= np.uint64(1 << (i % 64))
        for t in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-sizes, -t, "left"))  # texts longer than t come first
            now, byte = state[:active], data[starts[:active] + t]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.zeros((len(order), len(self.last)), bool)
        for p, i in enumerate(self.last):
            found[order, p] = (state[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)
        return found


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, url: str = "url", rules: tuple[Rule, ...] = RULES,
               blocked: tuple[str, ...] = BLOCKED_PARTS) -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (in place of columns of these names).

    The longest rule that fits decides.  Where none fits, ``rule`` is NULL and
    the URL is blocked if its host has a part in ``blocked``, else allowed.  A NULL URL
    or one without ``://`` has an empty host and path, which no rule fits, and
    is allowed: nothing speaks against it.
    """
    ranked = sorted(rules, key=lambda r: -len(r.text))
    globs = [g for r in ranked for g in r.globs()]
    parts = [f"**.{b.replace('-', '.')}.**" for b in blocked]
    names = np.array([r.text for r in ranked] + [None], object)
    verdicts = np.array([r.verdict for r in ranked] + ["allow"], object)

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = GlobAutomaton(globs).match(pa.array(host + path, pa.large_string()))
        spaced = "." + host.str.replace("-", ".") + "."
        bad = GlobAutomaton(parts).match(pa.array(spaced, pa.large_string())).any(axis=1)
        n = len(ranked)
        fits = np.ones((len(found), n + 1), bool)
        fits[:, :n] = found[:, 0: 2 * n: 2] | found[:, 1: 2 * n: 2]
        best = fits.argmax(axis=1)
        verdict = verdicts[best]
        verdict[(best == n) & bad] = "block"
        return pd.DataFrame({"rule": names[best], "verdict": verdict})

    located = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    verdict = judged("host", "path")
    kept = [c for c in located.columns if c.lower() not in ("rule", "verdict", "_judged")]
    return located.select(*(F.col(f"`{c}`") for c in kept), verdict.alias("_judged")).select(
        *(F.col(f"`{c}`") for c in kept), "_judged.rule", "_judged.verdict")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """page_id, host, path, rule and verdict of every page's URL."""
    return judge_urls(table(spark, tables_dir, "pages").select("page_id", "url")).drop("url")
