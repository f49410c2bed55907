"""Judge URLs with many wildcard rules at once by a bit-parallel automaton.

All rules are packed side by side into machine words, one bit for each of their
characters.  One step of the automaton (shift, and) moves every rule over the
next character of a URL, and numpy takes that step for a whole batch of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chainline.llm.workers import vectorised

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class SiteRule:
    """A verdict for a host with its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.host}{self.path}**", f"*.{self.host}{self.path}**"


SITE_RULES = (
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)

#: Hosts that the wildcard rules block where no site rule fits: betting, adult and malware names.
BLOCKED_GLOBS = ("*casino*/**", "*free-bets*/**", "*poker*/**", "*xxx*/**", "*porn*/**", "*malware*/**", "*phishing*/**",
                 "*casino*", "*free-bets*", "*poker*", "*xxx*", "*porn*", "*malware*", "*phishing*")


class GlobAutomaton:
    """Shift-And over packed globs: ``?`` is any character, ``*`` any run without ``/``, ``**`` any run.

    Globs must match a whole string.  Strings are compared as UTF-8 bytes.
    """

    def __init__(self, globs: Sequence[str]):
        steps: list[tuple[int | None, str]] = []  # the byte that leads to each bit (None: any), and its loop
        self.last = []
        first = []
        for glob in globs:
            first.append(len(steps))
            steps.append((-1, ""))
            rest = glob.encode()
            while rest:
                if rest.startswith(b"*"):
                    loop = "**" if rest.startswith(b"**") else "*"
                    steps[-1] = (steps[-1][0], max(loop, steps[-1][1]))
                    rest = rest[len(loop):]
                else:
                    steps.append((None if rest[:1] == b"?" else rest[0], ""))
                    rest = rest[1:]
            self.last.append(len(steps) - 1)
        words = len(steps) // 64 + 1
        self.start = np.zeros(words, dtype=np.uint64)
        self.enter = np.zeros((256, words), dtype=np.uint64)
        self.stay = np.zeros((256, words), dtype=np.uint64)
        for bit, (byte, loop) in enumerate(steps):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if bit in first:
                self.start[word] |= mask
            if byte is None:
                self.enter[:, word] |= mask
            elif byte >= 0:
                self.enter[byte, word] |= mask
            if loop:
                self.stay[:, word] |= mask
                if loop == "*":
                    self.stay[ord("/"), word] &= ~mask

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text and a column for each glob: whether it matches."""
        raw = [text.encode() for text in texts]
        lengths = np.array([len(r) for r in raw], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])[order] if len(raw) else lengths
        data, sizes = np.frombuffer(b"".join(raw), dtype=np.uint8), lengths[order]
        state = np.tile(self.start, (len(raw), 1))
        one, top = np.uint64(1), np.uint64(63)
        for at in range(int(sizes[0]) if len(raw) else 0):
            active = int(np.searchsorted(-sizes, -at, side="left"))  # texts longer than ``at``
            now, byte = state[:active], data[offsets[:active] + at]
            moved = now << one
            moved[:, 1:] |= now[:, :-1] >> top
            state[:active] = (moved & self.enter[byte]) | (now & self.stay[byte])
        bits = np.array(self.last, dtype=np.int64)
        found = np.empty((len(raw), len(bits)), dtype=bool)
        found[order] = (state[:, bits // 64] >> (bits % 64).astype(np.uint64)) & one != 0
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty for a null or one without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return host, path


def judge(address: Column, site_rules: Sequence[SiteRule] = SITE_RULES,
          blocked: Sequence[str] = BLOCKED_GLOBS) -> Column:
    """A struct of ``rule`` and ``verdict`` for host and path joined as one string.

    The longest site rule that fits decides, and ``rule`` names it.  Elsewhere
    ``rule`` is null, and an address is blocked if any wildcard rule matches.
    """
    ranked = sorted(site_rules, key=lambda r: -len(r.name))
    automaton = GlobAutomaton([glob for rule in ranked for glob in rule.globs] + list(blocked))

    def verdicts(addresses: pd.Series) -> pd.DataFrame:
        found = automaton.matches(addresses.tolist())
        own = found[:, :2 * len(ranked)].reshape(len(found), len(ranked), 2).any(axis=2)
        best = np.where(own.any(axis=1), own.argmax(axis=1), len(ranked)) if ranked else np.zeros(len(found), int)
        rules = np.array([*(r.name for r in ranked), None], dtype=object)
        said = np.array([*(r.verdict for r in ranked), ""], dtype=object)[best]
        other = np.where(found[:, 2 * len(ranked):].any(axis=1), "block", "allow")
        return pd.DataFrame({"rule": rules[best], "verdict": np.where(best < len(ranked), said, other)})

    return vectorised(verdicts, "rule string, verdict string")(address)
