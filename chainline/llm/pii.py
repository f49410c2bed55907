"""Find personal data in text by anchors and local parsers.

One Aho-Corasick pass finds the few characters and words that personal data
cannot do without: at-signs, plus signs, digits, ``://`` and words such as
``token`` or ``iban``.  A small parser then grows each anchor to the left and
right and validates what it found.  Text without anchors costs only the pass.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from chainline.llm.workers import vectorised

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
BASE_KINDS = KINDS[:4]

#: Words that announce an identifier; each is also found capitalised and in capitals.
IDENTIFIER_CUES = ("account", "acct", "iban", "passport", "ssn", "customer", "token", "secret", "password", "api_key")

_EMAIL_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PERSONAL_URL = re.compile(r"(?:[^\s/?#@<>\"']{1,200}@[^\s/?#<>\"']+|[^\s/?#<>\"']+/(?:~|users?/|profiles?/)[^\s/?#<>\"']+)")
#: A value ends at white space, a quote, a bracket or a separator; closing punctuation is no part of it.
_IDENTIFIER = re.compile(r"(?:[ _](?:no\.?|number|id|key))?\s{0,3}[:=#]\s{0,3}[\"']?"
                         r"([A-Za-z0-9+/][A-Za-z0-9_+/=.~:!?@#$%^*-]{4,}[A-Za-z0-9_+/=~@#$%^*-])")

SPANS_TYPE = ("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, "
              "n_address long, n_account long")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for mark in ("@", "+", "://"):
        found.add_word(mark, (mark, len(mark)))
    for cue in IDENTIFIER_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether a digit string carries a valid Luhn check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every span, by start and then in the order of ``KINDS``.

    Positions count code points and the end is exclusive.  Within a kind spans are
    leftmost and do not overlap; a candidate that fails validation is passed over
    as a whole.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)
    for last, (anchor, width) in _anchors().iter(text):
        at = last - width + 1
        if anchor == "digit":
            if at >= done["card"] and (m := _CARD.match(text, at)):
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    spans.append((at, m.end(), "card"))
            starts_number = at == 0 or not "0" <= text[at - 1] <= "9"
            if starts_number and at >= done["ip"] and (m := _IP.match(text, at)):
                done["ip"] = m.end()
                if all(map(_octet, m.groups())):
                    spans.append((at, m.end(), "ip"))
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _EMAIL_LOCAL:
                start -= 1
            if start < at and (m := _EMAIL_DOMAIN.match(text, at + 1)):
                done["email"] = m.end()
                spans.append((start, m.end(), "email"))
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                done["phone"] = m.end()
                if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    spans.append((at, m.end(), "phone"))
        elif anchor == "://":
            if at >= done["address"] and (m := _PERSONAL_URL.match(text, last + 1)):
                done["address"] = m.end()
                spans.append((last + 1, m.end(), "address"))
        elif at >= done["account"] and not (at and text[at - 1].isalnum()):
            m = _IDENTIFIER.match(text, last + 1)
            if m and sum("0" <= c <= "9" for c in m[1]) >= 4:
                done["account"] = m.end()
                spans.append((m.start(1), m.end(1), "account"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _personal_data(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_spans(text or "")
        count = dict.fromkeys(KINDS, 0)
        for _, _, kind in spans:
            count[kind] += 1
        base = _listed([s for s in spans if s[2] in BASE_KINDS])
        rows.append((*(count[k] for k in BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), _listed(spans),
                     count["address"], count["account"]))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in SPANS_TYPE.split(", ")])


def personal_data(text: Column) -> Column:
    """A struct of span counts, the digest of the base kinds and all spans of one text.

    Emails, IP addresses, payment cards and phone numbers are the base kinds.
    ``address`` marks web addresses that name a person (a user before the host, or
    a user or profile page), ``account`` the value behind an identifier cue.  A null
    text counts as empty: zero counts and the digest of an empty list.
    """
    return vectorised(_personal_data, SPANS_TYPE)(text)
