"""Plain-Python versions of the per-row rules, used only to check the Spark expressions."""

from __future__ import annotations

import re

_WS = " \t\x0b\x0c\r"
_WORD = re.compile(r"([A-Za-z0-9_][A-Za-z0-9_']*[A-Za-z0-9_]|[A-Za-z0-9_])")


def _java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def tokenize(text, spans):
    if text is None or text == "":
        return []
    buf = "".join(" " if (ord(c) > 0xFFFF or c == "\n") else c for c in text)
    order = sorted(
        [(s[0] if s and len(s) > 0 else None, s[1] if s and len(s) > 1 else None, k)
         for k, s in enumerate(spans or [])],
        key=lambda t: (float("inf") if t[0] is None else -t[0], t[2]),
    )
    tokens = []
    for start, end, _ in order:
        if start is None or end is None:
            continue
        n = len(buf)
        slide = max(end - n, 0)
        s1, e1 = start - slide, end - slide
        if s1 < 0 or e1 < s1:
            continue
        word = buf[s1:e1]
        lead = len(word) - len(word.lstrip(_WS))
        trail = len(word) - len(word.rstrip(_WS))
        shift = lead if lead else (-trail if trail else 0)
        s2, e2 = s1 + shift, e1 + shift
        if s2 < 0 or e2 > n:
            continue
        tokens.append(_java_trim(buf[s2:e2]))
        buf = buf[:s2] + buf[e2:]
    tokens.extend(_WORD.findall(buf))
    return [t for t in tokens if t and t != "…"]
