"""Plain Python statements of what the corpus operators return, one document at a time."""

from __future__ import annotations

import hashlib
import re

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
RUN = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folded_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(UPPER))


ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)")


def base_secrets(text: str | None) -> list[tuple[int, int, int, str]]:
    """Assignments, access keys and long hex strings: (start, rank, end, kind), sorted."""
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access")
              for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex")
              for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def secrets_row(text: str | None) -> tuple:
    spans = base_secrets(text)
    kinds = [s[3] for s in spans]
    line = ",".join(f"{k}:{s}:{e}" for s, _, e, k in spans)
    return kinds.count("assign"), kinds.count("access"), kinds.count("hex"), sha(line)


def item_windows(items: dict, size: int = 10) -> dict:
    """Window (tuple of words) -> ids of the items that hold it."""
    windows: dict = {}
    for item, text in items:
        words = folded_words(text)
        if words:
            for i in range(max(1, len(words) - size + 1)):
                windows.setdefault(tuple(words[i:i + size]), set()).add(item)
    return windows


def overlap_row(text: str | None, windows: dict) -> tuple:
    words = folded_words(text)
    hit, items = set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(words) - size + 1):
            if (found := windows.get(tuple(words[i:i + size]))) is not None:
                hit.update(range(i, i + size))
                items |= found
    ids = sorted(str(i) for i in items if i is not None)
    return len(words), len(hit), len(ids), sha(",".join(ids)), bool(hit)


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def license_row(text: str | None) -> tuple:
    words = folded_words(text)
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i:i + len(parts)] == parts]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def quality_row(text: str | None) -> tuple:
    text = text or ""
    words = RUN.findall(text)
    seen: dict = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if RUN.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def shingles(text: str | None, size: int = 3) -> frozenset:
    words = RUN.findall((text or "").translate(UPPER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def components(sets: dict, num: int, den: int) -> dict:
    """Smallest id reachable over links of intersection / union >= num / den."""
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holders: dict = {}
    for i, s in sets.items():
        for t in s:
            holders.setdefault(t, []).append(i)
    for i, s in sets.items():
        common: dict = {}
        for t in s:
            for j in holders[t]:
                if j < i:
                    common[j] = common.get(j, 0) + 1
        for j, n in common.items():
            if den * n >= num * (len(s) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}
