"""Plain definitions of what the corpus operators compute, for comparison on small tables."""

from __future__ import annotations

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text: str | None) -> frozenset:
    w = WORD.findall((text or "").translate(_LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def groups(texts: dict[int, str | None]) -> dict[int, int]:
    """Smallest id linked with each text, testing all pairs."""
    sets = {d: shingles(t) for d, t in texts.items()}
    least = {d: d for d in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and least[a] < least[b]:
                    least[b] = least[a]
                    changed = True
    return least


def repeated_words(text: str) -> int:
    w = WORD.findall(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    n = Counter(windows)
    return len({i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(3)})


def best_fit(lengths: list[int], capacity: int) -> int:
    """Number of sequences when each length, longest first, goes where it leaves the least room."""
    room: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [i for i, r in enumerate(room) if r >= n]
        if fits:
            room[min(fits, key=room.__getitem__)] -= n
        else:
            room.append(capacity - n)
    return len(room)
