"""Plain Python versions of what the operators compute, for comparison on small data."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall(text or "")


def repeated_words(ws, n=8):
    windows = [tuple(ws[i:i + n]) for i in range(len(ws) - n + 1)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(n)})


def shingles(text, n=5):
    ws = words((text or "").translate(LOWER))
    return {tuple(ws)} if 0 < len(ws) < n else {tuple(ws[i:i + n]) for i in range(len(ws) - n + 1)}


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}
