"""Plain Python versions of the text operators' results, for comparison."""

import hashlib
import re
from collections import Counter, defaultdict

WHITE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def line_dedup(docs):
    lines = {i: (t or "").split("\n") for i, t in docs}
    keys = {i: [x.strip(WHITE).translate(LOWER) for x in ls] for i, ls in lines.items()}
    holders = defaultdict(set)
    for i, ks in keys.items():
        for k in ks:
            holders[k].add(i)
    out = {}
    for i, ls in lines.items():
        kept = [x for x, k in zip(ls, keys[i]) if len(k) < 10 or len(holders[k]) < 2 or min(holders[k]) == i]
        out[i] = (len(ls), len(ls) - len(kept), sha256("\n".join(kept)))
    return out


def windows_repeated(tokens, size=5):
    at = defaultdict(list)
    for i in range(len(tokens) - size + 1):
        at[tuple(tokens[i : i + size])].append(i)
    return len({p for places in at.values() if len(places) > 1 for i in places for p in range(i, i + size)})


def quality(docs):
    out = {}
    for i, text in docs:
        tokens = spaced_words(text)
        lines = Counter(x for x in (text or "").split("\n") if spaced_words(x))
        repeated = windows_repeated(tokens)
        out[i] = (
            len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), repeated, len(tokens) < 10 or 100 * repeated > 20 * len(tokens),
        )
    return out


def contamination(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        tokens = plain_words(text)
        n = min(10, len(tokens))
        for i in range(len(tokens) - n + 1 if n else 0):
            windows[tuple(tokens[i : i + n])].add(str(item))
    sizes = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        tokens, hit, found = plain_words(text), set(), set()
        for n in sizes:
            for p in range(len(tokens) - n + 1):
                if ids := windows.get(tuple(tokens[p : p + n])):
                    hit.update(range(p, p + n))
                    found |= ids
        out[i] = (len(tokens), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    return out


def license_phrases(docs, phrases):
    out = {}
    for i, text in docs:
        tokens = plain_words(text)
        places = [
            (p, label) for phrase, label in phrases.items() for words in [phrase.split()]
            for p in range(len(tokens)) if tokens[p : p + len(words)] == words
        ]
        starts = [p for p, _ in places]
        out[i] = (
            len(tokens), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})),
        )
    return out
