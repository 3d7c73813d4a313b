"""Plain Python statements of what the operators return, for small inputs."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

LOWER = {c: c + 32 for c in range(65, 91)}


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def phrase_places(text, phrases):
    words, found = license_words(text), []
    for phrase, label in phrases.items():
        parts = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), sorted({label for _, label in found})


def exact_groups(rows):
    """{(id, text): (keep_id, size, hash)} for rows of (id, text)."""
    key = lambda text: hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest()
    groups = defaultdict(list)
    for i, text in rows:
        groups[key(text)].append(i)
    return {(i, text): (max(groups[key(text)]), len(groups[key(text)]), key(text)) for i, text in rows}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, size):
    w = words((text or "").translate(LOWER))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def components(ids, links):
    top = {i: i for i in ids}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        top[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_groups(rows, size, percent):
    """{id: (set size, component)}; compares the documents that share any shingle."""
    sets = {i: shingles(text, size) for i, text in rows}
    holders, common = defaultdict(list), Counter()
    for i in sorted(sets):
        for s in sets[i]:
            for j in holders[s]:
                common[j, i] += 1
            holders[s].append(i)
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    found = components(sets, links)
    return {i: (len(s), found[i]) for i, s in sets.items()}


def text_statistics(text):
    text, w = text or "", words(text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if words(line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
