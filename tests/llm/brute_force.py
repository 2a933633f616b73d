"""Plain-Python versions of what the corpus operators compute, for small inputs."""

import hashlib
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def measures(text):
    text = text or ""
    words, seen, repeated_lines = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    count, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered)


def secret_digest(text):
    found = []
    for rank, (pattern, group, least) in enumerate([(ASSIGN, 2, 12), (re.compile("AKIA[A-Z0-9]+"), 0, 18), (re.compile("[0-9a-f]+"), 0, 16)]):
        found += [(m.start(), rank, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    names = ("assign", "access", "hex")
    listed = ",".join(f"{names[rank]}:{start}:{end}" for start, rank, end in sorted(found))
    return [sum(f[1] == rank for f in found) for rank in range(3)], hashlib.sha256(listed.encode()).hexdigest()


def fingerprint(text, size=3):
    words = WORD.findall(lower(text))
    shingles = [words[i: i + size] for i in range(len(words) - size + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(fingerprints, max_bits):
    """The smallest id reachable from each id over close fingerprints."""
    group = {i: i for i in fingerprints}
    changed = True
    while changed:
        changed = False
        for a in fingerprints:
            for b in fingerprints:
                if group[a] > group[b] and (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    return group


def without_repeats(texts, length):
    """Per text: its length, bytes removed, runs removed and the bytes left."""
    texts = [(text or "").encode() for text in texts]
    count = Counter(text[i: i + length] for text in texts for i in range(len(text) - length + 1))
    result = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if count[text[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        result.append((len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    return result
