"""Plain Python versions of the text operators, written for clarity, for small inputs."""

from __future__ import annotations

import collections
import hashlib
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def kept_lines(texts: dict[int, str | None], documents: int = 3, length: int = 20) -> dict[int, tuple]:
    """doc_id -> (lines, dropped lines, kept text)."""
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = collections.defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    result = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < length or len(holders[key(x)]) < documents
                or max(holders[key(x)]) == doc]
        result[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def shingles(text: str | None, size: int) -> set:
    words = WORDS.findall((text or "").translate(LOWER))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def groups(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int]]:
    """doc_id -> (number of shingles, smallest doc_id reachable by links of similarity 0.8)."""
    sets = {doc: shingles(text, size) for doc, text in texts.items()}
    by_shingle = collections.defaultdict(list)
    component = {doc: doc for doc in texts}

    def root(doc: int) -> int:
        while component[doc] != doc:
            doc = component[doc]
        return doc

    same: dict[frozenset, int] = {}
    for doc in sorted(sets):
        found = frozenset(sets[doc])
        if not found:
            continue
        if found in same:
            component[doc] = root(same[found])
            continue
        same[found] = doc
        common = collections.Counter(other for s in found for other in by_shingle[s])
        for other, n in common.items():
            if 100 * n >= 80 * (len(found) + len(sets[other]) - n):
                a, b = sorted((root(doc), root(other)))
                component[b] = a
        for s in found:
            by_shingle[s].append(doc)
    return {doc: (len(sets[doc]), root(doc)) for doc in texts}


def benchmark_hits(text: str | None, items: dict[str, str | None], size: int = 10) -> tuple[int, int, list[str]]:
    """(words, words inside item windows, items found)."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    words, hit, found = split(text), set(), set()
    for item, passage in items.items():
        other = split(passage)
        n = min(size, len(other))
        windows = {tuple(other[k:k + n]) for k in range(len(other) - n + 1)} if n else set()
        for k in range(len(words) - n + 1) if n else ():
            if tuple(words[k:k + n]) in windows:
                hit |= set(range(k, k + n))
                found.add(item)
    return len(words), len(hit), sorted(found)


def measurements(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, duplicate lines, words in repeated three-word windows)."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = collections.defaultdict(list)
    for k in range(len(words) - 2):
        windows[tuple(words[k:k + 3])].append(k)
    repeated = {k + j for at in windows.values() if len(at) > 1 for k in at for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def personal_spans(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """kind -> spans of the checked patterns."""
    digits = lambda found: re.sub("[^0-9]", "", found)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 13 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 9 <= len(digits(x)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])]
            for kind, (pattern, valid) in kinds.items()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def collocations(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) of (text, lang) rows."""
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    result = []
    for lang, found in counts.items():
        frequent = {phrase: n for phrase, n in found.items() if len(phrase) > 1 and n >= least}
        covered = collections.Counter()
        for phrase, n in frequent.items():
            for size in range(2, len(phrase)):
                for k in range(len(phrase) - size + 1):
                    covered[phrase[k:k + size]] = max(covered[phrase[k:k + size]], n)
        ranked = []
        for phrase, n in frequent.items():
            if 100 * covered[phrase] < 80 * n:
                parts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, k = min((2_000_000 * n // sum(part), k) for k, part in enumerate(parts))
                ranked.append((-score, -n, " ".join(phrase).encode(), parts[k]))
        for rank, (score, n, phrase, part) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -n, *part, sizes[lang], -score))
    return sorted(result)


def beginnings(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """(conv_id, depth, parent, conversations, children, leaves, saved, ids that end there) per node."""
    members = collections.defaultdict(list)
    for conversation, held in turns.items():
        for depth in range(len(held) + 1):
            members[tuple(held[:depth])].append(conversation)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
            leaves[node[:depth]] += not children[node]
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node],
                   saved[node], ",".join(str(c) for c in sorted(ids) if len(turns[c]) == len(node)))
                  for node, ids in members.items())


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the known forms, by start and then kind."""
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                    for word in ("password", "passwd", "secret", "token", "api_?key"))
    kinds = [("assign", rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
             ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, valid) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if valid(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]
