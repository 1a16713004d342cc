"""Small document tables, made up for the tests, with the odd rows that real ones have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and that with from this have which would there their about river garden window letter".split(),
    "de": "der die und nicht werden einer über durch zwischen straße fenster garten brücke größe schön".split(),
}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    picked = [rng.choice(WORDS[lang]) + rng.choice(("", "", "s", "er", "ing", "en")) for _ in range(words)]
    for k in range(11, words, 12):
        picked[k] += ".\n"
    return " ".join(picked).replace("\n ", "\n")


def documents(seed: int = 3) -> list[tuple]:
    """Prose in two languages, copies, near copies, shared lines and odd rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.randint(30, 160), lang) for lang in ("en", "de") * 20]
    for k in range(6):  # near copies of one text, each with some words changed
        words = texts[0].split(" ")
        for _ in range(k):
            words[rng.randrange(len(words))] = f"changed{k}"
        texts.append(" ".join(words))
    texts += [texts[1]] * 4
    shared = "This line stands in many of the documents."
    texts += [f"{shared}\n{prose(rng, 60)}\n  {shared.upper()} \n" for _ in range(5)]
    texts += [None, "", " \t\n ", "word", "two words", "12 34 !!", "é", "a\n\n\nb", "x " * 300,
              prose(rng, 30_000), "ends with a line break\n", "\U0001F600 smile   here", "TOP\x00zero"]
    rows = [(k * 3, text, None if k % 7 == 0 else "de" if k % 2 and k < 40 else "en",
             None if k % 11 == 0 else f"s{k % 4}", None) for k, text in enumerate(texts)]
    return rows


def by_id(rows: list[tuple]) -> dict[int, str | None]:
    return {row[0]: row[1] for row in rows}
