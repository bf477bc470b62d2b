"""Small made-up documents with the oddities that the operators must stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "su", "än"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def documents(count: int = 60, seed: int = 3) -> list[tuple]:
    """Random texts, then copies, NULLs, empty and blank texts, a very long one and a repeated row."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.choice([1, 2, 30, 80, 200])) for _ in range(count)]
    texts += [texts[5]] * 6 + [None, "", " \n\t ", sentence(rng, 40_000), "word joined by odd spaces"]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[7]]
