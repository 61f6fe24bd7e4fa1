"""Made-up texts for the tests, odd ones included."""

import random

ODD = [None, "", " \n\t\r", "one", "é", "12 34", "a\x00b", "日本語 テキスト", "x" * 5000, "\n\n\n", "😀 😀 😀 😀"]


def sentences(rng: random.Random, words: list[str], lines: int, width: int = 12) -> str:
    return "\n".join(" ".join(rng.choices(words, k=width)) for _ in range(lines))


def rows(texts):
    """(doc_id, text) with one row repeated."""
    numbered = [(i, t) for i, t in enumerate(texts)]
    return numbered + numbered[-1:]
