"""Made-up text for the tests of the corpus operators."""

from __future__ import annotations

import random


def prose(rng: random.Random, n_words: int, letters: str = "abcdeiou") -> str:
    """Invented words, so that two texts share nothing by chance."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n_words))
