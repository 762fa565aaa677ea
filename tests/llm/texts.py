"""Made-up texts for the tests: few words, so that phrases, lines and documents repeat by chance."""

from __future__ import annotations

import random

DOCS = "doc_id bigint, text string"


def random_docs(n: int, vocabulary: int = 12, longest: int = 80, seed: int = 1) -> list[tuple[int, str | None]]:
    """Random documents, edited and exact copies of earlier ones, and odd texts; ids in no order."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(vocabulary - 3)] + ["Über", "É1", "x"]
    ids = rng.sample(range(10 * n), n)
    texts: list[str | None] = [None, "", " \n\t ", "one", "...", "x" * 5000]
    while len(texts) < n:
        if rng.random() < 0.5:
            own = (rng.choice(texts) or "").split(" ")
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
        else:
            gaps = [" ", " ", " ", " ", "\n", ", ", "  "]
            texts.append("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(1, longest))))
    return list(zip(ids, texts[:n], strict=True))
