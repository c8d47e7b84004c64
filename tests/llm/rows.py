"""Small made-up documents, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string"


def documents(n: int = 60, seed: int = 1, vocabulary: int = 400) -> list[tuple]:
    """``n`` documents of invented words, then copies, near copies, null, empty and long texts, and repeated rows."""
    rnd = random.Random(seed)
    words = ["w%x" % rnd.getrandbits(24) for _ in range(vocabulary)]
    texts: list[str | None] = [" ".join(rnd.choices(words, k=rnd.randint(1, 150))) for _ in range(n)]
    long = " ".join(rnd.choices(words, k=5000))
    near = long.split()
    near[100] = "changed"
    texts += [texts[0], texts[1].upper(), None, "", " \n\t ", long, " ".join(near), "one", "two words", texts[5] + "\n" + texts[5]]
    rows = [(i, t, "en", f"src{i % 4}" if i % 7 else None, len(t or ""), "clash") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, "no id here at all", None, None, None, None), (3, "another text under a used id", "en", "src1", 28, None)]
