"""Document lengths from flat token files: an exact round trip across block borders."""

import random

import numpy as np
import pytest

from vitrine.llm.token_files import document_lengths


@pytest.mark.parametrize("width", [2, 4])
def test_round_trip(spark, tmp_path, width):
    rnd, end, expected = random.Random(width), 7, set()
    for name, sizes, tail in (("a.bin", [0, 0, 3, 900, 1, 0, 50], 0), ("b.bin", [rnd.randint(0, 40) for _ in range(200)], 5), ("c.bin", [], 300), ("d.bin", [], 0)):
        tokens, start = [], 0
        for n in sizes:
            expected.add((name, start, n, True))
            tokens += [*(rnd.randint(8, 60_000) for _ in range(n)), end]
            start = len(tokens)
        if tail:
            expected.add((name, start, tail, False))
        (tmp_path / name).write_bytes(np.array(tokens + [8] * tail, f"<u{width}").tobytes())
    for block in (16, 1024, 1 << 20):
        rows = document_lengths(spark, str(tmp_path), end, width, block).collect()
        assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    (tmp_path / "e.bin").write_bytes(b"abc")
    with pytest.raises(ValueError):
        document_lengths(spark, str(tmp_path), end, width)
