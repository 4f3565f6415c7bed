"""Round-trip tests for text and integer list compression."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from smeltery.llm import compression


def test_text_compression_round_trip():
    texts = [None, "", " ", "\0", "žluťoučký 😀", "word " * 10_000]
    assert (
        compression.decompress_texts(
            compression.compress_texts(pa.array(texts))
        ).tolist()
        == texts
    )


@pytest.mark.parametrize("ascending", [False, True])
def test_integer_packing_preserves_all_64_bits(ascending):
    values = [0, 1, 255, 1 << 63, (1 << 64) - 1, 7]
    offsets = [0, 0, 5, 6]
    packed = compression.pack(np.array(values, np.uint64), np.array(offsets), ascending)
    assert [part.tolist() for part in compression.unpack(packed, ascending)] == [
        values,
        offsets,
    ]
