"""Envelope files framed in byte ranges give the records of a sequential read."""

from __future__ import annotations

import io
import random
import struct

import pytest

from recordflow.sources.envelopes import (
    TERMINATOR,
    cut_records,
    cut_records_by_length,
    read_envelope_records_by_length,
    records_in_range,
)


def made_up_file(seed: int, envelopes: int) -> bytes:
    """Envelopes whose documents often hold terminators, other envelopes, or a wrong length."""
    rng, out = random.Random(seed), b""
    for i in range(envelopes):
        inner = rng.choice([b"", TERMINATOR * 3, b"u\x07" * 9 + struct.pack("<i", 40) + TERMINATOR, b"\0" * rng.randint(0, 9)])
        document = struct.pack("<i", len(inner) + 5 + rng.choice([0] * 9 + [60, -20])) + inner + b"\0"
        fields = b"".join(b"%d\x07" % rng.randint(0, 99) for _ in range(rng.choice([7] * 9 + [3])))
        out += fields + b"\1\2\3\4" + document + rng.choice([TERMINATOR, TERMINATOR[1:], b"\n"] if inner[-4:] == b"\0" * 4 else [TERMINATOR])
    return out + rng.choice([b"", b"rest", b"\0\0"])


@pytest.mark.parametrize("seed", range(6))
def test_every_split_size_gives_the_records_of_a_sequential_read(spark, tmp_path, seed):
    files = {f"{i}/f.dat": made_up_file(10 * seed + i, 12) for i in range(3)}
    for name, data in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(data)
    expected = sorted((n, *r) for n, data in files.items() for r in cut_records_by_length(data))
    for split in (9, 50, 211, 1 << 20):
        found = read_envelope_records_by_length(spark, str(tmp_path), split_bytes=split).collect()
        assert sorted((r.file_path, r.byte_offset, bytes(r.record), r.error) for r in found) == expected


@pytest.mark.parametrize("split", [1, 4, 5, 6, 64])
def test_terminated_records_at_any_split_size(split):
    data = made_up_file(3, 15)
    found = [r for a in range(0, len(data), split) for r in records_in_range(io.BytesIO(data), a, min(a + split, len(data)))]
    assert found == list(cut_records(data))
