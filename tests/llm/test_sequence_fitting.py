"""Whole documents packed into few sequences: every token once, no gaps, and close to the fewest possible."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemart.llm import sequence_fitting as fitting
from tidemart.llm.word_tokens import vocabulary_file


def _sequences(fills):
    """``(offset, length)`` of the pieces in each sequence, and the numbers given out per length."""
    sequences, numbers = defaultdict(list), defaultdict(list)
    for length, first, last, sequence, copies, at in fills:
        for n in range(last - first + 1):
            sequences[sequence + n // copies].append((at + n % copies * length, length))
            numbers[length].append(first + n)
    return sequences, numbers


@pytest.mark.parametrize("seed", range(6))
def test_every_length_finds_room(seed):
    rng = random.Random(seed)
    room = rng.choice([64, 4096])
    counts = Counter(min(room, int(rng.lognormvariate(0, 1) * room / 5) + 1) for _ in range(rng.choice([3, 300, 20_000])))
    fills, total = fitting.fitted(counts, room)
    sequences, numbers = _sequences(fills)
    assert {n: sorted(x) for n, x in numbers.items()} == {n: list(range(c)) for n, c in counts.items()}
    assert len(sequences) == total
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= room
    least = sum(n * c for n, c in counts.items()) / room
    assert total <= 1.05 * least + fitting.GROUPS


def test_combinations_beat_longest_first():
    """Placing the longest first, each where it leaves the least room, would take 3 sequences."""
    assert fitting.fitted({4: 2, 3: 2, 5: 2}, 12)[1] == 2
    assert fitting.fitted({}, 12) == ([], 0)


def test_documents_are_cut_only_when_too_long(spark):
    texts = [None, "", "one two", "word " * 200, "one two", "a" * 100_000, "naïve café, 中文 Ω!"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate([*texts, texts[3]])], "doc_id bigint, text string, length int").repartition(3)
    pieces = fitting.packed_whole(docs, sequence_tokens=64).toPandas()
    tokenizer = Tokenizer.from_str(vocabulary_file())
    for i, text in enumerate([*texts, texts[3]]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, fitting.END_ID], "<u4")
        own = pieces[pieces["doc_id"] == i].sort_values("piece")
        assert b"".join(own["ids"]) == ids.tobytes()
        assert own["start"].tolist() == list(range(0, len(ids), 64)) and own["length"].tolist()[:-1] == [64] * (len(own) - 1)
        assert own["ids_crc32"].tolist() == [zlib.crc32(x) for x in own["ids"]]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert fitting.packed_whole(docs.limit(0)).count() == 0


def test_job_returns_a_checksum_per_piece(spark, sf0001):
    rows = fitting.fitted_documents(spark, sf0001)
    assert rows.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert rows.select("doc_id").distinct().count() == 200
