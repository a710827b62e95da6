import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tablescope.llm import packing
from tablescope.llm.bpe import tokenizer_file
from tests.llm.texts import SCHEMA, corpus


def test_pieces_fill_sequences_without_gaps(spark):
    rows = corpus() + [(900, " ".join(t or "" for _, t in corpus())), (901, " " * 300_000)]
    got = packing.pack_pieces(packing.token_pieces(spark.createDataFrame(rows, SCHEMA), tokenizer_file())).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in rows}
    for i, whole in ids.items():
        pieces = sorted((p for p in got if p.doc_id == i), key=lambda p: p.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert sum(p.length for p in pieces) == len(whole)
        assert all(p.length == 1024 for p in pieces[1:]) and pieces[0].length <= 1024
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(whole[p.start : p.start + p.length].tobytes())
    sequences = {}
    for p in got:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= -(-sum(map(len, ids.values())) // 1024) + 1


def test_evolution_improves_on_best_fit():
    """Triples that fill a sequence exactly are hard for best fit alone."""
    rng = random.Random(4)
    sizes = []
    for _ in range(40):
        a, b = rng.randint(260, 380), rng.randint(260, 380)
        sizes += [a, b, 1024 - a - b]
    plain = packing.evolve(sizes, [], 1024, 1, population=1, offspring=0)
    bred = packing.evolve(sizes, [plain], 1024, 1, population=8, offspring=200)
    assert sorted(i for b in bred for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 1024 for b in bred)
    assert packing.fitness(packing.rooms(bred, sizes, 1024), 1024) <= packing.fitness(packing.rooms(plain, sizes, 1024), 1024)


def test_usual_settings_solve_what_best_fit_does_not():
    rng = random.Random(4)
    triples = []
    for _ in range(1365):
        a, b = rng.randint(260, 380), rng.randint(260, 380)
        triples += [a, b, 1024 - a - b]
    for sizes in (triples, [rng.randint(150, 400) for _ in range(packing.BLOCK)]):
        least = -(-sum(sizes) // 1024)
        plain = packing.evolve(sizes, [], 1024, 1, population=1, offspring=0)
        bred = packing.evolve(sizes, [], 1024, 1)
        assert sorted(i for b in bred for i in b) == list(range(len(sizes)))
        assert all(sum(sizes[i] for i in b) <= 1024 for b in bred)
        assert len(plain) > 1.02 * least and len(bred) <= 1.01 * least


def test_lower_bound_counts_items_that_cannot_share():
    assert packing.fewest_sequences([600] * 5 + [500] * 2, 1024) == 6
    assert packing.fewest_sequences([600] * 5 + [424] * 5, 1024) == 5
    assert packing.fewest_sequences([300] * 7, 1024) == 3


def test_empty_table(spark):
    empty = packing.token_pieces(spark.createDataFrame([], SCHEMA), tokenizer_file())
    assert packing.pack_pieces(empty).collect() == []
