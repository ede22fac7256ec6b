import os
import random
from array import array
from collections import Counter

import pytest
from odd_documents import empty_documents, odd_documents
from tokenizers import Tokenizer

from tidemark.llm.packing import best_fit, fix_dominant, pack, plan, token_pieces


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_join_to_the_ids_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = odd_documents(spark).dropDuplicates(["row"]).where("row is not null")
    pieces = {}
    for r in token_pieces(docs.select("row", "text"), vocabulary("byte_bpe_50k.tiktoken"), capacity=100).collect():
        pieces.setdefault(r.row, []).append(r)
    for row in docs.collect():
        ids = array("I")
        for at, piece in enumerate(sorted(pieces.pop(row.row), key=lambda p: p.piece)):
            assert (piece.piece, piece.start, piece.length) == (at, len(ids), len(piece.ids) // 4)
            assert piece.length == 100 or at == 0
            ids.frombytes(bytes(piece.ids))
        assert ids.tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], repr(row.text)
    assert not pieces


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(4)
    lengths = [rng.choice([rng.randint(1, 50), rng.randint(1, 2048), 2048, 1024]) for _ in range(3000)]
    rows = spark.createDataFrame([(i % 900, n, "x") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    ends = {}
    for r in sorted(pack(rows).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert sum(ends.values()) == sum(lengths) and max(ends.values()) <= 2048
    assert len(ends) <= 1.01 * sum(lengths) / 2048 + 1
    assert pack(rows.limit(0)).count() == 0
    assert token_pieces(empty_documents(spark), vocabulary("byte_bpe_50k.tiktoken")).count() == 0
    with pytest.raises(ValueError):
        pack(rows.selectExpr("0L as length"))


def fewest(lengths, capacity):
    """The smallest possible number of sequences, by trying all."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[i]:
                rest = rooms.copy()
                rest.remove(room)
                place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_are_part_of_a_best_packing():
    rng = random.Random(6)
    for _ in range(250):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        left = dict(Counter(lengths))
        fixed = fix_dominant(left, 20)
        rest = [length for length, n in left.items() for _ in range(n)]
        assert sum(times for _, times in fixed) + fewest(rest, 20) == fewest(lengths, 20), lengths
        packed = plan(dict(Counter(lengths)), 20)
        assert Counter(n for runs, times in packed for n, k in runs for _ in range(k * times)) == Counter(lengths)
        assert sum(t for _, t in packed) <= sum(t for _, t in best_fit(dict(Counter(lengths)), 20))
