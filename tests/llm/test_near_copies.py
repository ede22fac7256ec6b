import re
from itertools import combinations

import numpy as np
import xxhash
from odd_documents import empty_documents, odd_documents

from tidemark.llm.components import connected_components
from tidemark.llm.near_copies import (
    BITS, drop_near_copies, find_links, fingerprint_of, group_near_copies, plan_parts)


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << BITS) if value >> (BITS - 1) else value


def components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def close(a, b, bits=3):
    return ((a ^ b) & (2**BITS - 1)).bit_count() <= bits


def test_groups_equal_comparing_all_pairs(spark):
    docs = odd_documents(spark).where("doc_id is not null").cache()
    want = {}
    for row in docs.select("doc_id", "text").collect():
        assert fingerprint_of(row.text or "") == plain_fingerprint(row.text)
        want.setdefault(plain_fingerprint(row.text), []).append(row.doc_id)
    root = components(want, [(a, b) for a, b in combinations(want, 2) if close(a, b)])
    smallest = {r: min(i for f, ids in want.items() if root[f] == r for i in ids) for r in root.values()}
    got = group_near_copies(docs).collect()
    assert len(got) == docs.count()
    assert all(r.component_id == smallest[root[r.fingerprint]] for r in got)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_unlike_documents_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("sea", "hill", "road", "lamp")]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[3]), (2, texts[3]), (None, texts[0])]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(
        [(texts[0], None), (texts[1], 1), (texts[2], 2), (texts[3], 2)])


def test_no_documents(spark):
    assert group_near_copies(empty_documents(spark)).count() == 0


def test_crowded_values_are_compared_in_blocks(spark):
    rng = np.random.default_rng(2)
    near = [int(c) ^ sum(1 << int(b) for b in rng.integers(0, 40, 2)) for c in rng.integers(0, 2**62, 6) for _ in range(30)]
    prints = sorted(set(near))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    want = components(prints, [(a, b) for a, b in combinations(prints, 2) if close(a, b)])
    for limit in (7, 50_000):
        links = [(r.a, r.b) for r in find_links(frame, 3, limit).collect()]
        assert all(close(a, b) for a, b in links)
        assert components(prints, links) == want


def test_thresholds_cover_all_close_pairs():
    for n in (0, 1000, 10**11):
        ones, both = np.full(BITS, n // 3), np.full((BITS, BITS), n // 9)
        parts = plan_parts(n, ones, both, 3)
        assert sum(threshold + 1 for _, threshold in parts) == 4
        assert len({b for bits, _ in parts for b in bits}) == sum(len(bits) for bits, _ in parts)
    assert max(threshold for _, threshold in parts) > 0  # many fingerprints: fewer, larger parts


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in got} == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}
