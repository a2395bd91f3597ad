import random
from collections import Counter

import numpy as np
import xxhash

from logweave.llm.components import connected_components
from logweave.llm.repeated_passages import remove_repeated_passages
from logweave.llm.simhash_groups import near_duplicate_groups, near_links, simhash


def _groups(nodes, links):
    """Smallest member of each node's component, by repeated relabelling."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_equal_relabelling(spark):
    rng = random.Random(1)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(90)] + [(i, i + 1) for i in range(200, 240)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {n: r for n, r in _groups({n for x in links for n in x}, links).items()}
    got = {r.node: r.root for r in found.collect()}
    assert got == {n: r for n, r in expected.items() if any(n in x and x[0] != x[1] for x in links)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_counts_shingles_bit_by_bit():
    text = "The quick  brown\tfox jumps over THE quick brown fox"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash(text, 4) == expected
    assert simhash("Two words", 4) == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(None, 4) == simhash(" \n", 4) == 0


def test_links_connect_exactly_the_close_fingerprints(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for start in list(prints)[:12]:
        for bits in (1, 3, 4, 5, 6):
            moved = start
            for b in rng.sample(range(64), bits):
                moved ^= 1 << b
            prints.add(moved)
    dense = rng.getrandbits(64)  # many fingerprints that are all close to each other
    prints |= {dense ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(a)}
    prints = sorted(prints)
    array = np.array(prints, np.uint64)
    close = np.bitwise_count(array[:, None] ^ array[None, :]) <= 4
    expected = _groups(prints, [(prints[a], prints[b]) for a, b in np.argwhere(close)])
    rows = spark.createDataFrame([(int(x),) for x in array.view(np.int64)], "fingerprint long")
    found = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in near_links(rows, 4).collect()]
    assert _groups(prints, found) == expected


def test_near_duplicate_groups_of_odd_rows(spark, odd_documents, no_documents):
    got = Counter((r.doc_id, r.component_id) for r in near_duplicate_groups(spark, odd_documents).collect())
    assert got == Counter([(None, None), (None, 1), (1, 1), (2, 1), (3, 3), (3, 3), (4, 4), (5, 5)])
    assert near_duplicate_groups(spark, no_documents).count() == 0


def _without_repeats(rows, window):
    first = {}
    for i, text in sorted(rows):
        words = text.split()
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k:k + window]), i)
    out = []
    for i, text in rows:
        words = text.split()
        gone = {k + j for k in range(len(words) - window + 1) for j in range(window)
                if first[tuple(words[k:k + window])] < i}
        out.append((i, len(words), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def test_repeated_passages_equal_brute_force(documents):
    rng = random.Random(3)
    shared = [" ".join(rng.choices("abcdefgh", k=9)) for _ in range(5)]
    rows = []
    for i in range(80):
        parts = [" ".join(rng.choices("abcdefghijklmnop", k=rng.randrange(12))) for _ in range(3)]
        rows.append((i * i * 7, f"{parts[0]} {rng.choice(shared)} {parts[1]} {rng.choice(shared)} {parts[2]}"))
    rows += [(1_000_000, rows[5][1]), (1_000_001, rows[5][1])]
    for chunk_chars in (100, 1_000_000):
        cut = remove_repeated_passages(documents(*rows), window=5, chunk_chars=chunk_chars).collect()
        assert sorted((r.doc_id, r.n_words, r.text) for r in cut) == _without_repeats(rows, 5)
        assert all(r.n_words - len(r.text.split()) == sum(s.end - s.start for s in r.removed) for r in cut)


def test_repeated_passages_of_odd_rows(odd_documents, no_documents):
    got = {(r.doc_id, r.n_words, len(r.removed)) for r in remove_repeated_passages(odd_documents, window=2).collect()}
    assert got == {(None, 2, 0), (1, 0, 0), (2, 0, 0), (3, 2, 0), (4, 1, 0), (5, 24_000, 0), (None, 0, 0)}
    assert remove_repeated_passages(no_documents).count() == 0
