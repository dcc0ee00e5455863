import numpy as np
import xxhash

from shelfwise.llm.simhash import build_index, drop_near_copies, fingerprint, gray_rank, near_links, search, simhash_groups


def plain_fingerprint(text, width=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_the_majority_of_shingle_hashes(odd_texts):
    for text in odd_texts:
        assert fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_gray_rank_orders_the_reflected_sequence():
    codes = np.arange(64, dtype=np.uint64)
    assert (gray_rank(codes ^ (codes >> np.uint64(1))) == codes).all()


def test_search_finds_exactly_the_near_codes():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 300, np.uint64)
    codes[100:200] = codes[:100] ^ (np.uint64(1) << rng.integers(0, 63, 100, np.uint64)) ^ np.uint64(6)
    codes = np.sort(codes)
    who, at = search(build_index(codes), codes, 4)
    near = np.argwhere(np.bitwise_count(codes[:, None] ^ codes[None]) <= 4)
    assert sorted(zip(who, at)) == [tuple(p) for p in near]
    a, b = near_links(codes, 4)
    assert len(a) == 100 and (np.bitwise_count(a ^ b) <= 4).all()


def test_groups_equal_brute_force(documents, odd_texts):
    base = odd_texts[5].split()
    texts = odd_texts + [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 120, 6)]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, p in enumerate(prints):
            group[i] = min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4)
    docs = documents(texts)
    assert {r.doc_id: r.component_id for r in simhash_groups(docs).collect()} == dict(enumerate(group))
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_repeated_rows_null_ids_and_empty_tables(documents):
    docs = documents(["one two three four five", "one two three four five", "other words are written here", None],
                     ids=[3, 3, 3, None])
    assert simhash_groups(docs).count() == 4
    assert drop_near_copies(docs).count() == 3
    assert drop_near_copies(docs.limit(0)).count() == 0
