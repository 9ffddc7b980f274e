"""SimHash classes, compared with all pairs in plain Python."""

import random
import re

import xxhash

from lobspark.llm.simhash_duplicates import CROWDED, fingerprint_links, simhash_classes


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest member of the class of each of the named fingerprints."""
    label = dict(zip(prints, prints))
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] < label[b] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    label[b], changed = label[a], True
    return label


def test_classes_of_texts(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    texts = [" ".join(base), " ".join(base).upper(), "a\x0bb", "A b", "one", None, "", " \t\n", "Ünï code text here"]
    for _ in range(40):  # made-up near copies
        copy = list(base)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts.append("word " * 250000)
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, print string, n int")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    component = classes(prints)
    expected = [(i, f"{prints[i]:016x}", component[i]) for i in prints]
    assert sorted(map(tuple, simhash_classes(docs).collect())) == sorted([*expected, expected[0]])


def test_many_fingerprints_under_one_key(spark):
    # one half is the same for all, so they share a key that is too crowded for pairs
    rng = random.Random(1)
    upper = 0x1234ABCD << 32
    prints = {upper | sum(1 << b for b in rng.sample(range(26), rng.randrange(9))) for _ in range(3 * CROWDED)}
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print bigint")).collect()
    label = {p: p for p in prints}

    def top(p):
        while label[p] != p:
            p = label[p]
        return p

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        label[high] = low
    assert {p: top(p) for p in prints} == classes(dict(zip(sorted(prints), sorted(prints))))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash_classes(empty).collect() == []
