"""SimHash groups against fingerprints and pairs worked out one by one."""

import random
import re

from xxhash import xxh64_intdigest

from plushmetrics.llm.simhash import group_near_copies, link_fingerprints
from plushmetrics.llm.links import components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, distance=2):
    smallest = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, x in values.items():
            for j, y in values.items():
                if (x ^ y).bit_count() <= distance and smallest[j] < smallest[i]:
                    smallest[i], changed = smallest[j], True
    return smallest


def test_groups_equal_plain_version(spark):
    rng = random.Random(3)
    base = [rng.choices("aB cde fgh É\x1c".split(" ") + ["xyz"], k=400) for _ in range(4)]
    texts = [None, "", " \t", "One", "one two", "one two three", "ONE two"]
    for words in base:
        for _ in range(8):
            changed = list(words)
            changed[rng.randrange(400)] = "new"
            texts.append(" ".join(changed))
    texts += texts[:12]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_copies(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", c) for i, c in plain_groups(prints).items()}


def test_links_of_scattered_bits(spark):
    rng = random.Random(4)
    values = {}
    for _ in range(30):
        x = rng.getrandbits(64)
        for _ in range(6):
            values[len(values)] = x
            for _ in range(rng.randint(1, 3)):
                x ^= 1 << rng.randrange(64)
    rows = [(x - (1 << 64) if x >> 63 else x, i) for i, x in values.items()]
    links = link_fingerprints(spark.createDataFrame(rows, "fingerprint long, id long"), 2)
    found = {r.id: r.component_id for r in components(links).collect()}
    assert {i: found.get(i, i) for i in values} == plain_groups(values)


def test_long_chain_and_empty_links(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(200)], "a long, b long")
    assert {r.component_id for r in components(chain).collect()} == {0}
    assert components(chain.limit(0)).count() == 0


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
