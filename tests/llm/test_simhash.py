import random

import xxhash
from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import simhash


def brute_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(marks):
    group = {i: i for i, _ in marks}
    changed = True
    while changed:
        changed = False
        for i, x in marks:
            for j, y in marks:
                if (x ^ y).bit_count() <= 2 and group[j] > group[i]:
                    group[j], changed = group[i], True
    return group


def made_up_texts(n):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(50)]
    texts = [None, "", " \n", "One", "one TWO", "one two", "Ünï code word here", "x " * 5000]
    while len(texts) < n:
        base = [rng.choice(words) for _ in range(rng.randrange(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    return texts


def test_groups_equal_brute_force(spark):
    texts = made_up_texts(160)
    docs = with_clashing_names(documents(spark, texts)).repartition(5)
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.simhash_groups(docs).collect()}
    marks = [(i, brute_fingerprint(t)) for i, t in enumerate(texts)]
    groups = brute_groups(marks)
    assert found == {i: (fp, groups[i]) for i, fp in marks}
    assert len(set(groups.values())) < len(texts) - 20


def test_trie_finds_all_links_between_near_values(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for _ in range(4):
            values.add(v ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    marks = sorted(enumerate(values))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in marks]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long, node long"), 2).collect()
    groups = {i: i for i, _ in marks}
    for _ in marks:
        for r in links:
            groups[r.a] = groups[r.b] = min(groups[r.a], groups[r.b])
    assert groups == brute_groups(marks)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d", "A b c d", (7, "other words in this text"), (7, "other words in this text"), (None, "a b c d")])
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [(False, 0), (False, 7), (True, None)]


def test_empty_table(spark):
    assert simhash.simhash_groups(documents(spark, [])).count() == 0
