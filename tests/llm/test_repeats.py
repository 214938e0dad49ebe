import random
from collections import Counter

import pytest
from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import repeats as R


def test_suffix_array_equals_sorting():
    rng = random.Random(1)
    texts = [[], [1], [2, 2, 2, 2], [1, 2, 1, 2, 1], [3, 2, 1]]
    texts += [[rng.randrange(k) for _ in range(rng.randrange(60))] for k in (1, 2, 3, 5, 30) for _ in range(300)]
    for text in texts:
        order = R.suffix_array(text)
        assert order == sorted(range(len(text)), key=lambda i: text[i:]), text
        for r, n in enumerate(R.common_prefixes(text, order)[1:], 1):
            a, b = text[order[r - 1]:], text[order[r]:]
            assert a[:n] == b[:n] and (n == len(a) or n == len(b) or a[n] != b[n])


def brute(texts, length=400):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * (len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        out.append((bytes(b for b, g in zip(d, gone) if not g), sum(g and not h for g, h in zip(gone, [False, *gone]))))
    return out


def made_up_texts():
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, edited = prose(700), list(prose(3000))
    texts = [None, "", prose(399), "a" * 1500, "ab" * 600, prose(900) * 2]
    texts += [prose(rng.randrange(50)) + passage[rng.randrange(200):700 - rng.randrange(200)] + prose(rng.randrange(300)) for _ in range(40)]
    for _ in range(12):
        edited[rng.randrange(3000)] = "X"
        texts.append("".join(edited))
    same = prose(5000)
    return [*texts, same, same, same[:2500] + "!" + same[2500:], prose(390), passage[:399], passage[:400]]


@pytest.mark.parametrize("strings", [R.CORE_STRINGS, 3])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, strings):
    monkeypatch.setattr(R, "CORE_STRINGS", strings)
    texts = made_up_texts()
    docs = with_clashing_names(documents(spark, texts)).repartition(4)
    found = {r.doc_id: (bytes(r.kept), len(r.removed)) for r in R.remove_repeats(docs).collect()}
    expected = brute(texts)
    assert found == dict(enumerate(expected))
    assert sum(n > 0 for _, n in expected) > 40


def test_repeated_ids_and_empty_tables(spark):
    docs = documents(spark, [(1, "x" * 10 + "y" * 390), (1, "x" * 10 + "y" * 390), (None, "z")])
    assert sorted(bytes(r.kept) for r in R.remove_repeats(docs).collect()) == [b"", b"", b"z"]
    assert R.remove_repeats(docs.limit(0)).count() == 0
