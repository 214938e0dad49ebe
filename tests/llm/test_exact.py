import hashlib
from collections import defaultdict

from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import exact


def brute(rows):
    groups = defaultdict(list)
    for i, (doc, text) in enumerate(rows):
        plain = "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")
        groups[plain].append((-len(text or ""), doc is None, doc if doc is not None else 0, i, doc))
    out = []
    for plain, members in groups.items():
        keep = min(members)
        sha = hashlib.sha256(plain.encode()).hexdigest()
        out += [(m[4], keep[4], len(members), m[2:4] == keep[2:4], sha) for m in members]
    return sorted(out, key=str)


ROWS = [
    (1, "same text here"), (2, "same  text\there"), (3, "sametexthere\n"), (4, None), (5, ""), (6, " \r\n"),
    (7, "Same text here"), (8, "ünï cödé 😀 text"), (9, "ünï cödé 😀text"), (10, "a" * 1000), (11, "a" * 999), (12, "a " * 1000),
    (13, "abcdefgh" * 50), (14, "abcdefgh" * 50 + "x"), (15, "abcdefgh" * 50), (16, "b c"), (17, "bc"),
    (None, "no id"), (18, "no id"), (19, "12345678" * 3), (20, "12345678" * 4), (21, "12345678"),
]


def test_equals_brute_force_at_any_block_size(spark):
    docs = documents(spark, ROWS).repartition(5)
    for size in (8, 64, 4096):
        got = [tuple(r) for r in exact.exact_copies(docs, block_bytes=size).collect()]
        assert sorted(got, key=str) == brute(ROWS)


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "twice"), (1, "twice"), (1, "other"), (None, "void"), (None, "void")]
    got = exact.exact_copies(documents(spark, rows)).collect()
    assert sorted((r.group_size, r.kept) for r in got) == [(1, True), (2, False), (2, False), (2, True), (2, True)]


def test_clashing_keys_get_another_salt(spark, monkeypatch):
    real = exact.block_key
    monkeypatch.setattr(exact, "block_key", lambda block, salt: real(block.substr(1, 1) if salt == 0 else block, salt))
    got = [tuple(r) for r in exact.exact_copies(documents(spark, ROWS), block_bytes=64).collect()]
    assert sorted(got, key=str) == brute(ROWS)


def test_odd_tables(spark):
    assert exact.exact_copies(documents(spark, [])).count() == 0
    docs = documents(spark, ROWS[:6])
    for name in ("row", "level", "name", "parts", "at", "x", "y", "sha", "chars", "plain", "keep_id", "kept"):
        docs = docs.withColumn(name, docs["lang"])
    assert exact.exact_copies(with_clashing_names(docs)).count() == 6
    assert sorted(r.doc_id for r in exact.drop_exact_copies(docs).collect()) == [2, 6]
