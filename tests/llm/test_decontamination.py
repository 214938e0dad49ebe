import random
import re
import tracemalloc

from pyspark.sql import functions as F
from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import decontamination as D


def brute_words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_hits(text, items):
    words, hit, found = brute_words(text), set(), set()
    for item, passage in items:
        row = brute_words(passage)
        size = min(13, len(row))
        windows = {tuple(row[i:i + size]) for i in range(len(row) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                hit |= {*range(i, i + size)}
                found.add(str(item))
    return len(words), hit, sorted(found)


LONG = " ".join(f"word{i}" for i in range(30))
ITEMS = [(1, LONG), (2, "Short ITEM, here"), (3, ""), (4, None), (10, "short item here"), (5, "ünï code é1"), (None, "no id")]
TEXTS = [None, "", "...", "x " + LONG.upper() + " y", " ".join(LONG.split()[3:16]), " ".join(LONG.split()[3:15]),
         "a short-item; here short item here again", "an ÜNÏ ünï code é1", "pad " * 400 + "short item here",
         "pad " * 57 + "short item here", "pad " * 56 + "short item here", LONG + " " + LONG]


def check(spark, **options):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string").withColumn("id", F.lit(1))
    docs = with_clashing_names(documents(spark, TEXTS))
    for r in D.benchmark_hits(docs, benchmark, **options).collect():
        n, hit, items = brute_hits(TEXTS[r.doc_id], [x for x in ITEMS if x[0] is not None])
        assert (r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, r["items"]) == (n, hit, items)


def test_hits_equal_brute_force(spark):
    check(spark)


def test_a_large_benchmark_is_searched_in_slices(spark):
    check(spark, broadcast_bytes=20)


def test_contaminated_documents_go(spark):
    docs = documents(spark, [*TEXTS, (None, LONG)])
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = {r.doc_id for r in D.remove_contaminated(docs, benchmark).collect()}
    bad = {i for i, t in enumerate(TEXTS) if (x := brute_hits(t, ITEMS[:-1]))[1] and 20 * len(x[1]) >= x[0]}
    assert bad and kept == {*range(len(TEXTS))} - bad
    assert D.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert D.benchmark_hits(docs.limit(0), benchmark).count() == 0


def test_spans_are_cut_from_the_text():
    assert D.remove_hit_text("Keep this. Short ITEM, here! And this.", [(2, 5)]) == "Keep this. ! And this."
    assert D.remove_hit_text(None, []) is None


def test_the_index_takes_no_more_than_is_reckoned_with():
    rng = random.Random(6)
    items = [(str(i), " ".join(f"w{rng.randrange(20_000)}" for _ in range(rng.randrange(400))).encode()) for i in range(1500)]
    tracemalloc.start()
    index = D.WindowIndex(items, 13)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert index.windows and held <= sum(D.index_bytes(t) for _, t in items)
