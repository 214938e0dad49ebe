import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F
from tests.llm.rows import with_clashing_names

from tickwise.llm import trie

SCHEMA = "conv_id long, turn long, role string, text string, lang string"


def brute(conversations):
    """The trie of {conv_id: [(role, text), ...]}, node by node."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_conversations(n, seed=3):
    """Invented chat turns with few distinct texts, so that many openings are shared."""
    rng = random.Random(seed)
    texts = ["", "hello there", "tell me more", "ünï \tcode\n", "no"]
    out = {i * 3000: [("user", "hello there")] * (i % 2) + [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randrange(6))]
           for i in range(n)}
    return out | {1: [("user", "x")] * 200, 2: [("user", "x")] * 199, 3: []}


def as_rows(conversations):
    rows = [(c, i if i else None, role or None, text or None, "en") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


def test_equals_brute_force(spark):
    conversations = made_up_conversations(60)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = with_clashing_names(spark.createDataFrame(as_rows(conversations), SCHEMA).repartition(4))
    for name in ("x", "y", "depth", "position", "slice", "size", "last", "leaf", "saved"):
        turns = turns.withColumn(name, F.lit("z"))
    assert sorted((tuple(r) for r in trie.conversation_trie(turns, ids).collect()), key=str) == brute(conversations)


def test_no_conversations_and_turns_without_one(spark):
    rows = [(None, 1, "user", "nobody's", "en"), (5, 2, None, None, "en"), (5, 2, None, None, "en")]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert sorted(tuple(r)[:6] for r in trie.conversation_trie(turns).collect()) == [(5, 0, None, 1, 1, 1), (5, 1, 5, 1, 1, 1), (5, 2, 5, 1, 0, 1)]
    assert trie.conversation_trie(turns.limit(0)).count() == 0


def test_subtrees_over_small_shards_and_queues(spark):
    """Totals stay right where shards cut conversations and messages leave memory."""
    steps = [(c, c % 3 + d // 4 * 10, d, d and c % 2 + 1, 0, d > 1 and c % 2 + 1, 0, int(d == 9), 1) for c in range(6) for d in range(10)]
    rows = spark.createDataFrame([tuple(int(v) for v in s) for s in steps],
                                 "conv_id long, slice long, depth long, x long, y long, px long, py long, leaf long, saved long")
    got = {(r.depth, r.x): (r.n_leaves, r.saved_tokens) for r in trie.subtree_totals(rows, queue_size=1).collect()}
    want = {(d, x): (3 * (1 if x else 2), (10 - d) * 3 * (1 if x else 2)) for d in range(10) for x in ([1, 2] if d else [0])}
    assert got == want


def test_queue_gives_messages_in_order():
    rng = random.Random(2)
    queue, held, out = trie.MessageQueue(5), [], []
    for _ in range(400):
        if rng.random() < 0.6:
            message = (rng.randrange(50), rng.randrange(9))
            queue.push(message)
            held.append(message)
        elif held:
            assert queue.first() == min(held)
            out.append(queue.pop())
            held.remove(out[-1])
    while queue.first() is not None:
        held.remove(queue.pop())
    assert not held
