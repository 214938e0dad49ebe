import random
import re
import time

from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import personal_data as P

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def passes(kind, match):
    digits = re.sub(r"\D", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(p.lstrip("0")[:4] or 0) <= 255 for p in match.split(".")),
            "card": lambda: 13 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def brute(text):
    return [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if passes(k, m[0])]


def base(text):
    return [s for s in P.find_spans(text, P.cue_automaton()) if s[0] in P.BASE_KINDS]


def test_random_text_gives_what_a_search_of_the_whole_text_gives():
    rng = random.Random(2)
    for _ in range(4000):
        text = "".join(rng.choice("@@..+--  ()0123456789999ab%é\n") for _ in range(rng.randrange(90)))
        assert base(text) == brute(text), text


def test_known_cases():
    # Made-up addresses and numbers.
    text = "Mail a.b@c-d.example.org or x@y, call +1 (743) 555-3824, card 4111 1111 1111 1111, host 10.0.0.255, 1.2.3.256"
    assert [(k, text[a:b]) for k, a, b in base(text)] == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (743) 555-3824")]
    text = "IBAN: GB82 WEST 1234 5698 7654 32; IBAN: GB83 WEST 1234 5698 7654 32; ftp://joe:pw@files.example.net/x"
    assert [(k, text[a:b]) for k, a, b in P.find_spans(text, P.cue_automaton()) if k in ("account", "address")] == [
        ("account", "GB82 WEST 1234 5698 7654 32"), ("address", "ftp://joe:pw@files.example.net")]


def test_rows_and_long_runs(spark):
    texts = [None, "", "a" * 200_000 + "@b.example.org", "9" * 100_000, "é 10.0.0.1 @", "1 " * 50_000]
    docs = with_clashing_names(documents(spark, texts))
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in P.personal_data_spans(docs).collect()}
    assert found == {i: brute(t) for i, t in enumerate(texts)}
    assert P.personal_data_spans(docs.limit(0)).count() == 0


def test_time_grows_with_the_length_of_a_run():
    for text, spans in [
        ("9" * 1_000_000, []), ("a" * 1_000_000 + "@", []), ("a@" * 300_000, []), ("a@b" * 300_000, []), ("1." * 300_000 + "x", None),
        ("+1" + "(" * 1_000_000, []), ("1.2.3." + "0" * 5000 + "7", [("ip", 0, 5007)]), ("1.2.3." + "9" * 5000, []),
    ]:
        began = time.perf_counter()
        found = base(text)
        assert time.perf_counter() - began < 10
        assert spans is None or [f for f in found if f[0] != "card"] == spans
