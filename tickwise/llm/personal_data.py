"""Personal data in text: cue search with one automaton, then local parsers."""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.parallel import spread_for_cpu
from tickwise.llm.shared import small_batches
from tickwise.sources.tables import read_table

# Kinds in the order in which they are reported.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "address")

# Possessive repeats and fixed starts keep each search in proportion to the text it reads.
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
IP_RUN = re.compile(r"[0-9.]*")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
CARD_RUN = re.compile(r"[0-9\x20-]*")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A link that names its user: scheme, user (and password), host.
USER_LINK = re.compile(r"[^\s/@:<>\"']+(:[^\s/@<>\"']*)?@[A-Za-z0-9.-]*[A-Za-z0-9]")
SCHEME_NAMES = ("https", "http", "sftp", "ftp", "ssh", "ws", "wss", "smb", "postgres", "mysql", "mongodb", "redis")
# Words that announce an account number, and what may stand between word and number.
ACCOUNT_CUES = ("iban", "account number", "account no", "acct")
ACCOUNT = re.compile(r"[\x20:.#=]{1,4}([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}|[0-9]{8,17})(?![A-Za-z0-9])")

SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def iban(number: str) -> bool:
    """The check sum of international account numbers."""
    turned = number[4:] + number[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


VALID = {
    "ip": lambda m: all(len(d := p.lstrip("0")) <= 3 and int(d or 0) <= 255 for p in m.split(".")),
    "card": lambda m: 13 <= len(d := digits_of(m)) <= 19 and luhn(d),
    "phone": lambda m: 9 <= len(digits_of(m)) <= 15,
}


def cue_automaton() -> ahocorasick.Automaton:
    """At-signs, digits, plus signs, link schemes and account words."""
    cues = ahocorasick.Automaton()
    cues.add_word("@", "email")
    cues.add_word("+", "phone")
    cues.add_word("://", "address")
    for digit in "0123456789":
        cues.add_word(digit, "number")
    for cue in ACCOUNT_CUES:
        for written in (cue, cue.upper(), cue.capitalize(), cue.title()):
            cues.add_word(written, "account")
    cues.make_automaton()
    return cues


def run_around(text: str, at: int, run: re.Pattern, floor: int) -> tuple[int, int]:
    """The longest stretch of the run's characters that holds position ``at``, from ``floor`` on."""
    step, start = 64, at
    while start > floor:
        # Go back in growing steps until one does not consist of the run's characters alone.
        back = max(floor, start - step)
        if run.fullmatch(text, back, start):
            start, step = back, step * 2
            continue
        while start > back and run.fullmatch(text, start - 1, start):
            start -= 1
        break
    return start, run.match(text, at).end()


def find_spans(text: str, cues: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, by kind and place, in code points.

    A cue's parser reads the whole stretch of characters its kind may hold, so the spans
    are those a search of the whole text would give, and each stretch is read once.
    """
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def parse(kind: str, at: int, run: re.Pattern, pattern: re.Pattern) -> None:
        if at < done[kind]:
            return
        start, end = run_around(text, at, run, done[kind])
        done[kind] = end
        found[kind] += [m.span() for m in pattern.finditer(text, start, end) if VALID[kind](m[0])]

    for last, cue in cues.iter(text):
        if cue == "number":
            parse("ip", last, IP_RUN, IP)
            parse("card", last, CARD_RUN, CARD)
        elif cue == "email":
            before = text[done["email"]:last]
            start = done["email"] + len(before.rstrip(LOCAL_PART))
            m = DOMAIN.match(text, last + 1) if start < last else None
            if m:
                found["email"].append((start, m.end()))
            done["email"] = m.end() if m else last + 1
        elif cue == "phone":
            if last >= done["phone"] and (m := PHONE.match(text, last)):
                done["phone"] = m.end()
                if VALID["phone"](m[0]):
                    found["phone"].append(m.span())
        elif cue == "address":
            scheme = next((s for s in SCHEME_NAMES if text[max(0, last - 2 - len(s)):last - 2].lower() == s), None)
            if scheme and (m := USER_LINK.match(text, last + 1)):
                found["address"].append((last - 2 - len(scheme), m.end()))
        elif last >= done["account"] and (m := ACCOUNT.match(text, last + 1)):
            number = m[1].replace(" ", "")
            if number.isdigit() or len(number) <= 34 and iban(number):
                found["account"].append(m.span(1))
                done["account"] = m.end()
    return [(kind, a, b) for kind in KINDS for a, b in found[kind]]


def personal_data_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, spans)`` per row: the e-mail and IP addresses, card, phone and account
    numbers and links with a user name that its whole text holds.

    One Aho-Corasick automaton finds cues (at-signs, digits, plus signs, schemes, account
    words); a parser for the cue's kind then sets the borders and checks ranges, lengths and
    check sums. NULL and empty texts have no spans. Repeated rows are all reported.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        cues = cue_automaton()
        for batch in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, cues)] if t else []
                     for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type)], ["id", "spans"])

    rows = spread_for_cpu(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    return rows.mapInArrow(run, f"id {kind}, spans {SPANS}").withColumnRenamed("id", id_col)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind it holds, and where."""
    found = personal_data_spans(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    count = [of_kind(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *count, F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
