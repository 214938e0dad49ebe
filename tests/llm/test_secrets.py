import random
import string

import pytest
from tests.llm.rows import documents, with_clashing_names

from tickwise.llm import secrets as S

WORDS = "the model reads every file in this folder and prints a short report about them".split()
HEX = "0123456789abcdef"


def made_up_key(rng):
    """A random string in the form of a key. None of them is real."""
    return rng.choice([lambda: "AKIA" + "".join(rng.choices(string.ascii_uppercase + "234567", k=16)),
                       lambda: "".join(rng.choices(HEX, k=40)), lambda: "ghp_" + "".join(rng.choices(string.ascii_letters + "0123456789", k=30))])()


def made_up_texts(rng, n):
    texts, keys = [], []
    for i in range(n):
        words = rng.choices(WORDS, k=30)
        key = made_up_key(rng) if i % 3 == 0 else None
        if key:
            words.insert(7, rng.choice(['token = "%s"', "api_key: %s"]) % key)
        elif i % 3 == 1:
            words.insert(5, rng.choice(["www.folder.example.org/reports/short", "aboutthemodelreport", "4785-3805-9239-1139-00", "report_about_every_file"]))
            words.insert(9, "sha256: " + "".join(rng.choices(HEX, k=64)))
        texts.append(" ".join(words))
        keys.append(key)
    return texts, keys


@pytest.fixture(scope="module")
def case():
    return made_up_texts(random.Random(3), 240)


def test_secrets_are_found_and_false_positives_dropped(spark, case):
    texts, keys = case
    docs = with_clashing_names(documents(spark, [*texts, None, "", "word " * 40_000]))
    found = {(r.doc_id, r.candidate) for r in S.scan_secrets(docs).collect()}
    assert found == {(i, k) for i, k in enumerate(keys) if k}


def test_a_forest_learns_from_reviewed_findings(spark, case):
    texts, keys = case
    rng = random.Random(8)
    review = []
    for _ in range(150):
        review.append((made_up_key(rng), f"the {rng.choice(['token', 'key', 'secret'])} = \"", "web", 1))
        review.append(("".join(rng.choices(HEX, k=64)), "of file sha256: ", "web", 0))
        review.append(("".join(rng.choices(WORDS, k=4)), "of this ", "web", 0))
        review.append((rng.choice(["www.", "docs."]) + "/".join(rng.choices(WORDS, k=5)), "see ", "web", 0))
    labelled = spark.createDataFrame(review, "candidate string, before string, path string, label int")
    found = {(r.doc_id, r.candidate) for r in S.scan_secrets(documents(spark, texts), labelled).collect()}
    expected = {(i, k) for i, k in enumerate(keys) if k}
    assert len(found & expected) >= 0.95 * len(expected) and len(found - expected) <= 0.05 * len(expected)


def test_redacted_documents_keep_their_rows(spark, case):
    texts, keys = case
    docs = documents(spark, [*texts, None, (3, texts[3]), (None, texts[0])])
    clean = S.redact_secrets(docs)
    assert clean.columns == docs.columns
    rows = clean.collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        i = 0 if r.doc_id is None else r.doc_id
        text = texts[i] if i < len(texts) else None
        assert r.text == (text.replace(keys[i], "[secret]") if text and keys[i] else text)
        assert r.n_chars == len(r.text or "")


def test_no_candidates_and_empty_tables(spark):
    assert S.scan_secrets(documents(spark, ["short words only", None])).count() == 0
    assert S.redact_secrets(documents(spark, [])).count() == 0
    # Made up: one label alone, so form decides.
    assert S.scan_secrets(documents(spark, ['token = "abc123def456abc123def456"'])).count() == 1


def test_passwords_of_any_length_and_characters(spark, case):
    # All of these passwords are made up.
    given = [('the password = "%s" of', "S3cur3!Pass#2024"), ("my_long_database_password='%s'", "x9$ k%2"), ("passwd: %s, then", "a1~b@c"),
             ("see postgres://reader:%s@db.example/x", "p4ss!w0rd"), ('{"api_key":"%s"}', "k3y*"), ("Authorization: Bearer %s", "t0k#en7")]
    texts = [*case[0], *(f"k3y* {form % value} is set" for form, value in given)]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.candidate) for r in S.scan_secrets(docs).collect()}
    assert found == {*((i, k) for i, k in enumerate(case[1]) if k), *((len(case[0]) + i, v) for i, (_, v) in enumerate(given))}
    clean = {r.doc_id: r.text for r in S.redact_secrets(docs).collect()}
    assert [clean[len(case[0]) + i] for i in range(len(given))] == [f"k3y* {form % '[secret]'} is set" for form, _ in given]
