"""Secret scanning: find candidate strings, then let a random forest drop false positives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.shared import stage_table
from tickwise.sources.tables import read_table

BEFORE, AFTER = 60, 30
SECRET_FROM = 0.5
REPLACEMENT = "[secret]"
# Reviewed findings learnt from, at most so many of each label, taken by a hash.
MAX_LABELLED = 10_000
# A dictionary word is in at least one document in this many, and in two.
DICTIONARY_ONE_IN = 10_000

# Names that announce a credential, names of things that only look like one, and
# words of examples, as they stand before a candidate or in a path.
CREDENTIAL_NAMES = r"(?i:token|secret|passw(?:or)?d|passwd|api[_ -]?key|access[_ -]?key|auth|credential|private[_ -]?key|bearer)"
DIGEST_NAMES = r"(?i)(sha-?\d+|md5|checksum|digest|commit|revision|uuid|guid|etag|integrity)"
EXAMPLE_NAMES = r"(?i)(example|sample|dummy|placeholder|fixture|test|mock|docs?/)"
CONFIG_PATH = r"(?i)(\.(env|ya?ml|json|toml|ini|cfg|conf|properties|tf)$|config)"
# Forms that issuers give their keys: cloud access key ids, and keys with a service's prefix.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^(ghp|gho|ghs|glpat|xox[abps]|sk|pk|rk)[_-][A-Za-z0-9_-]{16,}$"

# Candidates are the password of a link, any value assigned to a credential name, and unbroken
# runs of the characters keys are written in. The first two are found from their separator on,
# which LEAD takes off again, so that names are only looked for where something is assigned.
NAMED = CREDENTIAL_NAMES + r"[\w-]{0,12}[\"'`\]]{0,2}\s{0,3}"
LINK_LEAD = r"://[^\s/:@]*:"
VALUE_LEAD = r"[=:][=>]?[ \t]*(?:(?i:bearer|basic)[ \t]+)?"
CANDIDATE = "|".join([
    LINK_LEAD + r"[^\s/\"<>]+(?=@)",
    rf"(?=[=:])(?<={NAMED})(?!://)" + VALUE_LEAD + r"""(?:"[^"\n]+(?=")|'[^'\n]+(?=')|`[^`\n]+(?=`)|["'`]?[^\s"'`]\S*(?<![,;.)\]}>"'`]))""",
    rf"[A-Za-z0-9_+/.-]{{16,}}(?:(?==)(?<!{NAMED})={{1,2}})?"])
LEAD = rf"^(?:{LINK_LEAD}|{VALUE_LEAD}[\"'`]?)"
# Shorter secrets are replaced only together with so many characters before them.
LONG_SECRET, CONTEXT = 16, 20

FEATURES = ["length", "transitions", "distinct", "digits", "uppers", "marks", "coverage", "assigned", "quoted",
            "near_credential", "near_digest", "near_example", "path_depth", "path_config", "path_example"]


def candidates(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """``(id, path, occurrence, candidate, before, after)`` for every candidate of every text."""
    text = F.col(text_col)
    # The stretches between candidates: each candidate stands between two of them.
    rows = docs.where(text.rlike(CANDIDATE)).select(
        F.col(id_col).alias("id"), F.col(path_col).alias("path"), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"),
        F.split(text, CANDIDATE, -1).alias("between"))
    near = F.transform("found", lambda c, i: F.struct(
        (i + 1).alias("occurrence"), F.regexp_replace(c, LEAD, "").alias("candidate"),
        F.right(F.concat(F.get("between", i), F.regexp_extract(c, LEAD, 0)), F.lit(BEFORE)).alias("before"),
        F.left(F.get("between", i + 1), F.lit(AFTER)).alias("after")))
    return rows.select("id", "path", F.explode(near).alias("n")).select("id", "path", "n.*").where("candidate <> ''")


def dictionary(docs: DataFrame, text_col: str) -> DataFrame:
    """Words of three letters or more that are common in the documents."""
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), "[^a-z]+"))
    least = F.greatest(F.lit(2), docs.select(F.count("*") / DICTIONARY_ONE_IN).scalar())
    return docs.select(F.explode(F.filter(words, lambda w: F.length(w) >= 3)).alias("word")).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least).select("word")


def features(found: DataFrame, words: DataFrame) -> DataFrame:
    """``found`` with the forest's features: shape of the candidate, share of its characters in
    dictionary words, path, and neighbouring words."""
    c, n = F.col("candidate"), F.length("candidate")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(c, "[a-z]+", "a"), "[A-Z]+", "B"), "[0-9]+", "0")
    share = lambda drop: F.length(F.regexp_replace(c, drop, "")) / n
    flag = lambda column, pattern: F.coalesce(column.rlike(pattern), F.lit(False)).cast("int")
    last_words = F.regexp_extract("before", r"((\S+\s+){0,3}\S*)$", 1)
    shaped = found.withColumns({
        "length": n, "transitions": (F.length(kinds) - 1) / n,
        "distinct": F.size(F.array_distinct(F.split(c, ""))) / n,
        "digits": share("[^0-9]"), "uppers": share("[^A-Z]"), "marks": share("[A-Za-z0-9]"),
        "assigned": flag(F.col("before"), r"[=:]\s*[\"'`]?$"), "quoted": flag(F.col("before"), r"[\"'`]$"),
        "near_credential": flag(last_words, f"{CREDENTIAL_NAMES}|{LINK_LEAD}$"), "near_digest": flag(last_words, DIGEST_NAMES),
        "near_example": flag(last_words, EXAMPLE_NAMES),
        "path_depth": F.coalesce(F.size(F.split("path", "/")) - 1, F.lit(0)),
        "path_config": flag(F.col("path"), CONFIG_PATH), "path_example": flag(F.col("path"), EXAMPLE_NAMES)})
    # Coverage is counted once per distinct candidate.
    parts = found.select("candidate").distinct().select("candidate", F.explode(F.split(F.lower("candidate"), "[^a-z]+")).alias("word"))
    covered = parts.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    return shaped.join(covered, "candidate", "left").withColumn("coverage", F.coalesce(F.col("covered") / n, F.lit(0.0))).drop("covered")


def labels_by_form() -> Column:
    """1 or 0 for findings whose form settles them, NULL for the rest.

    Stands in for reviewed findings where there are none: a key in an issuer's form or a
    mixed string assigned to a credential name is a secret; a plain word or number, a
    dotted name, a path of words, or a named digest is not.
    """
    c = F.col("candidate")
    mixed = c.rlike("[0-9]") & c.rlike("[A-Za-z]")
    secret = c.rlike(ISSUED) | (mixed & (F.col("near_credential") == 1) & (F.col("assigned") == 1) & (F.col("near_example") == 0))
    plain = c.rlike(r"^[a-zA-Z]?[a-z]+$|^[0-9.+-]+$|^[A-Za-z]+([./_-]+[A-Za-z]+)*[./_-]*$") | (F.col("near_digest") == 1)
    return F.when(secret, 1).when(plain, 0)


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A random forest over ``labelled`` (features and ``label``); None without both labels."""
    part = lambda label: labelled.where(F.col("label") == label).orderBy(
        F.xxhash64("candidate", "before"), "candidate", "before").limit(MAX_LABELLED).select("label", *FEATURES)
    rows = stage_table(part(1).union(part(0)), "secret-findings")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=7, seed=7, featuresCol="vector", labelCol="label")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(rows))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source") -> DataFrame:
    """``(id, occurrence, candidate, before, after, score)`` of every secret in ``docs``.

    Every run of key characters is a candidate, and so are values of any length and characters
    that are assigned to a credential name or stand as password in a link. A random forest scores it by length, changes
    between kinds of characters, dictionary coverage, path and neighbouring words; candidates
    scored below one half are dropped as false positives. ``labelled`` holds reviewed
    findings (``candidate, before, path, label``); without it, findings whose form settles
    them are the examples, and with examples of one label alone form decides.

    NULL and empty texts have no candidates; a NULL path is an unknown one. A secret that
    occurs several times, in repeated rows too, is reported each time.
    """
    words = stage_table(dictionary(docs, text_col), "dictionary")
    # Written before the features, which use them twice, so that texts are searched once.
    found = stage_table(candidates(docs, id_col, text_col, path_col), "secret-matches")
    found = stage_table(features(found, words), "secret-candidates")
    reviewed = features(labelled.withColumn("after", F.lit("")), words) if labelled is not None else \
        found.withColumn("label", labels_by_form()).where("label IS NOT NULL")
    forest = train(reviewed)
    if forest is None:
        scored = found.withColumn("score", F.coalesce(labels_by_form(), F.lit(0)).cast("double"))
    else:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(found)
        scored = forest.transform(vectors).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= SECRET_FROM).select(
        F.col("id").alias(id_col), "occurrence", "candidate", "before", "after", "score")


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
                   length_col: str | None = "n_chars") -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; no row is dropped.

    A long secret is replaced wherever it occurs in its document, a short one where it is given away.
    Rows with a NULL id are redacted by the findings of all such rows.
    """
    lead = F.when(F.length("candidate") >= LONG_SECRET, "").otherwise(F.right("before", F.lit(CONTEXT)))
    found = scan_secrets(docs, None, id_col, text_col, path_col).groupBy(F.col(id_col).alias("_id")).agg(
        F.array_sort(F.collect_set(F.struct("candidate", lead.alias("lead"))), lambda x, y: F.length(y["candidate"]) - F.length(x["candidate"])).alias("_secrets"))
    clean = F.aggregate("_secrets", F.col(text_col), lambda text, s: F.replace(
        text, F.concat(s["lead"], s["candidate"]), F.concat(s["lead"], F.lit(REPLACEMENT))))
    rows = docs.join(found, F.col(id_col).eqNullSafe(F.col("_id")), "left")
    rows = rows.withColumn(text_col, F.when(F.col("_secrets").isNull(), F.col(text_col)).otherwise(clean))
    if length_col in docs.columns:
        rows = rows.withColumn(length_col, F.when(F.col("_secrets").isNull(), F.col(length_col)).otherwise(F.length(text_col)))
    return rows.select(docs.columns)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All secrets in the documents, with their context and score."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
