"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, schema=DOC_SCHEMA):
    """A documents table with the given texts as rows 0, 1, ...; a (id, text) pair sets the id."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], schema)


def with_clashing_names(df):
    """The table with extra columns named like those the operators work with."""
    for name in ("id", "fp", "node", "component", "component_id", "score", "words", "hits", "_kept", "_bad", "a", "b"):
        df = df.withColumn(name, df["lang"])
    return df
