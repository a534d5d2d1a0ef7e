"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go ku lé mo na pi ro sa tü ve wo".split()

# Names that collide with the operators' output and intermediate columns, including case variants.
CLASHING_COLUMNS = (
    "Key _key place REPORT kept n_words spans matches n_tokens size words start id chunk digest "
    "payload chat path value bucket total"
).split()


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_prose(seed, n_words=80):
    """Generate text with ten words per sentence and three sentences per line."""
    words = random_words(seed, n_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (None, random_prose("no id")),
        (None, None),
        (904, random_prose("twice")),
        (904, random_prose("twice")),
        (904, random_prose("same id")),
        (905, "é\u00a0漢字 🙂\x00 \x1f İ\u2028ß"),
        (-(2**62), random_prose("long", 40_000)),
        (906, "x" * 200_000),
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows and add ``CLASHING_COLUMNS``."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return with_clashing_columns(docs.coalesce(2))
