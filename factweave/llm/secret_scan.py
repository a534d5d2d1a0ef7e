"""Classify candidate credentials with a random forest and redact the detected secrets."""

import math
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factweave.llm.arrays import as_list
from factweave.llm.documents import (
    text_key,
    unique_column_name,
    valid_utf8_text,
    text_or_empty,
    with_text,
)
from factweave.llm.secret_candidates import (
    CREDENTIAL_NAME,
    NON_SECRET_NAME,
    find_candidates,
    is_preceded_by,
    known_format,
    label_plain_cases,
    path_key,
)
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize

_WORD_LENGTHS = range(4, 13)
_WORD = f"[a-z]{{{_WORD_LENGTHS[0]},{_WORD_LENGTHS[-1]}}}+"
_HASHED_FEATURES = {"neighbours": 32, "path_words": 16}
_FEATURE_INPUT_COLUMNS = ("value", "before", "after", "path")
_FALSE_POSITIVE = "false_alarm"

# Maps each byte to its character class: lowercase letter, uppercase letter, digit or other.
_CHARACTER_CLASSES = bytes(
    0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit() else 3
    for char in (bytes([byte]) for byte in range(256))
)
_TRANSITIONS = [(first, second) for first in range(4) for second in range(4)]


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its features.

    If ``forest`` is None, every candidate is classified as a secret.
    """

    dictionary: DataFrame | frozenset[str]
    forest: RandomForestClassificationModel | None

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's ``probability`` of being a secret."""
        if self.forest is None:
            return candidates.withColumn("probability", lit(1.0))
        scored = self.forest.transform(
            _with_features(_with_known_words(candidates, self.dictionary))
        )
        return scored.select(
            *candidates.columns, vector_to_array("votes")[1].alias("probability")
        )


def _extract_words(docs: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower(text_or_empty()), lit(rf"\b{_WORD}\b"), 0)
    return docs.select(explode(words).alias("word"))


def corpus_words(docs: DataFrame) -> DataFrame:
    """Return every distinct ``word`` of 4 to 12 ASCII letters, regardless of frequency."""
    return materialize(_extract_words(docs).distinct())


def corpus_dictionary(docs: DataFrame, size: int) -> frozenset[str]:
    """Return the ``size`` most frequent ``corpus_words`` as an in-memory set.

    Use this when the model must not depend on a DataFrame.
    """
    counts = materialize(_extract_words(docs).groupBy("word").count().toDF("word", "n"))
    # Without a minimum count, every partition would return its own top ``size`` words.
    min_count, n_words = 0, 0
    for min_count, n_tied in counts.groupBy("n").count().orderBy(desc("n")).take(size):
        if (n_words := n_words + n_tied) >= size:
            break
    frequent_words = counts.filter(col("n") >= min_count).orderBy(desc("n"), "word")
    return frozenset(row.word for row in frequent_words.take(size))


def fit_model(
    findings: DataFrame,
    dictionary: DataFrame | frozenset[str],
    max_examples: int = 10_000,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled ``findings``: ``value``, ``before``, ``after``, ``path``, ``is_secret``.

    At most ``max_examples`` distinct findings are sampled by hash. False positives get half of the
    sample budget and weight. The other half is split equally among the kinds of secrets, so rare
    formats stay represented. Null labels are skipped, and null texts are treated as empty.
    ``dictionary`` is a set of words or a DataFrame with a ``word`` column, like ``corpus_words``.
    """
    inputs = [
        valid_utf8_text(column).alias(column) for column in _FEATURE_INPUT_COLUMNS
    ]
    labelled = findings.select(
        *inputs, col("is_secret").cast("double").alias("label")
    ).dropna()
    stratum = when(col("label") == 1, _kind()).otherwise(_FALSE_POSITIVE)
    deduplicated = materialize(labelled.distinct().withColumn("stratum", stratum))
    # Collects at most one row per known format, plus the generic and false positive strata.
    stratum_counts = dict(deduplicated.groupBy("stratum").count().collect())
    if not stratum_counts:
        return SecretModel(dictionary, None)
    sample = materialize(
        _stratified_sample(deduplicated, stratum_counts, max_examples, seed)
    )
    examples = _with_known_words(sample, dictionary)
    # Use a single sorted partition so the forest's random sampling is reproducible on any cluster.
    ordered = (
        materialize(examples)
        .coalesce(1)
        .sortWithinPartitions("label", *_FEATURE_INPUT_COLUMNS)
    )
    train_df = _with_features(ordered).select("features", "label", "weight")
    train_df = materialize(train_df).coalesce(1)
    train_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=8,
        featureSubsetStrategy="onethird",
        weightCol="weight",
        probabilityCol="votes",
        seed=seed,
    )
    return SecretModel(dictionary, classifier.fit(train_df))


def _kind() -> Column:
    return coalesce(known_format(), lit("generic")).alias("kind")


def _stratified_sample(
    findings: DataFrame, stratum_counts: dict[str, int], max_examples: int, seed: int
) -> DataFrame:
    """Sample each ``stratum``, adding a ``weight`` that upweights strata below their budget."""
    n_kinds = len(stratum_counts.keys() - {_FALSE_POSITIVE})
    samples = []
    for stratum, n_rows in stratum_counts.items():
        budget = max_examples // 2 // (1 if stratum == _FALSE_POSITIVE else n_kinds)
        if budget < 1:
            raise ValueError(
                f"{max_examples} examples leave none for the kind {stratum}"
            )
        size = min(n_rows, budget)
        sample = _sample_by_hash(
            findings.filter(col("stratum") == stratum), n_rows, size, seed
        )
        samples.append(sample.withColumn("weight", lit(budget / size)))
    return union_all(samples)


def _sample_by_hash(
    findings: DataFrame, n_rows: int, size: int, seed: int
) -> DataFrame:
    """Deterministically sample ``size`` of the ``n_rows`` findings.

    Prefiltering by hash means only about ``2 * size`` rows are sent to a single task.
    """
    bucket = pmod(xxhash64(lit(seed), *_FEATURE_INPUT_COLUMNS), lit(n_rows))
    return (
        findings.filter(bucket < 2 * size + 100)
        .orderBy(bucket, *_FEATURE_INPUT_COLUMNS)
        .limit(size)
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel | None = None,
    path_column: str | None = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_candidates``, ``n_secrets`` and ``secrets``.

    A candidate is a secret if its probability is at least ``threshold``. Each secret has a
    ``start`` and exclusive ``end`` in code points, a ``kind`` and a ``probability``; its value is
    omitted. If no ``model`` trained on reviewed findings is given, one is fitted on the corpus's
    unambiguous candidates.

    Null and empty texts have no candidates, a null path is treated as empty, and texts are never
    truncated. Null ids and duplicate rows are preserved, empty input yields empty output, and other
    columns are ignored. Malformed UTF-8 is decoded as U+FFFD.
    """
    detections = _classify_candidates(docs, model, path_column, threshold)
    keyed = docs.select("doc_id", path_key(docs, path_column).alias("key"))
    return lookup(keyed, detections, "key", "left").selectExpr(
        "doc_id",
        "zeroifnull(n_candidates) AS n_candidates",
        "bigint(zeroifnull(array_size(secrets))) AS n_secrets",
        "coalesce(secrets, array()) AS secrets",
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel | None = None,
    path_column: str | None = "source",
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace the secrets found by ``scan_secrets`` with ``mask``, keeping all rows and columns."""

    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        masked = [
            text and mask.join(_split_around_spans(text, spans)) for text, spans in rows
        ]
        return pa.array(masked, texts.type)

    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    secrets = _classify_candidates(docs, model, path_column, threshold).filter(
        "size(secrets) > 0"
    )
    secrets = materialize(secrets.select("key", "secrets")).toDF(key_col, spans_col)
    joined = lookup(
        docs.withColumn(key_col, path_key(docs, path_column)), secrets, key_col, "left"
    )
    # Only send texts that contain a secret to the Python UDF.
    text_to_redact = when(col(spans_col).isNotNull(), valid_utf8_text())
    redacted = coalesce(arrow_udf(redact, "string")(text_to_redact, spans_col), "text")
    return with_text(joined, redacted).drop(key_col, spans_col)


def _split_around_spans(text: str, spans: list[dict]) -> list[str]:
    offsets = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    return [
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]


def _classify_candidates(
    docs: DataFrame,
    model: SecretModel | None,
    path_column: str | None,
    threshold: float,
) -> DataFrame:
    """Return ``key``, ``n_candidates`` and ``secrets`` for each document that has candidates."""
    candidates = materialize(find_candidates(docs, path_column).distinct())
    model = model or fit_model(label_plain_cases(candidates), corpus_words(docs))
    is_secret = col("probability") >= threshold
    secrets = collect_list(
        when(is_secret, struct("start", "end", _kind(), "probability"))
    )
    return (
        model.score(candidates)
        .groupBy("key")
        .agg(F.count("*").alias("n_candidates"), sort_array(secrets).alias("secrets"))
    )


def _with_known_words(
    candidates: DataFrame, dictionary: DataFrame | frozenset[str]
) -> DataFrame:
    """Add ``known_words``: the dictionary words that are substrings of the value, or null."""
    if not isinstance(dictionary, DataFrame):
        word_rows = [(word,) for word in dictionary]
        dictionary = candidates.sparkSession.createDataFrame(word_rows, "word string")
    keyed = candidates.withColumn("value_key", text_key(valid_utf8_text("value")))
    longest = regexp_extract_all(
        lower(valid_utf8_text("value")), lit(f"(?=({_WORD}))"), 1
    )
    substrings = (
        keyed.select("value_key", "value")
        .distinct()
        .select("value_key", explode(array_distinct(longest)).alias("longest"))
        .selectExpr(
            "*", f"explode(sequence({_WORD_LENGTHS[0]}, length(longest))) AS size"
        )
        .selectExpr("value_key", "left(longest, size) AS word")
    )
    # Avoid a broadcast join: short words take many times their stored size in a hash table.
    matches = lookup(substrings, dictionary.hint("merge"), "word", "left_semi").groupBy(
        "value_key"
    )
    matches = matches.agg(collect_set("word").alias("known_words"))
    return lookup(keyed, matches, "value_key", "left").drop("value_key")


def _with_features(candidates: DataFrame) -> DataFrame:
    """Add a ``features`` vector built from value statistics, context words and path words."""

    def compute_features(values: pa.Array, known_words: pa.Array) -> pa.Array:
        rows = zip(as_list(values), known_words.to_pylist(), strict=True)
        features = [
            _compute_value_features(value, frozenset(words or ()))
            for value, words in rows
        ]
        return pa.array(features, pa.list_(pa.float64()))

    before, after, path = (
        regexp_extract_all(lower(column), lit(r"\p{L}+"), 0)
        for column in _FEATURE_INPUT_COLUMNS[1:]
    )
    columns = {
        "measures": array_to_vector(
            arrow_udf(compute_features, "array<double>")("value", "known_words")
        ),
        "after_credential_name": is_preceded_by(CREDENTIAL_NAME),
        "after_harmless_name": is_preceded_by(NON_SECRET_NAME),
    }
    context_words = concat(F.slice(reverse(before), 1, 2), F.slice(after, 1, 1))
    df = candidates.withColumns(
        {**columns, "neighbours": context_words, "path_words": path}
    )
    n_value_features = len(_compute_value_features("", frozenset()))
    df = df.withMetadata("measures", {"ml_attr": {"num_attrs": n_value_features}})
    for name, size in _HASHED_FEATURES.items():
        hashing_tf = HashingTF(
            numFeatures=size, inputCol=name, outputCol=f"hashed_{name}"
        )
        df = hashing_tf.transform(df)
    input_cols = [*columns, *(f"hashed_{name}" for name in _HASHED_FEATURES)]
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)


def _compute_value_features(value: str, dictionary: frozenset[str]) -> list[float]:
    """Compute length, entropy, dictionary coverage and character class transition frequencies."""
    size = max(len(value), 1)
    entropy = sum(
        count / size * math.log2(size / count) for count in Counter(value).values()
    )
    transitions = Counter(pairwise(value.encode().translate(_CHARACTER_CLASSES)))
    freqs = (transitions[transition] / size for transition in _TRANSITIONS)
    return [
        len(value),
        entropy,
        _count_dictionary_chars(value.lower(), dictionary) / size,
        *freqs,
    ]


def _count_dictionary_chars(value: str, dictionary: frozenset[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest matching."""
    n_covered = pos = 0
    while pos < len(value):
        substrings = (value[pos : pos + length] for length in reversed(_WORD_LENGTHS))
        word = next(
            (substring for substring in substrings if substring in dictionary), ""
        )
        n_covered += len(word)
        pos += len(word) or 1
    return n_covered
