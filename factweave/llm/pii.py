"""Detect PII with fixed rules followed by pattern bootstrapping, using only DataFrame operations.

Rule matches are the seeds. Every identifier-like string in the corpus is an instance, and its
context words and shape are its patterns. A pattern's confidence depends on how many of its
instances are known to be of one kind. High-confidence patterns then iteratively propagate that
kind to their other instances (based on Agichtein and Gravano, "Snowball", 2000).
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from factweave.llm.documents import configure, row_key, text_or_empty
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize


class Rule(NamedTuple):
    """A regex and a SQL predicate that validates each match by its ``value`` or ``digits``."""

    pattern: str
    test: str


_LUHN = """
    aggregate(
        transform(
            split(reverse(digits), ''),
            (digit, place) -> if(place % 2 = 0, int(digit), int(digit) * 2 % 10 + int(digit) div 5)
        ),
        0L,
        (total, term) -> total + term
    ) % 10 = 0
"""

# Quantifiers are possessive, and lookbehinds prevent retries inside a run that just failed. This
# does not change the matches, but avoids quadratic time and stack overflows on long runs.
RULES = {
    "email": Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": Rule(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": Rule(
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length(digits) BETWEEN 12 AND 19, {_LUHN}, false)",
    ),
    "phone": Rule(r"\+[0-9][ ().0-9-]+[0-9]", "length(digits) BETWEEN 9 AND 15"),
}

# Matches grouped digits, or punctuation-joined words that contain a digit or an at sign.
_INSTANCE_RULE = Rule(
    r"(?<![\p{L}\p{N}])(?:"
    r"\+?\(?[0-9](?:[ ().-]{0,2}+[0-9]){5,24}+(?![._%+@:/-]?[\p{L}\p{N}])"
    r"|(?=[\p{L}._%+:/-]{0,64}+[0-9@])[\p{L}\p{N}]++(?:[._%+@:/-]{1,2}+[\p{L}\p{N}]++)*+"
    r")",
    "length(value) BETWEEN 6 AND 254",
)

# Confidences are fixed-point integers (millionths), so sums are independent of row order.
_MAX_CONFIDENCE = 1_000_000


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence for a kind is the mean confidence of its distinct instances, smoothed
    with ``doubt`` zero-confidence pseudo-counts to discount chance matches. ``max_passes`` caps the
    number of hops from a seed to a discovered instance, since each hop adds semantic drift.
    """

    min_confidence: float = 0.7
    doubt: int = 2
    max_passes: int = 4


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and detected PII ``spans``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, ``by_rule``, and a
    ``confidence``. Spans are sorted by start, kind (in ``RULES`` order) and end. Each rule finds
    its leftmost non-overlapping matches and drops those that fail validation. Every occurrence of a
    bootstrapped value is reported unless a rule's span contains it. A value is never assigned a
    kind whose validation it failed, and ties between kinds go to the first in ``RULES``.

    Null and empty texts have no spans. Texts are never truncated. Null ids and duplicate rows are
    preserved, and duplicates do not affect confidence. Empty input yields empty output, and other
    columns are ignored.
    """
    configure(docs.sparkSession)
    mentions = materialize(_extract_mentions(docs))
    rule_matches = mentions.filter("kind IS NOT NULL")
    instances = mentions.filter("kind IS NULL AND valid")
    labels = materialize(rule_matches.select("value", "kind", "valid").distinct())
    occurrences = instances.select(
        "value", explode(_context_patterns()).alias("pattern")
    )
    edges = materialize(occurrences.distinct())
    discovered = lookup(
        instances.drop("kind"), discover_instances(edges, labels, config), "value"
    )
    detections = (
        rule_matches.filter("valid")
        .withColumns({"confidence": lit(_MAX_CONFIDENCE), "by_rule": lit(True)})
        .unionByName(discovered.withColumn("by_rule", lit(False)))
    )
    keyed = docs.select("doc_id", row_key().alias("key"))
    spans = lookup(keyed, _collect_spans(detections), "key", "left")
    return spans.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def discover_instances(
    edges: DataFrame, labels: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return the ``value``, ``kind`` and ``confidence`` of each instance found by bootstrapping.

    ``edges`` links each ``value`` to every ``pattern`` it occurs in. ``labels`` records whether a
    value is ``valid`` for a kind; the valid values are the seeds.
    """
    seeds = labels.filter("valid").select(
        "value", "kind", lit(_MAX_CONFIDENCE).alias("confidence")
    )
    sizes = materialize(
        edges.groupBy("pattern").agg((count("*") + config.doubt).alias("size"))
    )
    unlabelled = materialize(lookup(edges, seeds, "value", "left_anti"))
    discovered, n_discovered = seeds.limit(0), 0
    for _ in range(config.max_passes):
        support = lookup(edges, seeds.unionByName(discovered), "value").groupBy(
            "pattern", "kind"
        )
        confident_patterns = (
            lookup(support.agg(F.sum("confidence").alias("support")), sizes, "pattern")
            .selectExpr("pattern", "kind", "support div size AS confidence")
            .filter(col("confidence") >= round(config.min_confidence * _MAX_CONFIDENCE))
        )
        candidates = lookup(
            lookup(unlabelled, confident_patterns, "pattern"),
            labels,
            ["value", "kind"],
            "left_anti",
        )
        best_kind = max_by("kind", struct("confidence", -_kind_rank())).alias("kind")
        discovered = materialize(
            candidates.groupBy("value").agg(
                best_kind, F.max("confidence").alias("confidence")
            )
        )
        n_previous = n_discovered
        n_discovered = discovered.count()
        if n_discovered == n_previous:
            break
    return discovered


def _kind_rank() -> Column:
    return array_position(lit(list(RULES)), col("kind"))


def _scan(kind: str | None, pattern: str) -> Column:
    """Return a pattern's matches in ``text`` and the gaps before, between and after them."""
    values = regexp_extract_all("text", lit(pattern), 0).alias("values")
    gaps = split("text", pattern).alias("gaps")
    return struct(lit(kind).cast("string").alias("kind"), values, gaps)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all rule matches, plus all instances with a null ``kind`` and their context.

    Spark's regex extraction returns no offsets, so they are computed as running sums of lengths.
    """
    rules = {**RULES, None: _INSTANCE_RULE}
    scans = array(*(_scan(kind, rule.pattern) for kind, rule in rules.items()))
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {rule.test}" for kind, rule in RULES.items()
    )
    window = Window.partitionBy("key", "kind").orderBy("place")
    return (
        docs.select(row_key().alias("key"), text_or_empty().alias("text"))
        .filter(col("text").rlike("[0-9@]"))
        .select("key", inline(scans))
        .withColumn("next_gaps", expr("slice(gaps, 2, size(values))"))
        .selectExpr(
            "key",
            "kind",
            "posexplode(arrays_zip(gaps, values, next_gaps)) AS (place, at)",
        )
        .filter("at.values IS NOT NULL")
        .selectExpr(
            *("key", "kind", "place", "at.values AS value"),
            "length(at.gaps) + length(at.values) AS step",
            "if(kind IS NULL, right(at.gaps, 48), null) AS before",
            "if(kind IS NULL, left(at.next_gaps, 24), null) AS after",
        )
        .distinct()
        .withColumn(
            "end", F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0))
        )
        .withColumn("digits", regexp_replace("value", "[^0-9]+", ""))
        .selectExpr(
            *(
                "key",
                "kind",
                "value",
                "end - length(value) AS start",
                "end",
                "before",
                "after",
            ),
            f"CASE kind {when_clauses} ELSE {_INSTANCE_RULE.test} END AS valid",
        )
    )


def _context_patterns() -> Column:
    """Build an instance's context patterns, representing it by the wildcard ``_`` or by its shape.

    A shape encodes each run of letters as ``a``, and each short, medium or long run of digits as
    ``S``, ``M`` or ``L``.
    """
    shape = col("value")
    for regex, code in (
        (r"\p{L}+", "a"),
        ("[0-9]{12,}", "L"),
        ("[0-9]{5,}", "M"),
        ("[0-9]+", "S"),
    ):
        shape = regexp_replace(shape, regex, code)
    words_before = regexp_extract_all(lower("before"), lit(r"\p{L}+"), 0)
    second_prev_word, prev_word = (
        try_element_at(words_before, lit(i)) for i in (-2, -1)
    )
    next_word = regexp_substr(lower("after"), lit(r"\p{L}+"))
    return array_compact(
        array(
            shape,
            concat(prev_word, lit(" "), shape),
            concat(prev_word, lit(" _")),
            concat(second_prev_word, lit(" "), prev_word, lit(" _")),
            concat(prev_word, lit(" _ "), next_word),
        )
    )


def _collect_spans(detections: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per document, dropping bootstrapped spans inside a rule's span."""
    window = Window.partitionBy("key").orderBy("start")
    max_rule_end = F.max(when(col("by_rule"), col("end"))).over(window)
    span = f"struct(kind, start, end, by_rule, confidence / {_MAX_CONFIDENCE} AS confidence)"
    sortable = struct("start", _kind_rank(), "end", expr(span).alias("span"))
    return (
        detections.withColumn("covered_to", max_rule_end)
        .filter("by_rule OR end > zeroifnull(covered_to)")
        .groupBy("key")
        .agg(sort_array(collect_list(sortable))["span"].alias("spans"))
    )
