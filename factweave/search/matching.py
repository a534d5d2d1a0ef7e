"""Match texts against queries without a cross join.

A single query is compiled to a filter. In a table of queries, each query is assigned an *anchor*: a
blocking key that every matching text must contain. Texts are joined to queries on that key, and
only the resulting candidate pairs are evaluated.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_, or_

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_max,
    array_union,
    arrow_udf,
    broadcast,
    col,
    concat,
    explode,
    expr,
    first,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from factweave.functions.lexemes import Analyzer, common_prefix
from factweave.functions.patterns import matches_pattern, with_pattern
from factweave.plans.joins import lookup, build_bloom_filter, union_all
from factweave.plans.lineage import materialize
from factweave.plans.parallelism import repartition_small_input

BROADCAST_BYTES_SETTING = "spark.factweave.broadcastQueryBytes"
DEFAULT_BROADCAST_BYTES = 2 << 20

_BYTES_PER_QUERY_ROW = 16
_GRAM_BYTES = [8, 4, 2, 1]
# Up to this many literals are checked individually in the JVM, which is faster than a Python UDF.
MAX_LISTED_LITERALS = 64
# A pattern without a literal matches any sufficiently long text. In a shuffle join, such patterns
# are replicated across this many salt keys.
_CATCH_ALL_KEYS = 256


class Query:
    """A single query, precompiled so that the Spark plan contains only constants."""

    def __init__(
        self, spark: SparkSession, text: str, analyzer: Analyzer = Analyzer()
    ) -> None:
        query_df = spark.range(1, numPartitions=1).select(
            lit(text).cast("string").alias("query")
        )
        literal, regex, tokens = (
            with_pattern(query_df)
            .select("literal", "regex", analyzer.tokens("query"))
            .first()
        )
        self._literal = lit(None if text is None else literal).cast("string")
        self._regex = lit(regex).cast("string")
        self._analyzer = analyzer
        self.lexemes = sorted(set(filter(None, map(analyzer.lexeme_rule(), tokens))))

    def by_substring(self, column: str) -> Column:
        """Return a predicate that matches ``column`` against the query as a wildcard pattern."""
        return matches_pattern(lower(column), self._literal, self._regex)

    def keep_matches(
        self, df: DataFrame, column: str, known_match: Column
    ) -> DataFrame:
        """Return rows where ``known_match`` is true or ``column`` contains all query lexemes.

        Texts are prefiltered on each lexeme's prefix, so only candidates are tokenized and stemmed.
        """
        if not self.lexemes:
            return df.filter(known_match)
        prefilters = (
            lower(column).contains(common_prefix(lexeme)) for lexeme in self.lexemes
        )
        missing_lexemes = array_except(lit(self.lexemes), "_lexemes")
        return (
            df.filter(known_match | reduce(and_, prefilters))
            .withColumn(
                "_lexemes", self._analyzer.lexemes(when(~known_match, col(column)))
            )
            .filter(known_match | (F.size(missing_lexemes) == 0))
            .drop("_lexemes")
        )


def filter_ilike(df: DataFrame, columns: Sequence[str], query: str) -> DataFrame:
    """Return rows where any of ``columns`` matches ``%query%``, ignoring case."""
    prepared = Query(df.sparkSession, query)
    return df.filter(reduce(or_, map(prepared.by_substring, columns)))


def filter_fulltext(
    df: DataFrame, column: str, query: str, analyzer: Analyzer = Analyzer()
) -> DataFrame:
    """Return rows whose ``column`` contains all query lexemes, or no rows if the query has none."""
    return Query(df.sparkSession, query, analyzer).keep_matches(df, column, lit(False))


class QueryTable:
    """A table of queries (``query_id``, ``query``), matched against tables with a ``text`` column.

    Each match contains the ``query_id`` and all input columns except ``text``. Small query tables
    are broadcast to avoid shuffling the texts. Larger ones use a shuffle join.
    """

    def __init__(self, queries: DataFrame, analyzer: Analyzer = Analyzer()) -> None:
        self.analyzer = analyzer
        self.queries = queries.select("query_id", "query").filter("query IS NOT NULL")
        size = self.queries.agg(
            F.sum(octet_length("query") + _BYTES_PER_QUERY_ROW)
        ).first()[0]
        limit = queries.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        self._broadcast_bytes = int(limit)
        self._is_small = (size or 0) <= self._broadcast_bytes

    def substring_matches(self, texts: DataFrame) -> DataFrame:
        """Return (query, text) pairs where the text matches the query as a wildcard pattern."""
        patterns, anchors = self._anchored_patterns()
        pairs = self._candidates(
            repartition_small_input(texts).withColumn("text", lower("text")),
            anchors,
            patterns,
        )
        matches = pairs.filter(
            matches_pattern(col("text"), col("literal"), col("regex"))
        )
        return matches.select("query_id", *texts.drop("text").columns)

    def fulltext_matches(self, texts: DataFrame) -> DataFrame:
        """Return (query, text) pairs where the query has lexemes and the text contains them all."""
        analyzed = (
            repartition_small_input(texts)
            .withColumn("lexemes", self.analyzer.lexemes("text"))
            .drop("text")
        )
        return self.lexeme_matches(analyzed).drop("lexemes", "query_lexemes")

    def lexeme_matches(self, analyzed: DataFrame) -> DataFrame:
        """Find full-text matches using precomputed ``lexemes``, and add ``query_lexemes``."""
        keyed_queries = _with_rarest_anchor(self.with_lexemes(), "query_lexemes")
        pairs = self._candidates(analyzed, array_distinct("lexemes"), keyed_queries)
        matches = pairs.filter(
            "size(query_lexemes) = 1 OR size(array_except(query_lexemes, lexemes)) = 0"
        )
        return matches.select("query_id", "query_lexemes", *analyzed.columns)

    def all_matches(self, texts: DataFrame, is_prose: Column) -> DataFrame:
        """Find substring and full-text matches in one pass, distinguished by ``is_substring``.

        Full-text matching applies only where ``is_prose`` is true. A large query table uses a second
        pass so that its shortest queries, which match the most texts, can still be broadcast.
        """
        return union_all(
            part._matches_in_one_pass(texts, is_prose) for part in self._parts()
        )

    def _parts(self) -> list["QueryTable"]:
        """Split the table into the shortest queries that fit the broadcast limit and the rest."""
        if self._is_small:
            return [self]
        length = octet_length("query")
        remaining_bytes = self._broadcast_bytes
        max_length = None
        for size, count in sorted(self.queries.groupBy(length).count().collect()):
            remaining_bytes -= count * (size + _BYTES_PER_QUERY_ROW)
            if remaining_bytes >= 0:
                max_length = size
        if max_length is None:
            return [self]
        is_short = length <= max_length
        return [
            QueryTable(self.queries.filter(cond), self.analyzer)
            for cond in (is_short, ~is_short)
        ]

    def _matches_in_one_pass(self, texts: DataFrame, is_prose: Column) -> DataFrame:
        patterns, anchors = self._anchored_patterns()
        fulltext_queries = _with_rarest_anchor(self.with_lexemes(), "query_lexemes")
        lexemes = col("lexemes")
        if not self._is_small:
            fulltext_queries = fulltext_queries.withColumn("anchor", xxhash64("anchor"))
            lexemes = transform(lexemes, lambda lexeme: xxhash64(lexeme))
        fulltext_input = when(is_prose, col("text"))
        text_cols = {
            "lexemes": self.analyzer.lexemes(fulltext_input),
            "text": lower("text"),
        }
        analyzed = repartition_small_input(texts).withColumns(text_cols)
        keyed_queries = union_all([patterns, fulltext_queries])
        pairs = self._candidates(analyzed, array_union(anchors, lexemes), keyed_queries)
        is_substring = isnull("query_lexemes")
        has_pattern = matches_pattern(col("text"), col("literal"), col("regex"))
        has_lexemes = F.size(array_except("query_lexemes", "lexemes")) == 0
        return pairs.filter(
            when(is_substring, has_pattern).otherwise(has_lexemes)
        ).select(
            "query_id", is_substring.alias("is_substring"), *texts.drop("text").columns
        )

    def with_lexemes(self) -> DataFrame:
        """Return each ``query_id`` with its sorted, distinct ``query_lexemes``."""
        lexemes = sort_array(array_distinct(self.analyzer.lexemes("query")))
        return self.queries.select("query_id", lexemes.alias("query_lexemes"))

    def _anchored_patterns(self) -> tuple[DataFrame, Column]:
        """Return patterns keyed by ``anchor``, and the anchors expression for lowercase ``text``."""
        patterns = with_pattern(self.queries).drop("query")
        if self._is_small:
            keyed_patterns = patterns.withColumn("anchor", col("literal"))
            return keyed_patterns, _find_literals(col("text"), patterns)
        keyed_patterns = materialize(_with_gram_anchor(patterns))
        return keyed_patterns, _extract_gram_keys("text", keyed_patterns)

    def _candidates(
        self, texts: DataFrame, anchors: Column, keyed_queries: DataFrame
    ) -> DataFrame:
        """Join each text to the queries whose ``anchor`` is among its distinct ``anchors``."""
        if self._is_small:
            text_anchors = texts.withColumn("anchor", explode(anchors))
            return text_anchors.join(broadcast(keyed_queries), "anchor")
        # Shuffle only a row ID with each anchor, to avoid copying the full text once per anchor.
        texts_with_id = materialize(
            texts.withColumn("_text_row", monotonically_increasing_id())
        )
        text_anchors = texts_with_id.select(
            "_text_row", explode(anchors).alias("anchor")
        )
        keyed_queries = materialize(keyed_queries, texts.sparkSession)
        prefiltered = text_anchors.filter(build_bloom_filter("anchor", keyed_queries))
        return prefiltered.join(keyed_queries, "anchor").join(
            texts_with_id, "_text_row"
        )


def _with_rarest_anchor(queries: DataFrame, candidates_col: str) -> DataFrame:
    """Set each query's ``anchor`` to its ``candidates_col`` value that is rarest across queries."""
    # Attach the full query row to its first candidate only, to reduce shuffle size.
    candidates = queries.select(
        "*", posexplode(candidates_col).alias("option", "anchor")
    ).select(
        "query_id",
        "anchor",
        when(col("option") == 0, struct(*queries.columns)).alias("row"),
    )
    sort_key = struct("count", -F.length("anchor"), "anchor")
    return (
        lookup(candidates, candidates.groupBy("anchor").count(), "anchor")
        .groupBy("query_id")
        .agg(
            first("row", ignorenulls=True).alias("row"), F.min(sort_key).alias("rarest")
        )
        .select("row.*", "rarest.anchor")
    )


def _find_literals(text: Column, patterns: DataFrame) -> Column:
    """Find the literals of a small ``patterns`` table that occur in ``text``, in a single pass."""
    literals = {row.literal for row in patterns.select("literal").collect()}
    if len(literals) <= MAX_LISTED_LITERALS:
        literal_array = lit(sorted(literals)).cast("array<string>")
        return F.filter(literal_array, lambda literal: text.contains(literal))
    empty_literals = literals & {""}
    broadcast_literals = patterns.sparkSession.sparkContext.broadcast(
        literals - empty_literals
    )

    def match_literals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for literal in broadcast_literals.value:
            automaton.add_word(literal, literal)
        automaton.make_automaton()
        for batch in batches:
            matches = (
                list(
                    empty_literals.union(
                        literal for _, literal in automaton.iter(value or "")
                    )
                )
                for value in batch.to_pylist()
            )
            yield pa.array(matches, pa.list_(pa.string()))

    return arrow_udf(match_literals, "array<string>").asNondeterministic()(text)


def _byte_grams(text: str, width: str | int) -> Column:
    """Hash all n-grams of ``width`` bytes. Bytes, unlike characters, slice in constant time."""
    positions = f"sequence(1, greatest(1, length(bytes) - {width} + 1))"
    ngram_hashes = (
        f"transform({positions}, start -> xxhash64(substring(bytes, start, {width})))"
    )
    # The outer transform only binds ``bytes``, so that the text is cast to binary once.
    return expr(f"transform(array(CAST({text} AS binary)), bytes -> {ngram_hashes})[0]")


def _with_gram_anchor(patterns: DataFrame) -> DataFrame:
    """Set each pattern's ``anchor`` to a byte n-gram of its literal, as wide as the literal allows."""
    valid_widths = F.filter(
        lit(_GRAM_BYTES), lambda width: width <= octet_length("literal")
    )
    with_width = patterns.filter("literal <> ''").withColumn(
        "width", array_max(valid_widths)
    )
    with_ngrams = with_width.withColumn("grams", _byte_grams("literal", "width"))
    salt_keys = explode(sequence(lit(0), lit(_CATCH_ALL_KEYS - 1)))
    salted_patterns = patterns.filter("literal = ''").withColumn("anchor", salt_keys)
    return union_all(
        [_with_rarest_anchor(with_ngrams, "grams").drop("grams"), salted_patterns]
    )


def _extract_gram_keys(text: str, keyed_patterns: DataFrame) -> Column:
    """Return a text's salt key and its distinct byte n-gram hashes for the patterns' widths."""
    widths = [
        row.width
        for row in keyed_patterns.select("width").dropna().distinct().collect()
    ]
    salt_key = array(pmod(xxhash64(text), lit(_CATCH_ALL_KEYS)))
    return array_distinct(
        concat(salt_key, *(_byte_grams(text, width) for width in widths))
    )
