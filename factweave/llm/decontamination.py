"""Detect benchmark contamination in documents using only DataFrame operations.

Sliding windows of each item's size are fingerprinted in every document. Windows whose SimHash is
within a Hamming radius of the item's become candidates, which are verified by exact weighted
shingle containment. Edits can push a copy outside the radius, so passages around an item's rarest
shingles are candidates too. Only candidates are shuffled; the corpus is scanned in place.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lag,
    lit,
    log1p,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from factweave.llm import simhash
from factweave.llm.documents import (
    configure,
    row_key,
    unique_column_name,
    text_or_empty,
)
from factweave.llm.simhash import MAX_WIDTH, STRIDE
from factweave.plans.joins import lookup, union_all
from factweave.plans.lineage import materialize

# Sentinel greater than the Hamming distance between any two fingerprints.
_MAX_DISTANCE = 65
_SLACK = "int(length div 10 + 1)"


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching passages against benchmark items.

    ``max_index_rows`` limits the broadcast size. A larger index is split into chunks of about that
    size, which costs one corpus scan per chunk and does not change the result. An item takes about
    400 index rows at the default radius, and about 30 at a radius of 4.
    """

    radius: int = 9
    shingle_words: int = 5
    similarity: float = 0.8
    max_index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.shingle_words <= STRIDE:
            raise ValueError(f"a shingle needs more than {STRIDE} words")


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``matches`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. Each match has an ``item_id``, the ``similarity`` of
    the document's best passage, and that passage's ``first_word``. Ties are broken by fingerprint
    distance, then by position. Similarity is the fraction of the item's shingles contained in the
    passage, weighted by inverse item frequency. Case and punctuation are ignored. A passage has
    its item's length plus 10% padding on each side. Every passage that meets the similarity
    threshold is found, regardless of the radius.

    Null and empty texts are never flagged, and an item shorter than one shingle matches nothing.
    Texts are never truncated. Null ids and duplicate documents are preserved, duplicate items
    count once, either table may be empty, and other columns are ignored.
    """
    match = struct("item_id", "first_word", "similarity")
    matches = _find_matches(docs, benchmark, config).groupBy("key")
    matches = matches.agg(sort_array(collect_list(match)).alias("matches"))
    return lookup(
        docs.select("doc_id", row_key().alias("key")), matches, "key", "left"
    ).selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "bigint(zeroifnull(array_size(matches))) AS n_items",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows flagged by ``flag_contamination``, preserving all columns."""
    key_col = unique_column_name(docs, "key")
    contaminated_keys = materialize(
        _find_matches(docs, benchmark, config).select("key").distinct()
    ).toDF(key_col)
    return lookup(
        docs.withColumn(key_col, row_key()), contaminated_keys, key_col, "left_anti"
    ).drop(key_col)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return the best passage for each matching pair of document ``key`` and benchmark item."""
    configure(docs.sparkSession)
    items = materialize(_prepare_items(benchmark, config))
    # Safe to collect: at most one row per possible width.
    width_stats = (
        items.groupBy("item_width").agg(count("*"), F.sum(size("offsets"))).collect()
    )
    widths = sorted(width for width, _, _ in width_stats) or [STRIDE]
    n_items = sum(row[1] for row in width_stats)
    n_windows = sum(row[2] for row in width_stats)
    n_keys = n_windows * sum(map(len, simhash.block_flip_masks(config.radius)))
    n_chunks = n_keys // config.max_index_rows + 1

    windows = _item_windows(items, widths)
    chunk_id = pmod(xxhash64("item", "offset"), lit(n_chunks))
    candidates = union_all(
        materialize(
            _candidates(docs, windows.filter(chunk_id == i), widths, config.radius)
        )
        for i in range(n_chunks)
    )
    item_shingles = materialize(
        _weighted_shingles(items, n_items, config.shingle_words)
    )
    simhash_scores = _score_candidates(candidates, item_shingles, config.shingle_words)
    anchor_scores = _score_regions(
        _find_candidate_regions(docs, item_shingles, config),
        item_shingles,
        config.shingle_words,
    )
    return _verify_matches(
        simhash_scores.unionByName(anchor_scores), item_shingles, config.similarity
    )


def _prepare_items(benchmark: DataFrame, config: MatchingConfig) -> DataFrame:
    """Tokenize each item into ``words`` and compute its window width and window ``offsets``.

    Document windows start every ``STRIDE`` words. Item windows are a few words shorter than the
    item, so there is one for every alignment of a copy with that stride. They exclude the item's
    last word, whose feature may depend on the text after the copy. An item longer than
    ``MAX_WIDTH`` gets one such group of windows per segment of that width, plus one at its end.
    """
    capped_width = f"least(size(words) - {STRIDE}, {MAX_WIDTH})"
    tail_start = f"size(words) - item_width - {2 * STRIDE}"
    return (
        benchmark.select("item_id", simhash.split_words(text_or_empty()).alias("words"))
        .filter(size("words") >= config.shingle_words)
        .distinct()
        .selectExpr(
            "*",
            "xxhash64(item_id, words) AS item",
            f"if({capped_width} < {STRIDE}, {capped_width}, {capped_width} - {capped_width} % {STRIDE}) AS item_width",
        )
        .selectExpr(
            "*",
            "filter(sequence(0, size(words) - 1 - item_width),"
            f" at -> at % item_width < {2 * STRIDE} OR at >= {tail_start}) AS offsets",
        )
    )


def _item_windows(items: DataFrame, widths: list[int]) -> DataFrame:
    starts = simhash.with_features(items).selectExpr("*", "explode(offsets) AS start")
    windows = simhash.with_fingerprints(starts, widths).filter("width = item_width")
    return materialize(
        windows.selectExpr(
            "item", "size(words) AS length", "start AS offset", "width", "fingerprint"
        )
    )


def _tokenize_docs(docs: DataFrame) -> DataFrame:
    return docs.select(
        row_key().alias("key"), simhash.split_words(text_or_empty()).alias("words")
    )


def _candidates(
    docs: DataFrame, windows: DataFrame, widths: list[int], radius: int
) -> DataFrame:
    """Return the ``words`` of each passage with a window within ``radius`` of an item window.

    A passage has its item's length plus 10% padding on each side to allow for inserted words.
    """
    index = simhash.with_probe_keys(windows, radius).drop("width")
    index = index.withColumnRenamed("fingerprint", "item_print")
    start_expr = f"explode(sequence(0, size(features), {STRIDE})) AS start"
    starts = simhash.with_features(_tokenize_docs(docs)).selectExpr("*", start_expr)
    return (
        simhash.with_block_keys(simhash.with_fingerprints(starts, widths))
        .join(broadcast(index), "block_key")
        .selectExpr(
            "*",
            "bit_count(fingerprint ^ item_print) AS distance",
            "greatest(start - offset, 0) AS first_word",
            f"{_SLACK} AS slack",
        )
        .filter(col("distance") <= radius)
        .selectExpr(
            *("key", "item", "first_word", "distance"),
            "slice(words, greatest(first_word - slack, 0) + 1, length + 2 * slack) AS words",
        )
        .distinct()
    )


def _with_shingles(df: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per hashed ``shingle``, with its start position in ``at``."""
    starts = expr(f"explode(sequence(0, greatest(size(words) - {width}, 0)))")
    shingle = xxhash64(*(get("words", col("at") + i) for i in range(width)))
    return df.withColumn("at", starts).withColumn("shingle", shingle)


def _weighted_shingles(items: DataFrame, n_items: int, width: int) -> DataFrame:
    """Return each item's distinct shingles with their first ``offset`` and IDF ``weight``."""
    shingles = (
        _with_shingles(items, width)
        .groupBy("item", "item_id", size("words").alias("length"), "shingle")
        .agg(F.min("at").alias("offset"))
    )
    # Scale inverse item frequencies to integer thousandths so that sums are order-independent.
    weight = ceil(1000 * log1p(n_items / count("*"))).alias("weight")
    return lookup(shingles, shingles.groupBy("shingle").agg(weight), "shingle")


def _select_anchor_shingles(
    item_shingles: DataFrame, min_similarity: float
) -> DataFrame:
    """Select enough of each item's rarest shingles that the rest can't reach ``min_similarity``."""
    by_item = Window.partitionBy("item")
    cumulative_share = F.sum("weight").over(
        by_item.orderBy("weight", "shingle")
    ) / F.sum("weight").over(by_item)
    return (
        item_shingles.withColumn("share", cumulative_share)
        .filter(col("share") >= min_similarity)
        .selectExpr("item", "shingle", f"length + 2 * {_SLACK} AS span")
    )


def _find_candidate_regions(
    docs: DataFrame, item_shingles: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return regions (``origin``, ``words``) that cover every passage with an anchor shingle."""
    anchors = materialize(_select_anchor_shingles(item_shingles, config.similarity))
    n_chunks = anchors.count() // config.max_index_rows + 1
    chunk_id = pmod("item", lit(n_chunks))
    doc_shingles = _with_shingles(_tokenize_docs(docs), config.shingle_words)
    return union_all(
        materialize(
            doc_shingles.join(broadcast(anchors.filter(chunk_id == i)), "shingle")
            .selectExpr("*", "int(greatest(at div span - 1, 0) * span) AS origin")
            .withColumn("words", expr("slice(words, origin + 1, 3 * span)"))
            .select("key", "item", "span", "origin", "words")
            .distinct()
        )
        for i in range(n_chunks)
    )


def _score_candidates(
    candidates: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Sum the weights of the item's shingles present in each candidate, as ``found``."""
    passages = candidates.groupBy("key", "item", "first_word", "words").agg(
        F.min("distance").alias("distance")
    )
    passage_shingles = _with_shingles(passages, width).drop("words", "at").distinct()
    return (
        lookup(passage_shingles, item_shingles, ["item", "shingle"])
        .groupBy("key", "item", "item_id", "first_word", "distance")
        .agg(F.sum("weight").alias("found"))
    )


def _score_regions(
    regions: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Compute the matched weight (``found``) of each passage that starts with an item shingle.

    A window slides backwards over each region. A shingle's weight is added when it enters the
    window, and subtracted when it exits or an earlier occurrence of the same shingle enters.
    """
    region_keys = ["key", "item", "origin"]
    matched_shingles = lookup(
        _with_shingles(regions, width).drop("words"), item_shingles, ["item", "shingle"]
    )
    previous_position = lag("at").over(
        Window.partitionBy(*region_keys, "shingle").orderBy("at")
    )
    exit_position = f"greatest(earlier, at + {width} - span - 1)"
    descending_window = Window.partitionBy(*region_keys).orderBy(desc("start"))
    return (
        matched_shingles.withColumn("earlier", previous_position)
        .selectExpr(
            "*", f"stack(2, at, weight, {exit_position}, -weight) AS (start, change)"
        )
        .withColumn("found", F.sum("change").over(descending_window))
        .filter("change > 0")
        .selectExpr(
            *("key", "item", "item_id", "found"),
            "greatest(origin + start - offset, 0) AS first_word",
            f"{_MAX_DISTANCE} AS distance",
        )
    )


def _verify_matches(
    passages: DataFrame, item_shingles: DataFrame, min_similarity: float
) -> DataFrame:
    total_weights = item_shingles.groupBy("item").agg(F.sum("weight").alias("total"))
    best_passages = passages.groupBy("key", "item", "item_id").agg(
        F.max("found").alias("found"),
        expr("min_by(first_word, (-found, distance, first_word)) AS at"),
    )
    return (
        lookup(best_passages, total_weights, "item")
        .selectExpr("key", "item_id", "at AS first_word", "found / total AS similarity")
        .filter(col("similarity") >= min_similarity)
    )
