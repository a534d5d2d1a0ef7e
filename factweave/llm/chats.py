"""Render chat logs as training text, dropping conversations that are prefixes of longer ones.

A service that logs the full history on every request stores each conversation many times, one
turn longer each time. Only the longest snapshot needs to be rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    isnull,
    length,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from factweave.llm.documents import configure, text_or_empty
from factweave.plans.joins import lookup
from factweave.plans.lineage import materialize
from factweave.plans.ordering import Running, with_row_number, with_running_aggregates

# A prefix hash consists of two 64-bit hashes with different seeds.
_HASH_SEEDS = {"hash_a": 1, "hash_b": 2}
_TURN_ORDER = ("turn IS NULL", "turn", "role", *_HASH_SEEDS)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn. Defaults to the ChatML format."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Deduplicate and render conversations (``conv_id``, ``turn``, ``role``, ``text``).

    Conversations are compared by their ordered roles and texts, regardless of turn numbers. Any
    that is a proper prefix of another is dropped. Among exact duplicates the smallest id is kept,
    and ``n_copies`` counts them. The result has ``conv_id``, ``part``, ``n_turns``, ``n_copies``,
    the rendered ``text``, and ``trained_spans``, the end-exclusive code point ranges to include in
    the training loss. To bound task size, each conversation is split into rows of at most
    ``turns_per_part`` turns, starting at part 0.

    Duplicate rows count as one turn. Ties on turn number are broken by role and then by text hash,
    and null turn numbers sort last. A null role becomes ``unknown``, a null text is treated as
    empty, and rows with a null id form one conversation. Empty input gives empty output, and other
    columns are ignored.
    """
    configure(turns.sparkSession)
    turns = turns.select(
        "conv_id",
        to_json(struct("conv_id")).alias("chat"),
        "turn",
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    ).withColumns(
        {
            name: xxhash64(lit(seed), "role", "text")
            for name, seed in _HASH_SEEDS.items()
        }
    )
    turn_hashes = materialize(turns.drop("text").distinct())
    turn_hashes = materialize(
        with_row_number(turn_hashes, ["chat"], _TURN_ORDER, "place")
    )
    turn_parts = turn_hashes.withColumn(
        "part", F.expr(f"(place - 1) div {turns_per_part:d}")
    )
    deduped_parts = lookup(
        turn_parts.select("chat", "part").distinct(),
        _deduplicate_chats(turn_hashes),
        "chat",
    )

    # Only turns after the first part need a lookup, so most texts are shuffled just once.
    turn_key = struct("chat", "turn", *_HASH_SEEDS).alias("turn_key")
    overflow_turns = materialize(turn_parts.filter("part > 0").select(turn_key, "part"))
    turn = F.expr(f"struct({', '.join(_TURN_ORDER)}, text)")
    parts = (
        lookup(turns.select("*", turn_key), overflow_turns, "turn_key", "left")
        .groupBy("chat", zeroifnull("part").alias("part"))
        .agg(
            F.first("conv_id").alias("conv_id"),
            sort_array(collect_set(turn)).alias("turns"),
        )
    )
    return _render(parts.join(deduped_parts, ["chat", "part"]), template)


def _xor(first: Column, second: Column) -> Column:
    return zeroifnull(first).bitwiseXOR(zeroifnull(second))


def _deduplicate_chats(turn_hashes: DataFrame) -> DataFrame:
    """Return ``chat`` and ``n_copies`` for each distinct conversation that is not a proper prefix.

    Each turn's hash is mixed with its position, and a prefix hash is the XOR of its turn hashes.
    This allows computing it as a running aggregate, even across slices of a huge conversation.
    """
    positional_hashes = {name: xxhash64("place", name) for name in _HASH_SEEDS}
    prefix_aggs = {
        f"{name}_before": Running(expr, bit_xor, _xor)
        for name, expr in positional_hashes.items()
    }
    prefixes = with_running_aggregates(
        turn_hashes, ["chat"], ["place"], **prefix_aggs
    ).filter("place > 1")
    canonical_chat = min_by("chat", struct(isnull("conv_id"), "conv_id")).alias("chat")
    distinct_chats = (
        turn_hashes.groupBy("chat", "conv_id")
        .agg(*(bit_xor(expr).alias(name) for name, expr in positional_hashes.items()))
        .groupBy(*_HASH_SEEDS)
        .agg(canonical_chat, count("*").alias("n_copies"))
    )
    prefix_hashes = prefixes.select(*prefix_aggs).distinct().toDF(*_HASH_SEEDS)
    return distinct_chats.join(prefix_hashes, list(_HASH_SEEDS), "left_anti").select(
        "chat", "n_copies"
    )


def _render(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        header = concat(
            lit(template.before_role), turn["role"], lit(template.after_role)
        )
        return concat(header, turn["text"], lit(template.after_text))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = (acc["end"] + length(render_turn(turn))).alias("end")
        start = (end - length(turn["text"]) - len(template.after_text)).alias("start")
        appended = array_append(acc["spans"], struct(start, end))
        spans = when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return struct(end, spans.alias("spans"))

    empty_spans = (
        array().cast("array<struct<start: bigint, end: bigint>>").alias("spans")
    )
    initial_acc = struct(lit(0).cast("bigint").alias("end"), empty_spans)
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        "n_copies",
        array_join(transform("turns", render_turn), "").alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
    )
