"""Audit snapshot tables against the constraints that a relational database would enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from factweave.model import ID_TRIPLE, Snapshot
from factweave.plans.joins import lookup, union_all

RULES = (
    "duplicate_name",
    "duplicate_triple",
    "null_required",
    "null_reference",
    "orphan_fact",
    "dangling_edge",
    "repeated_fact",
    "undated",
)


def audit_graph(snapshot: Snapshot, rules: Sequence[str] = RULES) -> DataFrame:
    """Count the ``violations`` of each ``rule``, scanning the facts and edges only once."""
    entity_ids = snapshot.entities.select("id").distinct()

    def count_by_key(df: DataFrame, *keys: str, required: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            count("*").alias("n"),
            expr("count_if(created_at IS NULL) AS undated"),
            expr(f"count(*) - count({required}) AS null_required"),
        )

    def flag_orphans(df: DataFrame, key: str, flag_col: str) -> DataFrame:
        known_ids = entity_ids.selectExpr(f"id AS {key}", "true AS known")
        is_orphan = expr(f"{key} IS NOT NULL AND known IS NULL")
        return (
            lookup(df, known_ids, key, "left")
            .withColumn(flag_col, is_orphan)
            .drop("known")
        )

    names = count_by_key(snapshot.entities, "name", required="name, entity_type")
    # Shuffle fact content only when the duplicate check needs it.
    fact_key = ("entity_id", "content") if "repeated_fact" in rules else ("entity_id",)
    facts = count_by_key(snapshot.observations, *fact_key, required="content")
    facts = flag_orphans(facts, "entity_id", "no_owner")
    edges = count_by_key(snapshot.relations, *ID_TRIPLE, required="relation_type")
    edges = flag_orphans(edges, "from_entity_id", "no_source")
    edges = flag_orphans(edges, "to_entity_id", "no_target")
    edges = edges.withColumn(
        "open_ended", expr("from_entity_id IS NULL OR to_entity_id IS NULL")
    )

    common_rules = ("undated", "null_required")
    violations = union_all(
        [
            names.selectExpr(*common_rules, "n - 1 AS duplicate_name"),
            facts.selectExpr(
                *common_rules,
                "if(entity_id IS NULL, n, 0) AS null_reference",
                "if(entity_id IS NULL, 0, n - 1) AS repeated_fact",
                "if(no_owner, n, 0) AS orphan_fact",
            ),
            edges.selectExpr(
                *common_rules,
                "if(open_ended, n, 0) AS null_reference",
                "if(open_ended, 0, n - 1) AS duplicate_triple",
                "if(no_source OR no_target, n, 0) AS dangling_edge",
            ),
        ]
    )
    totals = violations.selectExpr(
        *(f"coalesce(sum({rule}), 0) AS {rule}" for rule in rules)
    )
    return totals.unpivot([], list(rules), "rule", "violations")
