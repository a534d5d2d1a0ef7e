"""Set-based replay of a log of inserts and deletes.

Calls are order-dependent, but their dependencies are acyclic. Whether an entity exists depends only
on the creates and deletes for its name, which in turn determines the facts and edges that are
accepted. An accepted row is valid until it, or an entity it references, is next deleted. Among
duplicate insert candidates ended by the same delete, only the first takes effect. Each step is a
window or a join, so the size of the query plan is independent of the length of the log.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, explode, expr, least, lit

from factweave.changelog.calls import WRITE_TOOLS, call_items
from factweave.model import ITEM_ORDER, KEYS, TABLES, TRIPLE, Change, GraphTables
from factweave.operators.delete import remove_keys
from factweave.operators.insert import append_rows, keep_first_item_facts, explode_facts
from factweave.operators.validation import failed_calls, not_found_reason, exclude_calls
from factweave.plans.joins import lookup, narrowed, union_all
from factweave.plans.lineage import materialize
from factweave.plans.ordering import max_before, min_after, with_running_aggregates
from factweave.plans.parallelism import run_concurrently

_ITEM_KEYS = {
    "entities": ["name"],
    "observations": ["name AS entity_name", "explode(contents) AS content"],
    "relations": ["name AS from_name", "to_name", "relation_type"],
}
# A stored row blocks inserts with the same key until a call deletes it.
_NOT_STORED_OR_DELETED = "stored IS NULL OR was_deleted OR last_delete IS NOT NULL"


def _stored_keys(stored_df: DataFrame, table: str) -> DataFrame:
    """Select the table's key columns from ``stored_df`` and add an ``is_stored`` flag."""
    return stored_df.select(*KEYS[table], lit(True).alias("is_stored"))


def with_entity_presence(entities: DataFrame, items: DataFrame) -> DataFrame:
    """Annotate each call item with the state of entity ``name`` just before that item.

    ``present`` is true if the entity exists, ``was_deleted`` is true if an earlier item deleted it,
    and ``deleted_seq`` is the next call that deletes it. ``entities`` holds the entities stored
    before the replay.
    """
    delete_seq_sql = "CASE tool WHEN 'delete_entities' THEN call_seq END"
    stored_keys = _stored_keys(narrowed(entities, items.select("name")), "entities")
    # Stored names have a null call_seq, so they sort before all items.
    with_state = with_running_aggregates(
        union_all([items, materialize(stored_keys)]),
        ["name"],
        ITEM_ORDER,
        stored=max_before("is_stored"),
        last_create=max_before("CASE tool WHEN 'create_entities' THEN call_seq END"),
        last_delete=max_before(delete_seq_sql),
        deleted_seq=min_after(delete_seq_sql),
    )
    return with_state.filter("is_stored IS NULL").selectExpr(
        *items.columns,
        """(CASE WHEN last_delete IS NULL THEN stored OR last_create IS NOT NULL
                 ELSE last_create > last_delete END) IS TRUE AS present""",
        "last_delete IS NOT NULL AS was_deleted",
        "deleted_seq",
    )


class Replay:
    """Computes the effect of a log's ``items`` (see ``call_items``) on a graph in either layout."""

    def __init__(self, graph: GraphTables, items: DataFrame) -> None:
        self.stored = graph
        self.graph = graph.named()
        self.items = items
        # Edges need one entity lookup per endpoint. Fact and edge deletes need none.
        refs = items.filter("tool NOT IN ('delete_observations', 'delete_relations')")
        names = expr("if(to_name IS NULL, array(from_name), array(from_name, to_name))")
        refs = refs.withColumnRenamed("name", "from_name").withColumn(
            "name", explode(names)
        )
        self._uses = materialize(with_entity_presence(graph.entities, refs))

    def uses(self, tool: str) -> DataFrame:
        """Return the items for ``tool`` with the columns added by ``with_entity_presence``."""
        return self._uses.filter(col("tool") == tool)

    def deletions(self, table: str) -> DataFrame:
        """Return the ``call_seq`` and key of every delete request for ``table``."""
        return self._named_by(f"delete_{table}", table)

    def _named_by(self, tool: str, table: str) -> DataFrame:
        return self.items.filter(col("tool") == tool).selectExpr(
            "call_seq", *_ITEM_KEYS[table]
        )

    def unknown_owners(self) -> DataFrame:
        """Return the items that add facts to an entity that does not exist at call time."""
        return self.uses("add_observations").filter("NOT present")

    def failed_calls(self) -> DataFrame:
        invalid_items = self.unknown_owners().withColumn(
            "reason", not_found_reason("name")
        )
        return failed_calls(invalid_items, "add_observations")

    def skipped_relations(self) -> DataFrame:
        missing_endpoints = self.uses("create_relations").filter("NOT present")
        return missing_endpoints.select(*ITEM_ORDER, *TRIPLE).distinct()

    def change(self, tables: Sequence[str] = TABLES) -> Change:
        """Return the net change: remove every deleted key, then append the surviving inserts."""
        deleted_keys = {
            table: self.deletions(table).drop("call_seq") for table in tables
        }
        net_inserts = {table: self._lasting(table) for table in tables}
        return remove_keys(self.graph, **deleted_keys).then(
            append_rows(self.graph, **net_inserts)
        )

    def insertions(self, tables: Sequence[str] = TABLES) -> dict[str, DataFrame]:
        """Return all inserted rows by table, with ``deleted_seq`` set on those deleted later."""
        tasks = (partial(self._inserted, table) for table in tables)
        return dict(zip(tables, run_concurrently(*tasks)))

    def _offers(self, table: str) -> DataFrame:
        """Return the insert candidates for ``table``, before facts and edges are deduplicated."""
        created = self.uses("create_entities").filter("NOT present")
        if table == "entities":
            return created
        if table == "observations":
            failed_seqs = materialize(self.unknown_owners().select("call_seq"))
            additions = exclude_calls(self.uses("add_observations"), failed_seqs)
            items = created.unionByName(additions)
            return explode_facts(
                items, "name", "contents", "was_deleted", "deleted_seq"
            )
        return (
            self.uses("create_relations")
            .groupBy(*ITEM_ORDER, "called_at", *TRIPLE)
            .agg(
                bool_and("present").alias("present"),
                bool_or("was_deleted").alias("was_deleted"),
                F.min("deleted_seq").alias("deleted_seq"),
            )
            .filter("present")
        )

    def _lasting(self, table: str) -> DataFrame:
        """Return inserted rows that are never deleted. Only the last delete per key matters."""
        candidates = self._offers(table).filter("deleted_seq IS NULL")
        if table == "entities":
            return candidates
        keys = list(KEYS[table])
        key_state = (
            union_all([self.deletions(table), self._offered_again(table)])
            .groupBy(*keys)
            .agg(
                F.max("call_seq").alias("last_delete"),
                F.max("is_stored").alias("stored"),
            )
        )
        joined = lookup(candidates, key_state, keys, "left").filter(
            "(last_delete > call_seq) IS NOT TRUE"
        )
        return keep_first_item_facts(joined.filter(_NOT_STORED_OR_DELETED), keys)

    def _inserted(self, table: str) -> DataFrame:
        candidates = self._offers(table)
        if table == "entities":
            return candidates
        deletions = self.deletions(table).withColumn("deletion", col("call_seq"))
        with_state = with_running_aggregates(
            materialize(union_all([candidates, deletions, self._offered_again(table)])),
            KEYS[table],
            ["call_seq"],
            stored=max_before("is_stored"),
            last_delete=max_before("deletion"),
            next_delete=min_after("deletion"),
        )
        new_rows = with_state.filter("deletion IS NULL AND is_stored IS NULL").filter(
            _NOT_STORED_OR_DELETED
        )
        inserts = new_rows.withColumn(
            "deleted_seq", least("deleted_seq", "next_delete")
        )
        return keep_first_item_facts(
            inserts.select(*candidates.columns), [*KEYS[table], "deleted_seq"]
        )

    def _offered_again(self, table: str) -> DataFrame:
        """Return stored keys that may match added rows (see ``near``). New entities have none."""
        tool = "add_observations" if table == "observations" else "create_relations"
        candidate_keys = self._named_by(tool, table).drop("call_seq")
        return _stored_keys(self.stored.near(table, candidate_keys), table)


def replay_calls(graph: GraphTables, calls: DataFrame) -> Change:
    """Compute the change from applying decoded ``calls`` to ``graph`` in ``call_seq`` order."""
    replay = Replay(graph, call_items(calls, *WRITE_TOOLS))
    return replay.change().reporting(
        failed_calls=replay.failed_calls(), skipped_relations=replay.skipped_relations()
    )
