"""Helpers for building small test graphs and requests from Python values."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factweave.model import Snapshot, to_ddl
from factweave.operators.read import read_graph
from factweave.sources.dataset import SCHEMAS
from tests.support.datasets import call_body

CALLED_AT = datetime(2025, 3, 1, 12)

# A synthetic graph small enough to compute expected results by hand.
ENTITIES = {
    "Alice": ("person", ["runs marathons", "likes green tea"]),
    "Bob": ("person", []),
    "Acme": ("company", ["makes red widgets", "100% remote"]),
    "Running Club": ("group", ["meets weekly", "meets weekly"]),
}
EDGES = [
    ("Alice", "Acme", "works_at"),
    ("Bob", "Acme", "works_at"),
    ("Alice", "Bob", "knows"),
    ("Alice", "Bob", "mentors"),
    ("Alice", "Running Club", "member_of"),
    ("Acme", "Acme", "owns"),
]

ENTITY_ITEM_SCHEMA = "name string, entity_type string, observations array<string>"
OBSERVATION_ITEM_SCHEMA = "entity_name string, contents array<string>"
RELATION_ITEM_SCHEMA = "from_name string, to_name string, relation_type string"


def frame(spark, rows, schema):
    """Create a DataFrame from tuples, using Arrow so that scans do not need Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def build_snapshot(spark, entities=None, edges=None):
    """Build a snapshot from ``{name: (type, facts)}`` and triples. Defaults to the graph above."""
    entities, edges = (ENTITIES, EDGES) if entities is None else (entities, edges or [])
    ids = {name: key for key, name in enumerate(entities, 1)}
    facts = [
        (ids[name], fact)
        for name, (_, contents) in entities.items()
        for fact in contents
    ]
    tables = {
        "entities": [
            (ids[name], name, entity_type)
            for name, (entity_type, _) in entities.items()
        ],
        "observations": [(key, *fact) for key, fact in enumerate(facts)],
        "relations": [
            (key, ids[src], ids[dst], rel_type)
            for key, (src, dst, rel_type) in enumerate(edges)
        ],
    }
    return Snapshot(
        *(
            frame(spark, rows, to_ddl(Snapshot.SCHEMAS[table]))
            for table, rows in tables.items()
        )
    )


def requests(spark, item_schema, *calls):
    """Build a request DataFrame with one call per list of items, with ``call_seq`` from 1."""
    rows = [
        (call_seq, item_ord, CALLED_AT, *item)
        for call_seq, items in enumerate(calls, 1)
        for item_ord, item in enumerate(items)
    ]
    schema = f"call_seq bigint, item_ord bigint, called_at timestamp_ntz, {item_schema}"
    return frame(spark, reversed(rows), schema)


def names(spark, *values):
    return frame(spark, [(value,) for value in values], "name string")


def collect_observations_by_name(graph):
    return {
        row.name: row.observations for row in read_graph(graph).entities().collect()
    }


def collect_edges(graph):
    return [tuple(row) for row in read_graph(graph).relations().collect()]


def build_call_log(spark, bodies):
    rows = [(call_seq, CALLED_AT, CALLED_AT, body) for call_seq, body in bodies.items()]
    return frame(spark, rows, to_ddl(SCHEMAS["call_log"]))


def create(name):
    entity = {"name": name, "entityType": "t", "observations": []}
    return call_body("create_entities", entities=[entity])


def add(name, fact):
    return call_body(
        "add_observations", observations=[{"entityName": name, "contents": [fact]}]
    )
