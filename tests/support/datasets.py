"""Helpers for reading and writing dataset folders and generating a small edge-case dataset."""

import json
import random
from datetime import datetime, timedelta
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from factweave.functions.lexemes import ENGLISH_STOP_WORDS
from factweave.sources.dataset import REQUEST_TABLES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# All names, facts and requests below are synthetic test data. Malformed values are intentional.
STORED_NAMES = [
    *(
        "primary_user",
        "Primary User",
        "",
        " ",
        "🌱",
        "Ferry Co",
        "ferry co.",
        "Ferries",
        "Co",
    ),
    *(
        "Café Süd",
        "Cafe\u0301 Süd",
        "Маяк",
        "工房",
        'O"Neil\\x',
        "a\nb",
        "100%",
        "\uffee",
        "null",
    ),
    *("Northern Lighthouse Trust", "Northern Lighthouse Trusts", "long " * 60),
]
UNKNOWN_NAMES = [
    "Ghost",
    "primary_usr",
    "Ferry Cox",
    "Маек",
    "FERRIES",
    "???",
    "Nova",
    "C",
]
FACTS = [
    *(
        "",
        " ",
        "runs marathons",
        "likes green tea",
        "Two ferries\r\nleft",
        "the FERRY is late",
    ),
    *(
        "met Ferry-Co at café süd",
        "100% remote",
        "up by 5%",
        'saved in C:\\notes "x"',
        "🌱 工房",
    ),
    *(
        "ask primary user, then primary_user",
        "tea\u2028\t\x01",
        "ferryman",
        "the " * 900 + "skies",
    ),
]
QUERIES = [
    *(
        "ferry",
        "ferry",
        "FERRIES",
        " ferry ",
        "",
        None,
        "%",
        "_",
        "__",
        "the",
        "tea the green",
    ),
    *(
        "marathons tea",
        "f_rry%late",
        "100\\%",
        "by 5\\",
        "C:\\\\",
        "l\\ikes",
        "ferries__left",
    ),
    *(
        "sky",
        "🌱_工",
        "маяк",
        "café",
        "[a-z]+",
        "pers",
        "persons",
        "knows",
        "northern lighthouse",
    ),
]
MALFORMED_BODIES = [
    *(None, "", "null", "7", '"tools/call"', "[]", "{}", '{"method":"tools/call"'),
    "{'method':'ping'}",
    '{"id":0,"method":"ping"}',
    '{"id":"a","method":"initialize"}',
    '{"method":"tools/list"}',
    '{"method":"tools/list"} trailing',
    '{"id":0,"method":"tools/call"}',
    '{"id":4,"method":"tools/call","params":{"name":"Read_Graph"}}',
    '{"method":"tools/call","params":{"name":"open_nodes"}}',
    '{"method":"tools/call","params":{"name":"open_nodes","arguments":{"names":"Co"}}}',
    '{"method":"tools/call","params":{"name":"search_nodes","arguments":{"query":5}}}',
    '{"method":"tools/call","params":{"name":"delete_entities","arguments":{"entityNames":[1]}}}',
    '{"method":"tools/call","params":{"name":"create_entities","arguments":{"entities":[null]}}}',
]
ENTITY_TYPES = ["person", "person", " Person ", "place", "", "ferry line"]
RELATION_TYPES = ["belongs_to", "depends_on"] * 2 + [
    "knows",
    "works_at",
    "located_in",
    "",
    "Knows",
]


@cache
def read_tables(folder):
    """Read each table in a dataset folder as a list of dictionaries."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def write_rows(path, table, rows):
    """Write dictionaries to a single Parquet file using the table's schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def tuples_to_dicts(folder, tables):
    """Write a dataset folder and return its path. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def build_call_body(table, rows):
    return [dict(zip(SCHEMAS[table], values)) for values in rows]


def call_body(tool, **arguments):
    request = {
        "id": 1,
        "method": "tools/call",
        "params": {"name": tool, "arguments": arguments},
    }
    return json.dumps(request)


class _RandomDataGenerator(random.Random):
    """Generates test data from small value pools so that key collisions are frequent."""

    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def several(self, factory, max_size=4):
        return [factory() for _ in range(self.randint(0, max_size))]

    def name(self):
        hot_names = [*STORED_NAMES[:3], *UNKNOWN_NAMES[:2]]
        return self.choice(
            hot_names if self.random() < 0.5 else STORED_NAMES + UNKNOWN_NAMES
        )

    def facts(self):
        return self.several(lambda: self.choice(FACTS))

    def gappy_facts(self):
        return self.maybe([self.maybe(fact, 0.03) for fact in self.facts()])

    def stored_time(self):
        return self.maybe(
            datetime(2024, 12, 26) + timedelta(days=self.randrange(9)), 0.15
        )

    def entity(self):
        entity_type = self.choice(ENTITY_TYPES)
        return {
            "name": self.name(),
            "entityType": entity_type,
            "observations": self.facts(),
        }

    def edge(self):
        return {
            "from": self.name(),
            "to": self.name(),
            "relationType": self.choice(["knows", ""]),
        }

    def body(self):
        def generate_observation_items(field):
            return self.several(
                lambda: {"entityName": self.name(), field: self.facts()}, 2
            )

        weighted_calls = [
            (5, call_body("create_entities", entities=self.several(self.entity))),
            (5, call_body("create_relations", relations=self.several(self.edge))),
            (
                5,
                call_body(
                    "add_observations",
                    observations=generate_observation_items("contents"),
                ),
            ),
            (2, call_body("delete_entities", entityNames=self.several(self.name, 2))),
            (
                2,
                call_body(
                    "delete_observations",
                    deletions=generate_observation_items("observations"),
                ),
            ),
            (2, call_body("delete_relations", relations=self.several(self.edge, 8))),
            (3, call_body("open_nodes", names=self.several(self.name, 8))),
            (3, call_body("search_nodes", query=self.choice(QUERIES))),
            (1, call_body("read_graph")),
        ]
        weights, bodies = zip(*weighted_calls)
        return self.choices(bodies, weights)[0]

    def newcomer_calls(self, name):
        edges = [{**self.edge(), "to": name}, {**self.edge(), "from": name, "to": name}]
        return [
            call_body("create_entities", entities=[{**self.entity(), "name": name}]),
            call_body("create_relations", relations=edges),
        ]

    def request_item(self):
        return {
            "entity_name": self.maybe(self.name(), 0.03),
            "from_name": self.maybe(self.name(), 0.03),
            "to_name": self.maybe(self.name(), 0.03),
            "name": self.maybe(
                self.choice([self.name(), f"new {self.randrange(20)}"]), 0.03
            ),
            "entity_type": self.maybe(self.choice(ENTITY_TYPES), 0.15),
            "relation_type": self.maybe(self.choice(RELATION_TYPES)),
            "observations": self.gappy_facts(),
            "contents": self.gappy_facts(),
        }

    def stored_graph(self):
        ids = self.sample([-3, 0, 2**40, *range(1, 40)], len(STORED_NAMES))

        def sample_entity_id():
            return self.choice([*ids, *[ids[0]] * 6, None, 999])

        entities = (
            (
                key,
                name,
                self.choice(ENTITY_TYPES),
                self.stored_time(),
                self.stored_time(),
            )
            for key, name in zip(ids, STORED_NAMES)
        )
        facts = (
            (2**33 - n, sample_entity_id(), self.choice(FACTS), self.stored_time())
            for n in range(70)
        )
        relation_types = ["same_as"] * 3 + self.choices(RELATION_TYPES, k=90)
        triples = dict.fromkeys(
            (sample_entity_id(), sample_entity_id(), rel_type)
            for rel_type in relation_types
        )
        edges = (
            (3 * key, *triple, self.stored_time()) for key, triple in enumerate(triples)
        )
        tables = {"entities": entities, "observations": facts, "relations": edges}
        return {name: build_call_body(name, rows) for name, rows in tables.items()}

    def requests(self):
        tables = {table: [] for table in REQUEST_TABLES.values()}
        for offset, (tool, table) in enumerate(REQUEST_TABLES.items()):
            for call in range(2 if tool == "delete_entities" else 30):
                header = {
                    "call_seq": 10 * call + offset,
                    "called_at": datetime(2025, 3, 30 - call),
                }
                for item_ord in range(self.randint(1, 4)):
                    metadata = {**header, "item_ord": item_ord, "tool": tool}
                    tables[table].append(metadata | self.request_item())
        return tables

    def call_log(self):
        bodies = MALFORMED_BODIES + [self.body() for _ in range(200)]
        self.shuffle(bodies)
        for offset in range(0, len(bodies), 20):
            for body in self.newcomer_calls(f"newcomer {offset}") * 2:
                bodies.insert(offset + self.randrange(8), body)
        log_rows = []
        for index, body in enumerate(bodies):
            minutes = 10 * (index + self.randint(-2, 2))
            called_at = datetime(2025, 3, 7, 18) + timedelta(minutes=minutes)
            logged_at = called_at + timedelta(
                minutes=self.choice([0, 0, 0, 10, 11, 900])
            )
            log_rows += [(7 * index - 20, called_at, logged_at, body)] * self.choice(
                [1, 1, 1, 2]
            )
        return build_call_body("call_log", log_rows)

    def document(self):
        payload = {
            "entities": self.several(self.entity),
            "relations": self.several(self.edge),
        }
        return json.dumps(payload)

    def graph_dumps(self):
        valid_docs = [self.document() for _ in range(14)]
        invalid_schema_docs = [
            "[]",
            '{"entities":[]}',
            '{"entities":[1],"relations":[]}',
        ]
        bodies = [
            None,
            "",
            *valid_docs,
            valid_docs[1],
            valid_docs[0][:-1],
            *invalid_schema_docs,
        ]
        return build_call_body("graph_dumps", enumerate(bodies))


def generate_edge_case_tables(seed):
    """Generate tables with nulls, duplicates, orphans, cycles, unusual text and reverted writes."""
    generator = _RandomDataGenerator(seed)
    tables = {
        **generator.stored_graph(),
        **generator.requests(),
        "call_log": generator.call_log(),
        "graph_dumps": generator.graph_dumps(),
        "saved_searches": build_call_body("saved_searches", enumerate(QUERIES)),
        "compound_searches": build_call_body(
            "compound_searches", enumerate(["(Ferry-Co)", "co", None])
        ),
        "stop_words": [{"word": word} for word in sorted(ENGLISH_STOP_WORDS)],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
