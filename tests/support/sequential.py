"""In-memory reference implementation of the graph that applies tool calls sequentially."""

import json
import re
from collections import Counter, defaultdict
from functools import cache

import regex

from factweave.functions.lexemes import ENGLISH_STOP_WORDS
from factweave.functions.stemmer import stem

_ENTITY_SCHEMA = {"name": str, "entityType": str, "observations": [str]}
_RELATION_SCHEMA = {"from": str, "to": str, "relationType": str}
ARGUMENT_SCHEMAS = {
    "create_entities": {"entities": [_ENTITY_SCHEMA]},
    "create_relations": {"relations": [_RELATION_SCHEMA]},
    "add_observations": {"observations": [{"entityName": str, "contents": [str]}]},
    "delete_entities": {"entityNames": [str]},
    "delete_observations": {"deletions": [{"entityName": str, "observations": [str]}]},
    "delete_relations": {"relations": [_RELATION_SCHEMA]},
    "search_nodes": {"query": str},
    "open_nodes": {"names": [str]},
}


def parse_strict_json(body):
    """Parse ``body`` as strict JSON, returning ``None`` if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def conform_to_schema(value, schema):
    """Return ``value`` with objects as tuples of their schema fields, or ``None`` on a mismatch."""
    if schema is str:
        return value if isinstance(value, str) else None
    if not isinstance(value, type(schema)):
        return None
    if isinstance(schema, list):
        parts = [conform_to_schema(element, schema[0]) for element in value]
    else:
        parts = tuple(
            conform_to_schema(value.get(key), field_schema)
            for key, field_schema in schema.items()
        )
    return None if None in parts else parts


def parse_document(body):
    """Parse a graph document into ``(entities, relations)``, or return ``None`` if invalid."""
    return conform_to_schema(
        parse_strict_json(body),
        {"entities": [_ENTITY_SCHEMA], "relations": [_RELATION_SCHEMA]},
    )


def decode(body):
    """Decode a request body into ``(status, tool, argument)``."""
    request = parse_strict_json(body)
    if request is None:
        return "bad_json", None, None
    method = request.get("method") if isinstance(request, dict) else None
    if method in ("initialize", "tools/list"):
        return "handshake", None, None
    if method != "tools/call":
        return "unknown_method", None, None
    [tool] = conform_to_schema(request.get("params"), {"name": str}) or [None]
    if tool == "read_graph":
        return "ok", tool, None
    if tool not in ARGUMENT_SCHEMAS:
        return "unknown_tool", None, None
    arguments = conform_to_schema(
        request["params"].get("arguments"), ARGUMENT_SCHEMAS[tool]
    )
    return ("ok", tool, arguments[0]) if arguments else ("bad_arguments", tool, None)


def tokens(text):
    return regex.findall(r"[\p{L}\p{N}]+", text.lower())


@cache
def lexemes(text):
    filtered_tokens = (
        token for token in tokens(text) if token not in ENGLISH_STOP_WORDS
    )
    return frozenset(
        token if regex.search(r"\p{N}", token) else stem(token)
        for token in filtered_tokens
    )


@cache
def _compile_query_pattern(query):
    symbols = re.findall(r"\\.|.", f"%{query.lower()}%", re.DOTALL)
    parts = (
        {"%": ".*", "_": "."}.get(symbol) or re.escape(symbol[-1]) for symbol in symbols
    )
    return re.compile("".join(parts), re.DOTALL)


def by_substring(text, query):
    return bool(_compile_query_pattern(query).fullmatch(text.lower()))


def matches_fulltext(text, query):
    return bool(lexemes(query)) and lexemes(query) <= lexemes(text)


class CallFailed(Exception):
    """Raised when a tool call fails. The graph must be left unchanged."""


def _require_non_null(*values):
    if any(
        value is None or (isinstance(value, list) and None in value) for value in values
    ):
        raise CallFailed("missing value")


class SequentialGraph:
    """In-memory graph with one method per tool, taking its argument and returning its response."""

    def __init__(self):
        self.types = {}
        self.facts = {}
        self.edges = defaultdict(set)

    @classmethod
    def stored(cls, tables):
        graph = cls()
        names_by_id = {row["id"]: row["name"] for row in tables["entities"]}
        graph.create_entities(
            (row["name"], row["entity_type"], []) for row in tables["entities"]
        )
        for row in sorted(tables["observations"], key=fact_order):
            if row["entity_id"] in names_by_id:
                graph.facts[names_by_id[row["entity_id"]]].append(row["content"])
        graph.create_relations(
            (
                names_by_id.get(row["from_entity_id"]),
                names_by_id.get(row["to_entity_id"]),
                row["relation_type"],
            )
            for row in tables["relations"]
        )
        return graph

    def create_entities(self, items):
        created = {}
        for item in items:
            if item[0] not in self.types:
                _require_non_null(*created.setdefault(item[0], item))
        for name, entity_type, observations in created.values():
            self.types[name], self.facts[name] = entity_type, list(observations)
        return list(created.values())

    def links(self, triple):
        return triple[0] in self.types and triple[1] in self.types

    def create_relations(self, triples):
        resolved_triples = dict.fromkeys(filter(self.links, triples))
        _require_non_null(*(relation_type for _, _, relation_type in resolved_triples))
        created = [
            triple for triple in resolved_triples if triple not in self.edges[triple[0]]
        ]
        for triple in created:
            self.edges[triple[0]].add(triple)
            self.edges[triple[1]].add(triple)
        return created

    def add_observations(self, items):
        for name, contents in items:
            if name not in self.types:
                raise CallFailed(name)
            _require_non_null(contents)
        added = []
        for name, contents in items:
            added.append(
                (
                    name,
                    [
                        content
                        for content in contents
                        if content not in self.facts[name]
                    ],
                )
            )
            self.facts[name] += added[-1][1]
        return added

    def delete_entities(self, names):
        for name in set(names) & self.types.keys():
            self.delete_relations(list(self.edges[name]))
            del self.types[name], self.facts[name]

    def delete_observations(self, items):
        matched_items = [
            (name, contents) for name, contents in items if name in self.types
        ]
        if any(contents is None for _, contents in matched_items):
            raise CallFailed("missing list")
        for name, contents in matched_items:
            self.facts[name] = [
                content for content in self.facts[name] if content not in contents
            ]

    def delete_relations(self, triples):
        for triple in triples:
            self.edges[triple[0]].discard(triple)
            self.edges[triple[1]].discard(triple)

    def open_nodes(self, names):
        matched_names = set(names) & self.types.keys()
        edges = {
            edge
            for name in matched_names
            for edge in self.edges[name]
            if matched_names.issuperset(edge[:2])
        }
        return [
            (name, self.types[name], self.facts[name]) for name in sorted(matched_names)
        ], sorted(edges)

    def read_graph(self, _argument=None):
        return self.open_nodes(self.types)

    def hits(self, query):
        return {
            name
            for name, entity_type in self.types.items()
            if by_substring(entity_type, query)
            or any(
                by_substring(text, query) or matches_fulltext(text, query)
                for text in (name, *self.facts[name])
            )
        }

    def search_nodes(self, query):
        return self.open_nodes(self.hits(query))

    def call(self, tool, argument):
        """Run a tool and return its response, or the ``CallFailed`` if it fails."""
        try:
            return getattr(self, tool)(argument)
        except CallFailed as error:
            return error

    def rows(self):
        entities, edges = self.read_graph()
        return [
            *(
                ("entity", name, entity_type, "", 0)
                for name, entity_type, _ in entities
            ),
            *(
                ("observation", name, content, "", pos)
                for name, _, observations in entities
                for pos, content in enumerate(observations, 1)
            ),
            *(
                ("relation", source, relation_type, target, 0)
                for source, target, relation_type in edges
            ),
        ]

    def things(self, names=None):
        """Count occurrences of each entity, observation and relation involving any of ``names``."""
        names = self.types.keys() if names is None else self.types.keys() & set(names)
        edges = {edge for name in names for edge in self.edges[name]}
        return Counter(
            [
                *(("entity", name, self.types[name], "") for name in names),
                *(
                    ("observation", name, content, "")
                    for name in names
                    for content in self.facts[name]
                ),
                *(
                    ("relation", source, relation_type, target)
                    for source, target, relation_type in edges
                ),
            ]
        )


def fact_order(row):
    return row["created_at"] is None, row["created_at"] or 0, row["id"]
