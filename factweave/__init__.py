"""Build, search and analyse large knowledge graphs with Apache Spark."""

from factweave.changelog.journal import apply_log
from factweave.functions.lexemes import Analyzer
from factweave.model import Change, Graph, Snapshot
from factweave.operators.delete import (
    delete_entities,
    delete_observations,
    delete_relations,
)
from factweave.operators.insert import (
    add_observations,
    create_entities,
    create_relations,
)
from factweave.operators.read import GraphView, open_nodes, read_graph
from factweave.search.index import TextIndex
from factweave.search.matching import QueryTable
from factweave.search.nodes import search_many, search_nodes
from factweave.session import configure, get_session
from factweave.sources.dataset import Dataset
from factweave.sources.relational import to_snapshot
from factweave.sources.store import GraphStore, init_graph, load_graph, save_graph

__all__ = [
    "Analyzer",
    "Change",
    "Dataset",
    "Graph",
    "GraphStore",
    "GraphView",
    "QueryTable",
    "Snapshot",
    "TextIndex",
    "add_observations",
    "apply_log",
    "configure",
    "create_entities",
    "create_relations",
    "delete_entities",
    "delete_observations",
    "delete_relations",
    "get_session",
    "init_graph",
    "load_graph",
    "open_nodes",
    "read_graph",
    "save_graph",
    "search_many",
    "search_nodes",
    "to_snapshot",
]
