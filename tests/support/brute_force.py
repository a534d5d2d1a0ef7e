"""Brute-force reference implementations for jobs that have no SQL equivalent.

Each function in ``EXPECTED`` takes a dataset's tables as lists of dictionaries.
"""

from collections import Counter, defaultdict
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import regex

from factweave.functions.compounds import IGNORED, TOKEN_KINDS
from factweave.functions.lexemes import ENGLISH_STOP_WORDS
from factweave.functions.stemmer import stem
from tests.support.sequential import (
    CallFailed,
    SequentialGraph,
    matches_fulltext,
    decode,
    fact_order,
    parse_document,
    tokens,
)

_EDGE = itemgetter("from_name", "to_name", "relation_type")
_FACTS = itemgetter("entity_name", "contents")
_PHASES = {
    "create_entities": (
        "entity_requests",
        itemgetter("name", "entity_type", "observations"),
    ),
    "add_observations": ("observation_requests", _FACTS),
    "create_relations": ("relation_requests", _EDGE),
    "delete_observations": ("observation_requests", _FACTS),
    "delete_relations": ("relation_requests", _EDGE),
    "delete_entities": ("name_requests", itemgetter("name")),
}


def _decoded_calls(tables, tool):
    """Yield the request rows and items of each call to ``tool``, in call order."""
    table, get_item = _PHASES[tool]
    rows = (row for row in tables[table] if row.get("tool", tool) == tool)
    sorted_rows = sorted(rows, key=itemgetter("call_seq", "item_ord"))
    for _, group in groupby(sorted_rows, itemgetter("call_seq")):
        call_rows = list(group)
        yield call_rows, [get_item(row) for row in call_rows]


def distinct_requests(tables):
    return [
        row
        for _, row in sorted(
            {row["call_seq"]: row for row in tables["call_log"]}.items()
        )
    ]


def logged_calls(tables, tools=tuple(_PHASES)):
    """Yield (log row, tool, argument) for each well-formed call to one of ``tools``."""
    for row in distinct_requests(tables):
        status, tool, argument = decode(row["body"])
        if status == "ok" and tool in tools:
            yield row, tool, argument


def names_in(tool, items):
    if tool.endswith("relations"):
        return [name for item in items for name in item[:2]]
    return [item if isinstance(item, str) else item[0] for item in items]


def create_entities(tables):
    graph = SequentialGraph.stored(tables)
    for call_rows, items in _decoded_calls(tables, "create_entities"):
        created = graph.call("create_entities", items)
        for item in [] if isinstance(created, CallFailed) else created:
            row = call_rows[items.index(item)]
            yield item[0], row["call_seq"], row["item_ord"], *item[1:], row["called_at"]


def ingest_requests(tables):
    graph = SequentialGraph.stored(tables)
    for tool in _PHASES:
        for _, items in _decoded_calls(tables, tool):
            graph.call(tool, items)
    return graph.rows()


def replayed(tables, cutoff=datetime.max):
    graph = SequentialGraph.stored(tables)
    for row, tool, argument in logged_calls(tables):
        if row["called_at"] < cutoff:
            graph.call(tool, argument)
    return graph


def replay_calls(tables):
    return replayed(tables).rows()


def graph_as_of(tables):
    return replayed(tables, datetime(2025, 3, 8)).rows()


def _count_differences(left, right):
    return [
        (*key, left[key], right[key]) for key in left | right if left[key] != right[key]
    ]


def replay_net_changes(tables):
    return _count_differences(
        SequentialGraph.stored(tables).things(), replayed(tables).things()
    )


def graph_history(tables):
    graph = SequentialGraph.stored(tables)
    versions = defaultdict(
        list, {key: [[None, None, n]] for key, n in graph.things().items()}
    )
    for row, tool, argument in logged_calls(tables):
        before = graph.things(names_in(tool, argument))
        graph.call(tool, argument)
        after = graph.things(names_in(tool, argument))
        for key in before.keys() - after.keys():
            versions[key][-1][1] = row["call_seq"]
        for key in after.keys() - before.keys():
            versions[key].append([row["call_seq"], None, after[key]])
    return [
        (*key, n, *version)
        for key in versions
        for n, version in enumerate(versions[key], 1)
    ]


def _answers(tables, read_tool):
    """Replay the log, yielding (call_seq, argument, entities, edges) per ``read_tool`` call."""
    graph = SequentialGraph.stored(tables)
    for row, tool, argument in logged_calls(tables, (*_PHASES, read_tool)):
        result = graph.call(tool, argument)
        if tool == read_tool:
            yield row["call_seq"], argument, *result


def replay_read_answers(tables):
    for call_seq, _, entities, edges in _answers(tables, "read_graph"):
        yield call_seq, len(entities), sum(len(facts) for _, _, facts in entities), len(
            edges
        )


def replay_open_answers(tables):
    for call_seq, _, entities, edges in _answers(tables, "open_nodes"):
        out_degrees = Counter(source for source, _, _ in edges)
        for name, entity_type, facts in entities:
            yield call_seq, name, entity_type, len(facts), out_degrees[name]


def replay_search_answers(tables):
    for call_seq, query, entities, _ in _answers(tables, "search_nodes"):
        yield call_seq, query, len(entities)


def retry_skipped_relations(tables):
    graph = SequentialGraph.stored(tables)
    skipped = defaultdict(list)
    withdrawn = set()
    for row, tool, argument in logged_calls(tables):
        graph.call(tool, argument)
        if tool == "delete_relations":
            withdrawn.update(argument)
        for triple in argument if tool == "create_relations" else []:
            if not graph.links(triple):
                skipped[triple].append(row["call_seq"])
                withdrawn.discard(triple)
    for triple, call_seqs in skipped.items():
        conditions = {
            "present": triple in graph.edges[triple[0]],
            "withdrawn": triple in withdrawn,
            "retry": graph.links(triple),
            "dangling": True,
        }
        yield *triple, len(call_seqs), call_seqs[-1], next(
            filter(conditions.get, conditions)
        )


def _parse_documents(tables):
    rows = sorted(tables["graph_dumps"], key=itemgetter("doc_seq"))
    return {row["doc_seq"]: parse_document(row["body"]) for row in rows}


def build_imported_graph(tables):
    graph = SequentialGraph()
    documents = list(filter(None, _parse_documents(tables).values()))
    graph.create_entities(record for entities, _ in documents for record in entities)
    graph.create_relations(record for _, relations in documents for record in relations)
    return graph


def reconcile_graph_dumps(tables):
    return _count_differences(
        SequentialGraph.stored(tables).things(), build_imported_graph(tables).things()
    )


def merge_graph_dumps(tables):
    graph = SequentialGraph.stored(tables)
    documents = list(filter(None, _parse_documents(tables).values()))
    for entities, _ in documents:
        for name, entity_type, facts in entities:
            graph.create_entities([(name, entity_type, [])])
            graph.add_observations([(name, facts)])
    graph.create_relations(record for _, relations in documents for record in relations)
    return graph.rows()


def audit_graph_dumps(tables):
    graph = SequentialGraph()
    documents = _parse_documents(tables)
    n_loaded = {
        seq: len(graph.create_entities(doc[0])) for seq, doc in documents.items() if doc
    }
    for seq, document in documents.items():
        if document is None:
            yield seq, False, None, None, None, None, None
            continue
        entities, relations = document
        n_resolved = sum(map(graph.links, relations))
        n_duplicates = n_resolved - len(graph.create_relations(relations))
        n_entities = len(entities)
        n_edges = len(relations)
        yield seq, True, n_entities, n_entities - n_loaded[
            seq
        ], n_edges, n_edges - n_resolved, n_duplicates


def entity_names(tables):
    return {row["id"]: row["name"] for row in tables["entities"]}


def links(tables, relation_type=None):
    names = entity_names(tables)
    return {
        (row["from_entity_id"], row["to_entity_id"])
        for row in tables["relations"]
        if row["from_entity_id"] in names
        and row["to_entity_id"] in names
        and relation_type in (None, row["relation_type"])
    }


def successors(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def neighbors(edges):
    return successors(edge for a, b in edges if a != b for edge in ((a, b), (b, a)))


def distances(adjacency, sources):
    hops = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in hops:
                hops[neighbor] = hops[node] + 1
                queue.append(neighbor)
    return hops


def components(nodes, edges):
    """Map each node to the (minimum node ID, size) of its connected component."""
    adjacency, membership = neighbors(edges), {}
    for node in sorted(nodes):
        if node not in membership:
            members = distances(adjacency, [node])
            membership.update(dict.fromkeys(members, (node, len(members))))
    return membership


def connected_components(tables):
    names = entity_names(tables)
    return [
        (names[node], *component)
        for node, component in components(names, links(tables)).items()
    ]


def hop_distances(tables):
    names = entity_names(tables)
    adjacency = neighbors(links(tables))
    hops = distances(
        adjacency, [node for node, name in names.items() if name == "primary_user"]
    )
    for node, n in hops.items():
        predecessor = min(
            (other for other in adjacency[node] if hops[other] == n - 1), default=None
        )
        yield names[node], n, names.get(predecessor)


def hierarchy_closure(tables):
    names = entity_names(tables)
    parents = successors(links(tables, "belongs_to"))
    for node, name in names.items():
        yield from (
            (name, names[ancestor], n)
            for ancestor, n in distances(parents, [node]).items()
            if n
        )


def delete_subtrees(tables):
    graph = SequentialGraph.stored(tables)
    names = entity_names(tables)
    roots = {
        row["name"]
        for row in tables["name_requests"]
        if row["tool"] == "delete_entities"
    }
    children = successors(
        (parent, child) for child, parent in links(tables, "belongs_to")
    )
    for node, depth in distances(
        children, [n for n in names if names[n] in roots]
    ).items():
        name = names[node]
        yield name, graph.types[name], depth, len(graph.facts[name])


def dependency_levels(tables):
    names = entity_names(tables)
    edges = links(tables, "depends_on")
    dependencies, pending, level = (
        successors(edges),
        {node for edge in edges for node in edge},
        0,
    )
    while ready := {node for node in pending if not dependencies[node] & pending}:
        yield from ((names[node], False, level) for node in ready)
        pending, level = pending - ready, level + 1
    yield from ((names[node], True, None) for node in pending)


def power_iteration(initial_scores, adjacency, iterations):
    scores = initial_scores
    for _ in range(iterations):
        contribs = Counter()
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        for node, score in scores.items():
            for neighbor in adjacency[node]:
                contribs[neighbor] += score / len(adjacency[node])
        scores = {
            n: 0.15 * base + 0.85 * (contribs[n] + dangling_mass * base)
            for n, base in initial_scores.items()
        }
    return scores


def entity_pagerank(tables):
    names = entity_names(tables)
    adjacency = successors((a, b) for a, b in links(tables) if a != b)
    scores = power_iteration({node: 1 / len(names) for node in names}, adjacency, 20)
    return [(names[node], score) for node, score in scores.items()]


def search_pagerank(tables):
    names = entity_names(tables)
    hits = SequentialGraph.stored(tables).hits("ferry")
    initial_scores = {
        node: 1 / len(hits) if name in hits else 0.0 for node, name in names.items()
    }
    scores = power_iteration(initial_scores, neighbors(links(tables)), 10)
    return [(names[node], names[node] in hits, score) for node, score in scores.items()]


def normalize_name(name):
    return "".join(tokens(name))


def merge_duplicate_entities(tables):
    names = entity_names(tables)
    name_index = {normalize_name(name): node for node, name in names.items()}
    name_matches = {
        (node, name_index[normalize_name(name)])
        for node, name in names.items()
        if normalize_name(name)
    }
    membership = components(names, name_matches | links(tables, "same_as"))

    def remap_ids(row, *keys):
        return {**row, **{key: membership.get(row[key], [None])[0] for key in keys}}

    edges = (row for row in tables["relations"] if row["relation_type"] != "same_as")
    merged = {
        "entities": [
            row for row in tables["entities"] if membership[row["id"]][0] == row["id"]
        ],
        "observations": [remap_ids(row, "entity_id") for row in tables["observations"]],
        "relations": [
            remap_ids(row, "from_entity_id", "to_entity_id") for row in edges
        ],
    }
    return SequentialGraph.stored(merged).rows()


def _within_one_edit(a, b):
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        a[prefix_len + i :] == b[prefix_len + j :] for i, j in ((1, 1), (1, 0), (0, 1))
    )


def suggest_entity_names(tables):
    stored = [
        (node, name, normalize_name(name))
        for node, name in entity_names(tables).items()
        if normalize_name(name)
    ]
    requested_names = {
        row.get(column)
        for table in ("observation_requests", "relation_requests", "name_requests")
        for row in tables[table]
        for column in ("entity_name", "from_name", "to_name", "name")
    }
    for name in requested_names - {None, *entity_names(tables).values()}:
        normalized = normalize_name(name)
        candidates = (
            (int(normalized != other), node, suggestion)
            for node, suggestion, other in stored
            if normalized
            and abs(len(normalized) - len(other)) < 2
            and _within_one_edit(normalized, other)
        )
        distance, _, suggestion = min(candidates, default=(None, None, None))
        yield name, suggestion, distance


def _compound_lexemes(text):
    terms = set()
    cleaned_text = regex.sub(IGNORED, " ", text.lower())
    for token in regex.findall("|".join(TOKEN_KINDS.values()), cleaned_text):
        host, slash, path = token.partition("/")
        if slash and regex.fullmatch(r".+\.[a-z]{2,}(:\d+)?", host):
            terms.update((host, slash + path))
        elif not regex.search("^-|[./@]", token):
            terms.update(token.split("-"))
        terms.add(token)
    filtered_terms = terms - ENGLISH_STOP_WORDS
    return {
        stem(token) if regex.fullmatch(r"[\p{L}-]+", token) else token
        for token in filtered_terms
    }


def search_compound_tokens(tables, searches="saved_searches"):
    names = entity_names(tables)
    texts = [("name", node, name, name) for node, name in names.items()] + [
        ("observation", row["id"], names[row["entity_id"]], row["content"])
        for row in tables["observations"]
        if row["entity_id"] in names
    ]
    query_terms = {
        r["query_id"]: _compound_lexemes(r["query"] or "") for r in tables[searches]
    }
    for *source, text in texts:
        text_terms = _compound_lexemes(text)
        yield from (
            (query, *source)
            for query in query_terms
            if query_terms[query] and query_terms[query] <= text_terms
        )


def search_pasted_compounds(tables):
    return search_compound_tokens(tables, "compound_searches")


def search_live_index(tables):
    for name, facts in replayed(tables).facts.items():
        for pos, text in enumerate([name, *facts]):
            for row in tables["saved_searches"]:
                if matches_fulltext(text, row["query"] or ""):
                    yield row["query_id"], name, pos, text


def export_answers_json(tables):
    graph = SequentialGraph.stored(tables)
    requested_names = [
        row["name"] for row in tables["name_requests"] if row["tool"] == "open_nodes"
    ]
    search_hits = {
        ("search_nodes", row["query_id"]): (
            [] if row["query"] is None else graph.hits(row["query"])
        )
        for row in tables["saved_searches"]
    }
    for result_key, names in {
        **search_hits,
        ("open_nodes", 0): requested_names,
    }.items():
        entities, edges = graph.open_nodes(names)
        if not entities:
            yield *result_key, "empty", "", "", "", 0
        for pos, (name, entity_type, facts) in enumerate(entities, 1):
            yield *result_key, "entity", name, entity_type, "", pos
            for fact_pos, fact in enumerate(facts, 1):
                yield *result_key, "observation", name, fact, "", fact_pos
        for pos, (source, target, relation_type) in enumerate(edges, 1):
            yield *result_key, "relation", source, relation_type, target, pos


def sync_database(tables):
    """Replay the log, tracking the ID and creation time of every record, including duplicates."""
    graph = SequentialGraph.stored(tables)
    names = entity_names(tables)
    metadata = defaultdict(list)
    for kind, table, entity_id_col, value_col in (
        ("entity", "entities", "id", "entity_type"),
        ("observation", "observations", "entity_id", "content"),
        ("relation", "relations", "from_entity_id", "relation_type"),
    ):
        for row in sorted(tables[table], key=fact_order):
            target = names.get(row["to_entity_id"]) if kind == "relation" else ""
            record_key = kind, names.get(row[entity_id_col]), row[value_col], target
            metadata[record_key].append((row["id"], row["created_at"]))
    for row, tool, argument in logged_calls(tables):
        before = graph.things(names_in(tool, argument))
        graph.call(tool, argument)
        for record_key, n_copies in (
            graph.things(names_in(tool, argument)) - before
        ).items():
            metadata[record_key] = [(None, row["called_at"])] * n_copies
    return [(*row, *metadata[row[:4]].pop(0)) for row in graph.rows()]


EXPECTED = {
    function.__name__: function
    for function in (
        audit_graph_dumps,
        connected_components,
        create_entities,
        delete_subtrees,
        dependency_levels,
        entity_pagerank,
        export_answers_json,
        graph_as_of,
        graph_history,
        hierarchy_closure,
        hop_distances,
        ingest_requests,
        merge_duplicate_entities,
        merge_graph_dumps,
        reconcile_graph_dumps,
        replay_calls,
        replay_net_changes,
        replay_open_answers,
        replay_read_answers,
        replay_search_answers,
        retry_skipped_relations,
        search_compound_tokens,
        search_live_index,
        search_pagerank,
        search_pasted_compounds,
        suggest_entity_names,
        sync_database,
    )
}
