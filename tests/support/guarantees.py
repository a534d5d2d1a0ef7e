"""Property checks that validate estimates, models and responses against exact values.

Each function in ``PROPERTY_CHECKS`` takes a dataset's tables and a job's output rows, and asserts
invariants that hold for any input. Model checks also return a quality metric, which must meet its
threshold in ``QUALITY_THRESHOLDS`` on data with a learnable signal.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from itertools import islice

from tests.support.brute_force import (
    components,
    distinct_requests,
    entity_names,
    normalize_name,
    links,
    logged_calls,
    names_in,
    neighbors,
)
from tests.support.sequential import (
    ARGUMENT_SCHEMAS,
    CallFailed,
    SequentialGraph,
    decode,
    parse_strict_json,
    tokens,
)


def _is_early(row):
    return row["created_at"] is not None and row["created_at"] < datetime(2025, 1, 1)


def _is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def approx_distinct_by_type(tables, rows):
    graph = SequentialGraph.stored(tables)
    facts = defaultdict(list)
    for name, entity_type in graph.types.items():
        facts[entity_type] += graph.facts[name]
    assert sorted(row[:2] for row in rows) == sorted(
        (t, len(f)) for t, f in facts.items() if f
    )
    for entity_type, _, n_contents, n_tokens in rows:
        assert _is_within_tolerance(n_contents, len(set(facts[entity_type])), 0.05)
        assert _is_within_tolerance(
            n_tokens, len(set(tokens(" ".join(facts[entity_type])))), 0.05
        )


def approx_size_quantiles(tables, rows):
    graph = SequentialGraph.stored(tables)
    values = defaultdict(list)
    for name, entity_type in graph.types.items():
        values[entity_type, "facts"].append(len(graph.facts[name]))
        values[entity_type, "edges"].append(
            sum(edge[:2].count(name) for edge in graph.edges[name])
        )
        for fact in graph.facts[name]:
            values[entity_type, "fact_length"].append(len(fact))
    assert sorted(row[:3] for row in rows) == sorted(
        (*k, p) for k in values for p in (50, 90, 99)
    )
    for entity_type, measure, percentile, estimate in rows:
        ranked = sorted(values[entity_type, measure])
        min_rank = bisect_left(ranked, estimate) + 1
        max_rank = bisect_right(ranked, estimate)
        tolerance = 0.01 * len(ranked) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= len(ranked) * percentile / 100
            <= max_rank + tolerance
        )


def approx_hot_names(tables, rows):
    calls = logged_calls(tables, ARGUMENT_SCHEMAS.keys() - {"search_nodes"})
    counts = Counter(name for _, tool, items in calls for name in names_in(tool, items))
    tolerance = 0.001 * counts.total()
    assert {name for name, n in counts.items() if n >= 2 * tolerance} <= dict(
        rows
    ).keys()
    assert all(
        counts[name] >= tolerance and abs(n - counts[name]) <= tolerance
        for name, n in rows
    )


def approx_reach(tables, rows):
    adjacency = neighbors(links(tables))
    results = {row[0]: row[1:] for row in rows}
    n_within_tolerance = Counter()
    for node, name in entity_names(tables).items():
        n_neighbors, *estimates = results.pop(name)
        assert n_neighbors == len(adjacency[node])
        assert estimates == (sorted(estimates) if n_neighbors else [1, 1])
        reachable = {node} | adjacency[node]
        for step, estimate in enumerate(estimates):
            reachable = reachable.union(*(adjacency[member] for member in reachable))
            n_within_tolerance[step] += _is_within_tolerance(
                estimate, len(reachable), 0.2
            )
    assert not results and all(
        n >= 0.9 * len(rows) for n in n_within_tolerance.values()
    )


def similar_entity_names(tables, rows):
    trigram_index = defaultdict(list)
    sizes = {}
    expected = {}
    for _, name in sorted(entity_names(tables).items()):
        normalized = normalize_name(name)
        trigrams = {
            normalized[start : start + 3] for start in range(len(normalized) - 2)
        }
        for other, overlap in Counter(
            o for trigram in trigrams for o in trigram_index[trigram]
        ).items():
            if (
                similarity := overlap / (sizes[other] + len(trigrams) - overlap)
            ) >= 0.8:
                expected[other, name] = similarity
        sizes[name] = len(trigrams)
        for trigram in trigrams:
            trigram_index[trigram].append(name)
    actual = {row[:2]: row[2] for row in rows}
    assert len(rows) == len(actual) >= 0.95 * len(expected)
    assert actual.items() <= expected.items()
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def entity_communities(tables, rows):
    """Validate community assignments and return their modularity."""
    ids = {name: node for node, name in entity_names(tables).items()}
    adjacency = neighbors(links(tables))
    component_by_node = components(ids.values(), links(tables))
    assert sorted(row[0] for row in rows) == sorted(ids)
    communities = defaultdict(set)
    for name, *community in rows:
        communities[tuple(community)].add(ids[name])
    total_degree = sum(map(len, adjacency.values())) or 1
    modularity = 0
    for community, members in communities.items():
        assert community == (min(members), len(members))
        assert len({component_by_node[member] for member in members}) == 1
        internal_degree = sum(len(adjacency[member] & members) for member in members)
        modularity += (
            internal_degree / total_degree
            - (sum(len(adjacency[m]) for m in members) / total_degree) ** 2
        )
    return modularity


def _accuracy_gain(training_labels, rows):
    """Return the accuracy gain of (actual, predicted, confidence) rows over the majority class."""
    label_counts = Counter(training_labels)
    if not (label_counts and rows):
        assert all(row[1:] == (None, None) for row in rows)
        return 0
    assert all(
        predicted in label_counts and 0 <= confidence <= 1
        for _, predicted, confidence in rows
    )
    [(majority_label, _)] = label_counts.most_common(1)
    return sum(
        (actual == predicted) - (actual == majority_label)
        for actual, predicted, _ in rows
    ) / len(rows)


def predict_entity_type(tables, rows):
    """Validate entity type predictions and return the gain in held-out accuracy."""
    labels = {True: {}, False: {}}
    for row in tables["entities"]:
        labels[_is_early(row)][row["name"]] = row["entity_type"].strip(" ").lower()
    assert sorted(row[:2] for row in rows) == sorted(labels[False].items())
    return _accuracy_gain(labels[True].values(), [row[1:] for row in rows])


def predict_relation_type(tables, rows):
    """Validate relation type predictions and return the gain in held-out accuracy."""
    names = entity_names(tables)
    edges = {True: [], False: []}
    for row in tables["relations"]:
        endpoints = names.get(row["from_entity_id"]), names.get(row["to_entity_id"])
        if None not in endpoints:
            edges[_is_early(row)].append((row["id"], *endpoints, row["relation_type"]))
    assert sorted(row[:4] for row in rows) == sorted(edges[False])
    return _accuracy_gain((edge[3] for edge in edges[True]), [row[3:] for row in rows])


def predict_links(tables, rows):
    """Validate predicted links and return the held-out recall gain over a popularity baseline."""
    ids = {name: node for node, name in entity_names(tables).items()}
    train_graph = dict(
        neighbors(
            links({**tables, "relations": filter(_is_early, tables["relations"])})
        )
    )
    predictions = defaultdict(dict)
    for name, rank, other, score in sorted(rows):
        node, node_scores = ids[name], predictions[ids[name]]
        assert rank == len(node_scores) + 1 <= 10 and score <= min(
            node_scores.values(), default=score
        )
        assert ids[other] in train_graph and ids[other] not in {
            node,
            *train_graph[node],
            *node_scores,
        }
        node_scores[ids[other]] = score
    nodes_by_degree = sorted(
        train_graph, key=lambda node: (-len(train_graph[node]), node)
    )
    gains = []
    for node, neighbor_ids in neighbors(links(tables)).items():
        if node in train_graph:
            candidates = (
                other
                for other in nodes_by_degree
                if other != node and other not in train_graph[node]
            )
            baseline = set(islice(candidates, 10))
            held_out = (
                other
                for other in neighbor_ids - train_graph[node]
                if other in train_graph
            )
            gains += [
                (other in predictions[node]) - (other in baseline) for other in held_out
            ]
    return sum(gains) / max(1, len(gains))


def cluster_entities(tables, rows):
    """Validate topic assignments and return their cohesion relative to a single-topic baseline."""
    stop_words = {row["word"] for row in tables["stop_words"]}
    term_freqs = {
        name: words
        for name, facts in SequentialGraph.stored(tables).facts.items()
        if (words := Counter(w for w in tokens(" ".join(facts)) if w not in stop_words))
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (n, w.total()) for n, w in term_freqs.items()
    )
    doc_freqs = Counter(word for words in term_freqs.values() for word in words)
    topic_sums = defaultdict(Counter)
    for name, _, topic in rows:
        assert 0 <= topic < 16
        weights = {
            w: n * math.log1p(len(term_freqs) / doc_freqs[w])
            for w, n in term_freqs[name].items()
        }
        norm = math.hypot(*weights.values())
        topic_sums[topic].update(
            {word: weight / norm for word, weight in weights.items()}
        )
    baseline = math.hypot(*sum(topic_sums.values(), Counter()).values())
    return sum(math.hypot(*total.values()) for total in topic_sums.values()) / (
        baseline or 1
    )


def _records_to_dicts(records, *fields):
    return [dict(zip(fields, record)) for record in records]


def _serialize_response(tool, result):
    entity_fields = ("name", "entityType", "observations")
    edge_fields = ("from", "to", "relationType")
    fields_by_tool = {
        "create_entities": entity_fields,
        "create_relations": edge_fields,
        "add_observations": ("entityName", "addedObservations"),
    }
    if tool.startswith("delete_"):
        return f"{tool.removeprefix('delete_').title()} deleted successfully"
    if tool in fields_by_tool:
        payload = _records_to_dicts(result, *fields_by_tool[tool])
    else:
        payload = {
            "entities": _records_to_dicts(result[0], *entity_fields),
            "relations": _records_to_dicts(result[1], *edge_fields),
        }
    return json.dumps(payload, indent=2, ensure_ascii=False)


def render_call_responses(tables, rows):
    parts = defaultdict(list)
    graph = SequentialGraph.stored(tables)
    for call_seq, _, text in sorted(rows):
        parts[call_seq].append(text)
    for row in distinct_requests(tables):
        response = json.loads("".join(parts.pop(row["call_seq"])))
        request = parse_strict_json(row["body"])
        request_id = request.get("id") if isinstance(request, dict) else None
        status, tool, argument = decode(row["body"])
        result = graph.call(tool, argument) if status == "ok" else None
        if isinstance(result, CallFailed):
            message = f"Entity with name {result} not found"
            assert response["error"] == {"code": -32603, "message": message}
        elif status == "ok":
            content = [{"type": "text", "text": _serialize_response(tool, result)}]
            assert response["result"] == {"content": content}
        elif status == "handshake":
            expected_key = {"initialize": "serverInfo", "tools/list": "tools"}[
                request["method"]
            ]
            assert expected_key in response["result"]
        else:
            assert response["error"]["code"] == (
                -32601 if status == "unknown_method" else -32603
            )
        is_internal_error = response.get("error", {}).get("code") == -32603
        assert response.get("id") == (
            request_id or None if is_internal_error else request_id
        )
        assert response["jsonrpc"] == "2.0"
    assert not parts


PROPERTY_CHECKS = {
    function.__name__: function
    for function in (
        approx_distinct_by_type,
        approx_hot_names,
        approx_reach,
        approx_size_quantiles,
        cluster_entities,
        entity_communities,
        predict_entity_type,
        predict_links,
        predict_relation_type,
        render_call_responses,
        similar_entity_names,
    )
}

QUALITY_THRESHOLDS = {
    "cluster_entities": 1.4,
    "entity_communities": 0.45,
    "predict_entity_type": 0.2,
    "predict_links": 0.05,
    "predict_relation_type": 0.2,
}
