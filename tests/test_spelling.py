import random
from itertools import product

from factweave.operators.spelling import similar_entity_names, suggest_entity_names
from tests.support import brute_force, guarantees
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.graphs import names, build_snapshot


def stored(spark, entity_names):
    rows = [
        {"id": entity_id, "name": name}
        for entity_id, name in enumerate(entity_names, 1)
    ]
    return build_snapshot(spark, dict.fromkeys(entity_names, ("t", []))), {
        "entities": rows
    }


def test_suggestions_match_brute_force_for_short_and_long_names(spark):
    spellings = [
        "".join(chars) for length in range(6) for chars in product("a𝐛-", repeat=length)
    ]
    spellings += ["long name " * 9 + suffix for suffix in ("", "x", "xy")]
    snapshot, tables = stored(spark, [*spellings[-40:0:-23], "Long Name " * 9])
    tables |= dict.fromkeys(("observation_requests", "relation_requests"), [])
    tables["name_requests"] = [{"name": name} for name in spellings]
    unknown_names_df = names(
        spark, *set(spellings) - {row["name"] for row in tables["entities"]}
    )
    suggestions = collect_rows(suggest_entity_names(snapshot, unknown_names_df))
    assert_same_rows(suggestions, brute_force.suggest_entity_names(tables))


def test_similar_names_are_found_when_shared_prefix_skews_buckets(spark, monkeypatch):
    monkeypatch.setattr("factweave.operators.spelling.BUCKET_SLICE", 8)
    rng = random.Random(0)
    words = ["".join(rng.choices("bcdfghklmnprstvz", k=9)) for _ in range(400)]
    entity_names = [
        f"Quarterly Planning Workshop {word}{suffix}"
        for word in words
        for suffix in ("", "s")
    ]
    snapshot, tables = stored(spark, entity_names)
    pairs = collect_rows(similar_entity_names(snapshot.entities))
    assert len(pairs) >= len(words)
    guarantees.similar_entity_names(tables, pairs)
