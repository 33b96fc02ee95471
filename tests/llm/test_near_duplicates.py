import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tillmark.llm.components import connected_components
from tillmark.llm.minhash import MinHashConfig
from tillmark.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillmark.operators.frames import create_local_dataframe


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_connected_components_map_path_and_star_graphs_to_min_node(spark):
    rng = random.Random(1)
    path = rng.sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    edges_df = create_local_dataframe(spark, [*edges, (None, 1)], "a long, b long")
    expected = {
        **dict.fromkeys(range(1, 24), 0),
        81: 80,
        **dict.fromkeys([*range(1001, 4000), 5000], 1000),
    }
    assert sorted(connected_components(edges_df).collect()) == list(expected.items())


def test_minhash_signatures_estimate_jaccard_similarity():
    rng = random.Random(2)
    minhash, errors = MinHashConfig(), []
    for num_replacements in range(40):
        original = generate_text(rng, 300)
        edited = replace_random_words(rng, original, num_replacements)
        original_signature, edited_signature = minhash.unpack(
            minhash.sketch(pa.array([original, edited]))[1]
        )
        jaccard = len(shingles(original) & shingles(edited)) / len(
            shingles(original) | shingles(edited)
        )
        errors.append((original_signature == edited_signature).mean() - jaccard)
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < 0.045


def test_groups_match_brute_force_pairwise_comparison(spark, configure):
    """Cover LSH buckets that hub comparisons alone can't resolve: clusters with outliers, a chain and boilerplate."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(3)
    original = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    borderline_words = generate_text(rng, 104).split()
    texts = [replace_random_words(rng, original, rng.randint(1, 4)) for _ in range(250)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(14, 40))}" for _ in range(80)
    ]
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:79]),
        " ".join(borderline_words[26:]),
        generate_text(rng, 100),
    ]
    for _ in range(12):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [texts[0]] * 100 + [
        texts[-1].upper().replace(" ", "\t\n"),
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=5000
    )
    assert sorted(groups_df.collect()) == [
        (i, len(shingle_set), roots[i], roots[i] == i)
        for i, shingle_set in enumerate(shingle_sets)
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(4)
    text = generate_text(rng, 50)
    long_text = generate_text(rng, 90_000)
    duplicates = [(1, text), (1, text), (None, text)]
    return [
        *duplicates,
        (2, None),
        (3, " "),
        (3, " "),
        (4, long_text),
        (5, f"{long_text} x"),
        (None, "alone"),
    ]


def test_labels_every_edge_case_row(spark, odd_rows):
    actual = (
        find_near_duplicate_groups(with_conflicting_columns(documents(spark, odd_rows)))
        .drop("n_shingles")
        .collect()
    )
    expected = [
        (1, 1, True),
        (1, 1, True),
        (None, 1, False),
        (2, 2, True),
        (3, 3, True),
        (3, 3, True),
        (4, 4, True),
    ]
    assert Counter(map(tuple, actual)) == Counter(
        [*expected, (5, 4, False), (None, None, True)]
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, odd_rows):
    docs = with_conflicting_columns(documents(spark, odd_rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        odd_rows[index] for index in (0, 3, 4, 6, 8)
    )
