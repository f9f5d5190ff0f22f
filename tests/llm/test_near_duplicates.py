import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa

from larkspur.llm import queries
from larkspur.llm.components import connected_components
from larkspur.llm.minhash import MinHashConfig
from larkspur.llm.near_duplicates import TaskSizes, find_near_duplicate_groups
from larkspur.plans.bounded import inline_table
from larkspur.session import configured
from tests.llm.by_hand import near_copy_groups, smallest_reachable
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"n{i}" for i in range(start, stop))


def test_groups_match_reference_on_borderline_and_edge_cases_with_small_tiles(spark):
    texts = [edited(generate_text(1), seed, seed % 6) for seed in range(90)]
    texts += [numbered_words(6 * step, 6 * step + 100) for step in range(25)]
    texts += [f"{generate_text(2)} {generate_text(seed, 20)}" for seed in range(10, 40)]
    texts += [
        generate_text(3),
        generate_text(3).upper(),
        generate_text(3).replace(" ", "\n\t"),
        "École",
        "école",
        "two words",
        "TWO  words",
    ]
    # One pair shares exactly 85 of 100 shingles (the Jaccard threshold); the other shares 84.
    texts += [
        numbered_words(*bounds)
        for bounds in ((1000, 1102), (1000, 1087), (2000, 2102), (2000, 2086))
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (2000, EDGE_CASE_ROWS[7][1]),
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, rows), MinHashConfig(3, 85), sizes=TaskSizes(8, 1000)
    )
    assert_rows(result_df.drop("text_hash"), near_copy_groups(rows, 3, 85))


def test_posterior_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    config, n = MinHashConfig(1, 80), 1000
    texts = [
        numbered_words(200 * i, 200 * i + size)
        for size in (100, 80, 45)
        for i in range(n)
    ]
    _, _, signatures = config.sketch(pa.array(texts))
    base_indices = np.arange(n)
    match_rates = (signatures[base_indices] == signatures[base_indices + n]).mean(
        axis=1
    )
    assert (
        abs(match_rates.mean() - 0.8) < 0.005
        and match_rates.std() < 1.1 * (0.8 * 0.2 / config.n_hashes) ** 0.5
    )
    assert len(config.survivors(signatures, base_indices, base_indices + n)[0]) == n
    assert len(config.survivors(signatures, base_indices, base_indices + 2 * n)[0]) == 0


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *pairwise(nodes[:40]),
        *((nodes[50], node) for node in nodes[50:]),
        (nodes[45], nodes[46]),
    ]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = connected_components(inline_table(spark, edges, "a long, b long"))
    assert_rows(
        result_df,
        [
            (node, root)
            for node, root in smallest_reachable(adjacency).items()
            if node != root
        ],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference(spark, small_data):
    rows = read_table_rows(small_data, "documents", "doc_id", "text")
    assert_rows(queries.near_copies(spark, small_data), near_copy_groups(rows, 3, 85))
