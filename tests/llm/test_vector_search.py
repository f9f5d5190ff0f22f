import math

import numpy as np

from larkspur.llm import queries
from larkspur.llm.vector_search import BoxTree, quantize, top_inner_products
from larkspur.plans.bounded import inline_table
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import assert_rows


def make_vectors_df(spark, rows: list[tuple]):
    return with_conflicting_columns(
        inline_table(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(
    query_rows: list[tuple], rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in rows
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return results


def test_top_k_across_shards_and_blocks_with_ties_and_duplicates(spark):
    points = np.random.default_rng(0).integers(-3, 4, (900, 3))
    points[::3] = [3, 0, -3]
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::2]),
        make_vectors_df(spark, rows),
        4,
        shard_values=4800,
    )
    assert_rows(result_df, brute_force_top_k(rows[::2], rows, 4))


def test_bounding_boxes_and_score_thresholds_prune_most_leaves():
    rng = np.random.default_rng(0)
    points, query_vectors = (
        rng.integers(-1000, 1000, (n, 3)).astype(float) for n in (8192, 50)
    )
    tree = BoxTree(np.arange(8192), points, leaf_rows=32)
    sentinel_ids = np.full(50, -1)
    _, _, scores = tree.search(sentinel_ids, query_vectors, np.zeros(50, int), 5)
    assert (scores.reshape(50, 5) == -np.sort(-query_vectors @ points.T)[:, :5]).all()
    n_scanned = tree.leaves_scanned
    assert n_scanned < 0.05 * 50 * tree.n_leaves
    assert (
        not len(tree.search(sentinel_ids, query_vectors, np.full(50, 10**7), 5)[0])
        and tree.leaves_scanned == n_scanned
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, []),
        (4, [-1]),
        (4, [-1]),
        (5, [1, 2, 3]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (6, None), (7, [1, None]), (None, [1, 1])]
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, 9),
        brute_force_top_k(valid_rows, valid_rows, 9),
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual = (
        inline_table(spark, rows, "v array<float>").select(quantize("v", 256)).collect()
    )
    assert [row[0] for row in actual] == [[128, -1], [], None, None, None, None]


def test_empty_vectors_or_queries(spark):
    empty_df = make_vectors_df(spark, [])
    non_empty_df = make_vectors_df(spark, [(1, [1])])
    assert (
        top_inner_products(empty_df, non_empty_df, 5).isEmpty()
        and top_inner_products(non_empty_df, empty_df, 5).isEmpty()
    )


def test_nearest_embeddings_query_matches_brute_force(spark, small_data):
    embeddings = read_table_rows(small_data, "embeddings", "vec_id", "embedding")
    rows = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in embeddings
        if v is not None and None not in v
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert_rows(
        queries.nearest_embeddings(spark, small_data),
        brute_force_top_k(query_rows, rows, 5),
    )
