"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit

from staymart.llm import queries, sql
from staymart.llm.jaccard import drop_near_duplicates, jaccard_groups
from staymart.llm.jaccard_cells import tiles
from staymart.llm.jaccard_tile import BlockIndex, TokenSets, Threshold, iter_matches
from staymart.llm.shingles import shingle_hashes
from tests.compare import (
    assert_same_rows,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def make_shingles(text: str | None, width: int) -> list[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return [tuple(words[start : start + width]) for start in starts]


def meets_jaccard_threshold(left: set, right: set, similarity: float) -> bool:
    return bool(left) and len(left & right) >= Fraction(str(similarity)) * len(
        left | right
    )


def compute_expected_components(
    rows: list[tuple], width: int, similarity: float
) -> list[tuple]:
    shingle_sets = [set(make_shingles(row[1], width)) for row in rows]
    components = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], similarity):
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[n][0] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_sets[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    ]


@given(
    st.lists(st.text("aAbé \n\x1c", max_size=40), min_size=1, max_size=5),
    st.integers(1, 4),
)
@settings(deadline=None)
def test_hashes_map_one_to_one_to_shingles(texts, width):
    hashes, offsets = shingle_hashes(pa.array(texts), width)
    expected = [make_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [*map(len, expected)]
    all_shingles = sum(expected, [])
    assert len({*zip(all_shingles, hashes)}) == len({*all_shingles}) == len({*hashes})


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_tile_pairs_match_brute_force(similarity):
    for seed in range(8):
        rng = random.Random(seed)
        base_sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(4)]
        token_sets = [
            rng.choice(base_sets) ^ set(rng.sample(range(60), rng.randrange(4)))
            | {60}
            | {-3 * n - offset for offset in range(1, rng.randrange(4))}
            for n in range(300 if seed == 0 else 50)
        ]
        token_sets.sort(key=len)
        shared_tokens = [
            sorted(token for token in tokens if token >= 0) for tokens in token_sets
        ]
        tile = TokenSets(
            pa.table({"size": [*map(len, token_sets)], "tokens": shared_tokens})
        )
        row_indices = range(len(token_sets))
        matches = iter_matches(
            tile,
            np.array(row_indices),
            [np.array(row_indices)],
            Threshold.of(similarity),
        )
        pairs = itertools.combinations(row_indices, 2)
        expected = [
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(token_sets[a], token_sets[b], similarity)
        ]
        assert sorted((a, b) for b, neighbors in matches for a in neighbors) == expected


def test_positional_filter_prunes_blocks_that_cannot_match():
    early_overlap = [*range(10, 30)]
    late_overlap = [0, 1, 10, *range(40, 57)]
    token_sets = TokenSets(
        pa.table(
            {
                "size": [20, 20, 24],
                "tokens": [early_overlap, late_overlap, [*range(10, 34)]],
            }
        )
    )
    index = BlockIndex(token_sets, np.array([0, 1]), Threshold.of(0.8))
    assert index.candidates(np.array([0])).tolist() == [0, 1]
    assert index.candidates(np.array([2])).tolist() == [0]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge-case rows plus documents that exercise the similarity join.

    Covers a large near-duplicate cluster, a chain of transitive matches, documents that share
    a passage, and shingle sets at the similarity threshold.
    """
    words = generate_text(1, 400).split()
    passage = generate_text(2, 60)
    texts = [
        *(replace_random_words(generate_text(3), n % 4, seed=n) for n in range(90)),
        *(" ".join(words[start : start + 100]) for start in range(0, 200, 6)),
        *(f"{passage} {generate_text(10 + n, n)}" for n in range(30)),
        *(f"{generate_text(4, 30)} serial {n} of {n} and {n}" for n in range(6)),
        *(" ".join(words[300 : 300 + count]) for count in (19, 20, 23, 24)),
        *(
            generate_text(4, 30) + " serial",
            generate_text(5),
            generate_text(5).upper().replace("É", "é"),
        ),
        *("one", "two words"),
    ]
    return [
        *make_edge_case_rows(),
        *((1000 - n, text) for n, text in enumerate(texts)),
        (None, generate_text(5)),
    ]


@pytest.mark.parametrize("width, similarity, large", [(4, 0.85, False), (5, 0.8, True)])
def test_components_and_link_counts_match_brute_force(
    spark, request, rows, width, similarity, large
):
    if large:
        request.getfixturevalue("as_if_large")
    options = {"cell_load": 3_000} if large else {}
    groups_df = jaccard_groups(
        create_documents_df(spark, rows).repartition(5), width, similarity, **options
    )
    assert_same_rows(
        groups_df.select(RESULT_COLUMNS),
        compute_expected_components(rows, width, similarity),
    )


def test_components_are_unchanged_without_link_counting(spark, rows):
    groups_df = jaccard_groups(
        create_documents_df(spark, rows), count_links=False, cell_load=3_000
    )
    assert_same_rows(
        groups_df.select(RESULT_COLUMNS[:3]),
        [row[:3] for row in compute_expected_components(rows, 5, 0.8)],
    )


def test_dense_near_duplicate_cluster_produces_few_tile_rows(spark, monkeypatch):
    tile_row_counts = []

    def tiles_spy(*args):
        tiles_df = tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr("staymart.llm.jaccard.tiles", tiles_spy)
    text = generate_text(1, 400)
    docs_df = create_documents_df(
        spark, [replace_random_words(text, 3, seed) for seed in range(1_500)]
    )
    groups_df = (
        jaccard_groups(docs_df, cell_load=20_000)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert (
        collect_sorted_rows(groups_df) == [(0, 1_499, 1_500)]
        and tile_row_counts[0] < 1_500
    )


def test_many_duplicates_with_unique_suffixes_form_one_component(spark):
    text = concat(lit(generate_text(1, 40) + " serial"), "id")
    docs_df = spark.range(5, 50_005).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    groups_df = jaccard_groups(docs_df).groupBy("component_id", "n_links").count()
    assert collect_sorted_rows(groups_df) == [(5, 49_999, 50_000)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (None, generate_text(1)),
        (7, generate_text(1)),
        *[(3, replace_random_words(generate_text(1), 1, 0))] * 2,
        (4, ""),
        (5, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*rows, (6, None), (None, generate_text(2))])
    )
    expected_df = with_conflicting_columns(
        create_documents_df(spark, [*rows[3:], (6, None), (None, generate_text(2))])
    )
    assert_same_table(drop_near_duplicates(docs_df), expected_df)


def test_near_duplicate_groups_query_matches_reference_sql(spark, small_dir):
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert_same_table(groups_df, run_sql(sql.NEAR_DUPLICATE_GROUPS, small_dir))
