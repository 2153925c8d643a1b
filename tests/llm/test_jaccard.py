from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from hitmill.llm import jaccard
from hitmill.llm.arrays import offsets
from hitmill.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from hitmill.llm.queries import near_duplicates
from hitmill.llm.queries_sql import SHINGLE_COMPONENTS
from hitmill.llm.signature_tree import SignatureTree
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    corpus,
    mutate_text,
    generate_words,
    with_doc_ids,
    generate_text,
    query_corpus,
)
from tests.support import sort_rows, rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if x and (overlap := len(x & y)) >= threshold * (len(x) + len(y) - overlap)
    ]


def reference_classes(documents: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, config.words) for _, text in documents]
    component_labels = list(range(len(shingle_sets)))
    for a, b in links(shingle_sets, config.ratio):
        component_labels = [
            component_labels[a] if label == component_labels[b] else label
            for label in component_labels
        ]
    members = [
        (label, doc_id)
        for label, (doc_id, _) in zip(component_labels, documents)
        if doc_id is not None
    ]
    return sort_rows(
        (
            doc_id,
            len(shingle_set),
            min(
                (
                    member_id
                    for member_label, member_id in members
                    if member_label == label
                ),
                default=None,
            ),
        )
        for (doc_id, _), shingle_set, label in zip(
            documents, shingle_sets, component_labels
        )
    )


def build_signature_tree(sets: list[set], threshold: Fraction) -> SignatureTree:
    sizes = np.array([len(members) for members in sets])
    return SignatureTree(
        np.concatenate([sorted(members) for members in sets]),
        offsets(sizes),
        sizes,
        threshold,
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a large near-threshold cluster, a transitive chain, duplicates, and texts dominated by a shared passage."""
    base = generate_text(120, "base")
    passage = generate_text(60, "passage")
    chain_words = generate_words(300, "chain")
    return with_doc_ids(
        [
            *(mutate_text(base, i % 6, i) for i in range(1, 150)),
            *(" ".join(chain_words[i : i + 100]) for i in range(200, 0, -6)),
            *(f"{passage} {generate_text(i % 14 + 1, i)}" for i in range(60)),
        ]
    )


@pytest.mark.parametrize("seed", range(8))
def test_signature_tree_finds_exactly_the_similar_pairs(seed):
    rng = random.Random(seed)
    bases = [
        rng.sample(range(10**6), rng.randrange(1, 40)) for _ in range(1 + 6 * seed)
    ]
    sets = [
        {*base[:1], *(token for token in base if rng.random() < 0.9)}
        for base in rng.choices(bases, k=150)
    ]
    assert sorted(build_signature_tree(sets, Fraction(4, 5)).pairs()) == links(
        sets, Fraction(4, 5)
    )


def test_signature_tree_prunes_dissimilar_sets_and_merged_nodes():
    dissimilar_sets = [
        {*range(30), *range(100 * i, 100 * i + 30)} for i in range(1, 300)
    ]
    assert (
        list(
            build_signature_tree(dissimilar_sets, Fraction(4, 5)).candidates(
                np.arange(299)
            )
        )
        == []
    )
    near_duplicate_tree = build_signature_tree(
        [{*range(50), -i} for i in range(1, 300)], Fraction(4, 5)
    )
    assert (
        list(near_duplicate_tree.candidates(near_duplicate_tree.merge(np.arange(299))))
        == []
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [
        " ".join(words),
        " ".join(words[:20]),
        " ".join(words[4:]),
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "a b c",
    ]
    documents = with_doc_ids(texts) + EDGE_CASE_ROWS
    config = SimilarityConfig(4, 0.85)
    result = rows(cluster_near_duplicates(corpus(spark, documents), config))
    assert result == reference_classes(documents, config)
    assert {
        (1, 17, 0),
        (2, 16, 2),
        (9004, 1, 3),
        (5, 1, 5),
        (7, 1, 6),
        (8, 1, 8),
        (9002, 0, 9002),
    } <= set(result)


def test_splitting_blocks_into_many_tiles_preserves_clusters(spark):
    documents = make_near_duplicate_corpus()
    config = SimilarityConfig(tile_shingles=2000)
    assert rows(
        cluster_near_duplicates(corpus(spark, documents), config)
    ) == reference_classes(documents, config)


def test_large_star_cluster_has_bounded_cell_size_and_row_replication(
    spark, monkeypatch
):
    original = generate_text(150, "original")
    cell_sizes = []
    join_cells = jaccard._join_cells

    def join_cells_spy(cells, *args, **kwargs):
        cell_sizes.extend(
            size for (size,) in rows(cells.groupBy("cell").count(), "count")
        )
        return join_cells(cells, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_join_cells", join_cells_spy)
    # Each mutated copy is a near-duplicate of the original, but rarely of another mutated copy.
    texts = [*(mutate_text(original, 2, i) for i in range(3000)), *[original] * 3000]
    clusters_df = cluster_near_duplicates(
        corpus(spark, with_doc_ids(texts)),
        SimilarityConfig(4, 0.85, tile_shingles=20_000),
    )
    assert rows(clusters_df, "component_id") == [(0,)] * 6000
    assert max(cell_sizes) < 150 and sum(cell_sizes) < 3 * 3000


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(make_near_duplicate_corpus())
    }
    ids = list(first_id_by_text.values())
    expected = links([shingles(text, 5) for text in first_id_by_text], Fraction(4, 5))
    pairs_df = find_similar_pairs(
        corpus(spark, make_near_duplicate_corpus()),
        SimilarityConfig(tile_shingles=5000),
    )
    assert rows(pairs_df) == sort_rows(
        tuple(sorted((ids[a], ids[b]))) for a, b in expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base = generate_text(200, "base")
    docs_df = corpus(
        spark, [(3, base), (2, mutate_text(base, 1, 0)), (None, base), *EDGE_CASE_ROWS]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {(2, mutate_text(base, 1, 0)), *EDGE_CASE_ROWS}
    )


def test_empty_corpus(spark):
    assert rows(cluster_near_duplicates(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert rows(near_duplicates(spark, sample_dir)) == query_corpus(
        SHINGLE_COMPONENTS, sample_dir
    )
