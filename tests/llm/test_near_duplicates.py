"""Test near-duplicate clustering against exact pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pith.llm.minhash import MinHash
from pith.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from pith.llm.star_components import star_components
from tests import brute_force
from tests.helpers import HIGHEST_ID, LOWEST_ID, multiset, frame, path, rows
from tests.llm.helpers import (
    documents,
    replace_random_words,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
    random_words,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_clusters(docs, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in docs]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    roots = brute_force.components(edges, dict(shingle_sets))
    return multiset(
        *(
            (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
            for doc_id, shingle_set in shingle_sets
        )
    )


@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=20), min_size=1),
    st.integers(1, 5),
)
def test_sketch_counts_and_digests_match_exact_shingle_sets(texts, width):
    sketches = MinHash(width, n_bands=2).sketch(pa.array(texts)).to_pylist()
    shingle_sets = [frozenset(shingles(text, width)) for text in texts]
    assert [sketch["n_shingles"] for sketch in sketches] == list(map(len, shingle_sets))
    digests = [(sketch["set_high"], sketch["set_low"]) for sketch in sketches]
    assert (
        len(set(digests))
        == len(set(shingle_sets))
        == len(set(zip(digests, shingle_sets)))
    )


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [
        " ".join(random_words(seed, 100)[start : start + 90])
        for seed in range(200)
        for start in (0, 10)
    ]
    signatures = (
        MinHash(shingle_words=1)
        .evidence(pa.array(texts))
        .field("signature")
        .to_pylist()
    )
    min_hashes = np.array(
        [np.frombuffer(signature, np.uint32) for signature in signatures]
    )
    agreement = (min_hashes[::2] == min_hashes[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 160) ** 0.5, rel=0.2)


def test_clustering_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    words = random_words("line", 400)
    long_text = random_text("long", 400_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "Word",
        "word ",
        "É",
        "é",
        "a b",
        "A\tB",
        "a b a b",
        long_text,
    ]
    texts += [long_text + " more", long_text[: len(long_text) // 2]]
    texts += [" ".join(words[start : start + 101]) for start in range(0, 50, 10)]
    texts += [
        " ".join(words[200:211]),
        " ".join(words[200:209]),
        " ".join(words[300:400]),
        " ".join(words[300:380]),
    ]
    docs = [*enumerate(texts), (LOWEST_ID, "a  b"), (HIGHEST_ID, "WORD"), (8, "a b")]
    clusters_df = cluster_near_duplicates(
        with_clashing_columns(documents(spark, docs)), MinHash(shingle_words=2)
    )
    assert rows(clusters_df) == expected_clusters(docs, 2)


def test_clusters_spanning_many_blocks_match_reference(spark, tiny_limits):
    base_texts = [random_text("family", 150)] * 80 + [random_text("other", 150)] * 15
    texts = [
        replace_random_words(base, seed, seed % 12)
        for seed, base in enumerate(base_texts)
    ]
    texts += [
        replace_random_words(text, seed, 1)
        for seed, text in enumerate(texts[::3], 1000)
    ] + 60 * texts[:1]
    random.Random(1).shuffle(texts)
    docs = list(enumerate(texts))
    assert rows(
        cluster_near_duplicates(documents(spark, docs), block_documents=4)
    ) == expected_clusters(docs, 5)


def test_keeps_one_row_per_cluster(spark):
    a = random_text("a")
    b = random_text("b")
    c = random_text("c")
    docs = [
        (1, a),
        (1, a),
        (2, a + " x"),
        (3, b),
        (3, c),
        (4, c),
        (None, a),
        (5, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, docs)))
    expected = multiset((1, a), (3, min(b, c)), (None, a), (5, None), (6, None))
    assert rows(deduped_df.select("doc_id", "text")) == expected
    assert preserves_clashing_columns(deduped_df)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_star_components_splits_hub_with_higher_and_lower_id_neighbours(
    spark, tiny_limits
):
    components = star_components(spark.range(200).selectExpr("id AS a", "100L AS b"))
    assert rows(components.frame) == multiset(*((node, 0) for node in range(1, 200)))


def test_star_components_converges_on_path_with_random_ids(spark):
    edges = path(random.Random(0).sample(range(-20, 20), 40)) + [
        (99, n) for n in range(50, 70)
    ]
    edges_df = frame(spark, [*edges, *edges[:5], (7, 7), (None, 3)], "a long, b long")
    expected = {
        node: root
        for node, root in brute_force.components(edges).items()
        if node != root
    }
    assert rows(star_components(edges_df).frame) == multiset(*expected.items())
