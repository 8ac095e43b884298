import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hopboard.llm import near_duplicates
from hopboard.llm.darts import (
    Shingles,
    jaccard_similarity_matrix,
    paired_jaccard_similarities,
    compute_minhash_signatures,
)
from hopboard.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.expected import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    plain_words,
    random_text,
)


def shingle_weights(text):
    words = plain_words(text) or (text or "").split()
    counts = Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def weighted_jaccard(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection and intersection / (a.total() + b.total() - intersection)


def brute_force_classes(rows):
    weights, clusters = {doc_id: shingle_weights(text) for doc_id, text in rows}, {
        doc_id: {doc_id} for doc_id, _ in rows
    }
    for a, b in combinations(weights, 2):
        if (
            clusters[a] is not clusters[b]
            and weighted_jaccard(weights[a], weights[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    )


def test_minhash_collision_rate_approximates_weighted_jaccard():
    base = random_text(1, 300)
    line = random_text(2, 8) + " "
    texts = [
        base,
        replace_words(base, range(0, 300, 50), "a"),
        base[:400],
        line * 2,
        line * 30,
        "one two",
        "ONE, two",
        "x",
    ]
    shingles = Shingles.of(pa.array(texts))
    signatures = compute_minhash_signatures(shingles, 4000)
    matrix = jaccard_similarity_matrix(shingles)
    for a, b in combinations(range(len(texts)), 2):
        exact = weighted_jaccard(shingle_weights(texts[a]), shingle_weights(texts[b]))
        paired = paired_jaccard_similarities(
            *(Shingles.of(pa.array([texts[n]])) for n in (a, b))
        )
        assert [matrix[a, b], *paired] == pytest.approx([exact, exact])
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(exact, abs=0.03)
    assert np.array_equal(
        compute_minhash_signatures(Shingles.of(pa.array(texts[2:3])), 4000)[0],
        signatures[2],
    )


def test_clusters_match_brute_force_for_large_groups_chains_ties_and_shared_passages(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    rng = random.Random(3)
    base = random_text("base", 150)
    passage = random_text("passage", 80)
    chain_words = random_text("chain", 500).split()
    texts = [base] * 20 + [
        replace_words(base, rng.sample(range(150), rng.randrange(1, 6)), f"e{n}")
        for n in range(120)
    ]
    texts += [
        replace_words(base, rng.sample(range(5, 150, 12), 5), "shared")
        for _ in range(60)
    ]
    texts += [f"{passage} {random_text(n, rng.randrange(8, 40))}" for n in range(60)]
    texts += [" ".join(chain_words[n : n + 94]) for n in range(0, 300, 10)]
    assert (
        weighted_jaccard(shingle_weights(texts[-1]), shingle_weights(texts[-2])) == 0.8
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert sorted(
        collect_rows(
            find_near_duplicates(make_documents_df(spark, rows)).drop("digest")
        )
    ) == brute_force_classes(rows)


def test_finds_all_duplicates_when_texts_share_one_lsh_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(
        near_duplicates,
        "gram_hashes",
        lambda signatures, width: np.zeros_like(signatures),
    )
    rows = [
        (
            n,
            replace_words(
                random_text(n % 8, 250),
                {n, 99 - n} if n < 24 else range(0, 100, 9),
                f"e{n}",
            ),
        )
        for n in range(30)
    ]
    expected = brute_force_classes(rows)
    assert (
        sorted(
            collect_rows(
                find_near_duplicates(make_documents_df(spark, rows)).drop("digest")
            )
        )
        == expected
    )
    assert len({row[1] for row in expected if row[2] > 1}) > 1


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    rows = edge_case_rows()
    long_duplicate = (9100, replace_words(rows[5][1], {5, 29_000}, "e"))
    null_id_duplicate = (None, random_text("twice", 70))
    docs = make_documents_df(
        spark, [*rows, long_duplicate, null_id_duplicate, (9200, "?")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(collect_rows(deduplicated, "doc_id", "text")) == Counter(
        {*rows, (9200, "?")} - {(9001, ""), (9002, " \t\n")}
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
