import cProfile
import pstats
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from hopboard.llm.chaining import (
    ANCHOR_WORDS,
    GAP_COST,
    Match,
    build_chains,
    edit_distance_matrix,
    find_shared_passages,
)
from hopboard.llm.passages import (
    _pieces,
    _build_seed_index,
    find_repeated_passages,
    remove_passages,
)
from hopboard.llm.seeds import find_recurring_seeds
from hopboard.storage import materialize
from tests.disk import list_shuffle_files
from tests.expected import collect_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    edge_case_rows,
    plain_words,
    random_text,
)


def chain_score(chain):
    gaps = [
        gap
        for a, b in zip(chain, chain[1:])
        for gap in (b.start - a.end, b.source_start - a.source_end)
    ]
    collinear = all(gap > -ANCHOR_WORDS for gap in gaps)
    return (
        sum(match.length for match in chain) - GAP_COST * sum(gaps) if collinear else -1
    )


def word_ranges(spark, texts):
    """Map each (doc_id, source_doc_id) pair to the [start, end) word ranges of its repeated passages."""
    passages = find_repeated_passages(make_documents_df(spark, list(enumerate(texts))))
    ranges = defaultdict(set)
    for doc_id, source_id, start, n_words in collect_rows(
        passages, "doc_id", "source_doc_id", "start", "n_words"
    ):
        start_word = len(texts[doc_id][:start].split())
        ranges[doc_id, source_id].add((start_word, start_word + n_words))
    return ranges


def test_first_chain_has_highest_score_of_all_subsets():
    rng = random.Random(1)
    for _ in range(100):
        matches = [
            Match(10 * n + rng.randrange(3), rng.randrange(90), rng.randrange(6, 13))
            for n in range(8)
        ]
        chains = list(build_chains(matches))
        best_score = max(
            chain_score(subset)
            for size in range(1, 9)
            for subset in combinations(matches, size)
        )
        assert chain_score(chains[0]) == best_score
        assert sorted(sum(chains, [])) == matches


def test_passages_are_valid_and_cover_exact_repeats_in_repetitive_text():
    rng = random.Random(2)
    for _ in range(60):
        fragments = [
            [rng.randrange(rng.choice([1, 3, 99])) for _ in range(rng.randrange(1, 30))]
            for _ in range(5)
        ]
        text, source = (sum(rng.choices(fragments, k=7), []) for _ in range(2))
        passages = find_shared_passages(
            np.array(text, np.uint64), np.array(source, np.uint64), 25, 0.8
        )
        source_ngrams = {tuple(source[n : n + 25]) for n in range(len(source))}
        repeated_positions = {
            n + k
            for n in range(len(text) - 24)
            if tuple(text[n : n + 25]) in source_ngrams
            for k in range(25)
        }
        assert repeated_positions <= {
            n for passage in passages for n in range(passage.start, passage.end)
        }
        for start, end, source_start, source_end, edits in passages:
            assert (
                edit_distance_matrix(text[start:end], source[source_start:source_end])[
                    -1
                ][-1]
                <= edits
            )
            assert end - start >= 25 and 5 * edits <= max(
                end - start, source_end - source_start
            )


def test_finds_exact_repeats_after_partial_copies_and_across_chunk_boundaries(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr("hopboard.llm.passages.PIECE_WORDS", 64)
    rng = random.Random(3)
    passage = random_text("passage", 160).split()
    spans = [(start, 45) for start in range(0, 120, 5)]
    spans += [(rng.randrange(100), rng.randrange(47, 60)) for _ in range(60)]
    texts = [
        " ".join([random_text(n, 30), *passage[a : a + size], random_text(f"{n}", 9)])
        for n, (a, size) in enumerate(spans)
    ]
    texts += [
        f"{random_text(f'lead {n}', n)} {random_text(f'pair {n // 2}', 50)}".strip()
        for n in range(40)
    ]
    texts += ["a " * 60, "a " * 900]
    seen = set()
    expected = defaultdict(set)
    actual = defaultdict(set)
    for doc_id, words in enumerate(map(plain_words, texts)):
        ngrams = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        for k in (k for k, ngram in enumerate(ngrams) if ngram in seen):
            expected[doc_id].update(range(k, k + 50))
        seen.update(ngrams)

    passages = find_repeated_passages(
        make_documents_df(spark, list(enumerate(texts))), min_identity=1
    )
    for (
        doc_id,
        source_id,
        start,
        end,
        source_start,
        source_end,
        n_words,
        *_,
    ) in collect_rows(passages.drop("version")):
        assert (
            source_id < doc_id
            and texts[doc_id][start:end] == texts[source_id][source_start:source_end]
        )
        start_word = len(texts[doc_id][:start].split())
        actual[doc_id].update(range(start_word, start_word + n_words))
    assert actual == expected


def test_removes_fuzzy_and_common_passages_from_all_but_first_document(spark):
    passage = random_text("fuzzy", 120)
    rows = edge_case_rows()
    fuzzy_copy = (
        replace_words(passage, {2, 30, 60, 61}, "é")
        .replace(passage.split()[90], "two more")
        .upper()
    )
    suffix = " ".join(rows[5][1].split()[-55:])
    rows += [(1, f"😀 {passage}"), (3, " ".join(passage.split()[:49]))]
    duplicates = [
        (2, "Über: {}!", fuzzy_copy),
        (9500, "{} end", suffix),
        (9500, "{} end", suffix),
    ]
    duplicates += [(n, f"intro{n} {{}}", passage) for n in range(100, 400)]
    docs = make_documents_df(
        spark,
        rows + [(n, template.format(repeat)) for n, template, repeat in duplicates],
    )
    passages = materialize(find_repeated_passages(docs))

    actual = Counter(collect_rows(passages, "source_doc_id", "n_words", "n_edits"))
    assert actual == {(1, 120, 0): 300, (1, 121, 6): 1, (9005, 55, 0): 1}
    expected_df = make_documents_df(
        spark, rows + [(n, template.format("")) for n, template, _ in duplicates]
    )
    assert Counter(collect_rows(remove_passages(docs, passages))) == Counter(
        collect_rows(expected_df)
    )


def test_finds_all_sources_of_a_book_quoting_thousands_of_documents(spark):
    rows = [(n, random_text(n, 100)) for n in range(3000)]
    book = (3000, "?! ".join(text for _, text in rows) + "." * 100_000)
    passages = find_repeated_passages(make_documents_df(spark, [*rows, book]))
    assert set(collect_rows(passages, "doc_id", "source_doc_id")) == {
        (3000, n) for n in range(3000)
    }


def test_finds_short_near_duplicates_within_edit_distance_threshold(spark):
    rng, texts = random.Random(4), []
    for size in (50, 60, 75, 100):
        edits = [range(2, size - 1, step) for step in (2, 5, 8, 10, 20)]
        edits += [
            rng.sample(range(3, size - 3), size // divisor)
            for divisor in (5, 7, 10, 20)
            for _ in range(5)
        ]
        for positions in edits:
            passage = random_text(len(texts), size)
            texts += [passage, replace_words(passage, positions, "e")]
    pairs = {
        (n + 1, n): (texts[n + 1].split(), texts[n].split())
        for n in range(0, len(texts), 2)
    }
    expected = {
        pair
        for pair, (text, source) in pairs.items()
        if 5 * edit_distance_matrix(text, source)[-1][-1] <= len(text)
    }
    assert set(word_ranges(spark, texts)) == expected


def test_finds_near_duplicates_of_common_passage_from_single_seed(spark):
    passage = random_text("licence", 60)
    words = passage.split()
    # Every seed of the passage first occurs in one of the two fragments, except the seed at word 28.
    texts = [" ".join(words[:31]), " ".join(words[29:]), passage]
    texts += [replace_words(passage, {10, 20, 45}, f"copy{n}") for n in range(40)]
    ranges = word_ranges(spark, texts)
    assert all(ranges[n, 2] == {(0, 60)} for n in range(3, len(texts)))


def test_finds_near_duplicates_after_any_number_of_partial_copies(spark):
    texts, copy_ids = [], []
    for n_fragments in (1, 3, 100):
        passage = random_text(f"behind {n_fragments}", 70)
        texts += [
            " ".join(passage.split()[:48]),
            " ".join(passage.split()[-48:]),
        ] * n_fragments
        texts += [passage, replace_words(passage, {35}, "e")]
        copy_ids.append(len(texts) - 1)
    assert word_ranges(spark, texts) == {(n, n - 1): {(0, 70)} for n in copy_ids}


def test_match_extends_beyond_earliest_partial_copy(spark):
    passage = random_text("longer", 90)
    texts = [
        " ".join(passage.split()[:70]),
        " ".join(passage.split()[60:]),
        passage,
        replace_words(passage, {20, 55}, "e"),
    ]
    assert word_ranges(spark, texts)[3, 2] == {(0, 90)}


def test_finds_near_duplicate_when_source_repeats_part_of_passage():
    a, b, c, filler = (
        list(range(start, start + size))
        for start, size in [(100, 30), (200, 30), (300, 18), (400, 100)]
    )
    original, copy = [*a, 1, *b], [*a, 2, *b]
    for text, source, expected in [
        (copy, a + filler + original, (0, 61, 130, 191, 1)),
        (c + copy, c + a + filler[:22] + original, (18, 79, 70, 131, 1)),
        (copy + c, original + filler[:22] + b + c, (0, 61, 0, 61, 1)),
        (a + c[:6] + b, a + 2 * c[:6] + b, (0, 66, 0, 72, 6)),
    ]:
        assert find_shared_passages(
            np.array(text, np.uint64), np.array(source, np.uint64), 50, 0.8
        ) == [expected]


def test_periodic_text_is_not_reported_once_per_offset():
    passages = find_shared_passages(
        np.ones(100, np.uint64), np.ones(60, np.uint64), 50, 0.8
    )
    assert passages == [(0, 60, 0, 60, 0), (40, 100, 0, 60, 0)]


def test_matching_periodic_text_scales_linearly():
    def count_calls(n_words):
        with cProfile.Profile() as profile:
            passages = find_shared_passages(
                np.ones(n_words, np.uint64), np.ones(60, np.uint64), 50, 0.8
            )
        assert {
            n for passage in passages for n in range(passage.start, passage.end)
        } == set(range(n_words))
        return pstats.Stats(profile).total_calls

    assert count_calls(2000) < 5 * count_calls(500)


def test_keeps_all_recurring_seed_occurrences_and_drops_unique_seeds(spark):
    rng = random.Random(5)
    texts = [rng.choices("abcdefgh", k=rng.randrange(40)) for _ in range(150)] + [
        ["z"] * 500,
        ["y"] * 5,
        [],
    ]
    chunks = _pieces(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))).repartition(5),
        49,
    )
    ngrams = {
        (n, k): tuple(words[k : k + 4])
        for n, words in enumerate(texts)
        for k in range(len(words) - 3)
    }
    ngram_counts = Counter(ngrams.values())
    actual = collect_rows(find_recurring_seeds(chunks, 10**8, 4), "doc_id", "place")
    assert sorted(actual) == [
        position for position, ngram in ngrams.items() if ngram_counts[ngram] > 1
    ]


def test_unique_seeds_are_not_shuffled_as_rows(spark):
    docs = materialize(
        make_documents_df(
            spark, [(n, " ".join(f"w{n}x{k}" for k in range(500))) for n in range(200)]
        )
    )
    files_before = list_shuffle_files(spark)
    assert materialize(_build_seed_index(_pieces(docs, 49), 10**6, 50, 0.8)).isEmpty()
    assert (
        sum(path.stat().st_size for path in list_shuffle_files(spark) - files_before)
        < 15 * 200 * 500
    )


def test_passage_search_cleans_up_shuffle_files(spark):
    docs = materialize(
        make_documents_df(spark, [(n, random_text("twice", 60)) for n in range(2)])
    )
    files_before = list_shuffle_files(spark)
    passages = find_repeated_passages(docs)
    assert not list_shuffle_files(spark) - files_before
    assert collect_rows(passages, "doc_id", "source_doc_id", "n_words") == [(1, 0, 60)]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).collect() == []
