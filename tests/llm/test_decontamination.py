import hashlib
import random
from collections import Counter, defaultdict

from hopboard.llm import postings
from hopboard.llm.decontamination import (
    build_index,
    summarize_contamination,
    drop_contaminated,
    find_contamination,
    search,
)
from hopboard.llm.queries import benchmark_contamination
from hopboard.storage import materialize
from tests.expected import read_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    plain_words,
    random_text,
    table,
)


def make_benchmark_df(spark, items):
    return table(spark, items, item_id="int64", text="string")


def brute_force_contamination(text, items, window, slop):
    words = plain_words(text)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item_text in items:
        terms = plain_words(item_text)
        length = min(window, len(terms))
        for phrase in (
            terms[n : n + length] for n in range(len(terms) - length + 1) if terms
        ):
            for start in (n for n, word in enumerate(words) if word == phrase[0]):
                slop_window = iter(words[start : start + length + slop])
                if words[start : start + length] == phrase:
                    matched_positions.update(range(start, start + length))
                    exact_ids.add(item_id)
                elif all(term in slop_window for term in phrase):
                    near_ids.add(item_id)
    reported_ids = tuple(sorted(exact_ids - {None})), tuple(
        sorted(near_ids - exact_ids - {None})
    )
    return (
        len(words),
        len(matched_positions),
        *reported_ids,
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_phrase_and_proximity_search_match_brute_force_across_segments_and_blocks(
    spark, large_cluster, monkeypatch
):
    monkeypatch.setattr(postings, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(1)
    rows = (
        [(n, random_text(n, rng.randrange(60), vocabulary=6)) for n in range(60)]
        + edge_case_rows(3000)
        + [(70, "a " * 99)]
    )
    items = [
        (n % 25, random_text(-n, rng.randrange(3, 9), vocabulary=7)) for n in range(30)
    ]
    items += [
        (40, None),
        (41, "!"),
        (42, "A a, a. a-a a"),
        (43, "😀 İX"),
        (None, random_text("twice", 70)),
    ]
    index = materialize(build_index(make_documents_df(spark, rows), segment_bytes=700))
    report = summarize_contamination(
        index,
        search(
            index, make_benchmark_df(spark, items), window=4, slop=2, block_bytes=100
        ),
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4, 2)) for doc_id, text in rows
    ]
    assert Counter(collect_rows(report)) == Counter(expected)
    assert all(any(row[column] for row in expected) for column in (3, 4))


def test_drops_documents_at_five_percent_overlap_and_ignores_cross_document_phrases(
    spark,
):
    item = random_text("item", 13)
    head, tail = item.rsplit(" ", 1)
    rows = [
        (1, f"{item.upper()} {random_text(1, 247)}"),
        (1, f"{item} {random_text(2, 248)}"),
        (3, head),
        (4, tail),
        (None, item),
    ]
    docs = make_documents_df(spark, rows + edge_case_rows()).coalesce(1)
    decontaminated = drop_contaminated(docs, make_benchmark_df(spark, [(7, item)]))
    assert decontaminated.columns == docs.columns
    assert Counter(collect_rows(decontaminated, "doc_id", "text")) == Counter(
        rows[1:4] + edge_case_rows()
    )


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    report = find_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert sorted(collect_rows(report)) == [
        (1, 2, 0, (), (), False),
        (2, 0, 0, (), (), False),
    ]


def test_sample_corpus_report_matches_exhaustive_ngram_scan(spark, sample_dir):
    ngram_index, expected = defaultdict(set), []
    for item in read_rows(sample_dir, "benchmark"):
        words = plain_words(item["text"])
        for n in range(len(words) - 12):
            ngram_index[tuple(words[n : n + 13])].add(str(item["item_id"]))
    for row in read_rows(sample_dir, "documents"):
        words = plain_words(row["text"])
        matches = {
            n: ngram_index[ngram]
            for n in range(len(words))
            if (ngram := tuple(words[n : n + 13])) in ngram_index
        }
        n_matched_words = len({n + k for n in matches for k in range(13)})
        item_ids = sorted(set().union(*matches.values()))
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                len(words),
                n_matched_words,
                len(item_ids),
                digest,
                0 < len(words) <= 20 * n_matched_words,
            )
        )
    assert sorted(
        collect_rows(benchmark_contamination(spark, sample_dir).drop("n_near_items"))
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
