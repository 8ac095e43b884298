"""Language identification by word frequencies with character n-gram backoff (HeLI; Jauhiainen et al., 2016).

A word found in any language profile is scored by its log frequency in each language. An out-of-vocabulary word
is scored by the mean log frequency of its known character n-grams, using the longest length with a match.
Features unseen in a language get a low floor frequency. Words are lowercased runs of letters and marks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from hopboard.llm.words import (
    ALPHABETIC,
    Words,
    find_sorted,
    gram_hashes,
    mix64,
    get_binary_buffers,
    iter_text_chunks,
)

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 5
SAMPLE_CHARACTERS = 8_000_000
MAX_LANGUAGES = 2000
# A feature's kind is its n-gram length, or this sentinel for a whole word.
WHOLE_WORD = 0


def _build_vocabulary(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words in ``texts``, plus the vocabulary index and text index of each token."""
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\p{L}\p{M}]+", " ")
    words = Words(pc.utf8_lower(cleaned_texts), ALPHABETIC)
    encoded = words.strings().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), words.owners()


def _extract_features(words: pa.Array, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of each ``kind`` feature. For n-grams, words get a space on either side."""
    if kind == WHOLE_WORD:
        return Words(words, ALPHABETIC).hashes().view(np.int64), np.arange(len(words))
    padded = pc.binary_join_element_wise("", words, "", " ")
    code_points = np.frombuffer(
        get_binary_buffers(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    ngram_hashes = gram_hashes(mix64(code_points), kind).view(np.int64)
    within_word = np.flatnonzero(
        word_indices[: len(ngram_hashes)] == word_indices[kind - 1 :]
    )
    return ngram_hashes[within_word], word_indices[within_word]


class LanguageProfiles(NamedTuple):
    """Sorted hashes of all known ``features`` and, per language, the indices of its observed features (``seen``)
    and their log10 frequencies relative to the floor (``gains``)."""

    languages: list[str]
    features: np.ndarray
    seen: list[np.ndarray]
    gains: list[np.ndarray]

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paired word and feature indices, using each word's first matching kind in backoff order."""
        is_unmatched = np.ones(len(words), bool)
        matches = []
        for kind in (WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
            unmatched_indices = np.flatnonzero(is_unmatched)
            hashes, word_indices = _extract_features(
                words.take(unmatched_indices), kind
            )
            feature_indices = find_sorted(self.features, hashes)
            matches.append(
                np.stack([unmatched_indices[word_indices], feature_indices])[
                    :, feature_indices >= 0
                ]
            )
            is_unmatched[matches[-1][0]] = False
        return tuple(np.hstack(matches))

    def classify(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the most likely language of each text and its posterior probability under a uniform prior."""
        if not self.languages:
            return pa.repeat(UNDETERMINED_LANGUAGE, len(texts)), pa.repeat(
                0.0, len(texts)
            )
        words, token_ids, text_indices = _build_vocabulary(texts)
        word_indices, feature_indices = self._evidence(words)
        weights = 1 / np.bincount(word_indices)[word_indices]
        scores = np.zeros((len(texts), len(self.languages)))
        for language_id, (seen, gains) in enumerate(zip(self.seen, self.gains)):
            feature_scores = np.zeros(len(self.features), np.float32)
            feature_scores[seen] = gains
            word_scores = np.bincount(
                word_indices, feature_scores[feature_indices] * weights, len(words)
            )
            scores[:, language_id] += np.bincount(
                text_indices, word_scores[token_ids], len(texts)
            )
        posterior = 1 / (10 ** (scores - scores.max(axis=1, keepdims=True))).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return pc.if_else(has_letter, predictions, UNDETERMINED_LANGUAGE), pc.if_else(
            has_letter, posterior, 0.0
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for language_id in chunk["language"].unique():
            words, token_ids, _ = _build_vocabulary(
                chunk["text"].filter(pc.equal(chunk["language"], language_id))
            )
            for kind in range(MAX_NGRAM_LENGTH + 1):
                hashes, word_indices = _extract_features(words, kind)
                features, feature_indices = np.unique(hashes, return_inverse=True)
                counts = np.bincount(
                    feature_indices, np.bincount(token_ids)[word_indices]
                ).astype(np.int64)
                key_columns = {
                    "language": pa.repeat(language_id, len(counts)),
                    "kind": np.full(len(counts), kind, np.int8),
                }
                yield pa.record_batch(
                    {**key_columns, "feature": features, "count": counts}
                )


def _balanced_sample(
    labelled_df: DataFrame, chars_by_language: dict[str, int], sample_characters: int
) -> DataFrame:
    """Sample whole texts in hash order until each language has an equal share of ``sample_characters``.

    Language IDs follow the key order of ``chars_by_language``.
    """
    quota = sample_characters / len(chars_by_language)
    language_col = (
        array_position(lit(list(chars_by_language)), col("lang")).cast("short") - 1
    )
    sample_key = shiftrightunsigned(xxhash64("text"), 11) / float(1 << 53)
    keyed_df = labelled_df.select(
        language_col.cast("short").alias("language"), sample_key.alias("draw"), "text"
    )
    # Pre-filter the window's input to about twice the quota, always keeping each language's lowest-hash text.
    min_keys = dict(keyed_df.groupBy("language").agg(F.min("draw")).collect())
    thresholds = lit(
        [
            max(2 * quota / num_chars, min_keys[language_id])
            for language_id, num_chars in enumerate(chars_by_language.values())
        ]
    )
    candidates_df = keyed_df.filter(
        col("draw") <= thresholds[col("language")]
    ).dropDuplicates(["language", "draw"])
    preceding_chars = F.sum(length("text")).over(
        Window.partitionBy("language").orderBy("draw")
    ) - length("text")
    return (
        candidates_df.withColumn("before", preceding_chars)
        .filter(col("before") < quota)
        .select("language", "text")
    )


def fit_language_profiles(
    labelled_df: DataFrame, sample_characters: int = SAMPLE_CHARACTERS
) -> LanguageProfiles:
    """Fit profiles on the rows of ``labelled_df`` (``text``, ``lang``) that have a language and at least one letter.

    Frequencies are estimated from a deduplicated sample of whole texts, balanced across languages and capped at
    ``sample_characters`` plus one text per language. The cap bounds the size of the profiles, which keep every
    sampled feature and are broadcast to all executors.
    """
    labelled_df = labelled_df.select(
        col("text").cast("string"), col("lang").cast("string")
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    language_sizes = labelled_df.groupBy("lang").agg(
        F.sum(length("text")).alias("size")
    )
    language_sizes = language_sizes.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(language_sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values; is it the right column?"
        )
    if not language_sizes:
        return LanguageProfiles([], np.empty(0, np.int64), [], [])

    sample_df = _balanced_sample(
        labelled_df,
        {row["lang"]: row["size"] for row in language_sizes},
        sample_characters,
    )
    feature_counts = sample_df.mapInArrow(
        _count_features, "language short, kind byte, feature long, count long"
    )
    feature_counts = (
        feature_counts.groupBy("language", "kind", "feature").sum("count").toArrow()
    )
    language_ids, kinds, hashes, counts = (
        column.to_numpy() for column in feature_counts.columns
    )
    total_counts = np.zeros((len(language_sizes), MAX_NGRAM_LENGTH + 1), np.int64)
    np.add.at(total_counts, (language_ids, kinds), counts)
    floors = 0.5 / total_counts.max(axis=0).clip(min=1)
    gains = np.log10(counts / total_counts[language_ids, kinds] / floors[kinds]).astype(
        np.float32
    )
    features, feature_indices = np.unique(hashes, return_inverse=True)
    rows_by_language = [
        np.flatnonzero(language_ids == language_id)
        for language_id in range(len(language_sizes))
    ]
    return LanguageProfiles(
        languages=[row["lang"] for row in language_sizes],
        features=features,
        seen=[feature_indices[rows].astype(np.int32) for rows in rows_by_language],
        gains=[gains[rows] for rows in rows_by_language],
    )


def identify_languages(
    documents_df: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Predict each row's language using only its full ``text``. Returns ``doc_id``, ``lang_pred`` and ``score``.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the profiles are empty.
    Ties go to the language that sorts first. Null and duplicate IDs pass through, other columns are ignored,
    and empty input produces empty output. Does not shuffle.
    """
    broadcast_profiles = documents_df.sparkSession.sparkContext.broadcast(
        tuple(profiles)
    )

    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            predictions, scores = LanguageProfiles(*broadcast_profiles.value).classify(
                chunk["text"]
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts_df = documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string")
    )
    return texts_df.mapInArrow(
        classify_batches, "doc_id long, lang_pred string, score double"
    )
