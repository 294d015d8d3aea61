"""Exact per-document text counts and the derived ratio features used by the quality models."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, greatest, lit, xxhash64

from trackmill.llm.arrays import RaggedArray, TokenizedTexts, split_batches, factorize
from trackmill.llm.corpus import repartition_if_small, select_texts

# Words are delimited by ASCII whitespace. Lines are delimited by U+000A and are counted only if they contain a word.
COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines that equal an earlier one",
    "n_repeat_words": "words in a sequence of three that occurs more than once",
    "n_lines": "lines",
    "n_top_word": "occurrences of the most frequent word",
    "n_short_words": "words of up to three characters that have a letter",
    "n_letterless_words": "words without a letter",
    "n_capitals": "the letters A to Z",
    "n_digits": "the digits 0 to 9",
    "n_punctuation": "ASCII punctuation marks",
    "n_exclamations": "exclamation marks",
    "n_stops": "full stops",
}
COUNT_COLUMNS = ", ".join(f"{name} BIGINT" for name in COUNTS)

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_exclamations": "!",
    "n_stops": ".",
}

# Maps each feature to its (numerator, denominator) counts. A zero or None denominator is treated as 1.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "letterless_share": ("n_letterless_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "exclamation_rate": ("n_exclamations", "n_words"),
    "stop_rate": ("n_stops", "n_words"),
}

TRAINING_ROWS = 20_000

_CHARACTER_CLASS_LOOKUP = np.array(
    [
        [chr(byte) in chars for chars in CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    int,
)


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `COUNTS` for each text. `texts` must not contain nulls; an empty text yields all zeros."""
    n_texts = len(texts)
    words = TokenizedTexts.of(texts)
    codes = words.codes.values
    text_indices = words.codes.owners()

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return RaggedArray(word_values, words.codes.offsets).sums()

    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    counts = {
        "n_words": words.codes.lengths,
        "word_chars": sum_by_text(lengths[codes]),
        "n_short_words": sum_by_text((has_letter & (lengths <= 3))[codes]),
        "n_letterless_words": sum_by_text(~has_letter[codes]),
    }

    # Re-encode by (text, word), so the same word gets a different code in each text.
    text_word_codes = factorize(text_indices * len(words.vocabulary) + codes)
    term_frequencies = np.bincount(text_word_codes)
    text_index_by_code = np.empty(len(term_frequencies), np.int64)
    text_index_by_code[text_word_codes] = text_indices
    counts["n_top_word"] = np.zeros(n_texts, np.int64)
    np.maximum.at(counts["n_top_word"], text_index_by_code, term_frequencies)
    counts["n_repeat_words"] = sum_by_text(
        _repeated_trigram_mask(text_word_codes, term_frequencies, text_indices)
    )
    counts["n_lines"], counts["n_dup_lines"] = _line_counts(texts)

    class_counts = [
        np.bincount(text, minlength=256) @ _CHARACTER_CLASS_LOOKUP
        for text in RaggedArray.from_binary(texts).rows()
    ]
    counts |= dict(
        zip(
            CHARACTER_CLASSES,
            np.reshape(class_counts, (n_texts, len(CHARACTER_CLASSES))).T,
        )
    )
    return {name: counts[name].astype(np.int64) for name in COUNTS}


def counts_column(text: Column) -> Column:
    """Return the result of `compute_text_counts` as a struct column. Null texts are treated as empty."""

    @arrow_udf(COUNT_COLUMNS)
    def text_counts(texts: pa.Array) -> pa.Array:
        chunk_counts = (
            compute_text_counts(chunk["text"])
            for chunk in split_batches([pa.record_batch({"text": texts.fill_null("")})])
        )
        return pa.concat_batches(
            [pa.record_batch(counts) for counts in chunk_counts]
        ).to_struct_array()

    # Mark as nondeterministic to block filter pushdown, which would run the UDF in both the filter and the projection.
    return text_counts.asNondeterministic()(text)


def feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in `FEATURES`."""
    ratios = [
        counts[numerator] / (np.maximum(counts[denominator], 1) if denominator else 1)
        for numerator, denominator in FEATURES.values()
    ]
    return np.column_stack(ratios)


def feature_column(counts: Column, name: str) -> Column:
    """Compute one of `FEATURES` from a struct of counts. The value matches `feature_matrix`."""
    numerator, denominator = FEATURES[name]
    return counts[numerator] / (
        greatest(counts[denominator], lit(1)) if denominator else 1
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels for at most `max_rows` documents, sampled by `doc_id` hash.

    `labels` has columns `(doc_id, label)`. Labels other than 0 and 1 are ignored, and conflicts resolve to 0.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    texts = select_texts(documents)
    sort_keys = [xxhash64("doc_id"), col("doc_id")]
    sampled_labels = (
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    sample = repartition_if_small(
        texts.join(broadcast(sampled_labels), "doc_id")
    ).withColumn("counts", counts_column(col("text")))
    # Reapply the limit because a doc_id may match multiple rows.
    table = (
        sample.drop("text")
        .orderBy(*sort_keys, "counts")
        .limit(max_rows)
        .select("label", "counts.*")
        .toArrow()
    )
    return feature_matrix({name: table[name].to_numpy() for name in COUNTS}), table[
        "label"
    ].to_numpy().astype(float)


def _repeated_trigram_mask(
    codes: np.ndarray, term_frequencies: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    is_repeated = term_frequencies[codes] > 1
    starts = np.flatnonzero(
        is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
        & (text_indices[:-2] == text_indices[2:])
    )
    bigrams = factorize(codes[starts] * len(term_frequencies) + codes[starts + 1])
    trigrams = factorize(bigrams * len(term_frequencies) + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    n_codes = max(len(lines.values), 1)
    distinct_keys = np.unique(
        text_indices * n_codes + factorize(lines.values)[has_word]
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(
        distinct_keys // n_codes, minlength=len(texts)
    )
