"""Build inverted index segments of a few thousand documents each, and search them with MaxScore.

MaxScore (Turtle and Flood, 1995) processes query terms rarest first. Once the remaining terms together cannot
bring an unseen document up to the top-k threshold, their posting lists are no longer scanned, only probed for the
remaining candidates. The usual upper bound for those terms is the sum of their maximum scores, which is loose because
few documents reach two maxima at once. A segment therefore also stores, for selected term pairs, the documents that
contain both terms and their maximum joint score. A pair contributes at most the larger of that score and either
term's maximum, and at most one term's maximum to a document that is not in the pair's posting list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackmill.llm.arrays import (
    RaggedArray,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
)

# Terms consist of ASCII letters, digits and any non-ASCII characters. All other bytes map to spaces.
TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# The arrays stored in a segment and their dtypes. Postings use segment-local document indices.
ARRAY_DTYPES = {
    "doc_ids": "<i8",
    "norms": "<i8",
    "list_lengths": "<u2",
    "max_impacts": "<i4",
    "documents": "<u2",
    "counts": "<u4",
    "pair_numbers": "<i4",
    "pair_lengths": "<u2",
    "pair_maxima": "<i8",
    "pair_documents": "<u2",
}
SEGMENT_SCHEMA = ", ".join(
    ["terms STRING", *(f"{name} BINARY" for name in ARRAY_DTYPES)]
)
MAX_DOCUMENTS = (1 << 16) - 1


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, with `k1` and `b` scaled by 100. Each term adds its weight times its impact to the score."""

    k1: int = 80
    b: int = 90

    def norms(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm: the term frequency giving half the maximum impact, scaled by 1000."""
        length_factors = (
            self.b * n_documents * doc_lengths.astype(object) // max(n_terms, 1)
        )
        return (self.k1 * (100 - self.b + length_factors) // 10).astype(np.int64)


class TermPairs(NamedTuple):
    """Term pairs with their own posting lists. `ends` has one row per pair, indexing into `terms` and `weights`."""

    terms: pa.Array
    weights: np.ndarray
    ends: np.ndarray

    @classmethod
    def from_lists(
        cls, terms: Sequence[str], weights: Sequence[int], term_indices: Sequence
    ) -> Self:
        """Build term pairs from plain lists. `term_indices` may be flat."""
        return cls(
            pa.array(terms, pa.string()),
            np.array(weights, np.int64),
            np.array(term_indices, np.int64).reshape(-1, 2),
        )


class Query(NamedTuple):
    """A query's term IDs (rarest first), their weights, and the ID of the pair each term forms with the next, if any."""

    terms: np.ndarray
    weights: np.ndarray
    pairs: Sequence[int | None]


class _PairPostings(NamedTuple):
    """The maximum joint score of two terms in a segment, and the documents that contain both."""

    maximum: int
    documents: np.ndarray


class Hits(NamedTuple):
    """Search results in descending score order, with the number of postings scanned or probed to find them."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    n_visited: int = 0

    def merged(self, other: Self, limit: int) -> Self:
        """Merge with `other` and return the top `limit` hits, breaking ties by ascending document ID."""
        doc_ids = np.append(self.doc_ids, other.doc_ids)
        scores = np.append(self.scores, other.scores)
        top_indices = np.lexsort((doc_ids, -scores))[:limit]
        return type(self)(
            doc_ids[top_indices], scores[top_indices], self.n_visited + other.n_visited
        )


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize each text into terms, lowercasing ASCII letters only."""
    text_bytes = RaggedArray.from_binary(texts)
    normalized = RaggedArray(
        np.frombuffer(
            text_bytes.values.tobytes().translate(TERM_TRANSLATION_TABLE), np.uint8
        ),
        text_bytes.offsets,
    )
    return TokenizedTexts.of(normalized.as_binary().view(pa.string()))


def build_postings(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted posting keys (`term << 16 | document`) and the term frequency of each."""
    return np.unique(
        tokens.codes.values.astype(np.int64) << 16 | tokens.codes.owners(),
        return_counts=True,
    )


def build_segment(
    doc_ids: np.ndarray, tokens: TokenizedTexts, norms: np.ndarray, pairs: TermPairs
) -> pa.RecordBatch:
    """Index the tokenized documents and return the segment as a single `SEGMENT_SCHEMA` row."""
    keys, term_freqs = build_postings(tokens)
    doc_indices = keys & MAX_DOCUMENTS
    list_lengths = np.bincount(keys >> 16, minlength=len(tokens.vocabulary))
    impacts = RaggedArray(
        _compute_impacts(term_freqs, norms[doc_indices]),
        lengths_to_offsets(list_lengths),
    )

    # The first term of each pair is the rarer one, so intersect by probing the second term's list with its postings.
    pair_terms = _lookup_term_indices(pairs.terms, tokens.vocabulary)[pairs.ends]
    pair_ids = np.flatnonzero((pair_terms >= 0).all(axis=1))
    pair_postings = [(np.empty(0, np.int64),) * 3]
    for batch_ids in _split_by_size(
        pair_ids, impacts.lengths[pair_terms[pair_ids, 0]], len(keys)
    ):
        (left_terms, right_terms), weights = (
            pair_terms[batch_ids].T,
            pairs.weights[pairs.ends[batch_ids]],
        )
        left_lengths = impacts.offsets[left_terms + 1] - impacts.offsets[left_terms]
        pair_indices = np.repeat(np.arange(len(batch_ids)), left_lengths)
        left_pos = concat_ranges(impacts.offsets[left_terms], left_lengths)
        right_pos, is_match = _search_sorted(
            keys, right_terms[pair_indices] << 16 | doc_indices[left_pos]
        )
        pair_indices = pair_indices[is_match]
        left_pos = left_pos[is_match]
        right_pos = right_pos[is_match]
        joint_scores = (
            weights[pair_indices, 0] * impacts.values[left_pos]
            + weights[pair_indices, 1] * impacts.values[right_pos]
        )
        joint_scores = RaggedArray(
            joint_scores,
            lengths_to_offsets(np.bincount(pair_indices, minlength=len(batch_ids))),
        )
        pair_postings.append(
            (joint_scores.lengths, joint_scores.maxima(), doc_indices[left_pos])
        )

    arrays = [
        doc_ids,
        norms,
        impacts.lengths,
        impacts.maxima(),
        doc_indices,
        term_freqs,
        pair_ids,
    ]
    arrays += map(np.concatenate, zip(*pair_postings, strict=True))
    columns = {
        name: [array.astype(dtype).tobytes()]
        for (name, dtype), array in zip(ARRAY_DTYPES.items(), arrays, strict=True)
    }
    terms = pc.binary_join(
        pa.ListArray.from_arrays([0, len(tokens.vocabulary)], tokens.vocabulary), " "
    )
    return pa.record_batch({"terms": terms} | columns)


class Segment:
    """A deserialized segment, searchable by queries whose term IDs are indices into `terms`."""

    def __init__(self, row: pa.StructScalar, terms: pa.Array):
        arrays = {
            name: np.frombuffer(row[name].as_py(), dtype)
            for name, dtype in ARRAY_DTYPES.items()
        }
        self._doc_ids = arrays["doc_ids"]
        self._norms = arrays["norms"]
        self._documents = arrays["documents"]
        self._counts = arrays["counts"]
        # Terms missing from the segment get index -1, which points to an appended empty posting list.
        term_indices = _lookup_term_indices(
            terms, pc.split_pattern(row["terms"], " ").values
        )
        self._starts = lengths_to_offsets(arrays["list_lengths"])[term_indices]
        self._ends = self._starts + np.append(arrays["list_lengths"], 0)[term_indices]
        self._max_impacts = np.append(arrays["max_impacts"], 0)[term_indices]
        pair_documents = RaggedArray(
            arrays["pair_documents"], lengths_to_offsets(arrays["pair_lengths"])
        ).rows()
        pair_postings = map(
            _PairPostings, arrays["pair_maxima"].tolist(), pair_documents
        )
        self._pairs = dict(
            zip(arrays["pair_numbers"].tolist(), pair_postings, strict=True)
        )

    def search(self, query: Query, top_hits: Hits, limit: int) -> Hits:
        """Return the top `limit` hits across this segment and `top_hits`, which sets the initial threshold."""
        max_scores = (query.weights * self._max_impacts[query.terms]).tolist()
        pairs = [self._pairs.get(pair_id) for pair_id in query.pairs]
        upper_bounds = _remaining_bounds(max_scores, pairs)
        scores = np.zeros(len(self._doc_ids), np.int64)
        candidates = None
        n_visited = 0
        threshold = _update_top_k_threshold(1, top_hits.scores, limit)

        for index, (start, end) in enumerate(
            zip(self._starts[query.terms], self._ends[query.terms], strict=True)
        ):
            if max_scores[index] == 0:
                continue
            doc_indices = self._documents[start:end]
            term_freqs = self._counts[start:end]
            if candidates is None and upper_bounds[index] < threshold:
                candidates = np.flatnonzero(scores).astype(doc_indices.dtype)
            elif candidates is None and (pair := pairs[index]):
                # If an unseen document needs both terms to qualify, new candidates can only come from the pair's list.
                needs_both = (
                    max(max_scores[index : index + 2]) + upper_bounds[index + 2]
                    < threshold
                )
                if needs_both and 2 * len(pair.documents) + np.count_nonzero(
                    scores
                ) < len(doc_indices):
                    candidates = np.union1d(
                        np.flatnonzero(scores).astype(doc_indices.dtype), pair.documents
                    )
                    n_visited += len(pair.documents)
            if candidates is not None:
                candidates = candidates[
                    scores[candidates] >= threshold - upper_bounds[index]
                ]
                if len(candidates) == 0:
                    break
            if candidates is not None and len(candidates) < len(doc_indices):
                n_visited += len(candidates)
                positions, is_match = _search_sorted(doc_indices, candidates)
                doc_indices = candidates[is_match]
                term_freqs = term_freqs[positions[is_match]]
            else:
                n_visited += len(doc_indices)
            scores[doc_indices] += query.weights[index] * _compute_impacts(
                term_freqs, self._norms[doc_indices]
            )
            candidate_scores = scores if candidates is None else scores[candidates]
            threshold = _update_top_k_threshold(
                threshold,
                np.concatenate(
                    [top_hits.scores, candidate_scores[candidate_scores > threshold]]
                ),
                limit,
            )

        # Pruned documents only have partial scores, which is safe: their full scores are also below the threshold.
        hit_indices = np.flatnonzero(scores >= threshold)
        return top_hits.merged(
            Hits(self._doc_ids[hit_indices], scores[hit_indices], n_visited), limit
        )


def _remaining_bounds(
    max_scores: list[int], pairs: Sequence[_PairPostings | None]
) -> list[int]:
    """Return a score upper bound for each suffix of the query, using the tightest mix of pairs and single terms."""
    bounds = [0] * (len(max_scores) + 1)
    for index in reversed(range(len(max_scores))):
        bounds[index] = max_scores[index] + bounds[index + 1]
        if pair := pairs[index]:
            bounds[index] = min(
                bounds[index],
                max(pair.maximum, *max_scores[index : index + 2]) + bounds[index + 2],
            )
    return bounds


def _compute_impacts(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return the BM25 saturated term frequencies, scaled by 1,000,000."""
    scaled_freqs = term_freqs.astype(np.int64) * 1000
    return scaled_freqs * 1_000_000 // (scaled_freqs + norms)


def _update_top_k_threshold(threshold: int, scores: np.ndarray, limit: int) -> int:
    return (
        threshold
        if len(scores) < limit
        else max(threshold, int(np.partition(scores, -limit)[-limit]))
    )


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion index of each target in `sorted_values`, and a mask of the targets that were found."""
    positions = sorted_values.searchsorted(targets)
    return positions, sorted_values.take(positions, mode="clip") == targets


def _lookup_term_indices(targets: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return the index of each target in `terms`, or -1 if it is missing. `targets` must be distinct."""
    target_indices = pc.index_in(terms, targets).fill_null(-1).to_numpy()
    term_indices = np.full(len(targets), -1)
    term_indices[target_indices[target_indices >= 0]] = np.flatnonzero(
        target_indices >= 0
    )
    return term_indices


def _split_by_size(
    items: np.ndarray, sizes: np.ndarray, target_size: int
) -> list[np.ndarray]:
    """Split `items` into consecutive batches whose `sizes` sum to roughly `target_size`."""
    return np.split(
        items, np.flatnonzero(np.diff(sizes.cumsum() // max(target_size, 1))) + 1
    )
