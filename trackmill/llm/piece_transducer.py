"""SentencePiece tokenizer implemented as a weighted finite-state transducer from bytes to piece ids.

    input ∘ character map ∘ normaliser ∘ (pieces | byte fallback)* ∘ bigram constraint

The components are compiled to arrays once, then composed with whole batches of inputs. The encoding is the shortest
path in the tropical semiring, where weights are summed along a path and the minimum is taken across paths.

In a unigram model, a piece's weight is its negated score. BPE scores only define merge priority, so minimising their
sum does not reproduce BPE. The bigram constraint handles this: a sequence is a valid BPE encoding if and only if each
adjacent pair of pieces, encoded in isolation, yields the same pair (Berglund and van der Merwe, 2023). Its state is
the previous piece, and arcs to incompatible pieces have infinite weight, the semiring's zero.

User-defined pieces are never rewritten. In a unigram model they have near-zero weight. In a BPE model they are
matched leftmost-longest, and all other arcs that overlap them are pruned.
"""

import codecs
import re
import string
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackmill.llm.arrays import (
    RaggedArray,
    to_bytes_list,
    lengths_to_offsets,
    splitmix64,
)
from trackmill.llm.piece_model import PieceType, PieceModel

# Start-of-text sentinel, never present in valid UTF-8. An input without it is treated as continuing after a word.
TEXT_START = 0xFF
SPACE = 0x20
# Normaliser states: no output yet, inside a word, and whitespace pending.
START, WORD, GAP = range(3)
# In a unigram model, an out-of-vocabulary character costs the maximum piece weight plus this penalty.
FALLBACK_PENALTY = 10.0
USER_DEFINED_WEIGHT = 0.1
# The bigram constraint is too large to materialise, so its arcs are computed lazily and cached in this many slots.
PAIR_CACHE_SIZE = 1 << 22
# Lattice window size in bytes. Only the best path to each position is retained between windows.
WINDOW = 1 << 16
# Segments are vectorised up to this many bytes. Longer ones are too rare to benefit and finish in a scalar loop.
SHARED_STEPS = 64

# SentencePiece emits one replacement character per invalid UTF-8 byte.
codecs.register_error("replace_each_byte", lambda error: ("�", error.start + 1))


class _MergeState(NamedTuple):
    """Intermediate BPE state of a piece: its first and last symbols, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class _Arcs(NamedTuple):
    """Lattice arcs in columnar form. Each arc spans a range of input positions and emits one piece id."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    weight: np.ndarray

    def take(self, indexer: np.ndarray) -> Self:
        return type(self)(*(column[indexer] for column in self))


class _BestPaths:
    """Viterbi state: the best path to each position from the preceding cut point (a position that no arc spans).

    One state per position is enough: in a BPE model, only one final piece can reach it with finite weight.
    """

    def __init__(self, size: int):
        self.distance = np.full(size + 1, inf)
        self.last_piece = np.zeros(size + 1, np.int32)
        self.previous = np.zeros(size + 1, np.min_scalar_type(size))
        self._is_meeting = np.ones(size + 1, bool)
        self._last_meeting = 0

    def depths(self, window: range, arcs: _Arcs) -> np.ndarray:
        """Record the next window's cut points and return each arc's start offset from the preceding cut point."""
        size = arcs.end.max(initial=window.stop) - window.start + 1
        opened, closed = (
            np.bincount(bound - window.start, minlength=size)
            for bound in (arcs.start + 1, arcs.end)
        )
        is_cut_point = self._is_meeting[window.start : window.start + size]
        is_cut_point &= np.cumsum(opened - closed) == 0
        positions = np.arange(window.start, window.stop)
        cut_points = np.maximum.accumulate(
            np.where(is_cut_point[: len(window)], positions, self._last_meeting)
        )
        self._last_meeting = cut_points[-1]
        return arcs.start - cut_points[arcs.start - window.start]

    def shortest(self) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack the shortest paths and return their arcs' end positions and piece ids, in order."""
        on_path = np.zeros(len(self.previous), bool)
        cursors = np.flatnonzero(self._is_meeting)[1:]
        for _ in range(SHARED_STEPS):
            on_path[cursors] = True
            cursors = self.previous[cursors]
            cursors = cursors[~self._is_meeting[cursors]]
        previous = memoryview(self.previous)
        is_cut_point = memoryview(self._is_meeting)
        for cursor in cursors.tolist():
            while not is_cut_point[cursor]:
                on_path[cursor], cursor = True, previous[cursor]
        return np.flatnonzero(on_path), self.last_piece[on_path]


class CharacterMap:
    """Longest-match byte transducer that applies a model's normalisation rules, such as NFKC.

    The model file stores it precompiled: the size of a double-array trie, the trie, and null-terminated replacements.
    Each 32-bit trie unit is an arc: the byte label in the low 8 bits, then an end-of-rule flag, then the offset to
    the next state. Where a rule ends, the unit at that state has its top bit set and holds the replacement's offset.
    `protected` strings take precedence over all rules and are copied unchanged.
    """

    def __init__(self, compiled: bytes, protected: Iterable[str] = ()):
        (size,) = struct.unpack_from("<I", compiled)
        self._units = struct.unpack_from(f"<{size // 4}I", compiled, 4)
        self._replacements = compiled[4 + size :]
        longest_first = sorted(
            (spelling.encode() for spelling in protected), key=len, reverse=True
        )
        self._protected = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if longest_first
            else None
        )

    def rewrite(self, inputs: pa.Array) -> RaggedArray:
        """Apply the normalisation rules to each input and return the resulting bytes."""
        return RaggedArray.from_binary(
            pa.array([b"".join(self._matches(text)) for text in to_bytes_list(inputs)])
        )

    def _matches(self, text: bytes) -> Iterator[bytes]:
        position = 0
        while position < len(text):
            position, replacement = self._longest_match(text, position)
            yield replacement

    def _longest_match(self, text: bytes, start: int) -> tuple[int, bytes]:
        if self._protected and (match := self._protected.match(text, start)):
            return match.end(), match.group()
        best_match = (start + 1, text[start : start + 1])
        state = self._follow(0)
        for position in range(start, len(text)):
            arc = state ^ text[position]
            if self._units[arc] & 0x800000FF != text[position]:
                break
            state = self._follow(arc)
            if self._units[arc] & 0x100:
                offset = self._units[state] & 0x7FFFFFFF
                best_match = (
                    position + 1,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return best_match

    def _follow(self, arc: int) -> int:
        unit = self._units[arc]
        return arc ^ (unit >> 10 << (8 if unit & 0x200 else 0))


class PieceTransducer:
    """All components after the character map. Encodes by shortest path and decodes with the inverse transducer."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._spaces_written, self._after_space = _compile_normaliser(model)
        self._is_user_defined = np.array(model.kinds) == PieceType.USER_DEFINED
        self._weights = np.where(
            self._is_user_defined, USER_DEFINED_WEIGHT, -np.array(model.scores)
        )
        self.unknown_id = model.kinds.index(PieceType.UNKNOWN)
        text_pieces = (
            piece
            for piece, piece_type in enumerate(model.kinds)
            if piece_type.is_spelled
        )
        spellings = {
            piece: model.spellings[piece].replace(model.space, " ")
            for piece in text_pieces
        }
        self._scores = {
            spelling: model.scores[piece] for piece, spelling in spellings.items()
        }
        bpe_pieces = (
            piece
            for piece in spellings
            if model.merges and not self._is_user_defined[piece]
        )
        self._stages = {
            piece: self._merge_stages(spellings[piece]) for piece in bpe_pieces
        }
        self._known_pairs = np.full(PAIR_CACHE_SIZE, -1)
        self._may_follow = lru_cache(WINDOW)(self._stay_apart)
        self._longest = max(len(spelling.encode()) for spelling in spellings.values())
        reachable = {
            piece: spelling
            for piece, spelling in spellings.items()
            if self._stages.get(piece) != []
        }
        self._next_state, self._piece_at = _compile_trie(reachable)

        self._fallback_weight = FALLBACK_PENALTY - min(self._scores.values())
        self._fallback_ids = np.full(256, self.unknown_id)
        self.surfaces = [
            spellings.get(piece, "").encode() for piece in range(len(model.kinds))
        ]
        self.surfaces[self.unknown_id] = model.unknown_surface.encode()
        for piece in np.flatnonzero(np.array(model.kinds) == PieceType.BYTE):
            byte = int(model.spellings[piece][1:-1], 16)
            self._fallback_ids[byte], self.surfaces[piece] = piece, bytes([byte])

    def cuts(self) -> tuple[bytes, bytes]:
        """Return safe split characters: whitespace no piece has after a word, punctuation none has after a letter."""
        spellings = "\0".join(self._scores)

        def find_delimiters(lookbehind: str, candidates: str) -> bytes:
            inner_chars = set(re.findall(f"(?<={lookbehind}).", spellings, re.DOTALL))
            # Without byte fallback, consecutive unknown characters collapse into one id.
            known = (
                c
                for c in candidates
                if c in self._scores or self._fallback_ids[ord(c)] != self.unknown_id
            )
            return "".join(set(known) - inner_chars).encode()

        return find_delimiters("[^ \0]", " \n"), find_delimiters(
            "[A-Za-z]", string.punctuation
        )

    def encode(self, inputs: pa.Array) -> RaggedArray:
        """Return the piece ids on the shortest path for each input. Every input must be non-empty."""
        symbols = self._normalise(RaggedArray.from_binary(inputs))
        paths = _BestPaths(len(symbols.values))
        for window, arcs in self._lattices(symbols):
            depths = paths.depths(window, arcs)
            is_shallow = depths < SHARED_STEPS
            self._advance_side_by_side(paths, arcs.take(is_shallow), depths[is_shallow])
            self._advance_one_by_one(paths, arcs.take(~is_shallow))
        ends, pieces = paths.shortest()
        is_unknown = pieces == self.unknown_id
        offsets = np.searchsorted(ends, symbols.offsets, "right")
        is_repeated_unknown = is_unknown & np.roll(is_unknown, 1)
        is_repeated_unknown[offsets[offsets < len(pieces)]] = False
        return RaggedArray(
            pieces[~is_repeated_unknown],
            lengths_to_offsets(~is_repeated_unknown)[offsets],
        )

    def restore(self, ids: Iterable[int], runs: list[bytes]) -> str:
        """Decode `ids` from runs of their `surfaces`, stripping the prefix space added by the normaliser."""
        model, n_spaces = self._model, 0
        for piece in ids if model.adds_prefix or model.collapses_spaces else ():
            n_spaces += model.kinds[piece].is_spelled and model.spellings[
                piece
            ].startswith(model.space)
            if self.surfaces[piece] and not (
                model.collapses_spaces and model.spellings[piece] == model.space
            ):
                break
        return "".join(run.decode(errors="replace_each_byte") for run in runs)[
            n_spaces:
        ]

    def _normalise(self, inputs: RaggedArray) -> RaggedArray:
        """Normalise whitespace. State only propagates through runs of spaces, so this vectorises over all bytes."""
        data = inputs.values
        prev_bytes = np.roll(data, 1)
        prev_bytes[inputs.offsets[:-1]] = 0
        run_start = np.maximum.accumulate(
            np.where(prev_bytes == SPACE, 0, np.arange(len(data)))
        )
        states = np.where(prev_bytes[run_start] == TEXT_START, START, WORD)
        states = np.where(prev_bytes == SPACE, self._after_space[states], states)

        is_space = data == SPACE
        is_input = data != TEXT_START
        is_copied = is_input & ~is_space
        output_offsets = lengths_to_offsets(
            is_input * self._spaces_written[states, is_space.astype(int)] + is_copied
        )
        output = np.full(output_offsets[-1], SPACE, np.uint8)
        output[output_offsets[1:][is_copied] - 1] = data[is_copied]
        normalised = RaggedArray(output, output_offsets[inputs.offsets]).as_binary()
        return RaggedArray.from_binary(
            pc.replace_substring(normalised, self._model.space, " ")
        )

    def _lattices(self, symbols: RaggedArray) -> Iterator[tuple[range, _Arcs]]:
        """Yield windows aligned to UTF-8 character boundaries, each with the arcs that start in it."""
        size = len(symbols.values)
        char_starts = np.flatnonzero(symbols.values & 0xC0 != 0x80)
        window_starts = char_starts[
            char_starts.searchsorted(np.arange(0, size, WINDOW), "right") - 1
        ]
        windows = [
            range(start, stop)
            for start, stop in pairwise([*np.unique(window_starts), size])
        ]
        lattices = ((window, self._lattice(symbols, window)) for window in windows)
        if not (self._model.merges and self._is_user_defined.any()):
            return lattices
        forced = _ForcedArcs(
            (arcs.take(self._is_user_defined[arcs.piece]) for _, arcs in lattices), size
        )
        return (
            (window, forced.cleared(self._lattice(symbols, window)))
            for window in windows
        )

    def _lattice(self, symbols: RaggedArray, window: range) -> _Arcs:
        """Build a window's lattice: an arc per matching piece, plus fallback arcs for out-of-vocabulary characters."""
        data = symbols.values[window.start : window.stop + self._longest]
        offsets = np.clip(symbols.offsets - window.start, 0, len(data))
        input_ends = np.repeat(offsets[1:], np.diff(offsets))
        is_lead_byte = data & 0xC0 != 0x80
        starts = ends = np.flatnonzero(is_lead_byte[: len(window)])
        states = np.zeros(len(starts), int)
        matches = [np.empty((3, 0), int)]
        while len(starts):
            states = self._next_state[states, data[ends]]
            ends = ends + 1
            pieces = self._piece_at[states]
            matched = np.flatnonzero(pieces >= 0)
            matches.append([starts[matched], ends[matched], pieces[matched]])
            active = np.flatnonzero((states != 0) & (ends < input_ends[starts]))
            starts = starts[active]
            ends = ends[active]
            states = states[active]

        start, end, piece = np.concatenate(matches, axis=1)
        char_index = np.cumsum(is_lead_byte)
        in_vocabulary = np.zeros(len(data) + 1, bool)
        in_vocabulary[char_index[start[char_index[start] == char_index[end - 1]]]] = (
            True
        )
        oov = np.flatnonzero(~in_vocabulary[char_index[: len(window)]])
        fallback = (
            oov,
            oov + 1,
            self._fallback_ids[data[oov]],
            self._fallback_weight * is_lead_byte[oov],
        )
        start, end, piece, weight = map(
            np.append, (start, end, piece, self._weights[piece]), fallback
        )
        return _Arcs(start + window.start, end + window.start, piece, weight)

    def _advance_side_by_side(
        self, paths: _BestPaths, arcs: _Arcs, depths: np.ndarray
    ) -> None:
        """Relax arcs one depth at a time, vectorised across all segments between cut points."""
        order = np.argsort(depths.astype(np.uint8), kind="stable")
        for depth, (lo, hi) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths)))
        ):
            start, end, piece, weight = arcs.take(order[lo:hi])
            if depth:
                weight += paths.distance[start] + self._neighbour_weights(
                    paths.last_piece[start], piece
                )
            start, end, piece, weight = _Arcs(start, end, piece, weight).take(
                weight < paths.distance[end]
            )
            paths.distance[end], paths.last_piece[end], paths.previous[end] = (
                weight,
                piece,
                start,
            )

    def _advance_one_by_one(self, paths: _BestPaths, arcs: _Arcs) -> None:
        distance, last_piece, previous = map(
            memoryview, (paths.distance, paths.last_piece, paths.previous)
        )
        for start, end, piece, weight in zip(
            *map(memoryview, arcs.take(np.argsort(arcs.start, kind="stable")))
        ):
            weight += distance[start]
            if weight < distance[end] and self._may_follow(last_piece[start], piece):
                distance[end], last_piece[end], previous[end] = weight, piece, start

    def _neighbour_weights(
        self, left_pieces: np.ndarray, right_pieces: np.ndarray
    ) -> np.ndarray | float:
        """Return zero for valid bigrams, else infinity. Cache entries hold the pair with the result in the low bit."""
        if not self._model.merges:
            return 0.0
        n_pieces = len(self._weights)
        pairs = left_pieces.astype(np.int64) * n_pieces + right_pieces
        slots = splitmix64(pairs.view(np.uint64)).view(np.int64) & (PAIR_CACHE_SIZE - 1)
        cached = self._known_pairs[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            is_valid = np.array(
                [
                    self._stay_apart(*divmod(pair, n_pieces))
                    for pair in unique_pairs.tolist()
                ]
            )
            cached[misses] = self._known_pairs[slots[misses]] = (
                unique_pairs << 1 | is_valid
            )[inverse]
        return np.where(cached & 1, 0.0, inf)

    def _merge_stages(self, spelling: str) -> list[_MergeState]:
        """Return a piece's BPE merge states (highest score first, leftmost on ties), or [] if it is unreachable."""
        symbols, stages = list(spelling), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if max(scores) == -inf:
                return []
            stages.append(_MergeState(symbols[0], symbols[-1], max(scores)))
            index = scores.index(max(scores))
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*stages, _MergeState(symbols[0], symbols[0], -inf)]

    def _stay_apart(self, left_piece: int, right_piece: int) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. Byte pieces never merge."""
        if not (self._stages.get(left_piece) and self._stages.get(right_piece)):
            return True
        left_stages = iter(self._stages[left_piece])
        right_stages = iter(self._stages[right_piece])
        left = next(left_stages)
        right = next(right_stages)
        while True:
            boundary_score = self._scores.get(left.last + right.first, -inf)
            if left.next_score < boundary_score >= right.next_score:
                return False
            if left.next_score == right.next_score == -inf:
                return True
            if left.next_score >= right.next_score:
                left = next(left_stages)
            else:
                right = next(right_stages)


class _ForcedArcs:
    """Arcs that every path must take, selected from per-window candidates by leftmost-longest matching."""

    def __init__(self, candidates: Iterable[_Arcs], size: int):
        self._end_from = np.zeros(size, int)
        is_covered = np.zeros(size, bool)
        last_end = 0
        for arcs in candidates:
            for start, end, _, _ in zip(
                *arcs.take(np.lexsort((-arcs.end, arcs.start)))
            ):
                if start >= last_end:
                    self._end_from[start] = last_end = end
                    is_covered[start:end] = True
        self._taken_before = lengths_to_offsets(is_covered)

    def cleared(self, arcs: _Arcs) -> _Arcs:
        """Prune arcs that overlap a forced arc, keeping the forced arcs themselves."""
        is_disjoint = self._taken_before[arcs.start] == self._taken_before[arcs.end]
        return arcs.take(is_disjoint | (self._end_from[arcs.start] == arcs.end))


def _compile_normaliser(model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Build per-state tables: spaces emitted (before a copied byte, for a space), and the state after a space."""
    prefix = int(model.adds_prefix)
    if model.collapses_spaces:
        return np.array([[prefix, 0], [0, 0], [1, 0]]), np.array([START, GAP, GAP])
    return np.array([[prefix, prefix + 1], [0, 1]]), np.array([WORD, WORD])


def _compile_trie(spellings: dict[int, str]) -> tuple[np.ndarray, np.ndarray]:
    """Build a byte trie's transition table and per-state piece id (or -1). State 0 is both root and dead state."""
    encoded = {piece: spelling.encode() for piece, spelling in spellings.items()}
    prefixes = sorted(
        {
            spelling[:length]
            for spelling in encoded.values()
            for length in range(len(spelling) + 1)
        }
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    next_state = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    piece_at = np.full(len(states), -1)
    for prefix in prefixes[1:]:
        next_state[states[prefix[:-1]], prefix[-1]] = states[prefix]
    piece_at[[states[spelling] for spelling in encoded.values()]] = list(encoded)
    return next_state, piece_at
