"""Segment batches of texts into pieces using a Viterbi search vectorized across words."""

import functools
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.arrays import (
    binary_array,
    flatten_texts,
    list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_slices,
    is_run_start,
)
from tastemill.llm.pieces.character_map import CharacterMap
from tastemill.llm.pieces.index import NO_PIECE, PieceIndex, extend_keys
from tastemill.llm.pieces.merges import Transitions
from tastemill.llm.pieces.model import PieceType, PieceModel

# Subtracted from the minimum piece score for unknown characters, as defined by SentencePiece.
_UNKNOWN_PENALTY = 10.0
# Words per vectorized search; larger batches would not fit in the CPU cache.
_WORD_BATCH_SIZE = 4_096
# Words longer than this are searched individually, in windows (BPE models only).
_LONG_WORD_CHARS = 4_096
# Minimum pieces per window of a long word, and the overlap between consecutive windows.
_WINDOW_PIECES, _SHARED_PIECES = 64, 8


class Encoder:
    """Encodes text using lookup tables that take a few megabytes regardless of corpus size."""

    def __init__(self, model: PieceModel) -> None:
        vocab = {
            model.pieces[piece_id]: piece_id
            for piece_id in model.ids_of(PieceType.NORMAL)
        }
        self._dummy_prefix = model.dummy_prefix
        self._squeeze_spaces = model.squeeze_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._unknown = model.ids_of(PieceType.UNKNOWN)[0]
        self._byte_ids = np.array(
            [id_ for _, id_ in sorted(model.byte_ids().items())], np.int32
        )
        self._index = PieceIndex(vocab)
        self._longest = max(map(len, vocab), default=1)

        scores = np.array(model.scores)
        min_score = scores[list(vocab.values())].min(initial=0)
        self._transitions = None
        if model.by_merging:
            matchable = [piece if piece in vocab else None for piece in model.pieces]
            self._transitions = Transitions(matchable, model.scores, self._index)
            scores[~self._transitions.reachable] = -np.inf
        scores[self._unknown] = min_score - _UNKNOWN_PENALTY
        # NO_PIECE (-1) indexes the appended -inf entry.
        self._scores = np.append(scores, -np.inf)

        is_internal_pair = np.zeros((256, 256), bool)
        is_internal_pair[:, 0x80:0xC0] = True
        for pair in {
            pair for piece in vocab for pair in itertools.pairwise(piece.encode())
        }:
            is_internal_pair[pair] = True
        self._parts_words = ~is_internal_pair.ravel()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to a list of token ids.

        Texts are split into words between bytes that are never adjacent in any piece, including
        before a space. No piece can span these boundaries, so each distinct word is encoded once.
        """
        data, text_offsets = flatten_texts(self._normalized(texts))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._parts_words[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        if len(self._byte_ids):
            return list_array(ids, offsets)
        # Without byte fallback, collapse consecutive unknown characters into one unknown piece.
        keep_mask = (ids != self._unknown) | is_run_start(
            ids, offsets_to_parent_indices(offsets)
        )
        return list_array(ids[keep_mask], counts_to_offsets(keep_mask)[offsets])

    def _normalized(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        is_empty = pc.equal(texts, "")
        if self._character_map is not None:
            texts = self._character_map.apply(texts)
        if self._squeeze_spaces:
            texts = pc.replace_substring_regex(pc.utf8_trim(texts, " "), "  +", " ")
            is_empty = pc.equal(texts, "")
        if self._dummy_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(is_empty, "", " "), texts, ""
            )
        return texts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word to a list of token ids, batching words by character length."""
        data, byte_offsets = flatten_texts(words)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_lead_byte = data & 0xC0 != 0x80
        char_offsets = counts_to_offsets(is_lead_byte)
        starts = char_offsets[byte_offsets]
        lengths = np.diff(starts)
        length_order = np.argsort(lengths, kind="stable")

        piece_ending_at = np.empty(len(code_points), np.int32)
        for run in run_slices(lengths[length_order]):
            length = lengths[length_order[run.start]]
            use_windows = self._transitions is not None and length > _LONG_WORD_CHARS
            search = self._path_in_windows if use_windows else self._best_paths
            batch_size = 1 if use_windows else _WORD_BATCH_SIZE
            for batch_start in range(run.start, run.stop, batch_size):
                word_indices = length_order[
                    batch_start : min(batch_start + batch_size, run.stop)
                ]
                positions = starts[word_indices] + np.arange(length)[:, None]
                piece_ending_at[positions] = search(code_points[positions])

        piece_per_byte = piece_ending_at[char_offsets[1:] - 1]
        ids = np.where(is_lead_byte, piece_per_byte, NO_PIECE)
        if len(self._byte_ids):
            ids = np.where(piece_per_byte == self._unknown, self._byte_ids[data], ids)
        return list_array(
            ids[ids != NO_PIECE], counts_to_offsets(ids != NO_PIECE)[byte_offsets]
        )

    def _path_in_windows(self, word: np.ndarray) -> np.ndarray:
        """Run `_best_paths` over one long word in overlapping, cached windows (BPE models only).

        Caching makes long runs of one character or pattern cheap. Each window starts at a piece
        from the previous window and must reproduce it, which guarantees that all adjacent pairs
        are valid. On a mismatch, the whole word is searched instead.
        """

        @functools.lru_cache
        def search(window: bytes) -> np.ndarray:
            return self._best_paths(np.frombuffer(window, word.dtype)[:, None])

        path = np.empty(word.shape, np.int32)
        start = 0
        width = _WINDOW_PIECES * self._longest
        while True:
            window_path = search(word[start : start + width].tobytes())
            ends = np.flatnonzero(window_path != NO_PIECE)
            if start and window_path[ends[0]] != path[start + ends[0]]:
                return self._best_paths(word)
            path[start : start + width] = window_path
            if start + width >= len(word):
                return path
            start += ends[-_SHARED_PIECES - 1] + 1

    def _best_paths(self, code_points: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each character, or `NO_PIECE` if none ends there.

        Each input column holds one word. Ties are broken in favor of the longest last piece.
        """
        length, n_words = code_points.shape
        columns = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_piece = np.full((length + 1, n_words), self._unknown, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        keys = np.zeros((length, n_words), np.uint64)
        for end in range(1, length + 1):
            # Row i of the sliced arrays corresponds to the substring [starts.start + i, end).
            starts = slice(max(end - self._longest, 0), end)
            keys[starts] = extend_keys(keys[starts], code_points[end - 1])
            pieces = self._index.find(keys[starts])
            pieces[-1, pieces[-1] == NO_PIECE] = self._unknown
            path_scores = best_scores[starts] + self._scores[pieces]
            if self._transitions is not None:
                candidates = np.flatnonzero(path_scores > -np.inf)
                prev_pieces = last_piece[starts].take(candidates)
                allowed = self._transitions.allowed(
                    prev_pieces, pieces.take(candidates)
                )
                path_scores.put(candidates[~allowed], -np.inf)
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], last_piece[end] = (
                path_scores[best_rows, columns],
                pieces[best_rows, columns],
            )
            backpointers[end] = starts.start + best_rows

        on_path = np.zeros((length + 1, n_words), bool)
        ends = np.full(n_words, length)
        while ends.any():
            on_path[ends, columns] = True
            ends = backpointers[ends, columns]
        return np.where(on_path, last_piece, NO_PIECE)[1:]
