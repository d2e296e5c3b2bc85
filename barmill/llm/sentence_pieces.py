"""Encode and decode text with a SentencePiece BPE model, using dynamic programming over prefixes.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenation yields the same two pieces. So among all pieces that end at a given
position, exactly one is compatible with the last piece of the preceding prefix. An Aho-Corasick
automaton finds the candidates, a prefix table stores the compatible one for each position, and the
token IDs are recovered by backtracking.
"""

import codecs
import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barmill.llm.ragged import to_list_array, list_sums, slices_by_weight
from barmill.llm.texts import document_id, select_id_and_text, text_batches
from barmill.llm.vocabularies import read_vocabulary
from barmill.llm.word_memo import CACHE_BATCH_BYTES, WordTokenCache

_SPACE_MARK = "▁"
# Prefix table sentinel for the empty prefix, or one ending in an out-of-vocabulary character.
_NO_PIECE = -1
_PAIR_CACHE_SIZE = 1_000_000
_IDS_PER_SLICE = 1_000_000


class _Merge(NamedTuple):
    """One BPE step for a piece: its current first and last symbols, and the next merge's score."""

    first: str
    last: str
    score: float


def _replace_one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


class PieceModel:
    """A BPE model with byte fallback and no normalization other than adding a leading space.

    The SentencePiece library is used only to load the model and to encode one probe string, so
    that unsupported models are rejected.
    """

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._pieces: dict[int, str] = {}
        self._surfaces: list[bytes] = []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                self._surfaces.append(bytes.fromhex(piece[3:5]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self._surfaces.append(processor.decode([piece_id]).encode())
            else:
                self._pieces[piece_id] = piece
                self._surfaces.append(piece.encode())
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece_id, piece in self._pieces.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._merges: dict[int, list[_Merge] | None] = {}
        self._n_verdicts = 0

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file."""
        processor = SentencePieceProcessor(model_proto=read_vocabulary(path))
        probe_model = cls(processor)
        pieces = list(probe_model._scores)
        probe = "  ﬁ\t\U0010fffd " + "".join(pieces[:256] + pieces[::64])
        all_chars_in_vocab = set("".join(pieces)).issubset(pieces)
        if not all_chars_in_vocab or probe_model.encode(pa.array([probe]))[
            0
        ].as_py() != processor.encode(probe):
            raise ValueError(
                f"{path} is not a plain merge-type model with byte fallback."
            )
        return cls(processor)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        normalized = pc.replace_substring(texts, _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(normalized, ""),
            normalized,
            pc.utf8_replace_slice(normalized, 0, 0, " "),
        )
        return to_list_array(*self._memo.encode(prefixed))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token IDs. Null lists count as empty, and out-of-range IDs raise."""
        ids = id_lists.flatten().to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        surfaces, is_piece, is_byte = self._decoding_tables
        surface_lists = to_list_array(surfaces.take(ids), lengths)
        byte_strings = pc.binary_join(surface_lists, b"").to_pylist()
        special_counts = list_sums(~(is_piece | is_byte)[ids], lengths)
        texts = []
        for raw_bytes, n_special, row_ids in zip(
            byte_strings, special_counts, np.split(ids, np.cumsum(lengths))
        ):
            text = raw_bytes.decode(errors="replace")
            if n_special or "\ufffd" in text:
                text = self._decode_runs(row_ids)
            first_id = next(
                (piece_id for piece_id in row_ids if self._surfaces[piece_id]), None
            )
            texts.append(text.removeprefix(" ") if first_id in self._pieces else text)
        return pa.array(texts, pa.string())

    def _decode_runs(self, ids: np.ndarray) -> str:
        """Decode each run of byte tokens separately, replacing every invalid byte with U+FFFD."""
        codecs.register_error("replace_one_byte", _replace_one_byte)
        runs = (
            run for _, run in groupby(ids.tolist(), set(self._byte_ids).__contains__)
        )
        byte_strings = (
            b"".join(self._surfaces[piece_id] for piece_id in run) for run in runs
        )
        return "".join(
            raw_bytes.decode(errors="replace_one_byte") for raw_bytes in byte_strings
        )

    @cached_property
    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        ids = np.arange(len(self._surfaces))
        type_masks = np.isin(ids, list(self._pieces)), np.isin(ids, self._byte_ids)
        return pa.array(self._surfaces, pa.binary()), *type_masks

    @cached_property
    def _memo(self) -> WordTokenCache:
        """Word-level token cache. Words split between characters at byte pairs not in any piece."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        byte_pairs = {
            pair
            for piece_id in self._pieces
            for pair in pairwise(self._surfaces[piece_id])
        }
        is_boundary[tuple(zip(*byte_pairs))] = False
        return WordTokenCache(self._encode_words, is_boundary)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each piece to its ID, length and predecessor compatibility cache."""
        automaton = ahocorasick.Automaton()
        for piece_id, piece in self._pieces.items():
            automaton.add_word(piece, (piece_id, len(piece), {}))
        automaton.make_automaton()
        return automaton

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        if self._n_verdicts > _PAIR_CACHE_SIZE:
            self._n_verdicts = 0
            for _, _, pair_cache in self._automaton.values():
                pair_cache.clear()
        return [self._read_backwards(word, self._prefix_table(word)) for word in words]

    def _prefix_table(self, word: str) -> list[int]:
        """Return the last piece ID of each prefix, by end index. Index -1 is the empty prefix."""
        table = [_NO_PIECE] * (len(word) + 1)
        resolved_end = None
        for end, (piece_id, length, pair_cache) in self._automaton.iter(word):
            if end != resolved_end:
                prev_id = table[end - length]
                is_compatible = pair_cache.get(prev_id)
                if is_compatible is None:
                    is_compatible = pair_cache[prev_id] = self._compatible(
                        prev_id, piece_id
                    )
                    self._n_verdicts += 1
                if is_compatible:
                    table[end], resolved_end = piece_id, end
        return table

    def _read_backwards(self, word: str, table: list[int]) -> list[int]:
        ids, end = [], len(word) - 1
        while end >= 0:
            piece_id = table[end]
            if piece_id == _NO_PIECE:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                ids.append(piece_id)
                end -= len(self._pieces[piece_id])
        return ids[::-1]

    def _compatible(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges by score and check that no cross-boundary merge wins."""
        right_merges = self._merges_of(right_id)
        if right_merges is None or left_id == _NO_PIECE:
            return right_merges is not None
        left_steps = iter(self._merges_of(left_id))
        right_steps = iter(right_merges)
        left, right = next(left_steps), next(right_steps)
        while True:
            boundary_score = self._scores.get(left.last + right.first, -math.inf)
            # Ties are broken in favor of the leftmost merge.
            if boundary_score > left.score and boundary_score >= right.score:
                return False
            if left.score == right.score == -math.inf:
                return True
            if left.score >= right.score:
                left = next(left_steps)
            else:
                right = next(right_steps)

    def _merges_of(self, piece_id: int) -> list[_Merge] | None:
        """Return the merges that build a piece, or None if its characters merge differently."""
        if piece_id not in self._merges:
            symbols, merges = list(self._pieces[piece_id]), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = max(scores, default=-math.inf)
                merges.append(_Merge(symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._merges[piece_id] = merges if len(symbols) == 1 else None
        return self._merges[piece_id]


def encode_pieces(
    docs: DataFrame, model_file: str, decode_again: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS or EOS.

    If ``decode_again`` is set, the round-tripped text is added as ``decoded``. Null and empty texts
    have no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded normally. Extra
    columns are ignored, and an empty DataFrame produces no rows. No shuffle is required.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        PieceModel.read(model_file)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, CACHE_BATCH_BYTES):
            ids = model_broadcast.value.encode(batch["text"])
            decoded = (
                {"decoded": model_broadcast.value.decode(ids)} if decode_again else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``decoded``. Null lists count as empty."""
    model_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        PieceModel.read(model_file)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_counts = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for row_slice in slices_by_weight(token_counts, _IDS_PER_SLICE):
                decoded = model_broadcast.value.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                )

    return encoded_df.select(document_id(), "ids").mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )
