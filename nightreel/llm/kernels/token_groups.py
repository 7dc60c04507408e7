"""Encode texts with two tokenizers and align the tokens into groups at shared boundaries."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nightreel.llm.kernels.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_byte_buffer,
)
from nightreel.llm.kernels.chunk_memo import ChunkCache
from nightreel.llm.kernels.library_encoders import id_encoder

_PROBE_TEXT = " It's one line.\nThen  two,\r\n\tand 1 234   more: (end-all) É́ ﬁ 漢字 "

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Delimiters in serialized groups: between ids, between the two sides, and between groups.
_MARKS = ",|;"


class Side(NamedTuple):
    """One tokenizer's token ids, with the offsets that delimit each text or group."""

    ids: np.ndarray
    offsets: np.ndarray

    def distinct(self) -> tuple["Side", np.ndarray]:
        """Return the distinct ids in each segment and their counts."""
        keys = segment_ids(self.offsets).astype(np.int64) << 32 | self.ids
        keys, counts = np.unique(keys, return_counts=True)
        sizes = np.bincount(keys >> 32, minlength=len(self.offsets) - 1)
        return Side(keys.astype(np.uint32), lengths_to_offsets(sizes)), counts


class TokenGroups(NamedTuple):
    """Both tokenizers' ids by aligned group, with each text's offset into the groups."""

    a: Side
    b: Side
    offsets: np.ndarray

    def links(self, b_vocab_size: int, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted distinct keys (a * `b_vocab_size` + b) * `stride` + text, with link counts.

        Ids are deduplicated within each group before pairing, so long repeats have linear cost.
        """
        (a, a_counts), (b, b_counts) = self.a.distinct(), self.b.distinct()
        group_ids = segment_ids(a.offsets)
        fanout = np.diff(b.offsets)[group_ids]
        b_indices = concat_ranges(b.offsets[group_ids], fanout)
        keys = (
            a.ids * np.int64(b_vocab_size * stride)
            + segment_ids(self.offsets)[group_ids]
        )
        keys = keys.repeat(fanout) + (b.ids * np.int64(stride))[b_indices]
        counts = a_counts.repeat(fanout) * b_counts[b_indices]
        unique_keys, link_counts = np.unique(keys, return_counts=True)
        np.add.at(
            link_counts,
            unique_keys.searchsorted(keys[counts > 1]),
            counts[counts > 1] - 1,
        )
        return unique_keys, link_counts


class Aligner:
    """Aligns tokens from a byte-level `tokenizers` definition (A) and a SentencePiece model (B)."""

    def __init__(self, sources: tuple[str, bytes]):
        definition, model = sources
        self._a = id_encoder(definition)
        self._a_bytes = _vocab_bytes(definition)
        self._b = _PieceEncoder(model)
        ids = range(max(len(self._a_bytes), len(self._b.piece_bytes)))
        id_strings = [
            f"{token_id}{delimiter}" for token_id in ids for delimiter in _MARKS
        ]
        self._numerals = pa.array(id_strings, pa.large_string())

    def groups(self, texts: pa.Array) -> TokenGroups:
        """Align space-prefixed texts. Texts that are empty or fail to round-trip get no tokens."""
        texts = texts.cast(pa.large_string())
        prefixed = pc.utf8_replace_slice(texts, 0, 0, " ")
        encoded = self._a.encode(prefixed)
        sides = Side(encoded.values, encoded.offsets), self._b.encode(prefixed)
        is_valid, lengths = np.array(pc.not_equal(texts, "")), []
        for side, token_bytes in zip(sides, (self._a_bytes, self._b.piece_bytes)):
            data, bounds = to_byte_buffer(token_bytes.take(side.ids))
            decoded = to_binary_array(data, bounds[side.offsets])
            is_valid &= np.array(pc.equal(decoded, prefixed.cast(pa.large_binary())))
            lengths.append(np.diff(bounds))

        masks = [is_valid.repeat(np.diff(side.offsets)) for side in sides]
        ends = [
            lengths_to_offsets(length[mask]) for length, mask in zip(lengths, masks)
        ]
        boundary_counts = np.zeros(ends[0][-1] + 1, np.uint8)
        for end in ends:
            boundary_counts[end] += 1
        splits = [np.flatnonzero(boundary_counts[end] == 2) for end in ends]
        text_ends = lengths_to_offsets(pc.binary_length(prefixed).to_numpy() * is_valid)
        a, b = (
            Side(side.ids[mask], split)
            for side, mask, split in zip(sides, masks, splits)
        )
        return TokenGroups(a, b, ends[0][splits[0]].searchsorted(text_ends))

    def spelled(self, groups: TokenGroups) -> pa.Array:
        """Serialize each text's groups in the format `a1,a2|b1;a3|b2,b3`."""
        a, b, offsets = groups
        codes = np.empty(len(a.ids) + len(b.ids), np.uint32)
        for side, shifts, delimiter in (a, b.offsets[:-1], "|"), (
            b,
            a.offsets[1:],
            ";",
        ):
            side_codes = side.ids * np.uint32(len(_MARKS))
            side_codes[side.offsets[1:] - 1] += _MARKS.index(delimiter)
            codes[np.arange(len(side_codes)) + shifts.repeat(np.diff(side.offsets))] = (
                side_codes
            )
        data, bounds = to_byte_buffer(self._numerals.take(codes))
        texts = to_binary_array(data, bounds[a.offsets[offsets] + b.offsets[offsets]])
        return pc.ascii_rtrim(texts.view(pa.large_string()), ";")


class _PieceEncoder:
    """Encodes texts that already have the leading space SentencePiece would add.

    No token can span a byte pair that occurs in no piece. Texts are split at every such pair, so
    each distinct word is encoded only once. Splitting is disabled if the model normalizes text.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        pieces = [
            self._spelling(piece_id) for piece_id in range(self._model.get_piece_size())
        ]
        self.piece_bytes = pa.array(pieces, pa.large_binary())
        self._holds_together = np.zeros((256, 256), bool)
        self._holds_together[:, 0x80:0xC0] = True
        for piece in pieces:
            self._holds_together[list(piece[:-1]), list(piece[1:])] = True
        decoded = b"".join(
            pieces[piece_id] for piece_id in self._model.encode(_PROBE_TEXT)
        )
        self._may_cut = (
            decoded == f" {_PROBE_TEXT}".encode() and not self._holds_together[0].any()
        )
        self._holds_together |= not self._may_cut
        self._memo = ChunkCache(self._ids, may_cut=False)

    def encode(self, texts: pa.Array) -> Side:
        data, bounds = to_byte_buffer(texts)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._holds_together.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        encoded = self._memo.encode(
            to_binary_array(data, splits).view(pa.large_string())
        )
        return Side(encoded.values, encoded.offsets[splits.searchsorted(bounds)])

    def _ids(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks. A NUL prefix, which never merges, isolates the space the model adds."""
        prefix, num_replaced = ("\0", 0) if self._may_cut else ("", 1)
        texts = np.array(
            pc.utf8_replace_slice(chunks, 0, num_replaced, prefix)
        ).tolist()
        prefix_ids, *chunk_ids = self._model.encode([prefix, *texts], num_threads=1)
        ids = pc.list_slice(pa.array(chunk_ids, pa.list_(pa.uint32())), len(prefix_ids))
        return ids.values.to_numpy(), np.diff(ids.offsets)

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()


def _vocab_bytes(definition: str) -> pa.Array:
    """Return the raw bytes of each token in a byte-level vocabulary, indexed by id."""
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE)
    byte_map = {chr(byte): bytes([byte]) for byte in _PRINTABLE}
    byte_map |= {
        chr(codepoint): bytes([byte])
        for codepoint, byte in enumerate(unprintable, 0x100)
    }
    id_to_token = {
        i: token for token, i in Tokenizer.from_str(definition).get_vocab().items()
    }
    tokens = (id_to_token.get(i, "") for i in range(max(id_to_token) + 1))
    decoded = [
        b"".join(byte_map.get(char) or char.encode() for char in token)
        for token in tokens
    ]
    return pa.array(decoded, pa.large_binary())
