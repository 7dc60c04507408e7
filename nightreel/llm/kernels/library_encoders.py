"""Chunk encoders for a `tokenizers` definition. Special tokens are encoded as ordinary text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from nightreel.llm.kernels.chunk_memo import ChunkCache, split_chunks

_PROBE_TEXT = (
    "It's one line.\nThen  two,\n\nthree \n\tand 1 234   more:\r\n(end-all) É́ x"
)
_LATIN_GREEK_CYRILLIC = range(0x530)


def id_encoder(definition: str) -> ChunkCache:
    """Build a cached encoder that returns token IDs."""
    encoder = _LibraryEncoder(definition)
    return ChunkCache(encoder.ids, encoder.splits_at_chunks())


def span_encoder(definition: str) -> ChunkCache:
    """Build a cached encoder that returns each token's code point span within its chunk."""
    encoder = _LibraryEncoder(definition)
    return ChunkCache(encoder.spans, encoder.splits_at_chunks())


class _LibraryEncoder:
    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = self._letter_spelling()
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = f"^ ?[{letters}]+$" if letters else "a^"

    def splits_at_chunks(self) -> bool:
        """Check whether text can safely be tokenized chunk by chunk.

        Tokenizers that add a prefix or merge across whitespace need the unsplit text.
        """
        chunks = split_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        chunk_pieces = [piece for chunk in chunks for piece in self._pieces(chunk)]
        return self._has_only_special_additions() and chunk_pieces == self._pieces(
            _PROBE_TEXT
        )

    def spans(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode(
            chunks, lambda enc: np.array(enc.offsets, np.int32).reshape(-1, 2)
        )

    def ids(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per chunk.

        Plain words go directly to the model, at a third of the cost of the full pipeline.
        """
        is_plain = np.array(pc.match_substring_regex(chunks, self._plain_word))
        mapped = "\0".join(np.array(chunks.filter(is_plain))).translate(self._spelling)
        plain_ids, plain_lengths = [], []
        for tokens in map(
            self._tokenizer.model.tokenize, mapped.split("\0") if mapped else []
        ):
            plain_ids += [token.id for token in tokens]
            plain_lengths.append(len(tokens))

        lengths = np.empty(len(chunks), np.int64)
        other_ids, lengths[~is_plain] = self._encode(
            chunks.filter(~is_plain), lambda enc: enc.ids
        )
        lengths[is_plain] = plain_lengths
        ids = np.empty(lengths.sum(), "<u4")
        plain_mask = np.repeat(is_plain, lengths)
        ids[plain_mask], ids[~plain_mask] = plain_ids, other_ids
        return ids, lengths

    def _encode(
        self, chunks: pa.Array, extract_values: Callable[[Encoding], object]
    ) -> tuple:
        texts = np.array(chunks).tolist()
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        chunk_ids = np.array(encoding.word_ids, np.int64)
        return extract_values(encoding), np.bincount(chunk_ids, minlength=len(chunks))

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize the text into the pieces passed to the model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [tok for tok, _ in splitter.pre_tokenize_str(text)]
        )

    def _has_only_special_additions(self) -> bool:
        return all(
            token.special
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

    def _letter_spelling(self) -> dict[int, str]:
        """Build a translation table from letters and the space to their pre-tokenized forms.

        The table is empty unless a word of these letters translates to a single pre-token and
        all added tokens are special.
        """
        letters = filter(str.isalpha, map(chr, _LATIN_GREEK_CYRILLIC))
        char_map = {
            ord(ch): pieces[0] for ch in letters if len(pieces := self._pieces(ch)) == 1
        }
        word = "".join(map(chr, [*char_map, *reversed(char_map)]))
        char_map[ord(" ")] = "".join(self._pieces(" a")).removesuffix(
            "".join(self._pieces("a"))
        )
        is_unsplit = all(
            self._pieces(s) == [s.translate(char_map)] for s in (word, f" {word}")
        )
        return char_map if is_unsplit and self._has_only_special_additions() else {}
