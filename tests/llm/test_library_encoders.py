"""Test that chunked encoding matches the library's full-text encoding across tokenizers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from nightreel.llm.kernels.library_encoders import id_encoder
from tests.llm.corpus import library_tokenizer

EDGE_CASE_TEXT = st.text(" \n\t\x1c\x85 ̸́가aeBΣİß's1.,<=é漢", max_size=30)


def prefixed(tokenizer):
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)


def split_at_capitals(tokenizer):
    split = pre_tokenizers.Split(Regex(r" ?\p{Lu}?\p{Ll}+|\.\n*"), "isolated")
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, byte_level])


def stripped(tokenizer):
    tokenizer.normalizer = normalizers.Strip()


@pytest.fixture(
    scope="module",
    params=[
        ("byte_bpe_50k.json", None),
        ("word_bpe_49k.json", None),
        ("byte_bpe_50k.json", prefixed),
        ("byte_bpe_50k.json", split_at_capitals),
        ("byte_bpe_50k.json", stripped),
        ("byte_bpe_50k.json", lambda tokenizer: tokenizer.add_tokens(["a e", "ee"])),
    ],
)
def encoders(request):
    filename, customize = request.param
    tokenizer = Tokenizer.from_str(library_tokenizer(filename).to_str())
    if customize:
        customize(tokenizer)
    encoder = id_encoder(tokenizer.to_str())
    assert len(encoder.encode(pa.array(["two words"])).chunks) == (
        1 if customize else 2
    )
    return encoder, tokenizer


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT | st.text(st.characters(max_codepoint=0x600)),
        min_size=1,
        max_size=4,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(pa.array(texts))
    actual = [ids.tolist() for ids in np.split(encoded.values, encoded.offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
