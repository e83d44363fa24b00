import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gaugeflow.llm import queries
from gaugeflow.llm.encoder import ID_TYPE, TextEncoder
from gaugeflow.llm.tasks import resolve_tokenizer_path

text_fragments = st.sampled_from(
    [*" \n\x0b\xa0\x1c'.,!#ÉÿßµªΣİ\u0301\u030cJs1", "  ", "'LL", "The", "<|endoftext|>"]
    + [" \u2003", " \u3000", " \x85", " \u2014", "\n\n "]
)


@pytest.fixture(scope="module", params=["by word", "byte level", "neither"])
def library(request) -> Tokenizer:
    filename = (
        queries.WORD_BPE_FILE if request.param == "by word" else queries.BYTE_BPE_FILE
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(filename))
    if request.param == "neither":
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    return tokenizer


@pytest.fixture(scope="module")
def encoder(library) -> TextEncoder:
    return TextEncoder(library)


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(text_fragments | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_token_ids_match_reference_tokenizer(library, encoder, texts):
    actual = encoder.encode(pa.array(["left out", *texts])[1:]).to_pylist()
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == expected
