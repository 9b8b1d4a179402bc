"""Token ids of packed documents against the tokenizers library, on made-up odd texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from airshed.llm.packing import encode_texts, encoding


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files in TOKENIZER_DIR")
def test_ids_equal_the_tokenizers_library():
    folder = os.environ["TOKENIZER_DIR"]
    expected = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", " ", "plain words here", "two  spaces\n\n and\tlines \n", "end<|endoftext|>of text <|endoftext|>", "<|endoftext|",
             "It's 12,5 % — Ärger 中文 🎉", "a" * 5000, "x " * 3000 + "\r\n"]
    got = encode_texts(texts, encoding(os.path.join(folder, "byte_bpe_50k.tiktoken")))
    for text, ids in zip(texts, got):
        assert ids.tolist() == expected.encode(text, add_special_tokens=False).ids
