"""Texts are cut into words before they are tokenized, and still get the ids of the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripyard.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def ids(raw: bytes) -> list[int]:
    return np.frombuffer(raw, dtype="<u4").tolist()


def test_ids_equal_those_of_whole_texts(tokenizer_file):
    # Made-up texts of pieces that test every kind of cut.
    rng = random.Random(2)
    pieces = ["word", "Éléphant", "don't", "e.g.", "...", "?!", ",", ".", ":", " ", "  ", "\n", "\n\n ", "\t", "42", "3.14", "x_y", " ", "　", "中文", "á", "'s", "l'eau", "<b>", "🙂"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(2000)]
    plain = Tokenizer.from_file(tokenizer_file)
    encoded = token_files.DocumentEncoder(tokenizer_file).encode(texts)
    for text, raw in zip(texts, encoded, strict=True):
        assert ids(raw) == [*plain.encode(text, add_special_tokens=False).ids, 0], text


def test_names_of_special_tokens_inside_texts(tokenizer_file):
    plain = Tokenizer.from_file(tokenizer_file)
    text = "before<|endoftext|>after. <|endoftext|>"
    wanted = plain.encode(text, add_special_tokens=False).ids
    (as_is,) = token_files.DocumentEncoder(tokenizer_file).encode([text])
    (spelt,) = token_files.DocumentEncoder(tokenizer_file, spell_out=True).encode([text])
    assert ids(as_is) == [*wanted, 0] and wanted.count(50256) == 2
    assert 50256 not in ids(spelt) and plain.decode(ids(spelt)[:-1]) == text


def test_new_words_are_tokenized_many_at_once(tokenizer_file):
    # Made-up words: letters alone, so that they can share one text.
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéüß", k=rng.randint(1, 12))) for _ in range(3000)]
    encoder = token_files.DocumentEncoder(tokenizer_file)
    plain, sent = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    (raw,) = encoder.encode([" ".join(words)])
    assert ids(raw) == [*plain.encode(" ".join(words), add_special_tokens=False).ids, 0]
    assert len(sent) < 100


def test_special_tokens_of_letters_next_to_other_words(tokenizer_file):
    encoder = token_files.DocumentEncoder(tokenizer_file)
    encoder.tokenizer.add_special_tokens(["STOP"])
    text = "we go on until STOP is said and then STOP again"
    (raw,) = encoder.encode([text])
    assert ids(raw) == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_an_encoder_outlives_its_task(tokenizer_file):
    assert token_files.load_encoder(tokenizer_file) is token_files.load_encoder(tokenizer_file)
