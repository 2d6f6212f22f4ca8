import os
import random

import pytest
from tokenizers import Tokenizer

from veilink.llm.bpe import WordBpe
from veilink.llm.token_counts import TokenCounter


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    # Invented texts with white space, signs, special tokens and letters of many scripts.
    mixed = ["".join(rng.choice("abAB '<|>.é1 \n") for _ in range(rng.randint(1, 300))) for _ in range(200)]
    wide = "".join(chr(rng.choice([rng.randint(1, 0xD7FF), rng.randint(0xE000, 0x1FFFF)])) for _ in range(5000))
    fixed = ["", " ", "Σίσυφος ΣΑΣ", "<|endoftext|>hi<|startoftext|> <|ENDOFTEXT|>", "don't\x1cfoo\x85bar", "日本語 😀👍🏽"]
    return [*fixed, wide, "a" * 3000, " " * 900 + "x", "lol " * 2000, *mixed]


@pytest.mark.parametrize("chunk,overlap", [(100_000, 1_000), (200, 20), (40, 10)])
def test_spliced_counts_equal_the_library(texts, chunk, overlap):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    expected = [len(library.encode(t, add_special_tokens=False)) for t in texts]
    assert TokenCounter(path("byte_bpe_50k.json"), chunk, overlap).count(texts).tolist() == expected


def test_ids_and_decoded_text_equal_the_library(texts):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    own = WordBpe(path("word_bpe_49k.json"))
    for _ in range(2):  # the second time from known chunks
        assert own.encode(texts).to_pylist() == expected
    decoded = [library.decode(ids, skip_special_tokens=False) for ids in expected]
    assert own.decode(own.encode(texts)).to_pylist() == decoded


def test_other_kinds_of_tokenizer_are_refused():
    with pytest.raises(ValueError):
        TokenCounter(path("word_bpe_49k.json"))
