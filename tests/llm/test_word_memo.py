"""Test that the word cache matches the tokenizer in any script and encodes in small batches."""

import unicodedata

import pyarrow as pa
import pytest

from barmill.llm import queries
from barmill.llm.vocabularies import Vocabulary, resolve_vocabulary_path


@pytest.fixture(params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY])
def vocabulary(request):
    return Vocabulary(resolve_vocabulary_path(request.param))


def assert_same_ids(vocabulary, texts):
    expected = vocabulary.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids, counts = vocabulary.memo.encode(pa.array(texts))
    assert counts.tolist() == [len(encoding) for encoding in expected]
    assert ids.tolist() == [token for encoding in expected for token in encoding.ids]


def test_ids_match_tokenizer_for_any_character_before_whitespace(vocabulary):
    chars = [
        chr(code_point)
        for code_point in [*range(0x80, 0x3100), *range(0xFE00, 0x10100)]
    ]
    chars = [char for char in chars if unicodedata.category(char) not in ("Lo", "Cn")]
    assert_same_ids(vocabulary, [f"{char}\n\na {char}  b{char} " for char in chars])


@pytest.mark.parametrize("stop", ["。", "」", "…", "»"])
def test_long_text_without_spaces_is_encoded_in_small_batches(
    vocabulary, monkeypatch, stop
):
    batch_sizes = []
    encode_words = vocabulary._encode_words

    def spy_encode_words(words):
        batch_sizes.append(len("".join(words).encode()))
        return encode_words(words)

    monkeypatch.setattr(vocabulary, "_encode_words", spy_encode_words)
    text = "".join(f"第{line}行{'山水风云' * 6}{stop}\n" for line in range(1000))
    assert_same_ids(vocabulary, [text])
    assert max(batch_sizes) < len(text.encode()) / 4
    batch_sizes.clear()
    assert_same_ids(vocabulary, [text])
    assert batch_sizes == []
