"""Load ``tokenizers`` vocabulary files and broadcast them to executors."""

import json
import os
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from barmill.llm.word_memo import WordTokenCache, byte_pairs
from barmill.sources.filesystem import open_file

_MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
# The split pattern of word-level BPE vocabularies. It never matches whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return f"{folder.rstrip('/')}/{name}"


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file. Raises if it is too large to broadcast."""
    with open_file(path) as file:
        if file.size() > _MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary.")
        return file.read()


def _is_word_local(step: dict | None) -> bool:
    """Check whether a normalizer or pre-tokenizer is known to process each word independently."""
    match step:
        case None | {"type": "NFC" | "NFD" | "Lowercase"}:
            return True
        case {"normalizers": steps} | {"pretokenizers": steps}:
            return all(map(_is_word_local, steps))
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return True
        case {"type": "ByteLevel"}:
            return not step["add_prefix_space"]
    return _splits_at_spaces(step)


def _splits_at_spaces(step: dict | None) -> bool:
    match step:
        case {"pretokenizers": [first, *_]}:
            return _splits_at_spaces(first)
        case {"type": "Whitespace"} | {"type": "ByteLevel", "use_regex": True}:
            return True
        case {"type": "Split", "behavior": "Removed", "invert": True}:
            return step["pattern"] == {"Regex": _WORD_PATTERN}
    return False


def _seams() -> np.ndarray:
    """Build the byte-pair lookup table of word boundaries.

    The supported pre-tokenizers split before whitespace, and between a letter and ``.,;:!?``.
    """
    boundaries = np.zeros((256, 256), bool)
    boundaries[ord(" ") + 1 :, list(string.whitespace.encode())] = True
    boundaries[np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))] = True
    return boundaries


def _may_span_words(added_token: dict, normalizes: bool) -> bool:
    """Check whether matching a special token can depend on both sides of a word boundary."""
    is_context_sensitive = added_token["rstrip"] or added_token["single_word"]
    has_boundary = _seams()[byte_pairs(added_token["content"])].any()
    return (
        is_context_sensitive
        or has_boundary
        or (normalizes and added_token["normalized"])
    )


class Vocabulary:
    """A tokenizer that neither truncates nor pads and adds no special tokens.

    Instances are broadcast, so each Python worker builds it once and reuses its cache across tasks.
    """

    def __init__(self, path: str) -> None:
        self._definition = read_vocabulary(path).decode()
        config = json.loads(self._definition)
        steps = config["normalizer"], config["pre_tokenizer"]
        added_tokens = config["added_tokens"]
        may_span_words = any(
            _may_span_words(token, normalizes=bool(steps[0])) for token in added_tokens
        )
        if may_span_words or not (
            all(map(_is_word_local, steps)) and _splits_at_spaces(steps[1])
        ):
            raise ValueError(
                f"{path} is not known to encode each word independently of the rest."
            )
        self.longest_special = max(
            (len(token["content"]) for token in added_tokens), default=0
        )

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, single-threaded because Spark already runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def memo(self) -> WordTokenCache:
        """A word-level cache around the tokenizer, for encoding batches of texts."""
        return WordTokenCache(self._encode_words, _seams())

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian 32-bit token ids with ``end_id`` after each text, and per-text counts."""
        ids, counts = self.memo.encode(texts)
        return np.insert(ids.astype("<u4"), np.cumsum(counts), end_id), counts + 1

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary on the driver and broadcast it. Executors need no access to the file."""
    return spark.sparkContext.broadcast(Vocabulary(path))
