"""Load vocabulary files and encode text efficiently with SentencePiece or Hugging Face tokenizers."""

import hashlib
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from wardtally.llm.arrays import lengths_to_offsets, concat_ranges
from wardtally.llm.word_cache import WORD_ENDS, Encoded, WordCache, flatten_id_lists

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_MAX_FILE_BYTES = 256 << 20
_WORDS_PER_CALL = 128
_PROBE_TEXT = "It's one  of the\n 12 345 (odd) Ünïts, in a  row. \t日本 語 to be"


@dataclass(frozen=True)
class Vocabulary:
    """A size-limited vocabulary file, broadcast so that executors do not need a local copy."""

    suffix: str
    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, file: str) -> "Vocabulary":
        """Load a vocabulary from a path, or from a file name relative to the `TOKENIZER_DIR` environment variable."""
        path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        content = path.read_bytes()
        return cls(
            path.suffix,
            hashlib.sha256(content).hexdigest(),
            spark.sparkContext.broadcast(content),
        )

    @property
    def version(self) -> str:
        """A digest of the file contents and the tokenizer library's name and version."""
        library = sentencepiece if self.suffix == ".model" else tokenizers
        return hashlib.sha256(
            f"{self.digest} {library.__name__} {library.__version__}".encode()
        ).hexdigest()

    @property
    def collapses_white_space(self) -> bool:
        """Whether the tokenizer's normalizer collapses each run of whitespace into a single space."""
        if self.suffix != ".json":
            return False
        normalizer = json.loads(self.content.value)["normalizer"] or {}
        steps = normalizer.get("normalizers", [normalizer])
        return {
            "type": "Replace",
            "pattern": {"Regex": r"\s+"},
            "content": " ",
        } in steps

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the flattened token IDs and the token count per text, without adding special tokens."""
        return _load_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _load_encoder(vocabulary: Vocabulary) -> "_PieceEncoder | _WordEncoder":
    encoder_cls = _PieceEncoder if vocabulary.suffix == ".model" else _WordEncoder
    return encoder_cls(vocabulary.content.value)


class _PieceEncoder:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> Encoded:
        return flatten_id_lists(self._model.encode(texts.to_pylist(), num_threads=1))


class _WordEncoder:
    """An encoder that caches per-word results for byte-level tokenizers and encodes whole texts otherwise."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Added tokens are matched first, so their characters must not be treated as word boundaries.
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._words = WordCache(self._encode_words, WORD_ENDS.difference(added_chars))
        self._splits_at_words = (
            "ByteLevel" in repr(self._tokenizer.pre_tokenizer)
            and " " not in added_chars
            and np.array_equal(
                self._words.encode(pa.array([_PROBE_TEXT]))[0],
                self._encode_whole([_PROBE_TEXT])[0],
            )
        )

    def encode(self, texts: pa.Array) -> Encoded:
        return (
            self._words.encode(texts)
            if self._splits_at_words
            else self._encode_whole(texts.to_pylist())
        )

    def _encode_whole(self, texts: list[str]) -> Encoded:
        return flatten_id_lists(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
        )

    def _encode_words(self, words: list[str]) -> Encoded:
        """Encode words, concatenating those whose tokens cannot merge, since per-call overhead dominates."""
        isolated = np.array(
            [word[0] != " " or word[-1].isspace() for word in words], bool
        )
        groups = self._encode_chained(
            list(compress(words, ~isolated))
        ), self._encode_whole(list(compress(words, isolated)))
        ids, lengths = map(np.concatenate, zip(*groups))
        positions = np.argsort(np.argsort(isolated, kind="stable"))
        return (
            ids[
                concat_ranges(
                    lengths_to_offsets(lengths)[positions], lengths[positions]
                )
            ],
            lengths[positions],
        )

    def _encode_chained(self, words: list[str]) -> Encoded:
        offsets = lengths_to_offsets(list(map(len, words)))
        ids = []
        token_ends = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                "".join(words[start : start + _WORDS_PER_CALL]),
                add_special_tokens=False,
            )
            ids += encoded.ids
            token_ends.append([end for _, end in encoded.offsets])
        token_ends, token_counts = flatten_id_lists(token_ends)
        word_indices = np.searchsorted(
            offsets[1:],
            token_ends + np.repeat(offsets[:-1:_WORDS_PER_CALL], token_counts),
        )
        return np.array(ids, np.int32), np.bincount(word_indices, minlength=len(words))
