"""Byte-level BPE as a tree reduction over a monoid.

Encodings form a monoid: joining the encodings of two adjacent byte strings gives the encoding of their concatenation.
Each piece is therefore split recursively into halves, which repeat far more often than whole words and are cached.

The join relies on one invariant. A token pair is stable if running BPE on its bytes alone yields the same two
tokens. If every adjacent pair in a sequence is stable, the sequence is the encoding of its bytes: the first merge
to cross a token boundary would also have been chosen when encoding that pair alone. So after re-encoding a window
around the join boundary, stable pairs at both edges of the window guarantee that no token outside it changes.
"""

import base64
import heapq
from collections.abc import Callable, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardtally.llm.arrays import to_list_array, pack_ids
from wardtally.llm.corpus import select_texts
from wardtally.llm.splitting import make_splitter
from wardtally.llm.tasks import Batches, map_slices
from wardtally.llm.vocabulary import Vocabulary
from wardtally.llm.word_cache import Encoded, WordCache, flatten_id_lists

# The pre-tokenization pattern published with the 50k byte-level rank files. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES, _LEAF_IDS = 6, 1024
_REMEMBERED, _LONGEST_REMEMBERED = 340_000, 32

TokenIds = tuple[int, ...]


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row with a `.tiktoken` rank file and return `doc_id` and `token_ids`, without special tokens.

    Null or empty text yields no tokens, and long text is not truncated. Ties between merges of equal rank go to the
    leftmost. Document ids and duplicate rows are preserved, other columns are ignored, and empty input gives an
    empty result. No shuffle is required.
    """
    encode = partial(
        _encode_batches, Vocabulary.load(docs.sparkSession, ranks_path), pattern
    )
    return map_slices(select_texts(docs), encode, "doc_id long, token_ids array<int>")


def decode_ids(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ids to bytes and return `doc_id`, `token_ids` and `decoded`.

    A null list is treated as empty. `decoded` is null if any token id is null or missing from the rank file. Rows are
    otherwise handled as in `encode_texts`.
    """
    token_ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
    tokens_df = encoded_df.select(
        F.col("doc_id").cast("long"), token_ids.alias("token_ids")
    )
    decode = partial(
        _decode_batches, Vocabulary.load(encoded_df.sparkSession, ranks_path)
    )
    return map_slices(
        tokens_df,
        decode,
        "doc_id long, token_ids array<int>, decoded binary",
        sized_by="token_ids",
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, packed: bool = False
) -> DataFrame:
    """Run the equivalent of `encode_texts` then `decode_ids`, using one Python worker per task instead of two.

    If `packed` is true, `token_ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, ranks_path)

    def encode_and_decode(slices: Batches) -> Batches:
        for batch in _decode_batches(
            vocabulary, _encode_batches(vocabulary, pattern, slices)
        ):
            yield (
                batch.set_column(1, "token_ids", pack_ids(batch["token_ids"]))
                if packed
                else batch
            )

    schema = (
        f"doc_id long, token_ids {'binary' if packed else 'array<int>'}, decoded binary"
    )
    return map_slices(select_texts(docs), encode_and_decode, schema)


def _encode_batches(vocabulary: Vocabulary, pattern: str, slices: Batches) -> Batches:
    encode = _build_text_encoder(vocabulary, pattern)
    for batch in slices:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": to_list_array(*encode(batch["text"])),
            }
        )


def _decode_batches(vocabulary: Vocabulary, slices: Batches) -> Batches:
    codec = _load_codec(vocabulary)

    def decode_list(ids: pa.ListScalar) -> bytes | None:
        try:
            return codec.decode(ids.values.to_numpy(zero_copy_only=False).tolist())
        except KeyError:
            return None

    for batch in slices:
        yield batch.append_column(
            "decoded", pa.array(map(decode_list, batch["token_ids"]), pa.binary())
        )


@lru_cache(maxsize=1)
def _load_codec(vocabulary: Vocabulary) -> "RankCodec":
    entries = map(bytes.split, vocabulary.content.value.splitlines())
    return RankCodec({base64.b64decode(token): int(rank) for token, rank in entries})


@lru_cache(maxsize=1)
def _build_text_encoder(
    vocabulary: Vocabulary, pattern: str
) -> Callable[[pa.Array], Encoded]:
    """Build a batch encoder. Only `SPLIT_PATTERN` uses `WordCache`, as other patterns may match across its splits."""
    encode_piece = _load_codec(vocabulary).encode_piece
    split = make_splitter(pattern)

    def encode(texts: list[str]) -> Encoded:
        return flatten_id_lists(
            [
                [rank for piece in split(text) for rank in encode_piece(piece.encode())]
                for text in texts
            ]
        )

    return (
        WordCache(encode).encode
        if pattern == SPLIT_PATTERN
        else lambda texts: encode(texts.to_pylist())
    )


class RankCodec:
    """BPE encoder and decoder backed by a rank table, which must have a token for each byte value in the input."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._merged = _BoundedCache(self.merge)

    def encode_piece(self, data: bytes) -> TokenIds:
        """Encode one match of the split pattern. A piece that is already in the vocabulary is not split."""
        return (self._ranks[data],) if data in self._ranks else self.reduce(data)

    def reduce(self, data: bytes) -> TokenIds:
        """Recursively encode both halves and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        # Tokens of one repeated byte have power-of-two lengths, so split long runs at multiples of 64.
        middle = len(data) // 128 * 64 or len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine two encodings, doubling the re-encoded window at their boundary until both its edges are stable."""
        if self._is_stable(left, right):
            return left + right
        radius = 1
        while True:
            head, tail = left[:-radius], right[radius:]
            window = self._merged[self.decode(left[-radius:] + right[:radius])]
            if self._is_stable(head, window) and self._is_stable(window, tail):
                return head + window + tail
            radius *= 2

    def decode(self, ids: Sequence[int]) -> bytes:
        """Recursively decode both halves and concatenate the results."""
        if len(ids) <= _LEAF_IDS:
            return b"".join(map(self._tokens.__getitem__, ids))
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])

    def merge(self, data: bytes) -> TokenIds:
        """Run standard BPE on a leaf or window: repeatedly merge the adjacent pair with the lowest rank."""
        size, ranks = len(data), self._ranks
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        heap = []

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and (rank := ranks.get(data[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, size):
            push_candidate(middle - 1, middle, middle + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), start, end)
                push_candidate(start, end, end_by_start.get(end))
        return tuple(ranks[data[start:end]] for start, end in end_by_start.items())

    def _is_stable(self, left: TokenIds, right: TokenIds) -> bool:
        if not left or not right:
            return True
        return self._merged[self._tokens[left[-1]] + self._tokens[right[0]]] == (
            left[-1],
            right[0],
        )


class _BoundedCache(dict):
    """Size-limited memoization cache that only stores results for short keys."""

    def __init__(self, function: Callable[[bytes], TokenIds]):
        super().__init__()
        self._function = function

    def __missing__(self, key: bytes) -> TokenIds:
        value = self._function(key)
        if len(key) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                # Frequent keys tend to be inserted early, so evict the newer half.
                for _ in range(_REMEMBERED // 2):
                    self.popitem()
            self[key] = value
        return value
