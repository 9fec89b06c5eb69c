"""Count byte-pair encoding (BPE) tokens without materializing them.

Each pre-tokenized piece starts as a linked list of byte symbols. A min-heap yields the adjacent
pair with the lowest rank, which is merged, until no mergeable pair remains. The token count is the
initial symbol count minus the number of merges. This runs in O(n log n) even for a single very
long word. Counting is a projection, so it requires no shuffle.
"""

import json
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count, islice

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wickline.llm.expressions import or_empty
from wickline.llm.workers import broadcast_tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
WORD_CACHE_SIZE = 1_390_000
PIECE_CACHE_SIZE = 170_000
MAX_CACHE_KEY_LENGTH = 48

_NO_SYMBOL = -1
# Heap entries pack a pair's 1-based rank (high bits) and left symbol's position (low bits).
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each input row.

    Texts are not truncated and rows are not deduplicated. A null text is treated as empty and has
    zero tokens. Null IDs are passed through, other columns are ignored, and an empty input
    produces an empty result.
    """
    counts_df = documents.select(
        "doc_id",
        F.octet_length(or_empty("text")).cast("long").alias("n_bytes"),
        token_count(documents.sparkSession, "text", tokenizer).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """Return the token count of ``text`` using a byte-level BPE ``tokenizer`` JSON file.

    No BOS or EOS token is added. A special token that appears in the text counts as one token.
    """
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer)

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter = _get_token_counter(tokenizer_broadcast.value)
        return pa.array([counter.count(value.as_py()) for value in texts], pa.int64())

    return n_tokens(or_empty(text).cast("binary"))


class PairMerger:
    """Applies the ranked merges of a byte-level BPE model to count the tokens in a piece."""

    def __init__(self, model: dict) -> None:
        vocabulary = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._products = [_NO_SYMBOL, *(vocabulary[a + b] for a, b in pairs)]
        # Indexed by left symbol, then right symbol. The last entry is reserved for _NO_SYMBOL.
        self._ranks: list[dict[int, int]] = [
            {} for _ in range(max(vocabulary.values()) + 2)
        ]
        for rank, (a, b) in enumerate(pairs, 1):
            self._ranks[vocabulary[a]][vocabulary[b]] = rank << _POSITION_BITS
        self._inner = [vocabulary[char] for char in _build_byte_alphabet()]
        self._final = [
            vocabulary[char + word_suffix] for char in _build_byte_alphabet()
        ]

    def count(self, piece: bytes) -> int:
        ranks = self._ranks
        merged_ids = self._products
        size = len(piece)
        # Both ends of the linked list point to the trailing sentinel.
        symbols = [*map(self._inner.__getitem__, piece), _NO_SYMBOL]
        symbols[-2] = self._final[piece[-1]]
        next_pos = [*range(1, size + 1)]
        prev_pos = [*range(-1, size)]
        # The current heap entry for the pair at each position. Any other heap entry is stale.
        active_entries = [
            (rank := ranks[symbols[i]].get(symbols[i + 1])) and rank + i
            for i in range(size)
        ]
        heap = [*filter(None, active_entries)]
        heapify(heap)
        merge_count = 0
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            if active_entries[left] is not entry:
                continue
            right, before = next_pos[left], prev_pos[left]
            after = next_pos[left] = next_pos[right]
            prev_pos[after] = left
            merged = symbols[left] = merged_ids[entry >> _POSITION_BITS]
            merge_count += 1
            active_entries[before] = active_entries[left] = active_entries[right] = None
            if rank := ranks[symbols[before]].get(merged):
                active_entries[before] = entry = rank + before
                heappush(heap, entry)
            if rank := ranks[merged].get(symbols[after]):
                active_entries[left] = entry = rank + left
                heappush(heap, entry)
        return size - merge_count


class TokenCounter:
    """Pre-tokenizes text according to a tokenizer file and sums the token counts of the pieces."""

    def __init__(self, file: bytes) -> None:
        spec = json.loads(file)
        if spec["model"]["type"] != "BPE" or "ByteLevel" not in str(
            spec["pre_tokenizer"]
        ):
            raise ValueError("the tokenizer must be a byte-level BPE model")
        self._merge = PairMerger(spec["model"]).count
        self._piece_counts = _BoundedCache(self._merge, PIECE_CACHE_SIZE)
        rules = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = Tokenizer.from_str(json.dumps(rules))
        self._bytes = {
            ord(char): byte for byte, char in enumerate(_build_byte_alphabet())
        }
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len
        )
        self._specials = regex.compile(
            "|".join(map(regex.escape, reversed(special_tokens))) or "(?!)"
        )
        self._word_pattern = _word_pattern(spec)
        self._word_counts = _BoundedCache(self._count_word, WORD_CACHE_SIZE)

    def count(self, text: bytes) -> int:
        if self._word_pattern:
            return sum(map(self._word_counts.__getitem__, text.split()))
        return self._count_passage(text)

    def _count_word(self, word: bytes) -> int:
        """Count the tokens in a word, skipping the regex for the common case.

        Most words are a single run of Latin letters with optional trailing periods or commas.
        """
        stem = word.rstrip(b".,")
        letters = stem.decode(errors="replace")
        is_latin = stem.isascii() or max(letters) < _FIRST_COMBINING_MARK
        if not (is_latin and (letters := letters.lower()).isalpha()):
            return self._count_passage(word)
        if (lowercase_stem := letters.encode()) == word:
            return self._merge(word)
        return self._word_counts[lowercase_stem] + self._word_counts[word[len(stem) :]]

    def _count_passage(self, text: bytes) -> int:
        parts = self._specials.split(text.decode(errors="replace"))
        total = len(parts) - 1
        for part in filter(None, parts):
            total += sum(map(self._piece_counts.__getitem__, self._pieces(part)))
        return total

    def _pieces(self, text: str) -> list[bytes]:
        # Latin-only fast path: elsewhere, Python's Unicode tables may differ from the tokenizer's.
        if self._word_pattern and max(text) < _FIRST_COMBINING_MARK:
            return [
                piece.encode() for piece in self._word_pattern.findall(text.lower())
            ]
        if self._rules.normalizer:
            text = self._rules.normalizer.normalize_str(text)
        pieces = self._rules.pre_tokenizer.pre_tokenize_str(text)
        return [piece.translate(self._bytes).encode("latin-1") for piece, _ in pieces]


class _BoundedCache(dict):
    """Memoizes a function's results for short keys.

    When full, it evicts the newest quarter of its entries, since common words tend to appear early.
    """

    def __init__(self, function: Callable[[bytes], int], capacity: int) -> None:
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: bytes) -> int:
        value = self._function(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                oldest_entries = dict(islice(self.items(), self._capacity * 3 // 4))
                self.clear()
                self.update(oldest_entries)
            self[key] = value
        return value


@lru_cache(maxsize=1)
def _get_token_counter(file: bytes) -> TokenCounter:
    return TokenCounter(file)


def _word_pattern(spec: dict) -> regex.Pattern | None:
    """Return the split regex if the tokenizer lowercases and drops whitespace, otherwise None.

    With such a tokenizer, each word can be counted independently.
    """
    expected_pieces = ["aé" * 500, ".", "1", "b", ",."]
    probe = " {}{} {} {}{} ".format(*expected_pieces)
    match spec:
        case {
            "normalizer": {"normalizers": normalizers},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
        } if (
            normalizers == _LOWERCASE_NORMALIZERS
            and regex.findall(pattern, probe) == expected_pieces
        ):
            return regex.compile(pattern)
    return None


def _build_byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode mapping used by byte-level BPE vocabularies.

    Printable bytes other than space map to themselves; the rest map to code points from U+0100.
    """
    code_points = count(256)
    printable = (
        chr(byte) if chr(byte).isprintable() and byte != 32 else ""
        for byte in range(256)
    )
    return [char or chr(next(code_points)) for char in printable]
