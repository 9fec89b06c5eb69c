"""Exact counts of frequent phrases in a corpus, using weighted acyclic automata.

1. Each task sorts the n-grams of a shard, one per word, and builds a count automaton for each
   prefix range. Only the automata are shuffled, so duplicates within a shard are sent once.
2. The automata of each range are merged and their weights summed. Infrequent prefixes are pruned,
   since a phrase cannot be more frequent than its prefix.
3. Partial counts are summed for the few prefixes that span multiple ranges.

The language is the first symbol of every phrase, and range boundaries are full n-grams, so a skewed
language, word or bigram is split across ranges like any other. When the number of ranges exceeds
a task's fan-out limit, automata are merged and split over several progressively finer shuffles.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickline.llm.automata import END, WORD_TYPE, CountAutomaton, Phrases
from wickline.llm.expressions import or_empty, split_words
from wickline.llm.workers import ship_package
from wickline.operators.joins import Lookup
from wickline.operators.ranking import Ranking
from wickline.settings import SHUFFLE_PARTITIONS
from wickline.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"

_SAMPLES_PER_RANGE = 32
_EXCERPT_BYTES = 128
# A word plus its space is rarely shorter than this, so only very long texts are sorted in chunks.
_SHORT_WORD_BYTES = 4
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{PHRASE_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(PHRASE_DELIMITERS),
)
_RANGE_AUTOMATA_SCHEMA = "range long, salt long, automaton binary"


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. These affect the execution plan but never the result.

    ``shard_bytes`` and ``range_bytes`` are the bytes of text per shard and per range. An automaton
    is split into at most ``fan_out`` automata. A lookup composes a block of ``block_phrases``
    phrases with an automaton of the same number of phrases.
    """

    shard_bytes: int = 8 << 20
    range_bytes: int = 16 << 20
    fan_out: int = 256
    block_phrases: int = 250_000


def count_frequent_phrases(
    documents: DataFrame, max_words: int, min_count: int, sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``phrase, count``, where a phrase is an array of its language followed by its words.
    A phrase with only a language holds that language's total word count.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).cast("binary").alias("lang"),
        or_empty("text").cast("binary").alias("text"),
    )
    bounds = _sample_range_bounds(texts, max_words, sizes)
    spans = _plan_range_spans(bounds.count() + 1, sizes.fan_out)
    automata = _build_shard_automata(
        texts, bounds.filter(f"range % {spans[0]} = 0"), max_words, sizes
    )
    for coarse_span, fine_span in pairwise(spans):
        automata = _merge_and_split_automata(automata, bounds, coarse_span, fine_span)

    def count_prefixes(automata_table: pa.Table) -> pa.Table:
        phrases, counts = _union_automata(automata_table, min_count).prefixes()
        return pa.table({"phrase": phrases.to_lists(), "count": counts})

    partial_counts = automata.groupBy("range").applyInArrow(
        count_prefixes, "phrase array<binary>, count long"
    )
    by_phrase = partial_counts.groupBy(
        F.col("phrase").cast("array<string>").alias("phrase")
    )
    total_counts = by_phrase.agg(F.sum("count").alias("count")).filter(
        F.col("count") >= min_count
    )
    return materialize(total_counts, "phrases")


def lookup_phrase_counts(
    counts: DataFrame,
    queries: DataFrame,
    max_words: int,
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Look up each query's ``part`` in the frequent phrase counts and return ``key, count``.

    The counts are hashed into buckets (``shelf``) of bounded size. To handle skew, the queries of
    a hot bucket are salted into several blocks, each composed with the bucket's automaton.
    """
    num_partitions = SHUFFLE_PARTITIONS.get(counts.sparkSession)
    num_buckets = F.lit(
        max(math.ceil(counts.count() / sizes.block_phrases), num_partitions)
    )
    counts = counts.withColumn("shelf", F.pmod(F.xxhash64("phrase"), num_buckets))
    queries = queries.select(
        "key", "part", F.pmod(F.xxhash64("part"), num_buckets).alias("shelf")
    )
    num_blocks = F.ceil(F.count("*") / sizes.block_phrases).alias("blocks")
    blocks_per_bucket = Lookup.of(queries.groupBy("shelf").agg(num_blocks), "shelf")
    query_block = F.pmod(F.xxhash64("key"), "blocks").alias("block")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    salted_queries = blocks_per_bucket.join(queries, "inner", "key").select(
        *queries.columns, query_block
    )
    replicated_counts = blocks_per_bucket.join(counts, "inner", "phrase").select(
        *counts.columns, all_blocks
    )

    def lookup_block(query_table: pa.Table, count_table: pa.Table) -> pa.Table:
        query_counts = np.zeros(len(query_table), np.int64)
        if len(query_table) and len(count_table):
            frequent_phrases = Phrases.from_lists(
                count_table["phrase"].combine_chunks(), max_words + 1
            )
            query_phrases = Phrases.from_lists(
                query_table["part"].combine_chunks(), max_words + 1
            )
            query_counts = CountAutomaton.of(
                frequent_phrases, count_table["count"].to_numpy()
            ).compose(query_phrases)
        return pa.table({"key": query_table["key"], "count": query_counts})

    cogrouped = salted_queries.groupBy("shelf", "block").cogroup(
        replicated_counts.groupBy("shelf", "block")
    )
    return cogrouped.applyInArrow(
        lookup_block, StructType([queries.schema["key"]]).add("count", "long")
    )


def _sample_range_bounds(
    texts: DataFrame, max_words: int, sizes: TaskSizes
) -> DataFrame:
    """Sample evenly spaced excerpts to pick the starting ``phrase`` of each ``range`` but the first."""
    length = F.length("text").cast("long")
    total_bytes = texts.agg(F.sum(length)).first()[0] or 0
    num_ranges = max(
        math.ceil(total_bytes / sizes.range_bytes),
        SHUFFLE_PARTITIONS.get(texts.sparkSession),
    )
    step = max(total_bytes // (num_ranges * _SAMPLES_PER_RANGE), 1)

    offsets = F.sequence("first", length, F.lit(step).cast("long"))
    excerpts = F.transform(
        offsets, lambda offset: F.substr("text", offset, F.lit(_EXCERPT_BYTES))
    )
    segment_pattern = f"[{PHRASE_DELIMITERS}\t ]+([^{PHRASE_DELIMITERS}]+)"
    segment = F.regexp_extract(F.col("excerpt").cast("string"), segment_pattern, 1)
    lowercased = F.translate(segment, string.ascii_uppercase, string.ascii_lowercase)
    phrase = F.concat(
        F.array(F.col("lang").cast("string")),
        F.slice(split_words(lowercased), 1, max_words),
    )
    sample = (
        texts.withColumn("first", F.floor(F.rand(0) * step) + 1)
        .filter(F.col("first") <= length)
        .select("lang", F.explode(excerpts).alias("excerpt"))
        .select(phrase.alias("phrase"))
    )
    ranked = Ranking.of(
        materialize(sample.distinct(), "excerpts"), ["phrase"]
    ).numbered("place")
    bounds = ranked.filter(f"place > 0 AND place % {_SAMPLES_PER_RANGE} = 0")
    range_id = F.expr(f"place div {_SAMPLES_PER_RANGE}").alias("range")
    return materialize(bounds.select(range_id, "phrase"), "bounds")


def _plan_range_spans(num_ranges: int, fan_out: int) -> list[int]:
    """Return the number of ranges an automaton covers at each shuffle, ending with one."""
    num_shuffles = next(n for n in count(1) if fan_out**n >= num_ranges)
    balanced_fan_out = next(n for n in count(1) if n**num_shuffles >= num_ranges)
    return [balanced_fan_out**remaining for remaining in reversed(range(num_shuffles))]


def _build_shard_automata(
    texts: DataFrame, bounds: DataFrame, max_words: int, sizes: TaskSizes
) -> DataFrame:
    """Build each shard's automata, split at ``bounds``, which has fewer than ``fan_out`` rows."""
    bounds_table = bounds.toArrow()

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, sizes.shard_bytes):
            for ngrams in _iter_ngrams(
                *shard, max_words, sizes.shard_bytes // _SHORT_WORD_BYTES
            ):
                yield _split_into_automata(
                    ngrams, np.ones(ngrams.symbols.shape[1], np.int64), 0, bounds_table
                )

    automata = texts.mapInArrow(build_automata, "range long, automaton binary")
    # A retried task may form different shards, but each merge group still gets the same totals.
    return automata.withColumn("salt", F.spark_partition_id().cast("long"))


def _merge_and_split_automata(
    automata: DataFrame, bounds: DataFrame, coarse_span: int, fine_span: int
) -> DataFrame:
    """Merge each span's automata in ``coarse_span`` salted groups, then split to ``fine_span`` ranges."""
    inner_bounds = bounds.filter(
        f"range % {fine_span} = 0 AND range % {coarse_span} != 0"
    ).select(
        F.expr(f"range - range % {coarse_span}").alias("first"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(coarse_span - 1))).alias(
            "salt"
        ),
        "range",
        "phrase",
    )

    def merge_and_split(
        key: tuple[pa.Scalar, ...], automata_table: pa.Table, bounds_table: pa.Table
    ) -> pa.Table:
        if not len(automata_table):
            return automata_table
        first_range, salt = key
        batch = _split_into_automata(
            *_union_automata(automata_table).phrases(),
            first_range.as_py(),
            bounds_table,
        )
        return pa.table(batch).append_column("salt", pa.repeat(salt, len(batch)))

    salted = automata.withColumn("salt", F.col("salt") % coarse_span).groupBy(
        "range", "salt"
    )
    cogrouped = salted.cogroup(inner_bounds.groupBy("first", "salt"))
    return cogrouped.applyInArrow(merge_and_split, _RANGE_AUTOMATA_SCHEMA)


def _union_automata(automata_table: pa.Table, min_count: int = 0) -> CountAutomaton:
    pa.default_memory_pool().release_unused()
    automata = [
        CountAutomaton.from_bytes(blob.as_py()) for blob in automata_table["automaton"]
    ]
    return CountAutomaton.union(automata, min_count)


def _split_into_automata(
    phrases: Phrases, counts: np.ndarray, first_range: int, bounds: pa.Table
) -> pa.RecordBatch:
    """Split phrases at ``bounds`` into one automaton per interval, starting at ``first_range``."""
    bounds = bounds.sort_by("range")
    range_ids = [first_range, *bounds["range"].to_pylist()]
    range_starts = Phrases.from_lists(
        bounds["phrase"].combine_chunks(), len(phrases.symbols)
    )
    automata = CountAutomaton.by_range(phrases, counts, range_starts)
    return pa.RecordBatch.from_pylist(
        [
            {"range": range_ids[index], "automaton": automaton.to_bytes()}
            for index, automaton in automata
        ]
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[list, list]]:
    """Yield shards of languages and normalized texts. Newlines separate segments, spaces words."""
    languages, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for language, text in zip(
            batch["lang"].to_pylist(), batch["text"], strict=True
        ):
            languages.append(language)
            texts.append(text.as_py().translate(_NORMALIZATION_TABLE))
            buffered_bytes += len(language) + len(texts[-1]) + _SHORT_WORD_BYTES
            if buffered_bytes >= size:
                yield languages, texts
                languages, texts, buffered_bytes = [], [], 0
    if texts:
        yield languages, texts


def _iter_ngrams(
    languages: list[bytes], texts: list[bytes], max_words: int, chunk_size: int
) -> Iterator[Phrases]:
    """Yield, in chunks, each word's language and the longest n-gram it starts within its segment."""
    alphabet, language_ids, word_ids, segment_ids = _encode_words(languages, texts)
    # Arrow would otherwise retain the memory used for splitting while NumPy allocates for sorting.
    pa.default_memory_pool().release_unused()
    word_ids, segment_ids = (
        np.pad(ids, (0, max_words), constant_values=END)
        for ids in (word_ids, segment_ids)
    )
    for start in range(0, len(language_ids), chunk_size):
        stop = min(start + chunk_size, len(language_ids))
        chunk, *shifted_chunks = (
            slice(start + offset, stop + offset) for offset in range(max_words)
        )
        next_words = (
            np.where(segment_ids[s] == segment_ids[chunk], word_ids[s], END)
            for s in shifted_chunks
        )
        yield Phrases(
            alphabet, np.stack([language_ids[chunk], word_ids[chunk], *next_words])
        )


def _encode_words(
    languages: list[bytes], texts: list[bytes]
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode texts into an alphabet and per-word language, word and segment IDs."""
    segments = pc.split_pattern(pa.array(texts, pa.binary()), "\n")
    tokens = pc.split_pattern(segments.flatten(), " ")
    encoded = tokens.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[word_ids] > 0
    segment_ids = tokens.value_parent_indices().to_numpy()[is_word].astype(np.int32)
    text_ids = segments.value_parent_indices().to_numpy().astype(np.int32)[segment_ids]
    alphabet = pa.concat_arrays([encoded.dictionary, pa.array(languages, pa.binary())])
    return (
        alphabet.cast(WORD_TYPE),
        len(encoded.dictionary) + text_ids,
        word_ids[is_word],
        segment_ids,
    )
