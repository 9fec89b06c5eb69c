"""Collocation mining: find frequent phrases whose parts rarely occur separately."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.phrase_counts import (
    TaskSizes,
    count_frequent_phrases,
    lookup_phrase_counts,
)
from wickline.operators.joins import Lookup
from wickline.operators.newest import get_top_rows

# The Dice coefficient 2a / (l + r) is scaled by this factor and reported as an integer.
SCORE_SCALE = 1_000_000
# Number of salt buckets for the two-stage top-N, so no single task ranks an entire language.
HEATS = 1024

BEST_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), split AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), occurrences AS (
    SELECT lang, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                               FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM split, range(1, 5) AS sizes(size)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM split GROUP BY lang
), counts AS (
    SELECT lang, size, phrase, string_split(phrase, ' ') AS words, count(*) AS a
    FROM occurrences GROUP BY lang, size, phrase HAVING count(*) >= 30
), cuts AS (
    SELECT *, unnest(range(1, size)) AS k FROM counts
), scored AS (
    SELECT c.lang, c.phrase, c.a, head.a AS l, rest.a AS r,
        (2000000::HUGEINT * c.a // (head.a + rest.a))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(c.words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(c.words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), inside AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(a) AS longer
    FROM counts, range(1, 4) AS starts(i), range(2, 5) AS ends(j)
    WHERE i < j AND j <= size AND j - i + 1 < size GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) LEFT JOIN inside USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for collocation mining.

    Candidates have 2 to ``max_words`` words and occur at least ``min_count`` times. A candidate
    is dropped if a longer candidate containing it has at least ``covered_percent`` of its count.
    The ``top`` highest-ranked phrases are returned per language.
    """

    max_words: int = 4
    min_count: int = 30
    covered_percent: int = 80
    top: int = 2000


def mine_collocations(
    documents: DataFrame,
    config: MiningConfig = MiningConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Return the top collocations per language as ``lang, rank, phrase, a, l, r, n, score``.

    Texts are never truncated, only A-Z is lowercased, and phrases do not span punctuation or line
    breaks. ``a`` is the phrase count, including overlapping occurrences, and ``n`` is the total
    word count of the language. ``score`` is the Dice coefficient, in integer millionths, at the
    phrase's lowest-scoring split (the first on ties); ``l`` and ``r`` are the counts of that
    split's left and right parts. Phrases are ranked by score, then count, then byte order.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted,
    extra columns are ignored, and empty input produces an empty result.
    """
    counts = count_frequent_phrases(
        documents, config.max_words, config.min_count, sizes
    )
    return rank_collocations(counts, config, sizes)


def rank_collocations(
    counts: DataFrame,
    config: MiningConfig = MiningConfig(),
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Rank the output of ``count_frequent_phrases`` as described in ``mine_collocations``."""
    candidates = counts.filter(_phrase_length() >= 2).withColumnRenamed("count", "a")
    a = F.col("a").cast("decimal(20,0)")
    longer = F.col("longer").cast("decimal(20,0)")
    scored = (
        _find_weakest_splits(candidates, counts, config, sizes)
        .join(_max_superphrase_counts(candidates, config.max_words), "phrase", "left")
        .filter(longer.isNull() | (100 * longer < config.covered_percent * a))
        .withColumn("lang", F.col("phrase")[0])
        .withColumn("phrase", F.array_join(F.slice("phrase", 2, config.max_words), " "))
        .withColumn("heat", F.pmod(F.xxhash64("phrase"), F.lit(HEATS)))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    top_per_bucket = get_top_rows(scored, ["lang", "heat"], order, config.top, "place")
    top_per_lang = get_top_rows(top_per_bucket, ["lang"], order, config.top, "rank")

    totals = (
        counts.filter(_phrase_length() == 0)
        .select(F.col("phrase")[0], "count")
        .toDF("lang", "n")
    )
    ranked = Lookup.of(totals, "lang").join(top_per_lang, "inner", "phrase")
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _phrase_length() -> Column:
    return F.size("phrase") - 1


def _subphrase(offset: Column | int, length: Column | int) -> Column:
    """Slice ``length`` words from the phrase at ``offset``, keeping its language prefix."""
    return F.concat(
        F.slice("phrase", 1, 1), F.slice("phrase", F.lit(offset) + 2, length)
    )


def _find_weakest_splits(
    candidates: DataFrame, counts: DataFrame, config: MiningConfig, sizes: TaskSizes
) -> DataFrame:
    k = F.col("k")
    sides = F.posexplode(
        F.array(_subphrase(0, k), _subphrase(k, _phrase_length() - k))
    ).alias("side", "part")
    parts = (
        candidates.withColumn(
            "k", F.explode(F.sequence(F.lit(1), _phrase_length() - 1))
        )
        .select("*", sides)
        .select(F.struct("phrase", "a", "k", "side").alias("key"), "part")
    )
    part_counts = lookup_phrase_counts(counts, parts, config.max_words, sizes).select(
        "key.*", "count"
    )
    left_count, right_count = (
        F.max(F.when(F.col("side") == side, F.col("count"))) for side in (0, 1)
    )
    score = F.expr(f"({2 * SCORE_SCALE} * a::decimal(20,0)) div (l::decimal(20,0) + r)")
    # Repartition by phrase so both aggregations and the downstream join share one shuffle.
    by_split = part_counts.repartition("phrase").groupBy("phrase", "a", "k")
    splits = by_split.agg(left_count.alias("l"), right_count.alias("r"))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    return splits.groupBy("phrase", "a").agg(weakest).select("phrase", "a", "weakest.*")


def _max_superphrase_counts(candidates: DataFrame, max_words: int) -> DataFrame:
    """Return, per subphrase, the highest count of a longer candidate containing it as ``longer``."""
    subphrases = [
        F.when(
            _phrase_length() >= max(offset + length, length + 1),
            _subphrase(offset, length),
        )
        for length in range(2, max_words + 1)
        for offset in range(max_words - length + 1)
    ]
    exploded = candidates.select(
        F.explode(F.array_compact(F.array(subphrases))).alias("phrase"), "a"
    )
    return exploded.groupBy("phrase").agg(F.max("a").alias("longer"))
