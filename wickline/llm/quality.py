"""Quality filtering with two fixed thresholds and robust outlier detection per language and source.

Each document is represented by six features and rejected if its Mahalanobis distance from the
minimum covariance determinant (MCD) estimate for its language and source is too large. Only
DataFrame functions are used. Text statistics are computed in one pass, without shuffling the text.

Duplicates and near-duplicates share one unit of weight, so repeated text cannot dominate an
estimate. They are identified by content fingerprints, since distinct texts can have equal features.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.expressions import (
    WORD_PATTERN,
    let,
    or_empty,
    row_as_struct,
    split_words,
)
from wickline.llm.robust import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimate,
    squared_mahalanobis_distance,
)
from wickline.operators.joins import Lookup
from wickline.sources.scratch import materialize

WINDOW_WORDS = 3

# Each fingerprint hashes a run of consecutive values from a text's bottom-k window hashes.
NUM_FINGERPRINTS = 6
WINDOWS_PER_FINGERPRINT = 4
BOTTOM_K_WINDOWS = 64

# Maps each feature expression to the deviation treated as noise in any corpus. Log-transformed
# sizes and arcsine-square-root ratios are closer to normally distributed than the raw values.
FEATURE_NOISE_SCALES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and estimator settings for quality filtering.

    ``false_rejections`` is the fraction of normally distributed documents beyond the cutoff.
    ``support`` is the fraction of a group used to fit its estimate. Each (language, source)
    estimate is shrunk towards the language estimate, which is in turn shrunk towards the corpus
    estimate. Shrinkage is 50% at ``half_group`` documents and about 1% at five times as many.
    A document and its duplicates count as one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_rejections: float = 1e-9
    support: float = 0.75
    half_group: int = 25


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    A null text has no words and fails the fixed thresholds. A null language or source is grouped
    like any other value, and null IDs are preserved. Duplicate rows share one unit of weight and
    get the same result. The distance is null for texts with no words. Texts are processed in full
    regardless of length. Other columns are ignored, and empty input returns an empty result.
    """
    return _apply_quality_rules(documents, F.col("doc_id"), rules).withColumnRenamed(
        "carried", "doc_id"
    )


def keep_good_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns regardless of name.

    Empty input returns an empty result.
    """
    return (
        _apply_quality_rules(documents, row_as_struct(documents), rules)
        .filter("kept")
        .select("carried.*")
    )


def compute_text_counts(text: Column) -> Column:
    """Return a struct of ``COUNT_COLUMNS`` and fingerprints (``marks``), in O(n log n) of text length."""
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_counts(words: Column, lines: Column, windows: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_covered_words(_find_repeated_windows(words, windows)),
            F.size(lines),
            F.regexp_count(text, F.lit(r"\p{Lu}")),
        )
        fields = (
            value.cast("long").alias(name)
            for name, value in zip(COUNT_COLUMNS, values, strict=True)
        )
        return F.struct(*fields, _compute_fingerprints(words, windows).alias("marks"))

    def compute_from_words(words: Column) -> Column:
        window_hashes = _hash_windows(words)
        return let(
            non_blank_lines,
            lambda lines: let(
                window_hashes, lambda windows: build_counts(words, lines, windows)
            ),
        )

    return let(split_words(text), compute_from_words)


def _hash_windows(words: Column) -> Column:
    """Return a sorted array of longs, each packing a window's hash (high 32 bits) and position."""

    def pack_window(word: Column, start: Column) -> Column:
        next_words = (words[start + offset] for offset in range(1, WINDOW_WORDS))
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(start)

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    return F.sort_array(F.transform(first_words, pack_window))


def _compute_fingerprints(words: Column, windows: Column) -> Column:
    """Compute fingerprints. Duplicates share all of them, and near-duplicates very likely some.

    Like a MinHash band, a fingerprint combines windows from across the text, so one common line or
    phrase is not enough to produce a match.
    """

    def hash_bands(bottom_k: Column) -> Column:
        starts = F.sequence(
            F.lit(1),
            F.greatest(F.size(bottom_k) - WINDOWS_PER_FINGERPRINT + 1, F.lit(1)),
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(F.slice(bottom_k, start, WINDOWS_PER_FINGERPRINT)),
        )

    hashes = F.array_distinct(
        F.transform(windows, lambda packed: F.shiftright(packed, 32))
    )
    fingerprints = F.slice(
        F.sort_array(let(F.slice(hashes, 1, BOTTOM_K_WINDOWS), hash_bands)),
        1,
        NUM_FINGERPRINTS,
    )
    return F.when(F.size(windows) > 0, fingerprints).otherwise(
        F.array(F.xxhash64(words))
    )


def _find_repeated_windows(words: Column, windows: Column) -> Column:
    """Return the start positions of windows that occur more than once.

    Sorting integers is much cheaper than sorting strings, so windows are first sorted by their
    packed hash and position. Only windows with matching hashes are then compared by their words.
    """

    def get_window_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def unpack_window(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF)
        return F.struct(
            F.concat_ws(" ", *get_window_words(start)).alias("words"),
            start.alias("start"),
        )

    candidates = F.transform(
        _filter_duplicate_keys(windows, lambda packed: F.shiftright(packed, 32)),
        unpack_window,
    )
    return _filter_duplicate_keys(
        F.sort_array(candidates), lambda entry: entry["words"]
    )["start"]


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep entries whose key occurs more than once. ``entries`` must be sorted by ``key`` first."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i + 1)))
            | (key(entry) == key(F.get(sorted_entries, i - 1))),
        )

    return let(entries, keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(sorted_starts: Column) -> Column:
        width = F.lit(WINDOW_WORDS)
        return F.transform(
            sorted_starts,
            lambda start, i: F.least(start - F.get(sorted_starts, i - 1), width),
        )

    return F.aggregate(
        let(F.sort_array(starts), count_new_words),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def _apply_quality_rules(
    documents: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    # Group keys, from most to least specific. JSON encoding keeps null distinct from any string.
    groups = F.array(
        F.to_json(F.array("lang", "source")), F.to_json(F.array("lang")), F.lit("[]")
    )
    counts = F.inline(F.array(compute_text_counts(or_empty("text"))))
    text_stats = documents.select(
        passthrough.alias("carried"), groups.alias("groups"), counts
    )
    text_stats = text_stats.withColumn("row", F.monotonically_increasing_id())
    point = F.when(F.col("n_words") > 0, F.array(*map(F.expr, FEATURE_NOISE_SCALES)))
    features = materialize(text_stats, "quality").withColumn("point", point)

    points = _build_weighted_points(features.filter("n_words > 0"))
    estimates = fit_mcd(points, list(FEATURE_NOISE_SCALES.values()), rules.support)
    estimate_lookup = Lookup.of(
        _shrink_group_estimates(features, estimates, rules.half_group), "groups"
    )

    dimensions = len(FEATURE_NOISE_SCALES)
    cutoff = chi_square_quantile(1 - rules.false_rejections, dimensions) ** 0.5
    is_too_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = estimate_lookup.join(features, "left", "point").select(
        "carried",
        *COUNT_COLUMNS,
        (is_too_short | is_repetitive).alias("base_failed"),
        F.sqrt(squared_mahalanobis_distance(dimensions)).alias("distance"),
    )
    is_outlier = F.coalesce(F.col("distance") > cutoff, F.lit(False))
    return scored.withColumn("kept", ~F.col("base_failed") & ~is_outlier)


def _build_weighted_points(features: DataFrame) -> DataFrame:
    """Return one point per row and group, downweighting duplicates.

    The weight is 1 / n, where n rows in the group share the row's most common fingerprint.
    """
    members = features.select(
        "row", "marks", F.posexplode("groups").alias("width", "group")
    )
    fingerprints = members.withColumn("mark", F.explode("marks"))
    fingerprints = fingerprints.select(
        "row", "width", F.xxhash64("group", "mark").alias("mark")
    )
    shared_counts = Lookup.of(
        fingerprints.groupBy("mark").count().filter("count > 1"), "mark"
    )
    max_counts = (
        shared_counts.join(fingerprints, "inner", "row")
        .groupBy("row", "width")
        .agg(F.max("count").alias("n"))
    )
    counts_by_level = F.map_from_entries(F.collect_list(F.struct("width", "n")))
    duplicate_counts = max_counts.groupBy("row").agg(counts_by_level.alias("copies"))

    joined = features.join(duplicate_counts, "row", "left").select(
        "groups", "point", "copies"
    )
    points = materialize(joined, "points").select(
        "*", F.posexplode("groups").alias("width", "group")
    )
    weight = 1 / F.coalesce(F.try_element_at("copies", "width"), F.lit(1))
    return points.select("group", "point", weight.alias("weight"))


def _shrink_group_estimates(
    features: DataFrame, estimates: DataFrame, half_weight_size: int
) -> DataFrame:
    hierarchy = features.filter("n_words > 0").select("groups").distinct()
    hierarchy = hierarchy.select(
        "groups", F.posexplode("groups").alias("width", "group")
    )
    estimate = F.struct("points", "center", "whitening")
    source, language, corpus = (
        F.max(F.when(F.col("width") == level, estimate)) for level in range(3)
    )
    shrunk = shrink_estimate(
        source, shrink_estimate(language, corpus, half_weight_size), half_weight_size
    ).alias("estimate")
    joined = Lookup.of(estimates, "group").join(hierarchy, "inner", "groups")
    return joined.groupBy("groups").agg(shrunk).select("groups", "estimate.*")
