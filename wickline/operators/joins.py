"""Join a large, skewed table to a lookup table with one row per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.segments import target_segment_rows
from wickline.settings import MAX_BROADCAST_BYTES
from wickline.sources.scratch import materialize

# Per-row overhead in a broadcast hash table, in addition to the row's values.
ROW_OVERHEAD_BYTES = 64
MAX_NAMED_KEYS = 1000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, unique by ``key`` and checked against the broadcast limit."""

    table: DataFrame
    key: str
    fits_broadcast: bool

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "Lookup":
        table = materialize(table, "lookup")
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
        estimated_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
        return cls(
            table, key, estimated_bytes <= MAX_BROADCAST_BYTES.get(table.sparkSession)
        )

    def join(self, rows: DataFrame, how: str, id_column: str) -> DataFrame:
        """Join ``rows`` to the lookup table, broadcasting it if it fits or else salting hot keys.

        ``how`` must be an inner join or any kind of left join. ``id_column`` is a column of
        ``rows`` with high cardinality per key, which is hashed to derive the salt.
        """
        if self.fits_broadcast:
            return rows.join(F.broadcast(self.table), self.key, how)

        hot_keys = F.broadcast(_find_hot_keys(rows, self.key))
        salt_count = F.coalesce("_salts", F.lit(1))
        row_hash = F.xxhash64(id_column)
        # Null keys never match, so they can be spread across all partitions.
        salt = F.when(F.isnull(self.key), row_hash).otherwise(
            F.pmod(row_hash, salt_count)
        )
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        salted_rows = rows.join(hot_keys, self.key, "left").withColumn("_salt", salt)
        replicated_lookup = self.table.join(hot_keys, self.key, "left").withColumn(
            "_salt", all_salts
        )
        return salted_rows.join(replicated_lookup, [self.key, "_salt"], how).drop(
            "_salts", "_salt"
        )


def semi_join_keys(rows: DataFrame, keys: DataFrame, id_column: str) -> DataFrame:
    """Semi-join ``rows`` to the distinct ``keys``, matching on every column of ``keys``."""
    join_key = F.struct(*keys.columns).alias("_among")
    matched_rows = Lookup.of(keys.select(join_key), "_among").join(
        rows.select("*", join_key), "left_semi", id_column
    )
    return matched_rows.drop("_among")


def build_key_filter(rows: DataFrame, key: str) -> Column:
    """Build a pushdown predicate on the keys in ``rows``, so a scan can skip other row groups.

    Small key sets use an IN list, since ids need not be time-ordered and their range may span the
    whole log. Large key sets use only a min/max range, so an exact join must follow.
    """
    key_values = [
        value for (value,) in rows.select(key).distinct().take(MAX_NAMED_KEYS + 1)
    ]
    if len(key_values) <= MAX_NAMED_KEYS:
        return F.col(key).isin(key_values)
    return F.col(key).between(*rows.agg(F.min(key), F.max(key)).first())


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys with more rows than fit in a segment (at most ``MAX_SEGMENTS`` keys)."""
    salt_count = F.ceil(
        F.count("*") / target_segment_rows(rows.sparkSession, rows.count())
    )
    return materialize(
        rows.groupBy(key).agg(salt_count.alias("_salts")).filter("_salts > 1"),
        "hot-keys",
    )
