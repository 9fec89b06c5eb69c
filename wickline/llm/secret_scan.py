"""Incremental secret scanning over the full file history, using DataFrame functions.

Each file version is a blob addressed by the SHA-256 of its text. A ledger records which rule
versions have scanned each blob and their findings: offsets only, never the secret. A run scans the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.llm.spans import find_matches, sanitize_text
from wickline.operators.joins import Lookup
from wickline.sources import files
from wickline.sources.scratch import materialize

LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "findings array<struct<rule_version string, start int, end int>>"
)


@dataclass(frozen=True)
class Rule:
    """A rule that flags ``pattern`` matches whose ``group`` has at least ``min_length`` characters.

    A finding spans the whole match. ``needs`` is a prefilter substring that every match contains.
    """

    kind: str
    pattern: str
    needs: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing a rule invalidates its earlier findings."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", needs="AKIA"),
    Rule("hex", "[0-9a-f]{16,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----",
        needs="-----BEGIN",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", needs=".eyJ"
    ),
    Rule("bearer", r"Bearer [\w.~+/-]{20,}+=*", needs="Bearer "),
    Rule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", needs="://"),
)


def scan_history(
    versions: DataFrame,
    ledger_path: str,
    keys: Sequence[str] = ("path", "version"),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan the ``text`` of ``versions``, update the ledger and return the findings for each row.

    Returns the ``keys``, ``blob_sha256`` and ``findings``: an array of ``start, priority, end,
    kind`` with offsets in code points, sorted by start and then by the order of ``rules``. Findings
    from rules that are no longer in ``rules`` stay in the ledger but are not reported.

    Null text is treated as an empty blob, and texts are never truncated. Null keys and duplicate
    rows are preserved, other columns are ignored, and empty input gives an empty result. The ledger
    is append-only and each row is self-contained, so interrupted or repeated runs are safe.
    """
    spark = versions.sparkSession
    texts = versions.select(
        F.struct(*keys).alias("place"), sanitize_text("text").alias("text")
    )
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    blob_refs = materialize(texts.drop("text"), "blob-addresses")

    unscanned = materialize(
        _find_unscanned_blobs(blob_refs, read_ledger(spark, ledger_path), rules),
        "unseen",
    )
    if not unscanned.isEmpty():
        # Join on one representative location per blob so that common blobs do not cause skew.
        scanned = texts.join(unscanned, ["blob", "place"]).select(
            "blob",
            "rule_versions",
            F.concat(*map(_apply_rule, rules)).alias("findings"),
        )
        scanned.distinct().write.mode("append").parquet(ledger_path)

    findings = Lookup.of(
        _get_current_findings(read_ledger(spark, ledger_path), rules), "blob"
    )
    return findings.join(blob_refs, "left", "place").select(
        "place.*",
        F.lower(F.hex("blob")).alias("blob_sha256"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, one row per blob and scan. The result is empty if the path is missing."""
    if files.exists(spark, ledger_path):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    return spark.range(0).select(
        F.inline(F.array().cast(f"array<struct<{LEDGER_SCHEMA}>>"))
    )


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that need scanning, each with its missing rule versions and one location."""
    blobs = blob_refs.groupBy("blob").agg(F.min("place").alias("place"))
    seen = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    missing = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    joined = blobs.join(seen, "blob", "left").select(
        "blob", "place", missing.alias("rule_versions")
    )
    return joined.filter(F.size("rule_versions") > 0)


def _apply_rule(rule: Rule) -> Column:
    def meets_min_length(span: Column) -> Column:
        secret = span["value"]
        if rule.group:
            secret = F.regexp_extract(secret, rule.pattern, rule.group)
        return F.length(secret) >= rule.min_length

    def to_finding(span: Column) -> Column:
        version = F.lit(rule.version).alias("rule_version")
        return F.struct(version, span["start"].alias("start"), span["end"].alias("end"))

    text = F.col("text")
    should_scan = F.array_contains("rule_versions", rule.version) & text.contains(
        rule.needs
    )
    return F.transform(
        F.filter(find_matches(text, rule.pattern, should_scan), meets_min_length),
        to_finding,
    )


def _get_current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row for each blob that has findings from the given rules."""
    versions = F.lit([rule.version for rule in rules])
    priority = F.array_position(versions, F.col("rule_version")).cast("int") - 1
    exploded = ledger.select("blob", F.inline("findings")).withColumn(
        "priority", priority
    )
    kind = F.lit([rule.kind for rule in rules])[F.col("priority")].alias("kind")
    findings = F.sort_array(F.collect_set(F.struct("start", "priority", "end", kind)))
    return (
        exploded.filter("priority >= 0").groupBy("blob").agg(findings.alias("findings"))
    )
