"""Incremental secret scanning across all file versions, scanning each distinct text only once.

Texts are identified by their SHA-256 and rules by a hash of their definition. A ledger records
which rules have been applied to which texts, along with the findings. A new commit therefore scans
only its new texts, and changing a rule reruns only that rule. Uses only built-in Spark functions.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from ordermill.llm import spans
from ordermill.llm.rows import (
    join_results,
    alias_columns,
    materialize_to_scratch,
    text_or_empty,
)
from ordermill.runtime.filesystem import exists

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>,"
    " found array<struct<start int, end int, rule_version string>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regex for one kind of secret. Capture ``group`` must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def find(self, text: Column) -> Column:
        """Return full-match spans. Matches whose group is too short are dropped, not retried."""

        def meets_min_length(match: Column) -> Column:
            secret = regexp_extract(match["value"], self.pattern, self.group)
            return length(secret) >= self.min_length

        return transform(
            F.filter(spans.find_match_spans(text, self.pattern), meets_min_length),
            lambda match: match.dropFields("value").withField(
                "rule_version", lit(self.version)
            ),
        )


#: Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

#: Credentials that can be recognized by their published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"Bearer [\w.~+/-]{20,}+=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)

RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """An append-only Parquet ledger of scanned texts. Stores match offsets, never the secrets.

    Entries are self-contained and reads ignore duplicates, so an interrupted update needs no
    recovery: the next run scans whatever is still missing.

    Input rows have a ``text`` column plus any columns that identify its location, such as path and
    commit. Null text is treated as empty. Rows with identical text, including duplicate rows, share
    one entry, and each row receives that entry's findings.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._path = path
        self._rules = list(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return a row per ``blob`` scan, with the ``rule_versions`` applied and spans ``found``."""
        if not exists(self._spark, self._path):
            null_entries = lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>")
            return self._spark.range(0).select(inline(null_entries))
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)

    def scan(
        self, file_versions: DataFrame, location_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return the findings for every row of ``file_versions``.

        The result has the ``location_cols``, the content hash as ``blob``, and ``findings``: spans
        with a ``kind``, sorted by start offset and then by rule order. Texts are never truncated,
        other columns are ignored, and empty input produces empty output.
        """
        join_keys = {
            "blob": unhex(sha2(text_or_empty(), 256)),
            "place_hash": xxhash64(*location_cols),
        }
        blob_locations_df = materialize_to_scratch(
            file_versions.select(
                struct(*location_cols).alias("place"), *alias_columns(join_keys)
            )
        )

        pending_df = join_results(
            file_versions,
            materialize_to_scratch(self._unseen(blob_locations_df)),
            join_keys,
        )
        self._record(
            pending_df.filter(col("rule_versions").isNotNull()), join_keys["blob"]
        )

        findings_df = materialize_to_scratch(self._findings())
        joined_df = join_results(
            blob_locations_df, findings_df, {"blob": col("blob")}, col("place_hash")
        )
        return joined_df.select(
            "place.*", "blob", coalesce("findings", array()).alias("findings")
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self._rules])

    def _unseen(self, blob_locations_df: DataFrame) -> DataFrame:
        """Return each blob that still needs scanning, with its pending rules and one location."""
        blobs_df = blob_locations_df.groupBy("blob").agg(
            F.min("place_hash").alias("place_hash")
        )
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        pending_rules = array_except(self._versions(), coalesce("seen", array()))
        return (
            blobs_df.join(scanned_df, "blob", "left")
            .select("blob", "place_hash", pending_rules.alias("rule_versions"))
            .filter(size("rule_versions") > 0)
        )

    def _record(self, pending_df: DataFrame, blob_hash: Column) -> None:
        def apply_if_pending(rule: SecretRule) -> Column:
            is_pending = array_contains("rule_versions", rule.version)
            return when(is_pending, rule.find(text_or_empty())).otherwise(array())

        matches = concat(*map(apply_if_pending, self._rules))
        entries_df = pending_df.select(
            blob_hash.alias("blob"), "rule_versions", matches.alias("found")
        )
        entries_df.write.mode("append").parquet(self._path)

    def _findings(self) -> DataFrame:
        """Return the current rules' findings per blob, omitting blobs that have none."""
        kinds = lit([rule.kind for rule in self._rules])
        rule_position = array_position(self._versions(), col("rule_version")).cast(
            "int"
        )
        spans_df = (
            self.entries()
            .select("blob", inline("found"))
            .select(
                "blob",
                struct("start", rule_position.alias("rule"), "end").alias("span"),
            )
            .filter("span.rule > 0")
            .distinct()
        )
        findings = transform(
            sort_array(collect_list("span")),
            lambda span: span.withField("kind", kinds[span["rule"] - 1]).dropFields(
                "rule"
            ),
        )
        return spans_df.groupBy("blob").agg(findings.alias("findings"))


def redact_secrets(text: Column, findings: Column) -> Column:
    """Replace each finding, or each group of overlapping findings, with ``[SECRET]``."""
    return spans.replace_spans(text, findings, lambda span: lit("[SECRET]"))
