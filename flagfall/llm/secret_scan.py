"""Detect credentials and distinguish leaked secrets from widely copied examples.

A regex alone cannot distinguish a live key from one in a vendor's tutorial, but corpus frequency can: an example
appears in the repositories of many owners, while a real credential is confined to one. Each candidate is therefore
hashed, and the distinct repositories and owners are counted per hash across all documents.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.spans import SPAN_FIELDS, redact_spans
from flagfall.llm.tasks import apply_to_texts
from flagfall.operators.joins import look_up
from flagfall.workspace import materialize, materialize_and_clean_up

EXAMPLE, LIVE, WEAK = "example", "live", "weak"

# Maps each kind to its regex and the minimum length of the single capture group, which holds the secret value.
DETECTORS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
    "prefixed": (
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+)",
        20,
    ),
    "bearer": (r"\b(?i:bearer)\x20+([A-Za-z0-9+/_.=-]+)", 20),
    "url_password": (r"://[^\s/:@]+:([^\s/@]+)@", 8),
    "private_key": (
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----\s*([A-Za-z0-9+/=\s]+)(?:-----END [A-Z ]*-----)?",
        40,
    ),
}

# These kinds are reported regardless of verdict. Other kinds are reported only when classified as live.
BASE_KINDS = ("assign", "access", "hex")

_PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in DETECTORS.items()
}
_ANY_PATTERN = "|".join(pattern for pattern, _ in DETECTORS.values())
_PLACEHOLDER = re.compile(
    "example|changeme|dummy|sample|placeholder|your[_-]|xxxx", re.IGNORECASE
)
_MIN_ENTROPY_BITS = 2.8

_CANDIDATES_SQL_TYPE = "array<struct<kind: string, start: bigint, end: bigint, fingerprint: binary, looks_random: boolean>>"
_CANDIDATE_ARROW_TYPE = pa.struct(
    SPAN_FIELDS | {"fingerprint": pa.binary(), "looks_random": pa.bool_()}
)


@dataclass(frozen=True)
class Ownership:
    """Document provenance columns, and the prevalence thresholds for classifying a value as an example.

    Repositories are scoped to their owner. Null owners and repositories do not count toward their thresholds.
    """

    owner: Column
    repository: Column
    min_owners: int = 3
    min_repositories: int = 5


def find_secrets(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: ordered spans with ``owners``, ``repositories`` and ``verdict``.

    A widespread value is an ``example``. Other values are ``live`` if they look random and ``weak`` otherwise. The full
    text is scanned; null or empty text has no secrets. Duplicate rows each get a result but do not increase prevalence.
    Null ids and extra columns do not affect the result. Secret values are stored only as hashes.
    """
    return _with_secrets(
        _with_ownership(docs, F.col("doc_id"), ownership, "text"), "text", ownership
    ).toDF("doc_id", "secrets")


def redact_secrets(docs: DataFrame, ownership: Ownership) -> DataFrame:
    """Redact the non-example secrets that ``find_secrets`` reports in ``text``, preserving all rows and columns.

    No unredacted text is left in working storage.
    """
    is_suspect = apply_to_texts(_may_contain_secret, "boolean", docs["text"])
    to_redact = F.filter("secrets", lambda secret: secret["verdict"] != EXAMPLE)
    redacted_row = (
        F.col("carried")
        .withField("text", redact_spans(F.col("carried.text"), to_redact))
        .alias("row")
    )

    def redact_suspect_rows() -> DataFrame:
        # Filtering and scanning in one task would start two Python workers, which executors keep alive indefinitely.
        suspect_df = materialize(
            _with_ownership(docs.filter(is_suspect), F.struct("*"), ownership)
        )
        return _with_secrets(suspect_df, "carried.text", ownership).select(redacted_row)

    return docs.filter(~is_suspect).union(
        materialize_and_clean_up(redact_suspect_rows).select("row.*")
    )


def _with_ownership(
    docs: DataFrame, passthrough: Column, ownership: Ownership, *extra_cols: str
) -> DataFrame:
    owner = ownership.owner.alias("owner")
    repository = ownership.repository.alias("repository")
    return docs.select(passthrough.alias("carried"), owner, repository, *extra_cols)


def _with_secrets(df: DataFrame, text_col: str, ownership: Ownership) -> DataFrame:
    candidates = apply_to_texts(_find_candidates, _CANDIDATES_SQL_TYPE, text_col).alias(
        "candidates"
    )
    scanned_df = materialize(
        df.select("carried", "owner", "repository", candidates).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    candidates_df = scanned_df.select(
        "number", "owner", "repository", F.posexplode("candidates")
    ).select("*", "col.*")
    prevalence_df = (
        candidates_df.groupBy("fingerprint", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("fingerprint")
        .agg(
            F.count("owner").alias("owners"),
            F.sum("repositories").alias("repositories"),
        )
    )
    is_widespread = (F.col("owners") >= ownership.min_owners) & (
        F.col("repositories") >= ownership.min_repositories
    )
    secret = F.struct(
        "kind", "start", "end", "owners", "repositories", "verdict"
    ).alias("secret")
    secrets_df = (
        look_up(candidates_df, prevalence_df, "fingerprint", ["number"])
        .withColumn(
            "verdict",
            F.when(is_widespread, EXAMPLE)
            .when(F.col("looks_random"), LIVE)
            .otherwise(WEAK),
        )
        .filter(F.col("kind").isin(*BASE_KINDS) | (F.col("verdict") == LIVE))
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", secret)))["secret"].alias(
                "secrets"
            )
        )
    )
    return scanned_df.join(secrets_df, "number", "left").select(
        "carried", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _may_contain_secret(texts: pa.Array) -> pa.Array:
    """Prefilter texts with one pass of the combined regex, so most can skip the per-pattern scans."""
    return pc.match_substring_regex(texts, _ANY_PATTERN).fill_null(False)


def _find_candidates(texts: pa.Array) -> pa.Array:
    candidates = [
        (
            sorted(_iter_candidates(text.as_py()), key=lambda candidate: candidate[1])
            if is_suspect
            else []
        )
        for text, is_suspect in zip(texts, _may_contain_secret(texts).to_pylist())
    ]
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _iter_candidates(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in pattern.finditer(text):
            if len(value := "".join(match[1].split())) >= min_length:
                yield kind, *match.span(), hashlib.sha256(value.encode()).digest()[
                    :16
                ], _looks_random(value)


def _looks_random(value: str) -> bool:
    """Return whether a value has both letters and digits, meets the entropy threshold and is not a placeholder."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_digits_and_letters = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_digits_and_letters
        and entropy >= _MIN_ENTROPY_BITS
        and not _PLACEHOLDER.search(value)
    )
