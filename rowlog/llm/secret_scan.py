"""Finding credentials, and telling by their spread which ones matter.

A key that turns up under many unrelated owners was copied from a manual. One that looks random and
stays with a single owner is probably live. Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    get,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    rlike,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rowlog.llm.frames import join_lookup, column
from rowlog.storage import materialize


@dataclass(frozen=True)
class Rule:
    """A Java pattern whose ``group`` is the secret. Matches with a shorter secret are dropped.

    Matches of a rule that is not ``certain`` are reported only if they look live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published token prefixes, JSON web tokens, bearer headers and passwords in URLs.
EXTRA_RULES = (
    Rule(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,}",
        certain=False,
    ),
    Rule(
        "jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", certain=False
    ),
    Rule("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1, certain=False),
    Rule("url", r"://[^\s/:@]++:([^\s/@]{6,}+)@", group=1, certain=False),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 5
_CANDIDATES_SCHEMA = (
    "array<struct<start int, rule int, end int, secret_sha256 string, plain boolean>>"
)


def scan_secrets(
    documents: DataFrame,
    *,
    repository_column: str,
    owner_column: str,
    rules: Sequence[Rule] = BASE_RULES + EXTRA_RULES,
    example_owners: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each input row's ``doc_id`` and ``findings``, ordered by start and then by rule.

    A finding has its ``kind``, the ``start`` and ``end`` of the whole match in code points, the
    ``secret_sha256`` (the secret itself never leaves its task), the ``n_repositories`` and
    ``n_owners`` that hold the same secret anywhere in the corpus, and a ``verdict``:

    - ``example``: ``example_owners`` owners or more have it;
    - ``placeholder``: it has hardly any variety, or says that it is made up;
    - ``shared``: a few owners have it;
    - ``live``: it belongs to one owner.

    A null or empty text has no findings. A null owner or repository is not counted. Repeated rows
    each get their findings and count once; ids may be null, and other columns are ignored.
    """
    text = coalesce(column(text_column), lit(""))
    candidates = [_candidates(text, rule, number) for number, rule in enumerate(rules)]
    scanned = materialize(
        documents.select(
            monotonically_increasing_id().alias("row"),
            column(id_column).alias("doc_id"),
            column(repository_column).alias("repository"),
            column(owner_column).alias("owner"),
            concat(*candidates).alias("candidates"),
        )
    )
    sightings = scanned.select("row", "repository", "owner", inline("candidates"))
    spread = sightings.groupBy("secret_sha256").agg(
        count_distinct("repository").alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(col("plain"), "placeholder")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    kind = get(lit([rule.kind for rule in rules]), "rule").alias("kind")
    finding = struct(
        kind, "start", "end", "secret_sha256", "n_repositories", "n_owners", "verdict"
    )
    in_order = sort_array(
        collect_list(struct("start", "rule", finding.alias("finding")))
    )
    findings = (
        join_lookup(sightings, spread, "secret_sha256")
        .withColumn("verdict", verdict)
        .filter(
            get(lit([rule.certain for rule in rules]), "rule") | (verdict == "live")
        )
        .groupBy("row")
        .agg(in_order["finding"].alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _candidates(text: Column, rule: Rule, number: int) -> Column:
    """The leftmost non-overlapping matches of a rule, with their places.

    A match ends where the lengths of all matches and gaps up to it add up to.
    """
    pattern = lit(rule.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    strides = zip_with(
        matches,
        split(text, rule.pattern),
        lambda match, gap: length(gap) + length(match),
    )

    def describe(match: Column, end: Column) -> Column:
        secret = regexp_extract(match, rule.pattern, rule.group)
        variety = size(array_distinct(split(secret, "")))
        plain = secret.rlike(_PLACEHOLDER_PATTERN) | (
            variety < _MIN_DISTINCT_CHARACTERS
        )
        described = struct(
            end - length(match), lit(number), end, sha2(secret, 256), plain
        )
        return when(length(secret) >= rule.min_length, described)

    found = array_compact(zip_with(matches, _prefix_sums(strides), describe))
    return when(rlike(text, pattern), found.cast(_CANDIDATES_SCHEMA)).otherwise(array())


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling, so a text with very many matches does not cost their square."""

    def add_shifted(sums: Column, power: Column) -> Column:
        distance = F.pow(2, power).cast("int")
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - distance), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(size(numbers)).cast("int")), numbers, add_shifted
    )
