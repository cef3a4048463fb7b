"""Detect secrets with built-in Spark functions, using ownership to separate leaks from copied examples.

A key from a tutorial appears under many unrelated owners, whereas a leaked key appears only under
its actual owner, however often that owner repeats it. Only hashes of secrets are shuffled
or written.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    ceil,
    col,
    concat,
    count,
    inline,
    least,
    left,
    lit,
    regexp_extract_all,
    replace,
    sha2,
    split,
    struct,
    transform,
    when,
)

from sitemill.llm.documents import document_key, text_or_empty
from sitemill.operators.joins import salted_lookup_join
from sitemill.plans.workspace import materialize, releases_working_tables


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Group 1 of `pattern` captures the secret and must end the match.

    `shortest` is the minimum secret length. Only live secrets are reported unless `certain` is set.
    """

    name: str
    pattern: str
    shortest: int
    certain: bool = False


_TOKEN = r"[\w+/-]"
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        certain=True,
    ),
    SecretRule("access", "(AKIA[A-Z0-9]{16,})", 20, certain=True),
    SecretRule("hex", "([0-9a-f]{24,})", 24, certain=True),
    SecretRule("bearer", r"Bearer ++([\w.+/=-]+)", 16),
    SecretRule("userinfo", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 6),
    # A long token containing digits, uppercase letters and lowercase letters.
    SecretRule(
        "opaque",
        f"(?<!{_TOKEN})(?={_TOKEN}{{24}})"
        f"(?={_TOKEN}*?[0-9])(?={_TOKEN}*?[A-Z])(?={_TOKEN}*?[a-z])({_TOKEN}++)",
        24,
    ),
)

_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|redacted|password|your[_-]|xxxx|123456"


@releases_working_tables
def find_secrets(
    documents: DataFrame,
    repository: Column | str,
    owner: Column | str,
    *,
    example_owners: int = 3,
    example_repositories: int = 10,
    kinds: Sequence[SecretRule] = SECRET_RULES,
    whole_matches: Sequence[str] = (),
) -> DataFrame:
    """Return one row per secret occurrence, with the secret's corpus-wide repository and owner counts.

    The columns are `doc_id`, `kind`, `start` and `end` (zero-based code point offsets, end exclusive),
    `secret_sha256`, `n_repositories`, `n_owners` and `status`. The status is `example` for a secret with at
    least `example_owners` owners, or with multiple owners and at least `example_repositories` repositories.
    Otherwise it is `placeholder` if the secret has too few distinct characters or matches a placeholder
    pattern, and `live` if not. A span covers only the secret. For the kinds named in `whole_matches` it
    covers the full match, including a prefix such as `password=`.

    Texts are scanned without truncation; null and empty texts have no secrets. Null counts as one owner,
    and as one repository per owner. Duplicate rows are reported once, matches of different kinds
    may overlap, other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(document_key(), text_or_empty(), owner, repository)
    texts = texts.toDF("key", "text", "owner", "name").withColumn(
        "repository", struct("owner", "name")
    )
    candidates = materialize(_find_candidates(texts, kinds, whole_matches))
    repos_per_owner = candidates.select("secret_sha256", "repository").distinct()
    repos_per_owner = repos_per_owner.groupBy(
        "secret_sha256", "repository.owner"
    ).count()
    secret_counts = repos_per_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    status = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    return (
        salted_lookup_join(
            candidates, secret_counts, ["secret_sha256"], ["key", "start"]
        )
        .withColumn("status", status)
        .filter(
            col("kind").isin([rule.name for rule in kinds if rule.certain])
            | (col("status") == "live")
        )
        .select(
            "key.doc_id",
            "kind",
            "start",
            "end",
            "secret_sha256",
            "n_repositories",
            "n_owners",
            "status",
        )
    )


def _find_candidates(
    texts: DataFrame, kinds: Sequence[SecretRule], whole_matches: Sequence[str]
) -> DataFrame:
    """Find candidate secrets. Spark doesn't return match offsets, so accumulate gap and match lengths."""
    rule_matches = (
        _extract_matches(rule, "whole" if rule.name in whole_matches else "secret")
        for rule in kinds
    )
    matches = texts.select("key", "repository", inline(concat(*rule_matches)))
    length = F.length("secret")
    min_distinct = least(ceil(length / 3).cast("int") + 1, lit(8))
    looks_live = ~col("secret").rlike(_PLACEHOLDER) & _has_min_distinct_chars(
        col("secret"), min_distinct
    )
    derived_cols = {
        "length": length,
        "looks_live": looks_live,
        "secret_sha256": sha2("secret", 256),
    }
    match_window = Window.partitionBy("key", "repository", "kind").orderBy("number")
    return (
        matches.withColumns(derived_cols)
        .drop("secret")
        .distinct()
        .withColumn("end", F.sum("step").over(match_window))
        .filter("length >= shortest")
        .selectExpr(
            "key",
            "repository",
            "kind",
            "end - width AS start",
            "end",
            "secret_sha256",
            "looks_live",
        )
    )


def _has_min_distinct_chars(text: Column, min_distinct: Column) -> Column:
    """Check for at least `min_distinct` distinct characters. Repeated removal avoids a per-character array."""
    iterations = array_repeat(lit(0), min_distinct - 1)
    return (
        aggregate(iterations, text, lambda acc, _: replace(acc, left(acc, lit(1))))
        != ""
    )


def _extract_matches(rule: SecretRule, span_field: str) -> Column:
    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.name).alias("kind"),
            lit(rule.shortest).alias("shortest"),
            index.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("step"),
            F.length(match[span_field]).alias("width"),
            match["secret"].alias("secret"),
        )

    parts = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", lit(rule.pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(rule.pattern), 1).alias("secret"),
    )
    matches = transform(
        F.filter(parts, lambda match: match["whole"].isNotNull()), build_match_struct
    )
    return when(col("text").rlike(rule.pattern), matches).otherwise(array())
