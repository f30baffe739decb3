"""Detect secrets and classify them as live or example values, using only DataFrame operations.

A value published by many owners comes from a tutorial or a template, while a value unique to one
owner is probably a real credential. Candidate hashes are therefore aggregated over the whole corpus
to count distinct repositories and distinct owners. Plaintext values never leave the scan.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from shoptrail.llm.columns import add_lookup_column, document_key, unique_column_name
from shoptrail.operators.joins import join_lookup
from shoptrail.sources.scratch import materialize

LIVE, EXAMPLE = "live", "example"


class Rule(NamedTuple):
    """A detection rule. ``value_group`` must end the match; ``min_length`` applies to that group."""

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0


# Known credential patterns. Matches are reported regardless of ownership.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Any other random-looking string is reported only if its ownership makes it a likely credential.
OWNED_RULE = Rule("owned", r"[A-Za-z0-9_-]{24,}")

_RULES = (*BASE_RULES, OWNED_RULE)
_OWNED_RULE_INDEX = _RULES.index(OWNED_RULE)
_MIN_RUNS = 10
_PLACEHOLDER_PATTERN = r"(?i)example|changeme|placeholder|^your[_-]|x{6}|^(.)\1*+$"


def find_secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str | None = None,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Scan each full text and return one row per leftmost, non-overlapping match of each rule.

    A value is an ``example`` if it occurs under at least ``example_owners`` owners and in at least
    ``example_repositories`` repositories, or if it matches the placeholder pattern. Otherwise it is
    ``live``. Without ``repository_col``, each document counts as a repository. Null counts as one
    owner and as one repository. Null texts have no findings, and duplicate rows are counted and
    reported once. Other columns are ignored; empty input produces empty output.

    Returns:
        The id, ``kind``, ``start`` and ``end`` (code points, end exclusive), ``value_sha256``,
        ``repositories``, ``owners``, ``verdict``, and the columns ``key``, ``rule``,
        ``value_byte`` and ``end_byte``, which other functions in this module use to locate a match.
    """
    candidates = _find_candidates(
        docs, id_col, text_col, owner_col, repository_col or id_col
    )
    candidates = materialize(candidates, "candidates").frame
    value_counts = (
        candidates.select("value_sha256", "owner", "repository")
        .distinct()
        .groupBy("value_sha256", "owner")
        .count()
        .groupBy("value_sha256")
        .agg(F.sum("count").alias("repositories"), count("*").alias("owners"))
    )
    # Omit values found in only one repository to keep the lookup table small.
    shared_values = materialize(
        value_counts.filter(col("repositories") > 1), "shared-values"
    )
    matches = candidates.drop("owner", "repository").distinct()
    with_counts = join_lookup(
        matches, shared_values, ["value_sha256"], "left", cells_per_row=11
    )
    with_counts = with_counts.fillna(1, ["repositories", "owners"])

    is_common = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = when(is_common | col("is_placeholder"), EXAMPLE).otherwise(LIVE)
    is_base_rule = col("rule") != _OWNED_RULE_INDEX
    doc_window = Window.partitionBy("key").orderBy("start")
    max_base_end = F.max(when(is_base_rule, col("end"))).over(doc_window)
    is_uncovered_live = (verdict == LIVE) & (zeroifnull(max_base_end) < col("end"))
    return (
        with_counts.withColumn("reported", is_base_rule | is_uncovered_live)
        .filter("reported")
        .select(
            col("key.id").alias(id_col),
            get(lit([rule.kind for rule in _RULES]), "rule").alias("kind"),
            *("start", "end", "value_sha256", "repositories", "owners"),
            verdict.alias("verdict"),
            *("key", "rule", "value_byte", "end_byte"),
        )
    )


def with_spans(
    docs: DataFrame,
    findings: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``spans``: each document's findings, sorted by start and then by rule order.

    Each span is a struct of ``start``, ``rule``, ``end``, ``kind`` and ``verdict``. The array is
    never null.
    """
    span = struct("start", "rule", "end", "kind", "verdict")
    annotated = _add_list_column(
        docs, document_key(id_col, text_col), findings, span, "spans"
    )
    return annotated.withColumn("spans", coalesce("spans", array()))


def redact_secrets(
    docs: DataFrame,
    findings: DataFrame,
    verdicts: Sequence[str] = (LIVE,),
    marker: str = "[SECRET]",
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace values whose verdict is in ``verdicts`` with ``marker``, merging overlapping spans.

    All rows and columns are preserved. Texts with no such finding, including nulls, are unchanged.
    """
    doc_window = Window.partitionBy("key").orderBy("value_byte", "end_byte")
    prev_max_end = F.max("end_byte").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_starts = (
        findings.filter(col("verdict").isin(*verdicts))
        .select("key", "value_byte", "end_byte", prev_max_end.alias("reached"))
        .withColumn("last_end", F.max("end_byte").over(Window.partitionBy("key")))
        .filter(coalesce(col("value_byte") > col("reached"), lit(True)))
    )
    gap_range = struct(zeroifnull("reached").alias("start"), "value_byte", "last_end")
    gaps_col = unique_column_name(docs, "kept")
    bytes_col = unique_column_name(docs, "raw")
    with_gaps = _add_list_column(
        docs, document_key(id_col, text_col), span_starts, gap_range, gaps_col
    )
    with_gaps = with_gaps.withColumn(bytes_col, col(text_col).cast("binary"))

    def slice_text(start: Column, stop: Column) -> Column:
        return substring(
            bytes_col, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string")

    parts = transform(gaps_col, lambda gap: slice_text(gap["start"], gap["value_byte"]))
    tail = slice_text(get(gaps_col, 0)["last_end"], length(bytes_col))
    redacted = array_join(array_append(parts, tail), marker)
    return with_gaps.withColumn(text_col, coalesce(redacted, text_col)).drop(
        gaps_col, bytes_col
    )


def _add_list_column(
    docs: DataFrame, key: Column, items_df: DataFrame, item: Column, output_col: str
) -> DataFrame:
    grouped = items_df.groupBy("key").agg(array_sort(collect_list(item)).alias("value"))
    lookup = materialize(grouped, "findings", items=F.sum(size("value")))
    cells_per_row = 4 + 8 * (lookup.measured["items"] or 0) // max(lookup.rows, 1)
    return add_lookup_column(docs, key, lookup, output_col, cells_per_row)


def _find_candidates(
    docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str
) -> DataFrame:
    """Return the matches of all rules, with their offsets and value hashes.

    Splitting a text on a pattern yields the gaps between its matches. A cumulative sum of gap and
    match lengths then gives the offsets, in time linear in the text length.
    """
    source_cols = ["key", "owner", "repository"]
    texts = docs.select(
        document_key(id_col, text_col).alias("key"),
        col(owner_col).alias("owner"),
        col(repository_col).alias("repository"),
        col(text_col).alias("text"),
    )
    match_cols = {
        rule.kind: regexp_extract_all("text", lit(rule.pattern), 0) for rule in _RULES
    }
    match_fields = inline(concat(*map(_extract_matches, _RULES)))
    matches = (
        texts.withColumns(match_cols).select(*source_cols, match_fields).distinct()
    )
    match_window = Window.partitionBy(*source_cols, "rule").orderBy("number")
    end = F.sum("advance").over(match_window)
    end_byte = F.sum("advance_bytes").over(match_window)
    with_offsets = matches.select(
        *source_cols,
        *("rule", "value_sha256", "is_placeholder", "qualifies"),
        (end - col("length")).alias("start"),
        end.alias("end"),
        (end_byte - col("value_bytes")).alias("value_byte"),
        end_byte.alias("end_byte"),
    )
    return with_offsets.filter("qualifies").drop("qualifies")


def _extract_matches(rule: Rule) -> Column:
    matches = col(rule.kind)
    gaps = when(
        size(matches) > 0, F.slice(split("text", rule.pattern), 1, size(matches))
    )

    def build_match_struct(pair: Column, index: Column) -> Column:
        gap, match = pair["gap"], pair["match"]
        value = regexp_extract(match, rule.pattern, rule.value_group)
        meets_min_length = length(value) >= rule.min_length
        return struct(
            lit(_RULES.index(rule)).alias("rule"),
            index.alias("number"),
            (length(gap) + length(match)).alias("advance"),
            (octet_length(gap) + octet_length(match)).alias("advance_bytes"),
            length(match).alias("length"),
            octet_length(value).alias("value_bytes"),
            sha2(value, 256).alias("value_sha256"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
            (_looks_random(value) if rule is OWNED_RULE else meets_min_length).alias(
                "qualifies"
            ),
        )

    pairs = arrays_zip(gaps.alias("gap"), matches.alias("match"))
    return coalesce(transform(pairs, build_match_struct), array())


def _looks_random(value: Column) -> Column:
    """Check that digits, uppercase and lowercase all occur and alternate more than in identifiers."""
    runs = regexp_count(value, lit("[0-9]+|[A-Z]+[a-z]*|[a-z]+"))
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Z]")
        & value.rlike("[a-z]")
        & (runs >= _MIN_RUNS)
    )
