"""Evaluate document quality rules and record failures as a bitmask.

Texts are scanned once to compute their metrics and evaluate every rule. A policy determines which
failures reject a document. Policies are bitmasks, so they can be changed, compared and ablated on
the stored metrics without rescanning the texts. Everything here is plain Spark SQL.

Rows are evaluated independently, so duplicate rows and rows with a null ``doc_id`` each get a
result. Null text is treated as empty: all its metrics are 0 and it fails ``too_few_words``. Texts
are never truncated. Empty input produces no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat_ws, expr, inline, lit, struct, when

from routelint.errors import SettingError
from routelint.llm.corpus import WORD_PATTERN, bind_expr, sliding_window_expr

REPEAT_NGRAM_SIZE = 8


@dataclass(frozen=True)
class Rule:
    """A predicate on the metrics. Stored failure masks rely on a rule's bit never changing."""

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "mostly_capitals", "100 * n_capitals > 50 * n_letters"),
    Rule(7, "brief", "n_words < 50"),
    Rule(8, "unfinished", "NOT ends_sentence"),
)
_RULE_MASKS = {rule.name: 1 << rule.bit for rule in RULES}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass to be accepted."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(_RULE_MASKS):
            raise SettingError(f"unknown quality rules: {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        return sum(_RULE_MASKS[name] for name in set(self.rules))


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
_NOISE_RULES = (
    "symbol_heavy",
    "repeated_lines",
    "odd_word_length",
    "few_letters",
    "mostly_capitals",
)
STANDARD = Policy("standard-1", BASE.rules + _NOISE_RULES)
STRICT = Policy("strict-1", (*STANDARD.rules, "brief", "unfinished"))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, metrics and ``failures`` mask, with one bit per failed rule."""
    return _with_failure_mask(documents.selectExpr("doc_id", _metrics_sql()))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, the ``kept`` flag and the rejection ``reasons``."""
    reasons = [
        when(expr(fails_any_rule(_RULE_MASKS[name])), name) for name in policy.rules
    ]
    return metrics.withColumns(
        {
            "kept": ~expr(fails_any_rule(policy.mask)),
            "policy": lit(policy.version),
            "reasons": concat_ws(",", *reasons),
        }
    )


def filter_accepted(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all columns. Requires no shuffle."""
    metrics = _with_failure_mask(
        documents.selectExpr("struct(*) AS document", _metrics_sql())
    )
    return apply_policy(metrics, policy).where("kept").select("document.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (STANDARD,)
) -> DataFrame:
    """Compute each rule's marginal impact on each policy. Empty input produces no rows.

    ``n_failing`` counts the documents that fail the rule. ``n_changed`` and ``words_changed`` count
    the documents and words that would be recovered by removing the rule if it is ``enforced``, or
    rejected by adding it otherwise.
    """
    counts_by_mask = metrics.groupBy("failures").agg(
        expr("count(*) AS documents"), expr("sum(n_words) AS words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(name).alias("rule"),
            lit(name in policy.rules).alias("enforced"),
            expr(f"{fails_any_rule(rule_mask)} AS failing"),
            expr(f"failures & {policy.mask | rule_mask} = {rule_mask} AS decisive"),
        )
        for policy in policies
        for name, rule_mask in _RULE_MASKS.items()
    ]
    return (
        counts_by_mask.select("documents", "words", inline(array(*ablations)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            expr("sum(if(failing, documents, 0)) AS n_failing"),
            expr("sum(if(decisive, documents, 0)) AS n_changed"),
            expr("sum(if(decisive, words, 0)) AS words_changed"),
        )
    )


def fails_any_rule(mask: int) -> str:
    """Return a SQL predicate that is true when a row fails any rule in ``mask``."""
    return f"failures & {mask} <> 0"


def _with_failure_mask(metrics: DataFrame) -> DataFrame:
    mask_sql = " | ".join(
        f"if({rule.fails_when}, {_RULE_MASKS[rule.name]}L, 0L)" for rule in RULES
    )
    return metrics.selectExpr("*", f"{mask_sql} AS failures")


def _metrics_sql() -> str:
    """Return SQL that generates one row of metrics. The generator blocks predicate pushdown."""

    def count_chars_sql(character_class: str) -> str:
        return f"length(regexp_replace(body, r'[^{character_class}]+', ''))"

    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": count_chars_sql("#*$%&|<>"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_letters": count_chars_sql(r"\p{L}"),
        "n_capitals": count_chars_sql(r"\p{Lu}"),
    }
    fields = [f"bigint({sql}) AS {name}" for name, sql in counts.items()]
    last_word = "coalesce(try_element_at(words, -1), '')"
    fields.append(rf"right({last_word}, 4) RLIKE r'[.!?…。]\p{{P}}*$' AS ends_sentence")
    lines = f"filter(split(body, '\\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    row_sql = bind_expr("lines", lines, f"array(struct({', '.join(fields)}))")
    row_sql = bind_expr(
        "words", f"regexp_extract_all(body, r'{WORD_PATTERN}', 0)", row_sql
    )
    return f"inline({bind_expr('body', "coalesce(string(text), '')", row_sql)})"


def _repeated_word_count_sql() -> str:
    """Return SQL that counts the words covered by n-grams occurring more than once.

    A cheap hash check rules out duplicates in most texts. For the rest, the n-grams themselves are
    sorted so that duplicates are adjacent.
    """
    hashes = sliding_window_expr("codes", REPEAT_NGRAM_SIZE, "xxhash64({})")
    all_distinct = bind_expr(
        "hashes", hashes, "size(array_distinct(hashes)) = size(hashes)"
    )
    all_distinct = bind_expr(
        "codes", "transform(words, word -> xxhash64(word))", all_distinct
    )

    ngrams = sliding_window_expr(
        "words", REPEAT_NGRAM_SIZE, "struct(concat_ws(' ', {}) AS phrase, i AS at)"
    )
    is_duplicate = "(one, j) -> one.phrase IN (get(sorted, j - 1).phrase, get(sorted, j + 1).phrase)"
    starts = bind_expr(
        "sorted",
        f"sort_array({ngrams})",
        f"sort_array(filter(sorted, {is_duplicate}).at)",
    )
    increments = f"transform(starts, (at, j) -> least({REPEAT_NGRAM_SIZE}, get(starts, j + 1) - at))"
    n_covered = bind_expr(
        "starts", starts, f"aggregate({increments}, 0, (total, gain) -> total + gain)"
    )
    return f"if({all_distinct}, 0, {n_covered})"
