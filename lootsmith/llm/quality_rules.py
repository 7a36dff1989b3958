"""Heuristic quality rules as a ledger: measure once, decide as often as needed.

``rule_ledger`` reads every text once and records its measurements and one bit per failed rule. A
``Policy`` is a mask over those bits, so trying a new policy, or asking what each rule costs, reads
the stored ledger and no text. Everything here is a built-in expression, and only the reports
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.llm.columns import WORD_PATTERN, let, extract_matches, null_to_empty
from lootsmith.llm.joins import unpack_row, pack_row

REPEAT_WINDOW = 5

RULES = {
    "too_short": "n_words < 10",
    "repeated_phrases": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 25 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "bullet_list": "n_lines > 2 AND 100 * n_bullet_lines > 90 * n_lines",
    "teasers": "n_lines > 2 AND 100 * n_ellipsis_lines > 30 * n_lines",
}
"""When each rule fails. A rule's bit is its position, so new rules go at the end."""


@dataclass(frozen=True)
class QualityPolicy:
    """A numbered choice of the rules that reject a document."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise InvalidInput(f"there is no rule called {', '.join(sorted(unknown))}")

    @property
    def mask(self) -> int:
        """The bits of this policy's rules."""
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)

    def keeps(self) -> Column:
        """Whether a ledger row fails none of this policy's rules."""
        return F.col("failed_rules").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
NOISE_POLICY = QualityPolicy(
    2, (*BASE_POLICY.rules, "repeated_lines", "symbols", "few_letters")
)
PROSE_POLICY = QualityPolicy(
    3,
    (
        *NOISE_POLICY.rules,
        "short_words",
        "long_words",
        "shouting",
        "bullet_list",
        "teasers",
    ),
)
POLICIES = (BASE_POLICY, NOISE_POLICY, PROSE_POLICY)


def _count_covered_words(starts: Column) -> Column:
    """The number of words under windows that begin at the ascending positions ``starts``."""
    steps = F.transform(
        starts, lambda at, i: F.least(at - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _find_repeated_window_starts(ordered: Column) -> Column:
    """The positions of the windows that equal a neighbour among the sorted windows."""

    def has_twin(window: Column, i: Column) -> Column:
        return window["words"].isin(
            F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
        )

    return F.sort_array(F.filter(ordered, has_twin)["start"])


def _count_repeated_words(words: Column) -> Column:
    """The words inside windows that occur twice or more.

    Most texts have no such window, which distinct hashes prove cheaply. The others sort the
    windows themselves, so the count is exact and never takes quadratic time.
    """
    windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), windows - 1)

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    hashes = F.transform(starts, lambda at: F.xxhash64(*window(at)))
    spelled = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", *window(at)).alias("words"), at.alias("start")
        ),
    )
    return (
        F.when(windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == windows, 0)
        .otherwise(
            let(
                let(F.sort_array(spelled), _find_repeated_window_starts),
                _count_covered_words,
            )
        )
    )


def _quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    def characters(pattern: str) -> Column:
        return F.length(F.array_join(extract_matches(text, pattern), ""))

    def lines_with(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def trails_off(line: Column) -> Column:
        return F.rtrim(line, F.lit(" \t\r")).substr(-3, 3).rlike(r"\.\.\.|…$")

    word_chars = F.length(F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": characters(r"[#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": word_chars - characters(r"[^\p{L}\x20\x09-\x0D\p{M}]+"),
        "n_capitals": characters(r"\p{Lu}+"),
        "n_bullet_lines": lines_with(r"^\s*+[-*•‣◦▪]\s"),
        "n_ellipsis_lines": F.size(F.filter(lines, trails_off)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _with_quality_metrics(docs: DataFrame, text: str) -> DataFrame:
    """Each document as ``row``, with its measurements and ``failed_rules``."""
    whole = null_to_empty(text)
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_PATTERN))
    once = F.zip_with(
        F.array(extract_matches(whole, WORD_PATTERN)),
        F.array(lines),
        lambda w, l: _quality_metrics(whole, w, l),
    )
    bits = " | ".join(
        f"IF({fails}, {1 << bit}L, 0L)" for bit, fails in enumerate(RULES.values())
    )
    # Filters are not pushed through a generator, so none of them repeats the measuring.
    return docs.select(pack_row(docs), F.inline(once)).withColumn(
        "failed_rules", F.expr(bits)
    )


def evaluate_rules(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add the measurements of each whole text and ``failed_rules``, a bit per entry of ``RULES``.

    A line counts if it has a word, and is a duplicate if it equals an earlier one exactly. A null
    text is empty: it measures 0 throughout and fails ``too_short``. Each row is judged alone, so
    repeated rows agree, and a value exactly on a limit passes. The new columns replace any of the
    same name; all others pass through, and no rows give no rows.
    """
    measured = _with_quality_metrics(docs, text)
    return unpack_row(measured, {name: F.col(name) for name in measured.columns[1:]})


def apply_policy(ledger: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add the verdict ``kept`` and the ``policy_version`` that gave it."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def filter_by_rules(
    docs: DataFrame, policy: QualityPolicy = PROSE_POLICY, *, text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, unchanged. Null and empty texts go."""
    return unpack_row(_with_quality_metrics(docs, text).filter(policy.keeps()), {})


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """What each rule of each policy costs, from one aggregation of the ledger by its bits.

    ``n_failed`` documents fail the rule. ``n_regained`` of them, with ``words_regained`` words,
    fail no other rule of the policy and would be kept without it. ``fails_with`` has the bits that
    all of the failed documents share. An empty ledger gives no rows.
    """
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            F.lit(policy.mask).alias("mask"),
            F.lit(1 << list(RULES).index(rule)).alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    patterns = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    return (
        patterns.select("*", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(IF(failed_rules & bit != 0, docs, 0)) AS n_failed"),
            F.expr("sum(IF(failed_rules & mask = bit, docs, 0)) AS n_regained"),
            F.expr("sum(IF(failed_rules & mask = bit, words, 0)) AS words_regained"),
            F.expr(
                "bit_and(failed_rules) FILTER (WHERE failed_rules & bit != 0) AS fails_with"
            ),
        )
    )
