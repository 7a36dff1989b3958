"""Pseudonymise PII with surrogates that keep the text natural and consistent.

Each entity maps to one surrogate across the corpus, regardless of formatting. The surrogate is
derived from a keyed hash and preserves type, format, script and gender. Candidates are checked for
collisions with each other and with real values, so two entities never share a surrogate and nobody
is assigned someone else's identifier.

Only built-in Spark functions are used. Documents without PII mentions are never shuffled.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.errors import InvalidInput
from lootsmith.llm.columns import let, extract_matches
from lootsmith.llm.joins import unpack_row, pack_row
from lootsmith.llm.pii_kinds import (
    IDENTIFIER_KINDS,
    WORD_END,
    WORD_START,
    PiiKind,
    interleave,
)
from lootsmith.llm.pii_names import (
    GIVEN_NAMES,
    NAME,
    NameDetector,
    infer_genders_from_titles,
)
from lootsmith.operators.joins import lookup_join
from lootsmith.session import write_scratch

_ATTEMPTS_PER_ROUND, _ROUNDS = 4, 25
# Most words are just letters followed by a space; one lookahead skips all identifier patterns there.
_NOT_PLAIN_WORD_PATTERN = r"(?!\p{L}{0,15}+[,.]?\s)"


class PiiDetector:
    """PII patterns and kinds for a secret, which also determines the order of the given names."""

    def __init__(self, secret: str, given_names: Mapping[tuple[str, str], str]) -> None:
        if not secret:
            raise InvalidInput("surrogates need a secret that is not empty")

        def keyed_hash(text: str) -> str:
            return hmac.new(secret.encode(), text.encode(), "sha256").hexdigest()

        self.key = keyed_hash("surrogates")
        self.names = NameDetector(given_names, keyed_hash)
        self.kinds = (NAME, *IDENTIFIER_KINDS, *self.names.given_kinds)
        identifier_pattern = "|".join(
            f"{kind.context}(?:{kind.shape})" for kind in IDENTIFIER_KINDS
        )
        self._around_names = (
            f"{WORD_START}(?:{_NOT_PLAIN_WORD_PATTERN}(?:{identifier_pattern})|",
            f"){WORD_END}",
        )
        self.pattern = self.names.pattern.join(self._around_names)

    def mention_pattern(self, matches: Column) -> Column:
        """Build a per-document regex for identifiers and each part of a full name in ``matches``.

        This also detects a person by given or family name alone if their full name is in the text.
        """
        prefix, suffix = map(F.lit, self._around_names)
        return F.concat(prefix, self.names.mention_pattern(matches), suffix)

    def kind_of(self, mention: Column) -> Column:
        """Return the name of the first kind whose pattern fully matches ``mention``."""
        return F.coalesce(
            *(F.when(mention.rlike(f"^(?:{k.shape})$"), k.name) for k in self.kinds)
        )

    def by_kind(self, build_expr: Callable[[PiiKind], Column]) -> Column:
        """Apply ``build_expr`` to the PII kind named in each row's ``kind`` column."""
        return F.coalesce(
            *(F.when(F.col("kind") == k.name, build_expr(k)) for k in self.kinds)
        )


def _generate_surrogate_candidates(
    pending: DataFrame, first_attempt: int, detector: PiiDetector
) -> DataFrame:
    def random_int(position: Column, upper_bound: Column | int) -> Column:
        return F.pmod(F.xxhash64("digest", position), F.lit(upper_bound)).cast("int")

    attempts = F.sequence(
        F.lit(first_attempt), F.lit(first_attempt + _ATTEMPTS_PER_ROUND - 1)
    )
    inner_hash = F.sha2(
        F.concat_ws("|", F.lit(detector.key), "kind", "attempt", "value"), 256
    )
    surrogate = detector.by_kind(
        lambda kind: kind.draw(F.col("value"), random_int, F.col("attempt"))
    )
    return (
        pending.withColumn("attempt", F.explode(attempts))
        .withColumn("digest", F.sha2(F.concat(F.lit(detector.key), inner_hash), 256))
        .select("kind", "value", "attempt", surrogate.alias("surrogate"))
    )


def assign_surrogates(entities: DataFrame, detector: PiiDetector) -> DataFrame:
    """Assign each distinct ``(kind, value)`` a ``surrogate`` that is unique within its kind.

    Each entity takes its first candidate that is neither a real value nor already assigned. On a
    collision, the earliest attempt wins and the other entities retry in the next round. A given
    name may map to another real given name. The job fails if a format runs out of values.
    """
    pending = entities = write_scratch(entities)
    is_given_name = F.col("kind").isin(
        [kind.name for kind in detector.names.given_kinds]
    )
    real_values = entities.filter(~is_given_name).toDF("kind", "surrogate")
    assigned = entities.withColumn("surrogate", F.col("value")).limit(0)
    for round_index in range(_ROUNDS):
        candidates = _generate_surrogate_candidates(
            pending, round_index * _ATTEMPTS_PER_ROUND, detector
        )
        reserved = real_values.union(assigned.select("kind", "surrogate"))
        newly_assigned = write_scratch(
            write_scratch(candidates)
            .filter("surrogate IS NOT NULL")
            .join(reserved, ["kind", "surrogate"], "anti")
            .groupBy("kind", "value")
            .agg(
                F.expr("min_by(surrogate, attempt) AS surrogate"),
                F.expr("min(attempt) AS attempt"),
            )
            .groupBy("kind", "surrogate")
            .agg(F.expr("min_by(value, struct(attempt, value)) AS value"))
        )
        assigned = assigned.unionByName(newly_assigned)
        pending = write_scratch(pending.join(newly_assigned, ["kind", "value"], "anti"))
        if pending.isEmpty():
            return assigned
    raise InvalidInput(
        f"no free surrogate is left for a value of the kind {pending.first().kind}"
    )


def _split_at_mentions(docs: DataFrame, text: str, detector: PiiDetector) -> DataFrame:
    """Split each document containing PII into ``mentions`` and the surrounding text (``gaps``).

    ``row`` holds the other input columns, ``number`` is a unique row ID, and ``found`` holds the
    matched identifiers and full names, including titles.
    """

    def split_if_matched(matches: Column) -> Column:
        def split_text(pattern: Column) -> Column:
            mentions = extract_matches(F.col(text), pattern).alias("mentions")
            gaps = F.split(F.col(text), pattern).alias("gaps")
            return F.array(F.struct(mentions, gaps, matches.alias("found")))

        return F.when(
            F.size(matches) > 0, let(detector.mention_pattern(matches), split_text)
        )

    segments = let(extract_matches(F.col(text), detector.pattern), split_if_matched)
    row_without_text = (
        pack_row(docs).withField(f"`{text}`", F.lit(None).cast("string")).alias("row")
    )
    docs_with_pii = docs.select(row_without_text, F.inline(segments))
    return write_scratch(
        docs_with_pii.withColumn("number", F.monotonically_increasing_id())
    )


def _extract_mentions(docs_with_pii: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return each ``mention`` with its normalised ``value`` and ``kind`` (gender for given names)."""
    mentions = write_scratch(
        docs_with_pii.select("number", F.posexplode("mentions").alias("at", "mention"))
        .withColumn("kind", detector.kind_of(F.col("mention")))
        .withColumn(
            "value", detector.by_kind(lambda kind: kind.value_of(F.col("mention")))
        )
    )
    inferred_genders = write_scratch(
        infer_genders_from_titles(
            docs_with_pii.select(F.explode("found").alias("match"))
        )
    )
    gender = F.coalesce(detector.names.listed_gender(F.col("value")), "gender")
    kind = F.coalesce(F.when(F.col("kind") == NAME.name, gender), "kind")
    return lookup_join(mentions, inferred_genders, "value").withColumn("kind", kind)


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES,
    *,
    text: str = "text",
) -> DataFrame:
    """Replace PII in the ``text`` column with surrogates and add the count as ``n_replaced``.

    Detects email, IP, MAC and English street addresses; phone, card, bank account and social
    security numbers; access keys, web tokens, labelled passwords and names. A name is a sequence of
    capitalised words that follows a title or greeting, contains one of the ``given_names`` or a
    common family name, or is next to a cue such as "said". The same ``secret`` produces the same
    surrogates. A key derived from it appears in the query plan, so protect Spark logs as carefully
    as the secret itself.

    Null text stays null, text without mentions is unchanged, and long text is scanned in full. All
    rows are returned, and duplicate rows get identical results. ``n_replaced`` overwrites any column
    of that name, and all other columns pass through. Empty input returns an empty DataFrame.
    """
    detector = PiiDetector(secret, given_names)
    docs_with_pii = _split_at_mentions(docs, text, detector)
    mentions = _extract_mentions(docs_with_pii, detector)
    surrogates = assign_surrogates(
        mentions.select("kind", "value").distinct(), detector
    )
    formatted_surrogate = detector.by_kind(
        lambda kind: kind.render(F.col("mention"), F.col("surrogate"))
    )
    replacements = (
        lookup_join(mentions, surrogates, ["kind", "value"], "inner")
        .select(
            "number", F.struct("at", formatted_surrogate.alias("text")).alias("filling")
        )
        .groupBy("number")
        .agg(F.sort_array(F.collect_list("filling"))["text"].alias("fillings"))
    )
    output_columns = {
        text: interleave(F.col("gaps"), F.col("fillings")),
        "n_replaced": F.size("fillings").cast("long"),
    }
    docs_without_pii = docs.filter(
        ~F.coalesce(F.col(text).rlike(detector.pattern), F.lit(False))
    )
    return unpack_row(docs_with_pii.join(replacements, "number"), output_columns).union(
        docs_without_pii.withColumn("n_replaced", F.lit(0).cast("long"))
    )
