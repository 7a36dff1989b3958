"""Detect person names using name lists and context, and pseudonymize them word by word.

Each word is identified by its stem, regardless of letter case or inflection. A given name of known
gender maps to another of that gender. Any other word maps to a synthetic name in the same script.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootsmith.functions.columns import array_literal
from lootsmith.llm.columns import extract_matches
from lootsmith.llm.pii_kinds import (
    CAPITALISED_WORD,
    WORD_END,
    PiiKind,
    RandomFn,
    in_case,
    random_letter_like,
)

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Aisha Alice Amanda Ana Angela Anna Anne Barbara Camille Carmen Carol "
    "Catherine Chiara Claudia Deborah Elena Elizabeth Emily Emma Fatima Francesca Hannah Helen "
    "Ingrid Isabel Jane Jennifer Jessica Julia Karen Katarzyna Laura Leila Linda Lisa Lucía "
    "Margaret Maria Marie Mary Mei Michelle Monika Nancy Nicole Olga Olivia Patricia Pooja Priya "
    "Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Susan Ursula Yoko Zeynep",
    (
        "latin",
        "male",
    ): "Ahmed Alejandro Alexander Ali Amit Andreas Andrew Anthony Antonio Benjamin "
    "Brian Carlos Charles Christopher Daniel David Diego Edward Eric François George Giovanni Hans "
    "Henry Hiroshi Ibrahim Ivan Jacques James Jason John José Joseph Juan Kevin Klaus Kwame Luca "
    "Luis Lukas Marco Matthew Mehmet Michael Miguel Mohammed Omar Paul Pedro Peter Pierre Piotr "
    "Rahul Richard Robert Samuel Stefan Steven Thomas Wei William",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αικατερίνη Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}
# Common family names that are not ordinary words.
_FAMILY_NAMES = (
    "Chen Davis Dubois Fernández García González Gupta Hassan Hernández Johnson Jones Khan Kim "
    "Kowalski Kumar Liu López Martínez Müller Nguyen Patel Rodríguez Rossi Sato Schmidt Schneider "
    "Sharma Silva Singh Smith Tanaka Wang Williams Wilson Yilmaz Zhang"
)
_GENDER_TITLES = {
    "female": "Mrs Ms Miss Frau Mme Mlle Madame Sra Srta Señora",
    "male": "Mr Herr Herrn Monsieur Sr Señor",
}
_TITLES = " ".join([*_GENDER_TITLES.values(), "Dr Prof"])
_PARTICLES = "de la|van der|van den|von|van|de|del|du|da|di|bin"
# Context cues that precede or follow a person's name.
_GREETINGS = "dear|my name is|ich heiße|je m'appelle|me llamo|меня зовут"
_CUES_BEFORE = (
    "(?:written|posted|signed) by|author:|name:|regards,|sincerely,|hello|hi|thanks to"
)
_CUES_AFTER = (
    "said|says|wrote|told|asked|replied|was born|died|sagte|a déclaré|dijo|сказала?"
)
# False-positive filters: place name prefixes, and capitalised words that are not names.
_PLACE_PREFIXES = r"San|Santa|Santo|São|Saint|St\.?|Port|Fort|Lake|Mount"
_NAME_STOPWORDS = (
    "The This That Our Your And But Then All Sir Madam Customer Team Friends Colleagues Street "
    "Road Avenue Station University Institute Foundation Company Group Bank House Court Inc Ltd"
)
# Suffixes that mark gender and grammatical case in Cyrillic and Greek names.
_SUFFIX_PATTERN = (
    "(?:(?:ов|ев|ин)(?:ой|ым|[ауеы])?|ск(?:ая|ой|ую|ий|ого|ому|им|ом)|е(?:ем|[йяюем])|ой|ом"
    "|[аяуюеиый]|[οόηήαά]ς?|ου)"
)
_TRAILING_SUFFIX_PATTERN = f"(?iu)(?<=..){_SUFFIX_PATTERN}$"
# Gender suffixes for synthetic Latin-script names.
_SYNTHETIC_SUFFIXES = {"female": "ina", "male": "us"}
_MAX_NAME_LIST_ATTEMPTS = 4

_NAME_WORD_PATTERN = rf"(?:{CAPITALISED_WORD}|\p{{Lu}}{{2,15}}+)"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _part(word: str) -> str:
    excluded = _regex_alternation(f"{_TITLES} {_NAME_STOPWORDS}")
    return rf"(?!(?i:{excluded}){WORD_END})(?:[ODd]['’])?{word}(?:-{word})?{WORD_END}"


_NAME_INFIX_PATTERN = rf"(?:\p{{Lu}}\. ){{0,2}}(?:(?:{_PARTICLES}) )?"
_TITLE_PREFIX_PATTERN = (
    rf"(?:{_regex_alternation(_TITLES)}\.? ){{1,3}}{_NAME_INFIX_PATTERN}"
)
# The end of a name is ambiguous in all-caps text, so only the first two words may be all caps.
_FIRST = _part(_NAME_WORD_PATTERN)
_SECOND = f"(?: {_NAME_INFIX_PATTERN}{_part(_NAME_WORD_PATTERN)})"
_EXTRA_NAMES_PATTERN = f"(?: {_NAME_INFIX_PATTERN}{_part(CAPITALISED_WORD)}){{0,2}}"


def _stem(word: Column) -> Column:
    return F.regexp_replace(word, _TRAILING_SUFFIX_PATTERN, "")


def _words_of(full_name: Column) -> Column:
    return F.array_except(
        extract_matches(full_name, _NAME_WORD_PATTERN),
        array_literal(_TITLES.split(), "string"),
    )


def _generate_stem(value: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate a pronounceable stem about as long as ``value``, longer after repeated collisions."""
    n_syllables = F.greatest(F.floor(F.length(value) / 2), F.lit(2)) + F.floor(
        attempt / 8
    )
    positions = F.sequence(F.lit(0), (2 * n_syllables).cast("int"))
    letters = F.transform(positions, lambda pos: random_letter_like(value, pos, random))
    return F.initcap(F.array_join(letters, ""))


def _make_name_kind(
    name: str, generate_surrogate: Callable[[Column, RandomFn, Column], Column]
) -> PiiKind:
    def render(mention: Column, surrogate: Column) -> Column:
        return F.concat(
            in_case(mention, surrogate),
            F.regexp_extract(mention, _TRAILING_SUFFIX_PATTERN, 0),
        )

    return PiiKind(
        name,
        _NAME_WORD_PATTERN,
        generate_surrogate,
        lambda mention: _stem(F.initcap(mention)),
        render,
    )


NAME = _make_name_kind("name", _generate_stem)
"""PII kind for family names and for given names of unknown gender."""


def _map_literal(entries: Mapping[str, str]) -> Column:
    keys, values = (
        array_literal(list(x), "string") for x in (entries, entries.values())
    )
    return F.map_from_arrays(keys, values)


class NameDetector:
    """Regex patterns and PII kinds built from given-name lists, shuffled by ``shuffle_key``."""

    def __init__(
        self,
        given_names: Mapping[tuple[str, str], str],
        shuffle_key: Callable[[str], str],
    ) -> None:
        self._genders = {}
        self._groups = defaultdict(list)
        for (script, gender), names in given_names.items():
            for name in sorted(names.split(), key=shuffle_key):
                stem = re.sub(_TRAILING_SUFFIX_PATTERN, "", name)
                if stem not in self._genders:
                    self._genders[stem] = gender
                    self._groups[script, gender, name.removeprefix(stem)].append(stem)
        genders = sorted({*_GENDER_TITLES, *self._genders.values()})
        self.given_kinds = tuple(map(self._given_kind, genders))

        cue_patterns = (
            rf"(?=(?iu:{_regex_alternation(' '.join(self._genders))}{_SUFFIX_PATTERN}?)[ -])",
            rf"(?={_FIRST} {_NAME_INFIX_PATTERN}(?iu:{_regex_alternation(_FAMILY_NAMES)}){WORD_END})",
            rf"(?<=\b(?iu:{_CUES_BEFORE})\s)",
            rf"(?={_FIRST}{_SECOND} (?:(?:{_CUES_AFTER}){WORD_END}|[<(][\w.+-]++@))",
        )
        untitled_pattern = rf"(?={_FIRST}{_SECOND})(?<!\b(?:{_PLACE_PREFIXES}) )(?:{'|'.join(cue_patterns)})"
        prefix_pattern = (
            rf"(?:{_TITLE_PREFIX_PATTERN}|(?<=(?iu:{_GREETINGS}) )|{untitled_pattern})"
        )
        self.pattern = (
            rf"(?=\p{{Lu}}){prefix_pattern}{_FIRST}{_SECOND}?{_EXTRA_NAMES_PATTERN}"
        )

    def _given_kind(self, gender: str) -> PiiKind:
        """Build the PII kind for given names of ``gender``.

        A listed name maps to the next one with the same inflection, which keeps surrogates unique.
        Any other name maps to an unused listed name, falling back to a synthetic one.
        """
        groups = [
            stems
            for (_, group_gender, _), stems in self._groups.items()
            if group_gender == gender
        ]
        next_stem = {
            a: b
            for group in groups
            for a, b in zip(group, group[1:] + group[:1])
            if a != b
        }
        latin_stems = self._groups.get(("latin", gender, ""), [])

        def generate_surrogate(
            value: Column, random: RandomFn, attempt: Column
        ) -> Column:
            is_latin = value.rlike(r"^\p{IsLatin}")
            candidate = F.get(
                array_literal(latin_stems, "string"),
                random(F.lit(-1), max(len(latin_stems), 1)),
            )
            suffix = F.when(is_latin, _SYNTHETIC_SUFFIXES.get(gender, "")).otherwise("")
            return (
                F.when(attempt == 0, F.try_element_at(_map_literal(next_stem), value))
                .when(
                    is_latin & (attempt < _MAX_NAME_LIST_ATTEMPTS),
                    F.nullif(candidate, value),
                )
                .otherwise(F.concat(_generate_stem(value, random, attempt), suffix))
            )

        return _make_name_kind(gender, generate_surrogate)

    def mention_pattern(self, matches: Column) -> Column:
        """Build a regex for any word of the names in ``matches``, in any case or inflection."""
        full_name_pattern = (
            f"^(?:{_TITLE_PREFIX_PATTERN})?{_FIRST}{_SECOND}?{_EXTRA_NAMES_PATTERN}$"
        )
        names = F.filter(matches, lambda match: match.rlike(full_name_pattern))
        stems = F.array_distinct(
            F.transform(F.flatten(F.transform(names, _words_of)), _stem)
        )
        alternation = F.array_join(F.array_append(stems, "(?!)"), "|")
        return F.concat(
            F.lit(f"(?={_NAME_WORD_PATTERN}{WORD_END})(?iu:(?:"),
            alternation,
            F.lit(f"){_SUFFIX_PATTERN}?)"),
        )

    def listed_gender(self, value: Column) -> Column:
        """Look up the gender of a stem in the name lists, returning null if it is not listed."""
        return F.try_element_at(_map_literal(self._genders), value)


def infer_genders_from_titles(matches: DataFrame) -> DataFrame:
    """Return ``(value, gender)`` for given names that follow a gendered title in column ``match``.

    Each name gets its most frequent gender, with ties broken alphabetically.
    """
    match = F.col("match")
    title_patterns = {
        gender: rf"^(?:\w+\.? )?{_regex_alternation(x)}\.? "
        for gender, x in _GENDER_TITLES.items()
    }
    gender = F.coalesce(
        *(
            F.when(match.rlike(pattern), label)
            for label, pattern in title_patterns.items()
        )
    )
    given_names = _words_of(F.regexp_replace(match, r" \S+$", ""))
    return (
        matches.select(gender.alias("gender"), match)
        .filter("gender IS NOT NULL")
        .select(
            "gender",
            F.explode(F.transform(given_names, lambda x: NAME.value_of(x))).alias(
                "value"
            ),
        )
        .groupBy("value")
        .agg(F.mode("gender", deterministic=True).alias("gender"))
    )
