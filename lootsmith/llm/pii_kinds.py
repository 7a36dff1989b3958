"""Detection patterns and surrogate generators for each kind of PII.

Everything here uses built-in column expressions. A *mention* is the raw matched text, and its
*value* is the normalised form shared by all mentions of an entity, such as a phone number's digits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lootsmith.llm.columns import let, extract_matches

# Street name suffixes.
_STREET_TYPES = "Street|St|Road|Rd|Avenue|Ave|Lane|Boulevard|Blvd"
# The consonants and vowels of each script.
_LETTERS_BY_SCRIPT = {
    "Cyrillic": ("бвгдзклмнпрстф", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειου"),
    "Latin": ("bcdfghjklmnprstvwz", "aeiou"),
}
_SECRET_PREFIX = "eyJ|AKIA|ASIA|AIza|gh[pousr]_|xox[abprs]-|[sr]k_(?:live|test)_|sk-"
_SECRET_LABEL = (
    r"""(?<=(?i:token|key|secret|password|passwd)["']? ?[=:] ?["']?|Bearer )"""
)
_PASSWORD_LABEL = r"""(?<=(?i:password|passwd)["']? ?[=:] ?["']?)"""
_COUNTRY_CODE = r"^\+(?:\d{1,3}(?=[ .(-])|\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
CAPITALISED_WORD = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"

# Thai, Lao, Burmese, Khmer, Chinese, Japanese and Korean do not put a space before foreign words.
_UNSPACED_SCRIPT_RANGES = r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{D7FF}\x{20000}-\x{3FFFF}"
_SPACED_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]"
_UNSPACED_CHAR = rf"[\p{{L}}&&[{_UNSPACED_SCRIPT_RANGES}]]"
WORD_START = f"(?<!{_SPACED_CHAR})"
WORD_END = f"(?!{_SPACED_CHAR})"

RandomFn = Callable[[Column, Column | int], Column]
"""Maps ``(position, upper_bound)`` to a keyed pseudorandom integer in ``[0, upper_bound)``."""


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate ``segments``, inserting one of the ``replacements`` between adjacent segments."""
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda segment, x: F.concat_ws("", segment, x)
        ),
        "",
    )


def _pick(alphabet: str, position: Column, random: RandomFn) -> Column:
    return F.lit(alphabet).substr(random(position, len(alphabet)) + 1, F.lit(1))


def random_letter_like(reference: Column, position: Column, random: RandomFn) -> Column:
    """Return a random consonant at even positions and a random vowel at odd positions.

    Uses the script of ``reference``, falling back to Latin.
    """
    letter_by_script = {
        script: F.when(
            position % 2 == 0, _pick(consonants, position, random)
        ).otherwise(_pick(vowels, position, random))
        for script, (consonants, vowels) in _LETTERS_BY_SCRIPT.items()
    }
    script_branches = (
        F.when(reference.rlike(rf"\p{{Is{script}}}"), letter)
        for script, letter in letter_by_script.items()
    )
    return F.coalesce(*script_branches, letter_by_script["Latin"])


def _scramble(value: Column, random: RandomFn, is_hex: Column | bool = False) -> Column:
    """Randomise the letters and digits in ``value``, preserving character class, case and script."""

    def replace_char(char: Column, position: Column) -> Column:
        letter = F.when(F.lit(is_hex), _pick("abcdef", position, random))
        letter = letter.otherwise(random_letter_like(char, position, random))
        cased_letter = let(
            letter, lambda x: F.when(char != F.lower(char), F.upper(x)).otherwise(x)
        )
        digit = _pick("0123456789", position, random)
        return (
            F.when(char.rlike(r"\p{N}"), digit)
            .when(char.rlike(r"\p{L}"), cased_letter)
            .otherwise(char)
        )

    return F.array_join(F.transform(extract_matches(value, "(?s)."), replace_char), "")


def _part(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 0)


def _make_pattern_remover(pattern: str) -> Callable[[Column], Column]:
    return lambda mention: F.regexp_replace(mention, pattern, "")


def _restore_separators(mention: Column, surrogate: Column) -> Column:
    """Format the letters and digits of ``surrogate`` with the separators from ``mention``."""
    return interleave(F.split(mention, "[0-9A-Z]"), extract_matches(surrogate, "."))


def in_case(mention: Column, surrogate: Column) -> Column:
    """Convert ``surrogate`` to uppercase if ``mention`` is all uppercase."""
    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return F.when(is_uppercase, F.upper(surrogate)).otherwise(surrogate)


def _generate_same_format(value: Column, random: RandomFn, attempt: Column) -> Column:
    """Randomise ``value``, prepending a digit every 8 attempts in case the format is exhausted."""
    return _scramble(
        F.concat(F.repeat(F.lit("0"), (attempt / 8).cast("int")), value), random
    )


def _generate_email(value: Column, random: RandomFn, attempt: Column) -> Column:
    tld_pattern = r"\.[^.]+$"
    return F.concat(
        _generate_same_format(
            _make_pattern_remover(tld_pattern)(value), random, attempt
        ),
        _part(value, tld_pattern),
    )


def _generate_street_address(
    value: Column, random: RandomFn, attempt: Column
) -> Column:
    """Generate a house number and street name, preserving the street suffix."""
    middle = _generate_same_format(
        _make_pattern_remover(r"^\d| \w+$")(value), random, attempt
    )
    return F.concat(
        _pick("123456789", F.lit(-1), random), middle, _part(value, r" \w+$")
    )


def _generate_ipv4(value: Column, random: RandomFn, attempt: Column) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        same_length_octet = F.elt(
            F.length(original),
            1 + random(position, 9),
            10 + random(position, 90),
            100 + random(position, 155),
        )
        return F.when(attempt < 16, same_length_octet).otherwise(
            random(position, 256).cast("string")
        )

    return F.array_join(F.transform(F.split(value, r"\."), generate_octet), ".")


def _generate_card_number(value: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate a card number with the original network digit and a valid Luhn check digit."""

    def with_check_digit(payload: Column) -> Column:
        digits = extract_matches(F.reverse(payload), ".").cast("array<int>")
        terms = F.transform(digits, lambda x, i: F.when(i % 2 == 0, 2 * x).otherwise(x))
        checksum = F.aggregate(
            terms, F.lit(0), lambda acc, x: acc + F.when(x > 9, x - 9).otherwise(x)
        )
        return F.concat(payload, F.pmod(-checksum, F.lit(10)).cast("string"))

    middle_digits = _scramble(value.substr(F.lit(2), F.length(value) - 2), random)
    return let(F.concat(value.substr(1, 1), middle_digits), with_check_digit)


def _generate_iban(value: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate an IBAN with the same country, a random account and valid mod-97 check digits."""
    country_code = value.substr(1, 2)

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def with_check_digits(account: Column) -> Column:
        remainder = F.aggregate(
            extract_matches(F.concat(account, country_code, F.lit("00")), "."),
            F.lit(0),
            update_remainder,
        )
        return F.concat(country_code, F.format_string("%02d", 98 - remainder), account)

    return let(_scramble(value.substr(5, 40), random), with_check_digits)


def _generate_number(value: Column, random: RandomFn, attempt: Column) -> Column:
    """Generate a same-length number that keeps a trunk prefix of 0 or else starts with 2 to 5."""
    first_digit = F.when(value.startswith("0"), "0").otherwise(
        _pick("2345", F.lit(-1), random)
    )
    return F.concat(first_digit, _scramble(value.substr(2, 40), random))


def _generate_secret(value: Column, random: RandomFn, attempt: Column) -> Column:
    prefix = _part(value, f"^(?:{_SECRET_PREFIX})")
    body = _make_pattern_remover(f"^(?:{_SECRET_PREFIX})")(value)
    is_hex = body.rlike("^[0-9A-Fa-f-]++$")
    return F.concat(
        prefix, let(is_hex, lambda hex_flag: _scramble(body, random, hex_flag))
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    A mention matches the ``shape`` regex immediately after ``context``. ``value_of`` normalises the
    mention, ``draw`` generates a candidate surrogate, and ``render`` formats it like the mention.
    """

    name: str
    shape: str
    draw: Callable[[Column, RandomFn, Column], Column]
    value_of: Callable[[Column], Column] = lambda mention: mention
    render: Callable[[Column, Column], Column] = lambda mention, surrogate: surrogate
    context: str = ""


IDENTIFIER_KINDS = (
    PiiKind(
        "email",
        rf"(?:{_SPACED_CHAR}[{_SPACED_CHAR}._%+-]{{0,63}}+"
        rf"|(?<!{_UNSPACED_CHAR}){_UNSPACED_CHAR}{{1,64}}+)@(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}"
        rf"(?:[{_SPACED_CHAR}&&\p{{L}}]{{2,24}}|{_UNSPACED_CHAR}{{2,4}})",
        _generate_email,
        F.lower,
        in_case,
    ),
    PiiKind(
        "ipv4",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
        _generate_ipv4,
        context=r"(?<!\d\.)",
    ),
    PiiKind(
        "ipv6",
        rf"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
        lambda value, random, attempt: _scramble(value, random, is_hex=True),
        F.lower,
        in_case,
    ),
    PiiKind(
        "mac",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}(?!:\p{XDigit})",
        lambda value, random, attempt: _scramble(value, random, is_hex=True),
        F.lower,
        in_case,
    ),
    PiiKind(
        "street",
        rf"[1-9]\d{{0,4}} (?:{CAPITALISED_WORD} ){{1,3}}(?:{_STREET_TYPES})",
        _generate_street_address,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        _generate_iban,
        _make_pattern_remover(" "),
        _restore_separators,
    ),
    PiiKind(
        "card",
        r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
        _generate_card_number,
        _make_pattern_remover(r"\D"),
        _restore_separators,
        context=r"(?<!\d\.)(?!(?:(?:19|20)\d\d\b ?){4})",
    ),
    PiiKind(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        _generate_number,
        _make_pattern_remover(r"\D"),
        _restore_separators,
    ),
    PiiKind(
        "phone",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,11}"
        r"|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{4}|0[1-9](?:[ .]\d\d){4}(?![ .]\d)",
        _generate_number,
        _make_pattern_remover(rf"{_COUNTRY_CODE}|\D"),
        lambda mention, surrogate: F.concat(
            _part(mention, _COUNTRY_CODE),
            _restore_separators(
                _make_pattern_remover(_COUNTRY_CODE)(mention), surrogate
            ),
        ),
    ),
    PiiKind(
        "secret",
        r"eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]{16,}+",
        _generate_secret,
        context=rf"(?=[\w+/-]{{16}})(?=eyJ|A[KS]IA|[\w+/-]{{0,40}}\d)"
        rf"(?:(?={_SECRET_PREFIX})|{_SECRET_LABEL})",
    ),
    PiiKind(
        "password",
        r"\w{6,15}+",
        _generate_same_format,
        context=rf"(?=\w{{0,14}}\d){_PASSWORD_LABEL}",
    ),
)
"""PII kinds that are detected by their format. If several match, the first takes precedence."""
