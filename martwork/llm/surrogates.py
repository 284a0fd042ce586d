"""Column expressions that generate realistic surrogates for entities from a secret key."""

import hashlib
import hmac
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    initcap,
    left,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    repeat,
    reverse,
    right,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from martwork.llm.entities import COUNTRY_PREFIX, GIVEN_NAMES, NUMERIC_KINDS
from martwork.llm.expressions import split_characters, let

SAME_LENGTH_ATTEMPTS = 6

# Maps a character class to its replacement alphabet. Input is lowercased; the first match is used.
_ALPHABETS = {
    r"\d": "0123456789",
    "[aeiouyà-æè-ïò-öù-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτ",
    r"\p{L}": "bcdfghklmnprstvz",
}
# Suffixes left unchanged: top-level domains and gendered surname endings.
_PRESERVED_SUFFIXES = {
    "email": r"\.[^.]+$",
    "surname": r"(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|ov[aá]?|sk[ia]|[οηα]ς|ου)$",
}


def generate_surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """Generate a deterministic surrogate that preserves the entity's script and format.

    After ``SAME_LENGTH_ATTEMPTS``, the format's value space is treated as saturated. Each further
    attempt then adds one character, and IP address octets may have any length.
    """
    extra_length = max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    suffixes = [
        when(kind == name, regexp_extract(entity, pattern, 0))
        for name, pattern in _PRESERVED_SUFFIXES.items()
    ]
    suffix = coalesce(*suffixes, lit(""))
    stem = left(entity, length(entity) - length(suffix))
    template = concat(
        right(repeat(left(stem, lit(2)), extra_length), lit(extra_length)), stem
    )
    is_hexadecimal = (kind == "secret") & entity.rlike(r"^[\p{XDigit}-]+$")

    def generate_from_seed(seed: Column) -> Column:
        randomised = _randomise_characters(template, seed, is_hexadecimal)
        return (
            when(
                kind == "ip_address",
                _generate_ip_address(entity, seed, any_length=extra_length > 0),
            )
            .when(
                kind == "card",
                let(randomised, lambda digits: _generate_card_number(entity, digits)),
            )
            .otherwise(concat(randomised, suffix))
        )

    return let(
        hmac_sha256(concat_ws(":", kind, lit(attempt), entity), key), generate_from_seed
    )


def substitute_given_name(name: Column, key: str) -> Column:
    """Replace a given name with another of the same script and gender.

    The mapping is a keyed cyclic permutation, so no two names collide.
    """
    successors = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names, key=lambda x: hmac.digest(key.encode(), x.encode(), "sha256")
        )
        successors.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return create_map(*map(lit, chain.from_iterable(successors.items())))[name]


def match_mention_format(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format a surrogate with the mention's separators, country prefix and letter case."""
    parts = transform(split(surrogate, "(?<=[-'])"), lambda part: initcap(part))
    return (
        when(kind.isin(*NUMERIC_KINDS), _replace_national_part(surrogate, mention))
        .when(kind == "surname", array_join(parts, ""))
        .when((kind == "email") & (mention == upper(mention)), upper(surrogate))
        .otherwise(surrogate)
    )


def hmac_sha256(message: Column, key: str) -> Column:
    """Compute HMAC-SHA256 (RFC 2104) as a hexadecimal string."""
    key_bytes = key.encode()
    padded_key = (
        hashlib.sha256(key_bytes).digest() if len(key_bytes) > 64 else key_bytes
    ).ljust(64, b"\0")
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = sha2(concat(inner_pad, message.cast("binary")), 256)
    return sha2(concat(outer_pad, unhex(inner_hash)), 256)


def _random_index(seed: Column, position: Column, n_choices: Column) -> Column:
    """Return a pseudorandom integer in ``[0, n_choices)``, independent for each position."""
    digest = sha2(concat_ws(":", seed, position), 256)
    return (conv(substring(digest, 1, 12), 16, 10).cast("bigint") % n_choices).cast(
        "int"
    )


def _randomise_characters(
    template: Column, seed: Column, is_hexadecimal: Column
) -> Column:
    def replace_character(
        character: Column, position: Column, is_hex: Column
    ) -> Column:
        lowercase = lower(character)
        alphabet = coalesce(
            when(is_hex & lowercase.rlike("[a-f]"), "abcdef"),
            *(
                when(lowercase.rlike(pattern), letters)
                for pattern, letters in _ALPHABETS.items()
            ),
            lowercase,
        )
        replacement = let(
            alphabet,
            lambda chars: split_characters(chars)[
                _random_index(seed, position, length(chars))
            ],
        )
        return when(character == lowercase, replacement).otherwise(upper(replacement))

    def replace_all(is_hex: Column) -> Column:
        return transform(
            split_characters(template),
            lambda char, i: replace_character(char, i, is_hex),
        )

    return array_join(let(is_hexadecimal, replace_all), "")


def _generate_ip_address(address: Column, seed: Column, *, any_length: bool) -> Column:
    def replace_octet(octet: Column, position: Column) -> Column:
        if any_length:
            return _random_index(seed, position, lit(256))
        min_value, n_choices = (
            lit(by_length)[length(octet) - 1]
            for by_length in ([0, 10, 100], [10, 90, 156])
        )
        return min_value + _random_index(seed, position, n_choices)

    return array_join(
        transform(split(address, r"\."), replace_octet).cast("array<string>"), "."
    )


def _generate_card_number(card: Column, digits: Column) -> Column:
    """Build a number from ``digits`` that keeps the card's network digit and Luhn remainder."""
    payload = concat(left(card, lit(1)), substr(digits, lit(2), length(digits) - 2))
    check_digit = pmod(_luhn_sum(card) - _luhn_sum(concat(payload, lit("0"))), 10)
    return concat(payload, check_digit.cast("string"))


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    weighted_digits = transform(split_characters(reverse(number)), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)


def _replace_national_part(surrogate: Column, mention: Column) -> Column:
    """Overwrite a numeric mention's national part with ``surrogate``, appending any excess."""
    prefix = regexp_extract(mention, COUNTRY_PREFIX, 0)

    def substitute_character(state: Column, character: Column) -> Column:
        n_consumed = character.rlike(r"[A-Z\d]").cast("int")
        output_char = when(n_consumed == 1, left(state.rest, n_consumed)).otherwise(
            character
        )
        remaining = substr(state.rest, n_consumed + 1)
        return struct(
            concat(state.done, output_char).alias("done"), remaining.alias("rest")
        )

    return aggregate(
        split_characters(substr(mention, length(prefix) + 1)),
        struct(prefix.alias("done"), surrogate.alias("rest")),
        substitute_character,
        lambda state: concat(state.done, state.rest),
    )
