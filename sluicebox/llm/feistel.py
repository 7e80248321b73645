"""Keyed permutations of numbers and strings, using Feistel networks of built-in expressions."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    concat_ws,
    conv,
    floor,
    lit,
    lower,
    lpad,
    pmod,
    reverse,
    sha2,
    split,
    substring,
    transform,
    when,
)

from sluicebox.llm.columns import let

#: Prefixes the key in query plans so that ``spark.sql.redaction.string.regex`` can redact it.
KEY_PREFIX = "pseudonym-key-"

_ROUNDS = 10
# Inclusive character ranges. A character is only substituted within its own range.
_ALPHABETS = ("09", "az", "AZ", "àö", "ÀÖ", "øþ", "ØÞ")


class Feistel:
    """A ten-round alternating Feistel network with keyed SHA-512 as its round function.

    A value is encrypted, shifted by a nonzero keyed offset, and decrypted, so it never maps to
    itself. ``inverse`` negates the offset. Every domain is exactly the product of its two halves,
    so results always stay in range. Each ``tweak`` gives an independent permutation.
    """

    def __init__(self, key: str, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = lit(KEY_PREFIX + hashlib.sha256(key.encode()).hexdigest())
        self._direction = -1 if inverse else 1

    def number(
        self,
        value: Column,
        high_modulus: Column | int,
        low_modulus: Column | int,
        tweak: Column,
    ) -> Column:
        """Permute the integers in ``[0, high_modulus * low_modulus)``, which must fit in a long."""

        def add_to_halves(
            halves: Column, high_offset: Column | int, low_offset: Column | int
        ) -> Column:
            high = halves[0] + high_offset
            low = halves[1] + low_offset
            return array(pmod(high, lit(high_modulus)), pmod(low, lit(low_modulus)))

        def apply_round(halves: Column, round_idx: Column, sign: int) -> Column:
            offset = sign * _parse_hex_slice(
                self._digest(tweak, round_idx, halves[round_idx % 2]), lit(1), 15
            )
            return let(
                offset,
                lambda x: add_to_halves(
                    halves, x * (round_idx % 2), x * (1 - round_idx % 2)
                ),
            )

        def split_halves(number: Column) -> Column:
            return array(
                call_function("div", number, lit(low_modulus)), number % low_modulus
            )

        def apply_step(halves: Column) -> Column:
            return add_to_halves(halves, 0, self._step(tweak, low_modulus))

        permuted = _apply_conjugated_step(
            let(value.cast("long"), split_halves), apply_round, apply_step
        )
        return let(permuted, lambda halves: halves[0] * low_modulus + halves[1])

    def digits(self, value: Column, tweak: Column) -> Column:
        """Permute strings of 2 to 18 decimal digits, preserving their length."""

        def permute(digits: Column) -> Column:
            length = F.length(digits)
            high_modulus, low_modulus = (
                F.pow(10, round_fn(length / 2)).cast("long")
                for round_fn in (ceil, floor)
            )
            permuted = self.number(
                digits, high_modulus, low_modulus, concat_ws("/", tweak, length)
            )
            return lpad(permuted.cast("string"), length, "0")

        return let(value, permute)

    def characters(self, value: Column, tweak: Column) -> Column:
        """Permute strings of up to 64 characters, preserving character class and case.

        The Feistel halves are the characters at even and odd indices. Only digits and Latin-1
        letters change. Strings that differ only in case have pseudonyms that differ only in case.
        """

        def apply_round(chars: Column, round_idx: Column, sign: int) -> Column:
            def shift_active_half(digest: Column) -> Column:
                def shift_if_active(char: Column, i: Column) -> Column:
                    offset = sign * _parse_hex_slice(digest, 2 * (i - i % 2) + 1, 4)
                    return _shift_character(
                        char, when(i % 2 == round_idx % 2, offset).otherwise(0)
                    )

                return transform(chars, shift_if_active)

            inactive_half = F.filter(chars, lambda _, i: i % 2 != round_idx % 2)
            return let(
                self._digest(tweak, round_idx, lower(array_join(inactive_half, ""))),
                shift_active_half,
            )

        def apply_step(chars: Column) -> Column:
            step = self._step(
                tweak, min(ord(last) - ord(first) + 1 for first, last in _ALPHABETS)
            )
            return transform(chars, lambda char: _shift_character(char, step))

        return array_join(
            _apply_conjugated_step(split(value, ""), apply_round, apply_step), ""
        )

    def _step(self, tweak: Column, modulus: Column | int) -> Column:
        """Derive a nonzero keyed offset whose magnitude is less than ``modulus``."""
        hash_value = _parse_hex_slice(
            self._digest(tweak, lit(_ROUNDS), lit("")), lit(1), 15
        )
        return self._direction * (1 + hash_value % (modulus - 1))

    def _digest(self, tweak: Column, round_idx: Column, half: Column) -> Column:
        return sha2(concat_ws("|", self._key, tweak, round_idx, half, self._key), 512)


def _apply_conjugated_step(
    state: Column,
    apply_round: Callable[[Column, Column, int], Column],
    apply_step: Callable[[Column], Column],
) -> Column:
    rounds = lit(list(range(_ROUNDS)))
    shifted = aggregate(
        rounds, state, lambda acc, round_idx: apply_round(acc, round_idx, 1), apply_step
    )
    return aggregate(
        reverse(rounds), shifted, lambda acc, round_idx: apply_round(acc, round_idx, -1)
    )


def _shift_character(char: Column, offset: Column | int) -> Column:
    """Rotate a character by ``offset`` within its alphabet, or leave it unchanged if it has none."""

    def rotate(code_point: Column, shift: Column) -> Column:
        ranges = (map(ord, alphabet) for alphabet in _ALPHABETS)
        shifted = (
            when(
                code_point.between(low, high),
                low + pmod(code_point - low + shift, high - low + 1),
            )
            for low, high in ranges
        )
        return coalesce(F.char(coalesce(*shifted)), char)

    return let(lit(offset), lambda shift: rotate(F.ascii(char), shift))


def _parse_hex_slice(digest: Column, start: Column, length: int) -> Column:
    return conv(substring(digest, start, length), 16, 10).cast("long")
