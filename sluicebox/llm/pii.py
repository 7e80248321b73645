"""Replacing personal data with pseudonyms of the same format, using built-in functions only.

A value has the same pseudonym wherever it occurs and however it is punctuated, and no two values
share one, so documents stay linked without a table of values and without a shuffle.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    char_length,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    when,
    zip_with,
)

from sluicebox.llm.columns import let, with_struct_fields
from sluicebox.llm.feistel import Feistel

# Dates are permuted among the 17 * 4297 days from 1900 to 2099.
_FIRST_DAY, _DAY_HALVES = "1900-01-01", (17, 4297)
# Social security numbers have areas 1 to 899 but 666, groups 1 to 99 and serials 1 to 9999.
_AREAS = 898
_UNUSED_AREA = 666
_GROUPS = 99
_SERIALS = 9999

_EMAIL_LOCAL_PART_PATTERN = r"[\w\p{L}][\w\p{L}.%+-]{0,63}+"
_TEN_DIGIT_PHONE_PATTERN = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
)
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"


class _PiiFormat(NamedTuple):
    """A kind of value. ``permute`` gives NULL for a match that turns out not to be valid."""

    pattern: str
    permute: Callable[[Feistel, Column], Column]


def pseudonymize(
    docs: DataFrame, key: str, text: str = "text", kinds: Collection[str] | None = None
) -> DataFrame:
    """Replace personal data in the text, and add the ``pii`` spans: ``kind``, ``start``, ``end``.

    - ``email``: the part before the @ is permuted, and the domain stays.
    - ``ipv4``, ``ssn``: another valid address or social security number.
    - ``date``: another day from 1900 to 2099, as 2024-01-31, 01/31/2024 or 31.01.2024.
    - ``phone``: the last ten digits are permuted, so the country code stays.
    - ``card``: 13 to 19 digits. The first stays and so does the Luhn remainder: a valid card number
      stays valid, and a mistyped one, which gives away nearly as much, stays invalid.
    - ``iban``: another account in the same country, with its right check digits.

    What only looks like one of these, such as 2023-02-30 or 1.2.3.456, is left alone. The spans are
    those of the new text, in code points from 0 with the end excluded. Where two kinds match, the
    earlier start wins and then the order above. NULL stays NULL; it and the empty text have no
    spans. Equal texts give equal results, and a long text is scanned to its end. An empty table
    stays empty. Of the other columns, only one named ``pii`` is replaced.
    """
    return _replace_pii(docs, Feistel(key), text, kinds)


def depseudonymize(
    docs: DataFrame, key: str, text: str = "text", kinds: Collection[str] | None = None
) -> DataFrame:
    """Undo `pseudonymize`, given the same key and kinds."""
    return _replace_pii(docs, Feistel(key, inverse=True), text, kinds)


def _replace_pii(
    docs: DataFrame, cipher: Feistel, text: str, kinds: Collection[str] | None
) -> DataFrame:
    formats = {
        kind: form
        for kind, form in _PII_FORMATS.items()
        if kinds is None or kind in kinds
    }
    if not formats or set(kinds or ()) - set(formats):
        raise ValueError(f"kinds must be some of {', '.join(_PII_FORMATS)}")
    # A value neither starts nor ends inside a word or a decimal number.
    choices = "|".join(form.pattern for form in formats.values())
    pattern = rf"(?<![\w+])(?<!\d\.)(?:{choices})(?!\w|\.\d)"

    def replace(value: Column) -> Column:
        cases = (
            when(
                value.rlike(f"^(?:{form.pattern})$"),
                struct(
                    lit(kind).alias("kind"),
                    form.permute(cipher, value).alias("pseudonym"),
                ),
            )
            for kind, form in formats.items()
        )
        return coalesce(*cases).withField("value", value)

    def assemble(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern)).otherwise(array(text))
        return let(gaps, lambda between: _build_text_and_spans(between, matches, text))

    may_match = col(text).rlike(r"[\d@]")
    values = when(may_match, regexp_extract_all(text, lit(pattern), 0)).otherwise(
        array()
    )
    return with_struct_fields(docs, let(transform(values, replace), assemble))


def _build_text_and_spans(gaps: Column, matches: Column, name: str) -> Column:
    """The text with its matches replaced, and the spans of those that were valid."""

    def span(match: Column, end: Column) -> Column:
        start = end - char_length(match["pseudonym"])
        fields = struct(
            match["kind"].alias("kind"), start.alias("start"), end.alias("end")
        )
        return when(match["pseudonym"].isNotNull(), fields)

    def finish(parts: Column) -> Column:
        ends = _prefix_sums(
            transform(parts, lambda part: char_length(part).cast("long"))
        )
        spans = array_compact(zip_with(matches, ends, span))
        text = when(gaps[0].isNotNull(), array_join(parts, ""))
        return struct(text.alias(name), spans.alias("pii"))

    def part(gap: Column, match: Column) -> Column:
        return concat(gap, coalesce(match["pseudonym"], match["value"], lit("")))

    return let(zip_with(gaps, matches, part), finish)


def _prefix_sums(numbers: Column) -> Column:
    """Prefix sums by doubling, since appending to an array would take quadratic time."""

    def add_earlier(sums: Column, power: Column) -> Column:
        lag = call_function("shiftleft", lit(1), power)
        return transform(
            sums, lambda own, at: own + coalesce(get(sums, at - lag), lit(0))
        )

    def total(values: Column) -> Column:
        powers = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(powers, values, add_earlier)

    return let(numbers, total)


def _permute_email(cipher: Feistel, value: Column) -> Column:
    mailbox = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws("@", cipher.characters(mailbox, lower(domain)), domain)


def _permute_ipv4(cipher: Feistel, value: Column) -> Column:
    octets = split(value, r"\.").cast("array<long>")
    address = aggregate(
        octets, lit(0).cast("long"), lambda total, octet: total * 256 + octet
    )
    return let(
        cipher.number(address, 2**16, 2**16, lit("ipv4")),
        lambda other: concat_ws(
            ".", *(shiftright(other, n) % 256 for n in (24, 16, 8, 0))
        ),
    )


def _permute_ssn(cipher: Feistel, value: Column) -> Column:
    def written(rank: Column) -> Column:
        area = floor(rank / (_GROUPS * _SERIALS)) + 1
        area += (area >= _UNUSED_AREA).cast("int")
        group = floor(rank / _SERIALS) % _GROUPS + 1
        serial = rank % _SERIALS + 1
        return format_string("%03d-%02d-%04d", area, group, serial)

    area, group, serial = (split(value, "-")[part].cast("long") for part in range(3))
    areas_before = area - 1 - (area > _UNUSED_AREA).cast("int")
    rank = (areas_before * _GROUPS + group - 1) * _SERIALS + serial - 1
    return let(cipher.number(rank, _AREAS * _GROUPS, _SERIALS, lit("ssn")), written)


def _permute_date(cipher: Feistel, value: Column) -> Column:
    def written(day: Column) -> Column:
        layouts = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}
        return coalesce(
            *(
                when(value.contains(mark), date_format(day, layouts[mark]))
                for mark in layouts
            )
        )

    month_first = regexp_replace(value, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    day = regexp_replace(month_first, r"(\d+)\.(\d+)\.(\d+)", "$3-$2-$1").try_cast(
        "date"
    )
    first = lit(_FIRST_DAY).cast("date")
    other = cipher.number(datediff(day, first), *_DAY_HALVES, lit("date"))
    return let(date_add(first, other.cast("int")), written)


def _permute_phone(cipher: Feistel, value: Column) -> Column:
    def permute(digits: Column) -> Column:
        kept = greatest(length(digits) - 10, value.startswith("+").cast("int"))
        subscriber = cipher.digits(substr(digits, kept + 1), lit("phone"))
        return concat(left(digits, kept), subscriber)

    return _permute_preserving_punctuation(value, permute)


def _permute_card(cipher: Feistel, value: Column) -> Column:
    def permute(digits: Column) -> Column:
        def with_check_digit(body: Column) -> Column:
            missing = _luhn_sum(digits) - _luhn_sum(concat(body, lit("0")))
            return concat(body, pmod(missing, 10).cast("string"))

        network = left(digits, lit(1))
        middle = substring(digits, 2, length(digits) - 2)
        account = cipher.digits(middle, concat(lit("card"), network))
        return let(concat(network, account), with_check_digit)

    return _permute_preserving_punctuation(value, permute)


def _luhn_sum(digits: Column) -> Column:
    def worth(digit: Column, place: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 0, digit).otherwise(doubled).cast("int")

    worths = transform(split(reverse(digits), ""), worth)
    return aggregate(worths, lit(0), lambda total, one: total + one)


def _permute_iban(cipher: Feistel, value: Column) -> Column:
    def permute(compact: Column) -> Column:
        def with_check_digits(account: Column) -> Column:
            check = 98 - _iban_mod97(concat(account, country, lit("00")))
            return concat(country, lpad(check.cast("string"), 2, "0"), account)

        country = left(compact, lit(2))
        given = substr(compact, lit(5))
        other = let(cipher.characters(given, country), with_check_digits)
        return when(with_check_digits(given) == compact, other)

    return _permute_preserving_punctuation(value, permute)


def _iban_mod97(characters: Column) -> Column:
    """The remainder of the number in which A stands for 10, B for 11 and so on."""

    def append(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    return aggregate(split(characters, ""), lit(0), append)


def _permute_preserving_punctuation(
    value: Column, permute: Callable[[Column], Column]
) -> Column:
    """Permute a value's digits and capitals as one string, leaving the rest where it is."""
    permuted = split(let(regexp_replace(value, "[^0-9A-Z]", ""), permute), "")
    gaps = split(value, "[0-9A-Z]")
    return array_join(
        zip_with(gaps, permuted, lambda gap, own: concat_ws("", gap, own)), ""
    )


_PII_FORMATS = {
    "email": _PiiFormat(
        rf"{_EMAIL_LOCAL_PART_PATTERN}@[A-Za-z0-9][A-Za-z0-9.-]{{0,250}}\.[A-Za-z]{{2,24}}",
        _permute_email,
    ),
    "ipv4": _PiiFormat(rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", _permute_ipv4),
    "ssn": _PiiFormat(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    "date": _PiiFormat(
        rf"{_YEAR_PATTERN}-\d\d-\d\d|\d\d/\d\d/{_YEAR_PATTERN}|\d\d\.\d\d\.{_YEAR_PATTERN}",
        _permute_date,
    ),
    "phone": _PiiFormat(
        rf"{_TEN_DIGIT_PHONE_PATTERN}|\+\d(?:[ ().-]{{0,2}}\d){{7,14}}", _permute_phone
    ),
    "card": _PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _permute_card
    ),
    "iban": _PiiFormat(
        r"[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?", _permute_iban
    ),
}
PII_KINDS = tuple(_PII_FORMATS)
