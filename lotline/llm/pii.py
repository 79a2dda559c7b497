"""Detect and redact personal data (PII) using only built-in Spark functions.

A regular expression finds candidate spans, a validator such as a checksum verifies them, and
nearby context words adjust their scores. No shuffle is required.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    arrays_zip,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    get,
    greatest,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from lotline.llm.frames import let, text_or_empty

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.3

# Words indicating that a nearby number or code is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "checksum|commit|dummy|invoice|isbn|order|placeholder|serial|sku|tracking|version"
)

# Countries whose IBANs end in a full four-character group, keyed by IBAN length.
# Only the length distinguishes the last group from a trailing uppercase word or year.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping matches; those that fail ``confirm`` are dropped
    and not retried. ``score`` is boosted if a ``context`` word is nearby. ``always_kept`` bypasses
    the score threshold. Texts that do not match the ``trigger`` prefilter are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] | None = None
    always_kept: bool = False
    trigger: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, i: Column) -> Column:
        product = digit.cast("int") * (1 + i % 2)
        return when(product > 9, product - 9).otherwise(product)

    return _total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN, given without spaces, has valid mod-97 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(found: Column) -> Column:
    return regexp_replace(found, "[^0-9]", "")


def _is_ip(found: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(found, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(13, 19) & passes_luhn(
        _extract_digits(found)
    )


def _is_phone(found: Column) -> Column:
    return F.length(_extract_digits(found)).between(9, 15)


def _build_iban_pattern() -> str:
    group = "(?: [A-Z0-9]{4})"
    country_patterns = [
        f"(?<=(?:{countries})..){group}{{{length // 4 - 1}}}"
        for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    bban_pattern = "|".join(
        [*country_patterns, "[A-Z0-9]{11,30}", group + "{2,7}(?: [A-Z0-9]{1,3})?"]
    )
    return rf"\b[A-Z]{{2}}[0-9]{{2}}(?:{bban_pattern})\b"


def _is_iban(found: Column) -> Column:
    iban = replace(found, lit(" "))
    return F.length(iban).between(15, 34) & passes_mod_97(iban)


def _is_ssn(found: Column) -> Column:
    return ~found.rlike("^(000|666|9)|-00-|-0000$")


# The possessive quantifiers and lookbehinds do not affect the matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        context="contact|correo|courriel|e-?mail|kontakt|write",
        always_kept=True,
        trigger="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.6,
        context="address|client|host|ip|login|server",
        confirm=_is_ip,
        always_kept=True,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        context="amex|card|carte|credit|debit|kreditkarte|mastercard|tarjeta|visa",
        confirm=_is_card,
        always_kept=True,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        context="call|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
        confirm=_is_phone,
        always_kept=True,
    ),
    Recogniser(
        "iban",
        _build_iban_pattern(),
        score=0.85,
        context="account|bank|compte|cuenta|iban|konto|transfer",
        confirm=_is_iban,
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        context="social security|ssn|taxpayer",
        confirm=_is_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        score=0.4,
        context="call|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
    ),
    Recogniser(
        "credential",
        r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])[\w/+-]{12,}+",
        score=0.3,
        context="api_?key|bearer|contraseña|key|passwd|password|passwort|secret|token",
        confirm=lambda found: found.rlike("[A-Za-z]"),
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are ordered by
    recogniser, then by start; different kinds may overlap. Null or empty text yields no spans.
    Rows are processed independently, so duplicate rows get identical spans.
    """
    return documents.withColumn(
        "spans", _find_spans(text_or_empty(), recognisers, min_score)
    )


def redact_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``<EMAIL>``, keeping all rows and columns.

    Overlapping spans are merged and labelled with the first span's kind. Null text stays null.
    """
    text = col("text")
    redacted = let(
        _find_spans(text_or_empty(), recognisers, min_score),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text),
    )
    return documents.withColumn("text", redacted)


def _find_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    empty_spans = array().cast(_SPANS_TYPE)
    triggers = sorted({recogniser.trigger for recogniser in recognisers})

    def apply_recogniser(triggered: Column, recogniser: Recogniser) -> Column:
        spans = let(
            regexp_extract_all(text, lit(recogniser.pattern), 0),
            lambda found: when(
                size(found) > 0, _score_matches(text, found, recogniser, min_score)
            ),
        )
        return coalesce(
            when(triggered[triggers.index(recogniser.trigger)], spans), empty_spans
        )

    return let(
        array(*map(text.rlike, triggers)),
        lambda triggered: concat(
            empty_spans, *(apply_recogniser(triggered, r) for r in recognisers)
        ),
    )


def _score_matches(
    text: Column, found: Column, recogniser: Recogniser, min_score: float
) -> Column:
    """Locate and score matches using the text between them, as Spark returns no match offsets."""

    def score_spans(gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_chars = lit(_CONTEXT_CHARS)
            context = concat_ws(
                " ", right(gaps[i], context_chars), left(gaps[i + 1], context_chars)
            )
            score = (
                recogniser.score
                + _CONTEXT_BOOST * _contains_keyword(context, recogniser.context)
                - _CONTEXT_PENALTY * _contains_keyword(context, _NEGATIVE_CONTEXT_WORDS)
            )
            span = struct(
                lit(recogniser.kind).alias("kind"),
                (ends[i] - F.length(match)).alias("start"),
                ends[i].alias("end"),
                greatest(least(score, lit(1.0)), lit(0.0)).alias("score"),
            )
            return when(recogniser.confirm(match), span) if recogniser.confirm else span

        threshold = 0.0 if recogniser.always_kept else min_score
        return F.filter(
            transform(found, build_span), lambda span: span["score"] >= threshold
        )

    def locate_and_score(gaps: Column) -> Column:
        strides = transform(found, lambda match, i: F.length(gaps[i]) + F.length(match))
        return let(let(strides, _prefix_sums), lambda ends: score_spans(gaps, ends))

    return let(split(text, recogniser.pattern), locate_and_score)


def _contains_keyword(text: Column, keywords: str) -> Column:
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")


def _total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda total, number: total + number)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending would copy the array per element."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    exponents = sequence(lit(0), log2(size(numbers)).cast("int"))
    return aggregate(exponents, numbers, add_shifted)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging any that overlap.

    Starts and ends are sorted independently, and the text between each end and the next start is
    retained. Slicing uses fixed-width UTF-32 to avoid scanning from the beginning for each offset.
    """
    span_starts = arrays_zip(spans["start"].alias("start"), spans["kind"].alias("kind"))
    parts = struct(
        encode(text, "UTF-32").alias("wide"),
        sort_array(span_starts).alias("openings"),
        array_prepend(sort_array(spans["end"]), 0).alias("ends"),
    )

    def build_redacted_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve the text's own.
            encoded = substring(parts["wide"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), encoded), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = parts["ends"][i]
            label = format_string("<%s>", upper(span["kind"]))
            return when(
                prev_end <= span["start"],
                concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(element_at(parts["ends"], -1), F.length(text))
        return concat(
            array_join(transform(parts["openings"], build_segment), ""), suffix
        )

    return let(parts, build_redacted_text)
