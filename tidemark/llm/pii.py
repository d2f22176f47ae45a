"""PII detection and redaction: patterns find candidate spans, validators check them, and context adjusts their score.

Every pattern runs in linear time, so long runs of digits or letters cannot cause catastrophic backtracking.
"""

import ipaddress
import re
import string
from collections import Counter
from collections.abc import Callable, Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, score: double, is_base: boolean>>"

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5

# Context keywords for each kind of PII, in English, German, French, Spanish and Swedish. The "against" keywords
# indicate that a number is less likely to be PII.
CONTEXT_KEYWORDS = {
    "email": "email mail mailto contact kontakt courriel correo",
    "ip": "ip ipv address host server client adresse dirección",
    "card": "card credit debit visa mastercard amex payment kreditkarte karte carte tarjeta kort",
    "phone": "phone tel telephone call mobile cell fax telefon handy téléphone teléfono móvil ring",
    "account": "iban account bank transfer konto compte cuenta",
    "identity": "ssn social security taxpayer personnummer identity",
    "secret": "key apikey token secret password passwd pwd auth bearer credential passwort contraseña lösenord",
    "against": "version isbn order invoice serial sku tracking commit checksum sha md",
}

# API key prefixes used by major services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "sk_live_", "xoxb-", "xoxp-")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    is_base: bool


class Recognizer(NamedTuple):
    """Detection rule for one kind of PII. A base recognizer reports every valid span regardless of its score."""

    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: str
    is_base: bool = False


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans("0123456789", "0246813579"))
    return sum(map(int, doubled + digits[::-2])) % 10 == 0


def is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def is_iban(value: str) -> bool:
    """Validate the length and ISO 13616 checksum of an IBAN.

    With the first four characters moved to the end and letters mapped to 10-35, the number must equal 1 mod 97.
    """
    compact = value.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def is_ipv4(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_swedish_id(value: str) -> bool:
    digits = _extract_digits(value)[-10:]
    return (
        1 <= int(digits[2:4]) <= 12
        and 1 <= int(digits[4:6]) % 60 <= 31
        and passes_luhn(digits)
    )


def looks_random(value: str) -> bool:
    probs = [count / len(value) for count in Counter(value).values()]
    return -sum(p * log2(p) for p in probs) >= 2.3


def looks_like_password(value: str) -> bool:
    return bool(_extract_digits(value)) and looks_random(value)


def _matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    """Build a matcher that yields the span of each leftmost, non-overlapping match, or of its capture group if any."""
    compiled = re.compile(pattern)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate email spans by matching the domain first, then scanning backwards for the local part.

    A left-to-right search would rescan every word from each of its letters.
    """
    min_start = 0
    for domain in re.finditer(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(
                string.ascii_letters + string.digits + "._%+-"
            )
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else start + 1


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, including shorter prefixes, since a trailing uppercase word can match as a group."""
    for match in re.finditer(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", text
    ):
        ends = [match.start() + group.end() for group in re.finditer(r"\S+", match[0])]
        yield from ((match.start(), end) for end in reversed(ends))


# The first digit of a number. The lookbehind comes second because patterns starting with a character class are fastest.
_LEADING_DIGIT = r"[0-9](?<![0-9A-Za-z].)"
_END_BOUNDARY = r"(?![0-9A-Za-z])"

_IPV4 = r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Standard digit groupings. These catch values that the greedy base patterns merge with an adjacent number.
_GROUPED_CARD = r"[2-6](?<![0-9A-Za-z].)(?:[0-9]{14,15}|[0-9]{3}(?:[ -][0-9]{4}){3}|[0-9]{3}[ -][0-9]{6}[ -][0-9]{5})"
_GROUPED_PHONE = (
    r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
)
_AREA_CODE_PHONE = r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"
_NATIONAL_PHONE = rf"{_LEADING_DIGIT}[0-9]{{1,4}}(?:[ ./-][0-9]{{2,8}}){{1,4}}"
_IPV6 = r"[0-9Ff](?<![\w:].)[0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,7}(?<!:)"
_ASSIGNED_SECRET = (
    r"""[=:][ \t]{0,4}["']?([A-Za-z0-9_+-][A-Za-z0-9_/+-]{11,}+={0,2})(?![@.%]\w)"""
)
_PREFIXED_KEY = rf"(?:{'|'.join(KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}}"

RECOGNIZERS = (
    Recognizer("email", _find_emails, bool, 0.9, "email", is_base=True),
    Recognizer("ip", _matches(_IPV4), is_ipv4, 0.6, "ip", is_base=True),
    Recognizer("card", _matches(_CARD), is_card, 0.7, "card", is_base=True),
    Recognizer("phone", _matches(_PHONE), is_phone, 0.65, "phone", is_base=True),
    Recognizer("iban", _find_ibans, is_iban, 0.9, "account"),
    Recognizer(
        "grouped_card", _matches(_GROUPED_CARD + _END_BOUNDARY), is_card, 0.6, "card"
    ),
    Recognizer(
        "grouped_phone",
        _matches(_GROUPED_PHONE + _END_BOUNDARY),
        is_phone,
        0.6,
        "phone",
    ),
    Recognizer(
        "ssn",
        _matches(rf"{_LEADING_DIGIT}[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}{_END_BOUNDARY}"),
        is_ssn,
        0.5,
        "identity",
    ),
    Recognizer(
        "swedish_id",
        _matches(rf"{_LEADING_DIGIT}[0-9]{{5,7}}-[0-9]{{4}}{_END_BOUNDARY}"),
        is_swedish_id,
        0.6,
        "identity",
    ),
    Recognizer(
        "local_phone",
        _matches(_AREA_CODE_PHONE + _END_BOUNDARY),
        is_phone,
        0.55,
        "phone",
    ),
    Recognizer(
        "local_phone",
        _matches(_NATIONAL_PHONE + _END_BOUNDARY),
        is_phone,
        0.25,
        "phone",
    ),
    Recognizer("ipv6", _matches(_IPV6 + _END_BOUNDARY), is_ipv6, 0.6, "ip"),
    Recognizer("secret", _matches(_PREFIXED_KEY), looks_random, 0.85, "secret"),
    Recognizer(
        "secret", _matches(_ASSIGNED_SECRET), looks_like_password, 0.3, "secret"
    ),
)


def find_pii_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in ``text`` as code point offsets, sorted by start and then by ``RECOGNIZERS`` order.

    A non-base span is included only if it scores at least ``min_score`` and is not fully covered by earlier spans.
    """
    # Fast path: every span contains a digit, an at sign or an API key prefix.
    if not re.search("[0-9@]", text) and not any(
        prefix in text for prefix in KEY_PREFIXES
    ):
        return []
    spans, covered = [], bytearray(len(text))
    for recognizer in RECOGNIZERS:
        for start, end in recognizer.propose(text):
            if (recognizer.is_base or 0 in covered[start:end]) and recognizer.confirm(
                text[start:end]
            ):
                score = _score_span(recognizer, text, start, end)
                if recognizer.is_base or score >= min_score:
                    spans.append(
                        Span(recognizer.kind, start, end, score, recognizer.is_base)
                    )
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def _score_span(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
    words = set(re.findall(r"[^\W\d_]+", context.lower()))
    has_positive, has_negative = (
        not words.isdisjoint(CONTEXT_KEYWORDS[name].split())
        for name in (recognizer.context, "against")
    )
    return round(
        min(
            1.0,
            max(0.0, recognizer.score + CONTEXT_WEIGHT * (has_positive - has_negative)),
        ),
        2,
    )


def redact(text: str, min_score: float = MIN_SCORE) -> str:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans merge and use the first span's kind."""
    parts, cursor = [], 0
    for span in find_pii_spans(text, min_score):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def pii_spans_column(text: Column | str, min_score: float = MIN_SCORE) -> Column:
    """Apply ``find_pii_spans`` to a text column. Null or empty text gives an empty array."""

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        fields = zip(
            Span._fields,
            (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.bool_()),
        )
        return pa.array(
            [find_pii_spans(text.as_py() or "", min_score) for text in texts],
            pa.list_(pa.struct(fields)),
        )

    return find_spans_udf(text)


def detect_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every input row, including duplicates, without a shuffle.

    Empty input returns an empty result.
    """
    return docs.select("doc_id", pii_spans_column("text", min_score).alias("spans"))


def redact_pii(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Redact PII in ``text``, preserving all rows and columns.

    ``n_chars``, if present, is recomputed for changed rows. Null text stays null.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        # Return null for texts without PII to avoid sending them back to the JVM.
        originals = (text.as_py() or "" for text in texts)
        return pa.array(
            [
                new if (new := redact(old, min_score)) != old else None
                for old in originals
            ],
            pa.string(),
        )

    redacted_text = redact_udf(docs["text"])
    columns = {
        "text": F.coalesce(redacted_text, "text"),
        "n_chars": F.coalesce(F.length(redacted_text), "n_chars"),
    }
    return docs.withColumns(
        {name: column for name, column in columns.items() if name in docs.columns}
    )
