"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at-signs, digits, URL schemes and context
keywords. The parsers in `pii_parsers` run only at those anchors, so ordinary prose adds no further
cost and no input causes the search to backtrack. No shuffle is required.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm import pii_parsers as parsers
from wardstar.llm.corpus import select_id_and_text


class PiiRecognizer(NamedTuple):
    """A parser and the anchors that trigger it.

    `marks` match anywhere. `cues` are keywords that match whole words in lower, title or upper case.
    """

    parse: parsers.Parser
    marks: Sequence[str] = ()
    cues: Sequence[str] = ()


RECOGNIZERS = {
    "email": PiiRecognizer(parsers.email, marks=["@"]),
    "ip": PiiRecognizer(parsers.ipv4, marks=[f"{digit}." for digit in string.digits]),
    "card": PiiRecognizer(parsers.card, marks=list(string.digits)),
    "phone": PiiRecognizer(
        parsers.phone, marks=[f"+{digit}" for digit in string.digits]
    ),
    "local_phone": PiiRecognizer(
        parsers.local_phone, cues="tel phone telephone mobile fax".split()
    ),
    "ipv6": PiiRecognizer(parsers.ipv6, marks=[":"]),
    "address": PiiRecognizer(
        parsers.street_address, cues="street avenue road boulevard lane drive".split()
    ),
    "login": PiiRecognizer(parsers.url_login, marks=["://"]),
    "iban": PiiRecognizer(parsers.iban, cues=["iban"]),
    "account": PiiRecognizer(
        parsers.account, cues="account acct ssn mrn passport routing".split()
    ),
    "secret": PiiRecognizer(
        parsers.secret, cues="password passwd token secret api_key apikey".split()
    ),
}

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class PiiScanner:
    """Scan text for the given kinds of PII by matching anchors and dispatching to their parsers."""

    def __init__(self, kinds: Sequence[str] = tuple(RECOGNIZERS)):
        self._kinds = list(kinds)
        self._anchors = ahocorasick.Automaton()
        for kind in kinds:
            marks = RECOGNIZERS[kind].marks
            cues = RECOGNIZERS[kind].cues
            for anchor in [*marks, *cues, *map(str.title, cues), *map(str.upper, cues)]:
                self._anchors.add_word(anchor, (kind, len(anchor), anchor not in marks))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each match, grouped by kind and ordered by start.

        Spans of the same kind never overlap, but spans of different kinds can.
        """
        matches: dict[str, list[parsers.Match]] = {kind: [] for kind in self._kinds}
        consumed_until = dict.fromkeys(self._kinds, 0)
        for last_index, (kind, length, is_keyword) in self._anchors.iter(text):
            start = last_index + 1 - length
            end = last_index + 1
            if (
                start < consumed_until[kind]
                or is_keyword
                and not parsers.is_whole_word(text, start, end)
            ):
                continue
            if match := RECOGNIZERS[kind].parse(text, start, end, consumed_until[kind]):
                consumed_until[kind] = match.end
                if match.is_valid:
                    matches[kind].append(match)
        return [
            (kind, match.start, match.end)
            for kind in matches
            for match in matches[kind]
        ]

    def redacted(self, text: str) -> str:
        """Replace each match, or group of overlapping matches, with a placeholder like <EMAIL>."""
        parts, cursor = [], 0
        for kind, start, end in sorted(
            self.spans(text), key=lambda span: (span[1], -span[2])
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]


def find_personal_data(
    documents: DataFrame,
    kinds: Sequence[str] = tuple(RECOGNIZERS),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and its PII `spans`, as structs of `kind`, `start` and `end`.

    Offsets are in code points and `end` is exclusive. Null or empty text has no spans. Null and
    duplicate ids pass through, and other columns are ignored.
    """

    @F.arrow_udf(SPANS_TYPE)
    def find_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(kinds)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text.as_py()) for text in texts], ARROW_SPANS_TYPE
            )

    texts = select_id_and_text(documents, id_column, text_column)
    return texts.select("doc_id", find_spans("text").alias("spans"))


def redact_personal_data(
    documents: DataFrame,
    kinds: Sequence[str] = tuple(RECOGNIZERS),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Replace PII with placeholders, preserving all rows and columns. Null text stays null."""

    @F.arrow_udf("string")
    def redact_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = PiiScanner(kinds)
        for texts in batches:
            values = (text.as_py() for text in texts)
            yield pa.array(
                (text and scanner.redacted(text) for text in values), pa.string()
            )

    return documents.withColumn(text_column, redact_text(text_column))
