"""Scoring documents for toxicity by the clauses that `toxicity_grammar` matches in them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm import arrays
from wardstar.llm import toxicity_grammar as patterns
from wardstar.llm.chunks import tokenize_chunks
from wardstar.llm.corpus import select_id_and_text
from wardstar.llm.transducers import Transducer

# Words, the signs that end or quote a clause, and NUL, with which `tokenize` ends each chunk.
TOKEN_PATTERN = re.compile(r"""\w+(?:'\w+)?|[.!?…。;"“”„«»\n\0]""")
STEM_LENGTHS = range(4, 9)
BLOCK_BYTES = 8 * arrays.MEGABYTE

# Up to about this many tokens, a text's length hardly dilutes what its clauses say.
PARAGRAPH_TOKENS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar, learned insults and stems of insults with their weights, and a calibration.

    The calibration has one coefficient for each of `features`. As given here, without training, one
    direct insult or threat makes a short text toxic, and one bare insult does not.
    """

    grammar: patterns.Grammar = patterns.Grammar()
    insults: Mapping[str, float] = field(default_factory=dict)
    stems: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = (-4.0, 5.0, 1.0, -3.0)

    def symbol_of(self, token: str) -> tuple[int, float]:
        """A token's symbol in the grammar, and its lexical weight."""
        if token in patterns.WORD_TO_SYMBOL or token == "\n":
            return patterns.WORD_TO_SYMBOL.get(token, patterns.SENTENCE_END), 1.0
        weight = self.insults.get(token)
        if weight is None and self.stems:
            weight = max(self.stems.get(token[:length], 0) for length in STEM_LENGTHS)
        return (patterns.INSULT, weight) if weight else (patterns.OTHER, 1.0)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """For each row: `doc_id`, a `score` from 0 to 1, and the scores of its matched `clauses`.

    A null or empty text has no clauses and a low score. Null and repeated ids pass through, and
    other columns are ignored. Nothing is shuffled.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    matched = texts.select(
        "doc_id", match_clauses(F.col("text"), model).alias("matches")
    )
    score = calibrated_score(F.col("matches"), model)
    return matched.select("doc_id", score.alias("score"), "matches.clauses")


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    *,
    text_column: str = "text",
) -> DataFrame:
    """The rows that score below the threshold, with all their columns."""
    name = f"matches_{uuid4().hex}"
    matched = documents.withColumn(name, match_clauses(documents[text_column], model))
    return matched.filter(calibrated_score(F.col(name), model) < threshold).drop(name)


def match_clauses(text: Column, model: ToxicityModel) -> Column:
    """A struct of the text's number of `tokens` and the scores of its matched `clauses`."""

    @F.arrow_udf("tokens long, clauses array<double>")
    def matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = model.grammar.transducer()
        for texts in batches:
            for block in arrays.rebatch_by_size(
                [pa.record_batch({"text": texts})], "text", BLOCK_BYTES
            ):
                yield match_block(block["text"], model, machine)

    # Marked so, it runs once for a row however often its fields are used.
    return matches.asNondeterministic()(F.coalesce(text, F.lit("")))


def build_features(matches: Column) -> list[Column]:
    """A constant, and logarithms of all clauses' total, the worst clause and the text's length."""
    total = F.aggregate(
        matches["clauses"], F.lit(0.0), lambda so_far, clause: so_far + clause
    )
    worst = F.coalesce(F.array_max(matches["clauses"]), F.lit(0.0))
    return [
        F.lit(1.0),
        *map(F.log1p, [total, worst, matches["tokens"] / PARAGRAPH_TOKENS]),
    ]


def calibrated_score(matches: Column, model: ToxicityModel) -> Column:
    log_odds = sum(
        weight * value
        for weight, value in zip(model.calibration, build_features(matches))
    )
    return 1 / (1 + F.exp(-log_odds))


def tokenize(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct lower-case tokens, all texts as numbers of those, and each text's offset."""
    distinct: list[str] = []

    def number_chunks(chunks: pa.Array) -> pa.ListArray:
        # One search through all chunks is several times as fast as one for each.
        data, offsets = arrays.flatten_bytes(chunks)
        ended = np.insert(np.where(data == 0, np.uint8(0x20), data), offsets[1:], 0)
        text = ended.tobytes().decode(errors="replace").lower().replace("’", "'")
        found = pa.array(TOKEN_PATTERN.findall(text), pa.string())
        is_token = pc.not_equal(found, "\0")
        ends = np.flatnonzero(~is_token.to_numpy(zero_copy_only=False))
        numbered = found.filter(is_token).dictionary_encode()
        distinct.extend(numbered.dictionary.to_pylist())
        return arrays.build_list_array(
            numbered.indices, np.append(0, ends - np.arange(len(ends)))
        )

    codes, offsets = arrays.flatten_lists(tokenize_chunks(texts, number_chunks))
    return distinct, codes, offsets


def match_block(
    texts: pa.Array, model: ToxicityModel, machine: Transducer
) -> pa.StructArray:
    """What `match_clauses` gives for some texts; `machine` is the transducer of the grammar."""
    tokens, codes, offsets = tokenize(texts)
    symbols = [model.symbol_of(token) for token in tokens]
    kinds = np.array([kind for kind, _ in symbols], np.int8)[codes]
    clauses: list[list[float]] = [[] for _ in range(len(texts))]
    for row, start, end in _find_candidate_sentences(kinds, offsets):
        sentence = (symbols[code] for code in codes[start:end].tolist())
        clauses[row] += patterns.score_clauses(machine, sentence)
    return pa.StructArray.from_arrays(
        [np.diff(offsets), pa.array(clauses, pa.list_(pa.float64()))],
        ["tokens", "clauses"],
    )


def _find_candidate_sentences(
    symbols: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """The text, start and end of each sentence with an insult or a word of harm.

    No path of the grammar reaches an attack without one of these, and the end of a sentence leads
    back to the first state. So the other sentences cannot change a score.
    """
    is_border = np.append(False, symbols == patterns.SENTENCE_END)
    is_border[offsets] = True
    borders = np.flatnonzero(is_border)
    suspects = np.flatnonzero((symbols == patterns.INSULT) | (symbols == patterns.HARM))
    closing = np.unique(borders.searchsorted(suspects, "right"))
    starts = borders[closing - 1]
    ends = borders[closing]
    rows = offsets.searchsorted(starts, "right") - 1
    return zip(rows.tolist(), starts.tolist(), ends.tolist())
