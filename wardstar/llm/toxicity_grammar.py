"""Pattern grammar for abusive clauses, composed of five weighted finite-state transducers.

A lexicon maps words to symbols. The insult and threat transducers detect attacks in the symbol
sequence. The negation and reported-speech transducers down-weight attacks in their scope, and the
target transducer weights each clause by whether it is directed at someone. A clause's score is the
sum of its attack weights multiplied by the weight of its closing arc.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from wardstar.llm.transducers import Transducer

SYMBOLS = range(13)
(
    OTHER,
    SENTENCE_END,
    CLAUSE_END,
    QUOTE,
    INSULT,
    INTENSIFIER,
    INTENT,
    HARM,
    ADDRESSEE,
    THIRD_PARTY,
    NEGATOR,
    REPORTER,
    THREAT,
) = SYMBOLS
BOUNDARY_SYMBOLS = (SENTENCE_END, CLAUSE_END)
ATTACK_SYMBOLS = (INSULT, THREAT)

# English lexicon for each symbol. Additional insults, in any language, are learned from labels.
WORD_LISTS = {
    SENTENCE_END: ". ! ? … 。",
    CLAUSE_END: "; but however although whereas",
    QUOTE: '" “ ” „ « »',
    INSULT: "idiot idiots imbecile moron morons bastard asshole scumbag dumbass cretin",
    INTENSIFIER: "total complete utter absolute such fucking bloody damn",
    INTENT: "i'll we'll will gonna going shall should deserve deserves hope wanna",
    HARM: "kill murder shoot stab strangle torture rape lynch hurt punch die",
    ADDRESSEE: "you you're your yours yourself y'all",
    THIRD_PARTY: "he she they him her them he's she's they're people",
    NEGATOR: "not never nobody isn't aren't wasn't weren't don't doesn't didn't won't wouldn't",
    REPORTER: "said says wrote writes called calls shouted yelled claimed quoted testified told",
}
WORD_TO_SYMBOL = {
    word: symbol for symbol, words in WORD_LISTS.items() for word in words.split()
}


@dataclass(frozen=True)
class Grammar:
    """Pattern weights, applied as multipliers to an attack or clause. `scope` is in words."""

    intensified: float = 1.5
    threat: float = 2.0
    negated: float = 0.05
    reported: float = 0.1
    at_addressee: float = 3.0
    at_third_party: float = 1.5
    scope: int = 3

    def transducer(self) -> Transducer:
        """Build the five component transducers and compose them into one."""
        specs = [
            (self._insult, False),
            (self._threat, (0, False)),
            (self._negation, 0),
            (self._reported_speech, OTHER),
            (self._target, 1.0),
        ]
        return reduce(
            Transducer.compose, (Transducer.build(*spec, SYMBOLS) for spec in specs)
        )

    def _insult(self, is_intensified: bool, symbol: int) -> tuple[bool, int, float]:
        """Up-weight an insult that follows an intensifier or another insult."""
        weight = self.intensified if symbol == INSULT and is_intensified else 1.0
        return symbol in (INTENSIFIER, INSULT), symbol, weight

    def _threat(
        self, state: tuple[int, bool], symbol: int
    ) -> tuple[tuple[int, bool], int, float]:
        """Detect INTENT then HARM, either followed by a victim or preceded by the addressee.

        Matches "I will hurt him" and "you should die", but not "this will kill the process". The
        state tracks the number of words remaining to match HARM (positive) or a victim (negative),
        and whether the clause has mentioned the addressee.
        """
        remaining, has_addressee = state
        is_victim = symbol in (ADDRESSEE, THIRD_PARTY)
        if symbol in BOUNDARY_SYMBOLS:
            return (0, False), symbol, 1.0
        if (
            remaining < 0
            and is_victim
            or remaining > 0
            and symbol == HARM
            and has_addressee
        ):
            return (0, has_addressee), THREAT, self.threat
        if symbol == INTENT:
            remaining = self.scope
        elif symbol == HARM and remaining > 0:
            remaining = -self.scope
        else:
            remaining -= (remaining > 0) - (remaining < 0)
        return (remaining, has_addressee or symbol == ADDRESSEE), symbol, 1.0

    def _negation(self, remaining: int, symbol: int) -> tuple[int, int, float]:
        """Down-weight attacks after a negator, for `scope` OTHER words or until the clause ends."""
        weight = self.negated if remaining and symbol in ATTACK_SYMBOLS else 1.0
        if symbol in (NEGATOR, *BOUNDARY_SYMBOLS):
            return self.scope if symbol == NEGATOR else 0, symbol, weight
        return max(remaining - (symbol == OTHER), 0), symbol, weight

    def _reported_speech(self, opened_by: int, symbol: int) -> tuple[int, int, float]:
        """Down-weight attacks in quotes or after a reporting verb, at most to the sentence end."""
        weight = (
            self.reported if opened_by != OTHER and symbol in ATTACK_SYMBOLS else 1.0
        )
        if symbol == SENTENCE_END or symbol == opened_by == QUOTE:
            opened_by = OTHER
        elif opened_by != QUOTE and symbol in (QUOTE, REPORTER, CLAUSE_END):
            opened_by = OTHER if symbol == CLAUSE_END else symbol
        return opened_by, symbol, weight

    def _target(self, weight: float, symbol: int) -> tuple[float, int, float]:
        """Weight a clause's closing arc by its most direct target. Threats count as ADDRESSEE."""
        if symbol in BOUNDARY_SYMBOLS:
            return 1.0, symbol, weight
        weights = {ADDRESSEE: self.at_addressee, THIRD_PARTY: self.at_third_party}
        return (
            max(weight, weights.get(ADDRESSEE if symbol == THREAT else symbol, 1.0)),
            symbol,
            1.0,
        )


def score_clauses(
    transducer: Transducer, tokens: Iterable[tuple[int, float]]
) -> Iterator[float]:
    """Yield the score of each clause containing an attack, given (symbol, lexical weight) pairs."""
    state, attack_score = 0, 0.0
    for symbol, lexical_weight in [*tokens, (SENTENCE_END, 1.0)]:
        state, output, weight = transducer.arcs[state][symbol]
        if output in ATTACK_SYMBOLS:
            attack_score += weight * lexical_weight
        elif output in BOUNDARY_SYMBOLS and attack_score:
            yield weight * attack_score
            attack_score = 0.0
