"""A pattern grammar for detecting toxic clauses, composed from small weighted transducers.

Tokens are mapped to ``Symbol`` classes. The insult and threat transducers emit ``ABUSE`` and
``THREAT`` at the end of each match. The target, negation and reported-speech transducers then
weight those matches by their context. A plain insult directed at a person has weight 2.
Attribution often follows a quotation, so a final transducer runs over the output in reverse.
"""

import re
from collections.abc import Callable, Iterator
from enum import IntEnum, auto
from functools import reduce
from operator import mul
from typing import NamedTuple

from tillroll.llm.filters.transducers import Arc, Transducer


class Symbol(IntEnum):
    """Transducer alphabet: token classes, the two match types and the closing-quote marker."""

    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    HARM = auto()
    DOOM = auto()
    INTENT = auto()
    SPEAKER = auto()
    PERSON = auto()
    YOURSELF = auto()
    NOT = auto()
    SAY = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    ABUSE = auto()
    THREAT = auto()
    UNQUOTE = auto()


# English tokens by class. Words split on apostrophes, so "I'll" yields "ll" and "isn't" yields "t".
_TOKENS_BY_SYMBOL = {
    Symbol.INSULT: "asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool"
    " fools idiot idiotic idiots imbecile jerk loser losers moron moronic morons pathetic scum"
    " scumbag stupid trash ugly useless vermin worthless",
    Symbol.INTENSIFIER: "absolute bloody complete damn fucking such total totally utter utterly",
    Symbol.HARM: "beat burn choke destroy hang hurt kill murder punch shoot stab strangle",
    Symbol.DOOM: "bleed die rot suffer",
    Symbol.INTENT: "deserve deserves going gonna hope ll must shall should wanna want will",
    Symbol.SPEAKER: "i we",
    Symbol.PERSON: "he her him people she them they u you your",
    Symbol.YOURSELF: "yourself yourselves",
    Symbol.NOT: "cannot hardly neither never nobody nor not t",
    Symbol.SAY: "alleged called calls claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", ; : although because but yet",
    Symbol.STOP: ". ! ?",
}
ENGLISH_LEXICON = {
    token.encode(): symbol
    for symbol, tokens in _TOKENS_BY_SYMBOL.items()
    for token in tokens.split()
}

# A clause can only match if it contains one of these symbols.
TRIGGERS = (Symbol.INSULT, Symbol.HARM, Symbol.DOOM)

_MATCH_SYMBOLS = (Symbol.ABUSE, Symbol.THREAT)
_CLAUSE_DELIMITERS = (Symbol.PAUSE, Symbol.STOP, Symbol.QUOTE, Symbol.UNQUOTE)
_NEGATION_WINDOW = 6
_ATTRIBUTION_WINDOW = 4
_REPORTED_SPEECH_WEIGHT = 0.01
_TOKEN_PATTERN = re.compile(rb'[0-9a-z\x80-\xff]+|[",;:.!?]')


def _insult_transition(stressed: bool, symbol: int) -> Arc:
    """Emit ``ABUSE`` for an insult, upweighted directly after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ABUSE, 1.5 if stressed else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


class _ThreatState(NamedTuple):
    named: bool = False
    intended: bool = False
    harming: bool = False


def _threat_transition(state: _ThreatState, symbol: int) -> Arc:
    """Emit ``THREAT`` at the end of a threat pattern.

    Matches direct threats ("will hurt you"), wishes of harm ("you should die") and incitement to
    self-harm.
    """
    if symbol in _CLAUSE_DELIMITERS:
        return _ThreatState(), symbol, 1.0
    is_direct_threat = symbol == Symbol.PERSON and state.harming and state.intended
    is_harm_wish = symbol == Symbol.DOOM and state.named and state.intended
    is_incitement = symbol == Symbol.YOURSELF and state.harming
    if is_direct_threat or is_harm_wish or is_incitement:
        return _ThreatState(), Symbol.THREAT, 2.0 if is_harm_wish else 4.0
    has_target = state.named or symbol == Symbol.PERSON
    has_intent = state.intended or symbol == Symbol.INTENT
    return _ThreatState(has_target, has_intent, symbol == Symbol.HARM), symbol, 1.0


def _target_transition(named: bool, symbol: int) -> Arc:
    """Upweight abuse if the sentence has already mentioned a person; otherwise downweight it."""
    weight = (2.0 if named else 0.5) if symbol == Symbol.ABUSE else 1.0
    return (named or symbol == Symbol.PERSON) and symbol != Symbol.STOP, symbol, weight


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Heavily downweight matches shortly after a negation in the same clause. Two negations cancel."""
    if symbol == Symbol.NOT:
        return 0 if reach else _NEGATION_WINDOW, symbol, 1.0
    if symbol in _CLAUSE_DELIMITERS:
        return 0, symbol, 1.0
    return (
        max(reach - 1, 0),
        symbol,
        0.005 if reach and symbol in _MATCH_SYMBOLS else 1.0,
    )


def _reported_speech_transition(voice: str, symbol: int) -> Arc:
    """Downweight speech attributed to someone else, up to the sentence end or closing quote."""
    weight = (
        _REPORTED_SPEECH_WEIGHT
        if voice in ("reported", "quoted") and symbol in _MATCH_SYMBOLS
        else 1.0
    )
    if voice == "quoted":
        voice = "own" if symbol == Symbol.QUOTE else voice
    elif voice == "reported":
        voice = {Symbol.QUOTE: "quoted", Symbol.STOP: "own"}.get(symbol, voice)
    elif symbol == Symbol.SAY and voice != "speaker":
        voice = "reported"
    else:
        voice = "speaker" if symbol == Symbol.SPEAKER else "own"
    return voice, symbol, weight


def _quotation_transition(is_open: bool, symbol: int) -> Arc:
    """Emit ``UNQUOTE`` for every second quotation mark."""
    if symbol == Symbol.QUOTE:
        return not is_open, Symbol.UNQUOTE if is_open else symbol, 1.0
    return is_open, symbol, 1.0


class _AttributionState(NamedTuple):
    reach: int = 0
    quoted: bool = False


def _attribution_transition(state: _AttributionState, symbol: int) -> Arc:
    """Scanning in reverse, downweight quotations followed by e.g. "said Kim" or "the man said"."""
    if state.quoted:
        weight = _REPORTED_SPEECH_WEIGHT if symbol in _MATCH_SYMBOLS else 1.0
        return _AttributionState(quoted=symbol != Symbol.QUOTE), symbol, weight
    if symbol == Symbol.SAY:
        return _AttributionState(_ATTRIBUTION_WINDOW), symbol, 1.0
    if symbol in (Symbol.WORD, Symbol.PERSON):
        return _AttributionState(max(state.reach - 1, 0)), symbol, 1.0
    return (
        _AttributionState(quoted=symbol == Symbol.UNQUOTE and state.reach > 0),
        symbol,
        1.0,
    )


_ATTRIBUTION_TRANSDUCER = Transducer.build(
    _attribution_transition, _AttributionState(), len(Symbol)
)


def compose_grammar() -> Transducer:
    """Compose the forward transducers into a single transducer."""
    stages = (
        (_insult_transition, False),
        (_threat_transition, _ThreatState()),
        (_target_transition, False),
        (_negation_transition, 0),
        (_reported_speech_transition, "own"),
        (_quotation_transition, False),
    )
    return reduce(
        Transducer.compose, (Transducer.build(*stage, len(Symbol)) for stage in stages)
    )


class Clause(NamedTuple):
    """A matched clause: its kind (``threat`` if it contains one, else ``insult``), weight and text."""

    kind: str
    weight: float
    clause: str


def toxic_clauses(
    line: bytes, grammar: Transducer, classify_token: Callable[[bytes], int]
) -> Iterator[Clause]:
    """Yield each matching clause of a lower-cased line with the sum of its match weights."""
    tokens = [*_TOKEN_PATTERN.finditer(line + b".")]
    symbols, weights = zip(
        *grammar.run(classify_token(token[0]) for token in tokens), strict=True
    )
    attribution_factors = [
        factor for _, factor in _ATTRIBUTION_TRANSDUCER.run(reversed(symbols))
    ]
    weights = map(mul, weights, reversed(attribution_factors))
    start, kind, total_weight = 0, "insult", 0.0
    for token, symbol, weight in zip(tokens, symbols, weights, strict=True):
        if symbol in _MATCH_SYMBOLS:
            kind = "threat" if symbol == Symbol.THREAT else kind
            total_weight = total_weight + weight
        elif symbol in _CLAUSE_DELIMITERS:
            if total_weight:
                yield Clause(
                    kind, total_weight, line[start : token.start()].strip().decode()
                )
            start = token.end()
            kind = "insult"
            total_weight = 0.0
