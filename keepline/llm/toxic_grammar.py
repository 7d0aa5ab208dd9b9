"""A weighted grammar of toxic clauses, composed from five small transducers over word classes.

The insult and threat transducers mark one word of the clause as its focus, with a separate path for each qualifying
word. The target, negation and reported-speech transducers then adjust the weight based on the surrounding words. A
clause's weight is the sum of its path weights, so in "you are not an idiot, you are a moron" the second insult counts
in full and the negated one counts a tenth.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from keepline.llm.transducers import Arc, Transducer

OTHER = "other"
INSULT = "insult"
AMBIGUOUS = "ambiguous insult"
INTENSIFIER = "intensifier"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORTING = "reporting"
QUOTE = "quote"
PAUSE = "pause"
FOCUS_INSULT = "the insult"
FOCUS_THREAT = "the threat"

# English seed lexicon by word class. Additional insults, including ambiguous ones, are learned from labels.
ENGLISH_WORDS = {
    INSULT: """asshole bastard cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile imbeciles jackass
        loser losers lowlife moron moronic morons scum scumbag stupid vermin worthless""",
    INTENSIFIER: "absolute bloody complete damn fucking really so such total totally utter utterly",
    HARM: "behead choke hurt kill lynch murder punch shoot stab strangle torture",
    INTENT: "going gonna i'll let's must shall should someone want we'll will",
    TARGET: "he he's her him she she's them they they're u you you're your yourself yourselves",
    NEGATION: "ain't aren't can't didn't doesn't don't isn't never no nobody nor not wasn't weren't won't wouldn't",
    REPORTING: "called calls claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but however",
}

ALPHABET = (OTHER, AMBIGUOUS, *ENGLISH_WORDS, FOCUS_INSULT, FOCUS_THREAT)

# A clause has no accepting path unless it contains a word from one of these classes.
TRIGGERS = frozenset({INSULT, AMBIGUOUS, HARM})

_FOCUS_SYMBOLS = (FOCUS_INSULT, FOCUS_THREAT)
_DONE = "done"


@dataclass(frozen=True)
class Grammar:
    """Weight multipliers, relative to 1 for a plain insult. ``reach`` is the context window size in words."""

    ambiguous: float = 0.35
    intensified: float = 1.5
    aimed: float = 2.0
    threat: float = 3.0
    negated: float = 0.1
    reported: float = 0.15
    reach: int = 4

    @property
    def insult_weights(self) -> dict[str, float]:
        return {INSULT: 1.0, AMBIGUOUS: self.ambiguous}

    def machine(self) -> Transducer:
        transducers = [
            Transducer.tabulate(ALPHABET, False, self._insult),
            Transducer.tabulate(
                ALPHABET, 1, self._threat, lambda state: state == _DONE
            ),
            Transducer.tabulate(
                ALPHABET,
                (TARGET, 0),
                self._target,
                lambda state: state[0] != FOCUS_THREAT,
            ),
            Transducer.tabulate(ALPHABET, 0, self._negation),
            Transducer.tabulate(ALPHABET, OTHER, self._reported_speech),
        ]
        return reduce(Transducer.compose, transducers)

    def _insult(self, state: bool | str, symbol: str) -> Iterator[Arc]:
        """Optionally mark one insult as the focus. The state tracks whether the previous word was an intensifier."""
        if state == _DONE:
            yield symbol, _DONE, 1.0
            return
        yield symbol, symbol == INTENSIFIER, 1.0
        if symbol in self.insult_weights:
            yield FOCUS_INSULT, _DONE, self.insult_weights[symbol] * (
                self.intensified if state else 1.0
            )

    def _threat(self, state: int | str, symbol: str) -> Iterator[Arc]:
        """Mark one harm verb that starts the clause or follows an intent word, unless an insult is marked."""
        if state == _DONE:
            if symbol != FOCUS_INSULT:
                yield symbol, _DONE, 1.0
        elif symbol == FOCUS_INSULT:
            yield symbol, _DONE, 1.0
        else:
            yield symbol, {INTENT: self.reach, PAUSE: 1, QUOTE: 1}.get(
                symbol, max(state - 1, 0)
            ), 1.0
            if symbol == HARM and state:
                yield FOCUS_THREAT, _DONE, self.threat

    def _target(self, state: tuple[str, int], symbol: str) -> Iterator[Arc]:
        """Upweight an insult with a nearby target, and reject a threat without one.

        The state is the last relevant symbol and the number of words remaining in its window.
        """
        last_symbol, remaining = state
        if last_symbol == TARGET and symbol == FOCUS_INSULT and remaining:
            yield symbol, (_DONE, 0), self.aimed
        elif last_symbol == TARGET and symbol in (TARGET, *_FOCUS_SYMBOLS):
            yield symbol, (symbol, self.reach), 1.0
        elif symbol == TARGET and remaining:
            yield symbol, (_DONE, 0), self.aimed if last_symbol == FOCUS_INSULT else 1.0
        else:
            yield symbol, (last_symbol, max(remaining - 1, 0)), 1.0

    def _negation(self, remaining: int, symbol: str) -> Iterator[Arc]:
        """Downweight a focus within the scope of a negation. A pause or a second negation ends the scope."""
        if symbol == NEGATION:
            yield symbol, 0 if remaining else self.reach, 1.0
        else:
            weight = self.negated if remaining and symbol in _FOCUS_SYMBOLS else 1.0
            yield symbol, 0 if symbol == PAUSE else max(remaining - 1, 0), weight

    def _reported_speech(self, state: str, symbol: str) -> Iterator[Arc]:
        """Downweight a focus inside quotation marks or after a reporting verb."""
        if symbol == QUOTE:
            yield symbol, OTHER if state == QUOTE else QUOTE, 1.0
        elif symbol == REPORTING and state == OTHER:
            yield symbol, REPORTING, 1.0
        else:
            yield symbol, state, (
                self.reported if state != OTHER and symbol in _FOCUS_SYMBOLS else 1.0
            )
