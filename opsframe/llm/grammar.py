"""A weighted finite-state grammar for detecting abusive clauses.

A cascade of small transducers rewrites the word classes of a clause, each consuming the previous one's output. They
detect insult targets, threats, insults, negation and reported speech. When a word is ambiguous until later words
resolve it, the transducer follows both paths, and the lowest-weight path that accepts the whole clause is used.
"""

from enum import IntEnum, auto

from opsframe.llm.transducers import Arcs, Cascade


class Symbol(IntEnum):
    """Word classes, punctuation classes (from `PAUSE` onward) and the `ABUSE` symbol that transducers emit."""

    WORD = 0
    INSULT = auto()
    THREAT = auto()
    FATE = auto()
    TARGET = auto()
    PERSON = auto()
    THEM = auto()
    HER = auto()
    POSSESSIVE = auto()
    OBJECT = auto()
    SPEAKER = auto()
    URGE = auto()
    COPULA = auto()
    DENIAL = auto()
    NEGATION = auto()
    OPINION = auto()
    REPORT = auto()
    ARTICLE = auto()
    LINK = auto()
    JOIN = auto()
    PURPOSE = auto()
    PAUSE = auto()
    QUOTE = auto()
    LINE_BREAK = auto()
    CLAUSE_END = auto()
    END = auto()
    ABUSE = auto()


AIMED = 2.0
REPEATED = 1.25
THREATENED = 3.0
DENIED = 0.1
REPORTED = 0.2

_PERSON_SYMBOLS = Symbol.TARGET, Symbol.PERSON
_FILLERS = Symbol.ARTICLE, Symbol.LINK
_NEGATIONS = Symbol.NEGATION, Symbol.DENIAL
_ENDS = Symbol.CLAUSE_END, Symbol.END
_PUNCTUATION = Symbol.PAUSE, Symbol.QUOTE, *_ENDS
# Maximum number of words in a copula's scope, and in a speaker attribution after a quotation.
_SCOPE = 4


def antecedent(state: int, symbol: Symbol) -> Arcs:
    """Resolve "they" and "them" to people unless the antecedent is inanimate: "the jobs hang, so we kill them".

    In a bare imperative they are ambiguous, like "her": "kill them all" vs. "kill them with a signal".
    """
    initial, after_verb, after_speaker, after_article, inanimate, animate = range(6)
    if symbol == Symbol.THEM:
        yield state, {inanimate: Symbol.WORD, after_verb: Symbol.HER}.get(
            state, Symbol.PERSON
        ), 1.0
        return
    if symbol in _ENDS:
        state = initial
    elif symbol == Symbol.PERSON:
        state = animate
    elif symbol == Symbol.WORD and state not in (after_speaker, animate):
        state = inanimate
    elif state == initial:
        state = {
            Symbol.SPEAKER: after_speaker,
            Symbol.URGE: after_speaker,
            Symbol.THREAT: after_verb,
        }.get(symbol, initial)
    elif state == after_speaker and symbol in (Symbol.ARTICLE, Symbol.POSSESSIVE):
        state = after_article
    yield state, symbol, 1.0


def target(state: int, symbol: Symbol) -> Arcs:
    """Double the weight of an insult that addresses someone ("you little idiot") or describes them after a copula.

    Positive states count the words remaining in the copula's scope.
    """
    idle = 0
    addressed = -1
    after_gap = -2
    subject = -3
    if symbol == Symbol.INSULT and state not in (idle, subject):
        yield max(state, 2), symbol, AIMED
        return
    if symbol in (Symbol.TARGET, Symbol.OBJECT):
        state = addressed
    elif symbol == Symbol.PERSON:
        state = subject
    elif state in (addressed, subject) and symbol in (Symbol.COPULA, Symbol.DENIAL):
        state = _SCOPE
    elif state == addressed and symbol in (Symbol.WORD, Symbol.PAUSE):
        state = after_gap
    elif state in (addressed, subject) and symbol in (
        Symbol.LINK,
        Symbol.URGE,
        Symbol.NEGATION,
    ):
        state = subject
    elif state <= idle or symbol in _PUNCTUATION:
        state = idle
    elif symbol not in _FILLERS:
        state -= 1
    yield state, symbol, 1.0


def intent(state: int, symbol: Symbol) -> Arcs:
    """Keep a violent verb as a threat only if the author commands it, urges it or is its subject.

    Any other violent verb is rewritten to a plain word: "smoking can kill you", "you might hurt yourself".
    """
    imperative, author_intent, after_gap, prior_intent, no_intent = range(5)
    if symbol == Symbol.THREAT:
        yield state, symbol if state <= after_gap else Symbol.WORD, 1.0
        return
    has_seen_intent = state in (author_intent, after_gap, prior_intent)
    if symbol in (Symbol.SPEAKER, Symbol.URGE) or (
        has_seen_intent and symbol in (Symbol.JOIN, Symbol.PURPOSE)
    ):
        state = author_intent
    elif symbol in _PUNCTUATION:
        state = imperative
    elif symbol in (Symbol.COPULA, Symbol.DENIAL):
        state = author_intent if state == author_intent else no_intent
    elif state == author_intent and symbol == Symbol.WORD:
        state = after_gap
    elif symbol not in (*_FILLERS, Symbol.NEGATION, Symbol.OBJECT, Symbol.JOIN):
        state = prior_intent if has_seen_intent else no_intent
    yield state, symbol, 1.0


def threat(state: int, symbol: Symbol) -> Arcs:
    """Flag a violent verb as abuse only if its object is a person: "kill your family", but not "kill your processes".

    An object pronoun may also precede the verb: "je vais te tuer". "Her" counts as a person unless a noun follows.
    """
    (
        idle,
        after_verb,
        after_possessive,
        after_modifier,
        object_first,
        her_as_object,
        her_as_possessive,
    ) = range(7)
    if state == (her_as_object if symbol == Symbol.WORD else her_as_possessive):
        return
    completes_threat = {
        after_verb: symbol in (*_PERSON_SYMBOLS, Symbol.OBJECT),
        after_possessive: symbol == Symbol.PERSON,
        after_modifier: symbol == Symbol.PERSON,
        object_first: symbol == Symbol.THREAT,
    }
    if completes_threat.get(state):
        yield idle, Symbol.ABUSE, THREATENED
    elif state == after_verb and symbol == Symbol.HER:
        yield her_as_object, Symbol.ABUSE, THREATENED
        yield her_as_possessive, symbol, 1.0
    elif state == after_verb and symbol == Symbol.POSSESSIVE:
        yield after_possessive, symbol, 1.0
    elif state in (after_possessive, her_as_possessive) and symbol in (
        Symbol.WORD,
        Symbol.INSULT,
    ):
        yield after_modifier, symbol, 1.0
    elif state in (after_verb, object_first) and symbol in (*_FILLERS, Symbol.INSULT):
        yield state, symbol, 1.0
    elif state == object_first and symbol in (Symbol.NEGATION, Symbol.SPEAKER):
        yield state, symbol, 1.0
    else:
        yield {Symbol.THREAT: after_verb, Symbol.OBJECT: object_first}.get(
            symbol, idle
        ), symbol, 1.0


def ill_wish(seen: int, symbol: Symbol) -> Arcs:
    """Flag a death wish as a threat, with the person and wish in either order: "he should be shot", "I hope you die"."""
    person_bit, wish_bit = 1, 2
    if symbol == Symbol.FATE and seen == person_bit | wish_bit:
        yield 0, Symbol.ABUSE, THREATENED
    elif symbol in (*_PERSON_SYMBOLS, Symbol.URGE):
        yield seen | (wish_bit if symbol == Symbol.URGE else person_bit), symbol, 1.0
    else:
        keeps_state = symbol in (
            *_FILLERS,
            *_NEGATIONS,
            Symbol.COPULA,
            Symbol.PURPOSE,
            Symbol.POSSESSIVE,
        )
        yield seen if keeps_state else 0, symbol, 1.0


def insult(earlier: int, symbol: Symbol) -> Arcs:
    """Flag each insult as abuse, with a higher weight after the first one in a clause."""
    if symbol == Symbol.INSULT:
        yield 1, Symbol.ABUSE, REPEATED if earlier else 1.0
    else:
        yield 0 if symbol in _ENDS else earlier, symbol, 1.0


def negation(state: int, symbol: Symbol) -> Arcs:
    """Abuse hardly counts if it is the predicate that is denied: "not a complete idiot", "I would never hurt you".

    Another verb takes the negation for itself, "no one likes you idiot", unless it is one of thinking or saying.
    """
    idle, negated, after_word, before_subject = range(4)
    if symbol == Symbol.ABUSE and state != idle:
        yield negated, symbol, DENIED
        return
    function_words = (
        *_FILLERS,
        Symbol.COPULA,
        Symbol.PURPOSE,
        Symbol.OBJECT,
        Symbol.POSSESSIVE,
        Symbol.HER,
    )
    if symbol in _NEGATIONS or (
        state != idle and symbol in (Symbol.THREAT, Symbol.URGE)
    ):
        state = negated
    elif state == before_subject and symbol in (
        *_PERSON_SYMBOLS,
        Symbol.SPEAKER,
        Symbol.WORD,
    ):
        state = negated
    elif state != idle and symbol in (Symbol.OPINION, Symbol.REPORT):
        state = before_subject
    elif state == negated and symbol == Symbol.WORD:
        state = after_word
    elif state == after_word or symbol not in function_words:
        state = idle
    yield state, symbol, 1.0


def reported_speech(state: int, symbol: Symbol) -> Arcs:
    """Down-weight abuse in reported speech, from "they said" to the next pause or the closing quote.

    Text after "I said" is still attributed to the author.
    """
    author, after_speaker, after_verb, indirect, after_pause, quoted = range(6)
    weight = (
        REPORTED
        if symbol == Symbol.ABUSE and state in (after_verb, indirect, quoted)
        else 1.0
    )
    if state == quoted:
        state = author if symbol == Symbol.QUOTE else quoted
    elif symbol == Symbol.QUOTE:
        state = author if state in (author, after_speaker) else quoted
    elif symbol in _ENDS:
        state = author
    elif state in (after_verb, indirect):
        state = (
            {after_verb: after_verb, indirect: after_pause}[state]
            if symbol == Symbol.PAUSE
            else indirect
        )
    elif symbol == Symbol.SPEAKER or (
        state == after_speaker and symbol in (Symbol.LINK, Symbol.NEGATION)
    ):
        state = after_speaker
    else:
        state = (
            after_verb if symbol == Symbol.REPORT and state != after_speaker else author
        )
    yield state, symbol, weight


def attribution(state: int, symbol: Symbol) -> Arcs:
    """Down-weight abuse followed by a speaker attribution: '"You idiot," he said'.

    Without quotes, the attribution must end the clause. Each quotation is also tried as reported speech. States from
    `after_quote` onward count the words since the closing quote.
    """
    (
        author,
        author_quote,
        reported_quote,
        unquoted,
        after_pause,
        after_name,
        expect_end,
        after_quote,
    ) = range(8)
    weight = REPORTED if symbol == Symbol.ABUSE else 1.0
    is_name = symbol in (
        Symbol.WORD,
        Symbol.PERSON,
        Symbol.HER,
        Symbol.POSSESSIVE,
        *_FILLERS,
    )
    if state == author:
        yield author_quote if symbol == Symbol.QUOTE else author, symbol, 1.0
        if symbol in (Symbol.QUOTE, Symbol.ABUSE):
            yield reported_quote if symbol == Symbol.QUOTE else unquoted, symbol, weight
    elif state == author_quote:
        yield author if symbol == Symbol.QUOTE else state, symbol, 1.0
    elif state == reported_quote and symbol != Symbol.END:
        yield after_quote if symbol == Symbol.QUOTE else state, symbol, weight
    elif state == unquoted and symbol not in (Symbol.QUOTE, *_ENDS):
        yield after_pause if symbol == Symbol.PAUSE else state, symbol, weight
    elif state in (after_pause, after_name) and is_name:
        yield after_name, symbol, 1.0
    elif state == after_name and symbol == Symbol.REPORT:
        yield expect_end, symbol, 1.0
    elif (state == expect_end and symbol in _ENDS) or (
        state >= after_quote and symbol == Symbol.REPORT
    ):
        yield author, symbol, 1.0
    elif after_quote <= state < after_quote + _SCOPE and (
        is_name or symbol == Symbol.PAUSE
    ):
        yield state + 1, symbol, 1.0


TRANSDUCERS = (
    antecedent,
    target,
    intent,
    threat,
    ill_wish,
    insult,
    negation,
    reported_speech,
    attribution,
)


def build_abuse_grammar() -> Cascade:
    """Compose the transducers into a cascade in dependency order."""
    return Cascade(TRANSDUCERS, counted=Symbol.ABUSE, end=Symbol.END)
