"""A weighted grammar for detecting abusive clauses, composed of five transducers over word roles.

The first two detect insults and threats. The other three weight each match by its context: whether it
targets a person, is negated, or is reported speech.
"""

from collections.abc import Iterator, Sequence
from enum import IntEnum, auto
from functools import cache, reduce

from txrisk.llm.transducers import Arc, Transducer


class Role(IntEnum):
    OTHER = 0
    SLUR = auto()
    VIOLENCE = auto()
    INTENT = auto()
    PERSON = auto()
    NEGATION = auto()
    SAYING = auto()
    INTENSIFIER = auto()
    FILLER = auto()
    QUOTE = auto()
    PAUSE = auto()
    STOP = auto()
    # Output labels, emitted by the grammar at the end of a match.
    INSULT = auto()
    THREAT = auto()


# English words and punctuation by role. Labelled texts add insults in any language and override these entries.
WORDS_BY_ROLE = {
    Role.SLUR: (
        "asshole bastard bitch cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile jerk loser losers "
        "moron moronic morons pathetic scum scumbag stupid vermin worthless"
    ).split(),
    Role.VIOLENCE: "behead choke hurt kill lynch murder punch shoot stab strangle torture".split(),
    Role.INTENT: "going gonna i'll must shall should wanna want we'll will".split(),
    Role.PERSON: "he he's her him she she's them they they're u ya you you're your yourself yourselves".split(),
    Role.NEGATION: "ain't aren't can't didn't don't hardly isn't never nor not wasn't weren't won't wouldn't".split(),
    Role.SAYING: "alleged called calling calls claimed posted reported said says shouted told wrote yelled".split(),
    Role.INTENSIFIER: "absolute bloody complete damn fucking really so such total totally utter very".split(),
    Role.FILLER: "a all am an are be both ever is of the to was were".split(),
    Role.QUOTE: list('"“”„«»'),
    Role.PAUSE: [",", ";", ":", "but", "however"],
    Role.STOP: list(".!?\n"),
}

_CLAUSE_END_ROLES = (Role.PAUSE, Role.STOP)
_MATCH_ROLES = (Role.INSULT, Role.THREAT)
_SKIPPED_ROLES = (Role.FILLER, Role.INTENSIFIER)


def _insult_transition(stressed: bool, role: Role) -> Arc[Role]:
    """Emit an insult for a slur, at full weight if it follows an intensifier or another slur."""
    if role == Role.SLUR:
        return True, Role.INSULT, 1.0 if stressed else 0.9
    return role == Role.INTENSIFIER or (stressed and role == Role.FILLER), role, 1.0


def _threat_transition(state: tuple[bool, bool], role: Role) -> Arc[Role]:
    """Emit a threat for a violent verb with a person as its object, weighted higher after an intent word."""
    has_intent, has_violence = state
    if role == Role.PERSON and has_violence:
        return (False, False), Role.THREAT, 0.98 if has_intent else 0.6
    if role in _SKIPPED_ROLES:
        return state, role, 1.0
    return (
        (has_intent, True) if role == Role.VIOLENCE else (role == Role.INTENT, False),
        role,
        1.0,
    )


def _target_transition(aimed: bool, role: Role) -> Arc[Role]:
    """Down-weight an insult if no person is mentioned earlier in its clause."""
    weight = 0.7 if role == Role.INSULT and not aimed else 1.0
    return (
        role not in _CLAUSE_END_ROLES and (aimed or role in (Role.PERSON, Role.THREAT)),
        role,
        weight,
    )


def _negation_transition(denied: bool, role: Role) -> Arc[Role]:
    """Down-weight a match that follows a negation with only parts of that match in between."""
    weight = 0.1 if denied and role in _MATCH_ROLES else 1.0
    extends_scope = role in (*_SKIPPED_ROLES, Role.INTENT, Role.VIOLENCE, Role.INSULT)
    return role == Role.NEGATION or (denied and extends_scope), role, weight


def _reported_speech_transition(state: tuple[bool, bool], role: Role) -> Arc[Role]:
    """Down-weight a match that is quoted or follows a reporting verb in the same sentence."""
    is_reported, in_quotes = state
    weight = 0.25 if role in _MATCH_ROLES and (is_reported or in_quotes) else 1.0
    if role == Role.STOP:
        return (False, False), role, weight
    return (
        (is_reported or role == Role.SAYING, in_quotes != (role == Role.QUOTE)),
        role,
        weight,
    )


@cache
def grammar() -> Transducer[Role]:
    rules = (
        (_insult_transition, False),
        (_threat_transition, (False, False)),
        (_target_transition, False),
        (_negation_transition, False),
        (_reported_speech_transition, (False, False)),
    )
    return reduce(
        Transducer.then,
        (
            Transducer.of(transition, initial_state, Role)
            for transition, initial_state in rules
        ),
    )


def clause_weights(roles: Sequence[int], strengths: Sequence[float]) -> Iterator[float]:
    """Yield the highest score (match weight times word strength) for each clause of a sentence that has a match."""
    max_score = 0.0
    for (output_role, weight), strength in zip(
        grammar().run([*roles, Role.STOP]), [*strengths, 1.0]
    ):
        if output_role in _MATCH_ROLES:
            max_score = max(max_score, weight * strength)
        elif output_role in _CLAUSE_END_ROLES and max_score:
            yield max_score
            max_score = 0.0
