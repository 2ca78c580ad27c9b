"""Synthetic word problems and a reference template matcher that checks all text windows against all item windows."""

import math
import random
import re
from collections import defaultdict

from riskweave.llm.decontamination import (
    NAME,
    NUMBER,
    NUMBER_WORDS,
    SENTENCE_OPENERS,
    UNIT,
    UNIT_FORMS,
    UNIT_NAMES,
)

PEOPLE = "Tom Ann Zoë Omar Li Priya Kofi Marta".split()
VERBS = "buys sells paints carries finds loses counts packs bakes plants repairs borrows stacks weighs".split()
THINGS = "apples chairs stamps bricks lamps tickets ropes jars kites shells books tiles eggs coins".split()
PLACES = "market harbour garden library station bakery attic meadow workshop cellar museum bridge".split()
UNITS = {*UNIT_NAMES, *(f"{unit}s" for unit in UNIT_NAMES), *UNIT_FORMS}

CLAUSES = (
    "{person} {verb} # {thing} at the {place}.",
    "In the {place} {person} {verb} # {thing} and {other} {again} #.",
    "{person} {verb} {thing} for # @ and {again} them for # @.",
    "Then {other} {verb} # of the {thing} near a {place}.",
)
ENDINGS = (
    "How many {thing} does {person} have?",
    "Who {verb} more {thing}, {person} or {other}?",
)


def make_question_template(seed):
    """Generate a question template with placeholders: {0} and {1} for people, # for numbers and @ for a unit."""
    rng = random.Random(seed)

    def render_clause(clause):
        (person, other), (verb, second_verb) = rng.sample(
            ["{0}", "{1}"], 2
        ), rng.sample(VERBS, 2)
        thing = rng.choice(THINGS)
        place = rng.choice(PLACES)
        return clause.format(
            person=person,
            other=other,
            verb=verb,
            again=second_verb,
            thing=thing,
            place=place,
        )

    return " ".join(
        map(
            render_clause,
            [*rng.sample(CLAUSES, rng.randint(2, 3)), rng.choice(ENDINGS)],
        )
    )


def fill_template(template, rng):
    """Fill a question template with random values. Numbers come from a small pool so that they often repeat."""
    unit = rng.choice(["hour", "minute", "day"])
    numbers = ["1", "2", "3", "5", "twelve", "2.5", "1,200"]
    text = re.sub(
        "#", lambda _: rng.choice(numbers), template.format(*rng.sample(PEOPLE, 2))
    )
    return text.replace(" 1 @", f" 1 {unit}").replace("@", f"{unit}s")


def template_of(text):
    def to_template_token(token):
        if token.lower() in UNITS:
            return UNIT
        if token[0].isdigit() or token.lower() in NUMBER_WORDS:
            return NUMBER
        is_mixed_case = token not in (token.lower(), token.upper())
        return (
            NAME
            if is_mixed_case and token.lower() not in SENTENCE_OPENERS
            else token.lower()
        )

    tokens = re.findall(r"[^\W\d_]+|\d+(?:[.,]\d+)*", text)
    return tuple(token.lower() for token in tokens), tuple(
        map(to_template_token, tokens)
    )


def find_best_matches(items, texts):
    """Map each matching text to its best match: (item index, matched token count, changed slot count).

    Items shorter than one window never match.
    """
    families, window_index = {}, defaultdict(set)
    for item_id, (words, template) in enumerate(map(template_of, items)):
        slot_ids = tuple(
            words.index(word) if template[pos] in (NAME, UNIT) else pos
            for pos, word in enumerate(words)
        )
        family = families.setdefault(
            (template, slot_ids), (item_id, words, template, slot_ids)
        )
        template_with_names = tuple(
            word if token == NAME else token
            for word, token in zip(words, template, strict=True)
        )
        for pos in range(len(words) - 7):
            for variant in (words, template, template_with_names):
                window_index[variant[pos : pos + 8]].add((family, pos))

    best_matches = {}
    for text in texts:
        text_words, text_template = template_of(text)
        alignments = defaultdict(lambda: defaultdict(list))
        for start in range(len(text_words) - 7):
            for window in {
                text_words[start : start + 8],
                text_template[start : start + 8],
            }:
                for family, pos in window_index.get(window, ()):
                    alignments[family][start - pos].append(dict(enumerate(window, pos)))
        matches = filter(
            None,
            (
                _score_match(family, by_offset, text_words)
                for family, by_offset in alignments.items()
            ),
        )
        if match := min(matches, key=lambda match: (-match[1], match[0]), default=None):
            best_matches[text] = match
    return best_matches


def _score_match(family, alignments, text_words):
    item_id, words, template, slot_ids = family
    matched, changed_slots = set(), set()
    for offset, windows in alignments.items():
        covered = {pos for window in windows for pos in window}
        literal_positions = {
            pos
            for window in windows
            for pos, token in window.items()
            if token[0] != "<"
        }
        name_bindings = {
            (slot_ids[pos], text_words[pos + offset])
            for pos in covered
            if template[pos] == NAME
        }
        unit_bindings = {
            (slot_ids[pos], text_words[pos + offset].rstrip("s"))
            for pos in covered
            if template[pos] == UNIT
        }
        is_consistent = len(dict(name_bindings | unit_bindings)) == len(
            name_bindings | unit_bindings
        )
        names_distinct = len({name for _, name in name_bindings}) == len(name_bindings)
        if (
            is_consistent
            and names_distinct
            and sum(template[pos] not in (NUMBER, UNIT) for pos in literal_positions)
            >= 4
        ):
            matched |= covered
            changed_slots |= {
                slot_ids[pos]
                for pos in covered
                if text_words[pos + offset] != words[pos]
            }
        else:
            matched.update(
                *(
                    window
                    for window in windows
                    if all(token[0] != "<" for token in window.values())
                )
            )
    return (
        (item_id, len(matched), len(changed_slots))
        if len(matched) >= min(13, math.ceil(0.8 * len(words)))
        else None
    )
