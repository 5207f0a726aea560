"""Template extraction: typed placeholders mask the tokens that vary between re-parameterised questions."""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np

from ringbook.llm.arrays import SpanHasher, hash_columns, lengths_to_offsets
from ringbook.llm.texts import (
    DIGIT,
    LOWER,
    MARK,
    UPPER,
    Characters,
    lookup_hashes,
    hash_words,
)


class SlotType(IntEnum):
    """Placeholder types."""

    LITERAL = 0
    NUMBER = 1
    UNIT = 2
    PRONOUN = 3
    NAME = 4


# Each view masks the slot types up to and including its own. Names are detected only by capitalisation, so the second
# view matches copies with different casing, and the first matches items that consist mostly of numbers.
VIEWS = (SlotType.LITERAL, SlotType.PRONOUN, SlotType.NAME)

# English words by slot type. Units are only recognised after a number; literal words are never treated as names.
_SLOT_WORDS = {
    SlotType.NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
        sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
        million billion dozen""",
    SlotType.UNIT: """mm cm m km meter meters metre metres kilometers kilometres inch inches foot feet ft yards mile miles
        mph mg g kg gram grams kilograms tons lb lbs pound pounds oz ounces ml l liters litres cups gallons seconds min
        minute minutes hour hours day days week weeks month months year years cents dollar dollars euro euros yen
        percent degrees st nd rd th""",
    SlotType.PRONOUN: "he she they him her them his hers their",
    SlotType.LITERAL: """a an the this that there it we you if in on at for of to and but then after each every how what
        when where which who why is are do does find""",
}


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray]:
    """Return the lexicon's word hashes and slot types, with a trailing ``NAME`` as the default for unknown words."""
    slot_by_word = {
        word: slot for slot, words in _SLOT_WORDS.items() for word in words.split()
    }
    return hash_words(slot_by_word), np.array(
        [*slot_by_word.values(), SlotType.NAME], np.int8
    )


@dataclass(frozen=True)
class Template:
    """One view of a batch of texts: each token's slot type and value, and each text's token ``offsets``."""

    view: SlotType
    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @cached_property
    def _hasher(self) -> SpanHasher:
        return SpanHasher(
            np.where(
                self.slots > 0,
                hash_columns(np.arange(len(SlotType)))[self.slots],
                self.values,
            )
        )

    def keys(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` tokens, including those that cross into the next text."""
        return self._hasher.windows(length) + hash_columns(self.view, length)


def extract_templates(texts: list[str]) -> list[Template]:
    """Return one template per view. Tokens are numbers and runs of letters; case and other characters are ignored."""
    characters = Characters(texts)
    kinds = characters.kinds
    folded = characters.folded
    is_digit = kinds == DIGIT
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    is_digit[between_digits[np.isin(folded[between_digits], [ord("."), ord(",")])]] = (
        True
    )
    char_classes = (kinds >= MARK).view(np.int8) - is_digit.view(np.int8)
    boundaries = np.flatnonzero(char_classes != np.roll(char_classes, 1))
    is_token = char_classes[boundaries[:-1]] != 0
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]

    token_hashes, (lexicon_hashes, lexicon_slots) = (
        characters.hasher.spans(starts, ends),
        _build_lexicon(),
    )
    slots = lexicon_slots[lookup_hashes(token_hashes, lexicon_hashes)]
    slots *= (slots != SlotType.NAME) | (kinds[starts] == UPPER) & (
        kinds[ends - 1] == LOWER
    )
    slots[is_digit[starts]] = SlotType.NUMBER
    is_adjacent = (starts - np.roll(ends, 1) <= 1) & (folded[starts - 1] != ord("\n"))
    is_adjacent[:1] = False
    slots *= (slots != SlotType.UNIT) | is_adjacent & (
        np.roll(slots, 1) == SlotType.NUMBER
    )
    is_continuation = (
        is_adjacent
        & (slots == np.roll(slots, 1))
        & ((slots == SlotType.NUMBER) | (slots == SlotType.NAME))
    )
    values = hash_columns(token_hashes)
    offsets = np.searchsorted(starts, characters.offsets)

    def build_template(view: SlotType) -> Template:
        """Build one view, collapsing each masked multi-word name or number into its first token."""
        is_slot = slots <= view
        keep_mask = ~(is_continuation & is_slot)
        return Template(
            view,
            (slots * is_slot)[keep_mask],
            values[keep_mask],
            lengths_to_offsets(keep_mask)[offsets],
        )

    return [build_template(view) for view in VIEWS]
