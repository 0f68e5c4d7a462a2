"""Normalise text to templates by replacing numbers, names and units with typed placeholders.

"Ada ran 5 km in 30 minutes" and "Bo ran 12 miles in 2 hours" both become
"<name> ran <number> <unit> in <number> <unit>". The replaced words are the template's slots.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.hashing import SpanHasher, Words, hash_strings

# A token is a number with its separators, a run of letters, or a unit symbol. Anything else is a
# delimiter, so "$1,200." yields two tokens.
_TOKEN_PATTERN = r"(\pN+(?:[.,]\pN+)*|[\pL\pM]+|[%°\p{Sc}])|."

# Scripts that are written without spaces are tokenized per character.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

_UNIT_SYMBOL_PATTERN = r"^[%°\p{Sc}]"
_PLACEHOLDERS = ["<number>", "<unit>", "<name>"]


@dataclass(frozen=True)
class SlotWords:
    """Lowercase, whitespace-separated word lists for classifying slots. The defaults are English.

    Every capitalised word counts as a name, except the ``openers`` that often start a sentence.
    """

    numbers: str = """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen"""
    units: str = """mm cm m km millimeters centimeters meter meters metre metres kilometer
        kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles mph kph
        mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonnes
        ml l liter liters litre litres cup cups pint pints gallon gallons acre acres
        second seconds minute minutes hour hours day days week weeks month months year years
        cent cents dollar dollars euro euros yen percent degree degrees celsius fahrenheit kelvin
        joules watts volts amperes newtons calories kb mb gb"""
    openers: str = """a an the this that these those each every all some any no both i you he she it
        we they his her its our their my your there who what which when where why how if then so and
        but or as at by for from in of on to with after before during since while because is are was
        were do does did has have had can could will would should let suppose assume given find
        compute calculate solve determine explain write choose question answer"""


@dataclass(frozen=True)
class Templates:
    """Hashes of the ``literal`` and ``canonical`` form of each token in a batch of texts."""

    tokens: Words
    literal: np.ndarray
    canonical: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, slot_words: SlotWords) -> "Templates":
        words = Words.of(texts)
        has_unspaced_script = pc.match_substring_regex(
            words.vocabulary, _UNSPACED_SCRIPT_PATTERN
        )
        needs_split = pc.or_(
            has_unspaced_script, pc.invert(pc.utf8_is_alpha(words.vocabulary))
        )
        spaced = pc.replace_substring_regex(
            words.vocabulary.filter(needs_split), _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        delimited = pc.replace_substring_regex(spaced, _TOKEN_PATTERN, r"\1 ")
        tokens = words.split_further(
            pc.replace_with_mask(words.vocabulary, needs_split, delimited)
        )
        lower = pc.utf8_lower(tokens.vocabulary)

        def is_in(word_list: str) -> pa.Array:
            return pc.is_in(lower, pa.array(word_list.split(), lower.type))

        slot_masks = [
            pc.or_(pc.match_substring_regex(lower, r"^\pN"), is_in(slot_words.numbers)),
            pc.or_(
                pc.match_substring_regex(lower, _UNIT_SYMBOL_PATTERN),
                is_in(slot_words.units),
            ),
            pc.and_not(pc.utf8_is_title(tokens.vocabulary), is_in(slot_words.openers)),
        ]
        literal = hash_strings(lower)
        canonical = np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in slot_masks],
            hash_strings(pa.array(_PLACEHOLDERS)),
            literal,
        )
        return cls(tokens, literal[tokens.codes], canonical[tokens.codes])

    def digests(self, starts: np.ndarray, width: int, verbatim: bool) -> np.ndarray:
        """Hash token windows in their literal form if ``verbatim``, otherwise in canonical form."""
        return self._hashers[verbatim](starts, starts + width)

    @cached_property
    def _hashers(self) -> dict[bool, SpanHasher]:
        return {True: SpanHasher(self.literal), False: SpanHasher(self.canonical)}

    @cached_property
    def is_slot(self) -> np.ndarray:
        return self.literal != self.canonical

    @cached_property
    def back_references(self) -> np.ndarray:
        """Token distance from each slot to the previous same-valued slot in its text, or 0 if none.

        The slot values of two template instances map one-to-one if and only if these distances are
        equal (parameterised matching; Baker, 1993).
        """
        slots = np.flatnonzero(self.is_slot)
        slots = slots[np.argsort(self.literal[slots], kind="stable")]
        prev = slots[:-1]
        curr = slots[1:]
        text_ids = self.tokens.owners
        is_repeat = (self.literal[prev] == self.literal[curr]) & (
            text_ids[prev] == text_ids[curr]
        )
        distances = np.zeros(len(self.literal), np.int32)
        distances[curr[is_repeat]] = (curr - prev)[is_repeat]
        return distances
