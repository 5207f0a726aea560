"""Synthetic training examples for the PII model: fake entities and hard negatives embedded in words from the corpus.

The corpus is unlabelled, and its real PII must not leak into a model, so all entity values here are synthetic.
"""

import re
import string
from random import Random

from ringbook.llm.spans import Span

# Word lists shared by the example generator and the model's features.
WORD_LISTS = {
    "title": "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra".split(),
    "given": (
        "Ahmed Aisha Alice Amina Anna Carlos Carmen Daniel David Elizabeth Emily Emma Fatima Hans Ibrahim Ivan James "
        "Jane Jean Jennifer John Jose Juan Julia Klaus Laura Linda Luis Maria Marie Mary Michael Mohammed Olga Paul "
        "Peter Pierre Priya Richard Robert Sarah Sophie Susan Thomas William Yuki"
    ).split(),
    "street": "Street Road Avenue Lane Drive Boulevard Square Way St Rd Ave".split(),
    "month": "January February March April May June July August September October November December".split(),
    "name_cue": "name named surname signed dear regards sincerely".split(),
}

# Template syntax: # is a digit, ^ an uppercase letter and ~ a hex digit. <list> is a word from the named list, <word>
# a corpus word, <Word> a capitalized corpus word, <n> a small integer, and <a|b> one of the alternatives.
# <upper:list> and <lower:list> convert the sampled word to that case.
_DATE_TEMPLATES = [
    "<n>/<n>/19##",
    "##/##/####",
    "##.##.####",
    "####-##-##",
    "<n> <month> 19##",
    "<month> <n>, ####",
]
_TLD_TEMPLATE = "<com|org|net|edu|de|fr|es>"
_NAME_CUES = [
    "my name is ",
    "<Name|name|NAME>: ",
    "signed by ",
    "<Regards|Sincerely>, ",
]

# Each entry is (entity kind, context cues that may precede the entity, value templates).
_ENTITY_TEMPLATES = [
    (
        "person",
        [""],
        [
            "<given> <Word>",
            "<given> ^. <Word>",
            "<given> <given> <Word>",
            "<given> <Word>-<Word>",
        ],
    ),
    (
        "person",
        ["<title> ", "<title>. "],
        ["<Word>", "<Word> <Word>", "<given> <Word>"],
    ),
    (
        "person",
        ["my name is ", "Name: ", "signed by ", "Regards, "],
        ["<Word> <Word>", "<given> <Word>"],
    ),
    ("person", _NAME_CUES, ["<upper:given> <upper:word>", "<upper:word> <upper:word>"]),
    ("person", _NAME_CUES, ["<lower:given> <word>"]),
    ("person", [*_NAME_CUES, "Dear ", "named ", "Surname: "], ["<given>", "<Word>"]),
    ("person", ["", "", "<title>. "], ["<given>", "<upper:given> <upper:word>"]),
    (
        "address",
        ["", "lives at ", "Address: "],
        ["<n> <Word> <street>", "#### <Word> <street>"],
    ),
    (
        "address",
        ["", "at "],
        [
            "<n> <Word> <Word> <street>",
            "<n> <Word> <street>, <Word> #####",
            "<n> rue <Word>",
        ],
    ),
    (
        "birth_date",
        ["born on ", "born ", "date of birth: ", "DOB ", "DOB: "],
        _DATE_TEMPLATES,
    ),
    (
        "account",
        ["", "", "card "],
        ["#" * 16, "#" * 15, "#### #### #### ####", "####-####-####-####"],
    ),
    (
        "account",
        ["", "IBAN ", "account "],
        ["#" * 16, "^^" + "#" * 20, "^^## #### #### #### #### ##"],
    ),
    ("id_number", ["", "SSN ", "SSN: "], ["###-##-####"]),
    (
        "id_number",
        ["passport ", "passport number ", "passport: "],
        ["^########", "#########"],
    ),
    (
        "telephone",
        ["", "", "call "],
        ["+# (###) ###-####", "+## ## #### ####", "+### ### ### ####", "+###########"],
    ),
    (
        "telephone",
        ["", "call ", "Tel: "],
        ["(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"],
    ),
    (
        "telephone",
        ["phone ", "Phone: ", "Tel. ", "call me on "],
        ["0### ### ####", "0##########", "###-####"],
    ),
    (
        "mailbox",
        ["", "email "],
        [
            f"<word>@<word>.{_TLD_TEMPLATE}",
            f"<word>.<word|##>@<word><|#>.<word>.{_TLD_TEMPLATE}",
        ],
    ),
    (
        "mailbox",
        ["", "write to "],
        [
            f"<word> at <word> dot {_TLD_TEMPLATE}",
            f"<word>.<word> at <word> dot {_TLD_TEMPLATE}",
        ],
    ),
    (
        "mailbox",
        ["", "email "],
        [
            f"<word> [at] <word> [dot] {_TLD_TEMPLATE}",
            f"<word>(at)<word>(dot){_TLD_TEMPLATE}",
        ],
    ),
    (
        "host",
        ["", "from "],
        ["<n>.<n>.<n>.<n>", "<n>.<n>.<n>.<n>", "#~:~~:~~:~~:~~:~~"],
    ),
]

# Hard negatives: strings that resemble entities but are not PII.
_NEGATIVE_TEMPLATES = [
    *(
        "<n>",
        "####",
        "#####",
        "#######",
        "<n>.<n>",
        "<n>,###",
        "<n>,###,###",
        "$<n>.##",
        "<n>%",
        "##:##",
        "##:##:##",
    ),
    *(
        "<n>-<n>",
        "19##-20##",
        "(19##)",
        "<n> <n> <n> <n>",
        "<n>, <n>, <n>",
        "<n> + <n> = <n>",
        "<n> <word>",
    ),
    *(
        "<V|v>ersion #.#",
        "<V|v>ersion #",
        "#.<n>.<n>",
        "^^ ^^-^^ #.#",
        "^^^ ####",
        "<word>#",
        "<Word> <n>",
    ),
    *(
        "<Word> <Word>",
        "<Word> <Word>",
        "the <Word> <Word>",
        "the ^^^ <Word> <Word> <Word>",
        "<word>. <Word> <Word>",
    ),
    *(
        "<Word> <Word>, <Word> #.#",
        "<n> <Word> <Word>",
        "<Word> <street>",
        "@<word>",
        "a dot <word>",
        "at <word>",
    ),
    *('<word> = "' + "~" * 40 + '"', "~" * 32, "#.######", *_DATE_TEMPLATES),
    *(
        "<upper:word> <upper:word>",
        "<upper:word> <upper:word> <upper:word>",
        "<name_cue> <word>",
        "the name of <word>",
    ),
    *("the name is <word>", "signed by the <word>"),
]

KINDS = tuple(dict.fromkeys(kind for kind, _, _ in _ENTITY_TEMPLATES))

_ALPHABETS = {"#": string.digits, "^": string.ascii_uppercase, "~": "0123456789abcdef"}
_PLACEHOLDER = re.compile(r"[#^~]|<([^>]*)>")
_FALLBACK_WORDS = "The report of the meeting, which was held in a small room, is short. It names no one.".split()


class ExampleGenerator:
    """Generates examples deterministically from the given passages, excluding words that could be PII."""

    def __init__(self, passages: list[str]) -> None:
        self._random = Random(0)
        excluded_words = {word for words in WORD_LISTS.values() for word in words}
        words = [
            word for passage in passages for word in passage.split()
        ] + _FALLBACK_WORDS
        word_pattern = re.compile(r"([^\W\d_]{1,20})?[^\w@]{0,4}")
        matches = [
            match
            for match in map(word_pattern.fullmatch, words)
            if match and match[1] not in excluded_words
        ]
        self._context = [match[0] for match in matches]
        self._words = [
            match[1]
            for match in matches
            if len(match[1] or "") > 1 and match[1].islower()
        ]

    def example(self) -> tuple[str, list[Span]]:
        """Return a short text with either one entity and its span, or a hard negative and no spans."""
        choice = self._random.choice
        prefix = self._passage() + choice([" "] * 8 + [": ", "\n"])
        suffix = (
            choice(
                ["", "", "", ".", ",", choice(string.punctuation) * choice([1, 2, 3])]
            )
            + " "
            + self._passage()
        )
        if self._random.random() < 0.4:
            return prefix + self._fill(choice(_NEGATIVE_TEMPLATES)) + suffix, []
        kind, cues, templates = choice(_ENTITY_TEMPLATES)
        prefix = prefix + self._fill(choice(cues))
        entity = self._fill(choice(templates))
        return prefix + entity + suffix, [
            (len(prefix), len(prefix) + len(entity), kind)
        ]

    def _passage(self) -> str:
        start = self._random.randrange(len(self._context))
        return " ".join(self._context[start : start + self._random.randrange(5)])

    def _fill(self, template: str) -> str:
        return _PLACEHOLDER.sub(
            lambda match: self._draw(match[0] if match[1] is None else match[1]),
            template,
        )

    def _draw(self, name: str) -> str:
        choice = self._random.choice
        if "|" in name:
            return self._draw(choice(name.split("|")))
        if name.startswith(("upper:", "lower:")):
            case, _, source = name.partition(":")
            return (
                self._draw(source).upper()
                if case == "upper"
                else self._draw(source).lower()
            )
        if name in ("word", "Word"):
            return (
                choice(self._words)
                if name == "word"
                else choice(self._words).capitalize()
            )
        if name == "n":
            return str(self._random.randrange(choice([10, 100, 256])))
        return (
            choice(options)
            if (options := _ALPHABETS.get(name) or WORD_LISTS.get(name))
            else self._fill(name)
        )
