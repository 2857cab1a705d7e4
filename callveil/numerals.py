"""Per-language finite-state grammars for spoken numbers below one million.

Word lists are space-separated and ordered by value; `|` separates alternative spellings of a value. In a pattern, `~`
marks an ambiguous boundary where one number could end and the next begin: "twenty one" is either 21, or 20 and then 1.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from callveil.functions.numbers import ONES, TAIL, TEENS, TENS

# Speech recognizers often drop accents, so words are compared without them.
ACCENTED, UNACCENTED = "áéíóúöü", "aeiouou"

# Hesitation sounds as transcribed by speech recognizers.
FILLER_WORDS = "uh|um|mm|er|eh|em|euh|äh|ähm"

_STRIP_ACCENTS_TABLE = str.maketrans(ACCENTED, UNACCENTED)


@dataclass(frozen=True)
class Numerals:
    """The number words of one language.

    Attributes:
        ones: The words for 0 to 9.
        teens: The words for consecutive values starting at 10.
        tens: The words for 20 to 90.
        pairs: The pattern for compound numbers up to 99, with `{units}`, `{teens}` and `{tens}` placeholders.
        hundred: The word that multiplies by 100.
        thousand: The word that multiplies by 1,000.
        repeats: The words that repeat the next digit two and three times, respectively.
        hundreds: The words for 200 to 900, if the language has dedicated words for them.
        link: The pattern that joins a hundred or a thousand to the rest of the number.
        stems: The values of word forms that occur only inside `pairs`.
    """

    ones: str
    teens: str
    tens: str
    pairs: str
    hundred: str
    thousand: str
    repeats: str
    hundreds: str = ""
    link: str = "~"
    stems: Mapping[str, int] = field(default_factory=dict)

    @property
    def values(self) -> dict[str, int]:
        """A mapping from each unaccented word to its value, longest words first."""
        word_lists = (
            (self.ones, 0, 1),
            (self.teens, 10, 1),
            (self.tens, 20, 10),
            (self.hundreds, 200, 100),
        )
        values = dict(self.stems)
        for words, start, step in (
            *word_lists,
            (self.hundred, 100, 0),
            (self.thousand, 1000, 0),
        ):
            for index, spellings in enumerate(
                words.translate(_STRIP_ACCENTS_TABLE).split()
            ):
                values |= dict.fromkeys(spellings.split("|"), start + index * step)
        return dict(sorted(values.items(), key=lambda entry: -len(entry[0])))

    def pattern(self, greedy: bool) -> str:
        """Build a whole-word regex that matches one number, spelled out or in digits, in lowercase unaccented text.

        If `greedy` is true, a match continues across a space at an ambiguous boundary; otherwise it ends there.
        """
        zero, *units = self.ones.split()
        units = _regex_alternation(units)
        teens = _regex_alternation(self.teens.split())
        tens = _regex_alternation(self.tens.split())
        below_100 = _regex_alternation(
            [self.pairs.format(units=units, teens=teens, tens=tens), tens, teens, units]
        )
        hundred = f"(?:{self.hundred})s?"
        remainder = f"(?:{self.link}{below_100})?"
        if self.hundreds:
            hundreds = _regex_alternation([*self.hundreds.split(), self.hundred])
            compound_hundreds = []
        else:
            hundreds = f"(?:{units}[ -]?)?{hundred}"
            compound_hundreds = [f"{below_100}~{hundred}{remainder}"]
        below_1000 = _regex_alternation([hundreds + remainder, below_100])
        thousands = (
            f"(?:{below_1000}[ -]?)?(?:{self.thousand})(?:{self.link}{below_1000})?"
        )
        repeated_digit = f"{_regex_alternation(self.repeats.split())}[ -]?{_regex_alternation([zero, units])}"
        number = _regex_alternation(
            ["[0-9]+", repeated_digit, thousands, *compound_hundreds, below_1000, zero]
        )
        # Most words are not numbers, so reject them with one lookahead instead of trying every branch.
        first_token = _regex_alternation(["[0-9]", *self.repeats.split(), *self.values])
        whole_word_pattern = (
            rf"(?<![^ ])(?={first_token}){number}(?=[{TAIL}]*+(?: |\z))"
        )
        return whole_word_pattern.replace("~", "[ -]?" if greedy else "-?").translate(
            _STRIP_ACCENTS_TABLE
        )


def _regex_alternation(alternatives: Iterable[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


ENGLISH = Numerals(
    ones="oh|" + " ".join(ONES),
    teens=" ".join(TEENS),
    tens=" ".join(TENS),
    pairs="{tens}~{units}",
    hundred="hundred",
    thousand="thousand",
    repeats="double triple",
    link="(?: and |~)",
)

SPANISH = Numerals(
    ones="cero uno dos tres cuatro cinco seis siete ocho nueve",
    teens="diez once doce trece catorce quince dieciséis diecisiete dieciocho diecinueve",
    tens="veinte treinta cuarenta cincuenta sesenta setenta ochenta noventa",
    pairs="(?:veinti|{tens} y )(?:{units}|un)|un(?= mil)",
    hundred="ciento|cien",
    hundreds="doscientos trescientos cuatrocientos quinientos seiscientos setecientos ochocientos novecientos",
    thousand="mil",
    repeats="doble triple",
    stems={"un": 1, "veinti": 20},
)

FRENCH = Numerals(
    ones="zéro un deux trois quatre cinq six sept huit neuf",
    teens="dix onze douze treize quatorze quinze seize",
    tens="vingt trente quarante cinquante soixante septante huitante|octante nonante",
    pairs=(
        "(?:(?:soixante|quatre~vingt)~)?dix~(?:sept|huit|neuf)"
        "|(?:soixante(?:[ -]et[ -]|~)|quatre~vingt~){teens}"
        "|{tens}(?:[ -]et[ -]un|~{units})"
        "|quatre~vingt(?:~{units}|s)?"
    ),
    hundred="cent",
    thousand="mille",
    repeats="double triple",
    stems={"quatrevingt": 80},
)

GERMAN = Numerals(
    ones="null eins|ein zwei|zwo drei vier fünf sechs sieben acht neun",
    teens="zehn elf zwölf dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn",
    tens="zwanzig dreißig|dreissig vierzig fünfzig sechzig siebzig achtzig neunzig",
    pairs="{units}(?:und| und ){tens}",
    hundred="hundert",
    thousand="tausend",
    repeats="doppel|zweimal dreimal",
    link="(?:und| und |~)",
)
