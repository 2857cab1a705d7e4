"""Spell out numbers in standard English, Spanish, French or German, independently of the library's grammar."""

# Number words for 0 to 19 (0 to 29 in Spanish) and for the tens.
SMALL_NUMBER_WORDS = {
    "en": "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen",
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve diez once doce trece catorce quince dieciséis "
    "diecisiete dieciocho diecinueve veinte veintiuno veintidós veintitrés veinticuatro veinticinco veintiséis "
    "veintisiete veintiocho veintinueve",
    "fr": "zéro un deux trois quatre cinq six sept huit neuf dix onze douze treize quatorze quinze seize dix-sept "
    "dix-huit dix-neuf",
    "de": "null eins zwei drei vier fünf sechs sieben acht neun zehn elf zwölf dreizehn vierzehn fünfzehn sechzehn "
    "siebzehn achtzehn neunzehn",
}
TENS_WORDS = {
    "en": "twenty thirty forty fifty sixty seventy eighty ninety",
    "es": "veinte treinta cuarenta cincuenta sesenta setenta ochenta noventa",
    "fr": "vingt trente quarante cinquante soixante soixante quatre-vingt quatre-vingt",
    "de": "zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig",
}


def spell_cardinal(number: int, language: str) -> str:
    """Spell out a number below one million as a cardinal."""
    if number < 100:
        return _spell_below_100(number, language)
    scale = 1000 if number >= 1000 else 100
    multiplier, remainder = divmod(number, scale)
    prefix = _spell_multiple(multiplier, scale, language, is_last=not remainder)
    return (
        prefix
        + {"en": " and " if remainder < 100 else " ", "de": ""}.get(language, " ")
        + spell_cardinal(remainder, language)
        if remainder
        else prefix
    )


def spell_digit_pairs(digits: str, language: str) -> str:
    """Spell out digits in pairs grouped from the right, including every leading zero."""
    pairs = [digits[max(stop - 2, 0) : stop] for stop in range(len(digits), 0, -2)][
        ::-1
    ]
    return " ".join(
        spell_cardinal(int(part), language)
        for pair in pairs
        for part in (pair if pair[0] == "0" else [pair])
    )


def _spell_below_100(number: int, language: str) -> str:
    words = SMALL_NUMBER_WORDS[language].split()
    if number < len(words):
        return words[number]
    tens = TENS_WORDS[language].split()[number // 10 - 2]
    remainder = number % (20 if language == "fr" and number >= 60 else 10)
    if not remainder:
        return tens + "s" * (language == "fr" and number == 80)
    if language == "de":
        return f"{'ein' if remainder == 1 else words[remainder]}und{tens}"
    separator = {
        "en": "-",
        "es": " y ",
        "fr": " et " if number % 10 == 1 and number < 80 else "-",
    }[language]
    return tens + separator + words[remainder]


def _spell_multiple(multiplier: int, scale: int, language: str, is_last: bool) -> str:
    cardinal = spell_cardinal(multiplier, language)
    if language == "en":
        return f"{cardinal} {'hundred' if scale == 100 else 'thousand'}"
    if language == "de":
        return cardinal.replace("eins", "ein") + (
            "hundert" if scale == 100 else "tausend"
        )
    if scale == 1000:
        prefix = (
            ""
            if multiplier == 1
            else cardinal.replace("veintiuno", "veintiún").replace("uno", "un") + " "
        )
        return prefix + ("mil" if language == "es" else "mille")
    if language == "fr":
        return "cent" if multiplier == 1 else f"{cardinal} cent" + "s" * is_last
    irregular = {
        1: "cien" if is_last else "ciento",
        5: "quinientos",
        7: "setecientos",
        9: "novecientos",
    }
    return irregular.get(multiplier, f"{cardinal}cientos")
