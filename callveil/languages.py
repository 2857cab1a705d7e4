"""PII detection rules for several languages, built from each language's cue phrases.

Value formats are the same in every language, so a language only needs a few word lists. Entries are regular
expressions without capturing groups, separated by `|`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from callveil.numerals import ENGLISH, FRENCH, GERMAN, FILLER_WORDS, SPANISH, Numerals
from callveil.rules import Rule

CAPITALIZED = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"

_NAME = rf"{CAPITALIZED}(?: {CAPITALIZED}){{0,2}}"
_EXPIRY = "(?:0[1-9]|1[0-2])/(?:[0-9]{4}|[0-9]{2})"

# Minimum and maximum digit counts per entity type.
_CODE_LENGTHS = {
    "BANK_ACCOUNT_NUMBER": (8, 17),
    "BANK_ROUTING": (9, 9),
    "CREDIT_DEBIT_CVV": (3, 4),
    "PIN": (4, 6),
}

# Language-independent rules for values identifiable by format alone.
SHAPE_RULES = (
    Rule("CREDIT_DEBIT_NUMBER", r"()(\b[0-9]{4}(?:[ -]?[0-9]{4}){3})\b"),
    Rule("EMAIL", r"()([\p{L}\p{N}._%+-]+@[\p{L}\p{N}.-]+\.\p{L}{2,})"),
    Rule(
        "PHONE",
        r"()((?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) |\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})\b",
    ),
    Rule("SSN", r"()(\b[0-9]{3}[ -][0-9]{2}[ -][0-9]{4})\b"),
)


@dataclass(frozen=True)
class Language:
    """The vocabulary used to detect PII in one language.

    Attributes:
        markers: Frequent words used to identify the language of a call.
        links: Linking words allowed between a cue and its value.
        digits: Spelled-out digits.
        streets: Street types, which precede or follow the street name.
        cues: Cue phrases that precede a value, by entity type.
        closing_cues: Cue phrases that follow a value, by entity type.
        addresses: Additional address patterns with `{street}`, `{name}` and `{number}` placeholders.
        capitalizes_nouns: Whether all nouns are capitalized, so that capitalization does not indicate a name.
        numerals: Number words beyond single digits, if these should be parsed.
    """

    markers: str
    links: str
    digits: str
    streets: str
    cues: Mapping[str, str]
    closing_cues: Mapping[str, str] = field(default_factory=dict)
    addresses: tuple[str, ...] = ()
    capitalizes_nouns: bool = False
    numerals: Numerals | None = None

    def rules(self) -> tuple[Rule, ...]:
        """Build one rule per entity type and cue position, plus one for street addresses."""
        street = f"(?iu:{self.streets})"
        number = "[0-9]{1,5}"
        named_street = (
            rf"(?:{_NAME} {street}|{street}(?: \p{{Ll}}{{2,3}}){{0,2}} {_NAME})"
        )
        value_patterns = {
            "ADDRESS": f"{number},? {_NAME}|{_NAME},? {number}",
            "CREDIT_DEBIT_EXPIRY": _EXPIRY,
            "NAME": _NAME,
            "PHONE": self._code(7, 11),
            **{
                entity_type: self._code(*lengths)
                for entity_type, lengths in _CODE_LENGTHS.items()
            },
        }
        links = f"(?: +(?:{self.links}|{FILLER_WORDS})){{0,2}}"
        leading_cue_rules = (
            Rule(
                entity_type,
                rf"(\b(?iu:(?:{cue}){links}):? +)({value_patterns[entity_type]})",
            )
            for entity_type, cue in self.cues.items()
        )
        closing_cue_rules = (
            Rule(entity_type, f"(^| )({value_patterns[entity_type]}) +(?iu:{cue})")
            for entity_type, cue in self.closing_cues.items()
        )
        locale_patterns = (
            template.format(street=street, name=_NAME, number=rf"\b{number}\b")
            for template in self.addresses
        )
        address_pattern = "|".join(
            [
                *locale_patterns,
                rf"\b{number},? {named_street}",
                rf"\b{street} {_NAME},? {number}\b",
            ]
        )
        return (
            *leading_cue_rules,
            *closing_cue_rules,
            Rule("ADDRESS", f"()({address_pattern})"),
        )

    def _code(self, min_digits: int, max_digits: int) -> str:
        digit = f"(?iu:{self.digits})"
        return rf"(?:[0-9]{{{min_digits},{max_digits}}}|{digit}(?:,? +{digit}){{{min_digits - 1},{max_digits - 1}}})\b"


LANGUAGES = {
    "en": Language(
        markers="the|is|my|and|please|hello|thanks",
        links="is|was|on|number",
        digits="zero|one|two|three|four|five|six|seven|eight|nine",
        streets="street|avenue|road|lane|drive|boulevard|court|square",
        cues={
            "ADDRESS": "live at|live on|address|moved to",
            "BANK_ACCOUNT_NUMBER": "account",
            "BANK_ROUTING": "routing|sort code",
            "CREDIT_DEBIT_CVV": "cvv|cvc|security code|on the back(?: it says)?",
            "CREDIT_DEBIT_EXPIRY": "expires|expiry(?: date)?|expiration date|valid until|valid through",
            "NAME": r"name is|name's|speaking with|mr\.?|mrs\.?|ms\.?",
            "PIN": "pin|passcode",
        },
        numerals=ENGLISH,
    ),
    "es": Language(
        markers="el|es|mi|por|muy|hola|gracias|llamo|tengo|vivo",
        links="es|el|en|número",
        digits="cero|uno|dos|tres|cuatro|cinco|seis|siete|ocho|nueve",
        streets="calle|avenida|paseo|plaza|camino",
        cues={
            "ADDRESS": "vivo en|dirección|domicilio",
            "BANK_ACCOUNT_NUMBER": "cuenta",
            "BANK_ROUTING": "ruta(?: bancaria)?|código del banco",
            "CREDIT_DEBIT_CVV": "cvv|código de seguridad|(?:detrás|al dorso)(?: dice| pone)?",
            "CREDIT_DEBIT_EXPIRY": "vence|caduca|vencimiento|válida hasta",
            "NAME": "me llamo|mi nombre es|soy|señora?|pregunte por",
            "PHONE": "teléfono|celular|móvil|llámeme al",
            "PIN": "pin|nip|clave|(?:número|código) secreto|marqué|tecleé",
        },
        closing_cues={"NAME": "al habla"},
        addresses=(
            r"\b{street}(?: del?(?: las?| los)?)? {name},?(?: número)? {number}(?:,? (?:colonia|barrio) {name})?",
        ),
        numerals=SPANISH,
    ),
    "fr": Language(
        markers="est|je|mon|vous|les|bonjour|merci|appelle|habite",
        links="est|le|en|au|numéro",
        digits="zéro|un|deux|trois|quatre|cinq|six|sept|huit|neuf",
        streets="rue|avenue|boulevard|chemin|place",
        cues={
            "ADDRESS": "habite|adresse",
            "BANK_ACCOUNT_NUMBER": "compte",
            "BANK_ROUTING": "acheminement|transit|code banque",
            "CREDIT_DEBIT_CVV": "cvv|cryptogramme|code de sécurité|au dos(?: je lis| il y a)?",
            "CREDIT_DEBIT_EXPIRY": "expire|expiration|valable jusqu['’]en",
            "NAME": "m['’]appelle|mon nom est|monsieur|madame|demandez",
            "PHONE": "téléphone|portable|r?appelez-moi",
            "PIN": "nip|pin|code secret|j['’]ai (?:tapé|saisi)",
        },
        closing_cues={"NAME": "à l['’]appareil"},
        addresses=(
            "{number} (?:bis|ter),? {street}(?: du| des| de(?: la)?)? {name}",
            r"\b{street}(?: du| des| de(?: la)?)? {name},? (?:appartement|numéro) {number}",
        ),
        numerals=FRENCH,
    ),
    "de": Language(
        markers="ist|ich|mein|meine|und|bitte|danke|guten",
        links="ist|lautet|in|der|am",
        digits="null|eins|zwei|zwo|drei|vier|fünf|sechs|sieben|acht|neun",
        streets="straße|strasse|weg|gasse|platz|allee",
        cues={
            "ADDRESS": "wohne|adresse|anschrift",
            "BANK_ACCOUNT_NUMBER": "konto|kontonummer",
            "BANK_ROUTING": "bankleitzahl|bankcode",
            "CREDIT_DEBIT_CVV": "cvv|prüfnummer|prüfziffer|sicherheitscode|(?:hinten|rückseite) steht",
            "CREDIT_DEBIT_EXPIRY": "gültig bis|ablaufdatum|läuft",
            "NAME": "mein name ist|ich heiße|ich heisse|herrn?|frau|fragen sie nach",
            "PHONE": "telefonnummer|rufnummer|meine nummer",
            "PIN": "pin|geheimzahl",
        },
        closing_cues={"NAME": "am apparat", "PIN": "eingetippt|eingegeben"},
        addresses=("{name}[ -]?{street} {number}(?: in {name})?",),
        capitalizes_nouns=True,
        numerals=GERMAN,
    ),
}


def builtin_rules(*language_codes: str) -> tuple[Rule, ...]:
    """Return rules for all entity types in the given `LANGUAGES`, for deployments without a custom rule table."""
    return (
        *SHAPE_RULES,
        *(rule for code in language_codes for rule in LANGUAGES[code].rules()),
    )
