"""PII kinds defined as Java regular expressions, and the names and alphabets used to generate surrogates."""

from dataclasses import dataclass

# Common given names by script and gender. Names that are also common words or place names are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Barbara Beatriz Brigitte Camille Catherine Claudia Deborah Elizabeth Emily Emma Fatima Françoise
        Gabriela Hannah Helga Ingrid Isabel Jennifer Jessica Julia Karen Katharina Laura Linda Lucía Margaret Maria
        María Mary Michelle Monika Nathalie Olivia Patricia Priya Rebecca Sabine Sarah Sophie Susan Sylvie Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Dieter Edward Fernando
        François George Giovanni Jacques James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Matthew Michael
        Miguel Mohammed Nicolas Paul Peter Philippe Pierre Rajesh Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# A shape is a format mask with one of these codes per character. Any other character in a shape is a literal.
ALPHABETS = {
    "D": "0123456789",
    "N": "123456789",
    "F": "01234",
    "X": "abcdef",
    "V": "aeiou",
    "C": "bcdfghjklmnprstvwz",
    "Y": "аеиоуя",
    "Z": "бвгдзклмнпрстфхчш",
    "E": "αεηιου",
    "G": "βγδζκλμνπρστφχ",
}
# Regex replacements that convert a lowercase value to its shape. Letters of other scripts map to Latin consonants.
SHAPE_RULES = (
    (r"\d", "D"),
    ("[aeiouà-æè-ïò-öø-ü]", "V"),
    ("[аеёиоуыэюя]", "Y"),
    (r"\p{IsCyrillic}", "Z"),
    ("[αάεέηήιίοόυύωώ]", "E"),
    (r"\p{IsGreek}", "G"),
    (r"[\p{L}&&[^A-Z]]", "C"),
)


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, detected by matching `pattern` between the lookarounds `before` and `after`.

    `head` and `tail` match a non-identifying prefix and suffix, which are preserved in the surrogate.
    """

    name: str
    pattern: str
    before: str = ""
    after: str = ""
    head: str = ""
    tail: str = ""
    shape_rules: tuple[tuple[str, str], ...] = SHAPE_RULES


def _regex_alternation(*patterns: str) -> str:
    return f"(?:{'|'.join(patterns)})"


# Caseless scripts may not separate words with spaces, so only cased letters and digits count as word characters.
WORD_START = r"(?<![\p{LC}\d])"
WORD_END = r"(?![\p{LC}\d])"

_GIVEN_NAME = _regex_alternation(
    *(name for names in GIVEN_NAMES.values() for name in names)
)
_TITLE = (
    _regex_alternation(
        "Mr",
        "Mrs",
        "Ms",
        "Miss",
        "Dr",
        "Prof",
        "Herr",
        "Frau",
        "Mme",
        "Mlle",
        "Sr",
        "Sra",
        "Srta",
    )
    + r"\.?"
)
_SURNAME = r"(?:Ma?c|O['’])?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
# Suffixes that indicate gender in Russian and Greek surnames.
_GENDERED_ENDING = _regex_alternation(
    "(?:ов|ев|ёв|ин)а?", "ск(?:ий|ая)", "[οόηήαά]ς", "ο[υύ]", "[ηήαά]"
)
_SECRET_NAME = (
    "(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key|secret[_-]?key)"
)
_KEY_PREFIX = _regex_alternation(
    "AKIA",
    "ASIA",
    "AIza",
    "gh[pousr]_",
    "xox[abprs]-",
    "[sr]k_(?:live|test)_",
    "sk-",
    "eyJ",
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"
_HEX_SHAPE = (
    ("^(?=[0-9a-f:]+$)", "#"),
    (r"\G(?:^#|(?!^))([\d:]*+)[a-f]", "$1X"),
    *SHAPE_RULES,
)
_OCTET_SHAPE = (
    (r"\b\d\b", "D"),
    (r"\b\d\d\b", "ND"),
    (r"\b([01])\d\d\b", "$1DD"),
    (r"\b2\d\d\b", "2FD"),
)

# Order matters: if two kinds match at the same position, the first one takes precedence.
KINDS = (
    PiiKind(
        "email",
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}\.){1,8}\p{LC}{2,24}",
        tail=r"\.\p{LC}+",
    ),
    PiiKind(
        "card",
        _regex_alternation(
            r"\d{15,16}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"
        ),
        before=r"(?<!\d\.)",
        shape_rules=((r"(?<!^)\d", "D"),),
    ),
    PiiKind("national_id", r"\d{3}-\d\d-\d{4}"),
    PiiKind(
        "ipv4",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}",
        before=r"(?<!\d\.)",
        after=r"(?!\.\d)",
        shape_rules=_OCTET_SHAPE,
    ),
    PiiKind(
        "hex_address",
        _regex_alternation(
            f"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}",
            f"(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}",
            f"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}",
        ),
        shape_rules=_HEX_SHAPE,
    ),
    PiiKind(
        "phone",
        _regex_alternation(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
            r"\+\d(?:[ .()-]{0,2}\d){7,14}",
        ),
        head=r"\+1|\+\d{1,3}(?!\d)|\+\d\d|1(?=\D)",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        head="[A-Z]{2}",
    ),
    PiiKind(
        "given_name",
        _GIVEN_NAME,
        before=r"(?=\p{Lu})",
        after=f"(?= {_SURNAME}{WORD_END})",
    ),
    PiiKind(
        "surname",
        _SURNAME,
        before=r"(?=\p{Lu}[\p{Ll}'’])"
        + _regex_alternation(
            rf"(?<=\p{{Ll}} )(?<={WORD_START}{_GIVEN_NAME} )",
            f"(?<={WORD_START}{_TITLE} )",
        ),
        tail=_GENDERED_ENDING,
    ),
    PiiKind(
        "secret",
        rf"{_KEY_PREFIX}(?=[\w-]{{16}})[\w-]++(?:\.[\w-]{{8,}}+){{0,2}}",
        head=_KEY_PREFIX,
    ),
    PiiKind(
        "secret",
        r"""[^\s"',;]{6,}+""",
        before=rf"""(?<=[:="'] ?)(?<={_SECRET_NAME}["']? ?[:=] ?["']?)(?:(?<=["'])|(?=\S{{0,64}}\d))""",
        shape_rules=_HEX_SHAPE,
    ),
)
