"""Regex patterns for detecting PII in text, and normalisation rules for matching entity mentions.

Names are detected using a list of given names and titles such as "Dr.", in the Latin, Cyrillic and
Greek scripts. A standalone surname is detected only if it also follows a given name or title
elsewhere in the same document.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from martwork.llm.expressions import let

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Chloé Claire Elizabeth Emily Emma Fatima Hannah
        Helga Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie
        Mary Monika Olivia Patricia Priya Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques James
        Javier John José Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Oliver Pablo
        Paul Peter Pierre Rahul Richard Robert Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Δημήτρης Ιωάννης Κώστας Νίκος Παναγιώτης".split(),
}
# Titles that precede a name, with or without a full stop.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Mme Señor Señora Sr Sra".split()
# Keywords that indicate a credential when followed by ":" or "=".
SECRET_LABELS = "token key secret password passwd".split()

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(TITLES)
_WORD_START = r"(?<![\p{LC}\d])"
_WORD_END = r"(?![\p{LC}\d])"

# Java regex for each entity kind. Order matters: the first matching pattern determines the kind.
ENTITY_PATTERNS = {
    "email": r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "ip_address": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\d){7,12}"
    ),
    "iban": r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d[A-Z\d]{3}){2,6}(?: ?\d{1,3})?",
    "given_name": _GIVEN,
    "surname": r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?",
    "secret": r"(?=[\w+/-]{0,255}\d)[A-Za-z\d][\w+/-]{11,}+",
}


def _combine_entity_patterns(*kinds: str) -> str:
    return f"(?:{'|'.join(ENTITY_PATTERNS[kind] for kind in kinds)})"


_AFTER_NAME_OR_TITLE = (
    rf"(?<={_WORD_START}(?=\p{{Lu}})"
    rf"(?:(?:{_GIVEN})(?: \p{{Lu}}\.|)|(?:{_TITLE})\.?(?: \p{{Lu}}\p{{Ll}}{{1,12}}|)) )"
)
_AFTER_LABEL = rf"(?<=(?i:{'|'.join(SECRET_LABELS)})[\"']? ?[:=] ?[\"']?|Bearer )"
# Each branch starts with a cheap lookahead, since all branches are tried at every word.
_MENTION = "|".join(
    [
        _combine_entity_patterns("email"),
        rf"(?=[\w+/-]{{12}})(?=[\w+/-]{{0,255}}?\d){_AFTER_LABEL}{_combine_entity_patterns('secret')}",
        rf"(?=\d)(?<!\d\.){_combine_entity_patterns('ip_address')}(?!\.\d)",
        rf"(?=[\d+(])(?<!\d\.){_combine_entity_patterns('card', 'national_id', 'phone')}",
        rf"(?=\p{{Lu}})(?:{_combine_entity_patterns('iban', 'given_name')}"
        rf"|{_AFTER_NAME_OR_TITLE}(?!(?:{_TITLE}){_WORD_END}){_combine_entity_patterns('surname')})",
    ]
)
_PATTERN = f"{_WORD_START}(?:{_MENTION}){_WORD_END}"

NUMERIC_KINDS = ("card", "national_id", "phone", "iban")
COUNTRY_PREFIX = r"^(?:\+\d{1,3}(?=[ .(-])|\+1|[A-Z]{2})"


def has_mentions(text: Column) -> Column:
    """Return whether the text contains PII. Null text returns false."""
    return coalesce(text, lit("")).rlike(_PATTERN)


def build_mention_pattern(text: Column) -> Column:
    """Build a regex matching all mentions in the text, including standalone uses of its surnames."""

    def with_surnames(surnames: Column) -> Column:
        surname_branch = concat(
            lit(r"|(?=\p{Lu})(?:"), array_join(surnames, "|"), lit(")")
        )
        extended_pattern = concat(
            lit(f"{_WORD_START}(?:{_MENTION}"), surname_branch, lit(f"){_WORD_END}")
        )
        return when(size(surnames) > 0, extended_pattern).otherwise(_PATTERN)

    mentions = array_distinct(regexp_extract_all(text, lit(_PATTERN), 0))
    return let(
        F.filter(mentions, lambda mention: classify_mention(mention) == "surname"),
        with_surnames,
    )


def classify_mention(mention: Column) -> Column:
    """Return the first entity kind in ``ENTITY_PATTERNS`` that matches the whole mention."""
    return coalesce(
        *(
            when(mention.rlike(f"^{_combine_entity_patterns(kind)}$"), kind)
            for kind in ENTITY_PATTERNS
        )
    )


def normalise_mention(mention: Column, kind: Column) -> Column:
    """Strip separators and country prefixes from numbers, and lowercase emails and surnames."""
    national_part = regexp_replace(mention, rf"{COUNTRY_PREFIX}|[^A-Z\d]", "")
    return (
        when(kind.isin(*NUMERIC_KINDS), national_part)
        .when(kind.isin("email", "surname"), lower(mention))
        .otherwise(mention)
    )
