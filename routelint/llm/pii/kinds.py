"""PII entity types, with their candidate patterns and labeling functions.

A labeling function is a SQL expression over a candidate's ``value`` and the lowercased text
``before`` it. It votes 1 for PII, -1 for non-PII, or 0 to abstain. Patterns match only from the
start of a run of their characters and never backtrack through one, so they take linear time and
constant stack space on any input.
"""

from __future__ import annotations

from dataclasses import dataclass

from routelint.llm.corpus import bind_expr

LABELERS = ("regex", "gazetteer", "context")

# Gazetteers.
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn com de edu es eu fr gov in info io it jp net nl org ru uk us"
)
ROLE_MAILBOXES = "abuse admin info no-reply noreply postmaster sales support webmaster"
NON_PERSONAL_IP_ADDRESSES = (
    "0.0.0.0 1.1.1.1 8.8.8.8 127.0.0.1 255.255.255.0 255.255.255.255"
)
CARD_IIN_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
CALLING_CODES = "1 7 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 91"
TOLL_FREE_AREA_CODES = "800 833 844 855 866 877 888"
EXAMPLE_SSNS = "078-05-1120 123-45-6789 219-09-9999"
API_KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-"
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way"
)
GIVEN_NAMES = (
    "Ahmed Alice Ana Andreas Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David "
    "Elizabeth Emily Emma Fatima Hans James Jane Jean Jennifer John Jose Joseph Juan Julia Klaus "
    "Laura Linda Luis Maria Marie Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya "
    "Richard Robert Sarah Sophie Susan Thomas Wei William"
)

# Context words indicating that the number that follows is a false positive.
NON_PII_CONTEXT_WORDS = (
    "build invoice isbn order part release section serial tracking version"
)

_DIGITS = "regexp_replace(value, '[^0-9]+', '')"


@dataclass(frozen=True)
class EntityType:
    """The candidate pattern and labeling functions for one type of PII.

    ``needs`` is a cheap prefilter pattern that a text must match to have any candidates. A
    candidate that satisfies ``is_base`` is treated as PII regardless of the votes.
    """

    name: str
    pattern: str
    needs: str
    regex: str
    gazetteer: str
    context: str
    is_base: str = "false"


def _vote_sql(yes: str = "false", no: str = "false") -> str:
    return f"CASE WHEN {no} THEN -1 WHEN {yes} THEN 1 ELSE 0 END"


def _binary_vote_sql(condition: str) -> str:
    return f"if({condition}, 1, -1)"


def _in_gazetteer(sql: str, gazetteer: str) -> str:
    return f"{sql} IN ({', '.join(map(repr, gazetteer.split()))})"


def _starts_with(sql: str, gazetteer: str) -> str:
    return f"{sql} RLIKE '^({'|'.join(gazetteer.split())})'"


def _context_vote_sql(
    positive_cues: str, negative_cues: str = NON_PII_CONTEXT_WORDS
) -> str:
    def preceded_by(words: str) -> str:
        return f"before RLIKE '(?<![a-z])({'|'.join(words.split())})(?![a-z])'"

    return _vote_sql(preceded_by(positive_cues), preceded_by(negative_cues))


def _base_entity_type(
    name: str, pattern: str, needs: str, is_valid: str, **votes: str
) -> EntityType:
    return EntityType(
        name,
        pattern,
        needs,
        regex=_binary_vote_sql(is_valid),
        is_base=is_valid,
        **votes,
    )


def _passes_luhn(digits: str) -> str:
    checksum_term = bind_expr(
        "digit",
        f"int(substr({digits}, -place, 1))",
        "if(place % 2 = 1, digit, digit * 2 % 10 + int(digit > 4))",
    )
    positions = f"sequence(1, length({digits}))"
    return (
        f"aggregate({positions}, 0, (total, place) -> total + {checksum_term}) % 10 = 0"
    )


ENTITY_TYPES = (
    _base_entity_type(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        is_valid="true",
        gazetteer=_vote_sql(
            _in_gazetteer("lower(substring_index(value, '.', -1))", TOP_LEVEL_DOMAINS),
            _in_gazetteer("lower(substring_index(value, '@', 1))", ROLE_MAILBOXES),
        ),
        context=_context_vote_sql("contact email mail mailto write"),
    ),
    _base_entity_type(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="[0-9]",
        is_valid="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT), 256) < 256)",
        gazetteer=_vote_sql(no=_in_gazetteer("value", NON_PERSONAL_IP_ADDRESSES)),
        context=_context_vote_sql("address client host ip login"),
    ),
    _base_entity_type(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        is_valid=bind_expr(
            "digits",
            _DIGITS,
            f"if(length(digits) BETWEEN 16 AND 19, {_passes_luhn('digits')}, false)",
        ),
        gazetteer=_binary_vote_sql(
            f"length({_DIGITS}) BETWEEN 13 AND 19 AND {_starts_with('value', CARD_IIN_PREFIXES)}"
        ),
        context=_context_vote_sql("amex card credit debit mastercard visa"),
    ),
    _base_entity_type(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        is_valid=f"length({_DIGITS}) BETWEEN 8 AND 15",
        gazetteer=_vote_sql(
            _starts_with(_DIGITS, CALLING_CODES), f"length({_DIGITS}) < 7"
        ),
        context=_context_vote_sql("call fax mobile phone tel"),
    ),
    EntityType(
        "local_phone",
        r"(?=[(2-9])(?<![0-9.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        regex=_binary_vote_sql(f"{_DIGITS} RLIKE '^[2-9]..[2-9]'"),
        gazetteer=_vote_sql(no=_starts_with(_DIGITS, TOLL_FREE_AREA_CODES)),
        context=_context_vote_sql("call fax mobile phone tel"),
    ),
    EntityType(
        "ssn",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        regex=_binary_vote_sql("value NOT RLIKE '^(000|666|9)|-00-|-0000'"),
        gazetteer=_vote_sql(no=_in_gazetteer("value", EXAMPLE_SSNS)),
        context=_context_vote_sql("security social ssn"),
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+(?![\w.]*+@)",
        needs="[0-9]",
        regex=_vote_sql(
            r"before RLIKE r'[=:]\s*[\x22\x27]?$'", "regexp_count(value, '[0-9]+') < 2"
        ),
        gazetteer=_vote_sql(_starts_with("value", API_KEY_PREFIXES)),
        context=_context_vote_sql(
            "apikey bearer key passwd password secret token",
            "checksum commit digest sha uuid",
        ),
    ),
    EntityType(
        "address",
        r"[1-9](?<![\w.,-][1-9])[0-9]{0,4}(?:\x20[A-Z][a-z]++){2,3}",
        needs="[0-9]",
        regex="0",
        gazetteer=_binary_vote_sql(
            _in_gazetteer("substring_index(value, ' ', -1)", STREET_TYPES)
        ),
        context=_context_vote_sql("address deliver live lives resides ship"),
    ),
    EntityType(
        "name",
        r"[A-Z](?<!\p{L}[A-Z])[a-z]++\x20[A-Z]\p{Ll}++(?!\x20?\p{Lu}\p{Ll})",
        needs="[A-Z]",
        regex=_vote_sql(
            no="substring_index(value, ' ', 1) = substring_index(value, ' ', -1)"
        ),
        gazetteer=_binary_vote_sql(
            _in_gazetteer("substring_index(value, ' ', 1)", GIVEN_NAMES)
        ),
        context=_context_vote_sql(
            "contact dear dr mr mrs ms name patient signed", "lake mount port saint"
        ),
    ),
)

BASE_KINDS = tuple(
    entity_type.name for entity_type in ENTITY_TYPES if entity_type.is_base != "false"
)

# Low-cardinality features that the span classifier uses in addition to the votes.
FEATURES = {
    "length_class": "least(int(log2(length(value))), 6)",
    "digit_share": f"int(4 * length({_DIGITS}) / length(value))",
    "opens_sentence": r"int(before RLIKE r'(^|[.!?\n])\s*$')",
    "stands_alone": r"int(before RLIKE r'(^|\W)\z' AND after NOT RLIKE r'^\w')",
}
