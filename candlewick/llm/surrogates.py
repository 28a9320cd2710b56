"""Replace personal data in texts by keyed surrogates of the same type and format.

Every replacement is a one-to-one function of the original under a secret key:
digits are shifted by amounts drawn from the key and the digits before them,
letters move within their own class (vowels, consonants, script, case), and given
names move within their gender's list.  So one entity has one surrogate in all
texts, two entities never share one, and punctuation, lengths, country codes and
check digits stay as they were.  No table of entities is kept.
"""

from __future__ import annotations

import hmac
import ipaddress
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.common import map_batches, text_rows

# Given names by gender and script; a surrogate comes from the list that holds the original.
GIVEN_NAMES = [
    "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Paul Steven".split(),
    "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Betty Margaret Sandra Emily".split(),
    "Hans Peter Klaus Wolfgang Jürgen Dieter Pierre Jean Michel Philippe Carlos José Luis Javier Miguel Antonio".split(),
    "Ursula Monika Petra Sabine Renate Helga Marie Nathalie Isabelle Sylvie Carmen Ana Isabel Dolores Pilar Lucía".split(),
    "Иван Александр Сергей Дмитрий Алексей Андрей Михаил Николай".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
]
TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
LETTER_CLASSES = (
    "aeiou bcdfghjklmnpqrstvwxyz äöüáéíóúàèêëîïôûâ ñçß аеиоуыэюя бвгджзйклмнпрстфхцчшщ αεηιουω βγδζθκλμνξπρσςτφχψ".split()
)
CLASS_OF = {letter: letters for letters in LETTER_CLASSES for letter in letters}

CAPITAL = r"[^\W\d_a-zß-öø-ÿа-я]"
# A part of a name may hold apostrophes (O'Brien) and hyphens (Smith-Jones), be an initial, or follow small words (van der).
NAME_WORD = re.compile(rf"[^\W\d_]+(?:['’](?={CAPITAL})[^\W\d_]+)*")
NAME_PART = rf"{CAPITAL}(?:[^\W\d_]|['’-](?={CAPITAL}))+"
MORE_NAME = rf"(?: (?:van|von|de|der|den|del|della|di|da|dos|la|bin)){{0,2}} (?:{NAME_PART}|{CAPITAL}\.)"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\d-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]\d{2,4}){2,4}(?![\w]|\.\d)|(?<!\w)\+\d{9,14}(?!\d)",
    "name": rf"\b(?:{TITLES})\.?(?:{MORE_NAME}){{1,5}}"
    rf"|\b(?:{'|'.join(n for names in GIVEN_NAMES for n in names)})(?:-{NAME_PART})?(?:{MORE_NAME}){{1,4}}",
}
ENTITY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
MAY_HOLD = re.compile(rf"\d{{2}}|\d\.\d\.\d\.\d|@|[0-9a-f]{{32}}|[0-9A-F]{{32}}|\b(?:{TITLES})\b|\b(?:{'|'.join(n for names in GIVEN_NAMES for n in names)})\b")


def _draw(key: bytes, *parts: object) -> int:
    """A number that only the key's holder can foresee."""
    return int.from_bytes(hmac.digest(key, "\x1f".join(map(str, parts)).encode(), "sha256")[:8], "big")


def _shift(char: str, letters: str, key: bytes, *before: object) -> str:
    """Another character of ``letters``; never the same one, and one-to-one for what came before."""
    return letters[(letters.index(char) + 1 + _draw(key, *before) % (len(letters) - 1)) % len(letters)]


def replace_digits(text: str, key: bytes, kind: str, keep: int = 0) -> str:
    """Shift every digit after the first ``keep`` ones; other characters stay."""
    out, digits = [], ""
    for char in text:
        if char.isascii() and char.isdigit():
            out.append(char if len(digits) < keep else _shift(char, "0123456789", key, kind, digits[keep:]))
            digits += char
        else:
            out.append(char)
    return "".join(out)


def replace_word(word: str, key: bytes, kind: str) -> str:
    """Move letters within their class and digits among digits; case and other characters stay."""
    out, before = [], ""
    for char in word:
        low = char.lower()
        letters = CLASS_OF.get(low, "0123456789" if low.isascii() and low.isdigit() else "")
        new = _shift(low, letters, key, kind, len(word), before) if letters else low
        out.append(new.upper() if char != low else new)
        before += low
    return "".join(out)


def _check_digit(digits: str) -> int:
    """The digit that makes a card number pass the Luhn test."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return -total % 10


def _card(text: str, key: bytes) -> str:
    """Keep the first digit, the issuer's; the last keeps its distance from the right check digit."""
    digits = "".join(filter(str.isdigit, text))
    new = replace_digits(digits[:-1], key, "card", keep=1)
    last = (int(digits[-1]) - _check_digit(digits[:-1]) + _check_digit(new)) % 10
    fresh = iter(new + str(last))
    return "".join(next(fresh) if c.isdigit() else c for c in text)


def _phone(text: str, key: bytes) -> str:
    """Keep the country code; the rest maps alike however it is punctuated."""
    country = re.match(r"\+\d{1,3}(?=[ .(-])", text)
    return replace_digits(text, key, "phone", keep=len(country[0]) - 1 if country else 0)


def _ip(text: str, key: bytes) -> str:
    parts = [int(p) for p in text.split(".")]
    return ".".join(str((p + 1 + _draw(key, "ip", *parts[:i]) % 255) % 256) for i, p in enumerate(parts))


def _email(text: str, key: bytes) -> str:
    """Replace the name and the domain's labels, so that colleagues still share a domain; keep its ending."""
    name, domain = text.rsplit("@", 1)
    labels = domain.split(".")
    return f"{replace_word(name, key, 'email')}@{'.'.join([*(replace_word(x, key, 'domain') for x in labels[:-1]), labels[-1]])}"


def _secret(text: str, key: bytes) -> str:
    low = text.lower()
    new = "".join(_shift(char, "0123456789abcdef", key, "secret", low[:at]) for at, char in enumerate(low))
    return new if low == text else new.upper()


def _iban(text: str, key: bytes) -> str:
    return text[:2] + replace_word(text[2:], key, "iban")


def _name_word(word: str, key: bytes) -> str:
    """Given names move within their list, other names letter by letter; titles and small words stay."""
    if word[0].islower() or re.fullmatch(TITLES, word):
        return word
    names = next((names for names in GIVEN_NAMES if word in names), None)
    if names:  # one shift for the whole list, so two names never meet
        return names[(names.index(word) + 1 + _draw(key, "given", names[0]) % (len(names) - 1)) % len(names)]
    return replace_word(word, key, "family")


def _name(text: str, key: bytes) -> str:
    """Replace each word by itself, so that a part of the name has the same surrogate where it stands alone."""
    return NAME_WORD.sub(lambda word: _name_word(word[0], key), text)


def _parts_of_names(matches: list[re.Match]) -> set[str]:
    """Words of the names found that also stand for the person alone; no titles, initials or small words."""
    words = {w for m in matches if m.lastgroup == "name" for w in NAME_WORD.findall(m[0])}
    return {w for w in words if len(w) > 1 and not w[0].islower() and not re.fullmatch(TITLES, w)}


SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "email": _email,
    "secret": _secret,
    "ip": _ip,
    "card": _card,
    "iban": _iban,
    "ssn": lambda text, key: replace_digits(text, key, "ssn"),
    "phone": _phone,
    "name": _name,
}


def _is_entity(kind: str, text: str) -> bool:
    if kind == "ip":
        try:
            return bool(ipaddress.IPv4Address(text))
        except ValueError:
            return False
    return True


@lru_cache(maxsize=100_000)
def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity, the same in every text."""
    return SURROGATES[kind](text, key)


def hide(text: str, key: bytes) -> tuple[str, Counter]:
    """The text with all entities replaced, and how many of each type there were.

    Where a full name is found, every other mention of one of its parts in the text is replaced too.
    """
    found: Counter = Counter()
    if not MAY_HOLD.search(text):
        return text, found
    matches = [m for m in ENTITY.finditer(text) if _is_entity(m.lastgroup, m[0])]
    parts = _parts_of_names(matches)

    def mention(word: re.Match) -> str:
        if word[0] not in parts:
            return word[0]
        found["name"] += 1
        return surrogate("name", word[0], key)

    def between(start: int, end: int | None) -> str:
        gap = text[start:end]
        return NAME_WORD.sub(mention, gap) if any(part in gap for part in parts) else gap

    out, at = [], 0
    for match in matches:
        found[match.lastgroup] += 1
        out += between(at, match.start()), surrogate(match.lastgroup, match[0], key)
        at = match.end()
    return "".join([*out, between(at, None)]), found


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the ``text`` with surrogates, ``n_entities`` and counts by type for every row of ``docs``.

    ``key`` is the secret that fixes all replacements; keep it to get the same
    surrogates for later documents.  A text without entities is returned as it
    was, a NULL text as NULL with no entities.  Repeated rows get equal texts.
    Other columns are ignored, and an empty table gives no rows.
    """
    schema = "doc_id long, text string, n_entities long, entities map<string,long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in text_rows(batch):
                done = [(None, Counter()) if t is None else hide(t.decode("utf-8", "replace"), key) for t in texts]
                columns = [
                    pa.array(keys, pa.int64()),
                    pa.array([t for t, _ in done], pa.string()),
                    pa.array([found.total() for _, found in done], pa.int64()),
                    pa.array([list(found.items()) for _, found in done], pa.map_(pa.string(), pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_entities", "entities"])

    return map_batches(docs.select("doc_id", "text"), run, schema)
