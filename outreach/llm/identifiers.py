"""Personal identifiers in texts, plain or disguised, with their exact places.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked (number range, check digit, digit count). Disguised ones are
found in a normalised copy of the text, in which look-alike characters, spelled
digits and written-out "at" and "dot" are replaced; the copy remembers where each
of its characters came from, so every finding is a span of the original.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from outreach.llm.frames import map_texts

#: The kinds of identifiers, in the order in which findings at one place are listed.
KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Digits spelled in English, German, French and Spanish, from zero to nine.
DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve")
    for digit, word in enumerate(words.split())}
#: Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁАВЕКМНОРСТХ" "οΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdABEKMHOPCTX" "oABEZHIKMNOPTYX"))
#: Characters that take no room on the page.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
_WIDE = {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
_SINGLE = LOOK_ALIKES | _WIDE | dict.fromkeys(INVISIBLE, "")
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
#: Spelled digits in a row, at least this many, and the whole row of spelled and plain numbers that they stand in.
_SPELLED = rf"(?<!\w)(?:{_DIGIT})(?:[ ,-]{{1,2}}(?:{_DIGIT})){{2}}(?!\w)"
_NUMBER = rf"(?:{_DIGIT}|[0-9]++)(?!\w)"
_NUMBERS = rf"(?<!\w){_NUMBER}(?:[ ,-]{{1,2}}{_NUMBER})*+"
_SIGN = r"\s?[\[({<]\s?(?:%s)\s?[\])}}>]\s?"
#: Words for the signs of an address. Only the English "at" is also an everyday word.
_AT_WORDS, _DOT_WORDS = "arroba|arobase", "dot|punto|point|punkt"
#: Words after which "at" leads to a place, not to the domain of an address.
PLACED = frozenset("look looks looked looking stare stared glance glanced aim aimed point pointed laugh laughed me us him her "
                   "them it you is are was were be been and or not meet meets met work works worked working find found see "
                   "seen read available online stay stayed live lives lived buy bought sold based hosted published posted "
                   "visit visited arrive arrived start started more out up here page site website".split())
_PART = rf"[\w%+{INVISIBLE}-]{{1,64}}+"
_LABEL = rf"[\w{INVISIBLE}-]{{1,63}}"
_AT = rf"(?: (?:at|{_AT_WORDS}) |[@＠]|{_SIGN % f'at|@|{_AT_WORDS}'})"
_SIGN_DOT = _SIGN % rf"[.]|{_DOT_WORDS}"
_DOT = rf"(?:[.．]| (?:{_DOT_WORDS}) |{_SIGN_DOT})"
#: Addresses in which words may stand for signs; what follows a real dot is not the start of a sentence.
_WRITTEN = re.compile(
    rf"(?<![\w%+.-])(?P<name>{_PART}(?:{_DOT}{_PART}){{0,8}})(?P<at>{_AT})(?!(?:the|a|an|this|that|each|every|www|polka|one)\b)"
    rf"(?P<domain>{_LABEL}(?:{_DOT}{_LABEL}){{0,8}}"
    rf"(?: (?:{_DOT_WORDS}) |{_SIGN_DOT}|[.．](?-i:(?![A-Z][a-z])))[^\W\d_]{{2,63}})\b(?!{_AT}|/)", re.IGNORECASE)
#: What must stand in a domain after the plain word "at": a dot that is written out, in English too, or in brackets.
_WRITTEN_DOT = re.compile(rf" dot |{_SIGN_DOT}", re.IGNORECASE)
_DISGUISE = re.compile(
    rf"(?P<one>[{re.escape(''.join(_SINGLE))}])|(?P<at>{_SIGN % f'at|@|{_AT_WORDS}'})|(?P<dot>{_SIGN_DOT})"
    rf"|(?P<word> (?:at|{_AT_WORDS}|{_DOT_WORDS}) )|(?P<digits>{_NUMBERS})", re.IGNORECASE)
_IN_A_ROW = re.compile(_SPELLED, re.IGNORECASE)
#: What a text must hold before it is worth normalising.
_TRIGGER = re.compile(rf"[{re.escape(''.join(_SINGLE))}]|[\[({{<]\s?(?:at|@|[.]|{_AT_WORDS}|{_DOT_WORDS})\s?[\])}}>]"
                      rf"| dot | (?:{_AT_WORDS}) |[0-9] (?:{_DOT_WORDS}) [0-9]|{_SPELLED}", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """(start, kind, end) of all undisguised identifiers, by start and kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", max(at + 1, free))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p) < 4 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def written_addresses(text: str) -> list[tuple[int, int]]:
    """The places of addresses in which words stand for their signs.

    "I teach at mit.edu" is an ordinary sentence. So after the plain word "at", a dot of
    the domain must be disguised as well.
    """
    found, at = [], 0
    while m := _WRITTEN.search(text, at):
        if m["at"].lower() == " at " and (m["name"].lower() in PLACED or not _WRITTEN_DOT.search(m["domain"])):
            at = m.end("at")
        else:
            found.append(m.span())
            at = m.end()
    return found


def normalise(text: str) -> tuple[str, list[int], list[int], list[tuple[int, int]]]:
    """The text without disguises, and how its places map back.

    Returns the new text, ascending places in it with the source places they stand
    for, and the new places of what was replaced.
    """
    parts, places, sources, changed, done, size = [], [0], [0], [], 0, 0
    addresses = written_addresses(text)
    for m in _DISGUISE.finditer(text):
        if m["word"]:
            i = bisect_right(addresses, (m.start(), len(text))) - 1
            address = i >= 0 and m.start() < addresses[i][1]
            # Between numbers, "dot" may part an IP address.
            if not address and not (text[m.start() - 1:m.start()].isdigit() and text[m.end():m.end() + 1].isdigit()):
                continue
        if m["digits"] and not _IN_A_ROW.search(m[0]):
            continue
        plain = text[done:m.start()]
        if m["one"]:
            new = _SINGLE.get(m[0], m[0])
        elif m["digits"]:
            new = "".join(DIGIT_WORDS.get(w, w) for w in re.findall(r"\w+", m[0].lower()))
        else:
            new = "@" if m["at"] or (m["word"] or "").strip().lower() in ("at", *_AT_WORDS.split("|")) else "."
        size += len(plain)
        places += [size, size + len(new)]
        sources += [m.start(), m.end()]
        changed.append((size, size + len(new)))
        parts += [plain, new]
        size, done = size + len(new), m.end()
    return "".join([*parts, text[done:]]), places, sources, changed


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the normalised text shows, in whole or with more of their characters."""
    if not _TRIGGER.search(text):
        return []
    new, places, sources, changed = normalise(text)

    def source(place: int, end: bool) -> int:
        i = bisect_right(places, place) - 1
        if end and places[i] == place and i and i % 2 == 1:
            return sources[i]
        if i % 2 == 1 and place < places[i + 1]:
            return sources[i + 1] if end else sources[i]
        return sources[i] + place - places[i]

    starts = [a for a, _ in changed]
    # A number that is spelled out has no plus sign; ten to fifteen digits are a phone number.
    spelled = [(a, 3, b) for a, b in changed if 10 <= b - a <= 15 and new[a:b].isdigit()]
    out = []
    for start, kind, end in sorted({*plain_identifiers(new), *spelled}):
        i = bisect_right(starts, end - 1) - 1
        if i < 0 or changed[i][1] <= start and changed[i][0] < start:
            continue
        a, b = source(start, False), source(end, True)
        while text[b - 1] in INVISIBLE:
            b -= 1
        if not any(p <= a and b <= q for p, _, q in plain) and all(b <= p or a >= q for p, _, q in out):
            out.append((a, kind, b))
    return out


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def masked(text: str, spans: list[Span]) -> str:
    """The text with each identifier replaced by its kind in brackets; overlapping ones of a kind are one."""
    parts, done, last = [], 0, None
    for start, kind, end in sorted(spans):
        if end <= done:
            continue
        if start >= done or kind != last:
            parts += [text[done:max(start, done)], f"[{KINDS[kind]}]"]
        done, last = end, kind
    return "".join([*parts, text[done:]])


def find_identifiers(df: DataFrame, key: str, text: str) -> DataFrame:
    """Find all identifiers of every text.

    Returns ``key``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` of plain
    ones, ``base_sha256`` of their spans, and ``spans``, which holds disguised ones too
    (places in characters, the end exclusive). Null texts count as empty; other columns are ignored.
    """
    kind = df.schema[key].dataType.simpleString()
    counts = [f"n_{k}" for k in KINDS]

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def find(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            plain = [plain_identifiers(t) for t in texts]
            every = [p + disguised_identifiers(t, p) for t, p in zip(texts, plain)]
            return pa.RecordBatch.from_arrays([
                batch.column(key),
                *(pa.array([sum(k == i for _, k, _ in p) for p in plain], pa.int64()) for i in range(len(KINDS))),
                pa.array([hashlib.sha256(written(p).encode()).hexdigest() for p in plain], pa.string()),
                pa.array(map(written, every), pa.string())], names=[key, *counts, "base_sha256", "spans"])
        return find

    return map_texts(df.select(key, text), text, f"`{key}` {kind}, " + ", ".join(f"{c} long" for c in counts)
                     + ", base_sha256 string, spans string", make)


def mask_identifiers(df: DataFrame, text: str) -> DataFrame:
    """Replace every identifier in ``text`` by its kind; all other columns and null texts stay as they are."""
    names = df.columns

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
            column = batch.column(text)
            new = [t if t is None else masked(t, (p := plain_identifiers(t)) + disguised_identifiers(t, p))
                   for t in column.to_pylist()]
            columns = [pa.array(new, column.type) if n == text else batch.column(n) for n in names]
            return pa.RecordBatch.from_arrays(columns, names=names)
        return mask

    return map_texts(df, text, df.schema, make)
