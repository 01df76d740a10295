"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

Each value is checked (digits that must add up, calendar dates, ranges), read as
a number below the count of values that its format has, and permuted there with
a Feistel cipher under a secret key. So a card number becomes another valid card
number, equal values become equal pseudonyms in all documents, and who has the
key and the places of the pseudonyms can restore them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta
from hashlib import blake2b
from math import prod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profile_lake.llm.batches import rows
from profile_lake.sources.tables import read_table

#: The session setting that names the secret key.
KEY_SETTING = "spark.profileLake.pseudonymKey"
#: Used where a session names no key: pseudonyms are then consistent, but not secret.
PUBLIC_KEY = "no secret: set " + KEY_SETTING

FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
ROUNDS = 8


class FormatCipher:
    """Keyed permutations of the numbers below any size. No number is ever mapped to itself."""

    def __init__(self, key: str, back: bool = False) -> None:
        self.key = blake2b(key.encode()).digest()
        self.step = -1 if back else 1

    def permute(self, kind: str, value: int, size: int) -> int:
        """The pseudonym of ``value`` among ``size`` values of a ``kind``, or the value of a pseudonym."""
        # Going one step along a secret order of all values leaves none in place.
        place = (self._walk(kind, value, size, range(ROUNDS)) + self.step) % size
        return self._walk(kind, place, size, range(ROUNDS - 1, -1, -1))

    def _walk(self, kind: str, value: int, size: int, rounds: range) -> int:
        half = max(1, ((size - 1).bit_length() + 1) // 2)
        while True:  # the cipher permutes whole bits; repeat it until the result is a value again
            value = self._feistel(f"{kind} {size}", value, half, rounds)
            if value < size:
                return value

    def _feistel(self, kind: str, value: int, half: int, rounds: range) -> int:
        left, right = value >> half, value & ((1 << half) - 1)
        if rounds.step < 0:
            left, right = right, left
        for i in rounds:
            data = f"{kind} {i} {right}".encode()
            mask = int.from_bytes(blake2b(data, key=self.key, digest_size=min(64, half // 8 + 1)).digest(), "big")
            left, right = right, left ^ (mask & ((1 << half) - 1))
        if rounds.step < 0:
            left, right = right, left
        return left << half | right

    def characters(self, kind: str, text: str, sizes: dict[int, tuple[int, int]] | None = None) -> str:
        """``text`` with its digits and letters a-z, A-Z permuted together; each stays a digit, or a letter of its case.

        ``sizes`` gives the first code and the number of values of the characters at some places.
        """
        places = []
        for i, char in enumerate(text):
            first = next((low for low, high in (("0", "9"), ("a", "z"), ("A", "Z")) if low <= char <= high), None)
            if first:
                places.append((i, *((sizes or {}).get(i) or (ord(first), 10 if first == "0" else 26))))
        value = 0
        for i, first, size in places:
            value = value * size + ord(text[i]) - first
        value = self.permute(kind, value, prod(size for *_, size in places))
        chars = list(text)
        for i, first, size in reversed(places):
            value, digit = divmod(value, size)
            chars[i] = chr(first + digit)
        return "".join(chars)


def luhn_sum(digits: str) -> int:
    """The sum that a card number's digits must make a multiple of ten."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 * (d > 9) for d in doubled)


def _refill(layout: str, characters: str) -> str:
    """``layout`` with its digits and letters replaced, in order."""
    left = iter(characters)
    return "".join(next(left) if c.isalnum() else c for c in layout)


#: Card numbers by the ranges that networks issue.
CARD = re.compile(
    "4[0-9]{12}(?:[0-9]{3}){0,2}|(?:5[1-5][0-9]{2}|222[1-9]|22[3-9][0-9]|2[3-6][0-9]{2}|27[01][0-9]|2720)[0-9]{12}"
    "|3[47][0-9]{13}|3(?:0[0-5]|[689][0-9])[0-9]{11,16}|35(?:2[89]|[3-8][0-9])[0-9]{12,15}|(?:5[06-8]|6[0-9])[0-9]{11,17}"
)


def is_card(digits: str) -> bool:
    return CARD.fullmatch(digits) is not None and luhn_sum(digits) % 10 == 0


def card(cipher: FormatCipher, text: str) -> str:
    """A card number: the first four digits tell the network and stay, the last makes the sum right."""
    digits = re.sub("[^0-9]", "", text)
    body = digits[:4] + cipher.characters("card " + digits[:4], digits[4:-1])
    return _refill(text, body + str(-luhn_sum(body + "0") % 10))


def card_places(sizes: list[int]) -> list[tuple[int, int]]:
    """Where card numbers can stand among groups of digits with these ``sizes``: first group and end, likeliest first.

    Next to other numbers, a card number is looked for in groups of four digits
    or more, of which the last may be shorter. Smaller groups are taken
    together as far as they go, or any row of small numbers would hold one.
    """
    places, whole_until = [], 0
    for first in range(len(sizes)):
        digits, longest = 0, None
        for end in range(first + 1, len(sizes) + 1):
            digits += sizes[end - 1]
            if digits > 19:
                break
            if digits >= 13:
                longest = end
                groups = tuple(sizes[first:end])
                if min(groups[:-1], default=4) >= 4:
                    places.append((0 if len(groups) == 1 or groups in CARD_GROUPS else 1, first, -end))
        if longest and first >= whole_until:
            places.append((2, first, -longest))
            whole_until = longest
    return [(first, -end) for _, first, end in sorted(places)]


def cards(text: str) -> Iterator[tuple[int, int]]:
    """Where card numbers stand in groups of digits."""
    groups = [found.span() for found in re.finditer("[0-9]+", text)]
    taken: set[int] = set()
    for first, end in card_places([end - start for start, end in groups]):
        if taken.isdisjoint(range(first, end)) and is_card("".join(text[slice(*group)] for group in groups[first:end])):
            taken.update(range(first, end))
            yield groups[first][0], groups[end - 1][1]


def iban(cipher: FormatCipher, text: str) -> str:
    """A bank account: the country stays, the two check digits are made anew."""

    def rest(country: str, check: str, account: str) -> int:
        return int("".join(str(int(c, 36)) for c in account + country + check)) % 97

    plain = text.replace(" ", "")
    country, check, account = plain[:2], plain[2:4], plain[4:]
    if rest(country, check, account) != 1:
        return text
    account = cipher.characters("iban " + country, account)
    return _refill(text, f"{country}{98 - rest(country, '00', account):02d}{account}")


def phone(cipher: FormatCipher, text: str) -> str:
    """A number of the North American plan: area and exchange begin with 2 to 9 before and after."""
    country = re.match(r"(?:\+?1[ .-]?)?", text)[0]
    digits = [i for i, c in enumerate(text) if c.isdigit() and i >= len(country)]
    starts = {i: (ord("2"), 8) for i in (digits[0], digits[3]) if text[i] >= "2"}
    starts |= {i: (ord("0"), 2) for i in (digits[0], digits[3]) if text[i] < "2"}
    return country + cipher.characters("phone", text[len(country) :], {i - len(country): s for i, s in starts.items()})


def foreign_phone(cipher: FormatCipher, text: str) -> str:
    """Any other number with a country code, which stays."""
    country = re.match(r"\+\d{1,3}", text)[0]
    return country + cipher.characters("phone " + country, text[len(country) :])


def social_security(cipher: FormatCipher, text: str) -> str:
    """Area 001 to 899 but 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return text
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(cipher.permute("ssn", value, 898 * 99 * 9999), 9999)
    area, group = divmod(value, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def address(cipher: FormatCipher, text: str) -> str:
    """An IPv4 address: four numbers up to 255."""
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return text
    return ".".join(map(str, cipher.permute("ip", int.from_bytes(bytes(parts), "big"), 1 << 32).to_bytes(4, "big")))


def day(order: str) -> Callable[[FormatCipher, str], str]:
    """A date from 1900 to 2099 with its numbers in this order, such as ``ymd``."""

    def replace(cipher: FormatCipher, text: str) -> str:
        mark = next(c for c in text if not c.isdigit())
        parts = dict(zip(order, text.split(mark), strict=True))
        try:
            found = date(*(int(parts[p]) for p in "ymd"))
        except ValueError:
            return text
        if not FIRST_DAY <= found <= LAST_DAY:
            return text
        value = cipher.permute("date", (found - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1)
        other = FIRST_DAY + timedelta(value)
        return mark.join(f"{ {'y': other.year, 'm': other.month, 'd': other.day}[p]:0{4 if p == 'y' else 2}d}" for p in order)

    return replace


def email(cipher: FormatCipher, text: str) -> str:
    """The name in an e-mail address; its host stays."""
    return cipher.characters("email", text) if re.search("[0-9A-Za-z]", text) else text


#: How card numbers are mostly grouped.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}
#: A card number by its groups alone, which isn't a part of the phone number before it.
CARD_AHEAD = r"[ -](?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
#: What is looked for, in this order; nothing starts or ends within a longer number or word.
FORMATS: dict[str, tuple[str, Callable[[FormatCipher, str], str]]] = {
    "phone": (r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}", phone),
    "foreign_phone": (rf"\+[0-9]{{1,3}}(?:(?!{CARD_AHEAD})[ .-]?\(?[0-9]{{1,5}}\)?){{2,6}}", foreign_phone),
    "social_security": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", social_security),
    "date": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day("ymd")),
    "date_dots": (r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}", day("dmy")),
    "date_slashes": (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", day("mdy")),
    "address": (r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", address),
}
START, END = r"(?<![0-9A-Za-z])(?<![0-9][.-])", r"(?![0-9A-Za-z]|[.-][0-9])"
NUMBERS = re.compile(
    rf"(?=[0-9+(]){START}(?:"
    + "|".join(f"(?P<{name}>{pattern})" for name, (pattern, _) in FORMATS.items())
    # The time of day may follow a date.
    + rf")(?:{END}|(?<=[0-9]-[0-9][0-9]-[0-9][0-9])(?=[Tt][0-9]))"
)
#: Groups of digits, 13 or more together.
DIGITS = re.compile(rf"(?=[0-9](?:[ -]?[0-9]){{12}}){START}[0-9]++(?:[ -][0-9]++)*{END}")
#: Characters of a bank account by country, which tell where one that is written in groups of four ends.
ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT", 26: "IS TR",
    27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
IN_FOURS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: [0-9A-Z]{{4}}){{{size // 4 - 1}}}" + f" [0-9A-Z]{{{size % 4}}}" * (size % 4 > 0)
    for size, countries in ACCOUNT_SIZES.items()
)
ACCOUNT = re.compile(rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![0-9A-Za-z])(?:[A-Z]{{2}}[0-9]{{2}}[0-9A-Z]{{11,30}}|{IN_FOURS})(?![0-9A-Za-z])")
EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]+(?=@[\w-]+(?:\.[\w-]+)+)")


#: How a value of each kind is replaced, and restored.
KINDS = {name: replace for name, (_, replace) in FORMATS.items()} | {"email": email, "account": iban, "card": card}


def replaced(text: str, cipher: FormatCipher) -> tuple[str, list[tuple[str, int, int]]]:
    """``text`` with pseudonyms, and where they stand in it: kind, start and end. Only addresses change their length."""
    values: list[tuple[int, int, str, str]] = []

    def change(found: re.Match, kind: str) -> str:
        new = KINDS[kind](cipher, found[0])
        if new == found[0]:
            return new
        values.append((*found.span(), kind, new))
        return "\0" * len(found[0])  # no part of it is looked at again

    rest = EMAIL.sub(lambda found: change(found, "email"), text) if "@" in text else text
    rest = ACCOUNT.sub(lambda found: change(found, "account"), rest)
    rest = NUMBERS.sub(lambda found: change(found, found.lastgroup), rest)
    for found in DIGITS.finditer(rest):
        for start, end in cards(found[0]):
            place = slice(found.start() + start, found.start() + end)
            values.append((place.start, place.stop, "card", card(cipher, text[place])))
    parts, places, done, size = [], [], 0, 0
    for start, end, kind, new in sorted(values):
        parts += text[done:start], new
        size += start - done
        places.append((kind, size, size + len(new)))
        size += len(new)
        done = end
    return "".join(parts) + text[done:], places


def restored(text: str, places: Iterable[tuple[str, int, int]], cipher: FormatCipher) -> str:
    """The text whose values :func:`replaced` put at these ``places``; ``cipher`` must go back."""
    parts, done = [], 0
    for kind, start, end in places:
        parts += text[done:start], KINDS[kind](cipher, text[start:end])
        done = end
    return "".join(parts) + text[done:]


PLACE = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer")
PLACES_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and, last, ``places``: the kind, start and end of each, for :func:`restored_documents`.

    A value has the same pseudonym wherever it stands. All other columns stay;
    ``places`` replaces a column of this name. ``n_chars``, if there is such a
    column, is counted anew. A null text stays null, with nothing replaced;
    empty texts, repeated rows and empty tables are nothing special.
    """
    docs = docs.drop("places")

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cipher = FormatCipher(key)
        for batch in batches:
            new = [(None, []) if text is None else replaced(text, cipher) for (text,) in rows([batch.select(["text"])])]
            columns = _with_texts(batch, [text for text, _ in new])
            named = [[dict(zip(("kind", "start", "end"), place, strict=True)) for place in places] for _, places in new]
            columns["places"] = pa.array(named, PLACES_TYPE)
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(step, docs.select("*").schema.add("places", T.ArrayType(PLACE)))


def _with_texts(batch: pa.RecordBatch, texts: list[str | None]) -> dict[str, pa.Array]:
    columns = {name: batch.column(name) for name in batch.schema.names}
    columns["text"] = pa.array(texts, pa.string())
    if "n_chars" in columns:
        columns["n_chars"] = pa.array([None if text is None else len(text) for text in texts], columns["n_chars"].type)
    return columns


def restored_documents(docs: DataFrame, key: str) -> DataFrame:
    """The documents that :func:`pseudonymised` was given, from its result and the same key."""

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cipher = FormatCipher(key, back=True)
        for batch in batches:
            old = [
                text and restored(text, [tuple(place.values()) for place in places], cipher)
                for text, places in rows([batch.select(["text", "places"])])
            ]
            yield pa.RecordBatch.from_pydict(_with_texts(batch.drop_columns(["places"]), old))

    return docs.mapInArrow(step, docs.drop("places").schema)


def session_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, PUBLIC_KEY)


def document_pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with pseudonyms in their texts: doc_id, text, their number and their places."""
    docs = pseudonymised(read_table(spark, root, "documents").select("doc_id", "text"), session_key(spark))
    return docs.select("doc_id", "text", F.size("places").cast("long").alias("n_replaced"), "places")
