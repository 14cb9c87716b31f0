"""Replace personal data and secrets by keyed surrogates of the same form.

Every replacement is a keyed one-to-one mapping of the values of one form onto
themselves: each letter or digit moves within its own class (digit, hexadecimal
digit, vowel or consonant of its script and case) by a distance drawn from the
key and the characters before it.  So the same value gets the same surrogate in
every document, two values never share one, and no table of replacements has to
be kept, joined or shuffled.  ``collisions`` checks this on real data.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.columns import let, packed, unpacked

#: Given names by script and gender; a name is replaced by another of its own list.
GIVEN_NAMES = {
    ("latin", "female"): ["Alice", "Anna", "Barbara", "Claire", "Elena", "Emma", "Julia", "Laura", "Lucia", "Maria", "Marie", "Mary", "Sarah", "Sophie", "Susan"],
    ("latin", "male"): ["Anton", "Carlos", "Daniel", "David", "Hans", "James", "Jean", "John", "Lucas", "Michael", "Paul", "Pedro", "Peter", "Robert", "Thomas"],
    ("cyrillic", "female"): ["Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"],
    ("cyrillic", "male"): ["Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Пётр", "Сергей"],
}
#: Forms of address after which one or two capitalised words are a name.
TITLES = ["Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа"]

_NAME = r"\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_HEX4 = "[0-9a-fA-F]{1,4}"
#: How access keys of common services start.
_KEY_HEAD = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|sk-|[sr]k_(?:live|test)_|xox[abprs]-"
#: Every pattern starts where a word does, and first looks at one character to fail early.
PATTERNS = {
    "key block": r"(?=-)-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[0-9A-Za-z+/=\s:,]++|-(?!----))*+-----END [A-Z ]{0,30}PRIVATE KEY-----",
    "web token": r"(?=e)eyJ[0-9A-Za-z_-]{5,}+[.][0-9A-Za-z_-]{5,}+[.][0-9A-Za-z_-]{10,}+",
    "access key": rf"(?=[Agsrx])(?:{_KEY_HEAD})[0-9A-Za-z_-]{{16,255}}(?![\p{{L}}\p{{N}}])",
    "ipv6": rf"(?=[0-9a-fA-F:])(?:(?:{_HEX4}:){{7}}{_HEX4}|(?:{_HEX4}:){{1,6}}(?::{_HEX4}){{1,6}}|::(?:{_HEX4}:){{0,6}}{_HEX4})(?![\p{{L}}\p{{N}}:]|[.][0-9])",
    "ip": r"(?=[0-9])(?<![.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])[.]){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|[.][0-9])",
    "phone": r"(?=[+(])(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9]|[.][0-9])",
    "ssn": r"(?=[0-9])(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?=[0-9])[0-9](?:[ -]?[0-9]){12,18}(?![\p{L}\p{N}]|[.][0-9])",
    "secret": r"(?=[0-9a-fA-F])(?=[a-fA-F]{0,127}[0-9])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "iban": r"(?=[A-Z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "national phone": r"(?=[0-9])(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]{2,4}[ -][0-9]{3,4}[ -]?[0-9]{3,4})(?![\p{L}\p{N}]|[.-][0-9])",
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]{1,64}@(?:[\p{L}\p{N}-]{1,63}[.]){1,8}\p{L}{2,24}",
    "name": rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})[.]? {_NAME}(?: {_NAME})?|(?:{_GIVEN}) {_NAME})(?![\p{{L}}\p{{N}}])",
}
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PATTERNS.values())})"
#: What every text with an entity has: a digit, an at sign, two colons, or the start of a name.
HINT = rf"[0-9@]|::|(?=\p{{Lu}})(?:{'|'.join(TITLES)}|{_GIVEN})[.]? \p{{Lu}}"


#: Characters that change places only with each other.
CLASSES = [
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "àâäáèéêëìíîïòóôöùúûü", "ÀÂÄÁÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩ",
]


def other_letters() -> list[str]:
    """Classes for the letters outside CLASSES: one for each script and case, with capitals in the order of their small letters."""
    groups, listed = defaultdict(list), set("".join(CLASSES))
    for char in map(chr, range(0xAA, 0xFFFF)):
        if char not in listed and unicodedata.category(char)[0] == "L":
            script, small, capital = unicodedata.name(char, "").split(" ")[0], char.lower(), char.upper()
            if len(capital) == 1 and char == small != capital and capital.lower() == char and capital not in listed:
                groups[script, "small"].append(char)
                groups[script, "capital"].append(capital)
            elif not (len(small) == 1 and small != char and small.upper() == char and small not in listed):
                groups[script, "without case"].append(char)
    small_groups = [letters for letters in groups.values() if len(letters) < 5]
    return ["".join(letters) for letters in groups.values() if len(letters) >= 5] + ["".join(sum(small_groups, []))]


HEX = "0123456789abcdef"
OTHER_LETTERS = other_letters()
#: What is kept at the start of a value, and at its end.
HEAD = rf"^(?:{_KEY_HEAD}|eyJ|-----BEGIN [A-Z ]+-----|[+][0-9]{{1,3}}(?=[ .(-])|[A-Z]{{2}}(?=[0-9]{{2}}))"
TAIL = "-----END [A-Z ]+-----$"
#: Characters before another that its distance depends on, at most; so long keys don't take the square of their length.
MOST_BEFORE = 256


def _draw(key: str, what: Column) -> Column:
    """A number from 0 to 2**32 - 1 drawn by the key."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}\x00"), what).cast("binary"), 256), 1, 8), 16, 10).cast("long")


def _distance(key: str, before: Column, n: Column) -> Column:
    """How far to move among ``n`` places; never 0 for a value's first character, so that every value changes."""
    return let(_draw(key, before), lambda d: F.when(before == "", 1 + F.pmod(d, n - 1)).otherwise(F.pmod(d, n)))


def _moved(value: Column, key: str, classes: list[str]) -> Column:
    """Each letter and digit of ``value`` moved within its class; other characters stay.

    The distance depends on the letters and digits before it, in lower case, so
    that spellings with other separators or capitals move alike.
    """

    def move(char: Column, i: Column) -> Column:
        before = F.regexp_replace(F.lower(F.substring(value, F.greatest(i - MOST_BEFORE, F.lit(0)) + 1, F.least(i, F.lit(MOST_BEFORE)))), r"[^\p{L}\p{N}]", "")

        def within(members: Column) -> Column:
            size = F.char_length(members)
            to = F.pmod(F.instr(members, char) - 1 + _distance(key, before, size), size).cast("int")
            return F.coalesce(F.substring(members, to + 1, F.lit(1)), char)

        holding = lambda groups: F.try_element_at(F.filter(F.array(*map(F.lit, groups)), lambda g: F.instr(g, char) > 0), F.lit(1))
        members = holding(classes)
        if classes is CLASSES:
            members = F.coalesce(members, F.when(char.rlike(r"\p{L}"), holding(OTHER_LETTERS)))
        return let(members, within)

    return F.array_join(F.transform(F.split(value, ""), move), "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes ``digits`` to a valid card number (every second digit doubled, from the right)."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: let(c.cast("int"), lambda d: F.when(i % 2 == 0, doubled(d)).otherwise(d)))
    return F.pmod(-F.aggregate(values, F.lit(0), lambda s, d: s + d), F.lit(10))


def _card(value: Column, key: str) -> Column:
    """Valid numbers stay valid, others stay as far off as they were."""
    digits = lambda v: F.regexp_replace(v, "[^0-9]", "")
    head, last = F.substring(value, F.lit(1), F.char_length(value) - 1), F.right(value, F.lit(1)).cast("int")
    return let(
        _moved(head, key, CLASSES[:1]),
        lambda new: F.concat(new, F.pmod(_check_digit(digits(new)) + last - _check_digit(digits(head)), F.lit(10)).cast("string")),
    )


def _ip(value: Column, key: str) -> Column:
    """Each part of the address moved among 0 to 255 by a distance drawn from the parts before it."""

    def part(x: Column, i: Column) -> Column:
        before = F.array_join(F.slice(F.split(value, "[.]"), F.lit(1), i), ".")
        return F.pmod(x.cast("int") + _distance(key, before, F.lit(256)), F.lit(256)).cast("string")

    return F.array_join(F.transform(F.split(value, "[.]"), part), ".")


def _name(value: Column, key: str) -> Column:
    """Titles stay, listed given names change within their list, other names move letter by letter."""
    ring = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names, key=lambda name: sha256(f"{key}\x00{name}".encode()).digest())
        ring |= dict(zip(order, order[1:] + order[:1], strict=True))
    listed = F.create_map(*[F.lit(x) for pair in ring.items() for x in pair])

    def word(w: Column) -> Column:
        # a moved name that is on a list moves on, since listed names are taken by each other
        other = let(_moved(w, key, CLASSES), lambda m: F.when(m.isin(list(ring)), _moved(m, key, CLASSES)).otherwise(m))
        return F.when(F.regexp_replace(w, "[.]", "").isin(TITLES), w).otherwise(F.coalesce(F.try_element_at(listed, w), other))

    return F.array_join(F.transform(F.split(value, " "), word), " ")


def surrogate(value: Column, key: str) -> Column:
    """The replacement of one detected value, by its type.

    Kept as they are: an address's top-level domain, a phone number's country
    code, an account number's country, how a service's keys start, the frame of a
    key block, and forms of address.
    """
    head, tail = F.regexp_extract(value, HEAD, 0), F.regexp_extract(value, TAIL, 0)
    between = F.substring(value, F.char_length(head) + 1, F.char_length(value) - F.char_length(head) - F.char_length(tail))
    before_domain = F.regexp_extract(value, r"^(.*)[.]", 1)
    hexes = let(_moved(F.lower(value), key, [HEX]), lambda m: F.when(value == F.upper(value), F.upper(m)).otherwise(m))
    return (
        F.when(F.contains(value, F.lit("@")), F.concat(_moved(before_domain, key, CLASSES), F.substring(value, F.char_length(before_domain) + 1, F.char_length(value))))
        .when(value.rlike("^[0-9a-fA-F]{32,}$"), hexes)
        .when(value.rlike(r"^[0-9]{1,3}([.][0-9]{1,3}){3}$"), _ip(value, key))
        .when(value.rlike("^[0-9a-fA-F:]*:[0-9a-fA-F:]*$"), hexes)
        .when(value.rlike(r"^[0-9](?:[ -]?[0-9]){12,}$"), _card(value, key))
        .when(value.rlike(HEAD), F.concat(head, let(between, lambda v: _moved(v, key, CLASSES)), tail))
        .when(value.rlike(r"^\p{L}"), _name(value, key))
        .otherwise(_moved(value, key, CLASSES))
    )


def with_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``row`` (all input columns), ``entities`` in text order, and their ``surrogates``.

    Null and empty texts have no entities.
    """
    found = F.when(docs[text].rlike(HINT), F.regexp_extract_all(docs[text], F.lit(ENTITY), F.lit(0)))
    rows = packed(docs, entities=F.coalesce(found, F.array().cast("array<string>")))
    return rows.withColumn("surrogates", F.transform("entities", lambda e: surrogate(e, key)))


def replaced_text(text: Column) -> Column:
    """The text of a row of ``with_entities`` with each entity replaced where it stands."""
    pairs = F.zip_with(F.split(text, ENTITY, -1), F.col("surrogates"), lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    return F.when(F.size("entities") == 0, text).otherwise(F.array_join(pairs, ""))


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with personal data and secrets replaced; other columns, and null texts, stay."""
    return unpacked(with_entities(docs, key, text), docs.columns, **{text: replaced_text(F.col("row").getField(text))})


def collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Surrogates that several different values share, with those values' number; there should be none.

    Values count as one if only separators or capitals tell them apart.
    """
    plain = lambda c: F.regexp_replace(F.lower(c), r"[ ()+-]", "")
    pairs = with_entities(docs, key, text).select(F.explode(F.arrays_zip("entities", "surrogates")).alias("pair"))
    pairs = pairs.select(plain(F.col("pair.entities")).alias("value"), plain(F.col("pair.surrogates")).alias("surrogate")).distinct()
    return pairs.groupBy("surrogate").agg(F.count("*").alias("n_values")).where("n_values > 1")


def surrogate_report(docs: DataFrame, key: str) -> DataFrame:
    """Per document: the text with surrogates, how many values were replaced, and how many different ones."""
    return with_entities(docs, key).select(
        F.col("row.doc_id").alias("doc_id"),
        replaced_text(F.col("row.text")).alias("text"),
        F.size("entities").alias("n_replaced"),
        F.size(F.array_distinct("entities")).alias("n_values"),
        F.size(F.array_distinct("surrogates")).alias("n_surrogates"),
    )
